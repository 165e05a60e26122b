"""Helpers for validating vector columns and converting them to and from NumPy matrices."""

import numpy as np
import pyarrow as pa

from understudy.llm.arrays import Ragged


def is_finite(vector_expr: str) -> str:
    """Return a SQL predicate that is true for non-empty vectors with no null, infinity or NaN."""
    all_finite = (
        f"forall({vector_expr}, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )
    return f"coalesce(array_size({vector_expr}) > 0 AND {all_finite}, false)"


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length vectors without nulls to a float64 matrix."""
    return (
        Ragged.of(vectors)
        .values.astype(np.float64, copy=False)
        .reshape(len(vectors), -1)
    )


def to_list_array(matrix: np.ndarray) -> pa.Array:
    return Ragged.from_sizes(
        matrix.ravel(), np.full(len(matrix), matrix.shape[1])
    ).as_lists()

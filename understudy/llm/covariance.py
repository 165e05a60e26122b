"""Matrix-free covariance operator for a vector column. Each product is one pass over the rows.

The covariance matrix is never materialized. A task holds one block of rows and the product, whose
size is the dimension times the number of columns multiplied.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from understudy.functions.sql import aggregate, ident
from understudy.llm.arrays import Ragged
from understudy.llm.stages import materialize
from understudy.llm.tasks import arrow_schema, to_record_batch
from understudy.llm.vectors import is_finite

BLOCK_VALUES = 1 << 15
# The work per value is small, so give each task 64 MiB of values to amortize its overhead.
TASK_VALUES = 1 << 23

_BLOCK_SCHEMA = "dimension int, row_count long, block binary"


@dataclass(frozen=True)
class Covariance:
    """Materialized ``blocks`` of ``count`` vectors, with their ``mean`` and total variance."""

    blocks: DataFrame
    count: int
    mean: np.ndarray
    trace: float

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> Self:
        """Build from the finite vectors of the most common dimension, using the largest on ties."""
        finite_rows = rows.filter(is_finite(ident(column)))
        vectors = finite_rows.selectExpr(
            f"cast({ident(column)} AS array<double>) AS vector"
        )
        schema = arrow_schema(_BLOCK_SCHEMA)
        blocks = materialize(
            vectors.mapInArrow(
                lambda batches: _pack_blocks(batches, schema), _BLOCK_SCHEMA
            )
        ).rows
        dimension_counts = aggregate(blocks, ["dimension"], "sum(row_count) AS n")
        most_common = dimension_counts.orderBy(desc("n"), desc("dimension")).first()
        if most_common is None:
            return cls(blocks, 0, np.zeros(0), 0.0)
        dimension, count = most_common
        blocks = blocks.filter(f"dimension = {dimension}").select("block")
        blocks = blocks.coalesce(count * dimension // TASK_VALUES + 1)
        approx_mean = (
            _sum_over_blocks(blocks, dimension, lambda block: block.sum(0)) / count
        )

        def compute_moments(block: np.ndarray) -> np.ndarray:
            centred = block - approx_mean
            return np.append(centred.sum(0), np.square(centred).sum())

        # The second pass corrects the first pass's rounding error for data far from the origin.
        *correction, mean_square = (
            _sum_over_blocks(blocks, dimension, compute_moments) / count
        )
        return cls(
            blocks,
            count,
            approx_mean + correction,
            max(float(mean_square - np.dot(correction, correction)), 0.0),
        )

    @property
    def dimension(self) -> int:
        return len(self.mean)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Compute ``X.T @ (X @ matrix) / n``, centring the rows of ``X`` before multiplying."""
        mean = self.mean

        def multiply_block(block: np.ndarray) -> np.ndarray:
            centred = block - mean
            return (centred.T @ (centred @ matrix)).ravel()

        return (
            _sum_over_blocks(self.blocks, self.dimension, multiply_block).reshape(
                matrix.shape
            )
            / self.count
        )


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Pack vectors of equal dimension into raw matrices that later passes need not decode."""
    for batch in batches:
        vectors = Ragged.of(batch["vector"])
        for dimension in np.unique(vectors.sizes).tolist():
            values = vectors.take(np.flatnonzero(vectors.sizes == dimension)).values
            block_size = max(BLOCK_VALUES // dimension, 1) * dimension
            offsets = np.append(np.arange(0, len(values), block_size), len(values))
            blocks = {
                "dimension": np.full(len(offsets) - 1, dimension),
                "row_count": np.diff(offsets) // dimension,
                "block": Ragged(
                    values.view(np.uint8), offsets * values.itemsize
                ).as_binary(),
            }
            yield to_record_batch(blocks, schema)


def _sum_over_blocks(
    blocks: DataFrame, dimension: int, term: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the 1-D array ``term(block)`` over all blocks. Spark adds per-task sums element-wise."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matrices = (
            np.frombuffer(block.as_buffer()).reshape(-1, dimension)
            for batch in batches
            for block in batch["block"]
        )
        if np.ndim(total := sum(map(term, matrices))):
            yield pa.record_batch({"cell": np.arange(len(total)), "value": total})

    element_sums = aggregate(
        blocks.mapInArrow(sum_partition, "cell long, value double"),
        ["cell"],
        "sum(value)",
    )
    return element_sums.toArrow().sort_by("cell").column(1).to_numpy()

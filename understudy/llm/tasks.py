"""Helpers for running vectorized code over DataFrame partitions in size-bounded chunks."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from understudy.llm.arrays import Ragged
from understudy.llm.documents import TEXT_BYTES

# Keeps arrays that use eight bytes per byte of text close to the CPU cache size.
CHUNK_BYTES = 1 << 18

Columns = Mapping[str, Any]


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)


def pieces(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of whole texts, each with at most ``chunk_bytes`` beyond its first text."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy() + 1, dtype=np.int64) // chunk_bytes
    )
    bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    return (slice(start, end) for start, end in pairwise(bounds))


def map_texts(
    df: DataFrame,
    transform: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``transform`` to chunks of rows. The binary ``text`` column must not contain nulls."""
    result_schema = arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in pieces(batch["text"], chunk_bytes):
                yield to_record_batch(transform(batch[chunk]), result_schema)

    return df.mapInArrow(transform_batches, schema)


def score_text_column(score_fn: Callable[[Ragged], np.ndarray]) -> Column:
    """Score each value of the ``text`` column, treating nulls as empty strings."""

    @arrow_udf("double")
    def score_batch(texts: pa.Array) -> pa.Array:
        scores = [score_fn(Ragged.of(texts[chunk])) for chunk in pieces(texts)]
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    return score_batch(expr(TEXT_BYTES))

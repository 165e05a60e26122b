"""Test helpers for building small DataFrames of synthetic vectors."""

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from understudy.session import create_local_df

CONFLICTING_COLUMNS = (
    "row shard block vector dimension query score rank origin whitened `a.b`".split()
)


def make_invalid_vector_rows(dimension: int) -> list[tuple[int, list | None]]:
    padding = [1.0] * (dimension - 1)
    vectors = [None, [], [None, *padding], [math.nan, *padding], [*padding, -math.inf]]
    return list(enumerate(vectors, 9000))


def create_vector_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a multi-partition ``(vec_id, embedding)`` DataFrame with conflicting extra columns."""
    df = create_local_df(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))

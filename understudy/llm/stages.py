"""Intermediate tables materialized to shared storage so that they survive executor loss."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from understudy.operators.joins import get_broadcast_threshold
from understudy.session import task_count
from understudy.sources.scratch import pin_and_measure

# With a few numeric columns per row, this limits the hash table to tens of MiB.
MAX_BROADCAST_ROWS = 500_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_REQUIRE_ALL_CLUSTER_KEYS_CONF = "spark.sql.requireAllClusterKeysForCoPartition"


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized DataFrame and its row count.

    Joining a materialized table, instead of the aggregate that produced it, also lets adaptive
    query execution split skewed partitions on the other side of the join.
    """

    rows: DataFrame
    count: int

    @property
    def lookup(self) -> DataFrame:
        """The rows as a join input, broadcast if small enough. For fixed-width columns only."""
        broadcast_enabled = get_broadcast_threshold(self.rows.sparkSession) >= 0
        return (
            broadcast(self.rows)
            if broadcast_enabled and self.count <= MAX_BROADCAST_ROWS
            else self.rows
        )

    def keys(self, columns: list[str]) -> DataFrame:
        """Select fixed-width columns as a lookup, to prefilter a wide table before a shuffle."""
        return MaterializedTable(self.rows.select(columns), self.count).lookup

    def sized_alike(self, rows: DataFrame) -> DataFrame:
        """Coalesce a similarly sized DataFrame based on this table's row count."""
        return rows.coalesce(task_count(rows.sparkSession, self.count))


def materialize(
    rows: DataFrame, dense: bool = False, co_partitioned: bool = False
) -> MaterializedTable:
    """Write rows to shared scratch storage and have Spark clean up the upstream shuffle files.

    ``dense`` uses zstd compression, which is slower to write but roughly halves the size of text.
    ``co_partitioned`` avoids reshuffling join inputs already partitioned by a subset of the keys.
    """
    conf = rows.sparkSession.conf
    overrides = {_SHUFFLE_CLEANUP_CONF: "true"}
    if dense:
        overrides["spark.sql.parquet.compression.codec"] = "zstd"
    if co_partitioned:
        overrides[_REQUIRE_ALL_CLUSTER_KEYS_CONF] = "false"
    original_conf = {name: conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            conf.set(name, value)
        materialized, (count,) = pin_and_measure(rows, "count(*)")
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)
    return MaterializedTable(materialized, count)

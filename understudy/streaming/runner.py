"""Utilities for reading tables as streams and writing streaming results to an output directory."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from understudy.errors import RunRefusedError
from understudy.session import fixed_partitions
from understudy.sources.folders import Folder, without_globbing
from understudy.sources.inspection import Inspection
from understudy.sources.parquet import require_table_names
from understudy.sources.versioned import VersionedTable

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Spark config for bounded state. Partial aggregation reduces rows before the state store.
STATE_PARTITION_CONF = {_SHUFFLE_PARTITIONS_KEY: "4"}

# Flag first-seen keys by aggregating over ``_arrival``, the micro-batch timestamp.
# Unlike dropDuplicates, this pre-aggregates the rows of a hot key before the shuffle.
ARRIVAL_TIME_EXPR = "current_timestamp() AS _arrival"
IS_NEW_EXPR = "min(_arrival) = max(_arrival) AS is_new"


def read_stream(
    folder: Folder,
    pattern: str,
    schema: StructType | str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from tables matching ``pattern``.

    If ``schema`` is omitted, it is inferred from the last table that currently matches.
    """
    if schema is None:
        inspection = Inspection.of(folder, require_table_names(folder, pattern)[-1:])
        schema = inspection.require_whole().common_schema()
    reader = folder.spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # Braces turn even a literal name into a glob, which Spark requires to stream a single file.
    return reader.parquet(f"{without_globbing(folder.root)}/{{{pattern}}}")


@dataclass(frozen=True)
class StreamTarget:
    """Output directory for a streaming job's tables and checkpoints, plus its trigger interval.

    Without an ``interval`` (e.g. ``"5 minutes"``), the job processes the available files and stops.
    ``state_partitions`` defaults to the session's shuffle partition count and cannot be changed
    after a job with per-key state first starts.
    """

    path: str
    interval: str | None = None
    state_partitions: int | None = None

    def table(
        self, spark: SparkSession, name: str, keys: Sequence[str] = ()
    ) -> VersionedTable:
        return VersionedTable(spark, f"{self.path}/{name}", keys)

    def state_per_key(self, spark: SparkSession) -> dict[str, str]:
        """Return Spark config for per-key state that never expires.

        Uses RocksDB to keep state off-heap unless the session sets a state store provider.
        """
        return {
            _STATE_PROVIDER_KEY: spark.conf.get(_STATE_PROVIDER_KEY, None)
            or _ROCKSDB_PROVIDER,
            _SHUFFLE_PARTITIONS_KEY: str(
                self.state_partitions or fixed_partitions(spark)
            ),
        }

    def start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        checkpoint = f"{self.path}/_checkpoints/{name}"
        return (
            writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
        )

    def feed(
        self,
        stream_df: DataFrame,
        table: VersionedTable,
        write_batch: Callable[[DataFrame, int], None],
        settings: Mapping[str, str] | None = None,
    ) -> "StreamJob":
        """Start an update-mode query where ``write_batch`` writes one table version per batch.

        ``settings`` are Spark config overrides that apply to this query only.
        """

        def write_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
            latest_version = table.latest_version()
            if latest_version is None or latest_version < batch_id:
                write_batch(batch_df, batch_id)
            elif latest_version == batch_id:
                # A replayed batch must still be evaluated so that the state store is updated.
                batch_df.write.format("noop").mode("append").save()
            else:
                raise RunRefusedError(
                    f"table {table.name} is ahead of the stream's checkpoint"
                )

        writer = stream_df.writeStream.outputMode("update").foreachBatch(
            write_batch_idempotently
        )
        with _override_spark_conf(stream_df.sparkSession, settings or {}):
            query = self.start(writer, table.name)
        return StreamJob([query], table.read)


@dataclass(frozen=True)
class StreamJob:
    """Active streaming queries and a function that reads their current result."""

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the result."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            for query in self.queries:
                query.stop()
        return self.read()


@contextmanager
def _override_spark_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override Spark config. Queries retain the config they were started with."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

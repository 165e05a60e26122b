"""Read Parquet footers from any file system that the session can access.

Footers are read on the driver with Spark's bundled Parquet reader and the session's Hadoop
configuration. This needs no Spark job and reads a few kilobytes per file. Large file lists are first
distributed to the executors, as in Spark's parallel file listing, and the driver handles only the
files they could not read.
"""

import hashlib
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, suppress
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from understudy.errors import STEP_FAILURES, summarize_error
from understudy.session import create_local_df
from understudy.sources.folders import Folder, resolve_filesystem
from understudy.sources.parts import PartFile

FOOTERS_PER_TASK = 512

_THREADS = 16
_SPARK_SCHEMA_KEY = "org.apache.spark.sql.parquet.row.metadata"


class Footer(NamedTuple):
    """A file's row count and schema hash (``layout``), or an ``error`` if it is unreadable.

    Files with the same hash have the same schema.
    """

    row_count: int = 0
    layout: str | None = None
    error: str | None = None


def read_footers(folder: Folder, parts: Sequence[PartFile]) -> dict[str, Footer]:
    """Return the footer of each part file, keyed by file name."""
    footers = {
        part.name: Footer(error="it has no bytes") for part in parts if not part.size
    }
    if len(parts) > FOOTERS_PER_TASK:
        footers |= _read_on_executors(folder, parts)
    return footers | _read_with_hadoop(
        folder, [p.name for p in parts if p.name not in footers]
    )


def _read_with_hadoop(folder: Folder, names: Sequence[str]) -> dict[str, Footer]:
    if not names:
        return {}
    parquet = folder.spark._jvm.org.apache.parquet
    options = parquet.HadoopReadOptions.builder(folder.hadoop_settings).build()
    input_file_from_path = parquet.hadoop.util.HadoopInputFile.fromPath
    open_reader = parquet.hadoop.ParquetFileReader.open

    def read_footer(name: str) -> Footer:
        try:
            file = input_file_from_path(
                folder.hadoop_path(name), folder.hadoop_settings
            )
            with closing(open_reader(file, options)) as reader:
                metadata = reader.getFileMetaData()
                spark_schema = metadata.getKeyValueMetaData().get(_SPARK_SCHEMA_KEY)
                schema_hash = _digest(metadata.getSchema().toString(), spark_schema)
                return Footer(reader.getRecordCount(), schema_hash)
        except STEP_FAILURES as error:
            return Footer(error=summarize_error(error))

    with ThreadPoolExecutor(_THREADS) as pool:
        return dict(zip(names, pool.map(read_footer, names)))


def _read_on_executors(folder: Folder, parts: Sequence[PartFile]) -> dict[str, Footer]:
    """Read footers on the executors with PyArrow.

    PyArrow lacks the session's configuration, so failed reads are skipped rather than reported.
    """
    root = folder.root

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if footers := list(_read_with_arrow(root, batch)):
                yield pa.RecordBatch.from_pylist(footers)

    files_df = create_local_df(
        folder.spark, (part[:2] for part in parts), "name string, size bigint"
    )
    repartitioned_df = files_df.repartition(len(parts) // FOOTERS_PER_TASK + 1)
    footers_df = repartitioned_df.mapInArrow(
        read_partition, "name string, row_count bigint, layout string"
    )
    return {
        name: Footer(row_count, schema_hash)
        for name, row_count, schema_hash in footers_df.collect()
    }


def _read_with_arrow(root: str, files: pa.RecordBatch) -> Iterator[dict[str, object]]:
    try:
        filesystem, base_path = resolve_filesystem(root)
    except (OSError, pa.ArrowException):
        return
    for name, size in zip(*files.to_pydict().values()):
        with (
            suppress(OSError, pa.ArrowException),
            filesystem.open_input_file(f"{base_path}/{name}") as file,
        ):
            footer = pq.read_metadata(file)
            fields = [
                (field.name, str(field.type))
                for field in footer.schema.to_arrow_schema()
            ]
            parquet_types = [
                (column.physical_type, str(column.logical_type))
                for column in footer.schema
            ]
            spark_schema = (footer.metadata or {}).get(_SPARK_SCHEMA_KEY.encode())
            schema_hash = _digest(fields, parquet_types, spark_schema)
            if file.size() == size:
                yield {
                    "name": name,
                    "row_count": footer.num_rows,
                    "layout": schema_hash,
                }


def _digest(*values: object) -> str:
    return hashlib.sha256(repr(values).encode()).hexdigest()[:32]

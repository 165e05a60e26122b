"""Convert a folder of CSV files to Parquet tables."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from understudy.errors import STEP_FAILURES, MissingInputError, summarize_error
from understudy.session import map_concurrently, create_local_df
from understudy.sources import parquet
from understudy.sources.csv import is_multipart, read_csv
from understudy.sources.folders import Entry, Folder

log = logging.getLogger(__name__)

CSV_SUFFIX = ".csv"


class ConversionResult(NamedTuple):
    """Result of converting one file. On failure, ``error`` is set instead of the output metrics."""

    file_name: str
    status: str
    csv_bytes: int
    output_name: str | None = None
    row_count: int | None = None
    column_count: int | None = None
    parquet_bytes: int | None = None
    reduction_pct: float | None = None
    error: str | None = None


_REPORT_SCHEMA = """file_name string, status string, csv_bytes bigint, output_name string,
    row_count bigint, column_count int, parquet_bytes bigint, reduction_pct double, error string"""


def convert_folder(
    spark: SparkSession, raw_dir: str, output_dir: str, *, parse_dates: bool = True
) -> DataFrame:
    """Convert each top-level ``*.csv`` in a folder to its own table and return a per-file report.

    A failed conversion does not stop the others and leaves any existing table unchanged.
    """
    source = Folder(spark, raw_dir)
    output = Folder(spark, output_dir)
    files = list_csv_files(source)
    if not files:
        log.warning("no CSV files in %s", source.root)

    def try_convert(file: Entry) -> ConversionResult:
        try:
            return convert_file(source, file, output, parse_dates=parse_dates)
        except STEP_FAILURES as error:
            reason = summarize_error(error).replace(source.root + "/", "")
            log.warning("%s: not converted, %s", file.name, reason)
            return ConversionResult(file.name, "failed", file.size, error=reason)

    return create_local_df(
        spark, map_concurrently(spark, try_convert, files), _REPORT_SCHEMA
    )


def list_csv_files(source: Folder) -> list[Entry]:
    """List a folder's top-level CSV files. A multipart CSV reports the total size of its parts."""
    return [
        Entry(e.name, is_folder=False, size=source.size(e.name)) if e.is_folder else e
        for e in source.entries()
        if e.name.endswith(CSV_SUFFIX)
        and (not e.is_folder or is_multipart(source, e.name))
    ]


def convert_file(
    source: Folder, file: Entry, output: Folder, *, parse_dates: bool = True
) -> ConversionResult:
    """Write a CSV as a Snappy Parquet table with the same stem, overwriting any existing table."""
    if file.is_hidden:
        raise MissingInputError(
            f"Spark reads no file whose name starts with {file.name[0]!r}"
        )
    stem = file.name.removesuffix(CSV_SUFFIX)
    observation = Observation()
    df = read_csv(source.spark, source.path(file.name), parse_dates=parse_dates)
    parquet.replace_tables(
        output, {stem: df.observe(observation, expr("count(*) AS rows"))}
    )
    name = stem + parquet.SUFFIX
    parquet_bytes = sum(
        part.size for part in output.entries(name) if not part.is_hidden
    )
    return ConversionResult(
        file_name=file.name,
        status="converted",
        csv_bytes=file.size,
        output_name=name,
        row_count=observation.get["rows"],
        column_count=len(df.columns),
        parquet_bytes=parquet_bytes,
        reduction_pct=100 * (file.size - parquet_bytes) / file.size,
    )

"""Queries for inspecting the raw CSV export before conversion."""

from pyspark.sql import DataFrame, SparkSession

from understudy.operators import csv_records
from understudy.queries import tables as t


def infer_csv_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file from all values, without sampling."""
    return csv_records.infer_types(_convertible_records(spark, data_dir))


def find_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that cause a CSV file's conversion to fail, with the reason."""
    return csv_records.malformed_records(_convertible_records(spark, data_dir))


def _convertible_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records = t.load(spark, data_dir, t.RAW_RECORDS)
    return records.filter(
        "endswith(file_name, '.csv') AND NOT contains(file_name, '/')"
    )

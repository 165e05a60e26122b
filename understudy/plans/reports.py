"""Logging for end-of-job summary reports."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


def log_report(title: str, report_df: DataFrame) -> DataFrame:
    """Collect and log a small report (at most one row per table), and return a snapshot of it."""
    arrow_table = report_df.toArrow()
    for row in arrow_table.to_pylist():
        log.info(
            "%s: %s", title, ", ".join(f"{name}={value}" for name, value in row.items())
        )
    return report_df.sparkSession.createDataFrame(arrow_table, report_df.schema)

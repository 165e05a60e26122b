"""Read-only integrity checks that detect truncated or corrupt tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from understudy.session import create_local_df
from understudy.sources.folders import Folder
from understudy.sources.inspection import InspectedPart, Inspection
from understudy.sources.parquet import SUFFIX, table_names

WHOLE, DAMAGED = "whole", "damaged"

_REPORT_SCHEMA = """file_name string, status string, part_count int, empty_parts int,
    broken_parts int, readable_rows bigint, row_count bigint, error string"""


def audit_parts(
    folder: Folder, pattern: str = "*" + SUFFIX, *, decode: bool = True
) -> DataFrame:
    """Report the part file integrity and readable row count of each table.

    ``empty_parts`` counts zero-byte files, as left by an interrupted copy, and ``broken_parts``
    counts other unreadable files. A valid part file with no rows is not damaged, but a table with
    no part files is. A damaged table has a null ``row_count``, and its ``error`` names the first
    unreadable part file.

    By default, every column is fully decoded. With ``decode=False`` only footers are read, which
    still detects truncated files at a cost of a few kilobytes per file.
    """
    inspection = Inspection.of(folder, table_names(folder, pattern))
    if decode:
        inspection = inspection.decoded()
    errors = inspection.damaged()
    row_counts = inspection.row_counts()

    def build_report_row(name: str, parts: Sequence[InspectedPart]) -> tuple:
        num_empty = sum(not part.file.size for part in parts)
        counts = (
            len(parts),
            num_empty,
            sum(bool(part.error) for part in parts) - num_empty,
            row_counts[name],
        )
        if name in errors:
            return name, DAMAGED, *counts, None, errors[name]
        return name, WHOLE, *counts, row_counts[name], None

    report_rows = (
        build_report_row(name, parts) for name, parts in inspection.tables.items()
    )
    return create_local_df(folder.spark, report_rows, _REPORT_SCHEMA)

"""Read selected columns from a dataset's stored batches, regardless of which tool wrote them."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame

from understudy.functions.sql import (
    ident,
    literal,
    union_with_aligned_types,
    with_columns,
)
from understudy.operators.calendar import Dated
from understudy.session import create_local_df
from understudy.settings import Dataset
from understudy.sources.inspection import Inspection
from understudy.sources.parts import source_table_expr
from understudy.sources.progress import Progress

# Sentinel table name for a dataset's archive; real table names cannot contain a slash.
ARCHIVE = "/archive"


@dataclass(frozen=True)
class StoredBatches:
    """A set of inspected ``tables`` from a dataset and, optionally, its ``archive``.

    Files are scanned in groups that share a schema for the requested columns. A type conflict,
    such as string in one file and timestamp in another, only fails jobs that need a single type.
    """

    dataset: Dataset
    tables: Inspection
    archive: DataFrame | None = None

    def __bool__(self) -> bool:
        return bool(self.tables.tables) or self.archive is not None

    def require_whole(self) -> Self:
        return replace(self, tables=self.tables.require_whole())

    def with_column(self, column: str) -> Self:
        """Filter the tables and archive to those that contain ``column``."""
        in_archive = self.archive is not None and column in self.archive.columns
        archive_df = self.archive if in_archive else None
        return replace(self, tables=self.tables.with_column(column), archive=archive_df)

    def select(self, *columns: str) -> DataFrame:
        """Select columns from all rows, using null if missing and string if types conflict.

        ``file_name`` and ``_table`` can also be selected; ``_table`` is ``ARCHIVE`` for all
        archived rows. Leading columns are filled in for files that lack them.
        """
        requested_leading = set(leading_columns(self.dataset)) & set(columns)
        scan_columns = (
            {*columns, self.dataset.date_column} if requested_leading else columns
        )

        def project_columns(df: DataFrame) -> DataFrame:
            if requested_leading:
                df = with_leading_columns(self.dataset, df, df.columns)
            missing_columns = {
                name: "NULL" for name in columns if name not in df.columns
            }
            return with_columns(df, **missing_columns).select(*map(ident, columns))

        return union_with_aligned_types(map(project_columns, self._scans(scan_columns)))

    def days(self) -> DataFrame:
        """Return each row's ``file_name`` and ``day``, parsed using its file's column type.

        ``is_unreadable`` flags non-null values that cannot be parsed as a date.
        """
        column = self.dataset.date_column

        def parse_dates(df: DataFrame) -> DataFrame:
            if column not in df.columns:
                df = with_columns(df, **{column: "NULL"})
            day_expr = Dated(df, column).day
            is_unreadable = (
                f"{day_expr} IS NULL AND {ident(column)} IS NOT NULL AS is_unreadable"
            )
            return df.selectExpr("file_name", f"{day_expr} AS day", is_unreadable)

        return union_with_aligned_types(map(parse_dates, self._scans([column])))

    def progress(self) -> Progress:
        """Infer the dataset's generation progress from the stored rows."""
        if not self:
            return Progress()
        return Progress.of_rows(
            self.dataset, self.select(*leading_columns(self.dataset))
        )

    def _scans(self, columns: Collection[str]) -> Iterator[DataFrame]:
        folder = self.tables.folder
        scans = self.tables.scans(columns)
        for df in scans:
            yield with_columns(
                df,
                file_name=source_table_expr(folder),
                _table=source_table_expr(folder),
            )
        if self.archive is not None:
            yield with_columns(self.archive, _table=literal(ARCHIVE))
        elif not scans:
            yield create_local_df(folder.spark, [], "file_name string, _table string")


def leading_columns(dataset: Dataset) -> dict[str, str]:
    """Return the names and types of the metadata columns that start every stored row."""
    batch_type = "date" if dataset.date_column else "int"
    return {
        "row_id": "bigint",
        dataset.batch_column: batch_type,
        "run_ts": "timestamp_ntz",
    }


def with_leading_columns(
    dataset: Dataset, df: DataFrame, common_columns: Collection[str]
) -> DataFrame:
    """Apply defaults to leading columns not in ``common_columns``, and cast any stored as strings.

    A missing batch date defaults to the date in the row's date column.
    """
    defaults = {"batch_no": "0"}
    if dataset.date_column in df.columns:
        defaults["batch_date"] = Dated(df, dataset.date_column).day
    dtypes, column_exprs = dict(df.dtypes), {}
    for name, target_type in leading_columns(dataset).items():
        default = defaults.get(name, f"cast(NULL AS {target_type})")
        value_expr = (
            f"try_cast({name} AS {target_type})"
            if dtypes.get(name) == "string"
            else name
        )
        if name not in dtypes:
            column_exprs[name] = default
        elif name not in common_columns:
            column_exprs[name] = f"coalesce({value_expr}, {default})"
        elif value_expr != name:
            column_exprs[name] = value_expr
    return with_columns(df, **column_exprs)

"""The output folder that stores synthetic batches.

::

    orders_synthetic_20240815.parquet       one day of a dated dataset
    payments_synthetic_run000410.parquet    one run of an undated dataset
    orders_bootstrap.parquet                multiple batches, backfilled or compacted
    _progress/orders.json                   updated in the same commit as the tables
    _verified/, _keys/                      parent tables verified as intact, and their key pools

Stored rows start with ``row_id``, ``batch_date`` or ``batch_no``, and ``run_ts``.
"""

import json
from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import date
from fnmatch import fnmatchcase
from functools import reduce
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from understudy.errors import MissingInputError, RunRefusedError
from understudy.functions.sql import literal, with_columns
from understudy.session import map_concurrently_to_dict
from understudy.settings import Dataset
from understudy.sources import parquet
from understudy.sources.changes import FolderTransaction, recover_pending_commit
from understudy.sources.folders import Folder
from understudy.sources.inspection import Inspection
from understudy.sources.parts import Listing, list_parts, scan_tables, source_table_expr
from understudy.sources.progress import Progress, Run
from understudy.sources.stored import ARCHIVE, StoredBatches, with_leading_columns

COMPACTED_SUFFIX = "bootstrap.parquet"
# Compaction adds these columns to record the source of each row.
PROVENANCE_COLUMNS = ("row_no", "source_file")


def compacted_name(dataset: Dataset) -> str:
    return f"{dataset.name}_{COMPACTED_SUFFIX}"


def uncompacted_pattern(dataset: Dataset) -> str:
    """Return the glob pattern for the dataset's uncompacted tables."""
    return f"{dataset.name}_synthetic_*{parquet.SUFFIX}"


def is_dataset_table(dataset: Dataset, name: str) -> bool:
    return name == compacted_name(dataset) or fnmatchcase(
        name, uncompacted_pattern(dataset)
    )


def batch_name(dataset: Dataset, batch: date | int) -> str:
    label = f"{batch:%Y%m%d}" if isinstance(batch, date) else f"run{batch:06d}"
    return f"{dataset.name}_synthetic_{label}{parquet.SUFFIX}"


def stage_record(txn: FolderTransaction, name: str, record: Mapping[str, Any]) -> None:
    """Stage a JSON record of dataset progress or job metadata in a transaction."""
    txn.publish_text(_record_path(name), json.dumps(record, indent=2, default=str))


class OutputFolder:
    """Stored batches and their progress records. Only one application may write at a time.

    Externally generated output can be used in place, without copying. ``archives`` maps each
    dataset to the path of a read-only table of earlier batches. ``extra_tables`` lists tables in
    the folder that belong to a dataset but do not follow its naming convention.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        *,
        archives: Mapping[str, str] | None = None,
        extra_tables: Mapping[str, Collection[str]] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._archives = dict(archives or {})
        self._archive_rows: dict[str, DataFrame] = {}
        self._owners = {
            name: dataset
            for dataset, names in (extra_tables or {}).items()
            for name in names
        }

    def table_names(self, dataset: Dataset) -> list[str]:
        """List the dataset's compacted and uncompacted tables in code point order."""

        def belongs_to_dataset(name: str) -> bool:
            if name in self._owners:
                return self._owners[name] == dataset.name
            return is_dataset_table(dataset, name)

        return list(filter(belongs_to_dataset, parquet.table_names(self.folder, "*")))

    def inspect(self, dataset: Dataset) -> StoredBatches:
        """Inspect all of a dataset's batches, including corrupt ones, for column-level reads."""
        inspection = Inspection.of(self.folder, self.table_names(dataset))
        return StoredBatches(dataset, inspection, self.read_archive(dataset))

    def read(self, dataset: Dataset) -> DataFrame | None:
        """Return all stored rows with their table's ``file_name``, or None if nothing is stored."""
        stored = self.inspect(dataset)
        dfs = [] if stored.archive is None else [stored.archive]
        if stored.tables.tables:
            df = self.scan(dataset, stored.tables)
            dfs.append(with_columns(df, file_name=source_table_expr(self.folder)))
        if not dfs:
            return None
        return reduce(_union_of_columns, dfs).drop(*PROVENANCE_COLUMNS)

    def require(self, dataset: Dataset) -> DataFrame:
        """Like :meth:`read`, but raise ``MissingInputError`` if nothing is stored."""
        stored_df = self.read(dataset)
        if stored_df is None:
            raise MissingInputError(
                f"{self.folder.root} holds no batch of {dataset.name}"
            )
        return stored_df

    def scan(
        self,
        dataset: Dataset,
        inspection: Inspection,
        parts: Sequence[str] | None = None,
    ) -> DataFrame:
        """Read tables, or selected ``parts``, with a merged schema and the leading columns."""
        schema = inspection.require_whole().merged_schema()
        df = scan_tables(self.folder, parts or list(inspection.tables), schema)
        common_columns = set(schema.names).intersection(
            *(s.names for s in inspection.schemas().values())
        )
        return with_leading_columns(dataset, df, common_columns)

    def read_archive(self, dataset: Dataset) -> DataFrame | None:
        """Return the dataset's archive with a ``file_name`` column, or None if it has none."""
        if dataset.name in self._archives and dataset.name not in self._archive_rows:
            path = self._archives[dataset.name]
            df = parquet.read_table(self.spark, path)
            if "file_name" not in df.columns:
                df = with_columns(
                    df, file_name=literal(path.rstrip("/").split("/")[-1])
                )
            self._archive_rows[dataset.name] = with_leading_columns(
                dataset, df, df.columns
            )
        return self._archive_rows.get(dataset.name)

    def archive_listing(self, dataset: Dataset) -> Listing:
        """List the dataset's archive files, if any, under the ``ARCHIVE`` key."""
        if dataset.name not in self._archives:
            return {}
        parent, _, name = Folder(
            self.spark, self._archives[dataset.name]
        ).root.rpartition("/")
        return {ARCHIVE: list_parts(Folder(self.spark, f"{parent}/"), [name])[name]}

    def holds_day(self, dataset: Dataset, day: date) -> bool:
        """Return whether a batch exists for the day, even if it is empty or compacted."""
        if self.folder.exists(batch_name(dataset, day)):
            return True
        dates_df = self.inspect(dataset).require_whole().select("batch_date")
        return not dates_df.filter(f"batch_date = {literal(day)}").isEmpty()

    def progress(self, dataset: Dataset) -> Progress:
        """Return the recorded progress, or infer it from stored rows if there is no record."""
        return (
            self.recorded_progress(dataset)
            or self.inspect(dataset).require_whole().progress()
        )

    def progress_of_all(self, datasets: Iterable[Dataset]) -> dict[str, Progress]:
        progress_by_dataset = map_concurrently_to_dict(
            self.spark, self.progress, datasets
        )
        return {
            dataset.name: progress for dataset, progress in progress_by_dataset.items()
        }

    def recorded_progress(self, dataset: Dataset) -> Progress | None:
        record = self.read_record(dataset.name)
        return record and Progress.from_record(record)

    def read_record(self, name: str) -> dict[str, Any] | None:
        path = _record_path(name)
        return (
            json.loads(self.folder.read_text(path))
            if self.folder.exists(path)
            else None
        )

    def write_record(self, name: str, record: Mapping[str, Any]) -> None:
        self._commit(FolderTransaction(self.folder), name, record)

    def recover(self) -> None:
        """Complete an interrupted job's pending commit. Writers call this before any read."""
        recover_pending_commit(self.folder)

    def store_run(
        self,
        dataset: Dataset,
        name: str,
        df: DataFrame,
        run: Run,
        old_progress: Progress,
        new_progress: Progress,
    ) -> None:
        """Write a run as one table, overwriting any stored rows in its date range."""
        txn = FolderTransaction(self.folder)
        replace_where = "false"
        if (
            run.first_day
            and old_progress.newest_day
            and run.first_day <= old_progress.newest_day
        ):
            replace_where = f"batch_date BETWEEN {literal(run.first_day)} AND {literal(run.last_day)}"
            other_tables = [
                table for table in self.table_names(dataset) if table != name
            ]
            self._withdraw_rows(txn, dataset, other_tables, replace_where)
        if self.folder.exists(name):
            existing_df = self.scan(dataset, Inspection.of(self.folder, [name]))
            df = _union_of_columns(
                df, existing_df.filter(f"({replace_where}) IS NOT TRUE")
            )
        parquet.write_table(df, txn.staging_path(name))
        txn.publish(name)
        self._commit(txn, dataset.name, new_progress.to_record())

    def store_new_days(
        self,
        dataset: Dataset,
        df: DataFrame,
        days: Collection[date],
        new_progress: Progress,
    ) -> None:
        """Write non-empty batches for missing days in a single job, one table per day."""
        txn = FolderTransaction(self.folder)
        df = with_columns(df, named_for="batch_date")
        for day in days:
            if self.folder.exists(name := batch_name(dataset, day)):
                misnamed_df = self.scan(dataset, Inspection.of(self.folder, [name]))
                df = _union_of_columns(
                    df, with_columns(misnamed_df, named_for=literal(day))
                )
        parquet.write_table(df, txn.staging_path("days"), partition_by="named_for")
        for day in days:
            txn.publish(f"days/named_for={day}", batch_name(dataset, day))
        self._commit(txn, dataset.name, new_progress.to_record())

    def _withdraw_rows(
        self,
        txn: FolderTransaction,
        dataset: Dataset,
        tables: Sequence[str],
        condition: str,
    ) -> None:
        """Delete matching rows, rewriting only affected parts to avoid copying a large table."""
        if dataset.name in self._archives and self.read_archive(dataset).filter(
            condition
        ).take(1):
            raise RunRefusedError(
                f"{dataset.name}: cannot replace a day of the read-only archive"
            )
        if not tables:
            return
        inspection = Inspection.of(self.folder, tables)
        matched_df = self.scan(dataset, inspection).filter(condition)
        urls = matched_df.select("_metadata.file_path").distinct().collect()
        paths = sorted(self.folder.name_of(url) for (url,) in urls)
        for table, table_paths in groupby(paths, lambda path: path.split("/")[0]):
            parts = list(table_paths)
            df = self.scan(dataset, inspection.only([table]), parts)
            retained_df = df.filter(f"({condition}) IS NOT TRUE")
            parquet.write_table(retained_df, txn.staging_path(table))
            if parts == [table]:
                txn.publish(table)
                continue
            for part in parts:
                txn.retire(part)
            txn.publish_parts(table, table)

    def _commit(
        self, txn: FolderTransaction, name: str, record: Mapping[str, Any]
    ) -> None:
        stage_record(txn, name, record)
        txn.commit()


def _record_path(name: str) -> str:
    return f"_progress/{name}.json"


def _union_of_columns(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)

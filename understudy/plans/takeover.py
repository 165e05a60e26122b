"""Migrate output from another tool or an older version so that generation can resume from it.

Legacy folders may have schema drift: a column can be an ISO string in one file and a timestamp in
another. They may also lack the leading metadata columns and a progress record. Each file is
validated against its own schema, then copied to a new folder with a single schema per dataset.
"""

import logging
import re
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from understudy.errors import MissingInputError, RunRefusedError
from understudy.functions.dates import is_timestamp_ntz_string, parse_timestamp_ntz
from understudy.functions.sql import (
    ident,
    literal,
    union_all,
    union_with_aligned_types,
    with_columns,
)
from understudy.operators.calendar import Dated
from understudy.operators.integrity import count_orphans_by
from understudy.operators.joins import lookup_join
from understudy.plans.validation import validate_file_dates
from understudy.session import (
    map_concurrently_to_dict,
    map_concurrently,
    run_concurrently,
    create_local_df,
)
from understudy.settings import Catalog, Dataset
from understudy.sources.changes import FolderTransaction
from understudy.sources.inspection import Inspection
from understudy.sources.output import OutputFolder, is_dataset_table, stage_record
from understudy.sources.parquet import SUFFIX, read_table, write_table
from understudy.sources.parts import FILE_KEY, source_table_expr
from understudy.sources.progress import Progress
from understudy.sources.stored import StoredBatches, leading_columns

log = logging.getLogger(__name__)

_FILE_DATE_PATTERN = re.compile(rf"_([0-9]{{8}}){re.escape(SUFFIX)}\Z")
_TIME_TYPES = {"date", "timestamp", "timestamp_ntz"}
_REPORT_SCHEMA = """dataset string, file_name string, stored_as string, row_count bigint,
    first_time timestamp_ntz, last_time timestamp_ntz, verdict string, orphan_keys bigint,
    next_batch_date date, error string"""


def take_over(
    source: OutputFolder, target: OutputFolder, catalog: Catalog
) -> DataFrame:
    """Copy all batches from ``source`` to ``target``, normalize timestamps and record progress.

    Returns a report with one row per table. ``stored_as`` is the original type of the date column,
    and ``verdict`` indicates whether the file name matches the earliest date. ``orphan_keys``
    counts distinct foreign keys missing from all readable parent tables. ``next_batch_date`` is
    where generation resumes: the day after the latest date in the dataset's file names, or after
    its latest timestamp if no file name contains a date.

    Tables that are corrupt or contain unparseable timestamps are skipped and reported with an
    ``error``, without affecting the others. The source is never modified. The target must not
    contain any batches yet, and all tables are committed to it atomically.
    """
    if not source.folder.exists():
        raise MissingInputError(f"{source.folder.root} does not exist")
    target.recover()
    if any(
        target.table_names(dataset) or target.recorded_progress(dataset)
        for dataset in catalog
    ):
        raise RunRefusedError(f"{target.folder.root} already holds batches")
    spark = source.spark
    imports = map_concurrently_to_dict(
        spark, lambda name: _DatasetImport.of(source, catalog[name]), catalog.names
    )
    non_empty_imports = [
        dataset_import
        for dataset_import in imports.values()
        if dataset_import.tables.tables
    ]
    transaction = FolderTransaction(target.folder)

    def import_dataset(dataset_import: _DatasetImport) -> list[tuple]:
        orphan_counts, _ = run_concurrently(
            spark,
            lambda: _count_orphan_keys(dataset_import, imports),
            lambda: _stage_tables(dataset_import, transaction),
        )
        return [
            dataset_import.line(name, orphan_counts)
            for name in dataset_import.tables.tables
        ]

    report_rows = [
        row
        for rows in map_concurrently(spark, import_dataset, non_empty_imports)
        for row in rows
    ]
    transaction.commit()
    return create_local_df(spark, report_rows, _REPORT_SCHEMA)


class _TableStats(NamedTuple):
    """Statistics computed from a table's rows. Counts are keyed by string column name."""

    first_time: datetime | None = None
    last_time: datetime | None = None
    passed: bool = False
    texts: Mapping[str, int] = {}
    times: Mapping[str, int] = {}
    zoneless_times: Mapping[str, int] = {}


@dataclass(frozen=True)
class _DatasetImport:
    """A dataset's source tables, target timestamp types and skipped tables."""

    dataset: Dataset
    tables: Inspection
    figures: Mapping[str, _TableStats]
    time_types: Mapping[str, str]
    left_out: Mapping[str, str]

    @classmethod
    def of(cls, source: OutputFolder, dataset: Dataset) -> Self:
        tables = source.inspect(dataset).tables.decoded()
        table_stats = _compute_table_stats(dataset, tables.whole())
        skipped = tables.damaged()
        time_types = _resolve_time_types(
            dataset, _stored_types(tables.whole()), table_stats.values()
        )
        for name, stats in table_stats.items():
            for column in sorted(stats.texts.keys() & time_types):
                if invalid_count := stats.texts[column] - stats.times[column]:
                    skipped.setdefault(
                        name, f"{invalid_count} values of {column} are no ISO time"
                    )
        for name, reason in skipped.items():
            log.warning("%s: left out, %s", name, reason)
        return cls(dataset, tables, table_stats, time_types, skipped)

    @cached_property
    def last_day(self) -> date | None:
        if not self.dataset.date_column:
            return None
        latest_file_date = max(
            filter(None, map(_parse_file_date, self.tables.tables)), default=None
        )
        last_dates = [
            stats.last_time.date() for stats in self.figures.values() if stats.last_time
        ]
        return latest_file_date or max(last_dates, default=None)

    def keys(self, column: str) -> DataFrame:
        return StoredBatches(self.dataset, self.tables.whole()).select(
            "file_name", column
        )

    def line(self, name: str, orphan_counts: Counter[str]) -> tuple:
        table = self.tables.only([name])
        stats = self.figures.get(name, _TableStats())
        types = _stored_types(table).get(self.dataset.date_column, ())
        stored_as = " and ".join(
            sorted({"text" if t == "string" else "timestamp" for t in types})
        )
        verdict = self.dataset.date_column and ("pass" if stats.passed else "fail")
        is_readable = not table.damaged()
        last_day = self.last_day
        return (
            self.dataset.name,
            name,
            stored_as or None,
            table.row_counts()[name] if is_readable else None,
            stats.first_time,
            stats.last_time,
            "error" if name in self.left_out else verdict,
            orphan_counts[name] if is_readable and self.dataset.dependencies else None,
            last_day and last_day + timedelta(days=1),
            self.left_out.get(name),
        )


def _stored_types(tables: Inspection) -> dict[str, set[str]]:
    """Return the data types found for each column across all files."""
    types: dict[str, set[str]] = {}
    for schema in tables.schemas().values():
        for field in schema:
            types.setdefault(field.name, set()).add(field.dataType.simpleString())
    return types


def _compute_table_stats(
    dataset: Dataset, tables: Inspection
) -> dict[str, _TableStats]:
    """Compute statistics for each non-empty table in one pass over its date and string columns."""
    string_columns = [
        name for name, types in _stored_types(tables).items() if "string" in types
    ]
    predicates = {
        "texts": lambda value, _: f"{value} IS NOT NULL",
        "times": lambda value, data_type: f"{parse_timestamp_ntz(value, data_type)} IS NOT NULL",
        "zoneless_times": lambda value, _: is_timestamp_ntz_string(value),
    }

    def evaluate_predicates(df: DataFrame) -> DataFrame:
        types = {field.name: field.dataType for field in df.schema}
        time_expr = "cast(NULL AS timestamp_ntz)"
        if dataset.date_column in types:
            time_expr = parse_timestamp_ntz(
                ident(dataset.date_column), types[dataset.date_column]
            )
        flag_exprs = [
            f"{predicate(ident(name), types[name]) if (name, 'string') in df.dtypes else 'false'} "
            f"AS {metric}_{index}"
            for metric, predicate in predicates.items()
            for index, name in enumerate(string_columns)
        ]
        file_name_expr = f"{source_table_expr(tables.folder)} AS file_name"
        return df.selectExpr(file_name_expr, f"{time_expr} AS time", *flag_exprs)

    scans = tables.scans([dataset.date_column, *string_columns])
    if not scans:
        return {}
    count_exprs = (
        f"array({', '.join(f'count_if({metric}_{index})' for index in range(len(string_columns)))}) AS {metric}"
        for metric in predicates
    )
    dated_table = Dated(union_all(map(evaluate_predicates, scans)), "time")
    stats_df = validate_file_dates(
        dated_table, "min(time) AS first_time", "max(time) AS last_time", *count_exprs
    )
    return {
        row.file_name: _TableStats(
            row.first_time,
            row.last_time,
            row.passed,
            *(dict(zip(string_columns, row[k])) for k in predicates),
        )
        for row in stats_df.collect()
    }


def _resolve_time_types(
    dataset: Dataset,
    stored_types: Mapping[str, set[str]],
    table_stats: Iterable[_TableStats],
) -> dict[str, str]:
    """Return the target type for each temporal column stored as strings or with mixed types.

    A string column is treated as temporal if the settings declare it so, another file stores it
    as a date or timestamp, or all of its values are ISO timestamps without a time zone.
    """
    string_counts, ntz_counts = Counter(), Counter()
    for stats in table_stats:
        string_counts.update(stats.texts)
        ntz_counts.update(stats.zoneless_times)
    declared_columns = {dataset.date_column, *dataset.time_sequence}
    target_types = {}
    for name, types in stored_types.items():
        is_temporal = (
            name in declared_columns
            or types & _TIME_TYPES
            or 0 < string_counts[name] == ntz_counts[name]
        )
        is_resolved = (
            len(types) == 1
            and "string" not in types
            or name in leading_columns(dataset)
        )
        if (
            is_temporal
            and not is_resolved
            and types <= {"string", "void", *_TIME_TYPES}
        ):
            target_types[name] = (
                "timestamp" if types & _TIME_TYPES == {"timestamp"} else "timestamp_ntz"
            )
    return target_types


def _count_orphan_keys(
    dataset_import: _DatasetImport, imports: Mapping[str, _DatasetImport]
) -> Counter[str]:
    """Count the distinct orphaned foreign key values in each table."""
    orphan_counts = Counter()
    for dependency in dataset_import.dataset.dependencies:
        child_df = dataset_import.keys(dependency.foreign_key)
        parent_df = imports[dependency.dataset].keys(dependency.reference_key)
        counts_df = count_orphans_by(
            child_df,
            dependency.foreign_key,
            parent_df,
            dependency.reference_key,
            "file_name",
        )
        orphan_counts.update(dict(counts_df.collect()))
    return orphan_counts


def _stage_tables(
    dataset_import: _DatasetImport, transaction: FolderTransaction
) -> None:
    """Write a dataset's tables in one job without a shuffle, and add them to the transaction."""
    dataset = dataset_import.dataset
    last_day = dataset_import.last_day
    tables = dataset_import.tables.only(
        n for n in dataset_import.tables.tables if n not in dataset_import.left_out
    )
    progress = Progress()
    if tables.tables:
        df = _union_tables(dataset_import, tables)
        write_table(df, transaction.staging_path(dataset.name), partition_by="table_no")
        for table_no, (name, row_count) in enumerate(tables.row_counts().items()):
            partition_path = f"{dataset.name}/table_no={table_no}"
            if not row_count:
                write_table(
                    df.drop("table_no").limit(0),
                    transaction.staging_path(partition_path),
                )
            transaction.publish(partition_path, _canonical_table_name(dataset, name))
        staged_df = read_table(
            df.sparkSession, transaction.staging_path(dataset.name), df.schema
        )
        progress = Progress.of_rows(dataset, staged_df)
    if last_day:
        newest_day = max(last_day, progress.newest_day or last_day)
        progress = replace(progress, last_batch_date=last_day, newest_day=newest_day)
    stage_record(transaction, dataset.name, progress.to_record())


def _union_tables(dataset_import: _DatasetImport, tables: Inspection) -> DataFrame:
    """Union the tables into one schema, adding the leading metadata columns and ``table_no``.

    Existing metadata values are preserved. Missing row IDs continue from the highest existing ID
    in file order, using row counts from the Parquet footers. A missing batch date defaults to the
    date in the file name, then to the row's own date.
    """
    dataset = dataset_import.dataset
    metadata_columns = leading_columns(dataset_import.dataset)

    def normalize_schema(df: DataFrame) -> DataFrame:
        cast_exprs = {
            name: f"try_cast({ident(name) if name in df.columns else 'NULL'} AS {data_type})"
            for name, data_type in {
                **dataset_import.time_types,
                **metadata_columns,
            }.items()
        }
        indexed_df = df.selectExpr("*", FILE_KEY, "_metadata.row_index AS _row_index")
        return with_columns(indexed_df, **cast_exprs)

    df = union_with_aligned_types(map(normalize_schema, tables.scans()))
    last_id, last_batch = df.selectExpr(
        "max(row_id)", f"max({dataset.batch_column})"
    ).first()
    parts = [
        (
            part,
            table_no,
            (
                _parse_file_date(name)
                if dataset.date_column
                else (last_batch or 0) + table_no + 1
            ),
        )
        for table_no, (name, table_parts) in enumerate(tables.tables.items())
        for part in table_parts
    ]
    first_ids = accumulate(
        (part.row_count for part, *_ in parts), initial=(last_id or 0) + 1
    )
    files_df = create_local_df(
        df.sparkSession,
        [
            (part.file.key, *metadata, first_id)
            for (part, *metadata), first_id in zip(parts, first_ids)
        ],
        f"_file bigint, table_no int, _batch {metadata_columns[dataset.batch_column]}, _first_id bigint",
    )
    batch_exprs = [dataset.batch_column, "_batch"]
    if dataset.date_column in df.columns:
        # Cap at the last batch date so that no row is assigned to a batch not yet generated.
        day = Dated(df, dataset.date_column).day
        last_day = literal(dataset_import.last_day)
        batch_exprs.append(f"if({day} > {last_day}, {last_day}, {day})")
    data_columns = df.drop("_file", "_row_index", *metadata_columns).columns
    return lookup_join(df, files_df, ["_file"]).selectExpr(
        "coalesce(row_id, _first_id + _row_index) AS row_id",
        f"coalesce({', '.join(batch_exprs)}) AS {dataset.batch_column}",
        "run_ts",
        *map(ident, data_columns),
        "table_no",
    )


def _parse_file_date(name: str) -> date | None:
    if match := _FILE_DATE_PATTERN.search(name):
        with suppress(ValueError):
            return date.fromisoformat(match[1])
    return None


def _canonical_table_name(dataset: Dataset, name: str) -> str:
    """Return a table name that downstream jobs will recognize as belonging to the dataset."""
    if is_dataset_table(dataset, name):
        return name
    return f"{dataset.name}_synthetic_from_{name}" + (
        "" if name.endswith(SUFFIX) else f"_{SUFFIX}"
    )

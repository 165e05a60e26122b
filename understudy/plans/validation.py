"""Read-only validation of an output folder."""

import logging
from collections.abc import Callable, Collection, Iterator, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from understudy.errors import STEP_FAILURES, MissingInputError, summarize_error
from understudy.functions.sql import aggregate, ident, literal, union_all, with_columns
from understudy.operators.calendar import Dated
from understudy.operators.columns import Family
from understudy.operators.integrity import (
    check_foreign_key,
    check_unique,
    flag_unknown_keys,
)
from understudy.plans.batches import StoredRun
from understudy.plans.reports import log_report
from understudy.session import (
    map_concurrently_to_dict,
    map_concurrently,
    run_concurrently,
    create_local_df,
)
from understudy.settings import RECENT, Catalog, Dataset, Dependency
from understudy.sources.inspection import Inspection
from understudy.sources.output import COMPACTED_SUFFIX, OutputFolder
from understudy.sources.parquet import SUFFIX, inventory_from_inspection, table_names
from understudy.sources.progress import progress_table
from understudy.sources.stored import StoredBatches

log = logging.getLogger(__name__)

_FAILING_VERDICTS = ("fail", "error")
_VERDICT = "if(passed, 'pass', 'fail')"
# SQL expressions for the measure and verdict of each foreign key check.
_LINK_VERDICTS = {
    "orphans": f"double(orphan_keys), {_VERDICT}",
    "fanout": "fanout, 'info'",
    "coverage": "coverage_pct, coverage",
}
_CHECK_SCHEMA = """dataset string, check_name string, subject string, measure double,
    verdict string, row_count bigint, has_date_column boolean, first_date date, last_date date,
    parent_rows bigint, key_count bigint, parent_keys bigint, shared_keys bigint, error string"""
_AUDIT_SCHEMA = """dataset string, batch_no int, batch_date date, row_count bigint,
    off_day_rows bigint, orphan_rows bigint"""


@dataclass(frozen=True)
class ValidationReport:
    """Results of validating an output folder.

    ``checks`` has one verdict per check and subject, and ``passed`` is true if none is ``fail`` or
    ``error``. ``files`` lists the rows, columns and size of each table. ``progress`` lists the
    last date, batch count and last run of each readable dataset.
    """

    checks: DataFrame
    passed: bool
    files: DataFrame
    progress: DataFrame


class _CheckResult(NamedTuple):
    """A check's verdict and supporting metrics. Metrics that do not apply are null."""

    dataset: str | None
    check_name: str
    subject: str
    measure: float | None
    verdict: str
    row_count: int | None = None
    has_date_column: bool | None = None
    first_date: date | None = None
    last_date: date | None = None
    parent_rows: int | None = None
    key_count: int | None = None
    parent_keys: int | None = None
    shared_keys: int | None = None
    error: str | None = None


@dataclass(frozen=True)
class _Check:
    """A validation query with a small result whose columns match ``_CheckResult`` fields.

    If the query fails, each check in ``names`` gets an error result for ``subject``.
    """

    dataset: Dataset
    names: tuple[str, ...]
    subject: str
    plan: Callable[[], DataFrame]

    def findings(self) -> list[_CheckResult]:
        try:
            return [
                _CheckResult(self.dataset.name, **row.asDict())
                for row in self.plan().collect()
            ]
        except STEP_FAILURES as error:
            reason = summarize_error(error)
            return [
                _error_result(self.dataset, name, self.subject, reason)
                for name in self.names
            ]


def validate(
    output: OutputFolder, catalog: Catalog, expected: Collection[str] = ()
) -> ValidationReport:
    """Validate the files, batch dates, foreign keys, postal coverage and IDs of stored datasets.

    Both compacted and uncompacted tables are checked. Each check reads only the columns it needs,
    using each file's own schema, so dates may be strings in one file and timestamps in another.
    Parent and ``expected`` datasets without batches are treated as empty, and ``expected`` datasets
    are still checked. Validation fails if the folder is missing or has no batches. A table with an
    empty or unreadable part file, or a check that cannot run, gets an ``error`` verdict without
    affecting the others. Each verdict is reported with its supporting dates and counts.
    """
    spark, folder = output.spark, output.folder
    tables_by_dataset = {
        dataset.name: output.table_names(dataset) for dataset in catalog
    }
    inspection = Inspection.of(
        folder, sorted(set(table_names(folder)).union(*tables_by_dataset.values()))
    )
    tables = dict(inspection.tables)
    results = []
    progress = {}

    def load_readable_batches(name: str) -> StoredBatches:
        dataset, archive = catalog[name], None
        dataset_tables = inspection.only(tables_by_dataset[name])
        try:
            dataset_tables = dataset_tables.decoded(_checked_columns(catalog, dataset))
            archive = output.read_archive(dataset)
        except STEP_FAILURES as error:
            results.append(
                _error_result(dataset, "file_rows", name, summarize_error(error))
            )
        tables.update(dataset_tables.tables)
        results.extend(
            [
                _error_result(dataset, "file_rows", *table)
                for table in dataset_tables.damaged().items()
            ]
        )
        return StoredBatches(dataset, dataset_tables.whole(), archive)

    def collect_progress(batches: StoredBatches) -> list[_CheckResult]:
        dataset = batches.dataset
        try:
            progress[dataset.name] = (
                output.recorded_progress(dataset) or batches.progress()
            )
        except STEP_FAILURES as error:
            return [
                _error_result(dataset, "progress", dataset.name, summarize_error(error))
            ]
        return []

    stored = map_concurrently_to_dict(spark, load_readable_batches, catalog.names)
    datasets = [
        dataset
        for dataset in catalog
        if stored[dataset.name] or dataset.name in expected
    ]
    if not datasets and not results:
        reason = "it holds no batch" if folder.exists() else "it does not exist"
        results.append(
            _CheckResult(None, "folder", folder.root, None, "fail", error=reason)
        )
    steps = [
        check.findings
        for dataset in datasets
        for check in _build_checks(dataset, stored)
    ]
    steps += [partial(collect_progress, batches) for batches in stored.values()]
    for step_results in run_concurrently(spark, *steps):
        results.extend(step_results)
    return ValidationReport(
        checks=create_local_df(spark, results, _CHECK_SCHEMA),
        passed=not any(result.verdict in _FAILING_VERDICTS for result in results),
        files=log_report(
            "files", inventory_from_inspection(Inspection(folder, tables))
        ),
        progress=log_report(
            "progress", progress_table(spark, dict(sorted(progress.items())))
        ),
    )


def validate_file_dates(stored: Dated, *extra_aggs: str) -> DataFrame:
    """Compute the date range per ``file_name`` and check that the name matches the first date.

    A compacted table passes as long as it contains at least one date. ``extra_aggs`` are
    additional aggregate expressions to compute per file.
    """
    files_df = aggregate(
        stored.rows,
        ["file_name"],
        f"min({stored.day}) AS first_date",
        f"max({stored.day}) AS last_date",
        *extra_aggs,
    )
    name_matches_date = (
        f"endswith(file_name, date_format(first_date, '_yyyyMMdd') || '{SUFFIX}')"
    )
    return files_df.selectExpr(
        "*",
        "datediff(last_date, first_date) AS span_days",
        f"""first_date IS NOT NULL
            AND (endswith(file_name, '{COMPACTED_SUFFIX}') OR {name_matches_date}) AS passed""",
        f"coalesce({name_matches_date} AND first_date = last_date, false) AS all_on_date",
    )


def audit_runs(
    spark: SparkSession, catalog: Catalog, runs: Mapping[str, StoredRun]
) -> DataFrame:
    """Compute per-batch quality metrics from the stored rows of runs generated together.

    ``off_day_rows`` counts rows with a timestamp outside their batch date. ``orphan_rows`` counts
    rows with a foreign key missing from the parent's run or, under the ``recent`` strategy, from
    the corresponding parent batch.
    """
    run_dfs = {
        name: with_columns(stored.rows, _step=stored.run.step_of("row_id"))
        for name, stored in runs.items()
    }

    def audit_dataset(dataset: Dataset) -> DataFrame:
        df = run_dfs[dataset.name]
        parent_keys_by_flag = {
            f"_unknown{index}": run_dfs[link.dataset].selectExpr(
                link.parent_key_as_foreign,
                *(["_step"] if link.sample_strategy == RECENT else []),
            )
            for index, link in enumerate(dataset.dependencies)
        }
        date_mismatch_exprs = [
            f"date({ident(field.name)}) != batch_date"
            for field in df.drop("run_ts").schema
            if dataset.date_column and Family.of(field.dataType) == Family.DATETIME
        ]
        return aggregate(
            flag_unknown_keys(df, parent_keys_by_flag),
            [
                f"{literal(dataset.name)} AS dataset",
                f"int(_step + {runs[dataset.name].run.first_no}) AS batch_no",
                f"{'batch_date' if dataset.date_column else 'date(NULL)'} AS batch_date",
            ],
            "count(*) AS row_count",
            f"count_if({' OR '.join(date_mismatch_exprs) or 'false'}) AS off_day_rows",
            f"count_if({' OR '.join(parent_keys_by_flag) or 'false'}) AS orphan_rows",
        )

    audit_dfs = map_concurrently(spark, audit_dataset, (catalog[name] for name in runs))
    return (
        union_all(audit_dfs) if audit_dfs else create_local_df(spark, [], _AUDIT_SCHEMA)
    )


def _checked_columns(catalog: Catalog, dataset: Dataset) -> set[str]:
    foreign_keys = {link.foreign_key for link in dataset.dependencies}
    date_and_id_columns = {dataset.date_column, dataset.id_column} - {None}
    return date_and_id_columns | foreign_keys | catalog.referenced_columns(dataset.name)


def _build_checks(
    dataset: Dataset, stored: Mapping[str, StoredBatches]
) -> Iterator[_Check]:
    batches = stored[dataset.name]
    yield _Check(
        dataset, ("file_rows",), dataset.name, partial(_count_file_rows, batches)
    )
    if dataset.date_column:
        yield _Check(
            dataset, ("batch_date",), dataset.name, partial(_check_batch_dates, batches)
        )
    for link in dataset.dependencies:
        is_postal = dataset.places and dataset.places.code == link.foreign_key
        names = ("coverage",) if is_postal else ("orphans", "fanout")
        subject = f"{dataset.name}.{link.foreign_key}"
        plan = partial(
            _check_foreign_key, batches, link, stored[link.dataset], names, subject
        )
        yield _Check(dataset, names, subject, plan)
    if dataset.id_column:
        subject = f"{dataset.name}.{dataset.id_column}"
        yield _Check(
            dataset,
            ("duplicates",),
            subject,
            partial(_check_duplicates, batches, subject),
        )


def _error_result(
    dataset: Dataset, check_name: str, subject: str, reason: str
) -> _CheckResult:
    log.error("%s of %s: %s", check_name, subject, reason)
    return _CheckResult(dataset.name, check_name, subject, None, "error", error=reason)


def _batches_with_column(stored: StoredBatches, column: str) -> StoredBatches:
    """Return the batches containing ``column``. Raise if batches exist but none contains it."""
    matching_batches = stored.with_column(column)
    if stored and not matching_batches:
        raise MissingInputError(
            f"no table of {stored.dataset.name} has a column {column}"
        )
    return matching_batches


def _count_file_rows(stored: StoredBatches) -> DataFrame:
    """Count rows per file, using Parquet footers for tables and a scan for archived files."""
    row_counts = stored.tables.row_counts().items()
    counts_df = create_local_df(
        stored.tables.folder.spark, row_counts, "subject string, row_count bigint"
    )
    if stored.archive is not None:
        counts_df = counts_df.union(
            aggregate(stored.archive, ["file_name"], "count(*)")
        )
    return counts_df.selectExpr(
        "*",
        "'file_rows' AS check_name",
        "double(row_count) AS measure",
        "'info' AS verdict",
    )


def _check_batch_dates(stored: StoredBatches) -> DataFrame:
    """Check each file's dates, failing files that contain an unparseable value.

    Empty tables are reported using their Parquet footers.
    """
    dated_batches = stored.with_column(stored.dataset.date_column)
    tables_df = create_local_df(
        stored.tables.folder.spark,
        [(name, name in dated_batches.tables.tables) for name in stored.tables.tables],
        "file_name string, has_column boolean",
    )
    files_df = validate_file_dates(
        Dated(stored.days().unionByName(tables_df, allowMissingColumns=True), "day"),
        "count(is_unreadable) AS row_count",
        "count_if(is_unreadable) AS unreadable",
        f"coalesce(bool_or(has_column), {literal(dated_batches.archive is not None)}) AS has_date_column",
    )
    return with_columns(files_df, passed="passed AND unreadable = 0").selectExpr(
        "'batch_date' AS check_name",
        "file_name AS subject",
        "double(span_days) AS measure",
        f"{_VERDICT} AS verdict",
        "row_count",
        "has_date_column",
        "first_date",
        "last_date",
        "nullif(unreadable, 0) || ' of its values are no date' AS error",
    )


def _check_foreign_key(
    child: StoredBatches,
    link: Dependency,
    parent: StoredBatches,
    names: tuple[str, ...],
    subject: str,
) -> DataFrame:
    """Check referential integrity, treating the foreign key as null in child files that lack it."""
    _batches_with_column(child, link.foreign_key)
    child_df = child.select(link.foreign_key)
    parent_df = parent.select(link.reference_key)
    stack_args = ", ".join(f"'{name}', {_LINK_VERDICTS[name]}" for name in names)
    return check_foreign_key(
        child_df, link.foreign_key, parent_df, link.reference_key
    ).selectExpr(
        f"stack({len(names)}, {stack_args}) AS (check_name, measure, verdict)",
        f"{literal(subject)} AS subject",
        "child_rows AS row_count",
        "parent_rows",
        "child_keys AS key_count",
        "parent_keys",
        "child_keys - orphan_keys AS shared_keys",
    )


def _check_duplicates(stored: StoredBatches, subject: str) -> DataFrame:
    """Check for duplicate IDs, skipping tables that lack the ID column."""
    id_column = stored.dataset.id_column
    return check_unique(
        _batches_with_column(stored, id_column).select(id_column), [id_column]
    ).selectExpr(
        "'duplicates' AS check_name",
        f"{literal(subject)} AS subject",
        "double(duplicates) AS measure",
        f"{_VERDICT} AS verdict",
        "row_count",
        "distinct_keys AS key_count",
    )

"""Generate the next batch for one or all datasets, and report or reset their progress."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame

from understudy.errors import (
    STEP_FAILURES,
    MissingInputError,
    SettingsError,
    summarize_error,
)
from understudy.operators.geolocation import standardise_geolocation, summarise_places
from understudy.plans.batches import StoredRun, generate_run, require_history
from understudy.plans.links import ParentKeyPools
from understudy.plans.reports import log_report
from understudy.plans.workspace import Workspace
from understudy.session import map_concurrently, run_concurrently, create_local_df
from understudy.settings import Dataset

log = logging.getLogger(__name__)

SUCCESS = "success"
SKIPPED = "skipped"
FAILED = "failed"
ALREADY_RAN = "already generated today"


@dataclass(frozen=True)
class GenerationResult:
    """Result for one dataset: the written ``batch``, or the ``reason`` for a skip or failure.

    For geolocation batches, ``place_summary`` counts distinct postal codes, states and cities.
    """

    dataset: Dataset
    status: str
    batch: StoredRun | None = None
    reason: str | None = None
    place_summary: DataFrame | None = None

    @property
    def is_up_to_date(self) -> bool:
        return self.status == SUCCESS or self.reason == ALREADY_RAN


def generate_dataset(
    workspace: Workspace,
    name: str,
    rows: int | None = None,
    *,
    force: bool = False,
    day: date | None = None,
    use_history_keys: bool = True,
    skip_unreadable: bool = False,
) -> GenerationResult:
    """Write the dataset's next batch. Skip it if it already ran today, unless ``force`` is set.

    ``rows`` defaults to the dataset's daily target. Pass ``day`` to generate the batch for that
    date instead, overwriting any existing one. An unreadable parent table raises an error, or is
    excluded from key sampling if ``skip_unreadable`` is set.
    """
    dataset = workspace.catalog[name]
    if day and not dataset.date_column:
        raise SettingsError(f"{name} has no date_column, so its batches have no day")
    workspace.output.recover()
    key_pools = ParentKeyPools(
        workspace, use_history_keys=use_history_keys, skip_unreadable=skip_unreadable
    )
    return _generate(workspace, dataset, key_pools, rows, force, day)


def _generate(
    workspace: Workspace,
    dataset: Dataset,
    key_pools: ParentKeyPools,
    rows: int | None,
    force: bool,
    day: date | None = None,
) -> GenerationResult:
    name = dataset.name
    progress = workspace.output.progress(dataset)
    if not force and not progress.may_run_on(workspace.clock().date()):
        log.info("%s: skipped, %s", name, ALREADY_RAN)
        return GenerationResult(dataset, SKIPPED, reason=ALREADY_RAN)
    rows = dataset.target_rows_per_day if rows is None else rows
    batch = generate_run(workspace, dataset, progress, rows, key_pools, first_day=day)
    log.info("%s: wrote %s", name, batch)
    if not dataset.places:
        return GenerationResult(dataset, SUCCESS, batch)
    summary_df = summarise_places(standardise_geolocation(batch.rows, dataset.places))
    return GenerationResult(
        dataset, SUCCESS, batch, place_summary=log_report(name, summary_df)
    )


def generate_all(
    workspace: Workspace,
    rows: Mapping[str, int] | None = None,
    *,
    force: bool = False,
    skip_unreadable: bool = False,
) -> list[GenerationResult]:
    """Write one batch per dataset in dependency order, sampling foreign keys from stored parents.

    Datasets at the same level run concurrently. A failure only skips downstream datasets.
    """
    results: dict[str, GenerationResult] = {}
    today = workspace.clock().date()
    batch_sizes = rows or {}
    key_pools = ParentKeyPools(
        workspace, use_history_keys=False, skip_unreadable=skip_unreadable
    )

    def is_due(dataset: Dataset) -> bool:
        return force or workspace.output.progress(dataset).may_run_on(today)

    def precompute_profile(dataset: Dataset) -> None:
        # Safe to suppress: the error recurs and is reported when this dataset is generated.
        with suppress(*STEP_FAILURES):
            if is_due(dataset):
                workspace.history.profile(dataset)

    def try_generate(dataset: Dataset) -> GenerationResult:
        for dep in dataset.dependencies:
            if not results[dep.dataset].is_up_to_date:
                return GenerationResult(
                    dataset, SKIPPED, reason=f"{dep.dataset} did not succeed"
                )
        try:
            if not is_due(dataset):
                return GenerationResult(dataset, SKIPPED, reason=ALREADY_RAN)
            require_history(workspace, dataset)
            return _generate(
                workspace, dataset, key_pools, batch_sizes.get(dataset.name), force=True
            )
        except STEP_FAILURES as error:
            log.error("%s: failed, %s", dataset.name, summarize_error(error))
            return GenerationResult(dataset, FAILED, reason=summarize_error(error))

    workspace.output.recover()
    map_concurrently(workspace.spark, precompute_profile, workspace.catalog)
    for level in workspace.catalog.levels():
        for result in map_concurrently(workspace.spark, try_generate, level):
            results[result.dataset.name] = result
    return list(results.values())


def generation_report(
    workspace: Workspace, results: Iterable[GenerationResult]
) -> DataFrame:
    """Build a report with one row per generation result."""

    def build_report_row(result: GenerationResult) -> tuple:
        batch_stats = (None,) * 4
        if batch := result.batch:
            batch_stats = (
                batch.run.row_count,
                batch.column_count,
                batch.size_mib,
                batch.path,
            )
        return (
            result.dataset.name,
            result.dataset.level,
            result.status,
            *batch_stats,
            result.reason,
        )

    return create_local_df(
        workspace.spark,
        map(build_report_row, results),
        """dataset string, level int, status string, row_count bigint, column_count int,
           size_mib double, path string, reason string""",
    )


def reset_dataset(workspace: Workspace, name: str) -> None:
    """Reset a dataset's progress to the end of its history, leaving stored rows unchanged."""
    dataset = workspace.catalog[name]
    workspace.output.recover()
    progress = workspace.output.progress(dataset).after_reset()
    workspace.output.write_record(name, progress.to_record())


def status_report(
    workspace: Workspace, names: Sequence[str] | None = None
) -> DataFrame:
    """Report progress and the next batch date for the named datasets (default: all). Read-only."""
    today = workspace.clock().date()

    def get_history_max_date(dataset: Dataset) -> date | None:
        with suppress(MissingInputError):
            return workspace.history.last_day(dataset)

    def build_status_row(dataset: Dataset) -> tuple:
        progress, history_max_date = run_concurrently(
            workspace.spark,
            lambda: workspace.output.progress(dataset),
            lambda: get_history_max_date(dataset),
        )
        return (
            dataset.name,
            "active" if progress.batch_count else "never_generated",
            progress.batch_count,
            progress.last_batch_date,
            progress.last_batch_rows,
            progress.last_run_date,
            progress.may_run_on(today),
            history_max_date,
            history_max_date
            and (progress.last_batch_date or history_max_date) + timedelta(days=1),
        )

    datasets = [workspace.catalog[name] for name in names or workspace.catalog.names]
    return create_local_df(
        workspace.spark,
        map_concurrently(workspace.spark, build_status_row, datasets),
        """dataset string, status string, batch_count bigint, last_batch_date date,
           last_batch_rows bigint, last_run_date date, can_generate_today boolean,
           history_max_date date, next_batch_date date""",
    )

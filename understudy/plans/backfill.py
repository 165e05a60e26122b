"""Backfill an empty output directory with multiple days of data."""

from collections.abc import Mapping
from datetime import date

from understudy.errors import RunRefusedError
from understudy.plans.batches import StoredRun, generate_run
from understudy.plans.links import ParentKeyPools
from understudy.plans.reports import log_report
from understudy.plans.restartable import (
    JobNote,
    JobResult,
    DatasetQuota,
    write_pending_quotas,
)
from understudy.plans.workspace import Workspace
from understudy.settings import Dataset
from understudy.sources.output import compacted_name
from understudy.sources.parquet import build_inventory

BACKFILL_JOB = "backfill"

# Default number of days, and default rows per day for a dataset with a daily_ratio of 1.
BACKFILL_DAYS = 409
BACKFILL_ROWS_PER_DAY = 24_400


def backfill(
    workspace: Workspace,
    days: int = BACKFILL_DAYS,
    rows_per_day: int = BACKFILL_ROWS_PER_DAY,
    base_rows: Mapping[str, int] | None = None,
    start_date: date | None = None,
) -> JobResult:
    """Write one batch per base dataset and ``days`` batches per dataset with a ``daily_ratio``.

    All daily batches of a dataset are written directly to its compacted table in one Spark job.
    Each dated dataset starts after its own history, unless ``start_date`` sets a common start.
    Repeating the call after an interruption writes only the missing data. The report lists the
    row count, column count and size of every table, with totals.
    """
    output = workspace.output
    catalog = workspace.catalog
    base_row_counts = {
        catalog[name]: row_count for name, row_count in (base_rows or {}).items()
    }
    key_pools = ParentKeyPools(workspace, use_history_keys=False)

    def compute_quota(dataset: Dataset) -> DatasetQuota:
        if dataset.daily_ratio:
            return DatasetQuota(
                dataset.daily_rows(rows_per_day), batches=days, last_batch_no=days
            )
        row_count = base_row_counts.get(
            dataset, dataset.backfill_rows or dataset.target_rows_per_day
        )
        return DatasetQuota(row_count, batches=1, last_batch_no=1)

    def write_dataset(dataset: Dataset, quota: DatasetQuota) -> StoredRun:
        return generate_run(
            workspace,
            dataset,
            progress[dataset.name],
            quota.rows_per_batch,
            key_pools,
            batches=quota.batches,
            first_day=start_date,
            table_name=compacted_name(dataset) if dataset.daily_ratio else None,
        )

    output.recover()
    manifest = JobNote(
        BACKFILL_JOB, {dataset.name: compute_quota(dataset) for dataset in catalog}
    )
    saved_manifest = JobNote.read(output, BACKFILL_JOB)
    progress = output.progress_of_all(catalog)
    if any(state.last_batch_no or state.last_row_id for state in progress.values()):
        if saved_manifest is None:
            raise RunRefusedError("a backfill needs an empty output")
        if saved_manifest.quotas != manifest.quotas:
            raise RunRefusedError("the output holds a backfill of other sizes")
        manifest = saved_manifest
    written = write_pending_quotas(workspace, manifest, progress, write_dataset)
    return JobResult(written, log_report(BACKFILL_JOB, build_inventory(output.folder)))

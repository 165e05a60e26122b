"""Daily job that appends one referentially consistent batch to each daily dataset."""

import logging
from collections.abc import Mapping

from understudy.errors import RunRefusedError, SettingsError
from understudy.plans.backfill import BACKFILL_JOB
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
from understudy.sources.progress import Progress, progress_table

log = logging.getLogger(__name__)

DAILY_JOB = "daily"

# Default row count for a dataset with a daily_ratio of 1.
DAILY_ROWS = 250_000


def run_daily_job(
    workspace: Workspace,
    rows: int = DAILY_ROWS,
    *,
    force: bool = False,
    skip_unreadable: bool = False,
) -> JobResult:
    """Append a batch of ``daily_ratio * rows`` rows to each dataset with a ``daily_ratio``.

    The job requires existing batches and runs at most once a day unless ``force`` is set. If the
    previous run was interrupted, it is resumed instead of starting a new day. The report lists
    each dataset's latest batch date, batch count and last run.

    Existing batches are listed but only read if their files have changed. A batch found to be
    corrupt raises an error, or is excluded from key sampling if ``skip_unreadable`` is set.
    """
    datasets = [dataset for dataset in workspace.catalog if dataset.daily_ratio]
    if not datasets:
        raise SettingsError("no dataset has a daily_ratio")
    workspace.output.recover()
    progress = workspace.output.progress_of_all(datasets)
    key_pools = ParentKeyPools(workspace, skip_unreadable=skip_unreadable)

    def build_quota(dataset: Dataset) -> DatasetQuota:
        next_batch_no = progress[dataset.name].last_batch_no + 1
        return DatasetQuota(
            dataset.daily_rows(rows), batches=1, last_batch_no=next_batch_no
        )

    def write_batch(dataset: Dataset, quota: DatasetQuota) -> StoredRun:
        return generate_run(
            workspace, dataset, progress[dataset.name], quota.rows_per_batch, key_pools
        )

    checkpoint = JobNote.read(workspace.output, DAILY_JOB)
    if checkpoint and not checkpoint.finished:
        log.info("completing a daily run that stopped")
    else:
        _check_new_day(workspace, datasets[0].name, progress, force)
        checkpoint = JobNote(
            DAILY_JOB, {dataset.name: build_quota(dataset) for dataset in datasets}
        )
    written = write_pending_quotas(workspace, checkpoint, progress, write_batch)
    progress_df = progress_table(
        workspace.spark, workspace.output.progress_of_all(datasets)
    )
    return JobResult(written, log_report(DAILY_JOB, progress_df))


def _check_new_day(
    workspace: Workspace, name: str, progress: Mapping[str, Progress], force: bool
) -> None:
    """Raise if a new daily run cannot start. The backfill does not count as today's run."""
    backfill_checkpoint = JobNote.read(workspace.output, BACKFILL_JOB)
    if backfill_checkpoint and not backfill_checkpoint.finished:
        raise RunRefusedError("the backfill is unfinished; run it again first")
    if not progress[name].batch_count:
        raise RunRefusedError(f"{name} has no batches yet; run the backfill first")
    quota = backfill_checkpoint and backfill_checkpoint.quotas.get(name)
    follows_backfill = quota and quota.last_batch_no == progress[name].last_batch_no
    if not (
        force or follows_backfill or progress[name].may_run_on(workspace.clock().date())
    ):
        raise RunRefusedError(f"{name} was already generated today")

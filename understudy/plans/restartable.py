"""Write batches for several related datasets as a single restartable job.

The job checkpoints its planned writes before it starts and marks the checkpoint as finished at
the end. A rerun that finds an unfinished checkpoint writes only the pending datasets.
"""

import logging
from collections.abc import Callable, Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame

from understudy.plans.batches import StoredRun, get_next_batch_date, require_history
from understudy.plans.workspace import Workspace
from understudy.session import map_concurrently_to_dict, map_concurrently
from understudy.settings import Dataset
from understudy.sources.output import OutputFolder
from understudy.sources.progress import Progress

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DatasetQuota:
    """The batches a job must write for one dataset; complete once ``last_batch_no`` is reached."""

    rows_per_batch: int
    batches: int
    last_batch_no: int


@dataclass(frozen=True)
class JobNote:
    """Checkpoint of a job's latest run: its quotas and, once finished, its first batch dates."""

    job: str
    quotas: Mapping[str, DatasetQuota]
    finished: bool = False
    first_days: Mapping[str, date] = field(default_factory=dict)

    @classmethod
    def read(cls, output: OutputFolder, job: str) -> "JobNote | None":
        record = output.read_record(f"jobs/{job}")
        if record is None:
            return None
        quotas = {
            name: DatasetQuota(**quota) for name, quota in record["quotas"].items()
        }
        first_days = {
            name: date.fromisoformat(day)
            for name, day in record.get("first_days", {}).items()
        }
        return cls(job, quotas, record["finished"], first_days)

    def write(self, output: OutputFolder) -> None:
        output.write_record(f"jobs/{self.job}", asdict(self))


@dataclass(frozen=True)
class JobResult:
    """The runs written by this job invocation, keyed by dataset, and its summary report."""

    written: dict[str, StoredRun]
    report: DataFrame


def write_pending_quotas(
    workspace: Workspace,
    checkpoint: JobNote,
    progress: Mapping[str, Progress],
    write_fn: Callable[[Dataset, DatasetQuota], StoredRun],
) -> dict[str, StoredRun]:
    """Call ``write_fn`` for each pending quota in dependency order.

    Raises if a pending dataset's history lacks the required rows or dates.
    """
    datasets = [
        dataset for dataset in workspace.catalog if dataset.name in checkpoint.quotas
    ]
    pending = [
        dataset
        for dataset in datasets
        if progress[dataset.name].last_batch_no
        < checkpoint.quotas[dataset.name].last_batch_no
    ]

    def check_history(dataset: Dataset) -> None:
        require_history(workspace, dataset)
        if dataset.date_column:
            get_next_batch_date(workspace, dataset, progress[dataset.name])

    def write_dataset(name: str) -> StoredRun:
        stored_run = write_fn(workspace.catalog[name], checkpoint.quotas[name])
        log.info("%s: wrote %s", name, stored_run)
        return stored_run

    map_concurrently(workspace.spark, check_history, pending)
    checkpoint.write(workspace.output)
    written: dict[str, StoredRun] = {}
    for level in workspace.catalog.levels():
        names = [dataset.name for dataset in level if dataset in pending]
        written |= map_concurrently_to_dict(workspace.spark, write_dataset, names)
    if not checkpoint.finished:
        updated_progress = workspace.output.progress_of_all(datasets)
        runs = {name: state.last_run for name, state in updated_progress.items()}
        first_days = {
            name: run.first_day for name, run in runs.items() if run and run.first_day
        }
        replace(checkpoint, finished=True, first_days=first_days).write(
            workspace.output
        )
    return written

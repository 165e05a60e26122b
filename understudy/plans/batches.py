"""Generate and write batches of synthetic rows, including foreign keys and locations.

A row depends only on the seed, dataset, batch and row number within the batch. Output is therefore
deterministic, regardless of parallelism or how many batches are generated together.

Generation starts from a narrow DataFrame: ``_row_id``, ``_batch`` (a date or number), ``_step``
(batch index within the run), ``_row_no`` (within the batch) and ``_batch_rows``. Foreign keys are
attached to that DataFrame, and the other columns are computed last so they are never shuffled.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame

from understudy.errors import MissingInputError, SettingsError
from understudy.functions.draws import Draws
from understudy.functions.ids import IdSpec
from understudy.functions.sql import ident, literal, with_columns
from understudy.operators import synthesize
from understudy.operators.frequencies import Frequencies
from understudy.operators.keys import KeySource, batch_slots
from understudy.operators.regions import with_sampled_locations
from understudy.plans.links import ParentKeyPools, link_draws
from understudy.plans.workspace import Workspace
from understudy.session import run_concurrently
from understudy.settings import Dataset, Dependency
from understudy.sources.ledger import batch_number, mark_verified
from understudy.sources.output import PROVENANCE_COLUMNS, batch_name
from understudy.sources.parquet import BYTES_PER_MIB, read_table
from understudy.sources.progress import Progress, Run

RESERVED_COLUMNS = {
    "row_id",
    "batch_date",
    "batch_no",
    "run_ts",
    "file_name",
    *PROVENANCE_COLUMNS,
}


@dataclass(frozen=True)
class StoredRun:
    """A completed run, its output path, and its rows read back with a 1-based ``row_no``.

    ``skipped`` maps each unreadable parent table to the reason it could not be read.
    """

    run: Run
    path: str
    rows: DataFrame
    column_count: int
    size_mib: float
    skipped: Mapping[str, str]

    def __str__(self) -> str:
        shape = f"{self.run.row_count} rows of {self.column_count} columns"
        return f"{shape}, {self.size_mib:.2f} MiB, in {self.path}"


def generate_run(
    workspace: Workspace,
    dataset: Dataset,
    progress: Progress,
    rows_per_batch: int,
    key_pools: ParentKeyPools,
    *,
    batches: int = 1,
    first_day: date | None = None,
    table_name: str | None = None,
) -> StoredRun:
    """Generate the dataset's next batches in one job and write them with the updated progress."""
    if rows_per_batch < 0 or batches < 1:
        raise SettingsError(f"cannot make {batches} batches of {rows_per_batch} rows")
    _, *key_sources = run_concurrently(
        workspace.spark,
        partial(workspace.history.profile, dataset),
        *(
            partial(key_pools.key_source, dataset, dep, batches)
            for dep in dataset.dependencies
        ),
    )
    if rows_per_batch:
        require_history(workspace, dataset)
    if not dataset.date_column:
        first_day = None
    elif first_day is None:
        first_day = get_next_batch_date(workspace, dataset, progress)
    run = progress.next_run(first_day, rows_per_batch, batches)
    run_ts = workspace.clock()
    base_df = _build_run_frame(workspace, run)
    df = populate_batch_rows(
        workspace,
        dataset,
        base_df,
        dict(zip(dataset.dependencies, key_sources)),
        run_ts,
    )
    name = table_name or batch_name(dataset, run.first_day or run.first_no)
    if progress.has_passed(first_day):
        day_exists = workspace.output.holds_day(dataset, first_day)
        new_progress = progress.after_earlier_day(run, run_ts, day_exists)
    else:
        id_specs = _build_id_recipes(workspace, dataset) if rows_per_batch else {}
        new_progress = progress.after(run, run_ts, id_specs)
    # An existing table with this name may contain rows from other batches, which are preserved.
    is_new_table = not workspace.output.folder.exists(name)
    workspace.output.store_run(dataset, name, df, run, progress, new_progress)
    if is_new_table and (
        key_cols := workspace.catalog.referenced_columns(dataset.name)
    ):
        first_batch = batch_number(run.first_day or run.first_no)
        nonempty_batches = (
            range(first_batch, first_batch + batches) if rows_per_batch else range(0)
        )
        mark_verified(workspace.output, dataset, name, key_cols, nonempty_batches)

    path = workspace.output.folder.path(name)
    run_df = read_table(workspace.spark, path, df.schema).filter(
        f"row_id >= {run.first_row_id}"
    )
    numbered_df = run_df.selectExpr(f"row_id - {progress.last_row_id} AS row_no", "*")
    size_mib = workspace.output.folder.size(name) / BYTES_PER_MIB
    return StoredRun(
        run, path, numbered_df, len(df.columns), size_mib, key_pools.skipped(dataset)
    )


def get_next_batch_date(
    workspace: Workspace, dataset: Dataset, progress: Progress
) -> date:
    """Return the day after the last batch, even if the historical data is more recent.

    On the first run, return the day after the historical data ends.
    """
    history_end = workspace.history.last_day(dataset)
    if history_end is None:
        raise MissingInputError(f"{dataset.name}: {dataset.date_column} holds no date")
    return (progress.last_batch_date or history_end) + timedelta(days=1)


def require_history(workspace: Workspace, dataset: Dataset) -> None:
    if workspace.history.profile(dataset).row_count == 0:
        raise MissingInputError(
            f"{dataset.name}: the history has no rows to learn from"
        )


def populate_batch_rows(
    workspace: Workspace,
    dataset: Dataset,
    df: DataFrame,
    key_sources: Mapping[Dependency, KeySource],
    run_ts: datetime,
) -> DataFrame:
    """Expand the base DataFrame to the output schema: metadata columns, then profiled columns."""
    profile = workspace.history.profile(dataset)
    if conflicts := RESERVED_COLUMNS & {name.lower() for name in profile.columns}:
        raise SettingsError(
            f"{dataset.name}: the column names {sorted(conflicts)} are reserved"
        )
    if missing_cols := dataset.steered_columns - set(profile.columns):
        raise SettingsError(
            f"{dataset.name}: the history has no columns {sorted(missing_cols)}"
        )
    rng = _make_batch_rng(workspace, dataset)
    for dep, key_source in key_sources.items():
        scoped_rng = link_draws(workspace, dataset, dep).keyed_by(*rng.key)
        slots = batch_slots(
            scoped_rng, dataset.batch_key("_batch"), "_row_no", "_batch_rows"
        )
        df = key_source.attach(df, slots, dep.foreign_key)
    if dataset.places:
        scoped_rng = rng.within("places")
        special = dataset.special_regions
        df = with_sampled_locations(
            df, dataset.places, workspace.regions, scoped_rng, special=special
        )
    if dataset.time_sequence:
        lags = synthesize.compute_time_lags(
            workspace.history.profiled_rows(dataset), dataset.time_sequence
        )
        df = synthesize.with_anchored_times(
            df,
            Frequencies.of(lags),
            dataset.time_sequence,
            rng.within("times"),
            "_batch",
        )
    overrides = {name: ident(name) for name in df.columns}
    if (
        dataset.date_column
        and profile.columns[dataset.date_column].data_type == "string"
    ):
        overrides.setdefault(
            dataset.date_column, rng.second_of("_batch", "date as text")
        )
    day = "_batch" if dataset.date_column else None
    return df.selectExpr(
        "_row_id AS row_id",
        f"_batch AS {dataset.batch_column}",
        f"{literal(run_ts)} AS run_ts",
        *synthesize.synthetic_column_exprs(profile, rng, day, overrides),
    )


def _build_run_frame(workspace: Workspace, run: Run) -> DataFrame:
    ids_df = synthesize.generate_row_numbers(workspace.spark, run.row_count).selectExpr(
        f"row_no + {run.first_row_id - 1} AS _row_id",
        f"(row_no - 1) % {run.rows_per_batch} + 1 AS _row_no",
    )
    batch_index = run.step_of("_row_id")
    return with_columns(
        ids_df,
        _step=batch_index,
        _batch=run.batch(batch_index),
        _batch_rows=literal(run.rows_per_batch),
    )


def _build_id_recipes(workspace: Workspace, dataset: Dataset) -> dict[str, IdSpec]:
    """Build ID specs for the columns that get a newly generated ID in every row."""
    return {
        name: synthesize.build_id_recipe(column, _make_batch_rng(workspace, dataset))
        for name, column in workspace.history.profile(dataset).columns.items()
        if column.kind == "id"
        and column.null_count == 0
        and name not in dataset.steered_columns
    }


def _make_batch_rng(workspace: Workspace, dataset: Dataset) -> Draws:
    return Draws.of(workspace.seed, dataset.batch_key("_batch"), "_row_no").within(
        dataset.name
    )

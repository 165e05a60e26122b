"""Generate child batches left missing by runs interrupted after writing the parent batch."""

from datetime import date
from fractions import Fraction
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame

from understudy.errors import MissingInputError, RunRefusedError, SettingsError
from understudy.functions.sql import aggregate, ident, literal, with_columns
from understudy.operators.integrity import compare_key_counts
from understudy.operators.keys import GroupedKeyPool, KeySource
from understudy.operators.ordering import expand_ranges
from understudy.plans.backfill import BACKFILL_JOB
from understudy.plans.batches import populate_batch_rows, require_history
from understudy.plans.links import ParentKeyPools, link_draws
from understudy.plans.restartable import JobNote
from understudy.plans.workspace import Workspace
from understudy.session import run_concurrently, create_local_df
from understudy.settings import RECENT, Dataset, Dependency


def resume(workspace: Workspace, name: str, lag_days: int | None = None) -> list[date]:
    """Generate batches for the dates on which the parent has keys but the child has no rows.

    Both datasets must have a date column. Child batches are dated ``lag_days`` after the parent's,
    which defaults to the offset between their start dates. Each new batch preserves their daily
    ratio and samples keys from the matching parent date. Returns the child batch dates written.
    """
    dataset = workspace.catalog[name]
    output = workspace.output
    daily_dep = _get_daily_dependency(workspace, dataset)
    parent = workspace.catalog[daily_dep.dataset]
    output.recover()
    parent_batches = output.inspect(parent).require_whole()
    child_batches = output.inspect(dataset).require_whole()
    if not parent_batches:
        return []
    if lag_days is None:
        lag_days = _start_offset_days(workspace, dataset, parent)
    parent_df = _shift_batch_dates(
        parent_batches.select("batch_date", daily_dep.reference_key), lag_days
    )
    parent_counts_df = aggregate(
        parent_df,
        ["batch_date"],
        "count(*)",
        f"count({ident(daily_dep.reference_key)}) AS keys",
    )
    missing_df = parent_counts_df.filter("keys > 0 AND batch_date IS NOT NULL").drop(
        "keys"
    )
    missing_df = missing_df.join(
        child_batches.select("batch_date").distinct(), "batch_date", "anti"
    )
    ratio = Fraction(str(dataset.daily_ratio or 1)) / Fraction(
        str(parent.daily_ratio or 1)
    )
    batch_sizes = {
        day: max(1, int(ratio * count)) for day, count in sorted(missing_df.collect())
    }
    if not batch_sizes:
        return []
    key_pools = ParentKeyPools(workspace)

    def get_key_source(dep: Dependency) -> KeySource:
        if dep != daily_dep:
            return key_pools.key_source(dataset, dep)
        parent_keys_df = parent_df.filter(
            f"batch_date IN ({', '.join(map(literal, batch_sizes))})"
        )
        draws = link_draws(workspace, dataset, dep)
        return GroupedKeyPool.of(parent_keys_df, dep.reference_key, draws, "batch_date")

    progress, _, *key_sources = run_concurrently(
        workspace.spark,
        partial(output.progress, dataset),
        partial(require_history, workspace, dataset),
        *(partial(get_key_source, dep) for dep in dataset.dependencies),
    )
    batches_df = create_local_df(
        workspace.spark,
        zip(
            batch_sizes,
            batch_sizes.values(),
            accumulate(batch_sizes.values(), initial=progress.last_row_id),
        ),
        "_batch date, _batch_rows bigint, _ids_before bigint",
    )
    base_df = expand_ranges(batches_df, "1", "_batch_rows", "_row_no").selectExpr(
        "*", "_ids_before + _row_no AS _row_id", "_batch AS batch_date", "0L AS _step"
    )
    run_ts = workspace.clock()
    child_df = populate_batch_rows(
        workspace,
        dataset,
        base_df,
        dict(zip(dataset.dependencies, key_sources)),
        run_ts,
    )
    output.store_new_days(
        dataset, child_df, batch_sizes, progress.after_days(batch_sizes, run_ts)
    )
    return list(batch_sizes)


def daily_linkage_report(
    workspace: Workspace, name: str, lag_days: int | None = None
) -> DataFrame:
    """Report parent, child and orphan row counts for each parent batch date.

    See :func:`resume` for ``lag_days``.
    """
    dataset = workspace.catalog[name]
    output = workspace.output
    dep = _get_daily_dependency(workspace, dataset)
    parent = workspace.catalog[dep.dataset]
    if lag_days is None:
        lag_days = _start_offset_days(workspace, dataset, parent)
    parent_keys_df, child_keys_df = (
        df.selectExpr("batch_date", f"{ident(key_col)} AS key")
        for df, key_col in (
            (output.require(parent), dep.reference_key),
            (_shift_batch_dates(output.require(dataset), -lag_days), dep.foreign_key),
        )
    )
    return aggregate(
        compare_key_counts(parent_keys_df, child_keys_df, ["batch_date", "key"]),
        ["batch_date"],
        "sum(left_rows) AS parent_rows",
        "sum(right_rows) AS child_rows",
        "sum(if(key IS NULL OR left_rows = 0, right_rows, 0)) AS unlinked_rows",
    )


def _start_offset_days(workspace: Workspace, dataset: Dataset, parent: Dataset) -> int:
    """Return the number of days from the parent's start date to the child's.

    Uses the backfill's start dates or, if there was no backfill, the last date of each history.
    """
    backfill_checkpoint = JobNote.read(workspace.output, BACKFILL_JOB)
    if backfill_checkpoint is None:
        child_date, parent_date = map(workspace.history.last_day, (dataset, parent))
        if not (child_date and parent_date):
            raise MissingInputError(
                f"{dataset.name}: the history has no dates to give the lag"
            )
    else:
        child_date, parent_date = map(
            backfill_checkpoint.first_days.get, (dataset.name, parent.name)
        )
        if not (child_date and parent_date):
            raise RunRefusedError(
                f"the backfill has not paired {dataset.name}; finish it first"
            )
    return (child_date - parent_date).days


def _shift_batch_dates(df: DataFrame, days: int) -> DataFrame:
    return with_columns(df, batch_date=f"date_add(batch_date, {days})") if days else df


def _get_daily_dependency(workspace: Workspace, dataset: Dataset) -> Dependency:
    for dep in dataset.dependencies:
        both_dated = dataset.date_column and workspace.catalog[dep.dataset].date_column
        if dep.sample_strategy == RECENT and both_dated:
            return dep
    raise SettingsError(f"{dataset.name} does not follow a dated parent day by day")

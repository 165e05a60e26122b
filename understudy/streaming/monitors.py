"""Streaming summary and data quality tables. Results do not depend on arrival order."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from understudy.functions.numbers import deviation, finite
from understudy.functions.sql import aggregate, ident, literal, union_all, with_columns
from understudy.operators.calendar import Dated
from understudy.operators.joins import lookup_join
from understudy.sources.scratch import pin_and_measure
from understudy.streaming.runner import (
    ARRIVAL_TIME_EXPR,
    IS_NEW_EXPR,
    STATE_PARTITION_CONF,
    StreamJob,
    StreamTarget,
)

_BATCH = ["dataset", "batch_date"]


def maintain_batch_ledger(
    streams: Mapping[str, Dated], target: StreamTarget
) -> StreamJob:
    """Upsert one row per dataset and ``batch_date``; ``passed`` means its earliest date matches."""
    ledger_df = _aggregate_ledger(streams, _BATCH)
    table = target.table(ledger_df.sparkSession, "ledger", _BATCH)
    return target.feed(ledger_df, table, table.add, STATE_PARTITION_CONF)


def maintain_current_ledger(
    streams: Mapping[str, Dated], target: StreamTarget
) -> StreamJob:
    """Like :func:`maintain_batch_ledger`, but count only the latest run of a regenerated day."""
    runs_df = _aggregate_ledger(streams, [*_BATCH, "run_ts"]).drop("run_ts")
    table = target.table(runs_df.sparkSession, "ledger")

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        if table.latest_version() is not None:
            updates_df = updates_df.unionByName(table.read())
        latest_run_expr = "max_by(struct(*), struct(last_run_ts, row_count)) AS own"
        table.replace(
            aggregate(updates_df, _BATCH, latest_run_expr).select("own.*"), batch_id
        )

    return target.feed(runs_df, table, write_batch, STATE_PARTITION_CONF)


def maintain_numeric_profile(
    stream_df: DataFrame, columns: Sequence[str], target: StreamTarget
) -> StreamJob:
    """Track each column's counts, range, mean and stddev using constant-size running moments."""
    stack_args = ", ".join(
        f"{literal(name)}, double({ident(name)})" for name in columns
    )
    finite_value = finite("value")
    profile_df = aggregate(
        stream_df.selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (column_name, value)"
        ),
        ["column_name"],
        "count(*) AS total_count",
        "count_if(value IS NULL) AS null_count",
        "count_if(value IS NULL) / count(*) AS null_rate",
        f"min({finite_value}) AS min_value",
        f"max({finite_value}) AS max_value",
        f"avg({finite_value}) AS mean",
        f"{deviation(finite_value)} AS std",
    )
    table = target.table(stream_df.sparkSession, "profile", ["column_name"])
    return target.feed(profile_df, table, table.add, STATE_PARTITION_CONF)


def maintain_key_pool(
    stream_df: DataFrame, key: str, target: StreamTarget
) -> StreamJob:
    """Track each non-null key's occurrence count and its first and last ``batch_date``."""
    pool_df = aggregate(
        stream_df.filter(f"{ident(key)} IS NOT NULL"),
        [ident(key)],
        "count(*) AS times_seen",
        "min(batch_date) AS first_batch_date",
        "max(batch_date) AS last_batch_date",
    )
    table = target.table(stream_df.sparkSession, "pool", [key])
    return target.feed(
        pool_df, table, table.add, target.state_per_key(stream_df.sparkSession)
    )


def maintain_daily_counts(stream: Dated, key: str, target: StreamTarget) -> StreamJob:
    """Track the exact ``row_count`` and distinct ``key_count`` for each ``day``."""
    table = target.table(stream.rows.sparkSession, "days")
    df = stream.rows.selectExpr(
        f"{stream.day} AS day", f"{ident(key)} AS key", ARRIVAL_TIME_EXPR
    )
    # Count each row under its own key and under the null key, which holds the daily total.
    counts_df = aggregate(
        df.filter("day IS NOT NULL").selectExpr(
            "day", "_arrival", "explode(array_distinct(array(key, NULL))) AS key"
        ),
        ["day", "key"],
        "count(*) AS row_count",
        IS_NEW_EXPR,
    )

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        daily_df = updates_df.selectExpr(
            "day", "row_count", "bigint(is_new AND key IS NOT NULL) AS key_count"
        )
        if table.latest_version() is not None:
            daily_df = daily_df.unionByName(table.read())
        totals_df = aggregate(
            daily_df,
            ["day"],
            "max(row_count) AS row_count",
            "sum(key_count) AS key_count",
        )
        table.replace(totals_df, batch_id)

    return target.feed(
        counts_df, table, write_batch, target.state_per_key(df.sparkSession)
    )


def maintain_orphan_report(
    children_df: DataFrame,
    parents_df: DataFrame,
    key: str,
    target: StreamTarget,
    lookback_days: int = 7,
) -> StreamJob:
    """Report child rows with no parent in the ``lookback_days`` ending on their ``batch_date``.

    A child that arrives before its parent is reported until the parent arrives. Parents are
    stored in a table. Each micro-batch reads only the parent dates in its children's lookback
    windows, and only the report dates that its parents can match. It writes only changes: new
    orphans, and tombstones for the keys and dates whose parent has now arrived.
    """
    spark = children_df.sparkSession
    key_expr = ident(key)
    parent_table = target.table(spark, "parents")
    orphan_table = target.table(spark, "orphans")
    combined_df = children_df.selectExpr("*", "false AS _is_parent").unionByName(
        parents_df.filter(f"{key_expr} IS NOT NULL").selectExpr(
            key_expr, "batch_date", "true AS _is_parent"
        ),
        allowMissingColumns=True,
    )

    join_keys = [key, "batch_date"]
    join_condition = F.expr(
        f"{key_expr} = _parent AND datediff(batch_date, _day) BETWEEN 0 AND {lookback_days - 1}"
    )

    def find_matched_keys(df: DataFrame, parent_keys_df: DataFrame) -> DataFrame:
        child_keys_df = df.select(key_expr, "batch_date").distinct()
        return child_keys_df.join(
            parent_keys_df.toDF("_parent", "_day"), join_condition, "semi"
        )

    def read_orphans(date_filter: str = "true") -> DataFrame:
        entries_df = orphan_table.read().filter(date_filter)
        tombstones_df = entries_df.filter("_is_cleared").select(key_expr, "batch_date")
        orphans_df = lookup_join(
            entries_df.filter("NOT _is_cleared"), tombstones_df, join_keys, "anti"
        )
        return orphans_df.select(*map(ident, children_df.columns))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        date_exprs = (
            "if(_is_parent, NULL, batch_date)",
            "if(_is_parent, batch_date, NULL)",
        )
        bound_exprs = (
            f"{agg}({expr})" for expr in date_exprs for agg in ("min", "max")
        )
        batch_df, date_bounds = pin_and_measure(batch_df, *bound_exprs)
        min_child_date, max_child_date, min_parent_date, max_parent_date = map(
            literal, date_bounds
        )
        new_parents_df = (
            batch_df.filter("_is_parent").select(key_expr, "batch_date").distinct()
        )
        parent_table.add(new_parents_df.sortWithinPartitions("batch_date"), batch_id)
        parent_filter = f"batch_date BETWEEN date_sub({min_child_date}, {lookback_days - 1}) AND {max_child_date}"
        new_children_df = batch_df.filter("NOT _is_parent").withColumnRenamed(
            "_is_parent", "_is_cleared"
        )
        changes_df = lookup_join(
            new_children_df,
            find_matched_keys(
                new_children_df, parent_table.read().filter(parent_filter)
            ),
            join_keys,
            "anti",
        )
        if orphan_table.latest_version() is not None:
            orphan_filter = f"batch_date BETWEEN {min_parent_date} AND date_add({max_parent_date}, {lookback_days - 1})"
            tombstones_df = with_columns(
                find_matched_keys(read_orphans(orphan_filter), new_parents_df),
                _is_cleared="true",
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        orphan_table.add(changes_df.sortWithinPartitions("batch_date"), batch_id)

    return replace(
        target.feed(combined_df, orphan_table, write_batch), read=read_orphans
    )


def _aggregate_ledger(
    streams: Mapping[str, Dated], group_keys: Sequence[str]
) -> DataFrame:
    combined_df = union_all(
        stream.rows.selectExpr(
            f"{literal(name)} AS dataset",
            "batch_date",
            "run_ts",
            f"{stream.day} AS day",
        )
        for name, stream in streams.items()
    )
    return aggregate(
        combined_df,
        group_keys,
        "count(*) AS row_count",
        "max(run_ts) AS last_run_ts",
        "min(day) AS first_date",
        "max(day) AS last_date",
    ).selectExpr("*", "coalesce(first_date = batch_date, false) AS passed")

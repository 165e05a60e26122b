"""Estimate robust generation parameters using sigma clipping."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from understudy.functions.numbers import finite
from understudy.functions.sql import aggregate, constant, with_columns
from understudy.operators import columns as cols
from understudy.operators.columns import Family, Tables
from understudy.session import run_concurrently, create_local_df
from understudy.sources.scratch import pin


@dataclass(frozen=True)
class _Kept:
    """Summary statistics for a column's retained values."""

    count: int = 0
    mean: float | None = None
    std: float | None = None
    low: float | None = None
    high: float | None = None

    @classmethod
    def of(
        cls, count: int, mean: float, variance: float, low: float, high: float
    ) -> "_Kept":
        if low == high:
            return cls(count, low, 0.0, low, high)
        return cls(count, mean, math.sqrt(max(variance, 0.0)), low, high)

    def has_outliers(self, n_sigma: float) -> bool:
        return max(self.high - self.mean, self.mean - self.low) > n_sigma * self.std


def trim_outliers(
    tables: Tables, n_sigma: float = 3.0, max_passes: int = 20
) -> DataFrame:
    """Iteratively drop values more than ``n_sigma`` standard deviations from their column's mean.

    Stops when no outliers remain or after ``max_passes``. Returns the final statistics for each
    numeric column, with ``passes`` counting the passes that dropped values. The tables are reduced
    to value counts once, and each pass aggregates those counts for all unconverged columns at once.
    """
    spark = next(iter(tables.values())).sparkSession
    columns = cols.list_columns(tables, Family.NUMERIC)
    values_df = cols.unpivot_columns(tables, columns, finite).dropna()
    initial_stats_df = aggregate(
        values_df,
        ["column_no"],
        "count(*)",
        "avg(value)",
        "var_samp(value)",
        "min(value)",
        "max(value)",
    )
    counts_df, initial_rows = run_concurrently(
        spark,
        lambda: pin(aggregate(values_df, ["column_no", "value"], "count(*) AS n")),
        initial_stats_df.collect,
    )
    initial_stats = {
        column_no: _Kept.of(*aggregates) for column_no, *aggregates in initial_rows
    }
    column_stats = dict(initial_stats)
    passes = dict.fromkeys(initial_stats, 0)
    for _ in range(max_passes):
        unconverged = {
            column_no: stats
            for column_no, stats in column_stats.items()
            if stats.has_outliers(n_sigma)
        }
        if not unconverged:
            break
        for column_no, *aggregates in _run_trim_pass(
            counts_df, unconverged, n_sigma
        ).collect():
            column_stats[column_no] = _Kept.of(*aggregates)
            passes[column_no] += 1

    def build_report_row(column: cols.TableColumn) -> tuple:
        final = column_stats.get(column.number, _Kept())
        initial = initial_stats.get(column.number, _Kept())
        counts = (
            passes.get(column.number, 0),
            final.count,
            initial.count - final.count,
        )
        return (
            column.dataset,
            column.name,
            *counts,
            final.mean,
            final.std,
            final.low,
            final.high,
        )

    return create_local_df(
        spark,
        map(build_report_row, columns),
        """dataset string, column_name string, passes int, kept_count bigint, dropped_count bigint,
           mean double, std double, min_value double, max_value double""",
    )


def _run_trim_pass(
    counts_df: DataFrame, column_stats: Mapping[int, _Kept], n_sigma: float
) -> DataFrame:
    """Run one clipping pass and return the updated statistics.

    Sums are centred on the previous mean to avoid catastrophic cancellation.
    """
    bounds = [
        stats
        and {
            "mean": stats.mean,
            "reach": n_sigma * stats.std,
            "low": stats.low,
            "high": stats.high,
        }
        for stats in map(column_stats.get, range(max(column_stats) + 1))
    ]
    bounds_type = (
        "array<struct<mean: double, reach: double, low: double, high: double>>"
    )
    with_bounds_df = with_columns(
        counts_df, was=f"get({constant(bounds, bounds_type)}, column_no)"
    )
    inliers_df = with_columns(with_bounds_df, offset="value - was.mean").filter(
        "value BETWEEN was.low AND was.high AND abs(offset) <= was.reach"
    )
    return aggregate(
        inliers_df,
        ["column_no"],
        "sum(n)",
        "max(was.mean) + sum(n * offset) / sum(n)",
        "try_divide(sum(n * offset * offset) - pow(sum(n * offset), 2) / sum(n), sum(n) - 1)",
        "min(value)",
        "max(value)",
    )

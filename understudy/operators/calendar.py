"""Latest dates, lookback windows, and checks that row dates match their batch date."""

from collections.abc import Mapping
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from understudy.functions.dates import parse_date
from understudy.functions.sql import aggregate, ident, literal, union_all
from understudy.operators import columns as cols
from understudy.session import map_concurrently, create_local_df


class Dated(NamedTuple):
    """A DataFrame and the name of its date, timestamp or ISO date string column."""

    rows: DataFrame
    column: str

    @property
    def day(self) -> str:
        """SQL expression that parses the column as a date."""
        return parse_date(ident(self.column), self.rows.schema[self.column].dataType)


def report_latest_days(tables: Mapping[str, Dated]) -> DataFrame:
    """Return the latest valid date and the number of unparseable values for each table."""
    return union_all(
        table.rows.selectExpr(
            f"{literal(dataset)} AS dataset",
            f"{literal(table.column)} AS column_name",
            f"max({table.day}) AS max_date",
            f"count({ident(table.column)}) - count({table.day}) AS unreadable_count",
        )
        for dataset, table in tables.items()
    )


def get_latest_day(table: Dated) -> date | None:
    """Return the latest valid date, or None if there is none or the column is missing."""
    if table.column not in table.rows.columns:
        return None
    return table.rows.selectExpr(f"max({table.day})").first()[0]


def filter_last_days(table: Dated, days: int) -> tuple[DataFrame, date | None]:
    """Return the rows and start date of a lookback window ending on the table's latest date.

    The bound is a literal, so the filter is pushed down and older row groups are skipped.
    """
    end = get_latest_day(table)
    start = end and end - timedelta(days=days - 1)
    return table.rows.filter(f"{table.day} >= {literal(start)}"), start


def profile_last_days(
    tables: Mapping[str, Dated], days: Mapping[str, int]
) -> DataFrame:
    """Compute counts and numeric statistics per column over each table's lookback window."""
    spark = next(iter(tables.values())).rows.sparkSession
    results = map_concurrently(
        spark, lambda name: filter_last_days(tables[name], days[name]), tables
    )
    recent_dfs = {name: df for name, (df, _) in zip(tables, results)}
    start_dates_df = create_local_df(
        spark,
        [(name, start) for name, (_, start) in zip(tables, results) if start],
        "dataset string, window_start date",
    )
    statistics = [cols.MIN_VALUE, cols.MAX_VALUE, cols.MEAN, cols.STD]
    return (
        cols.measure_columns(
            recent_dfs, [cols.TOTAL_COUNT, cols.NULL_COUNT, *statistics]
        )
        .join(start_dates_df, "dataset")
        .join(cols.distinct_counts(recent_dfs), "column_no", "left")
        .selectExpr(
            "dataset",
            "column_name",
            "window_start",
            "total_count",
            "null_count",
            "coalesce(n_unique, 0) AS n_unique",
            *(measure.name for measure in statistics),
        )
    )


def batch_calendar(tables: Mapping[str, Dated]) -> DataFrame:
    """Return a status for each dataset and day in the overall ``batch_date`` range.

    The status is ``missing`` if the batch has no rows, ``undated`` if no row has a date,
    ``off_day`` if any row's date differs from the batch date, and ``ok`` otherwise.
    """
    dates_df = union_all(
        table.rows.selectExpr(
            f"{literal(name)} AS dataset", "batch_date", f"{table.day} AS day"
        )
        for name, table in tables.items()
    )
    batch_stats_df = aggregate(
        dates_df,
        ["dataset", "batch_date"],
        "count(*) AS row_count",
        "count_if(day < batch_date) AS early_rows",
        "count_if(day > batch_date) AS late_rows",
        "count_if(day IS NULL) AS undated_rows",
        "min(day) AS first_date",
        "max(day) AS last_date",
    )
    date_spine_df = dates_df.selectExpr(
        "explode(sequence(min(batch_date), max(batch_date))) AS batch_date"
    )
    expected_df = date_spine_df.selectExpr(
        f"explode(array({', '.join(map(literal, tables))})) AS dataset", "batch_date"
    )
    return (
        expected_df.join(batch_stats_df, ["dataset", "batch_date"], "left")
        .fillna(0)
        .selectExpr(
            "*",
            """CASE WHEN row_count = 0 THEN 'missing'
                    WHEN undated_rows = row_count THEN 'undated'
                    WHEN early_rows + late_rows > 0 THEN 'off_day' ELSE 'ok' END AS verdict""",
        )
    )

"""Exploratory summaries and previews for tables of any schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from understudy.functions.sql import constant, ident, idents
from understudy.operators import columns as cols
from understudy.operators.columns import Family, Measure, Tables
from understudy.operators.profile import with_quartiles

PREVIEW_ROWS = 20

_DISTINCT_WITH_NULL_EXPR = (
    "coalesce(n_unique, 0) + int(null_count > 0) AS distinct_count"
)


def shape(tables: Tables) -> DataFrame:
    """Return each column's position and type, with the row and column counts of its table."""
    column_counts = constant(
        {name: len(df.columns) for name, df in tables.items()}, "map<string,int>"
    )
    return cols.measure_columns(tables, [cols.TOTAL_COUNT]).selectExpr(
        "dataset",
        "column_name",
        "ordinal",
        "data_type",
        "total_count AS row_count",
        f"{column_counts}[dataset] AS column_count",
    )


def count_nulls(tables: Tables) -> DataFrame:
    """Count the nulls in each column."""
    stats_df = cols.measure_columns(tables, [cols.NULL_COUNT])
    return stats_df.select("dataset", "column_name", "null_count")


def null_rates(tables: Tables) -> DataFrame:
    """Return each column's row count, null count and null rate (1 for an empty table)."""
    stats_df = cols.measure_columns(tables, [cols.TOTAL_COUNT, cols.NULL_COUNT])
    rate_expr = "coalesce(try_divide(null_count, total_count), 1D) AS null_rate"
    return stats_df.selectExpr(
        "dataset", "column_name", "total_count", "null_count", rate_expr
    )


def count_distinct(tables: Tables) -> DataFrame:
    """Return the exact distinct count of each column, counting null as a value."""
    return (
        cols.measure_columns(tables, [cols.NULL_COUNT])
        .join(cols.distinct_counts(tables), "column_no", "left")
        .selectExpr("dataset", "column_name", _DISTINCT_WITH_NULL_EXPR)
    )


def explore(tables: Tables) -> DataFrame:
    """Return the type, null count, exact distinct count and summary statistics of each column.

    Numeric statistics exclude NaN and infinities, and quartiles are not interpolated.
    """
    measures = [
        cols.TOTAL_COUNT,
        cols.NULL_COUNT,
        cols.MEAN,
        Measure(
            "std", "double", f"stddev_samp({cols.FINITE_VALUE_EXPR})", [Family.NUMERIC]
        ),
        cols.MIN_VALUE,
        cols.MAX_VALUE,
        Measure("min_text", "string", "min({c})", [Family.STRING]),
        Measure("max_text", "string", "max({c})", [Family.STRING]),
        cols.MIN_TS,
        cols.MAX_TS,
    ]
    stats_df = cols.measure_columns(tables, measures)
    profile_df = stats_df.join(cols.distinct_counts(tables), "column_no", "left")
    return with_quartiles(profile_df, tables).selectExpr(
        "dataset",
        "column_name",
        "ordinal",
        "data_type",
        "total_count AS row_count",
        "null_count",
        _DISTINCT_WITH_NULL_EXPR,
        "mean",
        "std",
        "min_value AS min_number",
        "q25",
        "q50",
        "q75",
        "max_value AS max_number",
        "min_text",
        "max_text",
        "min_ts",
        "max_ts",
    )


def first_rows(
    df: DataFrame, order_by: Sequence[str] = (), limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``limit`` rows by ``order_by``, or arbitrary rows if no order is given."""
    return (df.orderBy(*map(ident, order_by)) if order_by else df).limit(limit)


def first_rows_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    limit: int = PREVIEW_ROWS,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered in ``row_no``.

    Spark applies the limit before the shuffle, so a large group costs no more than a small one.
    """
    window = f"PARTITION BY {idents(group_cols)} ORDER BY {idents(order_by)}"
    ranked_df = df.selectExpr("*", f"row_number() OVER ({window}) AS row_no")
    return ranked_df.filter(f"row_no <= {limit}")

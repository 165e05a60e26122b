"""Queries that describe and profile the historical tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from understudy.operators import calendar, describe, profile
from understudy.operators.columns import (
    TOTAL_COUNT,
    Family,
    measure_columns,
    select_by_family,
)
from understudy.queries import tables as t
from understudy.sources.history import History

_DATE_COLUMNS = {t.ORDERS: t.PURCHASE_TIME, t.ITEMS: t.SHIPPING_LIMIT}
_STATISTICS = """dataset column_name kind total_count null_count null_rate min_value max_value
    mean std median q25 q75 n_unique min_ts max_ts range_days true_count true_rate""".split()


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema and size of each historical table."""
    return describe.shape(t.load_all(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each historical column."""
    return describe.count_nulls(t.load_all(spark, data_dir))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of each historical column, counting null as a value."""
    return describe.count_distinct(t.load_all(spark, data_dir))


def preview_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 sellers ordered by ID."""
    return describe.first_rows(t.load(spark, data_dir, t.SELLERS), ["seller_id"])


def preview_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of each stored orders file."""
    orders = t.load(spark, data_dir, t.ORDER_BATCHES).drop("batch_date", "run_ts")
    preview_df = describe.first_rows_per_group(orders, ["file_name"], ["row_id"])
    return preview_df.selectExpr("file_name", "row_no", "* EXCEPT (file_name, row_no)")


def explore_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary of each column in the customers, items and reviews tables."""
    return describe.explore(
        t.load_all(spark, data_dir, t.CUSTOMERS, t.ITEMS, t.REVIEWS)
    )


def profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the historical column statistics used to generate synthetic rows."""
    return (
        History(spark, data_dir)
        .full_profile(t.SHOP, datetime.now())
        .select(_STATISTICS)
    )


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null rate of each column."""
    return describe.null_rates(t.load_all(spark, data_dir))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean and standard deviation of each numeric column."""
    return _profile_type_family(
        spark, data_dir, Family.NUMERIC, "min_value", "max_value", "mean", "std"
    )


def profile_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and quartiles of each numeric column."""
    numeric_tables = select_by_family(t.load_all(spark, data_dir), Family.NUMERIC)
    profile_df = profile.with_quartiles(
        measure_columns(numeric_tables, [TOTAL_COUNT]), numeric_tables
    )
    return profile_df.select("dataset", "column_name", "median", "q25", "q75").dropna()


def profile_datetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the range of each date or timestamp column."""
    return _profile_type_family(
        spark, data_dir, Family.DATETIME, "min_ts", "max_ts", "range_days"
    )


def profile_boolean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and rate of true values in each boolean column."""
    return _profile_type_family(
        spark, data_dir, Family.BOOLEAN, "true_count", "true_rate"
    )


def classify_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each string column as ID, categorical or free text using exact counts."""
    return _profile_type_family(spark, data_dir, Family.STRING, "kind", "n_unique")


def profile_id_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile ID columns, including the pattern used to generate synthetic IDs."""
    fields = (
        "n_unique",
        "min_length",
        "max_length",
        "avg_length",
        "sample_values AS sample_ids",
    )
    return _profile_type_family(
        spark, data_dir, Family.STRING, *fields, "id_pattern", kind="id"
    )


def profile_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile free-text columns, including the mean length and 50 sample values of each."""
    fields = ("n_unique", "avg_length", "sample_values")
    return _profile_type_family(spark, data_dir, Family.STRING, *fields, kind="text")


def profile_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute value frequencies for each categorical column."""
    return profile.category_frequencies(t.load_all(spark, data_dir))


def profile_lookback_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each dated dataset over its configured lookback window."""
    lookback_days = {name: t.SHOP[name].lookback_days for name in _DATE_COLUMNS}
    return calendar.profile_last_days(
        t.load_dated(spark, data_dir, _DATE_COLUMNS), lookback_days
    )


def orders_in_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical orders in the lookback window, as profiled with ``apply_lookback``."""
    orders = calendar.Dated(t.load(spark, data_dir, t.ORDERS), t.PURCHASE_TIME)
    recent_df, _ = calendar.filter_last_days(orders, t.SHOP[t.ORDERS].lookback_days)
    return recent_df


def latest_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest date in timestamp, date and ISO string columns."""
    date_columns = _DATE_COLUMNS | {t.CUSTOMERS: "signup_day", t.REVIEWS: "answered_at"}
    return calendar.report_latest_days(t.load_dated(spark, data_dir, date_columns))


def _profile_type_family(
    spark: SparkSession,
    data_dir: str,
    family: Family,
    *fields: str,
    kind: str | None = None,
) -> DataFrame:
    """Return the given profile fields for a type family's columns, optionally filtered by kind.

    Columns outside the family are not read.
    """
    tables = select_by_family(t.load_all(spark, data_dir), family)
    profile_df = profile.profile_tables(tables, count_named_ids=kind != "text")
    kind_filter = f"kind = '{kind}'" if kind else "kind != 'unknown'"
    return profile_df.filter(kind_filter).selectExpr("dataset", "column_name", *fields)

"""Data integrity checks for historical tables and stored batches."""

from pyspark.sql import DataFrame, SparkSession

from understudy.functions.sql import union_all
from understudy.operators import calendar, fidelity, integrity
from understudy.operators.calendar import Dated
from understudy.plans.validation import validate_file_dates
from understudy.queries import tables as t

_ORDER_TIME_RULES = {
    "approved_after_purchase": ("approved_at", t.PURCHASE_TIME),
    "delivered_after_purchase": ("delivered_at", t.PURCHASE_TIME),
    "delivered_after_approval": ("delivered_at", "approved_at"),
}
_ITEM_TIME_RULES = {"shipping_after_purchase": (t.SHIPPING_LIMIT, t.PURCHASE_TIME)}


def check_batch_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each stored orders file's date range and whether its name matches the earliest date."""
    return validate_file_dates(
        Dated(t.load(spark, data_dir, t.ORDER_BATCHES), t.PURCHASE_TIME)
    )


def check_batch_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing batch dates and count rows dated before or after their batch date."""
    date_columns = {t.ORDER_BATCHES: t.PURCHASE_TIME, t.ITEM_BATCHES: t.SHIPPING_LIMIT}
    return calendar.batch_calendar(t.load_dated(spark, data_dir, date_columns))


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphan keys and fan-out (child rows per parent row) for each declared foreign key."""
    tables = t.load_all(spark, data_dir)
    return union_all(
        integrity.check_foreign_key(
            tables[child.name], dep.foreign_key, tables[dep.dataset], dep.reference_key
        ).selectExpr(
            f"'{child.name}' AS child_table",
            f"'{dep.foreign_key}' AS child_column",
            f"'{dep.dataset}' AS parent_table",
            "* EXCEPT (coverage_pct, coverage)",
        )
        for child in t.SHOP
        for dep in child.dependencies
    )


def check_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the percentage of geolocation postal codes that appear in the customers table."""
    locations, customers = t.load_all(
        spark, data_dir, t.GEOLOCATION, t.CUSTOMERS
    ).values()
    (dep,) = t.SHOP[t.GEOLOCATION].dependencies
    return integrity.check_foreign_key(
        locations, dep.foreign_key, customers, dep.reference_key
    ).selectExpr(
        "child_keys AS geolocation_codes",
        "parent_keys AS customer_codes",
        "child_keys - orphan_keys AS shared_codes",
        "coverage_pct",
        "coverage AS verdict",
    )


def check_declared_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each dataset's declared key, distinguishing exact duplicates from conflicting rows."""
    return union_all(
        integrity.check_declared_key(df, t.SHOP[name].key_columns).selectExpr(
            f"'{name}' AS dataset", "*"
        )
        for name, df in t.load_all(spark, data_dir).items()
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate IDs in each dataset that has an ID column."""
    names = [dataset.name for dataset in t.SHOP if dataset.id_column]
    return union_all(
        integrity.check_unique(df, [t.SHOP[name].id_column]).selectExpr(
            f"'{name}' AS dataset", "*"
        )
        for name, df in t.load_all(spark, data_dir, *names).items()
    )


def list_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored order IDs that are duplicated in the batches or exist in the historical data."""
    synthetic_df, history_df = t.load_all(
        spark, data_dir, t.ORDER_BATCHES, t.ORDERS
    ).values()
    return integrity.find_reused_ids(synthetic_df, history_df, "order_id")


def check_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count out-of-order purchase, approval, shipping and delivery timestamps.

    Historical and synthetic data are reported separately.
    """
    reports = []
    for side, (orders, items) in t.load_history_and_synthetic(spark, data_dir).items():
        joined_df = integrity.with_earliest_parent_time(
            items, orders, "order_id", t.PURCHASE_TIME
        )
        for df, rules in ((orders, _ORDER_TIME_RULES), (joined_df, _ITEM_TIME_RULES)):
            reports.append(
                integrity.check_time_order(df, rules).selectExpr(
                    f"'{side}' AS side", "*"
                )
            )
    return union_all(reports)


def check_profile_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unseen categories and numbers outside the historical range in the stored batches."""
    (orders, items), (new_orders, new_items) = t.load_history_and_synthetic(
        spark, data_dir
    ).values()
    id_columns = ["row_id", "batch_date"]
    violations = {
        t.ORDER_BATCHES: fidelity.find_unseen_categories(
            new_orders, orders, "order_status", id_columns
        ),
        t.ITEM_BATCHES: fidelity.find_out_of_range_values(
            new_items, items, t.ITEM_NUMERIC_COLUMNS, id_columns
        ),
    }
    return union_all(
        df.selectExpr(
            f"'{name}' AS dataset", "row_id", "column_name", "batch_date", "reason"
        )
        for name, df in violations.items()
    )


def check_history_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find synthetic items that match a historical sale, to catch leaks before data is shared."""
    synthetic_df, history_df = t.load_all(
        spark, data_dir, t.ITEM_BATCHES, t.ITEMS
    ).values()
    join_keys = ["product_id", "seller_id", "price", "freight_value"]
    return fidelity.find_copied_rows(
        synthetic_df, history_df, join_keys, "order_id"
    ).selectExpr(
        "row_id", "batch_date", "history_rows", "history_owners AS history_orders"
    )

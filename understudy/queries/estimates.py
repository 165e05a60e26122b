"""Fast approximate queries over historical data, each with a documented error tolerance."""

from pyspark.sql import DataFrame, SparkSession

from understudy.operators import sketches
from understudy.operators.calendar import Dated
from understudy.operators.nearest import find_nearest_points
from understudy.queries import tables as t


def approx_column_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each string column using distinct counts accurate to within a few percent."""
    return sketches.estimate_string_kinds(t.load_all(spark, data_dir))


def approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles of each numeric column with a rank error of at most 0.01%."""
    numeric_tables = (name for name in t.SHOP.names if name != t.ORDERS)
    return sketches.estimate_quartiles(t.load_all(spark, data_dir, *numeric_tables))


def approx_key_pool_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling 30-day and cumulative distinct customers to size key pools."""
    orders = Dated(t.load(spark, data_dir, t.ORDERS), t.PURCHASE_TIME)
    return sketches.distinct_keys_over_time(orders, "customer_id").toDF(
        "purchase_day",
        "order_rows",
        "day_customers",
        "window_customers",
        "total_customers",
    )


def approx_orphan_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned order IDs in the items, with no false positives and few false negatives."""
    items, orders = t.load_all(spark, data_dir, t.ITEMS, t.ORDERS).values()
    return sketches.find_orphans_by_hash(items, orders, "order_id").toDF(
        "order_id", "item_rows"
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values in at least 1% of rows. Uniform generation would lose this skew."""
    items, orders = t.load_all(spark, data_dir, t.ITEMS, t.ORDERS).values()
    item_hot_keys = sketches.find_frequent_values(
        items, ["order_id", "product_id", "seller_id"]
    )
    return item_hot_keys.unionByName(
        sketches.find_frequent_values(orders, ["customer_id"])
    )


def approx_nearest_history_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each synthetic item's approximate nearest neighbor in the historical data.

    Useful for detecting near-duplicates and outliers.
    """
    synthetic_df, history_df = t.load_all(
        spark, data_dir, t.ITEM_BATCHES, t.ITEMS
    ).values()
    return find_nearest_points(
        synthetic_df, history_df, ["price", "freight_value"]
    ).selectExpr(
        "row_id", "near_x AS history_price", "near_y AS history_freight", "distance"
    )

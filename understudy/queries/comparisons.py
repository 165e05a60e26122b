"""Queries that compare stored synthetic batches with historical data."""

from pyspark.sql import DataFrame, SparkSession

from understudy.functions.sql import union_all
from understudy.operators import fidelity
from understudy.queries import tables as t
from understudy.session import map_concurrently, run_concurrently
from understudy.sources.scratch import pin


def profile_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric columns of each item batch and measure drift to identify bad runs."""
    synthetic_df, history_df = t.load_all(
        spark, data_dir, t.ITEM_BATCHES, t.ITEMS
    ).values()
    return fidelity.measure_batch_drift(
        synthetic_df, history_df, t.ITEM_NUMERIC_COLUMNS
    )


def compare_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of items per order in historical and synthetic data."""
    return union_all(
        fidelity.fanout_histogram(orders, items, "order_id")
        .selectExpr(f"'{side}'", "*")
        .toDF("side", "item_count", "order_count", "order_share")
        for side, (orders, items) in t.load_history_and_synthetic(
            spark, data_dir
        ).items()
    )


def compare_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare numeric item columns by mean, standard deviation and Kolmogorov-Smirnov distance."""
    history_df, synthetic_df = t.load_all(
        spark, data_dir, t.ITEMS, t.ITEM_BATCHES
    ).values()
    return fidelity.compare_numeric_distributions(
        history_df, synthetic_df, t.ITEM_NUMERIC_COLUMNS
    )


def compare_category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare order status and foreign key frequencies in historical and synthetic data."""
    (orders, items), (synthetic_orders, synthetic_items) = t.load_history_and_synthetic(
        spark, data_dir
    ).values()
    return union_all(
        run_concurrently(
            spark,
            lambda: fidelity.compare_categorical_distributions(
                orders, synthetic_orders, ["order_status", "customer_id"]
            ),
            lambda: fidelity.compare_categorical_distributions(
                items, synthetic_items, ["product_id", "seller_id"]
            ),
        )
    )


def compare_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare price, freight and product weight correlations to show which synthetic data loses."""
    columns = ["freight_value", "price", "weight_g"]
    items_by_side = t.load_items_with_weight(spark, data_dir)

    def compute_correlations(side: str) -> DataFrame:
        correlations_df = fidelity.correlations(
            pin(items_by_side[side].select(columns)), columns
        )
        return correlations_df.selectExpr(f"'{side}' AS side", "*")

    return union_all(map_concurrently(spark, compute_correlations, items_by_side))

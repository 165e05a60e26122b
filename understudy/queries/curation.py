"""Jobs that write cleaned, subsetted, repaired or merged copies of the tables."""

from pyspark.sql import DataFrame, SparkSession

from understudy.functions.draws import DEFAULT_SEED
from understudy.plans.cleaning import drop_orphans
from understudy.plans.rework import merge_batches, repair_batches
from understudy.plans.subset import extract_subset
from understudy.queries import tables as t

# Sort columns for deduplicating historical orders: keep the row at the latest fulfillment stage.
_ORDER_PRECEDENCE = (
    "delivered_at",
    "approved_at",
    t.PURCHASE_TIME,
    "order_status",
    "customer_id",
    "is_gift",
)


def drop_orphans_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine orphaned rows, cascading to their dependent rows."""
    return drop_orphans(
        t.SHOP, t.load_all(spark, data_dir), t.create_scratch_folder(spark, "cleaned")
    )


def extract_related_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the customers in state BQ and their related rows from the other seven tables."""
    tables = t.load_all(spark, data_dir)
    target = t.create_scratch_folder(spark, "subset")
    return extract_subset(t.SHOP, tables, t.CUSTOMERS, "customer_state = 'BQ'", target)


def repair_foreign_keys(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Write the item batches with null or orphaned foreign keys replaced by valid ones."""
    tables = t.load_all(
        spark, data_dir, t.ITEM_BATCHES, t.ORDER_BATCHES, t.PRODUCTS, t.SELLERS
    )
    parents = tables | {t.ORDERS: tables[t.ORDER_BATCHES]}
    repaired_df = repair_batches(
        t.SHOP[t.ITEMS],
        tables[t.ITEM_BATCHES],
        parents,
        t.create_scratch_folder(spark, "repaired"),
        seed,
    )
    return repaired_df.selectExpr(
        "row_id",
        "order_id",
        "product_id",
        "seller_id",
        *(
            f"{entity}_id_repaired AS {entity}_repaired"
            for entity in ("order", "product", "seller")
        ),
    )


def merge_batches_into_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the order batches into a copy of the historical orders, keeping one row per order."""
    history_df, batches_df = t.load_all(
        spark, data_dir, t.ORDERS, t.ORDER_BATCHES
    ).values()
    target_path = t.create_scratch_folder(spark, "merged").root
    return merge_batches(
        history_df, batches_df, "order_id", _ORDER_PRECEDENCE, target_path
    )

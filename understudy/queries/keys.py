"""Queries for key pools, key sampling and lookups by key."""

from pyspark.sql import DataFrame, SparkSession

from understudy.functions.draws import DEFAULT_SEED, Draws
from understudy.functions.sql import union_all
from understudy.operators import integrity, keys
from understudy.operators.keys import KeyPool
from understudy.plans.links import ParentKeyPools
from understudy.queries import tables as t
from understudy.session import map_concurrently


def key_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parent keys child rows can reference: synthetic if available, else historical."""
    parent_pools = ParentKeyPools(t.workspace_with_batches(spark, data_dir))

    def get_keys(name: str) -> DataFrame:
        return parent_pools.all_keys(name, t.SHOP[name].id_column)

    return union_all(
        map_concurrently(
            spark, get_keys, (t.ORDERS, t.CUSTOMERS, t.PRODUCTS, t.SELLERS)
        )
    )


def sample_keys_distinct(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample 80% of the order IDs without replacement, in random order."""
    pool = KeyPool.of(t.load(spark, data_dir, t.ORDERS), "order_id", Draws.of(seed))
    return keys.sample_keys(pool, pool.size * 4 // 5, Draws.of(seed)).toDF(
        "draw_no", "order_id"
    )


def sample_keys_with_replacement(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample sold product IDs uniformly with replacement, drawing ten times the pool size."""
    pool = KeyPool.of(t.load(spark, data_dir, t.ITEMS), "product_id", Draws.of(seed))
    return keys.sample_keys(pool, pool.size * 10, Draws.of(seed)).toDF(
        "draw_no", "product_id"
    )


def sample_recent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recent 80% of the stored order IDs, ranked by recency."""
    orders = t.load(spark, data_dir, t.ORDER_BATCHES)
    ranked = keys.rank_by_recency(orders, "order_id", ["batch_date", "row_id"])
    recent_df = ranked.rows.filter(f"recency_rank <= {ranked.count * 4 // 5}")
    return recent_df.select("order_id", "recency_rank", "batch_date")


def related_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one historical item for each product referenced by the stored items."""
    history_df, synthetic_df = t.load_all(
        spark, data_dir, t.ITEMS, t.ITEM_BATCHES
    ).values()
    return keys.one_row_per_key(
        history_df, synthetic_df, "product_id", ["order_id", "seller_id", "price"]
    )


def discover_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise containment between ID columns to find candidate foreign keys."""
    names = (name for name in t.SHOP.names if name != t.GEOLOCATION)
    return integrity.discover_links(t.load_all(spark, data_dir, *names))

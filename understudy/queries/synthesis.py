"""Queries that preview synthetic data for each column kind without writing a batch.

Each result has the same row count as its source table.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from understudy.functions.draws import DEFAULT_SEED, Draws
from understudy.functions.numbers import round_to_decimals
from understudy.models.mixture import fit_log_mixture
from understudy.operators.keys import KeyPool, batch_slots
from understudy.operators.profile import TableProfile
from understudy.operators.synthesize import generate_table, generate_row_numbers
from understudy.queries import tables as t
from understudy.session import map_concurrently


def synthetic_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate product columns with historical null rates; the unsupported column is all null."""
    return _generate_from_history(
        spark, data_dir, t.PRODUCTS, "category", "photo_count", "product_tags"
    )


def synthetic_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate new IDs in both formats used by payments: 32-digit hex and UUID."""
    return _generate_from_history(
        spark, data_dir, t.PAYMENTS, "order_id", "transaction_id"
    )


def synthetic_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample numeric item columns from normal distributions clamped to the historical range."""
    return _generate_from_history(spark, data_dir, t.ITEMS, *t.ITEM_NUMERIC_COLUMNS)


def synthetic_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample order statuses uniformly."""
    return _generate_from_history(spark, data_dir, t.ORDERS, "order_status")


def synthetic_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw review comments from a sample of 50 historical values."""
    return _generate_from_history(spark, data_dir, t.REVIEWS, "review_comment")


def synthetic_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate gift flags with the historical true, false and null rates."""
    return _generate_from_history(spark, data_dir, t.ORDERS, "is_gift")


def synthetic_times_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate review timestamps on days sampled uniformly from the historical date range."""
    return _generate_from_history(spark, data_dir, t.REVIEWS, "created_at")


def synthetic_times_on_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample order timestamps uniformly, to the second, from the day after the last purchase."""
    timestamps = t.load(spark, data_dir, t.ORDERS).select(
        t.PURCHASE_TIME, "approved_at", "delivered_at"
    )
    profile = TableProfile.of(timestamps)
    last_purchase_ts = profile.columns[t.PURCHASE_TIME].max_ts
    next_day = last_purchase_ts and last_purchase_ts.date() + timedelta(days=1)
    return generate_table(spark, profile, profile.row_count, day=next_day)


def synthetic_items_with_learned_prices(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Generate full item rows from their profile, sampling prices from a fitted mixture model."""
    items = t.load(spark, data_dir, t.ITEMS)
    profile, overrides = TableProfile.of(items), {}
    if fit := fit_log_mixture(items, "price"):
        overrides["price"] = round_to_decimals(
            fit[0].amount(Draws.of(DEFAULT_SEED, "row_no")), 2
        )
    return generate_table(spark, profile, profile.row_count, overrides=overrides)


def assign_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one row per historical item with sampled order, product and seller foreign keys."""
    dependencies = t.SHOP[t.ITEMS].dependencies
    tables = t.load_all(
        spark, data_dir, t.ITEMS, *(dep.dataset for dep in dependencies)
    )
    draws = Draws.of(DEFAULT_SEED, "row_no")
    row_count = tables[t.ITEMS].count()
    pools = map_concurrently(
        spark,
        lambda dep: KeyPool.of(tables[dep.dataset], dep.reference_key, draws),
        dependencies,
    )
    df = generate_row_numbers(spark, row_count)
    for dep, pool in zip(dependencies, pools):
        slots = batch_slots(
            draws.within(dep.foreign_key), "0", "row_no", str(row_count)
        )
        df = pool.attach(df, slots, dep.foreign_key)
    return df


def _generate_from_history(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    profile = TableProfile.of(t.load(spark, data_dir, table).select(*columns))
    return generate_table(spark, profile, profile.row_count)

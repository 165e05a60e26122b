"""Helpers for loading the marketplace tables from a data folder and creating workspaces."""

from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from understudy.operators.calendar import Dated
from understudy.operators.geolocation import standardise_geolocation
from understudy.operators.joins import lookup_join
from understudy.operators.regions import Regions
from understudy.plans.workspace import Workspace
from understudy.session import map_concurrently_to_dict
from understudy.settings import Catalog
from understudy.sources.folders import Folder
from understudy.sources.history import History
from understudy.sources.output import OutputFolder
from understudy.sources.parquet import SUFFIX, read_table
from understudy.sources.parts import scan_tables
from understudy.sources.scratch import scratch_folder

PREFIX = "shop_"
SHOP = Catalog.marketplace().with_prefix(PREFIX)

CUSTOMERS = "shop_customers"
SELLERS = "shop_sellers"
PRODUCTS = "shop_products"
ORDERS = "shop_orders"
ITEMS = "shop_order_items"
GEOLOCATION = "shop_geolocation"
PAYMENTS = "shop_payments"
REVIEWS = "shop_reviews"
ORDER_BATCHES = "order_batches"
ITEM_BATCHES = "item_batches"
RAW_RECORDS = "raw_csv_records"
POSTAL_REGIONS = "postal_regions"

BATCH_TABLES = {ORDERS: ORDER_BATCHES, ITEMS: ITEM_BATCHES}
PURCHASE_TIME = SHOP[ORDERS].date_column
SHIPPING_LIMIT = SHOP[ITEMS].date_column
ITEM_NUMERIC_COLUMNS = ("order_item_id", "price", "freight_value")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}{SUFFIX}"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name))


def load_all(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Load the named tables, preserving their order. Defaults to all eight historical tables."""
    return map_concurrently_to_dict(
        spark, lambda name: load(spark, data_dir, name), names or SHOP.names
    )


def load_dated(
    spark: SparkSession, data_dir: str, date_columns: dict[str, str]
) -> dict[str, Dated]:
    tables = load_all(spark, data_dir, *date_columns)
    return {name: Dated(df, date_columns[name]) for name, df in tables.items()}


def load_history_and_synthetic(
    spark: SparkSession, data_dir: str
) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Load ``(orders, items)`` pairs keyed by ``history`` and ``synthetic``."""
    tables = load_all(spark, data_dir, ORDERS, ITEMS, ORDER_BATCHES, ITEM_BATCHES)
    return {
        "history": (tables[ORDERS], tables[ITEMS]),
        "synthetic": (tables[ORDER_BATCHES], tables[ITEM_BATCHES]),
    }


def load_items_with_weight(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Load the ``history`` and ``synthetic`` items, left-joined to products for ``weight_g``."""
    history, synthetic, products = load_all(
        spark, data_dir, ITEMS, ITEM_BATCHES, PRODUCTS
    ).values()
    weights = products.select("product_id", "weight_g")
    return {
        side: lookup_join(items, weights, ["product_id"], "left")
        for side, items in (("history", history), ("synthetic", synthetic))
    }


def load_places(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardise_geolocation(
        load(spark, data_dir, GEOLOCATION), SHOP[GEOLOCATION].places
    )


def load_regions(spark: SparkSession, data_dir: str) -> Regions:
    return Regions.of(load(spark, data_dir, POSTAL_REGIONS))


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    return Folder(spark, scratch_folder(spark, label))


def empty_workspace(spark: SparkSession, data_dir: str, **options: Any) -> Workspace:
    """Create a workspace over the historical data with an empty output folder."""
    options.setdefault("catalog", SHOP)
    output = OutputFolder(spark, scratch_folder(spark, "output"))
    return Workspace(History(spark, data_dir), output, **options)


def workspace_with_batches(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> Workspace:
    """Create a workspace with a new output folder that resumes from the stored batches."""
    archives = {
        dataset: table_path(data_dir, table) for dataset, table in BATCH_TABLES.items()
    }
    output = OutputFolder(spark, scratch_folder(spark, "output"), archives=archives)
    return Workspace(
        History(spark, data_dir), output, SHOP, clock=lambda: now or datetime.now()
    )


def last_run_time(spark: SparkSession, data_dir: str) -> datetime | None:
    """Return the latest run timestamp across the stored order and item batches."""
    file_names = [table + SUFFIX for table in BATCH_TABLES.values()]
    runs = scan_tables(Folder(spark, data_dir), file_names, "run_ts timestamp_ntz")
    return runs.selectExpr("max(run_ts)").first()[0]

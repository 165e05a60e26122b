"""Streaming queries that process all available input and then return their output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from understudy.operators.calendar import Dated
from understudy.operators.profile import TableProfile
from understudy.queries import tables as t
from understudy.sources.folders import Folder
from understudy.sources.parquet import SUFFIX
from understudy.sources.scratch import scratch_folder
from understudy.streaming import monitors
from understudy.streaming.generation import generate_per_key
from understudy.streaming.ingest import convert_records
from understudy.streaming.runner import StreamTarget, read_stream

_RAW_RECORD_SCHEMA = "file_name string, record_no bigint, record_text string"
_ORDER_SCHEMA = """order_id string, customer_id string, order_status string,
    order_purchase_timestamp timestamp_ntz, approved_at timestamp_ntz, delivered_at timestamp_ntz,
    is_gift boolean"""


def stream_convert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw order records into a typed table, quarantining invalid records."""
    records = read_stream(
        Folder(spark, data_dir), t.RAW_RECORDS + SUFFIX, _RAW_RECORD_SCHEMA
    )
    orders = records.filter("file_name = 'orders.csv'").drop("file_name")
    return convert_records(
        orders, StructType.fromDDL(_ORDER_SCHEMA), _create_stream_target(spark)
    ).finish()


def stream_batch_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a ledger of stored batches and their date validation results."""
    streams = {
        table: Dated(
            _read_table_stream(spark, data_dir, table), t.SHOP[dataset].date_column
        )
        for dataset, table in t.BATCH_TABLES.items()
    }
    return monitors.maintain_batch_ledger(
        streams, _create_stream_target(spark)
    ).finish()


def stream_running_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the numeric profile of order items without rescanning them."""
    items = _read_table_stream(spark, data_dir, t.ITEMS)
    return monitors.maintain_numeric_profile(
        items, t.ITEM_NUMERIC_COLUMNS, _create_stream_target(spark)
    ).finish()


def stream_key_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the pool of stored order IDs with an occurrence count for each."""
    orders = _read_table_stream(spark, data_dir, t.ORDER_BATCHES)
    return monitors.maintain_key_pool(
        orders, "order_id", _create_stream_target(spark)
    ).finish()


def stream_orphan_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored items with no matching order in the seven days ending on their batch date."""
    items = _read_table_stream(spark, data_dir, t.ITEM_BATCHES).select(
        "row_id", "batch_date", "order_id"
    )
    orders = _read_table_stream(spark, data_dir, t.ORDER_BATCHES)
    return monitors.maintain_orphan_report(
        items, orders, "order_id", _create_stream_target(spark)
    ).finish()


def stream_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders per purchase day for generation targets, handling late and duplicate rows."""
    orders = Dated(_read_table_stream(spark, data_dir, t.ORDERS), t.PURCHASE_TIME)
    daily_counts = monitors.maintain_daily_counts(
        orders, "order_id", _create_stream_target(spark)
    ).finish()
    return daily_counts.selectExpr(
        "day AS purchase_day",
        "row_count",
        "key_count AS order_count",
        "row_count - key_count AS duplicates",
    )


def stream_generate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate exactly one synthetic payment for each stored order."""
    columns = ["order_id", "payment_method", "installments", "payment_amount"]
    profile = TableProfile.of(t.load(spark, data_dir, t.PAYMENTS).select(columns))
    orders = _read_table_stream(spark, data_dir, t.ORDER_BATCHES)
    return generate_per_key(
        orders, "order_id", profile, _create_stream_target(spark)
    ).finish()


def _read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_stream(Folder(spark, data_dir), name + SUFFIX)


def _create_stream_target(spark: SparkSession) -> StreamTarget:
    return StreamTarget(scratch_folder(spark, "stream"))

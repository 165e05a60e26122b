"""Queries that read and write Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from understudy.queries import tables as t
from understudy.sources.folders import Folder
from understudy.sources.output import OutputFolder
from understudy.sources.parquet import read_matching, replace_tables
from understudy.sources.progress import Progress


def read_item_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read order item keys and prices, pruning all other columns from the scan."""
    columns = ["order_id", "order_item_id", "price"]
    return read_matching(Folder(spark, data_dir), t.SHOP[t.ITEMS].file_pattern, columns)


def rewrite_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reviews as Snappy-compressed Parquet and read them back."""
    reviews = t.load(spark, data_dir, t.REVIEWS)
    return replace_tables(t.create_scratch_folder(spark, "copy"), {t.REVIEWS: reviews})[
        t.REVIEWS
    ]


def split_orders_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite order batches, even if compacted or misnamed, as correctly named daily tables."""
    dataset = t.SHOP[t.ORDERS]
    batches = t.load(spark, data_dir, t.ORDER_BATCHES)
    batch_dates = [day for (day,) in batches.select("batch_date").distinct().collect()]
    if not batch_dates:
        return batches
    output = OutputFolder(spark, t.create_scratch_folder(spark, "days").root)
    partitioned_df = batches.drop("file_name").repartitionByRange(
        "batch_date", "row_id"
    )
    output.store_new_days(
        dataset, partitioned_df, batch_dates, Progress.of_rows(dataset, batches)
    )
    return output.read(dataset).select(batches.columns)

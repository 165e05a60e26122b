"""Queries that generate and write synthetic batches. Batch sizes scale with the historical data."""

import math
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from understudy.errors import RunRefusedError
from understudy.functions.sql import aggregate, constant, literal, union_all
from understudy.plans import generation
from understudy.plans.backfill import BACKFILL_DAYS, backfill
from understudy.plans.daily import run_daily_job
from understudy.plans.resume import daily_linkage_report, resume
from understudy.plans.validation import audit_runs
from understudy.plans.workspace import Workspace
from understudy.queries import tables as t
from understudy.session import map_concurrently, create_local_df
from understudy.settings import Catalog, Dataset

_DAILY_ROWS_SCHEMA = """dataset string, row_no bigint, batch_date date, order_id string,
    customer_id string, product_id string, seller_id string"""


def generate_order_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the next day's orders from the historical profile, using historical customers."""
    return _generate_history_sized_batch(
        t.workspace_with_batches(spark, data_dir), t.ORDERS
    )


def generate_item_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the next day's items, referencing the latest stored orders, products and sellers."""
    return _generate_history_sized_batch(
        t.workspace_with_batches(spark, data_dir), t.ITEMS
    )


def generate_payment_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate payments with decimal amounts and new transaction IDs for the latest stored orders."""
    return _generate_history_sized_batch(
        t.workspace_with_batches(spark, data_dir), t.PAYMENTS
    )


def generate_review_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate reviews for the latest stored orders.

    Review text is sampled, and timestamps fall within the historical range.
    """
    return _generate_history_sized_batch(
        t.workspace_with_batches(spark, data_dir), t.REVIEWS
    )


def generate_customer_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate customers with new IDs."""
    return _generate_history_sized_batch(
        t.empty_workspace(spark, data_dir), t.CUSTOMERS
    )


def generate_product_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate products with bounded numeric values. Tags are null as their type is not profiled."""
    return _generate_history_sized_batch(t.empty_workspace(spark, data_dir), t.PRODUCTS)


def generate_seller_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate sellers, preserving null rates, the active seller ratio and hash lengths."""
    return _generate_history_sized_batch(t.empty_workspace(spark, data_dir), t.SELLERS)


def generate_geolocation_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate coordinates for customer postal codes, with a matching state and city."""
    return _generate_history_sized_batch(
        _workspace_with_regions(spark, data_dir), t.GEOLOCATION
    )


def generate_configured_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate synthetic data for ``lineitem``, a table defined only through configuration."""
    dataset = Dataset("lineitem", "lineitem.parquet", 100_000, date_column="l_shipdate")
    workspace = t.empty_workspace(spark, data_dir, catalog=Catalog([dataset]))
    return _generate_history_sized_batch(workspace, dataset.name)


def generate_all_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a batch for all eight datasets in dependency order and audit the written output."""
    workspace = _workspace_with_regions(spark, data_dir)
    outcomes = generation.generate_all(
        workspace, _history_row_counts(workspace, t.SHOP.names)
    )
    report = generation.generation_report(workspace, outcomes).select(
        "dataset", "level", "status"
    )
    runs = {
        outcome.dataset.name: outcome.batch for outcome in outcomes if outcome.batch
    }
    audit_df = audit_runs(spark, t.SHOP, runs).drop("batch_no", "off_day_rows")
    return report.join(audit_df, "dataset", "left")


def bootstrap_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the base tables once, backfill 409 days of the rest and audit each written batch."""
    workspace = _workspace_with_regions(spark, data_dir)
    row_counts = _history_row_counts(workspace, t.SHOP.names)
    # Round daily orders up to a multiple of five so the review count is an integer.
    orders_per_day = 5 * math.ceil(row_counts[t.ORDERS] / (5 * BACKFILL_DAYS))
    result = backfill(workspace, rows_per_day=orders_per_day, base_rows=row_counts)
    return audit_runs(spark, t.SHOP, result.written)


def daily_fact_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the next daily job and return the keys of its orders, items, payments and reviews."""
    last_run = t.last_run_time(spark, data_dir)
    workspace = t.workspace_with_batches(
        spark, data_dir, last_run and last_run + timedelta(days=1)
    )
    report = create_local_df(spark, [], _DAILY_ROWS_SCHEMA)
    try:
        result = run_daily_job(
            workspace, workspace.history.read(t.SHOP[t.ORDERS]).count()
        )
    except RunRefusedError:
        return report
    for name, batch in result.written.items():
        keys = [column for column in report.columns if column in batch.rows.columns]
        report = report.unionByName(
            batch.rows.selectExpr(f"'{name}' AS dataset", *keys), True
        )
    return report


def generation_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the generation status of orders and items as of the last run date."""
    workspace = t.workspace_with_batches(
        spark, data_dir, t.last_run_time(spark, data_dir)
    )
    return generation.status_report(workspace, list(t.BATCH_TABLES))


def guard_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what two unforced calls and one forced call write per dataset on the last run date."""
    workspace = t.workspace_with_batches(
        spark, data_dir, t.last_run_time(spark, data_dir)
    )
    reports = []
    for name, row_count in _history_row_counts(workspace, list(t.BATCH_TABLES)).items():
        for call_no, force in enumerate((False, False, True), start=1):
            outcome = generation.generate_dataset(
                workspace, name, row_count, force=force
            )
            stored_df = workspace.output.read(t.SHOP[name])
            batch_counts = aggregate(stored_df, ["batch_date"], "count(*) AS n")
            reports.append(
                batch_counts.selectExpr(
                    f"'{name}' AS dataset",
                    f"{call_no} AS call_no",
                    f"'{outcome.status}' AS status",
                    f"date({literal(outcome.batch and outcome.batch.run.first_day)}) AS batch_date",
                    "count(*) AS stored_batches",
                    "coalesce(sum(n), 0) AS stored_rows",
                )
            )
    return union_all(reports)


def resume_stopped_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill items for dates that have only orders, then report on every stored batch date.

    The lag is zero because the stored runs use the same date for orders and their items.
    """
    workspace = t.workspace_with_batches(spark, data_dir)
    resumed_dates = resume(workspace, t.ITEMS, lag_days=0)
    resumed_dates_expr = constant([str(day) for day in resumed_dates], "array<date>")
    return daily_linkage_report(workspace, t.ITEMS, lag_days=0).selectExpr(
        "batch_date",
        f"array_contains({resumed_dates_expr}, batch_date) AS resumed",
        "parent_rows AS order_rows",
        "child_rows AS item_rows",
        "unlinked_rows AS unlinked_items",
    )


def _workspace_with_regions(spark: SparkSession, data_dir: str) -> Workspace:
    return t.empty_workspace(spark, data_dir, regions=t.load_regions(spark, data_dir))


def _history_row_counts(workspace: Workspace, names: list[str]) -> dict[str, int]:
    datasets = [workspace.catalog[name] for name in names]
    profiles = map_concurrently(workspace.spark, workspace.history.profile, datasets)
    return {name: profile.row_count for name, profile in zip(names, profiles)}


def _generate_history_sized_batch(workspace: Workspace, name: str) -> DataFrame:
    """Write a batch with the same row count as the historical table and read it back."""
    history_df = workspace.history.read(workspace.catalog[name])
    outcome = generation.generate_dataset(
        workspace, name, history_df.count(), force=True
    )
    return outcome.batch.rows.drop("row_id", "batch_no", "run_ts")

"""Query tests on small tables with hand-computed expected results."""

import math
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.odd_tables import write_empty_tables
from tests.support import assert_same_rows
from understudy.errors import ConvergenceError
from understudy.models.centres import fit_kmeans
from understudy.operators.calendar import Dated
from understudy.queries import comparisons, curation, integrity, keys, postal
from understudy.queries import tables as t
from understudy.session import create_local_df
from understudy.sources.folders import Folder
from understudy.streaming.monitors import maintain_current_ledger
from understudy.streaming.runner import StreamTarget, read_stream

FIRST, SECOND, THIRD = (date(2024, 7, day) for day in (1, 2, 3))
GEOLOCATION_COLUMNS = " ".join(
    f"geolocation_{name}" for name in "zip_code_prefix state city lat lng".split()
)


def at(day: int, hour: int = 0) -> datetime:
    return datetime(2024, 7, day, hour)


@pytest.fixture
def put(small_dir, tmp_path):
    """Create empty tables and return a function to populate one. Omitted columns are null."""
    write_empty_tables(small_dir, tmp_path)

    def write_rows(table: str, columns: str, *rows: tuple) -> None:
        path = tmp_path / f"{table}.parquet"
        records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        pq.write_table(pa.Table.from_pylist(records, pq.read_schema(path)), path)

    return write_rows


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query_rows(query, *expected_rows: tuple, where: str = "true") -> None:
        assert_same_rows(
            query(spark, str(tmp_path)).filter(where).collect(), expected_rows
        )

    return assert_query_rows


def test_ks_statistic_handles_tied_values(put, expect):
    put(t.ITEMS, "price freight_value", (1.0, 5.0), (2.0, math.nan), (3.0, None))
    put(t.ITEM_BATCHES, "price", (2.0,), (2.0,), (math.inf,))
    expect(
        comparisons.compare_distributions,
        ("order_item_id", 0, 0, None, None, None, None, None),
        ("price", 3, 2, 2.0, 2.0, 1.0, 0.0, 1 / 3),
        ("freight_value", 1, 0, 5.0, None, None, None, None),
    )


def test_nulls_count_as_one_category(put, expect):
    put(t.ORDERS, "order_status", ("a",), ("a",), ("b",), (None,))
    put(t.ORDER_BATCHES, "order_status", ("A",), (None,))
    expect(
        comparisons.compare_category_shares,
        ("order_status", 1, 2, 1, 0.75),
        ("customer_id", 1, 0, 0, 0.0),
        ("product_id", 0, 0, 0, None),
        ("seller_id", 0, 0, 0, None),
    )


def test_fanout_counts_distinct_orders_and_ignores_orphans(put, expect):
    put(t.ORDERS, "order_id", ("a",), ("a",), ("b",), ("c",), (None,))
    put(t.ITEMS, "order_id", ("a",), ("a",), ("x",), (None,))
    expect(
        comparisons.compare_fanout, ("history", 0, 2, 2 / 3), ("history", 2, 1, 1 / 3)
    )


def test_spearman_correlation_assigns_equal_ranks_to_ties(put, expect):
    put(t.PRODUCTS, "product_id weight_g", ("p", 7))
    items = ("p", 1.0, 0.0), ("p", 1.0, 1.0), ("q", 4.0, 5.0), ("p", 9.0, math.nan)
    put(t.ITEMS, "product_id price freight_value", *items)
    expect(
        comparisons.compare_correlations,
        ("history", "freight_value", "price", 3, 9 / math.sqrt(84), math.sqrt(3) / 2),
        ("history", "freight_value", "weight_g", 2, None, None),
        ("history", "price", "weight_g", 3, None, None),
        where="side = 'history'",
    )


def test_batch_mean_shift_is_scaled_by_history_stddev(put, expect):
    put(t.ITEMS, "price", (0.0,), (2.0,), (4.0,), (None,))
    prices = (FIRST, 4.0), (FIRST, 8.0), (FIRST, None), (FIRST, math.nan), (SECOND, 1.0)
    put(t.ITEM_BATCHES, "batch_date price", *prices)
    expect(
        comparisons.profile_by_batch,
        (FIRST, "price", 4, 0.25, 6.0, math.sqrt(8), 6.0, 0.25, 2.0),
        (SECOND, "price", 1, 0.0, 1.0, 0.0, 1.0, 0.25, -0.5),
        where="column_name = 'price'",
    )


def test_batch_calendar_covers_date_range_of_both_tables(put, expect):
    orders = (SECOND, at(1, 23)), (SECOND, at(3)), (SECOND, None), (THIRD, None)
    put(t.ORDER_BATCHES, f"batch_date {t.PURCHASE_TIME}", *orders)
    put(
        t.ITEM_BATCHES,
        f"batch_date {t.SHIPPING_LIMIT}",
        (FIRST, at(1)),
        (FIRST, at(1, 23)),
    )
    missing = (0, 0, 0, 0, None, None, "missing")
    expect(
        integrity.check_batch_calendar,
        (t.ORDER_BATCHES, FIRST, *missing),
        (t.ORDER_BATCHES, SECOND, 3, 1, 1, 1, FIRST, THIRD, "off_day"),
        (t.ORDER_BATCHES, THIRD, 1, 0, 0, 1, None, None, "undated"),
        (t.ITEM_BATCHES, FIRST, 2, 0, 0, 0, FIRST, FIRST, "ok"),
        (t.ITEM_BATCHES, SECOND, *missing),
        (t.ITEM_BATCHES, THIRD, *missing),
    )


def test_date_order_check_allows_equal_timestamps(put, expect):
    orders = ("a", at(2), at(2), at(1)), ("a", at(4), at(3), None)
    put(t.ORDERS, f"order_id {t.PURCHASE_TIME} approved_at delivered_at", *orders)
    put(
        t.ITEMS,
        f"order_id {t.SHIPPING_LIMIT}",
        ("a", at(2)),
        ("a", at(1)),
        ("x", at(1)),
    )
    expect(
        integrity.check_date_order,
        ("history", "approved_after_purchase", 2, 1, 0.5),
        ("history", "delivered_after_purchase", 1, 1, 1.0),
        ("history", "delivered_after_approval", 1, 1, 1.0),
        ("history", "shipping_after_purchase", 2, 1, 0.5),
        where="side = 'history'",
    )


def test_profile_conformance_bounds_are_inclusive(put, expect):
    put(t.ITEMS, "price", (1.0,), (5.0,), (math.inf,))
    put(t.ORDERS, "order_status", ("open",))
    prices = enumerate([1.0, 5.0, None, 0.5, 6.0, math.nan])
    put(t.ITEM_BATCHES, "row_id price freight_value", *((*row, -1.0) for row in prices))
    put(t.ORDER_BATCHES, "row_id order_status", (1, "open"), (2, "Open"), (3, None))
    expect(
        integrity.check_profile_conformance,
        (t.ITEM_BATCHES, 3, "price", None, "below_min"),
        (t.ITEM_BATCHES, 4, "price", None, "above_max"),
        (t.ITEM_BATCHES, 5, "price", None, "not_finite"),
        (t.ORDER_BATCHES, 2, "order_status", None, "unseen_category"),
    )


def test_duplicate_id_report_excludes_history_only_duplicates(put, expect):
    put(t.ORDERS, "order_id", ("b",), ("b",), ("h",), ("h",))
    batch_rows = [
        ("a", THIRD, "x"),
        ("a", FIRST, "Y"),
        ("a", FIRST, "Y"),
        ("b", SECOND, "x"),
    ]
    batch_rows += [("c", FIRST, "x"), (None, FIRST, "x"), (None, FIRST, "x")]
    put(t.ORDER_BATCHES, "order_id batch_date file_name", *batch_rows)
    expect(
        integrity.list_duplicate_ids,
        ("a", 3, 0, FIRST, THIRD, ["Y", "x"]),
        ("b", 1, 2, SECOND, SECOND, ["x"]),
    )


def test_city_and_state_ties_break_lexicographically(put, expect):
    valid = [(12000, "B", " ZED", 1.0, 4.0), (12999, "B", "zed", 2.0, 2.0)]
    valid += [(12001, "A", "b", 90.0, 0.0), (12002, "A", "a", 0.0, 0.0)]
    valid += [(12003, "C", "c", 0.0, 0.0)]
    invalid = (
        (12004, "C", " ", 0.0, 0.0),
        (12005, "C", "c", 91.0, 0.0),
        (999, "C", "c", 0.0, 0.0),
    )
    put(t.GEOLOCATION, GEOLOCATION_COLUMNS, *valid, *invalid)
    expect(
        postal.derive_postal_regions,
        (12, 1, "zed", "A", 2, 1.5, 3.0),
        (12, 2, "a", "A", 1, 0.0, 0.0),
        (12, 3, "b", "A", 1, 90.0, 0.0),
    )


def test_geocoding_picks_lower_postal_code_when_equidistant(put, expect):
    put(
        t.CUSTOMERS,
        "customer_zip_code_prefix",
        (20000,),
        (20000999,),
        (20001,),
        (999,),
        (None,),
    )
    points = (19990, 1.0), (19990000, 3.0), (20010, 5.0), (20000, 91.0)
    put(
        t.GEOLOCATION,
        GEOLOCATION_COLUMNS,
        *((code, None, None, lat, -lat) for code, lat in points),
    )
    expect(
        postal.geocode_customer_codes,
        (20000, 2, 19990, 2, 2.0, -2.0),
        (20001, 1, 20010, 1, 5.0, -5.0),
    )


def test_geolocation_check_reports_first_matching_rule(put, expect):
    regions = ("one", 1, "A", 0.0, 0.0), ("two", 49, "B", 5.0, 5.0)
    put(t.POSTAL_REGIONS, "city region_key state_code lat lng", *regions)
    put(
        t.GEOLOCATION,
        GEOLOCATION_COLUMNS,
        (5, "B", "two", 5.0, 5.0),
        (49000, "A", "other", 9.0, 9.0),
        (49000, "B", "Two", 5.0, 5.0),
        (1000, "A", "one", 0.11, 0.0),
        (1000, "A", "one", 0.1, -0.1),
        (1000, "A", "one", 0.0, 0.0),
    )
    expect(
        postal.check_geolocation_regions,
        (1, "invalid_code", 1, 1),
        (49, "wrong_state", 1, 1),
        (49, "unknown_city", 1, 1),
        (1, "off_centre", 1, 1),
        (1, "ok", 2, 1),
    )


def test_upsert_replaces_entire_history_row_with_latest_batch_row(put, expect):
    history_rows = (
        ("a", "old", at(1)),
        ("b", "z", None),
        ("b", "a", at(2)),
        (None, "x", None),
    )
    put(t.ORDERS, "order_id order_status delivered_at", *history_rows)
    batch_rows = [
        ("a", "early", FIRST, 9),
        ("a", "low", SECOND, 1),
        ("a", "high", SECOND, 2),
    ]
    put(
        t.ORDER_BATCHES,
        "order_id order_status batch_date row_id",
        *batch_rows,
        ("c", None, FIRST, 3),
    )
    expect(
        curation.merge_batches_into_history,
        ("a", None, "high", None, None, None, None, SECOND, "updated"),
        ("b", None, "a", None, None, at(2), None, None, "kept"),
        ("c", None, None, None, None, None, None, FIRST, "inserted"),
    )


def test_related_rows_are_counted_per_requested_key(put, expect):
    items = [("p", "o", None, 2.0)] * 2 + [("q", "o", "s", 1.0), (None, "o", "s", 1.0)]
    put(t.ITEMS, "product_id order_id seller_id price", *items)
    put(t.ITEM_BATCHES, "product_id", ("p",), ("p",), ("P",), (None,))
    expect(keys.related_rows, ("p", "o", None, 2.0, 2))


def test_current_ledger_counts_only_latest_run_of_retried_batch(spark, tmp_path):
    for run, row_count in enumerate([10, 7]):
        batch = {"batch_date": [FIRST], "run_ts": [at(5, run)], "time": [at(1)]}
        pq.write_table(
            pa.table(batch).take([0] * row_count), tmp_path / f"run_{run}.parquet"
        )
        stream = Dated(read_stream(Folder(spark, tmp_path), "run_*.parquet"), "time")
        ledger = maintain_current_ledger(
            {"orders": stream}, StreamTarget(str(tmp_path / "ledger"))
        )
        (ledger_row,) = ledger.finish().collect()
        assert ledger_row == (
            "orders",
            FIRST,
            row_count,
            at(5, run),
            FIRST,
            FIRST,
            True,
        )


def test_kmeans_raises_when_not_converged(spark):
    points = [("a", float(lat), 0.0) for lat in (0, 1, 2, 3, 4, 80)]
    points_df = create_local_df(spark, points, "state string, lat double, lng double")
    with pytest.raises(ConvergenceError):
        fit_kmeans(points_df, "state", centres=2, max_steps=1)

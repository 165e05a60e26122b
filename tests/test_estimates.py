"""Tests that each estimate is within its documented error bound of a brute-force result."""

import bisect

import numpy as np
import pytest

from tests.support import fetch_sql_rows, fetch_sql_values
from understudy.operators.nearest import find_nearest_points
from understudy.operators.sketches import estimate_string_kinds, find_orphans_by_hash
from understudy.queries import estimates
from understudy.queries.tables_sql import (
    HISTORY_COLUMNS,
    STRING_COLUMNS,
    finite_or_null,
)
from understudy.session import create_local_df


def is_close_count(estimate, truth):
    return abs(estimate - truth) <= max(2, 0.05 * truth)


def test_string_kinds_are_inferred_from_approx_distinct_counts(spark, any_dir):
    rows = estimates.approx_column_kinds(spark, any_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (c.table, c.name) for c in STRING_COLUMNS
    )
    for table, name, non_null_count, estimate, kind in rows:
        ((count, distinct_count),) = fetch_sql_rows(
            any_dir, f"SELECT count({name}), count(DISTINCT {name}) FROM {table}"
        )
        assert estimate <= non_null_count == count and is_close_count(
            estimate, distinct_count
        )
        is_id = "_id" in name or name.endswith("id") or estimate > 0.95 * non_null_count
        assert kind == ("id" if is_id else "categorical" if estimate < 100 else "text")


def test_high_cardinality_estimate_is_within_tolerance(spark):
    df = spark.range(600_000).selectExpr("string(id % 250000) AS label")
    assert is_close_count(
        estimate_string_kinds({"t": df}).first().approx_distinct, 250_000
    )


def test_approx_quartiles_are_within_rank_error(spark, any_dir):
    rows = estimates.approx_quartiles(spark, any_dir).collect()
    assert len(rows) == sum(c.number == finite_or_null(c.name) for c in HISTORY_COLUMNS)
    for table, name, count, min_value, *quartiles, max_value in rows:
        values = sorted(
            fetch_sql_values(
                any_dir,
                f"SELECT {finite_or_null(name)} AS v FROM {table} WHERE v NOTNULL",
            )
        )
        assert (count, min_value, max_value) == (
            len(values),
            min(values, default=None),
            max(values, default=None),
        )
        for fraction, value in zip((0.25, 0.5, 0.75), quartiles):
            if not values:
                assert value is None
                continue
            ranks = range(
                bisect.bisect_left(values, value) + 1, bisect.bisect(values, value) + 1
            )
            assert (
                min(abs(rank - fraction * count) for rank in ranks) <= 0.001 * count + 1
            )


def test_approx_key_pool_growth_is_close_to_exact_counts(spark, any_dir):
    expected = fetch_sql_rows(
        any_dir,
        """WITH o AS (SELECT order_purchase_timestamp::DATE AS d, customer_id AS c FROM shop_orders
                      WHERE d NOTNULL AND c NOTNULL)
           SELECT e, count(*) FILTER (d = e), count(DISTINCT c) FILTER (d = e),
                  count(DISTINCT c) FILTER (d > e - 30), count(DISTINCT c)
           FROM (SELECT DISTINCT d AS e FROM o) JOIN o ON d <= e GROUP BY e""",
    )
    actual = sorted(estimates.approx_key_pool_growth(spark, any_dir).collect())
    for row, expected_row in zip(actual, sorted(expected), strict=True):
        assert row[:2] == expected_row[:2] and all(
            map(is_close_count, row[2:], expected_row[2:])
        )


def test_orphan_detection_has_no_false_positives(spark, any_dir):
    sql = "SELECT order_id, count(*) FROM shop_order_items ANTI JOIN shop_orders USING (order_id)"
    orphans = set(fetch_sql_rows(any_dir, f"{sql} GROUP BY ALL"))
    detected = set(estimates.approx_orphan_screen(spark, any_dir).collect())
    assert detected <= orphans and len(orphans - detected) <= 0.02 * len(orphans) + 2


def test_orphan_detection_has_low_false_negative_rate(spark):
    child_df, parent_df = (
        spark.range(size).selectExpr("md5(string(id)) AS k")
        for size in (80_000, 50_000)
    )
    orphans_df = find_orphans_by_hash(child_df, parent_df, "k")
    assert (
        0.99 * 30_000 <= orphans_df.count()
        and orphans_df.join(parent_df, "k").isEmpty()
    )


def test_approx_hot_keys_includes_frequent_and_excludes_rare_keys(spark, any_dir):
    hot_keys = {
        row[:2]: row[2:] for row in estimates.approx_hot_keys(spark, any_dir).collect()
    }
    for name in ("order_id", "product_id", "seller_id", "customer_id"):
        table = "shop_orders" if name == "customer_id" else "shop_order_items"
        counts = fetch_sql_rows(
            any_dir,
            f"SELECT {name} AS k, count(*) FROM {table} WHERE k NOTNULL GROUP BY k",
        )
        total = sum(count for _, count in counts)
        for value, count in counts:
            estimate, reported_total = hot_keys.pop((name, value), (None, total))
            assert reported_total == total
            if estimate is None:
                assert count < 0.01 * total
            else:
                assert count >= 0.005 * total >= abs(estimate - count)
    assert not hot_keys


def assert_approximate_nearest(matches, points):
    """Assert that each match is in `points` and is the nearest neighbor within the error bound."""
    point_set, points = set(points), np.array(points)
    for x, y, near_x, near_y, distance in matches:
        assert (near_x, near_y) in point_set
        assert distance == pytest.approx(np.hypot(x - near_x, y - near_y))
        assert distance <= 1.1 * np.hypot(*(points - (x, y)).T).min() + 0.01


def test_synthetic_items_match_approx_nearest_history_item(spark, any_dir):
    finite_filter = "WHERE isfinite(price) AND isfinite(freight_value)"
    queries = sorted(
        fetch_sql_rows(
            any_dir,
            f"SELECT row_id, price, freight_value FROM item_batches {finite_filter}",
        )
    )
    matches = sorted(estimates.approx_nearest_history_item(spark, any_dir).collect())
    assert [row[0] for row in matches] == [row[0] for row in queries]
    assert_approximate_nearest(
        [query[1:] + neighbor[1:] for query, neighbor in zip(queries, matches)],
        fetch_sql_rows(
            any_dir,
            f"SELECT price, freight_value FROM shop_order_items {finite_filter}",
        ),
    )


def test_nearest_neighbor_search_handles_rings_clusters_and_outliers(spark):
    rng = np.random.default_rng(5)
    angles = rng.uniform(0, 7, 2000)
    ring = 100 * np.column_stack([np.cos(angles), np.sin(angles)])
    cluster = rng.normal(500, 0.01, (2000, 2))
    points = [
        *map(tuple, np.vstack([ring, cluster]).tolist()),
        (85.0, 0.0),
        (-1e30, 1e-30),
    ]
    queries = (rng.normal(size=(400, 2)) * 10 ** rng.uniform(-3, 6, (400, 1))).tolist()
    queries += [(0.0, -0.0), (-9e29, 5.0), (500.0, 500.0), (500.0, 500.0)]
    dfs = (
        create_local_df(spark, rows, "a double, b double") for rows in (queries, points)
    )
    matches = find_nearest_points(*dfs, ["a", "b"]).collect()
    assert len(matches) == len(queries)
    assert_approximate_nearest(matches, points)


def test_nearest_neighbor_search_returns_empty_without_candidates(spark):
    df = spark.range(3).selectExpr("id AS a", "id AS b")
    assert find_nearest_points(df, df.limit(0), ["a", "b"]).isEmpty()

"""Tests for table profiling and summaries, covering the edge cases of each rule."""

import math
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.support import assert_matches_sql, get_physical_plan, fetch_sql_values
from understudy.operators import describe
from understudy.operators.calendar import Dated, filter_last_days, get_latest_day
from understudy.operators.profile import TableProfile, profile_tables, with_quartiles
from understudy.queries import profiling, profiling_sql
from understudy.queries import tables as t
from understudy.session import create_local_df
from understudy.sources.history import History
from understudy.sources.scratch import pin


def labels(row_count, cardinality):
    return [f"v{i % cardinality}" for i in range(row_count)]


# Each case is (column schema, values, expected profile fields).
CASES = {
    "numbers": (
        "v bigint",
        [1, 2, 3, 4, None],
        {
            "kind": "numeric",
            "null_rate": 0.2,
            "mean": 2.5,
            "median": 2.5,
            "q25": 2,
            "q75": 3,
        },
    ),
    "one number": ("v int", [7], {"std": 0, "median": 7}),
    "no number": ("v double", [None, math.nan], {"kind": "unknown", "null_count": 1}),
    "infinite": (
        "v double",
        [1.0, 3.0, math.inf, math.nan],
        {"max_value": 3, "std": math.sqrt(2)},
    ),
    "decimal": (
        "v decimal(5,2)",
        [Decimal("1.50")],
        {"kind": "numeric", "min_value": 1.5},
    ),
    "no rows": ("v string", [], {"kind": "unknown", "null_rate": 1, "n_unique": None}),
    "at the id limit": ("v string", labels(20, 19), {"kind": "categorical"}),
    "over the id limit": (
        "v string",
        labels(20, 20),
        {"kind": "id", "id_pattern": "custom"},
    ),
    "most categories": (
        "v string",
        labels(200, 99),
        {"kind": "categorical", "n_unique": 99},
    ),
    "fewest texts": ("v string", labels(200, 100), {"kind": "text", "avg_length": 2.9}),
    "no text": ("v string", [None], {"kind": "categorical", "sample_values": []}),
    "id by name": (
        "paid string",
        ["yes", "no", "yes"],
        {"kind": "id", "avg_length": 2.5},
    ),
    "number named like an id": ("item_id bigint", [1], {"kind": "numeric"}),
    "uuid": ("x_id string", [None, "x" * 36], {"id_pattern": "uuid"}),
    "hash64": (
        "x_id string",
        ["\U0001f600" * 64],
        {"id_pattern": "hash64", "max_length": 64},
    ),
    "times": (
        "v timestamp_ntz",
        [datetime(2018, 1, 1, 23), datetime(2018, 1, 3, 1)],
        {"kind": "datetime", "range_days": 1},
    ),
    "dates": ("v date", [date(2018, 1, 1), date(2018, 1, 3)], {"range_days": 2}),
    "flags": (
        "v boolean",
        [True, True, False, None],
        {"true_count": 2, "true_rate": 0.5},
    ),
    "arrays": ("v array<float>", [[1.0], None], {"kind": "unknown", "null_count": 1}),
    "awkward name": ("`a.b {c}` int", [1], {"column_name": "a.b {c}", "mean": 1}),
}


@pytest.fixture(scope="module")
def profiles(spark):
    tables = {
        case: create_local_df(spark, [(value,) for value in values], schema)
        for case, (schema, values, _) in CASES.items()
    }
    return {
        row.dataset: row
        for row in with_quartiles(profile_tables(tables), tables).collect()
    }


@pytest.mark.parametrize("case", CASES)
def test_profile_rule(profiles, case):
    for field, expected in CASES[case][2].items():
        assert profiles[case][field] == pytest.approx(expected), field


@pytest.mark.parametrize(
    ("query", "sql", "samples", "size"),
    [
        (
            profiling.profile_id_columns,
            profiling_sql.ID_COLUMN_MEASURES,
            "sample_ids",
            10,
        ),
        (
            profiling.profile_text_columns,
            profiling_sql.TEXT_COLUMN_MEASURES,
            "sample_values",
            50,
        ),
    ],
    ids=["ids", "texts"],
)
def test_samples_are_distinct_values_from_source_column(
    spark, any_dir, query, sql, samples, size
):
    result_df = pin(query(spark, any_dir))
    assert_matches_sql(result_df.drop(samples, "id_pattern"), sql, any_dir)
    for row in result_df.collect():
        values = set(
            fetch_sql_values(any_dir, f"SELECT {row.column_name} FROM {row.dataset}")
        )
        assert (
            len(set(row[samples]) & values)
            == len(row[samples])
            == min(size, row.n_unique)
        )
        if "id_pattern" in row:
            patterns = {32: "hash32", 36: "uuid", 64: "hash64"}
            assert row.id_pattern == patterns.get(len(row[samples][0]), "custom")


def test_stored_profile_includes_source_metadata_and_round_trips(spark, small_dir):
    orders = t.SHOP[t.ORDERS]
    now = datetime(2025, 1, 2, 3)
    history = History(spark, small_dir)
    stored_df = pin(history.full_profile([orders], now))
    metadata_columns = [
        "column_count",
        "analyzed_at",
        "file_pattern",
        "date_column",
        "lookback_days",
    ]
    assert set(stored_df.select(metadata_columns).collect()) == {
        (7, now, orders.file_pattern, t.PURCHASE_TIME, 5)
    }
    loaded = TableProfile.from_rows(stored_df.collect())
    recomputed = history.profile(orders)
    assert list(loaded.columns) == list(recomputed.columns)
    assert loaded.columns["order_status"] == recomputed.columns["order_status"]


def test_explore_supports_nested_columns(spark):
    df = spark.range(4).selectExpr(
        "map(id % 2, 1) AS m", "array(id % 3) AS a", "unhex('00') AS b"
    )
    result_df = describe.explore({"t": df}).select("column_name", "distinct_count")
    assert dict(result_df.collect()) == {"m": 2, "a": 3, "b": 1}


def test_latest_day_is_none_when_date_column_is_missing(spark):
    assert get_latest_day(Dated(spark.range(3), "day")) is None


def test_scan_count_does_not_grow_with_column_count(spark):
    columns = [
        f"string(id % {n}) AS s{n}" if n % 2 else f"id * {n} AS n{n}"
        for n in range(1, 21)
    ]
    profile_df = profile_tables({"wide": pin(spark.range(50).selectExpr(*columns))})
    profile_df.collect()
    executed_plan = get_physical_plan(profile_df).partition("Initial Plan")[0]
    assert executed_plan.count("FileScan") == 2
    assert "Partial" in executed_plan.partition("WindowGroupLimit")[2]


def test_lookback_filter_is_pushed_down(spark, small_dir):
    df, _ = filter_last_days(
        Dated(t.load(spark, small_dir, t.ORDERS), t.PURCHASE_TIME), 5
    )
    assert "GreaterThanOrEqual(order_purchase" in get_physical_plan(df)

"""Tests that generated rows match their history, reference valid parents and are reproducible."""

from datetime import timedelta

import numpy as np
import pytest

from tests.imitation import (
    assert_sampled_from,
    assert_column_matches_history,
    read_columns,
)
from tests.odd_tables import write_empty_tables
from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    assert_uniform,
    collect_columns,
    configured,
    ks_distance,
    get_physical_plan,
    fetch_sql_rows,
    fetch_sql_values,
)
from understudy.functions.draws import Draws
from understudy.operators.profile import TableProfile
from understudy.operators.regions import Regions, with_sampled_locations
from understudy.operators.synthesize import generate_table
from understudy.queries import generation, postal, synthesis
from understudy.queries import tables as t
from understudy.session import create_local_df
from understudy.settings import PlaceColumns

LATEST_ORDERS = (
    "SELECT order_id FROM order_batches QUALIFY batch_date = max(batch_date) OVER ()"
)
PARENT_KEYS = {
    "customer_id": "SELECT customer_id FROM shop_customers",
    "order_id": LATEST_ORDERS,
    "product_id": "SELECT product_id FROM shop_products",
    "seller_id": "SELECT seller_id FROM shop_sellers",
}
# History table -> (batch query, foreign keys, SQL fragment for the day before the batch date).
BATCHES = {
    t.CUSTOMERS: (generation.generate_customer_batch, [], None),
    t.PRODUCTS: (generation.generate_product_batch, [], None),
    t.SELLERS: (generation.generate_seller_batch, [], None),
    t.ORDERS: (
        generation.generate_order_batch,
        ["customer_id"],
        "max(batch_date) FROM order_batches",
    ),
    t.ITEMS: (
        generation.generate_item_batch,
        ["order_id", "product_id", "seller_id"],
        "max(batch_date) FROM item_batches",
    ),
    t.PAYMENTS: (generation.generate_payment_batch, ["order_id"], None),
    t.REVIEWS: (generation.generate_review_batch, ["order_id"], None),
    "lineitem": (
        generation.generate_configured_table,
        [],
        "max(l_shipdate)::DATE FROM lineitem",
    ),
}


@pytest.mark.parametrize("table", BATCHES)
def test_batch_matches_history(spark, any_dir, table):
    query, foreign_keys, last_date_sql = BATCHES[table]
    batch_df = query(spark, any_dir)
    history = read_columns(any_dir, table)
    assert (
        batch_df.drop("row_no", "batch_date").dtypes
        == t.load(spark, any_dir, table).dtypes
    )
    generated = collect_columns(batch_df)
    day = last_date_sql and fetch_sql_values(any_dir, f"SELECT {last_date_sql}")[
        0
    ] + timedelta(days=1)
    assert set(generated.get("batch_date", [None])) == {day}
    for name, values in history.items():
        assert sorted(generated["row_no"]) == list(range(1, len(values) + 1))
        if name in foreign_keys:
            assert_sampled_from(
                generated[name], fetch_sql_values(any_dir, PARENT_KEYS[name])
            )
        else:
            assert_column_matches_history(name, generated[name], values, day)


def test_date_and_keys_fall_back_to_history_without_stored_batches(
    spark, small_dir, tmp_path
):
    write_empty_tables(small_dir, tmp_path, t.ORDER_BATCHES, t.ITEM_BATCHES)
    generated = collect_columns(generation.generate_item_batch(spark, str(tmp_path)))
    days = fetch_sql_values(
        small_dir, "SELECT max(shipping_limit_date)::DATE + 1 FROM shop_order_items"
    )
    assert set(generated["batch_date"]) == set(days)
    assert_sampled_from(
        generated["order_id"], read_columns(small_dir, t.ORDERS)["order_id"]
    )
    assert generation.daily_fact_batch(spark, str(tmp_path)).isEmpty()


def test_generated_rows_are_independent_of_partitioning(spark, data_dir, tmp_path):
    for name in (t.ITEMS, t.ITEM_BATCHES, t.ORDER_BATCHES, t.PRODUCTS, t.SELLERS):
        t.load(spark, data_dir, name).repartition(7).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    expected = generation.generate_item_batch(spark, data_dir).collect()
    with configured(spark, LARGE_DATA_CONF):
        actual = generation.generate_item_batch(spark, str(tmp_path)).collect()
        assert sorted(actual) == sorted(expected)


def test_daily_fact_batch_has_referential_integrity(spark, any_dir):
    facts_df = generation.daily_fact_batch(spark, any_dir)
    orders, items, payments, reviews = (
        collect_columns(facts_df.filter(f"dataset = '{name}'"))
        for name in (t.ORDERS, t.ITEMS, t.PAYMENTS, t.REVIEWS)
    )
    history_ids, stored_ids = (
        read_columns(any_dir, name)["order_id"] for name in (t.ORDERS, t.ORDER_BATCHES)
    )
    n = len(history_ids)
    for batch, size in (
        (orders, n),
        (items, 2 * n),
        (payments, n),
        (reviews, 4 * n // 5),
    ):
        assert sorted(batch["row_no"]) == list(range(1, size + 1))
        assert_sampled_from(batch["order_id"], orders["order_id"])
    assert len(set(orders["order_id"]) - {*history_ids, *stored_ids}) == n
    for batch, key in (
        (orders, "customer_id"),
        (items, "product_id"),
        (items, "seller_id"),
    ):
        assert_sampled_from(batch[key], fetch_sql_values(any_dir, PARENT_KEYS[key]))
    for batch, table in ((orders, t.ORDER_BATCHES), (items, t.ITEM_BATCHES)):
        assert {*batch["batch_date"]} == {
            *fetch_sql_values(any_dir, f"SELECT max(batch_date) + 1 FROM {table}")
        }


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (synthesis.synthetic_nulls, t.PRODUCTS),
        (synthesis.synthetic_ids, t.PAYMENTS),
        (synthesis.synthetic_numbers, t.ITEMS),
        (synthesis.synthetic_categories, t.ORDERS),
        (synthesis.synthetic_texts, t.REVIEWS),
        (synthesis.synthetic_flags, t.ORDERS),
        (synthesis.synthetic_times_in_range, t.REVIEWS),
    ],
)
def test_each_column_kind_matches_history(spark, data_dir, query, table):
    history = read_columns(data_dir, table)
    for name, values in collect_columns(query(spark, data_dir).drop("row_no")).items():
        assert len(values) == len(history[name])
        assert_column_matches_history(name, values, history[name])


def test_timestamps_fall_on_day_after_history_ends(spark, data_dir):
    history = read_columns(data_dir, t.ORDERS)
    day = max(filter(None, history[t.PURCHASE_TIME])).date() + timedelta(days=1)
    generated = collect_columns(
        synthesis.synthetic_times_on_day(spark, data_dir).drop("row_no")
    )
    for name, values in generated.items():
        assert_column_matches_history(name, values, history[name], day)


def test_override_replaces_only_target_column(spark, data_dir):
    items = collect_columns(
        synthesis.synthetic_items_with_learned_prices(spark, data_dir)
    )
    history = read_columns(data_dir, t.ITEMS)
    assert ks_distance(items["price"], list(filter(None, history["price"]))) < 0.06
    assert_column_matches_history(
        "freight_value", items["freight_value"], history["freight_value"]
    )


def test_foreign_keys_are_assigned_from_each_parent(spark, any_dir):
    generated = collect_columns(synthesis.assign_foreign_keys(spark, any_dir))
    for key, table in (
        ("order_id", t.ORDERS),
        ("product_id", t.PRODUCTS),
        ("seller_id", t.SELLERS),
    ):
        assert_sampled_from(generated[key], read_columns(any_dir, table)[key])


def test_generate_table_uses_single_codegen_stage(spark, small_dir):
    plan = get_physical_plan(
        generate_table(
            spark, TableProfile.of(t.load(spark, small_dir, t.PAYMENTS)), 10**9
        )
    )
    assert (
        plan.startswith("*(1) Project")
        and "Exchange" not in plan
        and "Python" not in plan
    )


def test_ids_stay_unique_after_appending_generated_rows_to_history(spark):
    history_df = spark.range(50).selectExpr("md5(string(id)) AS user_id")
    first_df = generate_table(spark, TableProfile.of(history_df), 50).drop("row_no")
    second_df = generate_table(
        spark, TableProfile.of(history_df.union(first_df)), 50
    ).drop("row_no")
    assert history_df.union(first_df).union(second_df).distinct().count() == 150


def test_different_seeds_generate_different_rows(spark):
    profile = TableProfile.of(spark.range(1000))
    first, second = (
        generate_table(spark, profile, 9, seed=seed).collect() for seed in (1, 2)
    )
    assert first != second


def test_extreme_values_keep_their_types_and_ranges(spark):
    history_df = spark.range(2).selectExpr(
        f"if(id = 0, {-(2**63)}L, {2**63 - 1}L) AS whole",
        f"{2**60}L + 1 + 2 * id AS close",
        "if(id = 0, -128Y, 127Y) AS tiny",
        f"cast(if(id = 0, '0', '{'9' * 36}.99') AS decimal(38, 2)) AS wide",
        "float(id) * 3e38F AS single",
        "1e150 * (id + 1) AS vast",
        "7 AS constant",
        "timestamp_seconds(86400 * id) AS zoned",
        "named_struct('a b', id) AS nested",
    )
    generated_df = generate_table(spark, TableProfile.of(history_df), 300).drop(
        "row_no"
    )
    assert generated_df.dtypes == history_df.dtypes
    for name, (low, high) in collect_columns(history_df.drop("nested")).items():
        assert all(
            low <= value <= high for value in collect_columns(generated_df)[name]
        ), name


def assert_valid_locations(data_dir, locations):
    """Assert that each (prefix, state, city, lat, lng) is near a city in the prefix's region.

    The prefix's first digit sets the region. City choices and coordinate offsets must be uniform.
    """
    regions = fetch_sql_rows(
        data_dir,
        "FROM postal_regions",
        ["city", "region_key", "state_code", "lat", "lng"],
    )
    city_lookup = {city: attributes for city, *attributes in regions}
    offsets, sampled_cities = [], {}
    for prefix, state, city, lat, lng in locations:
        region_key, expected_state, city_lat, city_lng = city_lookup[city]
        assert (region_key, expected_state) == ((prefix or 0) // 10000 or 1, state)
        assert (lat, lng) == (round(lat, 6), round(lng, 6))
        offsets.append((lat - city_lat, lng - city_lng))
        sampled_cities.setdefault(region_key, []).append(city)
    for region_key, names in sampled_cities.items():
        assert_uniform(
            names, (city for city in city_lookup if city_lookup[city][0] == region_key)
        )
    for axis_offsets in np.transpose(offsets):
        assert_uniform(np.rint(axis_offsets * 1e6).tolist(), range(-100_000, 100_001))
    assert abs(np.corrcoef(np.transpose(offsets))[0, 1]) < 4 / len(offsets) ** 0.5


def get_prefixes_by_key(spark, data_dir, dataset, key):
    codes_df = postal.normalize_postal_codes(spark, data_dir).filter(
        f"dataset = '{dataset}'"
    )
    return dict(codes_df.select(key, "prefix").collect())


def test_geolocation_rows_match_customer_postal_codes(spark, any_dir):
    rows = generation.generate_geolocation_batch(spark, any_dir).collect()
    assert len(rows) == len(read_columns(any_dir, t.GEOLOCATION)["geolocation_lat"])
    codes = read_columns(any_dir, t.CUSTOMERS)["customer_zip_code_prefix"]
    assert_sampled_from([row.geolocation_zip_code_prefix for row in rows], codes)
    prefixes = get_prefixes_by_key(spark, any_dir, t.CUSTOMERS, "raw_code")
    assert_valid_locations(
        any_dir,
        [
            (prefixes[str(code)], state, city, lat, lng)
            for _, code, lat, lng, city, state in rows
        ],
    )


def test_geolocation_falls_back_to_own_postal_codes_without_customers(
    spark, small_dir, tmp_path
):
    write_empty_tables(small_dir, tmp_path, t.CUSTOMERS)
    df = generation.generate_geolocation_batch(spark, str(tmp_path))
    zip_col = "geolocation_zip_code_prefix"
    assert_sampled_from(
        collect_columns(df)[zip_col], read_columns(small_dir, t.GEOLOCATION)[zip_col]
    )


def test_seller_locations_are_derived_from_raw_postal_codes(spark, any_dir):
    rows = postal.place_sellers(spark, any_dir).collect()
    prefixes = get_prefixes_by_key(spark, any_dir, t.SELLERS, "owner_id")
    assert sorted(row.seller_id for row in rows) == sorted(prefixes)
    assert_valid_locations(
        any_dir, [(prefixes[seller], *location) for seller, *location in rows]
    )
    assert_same_rows(postal.place_sellers(spark, any_dir).collect(), rows)


@pytest.mark.parametrize(
    ("special", "states"),
    [(False, "RJ SP SP PR BA DF RS"), (True, "RJ SP SP SC SE GO RS")],
)
def test_default_regions_map_postal_codes_to_states(spark, special, states):
    codes = ["20040-020", "2500", "abc", "88 010", "49000", "73000", "99999"]
    df = create_local_df(spark, [(code,) for code in codes], "code string")
    columns = PlaceColumns("code", "lat", "lng", "city", "state")
    result_df = with_sampled_locations(
        df, columns, Regions.brazil(), Draws.of(1, "code"), special=special
    )
    assert collect_columns(result_df)["state"] == states.split()

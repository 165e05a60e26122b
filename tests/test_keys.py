"""Tests for key sampling and foreign key repair."""

import math
from datetime import date

import pytest

from tests.imitation import read_columns
from tests.support import (
    LARGE_DATA_CONF,
    assert_uniform,
    column,
    configured,
    fetch_sql_rows,
)
from understudy.errors import MissingInputError
from understudy.functions.draws import Draws
from understudy.operators.keys import (
    KeyPool,
    ParentKeys,
    batch_slots,
    repair_foreign_keys,
    get_candidate_keys,
)
from understudy.queries import curation, keys
from understudy.queries import tables as t
from understudy.session import create_local_df


def test_distinct_sample_prefixes_are_uniform(spark, any_dir):
    pool = set(read_columns(any_dir, t.ORDERS)["order_id"])
    draw_numbers, sampled_keys = zip(
        *sorted(keys.sample_keys_distinct(spark, any_dir).collect())
    )
    assert draw_numbers == tuple(range(1, len(pool) * 4 // 5 + 1))
    assert len(set(sampled_keys)) == len(sampled_keys)
    for count in (30, len(sampled_keys) // 2, len(sampled_keys)):
        assert_uniform(sampled_keys[:count], pool)


def test_sample_depends_on_seed_not_partitioning(spark, small_dir):
    sample = sorted(keys.sample_keys_distinct(spark, small_dir).collect())
    with configured(spark, LARGE_DATA_CONF):
        assert sorted(keys.sample_keys_distinct(spark, small_dir).collect()) == sample
    assert (
        sorted(keys.sample_keys_distinct(spark, small_dir, seed=1).collect()) != sample
    )


def test_samples_with_replacement_are_independent(spark, any_dir):
    pool = set(read_columns(any_dir, t.ITEMS)["product_id"]) - {None}
    draw_numbers, sampled_keys = zip(
        *sorted(keys.sample_keys_with_replacement(spark, any_dir).collect())
    )
    assert draw_numbers == tuple(range(1, 10 * len(pool) + 1))
    assert_uniform(sampled_keys, pool)
    coverage = len(set(sampled_keys[: len(pool)])) / len(pool)
    assert coverage == pytest.approx(1 - 1 / math.e, abs=1.5 / math.sqrt(len(pool)))


@pytest.mark.parametrize("size", [1, 2, 360, 1_048_583])
def test_pool_sized_batch_uses_each_slot_once(spark, size):
    slot_expr = batch_slots(Draws.of(1, "id"), "batch", "id", str(size))(str(size))
    df = spark.range(1, size + 1).selectExpr("id", "explode(sequence(1, 3)) AS batch")
    slots_df = df.selectExpr("batch", f"{slot_expr} AS slot").filter(
        f"slot BETWEEN 0 AND {size - 1}"
    )
    assert slots_df.distinct().count() == 3 * size


def test_history_keys_are_used_only_without_synthetic_keys(spark):
    def make_df(*values):
        return create_local_df(spark, [(value,) for value in values], "k string")

    assert column(
        get_candidate_keys("k", make_df("a", "a", None), make_df("b")), "key_value"
    ) == ["a"]
    assert column(get_candidate_keys("k", make_df(None), make_df("")), "key_value") == [
        ""
    ]
    assert (
        KeyPool.first_of(
            [(make_df(None), "k"), (make_df("b", "b"), "k")], Draws.of(1)
        ).size
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        keys.key_pools,
        keys.related_rows,
        keys.sample_keys_distinct,
        keys.sample_keys_with_replacement,
        keys.sample_recent_keys,
    ],
)
def test_empty_key_pool_raises(spark, empty_dir, query):
    with pytest.raises(MissingInputError):
        query(spark, empty_dir)


def test_only_invalid_keys_are_repaired(spark, any_dir):
    repaired = {
        row.row_id: row
        for row in curation.repair_foreign_keys(spark, any_dir).collect()
    }
    original = read_columns(any_dir, t.ITEM_BATCHES)
    assert sorted(repaired) == sorted(original["row_id"])
    for entity, parent_table in (
        ("order", t.ORDER_BATCHES),
        ("product", t.PRODUCTS),
        ("seller", t.SELLERS),
    ):
        key = f"{entity}_id"
        valid_keys = set(read_columns(any_dir, parent_table)[key]) - {None}
        for row_id, old_value in zip(original["row_id"], original[key]):
            row = repaired[row_id]
            assert row[f"{entity}_repaired"] == (old_value not in valid_keys)
            assert (
                row[key] == old_value
                if old_value in valid_keys
                else row[key] in valid_keys
            )
    daily_orders = set(
        fetch_sql_rows(
            any_dir,
            "SELECT batch_date, order_id FROM order_batches WHERE order_id NOTNULL",
        )
    )
    days_with_orders = {day for day, _ in daily_orders}
    for row_id, day in zip(original["row_id"], original["batch_date"]):
        if repaired[row_id].order_repaired and day in days_with_orders:
            assert (day, repaired[row_id].order_id) in daily_orders


def test_repair_falls_back_to_all_parent_keys_then_null(spark):
    monday = date(2024, 7, 1)
    parent_df = create_local_df(
        spark, [("a", monday), ("b", date(2024, 7, 5))], "k string, day date"
    )
    child_df = spark.range(400).selectExpr(
        "id", f"DATE'{monday}' + int(id % 2) AS day", "'?' AS k", "'?' AS j"
    )
    parents = {
        "k": ParentKeys(parent_df, "k", "day"),
        "j": ParentKeys(parent_df.limit(0), "k"),
    }
    repaired = repair_foreign_keys(child_df, parents, Draws.of(1, "id")).collect()
    assert {row.k for row in repaired if row.day == monday} == {"a"}
    assert_uniform([row.k for row in repaired if row.day != monday], "ab")
    assert {(row.j, row.j_repaired) for row in repaired} == {(None, True)}

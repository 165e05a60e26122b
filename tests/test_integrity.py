"""Edge case tests for key and date integrity checks."""

import math
from datetime import datetime

import pytest

from understudy.operators import integrity
from understudy.operators.calendar import Dated
from understudy.operators.fidelity import find_copied_rows
from understudy.plans.validation import validate_file_dates
from understudy.session import create_local_df


def keys(spark, *values):
    return create_local_df(spark, [(value,) for value in values], "k string")


def test_null_key_is_orphan_unless_parent_has_null_key(spark):
    child = keys(spark, "a", "x", "x", None)
    check = integrity.check_foreign_key(child, "k", keys(spark, "a", "a"), "k").first()
    assert (check.orphan_keys, check.orphan_rows, check.fanout, check.passed) == (
        2,
        3,
        2.0,
        False,
    )
    assert (
        integrity.check_foreign_key(child, "k", keys(spark, "a", None), "k")
        .first()
        .orphan_keys
        == 1
    )
    assert integrity.check_foreign_key(child, "k", child, "k").first().passed


def test_null_key_is_flagged_even_if_parent_has_null_key(spark):
    parents = {"unknown": keys(spark, "a", "a", None)}
    flagged_df = integrity.flag_unknown_keys(keys(spark, "a", "x", None), parents)
    assert sorted(flagged_df.collect(), key=str) == [
        ("a", False),
        ("x", True),
        (None, True),
    ]


@pytest.mark.parametrize(
    ("shared", "verdict"), [(10, "excellent"), (9, "partial"), (5, "poor")]
)
def test_foreign_key_coverage_thresholds(spark, shared, verdict):
    check = integrity.check_foreign_key(
        spark.range(10), "id", spark.range(shared), "id"
    ).first()
    assert (check.coverage_pct, check.coverage) == (10 * shared, verdict)


def test_repeated_null_keys_count_as_duplicates(spark):
    check = integrity.check_unique(keys(spark, "a", "a", None, None), ["k"]).first()
    assert (check.duplicates, check.passed) == (2, False)


@pytest.mark.parametrize(
    ("first", "second", "conflicts"),
    [
        ((0.0, math.nan, ["a"]), (-0.0, math.nan, ["a"]), 0),
        ((1.0, None, []), (None, 1.0, []), 1),
        ((1.0, 1.0, [None, "a"]), (1.0, 1.0, ["a", None]), 1),
        ((1.0, 1.0, []), (1.0, 1.0, None), 1),
    ],
)
def test_distinguishes_exact_duplicates_from_key_conflicts(
    spark, first, second, conflicts
):
    schema = "k int, a double, b double, tags array<string>"
    df = create_local_df(spark, [(None, *first), (None, *second)], schema)
    assert integrity.check_declared_key(df, ["k"]).first() == (
        2,
        1,
        1,
        conflicts,
        2,
        False,
    )


def test_file_date_validation_uses_earliest_date(spark):
    rows = [
        ("a_20181018.parquet", "2018-10-18"),
        ("a_20181018.parquet", "2018-10-19T01:00:00Z"),
        ("a_20181019.parquet", str(datetime(2018, 10, 18, 23, 59))),
        ("a_20181020.parquet", "2018-10-20"),
        ("a_bootstrap.parquet", "2001-01-01"),
        ("b_bootstrap.parquet", None),
    ]
    report_df = validate_file_dates(
        Dated(create_local_df(spark, rows, "file_name string, at string"), "at")
    )
    assert [row[3:] for row in sorted(report_df.collect())] == [
        (1, True, False),
        (0, False, False),
        (0, True, True),
        (0, True, False),
        (None, False, False),
    ]


def test_find_copied_rows_ignores_rows_with_null_or_nan(spark):
    rows = [("a", 0.0, "x"), ("a", -0.0, "y"), ("a", math.nan, "x"), (None, 1.0, "x")]
    df = create_local_df(spark, rows, "k string, v double, owner string")
    copies_df = find_copied_rows(df, df, ["k", "v"], "owner")
    assert sorted(copies_df.collect()) == [("a", 0.0, "x", 2, 2), ("a", 0.0, "y", 2, 2)]


def test_discover_links_supports_more_than_64_columns(spark):
    disjoint_id_exprs = [f"'{n}:' || id AS c{n}_id" for n in range(70)]
    wide_df = spark.range(4).selectExpr(*disjoint_id_exprs, "'0:' || id % 2 AS last_id")
    assert sorted(integrity.discover_links({"t": wide_df}).collect()) == [
        ("t.c0_id", "t.last_id", 4, 2, 2, 0.5, 0.5),
        ("t.last_id", "t.c0_id", 2, 4, 2, 1.0, 1.0),
    ]

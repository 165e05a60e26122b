"""Tests for SQL quoting, random draws, ID generation, date parsing and postal codes."""

import math
import re
import uuid
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.types import LongType, StringType

from tests.support import assert_frequencies, column, collect_columns
from understudy.functions.dates import parse_date
from understudy.functions.draws import Draws
from understudy.functions.ids import IdSpec
from understudy.functions.postal import postal_prefix
from understudy.functions.sql import constant, ident, literal
from understudy.session import create_local_df

EDGE_CASE_STRINGS = [
    "",
    "it's",
    'a"b',
    "a\\n",
    "line\r\n",
    "${env:HOME}",
    "\0",
    "é\U0001f600",
    "\\u0041",
]


def evaluate(spark, expression, values, data_type="string"):
    df = create_local_df(spark, [(value,) for value in values], f"v {data_type}")
    return dict(df.selectExpr("v", expression).collect())


def test_literals_round_trip(spark):
    temporal_values = [date(2024, 2, 29), datetime(2024, 3, 10, 2, 30, 0, 5)]
    values = [
        None,
        True,
        -(2**63),
        0.1,
        -math.inf,
        *temporal_values,
        *EDGE_CASE_STRINGS,
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_constant_arrays_round_trip(spark):
    actual = (
        spark.range(1)
        .selectExpr(constant(EDGE_CASE_STRINGS, "array<string>"))
        .first()[0]
    )
    assert actual == EDGE_CASE_STRINGS


def test_ident_quotes_special_characters(spark):
    assert spark.range(1).selectExpr(f"id AS {ident('a.b `c`')}").columns == ["a.b `c`"]


def test_draws_match_expected_distributions_and_are_independent(spark):
    draws = Draws.of(7, "id")
    samples = collect_columns(
        spark.range(40_000).selectExpr(
            f"{draws.uniform('a')} AS a",
            f"{draws.uniform('b')} AS b",
            f"{draws.within('other').uniform('a')} AS c",
            f"{draws.normal('z')} AS z",
            f"{draws.below(3, 'n')} AS n",
        )
    )
    assert 0 < min(samples["a"]) and max(samples["a"]) < 1
    assert_frequencies(
        [int(10 * u) for u in samples["a"]], dict.fromkeys(range(10), 0.1)
    )
    assert_frequencies(
        [abs(z) < 1 for z in samples["z"]], {True: 0.6827, False: 0.3173}
    )
    assert_frequencies(samples["n"], dict.fromkeys(range(3), 1 / 3))
    assert np.abs(np.corrcoef(list(samples.values())) - np.eye(5)).max() < 0.02


@pytest.mark.parametrize(
    ("pattern", "digits"), [("hash32", 32), ("custom", 32), ("hash64", 64)]
)
def test_hash_ids_are_unique_with_expected_length(spark, pattern, digits):
    ids = column(
        spark.range(200).selectExpr(f"{IdSpec(pattern, 1).mint('id')} AS v"), "v"
    )
    assert len(set(ids)) == 200
    assert all(re.fullmatch(f"[0-9a-f]{{{digits}}}", value) for value in ids)


def test_uuids_are_valid_v4(spark):
    ids = column(
        spark.range(200).selectExpr(f"{IdSpec('uuid', 1).mint('id')} AS v"), "v"
    )
    assert all(
        uuid.UUID(value).version == 4 and str(uuid.UUID(value)) == value
        for value in ids
    )
    assert {value[19] for value in ids} == set("89ab")


def test_parse_date_ignores_timezone_and_rejects_invalid_strings(spark):
    expected_date = date(2018, 10, 17)
    valid = ["2018-10-17", "2018-10-17T23:30:00-03:00", "2018-10-17 00:00:00.5Z"]
    invalid = [
        "2018-02-30",
        "2018-10-17T24:00:00",
        " 2018-10-17",
        "2018-10-17\n",
        "2018-1-7",
        "",
    ]
    expected = dict.fromkeys(valid, expected_date) | dict.fromkeys(invalid)
    assert evaluate(spark, parse_date("v", StringType()), expected) == expected


def test_postal_prefix_from_strings(spark):
    valid = {
        "20040-020": 20040,
        "01310": 1310,
        "88 010": 88010,
        "1000": 1000,
        "99999": 99999,
    }
    invalid = [
        "01310-100",
        "999",
        "100000",
        "abc",
        "+1310",
        "1310.0",
        "1310\n",
        "9" * 30,
        "",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, postal_prefix("v", StringType()), expected) == expected


def test_postal_prefix_counts_leading_zeros_when_enabled(spark):
    expected = {"01310-100": 1310, "20040-020": 20040, "01310": 1310, "00001-310": None}
    prefix_expr = postal_prefix("v", StringType(), count_leading_zeros=True)
    assert evaluate(spark, prefix_expr, expected) == expected


def test_postal_prefix_from_integers(spark):
    expected = {-20040: None, 999: None, 1000: 1000, 20040020: 20040, 100_000_000: None}
    assert (
        evaluate(spark, postal_prefix("v", LongType()), expected, "bigint") == expected
    )

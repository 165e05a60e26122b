"""Brute-force checks of row numbers, running totals, quantiles, salted joins and weighted draws."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from tests.support import (
    assert_distributed,
    assert_same_rows,
    assert_frequencies,
    column,
    collect_columns,
    get_physical_plan,
)
from understudy.functions.draws import Draws
from understudy.operators.frequencies import Frequencies
from understudy.operators.joins import lookup_join
from understudy.operators.ordering import (
    expand_ranges,
    number_rows,
    with_running_totals,
    compute_cumulative_weights,
)
from understudy.operators.quantiles import exact_quantiles
from understudy.session import create_local_df
from understudy.sources.scratch import pin

pytestmark = pytest.mark.usefixtures("as_if_large")


def largest_task_share(df):
    partition_sizes = Counter(
        column(df.selectExpr("spark_partition_id() AS task"), "task")
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("window", ["ORDER BY id", ""])
def test_assert_distributed_detects_unpartitioned_window(spark, window):
    with pytest.raises(AssertionError):
        assert_distributed(spark.range(3).selectExpr(f"sum(id) OVER ({window})"))


def test_row_numbers_are_consecutive_across_partitions(spark):
    numbered = number_rows(
        spark.range(2000).selectExpr("xxhash64(id) AS v"), ["v"], "n"
    )
    rows = sorted(numbered.rows.collect())
    assert numbered.count == 2000
    assert [row.n for row in rows] == list(range(1, 2001))
    assert len(numbered.rows.inputFiles()) > 1


def test_number_rows_handles_empty_input(spark):
    numbered = number_rows(spark.range(0), ["id"], "n")
    assert (numbered.count, numbered.rows.collect()) == (0, [])


def test_running_totals_with_skewed_groups(spark):
    df = spark.range(900).selectExpr("least(id % 9, 2) AS g", "id", "id % 4 AS w")
    expected = []
    for group in range(3):
        group_rows = [row for row in df.collect() if row.g == group]
        sums = list(accumulate((row.w for row in group_rows), initial=0))
        expected += [
            (*row, prefix_sum, sums[-1]) for row, prefix_sum in zip(group_rows, sums)
        ]
    totals_df = with_running_totals(df, ["g"], ["id"], ["w"])
    assert_same_rows(totals_df.collect(), expected)
    assert "SinglePartition" not in get_physical_plan(totals_df)


def test_exact_quantiles_for_varying_group_sizes(spark):
    rng = random.Random(1)
    groups = {
        size: sorted(float(rng.randint(0, 60)) for _ in range(size))
        for size in (1, 2, 4, 7, 600)
    }
    rows = [
        (size, value) for size, values in groups.items() for value in [*values, None]
    ]
    quantiles_df = exact_quantiles(
        create_local_df(spark, rows, "g int, value double"), ["g"], {"q": 0.25}
    )
    assert_same_rows(
        quantiles_df.collect(),
        [
            (n, n, np.median(values), values[int(0.25 * (n - 1) + 0.5)])
            for n, values in groups.items()
        ],
    )


def test_large_range_is_expanded_across_partitions(spark):
    ranges_df = create_local_df(
        spark, [(5, 3_000_004), (1, 1), (3, 2)], "low int, high int"
    )
    expanded_df = expand_ranges(ranges_df, "low", "high", "n")
    expected = (3_000_001, 1 + sum(range(5, 3_000_005)))
    assert tuple(expanded_df.selectExpr("count(*)", "sum(n)").first()) == expected
    assert largest_task_share(expanded_df.filter("n % 1000 = 0")) < 0.75


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 4 WHEN 1 THEN id END AS k", "id"
    )
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS k", "-id AS v")
    salted_df = lookup_join(df, lookup_df, ["k"], how)
    assert "_salt" in get_physical_plan(salted_df)
    assert_same_rows(salted_df.collect(), df.join(lookup_df, "k", how).collect())


def test_duplicate_hot_key_rows_are_spread_across_partitions(spark):
    df = spark.range(0, 40_000, 1, 40).selectExpr("if(id % 10 = 0, id, 7) AS k")
    lookup_df = spark.range(40_000).toDF("k")
    assert largest_task_share(df.join(lookup_df, "k")) > 0.9
    assert largest_task_share(lookup_join(df, lookup_df, ["k"])) < 0.5


def test_int_and_bigint_join_keys_match(spark):
    df = spark.range(300).selectExpr("int(id % 2) AS k")
    assert lookup_join(df, spark.range(5).toDF("k"), ["k"]).count() == 300


def test_samples_match_source_frequencies(spark):
    counts = {"hot": 700, "warm": 200, None: 90, **{f"rare {n}": 1 for n in range(10)}}
    history_df = create_local_df(
        spark, [(value,) for value in Counter(counts).elements()], "v string"
    )
    samples = collect_columns(
        Frequencies.of(history_df).draw(spark.range(30_000), Draws.of(1, "id"))
    )
    assert sorted(samples["id"]) == list(range(30_000))
    assert set(samples["v"]) == set(counts)
    assert_frequencies(
        samples["v"], {value: count / 1000 for value, count in counts.items()}
    )


def test_conditional_samples_match_group_frequencies(spark):
    history_df = create_local_df(
        spark, [(0, "a"), (0, "a"), (0, "b"), (None, "c")], "g bigint, v string"
    )
    input_df = spark.range(9000).selectExpr("id", "nullif(id % 3, 1) AS g")
    samples = (
        Frequencies.of(history_df, ["g"]).draw(input_df, Draws.of(1, "id")).collect()
    )
    expected = {
        0: {"a": 2 / 3, "b": 1 / 3},
        None: {"c": 1},
        2: {"a": 0.5, "b": 0.25, "c": 0.25},
    }
    for group, probabilities in expected.items():
        assert_frequencies([row.v for row in samples if row.g == group], probabilities)


def test_as_counted_avoids_eager_evaluation_and_returns_same_samples(spark):
    history_df = spark.range(600).selectExpr(
        "if(id < 400, 0, id % 7) AS g", "id % 11 AS v"
    )
    frequencies = Frequencies.of(history_df, ["g"])
    draws = Draws.of(1, "id")
    failing_df = spark.range(9).selectExpr(
        "id", "bigint(raise_error('read early')) AS g"
    )
    assert "_salt" in get_physical_plan(
        frequencies.draw(failing_df, draws, as_counted=True)
    )
    input_df = spark.range(900).selectExpr("id", "nullif(id % 9, 1) AS g")
    samples = frequencies.draw(input_df, draws, as_counted=True).collect()
    assert_same_rows(samples, frequencies.draw(input_df, draws).collect())


def test_cumulative_weights_match_prefix_sums(spark):
    df = spark.range(500).selectExpr("id", "id % 7 AS w").repartition(4)
    cumulative_df, count, total = compute_cumulative_weights(df, ["-id"], "w")
    *prefix_sums, expected_total = accumulate(
        (i % 7 for i in reversed(range(500))), initial=0
    )
    assert column(cumulative_df.orderBy("id"), "w_before") == prefix_sums[::-1]
    assert (count, total) == (500, expected_total)


def test_pin_writes_to_shared_checkpoint_dir(spark):
    files = pin(spark.range(5)).inputFiles()
    checkpoint_dir = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    assert files and all(checkpoint_dir in file for file in files)

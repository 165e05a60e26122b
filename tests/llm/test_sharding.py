"""Test that shards are balanced in size and source mix, and that every row is preserved."""

import zlib
from collections import Counter

import pytest

from tests.llm.corpora import corpus, make_edge_case_rows
from tests.support import LARGE_DATA_CONF, configured
from understudy.llm import queries
from understudy.llm.sharding import assign_shards, write_shards

SOURCES = ["big"] * 500 + ["middle"] * 203 + ["small"] * 37 + [None] * 61
ROWS = [(i, f"text {i}", "en", source) for i, source in enumerate(SOURCES)]


def assert_contiguous_and_balanced(rows, num_shards: int) -> None:
    slots = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(rows)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )


def test_shards_are_stratified_regardless_of_partitioning(spark, tmp_path):
    docs = corpus(spark, ROWS, clashing=False)
    sharded = assign_shards(docs, 8)
    rows = sharded.collect()
    assert_contiguous_and_balanced(rows, 8)
    counts = Counter((row.shard, row.source) for row in rows)
    for source, total in Counter(SOURCES).items():
        assert all(abs(counts[shard, source] - total / 8) <= 2 for shard in range(8))

    with configured(spark, LARGE_DATA_CONF):
        assert set(assign_shards(docs.repartition(7), 8).collect()) == set(rows)
    assert len(set(assign_shards(docs, 8, seed=1).collect()) & set(rows)) < 20

    write_shards(sharded, str(tmp_path / "shards"))
    written = spark.read.parquet(str(tmp_path / "shards" / "shard=3")).collect()
    assert [row.slot for row in written] == list(range(100))


@pytest.mark.usefixtures("as_if_large")
def test_edge_case_and_duplicate_rows_get_unique_slots(spark):
    rows = (
        make_edge_case_rows()
        + [(1, "same", "en", None)] * 80
        + [(1, "same", None, "en")]
    )
    docs = corpus(spark, rows)
    sharded = assign_shards(docs, 4)
    assert sharded.columns == docs.columns
    assert_contiguous_and_balanced(sharded.collect(), 4)
    before, after = (
        Counter(map(repr, d.drop("shard", "slot").collect())) for d in (docs, sharded)
    )
    assert before == after


def test_rows_are_ordered_by_fractional_rank(spark):
    rows = assign_shards(corpus(spark, ROWS), 8).orderBy("shard", "slot").collect()
    sizes = Counter(SOURCES)
    seen = Counter()
    rank_lower_bound = 0.0
    for row in rows:
        # For any per-source offset, the k-th of n rows has a rank in [k / n, (k + 1) / n).
        rank_lower_bound = max(rank_lower_bound, seen[row.source] / sizes[row.source])
        seen[row.source] += 1
        assert rank_lower_bound < seen[row.source] / sizes[row.source]
    assert [row.shard for row in rows] == [i * 8 // len(ROWS) for i in range(len(ROWS))]


def test_empty_corpus(spark):
    assert not assign_shards(corpus(spark, []), 8).collect()


def test_fewer_rows_than_shards(spark):
    assert_contiguous_and_balanced(
        assign_shards(corpus(spark, ROWS[:3]), 8).collect(), 8
    )


def test_shard_placement_query(spark, small_dir):
    rows = queries.shard_placement(spark, small_dir).collect()
    assert_contiguous_and_balanced(rows, 8)
    docs = queries.load(spark, small_dir).collect()
    sizes = {row.doc_id: len(row.text.encode()) + 1 for row in docs}
    assert {row.doc_id: row.size for row in rows} == sizes
    checksums = {row.doc_id: zlib.crc32(row.text.encode()) for row in docs}
    assert {row.doc_id: row.text_crc32 for row in rows} == checksums
    assert {(row.law, row.grown_shard) for row in rows} == {("rows", None)}

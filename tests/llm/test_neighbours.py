"""Test vantage-point tree search against brute-force k-nearest-neighbour search."""

from collections import Counter

import numpy as np
import pytest

from tests.llm.vector_tables import make_invalid_vector_rows, create_vector_df
from tests.support import assert_distributed
from understudy.errors import SettingsError
from understudy.llm import neighbours, queries
from understudy.llm.neighbours import VantagePointIndex
from understudy.llm.vantage_tree import KnnSearch, VantageTree, build_tree_layout


def brute_force_knn(rows, is_query, k) -> Counter:
    """Return ``(query_id, rank, vec_id, score)`` for valid rows, summing products sequentially."""
    results = Counter()
    for query_idx, (query_id, query) in enumerate(rows):
        if query_id is None or not is_query(query_id):
            continue
        others = [
            row
            for i, row in enumerate(rows)
            if i != query_idx and len(row[1]) == len(query)
        ]
        matrix = np.reshape([vector for _, vector in others], (-1, len(query)))
        scores = np.cumsum(matrix * query, axis=1)[:, -1].tolist()
        ranked = sorted((-s, i is None, i or 0, i) for (i, _), s in zip(others, scores))
        results.update(
            (query_id, rank, row[3], -row[0]) for rank, row in enumerate(ranked[:k], 1)
        )
    return results


def make_clustered_vectors(count: int, dimension: int, seed: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(20, dimension))
    return centroids[rng.integers(20, size=count)] + 0.2 * rng.normal(
        size=(count, dimension)
    )


def test_larger_pruning_factor_reduces_comparisons():
    vectors = make_clustered_vectors(6200, 8, 0)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    query_vectors = vectors[:200]
    vectors = vectors[200:]
    order, radii = build_tree_layout(vectors)
    tree = VantageTree(vectors[order], radii, order, np.zeros(len(order), int))
    expected = np.argsort(-query_vectors @ vectors.T, axis=1)[:, :5]

    comparison_ratios = []
    for factor in (1, 3, 30):
        search = KnnSearch(
            tree, query_vectors, np.full(200, -1), np.full(200, -np.inf), 5, factor
        )
        actual = order[search.run().rows].reshape(200, 5)
        assert np.array_equal(actual, expected) == (factor == 1)
        comparison_ratios.append(search.comparisons / (200 * len(vectors)))
    assert 0.3 > comparison_ratios[0] > comparison_ratios[1] > comparison_ratios[2]


@pytest.mark.usefixtures("as_if_large")
def test_factor_one_is_exact_across_shards_blocks_and_edge_cases(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 600)
    rng = np.random.default_rng(1)
    vectors = make_clustered_vectors(1500, 6, 1) * rng.uniform(0.5, 2, size=(1500, 1))
    # A third of the rows share one vector, and integer values create ties between distinct vectors.
    vectors[::3], vectors[1::6] = 2 * vectors[0], rng.integers(1, 3, size=(250, 6))
    rows = list(enumerate(vectors.tolist(), -100))
    rows += [rows[100], rows[100], (None, rows[0][1]), (10, rows[5][1])]
    rows += [
        (5000, [1.0, 2.0]),
        (5001, [-1.0, 0.5]),
        (5010, [3.0]),
        (5020, [1e-200] * 6),
    ]
    df = create_vector_df(
        spark, [*rows, *make_invalid_vector_rows(6), (9010, [0.0] * 6)]
    )

    index = VantagePointIndex.build(df, shard_values=900)
    assert index.trees.count() == len(rows)
    assert (
        index.trees.groupBy("dimension", "shard")
        .count()
        .agg({"count": "max"})
        .first()[0]
        == 150
    )
    actual = index.search(index.own_queries("vec_id % 10 = 0"), k=7)
    assert Counter(map(tuple, actual.collect())) == brute_force_knn(
        rows, lambda i: i % 10 == 0, 7
    )
    assert_distributed(actual)


def test_external_queries_can_match_any_indexed_row(spark):
    index = VantagePointIndex.build(
        create_vector_df(spark, [(1, [1.0, 0.0]), (2, [3.0, 1.0])])
    )
    query_df = create_vector_df(spark, [(7, [1.0, 0.0]), (8, None), (9, [1.0])])
    actual = index.search(
        index.new_queries(query_df.withColumnRenamed("vec_id", "query_id")), k=5
    )
    assert sorted(actual.collect()) == [(7, 1, 2, 3.0), (7, 2, 1, 1.0)]


def test_tuned_factor_meets_target_recall(spark):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(4000, 24)).tolist()))
    index = VantagePointIndex.build(create_vector_df(spark, rows), shard_values=48_000)
    query_df = index.own_queries("vec_id % 40 = 0")
    tuning = index.tune(query_df, 10, recall=0.9)
    actual = Counter(map(tuple, index.search(query_df, 10, tuning.factor).collect()))
    actual_pairs, expected_pairs = (
        {(query_id, vec_id) for query_id, _, vec_id, _ in results}
        for results in (actual, brute_force_knn(rows, lambda i: i % 40 == 0, 10))
    )
    assert tuning.factor > 1 and len(actual_pairs) == len(expected_pairs)
    assert (
        0.9
        <= tuning.recall
        <= len(actual_pairs & expected_pairs) / len(expected_pairs)
        < 1
    )


def test_empty_index_single_row_and_invalid_settings(spark):
    for rows in ([], [(0, [1.0])]):
        index = VantagePointIndex.build(create_vector_df(spark, rows))
        query_df = index.own_queries("true")
        assert (
            index.tune(query_df, 3) == (1, 1)
            and not index.search(query_df, 3).collect()
        )
    for k, factor in [(0, 1), (1, 0.5)]:
        with pytest.raises(SettingsError):
            index.search(query_df, k, factor)


def test_nearest_embeddings_query(spark, data_dir):
    rows = (
        queries.load(spark, data_dir, "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    expected = brute_force_knn(rows, lambda i: i % 20 == 0, len(rows))
    scores = {
        (query_id, vec_id): (rank, score) for query_id, rank, vec_id, score in expected
    }
    actual = sorted(queries.nearest_embeddings(spark, data_dir).collect())
    assert [row[:2] for row in actual] == sorted(
        row[:2] for row in expected if row[1] <= 20
    )
    assert all(row.score == scores[row.query_id, row.vec_id][1] for row in actual)
    assert (
        np.mean([scores[row.query_id, row.vec_id][0] <= 20 for row in actual]) >= 0.95
    )

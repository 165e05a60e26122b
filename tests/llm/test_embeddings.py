"""Test multi-index cell ordering and embedding near-duplicate search against brute force."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import find_components
from understudy.llm import queries
from understudy.llm.embeddings import SearchSettings, find_near_duplicates
from understudy.llm.multi_index import MultiIndex
from understudy.session import create_local_df


def table(spark, rows):
    df = create_local_df(
        spark, rows, "vec_id long, embedding array<float>"
    ).repartition(3)
    return df.selectExpr("*", "1 AS digest", "2 AS node", "3 AS n_links", "'x' AS kept")


def make_clustered_vectors(
    num_clusters: int, cluster_size: int, noise: float, seed: int
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(num_clusters, 64)).repeat(cluster_size, 0)
    return (centroids + noise * rng.normal(size=centroids.shape)).astype(np.float32)


def brute_force_adjacency(vectors: np.ndarray) -> np.ndarray:
    normalized = vectors / np.linalg.norm(
        vectors.astype(np.float64), axis=1, keepdims=True
    )
    return (normalized @ normalized.T >= 0.9) & ~np.eye(len(normalized), dtype=bool)


def test_cells_are_visited_in_order_of_distance():
    points = np.random.default_rng(0).normal(size=(300, 7))
    index = MultiIndex.fit(points, 5)
    centroids = np.array(
        [[*first, *second] for first in index.first for second in index.second]
    )
    distances = np.square(points[:, None] - centroids).sum(2)
    assert np.array_equal(index.nearest_cells(points, 25), distances.argsort(1))


def test_recall_for_pairs_near_threshold(spark):
    vectors = make_clustered_vectors(1500, 2, 0.31, 1)
    df = table(spark, enumerate(vectors.tolist()))
    result = find_near_duplicates(df, SearchSettings(cell_rows=16))
    degrees = np.array([r.n_links for r in sorted(result.rows.collect())])
    adjacency = brute_force_adjacency(vectors)
    assert (
        degrees <= adjacency.sum(1)
    ).all() and degrees.sum() >= 0.95 * adjacency.sum() > 1000
    assert result.recall >= 0.97 and result.depth < 40


@pytest.mark.usefixtures("as_if_large")
def test_pairs_are_counted_once_when_cluster_spans_tiles(spark):
    vectors = np.vstack(
        [make_clustered_vectors(1, 150, 0.3, 2), make_clustered_vectors(40, 4, 0.25, 3)]
    )
    vectors = np.vstack([vectors, vectors[::9]])
    settings = SearchSettings(
        target_recall=1.0, recall_queries=5_000, cell_rows=40, tile_rows=32
    )
    result = find_near_duplicates(table(spark, enumerate(vectors.tolist())), settings)
    adjacency = brute_force_adjacency(vectors)
    components = find_components(len(vectors), np.argwhere(adjacency).tolist())
    expected = [
        (i, adjacency[i].sum(), min(component), i == min(component))
        for i, component in enumerate(components)
    ]
    assert sorted(map(tuple, result.rows.collect())) == expected


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (None, [1e30, 2e30]),
    ]
    rows += [(21, [1.0, 2.0, 0.0]), (22, [-1.0, -2.0]), (23, [1e-30]), (24, [5.0])]
    expected = [(i, 0, i, True) for i in (*range(12), 21, 22)] + [(20, 2, 20, True)] * 2
    expected += [(None, 2, 20, False), (23, 1, 23, True), (24, 1, 23, False)]
    actual = find_near_duplicates(table(spark, rows)).rows.collect()
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_empty_input(spark):
    result_df = find_near_duplicates(table(spark, [])).rows
    assert (
        result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
        and not result_df.collect()
    )


def test_similar_embeddings_query_uses_inclusive_cosine_threshold(spark, tmp_path):
    vectors = [[1, 0, 0, 0], [9, 3, 3, 1], [9, -3, -3, -1.001], [0, 0, 0, 1]]
    table(spark, enumerate(vectors)).write.parquet(str(tmp_path / "embeddings.parquet"))
    actual = sorted(queries.similar_embeddings(spark, str(tmp_path)).collect())
    assert actual == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
        (3, 0, 3, True),
    ]

"""Find near-duplicate vectors by cosine similarity, using an inverted multi-index.

Every vector is assigned to its nearest cell and also probes the next nearest ones. The probe depth
is calibrated by increasing it until the target recall is met. All candidates are then verified in
double precision, so no linked pair is below the threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from understudy.errors import SettingsError
from understudy.functions.sql import aggregate
from understudy.llm.arrays import Ragged
from understudy.llm.multi_index import MultiIndex, unit_vectors
from understudy.llm.stages import materialize
from understudy.llm.tiles import find_edges_in_tiles, assign_component_ids

# Minimum number of sampled vectors that each codeword should be averaged from.
SAMPLES_PER_CODEWORD = 8

_IS_VALID_EMBEDDING = (
    "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false)) "
    "AND exists(embedding, x -> x != 0)"
)
_DIGEST = (
    "concat(hex(xxhash64(embedding)), '-', hex(xxhash64(size(embedding), embedding)))"
)
_COMPARISON_BATCH_SIZE = 1_024


@dataclass(frozen=True)
class SearchSettings:
    """``sample_rows`` limits the codebook training sample, and ``recall_queries`` limits how many
    sampled vectors are compared with all rows to measure recall. ``cell_rows`` is the target mean
    cell size, and ``tile_rows`` limits the rows on each side of a task's comparisons.
    """

    threshold: float = 0.9
    target_recall: float = 0.97
    sample_rows: int = 50_000
    recall_queries: int = 1_000
    cell_rows: int = 256
    tile_rows: int = 2_048
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1 or not 0 < self.target_recall <= 1:
            raise SettingsError("the threshold and the recall must lie between 0 and 1")


@dataclass(frozen=True)
class NearDuplicates:
    """Result rows, the number of cells probed per vector, and the lower of two measured recalls."""

    rows: DataFrame
    depth: int
    recall: float


def find_near_duplicates(
    vectors: DataFrame, settings: SearchSettings = SearchSettings()
) -> NearDuplicates:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per ``(vec_id, embedding)``.

    ``component_id`` is the smallest id in the connected component, and rows with that id are kept.
    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked;
    nor are vectors of different lengths. Identical vectors and duplicate rows are always linked. A
    component's id is null only if all of its ids are null. Other columns are ignored.
    """
    rows = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding",
        f"if({_IS_VALID_EMBEDDING}, {_DIGEST}, NULL) AS digest",
    )
    distinct_vectors = aggregate(
        rows.filter("digest IS NOT NULL"),
        ["digest", "embedding"],
        "min(vec_id) AS first_id",
        "count(*) AS copies",
    )
    nodes = materialize(
        distinct_vectors.selectExpr("*", "monotonically_increasing_id() AS node")
    )
    edges = nodes.rows.selectExpr("node", "node AS other", "0L AS n_links")
    depth = 0
    recall = 1.0
    if nodes.count:
        sample = _sample_vectors(nodes.rows, nodes.count, settings)
        num_codewords = math.ceil(math.sqrt(nodes.count / settings.cell_rows))
        index = MultiIndex.fit(
            sample, min(num_codewords, len(sample) // SAMPLES_PER_CODEWORD + 1)
        )
        depth, recall = _calibrate_probe_depth(
            index, nodes.rows, sample[: settings.recall_queries], settings
        )
        edges = _find_similarity_edges(nodes.rows, index, depth, settings)

    with_components = assign_component_ids(
        materialize(rows.drop("embedding")).rows, nodes.rows, edges, "vec_id"
    )
    result = with_components.selectExpr(
        "vec_id", "n_links", "component_id", "vec_id <=> component_id AS kept"
    )
    return NearDuplicates(result, depth, recall)


def _sample_vectors(
    nodes: DataFrame, count: int, settings: SearchSettings
) -> np.ndarray:
    """Sample up to ``sample_rows`` unit vectors in seeded order, at their most common dimension."""
    sample_key = f"pmod(xxhash64(digest, {settings.seed}), {count}L) AS draw"
    # Prefilter to about twice the sample size to avoid sorting all rows.
    prefiltered = nodes.selectExpr("embedding", sample_key).filter(
        f"draw < {2 * settings.sample_rows + 100}"
    )
    table = (
        prefiltered.orderBy("draw", "embedding").limit(settings.sample_rows).toArrow()
    )
    sample = Ragged.of(table["embedding"])
    return unit_vectors(sample, int(np.bincount(sample.sizes).argmax()))


def _calibrate_probe_depth(
    index: MultiIndex, nodes: DataFrame, queries: np.ndarray, settings: SearchSettings
) -> tuple[int, float]:
    """Return the probe depth at which two recall estimates meet the target, and the lower estimate.

    One is measured on the true neighbours of the queries among all rows. Those may be few or very
    close, so the other is measured on random synthetic neighbours at exactly the threshold.
    """
    true_queries, true_cells, counts = _count_neighbours_by_cell(
        index, nodes, queries, settings.threshold
    )
    anchors = np.resize(queries, (settings.recall_queries, index.dimensions))
    synthetic_neighbours = _rotate_to_cosine(
        anchors, settings.threshold, np.random.default_rng(settings.seed)
    )
    depth = 1
    while True:
        anchor_cells = index.nearest_cells(anchors, depth)
        neighbour_cells = index.nearest_cells(synthetic_neighbours, depth)
        recall = (
            (anchor_cells == neighbour_cells[:, :1]).any(1)
            | (neighbour_cells == anchor_cells[:, :1]).any(1)
        ).mean()
        if len(counts):
            probed = np.arange(len(anchor_cells))[:, None] * index.cells + anchor_cells
            hits = np.isin(true_queries * index.cells + true_cells, probed)
            recall = min(recall, np.average(hits, weights=counts))
        if recall >= settings.target_recall or depth == index.cells:
            return depth, float(recall)
        depth = min(math.ceil(1.25 * depth), index.cells)


def _count_neighbours_by_cell(
    index: MultiIndex, nodes: DataFrame, queries: np.ndarray, threshold: float
) -> list[np.ndarray]:
    """Count each query's neighbours in each cell by brute force."""

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _COMPARISON_BATCH_SIZE):
                block = Ragged.of(
                    batch["embedding"][start : start + _COMPARISON_BATCH_SIZE]
                )
                vectors = unit_vectors(block, index.dimensions)
                cosines = vectors @ queries.T
                # Exclude each query's match with itself.
                row_indices, query_indices = np.nonzero(
                    (cosines >= threshold) & (cosines < 1 - 1e-12)
                )
                pairs = (
                    query_indices * index.cells
                    + index.nearest_cells(vectors, 1)[row_indices, 0]
                )
                yield pa.record_batch(
                    list(np.unique(pairs, return_counts=True)), ["pair", "n"]
                )

    partial_counts = nodes.select("embedding").mapInArrow(
        scan_partition, "pair long, n long"
    )
    table = aggregate(partial_counts, ["pair"], "sum(n) AS n").toArrow()
    return [*np.divmod(table["pair"].to_numpy(), index.cells), table["n"].to_numpy()]


def _rotate_to_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Randomly rotate each unit vector to the given cosine similarity with the original."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal -= (orthogonal * vectors).sum(1, keepdims=True) * vectors
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return cosine * vectors + math.sqrt(1 - cosine * cosine) * orthogonal


def _find_similarity_edges(
    nodes: DataFrame, index: MultiIndex, depth: int, settings: SearchSettings
) -> DataFrame:
    def add_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = Ragged.of(batch["embedding"])
            cells = index.nearest_cells(unit_vectors(vectors, index.dimensions), depth)
            # Offset the cell ids so vectors of different lengths never share a cell.
            cells += vectors.sizes[:, None] * index.cells
            cell_lists = Ragged.from_sizes(
                cells.ravel(), np.full(len(cells), depth)
            ).as_lists()
            yield batch.append_column("cells", cell_lists)

    node_vectors = nodes.select("node", "copies", "embedding")
    schema = node_vectors.selectExpr("*", "cast(NULL AS array<long>) AS cells").schema
    indexed = materialize(node_vectors.mapInArrow(add_cells, schema)).rows
    probes = indexed.selectExpr(
        "node", "cells[0] AS home", "1 AS weight", "explode(cells) AS cell"
    )
    compare = partial(_verify_cosine_pairs, threshold=settings.threshold)
    return find_edges_in_tiles(probes, indexed, compare, settings.tile_rows)


def _verify_cosine_pairs(
    visitors: pa.Table, members: pa.Table, threshold: float
) -> np.ndarray:
    """Verify pairs by cosine similarity. Mutual probes count only for the higher node id."""
    probe_vectors = Ragged.of(visitors["embedding"])
    member_vectors = Ragged.of(members["embedding"])
    dimensions = len(probe_vectors[0])
    is_similar = (
        unit_vectors(probe_vectors, dimensions)
        @ unit_vectors(member_vectors, dimensions).T
        >= threshold
    )

    primary_cells, primary_indices = np.unique(
        visitors["home"].to_numpy(), return_inverse=True
    )
    member_probes = Ragged.of(members["cells"])
    is_primary = np.isin(member_probes.values, primary_cells)
    has_reverse_probe = np.zeros((len(primary_cells), len(members)), bool)
    has_reverse_probe[
        np.searchsorted(primary_cells, member_probes.values[is_primary]),
        member_probes.owners[is_primary],
    ] = True
    has_higher_id = np.greater.outer(
        visitors["node"].to_numpy(), members["node"].to_numpy()
    )
    return is_similar & (has_higher_id | ~has_reverse_probe[primary_indices])

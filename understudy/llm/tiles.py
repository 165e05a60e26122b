"""Second stage of a similarity join: compare candidates in bounded tiles and label components.

Identical items form one *node*. Each node is indexed in its home cell (as a *member*) and probes
cells that may contain matches (as a *visitor*). Large cells are split into tiles, each pairing one
block of members with one lane of visitors. A tile emits link counts and a spanning forest, never
the matching pairs themselves.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from understudy.functions.sql import aggregate
from understudy.llm.components import connected_components
from understudy.llm.stages import materialize
from understudy.operators.joins import lookup_join
from understudy.session import shuffle_partitions

Comparison = Callable[[pa.Table, pa.Table], np.ndarray]


def find_edges_in_tiles(
    cell_assignments: DataFrame,
    nodes: DataFrame,
    compare: Comparison,
    max_tile_weight: int,
) -> DataFrame:
    """Return edges as ``(node, other, n_links)`` rows, where ``other`` is in the node's component.

    ``cell_assignments`` has ``node``, ``cell``, ``home`` and ``weight``, including a row for the
    home cell. ``nodes`` has ``node``, ``copies`` and any columns ``compare`` needs. ``compare``
    takes a tile's probe rows and indexed rows and returns a match matrix; it must report each pair
    once across all cells. Each side of a tile is limited to roughly ``max_tile_weight``.
    """
    tile_keys = ["cell", "block", "lane"]
    tiled = _assign_tiles(cell_assignments, max_tile_weight).join(nodes, "node")

    def process_tile(tile: pa.Table) -> pa.Table:
        probe_rows = np.flatnonzero(tile["is_visitor"].to_numpy())
        indexed_rows = np.flatnonzero(tile["is_member"].to_numpy())
        matches = np.zeros((len(probe_rows), len(indexed_rows)), bool)
        if matches.size:
            matches = compare(tile.take(probe_rows), tile.take(indexed_rows))
        return _build_spanning_forest(tile, probe_rows, indexed_rows, matches)

    # An explicit partition count stops Spark from coalescing small but compute-heavy tiles.
    partitioned = tiled.repartition(
        shuffle_partitions(cell_assignments.sparkSession), *tile_keys
    )
    return partitioned.groupBy(*tile_keys).applyInArrow(
        process_tile, "node long, other long, n_links long"
    )


def assign_component_ids(
    df: DataFrame, nodes: DataFrame, edges: DataFrame, row_id: str
) -> DataFrame:
    """Replace the ``digest`` column with ``component``, ``component_id`` and ``n_links``.

    ``nodes`` has ``digest``, ``node``, ``copies`` and ``first_id``, the smallest id of its copies.
    Rows with a null digest are singletons. Unlike ids, which may be duplicated, ``component``
    uniquely identifies each group; it is null for rows without links.
    """
    edges = materialize(edges).rows
    degrees = aggregate(edges, ["node"], "sum(n_links) AS n_links")
    components = materialize(connected_components(edges).join(degrees, "node"))
    labelled = materialize(
        nodes.join(components.lookup, "node", "left")
        .selectExpr(
            "digest",
            "first_id",
            "coalesce(component, node) AS component",
            "coalesce(n_links, 0) + copies - 1 AS n_links",
        )
        .filter("n_links > 0")
    ).rows
    component_ids = materialize(
        aggregate(labelled, ["component"], "min(first_id) AS component_id")
    )
    digest_components = labelled.join(component_ids.lookup, "component").drop(
        "first_id"
    )
    # Exclude null digests, which would skew the join by all landing in one task.
    with_digest = df.filter("digest IS NOT NULL")
    joined = lookup_join(with_digest, digest_components, ["digest"], "left")
    return joined.unionByName(
        df.filter("digest IS NULL"), allowMissingColumns=True
    ).selectExpr(
        "* EXCEPT (digest, component_id, n_links)",
        f"coalesce(component_id, {row_id}) AS component_id",
        "coalesce(n_links, 0L) AS n_links",
    )


def _assign_tiles(cell_assignments: DataFrame, max_tile_weight: int) -> DataFrame:
    """Replicate probe rows across their lane's blocks, and indexed rows across their block's lanes."""
    grid_shapes = aggregate(
        cell_assignments,
        ["cell"],
        f"int(ceil(sum(if(cell = home, weight, 0)) / {max_tile_weight})) AS blocks",
        f"int(ceil(sum(weight) / {max_tile_weight})) AS lanes",
        "count(*) AS visitors",
    )
    grid_shapes = materialize(
        grid_shapes.filter("blocks > 0 AND visitors > 1").drop("visitors")
    )
    bucketed = cell_assignments.join(grid_shapes.lookup, "cell").selectExpr(
        "*",
        "pmod(hash(node), blocks) AS own_block",
        "pmod(hash(node, cell), lanes) AS own_lane",
    )
    probe_tiles = (
        "transform(sequence(0, blocks - 1), block -> struct(block, own_lane AS lane))"
    )
    indexed_tiles = (
        "transform(sequence(0, lanes - 1), lane -> struct(own_block AS block, lane))"
    )
    tiles = (
        f"if(cell = home, array_union({probe_tiles}, {indexed_tiles}), {probe_tiles})"
    )
    return bucketed.selectExpr("*", f"inline({tiles}) AS (block, lane)").selectExpr(
        "node",
        "home",
        "cell",
        "block",
        "lane",
        "lane = own_lane AS is_visitor",
        "cell = home AND block = own_block AS is_member",
    )


def _build_spanning_forest(
    tile: pa.Table,
    probe_rows: np.ndarray,
    indexed_rows: np.ndarray,
    matches: np.ndarray,
) -> pa.Table:
    """Return each matched row's smallest reachable node in the tile and its matching copy count."""
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    n_links = np.zeros(len(nodes), np.int64)
    directions = (
        (probe_rows, indexed_rows, matches),
        (indexed_rows, probe_rows, matches.T),
    )
    for src, dst, matrix in directions:
        n_links[src] += np.broadcast_to(copies[dst], matrix.shape).sum(1, where=matrix)

    unique_nodes, node_indices = np.unique(nodes, return_inverse=True)
    roots = np.arange(len(unique_nodes))
    previous_roots = None
    while not np.array_equal(roots, previous_roots):
        previous_roots = roots.copy()
        for src, dst, matrix in directions:
            dst_roots = np.broadcast_to(roots[node_indices[dst]], matrix.shape)
            np.minimum.at(
                roots,
                roots[node_indices[src]],
                dst_roots.min(1, initial=len(unique_nodes), where=matrix),
            )
            while not np.array_equal(roots, roots[roots]):
                roots = roots[roots]
    has_links = n_links > 0
    root_nodes = unique_nodes[roots[node_indices]]
    return pa.table(
        {
            "node": nodes[has_links],
            "other": root_nodes[has_links],
            "n_links": n_links[has_links],
        }
    )

"""Connected components for graphs of any size, using only DataFrame operations."""

from itertools import count

from pyspark.sql import DataFrame

from understudy.functions.sql import aggregate, with_columns
from understudy.llm.stages import MaterializedTable, materialize

_STEPS_IN_NODE_ORDER = 2


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for numeric ``(node, other)`` edges, ignoring self-loops.

    Each component is labelled with one of its node IDs. Each step contracts every node into the
    lowest-ranked of itself and its neighbours, until no edges remain. The first steps rank by node
    ID, which collapses a cluster of duplicates at once. Each later step ranks by a new hash, which
    contracts even a long chain in logarithmically many steps (Bögeholz, Brand and Todor, 2020).
    """
    initial_edges = active_edges = materialize(_canonicalize_edges(edges))
    labels = (
        _symmetrize_edges(initial_edges.rows)
        .selectExpr("node", "node AS component")
        .distinct()
    )
    for step in count():
        if not active_edges.count:
            return initial_edges.sized_alike(labels.select("node", "component"))
        rank_template = (
            "{}" if step < _STEPS_IN_NODE_ORDER else f"xxhash64({{}}, {step})"
        )
        node_rank = rank_template.format("node")
        other_rank = rank_template.format("other")
        candidates = _symmetrize_edges(active_edges.rows).filter(
            f"{other_rank} < {node_rank}"
        )
        targets = aggregate(
            candidates, ["node"], f"min_by(other, {other_rank}) AS target"
        )
        mapping = materialize(active_edges.sized_alike(targets))
        labels = _relabel_nodes(labels, "component", mapping)
        contracted = _relabel_nodes(
            _relabel_nodes(active_edges.rows, "node", mapping), "other", mapping
        )
        active_edges = materialize(
            active_edges.sized_alike(_canonicalize_edges(contracted))
        )


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    )
    return ordered.filter("node > other").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _relabel_nodes(df: DataFrame, column: str, mapping: MaterializedTable) -> DataFrame:
    joined = df.join(mapping.lookup.withColumnRenamed("node", column), column, "left")
    return with_columns(joined, **{column: f"coalesce(target, {column})"}).drop(
        "target"
    )

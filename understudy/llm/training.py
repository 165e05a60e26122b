"""Shared training utilities for the learned filters: bounded sampling and a small optimiser."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from understudy.functions.sql import aggregate
from understudy.llm.documents import TEXT_BYTES
from understudy.llm.stages import materialize


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Return ``draw``, ``label`` and binary ``text`` for at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and a ``label`` in [0, 1]. Null ids and labels are skipped. If an id
    has multiple labels they are averaged, and if it has multiple texts the minimum is used.
    """
    valid_labels = labels.filter("label IS NOT NULL").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    mean_labels = aggregate(valid_labels, ["doc_id"], "avg(double(label)) AS label")
    hashed = mean_labels.selectExpr("*", "xxhash64(bigint(doc_id)) AS draw")
    sampled_labels = broadcast(bottom_k_by_hash(hashed, max_rows))
    return _materialize_texts(
        docs.select("doc_id", "text").join(sampled_labels, "doc_id"), "label"
    )


def sample_distinct_texts(docs: DataFrame, max_rows: int) -> DataFrame:
    """Return ``draw`` and binary ``text`` for at most ``max_rows`` distinct texts."""
    hashed = docs.selectExpr("text", "xxhash64(text) AS draw")
    sampled_hashes = broadcast(
        bottom_k_by_hash(hashed.select("draw").distinct(), max_rows)
    )
    return _materialize_texts(hashed.join(sampled_hashes, "draw"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def minimise_with_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    learning_rate: float,
    lower_bounds: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run full-batch Adam (Kingma and Ba, 2015) with learning rate decay and lower bounds."""
    params = initial_params
    first_moment = 0.0
    second_moment = 0.0
    for step in range(1, steps + 1):
        grad = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad * grad
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-10)
        )
        params = np.maximum(
            params - learning_rate * min(1, 2 * (1 - (step - 1) / steps)) * direction,
            lower_bounds,
        )
    return params


def bottom_k_by_hash(df: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` rows with the smallest ``draw`` hash, pre-filtering to keep the sort small."""
    materialized = materialize(df)
    fraction = min(1.0, (2 * k + 100) / max(materialized.count, 1))
    candidates = materialized.rows.filter(f"draw / {1 << 64}D + 0.5 <= {fraction}D")
    return candidates.orderBy("draw").limit(k)


def _materialize_texts(df: DataFrame, *extra_keys: str) -> DataFrame:
    texts = aggregate(df, ["draw", *extra_keys], f"min({TEXT_BYTES}) AS text")
    return materialize(texts).rows

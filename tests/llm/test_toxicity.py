"""Test the label model on simulated labelling functions, and the classifier on held-out data."""

import math
import os
import re
from collections import Counter
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import corpus, make_edge_case_rows, generate_text
from understudy.errors import ConvergenceError
from understudy.llm import label_model, queries
from understudy.llm.arrays import Ragged
from understudy.llm.label_model import LabelModel
from understudy.llm.terms import Terms
from understudy.llm.toxicity import fit_toxicity_model
from understudy.session import create_local_df

LABEL_SCHEMA = "doc_id long, label int"


def test_recovers_accuracies_and_duplicate_labelling_function_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(60_000) < 0.3
    rates = np.where(
        y_true[:, None], [0.9, 0.7, 0.6, 0.8, 0.5], [0.02, 0.05, 0.1, 0.2, 0.3]
    )
    votes = rng.random(rates.shape) < rates
    votes = np.column_stack([votes, votes[:, 4]])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, patterns.mean(1), np.zeros(len(counts)))

    assert model.prior == pytest.approx(0.3, abs=0.03)
    assert model.accuracies == pytest.approx(
        [y_true[mask].mean() for mask in votes.T], abs=0.04
    )
    assert model.parents[5] == 4 or model.parents[4] == 5
    assert model.correlations[4, 5] > 0.99 and abs(model.correlations[1, 2]) < 0.05
    assert ((model.posterior(votes) > 0.5) == y_true).mean() > 0.95


def test_posteriors_match_full_joint_distribution():
    patterns = np.array(list(product([False, True], repeat=4)))
    counts = np.random.default_rng(1).integers(1, 500, len(patterns))
    model = LabelModel.fit(
        patterns, counts, patterns.mean(1), np.full(len(counts), 0.3)
    )

    def joint_probability(label: int, votes: np.ndarray) -> float:
        prob = model.prior if label else 1 - model.prior
        for lf_idx, parent in enumerate(model.parents):
            vote_prob = model.firing[label, lf_idx, int(parent >= 0 and votes[parent])]
            prob *= vote_prob if votes[lf_idx] else 1 - vote_prob
        return prob

    joint = np.array(
        [[joint_probability(label, votes) for votes in patterns] for label in (0, 1)]
    )
    assert joint.sum() == pytest.approx(1)
    assert model.posterior(patterns) == pytest.approx(joint[1] / joint.sum(0))


def test_label_model_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr(label_model, "MAX_STEPS", 1)
    patterns = np.eye(3, dtype=bool)
    with pytest.raises(ConvergenceError):
        LabelModel.fit(
            patterns, np.array([5, 7, 9]), np.array([1.0, 0, 0]), np.zeros(3)
        )


def compute_reference_score(model, text: str | None) -> float:
    """Compute the toxicity score of one text by extracting terms word by word."""
    data, counts = (text or "").encode(), Counter()
    for word, _ in groupby(re.findall(rb"[a-z0-9\x80-\xff]+", data.lower())):
        counts.update(Terms.of(Ragged.of(pa.array([word]))).hashes.tolist())
    weights = zip(model.vocabulary.hashes.tolist(), model.weights)
    logit = model.bias + sum(
        weight * math.log2(1 + counts[term]) for term, weight in weights
    )
    return 1 / (
        1 + math.exp(model.length_weight * math.log2(1 + len(data) / 1024) - logit)
    )


def test_learns_out_of_lexicon_words_from_labels(spark):
    # "Zorblax" and its suffixed variants are synthetic toxic terms.
    rows = [
        (i, f"{generate_text(40, i)} {f'Zorblax{i}!' * (i % 5 == 0)}")
        for i in range(150)
    ] + make_edge_case_rows()
    labels = [(i, int(i % 5 == 0)) for i in range(100)]
    labels += [(None, 1), (1, None), (0, 1), (777, 1), (9004, 0), (9005, 0), (9001, 0)]
    docs = corpus(spark, rows)
    model = fit_toxicity_model(docs, create_local_df(spark, labels, LABEL_SCHEMA))
    scored = model.score(docs)
    actual = scored.collect()
    assert scored.columns == docs.columns and len(actual) == len(rows)
    assert all(0 <= row.score <= 1 for row in actual)
    assert all(
        row.score == pytest.approx(compute_reference_score(model, row.text))
        for row in actual
    )
    assert {row.doc_id for row in actual if row.score >= 0.3} == set(range(0, 150, 5))


def test_builtin_lexicons_flag_toxic_text_without_labels(spark):
    # Synthetic insults used as test data.
    insults = [
        "stupid worthless scum",
        "pathetic idiot",
        "disgusting moron",
        "vile loser",
    ]
    rows = [
        (i, f"{generate_text(30, i)} {insults[i % 4] * (i % 5 == 0)}")
        for i in range(200)
    ]
    model = fit_toxicity_model(
        corpus(spark, rows), create_local_df(spark, [], LABEL_SCHEMA)
    )
    flagged = model.score(corpus(spark, rows)).filter("score >= 0.3").collect()
    assert {row.doc_id for row in flagged} == set(range(0, 200, 5))


def test_empty_corpus(spark):
    docs = corpus(spark, [])
    model = fit_toxicity_model(docs, create_local_df(spark, [], LABEL_SCHEMA))
    assert not model.score(docs).collect()
    assert model.score(corpus(spark, [(1, "any text")])).first().score < 0.3


def test_held_out_accuracy(spark):
    # The smaller tables have only a few toxic examples in most languages.
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = queries.toxicity_scores(spark, data_dir).filter("held_out")
    rows = scores.join(queries.load(spark, data_dir, "labels"), "doc_id").collect()
    true_positives = sum(row.toxic and row.predicted for row in rows)
    assert true_positives >= 0.85 * sum(row.toxic for row in rows) > 0
    assert true_positives >= 0.9 * sum(row.predicted for row in rows)

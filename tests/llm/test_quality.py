"""Test the CRF against brute-force enumeration, and the quality model on held-out documents."""

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import corpus, make_edge_case_rows, generate_text, words
from tests.support import column
from understudy.llm import queries
from understudy.llm.arrays import Ragged
from understudy.llm.crf import LinearChainCRF, Chains
from understudy.llm.quality import LineFeatures, fit_quality_model
from understudy.session import create_local_df

LABEL_SCHEMA = "doc_id long, label int"
LAYOUT = Ragged.from_sizes(np.arange(1, 11), np.array([4, 0, 1, 5]))


def sentence(seed: int) -> str:
    return f"{generate_text(10 + seed % 20, seed).capitalize()}."


def junk(seed: int) -> str:
    """Return a deliberately low-quality line."""
    return "### ".join(words(10 + seed % 20, seed))


def test_marginals_match_brute_force():
    unary = Ragged(np.random.default_rng(0).normal(size=10), LAYOUT.offsets)
    expected = []
    for row in (0, 2, 3):
        label_seqs = np.array(list(product([0, 1], repeat=len(unary[row]))))
        weights = np.exp(
            label_seqs @ unary[row] + 0.7 * (np.diff(label_seqs) == 0).sum(1)
        )
        expected += list(weights @ label_seqs / weights.sum())
    assert Chains(LAYOUT).marginals(unary.values, 0.7) == pytest.approx(expected)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    chains = Chains(LAYOUT)
    labels = np.array([1, 0, 0, 1])
    features = rng.normal(size=(10, 3))
    params = rng.normal(size=5)

    def loss(theta: np.ndarray) -> float:
        scores = chains.mean(
            LinearChainCRF(theta[:3], *theta[3:]).marginals(features, chains)
        )
        return -np.log(np.where(labels, scores, 1 - scores)).sum()

    expected = [
        (loss(params + step) - loss(params - step)) / 2e-5 for step in 1e-5 * np.eye(5)
    ]
    actual = LinearChainCRF(params[:3], *params[3:]).gradient(features, chains, labels)
    assert actual == pytest.approx(expected, abs=1e-3)


def brute_force_quality_score(model, text: str) -> float:
    """Return the expected fraction of a short text's bytes that belong to good lines."""
    lines = LineFeatures.of(Ragged.of(pa.array([text.encode()])))
    scaled = (lines.features - model.centre) / model.deviation
    crf = model.field
    padded = np.pad(scaled, ((1, 1), (0, 0)))
    unary = (
        np.hstack([scaled, abs(scaled), padded[:-2] / 2, padded[2:] / 2]) @ crf.weights
        + crf.bias
    )
    label_seqs = np.array(list(product([0, 1], repeat=len(scaled))))
    weights = np.exp(
        label_seqs @ unary + crf.stickiness * (np.diff(label_seqs) == 0).sum(1)
    )
    sizes = [len(line.encode()) + 1 for line in text.split("\n")]
    return np.average(label_seqs @ sizes / sum(sizes), weights=weights)


def test_scores_lines_and_edge_case_rows(spark):
    rows = [
        (
            i,
            "\n".join(
                (sentence if i % 3 else junk)(9 * i + n) for n in range(1 + i % 5)
            ),
        )
        for i in range(150)
    ]
    labels = [(i, int(i % 3 > 0)) for i in range(100)] + [
        (None, 1),
        (3, None),
        (1, 1),
        (9001, 1),
    ]
    docs = corpus(spark, rows + make_edge_case_rows())
    model = fit_quality_model(docs, create_local_df(spark, labels, LABEL_SCHEMA))

    scored = model.score(docs).collect()
    assert len(scored) == 150 + len(make_edge_case_rows()) and all(
        0 <= row.score <= 1 for row in scored
    )
    scores = {row.doc_id: row.score for row in scored}
    assert all((scores[i] >= 0.3) == (i % 3 > 0) for i in range(100, 150))
    assert scores[9001] == scores[9002] == scores[9003] == 0
    expected = [brute_force_quality_score(model, text) for _, text in rows]
    assert [scores[i] for i, _ in rows] == pytest.approx(expected, abs=1e-5)

    lines = [*map(sentence, range(4)), "", *map(junk, range(4))]
    mixed_df = corpus(spark, [(1, "\n".join(lines))])
    labelled = sorted(model.label_lines(mixed_df).collect())
    assert [row.line_no for row in labelled] == [0, 1, 2, 3, 5, 6, 7, 8]
    assert [row.good for row in labelled[:2] + labelled[-2:]] == [
        True,
        True,
        False,
        False,
    ]
    sizes = [len(line.encode()) + 1 for line in lines if line]
    weighted_mean = np.average([row.probability for row in labelled], weights=sizes)
    assert model.score(mixed_df).first().score == pytest.approx(weighted_mean)


def test_scores_default_to_one_half_without_labels(spark):
    docs = corpus(spark, [(1, sentence(1)), (2, junk(2))])
    model = fit_quality_model(docs, create_local_df(spark, [], LABEL_SCHEMA))
    assert column(model.score(docs), "score") == [0.5, 0.5]


def test_empty_corpus(spark):
    docs = corpus(spark, [])
    model = fit_quality_model(docs, create_local_df(spark, [(1, 1)], LABEL_SCHEMA))
    assert not model.score(docs).collect()


@pytest.mark.parametrize("label, folds, held", [("quality", 5, 0), ("toxic", 4, 2)])
def test_training_labels_exclude_held_out_fold(spark, data_dir, label, folds, held):
    ids = column(queries.load_training_labels(spark, data_dir, label), "doc_id")
    assert {zlib.crc32(str(i).encode()) % folds for i in ids} == set(range(folds)) - {
        held
    }


def test_held_out_accuracy(spark, data_dir):
    scores = queries.quality_scores(spark, data_dir).filter("held_out")
    rows = scores.join(queries.load(spark, data_dir, "labels"), "doc_id").collect()
    assert np.mean([row.predicted == row.quality for row in rows]) >= 0.97

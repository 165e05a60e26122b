"""Test raking probabilities against target marginals, and samples against those probabilities."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from tests.llm.corpora import corpus, make_edge_case_rows, words
from tests.support import get_physical_plan
from understudy.errors import ConvergenceError
from understudy.llm import queries
from understudy.llm.mixing import Marginal, fit_mixture
from understudy.llm.topics import SEEDS_PER_TOPIC, assign_topics


def expected_tokens(mixture, axis: int) -> dict:
    totals = Counter()
    for row in mixture.cells.collect():
        totals[row.cell[axis]] += row.tokens * row.probability
    return dict(totals)


def test_mixture_satisfies_three_marginals(spark):
    rng, rows = random.Random(0), []
    for doc_id in range(6000):
        source = rng.choices(["web", "books", None], [6, 3, 1])[0]
        lang = rng.choices(["en", "de"], [4, 1] if source == "web" else [1, 1])[0]
        rows.append((doc_id, "word " * rng.randint(1, 9), lang, source))
    docs = corpus(spark, rows)
    budget = 0.3 * sum(len(row[1].split()) for row in rows)
    shares = [
        {"web": 0.4, "books": 0.4, None: 0.2},
        {"en": 0.5, "de": 0.5},
        {"0": 0.7, "1": 0.3},
    ]
    marginals = [
        Marginal(*pair) for pair in zip(["source", "lang", "doc_id % 2"], shares)
    ]
    mixture = fit_mixture(docs, marginals, token_share=0.3)

    assert mixture.gap <= 1e-4
    for axis, axis_shares in enumerate(shares):
        targets = {value: share * budget for value, share in axis_shares.items()}
        assert expected_tokens(mixture, axis) == pytest.approx(targets, rel=1e-3)
    sample = mixture.sample(docs).collect()
    sampled_shares = Counter()
    for row in sample:
        sampled_shares[row.source] += len(row.text.split()) / budget
    assert dict(sampled_shares) == pytest.approx(shares[0], abs=0.04)
    repartitioned_sample = mixture.sample(docs.repartition(5)).collect()
    assert {row.doc_id for row in repartitioned_sample} == {
        row.doc_id for row in sample
    }


def test_mixture_handles_rare_missing_and_excluded_values(spark):
    sources = ["rare"] * 10 + ["a"] * 300 + ["b"] * 600 + ["unwanted"] * 90
    docs = corpus(
        spark, [(i, "word", "en", source) for i, source in enumerate(sources)]
    )
    marginal = Marginal("source", {"rare": 1, "a": 1, "b": 2, "missing": 5})
    actual = expected_tokens(fit_mixture(docs, [marginal], token_share=0.4), 0)
    assert actual == pytest.approx({"rare": 10, "a": 130, "b": 260, "unwanted": 0})


def test_conflicting_marginals_report_convergence_gap(spark):
    cells = [("en", "web"), ("de", "books")]
    docs = corpus(spark, [(i, "word", *cells[i % 2]) for i in range(200)])
    marginals = [
        Marginal("source", {"web": 3, "books": 1}),
        Marginal("lang", exponent=0),
    ]
    mixture = fit_mixture(docs, marginals)
    assert mixture.gap == pytest.approx(0.25)
    with pytest.raises(ConvergenceError, match="0.25"):
        mixture.sample(docs)
    assert mixture.sample(docs, max_gap=0.3).count()


def test_probabilities_match_reference_raking(spark):
    tokens = np.random.default_rng(0).integers(20, 200, size=(3, 2, 4))
    rows = [(k, "word " * n, str(j), str(i)) for (i, j, k), n in np.ndenumerate(tokens)]
    marginals = [
        Marginal("source", exponent=0.5),
        Marginal("lang", {"0": 2, "1": 1}),
        Marginal("doc_id", exponent=0, within="lang"),
    ]
    budget = 0.2 * tokens.sum()
    smoothed = np.sqrt(tokens.sum((1, 2), keepdims=True))
    by_lang = budget * np.reshape([2 / 3, 1 / 3], (1, 2, 1))
    targets = {
        (1, 2): budget * smoothed / smoothed.sum(),
        (0, 2): by_lang,
        (0,): by_lang / 4,
    }
    expected = np.full(tokens.shape, 0.2)
    for axes, target in [*targets.items()] * 100:
        expected *= target / (expected * tokens).sum(axes, keepdims=True)
    mixture = fit_mixture(corpus(spark, rows), marginals, 0.2, tolerance=1e-9)
    actual = {
        tuple(map(int, row.cell)): row.probability for row in mixture.cells.collect()
    }
    assert actual == pytest.approx(dict(np.ndenumerate(expected)))


def test_null_as_is_preserves_null_share(spark):
    sources = ["a"] * 70 + ["b"] * 25 + [None] * 5
    docs = corpus(
        spark, [(i, "word", "en", source) for i, source in enumerate(sources)]
    )
    mixture = fit_mixture(
        docs, [Marginal("source", exponent=0, null_as_is=True)], token_share=0.4
    )
    assert expected_tokens(mixture, 0) == pytest.approx({"a": 19, "b": 19, None: 2})


def test_recovers_synthetic_topics_without_python_workers(spark, monkeypatch):
    original_write = DataFrameWriter.parquet
    plans = []

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    rng, common = random.Random(0), words(60, 0)
    true_topics = rng.choices(range(5), [8, 4, 3, 3, 2], k=900)
    vocabularies = [words(150, 1 + topic) for topic in range(5)]
    texts = [
        rng.choices(common, k=40) + rng.choices(vocabularies[t], k=25)
        for t in true_topics
    ]
    docs = corpus(spark, [*enumerate(map(" ".join, texts)), (900, None), (901, "?!")])
    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    with_topics = assign_topics(docs, 5).attach(docs)
    assigned_topics = dict(with_topics.select("doc_id", "topic").collect())

    pairs = {
        (topic, assigned_topics[doc_id]) for doc_id, topic in enumerate(true_topics)
    }
    assert len(pairs) == 5 and {assigned for _, assigned in pairs} == set(range(5))
    assert assigned_topics[900] is assigned_topics[901] is None
    assert plans and not re.search("Python|Arrow|Pandas", "".join(plans))


def test_every_document_contributes_to_centroids(spark):
    # A single-word text gets a topic only if its matching two-word text added it to a centroid.
    two_word_texts = [f"common own{number}" for number in range(3000)]
    single_word_texts = [f"own{number}" for number in range(3000)]
    docs = corpus(spark, enumerate(two_word_texts + single_word_texts), clashing=False)
    topics = Counter(row.topic for row in assign_topics(docs, 1).attach(docs).collect())
    assert topics == {0: 6000}


def test_topic_is_null_when_no_word_matches_a_centroid(spark):
    docs = corpus(spark, [*enumerate(words(20, 0))] * 2, clashing=False)
    topics = Counter(row.topic for row in assign_topics(docs, 1).attach(docs).collect())
    assert topics == {0: 2 * SEEDS_PER_TOPIC, None: 2 * (20 - SEEDS_PER_TOPIC)}


@pytest.mark.usefixtures("as_if_large")
def test_full_sample_preserves_edge_case_rows(spark):
    docs = corpus(spark, make_edge_case_rows())
    sample = queries.sample_to_mixture(docs, token_share=1.0)[0].drop(
        queries.TOPIC_COLUMN
    )
    assert Counter(map(repr, sample.collect())) == Counter(map(repr, docs.collect()))


def test_empty_corpus(spark):
    sample, gap = queries.sample_to_mixture(corpus(spark, []))
    assert not sample.collect() and gap == 0


def test_mixed_sample_query(spark, data_dir):
    docs = queries.load(spark, data_dir)
    sample = queries.mixed_sample(spark, data_dir).collect()
    rows = docs.collect()
    corpus_tokens = Counter()
    sample_tokens = Counter()
    assert {row[: len(docs.columns)] for row in sample} < set(map(tuple, rows))
    assert (
        len({row.topic for row in sample}) >= queries.TOPICS
        and sample[0].mixture_gap < 0.01
    )
    for totals, records in ((corpus_tokens, rows), (sample_tokens, sample)):
        for row in records:
            totals[row.lang] += len(row.text.split())
    smoothed = {lang: count**0.7 for lang, count in corpus_tokens.items()}
    for lang, count in sample_tokens.items():
        expected_share = 0.5 * smoothed[lang] / sum(smoothed.values())
        assert count / corpus_tokens.total() == pytest.approx(expected_share, abs=0.05)

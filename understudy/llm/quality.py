"""Document quality scoring with a conditional random field (CRF) that labels lines good or bad.

Each line is classified from its own surface features and those of the adjacent lines. The features
are vocabulary-independent, so one model works for all languages. A document's score is the
byte-weighted mean of its lines' probabilities of being good.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from understudy.functions.sql import literal
from understudy.llm.arrays import (
    Ragged,
    RollingHash,
    ascii_lower,
    between,
    is_space,
    runs,
    mix64,
)
from understudy.llm.crf import LinearChainCRF, Chains
from understudy.llm.documents import TEXT_BYTES
from understudy.llm.stages import materialize
from understudy.llm.tasks import Columns, map_texts, score_text_column
from understudy.llm.training import sample_labelled_docs

# Lower bound on the standard deviation, so scaling does not over-amplify near-constant features.
_MIN_STDDEV = 0.05


@dataclass(frozen=True)
class LineFeatures:
    """Byte lengths (grouped by document), line numbers and features of non-blank lines."""

    lengths: Ragged
    numbers: np.ndarray
    features: np.ndarray

    @classmethod
    def of(cls, texts: Ragged) -> Self:
        data = texts.values
        word_starts, word_ends = runs(~is_space(data), texts.offsets)
        newlines = np.flatnonzero(data == ord("\n"))
        newlines_before = np.searchsorted(newlines, word_starts.values)
        first_word_indices = np.flatnonzero(
            np.diff(newlines_before + word_starts.owners, prepend=-1)
        )
        hashes = mix64(RollingHash(ascii_lower(data)).of(word_starts.values, word_ends))
        words = Ragged(hashes, np.append(first_word_indices, len(word_ends)))

        word_lengths = word_ends - word_starts.values
        n_words = words.sizes
        non_space = Ragged.from_sizes(data[~is_space(data)], words.sums(word_lengths))
        first_bytes = non_space.values[non_space.offsets[:-1]]
        last_bytes = non_space.values[non_space.offsets[1:] - 1]
        line_lengths = Ragged(
            non_space.sizes + n_words,
            np.searchsorted(first_word_indices, word_starts.offsets),
        )
        doc_indices = line_lengths.owners

        n_upper = non_space.sums(between(non_space.values, "A", "Z"))
        n_lower = non_space.sums(
            between(non_space.values, "a", "z") | (non_space.values >= 128)
        )
        n_digits = non_space.sums(between(non_space.values, "0", "9"))
        n_punctuation = non_space.sums(
            (non_space.values == ord(".")) | (non_space.values == ord(","))
        )
        n_symbols = non_space.sizes - n_upper - n_lower - n_digits - n_punctuation
        repeats_previous = np.append(False, hashes[1:] == hashes[:-1])[: len(hashes)]
        columns = [
            *(
                count / non_space.sizes
                for count in (n_upper, n_digits, n_punctuation, n_symbols)
            ),
            np.log(non_space.sizes),
            np.log(non_space.sizes / n_words),
            words.sums(word_lengths <= 3) / n_words,
            words.sums(repeats_previous) / n_words,
            words.sums(_is_duplicate_in_group(hashes, words.owners)) / n_words,
            _is_duplicate_in_group(
                words.sums((hashes >> 32).astype(np.int64)).view(np.uint64), doc_indices
            ),
            between(first_bytes, "a", "z"),
            np.isin(last_bytes, list(b".?")),
            1 / line_lengths.sizes[doc_indices],
        ]
        line_numbers = (
            newlines_before[first_word_indices]
            - np.searchsorted(newlines, texts.offsets)[doc_indices]
        )
        return cls(
            line_lengths, line_numbers, np.column_stack(columns).astype(np.float32)
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF, with the mean and standard deviation used to standardize line features."""

    field: LinearChainCRF
    centre: np.ndarray
    deviation: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column in [0, 1], replacing any existing column of that name.

        The score depends only on the text, regardless of its length, so duplicate rows get the
        same score. Null and blank texts score 0.
        """
        return docs.withColumn("score", score_text_column(self._document_scores))

    def keep_good(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the rows that score at least ``threshold``, unchanged."""
        return docs.filter(score_text_column(self._document_scores) >= threshold)

    def label_lines(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, 0-based ``line_no``, ``probability`` and ``good`` per non-blank line."""

        def score_batch(batch: pa.RecordBatch) -> Columns:
            lines = LineFeatures.of(Ragged.of(batch["text"]))
            probabilities = self._marginals(lines, Chains(lines.lengths))
            doc_ids = batch["doc_id"].take(lines.lengths.owners)
            return {
                "doc_id": doc_ids,
                "line_no": lines.numbers,
                "probability": probabilities,
            }

        texts_df = docs.selectExpr("doc_id", f"{TEXT_BYTES} AS text")
        scored_df = map_texts(
            texts_df, score_batch, "doc_id long, line_no int, probability double"
        )
        return scored_df.selectExpr("*", "probability >= 0.5 AS good")

    def _document_scores(self, texts: Ragged) -> np.ndarray:
        lines = LineFeatures.of(texts)
        chains = Chains(lines.lengths)
        return np.clip(chains.mean(self._marginals(lines, chains)), 0, 1).round(12)

    def _marginals(self, lines: LineFeatures, chains: Chains) -> np.ndarray:
        scaled_features = (
            lines.features.astype(np.float64) - self.centre
        ) / self.deviation
        return self.field.marginals(
            _add_context_features(scaled_features, lines.lengths), chains
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_docs: int = 10_000, max_lines: int = 120_000
) -> QualityModel:
    """Train on a bounded sample using ``labels`` (``doc_id``, ``label``; 1 is good).

    The sample has at most ``max_docs`` whole documents and ``max_lines`` lines in total. Documents
    longer than a tenth of ``max_lines`` are excluded. See :func:`sample_labelled_docs` for label
    edge cases. With no labels, every non-blank text scores 0.5.
    """
    features_df = map_texts(
        sample_labelled_docs(docs, labels, max_docs),
        _featurize_batch,
        "draw long, label double, lengths array<long>, features array<float>",
    )
    with_counts_df = features_df.selectExpr("*", "size(lengths) AS n_lines")
    eligible_df = materialize(
        with_counts_df.filter(f"n_lines BETWEEN 1 AND {max_lines // 10}")
    ).rows
    line_counts = eligible_df.select("draw", "n_lines").toArrow().sort_by("draw")
    sample_keys = line_counts["draw"].to_numpy()[
        np.cumsum(line_counts["n_lines"].to_numpy()) <= max_lines
    ]
    max_sample_key = literal(max(sample_keys.tolist(), default=None))
    sample = eligible_df.filter(f"draw <= {max_sample_key}").toArrow().sort_by("draw")

    line_lengths = Ragged.of(sample["lengths"])
    n_features = LineFeatures.of(Ragged.of(pa.array([b"line"]))).features.shape[1]
    raw_features = Ragged.of(sample["features"]).values.reshape(-1, n_features)
    mean = raw_features.sum(0) / max(len(raw_features), 1)
    variance = np.square(raw_features - mean).sum(0) / max(len(raw_features), 1)
    stddev = np.maximum(np.sqrt(variance), _MIN_STDDEV)
    features = _add_context_features((raw_features - mean) / stddev, line_lengths)
    crf = LinearChainCRF.fit(features, Chains(line_lengths), sample["label"].to_numpy())
    return QualityModel(crf, mean, stddev)


def _featurize_batch(batch: pa.RecordBatch) -> Columns:
    lines = LineFeatures.of(Ragged.of(batch["text"]))
    features = Ragged(
        lines.features.ravel(), lines.lengths.offsets * lines.features.shape[1]
    )
    feature_columns = {
        "lengths": lines.lengths.as_lists(),
        "features": features.as_lists(),
    }
    return {"draw": batch["draw"], "label": batch["label"]} | feature_columns


def _add_context_features(features: np.ndarray, lines: Ragged) -> np.ndarray:
    """Extend each line's features with their absolute values and the adjacent lines' features."""
    same_doc = (np.diff(lines.owners) == 0)[:, None]
    prev_features = np.zeros_like(features)
    next_features = np.zeros_like(features)
    prev_features[1:], next_features[:-1] = (
        features[:-1] * same_doc,
        features[1:] * same_doc,
    )
    # Halve the context features so that the prior favours the line's own features.
    return np.hstack([features, np.abs(features), prev_features / 2, next_features / 2])


def _is_duplicate_in_group(hashes: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that already occurred earlier in their group."""
    _, first_indices = np.unique(
        hashes + mix64(groups.astype(np.uint64)), return_index=True
    )
    is_duplicate = np.ones(len(hashes), bool)
    is_duplicate[first_indices] = False
    return is_duplicate

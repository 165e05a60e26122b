"""Hashed word and stem features, and selection of the terms associated with a label."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from understudy.functions.sql import aggregate
from understudy.llm.arrays import Ragged, RollingHash, ascii_lower, between, runs, mix64
from understudy.llm.tasks import Columns, map_texts

# A term is a whole word, or a word prefix with one of these byte lengths.
STEM_BYTE_LENGTHS = range(4, 11)
# Hit counts are normalized per DENSITY_BYTES for longer texts, and capped at MAX_DENSITY.
DENSITY_BYTES, MAX_DENSITY = 2_048, 3
# A term is selected if most of its hits are in texts labeled 1, and those exceed a single hit.
MIN_MASS = 1.5

_FILTER_BITS = 18
_COUNT_BATCH_SIZE = 1 << 21


@dataclass(frozen=True)
class Terms:
    """Term hashes and text indices for ``count`` texts. Consecutive duplicate words count once."""

    hashes: np.ndarray
    owners: np.ndarray
    count: int

    @classmethod
    def of(cls, texts: Ragged, stems: range = STEM_BYTE_LENGTHS) -> Self:
        data = ascii_lower(texts.values)
        in_word = between(data, "a", "z") | between(data, "0", "9") | (data >= 128)
        starts_by_text, ends = runs(in_word, texts.offsets)
        hasher = RollingHash(data)
        starts = starts_by_text.values
        text_indices = starts_by_text.owners
        word_hashes = mix64(hasher.of(starts, ends))
        differs_from_previous = np.diff(word_hashes, prepend=np.uint64(0)) != 0
        remaining = np.flatnonzero(
            differs_from_previous | np.diff(text_indices, prepend=-1)
        )
        term_arrays = [(word_hashes[remaining], text_indices[remaining])]
        for stem_length in stems:
            remaining = remaining[ends[remaining] - starts[remaining] >= stem_length]
            term_arrays.append(
                (
                    hasher.of(starts[remaining], starts[remaining] + stem_length),
                    text_indices[remaining],
                )
            )
        hashes, text_indices = map(np.concatenate, zip(*term_arrays))
        return cls(hashes.view(np.int64), text_indices, len(texts))


class Vocabulary:
    """Sorted term hashes, with a bitmap filter that quickly rejects most unknown terms."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.unique(hashes)
        self._filter = np.zeros(1 << _FILTER_BITS, bool)
        self._filter[self.hashes >> (64 - _FILTER_BITS)] = True

    def __len__(self) -> int:
        return len(self.hashes)

    def find(self, texts: Ragged) -> tuple[Ragged, np.ndarray]:
        """Return the vocabulary indices of each text's distinct terms, and their frequencies."""
        terms = Terms.of(texts)
        candidates = np.flatnonzero(self._filter[terms.hashes >> (64 - _FILTER_BITS)])
        hashes = terms.hashes[candidates]
        term_indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self) - 1)
        stride = len(self) + 1
        pairs = (terms.owners[candidates] * stride + term_indices)[
            self.hashes[term_indices] == hashes
        ]
        pairs, counts = np.unique(pairs, return_counts=True)
        sizes = np.bincount(pairs // stride, minlength=terms.count)
        return Ragged.from_sizes(pairs % stride, sizes), counts


@dataclass(frozen=True)
class TermMatches:
    """Vocabulary matches for a sample of texts, with each text's byte size and label."""

    vocabulary: Vocabulary
    found: Ragged
    counts: np.ndarray
    sizes: np.ndarray
    labels: np.ndarray

    @classmethod
    def gather(cls, sample: DataFrame) -> Self:
        """Select the terms associated with a high ``label`` in Spark and collect their matches."""
        term_weights = map_texts(
            sample,
            _compute_term_weights,
            "term long, weight double, mass double",
            _COUNT_BATCH_SIZE,
        )
        totals = aggregate(
            term_weights, ["term"], "sum(weight) AS weight", "sum(mass) AS mass"
        )
        selected_terms = totals.filter(
            f"mass > 0.5 * weight AND mass >= {MIN_MASS}"
        ).select("term")
        vocabulary = Vocabulary(selected_terms.toArrow()["term"].to_numpy())

        def match_terms(batch: pa.RecordBatch) -> Columns:
            texts = Ragged.of(batch["text"])
            matches, counts = vocabulary.find(texts)
            list_columns = {
                "found": matches.as_lists(),
                "counts": Ragged(counts, matches.offsets).as_lists(),
            }
            return {
                "draw": batch["draw"],
                "label": batch["label"],
                "size": texts.sizes,
            } | list_columns

        schema = (
            "draw long, label double, size long, found array<int>, counts array<int>"
        )
        table = map_texts(sample, match_terms, schema).toArrow().sort_by("draw")
        matches = Ragged.of(table["found"])
        counts = Ragged.of(table["counts"]).values
        return cls(
            vocabulary,
            matches,
            counts,
            table["size"].to_numpy(),
            table["label"].to_numpy(),
        )


def hit_density(hits: np.ndarray, text_bytes: np.ndarray) -> np.ndarray:
    """Normalize hit counts by text length so that chance hits do not favor long texts."""
    return np.minimum(hits / np.maximum(text_bytes / DENSITY_BYTES, 1), MAX_DENSITY)


def hash_words(words: str) -> np.ndarray:
    """Return the term hashes of a text's whole words, without stems."""
    return Terms.of(Ragged.of(pa.array([words.encode()])), stems=range(0)).hashes


def _compute_term_weights(batch: pa.RecordBatch) -> Columns:
    """Weight each text by the term's squared density, which downweights isolated hits."""
    texts = Ragged.of(batch["text"])
    terms = Terms.of(texts)
    hashes, term_indices = np.unique(terms.hashes, return_inverse=True)
    pairs, counts = np.unique(
        term_indices * terms.count + terms.owners, return_counts=True
    )
    term_indices, text_indices = np.divmod(pairs, terms.count)
    weights = hit_density(counts, texts.sizes[text_indices]) ** 2
    positive_mass = np.bincount(
        term_indices, weights * batch["label"].to_numpy()[text_indices]
    )
    return {
        "term": hashes,
        "weight": np.bincount(term_indices, weights),
        "mass": positive_mass,
    }

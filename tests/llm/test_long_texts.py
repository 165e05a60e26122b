"""Test that the operators' array routines process a million-word text without truncation."""

import pyarrow as pa
import pytest

from understudy.llm import repeats
from understudy.llm.arrays import Ragged
from understudy.llm.jaccard import shingle_sets
from understudy.llm.quality import LineFeatures
from understudy.llm.terms import Vocabulary, hash_words

NUM_WORDS = 1_000_000


@pytest.fixture(scope="module")
def texts() -> pa.Array:
    lines = (
        " ".join(f"w{start + n}" for n in range(10))
        for start in range(0, NUM_WORDS, 10)
    )
    return pa.array(["\n".join(lines).encode()])


def test_every_shingle_is_hashed(texts):
    assert shingle_sets(Ragged.of(texts), 5).sizes.tolist() == [NUM_WORDS - 4]


def test_every_window_belongs_to_exactly_one_segment(texts):
    batch = pa.record_batch({"doc": [1], "text_hash": [1], "base": [0], "text": texts})
    segments = repeats._split_into_segments(batch, length=200, gram=100)
    ends = segments["start"] + segments["windows"]
    assert [0, *ends] == [*segments["start"], len(texts[0].as_py()) - 199]


def test_features_are_extracted_for_every_line(texts):
    assert LineFeatures.of(Ragged.of(texts)).numbers.tolist() == list(
        range(NUM_WORDS // 10)
    )


def test_vocabulary_lookup_finds_last_word(texts):
    _, counts = Vocabulary(hash_words(f"w{NUM_WORDS - 1}")).find(Ragged.of(texts))
    assert counts.tolist() == [1]

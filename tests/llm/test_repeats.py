"""Test the BWT against sorted suffixes, and substring deduplication against brute force."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    corpus,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
)
from tests.support import column, configured
from understudy.llm import bwt, queries, repeats
from understudy.llm.arrays import Ragged
from understudy.llm.repeats import remove_duplicate_substrings


def brute_force_remove_repeats(
    texts: list[str | None], length: int
) -> list[tuple[int, tuple, bytes]]:
    """Return the byte size, removed spans and remaining bytes of each text."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        d[i : i + length] for d in encoded for i in range(len(d) - length + 1)
    )
    results = []
    for data in encoded:
        removed = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if counts[data[i : i + length]] > 1:
                removed[i : i + length] = True
        spans = np.flatnonzero(np.diff(removed, prepend=False, append=False)).reshape(
            -1, 2
        )
        remaining = np.frombuffer(data, np.uint8)[~removed].tobytes()
        results.append((len(data), tuple(map(tuple, spans.tolist())), remaining))
    return results


def assert_matches_brute_force(spark, rows, length, **kwargs):
    result = remove_duplicate_substrings(
        corpus(spark, rows), length, **kwargs
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in result
    ]
    expected = brute_force_remove_repeats([text for _, text in rows], length)
    assert Counter(actual) == Counter(
        (row[0], *fields) for row, fields in zip(rows, expected)
    )


@pytest.mark.parametrize("chunk_rows", [1, 7, 1000])
@pytest.mark.parametrize("alphabet", [b"a", b"ab", b"\x00\xffxyz", bytes(range(256))])
def test_bwt_matches_naive_suffix_sort(tmp_path, alphabet, chunk_rows):
    rng = random.Random(chunk_rows)
    strings = [bytes(rng.choices(alphabet, k=rng.randint(0, 14))) for _ in range(12)]
    strings += [alphabet[start : start + 16] for start in range(0, len(alphabet), 16)]
    packed = Ragged.of(pa.array(strings))
    transform = bwt.build(packed, 6, tmp_path.as_uri(), chunk_rows)

    ranks = {byte: rank for rank, byte in enumerate(sorted(alphabet), 1)}
    suffixes = sorted(
        (s[i:], row, i) for row, s in enumerate(strings) for i in range(len(s) + 1)
    )
    texts = [suffix for suffix, _, _ in suffixes]
    expected_lcp = [
        min(len(os.path.commonprefix(pair)), 6) for pair in zip([b"", *texts], texts)
    ]
    assert transform.symbols.tolist() == [
        i and ranks[strings[r][i - 1]] for _, r, i in suffixes
    ]
    assert transform.common_prefixes.tolist() == expected_lcp
    in_text_order = [s[i:] for s in strings for i in range(len(s))]
    assert [texts[row] for row in transform.suffix_rows(packed)] == in_text_order
    assert not list(tmp_path.iterdir())


def test_deduplicates_injected_passages_and_edge_case_rows(spark):
    base_text = generate_text(300, 1)
    ascii_text = generate_text(200, 2).replace("ä", "y")
    rows = [
        (1, base_text),
        (2, apply_random_edits(base_text, 4, 1)),
        (3, f"<{ascii_text[:200]}>"),
        (4, f"({ascii_text[:200]})"),
        (5, f"<{ascii_text[300:499]}>"),
        (6, f"({ascii_text[300:499]})"),
        (7, f"{generate_text(40, 3)} between {generate_text(40, 3)}"),
        (8, "z" * 201),
        (9, "q" * 200),
        (10, "abc" * 900),
        (11, ascii_text[600:750]),
        (12, ascii_text[750:900]),
        (13, ascii_text[600:900]),
        (14, f"é{ascii_text[1000:1200]}é"),
        (15, f"©{ascii_text[1000:1200]}è"),
    ]
    assert_matches_brute_force(spark, rows + make_edge_case_rows(), 200)


@pytest.mark.usefixtures("as_if_large")
def test_splitting_skewed_anchors_preserves_results(spark):
    rng = random.Random(5)
    rows = [
        (i, "".join(rng.choices("ab", [5, 1], k=rng.randint(0, 70))))
        for i in range(120)
    ]
    assert_matches_brute_force(spark, rows, 20, max_segments=2)


def test_multiple_passes_with_small_collections_and_batches(spark, monkeypatch):
    monkeypatch.setattr(repeats, "ANCHORS_PER_TURN", 10)
    monkeypatch.setattr(repeats, "COLLECTION_CHARACTERS", 3000)
    rows = [
        (i, apply_random_edits(generate_text(400, i % 4), 12, i)) for i in range(16)
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        assert_matches_brute_force(spark, rows, 200)


def test_anchor_hash_collisions_do_not_remove_text(spark):
    # The Thue-Morse word and its complement collide under a polynomial hash modulo 2**64.
    word = "".join("ab"[i.bit_count() % 2] for i in range(1024))
    rows = [(1, word), (2, word.translate(str.maketrans("ab", "ba")))]
    assert_matches_brute_force(spark, rows, 1024, max_segments=1)


def test_empty_corpus(spark):
    assert_matches_brute_force(spark, [], 200)


def test_repeated_passages_query(spark, small_dir):
    docs = queries.load(spark, small_dir).orderBy("doc_id")
    expected = [
        (size, size - len(remaining), len(spans), hashlib.sha256(remaining).hexdigest())
        for size, spans, remaining in brute_force_remove_repeats(
            column(docs, "text"), 200
        )
    ]
    actual = sorted(queries.repeated_passages(spark, small_dir).collect())
    assert [row[1:] for row in actual] == expected

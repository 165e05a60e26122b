"""Test that token files exactly match the tokenizer's output for each full text."""

import os
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpora import corpus, make_edge_case_rows, generate_text
from understudy.errors import RunRefusedError
from understudy.llm import queries
from understudy.llm.token_files import CachingEncoder, read_tokens, write_tokens

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [" ", "\n", "\x1c", " ", "́", "'s", "Σ", "7", "^", "<|endoftext|>"]
)


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_with_eos(tokenizer: Tokenizer, text: str | None, end_id: int) -> list[int]:
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]


@pytest.fixture(scope="module", params=[WORDS, BYTES])
def encoders(request) -> tuple[Tokenizer, CachingEncoder]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(request.param))
    return tokenizer, CachingEncoder(tokenizer.to_str(), 2)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(EDGE_CASE_FRAGMENTS | st.text(max_size=4)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_caching_encoder_matches_tokenizer(encoders, texts):
    tokenizer, encoder = encoders
    actual = encoder.encode(pa.array(texts)).as_lists().tolist()
    assert actual == [encode_with_eos(tokenizer, text, 2) for text in texts]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("end_id, token_type", [(2, "<u2"), (2**32 - 1, "<u4")])
def test_multipart_round_trip_with_edge_case_rows(spark, tmp_path, end_id, token_type):
    rows = [(100 - i, generate_text(i, i)) for i in range(60)] + make_edge_case_rows()
    out_dir = tmp_path / "a b%"
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORDS))
    parts = write_tokens(
        corpus(spark, rows), str(out_dir), get_tokenizer_path(WORDS), end_id
    ).collect()
    (out_dir / "part-00000-unfinished.tokens").write_bytes(b"left by a lost executor")

    actual = read_tokens(spark, str(out_dir)).orderBy("start").collect()
    expected = Counter(
        (doc_id, *encode_with_eos(tokenizer, text, end_id)) for doc_id, text in rows
    )
    assert Counter((row.doc_id, *row.ids) for row in actual) == expected
    assert [r.doc_id for r in actual] == [None] * 3 + sorted(
        i for i, _ in rows if i is not None
    )
    assert [r.start for r in actual] == [
        0,
        *accumulate(len(r.ids) for r in actual[:-1]),
    ]
    mmaps = [
        np.memmap(out_dir / f"{part.name}.tokens", token_type, "r")
        for part in sorted(parts)
    ]
    assert len(parts) > 1 and np.hstack(mmaps).tolist() == [
        i for r in actual for i in r.ids
    ]


def test_parts_are_split_by_byte_size_even_across_duplicate_rows(spark, tmp_path):
    rows = [(i, generate_text(1500 if i < 10 else 3, i)) for i in range(300)] + [
        (300, generate_text(99, 0))
    ] * 150
    args = corpus(spark, rows), str(tmp_path / "tokens"), get_tokenizer_path(WORDS), 2
    sizes = [len(text.encode()) for _, text in rows]
    for part in sorted(write_tokens(*args, part_bytes=15_000).collect()):
        assert sum(sizes[: part.n_docs - 1]) <= 15_000
        del sizes[: part.n_docs]
    assert not sizes


def test_writes_empty_corpus_and_rejects_overwrite(spark, tmp_path):
    args = corpus(spark, []), str(tmp_path / "tokens"), get_tokenizer_path(WORDS), 2
    assert (
        not write_tokens(*args).collect() and not read_tokens(spark, args[1]).collect()
    )
    with pytest.raises(RunRefusedError):
        write_tokens(*args)


def test_token_file_index_query(spark, small_dir):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(WORDS))
    expected = []
    start = 0
    for row in queries.load(spark, small_dir).orderBy("doc_id").collect():
        ids = np.array(encode_with_eos(tokenizer, row.text, 2), "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert (
        sorted(map(tuple, queries.token_file_index(spark, small_dir).collect()))
        == expected
    )

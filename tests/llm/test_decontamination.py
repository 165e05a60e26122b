"""Test the containment search against a brute-force comparison of all document-item pairs."""

import re
from collections import Counter

import pytest

from tests.llm.corpora import (
    corpus,
    apply_random_edits,
    make_edge_case_rows,
    generate_text,
    words,
)
from understudy.llm import decontamination, queries
from understudy.llm.decontamination import decontaminate, flag_contaminated
from understudy.session import create_local_df

ITEM_SCHEMA = "item_id long, text string"


def tokenize_words(text: str | None) -> list[str]:
    spaced = re.sub("[\u4e00-\u9fff]", r" \g<0> ", text or "")
    return re.findall(r"[^\W_]+", spaced.lower())


def shingles(tokens: list[str], width: int) -> set[tuple]:
    return set(zip(*(tokens[i:] for i in range(width))))


def brute_force_contamination(rows, items) -> Counter:
    items = [
        (i, shingles(ngrams, min(len(ngrams), 5)))
        for i, text in items
        if (ngrams := tokenize_words(text))
    ]
    results = Counter()
    for doc_id, text in rows:
        tokens = tokenize_words(text)
        ngrams = set().union(*(shingles(tokens, width) for width in range(1, 6)))
        matches = [(i, len(item & ngrams) / len(item)) for i, item in items]
        matches = [(i, containment) for i, containment in matches if containment >= 0.8]
        max_containment = max((containment for _, containment in matches), default=0.0)
        results[
            doc_id, bool(matches), max_containment, frozenset(i for i, _ in matches)
        ] += 1
    return results


def collect_outcomes(flagged_df) -> Counter:
    rows = flagged_df.collect()
    return Counter(
        (r.doc_id, r.contaminated, r.containment, frozenset(r.item_ids)) for r in rows
    )


@pytest.mark.usefixtures("as_if_large")
def test_detects_short_items_in_documents_of_varying_length(spark):
    items = [
        (i, generate_text(size, i)) for i, size in enumerate([5, 9, 14, 30, 60, 200])
    ]
    items += [
        (6, None),
        (7, ""),
        (8, "too few words"),
        (None, generate_text(20, 9)),
        items[2],
    ]
    rows = [
        (
            100 * i + size,
            f"{generate_text(size, 50 + i)} {apply_random_edits(text, size % 2, i)} {generate_text(size, 70 + i)}",
        )
        for i, (_, text) in enumerate(items)
        for size in (0, 1, 41, 3000)
        if text
    ]
    rows += [
        (1, ", ".join(words(30, 3)).upper().replace(" ", "\n", 2)),
        (2, generate_text(12, 2)),
        (3, generate_text(11, 2)),
        (4, f"{items[3][1]}. {items[4][1]}"),
        *make_edge_case_rows(),
    ]
    actual = collect_outcomes(
        flag_contaminated(
            corpus(spark, rows), create_local_df(spark, items, ITEM_SCHEMA)
        )
    )
    assert actual == brute_force_contamination(rows, items)
    assert actual[2, True, 0.8, frozenset({2})] and actual[3, False, 0.0, frozenset()]


def test_detects_very_short_and_cjk_items(spark):
    items = [
        (1, "Who wrote Moby Dick?"),
        (2, "中国最长的河流是哪一条？"),
        (3, "Ouagadougou"),
    ]
    rows = [
        (1, "who wrote moby dick"),
        (2, f"{generate_text(500, 1)} WHO wrote Moby-Dick {generate_text(500, 2)}"),
        (3, "Who wrote about Moby Dick?"),
        (4, "请问中国最长的河流是哪一条呢"),
        (5, "中国最高的山是哪一座"),
        (6, "to Ouagadougou!"),
    ]
    actual = collect_outcomes(
        flag_contaminated(
            corpus(spark, rows), create_local_df(spark, items, ITEM_SCHEMA)
        )
    )
    assert actual == brute_force_contamination(rows, items)
    assert {doc_id for doc_id, is_flagged, *_ in actual if is_flagged} == {1, 2, 4, 6}


def test_prefix_shared_by_all_items_generates_no_candidates(spark, monkeypatch):
    prefix = generate_text(9, 0)
    original_verify = decontamination._verify
    candidate_counts = []

    def verify_spy(docs, candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(docs, candidates, *args)

    monkeypatch.setattr(decontamination, "_verify", verify_spy)
    items = [(i, f"{prefix} {generate_text(2 + i % 20, 1000 + i)}") for i in range(300)]
    rows = [
        (i, f"{generate_text(30, 2000 + i)} {prefix} {generate_text(30, 3000 + i)}")
        for i in range(500)
    ]
    rows += [
        (500 + i, f"{generate_text(30, 4000 + i)} {items[i][1]}") for i in range(20)
    ]
    actual = collect_outcomes(
        flag_contaminated(
            corpus(spark, rows), create_local_df(spark, items, ITEM_SCHEMA)
        )
    )
    assert actual == brute_force_contamination(rows, items)
    num_matches = sum(len(item_ids) for *_, item_ids in actual)
    assert 20 <= num_matches <= sum(candidate_counts) <= 25


def test_empty_input(spark):
    items = create_local_df(spark, [(1, generate_text(9, 1))], ITEM_SCHEMA)
    assert not flag_contaminated(corpus(spark, []), items).collect()


def test_empty_benchmark_leaves_rows_unchanged(spark):
    docs = corpus(spark, make_edge_case_rows())
    clean_df = decontaminate(docs, create_local_df(spark, [], ITEM_SCHEMA))
    assert Counter(map(repr, clean_df.collect())) == Counter(map(repr, docs.collect()))


def test_benchmark_contamination_query_matches_brute_force(spark, data_dir):
    rows = queries.load(spark, data_dir).select("doc_id", "text").collect()
    expected = brute_force_contamination(
        rows, queries.load(spark, data_dir, "benchmark").collect()
    )
    assert (
        collect_outcomes(queries.benchmark_contamination(spark, data_dir)) == expected
    )

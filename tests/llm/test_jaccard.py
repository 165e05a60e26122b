"""Test the skip join and document similarity classes against an all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import permutations

import pyarrow as pa
import pytest

from tests.llm.corpora import (
    corpus,
    apply_random_edits,
    find_components,
    min_non_null_id,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_matches_sql
from understudy.llm import queries, queries_sql
from understudy.llm.arrays import Ragged
from understudy.llm.components import connected_components
from understudy.llm.jaccard import drop_near_duplicates, similarity_classes
from understudy.llm.skip_join import BlockIndex, JaccardThreshold, skip_join
from understudy.session import create_local_df


def sets_to_ragged(sets) -> Ragged:
    return Ragged.of(pa.array([sorted(tokens) for tokens in sets]))


def brute_force_similarity_classes(rows, width: int, threshold: Fraction) -> Counter:
    shingle_sets = []
    for _, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - width + 1, min(len(words), 1)))
        shingle_sets.append({tuple(words[i : i + width]) for i in starts})
    edges = [
        (i, j)
        for (i, a), (j, b) in permutations(enumerate(shingle_sets), 2)
        if (overlap := len(a & b))
        and overlap >= threshold * (len(a) + len(b) - overlap)
    ]
    degrees = Counter(i for i, _ in edges)
    return Counter(
        (
            rows[i][0],
            len(shingle_sets[i]),
            min_non_null_id(rows[j][0] for j in component),
            degrees[i],
        )
        for i, component in enumerate(find_components(len(rows), edges))
    )


@pytest.mark.parametrize(
    "share", [Fraction(1, 3), Fraction(4, 5), Fraction(9, 10), Fraction(1)]
)
def test_skip_join_matches_brute_force(share):
    rng = random.Random(1)
    bases = [set(rng.sample(range(90), rng.randint(1, 45))) for _ in range(12)]
    sets = [base ^ set(rng.sample(range(90), rng.randint(0, 4))) for base in bases * 12]
    sets = [tokens for tokens in sets if tokens]
    probes, indexed = sets[:90], sets[50:]
    expected = [[len(a & b) >= share * len(a | b) for b in indexed] for a in probes]
    assert (
        skip_join(
            sets_to_ragged(probes), sets_to_ragged(indexed), JaccardThreshold(share)
        ).tolist()
        == expected
    )


def test_position_filter_skips_rest_of_block():
    early_match = {5, *range(20, 29)}
    late_match = {1, 2, 5, *range(20, 27)}
    index = BlockIndex(
        sets_to_ragged([late_match, early_match]), JaccardThreshold(Fraction(4, 5))
    )
    assert index.candidates(sets_to_ragged([{5, *range(30, 39)}])).tolist() == [1]


@pytest.mark.usefixtures("as_if_large")
def test_similarity_classes_with_dense_clusters_chains_and_edge_cases(spark):
    base = generate_text(120, 1)
    boilerplate = generate_text(60, 2)
    chain = [generate_text(150, 3)]
    for seed in range(6):
        chain.append(apply_random_edits(chain[-1], 2, seed))
    texts = [apply_random_edits(base, seed % 4, seed) for seed in range(70)] + chain
    texts += [
        f"{boilerplate} {generate_text(seed % 9, 100 + seed)}" for seed in range(40)
    ]
    texts += [
        generate_text(12, 4),
        generate_text(11, 4),
        generate_text(11, 5),
        generate_text(10, 5),
    ]
    texts += [
        "Two words",
        "two\tWORDS\n",
        "two",
        "Ä b c",
        "ä b c",
        "a a a",
        "a a a a a",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual = similarity_classes(
        corpus(spark, rows), 3, 0.9, tile_weight=4_000
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_similarity_classes(
        rows, 3, Fraction(9, 10)
    )


def test_deduplication_keeps_one_unmodified_row_per_class(spark):
    base = generate_text(200, 1)
    duplicates = [
        (7, base),
        (3, apply_random_edits(base, 1, 1)),
        (None, base),
        (5, base.upper().replace("Ä", "ä")),
    ]
    docs = corpus(spark, duplicates + make_edge_case_rows())
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert Counter(row[:2] for row in deduped_df.collect()) == Counter(
        {duplicates[1], *make_edge_case_rows()}
    )


def test_words_with_colliding_polynomial_hashes_do_not_match(spark):
    word = "".join("ab"[position.bit_count() % 2] for position in range(1024))
    rows = [(1, word), (2, word.translate(str.maketrans("ab", "ba")))]
    assert sorted(similarity_classes(corpus(spark, rows)).collect()) == [
        (1, 1, 1, 0),
        (2, 1, 2, 0),
    ]


def test_similar_documents_query_matches_sql(spark, small_dir):
    result_df = queries.similar_documents(spark, small_dir)
    assert_matches_sql(result_df, queries_sql.SIMILAR_DOCUMENTS, small_dir)


def test_connected_components_of_chain_star_and_self_loop(spark):
    edges = (
        [(i, i + 1) for i in range(40)]
        + [(99, i) for i in range(50, 99)]
        + [(200, 200)]
    )
    rows = connected_components(
        create_local_df(spark, edges, "node long, other long")
    ).collect()
    components = {
        frozenset(node for node, label in rows if label == component_id)
        for _, component_id in rows
    }
    assert (
        components == {frozenset(range(41)), frozenset(range(50, 100))}
        and len(rows) == 91
    )

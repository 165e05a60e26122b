"""Test line deduplication against a brute-force comparison of all line pairs."""

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations

import pytest

from tests.llm.corpora import (
    corpus,
    apply_random_edits,
    find_components,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import LARGE_DATA_CONF, configured, get_physical_plan
from understudy.llm import lines as lines_module
from understudy.llm import queries, stages
from understudy.llm.components import connected_components
from understudy.llm.lines import LineDedupConfig, drop_repeated_lines


@cache
def edit_distance(one: tuple[str, ...], other: tuple[str, ...]) -> int:
    row = list(range(len(other) + 1))
    for i, word in enumerate(one, 1):
        prev_row, row = row, [i]
        for j, other_word in enumerate(other):
            row.append(
                min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (word != other_word))
            )
    return row[-1]


def brute_force_deduplicate_lines(lines: list[str], similarity: float) -> list[str]:
    def is_similar(i: int, j: int) -> bool:
        one = tuple(lines[i].split())
        other = tuple(lines[j].split())
        normalized_distance = Fraction(
            edit_distance(one, other), max(len(one), len(other))
        )
        return 1 - normalized_distance >= Fraction(str(similarity))

    edges = [pair for pair in combinations(range(len(lines)), 2) if is_similar(*pair)]
    return [
        lines[i]
        for i, component in enumerate(find_components(len(lines), edges))
        if i == min(component)
    ]


def run_line_deduplication(
    spark, lines: list[str], similarity: float = 0.8
) -> list[str]:
    docs = corpus(
        spark, [(i, "\n".join(lines[i : i + 3])) for i in range(0, len(lines), 3)]
    )
    cleaned = (
        drop_repeated_lines(docs, LineDedupConfig(similarity))
        .orderBy("doc_id")
        .collect()
    )
    deduped = [line for row in cleaned for line in re.findall(".+", row.text)]
    assert sum(row.n_removed for row in cleaned) == len(lines) - len(deduped)
    return deduped


def test_deduplicates_lines_with_many_distinct_words(spark):
    line = [f"w{i}" for i in range(200_000)]
    lines = [" ".join(line), " ".join(reversed(line)), " ".join(["other", *line[1:]])]
    assert run_line_deduplication(spark, lines) == lines[:2]


def test_removes_most_duplicates_at_max_edit_distance(spark):
    originals = ["a a a a a a a a a a"]
    duplicates = ["b a a a a a a a a c"]
    for length in range(5, 65):
        replaced = words(length, length)
        shortened = words(length, 100 + length)
        originals += [" ".join(replaced), " ".join(shortened)]
        edit_positions = slice(2, length // 5 * 5, 5)
        replaced[edit_positions] = words(length // 5, 200 + length)
        del shortened[edit_positions]
        duplicates += [" ".join(replaced), " ".join(shortened)]
    deduped = run_line_deduplication(spark, originals + duplicates)
    assert deduped[: len(originals)] == originals and len(deduped) - len(
        originals
    ) <= 0.1 * len(duplicates)


def test_removes_all_single_edit_duplicates(spark):
    originals = [
        generate_text(length, length) for length in [*range(5, 90), 500, 40_000]
    ]
    originals += [" ".join([f"w{n}"] * n + words(20, n)) for n in range(15, 60)]
    duplicates = [
        apply_random_edits(line, 1, seed) for seed, line in enumerate(originals)
    ]
    assert run_line_deduplication(spark, originals + duplicates) == originals


def test_edit_distance_compares_whole_words_and_handles_moved_spans(spark):
    line = words(40, 1)
    lines = [
        "one two three four five six seven eight nine w1628",
        "two three four five six seven eight nine w4713 one",
        " ".join(line),
        " ".join(line[5:] + line[:5]),
        " ".join(line[:10] + line[14:30] + line[10:14] + line[30:]),
    ]
    assert (
        run_line_deduplication(spark, lines)
        == brute_force_deduplicate_lines(lines, 0.8)
        == lines[:4]
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("similarity", [0.8, 0.9, 0.4])
def test_deduplication_matches_brute_force(spark, similarity):
    lines = [
        apply_random_edits(generate_text(20 + 15 * (i % 3), i % 3), i % 5, i)
        for i in range(150)
    ]
    lines += [
        " ".join(sorted(words(20, 0))),
        *(generate_text(15, 500 + i) for i in range(29)),
    ]
    expected = brute_force_deduplicate_lines(lines, similarity)
    assert run_line_deduplication(spark, lines, similarity) == expected
    assert len(lines) - len(expected) > 50


def test_templated_lines_do_not_cause_candidate_pair_explosion(spark, monkeypatch):
    original_verify = lines_module._verified
    candidate_counts = []

    def verify_spy(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(lines_module, "_verified", verify_spy)
    lines = [f"international catalogue reference {number}" for number in range(400)]
    lines += [
        f"international catalogue reference page {n} {n + 1000}" for n in range(400)
    ]
    assert (
        run_line_deduplication(
            spark, [*lines, "international catalogue old reference 7"]
        )
        == lines
    )
    assert sum(candidate_counts) < 10 * len(lines)


def test_tiling_finds_all_matches_in_hot_buckets(spark, monkeypatch):
    monkeypatch.setattr(lines_module, "_TILE_SIDE", 25)
    # Permutations of the same words share a fingerprint.
    rng = random.Random(1)
    tokens = words(10, 1)
    lines = []
    for _ in range(300):
        for _ in range(rng.choice([1, 1, 3])):
            tokens.insert(rng.randrange(10), tokens.pop(rng.randrange(10)))
        lines.append(" ".join(tokens))
    assert run_line_deduplication(spark, lines) == brute_force_deduplicate_lines(
        lines, 0.8
    )


def test_splitting_hot_buckets_keeps_high_recall_with_small_vocabulary(spark):
    rng, vocabulary = random.Random(1), words(3, 1)
    lines = [
        " ".join(rng.choices(vocabulary, k=rng.randint(3, 14))) for _ in range(300)
    ]
    deduped = run_line_deduplication(spark, lines)
    expected = brute_force_deduplicate_lines(lines, 0.8)
    assert set(deduped) >= set(expected)
    assert len(deduped) - len(expected) <= 0.1 * (len(set(lines)) - len(expected))


def test_hot_bucket_handling_loses_no_matches(spark, monkeypatch):
    # Each duplicate has 20% of its words replaced, so it shares only a few blocks with its
    # original, and those blocks also occur in many other lines.
    rng = random.Random(2)
    common_words = words(8, 1)
    lines = []
    for i in range(400):
        line = rng.sample(common_words, 8) + words(7, 1000 + i)
        lines += [" ".join(line), " ".join(line[:12] + words(3, 2000 + i))]
    deduped = run_line_deduplication(spark, lines)
    monkeypatch.setattr(lines_module, "_CROWDED_IN_SAMPLE", len(lines) + 1)
    assert deduped == run_line_deduplication(spark, lines)
    assert set(lines[::2]) <= set(deduped) < set(lines)


def test_hot_buckets_with_small_vocabulary_match_brute_force(spark):
    rng, vocabulary = random.Random(3), words(3, 1)
    lines = [
        " ".join(rng.choices(vocabulary, k=rng.randint(9, 12))) for _ in range(400)
    ]
    assert run_line_deduplication(spark, lines) == brute_force_deduplicate_lines(
        lines, 0.8
    )


def test_lines_sharing_a_passage_skip_word_by_word_comparison(spark, monkeypatch):
    monkeypatch.setattr(
        lines_module, "_greedy_edits", lambda: "int(raise_error('walked'))"
    )
    # Lines that differ by five words outside the shared passage match; seven or eight is too many.
    passage = words(20, 1)
    dissimilar = [
        " ".join([*(f"a{n}x{i % 4}" for i in range(8)), *passage]) for n in range(300)
    ]
    dissimilar += [
        " ".join([*passage, *(f"b{n}x{i}" for i in range(7))]) for n in range(300)
    ]
    similar = [
        " ".join([*passage[:10], *[word] * 5, *passage[10:]]) for word in words(5, 2)
    ]
    assert (
        run_line_deduplication(spark, dissimilar + similar) == dissimilar + similar[:1]
    )


def test_encoding_collisions_long_lines_and_batched_joins_do_not_change_results(
    spark, monkeypatch
):
    monkeypatch.setattr(lines_module, "_LETTERS", 2)
    monkeypatch.setattr(lines_module, "_MAX_SPELT", 20)
    monkeypatch.setattr(lines_module, "_WORDS_PER_JOIN", 1)
    lines = [
        apply_random_edits(generate_text(20, n), num_edits, n)
        for n in range(30)
        for num_edits in (0, 1, 7)
    ]
    assert run_line_deduplication(spark, lines) == brute_force_deduplicate_lines(
        lines, 0.8
    )


def test_lines_are_shuffled_per_hot_bucket_not_per_rare_word(spark, monkeypatch):
    original_pin, plans = stages.pin_and_measure, []

    def record_plan(df, *metrics):
        plans.append(get_physical_plan(df))
        return original_pin(df, *metrics)

    def detect_per_word_shuffles() -> set[bool]:
        join_pattern = re.compile(
            r"SortMergeJoin[^\n]*previous.*?posexplode\(rarest", re.DOTALL
        )
        return {
            "Exchange hash" in join
            for plan in plans
            for join in join_pattern.findall(plan)
        }

    monkeypatch.setattr(stages, "pin_and_measure", record_plan)
    # Four shared passages create hot buckets; seven unique words per line prevent matches.
    lines = [
        " ".join(words(10, n % 4) + [f"a{n}x{i}" for i in range(7)])
        for n in range(1600)
    ]
    duplicates = [f"{line} again" for line in lines]
    assert run_line_deduplication(spark, lines + duplicates) == lines
    assert False in detect_per_word_shuffles()

    plans.clear()
    monkeypatch.setattr(lines_module, "_RARE_WORDS_PER_TASK", 0)
    assert run_line_deduplication(spark, lines + duplicates) == lines
    assert detect_per_word_shuffles() == {True}


def test_letter_encoding_prunes_candidates_before_word_lookup(spark, monkeypatch):
    original_verify = lines_module._verified
    candidate_counts = []

    def verify_spy(pairs, *args):
        candidate_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(lines_module, "_verified", verify_spy)
    # Permutations of the same words share a fingerprint, so all pairs are candidates.
    rng, vocabulary = random.Random(4), words(20, 1)
    permutations = [rng.sample(vocabulary, 20) for _ in range(20)]
    lines = [" ".join(tokens) for tokens in permutations]
    duplicates = [" ".join(tokens[1:] + tokens[:1]) for tokens in permutations]
    assert run_line_deduplication(spark, lines + duplicates) == lines
    assert sum(candidate_counts) < 2 * len(lines + duplicates)


def test_connected_components_uses_one_partition_for_small_graph(spark):
    edges = spark.range(1, 300).selectExpr("id AS node", "0L AS other")
    with configured(spark, LARGE_DATA_CONF):
        components = connected_components(edges)
        assert components.rdd.getNumPartitions() == 1
        assert sorted(components.collect()) == [(node, 0) for node in range(300)]


def test_normalization_blank_lines_and_edge_cases(spark):
    rows = [
        (2, "HELLO,  world!\n\n---\nOwn line\nown line."),
        (1, "Hello world\n\n---"),
    ]
    rows.append((3, "own line"))
    cleaned = drop_repeated_lines(corpus(spark, rows + make_edge_case_rows())).collect()
    expected = [
        (2, "\n---\nOwn line", 5, 2),
        (1, "Hello world\n\n---", 3, 0),
        (3, "", 1, 1),
    ]
    expected += [
        (i, t, 0 if t is None else t.count("\n") + 1, 0)
        for i, t in make_edge_case_rows()
    ]
    assert Counter(
        (r.doc_id, r.text, r.n_lines, r.n_removed) for r in cleaned
    ) == Counter(expected)


def test_empty_input(spark):
    assert not drop_repeated_lines(corpus(spark, [])).collect()


def test_distinct_lines_query_removes_at_least_90_percent_of_near_duplicates(
    spark, data_dir
):
    docs = sorted(queries.load(spark, data_dir).select("doc_id", "text").collect())
    lines = [
        re.findall(r"[^\W_]+", line.lower())
        for _, text in docs
        for line in text.split("\n")
    ]
    lines = [tuple(line) for line in lines if line]
    distinct = list(dict.fromkeys(lines))
    # Prefix filter: matching lines share 80% of their words, so their rarest 20% must overlap.
    word_counts = Counter(word for line in distinct for word in line)
    inverted_index = defaultdict(list)
    for line_id, line in enumerate(distinct):
        for word in {
            *sorted(line, key=lambda word: (word_counts[word], word))[
                : len(line) // 5 + 1
            ]
        }:
            inverted_index[word].append(line_id)

    def is_similar(one: tuple, other: tuple) -> bool:
        max_edits = max(len(one), len(other)) // 5
        is_candidate = (
            abs(len(one) - len(other)) <= max_edits
            and len({*one} - {*other}) <= max_edits
        )
        return is_candidate and edit_distance(one, other) <= max_edits

    pairs = {
        pair
        for line_ids in inverted_index.values()
        for pair in combinations(line_ids, 2)
    }
    edges = [(i, j) for i, j in pairs if is_similar(distinct[i], distinct[j])]
    num_near_duplicates = sum(
        i != min(component)
        for i, component in enumerate(find_components(len(distinct), edges))
    )
    num_removed = sum(
        row.n_removed for row in queries.distinct_lines(spark, data_dir).collect()
    )
    assert (
        100
        < 0.9 * num_near_duplicates
        <= num_removed - (len(lines) - len(distinct))
        <= num_near_duplicates
    )

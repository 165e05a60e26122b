"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from understudy.session import create_local_df

SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with the operators' own columns, plus names and types that are awkward in SQL.
CONFLICTING_COLUMNS = {
    name: "'extra'"
    for name in (
        "doc text_hash packed node words cell draw kept label count n_lines shard slot score "
        "contaminated component_id tokens weight Stratum _salt `a.b`"
    ).split()
} | {"items": "map('k', 1)", "lines": "array(1, NULL)"}


def words(count: int, seed: int) -> list[str]:
    """Generate random words of two to five syllables."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnprstv" for vowel in "aeiouä"]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 5))) for _ in range(count)]


def generate_text(num_words: int, seed: int) -> str:
    return " ".join(words(num_words, seed))


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    """Apply random word substitutions, deletions and insertions to the text."""
    rng, tokens = random.Random(seed), text.split(" ")
    for new_word in words(num_edits, -seed - 1):
        position = rng.randrange(len(tokens))
        tokens[position : position + 1] = rng.choice(
            [[new_word], [], [new_word, tokens[position]]]
        )
    return " ".join(tokens)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case ``(doc_id, text)`` rows.

    Covers null, empty, blank and very long text; null, duplicate and extreme IDs; and duplicate rows.
    """
    duplicate_text = generate_text(60, 901)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n\r\n "),
        (None, None),
        (None, generate_text(50, 902)),
        (None, generate_text(50, 903)),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9005, generate_text(40, 904)),
        (9005, generate_text(45, 905)),
        (-(2**63), "one"),
        (2**63 - 1, "nul\x00byte 😀 ΣΟΦΟΣ İ <|endoftext|> é a b"),
        (9006, generate_text(20_000, 906)),
    ]


def corpus(
    spark: SparkSession, rows: Iterable[Sequence], clashing: bool = True
) -> DataFrame:
    """Create a multi-partition DataFrame of documents. Language and source default to null."""
    docs = create_local_df(
        spark, [(*row, None, None)[:4] for row in rows], SCHEMA
    ).repartition(3)
    extra_columns = (
        [f"{value} AS {name}" for name, value in CONFLICTING_COLUMNS.items()]
        if clashing
        else []
    )
    return docs.selectExpr("*", *extra_columns)


def find_components(num_nodes: int, edges: Iterable[tuple[int, int]]) -> list[set[int]]:
    """Return the connected component of each node."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def min_non_null_id(ids: Iterable[int | None]) -> int | None:
    return min((value for value in ids if value is not None), default=None)

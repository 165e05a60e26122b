"""Find documents that contain benchmark items, using only DataFrame operations.

Jaccard similarity cannot detect a short item in a long document, so the search uses containment:
the fraction of the item's shingles found in the document. An item's signature is a bottom-k MinHash
of its rarest shingles, and the threshold determines how many of those values a document must match.
Boilerplate shared by many items is therefore left out of signatures wherever possible.

As in LSH Ensemble (Zhu, Nargesian, Pu and Miller, 2016), both sides are partitioned by size. A
document is compared only with the partitions of items it is large enough to contain, and its own
signature includes hashes up to the largest MinHash value in those partitions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame

from understudy.errors import SettingsError
from understudy.functions.sql import aggregate, literal
from understudy.llm.documents import (
    DOC_KEY,
    DOC_KEY_EXPRS,
    normalized_words,
    once,
    restore_input_columns,
    prefix_input_columns,
)
from understudy.llm.stages import MaterializedTable, materialize

# Ratio between the upper bounds of consecutive size partitions.
PARTITION_GROWTH = 1.25

_HASH = "xxhash64({})"
_PHRASE = "concat_ws(' ', {})"
_SIZE_PARTITION_EXPR = f"int(log({PARTITION_GROWTH}D, {{}}))"


@dataclass(frozen=True)
class ContainmentSettings:
    """A document contains an item if it has at least a ``threshold`` fraction of the item's
    distinct word shingles, ignoring case and punctuation. ``miss_probability`` bounds the
    probability of a false negative for each such pair."""

    shingle_words: int = 5
    threshold: float = 0.8
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1:
            raise SettingsError("a shingle needs at least one word")
        if not (0 < self.threshold <= 1 and 0 < self.miss_probability < 1):
            raise SettingsError(
                "the threshold and the miss probability must lie between 0 and 1"
            )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Add ``contaminated``, ``containment`` and ``item_ids`` to every row of ``docs``.

    ``benchmark`` has ``item_id`` and ``text``. Candidates are verified against the actual words,
    so there are no false positives. ``containment`` is the maximum over the matched items, or 0.

    An item with fewer words than a shingle becomes a single shorter shingle, and in scripts without
    spaces each character is a word. Null texts and texts without words never match on either side,
    and texts are searched in full regardless of length. Duplicate rows get identical results, a
    duplicate item is listed once, and a null item id is listed as null. Input columns with the same
    name as a result column are replaced.
    """
    matches = _find_contained_items(docs, benchmark, settings)
    return restore_input_columns(
        prefix_input_columns(docs, *DOC_KEY_EXPRS).join(
            materialize(matches).rows, DOC_KEY, "left"
        ),
        contaminated="held IS NOT NULL",
        containment="coalesce(array_max(held.containment), 0D)",
        item_ids="coalesce(array_sort(array_distinct(held.item_id)), array())",
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Return the rows that :func:`flag_contaminated` would not flag, unchanged."""
    contaminated_keys = materialize(
        _find_contained_items(docs, benchmark, settings).select(*DOC_KEY)
    )
    return restore_input_columns(
        prefix_input_columns(docs, *DOC_KEY_EXPRS).join(
            contaminated_keys.lookup, DOC_KEY, "left_anti"
        )
    )


def _find_contained_items(
    docs: DataFrame, benchmark: DataFrame, settings: ContainmentSettings
) -> DataFrame:
    """Return the key of each contaminated document, with its matched items in ``held``."""
    width = settings.shingle_words
    shingle_template = (
        f"struct({_HASH.format('{0}')} AS hash, {_PHRASE.format('{0}')} AS phrase)"
    )
    # xxhash64 and concat_ws skip nulls, so a null-padded short item yields one shorter shingle.
    padded_words = f"words || array_repeat(string(NULL), greatest({width} - size(words), 0)) AS words"
    shingles = f"array_distinct({_shingles([width], shingle_template)}) AS shingles"
    items = materialize(
        benchmark.selectExpr("item_id", once(normalized_words("text"), "words"))
        .filter("size(words) > 0")
        .distinct()
        .selectExpr("item_id", f"least(size(words), {width}) AS width", padded_words)
        .selectExpr("item_id", "width", shingles)
        .selectExpr(
            "*",
            "size(shingles) AS size",
            f"int(ceil(size(shingles) * {settings.threshold}BD)) AS needed",
            "monotonically_increasing_id() AS item",
        )
    ).rows
    widths = [
        item_width for (item_width,) in items.select("width").distinct().collect()
    ] or [width]
    postings = items.selectExpr("item", "item_id", "size", "needed", "inline(shingles)")
    texts = docs.selectExpr(*DOC_KEY_EXPRS, "text")
    candidates = materialize(
        _search(
            texts, materialize(_compute_minhash_signatures(postings, settings)), widths
        )
    )
    candidate_docs = texts.join(
        candidates.keys(DOC_KEY), DOC_KEY, "left_semi"
    ).dropDuplicates(DOC_KEY)
    return _verify(candidate_docs, candidates.rows, postings, widths)


def _compute_minhash_signatures(
    postings: DataFrame, settings: ContainmentSettings
) -> DataFrame:
    """Return each item's MinHash values as ``hash`` rows, with the number of matches ``required``.

    A document that contains the item is missing at most ``spare`` of its shingles, so the rare
    shingles need only outnumber those. The smallest hashes are a random sample of the rare
    shingles, and Hoeffding's inequality bounds how many of the sample can be missing.
    """
    shared_hashes = materialize(
        aggregate(postings, ["hash"], "count(*) AS holders").filter("holders > 1")
    )
    ranked = aggregate(
        postings.join(shared_hashes.lookup, "hash", "left"),
        ["item", "needed", "size - needed AS spare"],
        "sort_array(collect_list(struct(coalesce(holders, 1) AS holders, hash))) AS ranked",
    )
    rare_hashes = (
        "sort_array(filter(ranked, own -> own.holders <= ranked[spare].holders).hash)"
    )
    neg_log_miss_prob = literal(-math.log(settings.miss_probability))
    sample_size = f"ceil(2 * {neg_log_miss_prob} / pow(1 - spare / size(rare), 2))"
    max_missing = f"least(spare, floor(depth * spare / size(rare) + sqrt(depth * {neg_log_miss_prob} / 2)))"
    return (
        ranked.selectExpr("item", "needed", "spare", once(rare_hashes, "rare"))
        .selectExpr(
            "*", f"int(least(size(rare), 2 * spare + 2, {sample_size})) AS depth"
        )
        .selectExpr("*", f"depth - {max_missing} AS required")
        .selectExpr(
            "item", "needed", "required", "explode(slice(rare, 1, depth)) AS hash"
        )
    )


def _search(
    texts: DataFrame, signatures: MaterializedTable, widths: Sequence[int]
) -> DataFrame:
    """Return candidate (document, item) pairs that share the required number of MinHash values."""
    max_hashes = aggregate(
        signatures.rows, [_SIZE_PARTITION_EXPR.format("needed")], "max(hash)"
    )
    max_by_partition = dict(sorted(max_hashes.collect()))
    partition = _SIZE_PARTITION_EXPR.format("size(words)")
    hash_cutoff = "bigint(NULL)"
    branches = [
        f"WHEN {partition} >= {min_partition} THEN {literal(max_hash)}"
        for min_partition, max_hash in zip(
            max_by_partition, accumulate(max_by_partition.values(), max)
        )
    ]
    if branches:
        hash_cutoff = f"CASE {' '.join(reversed(branches))} END"
    hashes = (
        texts.selectExpr(*DOC_KEY, once(normalized_words("text"), "words"))
        .selectExpr(*DOC_KEY, f"{hash_cutoff} AS ceiling", "words")
        .selectExpr(
            *DOC_KEY, "ceiling", f"explode_outer({_shingles(widths, _HASH)}) AS hash"
        )
    )
    matches = hashes.filter("hash <= ceiling").join(signatures.lookup, "hash")
    match_counts = aggregate(
        matches, [*DOC_KEY, "item", "required"], "count(DISTINCT hash) AS found"
    )
    return match_counts.filter("found >= required").select(*DOC_KEY, "item")


def _verify(
    suspects: DataFrame,
    candidates: DataFrame,
    postings: DataFrame,
    widths: Sequence[int],
) -> DataFrame:
    """Check each candidate's exact containment and collect the confirmed items in ``held``."""
    phrases = (
        suspects.selectExpr(*DOC_KEY, once(normalized_words("text"), "words"))
        .selectExpr(*DOC_KEY, f"explode_outer({_shingles(widths, _PHRASE)}) AS phrase")
        .join(postings.select("phrase"), "phrase", "left_semi")
    )
    matches = candidates.join(postings, "item").join(
        phrases, [*DOC_KEY, "phrase"], "left_semi"
    )
    match_counts = aggregate(
        matches, [*DOC_KEY, "item", "item_id", "size", "needed"], "count(*) AS shared"
    )
    matched_items = (
        "collect_list(struct(item_id, shared / size AS containment)) AS held"
    )
    return aggregate(match_counts.filter("shared >= needed"), DOC_KEY, matched_items)


def _shingles(widths: Sequence[int], template: str) -> str:
    """Return SQL for the shingles of ``words`` at each given width, including duplicates."""

    def build_shingles(width: int) -> str:
        shingle = template.format(
            ", ".join(f"words[i + {offset}]" for offset in range(width))
        )
        shingles = f"transform(sequence(0, size(words) - {width}), i -> {shingle})"
        return f"if(size(words) >= {width}, {shingles}, array())"

    return " || ".join(map(build_shingles, widths))

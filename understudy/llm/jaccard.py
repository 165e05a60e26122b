"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated into one node.
2. A node is pruned if too many of its longest shingles occur in no other node. This uses only a
   fraction of the shingles, and leaves few candidates when near-duplicates are rare.
3. The remaining nodes order their shingles by exact frequency, with the common ones last.
4. Each node is assigned to the cell of its most frequent prefix token, which near-duplicates
   share, and probes the cells of other nodes whose prefixes overlap its own.
5. :mod:`understudy.llm.skip_join` joins each cell's probing nodes with its members, tile by tile.

No step drops a true match. Shingles are compared by 64-bit hashes and whole sets by 128-bit ones.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from understudy.errors import SettingsError
from understudy.functions.sql import aggregate
from understudy.llm.arrays import Ragged, ascii_lower, is_space, ranges, runs, mix64
from understudy.llm.documents import (
    DOC_KEY,
    DOC_KEY_EXPRS,
    TEXT_BYTES,
    restore_input_columns,
    prefix_input_columns,
)
from understudy.llm.skip_join import JaccardThreshold, skip_join
from understudy.llm.stages import materialize
from understudy.llm.tasks import Columns, map_texts
from understudy.llm.tiles import find_edges_in_tiles, assign_component_ids

# The prefix filter extends the prefix by one shingle for every this many in the set.
PREFIX_FILTER_MARGIN = 16
# Shingles in fewer nodes than this are not reordered; their posting lists are short anyway.
COMMON_TOKEN_THRESHOLD = 16
# Fixed weight added to each set's shingle count, which bounds the number of small sets per tile.
SET_OVERHEAD = 256

_LENGTH_BITS = 6


def similarity_classes(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_weight: int = 500_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than one shingle
    becomes a single shingle. Two rows match if their similarity is at least ``threshold``.
    ``component_id`` is the smallest id in the connected component, and ``n_links`` counts direct
    matches.

    Null texts and texts without words match nothing. Duplicate rows match each other, and rows
    that share an id are still treated separately. ``component_id`` is null only if every id in the
    component is null. Other columns are ignored. ``tile_weight`` bounds task memory and does not
    affect the result. Texts are never truncated, so a task holds a few numbers for each word.
    """
    return _assign_components(docs, shingle_words, threshold, tile_weight).drop(
        *DOC_KEY, "component"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_weight: int = 500_000,
) -> DataFrame:
    """Keep one unchanged row with the smallest id per :func:`similarity_classes` component.

    Rows without words each form their own component, so they are all kept.
    """
    matched_docs = _assign_components(
        docs, shingle_words, threshold, tile_weight
    ).filter("n_links > 0")
    matched_docs = materialize(
        aggregate(matched_docs, [*DOC_KEY, "component"], "count(doc_id) = 0 AS no_id")
    ).rows
    representatives = aggregate(
        matched_docs, ["component"], "min(struct(no_id, doc, text_hash)) AS first"
    )
    keep_flags = matched_docs.join(
        materialize(representatives).lookup, "component"
    ).selectExpr(*DOC_KEY, "doc = first.doc AND text_hash = first.text_hash AS stays")
    keep_flags = materialize(keep_flags).lookup
    keyed_docs = prefix_input_columns(docs, *DOC_KEY_EXPRS)
    deduplicated = keyed_docs.join(
        keep_flags.filter("stays"), DOC_KEY, "left_semi"
    ).dropDuplicates(DOC_KEY)
    return restore_input_columns(
        keyed_docs.join(keep_flags, DOC_KEY, "left_anti").unionByName(deduplicated)
    )


def shingle_sets(texts: Ragged, width: int) -> Ragged:
    """Return the distinct shingle hashes of each text, with longer shingles first.

    Long shingles tend to be rare, so this approximates rarest-first order without counting.
    """
    data = ascii_lower(texts.values)
    in_word = ~is_space(data)
    starts, ends = runs(in_word, texts.offsets)
    words = Ragged.from_sizes(data[in_word], ends - starts.values)
    word_hashes = np.append(_hash_words(words), np.uint64(0))
    byte_offsets = words.offsets

    counts = np.maximum(starts.sizes - width + 1, np.minimum(starts.sizes, 1))
    shingle_starts = ranges(starts.offsets[:-1], counts)
    shingle_ends = np.minimum(
        shingle_starts + width, np.repeat(starts.offsets[1:], counts)
    )
    hashes = np.zeros(len(shingle_starts), np.uint64)
    for i in range(width):
        hashes = mix64(
            hashes
            + word_hashes[
                np.where(shingle_starts + i < shingle_ends, shingle_starts + i, -1)
            ]
        )

    # Encode the length rank in the top bits, then sort and deduplicate each set.
    length_rank = np.maximum(
        (1 << _LENGTH_BITS)
        - 1
        - (byte_offsets[shingle_ends] - byte_offsets[shingle_starts]),
        0,
    )
    tokens = (length_rank.astype(np.uint64) << (64 - _LENGTH_BITS)) | (
        hashes >> _LENGTH_BITS
    )
    shingles = Ragged.from_sizes(tokens, counts)
    for row in range(len(shingles)):
        shingles[row].sort()
    is_distinct = np.ones(len(tokens) + 1, bool)
    is_distinct[1:-1] = tokens[1:] != tokens[:-1]
    is_distinct[shingles.offsets] = True
    return Ragged.from_sizes(
        tokens[is_distinct[:-1]].view(np.int64), shingles.sums(is_distinct[:-1])
    )


def _hash_words(words: Ragged) -> np.ndarray:
    """Hash each distinct word once. A polynomial hash would collide on certain long words."""
    encoded = words.as_binary().dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        encoded.indices.to_numpy()
    ]


def _assign_components(
    docs: DataFrame, width: int, min_similarity: float, tile_weight: int
) -> DataFrame:
    if width < 1 or not 0 < min_similarity <= 1:
        raise SettingsError(
            "shingles need a word, and the threshold must lie in (0, 1]"
        )
    threshold = JaccardThreshold(Fraction(min_similarity).limit_denominator(1_000_000))
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", *DOC_KEY_EXPRS, f"{TEXT_BYTES} AS text"
    )
    summaries = map_texts(
        texts,
        partial(_summarize_shingle_sets, width=width, threshold=threshold),
        "doc_id long, doc long, text_hash long, n_shingles long, digest binary, "
        "longest array<long>, may_miss int",
    )
    summaries = materialize(
        summaries.selectExpr("*", "monotonically_increasing_id() AS node")
    ).rows
    nodes = materialize(
        aggregate(
            summaries.filter("digest IS NOT NULL"),
            ["digest"],
            "min(node) AS node",
            "min(doc_id) AS first_id",
            "count(*) AS copies",
        )
    ).rows

    candidates = materialize(_filter_candidate_nodes(summaries, nodes))
    sets = map_texts(
        texts.join(candidates.lookup, DOC_KEY)
        .dropDuplicates(["node"])
        .select("node", "copies", "text"),
        partial(_build_full_shingle_sets, width=width),
        "node long, copies long, tokens array<long>",
    )
    sets = materialize(_order_tokens_by_frequency(materialize(sets).rows)).rows
    probes = materialize(_assign_probe_cells(sets, threshold)).rows
    edges = find_edges_in_tiles(
        probes, sets, partial(_verify_jaccard_pairs, threshold=threshold), tile_weight
    )
    rows = summaries.select("doc_id", *DOC_KEY, "n_shingles", "digest")
    return assign_component_ids(rows, nodes, edges, "doc_id")


def _summarize_shingle_sets(
    batch: pa.RecordBatch, width: int, threshold: JaccardThreshold
) -> Columns:
    """Return each set's size, digest and extended prefix, and how many prefix tokens a match may lack.

    If the prefixes of two matching sets are both extended by ``m`` tokens, they share ``m + 1``.
    """
    sets = shingle_sets(Ragged.of(batch["text"]), width)
    sizes = sets.sizes
    min_match_sizes = threshold.least_partner(sets.sizes)
    prefix_sizes = np.minimum(
        threshold.prefix(sizes) + sizes // PREFIX_FILTER_MARGIN, sizes
    )
    prefixes = Ragged.from_sizes(
        sets.values[ranges(sets.offsets[:-1], prefix_sizes)], prefix_sizes
    )
    digests = [
        xxhash.xxh3_128_digest(sets[row]) if n else None for row, n in enumerate(sizes)
    ]
    return {name: batch[name] for name in ("doc_id", *DOC_KEY)} | {
        "n_shingles": sizes,
        "digest": pa.array(digests, pa.binary()),
        "longest": prefixes.as_lists(),
        "may_miss": prefix_sizes - (min_match_sizes // PREFIX_FILTER_MARGIN + 1),
    }


def _filter_candidate_nodes(summaries: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the nodes that may match another node, each with the key of one of its documents."""
    postings = summaries.selectExpr(
        "node", "xxhash64(digest) AS owner", "longest"
    ).selectExpr("node", "owner", "explode(longest) AS token")
    is_unique = "bit_or(owner) = bit_and(owner) AS own"
    tokens = aggregate(postings, ["token"], "min(node) AS node", is_unique)
    unique_counts = aggregate(tokens.filter("own"), ["node"], "count(*) AS missing")
    return (
        nodes.select("node", "copies")
        .join(summaries.select("node", *DOC_KEY, "may_miss"), "node")
        .join(unique_counts, "node", "left")
        .filter("coalesce(missing, 0) <= may_miss")
        .select(*DOC_KEY, "node", "copies")
    )


def _build_full_shingle_sets(batch: pa.RecordBatch, width: int) -> Columns:
    tokens = shingle_sets(Ragged.of(batch["text"]), width).as_lists()
    return {"node": batch["node"], "copies": batch["copies"], "tokens": tokens}


def _order_tokens_by_frequency(sets: DataFrame) -> DataFrame:
    """Move frequent tokens to the end of each set, with the most frequent last."""
    postings = sets.selectExpr("node", "explode(tokens) AS token")
    counts = aggregate(postings, ["token"], "count(*) AS n").filter(
        f"n >= {COMMON_TOKEN_THRESHOLD}"
    )
    common_tokens = materialize(counts.selectExpr("token", "int(log2(n)) AS level"))
    suffixes = aggregate(
        postings.join(common_tokens.lookup, "token"),
        ["node"],
        "sort_array(collect_list(struct(level, token))).token AS tail",
    )
    tokens_expr = "coalesce(concat(array_except(tokens, tail), tail), tokens) AS tokens"
    return sets.join(suffixes, "node", "left").selectExpr("node", "copies", tokens_expr)


def _assign_probe_cells(sets: DataFrame, threshold: JaccardThreshold) -> DataFrame:
    """Return each node's home cell and the lower-id cells where a prefix passes the positional filter.

    Only posting lists that span several cells can produce cross-cell probes, and most fall within
    one. They are aggregated by cell before probing, so a group of near-duplicates is one entry.
    """
    numerator, denominator = threshold.share.as_integer_ratio()
    prefix_expr = f"slice(tokens, 1, int(size * {denominator - numerator}L div {denominator} + 1))"
    postings = (
        sets.selectExpr("node", "tokens", "size(tokens) AS size")
        .selectExpr("node", "size", f"posexplode({prefix_expr}) AS (position, token)")
        .selectExpr("node", "size", "token", "size - position AS remaining")
    )
    shared_tokens = materialize(
        aggregate(postings, ["token"], "count(*) AS n").filter("n > 1")
    )
    postings = materialize(postings.join(shared_tokens.lookup, "token")).rows
    home_cells = materialize(
        aggregate(postings, ["node", "size"], "max(struct(n, token)).token AS home")
    )
    postings = postings.join(home_cells.lookup, ["node", "size"])
    cross_cell_tokens = aggregate(
        postings, ["token"], "min(home) < max(home) AS spans"
    ).filter("spans")
    postings = postings.join(
        materialize(cross_cell_tokens.select("token")).lookup, "token", "left_semi"
    )
    cell_index = aggregate(
        postings,
        ["token", "home AS cell"],
        "min(size) AS smallest",
        "max(remaining) AS most",
    )
    may_match = f"(size + smallest) * {numerator}L <= least(remaining, most) * {numerator + denominator}L"
    cross_cell_probes = postings.join(materialize(cell_index).lookup, "token").filter(
        f"cell < home AND {may_match}"
    )
    columns = ["node", "home", f"size + {SET_OVERHEAD} AS weight"]
    home_probes = home_cells.rows.selectExpr(*columns, "home AS cell")
    return home_probes.unionByName(
        cross_cell_probes.selectExpr(*columns, "cell").distinct()
    )


def _verify_jaccard_pairs(
    visitors: pa.Table, members: pa.Table, threshold: JaccardThreshold
) -> np.ndarray:
    is_match = skip_join(
        Ragged.of(visitors["tokens"]), Ragged.of(members["tokens"]), threshold
    )
    is_cross_cell = visitors["home"].to_numpy() != visitors["cell"].to_numpy()
    has_greater_id = np.greater.outer(
        visitors["node"].to_numpy(), members["node"].to_numpy()
    )
    return is_match & (is_cross_cell[:, None] | has_greater_id)

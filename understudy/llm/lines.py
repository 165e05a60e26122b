"""Near-duplicate line removal using only DataFrame operations.

Lines are normalised to lowercase words, and exact duplicates are collapsed. Two lines are compared
if their SimHash fingerprints share a block, and match if their word-level edit similarity is high
enough. There are therefore no false positives, but a match near the threshold can be missed.

Lines in a small bucket are compared pairwise. A hot bucket is split by a lossless prefix filter:
lines that are k edits apart share one of the k + 1 rarest words of each. If a sub-bucket is still
hot, a leader is linked to its near-duplicates, and the rest are compared in tiles of bounded size.
"""

from collections.abc import Iterator
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from understudy.functions.sql import aggregate, constant, union_all, with_columns
from understudy.llm.components import connected_components
from understudy.llm.documents import (
    INPUT_TEXT,
    DOC_KEY,
    DOC_KEY_EXPRS,
    normalized_text,
    once,
    restore_input_columns,
    prefix_input_columns,
)
from understudy.llm.simhash import SKETCH_COLUMNS, LineDedupConfig, compute_fingerprints
from understudy.llm.stages import MaterializedTable, materialize
from understudy.session import MAX_ROWS_PER_TASK, fixed_partitions

# Sample one in this many lines to detect hot buckets: those with about 128 lines or more.
_SAMPLE_STEP = 16
_CROWDED_IN_SAMPLE = 8
# Join blocks in batches to limit disk usage, with at most one join per _WORDS_PER_JOIN words.
_BLOCKS_PER_JOIN = 3
_WORDS_PER_JOIN = 10_000_000
# A bucket with more rare words than this in total is too large to split within a single task.
_RARE_WORDS_PER_TASK = MAX_ROWS_PER_TASK
# Number of hash slots used to count words and rank them by frequency.
_WORD_SLOTS = 1 << 16
# Number of lines along one side of a tile.
_TILE_SIDE = 256
_FIRST_PARTNERS = 4
# Lines of up to _MAX_SPELT words are encoded as one character per word, from _LETTERS code points.
_MAX_SPELT = 1024
_LETTERS = 1 << 19

_SKETCH_COLUMNS = ["node", "n_words", *SKETCH_COLUMNS]
_LEADER_PAIR_EXPRS = ["greatest(node, leader) AS node", "least(node, leader) AS other"]
_EXPLODE_ENDPOINTS = "explode(array(node, other)) AS node"
_IS_SAMPLED = f"pmod(draw, {_SAMPLE_STEP}) = 0"
# Lines that also share the next rarer word are compared in that word's bucket instead.
_IS_NEW_PAIR = "coalesce(a.previous != b.previous, true)"
_SPLIT_LINES_EXPR = r"split({}, '\n')"


def drop_repeated_lines(
    docs: DataFrame, settings: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Remove duplicate lines from each row's ``text``, and add ``n_lines`` and ``n_removed``.

    Text is split on line feeds. Each connected component keeps the occurrence with the smallest
    id, then line number; a null id counts as -1. Lines without letters or digits are always kept.
    A null text stays null and has no lines. Rows with the same id and text are treated as one
    document and get the same result. Input columns named like the output columns are overwritten.
    Lines are never truncated. Comparison takes linear time, or quadratic time if whole runs of
    words were inserted or moved.
    """
    first_occurrence_expr = f"min(struct({', '.join(DOC_KEY)}, line_no)) AS place"
    lines = aggregate(_split_lines(docs), ["draw", "line"], first_occurrence_expr)
    n_words_expr = "octet_length(line) - octet_length(replace(line, ' ')) + int(line != '') AS n_words"
    lines_with_ids = lines.selectExpr(
        "*", n_words_expr, "monotonically_increasing_id() AS node"
    )
    lines = materialize(lines_with_ids, dense=True).rows

    components = _cluster_similar_lines(lines.drop("place"), settings).lookup
    representatives = aggregate(
        lines.join(components, "node"), ["component"], "min(place) AS place"
    )
    retained_lines = lines.join(components, "node", "left_anti").select("place.*")
    retained_lines = retained_lines.unionByName(representatives.select("place.*"))
    retained_by_doc = materialize(
        aggregate(retained_lines, DOC_KEY, "sort_array(collect_list(line_no)) AS kept")
    ).rows

    joined = prefix_input_columns(docs, *DOC_KEY_EXPRS).join(
        retained_by_doc, DOC_KEY, "left"
    )
    return restore_input_columns(
        joined.selectExpr("*", once(_SPLIT_LINES_EXPR.format(INPUT_TEXT), "lines")),
        text=r"if(lines IS NULL, NULL, concat_ws('\n', transform(kept, i -> lines[i])))",
        n_lines="coalesce(array_size(lines), 0)",
        n_removed="coalesce(array_size(lines), 0) - coalesce(array_size(kept), 0)",
    )


def _split_lines(docs: DataFrame) -> DataFrame:
    """Return each normalised ``line`` with its document key, ``line_no`` and a hash ``draw``.

    Lines without words are hashed by document and position, so they are never deduplicated.
    """
    position_hash = f"xxhash64({', '.join(DOC_KEY)}, line_no)"
    single_spaced = "if(contains(words, '  '), regexp_replace(words, ' +', ' '), words)"
    return (
        docs.selectExpr(*DOC_KEY_EXPRS, "text")
        .selectExpr(
            *DOC_KEY,
            f"posexplode({_SPLIT_LINES_EXPR.format('text')}) AS (line_no, line)",
        )
        .selectExpr(*DOC_KEY, "line_no", once(normalized_text("line"), "words"))
        .selectExpr(*DOC_KEY, "line_no", f"rtrim({single_spaced}) AS line")
        .selectExpr("*", f"if(line != '', xxhash64(line), {position_hash}) AS draw")
    )


def _cluster_similar_lines(
    lines: DataFrame, settings: LineDedupConfig
) -> MaterializedTable:
    """Return ``(node, component)`` for the distinct lines that match another line."""
    # A line that allows no edits itself can still match one that is a word longer.
    lines = lines.filter(f"n_words > 0 AND {settings.allowed_edits('n_words + 1')} > 0")
    fingerprints = materialize(compute_fingerprints(lines, settings), dense=True).rows
    pairs, hot_members = _generate_candidate_pairs(fingerprints, lines, settings)
    nodes = pairs.selectExpr(_EXPLODE_ENDPOINTS)
    if hot_members is not None:
        nodes = nodes.union(hot_members.rows.select("node"))
    texts = _get_node_texts(nodes, lines)
    # One pair per line connects most components, and pairs within a component can skip verification.
    seed_pairs = aggregate(pairs, ["node"], "min(other) AS other")
    components = materialize(
        connected_components(_verified(seed_pairs, texts, settings))
    )

    cross_pairs = _with_component(pairs, components, "node", "one")
    cross_pairs = _with_component(cross_pairs, components, "other", "another").filter(
        "one != another"
    )
    # The compact encoding rules out most of these pairs, so fetch the full text only for the rest.
    candidates = materialize(
        _prefilter_by_edit_distance(
            _join_pair_texts(cross_pairs, texts.drop("line")), settings
        ).select(cross_pairs.columns)
    )
    if candidates.count:
        candidate_texts = materialize(
            _filter_lines_by_nodes(
                texts, candidates.rows.selectExpr(_EXPLODE_ENDPOINTS)
            ),
            dense=True,
        ).rows
        edges = _verified(candidates.rows, candidate_texts, settings)
        components = _merge_components(
            components, edges.selectExpr("one AS node", "another AS other")
        )
    if hot_members is None:
        return components
    texts = materialize(
        _filter_lines_by_nodes(texts, hot_members.rows.select("node")), dense=True
    ).rows
    # A small sample connects most of a hot bucket. Only the remainder is compared with every member.
    for right_filter in (
        f"pmod(xxhash64(node, bucket), n) < {_FIRST_PARTNERS}",
        "true",
    ):
        members = _find_multi_component_buckets(hot_members, components)
        if not members.count:
            break
        components = _merge_components(
            components,
            _find_component_edges(members.rows, right_filter, texts, settings),
        )
    return components


def _with_component(
    rows: DataFrame, components: MaterializedTable, node: str, name: str
) -> DataFrame:
    """Add the component of the column ``node`` as ``name``, defaulting to the node's own id."""
    joined = rows.join(components.lookup.toDF(node, name), node, "left")
    return with_columns(joined, **{name: f"coalesce({name}, {node})"})


def _merge_components(
    components: MaterializedTable, edges: DataFrame
) -> MaterializedTable:
    """Merge the components connected by ``edges``, given as ``(node, other)`` component ids."""
    merged = materialize(connected_components(edges))
    if not merged.count:
        return components
    remapped = components.rows.join(
        merged.lookup.toDF("component", "target"), "component", "left"
    )
    # The root nodes of the merged components are already in ``merged``.
    remaining = remapped.filter("target IS NULL OR node != component")
    return materialize(
        merged.rows.union(remaining.selectExpr("node", "coalesce(target, component)"))
    )


def _generate_candidate_pairs(
    fingerprints: DataFrame, lines: DataFrame, settings: LineDedupConfig
) -> tuple[DataFrame, MaterializedTable | None]:
    """Return the ``(node, other)`` pairs to verify, and the hot bucket members that need tiling.

    Two matching lines that share a block are either among the pairs or in the same hot bucket.
    """
    entries = fingerprints.selectExpr(
        "*", "posexplode(blocks) AS (first, block)"
    ).selectExpr("* EXCEPT (blocks, block)", "xxhash64(level, first, block) AS bucket")
    (n_words,) = aggregate(fingerprints, [], "coalesce(sum(n_words), 1)").first()
    max_joins = min(ceil(n_words / _WORDS_PER_JOIN), settings.blocks)
    n_joins = min(max_joins, ceil(settings.blocks / _BLOCKS_PER_JOIN))
    n_rare_expr = (
        f"{_SAMPLE_STEP} * sum({settings.allowed_edits('n_words')} + 1) AS n_rare"
    )
    hot_buckets = _find_hot_buckets(entries, n_rare_expr)
    pairs = [*_generate_small_bucket_pairs(entries, hot_buckets, n_joins, settings)]
    hot_members = None
    if hot_buckets.count:
        members = entries.join(hot_buckets.keys(["bucket"]), "bucket", "left_semi")
        members = _with_rare_words(members, lines, settings)
        entries = _explode_by_rare_word(members)
        parent_buckets = hot_buckets.rows
        hot_buckets = _find_hot_buckets(entries)
        pairs += _generate_sub_bucket_pairs(
            members, parent_buckets, hot_buckets, n_joins, settings
        )
    if hot_buckets.count:
        members = entries.join(hot_buckets.lookup, "bucket").alias("a")
        # Near-duplicates share the same hot word in many blocks, but only need comparing once.
        group_exprs = ["xxhash64(level, word) AS bucket", "previous", *_SKETCH_COLUMNS]
        leader_expr = f"min(if({settings.may_link()}, b.node, NULL)) AS leader"
        hot_members = materialize(
            aggregate(members, group_exprs, leader_expr), dense=True
        )
        pairs.append(
            hot_members.rows.filter("leader IS NOT NULL").selectExpr(
                *_LEADER_PAIR_EXPRS
            )
        )
    return materialize(union_all(pairs).distinct()).rows, hot_members


def _find_hot_buckets(entries: DataFrame, *agg_exprs: str) -> MaterializedTable:
    """Return each hot ``bucket`` with its leader's sketch ``b`` and ``agg_exprs`` over its sample."""
    sample_stats = aggregate(
        entries.filter(_IS_SAMPLED),
        ["bucket"],
        "count(*) AS n",
        *(f"min_by({name}, draw) AS {name}" for name in _SKETCH_COLUMNS),
        *agg_exprs,
    )
    hot_buckets = sample_stats.filter(f"n >= {_CROWDED_IN_SAMPLE}")
    return materialize(
        hot_buckets.withColumn("b", struct(_SKETCH_COLUMNS)).drop("n", *_SKETCH_COLUMNS)
    )


def _generate_small_bucket_pairs(
    entries: DataFrame,
    hot_buckets: MaterializedTable,
    n_joins: int,
    settings: LineDedupConfig,
    is_due: str = "true",
) -> Iterator[DataFrame]:
    """Yield the candidate pairs in small buckets, using ``n_joins`` sequential self-joins."""
    small_bucket_entries = entries.join(
        hot_buckets.keys(["bucket"]), "bucket", "left_anti"
    )
    join_condition = f"a.bucket = b.bucket AND a.node > b.node AND {is_due} AND {settings.may_link()}"
    for batch_index in range(n_joins):
        batch = small_bucket_entries.filter(f"first % {n_joins} = {batch_index}").hint(
            "merge"
        )
        joined = batch.alias("a").join(batch.alias("b"), expr(join_condition))
        yield materialize(
            joined.selectExpr("a.node", "b.node AS other"), co_partitioned=True
        ).rows


def _generate_sub_bucket_pairs(
    members: DataFrame,
    parent_buckets: DataFrame,
    hot_buckets: MaterializedTable,
    n_joins: int,
    settings: LineDedupConfig,
) -> Iterator[DataFrame]:
    """Yield the pairs that share a parent bucket and a rare word, skipping hot sub-buckets.

    Each line is shuffled to its bucket once, and only then exploded into one row per rare word.
    A skewed bucket, whose ``n_rare`` words exceed one task's share, is instead distributed across
    all tasks by word.
    """
    n_partitions = fixed_partitions(members.sparkSession)
    (n_rare,) = aggregate(parent_buckets, [], "sum(n_rare)").first()
    skewed_buckets = materialize(
        parent_buckets.filter(
            f"n_rare > {min(n_rare // n_partitions, _RARE_WORDS_PER_TASK)}"
        )
    )
    (n_skewed_words,) = aggregate(
        skewed_buckets.rows, [], "coalesce(sum(n_rare), 0)"
    ).first()
    skewed_entries = _explode_by_rare_word(
        members.join(skewed_buckets.keys(["bucket"]), "bucket", "left_semi")
    )
    n_skewed_joins = min(ceil(n_skewed_words / _WORDS_PER_JOIN), settings.blocks)
    yield from _generate_small_bucket_pairs(
        skewed_entries, hot_buckets, n_skewed_joins, settings, _IS_NEW_PAIR
    )
    if n_skewed_words < n_rare:
        unskewed_members = members.join(
            skewed_buckets.keys(["bucket"]), "bucket", "left_anti"
        )
        partitioned_entries = _explode_by_rare_word(
            unskewed_members.repartition(n_partitions, "bucket")
        )
        pair_filter = f"a.home = b.home AND {_IS_NEW_PAIR}"
        yield from _generate_small_bucket_pairs(
            partitioned_entries, hot_buckets, n_joins, settings, pair_filter
        )


def _with_rare_words(
    entries: DataFrame, lines: DataFrame, settings: LineDedupConfig
) -> DataFrame:
    """Add the k + 1 ``rarest`` words of each entry's line, where k is the number of allowed edits.

    Any global word order finds the same matches, so approximate counts are sufficient.
    """
    words = lines.filter(_IS_SAMPLED).selectExpr(
        "explode(array_distinct(split(line, ' '))) AS word"
    )
    slot_expr = f"code & {_WORD_SLOTS - 1}"
    slot_counts = dict(
        aggregate(
            words.selectExpr("hash(word) AS code"), [slot_expr], "count(*)"
        ).collect()
    )
    log_counts = [slot_counts.get(slot, 0).bit_length() for slot in range(_WORD_SLOTS)]
    # A rank fits in 32 bits. Words whose ranks collide count as one, which only adds candidates.
    rank_expr = f"shiftleft({constant(log_counts, 'array<int>')}[{slot_expr}], 25) + (code >> 7)"
    hashes_expr = "transform(split(line, ' '), word -> hash(word))"
    sorted_ranks_expr = f"sort_array(array_distinct(transform({hashes_expr}, code -> nvl({rank_expr}, 0))))"
    rarest_expr = f"slice({sorted_ranks_expr}, 1, {settings.allowed_edits('n_words')} + 1) AS rarest"
    # Store the rare words once per fingerprint, regardless of how many of its buckets are hot.
    bucket_columns = [f"bucket_{i}" for i in range(settings.blocks)]
    fingerprints = aggregate(
        entries.repartition("node"),
        [*_SKETCH_COLUMNS, "draw", "level", "with_repeats"],
        *(
            f"max(if(first = {i}, bucket, NULL)) AS {column}"
            for i, column in enumerate(bucket_columns)
        ),
    )
    ranked = materialize(
        fingerprints.join(lines.selectExpr("node", rarest_expr), "node"), dense=True
    ).rows
    return (
        ranked.selectExpr(
            "*", f"posexplode(array({', '.join(bucket_columns)})) AS (first, bucket)"
        )
        .filter("bucket IS NOT NULL")
        .select(*_SKETCH_COLUMNS, "draw", "level", "first", "bucket", "rarest")
    )


def _explode_by_rare_word(entries: DataFrame) -> DataFrame:
    """Explode entries into one row per rare ``word``, with ``bucket`` set to that word's sub-bucket.

    ``home`` is the parent bucket, and ``previous`` is the line's next rarer word.
    """
    return entries.selectExpr("*", "posexplode(rarest) AS (place, word)").selectExpr(
        *_SKETCH_COLUMNS,
        "draw",
        "level",
        "first",
        "word",
        "bucket AS home",
        "xxhash64(bucket, word) AS bucket",
        "get(rarest, place - 1) AS previous",
    )


def _find_multi_component_buckets(
    hot_members: MaterializedTable, components: MaterializedTable
) -> MaterializedTable:
    """Return the members of multi-component buckets, each with its bucket's tile grid dimensions."""
    members = _with_component(
        hot_members.rows.drop("leader"), components, "node", "component"
    )
    component_sizes = aggregate(members, ["bucket", "component"], "count(*) AS n")
    grids = aggregate(
        component_sizes,
        ["bucket"],
        "max_by(component, n) AS largest",
        f"ceil((sum(n) - max(n)) / {_TILE_SIDE}) AS n_rows",
        f"ceil(sum(n) / {_TILE_SIDE}) AS n_columns",
        "sum(n) AS n",
    )
    grids = materialize(hot_members.sized_alike(grids.filter("n_rows > 0")))
    return materialize(members.join(grids.lookup, "bucket"))


def _find_component_edges(
    members: DataFrame, right_filter: str, texts: DataFrame, settings: LineDedupConfig
) -> DataFrame:
    """Return ``(node, other)`` edges between the components of a bucket, using bounded tiles.

    No component is compared with itself, so the largest is only needed on the right of the join.
    That side holds the members that satisfy ``right_filter``, which can use the bucket size ``n``.
    """
    members = members.join(texts, "node")
    tile_keys = ["bucket", "tile_row", "tile_column"]

    def assign_tiles(
        rows: DataFrame, hashed_axis: str, replicated_axis: str
    ) -> DataFrame:
        return rows.selectExpr(
            "*",
            f"pmod(xxhash64(node), n_{hashed_axis}s) AS tile_{hashed_axis}",
            f"explode(sequence(0L, n_{replicated_axis}s - 1)) AS tile_{replicated_axis}",
        ).repartition(fixed_partitions(rows.sparkSession), *tile_keys)

    left = assign_tiles(members.filter("component != largest"), "row", "column").alias(
        "a"
    )
    right = (
        assign_tiles(members.filter(right_filter), "column", "row")
        .hint("merge")
        .alias("b")
    )
    same_tile = " AND ".join(f"a.{name} = b.{name}" for name in tile_keys)
    pair_filter = (
        f"(b.component = b.largest OR a.component < b.component) AND {_IS_NEW_PAIR}"
    )
    joined = left.join(
        right, expr(f"{same_tile} AND {pair_filter} AND {settings.may_link()}")
    )
    pairs = joined.selectExpr(
        "a.component AS node",
        "b.component AS other",
        "a.line",
        "a.letters",
        "b.line AS other_line",
        "b.letters AS other_letters",
    )
    return _verify_similar_pairs(pairs, settings)


def _verified(
    pairs: DataFrame, texts: DataFrame, settings: LineDedupConfig
) -> DataFrame:
    """Return the ``(node, other)`` pairs that meet the similarity threshold."""
    return _verify_similar_pairs(_join_pair_texts(pairs, texts), settings)


def _join_pair_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Join ``texts`` on both ``node`` and ``other``, prefixing the latter's columns with ``other_``."""
    other_texts = texts.toDF("other", *(f"other_{name}" for name in texts.columns[1:]))
    return pairs.join(texts, "node").join(other_texts, "other")


def _filter_lines_by_nodes(lines: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the lines whose ``node`` is in ``nodes``."""
    return lines.join(materialize(nodes.distinct()).lookup, "node", "left_semi")


def _get_node_texts(nodes: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``line`` and ``letters``, a one-character-per-word encoding.

    ``letters`` is null for long lines.
    """
    selected_lines = _filter_lines_by_nodes(lines, nodes)
    hex_expr = f"array_join(transform(split(line, ' '), word -> hex({_word_code_point('word')})), '000')"
    encoded_expr = f"if(n_words <= {_MAX_SPELT}, decode(unhex('000' || {hex_expr}), 'UTF-32'), NULL)"
    return materialize(
        selected_lines.selectExpr("node", "line", f"{encoded_expr} AS letters"),
        dense=True,
    ).rows


def _word_code_point(word: str) -> str:
    """Return a SQL expression that hashes a word to a code point with five hexadecimal digits."""
    return f"{0x10000} + pmod(hash({word}), {_LETTERS})"


def _prefilter_by_edit_distance(
    pairs: DataFrame, settings: LineDedupConfig
) -> DataFrame:
    """Drop pairs whose encodings exceed the edit limit, and add ``distance`` (null if not encoded)."""
    max_edits = settings.allowed_edits(
        "greatest(length(letters), length(other_letters), 0)"
    )
    distance_expr = once(
        f"levenshtein(letters, other_letters, {max_edits})", "distance"
    )
    return pairs.selectExpr("*", distance_expr).filter(
        "distance IS NULL OR distance >= 0"
    )


def _verify_similar_pairs(pairs: DataFrame, settings: LineDedupConfig) -> DataFrame:
    """Keep the pairs whose ``line`` and ``other_line`` are similar enough, and drop the text columns.

    The edit distance between ``letters`` and ``other_letters`` is a lower bound on the word-level
    distance, and is exact unless two of the pair's words hash to the same character. This resolves
    nearly all pairs.

    For long lines and hash collisions, linear-time bounds are tried next: one edit removes at most
    one word and two bigrams. The remaining pairs are re-encoded without collisions to compute the
    exact distance.
    """

    def encode_words(words: str) -> str:
        # Encode each word by its first position in ``a``, or 0 if it is not in ``a``.
        code = "lpad(hex(65536 + array_position(a, word)), 8, '0')"
        return f"decode(unhex(array_join(transform({words}, word -> {code}), '')), 'UTF-32')"

    bigrams = (
        f"zip_with({x}, slice({x}, 2, size({x})), (p, q) -> p || q)" for x in "ab"
    )
    n_missing_bigrams = f"size(array_compact(array_except({', '.join(bigrams)})))"
    hamming_distance = "size(array_remove(zip_with(a, b, (p, q) -> p <=> q), true))"
    n_code_points = (
        f"size(array_distinct(transform(words, word -> {_word_code_point('word')})))"
    )
    is_collision_free = (
        f"exists(array(array_union(a, b)), words -> size(words) = {n_code_points})"
    )
    is_similar = f"""CASE WHEN distance IS NOT NULL AND {is_collision_free} THEN true
                          WHEN size(array_except(a, b)) > allowed THEN false
                          WHEN {hamming_distance} <= allowed THEN true
                          WHEN {_greedy_edits()} <= allowed THEN true
                          WHEN {n_missing_bigrams} > 2 * allowed THEN false
                          ELSE levenshtein({encode_words("a")}, {encode_words("b")}, allowed) >= 0 END"""
    words_expr = (
        "inline(array(struct(split(line, ' '), split(other_line, ' ')))) AS (a, b)"
    )
    return (
        _prefilter_by_edit_distance(pairs, settings)
        .selectExpr("*", words_expr)
        .selectExpr(
            "*", f"{settings.allowed_edits('greatest(size(a), size(b))')} AS allowed"
        )
        .filter(is_similar)
        .select(pairs.drop("line", "letters", "other_line", "other_letters").columns)
    )


def _greedy_edits() -> str:
    """Return a SQL expression for an upper bound on the edit distance of word arrays ``a`` and ``b``.

    The arrays are aligned greedily. On a mismatch, a short lookahead finds a shift to realign them.
    """

    def advance(delta_a: int, delta_b: int, edits: int = 1) -> str:
        return f"struct(at.i + {delta_a} AS i, at.j + {delta_b} AS j, at.edits + {edits} AS edits)"

    lookahead = " ".join(
        f"WHEN get(a, at.i + {i}) = get(b, at.j + {j}) THEN {advance(int(i >= j), int(j >= i))}"
        for i, j in [(1, 1), (1, 0), (0, 1), (2, 2), (2, 1), (1, 2), (2, 0), (0, 2)]
    )
    return f"""aggregate(
        sequence(1, size(a) + allowed),
        struct(0 AS i, 0 AS j, 0 AS edits),
        (at, _) -> CASE WHEN at.i = size(a) OR at.j = size(b) THEN at
                        WHEN a[at.i] = b[at.j] THEN {advance(1, 1, 0)} {lookahead} ELSE {advance(1, 1)} END,
        at -> at.edits + greatest(size(a) - at.i, size(b) - at.j))"""

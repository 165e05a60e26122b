"""Exact deduplication of long substrings across a corpus, using suffix sorting.

The column-wise BWT construction in :mod:`understudy.llm.bwt` works best on many short strings, so
texts are first split into *segments*. Each window of the target length has an *anchor* (minimizer),
the minimum hash of the shorter n-grams it contains, and a segment is a run of windows with the same
anchor. Identical windows share an anchor, so each anchor's segments can be sorted independently
without missing a duplicate. Anchors that occur once are skipped, and byte-identical segments are
marked as duplicates directly and sorted only once. Hashes only group candidates; a hash match alone
never removes a byte.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from understudy.errors import SettingsError
from understudy.functions.sql import aggregate, union_all, with_columns
from understudy.llm import bwt
from understudy.llm.arrays import Ragged, RollingHash, ranges, runs
from understudy.llm.documents import DOC_KEY, DOC_KEY_EXPRS, TEXT_BYTES
from understudy.llm.stages import materialize
from understudy.llm.tasks import Columns, arrow_schema, to_record_batch, map_texts
from understudy.session import shuffle_partitions
from understudy.sources.scratch import scratch_folder

# Characters per BWT collection. Each step reads and writes a file of up to two bytes per character.
COLLECTION_CHARACTERS = 1 << 23
# Segments overlap heavily, so their bytes are shuffled in several passes to limit disk usage.
ANCHORS_PER_TURN, MAX_TURNS = 100_000, 3

# Alphabet layout: the byte values, then the digits that encode anchor ids, then the padding symbol.
_NAME_DIGITS, _NAME_DIGIT_BITS = 8, 3
_PADDING_SYMBOL = 256 + (1 << _NAME_DIGIT_BITS)
_ALPHABET_SIZE = _PADDING_SYMBOL + 1

# A run is ``windows`` windows at consecutive byte offsets in a document, beginning at ``start``.
_RUN_COLUMNS = [*DOC_KEY, "start", "windows"]
_RUN_SCHEMA = "doc long, text_hash long, start int, windows int"
_SEGMENT_SCHEMA = (
    "anchor long, weight int, doc long, text_hash long, base int, text binary"
)


class _CompactedSegments(NamedTuple):
    """Strings to suffix-sort, with the source document key and ``start`` offset of each."""

    strings: Ragged
    origins: pa.RecordBatch


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 200, max_segments: int = 1_000
) -> DataFrame:
    """Remove every byte covered by a ``length``-byte substring that occurs more than once.

    All occurrences are removed, including those within one document; matches never cross document
    boundaries. Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (removed byte
    ranges, end-exclusive), ``kept`` (remaining bytes) and ``text`` (``kept`` decoded as a string,
    with U+FFFD where a character was split).

    Null texts are treated as empty, duplicate rows match each other, null ids are preserved, and
    other columns are ignored. An anchor with more than ``max_segments`` distinct segments is split
    by re-segmenting with longer n-grams; this affects the work per task, never the result. Texts
    of any length are processed whole, so a task holds a few numbers in memory per byte of text.
    """
    if length < 1 or max_segments < 1:
        raise SettingsError("length and max_segments must be positive")
    keyed_df = docs.selectExpr(
        "bigint(doc_id) AS doc_id", *DOC_KEY_EXPRS, f"{TEXT_BYTES} AS text"
    )
    strings_df = keyed_df.filter(f"length(text) >= {length}").selectExpr(
        *DOC_KEY, "0 AS base", "text"
    )
    run_dfs = []
    for gram in sorted({length - length // 2, length - length // 10, length}):
        duplicates_df, segments_df = _find_shared_segments(strings_df, length, gram)
        is_skewed = f"variety > {max_segments} AND {gram} < {length}"
        run_dfs += [
            duplicates_df,
            _find_runs_by_suffix_sort(
                segments_df.filter(f"NOT ({is_skewed})"), length, gram
            ),
        ]
        strings_df = segments_df.filter(is_skewed).select(*DOC_KEY, "base", "text")
        if strings_df.isEmpty():
            break

    doc_runs_df = aggregate(
        union_all(run_dfs), DOC_KEY, "collect_set(struct(start, windows)) AS runs"
    )
    cleaned_df = map_texts(
        keyed_df.join(materialize(doc_runs_df).rows, DOC_KEY, "left").select(
            "doc_id", "text", "runs"
        ),
        partial(_remove_spans, length=length),
        "doc_id long, n_bytes long, spans array<struct<start: int, end: int>>, kept binary",
    )
    return cleaned_df.selectExpr("*", "make_valid_utf8(string(kept)) AS text")


def _find_shared_segments(
    strings_df: DataFrame, length: int, gram: int
) -> tuple[DataFrame, DataFrame]:
    """Return the runs of exact-duplicate segments and the segments that still need sorting.

    Only anchors are shuffled until the repeated ones are known. ``base`` is a string's offset in
    its document, and ``variety`` is the number of distinct segments per anchor. A segment that
    contains its anchor more than once may have an internal duplicate, so it counts as two.
    """
    bounds_df = map_texts(
        strings_df,
        partial(_split_into_segments, length=length, gram=gram),
        f"anchor long, weight int, base int, {_RUN_SCHEMA}",
    )
    shared_anchors = materialize(
        aggregate(bounds_df, ["anchor"], "sum(weight) AS n")
        .filter("n > 1")
        .select("anchor")
    )
    # The shared anchors grow with the corpus, so force a sort-merge join instead of a broadcast.
    matched_df = bounds_df.join(
        shared_anchors.rows.hint("merge"), "anchor", "left_semi"
    )
    join_keys = [*DOC_KEY, "base"]
    runs_expr = "collect_set(struct(anchor, weight, start, windows)) AS runs"
    candidates = materialize(aggregate(matched_df, join_keys, runs_expr))
    sources_df = strings_df.join(
        candidates.keys(join_keys), join_keys, "left_semi"
    ).join(candidates.rows, join_keys)
    sources_df = materialize(sources_df, dense=True).rows
    num_passes = min(shared_anchors.count // ANCHORS_PER_TURN + 1, MAX_TURNS)

    def deduplicate_segments(pass_index: int) -> DataFrame:
        pass_runs_expr = (
            f"filter(runs, run -> pmod(run.anchor, {num_passes}) = {pass_index})"
        )
        extract = partial(_extract_segments, length=length)
        segments_df = map_texts(
            with_columns(sources_df, runs=pass_runs_expr), extract, _SEGMENT_SCHEMA
        )
        # Identical segments are all removed in full, so any of them can be the representative.
        location_exprs = (f"first({name}) AS {name}" for name in join_keys)
        dedup_keys = ["anchor", "weight", "text"]
        return materialize(
            aggregate(segments_df, dedup_keys, "count(*) AS copies", *location_exprs),
            dense=True,
        ).rows

    distinct_df = union_all(map(deduplicate_segments, range(num_passes)))
    singletons_df = distinct_df.filter("copies = 1").selectExpr(
        *DOC_KEY, "base AS start"
    )
    duplicates_df = candidates.rows.selectExpr(*DOC_KEY, "inline(runs)").join(
        singletons_df, [*DOC_KEY, "start"], "left_anti"
    )
    anchors_to_sort = materialize(
        aggregate(distinct_df, ["anchor"], "sum(weight) AS variety").filter(
            "variety > 1"
        )
    )
    return duplicates_df.select(*_RUN_COLUMNS), distinct_df.join(
        anchors_to_sort.lookup, "anchor"
    )


def _split_into_segments(batch: pa.RecordBatch, length: int, gram: int) -> Columns:
    texts = Ragged.of(batch["text"])
    ngrams_per_window = length - gram + 1
    ngram_hashes = _hash_ngrams(texts, gram)
    anchors = _sliding_minima(ngram_hashes, ngrams_per_window)

    start_limits = texts.offsets[1:] - length + 1
    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[texts.offsets[:-1]] = is_boundary[start_limits] = True
    bounds = np.flatnonzero(is_boundary)
    rows = np.searchsorted(texts.offsets, bounds[:-1], "right") - 1
    is_valid = bounds[:-1] < start_limits[rows]
    rows, starts, ends = rows[is_valid], bounds[:-1][is_valid], bounds[1:][is_valid]

    # Split runs longer than ngrams_per_window, which only occur in periodic text.
    num_splits = -(-(ends - starts) // ngrams_per_window)
    starts = np.repeat(starts, num_splits) + ngrams_per_window * ranges(
        np.zeros_like(num_splits), num_splits
    )
    rows = np.repeat(rows, num_splits)
    window_counts = np.minimum(np.repeat(ends, num_splits) - starts, ngrams_per_window)

    anchor_positions = np.flatnonzero(ngram_hashes[: len(anchors)] == anchors)
    has_repeated_anchor = np.searchsorted(
        anchor_positions, starts + window_counts - 1
    ) > np.searchsorted(anchor_positions, starts)

    base_offsets = batch["base"].to_numpy()[rows]
    return {name: batch[name].take(rows) for name in DOC_KEY} | {
        "anchor": anchors[starts].view(np.int64),
        "weight": 1 + has_repeated_anchor,
        "base": base_offsets,
        "start": starts - texts.offsets[rows] + base_offsets,
        "windows": window_counts,
    }


def _hash_ngrams(texts: Ragged, gram: int) -> np.ndarray:
    return RollingHash(texts.values).of(slice(None, -gram), slice(gram, None))


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _extract_segments(batch: pa.RecordBatch, length: int) -> Columns:
    texts = Ragged.of(batch["text"])
    rows, run_fields = _flatten(batch["runs"])
    starts = texts.offsets[rows] + run_fields["start"] - batch["base"].to_numpy()[rows]
    sizes = run_fields["windows"] + length - 1
    return {name: batch[name].take(rows) for name in DOC_KEY} | {
        "anchor": run_fields["anchor"],
        "weight": run_fields["weight"],
        "base": run_fields["start"],
        "text": Ragged.from_sizes(
            texts.values[ranges(starts, sizes)], sizes
        ).as_binary(),
    }


def _find_runs_by_suffix_sort(
    segments_df: DataFrame, length: int, gram: int
) -> DataFrame:
    """Find runs of windows whose suffix shares ``length`` bytes with an adjacent sorted suffix."""
    spark = segments_df.sparkSession
    scratch_dir = scratch_folder(spark, "suffixes")
    schema = arrow_schema(_RUN_SCHEMA)
    window_size = length - gram + _count_anchor_id_digits(length, gram)

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for strings, origins in _iter_compacted_segments(batches, length, gram):
            starts, ends = runs(
                _mark_duplicate_windows(strings, window_size, scratch_dir),
                strings.offsets,
            )
            rows, offset_deltas = (
                starts.owners,
                origins["start"].to_numpy() - strings.offsets[:-1],
            )
            columns = {name: origins[name].take(rows) for name in DOC_KEY}
            columns |= {
                "start": starts.values + offset_deltas[rows],
                "windows": ends - starts.values,
            }
            yield to_record_batch(columns, schema)

    partitioned_df = segments_df.repartition(shuffle_partitions(spark), "anchor")
    return partitioned_df.sortWithinPartitions("anchor").mapInArrow(
        find_runs, _RUN_SCHEMA
    )


def _mark_duplicate_windows(
    strings: Ragged, window_size: int, folder: str
) -> np.ndarray:
    """Return a mask of the character positions at which a duplicated window starts.

    The BWT packs two characters into each symbol, which halves both its row and step counts. A
    window is then a sequence of whole symbols plus one unpaired leading or trailing character.
    """
    characters = strings.values
    symbols = characters[::2].astype(np.int32) * _ALPHABET_SIZE + characters[1::2]
    prefix_classes = bwt.compute_prefix_classes(
        Ragged(symbols, strings.offsets // 2), window_size // 2, folder
    )
    content_starts = strings.offsets[:-1] + (
        characters[strings.offsets[:-1]] == _PADDING_SYMBOL
    )
    content_ends = strings.offsets[1:] - (
        characters[strings.offsets[1:] - 1] == _PADDING_SYMBOL
    )
    starts = ranges(content_starts, content_ends - content_starts - window_size + 1)
    unpaired_chars = np.where(
        starts % 2,
        _ALPHABET_SIZE + characters[starts],
        characters[starts + window_size - 1],
    )
    window_keys = (
        prefix_classes[(starts + 1) // 2].astype(np.int64) * 2 * _ALPHABET_SIZE
        + unpaired_chars
    )
    _, inverse, counts = np.unique(window_keys, return_inverse=True, return_counts=True)
    is_duplicate = np.zeros(len(characters), bool)
    is_duplicate[starts] = counts[inverse] > 1
    return is_duplicate


def _count_anchor_id_digits(length: int, gram: int) -> int:
    """Return the number of anchor id digits that gives a compacted window an odd length."""
    return _NAME_DIGITS + (length - gram + _NAME_DIGITS + 1) % 2


def _iter_compacted_segments(
    batches: Iterator[pa.RecordBatch], length: int, gram: int
) -> Iterator[_CompactedSegments]:
    """Compact anchor-sorted segments and yield them in collections that never split an anchor."""
    buffer: list[_CompactedSegments] = []

    def flush_buffer() -> _CompactedSegments:
        symbols = np.concatenate([chunk.strings.values for chunk in buffer])
        sizes = np.concatenate([chunk.strings.sizes for chunk in buffer])
        origins = pa.concat_batches([chunk.origins for chunk in buffer])
        buffer.clear()
        return _CompactedSegments(Ragged.from_sizes(symbols, sizes), origins)

    for segments in _rebatch_by_anchor(batches):
        first_anchor_id = sum(len(chunk.strings) for chunk in buffer)
        buffer.append(_compact_segments(segments, length, gram, first_anchor_id))
        if sum(len(chunk.strings.values) for chunk in buffer) >= COLLECTION_CHARACTERS:
            yield flush_buffer()
    if buffer:
        yield flush_buffer()


def _compact_segments(
    segments: pa.RecordBatch, length: int, gram: int, first_anchor_id: int
) -> _CompactedSegments:
    """Replace each anchor n-gram with a short id, as BWT construction is quadratic in string length.

    Every window contains its whole anchor n-gram, and ids use symbols outside the byte range, so
    compacted windows are equal if and only if the originals are. Each occurrence of the n-gram in
    a segment produces one string, padded so that the start of the id and the end of the string
    align with character-pair boundaries.
    """
    texts = Ragged.of(segments["text"])
    anchors = segments["anchor"].to_numpy()
    ngram_hashes = _hash_ngrams(texts, gram).view(np.int64)
    byte_rows = texts.owners
    positions = np.flatnonzero(ngram_hashes == anchors[byte_rows[: len(ngram_hashes)]])
    rows = byte_rows[positions]
    # Assign each window to the first anchor occurrence it contains.
    after_previous = np.append(0, positions[:-1] + 1)
    min_starts = np.maximum.reduce(
        [positions + gram - length, after_previous, texts.offsets[rows]]
    )
    max_starts = np.minimum(positions, texts.offsets[rows + 1] - length)
    positions, rows, min_starts, max_starts = (
        arr[min_starts <= max_starts]
        for arr in (positions, rows, min_starts, max_starts)
    )

    ngram_bytes = np.lib.stride_tricks.sliding_window_view(texts.values, gram)[
        positions
    ]
    _, local_ids = np.unique(ngram_bytes.view(f"V{gram}").ravel(), return_inverse=True)
    id_width = _count_anchor_id_digits(length, gram)
    digits = (first_anchor_id + local_ids[:, None]) >> _NAME_DIGIT_BITS * np.arange(
        id_width
    )
    extra_symbols = np.append(_PADDING_SYMBOL, 256 + digits % (1 << _NAME_DIGIT_BITS))
    characters = np.append(texts.values, extra_symbols.astype(np.uint16))

    prefix_sizes = positions - min_starts
    suffix_sizes = max_starts + length - positions - gram
    padding_offsets = np.full(len(rows), len(byte_rows))
    id_offsets = len(byte_rows) + 1 + id_width * np.arange(len(rows))
    starts = np.column_stack(
        [padding_offsets, min_starts, id_offsets, positions + gram, padding_offsets]
    )
    sizes = np.column_stack(
        [
            prefix_sizes % 2,
            prefix_sizes,
            np.full(len(rows), id_width),
            suffix_sizes,
            (id_width + suffix_sizes) % 2,
        ]
    )
    strings = Ragged.from_sizes(
        characters[ranges(starts.ravel(), sizes.ravel())], sizes.sum(1)
    )
    source_starts = pa.array(
        segments["base"].to_numpy()[rows]
        + min_starts
        - texts.offsets[rows]
        - prefix_sizes % 2
    )
    return _CompactedSegments(
        strings,
        segments.select(DOC_KEY).take(rows).append_column("start", source_starts),
    )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch anchor-sorted segments so that no anchor spans two batches."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        anchors = buffer["anchor"].to_numpy()
        if split_index := int(np.searchsorted(anchors, anchors[-1])):
            yield buffer[:split_index]
            buffer = buffer[split_index:]
    if buffer:
        yield buffer


def _remove_spans(batch: pa.RecordBatch, length: int) -> Columns:
    texts = Ragged.of(batch["text"])
    rows, run_fields = _flatten(batch["runs"])
    run_starts = texts.offsets[rows] + run_fields["start"]
    coverage_deltas = np.zeros(len(texts.values) + 1, np.int32)
    np.add.at(coverage_deltas, run_starts, 1)
    np.add.at(coverage_deltas, run_starts + run_fields["windows"] + length - 1, -1)
    is_removed = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0

    starts, ends = runs(is_removed, texts.offsets)
    doc_offsets = texts.offsets[starts.owners]
    spans = pa.StructArray.from_arrays(
        [starts.values - doc_offsets, ends - doc_offsets], ["start", "end"]
    )
    kept_sizes = texts.sizes - starts.sums(ends - starts.values)
    return {
        "doc_id": batch["doc_id"],
        "n_bytes": texts.sizes,
        "spans": Ragged(spans, starts.offsets).as_lists(),
        "kept": Ragged.from_sizes(texts.values[~is_removed], kept_sizes).as_binary(),
    }


def _flatten(list_array: pa.Array) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten lists of structs into each struct's parent row index and one array per field."""
    structs = list_array.flatten()
    rows = np.repeat(
        np.arange(len(list_array)), list_array.value_lengths().fill_null(0).to_numpy()
    )
    return rows, {
        field.name: structs.field(field.name).to_numpy() for field in structs.type
    }

"""Multi-string Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array.

Implements the column-wise construction of Bauer, Cox and Rosone (2013), with the LCP update of Cox,
Garofalo, Rosone and Sciortino (2016). There is one row per suffix, in sorted order. Each row stores
the symbol preceding the suffix and its LCP with the previous row. Each step inserts the suffixes
that start in one column, from the last column to the first, so short strings only take part in the
final steps and add little cost.

Rows are stored in a file that is only read and written sequentially, in chunks. Each step makes a
single pass, ranking symbols for the next step as it writes the new rows.
"""

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from understudy.llm.arrays import Ragged
from understudy.sources.folders import resolve_filesystem

CHUNK_ROWS = 1 << 17

_END_MARKER = 0


@dataclass(frozen=True)
class Transform:
    """A BWT and its LCP array. ``symbols`` are 1-based alphabet ranks; 0 precedes each string."""

    symbols: np.ndarray
    common_prefixes: np.ndarray

    def suffix_rows(self, strings: Ragged) -> np.ndarray:
        """Return the inverse suffix array, which maps each position to the row of its suffix."""
        lf_mapping = np.empty(len(self.symbols), np.int32)
        symbol_order = np.argsort(self.symbols, kind="stable")
        lf_mapping[symbol_order] = np.arange(len(self.symbols), dtype=np.int32)
        inverse_suffix_array = np.empty(len(strings.values), np.int32)
        rows = np.arange(len(strings))
        positions = strings.offsets[1:]
        while len(rows):
            is_active = self.symbols[rows] != _END_MARKER
            rows = lf_mapping[rows[is_active]]
            positions = positions[is_active] - 1
            inverse_suffix_array[positions] = rows
        return inverse_suffix_array


def compute_prefix_classes(strings: Ragged, length: int, tmp_dir: str) -> np.ndarray:
    """Assign each position a class ID, shared by suffixes whose first ``length`` symbols match."""
    transform = build(strings, length, tmp_dir)
    classes = np.cumsum(transform.common_prefixes < length, dtype=np.int32)
    return classes[transform.suffix_rows(strings)]


def build(
    strings: Ragged, longest: int, tmp_dir: str, chunk_rows: int = CHUNK_ROWS
) -> Transform:
    """Build the BWT of one or more strings, with LCP values capped at ``longest``."""
    is_used = np.zeros(int(strings.values.max(initial=0)) + 1, bool)
    is_used[strings.values] = True
    layout = _RowLayout(int(is_used.sum()) + 1, longest)
    sizes = strings.sizes
    codes = np.cumsum(is_used, dtype=layout.row_type)

    def get_preceding_symbols(string_ids: np.ndarray, column: int) -> np.ndarray:
        """Return the symbol before ``column`` in each of the given strings."""
        if column == 0:
            return np.full(len(string_ids), _END_MARKER, codes.dtype)
        return codes[strings.values[strings.offsets[string_ids] + column - 1]]

    active_ids = np.zeros(0, np.int64)
    update = _RankScanner(layout).update(len(strings))
    with _RowFile(tmp_dir, layout.row_type) as file:
        # Start with the empty suffixes. Each symbol is set when its string becomes active.
        file.replace([np.zeros(len(strings), layout.row_type)])
        for column in range(sizes.max(), -1, -1):
            added = np.flatnonzero(sizes == column)
            new_rows, active_ids = np.append(added, update.new_rows), np.append(
                added, active_ids
            )
            symbols, scanner = get_preceding_symbols(active_ids, column), _RankScanner(
                layout
            )
            chunks = _apply_update(file.read(), layout, update, new_rows, symbols)
            chunks = _rechunk(chunks, min(chunk_rows, layout.place_mask))
            file.replace(scanner.watch(chunks, new_rows))
            active_ids = active_ids[
                np.argsort(symbols.astype(layout.symbol_type), kind="stable")
            ]
            update = scanner.update(len(strings))
        rows = np.concatenate(list(file.read()))
    symbols = (rows >> layout.prefix_bits).astype(layout.symbol_type)
    return Transform(symbols, (rows & layout.prefix_mask).astype(layout.prefix_type))


class _RowLayout:
    """Bit layout of a packed row: the symbol in the high bits and the LCP in the low bits.

    Ranking uses 32-bit sort keys, with the symbol in the high bits and its position within the
    chunk in the low bits.
    """

    def __init__(self, alphabet_size: int, longest: int) -> None:
        self.alphabet = alphabet_size
        self.longest = longest
        self.prefix_bits = longest.bit_length()
        self.prefix_mask = (1 << self.prefix_bits) - 1
        self.row_type = np.min_scalar_type((alphabet_size << self.prefix_bits) - 1)
        self.symbol_type = np.min_scalar_type(alphabet_size)
        self.prefix_type = np.min_scalar_type(longest)
        self.place_bits = 32 - alphabet_size.bit_length()
        self.place_mask = (1 << self.place_bits) - 1


@dataclass(frozen=True)
class _Update:
    """One step's changes: insert at ``new_rows`` and set the LCPs at ``places`` to ``prefixes``."""

    new_rows: np.ndarray
    places: np.ndarray
    prefixes: np.ndarray


class _RankScanner:
    """Computes the next step's update while streaming the current step's rows.

    The k-th row with symbol ``c`` maps to the k-th suffix starting with ``c`` (LF mapping). The LCP
    of that suffix is one more than the minimum LCP since the previous occurrence of ``c``.
    """

    def __init__(self, layout: _RowLayout) -> None:
        self._layout = layout
        self._letters = (
            np.arange(layout.alphabet + 1, dtype=np.uint32) << layout.place_bits
        )
        self._seen = np.zeros(layout.alphabet, np.int64)
        self._least_since = np.full(layout.alphabet, -1)
        self._found = [
            tuple(np.zeros(0, dtype) for dtype in (np.uint8, np.int64, np.int64, bool))
        ]

    def watch(
        self, chunks: Iterable[np.ndarray], new_rows: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the chunks unchanged while ranking the symbols at ``new_rows``."""
        offset = 0
        for rows in chunks:
            low, high = np.searchsorted(new_rows, [offset, offset + len(rows)])
            self._count(rows, new_rows[low:high] - offset)
            offset += len(rows)
            yield rows

    def update(self, n_strings: int) -> _Update:
        symbol, rank, min_lcp, is_new = map(np.concatenate, zip(*self._found))
        bucket_sizes = np.append(n_strings, self._seen[1:])
        order = np.argsort(symbol, kind="stable")
        positions = ((np.cumsum(bucket_sizes) - bucket_sizes)[symbol] + rank)[order]
        lcp = np.minimum(min_lcp + 1, self._layout.longest)[order]
        return _Update(positions[is_new[order]], positions, lcp)

    def _count(self, rows: np.ndarray, new_rows: np.ndarray) -> None:
        layout, size = self._layout, len(rows)
        keys = np.left_shift(
            rows >> layout.prefix_bits, layout.place_bits, dtype=np.uint32
        )
        keys |= np.arange(size, dtype=np.uint32)
        new_keys = np.sort(keys[new_rows])
        keys.sort()
        bounds = np.searchsorted(keys, self._letters)
        new_idx = np.searchsorted(keys, new_keys)
        counts = bounds[1:] - bounds[:-1]
        present = np.flatnonzero(counts)

        # Include each new row's successor with the same symbol, which may be in a later chunk.
        # The low bit is a tie-breaker: a row that is both new and a successor is kept as new.
        successor_idx = np.append(new_idx + 1, bounds[present])
        tagged_idx = np.sort(
            np.concatenate([2 * new_idx, 2 * successor_idx + 1], dtype=np.int32)
        )
        idx = tagged_idx >> 1
        is_successor = tagged_idx & 1
        keep_mask = (
            np.append(True, idx[1:] != idx[:-1]) & (idx >= bounds[1]) & (idx < size)
        )
        idx = idx[keep_mask].astype(np.int64)
        is_new = is_successor[keep_mask] == 0
        symbol = (keys[idx] >> layout.place_bits).astype(layout.symbol_type)
        rank = idx - bounds[symbol]
        is_first = rank == 0

        lcp = np.full(size + 2, layout.longest, layout.prefix_type)
        lcp[:size] = rows
        lcp &= layout.prefix_mask
        range_starts = np.where(is_first, 0, (keys[idx - 1] & layout.place_mask) + 1)
        tail_starts = (keys[bounds[present + 1] - 1] & layout.place_mask) + 1
        ends = np.append(
            (keys[idx] & layout.place_mask) + 1, np.full(len(present), size + 1)
        )
        minima = _range_minima(lcp, np.append(range_starts, tail_starts), ends)
        min_lcp = minima[: len(idx)]
        min_lcp[is_first] = np.minimum(
            min_lcp[is_first], self._least_since[symbol[is_first]]
        )
        self._found.append((symbol, self._seen[symbol] + rank, min_lcp, is_new))

        self._least_since = np.minimum(self._least_since, lcp.min())
        self._least_since[present] = minima[len(idx) :]
        self._seen += counts


def _apply_update(
    chunks: Iterable[np.ndarray],
    layout: _RowLayout,
    update: _Update,
    symbol_rows: np.ndarray,
    symbols: np.ndarray,
) -> Iterator[np.ndarray]:
    """Yield chunks with the update's rows and LCPs applied and ``symbols`` at ``symbol_rows``."""
    insertion_points = update.new_rows - np.arange(len(update.new_rows))
    n_read = n_written = 0
    for chunk in chunks:
        low, high = np.searchsorted(
            insertion_points, [n_read, n_read + len(chunk)], "right"
        )
        is_existing = np.ones(len(chunk) + high - low, bool)
        is_existing[update.new_rows[low:high] - n_written] = False
        rows = np.zeros(len(is_existing), chunk.dtype)
        rows[is_existing] = chunk

        span = [n_written, n_written + len(rows)]
        low, high = np.searchsorted(update.places, span)
        idx = update.places[low:high] - n_written
        rows[idx] = (
            rows[idx] - (rows[idx] & layout.prefix_mask) + update.prefixes[low:high]
        )
        low, high = np.searchsorted(symbol_rows, span)
        rows[symbol_rows[low:high] - n_written] |= (
            symbols[low:high] << layout.prefix_bits
        )
        n_read = n_read + len(chunk)
        n_written = n_written + len(rows)
        yield rows


def _rechunk(chunks: Iterable[np.ndarray], chunk_rows: int) -> Iterator[np.ndarray]:
    for rows in chunks:
        yield from np.array_split(rows, -(-len(rows) // chunk_rows))


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    # Sort by descending start, or reduceat would also scan from each end to the next start.
    order = np.argsort(starts)[::-1]
    bounds = np.column_stack([starts[order], ends[order]]).ravel()
    minima = np.empty(len(starts), np.int64)
    minima[order] = np.minimum.reduceat(values, bounds)[::2]
    return minima


class _RowFile:
    """Stores the current step's rows in a temporary directory unique to this task attempt."""

    def __init__(self, parent_dir: str, row_type: np.dtype) -> None:
        self._store, path = resolve_filesystem(parent_dir)
        self._folder = f"{path}/{uuid.uuid4().hex}"
        self._row_type = row_type
        self._step = 0
        self._chunk_bytes: list[int] = []

    def __enter__(self) -> "_RowFile":
        self._store.create_dir(self._folder)
        return self

    def __exit__(self, *error: object) -> None:
        self._store.delete_dir(self._folder)

    def read(self) -> Iterator[np.ndarray]:
        with self._store.open_input_stream(self._path(self._step)) as source:
            for size in self._chunk_bytes:
                yield np.frombuffer(source.read(size), self._row_type)

    def replace(self, chunks: Iterable[np.ndarray]) -> None:
        """Write the next step's file. ``chunks`` may still be streaming from the current file."""
        with self._store.open_output_stream(self._path(self._step + 1)) as sink:
            chunk_bytes = [sink.write(rows) for rows in chunks]
        if self._step:
            self._store.delete_file(self._path(self._step))
        self._step, self._chunk_bytes = self._step + 1, chunk_bytes

    def _path(self, step: int) -> str:
        return f"{self._folder}/step-{step}"

"""Many short sequences in one flat array, and hashes of their byte ranges, for use in tasks."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

# An odd multiplier, so that it has an inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_POWER_TABLE_SIZE = 1024


@dataclass(frozen=True)
class Ragged:
    """Sequence ``i`` is ``values[offsets[i] : offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """The bytes of a binary column or the numbers of a list column, neither with nulls."""
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        if pa.types.is_nested(column.type):
            return cls.from_sizes(
                column.flatten().to_numpy(), column.value_lengths().to_numpy()
            )
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    @classmethod
    def from_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> Self:
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """For each value, the sequence that holds it."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def take(self, rows: np.ndarray) -> Self:
        starts = self.offsets[rows]
        sizes = self.offsets[rows + 1] - starts
        return self.from_sizes(self.values[ranges(starts, sizes)], sizes)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum over each sequence of ``values``, which run parallel to its own."""
        totals = np.zeros(len(self), np.result_type(values, np.int64))
        filled = self.sizes > 0
        totals[filled] = np.add.reduceat(
            values, self.offsets[:-1][filled], dtype=totals.dtype
        )
        return totals

    def as_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def as_binary(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges ``[start, start + size)``, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(
        starts - (ends - sizes), sizes
    )


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[Ragged, np.ndarray]:
    """The maximal runs of true values within each sequence: their starts, and their ends."""
    joined = np.zeros(len(inside) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[offsets] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    ends = np.flatnonzero(inside & ~joined[1:]) + 1
    return Ragged(starts, np.searchsorted(starts, offsets)), ends


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Which bytes lie in a range of ASCII characters."""
    return (data >= ord(first)) & (data <= ord(last))


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | between(data, "\t", "\r")


def ascii_lower(data: np.ndarray) -> np.ndarray:
    return data + between(data, "A", "Z") * np.uint8(ord("a") - ord("A"))


def mix64(hashes: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a bijection in which every bit depends on every other."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


class RollingHash:
    """64-bit polynomial hashes of any ranges of one byte array, each in constant time."""

    def __init__(self, data: np.ndarray) -> None:
        terms = _powers(_HASH_BASE, len(data))
        terms *= data + np.uint16(1)
        self._prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(terms, out=self._prefixes[1:])
        self._shifts = _powers(pow(_HASH_BASE, -1, 1 << 64), len(data) + 1)

    def of(self, starts: np.ndarray | slice, ends: np.ndarray | slice) -> np.ndarray:
        return (self._prefixes[ends] - self._prefixes[starts]) * self._shifts[starts]


def _powers(base: int, count: int) -> np.ndarray:
    """A geometric sequence modulo 2**64, as the outer product of two short ones."""
    fine = np.cumprod(np.full(_POWER_TABLE_SIZE, base, np.uint64)) * np.uint64(
        _HASH_BASE
    )
    stride = pow(base, _POWER_TABLE_SIZE, 1 << 64)
    coarse = np.cumprod(np.full(count // _POWER_TABLE_SIZE + 1, stride, np.uint64))
    return np.multiply.outer(coarse, fine).ravel()[:count]

"""Exact Jaccard similarity join within one tile, using relations between sets to skip work.

Implements two techniques from Wang, Qin, Lin, Zhang and Chang (2017). *Index-level skipping*
groups each inverted list into blocks by set size, sorted by the token's position in the set, so a
block scan stops at the first entry that fails the position filter. *Answer-level skipping* fully
verifies one pivot in a family of highly similar sets, then computes the results for the others
incrementally from the few tokens in which they differ from the pivot.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from understudy.llm.arrays import Ragged, ranges

# Maximum symmetric difference between a set and its family's pivot, as a fraction of the set's size.
FAMILY_DIFFERENCE = 0.5


@dataclass(frozen=True)
class JaccardThreshold:
    """Size, prefix and overlap bounds for a Jaccard threshold, in integer arithmetic."""

    share: Fraction

    def least_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a matching set, which is also the minimum overlap."""
        return -(-size * self.share.numerator // self.share.denominator)

    def prefix(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix length within which matching sets must share a token."""
        return size - self.least_partner(size) + 1

    def overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap required for sets of the given sizes to match."""
        numerator, denominator = self.share.as_integer_ratio()
        return -(-(size + other_size) * numerator // (numerator + denominator))


class BlockIndex:
    """Inverted index of set prefixes, grouped into blocks by set size and sorted by position."""

    def __init__(self, sets: Ragged, threshold: JaccardThreshold) -> None:
        self._threshold = threshold
        tokens, set_ids, sizes, positions = _prefix_entries(sets, threshold)
        order = np.lexsort((positions, sizes, tokens))
        tokens = tokens[order]
        sizes = sizes[order]
        self._owners = set_ids[order]
        is_block_start = (np.diff(tokens, prepend=-1) != 0) | (
            np.diff(sizes, prepend=-1) != 0
        )
        self._starts = np.flatnonzero(is_block_start)
        self._tokens = tokens[is_block_start]
        self._sizes = sizes[is_block_start]
        self._stride = sizes.max() + 1
        self._block_positions = (
            np.cumsum(is_block_start) - 1
        ) * self._stride + positions[order]

    def candidates(self, family: Ragged) -> np.ndarray:
        """Return ids of indexed sets that may match any set in a family, probing each list once."""
        tokens, _, sizes, positions = _prefix_entries(family, self._threshold)
        tokens, token_indices = np.unique(tokens, return_inverse=True)
        max_remaining = np.zeros(len(tokens), np.int64)
        np.maximum.at(max_remaining, token_indices, sizes - positions)

        first_blocks = np.searchsorted(self._tokens, tokens)
        block_counts = np.searchsorted(self._tokens, tokens, "right") - first_blocks
        blocks = ranges(first_blocks, block_counts)
        min_overlap = self._threshold.overlap(sizes.min(), self._sizes[blocks])
        last_positions = self._sizes[blocks] - min_overlap
        can_match = (min_overlap <= np.repeat(max_remaining, block_counts)) & (
            last_positions >= 0
        )
        blocks = blocks[can_match]
        last_entries = blocks * self._stride + last_positions[can_match]
        starts = self._starts[blocks]
        ends = np.searchsorted(self._block_positions, last_entries, "right")
        return np.flatnonzero(np.bincount(self._owners[ranges(starts, ends - starts)]))


def skip_join(
    probes: Ragged, indexed: Ragged, threshold: JaccardThreshold
) -> np.ndarray:
    """Return the match matrix of probes by indexed sets. All sets must use the same token order."""
    vocabulary, token_ids = np.unique(
        np.append(probes.values, indexed.values), return_inverse=True
    )
    indexed = Ragged(token_ids[len(probes.values) :], indexed.offsets)
    probes = Ragged(token_ids[: len(probes.values)], probes.offsets)
    index = BlockIndex(indexed, threshold)
    sizes = indexed.sizes
    postings = Ragged.from_sizes(
        indexed.owners[np.argsort(indexed.values)],
        np.bincount(indexed.values, minlength=len(vocabulary)),
    )
    token_mask = np.zeros(len(vocabulary), bool)

    def is_in(tokens: np.ndarray, other_tokens: np.ndarray) -> np.ndarray:
        token_mask[other_tokens] = True
        found = token_mask[tokens]
        token_mask[other_tokens] = False
        return found

    def count_overlaps(tokens: np.ndarray) -> np.ndarray:
        return np.bincount(postings.take(tokens).values, minlength=len(indexed))

    def iter_families() -> Iterator[list[tuple[int, np.ndarray, np.ndarray]]]:
        """Yield families of ``(row, added, removed)`` diffs against the pivot, which comes first."""
        family, pivot = [], np.zeros(0, np.int64)
        # Similar sets tend to share their smallest token, so sorting by it groups them together.
        for row in np.argsort(np.minimum.reduceat(probes.values, probes.offsets[:-1])):
            probe = probes[row]
            added = probe[~is_in(probe, pivot)]
            removed = pivot[~is_in(pivot, probe)]
            if len(added) + len(removed) > FAMILY_DIFFERENCE * len(probe):
                if family:
                    yield family
                family = []
                pivot = probe
                added = probe[:0]
                removed = probe[:0]
            family.append((row, added, removed))
        yield family

    matches = np.zeros((len(probes), len(indexed)), bool)
    for family in iter_families():
        rows = np.array([row for row, _, _ in family])
        candidates = index.candidates(probes.take(rows))
        if not len(candidates):
            continue
        candidate_sets = indexed.take(candidates)
        pivot_overlaps = candidate_sets.sums(
            is_in(candidate_sets.values, probes[rows[0]])
        )
        for row, added, removed in family:
            overlaps = (
                pivot_overlaps
                + (count_overlaps(added) - count_overlaps(removed))[candidates]
            )
            min_overlap = threshold.overlap(len(probes[row]), sizes[candidates])
            matches[row, candidates] = overlaps >= min_overlap
    return matches


def _prefix_entries(
    sets: Ragged, threshold: JaccardThreshold
) -> tuple[np.ndarray, ...]:
    """Return the token, set id, set size and position of every prefix entry."""
    lengths = threshold.prefix(sets.sizes)
    set_ids = np.repeat(np.arange(len(sets)), lengths)
    positions = ranges(np.zeros_like(lengths), lengths)
    return (
        sets.values[sets.offsets[set_ids] + positions],
        set_ids,
        sets.sizes[set_ids],
        positions,
    )

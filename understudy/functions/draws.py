"""Deterministic random number expressions.

``rand()`` depends on how rows are partitioned, so a recomputed task or a resized cluster would
change the data. Each value here is instead a hash of a seed, a label and the row key.
"""

import hashlib
import json
from dataclasses import dataclass

from understudy.functions.sql import literal

DEFAULT_SEED = 42
SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class Draws:
    """Builds deterministic random SQL expressions for rows identified by ``key``.

    Two draws are equal if their scope, label and key all match, and independent otherwise.
    """

    scope: tuple[int | str, ...]
    key: tuple[str, ...]

    @classmethod
    def of(cls, seed: int, *key: str) -> "Draws":
        """Create a seeded generator for rows identified by the ``key`` expressions."""
        return cls((seed,), key)

    def within(self, *labels: int | str) -> "Draws":
        """Return an independent generator for the same rows, e.g. one per column."""
        return Draws(self.scope + labels, self.key)

    def keyed_by(self, *key: str) -> "Draws":
        """Return a generator with the same scope and different key expressions."""
        return Draws(self.scope, key)

    def salt(self, label: str) -> int:
        """Derive a 63-bit salt from the scope and label."""
        digest = hashlib.sha256(json.dumps([*self.scope, label]).encode()).digest()
        return int.from_bytes(digest[:8]) >> 1

    def bits(self, label: str) -> str:
        """Return SQL for a uniform 64-bit integer."""
        return f"xxhash64({literal(self.salt(label))}, {', '.join(self.key)})"

    def uniform(self, label: str) -> str:
        """Return SQL for a uniform double in the open interval (0, 1)."""
        return f"((shiftrightunsigned({self.bits(label)}, 12) + 0.5D) / {2**52}D)"

    def below(self, bound: int | str, label: str) -> str:
        """Return SQL for a uniform integer in ``[0, bound)``."""
        return f"pmod({self.bits(label)}, {bound})"

    def chance(self, probability: float, label: str) -> str:
        """Return a SQL predicate that is true with the given probability."""
        return f"({self.uniform(label)} < {literal(probability)})"

    def normal(self, label: str) -> str:
        """Return SQL for a standard normal double, using the Box-Muller transform."""
        radius = self.uniform(f"{label} radius")
        angle = self.uniform(f"{label} angle")
        return f"(sqrt(-2D * ln({radius})) * cos(2D * pi() * {angle}))"

    def pick(self, array: str, label: str) -> str:
        """Return SQL that samples one element uniformly from a non-empty array."""
        return f"get({array}, int({self.below(f'size({array})', label)}))"

    def second_of(self, day: str, label: str) -> str:
        """Return SQL for a uniformly sampled second within ``day``, as a ``timestamp_ntz``."""
        second = self.below(SECONDS_PER_DAY, label)
        return f"timestampadd(SECOND, {second}, cast({day} AS timestamp_ntz))"

"""Parent key pools and foreign key sampling.

A pool assigns its distinct keys to slots 0, 1, 2, ... in a seeded random order. Each child row
derives a slot from its row number and looks up the key with an equi-join. Slots are uniformly
distributed, so the join has no skew, and keys are never collected to the driver.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, partial
from itertools import count, islice
from math import isqrt
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr, lit

from understudy.errors import MissingInputError
from understudy.functions.draws import Draws
from understudy.functions.ids import IdSpec
from understudy.functions.sql import (
    aggregate,
    constant,
    ident,
    idents,
    literal,
    with_columns,
)
from understudy.operators.integrity import flag_unknown_keys
from understudy.operators.joins import (
    get_broadcast_threshold,
    is_broadcastable,
    lookup_join,
    with_accurate_size_stats,
)
from understudy.operators.ordering import NumberedRows, number_rows
from understudy.session import run_concurrently
from understudy.sources.scratch import pin_and_measure

# Pools whose measured size is within this limit are broadcast; larger ones use a shuffle join.
MAX_BROADCAST_POOL_BYTES = 64 * 1024 * 1024
POOL_BYTES_EXPR = "coalesce(sum(octet_length(string(key)) + 32), 0)"

# Maps a SQL expression for the pool size to a SQL expression for a row's slot.
SlotRule = Callable[[str], str]


class KeySource(Protocol):
    """A source of parent keys that child rows look up by slot."""

    def attach(self, rows: DataFrame, slot: SlotRule, name: str) -> DataFrame:
        """Add column ``name`` containing the key at each row's slot."""


@dataclass(frozen=True)
class KeyPool:
    """Distinct non-null keys, materialised as a table of ``key`` and ``place`` (slot + 1)."""

    table: DataFrame
    size: int
    size_in_bytes: int

    @classmethod
    def of(
        cls, rows: DataFrame, column: str, draws: Draws, group_col: str | None = None
    ) -> "KeyPool":
        """Build a pool from a column. With ``group_col``, each group gets contiguous slots."""
        group_cols = [ident(group_col)] if group_col else []
        keys = rows.selectExpr(*group_cols, f"{ident(column)} AS key").filter(
            "key IS NOT NULL"
        )
        random_order = [
            *group_cols,
            expr(draws.keyed_by("key").bits("pool order")),
            "key",
        ]
        numbered = number_rows(
            keys.distinct(), random_order, "place", [POOL_BYTES_EXPR]
        )
        return cls(numbered.rows, numbered.count, *numbered.measures)

    @classmethod
    def first_of(
        cls, sources: Iterable[tuple[DataFrame, str]], draws: Draws
    ) -> "KeyPool | None":
        """Build a pool from the first source that has keys, if any. Sources are never combined."""
        pools = (cls.of(df, column, draws) for df, column in sources)
        return next((pool for pool in pools if pool.size), None)

    def attach(self, rows: DataFrame, slot: SlotRule, name: str) -> DataFrame:
        if self.size == 0:
            return rows.withColumn(
                name, lit(None).cast(self.table.schema["key"].dataType)
            )
        return self.fetch(rows, f"{slot(literal(self.size))} + 1", name)

    def fetch(self, rows: DataFrame, position_expr: str, name: str) -> DataFrame:
        """Add column ``name`` containing the key at each row's 1-based ``position_expr``."""
        keys = self.table.selectExpr("place AS _place", f"key AS {ident(name)}")
        broadcast_enabled = get_broadcast_threshold(rows.sparkSession) >= 0
        if broadcast_enabled and self.size_in_bytes <= MAX_BROADCAST_POOL_BYTES:
            keys = broadcast(keys)
        elif is_broadcastable(
            positions := rows.selectExpr(f"{position_expr} AS _place")
        ):
            # For small inputs, use a broadcast semi join to avoid shuffling a large pool.
            keys = keys.join(broadcast(positions), "_place", "semi")
        return (
            with_columns(rows, _place=position_expr)
            .join(keys, "_place", "left")
            .drop("_place")
        )


@dataclass(frozen=True)
class GroupedKeyPool:
    """One pool per value of a ``group`` column, such as one per day, in a single table."""

    pool: KeyPool
    group: str
    ranges: DataFrame

    @classmethod
    def of(
        cls, rows: DataFrame, column: str, draws: Draws, group_col: str
    ) -> "GroupedKeyPool":
        pool = KeyPool.of(rows, column, draws, group_col)
        ranges = aggregate(
            pool.table, [ident(group_col)], "min(place) AS _first", "count(*) AS _size"
        )
        return cls(pool, group_col, with_accurate_size_stats(ranges))

    def attach(self, rows: DataFrame, slot: SlotRule, name: str) -> DataFrame:
        """Add a key from each row's group, or null if it has none. Requires the group column."""
        with_ranges = lookup_join(rows, self.ranges, [self.group], "left")
        # Spread unmatched rows over negative positions to avoid skew on a null join key.
        position_expr = f"coalesce(_first + {slot('_size')}, -{slot(literal(2**62))})"
        return self.pool.fetch(with_ranges, position_expr, name).drop("_first", "_size")


@dataclass(frozen=True)
class GeneratedKeys:
    """IDs of parent batches generated by this library, recomputed without a pool or a join.

    ``recipe`` derives the ID of row n from the batch key and n.
    """

    recipe: IdSpec
    rows_per_batch: int
    batch_key: str

    def attach(self, rows: DataFrame, slot: SlotRule, name: str) -> DataFrame:
        parent_row_no = f"{slot(literal(self.rows_per_batch))} + 1"
        return with_columns(
            rows, **{name: self.recipe.mint(self.batch_key, parent_row_no)}
        )


def independent_slots(draws: Draws) -> SlotRule:
    """Return a slot rule that samples independently for each row, so keys can repeat."""
    return lambda size: draws.below(size, "slot")


def batch_slots(draws: Draws, batch_key: str, row_no: str, batch_size: str) -> SlotRule:
    """Return a slot rule that samples each batch without replacement if the pool is large enough.

    Each batch steps through the pool with its own start offset and prime stride. A prime stride
    that does not divide the pool size visits every slot once before repeating.
    """
    batch_draws = draws.keyed_by(batch_key)
    prime = batch_draws.pick(constant(_stride_primes(), "array<bigint>"), "stride")

    def build_slot_expr(size: str) -> str:
        stride = f"if({size} % {prime} = 0, 1, {prime})"
        strided_slot = (
            f"pmod({batch_draws.below(size, 'start')} + {stride} * {row_no}, {size})"
        )
        return (
            f"if({batch_size} <= {size}, {strided_slot}, {draws.below(size, 'slot')})"
        )

    return build_slot_expr


def sample_keys(pool: KeyPool, sample_size: int, draws: Draws) -> DataFrame:
    """Sample exactly ``sample_size`` keys uniformly, returning ``draw_no`` and ``key``.

    Sampling is without replacement if the pool is large enough, and with replacement otherwise.
    """
    if pool.size == 0:
        raise MissingInputError("cannot sample from an empty pool of keys")
    if sample_size <= pool.size:
        return pool.table.filter(f"place <= {sample_size}").selectExpr(
            "place AS draw_no", "key"
        )
    draw_numbers = pool.table.sparkSession.range(1, sample_size + 1).toDF("draw_no")
    return pool.attach(
        draw_numbers, independent_slots(draws.keyed_by("draw_no")), "key"
    )


def rank_by_recency(rows: DataFrame, key: str, age: Sequence[str]) -> NumberedRows:
    """Return each non-null key with its latest row's ``age`` columns and its ``recency_rank``."""
    non_null = rows.filter(f"{ident(key)} IS NOT NULL")
    latest = aggregate(non_null, [ident(key)], f"max(struct({idents(age)})) AS _newest")
    order_by = [*(desc(ident(name)) for name in age), ident(key)]
    ranked = number_rows(
        latest.select(ident(key), "_newest.*"), order_by, "recency_rank"
    )
    if ranked.count == 0:
        raise MissingInputError(f"column {key} has no keys")
    return ranked


def get_candidate_keys(
    column: str, batches: DataFrame | None, history: DataFrame
) -> DataFrame:
    """Return the distinct keys in the stored batches, falling back to the history if none exist."""
    for source, df in (("synthetic", batches), ("history", history)):
        if df is not None:
            keys = df.selectExpr(f"{ident(column)} AS key_value").filter(
                "key_value IS NOT NULL"
            )
            if not keys.isEmpty():
                return keys.distinct().selectExpr(
                    f"{literal(column)} AS key_column",
                    "key_value",
                    f"'{source}' AS source",
                )
    raise MissingInputError(f"column {column} has no keys")


def one_row_per_key(
    rows: DataFrame, requested_keys: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the first row by ``columns`` and a ``matching_rows`` count per requested key found."""
    matches = lookup_join(
        rows.select(*map(ident, [key, *columns])),
        requested_keys.select(ident(key)).distinct(),
        [key],
        "semi",
    )
    min_row_expr = f"min(struct({idents(columns)})) AS _row"
    deduplicated = aggregate(
        matches, [ident(key)], min_row_expr, "count(*) AS matching_rows"
    )
    materialised, (key_count,) = pin_and_measure(deduplicated, "count(*)")
    if key_count == 0:
        raise MissingInputError(f"no row has any of the wanted {key} values")
    return materialised.select(ident(key), "_row.*", "matching_rows")


class ParentKeys(NamedTuple):
    """A foreign key's valid values, and an optional column on which child and parent should match."""

    rows: DataFrame
    column: str
    within: str | None = None


def repair_foreign_keys(
    rows: DataFrame, parents: Mapping[str, ParentKeys], draws: Draws
) -> DataFrame:
    """Replace null and orphan foreign keys with parent keys sampled uniformly and independently.

    ``<column>_repaired`` flags the changed rows. If ``within`` is set, keys are sampled from parent
    rows that match on that column, falling back to the whole parent if those rows have no keys.
    """
    flag_cols = {key: f"{key}_repaired" for key in parents}
    valid_keys = {
        flag_cols[key]: parent.rows.selectExpr(
            f"{ident(parent.column)} AS {ident(key)}"
        )
        for key, parent in parents.items()
    }

    def build_pools(key: str) -> list[KeySource]:
        """Build the pools to sample from, in priority order."""
        (parent, column, group_col), key_draws = parents[key], draws.within(key)
        builders = (
            [partial(GroupedKeyPool.of, parent, column, key_draws, group_col)]
            if group_col
            else []
        )
        return run_concurrently(
            spark, *builders, partial(KeyPool.of, parent, column, key_draws)
        )

    spark = rows.sparkSession
    flagged, *all_pools = run_concurrently(
        spark,
        partial(flag_unknown_keys, rows, valid_keys),
        *(partial(build_pools, key) for key in parents),
    )
    # Only rows that need a replacement key are joined to the pools.
    needs_repair = " OR ".join(map(ident, flag_cols.values()))
    repaired = flagged.filter(needs_repair)
    for key, pools in zip(parents, all_pools):
        sampled_cols = [f"_drawn{index}" for index in range(len(pools))]
        for pool, name in zip(pools, sampled_cols):
            repaired = pool.attach(repaired, independent_slots(draws.within(key)), name)
        repair_expr = f"if({ident(flag_cols[key])}, coalesce({', '.join(sampled_cols)}), {ident(key)})"
        repaired = with_columns(repaired, **{key: repair_expr}).drop(*sampled_cols)
    return flagged.filter(f"NOT ({needs_repair})").unionByName(repaired)


@cache
def _stride_primes() -> list[int]:
    """Return primes just above 2**20, small enough that stride * row number fits in 64 bits."""
    odd_numbers = count(2**20 + 1, 2)
    primes = (n for n in odd_numbers if all(n % d for d in range(3, isqrt(n) + 1, 2)))
    return list(islice(primes, 64))

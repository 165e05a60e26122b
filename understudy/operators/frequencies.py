"""Weighted sampling of value combinations from a table's empirical distribution.

Each distinct combination is assigned an index interval as long as its row count. Sampling draws a
random index (``_ticket``) and finds its interval with an equi-join on fixed-size index blocks. A
frequent combination spans many blocks, so the join stays balanced regardless of source skew, and
even the rarest combination can be sampled. Blocks that become hot keys, because their condition is
more frequent than in the source, are salted.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from understudy.functions.draws import Draws
from understudy.functions.sql import aggregate, ident, idents, with_columns
from understudy.operators.joins import lookup_join, with_accurate_size_stats
from understudy.operators.ordering import expand_ranges, compute_cumulative_weights

# Intervals spanning at most this many blocks are exploded in place, without a shuffle.
_FEW_BLOCKS = 64
# Number of evenly spaced indices sampled to detect frequent condition keys.
_MARKS = 10_000


@dataclass(frozen=True)
class Frequencies:
    """The joint distribution of a table's columns, optionally conditional on some of them."""

    row_count: int
    given: Sequence[str]
    _owners: DataFrame
    _block_size: int
    _ranges: DataFrame | None

    @classmethod
    def of(cls, df: DataFrame, given: Sequence[str] = ()) -> "Frequencies":
        """Fit the distribution to ``df``. Null is a regular value, even in ``given`` columns."""
        sampled_cols = idents(name for name in df.columns if name not in given)
        group_exprs = [
            f"{_condition_key_expr(given)} AS _given",
            f"struct({sampled_cols}) AS _drawn",
        ]
        # Sorting by hash mixes rare and frequent combinations, so each block has few intervals.
        order_by = ["_given", "xxhash64(_drawn)", "_drawn"]
        counts_df = aggregate(df, group_exprs, "count(*) AS n")
        cumulative_df, combination_count, row_count = compute_cumulative_weights(
            counts_df, order_by, "n"
        )
        interval_exprs = ("n_before AS _from", "n_before + n AS _until")
        intervals_df = cumulative_df.selectExpr("_given", "_drawn", *interval_exprs)
        ranges_df = None
        if given:
            bound_exprs = ("min(_from) AS _first", "max(_until) AS _end")
            ranges_df = with_accurate_size_stats(
                aggregate(intervals_df, ["_given"], *bound_exprs)
            )
        block_size = max(1, row_count // max(1, combination_count))
        return cls(row_count, given, intervals_df.drop("_given"), block_size, ranges_df)

    def draw(self, df: DataFrame, rng: Draws, *, as_counted: bool = False) -> DataFrame:
        """Add an independent sample to each row, conditioned on its ``given`` values.

        Rows with unseen ``given`` values fall back to the unconditional distribution. If the
        source was empty, the new columns are null.

        Set ``as_counted`` when the ``given`` values are distributed roughly as in the source. This
        avoids recomputing ``df`` to detect hot keys and does not change the result.
        """
        if self.row_count == 0:
            return df.unionByName(
                self._owners.select("_drawn.*"), allowMissingColumns=True
            )
        index_expr = rng.below(self.row_count, "ticket")
        probe_df = df
        if self._ranges is not None:
            keyed_df = with_columns(df, _given=_condition_key_expr(self.given))
            key_sample_df = self._conditions() if as_counted else None
            probe_df = lookup_join(
                keyed_df, self._ranges, ["_given"], "left", keys_like=key_sample_df
            )
            index_expr = f"coalesce(_first + {rng.below('_end - _first', 'ticket')}, {index_expr})"
        block_size = self._block_size
        # Neither is ever null; coalesce stops Spark from recomputing both for null checks.
        probe_df = probe_df.selectExpr(
            "*",
            f"coalesce({index_expr}, 0) AS _ticket",
            f"coalesce(_ticket DIV {block_size}, 0) AS _block",
        )
        blocks_df, join_keys = self._blocks(), ["_block"]
        candidates_df = (
            probe_df.join(blocks_df, join_keys)
            if as_counted
            else lookup_join(probe_df, blocks_df, join_keys)
        )
        sampled_df = candidates_df.filter("_ticket BETWEEN _from AND _until - 1")
        return sampled_df.select(*map(ident, df.columns), "_drawn.*")

    def _conditions(self) -> DataFrame:
        """Return a small sample of condition keys, in proportion to their frequencies."""
        step = max(1, self.row_count // _MARKS)
        repeat_count_expr = f"int(_end DIV {step} - _first DIV {step})"
        return self._ranges.selectExpr(
            f"explode(array_repeat(_given, {repeat_count_expr})) AS _given"
        )

    def _blocks(self) -> DataFrame:
        """Explode each interval into one row per ``_block`` that it overlaps."""
        first_block = f"_from DIV {self._block_size}"
        last_block = f"(_until - 1) DIV {self._block_size}"
        is_short = f"{last_block} - {first_block} < {_FEW_BLOCKS}"
        short_df = self._owners.filter(is_short)
        short_df = short_df.selectExpr(
            "*", f"explode(sequence({first_block}, {last_block})) AS _block"
        )
        long_df = self._owners.filter(f"NOT ({is_short})")
        return short_df.union(expand_ranges(long_df, first_block, last_block, "_block"))


def _condition_key_expr(given: Sequence[str]) -> str:
    return f"struct({idents(given)})" if given else "0"

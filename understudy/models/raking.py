"""Weight synthetic rows so that their key frequencies approximate the historical data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from understudy.functions.sql import aggregate, ident
from understudy.operators.joins import HotKeys, lookup_join
from understudy.session import map_concurrently
from understudy.sources.scratch import pin

_ID_COLUMNS = ("_id0", "_id1")


def rake(
    df: DataFrame, history: DataFrame, keys: Sequence[str], passes: int = 10
) -> DataFrame:
    """Add a ``weight`` column using iterative proportional fitting on two key columns.

    A key's target is its row count in ``history``. Each pass scales the weights to match the
    targets of the first column, then the second. Rows with a key that has no target get weight 0.

    Each weight is the product of one factor per key, so only the factors are updated, using the
    counts of distinct key pairs. Keys are replaced with surrogate IDs to reduce shuffle cost.
    """

    def compute_targets(axis: int) -> DataFrame:
        counts_df = aggregate(
            history, [ident(keys[axis])], f"count(*) AS _target{axis}"
        )
        return pin(
            counts_df.selectExpr(
                "*", f"monotonically_increasing_id() AS {_ID_COLUMNS[axis]}"
            )
        )

    indexed_df = df
    for key, targets in zip(
        keys, map_concurrently(df.sparkSession, compute_targets, (0, 1))
    ):
        indexed_df = lookup_join(indexed_df, targets, [key], "left", keys_like=df)
    indexed_df = pin(indexed_df)
    group_columns = [*_ID_COLUMNS, "_target0", "_target1"]
    pair_counts = pin(
        aggregate(
            indexed_df.dropna(subset=group_columns), group_columns, "count(*) AS n"
        )
    )
    hot_keys = [HotKeys(pair_counts, [id_column]) for id_column in _ID_COLUMNS]

    factors: dict[int, DataFrame] = {}
    for axis, other_axis in [(0, 1), (1, 0)] * passes:
        if other_axis in factors:
            scaled_df = hot_keys[other_axis].join(pair_counts, factors[other_axis])
        else:
            scaled_df = pair_counts.selectExpr("*", f"1D AS _factor{other_axis}")
        factor_expr = (
            f"max(_target{axis}) / sum(n * _factor{other_axis}) AS _factor{axis}"
        )
        factors[axis] = pin(aggregate(scaled_df, [_ID_COLUMNS[axis]], factor_expr))

    weighted_df = indexed_df
    for axis, id_column in enumerate(_ID_COLUMNS):
        weighted_df = lookup_join(
            weighted_df, factors[axis], [id_column], "left", keys_like=indexed_df
        )
    weight_expr = "coalesce(_factor0 * _factor1, 0D) AS weight"
    return weighted_df.selectExpr(*map(ident, df.columns), weight_expr)

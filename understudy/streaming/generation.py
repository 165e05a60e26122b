"""Generate child rows from a stream of parent rows."""

from pyspark.sql import DataFrame

from understudy.functions.draws import DEFAULT_SEED, Draws
from understudy.functions.sql import aggregate, ident
from understudy.operators.profile import TableProfile
from understudy.operators.synthesize import synthetic_column_exprs
from understudy.streaming.runner import (
    ARRIVAL_TIME_EXPR,
    IS_NEW_EXPR,
    StreamJob,
    StreamTarget,
)


def generate_per_key(
    parents_df: DataFrame,
    key: str,
    profile: TableProfile,
    target: StreamTarget,
    seed: int = DEFAULT_SEED,
) -> StreamJob:
    """Append exactly one synthetic row per distinct non-null key.

    The profile must include the ``key`` column. The other values are derived deterministically
    from the key, so they do not depend on arrival time.
    """
    key_expr = ident(key)
    keys_df = aggregate(
        parents_df.filter(f"{key_expr} IS NOT NULL").selectExpr(
            key_expr, ARRIVAL_TIME_EXPR
        ),
        [key_expr],
        IS_NEW_EXPR,
    )
    column_exprs = synthetic_column_exprs(
        profile, Draws.of(seed, key_expr).within("per key"), None, {key: key_expr}
    )
    table = target.table(parents_df.sparkSession, "generated")

    def write_batch(updates_df: DataFrame, batch_id: int) -> None:
        table.add(updates_df.filter("is_new").selectExpr(*column_exprs), batch_id)

    return target.feed(
        keys_df, table, write_batch, target.state_per_key(parents_df.sparkSession)
    )

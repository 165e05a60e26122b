"""Global row numbers and running totals, without moving all rows to a single partition.

Rows are range-partitioned, values are computed within each partition, and an offset from the
preceding partitions is added. The partitions are materialised first because Spark samples the range
boundaries, so two evaluations of the same plan may partition the rows differently.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from understudy.functions.sql import aggregate, constant, ident, idents
from understudy.operators.joins import with_accurate_size_stats
from understudy.session import fixed_partitions
from understudy.sources.scratch import pin, pin_and_measure

# monotonically_increasing_id() stores the position within the partition in its lower bits.
POSITION_BITS = 33
POSITION_MASK = (1 << POSITION_BITS) - 1

_CHUNK_ROWS = 65_536
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class NumberedRows:
    """Materialised rows numbered from 1 to ``count``, with aggregates computed over them."""

    rows: DataFrame
    count: int
    measures: list[Any]


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    agg_exprs: Sequence[str] = (),
) -> NumberedRows:
    """Assign consecutive row numbers starting at 1. ``order_by`` must not produce ties."""
    ordered = df.orderBy(*order_by).selectExpr(
        "*", "monotonically_increasing_id() AS _id"
    )
    materialised, (count, max_id, *agg_values) = pin_and_measure(
        ordered, "count(*)", "coalesce(max(_id), 0)", *agg_exprs
    )
    partition_expr = f"int(shiftright(_id, {POSITION_BITS}))"
    last_partition = max_id >> POSITION_BITS
    sizes = (
        dict(aggregate(materialised, [partition_expr], "count(*)").collect())
        if last_partition
        else {}
    )
    offsets = list(
        accumulate((sizes.get(index, 0) for index in range(last_partition)), initial=1)
    )
    row_number_expr = f"{constant(offsets, 'array<bigint>')}[{partition_expr}] + (_id & {POSITION_MASK})"
    numbered = materialised.selectExpr(
        "* EXCEPT (_id)", f"{row_number_expr} AS {ident(output_col)}"
    )
    return NumberedRows(numbered, count, agg_values)


def compute_cumulative_weights(
    df: DataFrame, order_by: Sequence[str], weight_col: str
) -> tuple[DataFrame, int, int]:
    """Return materialised rows with ``<weight_col>_before``, the row count and the total weight.

    This is a single-group version of :func:`with_running_totals` that writes the rows only once.
    Weights must be integers, and the SQL expressions in ``order_by`` must not produce ties.
    """
    partitioned = df.repartitionByRange(*map(expr, order_by))
    window = (
        f"PARTITION BY _slice ORDER BY {', '.join(order_by)} {_PRECEDING_ROWS_FRAME}"
    )
    with_local_sums = partitioned.selectExpr(
        "*", "spark_partition_id() AS _slice"
    ).selectExpr("*", f"coalesce(sum({weight_col}) OVER ({window}), 0) AS _within")
    materialised, (count, last_partition) = pin_and_measure(
        with_local_sums, "count(*)", "coalesce(max(_slice), 0)", dense=True
    )
    sums = dict(aggregate(materialised, ["_slice"], f"sum({weight_col})").collect())
    *offsets, total = accumulate(
        (sums.get(index, 0) for index in range(last_partition + 1)), initial=0
    )
    prefix_sum_expr = (
        f"{constant(offsets, 'array<bigint>')}[_slice] + _within AS {weight_col}_before"
    )
    return (
        materialised.selectExpr("* EXCEPT (_slice, _within)", prefix_sum_expr),
        count,
        total,
    )


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    weight_cols: Sequence[str],
    predicate: str = "true",
) -> DataFrame:
    """Add ``<weight>_before`` and ``<weight>_total`` for each weight column.

    These are the sums over the group's preceding rows and over the whole group. Groups can be any
    size. ``group_cols`` must be non-null, and ``order_by`` must be unique within each group.

    ``predicate`` filters on the weights and the added columns. It is first used to prune whole
    partitions, so it must hold for an aggregated range of rows whenever it holds for any row in it.
    """
    partitioned = pin(
        df.repartitionByRange(*map(ident, [*group_cols, *order_by])).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )
    partition_keys = [*group_cols, "_slice"]
    partition_sums = aggregate(
        partitioned,
        [ident(name) for name in partition_keys],
        *(f"sum({w}) AS {w}" for w in weight_cols),
    )
    group_window = f"PARTITION BY {idents(group_cols)}"
    offset_window = f"{group_window} ORDER BY _slice {_PRECEDING_ROWS_FRAME}"
    partition_totals = partition_sums.selectExpr(
        "*",
        *(
            f"coalesce(sum({w}) OVER ({offset_window}), 0) AS {w}_before"
            for w in weight_cols
        ),
        *(f"sum({w}) OVER ({group_window}) AS {w}_total" for w in weight_cols),
    )
    offsets = with_accurate_size_stats(
        partition_totals.filter(predicate).drop(*weight_cols)
    )
    row_window = f"PARTITION BY {idents(partition_keys)} ORDER BY {idents(order_by)} {_PRECEDING_ROWS_FRAME}"
    with_totals = partitioned.join(offsets, partition_keys).selectExpr(
        *map(ident, df.columns),
        *(
            f"{w}_before + coalesce(sum({w}) OVER ({row_window}), 0) AS {w}_before"
            for w in weight_cols
        ),
        *(f"{w}_total" for w in weight_cols),
    )
    return with_totals.filter(predicate)


def expand_ranges(df: DataFrame, start: str, end: str, output_col: str) -> DataFrame:
    """Explode each row into one row per integer in [``start``, ``end``], stored in ``output_col``.

    Ranges are split into chunks and repartitioned before being exploded, so a very long range is
    distributed across many tasks.
    """
    chunks = df.filter(f"{start} <= {end}").selectExpr(
        "*",
        f"explode(sequence(bigint({start}), bigint({end}), {_CHUNK_ROWS}L)) AS _chunk",
    )
    explode_expr = (
        f"explode(sequence(_chunk, least(_chunk + {_CHUNK_ROWS - 1}, bigint({end}))))"
    )
    # An explicit partition count stops AQE from coalescing partitions that are small until exploded.
    repartitioned = chunks.repartition(
        fixed_partitions(df.sparkSession), *map(ident, chunks.columns)
    )
    return repartitioned.selectExpr(
        "* EXCEPT (_chunk)", f"{explode_expr} AS {ident(output_col)}"
    )

"""Exact quantiles for groups of any size.

Spark's ``median`` and ``percentile`` buffer all distinct values of a group in one task's memory.
This module instead counts values, ranks them with a distributed running total, and selects by index.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from understudy.functions.sql import aggregate, ident, literal
from understudy.operators.ordering import with_running_totals


def rank_values(
    df: DataFrame, group_cols: Sequence[str], keep: str = "true"
) -> DataFrame:
    """Return each distinct non-null ``value`` per group with its index range in sort order.

    A value occupies ``n`` of the group's ``n_total`` positions, starting at index ``n_before``.
    """
    counts = aggregate(
        df.filter("value IS NOT NULL"),
        [*map(ident, group_cols), "value"],
        "count(*) AS n",
    )
    return with_running_totals(counts, group_cols, ["value"], ["n"], keep)


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    quantiles: Mapping[str, float] | None = None,
) -> DataFrame:
    """Compute ``value_count``, the interpolated ``median`` and named quantiles of ``value``.

    Each fraction q in ``quantiles`` selects the value at sorted index ``floor(q * (n - 1) + 0.5)``.
    Groups with no non-null values are omitted.
    """
    lower = _contains_index_expr("(n_total - 1) DIV 2")
    upper = _contains_index_expr("n_total DIV 2")
    predicates = {
        name: _contains_index_expr(f"floor({literal(q)} * (n_total - 1) + 0.5D)")
        for name, q in (quantiles or {}).items()
    }
    return aggregate(
        rank_values(
            df, group_cols, keep=" OR ".join([lower, upper, *predicates.values()])
        ),
        [ident(name) for name in group_cols],
        "max(n_total) AS value_count",
        f"{_value_where_expr(lower)} / 2 + {_value_where_expr(upper)} / 2 AS median",
        *(
            f"{_value_where_expr(predicate)} AS {ident(name)}"
            for name, predicate in predicates.items()
        ),
    )


def _contains_index_expr(index: str) -> str:
    return f"(n_before <= {index} AND {index} < n_before + n)"


def _value_where_expr(condition: str) -> str:
    return f"max(if({condition}, value, NULL))"

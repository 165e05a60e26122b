"""Generate synthetic columns from a table profile.

Each column is an expression over the row key, so a table of any size is a single projection of
``spark.range`` with no shuffle. Columns are generated independently, and text and categorical
values are copied from the historical data: the result is test data, not anonymised data.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from understudy.functions.draws import DEFAULT_SEED, Draws
from understudy.functions.ids import IdSpec
from understudy.functions.numbers import round_to_decimals
from understudy.functions.sql import constant, ident, literal, with_columns
from understudy.operators.frequencies import Frequencies
from understudy.operators.profile import ColumnProfile, TableProfile
from understudy.session import task_count


def generate_row_numbers(spark: SparkSession, row_count: int) -> DataFrame:
    """Generate ``row_no`` from 1 to ``row_count``, partitioned for well-sized output files."""
    return spark.range(1, row_count + 1, 1, task_count(spark, row_count)).toDF("row_no")


def generate_table(
    spark: SparkSession,
    profile: TableProfile,
    row_count: int,
    *,
    seed: int = DEFAULT_SEED,
    day: date | None = None,
    overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Generate a DataFrame with ``row_no`` and one synthetic column per profiled column."""
    rng = Draws.of(seed, "row_no").within(str(day))
    columns = synthetic_column_exprs(
        profile, rng, day and literal(day), overrides or {}
    )
    return generate_row_numbers(spark, row_count).selectExpr("row_no", *columns)


def synthetic_column_exprs(
    profile: TableProfile, rng: Draws, day: str | None, overrides: Mapping[str, str]
) -> list[str]:
    """Build select expressions that match the profile's column names, order and types.

    With a ``day`` expression, all timestamps fall on that day; otherwise they span the historical
    range. ``overrides`` supplies expressions for columns that should not follow their profile.
    """
    return [
        f"cast({overrides.get(name) or synthetic_value_expr(column, rng, day)} AS {column.data_type})"
        f" AS {ident(name)}"
        for name, column in profile.columns.items()
    ]


def synthetic_value_expr(
    column: ColumnProfile, rng: Draws, day: str | None = None
) -> str:
    """Return SQL for a synthetic value of the column's kind, with the historical null rate."""
    column_rng = rng.within(column.column_name)
    match column.kind:
        case "id":
            value = build_id_recipe(column, rng).mint(*rng.key)
        case "numeric":
            value = _clamped_normal(column, column_rng)
        case "categorical" | "text" if column.sample_values:
            value = column_rng.pick(
                constant(column.sample_values, "array<string>"), "value"
            )
        case "datetime" if day:
            value = column_rng.second_of(day, "value")
        case "datetime":
            day_offset = column_rng.below(column.range_days + 1, "value")
            value = f"timestampadd(DAY, {day_offset}, {literal(column.min_ts)})"
        case "boolean" if column.null_count < column.total_count:
            true_rate = column.true_count / (column.total_count - column.null_count)
            value = column_rng.chance(true_rate, "value")
        case _:
            return "NULL"
    if column.null_rate == 0:
        return value
    return f"if({column_rng.chance(column.null_rate, 'null')}, NULL, {value})"


def build_id_recipe(column: ColumnProfile, rng: Draws) -> IdSpec:
    """Build the generation spec for an ID column.

    The salt depends on the IDs in the historical data, so generated rows can be merged into it
    without the next run producing duplicate IDs.
    """
    id_rng = rng.within(column.column_name, column.total_count, column.fingerprint or 0)
    return IdSpec(column.id_pattern, id_rng.salt("id"))


def compute_time_lags(history_df: DataFrame, time_cols: Sequence[str]) -> DataFrame:
    """Compute each later timestamp's offset from the first, as ``<column>_lag``.

    Rows with a null first timestamp or out-of-order timestamps are excluded.
    """
    return history_df.filter(time_order_predicate(time_cols)).selectExpr(
        *lag_column_exprs(time_cols)
    )


def time_order_predicate(time_cols: Sequence[str]) -> str:
    """Return SQL that checks the first timestamp is set and non-null timestamps never decrease."""
    quoted_cols = [ident(name) for name in time_cols]
    order_checks = [
        f"coalesce({column} >= coalesce({', '.join(reversed(quoted_cols[:position]))}), true)"
        for position, column in enumerate(quoted_cols[1:], start=1)
    ]
    return " AND ".join([f"{quoted_cols[0]} IS NOT NULL", *order_checks])


def lag_column_exprs(time_cols: Sequence[str]) -> list[str]:
    """Build a ``<column>_lag`` select expression for each timestamp column after the first."""
    anchor = f"cast({ident(time_cols[0])} AS timestamp_ntz)"
    return [
        f"cast({ident(name)} AS timestamp_ntz) - {anchor} AS {ident(name + '_lag')}"
        for name in time_cols[1:]
    ]


def with_anchored_times(
    df: DataFrame, lags: Frequencies, time_cols: Sequence[str], rng: Draws, day: str
) -> DataFrame:
    """Add timestamps: the first on ``day``, the rest offset by one historical row's lags."""
    anchor = rng.second_of(day, "anchor")
    offset_exprs = {
        name: f"{anchor} + {ident(name + '_lag')}" for name in time_cols[1:]
    }
    result_df = with_columns(
        lags.draw(df, rng.within("lags")), **{time_cols[0]: anchor}, **offset_exprs
    )
    return result_df.drop(*(name + "_lag" for name in offset_exprs))


def _clamped_normal(column: ColumnProfile, rng: Draws) -> str:
    """Return SQL for a normal sample clamped to the column's range and rounded to its precision."""
    low, high = column.min_value, column.max_value
    if low == high:
        value = literal(low)
    else:
        mean, std = _round_moments(column.mean, column.std)
        normal_expr = f"{literal(mean)} + {literal(std)} * {rng.normal('value')}"
        value = f"least(greatest({normal_expr}, {literal(low)}), {literal(high)})"
    if column.data_type in ("float", "double"):
        return (
            round_to_decimals(value, 2)
            if max(-low, high) < 1e13
            else f"bround({value}, 2)"
        )
    is_integral = not column.data_type.startswith("decimal")
    if is_integral and max(-low, high) < 2**53:
        return f"rint({value})"
    # Use the exact bounds: as doubles they could lose precision or overflow the column type.
    exact_min, exact_max = (
        f"cast({literal(bound)} AS {column.data_type})" for bound in column.exact_range
    )
    cast_value = (
        f"cast({f'rint({value})' if is_integral else value} AS {column.data_type})"
    )
    return f"""CASE {value} WHEN {literal(low)} THEN {exact_min} WHEN {literal(high)} THEN {exact_max}
                            ELSE {cast_value} END"""


def _round_moments(mean: float, std: float) -> tuple[float, float]:
    """Round off the low-order bits, which vary with the summation order across tasks."""
    if not (math.isfinite(mean) and 1e-290 < std < math.inf):
        return mean, std
    step = math.ldexp(1.0, math.frexp(std)[1] - 20)
    return mean - math.remainder(mean, step), std - math.remainder(std, step)

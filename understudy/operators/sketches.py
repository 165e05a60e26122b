"""Approximate statistics from mergeable sketches, for when exact profiling is too expensive."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from understudy.functions.sql import (
    aggregate,
    constant,
    ident,
    literal,
    type_name,
    with_columns,
)
from understudy.operators import columns as cols
from understudy.operators.calendar import Dated
from understudy.operators.columns import Family, Measure, Tables
from understudy.operators.profile import string_kind
from understudy.sources.scratch import pin

# 2**14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quartile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000
# Size of the bitmap of orphan key hashes, in 64-bit words.
_BITMAP_WORDS = 1 << 14


def estimate_string_kinds(tables: Tables) -> DataFrame:
    """Classify every string column from approximate distinct counts, without a shuffle."""
    # Hash the values first, because the sketch ignores empty strings.
    hash_expr = "if({c} IS NULL, NULL, xxhash64({c}))"
    sketch = f"hll_sketch_agg({hash_expr}, {_REGISTER_BITS})"
    estimate = f"least(hll_sketch_estimate({sketch}), count({{c}}))"
    measures = [
        cols.TOTAL_COUNT,
        Measure("non_null_count", "bigint", "count({c})", [Family.STRING]),
        Measure("approx_distinct", "bigint", estimate, [Family.STRING]),
    ]
    kind = string_kind(tables, "approx_distinct", "non_null_count")
    return (
        cols.measure_columns(tables, measures)
        .filter(f"family = '{Family.STRING}'")
        .selectExpr(
            "dataset",
            "column_name",
            "non_null_count",
            "approx_distinct",
            f"if(total_count = 0, 'unknown', {kind}) AS kind",
        )
    )


def estimate_quartiles(tables: Tables) -> DataFrame:
    """Compute the exact range and approximate quartiles of every numeric column in one pass."""
    sketch = f"percentile_approx({cols.FINITE_VALUE_EXPR}, array(0.25, 0.5, 0.75), {_RANK_ACCURACY})"
    measures = [
        Measure(
            "value_count",
            "bigint",
            f"count({cols.FINITE_VALUE_EXPR})",
            [Family.NUMERIC],
        ),
        cols.MIN_VALUE,
        Measure("quartiles", "array<double>", sketch, [Family.NUMERIC]),
        cols.MAX_VALUE,
    ]
    return (
        cols.measure_columns(tables, measures)
        .filter(f"family = '{Family.NUMERIC}'")
        .selectExpr(
            "dataset",
            "column_name",
            "value_count",
            "min_value",
            "quartiles[0] AS q25",
            "quartiles[1] AS q50",
            "quartiles[2] AS q75",
            "max_value",
        )
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], support: float = 0.01
) -> DataFrame:
    """Find values whose frequency among non-null rows is at least ``support``, in one pass.

    All such values are reported for each column, and none with a frequency below ``support / 2``.
    """
    top_k = int(2 / support)
    max_tracked = int(100 / support)
    sketches = ", ".join(
        f"""struct({literal(name)} AS column_name, count({ident(name)}) AS total_rows,
                   approx_top_k(string({ident(name)}), {top_k}, {max_tracked})
                       FILTER (WHERE {ident(name)} IS NOT NULL) AS top)"""
        for name in columns
    )
    return (
        df.selectExpr(f"inline(array({sketches}))")
        .selectExpr(
            "column_name", "inline(top) AS (key_value, approx_rows)", "total_rows"
        )
        .filter(f"approx_rows >= {literal(0.75 * support)} * total_rows")
    )


def distinct_keys_over_time(table: Dated, key: str, window_days: int = 30) -> DataFrame:
    """Return the row count and approximate daily, rolling and cumulative distinct keys per ``day``.

    A single scan builds one sketch per day. These are merged into blocks of 1, 2, 4, ... days,
    so each cumulative count needs at most one block of each size.
    """
    keys_df = table.rows.selectExpr(
        f"{table.day} AS day", f"{ident(key)} AS key"
    ).dropna()
    daily = aggregate(
        keys_df,
        ["day", f"datediff(day, {literal(date.min)}) AS day_no"],
        "count(*) AS row_count",
        f"hll_sketch_agg(xxhash64(key), {_REGISTER_BITS}) AS sketch",
    )
    daily = pin(daily)
    levels = f"sequence(0, {date.max.toordinal().bit_length()})"
    blocks = aggregate(
        daily.selectExpr("*", f"explode({levels}) AS size"),
        ["size", "shiftright(day_no, size) AS block"],
        "hll_union_agg(sketch) AS sketch",
    )
    # The set bits of the cumulative day count determine which block sizes cover the range.
    window = f"""transform(sequence(day_no - {window_days - 1}, day_no),
                           block -> struct(true AS in_window, 0 AS size, block AS block))"""
    cumulative = f"""transform(filter({levels}, size -> getbit(day_no + 1, size) = 1),
                           size -> struct(false AS in_window, size AS size,
                                          shiftright(day_no + 1, size) - 1 AS block))"""
    required_blocks = with_columns(
        daily, day_keys="hll_sketch_estimate(sketch)"
    ).selectExpr("day", "row_count", "day_keys", f"inline({window} || {cumulative})")
    return aggregate(
        required_blocks.join(blocks, ["size", "block"]),
        ["day", "row_count", "day_keys"],
        "hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE in_window)) AS window_keys",
        "hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE NOT in_window)) AS total_keys",
    )


def find_orphans_by_hash(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return non-null child keys definitely missing from the parent, with exact ``row_count``.

    The comparison shuffles only 64-bit hashes, so an orphan is missed only if its hash collides
    with a parent key's. A bitmap of the orphan hashes then filters out nearly all other rows
    before full keys are shuffled.
    """
    key_col = ident(key)
    key_type = type_name(
        child.select(key_col).union(parent.select(key_col)).schema[0].dataType
    )
    hash_expr = f"xxhash64(cast({key_col} AS {key_type})) AS _hash"
    child_keys = child.select(key_col).dropna().selectExpr(key_col, hash_expr)
    all_hashes = child_keys.selectExpr("_hash", "false AS known").union(
        parent.selectExpr(hash_expr, "true")
    )
    orphan_hashes = pin(
        aggregate(all_hashes, ["_hash"], "bool_or(known) AS known").filter("NOT known")
    )

    word = f"int(shiftright(_hash, 6) & {_BITMAP_WORDS - 1})"
    bit = "int(_hash & 63)"
    words = dict(
        aggregate(orphan_hashes, [word], f"bit_or(shiftleft(1L, {bit}))").collect()
    )
    bitmap = constant(
        [words.get(index, 0) for index in range(_BITMAP_WORDS)], "array<bigint>"
    )
    candidates = child_keys.filter(f"getbit({bitmap}[{word}], {bit}) = 1")
    candidate_counts = aggregate(
        candidates, [key_col, "_hash"], "count(*) AS row_count"
    )
    return candidate_counts.join(orphan_hashes, "_hash", "semi").select(
        key_col, "row_count"
    )

"""Fidelity metrics and privacy checks that compare synthetic data with historical data."""

from collections.abc import Iterable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from understudy.functions.numbers import correlation, deviation, finite, is_finite
from understudy.functions.sql import aggregate, constant, ident, idents, literal
from understudy.operators.columns import Family
from understudy.operators.integrity import compare_key_counts
from understudy.operators.joins import lookup_join, with_accurate_size_stats
from understudy.operators.ordering import with_running_totals
from understudy.operators.quantiles import exact_quantiles
from understudy.sources.scratch import pin


def compare_numeric_distributions(
    history_df: DataFrame, synthetic_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return both inputs' count, mean and stddev, and the exact Kolmogorov-Smirnov distance."""
    left_df, right_df = (
        _unpivot_numeric(df, columns) for df in (history_df, synthetic_df)
    )
    counts_df = compare_key_counts(
        left_df.dropna(), right_df.dropna(), ["column_no", "value"]
    )
    cumulative_df = with_running_totals(
        counts_df, ["column_no"], ["value"], ["left_rows", "right_rows"]
    )
    left_cdf, right_cdf = (
        f"try_divide({side}_rows_before + {side}_rows, {side}_rows_total)"
        for side in ("left", "right")
    )
    ks_df = aggregate(
        cumulative_df,
        ["column_no"],
        f"max(abs({left_cdf} - {right_cdf})) AS ks_distance",
    )
    combined_df = left_df.selectExpr("column_no", "value AS history").unionByName(
        right_df.selectExpr("column_no", "value AS synthetic"), allowMissingColumns=True
    )
    moments_df = aggregate(
        _add_placeholder_rows(combined_df, columns),
        ["column_no"],
        *(
            f"{function}({side}) AS {side}_{name}"
            for name, function in (
                ("count", "count"),
                ("mean", "avg"),
                ("std", "stddev_samp"),
            )
            for side in ("history", "synthetic")
        ),
    )
    return _with_column_names(moments_df.join(ks_df, "column_no", "left"), columns)


def compare_categorical_distributions(
    history_df: DataFrame, synthetic_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return each column's shared and unmatched category counts and total variation distance."""
    unpivot_expr = _unpivot_expr(f"string({ident(name)})" for name in columns)
    counts_df = compare_key_counts(
        history_df.selectExpr(unpivot_expr),
        synthetic_df.selectExpr(unpivot_expr),
        ["column_no", "value"],
    )
    diff_expr = f"try_divide(left_rows, {history_df.count()}) - try_divide(right_rows, {synthetic_df.count()})"
    comparison_df = aggregate(
        _add_placeholder_rows(counts_df, columns),
        ["column_no"],
        "count_if(left_rows > 0 AND right_rows > 0) AS shared_values",
        "count_if(right_rows = 0) AS history_only",
        "count_if(left_rows = 0) AS synthetic_only",
        f"sum(abs({diff_expr})) / 2 AS total_variation",
    )
    return _with_column_names(comparison_df, columns)


def fanout_histogram(
    parent_df: DataFrame, child_df: DataFrame, join_key: str
) -> DataFrame:
    """Return the count and proportion of distinct parent keys for each number of child rows."""
    counts_df = compare_key_counts(parent_df, child_df, [join_key])
    parent_keys_df = counts_df.filter(
        f"{ident(join_key)} IS NOT NULL AND left_rows > 0"
    )
    histogram_df = aggregate(
        parent_keys_df, ["right_rows AS child_count"], "count(*) AS parent_count"
    )
    # With n child rows, the distinct counts sum to at most n, so there are under sqrt(2n) + 1 bins.
    collected_df = histogram_df.selectExpr(
        "collect_list(struct(*)) AS bars", "sum(parent_count) AS total"
    )
    return collected_df.selectExpr("inline(bars)", "total").selectExpr(
        "child_count", "parent_count", "parent_count / total AS parent_share"
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact pairwise Pearson and Spearman correlations where both values are finite.

    Rows are excluded pairwise, so a value's rank depends on the other column in the pair. A lookup
    table holds each distinct value's average rank per pair and is joined back once per column.
    """
    indices = range(len(columns))
    wide_df = df.selectExpr(
        *(f"{finite(ident(name))} AS v{i}" for i, name in enumerate(columns))
    )
    unpivoted_df = wide_df.selectExpr(
        "*", _unpivot_expr(f"v{i}" for i in indices)
    ).filter("value IS NOT NULL")
    counts_df = aggregate(
        unpivoted_df, ["column_no", "value"], *(f"count(v{j}) AS n{j}" for j in indices)
    )
    rank_lookup_df = pin(
        with_running_totals(
            counts_df, ["column_no"], ["value"], [f"n{j}" for j in indices]
        ).selectExpr(
            "column_no",
            "value",
            *(f"n{j}_before + (n{j} + 1) / 2 AS r{j}" for j in indices),
        )
    )
    ranked_df = wide_df
    for i in indices:
        column_ranks_df = rank_lookup_df.filter(f"column_no = {i}").selectExpr(
            f"value AS v{i}", *(f"r{j} AS r{i}_{j}" for j in indices if j != i)
        )
        ranked_df = lookup_join(
            ranked_df, column_ranks_df, [f"v{i}"], "left", keys_like=wide_df
        )
    pair_structs = ", ".join(
        f"""struct({literal(columns[i])} AS column_a, {literal(columns[j])} AS column_b,
                   count(v{i}, v{j}) AS pair_count, {correlation(f"v{i}", f"v{j}")} AS pearson,
                   {correlation(f"r{i}_{j}", f"r{j}_{i}")} AS spearman)"""
        for i, j in combinations(indices, 2)
    )
    return ranked_df.selectExpr(f"inline(array({pair_structs}))")


def measure_batch_drift(
    batches_df: DataFrame, history_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Profile each column per ``batch_date``; ``mean_shift`` is in historical stddev units."""
    unpivot_expr = _unpivot_expr(f"double({ident(name)})" for name in columns)
    agg_exprs = (
        "count(*) AS total_count",
        "count_if(value IS NULL) / count(*) AS null_rate",
        f"avg({finite('value')}) AS mean",
        f"{deviation(finite('value'))} AS std",
    )
    group_cols = ["batch_date", "column_no"]
    unpivoted_df = batches_df.selectExpr("batch_date", unpivot_expr)
    medians_df = exact_quantiles(
        unpivoted_df.selectExpr(*group_cols, f"{finite('value')} AS value"), group_cols
    )
    baseline_df = aggregate(
        history_df.selectExpr(unpivot_expr), ["column_no"], *agg_exprs
    )
    return (
        aggregate(unpivoted_df, group_cols, *agg_exprs)
        .join(medians_df, group_cols, "left")
        .join(
            baseline_df.selectExpr("column_no", "struct(*) AS usual"),
            "column_no",
            "left",
        )
        .selectExpr(
            "batch_date",
            _column_name_expr(columns),
            "total_count",
            "null_rate",
            "mean",
            "std",
            "median",
            "usual.null_rate AS history_null_rate",
            "try_divide(mean - usual.mean, usual.std) AS mean_shift",
        )
    )


def find_out_of_range_values(
    df: DataFrame,
    history_df: DataFrame,
    columns: Sequence[str],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return ``keep_cols``, ``column_name`` and ``reason`` for values outside historical bounds."""
    bounds = history_df.selectExpr(
        *(
            f"array(min({finite(ident(name))}), max({finite(ident(name))}))"
            for name in columns
        )
    ).first()
    check_structs = ", ".join(
        f"""struct({literal(name)} AS column_name,
                   CASE WHEN NOT {is_finite(ident(name))} THEN 'not_finite'
                        WHEN {ident(name)} < {literal(low)} THEN 'below_min'
                        WHEN {ident(name)} > {literal(high)} THEN 'above_max' END AS reason)"""
        for name, (low, high) in zip(columns, bounds)
    )
    validated_df = df.selectExpr(
        *map(ident, keep_cols), f"inline(array({check_structs}))"
    )
    return validated_df.filter("reason IS NOT NULL")


def find_unseen_categories(
    df: DataFrame, history_df: DataFrame, column: str, keep_cols: Sequence[str]
) -> DataFrame:
    """Return ``keep_cols``, ``column_name`` and ``reason`` for values absent from the history."""
    non_null_df = df.filter(f"{ident(column)} IS NOT NULL").select(
        *map(ident, [*keep_cols, column])
    )
    known_categories_df = with_accurate_size_stats(
        history_df.select(ident(column)).distinct()
    )
    return lookup_join(non_null_df, known_categories_df, [column], "anti").selectExpr(
        *map(ident, keep_cols),
        f"{literal(column)} AS column_name",
        "'unseen_category' AS reason",
    )


def find_copied_rows(
    synthetic_df: DataFrame,
    history_df: DataFrame,
    columns: Sequence[str],
    entity_col: str,
) -> DataFrame:
    """Return synthetic rows that match a historical row on all ``columns``.

    Rows with null or non-finite values in those columns are skipped. ``history_rows`` counts the
    matches and ``history_owners`` their distinct ``entity_col`` values. A row that matches a
    single entity leaks a real record.
    """
    valid_condition = " AND ".join(
        (
            is_finite(ident(name))
            if Family.of(history_df.schema[name].dataType) == Family.NUMERIC
            else f"{ident(name)} IS NOT NULL"
        )
        for name in columns
    )
    hashed_synthetic_df, hashed_history_df = (
        df.filter(valid_condition).selectExpr(
            "*", f"xxhash64({idents(columns)}) AS _print"
        )
        for df in (synthetic_df, history_df)
    )
    # Shuffle only an 8-byte hash per row to find the few candidates, then compare those in full.
    shared_hashes_df = compare_key_counts(
        hashed_synthetic_df, hashed_history_df, ["_print"]
    ).filter("left_rows > 0 AND right_rows > 0")
    candidates_df = with_accurate_size_stats(shared_hashes_df.select("_print"))
    hashed_synthetic_df, hashed_history_df = (
        lookup_join(df, candidates_df, ["_print"], "semi")
        for df in (hashed_synthetic_df, hashed_history_df)
    )
    match_counts_df = aggregate(
        hashed_history_df,
        [ident(name) for name in columns],
        "count(*) AS history_rows",
        f"count(DISTINCT {ident(entity_col)}) AS history_owners",
    )
    return lookup_join(
        hashed_synthetic_df.drop("_print"),
        with_accurate_size_stats(match_counts_df),
        columns,
    )


def _unpivot_expr(expressions: Iterable[str]) -> str:
    return f"posexplode(array({', '.join(expressions)})) AS (column_no, value)"


def _unpivot_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.selectExpr(_unpivot_expr(finite(ident(name)) for name in columns))


def _add_placeholder_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add a row of nulls per column, so that every column is reported even for empty tables."""
    placeholders_df = df.sparkSession.range(0, len(columns), 1, 1).selectExpr(
        "int(id) AS column_no"
    )
    return df.unionByName(placeholders_df, allowMissingColumns=True)


def _column_name_expr(columns: Sequence[str]) -> str:
    return f"{constant(list(columns), 'array<string>')}[column_no] AS column_name"


def _with_column_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.selectExpr(_column_name_expr(columns), "* EXCEPT (column_no)")

"""Data quality checks for key uniqueness, referential integrity and timestamp order.

Key columns are compared with a union and a single aggregation instead of a join. This needs only
one shuffle, pre-aggregates hot keys on the map side, and treats null as a regular key value.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from understudy.functions.sql import (
    aggregate,
    align_column_types,
    constant,
    ident,
    literal,
    with_columns,
)
from understudy.operators import columns as cols
from understudy.operators.columns import Family, Tables
from understudy.operators.joins import lookup_join, with_accurate_size_stats
from understudy.session import map_concurrently

# Coverage must exceed these percentages to be rated excellent or partial, respectively.
EXCELLENT_COVERAGE, PARTIAL_COVERAGE = 90, 50

_UNIQUENESS_AGGS = (
    "coalesce(sum(_rows), 0) AS row_count",
    "count(*) AS distinct_keys",
    "coalesce(sum(_rows - 1), 0) AS duplicates",
    "count_if(_rows > 1) = 0 AS passed",
)


def compare_key_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``left_rows`` and ``right_rows`` counts for each distinct key in either table."""
    key_cols = [ident(key) for key in keys]
    combined = left.selectExpr(*key_cols, "true AS _left").union(
        right.selectExpr(*key_cols, "false")
    )
    return aggregate(
        combined,
        key_cols,
        "count_if(_left) AS left_rows",
        "count_if(NOT _left) AS right_rows",
    )


def find_orphan_keys(
    child: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct child keys missing from the parent, for joining back to the child.

    Only the key columns are shuffled. Orphan keys are usually few enough to broadcast when
    flagging child rows, whereas joining directly to the parent would shuffle entire rows.
    """
    orphans = compare_key_counts(child, parent, keys).filter("right_rows = 0")
    return with_accurate_size_stats(orphans.select(*map(ident, keys)))


def flag_unknown_keys(rows: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Add one flag column per parent, true if the row's key is null or missing from that parent.

    ``parents`` maps each flag column name to a DataFrame containing only the key columns.
    """
    orphans_per_parent = map_concurrently(
        rows.sparkSession,
        lambda parent: find_orphan_keys(rows, parent, parent.columns),
        parents.values(),
    )
    flagged = rows
    for flag, orphans in zip(parents, orphans_per_parent):
        orphan_flags = with_columns(orphans, **{flag: "true"})
        has_null = " OR ".join(f"{ident(key)} IS NULL" for key in orphans.columns)
        flagged = lookup_join(
            flagged, orphan_flags, orphans.columns, "left", keys_like=rows
        )
        flagged = with_columns(
            flagged, **{flag: f"{ident(flag)} IS NOT NULL OR {has_null}"}
        )
    return flagged.selectExpr(*map(ident, [*rows.columns, *parents]))


def check_foreign_key(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return a one-row foreign key report: row and key counts, orphans, fanout and coverage."""
    counts = _compare_foreign_key_counts(
        child, foreign_key, parent, parent_key
    ).selectExpr(
        "coalesce(sum(left_rows), 0) AS child_rows",
        "coalesce(sum(right_rows), 0) AS parent_rows",
        "count_if(left_rows > 0) AS child_keys",
        "count_if(right_rows > 0) AS parent_keys",
        "count_if(right_rows = 0) AS orphan_keys",
        "coalesce(sum(if(right_rows = 0, left_rows, 0)), 0) AS orphan_rows",
    )
    return counts.selectExpr(
        "*",
        "try_divide(child_rows, parent_rows) AS fanout",
        "orphan_keys = 0 AS passed",
        "coalesce(try_divide(100D * (child_keys - orphan_keys), child_keys), 0D) AS coverage_pct",
        f"""CASE WHEN coverage_pct > {EXCELLENT_COVERAGE} THEN 'excellent'
                 WHEN coverage_pct > {PARTIAL_COVERAGE} THEN 'partial'
                 ELSE 'poor' END AS coverage""",
    )


def count_invalid_foreign_keys(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> int:
    """Count the child rows whose foreign key is null or missing from the parent."""
    key_counts = _compare_foreign_key_counts(child, foreign_key, parent, parent_key)
    return (
        key_counts.filter("key IS NULL OR right_rows = 0")
        .selectExpr("sum(left_rows)")
        .first()[0]
        or 0
    )


def count_orphans_by(
    child: DataFrame,
    foreign_key: str,
    parent: DataFrame,
    parent_key: str,
    group_col: str,
) -> DataFrame:
    """Count distinct orphan keys per group using a null-safe join. Groups with none are omitted."""
    child_keys, parent_keys = align_column_types(
        [
            child.selectExpr(
                f"{ident(foreign_key)} AS key", f"{ident(group_col)} AS owner"
            ),
            parent.selectExpr(f"{ident(parent_key)} AS key", "NULL AS owner"),
        ]
    )
    parent_keys = parent_keys.selectExpr("key AS known").distinct()
    orphans = child_keys.distinct().join(
        parent_keys, child_keys.key.eqNullSafe(parent_keys.known), "anti"
    )
    return aggregate(
        orphans, [f"owner AS {ident(group_col)}"], "count(*) AS orphan_keys"
    )


def check_unique(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a one-row report counting duplicate rows by key. Only the key columns are read."""
    key_counts = aggregate(rows, [ident(key) for key in keys], "count(*) AS _rows")
    return key_counts.selectExpr(*_UNIQUENESS_AGGS)


def check_declared_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Like :func:`check_unique`, but also count null-key rows and keys with conflicting rows.

    Rows are compared by a 64-bit hash, so only keys and hashes are shuffled, even for wide tables.
    """
    hash_expr = _row_hash(rows)
    key_stats = aggregate(
        rows.selectExpr(*map(ident, keys), f"{hash_expr} AS _hash"),
        [ident(key) for key in keys],
        "count(*) AS _rows",
        "min(_hash) != max(_hash) AS _disagree",
    )
    has_null = " OR ".join(f"{ident(key)} IS NULL" for key in keys)
    *count_exprs, passed_expr = _UNIQUENESS_AGGS
    return key_stats.selectExpr(
        *count_exprs,
        "count_if(_disagree) AS conflicting_keys",
        f"coalesce(sum(if({has_null}, _rows, 0)), 0) AS null_key_rows",
        passed_expr,
    )


def find_reused_ids(batches: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Return batch IDs that are duplicated or already in the history, with dates and file names."""
    key_col = ident(key)
    stored_ids = batches.filter(f"{key_col} IS NOT NULL").select(
        key_col, "batch_date", "file_name"
    )
    reused_ids = compare_key_counts(stored_ids, history, [key]).filter(
        "left_rows > 0 AND left_rows + right_rows > 1"
    )
    return aggregate(
        lookup_join(stored_ids, with_accurate_size_stats(reused_ids), [key]),
        [key_col, "left_rows AS batch_rows", "right_rows AS history_rows"],
        "min(batch_date) AS first_batch_date",
        "max(batch_date) AS last_batch_date",
        "sort_array(collect_set(file_name)) AS file_names",
    )


def check_time_order(
    rows: DataFrame, rules: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Count violations of each named ``(later, earlier)`` rule, ignoring null timestamps."""
    rule_structs = ", ".join(
        f"""struct({literal(rule_name)} AS rule_name,
                   count({ident(later)} < {ident(earlier)}) AS checked_rows,
                   count_if({ident(later)} < {ident(earlier)}) AS violations)"""
        for rule_name, (later, earlier) in rules.items()
    )
    return rows.selectExpr(f"inline(array({rule_structs}))").selectExpr(
        "*", "try_divide(violations, checked_rows) AS violation_rate"
    )


def with_earliest_parent_time(
    child: DataFrame, parent: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Add the earliest parent ``time_col`` for each key, dropping child rows with no parent."""
    earliest = aggregate(
        parent, [ident(key)], f"min({ident(time_col)}) AS {ident(time_col)}"
    )
    return lookup_join(child, earliest, [key])


def discover_links(tables: Tables, suffix: str = "_id") -> DataFrame:
    """Find candidate foreign keys by value containment between string columns named ``*suffix``.

    Each value is mapped to the set of columns containing it, and values are then counted per set.
    Column pairs are generated from these few aggregated sets, never from individual rows.
    """
    id_cols = [
        c for c in cols.list_columns(tables, Family.STRING) if c.name.endswith(suffix)
    ]
    unpivoted = cols.unpivot_columns(tables, id_cols).dropna()
    # Encode each set as a bitmask of 64-bit words, which can be aggregated without a sort.
    word_exprs = ", ".join(
        f"bit_or(if(column_no DIV 64 = {word_index}, shiftleft(1L, column_no % 64), 0))"
        for word_index in range(max((c.number for c in id_cols), default=0) // 64 + 1)
    )
    bitmasks = aggregate(unpivoted, ["value"], f"array({word_exprs}) AS words")
    member_cols_expr = f"""filter({constant([c.number for c in id_cols], "array<int>")},
                         number -> getbit(words[int(number DIV 64)], number % 64) = 1)"""
    pairs = (
        aggregate(bitmasks, ["words"], "count(*) AS n")
        .selectExpr("*", f"explode({member_cols_expr}) AS child")
        .selectExpr("*", f"explode({member_cols_expr}) AS parent")
    )
    # A column's overlap with itself is its distinct key count.
    distinct_count_expr = "max(if(child = parent, shared_keys, NULL))"
    overlaps = aggregate(
        pairs, ["child", "parent"], "sum(n) AS shared_keys"
    ).selectExpr(
        "*",
        f"{distinct_count_expr} OVER (PARTITION BY child) AS child_keys",
        f"{distinct_count_expr} OVER (PARTITION BY parent) AS parent_keys",
    )
    non_null_counts = aggregate(
        unpivoted, ["column_no AS parent"], "count(*) AS parent_rows"
    )
    labels = constant(
        [f"{c.dataset}.{c.name}" for c in cols.list_columns(tables)], "array<string>"
    )
    return (
        overlaps.filter("child != parent")
        .join(non_null_counts, "parent")
        .selectExpr(
            f"{labels}[child] AS child_column",
            f"{labels}[parent] AS parent_column",
            "child_keys",
            "parent_keys",
            "shared_keys",
            "shared_keys / child_keys AS containment",
            "parent_keys / parent_rows AS parent_uniqueness",
        )
    )


def _compare_foreign_key_counts(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    sides = ((child, foreign_key), (parent, parent_key))
    key_dfs = align_column_types(
        df.selectExpr(f"{ident(column)} AS key") for df, column in sides
    )
    return compare_key_counts(*key_dfs, ["key"])


def _row_hash(rows: DataFrame) -> str:
    """Build a row hash expression. Spark skips nulls, so hash null flags and nested values' JSON."""
    hash_inputs = []
    for field in rows.schema:
        name = ident(field.name)
        is_nested = Family.of(field.dataType) == Family.OTHER
        hash_inputs += [
            f"{name} IS NULL",
            f"to_json(array({name}))" if is_nested else name,
        ]
    return f"xxhash64({', '.join(hash_inputs)})"

"""Statistical table profiles, with one row per column, used to generate synthetic data.

Each column is assigned a kind: ``numeric`` for numbers, ``datetime`` for dates and timestamps, and
``boolean`` for booleans. A string column is ``id`` if it has an ID-like name or is nearly unique,
``categorical`` if it has low cardinality, and ``text`` otherwise. Anything else is ``unknown``.
"""

from collections.abc import Iterable
from dataclasses import dataclass, fields, replace
from datetime import datetime

from pyspark.sql import DataFrame, Row

from understudy.functions.ids import is_id_name, id_pattern_for_length
from understudy.functions.numbers import finite
from understudy.functions.sql import aggregate, constant, with_columns
from understudy.operators import columns as cols
from understudy.operators.columns import Family, Measure, TableColumn, Tables
from understudy.operators.quantiles import exact_quantiles
from understudy.session import run_concurrently
from understudy.sources.scratch import pin

# String columns are IDs above this distinct ratio, and categorical below this distinct count.
ID_DISTINCT_RATIO = 0.95
CATEGORY_LIMIT = 100
# Number of sample values stored for ID and text columns.
ID_SAMPLES = 10
TEXT_SAMPLES = 50

_SCALAR_MEASURES = [
    cols.TOTAL_COUNT,
    cols.NULL_COUNT,
    cols.MIN_VALUE,
    cols.MAX_VALUE,
    cols.MEAN,
    cols.STD,
    cols.MIN_TS,
    cols.MAX_TS,
    Measure(
        "exact_range", "array<string>", "array(min({c}), max({c}))", [Family.NUMERIC]
    ),
    Measure("true_count", "bigint", "count_if({c})", [Family.BOOLEAN]),
    Measure("fingerprint", "bigint", "bit_xor(xxhash64({c}))", [Family.STRING]),
    Measure(
        "first_length",
        "int",
        "min_by(length({c}), if({c} IS NULL, NULL, xxhash64({c})))",
        [Family.STRING],
    ),
]


@dataclass(frozen=True)
class ColumnProfile:
    """The column statistics needed for data generation.

    ``fingerprint`` is a hash of all values, and ``exact_range`` holds the min and max as strings.
    """

    column_name: str
    data_type: str
    kind: str
    total_count: int = 0
    null_count: int = 0
    null_rate: float = 0.0
    min_value: float | None = None
    max_value: float | None = None
    mean: float | None = None
    std: float | None = None
    min_ts: datetime | None = None
    max_ts: datetime | None = None
    range_days: int | None = None
    true_count: int | None = None
    id_pattern: str | None = None
    sample_values: list[str] | None = None
    fingerprint: int | None = None
    exact_range: list[str] | None = None


@dataclass(frozen=True)
class TableProfile:
    """A table's column profiles, keyed by name and in column order."""

    columns: dict[str, ColumnProfile]

    @classmethod
    def of(cls, df: DataFrame) -> "TableProfile":
        """Profile an entire table, collecting only one row per column to the driver."""
        return cls.from_rows(
            profile_tables({"table": df}, count_named_ids=False).collect()
        )

    @classmethod
    def from_rows(cls, profile_rows: Iterable[Row]) -> "TableProfile":
        """Build a profile from one table's :func:`profile_tables` rows, newly computed or stored."""
        field_names = [field.name for field in fields(ColumnProfile)]
        return cls(
            {
                row["column_name"]: ColumnProfile(*(row[name] for name in field_names))
                for row in sorted(profile_rows, key=lambda row: row["ordinal"])
            }
        )

    def with_id_pattern(self, column_name: str, pattern: str) -> "TableProfile":
        """Return a copy of the profile with one column's ID pattern overridden."""
        return TableProfile(
            {
                name: (
                    replace(column, id_pattern=pattern)
                    if name == column_name
                    else column
                )
                for name, column in self.columns.items()
            }
        )

    @property
    def row_count(self) -> int:
        return max((column.total_count for column in self.columns.values()), default=0)


def profile_tables(tables: Tables, *, count_named_ids: bool = True) -> DataFrame:
    """Profile every column. Quartiles are added separately by :func:`with_quartiles`.

    ``sample_values`` holds all categories, or the ID or text values with the lowest hashes, giving
    a uniform sample that is independent of row order. Counting values in columns with ID-like names
    is by far the largest shuffle. It does not affect column kinds and is not needed for generation,
    so it can be skipped with ``count_named_ids=False``.
    """
    string_cols = cols.list_columns(tables, Family.STRING)
    cols_to_count = [
        c for c in string_cols if count_named_ids or not is_id_name(c.name)
    ]
    column_stats = cols.measure_columns(tables, _SCALAR_MEASURES).join(
        _summarise_strings(_count_strings(tables, cols_to_count)), "column_no", "left"
    )
    string_kind_expr = string_kind(
        tables, "coalesce(n_unique, 0)", "total_count - null_count"
    )
    kind_expr = f"""CASE WHEN total_count = 0 THEN 'unknown'
                    WHEN family = '{Family.STRING}' THEN {string_kind_expr}
                    WHEN family = '{Family.BOOLEAN}' OR mean IS NOT NULL OR min_ts IS NOT NULL
                    THEN family ELSE 'unknown' END"""
    return with_columns(column_stats, kind=kind_expr).selectExpr(
        "column_no",
        "dataset",
        "column_name",
        "ordinal",
        "data_type",
        "kind",
        "total_count",
        "null_count",
        "coalesce(try_divide(null_count, total_count), 1D) AS null_rate",
        "min_value",
        "max_value",
        "mean",
        "std",
        "if(kind IN ('id', 'categorical', 'text'), coalesce(n_unique, 0), NULL) AS n_unique",
        "min_ts",
        "max_ts",
        "bigint(extract(DAY FROM max_ts - min_ts)) AS range_days",
        "if(kind = 'boolean', true_count, NULL) AS true_count",
        "try_divide(true_count, total_count) AS true_rate",
        f"if(kind = 'id', {id_pattern_for_length('first_length')}, NULL) AS id_pattern",
        "if(kind = 'id', coalesce(min_length, 0), NULL) AS min_length",
        "if(kind = 'id', coalesce(max_length, 0), NULL) AS max_length",
        """CASE kind WHEN 'id' THEN coalesce(length_per_value, 0D)
                     WHEN 'text' THEN length_per_row END AS avg_length""",
        f"""slice(coalesce(samples, array()), 1,
                  CASE kind WHEN 'id' THEN {ID_SAMPLES} WHEN 'text' THEN {TEXT_SAMPLES}
                            WHEN 'categorical' THEN {CATEGORY_LIMIT} END) AS sample_values""",
        "fingerprint",
        "exact_range",
    )


def with_quartiles(column_stats: DataFrame, tables: Tables) -> DataFrame:
    """Add the exact ``median``, ``q25``, ``q50`` and ``q75`` to a per-column report.

    Ranking takes several short stages, so the report is computed concurrently.
    """
    numeric_values = cols.unpivot_columns(
        tables, cols.list_columns(tables, Family.NUMERIC), finite
    )
    probabilities = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
    report, quartiles = run_concurrently(
        column_stats.sparkSession,
        lambda: pin(column_stats),
        lambda: pin(
            exact_quantiles(numeric_values, ["column_no"], probabilities).drop(
                "value_count"
            )
        ),
    )
    return report.join(quartiles, "column_no", "left")


def string_kind(tables: Tables, distinct_count: str, non_null_count: str) -> str:
    """Build a SQL expression that classifies string column ``column_no`` by name and cardinality."""
    id_col_numbers = [
        c.number for c in cols.list_columns(tables, Family.STRING) if is_id_name(c.name)
    ]
    return f"""CASE WHEN array_contains({constant(id_col_numbers, "array<int>")}, column_no)
                      OR try_divide({distinct_count}, {non_null_count}) > {ID_DISTINCT_RATIO}D THEN 'id'
                    WHEN {distinct_count} < {CATEGORY_LIMIT} THEN 'categorical' ELSE 'text' END"""


def category_frequencies(tables: Tables) -> DataFrame:
    """Return the row count for each value of every categorical column."""
    all_cols = cols.list_columns(tables)
    candidates = [
        c for c in all_cols if c.family == Family.STRING and not is_id_name(c.name)
    ]
    summaries = _summarise_strings(_count_strings(tables, candidates))
    categorical = summaries.filter(
        f"{string_kind(tables, 'n_unique', 'non_null')} = 'categorical'"
    )
    return categorical.selectExpr(
        f"{constant([c.dataset for c in all_cols], 'array<string>')}[column_no] AS dataset",
        f"{constant([c.name for c in all_cols], 'array<string>')}[column_no] AS column_name",
        "inline(arrays_zip(samples, sample_counts)) AS (category_value, row_count)",
        "n_unique",
    )


def _count_strings(tables: Tables, columns: list[TableColumn]) -> DataFrame:
    unpivoted = cols.unpivot_columns(tables, columns).filter("value IS NOT NULL")
    return aggregate(unpivoted, ["column_no", "value"], "count(*) AS n")


def _summarise_strings(value_counts: DataFrame) -> DataFrame:
    """Return statistics and samples for each column. Both reuse the ``value_counts`` shuffle."""
    stats = aggregate(
        value_counts,
        ["column_no"],
        "count(*) AS n_unique",
        "sum(n) AS non_null",
        "min(length(value)) AS min_length",
        "max(length(value)) AS max_length",
        "avg(length(value)) AS length_per_value",
        "sum(length(value) * n) / sum(n) AS length_per_row",
    )
    # Spark applies this limit before the shuffle, so each task sends few values per column.
    rank_expr = (
        "row_number() OVER (PARTITION BY column_no ORDER BY xxhash64(value), value)"
    )
    sampled_values = value_counts.selectExpr("*", f"{rank_expr} AS place").filter(
        f"place <= {CATEGORY_LIMIT}"
    )
    samples = aggregate(
        sampled_values,
        ["column_no"],
        "sort_array(collect_list(struct(place, value, n))) AS kept",
    ).selectExpr("column_no", "kept.value AS samples", "kept.n AS sample_counts")
    return stats.join(samples, "column_no", "left")

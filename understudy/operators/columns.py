"""Per-column aggregation and unpivoting for tables of any schema.

Each operation reads every column once, regardless of table width.
"""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum
from itertools import batched, groupby

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from understudy.functions.numbers import deviation, finite
from understudy.functions.sql import aggregate, ident, literal, type_name, union_all

Tables = Mapping[str, DataFrame]

# Wider tables are read in batches of columns, to keep the generated code small and fast.
_COLUMNS_PER_SCAN = 32


class Family(StrEnum):
    """A category of data types that share the same summary statistics."""

    NUMERIC = "numeric"
    STRING = "string"
    DATETIME = "datetime"
    BOOLEAN = "boolean"
    OTHER = "other"

    @classmethod
    def of(cls, data_type: DataType) -> "Family":
        match data_type:
            case NumericType():
                return cls.NUMERIC
            case StringType():
                return cls.STRING
            case DateType() | TimestampType() | TimestampNTZType():
                return cls.DATETIME
            case BooleanType():
                return cls.BOOLEAN
        return cls.OTHER


@dataclass(frozen=True)
class TableColumn:
    """Column metadata. ``number`` is unique across tables and replaces the names in shuffles."""

    number: int
    dataset: str
    name: str
    ordinal: int
    data_type: DataType

    @property
    def family(self) -> Family:
        return Family.of(self.data_type)


@dataclass(frozen=True)
class Measure:
    """An aggregate SQL template over a column ``{c}``; null for types outside ``families``."""

    name: str
    data_type: str
    template: str
    families: Collection[Family] = tuple(Family)

    def of(self, column: TableColumn) -> str:
        is_applicable = column.family in self.families
        agg_expr = (
            self.template.format(c=ident(column.name)) if is_applicable else "NULL"
        )
        return f"cast({agg_expr} AS {self.data_type}) AS {self.name}"


FINITE_VALUE_EXPR = finite("{c}")

TOTAL_COUNT = Measure("total_count", "bigint", "count(*)")
NULL_COUNT = Measure("null_count", "bigint", "count(*) - count({c})")
MIN_VALUE = Measure(
    "min_value", "double", f"min({FINITE_VALUE_EXPR})", [Family.NUMERIC]
)
MAX_VALUE = Measure(
    "max_value", "double", f"max({FINITE_VALUE_EXPR})", [Family.NUMERIC]
)
MEAN = Measure("mean", "double", f"avg({FINITE_VALUE_EXPR})", [Family.NUMERIC])
STD = Measure("std", "double", deviation(FINITE_VALUE_EXPR), [Family.NUMERIC])
MIN_TS = Measure("min_ts", "timestamp_ntz", "min({c})", [Family.DATETIME])
MAX_TS = Measure("max_ts", "timestamp_ntz", "max({c})", [Family.DATETIME])


def list_columns(tables: Tables, family: Family | None = None) -> list[TableColumn]:
    """List all columns, optionally filtered by type family without changing their numbering."""
    fields = [
        (dataset, field.name, ordinal, field.dataType)
        for dataset, df in tables.items()
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    columns = [TableColumn(number, *field) for number, field in enumerate(fields)]
    return [column for column in columns if family in (None, column.family)]


def select_by_family(tables: Tables, family: Family) -> dict[str, DataFrame]:
    """Select the columns of one type family, so that the rest are pruned from the scan."""
    return {
        dataset: tables[dataset].selectExpr(*(ident(column.name) for column in columns))
        for dataset, columns in groupby(
            list_columns(tables, family), lambda column: column.dataset
        )
    }


def measure_columns(tables: Tables, measures: Sequence[Measure]) -> DataFrame:
    """Return one row per column with the given measures, using one wide aggregation per table."""

    def build_summary_struct(column: TableColumn) -> str:
        return f"""struct(
            {column.number} AS column_no, {literal(column.dataset)} AS dataset,
            {literal(column.name)} AS column_name, {column.ordinal} AS ordinal,
            {literal(type_name(column.data_type))} AS data_type, '{column.family}' AS family,
            {", ".join(measure.of(column) for measure in measures)})"""

    return _inline_per_table(tables, list_columns(tables), build_summary_struct)


def unpivot_columns(
    tables: Tables,
    columns: Sequence[TableColumn],
    transform: Callable[[str], str] = lambda expr: expr,
) -> DataFrame:
    """Unpivot columns into ``column_no`` and ``value`` rows. The values must share a type."""
    if not columns:
        empty_df = next(iter(tables.values())).limit(0)
        return empty_df.selectExpr(
            "0 AS column_no", f"{transform('string(NULL)')} AS value"
        )

    def build_value_struct(column: TableColumn) -> str:
        return f"struct({column.number} AS column_no, {transform(ident(column.name))} AS value)"

    return _inline_per_table(tables, columns, build_value_struct)


def distinct_counts(tables: Tables) -> DataFrame:
    """Return ``n_unique``, the exact count of distinct non-null values, per ``column_no``.

    Columns with no non-null values are omitted. Columns of the same type share a shuffle, and
    each task deduplicates its values before shuffling.
    """
    columns_by_type: dict[str, list[TableColumn]] = {}
    for column in list_columns(tables):
        columns_by_type.setdefault(column.data_type.simpleString(), []).append(column)

    def deduplicate_values(data_type: str, columns: list[TableColumn]) -> DataFrame:
        is_comparable = "map<" not in data_type and "variant" not in data_type
        unpivoted_df = unpivot_columns(
            tables, columns, lambda c: c if is_comparable else f"string({c})"
        )
        return unpivoted_df.filter("value IS NOT NULL").distinct().select("column_no")

    distinct_df = union_all(
        deduplicate_values(*group) for group in columns_by_type.items()
    )
    return aggregate(distinct_df, ["column_no"], "count(*) AS n_unique")


def _inline_per_table(
    tables: Tables,
    columns: Iterable[TableColumn],
    build_struct: Callable[[TableColumn], str],
) -> DataFrame:
    return union_all(
        tables[dataset].selectExpr(
            f"inline(array({', '.join(map(build_struct, batch))}))"
        )
        for dataset, table_columns in groupby(columns, lambda column: column.dataset)
        for batch in batched(table_columns, _COLUMNS_PER_SCAN)
    )

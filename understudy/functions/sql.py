"""Safe quoting of SQL identifiers and literals, and DataFrame helpers that take SQL strings."""

import json
import re
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NullType,
    NumericType,
    StructType,
)

_PLAIN_NAME = re.compile("[A-Za-z_][A-Za-z0-9_]*")
# The dollar sign is escaped as well, because Spark substitutes ${name} before parsing.
_UNSAFE_IN_LITERAL = re.compile(r"[\\'$\x00-\x1f]")


def ident(name: str) -> str:
    """Quote a column name so it can safely contain dots, spaces or keywords."""
    return "`" + name.replace("`", "``") + "`"


def idents(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(ident, names))


def type_name(data_type: DataType) -> str:
    """Return a lowercase DDL type string that Spark can parse, quoting field names as needed."""
    match data_type:
        case ArrayType():
            return f"array<{type_name(data_type.elementType)}>"
        case MapType():
            return (
                f"map<{type_name(data_type.keyType)},{type_name(data_type.valueType)}>"
            )
        case StructType():
            fields = (
                f"{_quote_field_name(f.name)}:{type_name(f.dataType)}"
                for f in data_type
            )
            return f"struct<{','.join(fields)}>"
    return data_type.simpleString()


def literal(value: bool | int | float | str | date | datetime | None) -> str:
    """Format a scalar as a SQL literal. Integers become bigint and datetimes timestamp_ntz."""
    match value:
        case None:
            return "NULL"
        case bool():
            return str(value).upper()
        case int():
            return f"({value}L)"
        case float():
            return f"double('{float(value)!r}')"
        case datetime():
            return f"TIMESTAMP_NTZ'{value.isoformat(' ')}'"
        case date():
            return f"DATE'{value.isoformat()}'"
        case str():
            return (
                "'"
                + _UNSAFE_IN_LITERAL.sub(lambda m: f"\\u{ord(m[0]):04x}", value)
                + "'"
            )
    raise TypeError(f"no SQL literal for {type(value).__name__}")


def constant(value: Any, data_type: str) -> str:
    """Return SQL for an array, map or struct that the optimizer constant-folds into a literal."""
    return f"from_json({literal(json.dumps(value))}, {literal(data_type)})"


def aggregate(rows: DataFrame, group_by: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Apply ``groupBy(...).agg(...)`` using SQL expression strings."""
    return rows.groupBy(*map(F.expr, group_by)).agg(*map(F.expr, agg_exprs))


def with_columns(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Apply ``withColumns`` using SQL expression strings."""
    return rows.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def align_column_types(dfs: Iterable[DataFrame]) -> list[DataFrame]:
    """Cast columns to string where their types conflict across DataFrames with the same columns.

    Numeric types are left for Spark to widen. Without the cast, Spark would also coerce strings
    to numbers, or fail on them.
    """
    dfs, string_casts = list(dfs), {}
    for name in dfs[0].columns:
        types = {df.schema[name].dataType for df in dfs} - {NullType()}
        if len(types) > 1 and not all(
            isinstance(dtype, NumericType) for dtype in types
        ):
            string_casts[name] = f"string({ident(name)})"
    return [with_columns(df, **string_casts) for df in dfs] if string_casts else dfs


def union_with_aligned_types(dfs: Iterable[DataFrame]) -> DataFrame:
    """Like :func:`union_all`, but null-fill missing columns and cast conflicting ones to string."""
    dfs = list(dfs)
    names = dict.fromkeys(name for df in dfs for name in df.columns)
    padded_dfs = (
        with_columns(df, **{name: "NULL" for name in names if name not in df.columns})
        for df in dfs
    )
    return union_all(align_column_types(padded_dfs))


def _quote_field_name(name: str) -> str:
    return name if _PLAIN_NAME.fullmatch(name) else ident(name)

"""Validation, type inference and parsing of CSV records stored one per row in ``record_text``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from understudy.functions import csv_fields
from understudy.functions.sql import aggregate, ident, literal, with_columns
from understudy.operators.joins import lookup_join, with_accurate_size_stats


def malformed_records(records_df: DataFrame) -> DataFrame:
    """Return the records that would fail their file's conversion, with the reason.

    ``records_df`` must also have ``file_name`` and ``record_no``. If a file's header is malformed,
    only the header is reported, since the remaining records cannot be validated.
    """
    field_counts_df = with_columns(
        lookup_join(
            records_df, _extract_headers(records_df).drop("header"), ["file_name"]
        ),
        found_fields=f"array_size({csv_fields.split_raw_fields('record_text')})",
    )
    return (
        field_counts_df.filter("expected_fields IS NOT NULL OR record_no = header_no")
        .filter("coalesce(found_fields != expected_fields, true)")
        .selectExpr(
            "file_name",
            "record_no",
            f"{csv_fields.record_shape_error('found_fields', 'expected_fields')} AS reason",
            "expected_fields",
            "found_fields",
        )
    )


def infer_types(records_df: DataFrame) -> DataFrame:
    """Infer column types and count nulls for each file, using all well-formed records."""
    headers_df = _extract_headers(records_df)
    joined_df = lookup_join(records_df, headers_df.drop("header"), ["file_name"])
    data_df = joined_df.filter("record_no > header_no")
    header_fields_df = headers_df.selectExpr(
        "file_name", "posexplode(header) AS (position, field)"
    )
    return header_fields_df.join(
        profile_fields(data_df, "expected_fields", ["file_name"]),
        ["file_name", "position"],
        "left",
    ).selectExpr(
        "file_name",
        "position + 1 AS ordinal",
        f"coalesce({csv_fields.unquote_field('field')}, '') AS column_name",
        "coalesce(data_type, 'string') AS data_type",
        "coalesce(null_count, 0) AS null_count",
    )


def profile_fields(
    records_df: DataFrame, width: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Validate records and infer field types in a single pass.

    Well-formed records are aggregated by field ``position``, with a ``data_type`` and
    ``null_count``. Malformed records are aggregated by ``fault``. Both have a ``record_count``.
    """
    split_df = with_columns(
        records_df, fields=csv_fields.split_raw_fields("record_text")
    )
    validated_df = with_columns(
        split_df, fault=csv_fields.record_shape_error("array_size(fields)", width)
    )
    exploded_df = validated_df.selectExpr(
        *group_cols,
        "fault",
        "posexplode_outer(if(fault IS NULL, fields, NULL)) AS (position, field)",
    )
    stats_df = aggregate(
        with_columns(exploded_df, text=csv_fields.unquote_field("field")),
        [*group_cols, "fault", "position"],
        "count(*) AS record_count",
        "count_if(text IS NULL) AS null_count",
        f"bit_or({csv_fields.narrowest_type('text')}) AS type_bits",
    )
    return with_columns(stats_df, data_type=csv_fields.common_type("type_bits")).drop(
        "type_bits"
    )


def parse_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Add a ``parsed`` struct and a ``reject_reason`` that is null for valid records."""
    fields = list(enumerate(schema))
    text_df = _with_field_texts(records_df, len(schema))
    typed_df = text_df.selectExpr(
        "*",
        *(
            f"{csv_fields.parse_typed_value(f'_text{i}', field.dataType.simpleString())} AS _value{i}"
            for i, field in fields
        ),
    )
    reason_exprs = [
        csv_fields.record_shape_error("array_size(_fields)", str(len(schema)))
    ] + [
        f"if(_text{i} IS NOT NULL AND _value{i} IS NULL, {literal('bad_' + field.name)}, NULL)"
        for i, field in fields
    ]
    parsed_fields = ", ".join(
        f"_value{i} AS {ident(field.name)}" for i, field in fields
    )
    # The generator blocks predicate pushdown, which would reparse the record for each filter.
    result_expr = f"struct(struct({parsed_fields}) AS parsed, coalesce({', '.join(reason_exprs)}) AS reject_reason)"
    return typed_df.selectExpr(
        *map(ident, records_df.columns), f"inline(array({result_expr}))"
    )


def cast_records(records_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast records that are already known to match the schema to typed columns."""
    return _with_field_texts(records_df, len(schema)).selectExpr(
        *(
            f"cast(_text{i} AS {field.dataType.simpleString()}) AS {ident(field.name)}"
            for i, field in enumerate(schema)
        )
    )


def _with_field_texts(records_df: DataFrame, width: int) -> DataFrame:
    split_df = with_columns(
        records_df, _fields=csv_fields.split_raw_fields("record_text")
    )
    return split_df.selectExpr(
        "*",
        *(
            f"{csv_fields.unquote_field(f'get(_fields, {i})')} AS _text{i}"
            for i in range(width)
        ),
    )


def _extract_headers(records_df: DataFrame) -> DataFrame:
    """Return the record number, raw fields and field count of each file's first record."""
    header_keys_df = with_accurate_size_stats(
        aggregate(records_df, ["file_name"], "min(record_no) AS record_no")
    )
    headers_df = records_df.join(
        header_keys_df, ["file_name", "record_no"], "semi"
    ).selectExpr(
        "file_name",
        "record_no AS header_no",
        f"{csv_fields.split_raw_fields('record_text')} AS header",
        "array_size(header) AS expected_fields",
    )
    return with_accurate_size_stats(headers_df)

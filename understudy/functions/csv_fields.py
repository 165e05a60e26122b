"""SQL expressions for strict parsing of a single CSV record.

Spark's CSV reader tolerates stray quotes and normalizes line endings in quoted fields. Conversion
must report every malformed record and preserve every character, so it uses these regexes instead.
"""

from understudy.functions.dates import DAY_PATTERN, TIME_PATTERN
from understudy.functions.sql import literal

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_FIELD = rf'(?:{_QUOTED}|[^",\r\n]*+)'
_RECORD = literal(rf"\A{_FIELD}(?:,{_FIELD})*+\z")
_NEXT_FIELD = literal(f"({_FIELD}),")

_INTEGER = "-?[0-9]++"
_NUMBER = rf"{_INTEGER}(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"

# Accepted string format for each type. Other types rely only on Spark's cast.
_PATTERNS_BY_TYPE = {
    **dict.fromkeys(("tinyint", "smallint", "int", "bigint"), _INTEGER),
    **dict.fromkeys(("float", "double", "decimal"), _NUMBER),
    "boolean": "(?i:true|false)",
    "date": DAY_PATTERN,
    "timestamp_ntz": f"{DAY_PATTERN} {TIME_PATTERN}",
}
# Bit flag for each candidate type in schema inference.
_TYPE_BITS = {
    "bigint": 1,
    "double": 2,
    "boolean": 4,
    "date": 8,
    "timestamp_ntz": 16,
    "string": 32,
}


def has_open_quote(line: str) -> str:
    """Check for an odd quote count, meaning the line starts or ends inside a quoted field."""
    return f"""((octet_length({line}) - octet_length(replace({line}, '"'))) % 2 = 1)"""


def starts_with_field(record: str, text: str) -> str:
    """Check whether a record's first field, quoted or not, equals the literal ``text``."""
    prefixes = (literal(f"{text},"), literal(f'"{text}",'))
    return (
        "("
        + " OR ".join(f"startswith({record} || ',', {prefix})" for prefix in prefixes)
        + ")"
    )


def split_raw_fields(record: str) -> str:
    """Split a record into fields, preserving quotes. Return null if the quoting is invalid."""
    is_simple_record = f"""NOT (contains({record}, '"') OR contains({record}, '\\n')
                     OR contains({record}, '\\r'))"""
    return f"""CASE WHEN {is_simple_record} THEN split({record}, ',')
                    WHEN {record} RLIKE {_RECORD}
                    THEN regexp_extract_all({record} || ',', {_NEXT_FIELD}, 1) END"""


def record_shape_error(actual_count: str, expected_count: str) -> str:
    """Return an error code for invalid quoting or a wrong field count, otherwise null."""
    return f"""CASE WHEN {actual_count} IS NULL THEN 'broken_quoting'
                    WHEN {actual_count} > {expected_count} THEN 'too_many_fields'
                    WHEN {actual_count} < {expected_count} THEN 'too_few_fields' END"""


def unquote_field(raw_field: str) -> str:
    """Unquote and unescape a field. An empty field becomes null unless it was quoted."""
    inner = f"substr({raw_field}, 2, length({raw_field}) - 2)"
    return f"""CASE WHEN startswith({raw_field}, '"') THEN replace({inner}, '""', '"')
                    WHEN {raw_field} != '' THEN {raw_field} END"""


def parse_typed_value(text: str, data_type: str) -> str:
    """Cast a string to ``data_type``. Return null unless it matches that type's exact format."""
    cast_expr = f"try_cast({text} AS {data_type})"
    pattern = _PATTERNS_BY_TYPE.get(data_type.partition("(")[0])
    return (
        f"if({_full_match(text, pattern)}, {cast_expr}, NULL)" if pattern else cast_expr
    )


def narrowest_type(text: str) -> str:
    """Return the bit flag of the first candidate type that matches the string, or 0 for null.

    Length checks run first so that most values are evaluated against only one regex.
    """

    def matches_type(data_type: str, lengths: str) -> str:
        return f"octet_length({text}) IN ({lengths}) AND {parse_typed_value(text, data_type)} IS NOT NULL"

    return f"""CASE WHEN {text} IS NULL THEN 0
        WHEN {matches_type("timestamp_ntz", "19")} THEN {_TYPE_BITS["timestamp_ntz"]}
        WHEN {matches_type("date", "10")} THEN {_TYPE_BITS["date"]}
        WHEN {_full_match(text, _NUMBER)} THEN if(
            {parse_typed_value(text, "bigint")} IS NULL, {_TYPE_BITS["double"]}, {_TYPE_BITS["bigint"]})
        WHEN {matches_type("boolean", "4, 5")} THEN {_TYPE_BITS["boolean"]}
        ELSE {_TYPE_BITS["string"]} END"""


def common_type(type_bits: str) -> str:
    """Return the values' common type name from the bitwise OR of their :func:`narrowest_type`."""
    single_type_cases = " ".join(
        f"WHEN {bit} THEN '{data_type}'" for data_type, bit in _TYPE_BITS.items()
    )
    mixed_numeric_case = (
        f"WHEN {_TYPE_BITS['bigint'] | _TYPE_BITS['double']} THEN 'double'"
    )
    return (
        f"CASE {type_bits} {single_type_cases} {mixed_numeric_case} ELSE 'string' END"
    )


def _full_match(text: str, pattern: str) -> str:
    return f"{text} RLIKE " + literal(rf"\A{pattern}\z")

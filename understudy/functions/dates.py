"""SQL expressions for parsing dates and timestamps from temporal types and ISO 8601 strings."""

from pyspark.sql.types import (
    DataType,
    DateType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from understudy.functions.sql import literal

DAY_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_ZONE_PATTERN = r"(?:Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9])"
_ISO_DATETIME_PATTERN = (
    rf"\A({DAY_PATTERN})(?:[T ]{TIME_PATTERN}(?:\.[0-9]+)?{_ZONE_PATTERN}?)?\z"
)
_TIME_TYPES = DateType | TimestampType | TimestampNTZType


def parse_date(value: str, data_type: DataType) -> str:
    """Convert a value to a date. Return null for non-ISO strings and other non-temporal types.

    Strings keep the date as written, so a time zone offset never shifts it.
    """
    if isinstance(data_type, StringType):
        return f"try_cast(regexp_extract({value}, {literal(_ISO_DATETIME_PATTERN)}, 1) AS date)"
    return f"cast({value if isinstance(data_type, _TIME_TYPES) else 'NULL'} AS date)"


def parse_timestamp_ntz(value: str, data_type: DataType) -> str:
    """Like :func:`parse_date`, but return ``timestamp_ntz``. Strings keep the time as written."""
    if isinstance(data_type, StringType):
        return f"try_cast(regexp_extract({value}, {literal(_ISO_DATETIME_PATTERN)}, 0) AS timestamp_ntz)"
    return f"cast({value if isinstance(data_type, _TIME_TYPES) else 'NULL'} AS timestamp_ntz)"


def is_timestamp_ntz_string(text: str) -> str:
    """Check whether a string is an ISO datetime that casts losslessly to ``timestamp_ntz``."""
    pattern = rf"\A{DAY_PATTERN}[T ]{TIME_PATTERN}(?:\.[0-9]{{1,6}})?\z"
    return f"({text} RLIKE {literal(pattern)} AND try_cast({text} AS timestamp_ntz) IS NOT NULL)"

"""Eight-digit postal codes and their five-digit prefixes."""

from pyspark.sql.types import DataType, StringType

from understudy.functions.sql import literal

# Inclusive numeric ranges of valid prefixes and full codes.
LOWEST_PREFIX, HIGHEST_PREFIX = 1_000, 99_999
LOWEST_FULL_CODE = 10_000_000
HIGHEST_FULL_CODE = 99_999_999

_DIGITS_ONLY = literal(r"\A[0-9]+\z")


def postal_prefix(
    code: str, data_type: DataType, *, count_leading_zeros: bool = False
) -> str:
    """Return SQL for the prefix of a string or numeric postal code; null if the code is invalid.

    Strings may contain hyphens and spaces. They are parsed as numbers, so ``01310-100`` has only
    seven digits and is invalid unless ``count_leading_zeros`` is set.
    """
    if isinstance(data_type, StringType):
        digits = f"translate({code}, '- ', '')"
        number = (
            f"if({digits} RLIKE {_DIGITS_ONLY}, try_cast({digits} AS bigint), NULL)"
        )
        if count_leading_zeros:
            number = f"({number} DIV if(length({digits}) = 8, 1000, 1))"
    else:
        number = f"try_cast({code} AS bigint)"
    return (
        f"int(CASE WHEN {number} BETWEEN {LOWEST_PREFIX} AND {HIGHEST_PREFIX} THEN {number}"
        f" WHEN {number} BETWEEN {LOWEST_FULL_CODE} AND {HIGHEST_FULL_CODE}"
        f" THEN {number} DIV 1000 END)"
    )

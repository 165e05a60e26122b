"""Exceptions raised by the library."""

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException


class UnderstudyError(Exception):
    """Base class for all Understudy exceptions."""


class SettingsError(UnderstudyError):
    """The dataset settings or job arguments are invalid."""


class MissingInputError(UnderstudyError):
    """Files, rows, dates or keys required by a job are missing."""


class SchemaMismatchError(UnderstudyError):
    """Files belonging to the same table have different columns."""


class UnreadableFileError(UnderstudyError):
    """A Parquet file has no valid footer or contains data that cannot be decoded."""


class ConvergenceError(UnderstudyError):
    """A model did not converge within the maximum number of iterations."""


class MalformedCsvError(UnderstudyError):
    """A CSV file has invalid quoting or records with the wrong number of fields."""


class RunRefusedError(UnderstudyError):
    """The existing output does not meet the job's preconditions."""


# Failures that can affect one file or dataset while the others can still be processed.
STEP_FAILURES = (UnderstudyError, PySparkException, Py4JError, OSError)


def summarize_error(error: BaseException) -> str:
    """Return the first line of an error message for use in failure reports."""
    message = str(getattr(error, "java_exception", error))
    return next(iter(message.strip().splitlines()), type(error).__name__)

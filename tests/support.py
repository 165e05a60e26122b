"""Shared test helpers."""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from understudy.sources.folders import Folder

# Spark settings that force small test tables through the code paths used for large data.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a job's process terminating abruptly."""


@contextmanager
def stop_at_rename(renames_done: int) -> Iterator[None]:
    """Allow the enclosed job `renames_done` renames, then simulate a crash on the next one."""
    original_move, call_counter = Folder.move, count()

    def move_or_crash(folder: Folder, source: str, target: str) -> None:
        if next(call_counter) >= renames_done:
            raise SimulatedCrash
        original_move(folder, source, target)

    with patch.object(Folder, "move", move_or_crash), pytest.raises(SimulatedCrash):
        yield


def open_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = f"{path}/*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def fetch_sql_rows(data_dir: str, sql: str, columns: Sequence[str] = ()) -> list[tuple]:
    select_list = ", ".join(f'"{name}"' for name in columns) or "*"
    return (
        open_duckdb(data_dir).execute(f"SELECT {select_list} FROM ({sql})").fetchall()
    )


def fetch_sql_values(data_dir: str, sql: str) -> list:
    return [row[0] for row in fetch_sql_rows(data_dir, sql)]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(df.collect(), fetch_sql_rows(data_dir, sql, df.columns))
    assert_distributed(df)


def assert_distributed(df: DataFrame) -> None:
    """Assert that the plan has no cross join, row-at-a-time Python UDF or unpartitioned window."""
    assert not re.search(
        "CartesianProduct|NestedLoop|BatchEvalPython", get_physical_plan(df)
    )
    logical_plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert not re.search(
        r"windowspecdefinition\(([^,]* (ASC|DESC) |specifiedwindowframe)", logical_plan
    )


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows match, ignoring order and within floating-point tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_frequencies(values: Sequence, probabilities: Mapping) -> None:
    """Assert that only expected values occur, each at approximately its expected frequency."""
    counts = Counter(values)
    assert set(counts) <= set(probabilities)
    for value, probability in probabilities.items():
        tolerance = 5 * math.sqrt(
            probability * (1 - probability) / len(values)
        ) + 1 / len(values)
        assert abs(counts[value] / len(values) - probability) <= tolerance, value


def assert_uniform(samples: Sequence, population: Iterable) -> None:
    """Assert that the samples are drawn roughly uniformly from the population's distinct values."""
    ranks = {value: rank for rank, value in enumerate(sorted(set(population)))}
    assert set(samples) <= set(ranks)
    distance = ks_distance([ranks[sample] for sample in samples], list(ranks.values()))
    assert distance <= 2 / math.sqrt(len(samples))


def ks_distance(left: Sequence[float], right: Sequence[float]) -> float:
    """Return the Kolmogorov-Smirnov distance between two samples."""
    points = np.concatenate([left, right])
    cdfs = [
        np.searchsorted(np.sort(sample), points, "right") / len(sample)
        for sample in (left, right)
    ]
    return float(np.abs(cdfs[0] - cdfs[1]).max())


def collect_columns(df: DataFrame) -> dict[str, list]:
    return df.toArrow().to_pydict()


def column(df: DataFrame, name: str) -> list:
    return [row[0] for row in df.select(name).collect()]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(row: tuple) -> tuple:
    def key(value: object) -> tuple:
        if isinstance(value, int | float | Decimal) and not math.isnan(value):
            return "", float(f"{float(value):.7g}")
        return repr(value), 0.0

    return tuple(map(key, row))


def _values_match(left: object, right: object) -> bool:
    if left is None or right is None:
        return left is right
    if isinstance(left, float) or isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right

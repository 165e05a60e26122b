"""Independent assertions that a synthetic column is consistent with its historical data."""

import math
import re
import statistics
from datetime import date, datetime, time, timedelta
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq

from tests.support import assert_frequencies, assert_uniform, ks_distance

ID_PATTERNS_BY_LENGTH = {
    36: "[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}",
    64: "[0-9a-f]{64}",
}


def read_columns(data_dir: str, table: str) -> dict[str, list]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pydict()


def assert_column_matches_history(
    column: str, generated: list, history: list, day: date | None = None
) -> None:
    historical, values = (
        [value for value in data if value is not None] for data in (history, generated)
    )
    if not historical or isinstance(historical[0], list):
        assert not values
        return
    fill_rate = len(historical) / len(history)
    assert_frequencies(
        [value is not None for value in generated],
        {True: fill_rate, False: 1 - fill_rate},
    )
    match historical[0]:
        case bool():
            assert_frequencies(
                values,
                {
                    flag: historical.count(flag) / len(historical)
                    for flag in (True, False)
                },
            )
        case str():
            _assert_strings_match_history(column, values, historical)
        case date() if day:
            seconds = [
                (value - datetime.combine(day, time())).total_seconds()
                for value in values
            ]
            assert_uniform(seconds, range(86_400))
        case date():
            min_date = min(historical)
            span_days = (max(historical) - min(historical)).days
            assert_uniform(
                values, (min_date + timedelta(days=n) for n in range(span_days + 1))
            )
        case int() | float() | Decimal():
            _assert_numbers_match_history(values, historical)


def assert_sampled_from(keys: list, pool: list) -> None:
    """Assert a uniform sample of non-null pool keys, with duplicates only if the pool is too small."""
    pool = set(pool) - {None}
    assert_uniform(keys, pool)
    assert len(keys) > len(pool) or len(set(keys)) == len(keys)


def _assert_strings_match_history(
    column: str, values: list[str], historical: list[str]
) -> None:
    known_values = set(historical)
    if (
        "_id" in column
        or column.endswith("id")
        or len(known_values) / len(historical) > 0.95
    ):
        assert len(set(values) - known_values) == len(values)
        patterns = {
            ID_PATTERNS_BY_LENGTH.get(len(value), "[0-9a-f]{32}")
            for value in known_values
        }
        assert any(
            all(re.fullmatch(pattern, value) for value in values)
            for pattern in patterns
        )
    elif len(known_values) < 100:
        assert_uniform(values, known_values)
    else:
        assert set(values) <= known_values and len(set(values)) <= 50
        assert_frequencies(values, dict.fromkeys(values, 1 / 50))


def _assert_numbers_match_history(values: list, historical: list) -> None:
    finite = [float(value) for value in historical if math.isfinite(value)]
    normal_samples = np.random.default_rng(0).normal(
        statistics.mean(finite), statistics.stdev(finite), 10**6
    )
    decimals = 0 if isinstance(historical[0], int) else 2
    expected = normal_samples.clip(min(finite), max(finite)).round(decimals)
    actual = np.array(values, dtype=float)
    assert (actual == actual.round(decimals)).all()
    assert min(finite) - 0.005 <= actual.min() and actual.max() <= max(finite) + 0.005
    assert ks_distance(actual, expected) <= 2 / math.sqrt(len(actual)) + 0.002

"""Tests that every query with a SQL equivalent returns the same rows as DuckDB."""

import pytest

from tests.support import assert_matches_sql
from understudy.queries import (
    comparisons,
    comparisons_sql,
    curation,
    curation_sql,
    generation,
    generation_sql,
    integrity,
    integrity_sql,
    keys,
    keys_sql,
    postal,
    postal_sql,
    profiling,
    profiling_sql,
    raw_records,
    raw_records_sql,
    storage,
    storage_sql,
    streams,
    streams_sql,
)

MODULES = [
    (comparisons, comparisons_sql),
    (curation, curation_sql),
    (generation, generation_sql),
    (integrity, integrity_sql),
    (keys, keys_sql),
    (postal, postal_sql),
    (profiling, profiling_sql),
    (raw_records, raw_records_sql),
    (storage, storage_sql),
    (streams, streams_sql),
]
QUERY_SQL_PAIRS = {
    name.lower(): (getattr(query_module, name.lower()), sql)
    for query_module, sql_module in MODULES
    for name, sql in vars(sql_module).items()
    if name.isupper() and hasattr(query_module, name.lower())
}
# These queries fail on empty tables; other tests cover that case.
QUERIES_REQUIRING_ROWS = {
    "bootstrap_backfill",
    "generate_all_datasets",
    "guard_daily_run",
    "key_pools",
    "related_rows",
    "sample_recent_keys",
}


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_query_matches_sql(spark, any_dir, name):
    query, sql = QUERY_SQL_PAIRS[name]
    assert_matches_sql(query(spark, any_dir), sql, any_dir)


@pytest.mark.parametrize(
    "name", [name for name in QUERY_SQL_PAIRS if name not in QUERIES_REQUIRING_ROWS]
)
def test_query_matches_sql_on_empty_tables(spark, empty_dir, name):
    query, sql = QUERY_SQL_PAIRS[name]
    assert_matches_sql(query(spark, empty_dir), sql, empty_dir)

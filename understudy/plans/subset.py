"""Extract a subset of the history: selected rows of one dataset plus all related rows."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from understudy.functions.sql import ident
from understudy.operators.columns import Tables
from understudy.operators.joins import lookup_join
from understudy.session import map_concurrently, create_local_df
from understudy.settings import Catalog, Dataset
from understudy.sources.folders import Folder
from understudy.sources.parquet import replace_tables

_REPORT_SCHEMA = "dataset string, source_rows bigint, subset_rows bigint"


def extract_subset(
    catalog: Catalog, tables: Tables, root: str, condition: str, target: Folder
) -> DataFrame:
    """Write a subset of the tables, starting from the ``root`` IDs that match a SQL condition.

    The subset contains all rows with those IDs, their descendants, and the parent rows they
    reference. Each step reads the previous step's written output to avoid recomputing its joins.
    Returns the source and written row counts for each dataset.
    """
    root_df = tables[root].filter(condition)
    if id_column := catalog[root].id_column:
        root_df = _filter_by_keys(tables[root], root_df.select(ident(id_column)))
    subset = replace_tables(target, {root: root_df})

    for level in catalog.levels():
        child_tables = {
            dataset.name: reduce(_filter_by_keys, key_dfs, tables[dataset.name])
            for dataset in level
            if (key_dfs := _keys_from_parents(dataset, subset))
        }
        subset |= replace_tables(target, child_tables)
    for level in reversed(catalog.levels()):
        parent_tables = {
            name: _filter_by_any_keys(
                tables[name], _keys_from_children(catalog, name, subset)
            )
            for name in (dataset.name for dataset in level)
            if name not in subset
        }
        subset |= replace_tables(target, parent_tables)

    def count_rows(name: str) -> tuple[str, int, int]:
        return name, tables[name].count(), subset[name].count()

    return create_local_df(
        target.spark, map_concurrently(target.spark, count_rows, subset), _REPORT_SCHEMA
    )


def _keys_from_parents(dataset: Dataset, subset: Tables) -> list[DataFrame]:
    """Return the valid foreign key values for each dependency on a parent in the subset."""
    return [
        subset[dep.dataset].selectExpr(dep.parent_key_as_foreign)
        for dep in dataset.dependencies
        if dep.dataset in subset
    ]


def _keys_from_children(
    catalog: Catalog, parent: str, subset: Tables
) -> list[DataFrame]:
    """Return the ``parent`` keys referenced by each foreign key of its children in the subset."""
    return [
        child_df.selectExpr(f"{ident(dep.foreign_key)} AS {ident(dep.reference_key)}")
        for child, child_df in subset.items()
        for dep in catalog[child].dependencies
        if dep.dataset == parent
    ]


def _filter_by_keys(rows: DataFrame, keys: DataFrame, how: str = "semi") -> DataFrame:
    """Filter ``rows`` with a semi or anti join on ``keys``, preserving column order."""
    return lookup_join(rows, keys.distinct(), keys.columns, how).select(
        *map(ident, rows.columns)
    )


def _filter_by_any_keys(rows: DataFrame, key_dfs: Sequence[DataFrame]) -> DataFrame:
    """Return each row that matches any of ``key_dfs`` once, even if their join keys differ."""
    if not key_dfs:
        return rows.limit(0)
    first, *rest = key_dfs
    matched_df = _filter_by_keys(rows, first)
    return (
        matched_df.union(
            _filter_by_any_keys(_filter_by_keys(rows, first, "anti"), rest)
        )
        if rest
        else matched_df
    )

"""Remove historical rows that violate referential integrity, in dependency order."""

from functools import partial

from pyspark.sql import DataFrame

from understudy.functions.sql import aggregate, ident, literal, union_all
from understudy.operators.columns import Tables
from understudy.operators.joins import lookup_join
from understudy.session import map_concurrently_to_dict, map_concurrently
from understudy.settings import Catalog, Dataset, Dependency
from understudy.sources.folders import Folder
from understudy.sources.parquet import replace_tables
from understudy.sources.scratch import pin

QUARANTINE = "quarantine"

# Prefixes for reject_reason, each followed by the foreign key column name.
ORPHAN, CASCADED = "orphan: ", "cascaded: "


def drop_orphans(catalog: Catalog, tables: Tables, target: Folder) -> DataFrame:
    """Write the tables, excluding orphan rows and rows whose parents were all rejected.

    Rejected rows go to the ``quarantine`` subfolder with a ``reject_reason``. Null keys never match.
    Returns direct orphan, cascaded and kept row counts per dataset, read back from the output.
    """
    validated: dict[str, DataFrame] = {}
    for level in catalog.levels():
        validated |= map_concurrently_to_dict(
            target.spark,
            lambda name: _with_reject_reason(catalog[name], tables[name], validated),
            (dataset.name for dataset in level),
        )
    outputs = {}
    for name, df in validated.items():
        outputs[name] = df.filter("reject_reason IS NULL").drop("reject_reason")
        if catalog[name].dependencies:
            outputs[f"{QUARANTINE}/{name}"] = df.filter("reject_reason IS NOT NULL")
    written = replace_tables(target, outputs)
    return union_all(
        _summarize_orphans(name, written[name], written.get(f"{QUARANTINE}/{name}"))
        for name in validated
    )


def _with_reject_reason(
    dataset: Dataset, rows: DataFrame, parents: Tables
) -> DataFrame:
    """Add ``reject_reason``, null for valid rows. Parent tables must already have this column."""
    deps = dataset.dependencies
    orphan_dfs = map_concurrently(
        rows.sparkSession, partial(_find_orphan_keys, rows, parents), deps
    )
    flagged_df = rows
    direct_cases = []
    cascade_cases = []
    for index, (dep, orphan_df) in enumerate(zip(deps, orphan_dfs)):
        key = dep.foreign_key
        is_direct = f"_is_direct{index}"
        orphan_flags = orphan_df.withColumnRenamed("_is_direct", is_direct)
        flagged_df = lookup_join(
            flagged_df, orphan_flags, [key], "left", keys_like=rows
        )
        direct_cases.append(
            f"WHEN {is_direct} OR {ident(key)} IS NULL THEN {literal(ORPHAN + key)}"
        )
        cascade_cases.append(f"WHEN NOT {is_direct} THEN {literal(CASCADED + key)}")
    reason = (
        f"CASE {' '.join(direct_cases + cascade_cases)} END" if deps else "string(NULL)"
    )
    return flagged_df.selectExpr(
        *map(ident, rows.columns), f"{reason} AS reject_reason"
    )


def _find_orphan_keys(rows: DataFrame, parents: Tables, link: Dependency) -> DataFrame:
    """Return child keys with no valid parent; ``_is_direct`` marks those with no parent at all.

    Only keys are shuffled here. Orphan keys are few, so full rows usually need no shuffle.
    """
    key = ident(link.foreign_key)
    parent_keys = parents[link.dataset].selectExpr(
        link.parent_key_as_foreign, "reject_reason IS NULL"
    )
    all_keys = rows.selectExpr(key, "boolean(NULL) AS _stays").union(parent_keys)
    key_status = aggregate(
        all_keys, [key], "max(_stays) AS _stays", "max(_stays IS NULL) AS _is_used"
    )
    orphan_keys = key_status.filter("_is_used AND _stays IS NOT TRUE")
    return pin(orphan_keys.selectExpr(key, "_stays IS NULL AS _is_direct"))


def _summarize_orphans(
    name: str, valid_df: DataFrame, rejected_df: DataFrame | None
) -> DataFrame:
    reasons = valid_df.selectExpr("string(NULL) AS reject_reason")
    if rejected_df is not None:
        reasons = reasons.union(rejected_df.select("reject_reason"))
    return reasons.selectExpr(
        f"{literal(name)} AS dataset",
        f"count_if(startswith(reject_reason, '{ORPHAN}')) AS direct_orphans",
        f"count_if(startswith(reject_reason, '{CASCADED}')) AS cascaded_rows",
        "count_if(reject_reason IS NULL) AS kept_rows",
    )

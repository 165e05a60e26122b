"""Write copies of stored batches with foreign keys repaired, or upserted into the history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from understudy.errors import SettingsError
from understudy.functions.draws import DEFAULT_SEED, Draws
from understudy.functions.sql import aggregate, ident, idents
from understudy.operators.columns import Tables
from understudy.operators.keys import ParentKeys, repair_foreign_keys
from understudy.settings import RECENT, Dataset
from understudy.sources.folders import Folder
from understudy.sources.parquet import replace_tables
from understudy.sources.versioned import VersionedTable


def repair_batches(
    dataset: Dataset,
    df: DataFrame,
    parent_tables: Tables,
    target: Folder,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Write a copy of ``df`` with every null or orphaned foreign key replaced by a valid one.

    ``<column>_repaired`` flags the changed rows. A ``recent`` key is sampled from parent rows with
    the same ``batch_date`` where possible. Returns the table read back from ``target``.
    """
    if not dataset.dependencies:
        raise SettingsError(f"{dataset.name} has no foreign keys to repair")
    parent_keys = {}
    for dep in dataset.dependencies:
        parent_df = parent_tables[dep.dataset]
        both_dated = "batch_date" in df.columns and "batch_date" in parent_df.columns
        group_col = (
            "batch_date" if dep.sample_strategy == RECENT and both_dated else None
        )
        parent_keys[dep.foreign_key] = ParentKeys(
            parent_df, dep.reference_key, group_col
        )
    repaired_df = repair_foreign_keys(
        df, parent_keys, Draws.of(seed, "row_id").within("repair", dataset.name)
    )
    table_name = f"{dataset.name}_repaired"
    return replace_tables(target, {table_name: repaired_df})[table_name]


def merge_batches(
    history_df: DataFrame,
    batches_df: DataFrame,
    key_col: str,
    order_cols: Sequence[str],
    target: str,
) -> DataFrame:
    """Upsert stored batches into a copy of the history and return the written table.

    Keeps one row per non-null key: the latest batch row or, if there is none, the history row that
    ranks highest by ``order_cols``. ``action`` records whether it was inserted, updated or kept.
    Writes a new table version at ``target``, so an interrupted merge does not affect readers.
    """
    other_cols = [
        name for name in history_df.columns if name not in (key_col, *order_cols)
    ]
    batch_col = next(
        name for name in ("batch_date", "batch_no") if name in batches_df.columns
    )
    sort_key_sql = idents([batch_col, "row_id", *order_cols, *other_cols])
    updates_df = batches_df.selectExpr(
        *map(ident, history_df.columns), batch_col, "row_id", "true AS _new"
    )
    combined_df = history_df.selectExpr("*", "false AS _new").unionByName(
        updates_df, allowMissingColumns=True
    )
    deduplicated_df = aggregate(
        combined_df.filter(f"{ident(key_col)} IS NOT NULL"),
        [ident(key_col)],
        f"max(struct(_new, {sort_key_sql})) AS _winner",
        "bool_and(_new) AS _only_new",
    )
    merged_df = deduplicated_df.selectExpr(
        *(
            ident(name) if name == key_col else f"_winner.{ident(name)}"
            for name in history_df.columns
        ),
        f"_winner.{batch_col}",
        "if(_winner._new, if(_only_new, 'inserted', 'updated'), 'kept') AS action",
    )
    table = VersionedTable(history_df.sparkSession, target)
    table.replace(merged_df)
    return table.read()

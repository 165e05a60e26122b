"""Report on the parent tables that a new batch sampled its foreign keys from."""

from dataclasses import replace

from pyspark.sql import DataFrame

from understudy.functions.sql import aggregate, ident
from understudy.operators.integrity import check_foreign_key
from understudy.operators.keys import get_candidate_keys
from understudy.plans.batches import StoredRun
from understudy.plans.workspace import Workspace
from understudy.session import create_local_df
from understudy.settings import Dependency

_REPORT_SCHEMA = """status string, file_name string, row_count bigint, key_count bigint,
    orphan_rows bigint, column_count int, size_mib double, error string"""


def key_supply_report(
    workspace: Workspace, batch: StoredRun, dep: Dependency
) -> DataFrame:
    """Return one row per ``read`` or ``skipped`` parent table, plus one for the ``written`` batch.

    Read tables report row and distinct key counts; skipped tables report their ``error``. Batch
    metrics come from the stored data. The batch's ``key_count`` covers all readable parent tables,
    falling back to the parent's history if they have no keys. ``orphan_rows`` counts the batch
    rows whose foreign key is not among those keys.
    """
    parent = workspace.catalog[dep.dataset]
    output = workspace.output
    key_col = ident(dep.reference_key)
    inspection = output.inspect(parent)
    table_names = [
        name for name in inspection.tables.tables if name not in batch.skipped
    ]
    readable = replace(
        inspection, tables=inspection.tables.only(table_names)
    ).require_whole()
    parent_df = readable.select("file_name", dep.reference_key).selectExpr(
        "*", "true AS _is_row"
    )
    file_names_df = create_local_df(
        workspace.spark, zip(table_names), "file_name string"
    )
    combined_df = parent_df.unionByName(file_names_df, allowMissingColumns=True)
    read_stats_df = aggregate(
        combined_df,
        ["'read' AS status", "file_name"],
        "count_if(_is_row) AS row_count",
        f"count(DISTINCT {key_col}) AS key_count",
    )

    keys_df = get_candidate_keys(
        dep.reference_key, combined_df, workspace.history.read(parent)
    )
    write_stats_df = check_foreign_key(
        batch.rows, dep.foreign_key, keys_df, "key_value"
    ).selectExpr(
        "'written' AS status",
        "child_rows AS row_count",
        "parent_keys AS key_count",
        "orphan_rows",
        f"{batch.column_count} AS column_count",
        f"{batch.size_mib}D AS size_mib",
    )

    skipped_rows = (
        ("skipped", name, None, None, None, None, None, batch.skipped[name])
        for name in output.table_names(parent)
        if name in batch.skipped
    )
    report_df = create_local_df(workspace.spark, skipped_rows, _REPORT_SCHEMA)
    for stats_df in (read_stats_df, write_stats_df):
        report_df = report_df.unionByName(stats_df, allowMissingColumns=True)
    return report_df

"""Compact a dataset's batch tables into a single table."""

from pyspark.sql import DataFrame

from understudy.errors import RunRefusedError
from understudy.functions.sql import aggregate, ident, with_columns
from understudy.operators.joins import lookup_join, with_accurate_size_stats
from understudy.operators.ordering import with_running_totals
from understudy.session import create_local_df, task_count
from understudy.settings import Dataset
from understudy.sources import parquet
from understudy.sources.changes import FolderTransaction
from understudy.sources.folders import Folder
from understudy.sources.inspection import Inspection
from understudy.sources.output import PROVENANCE_COLUMNS, OutputFolder, compacted_name
from understudy.sources.parts import FILE_KEY, list_parts
from understudy.sources.scratch import pin

_ROWS_PER_CHUNK = 16_384


def compact(output: OutputFolder, dataset: Dataset) -> DataFrame | None:
    """Concatenate the dataset's tables in name order and return the result read back from storage.

    No row is dropped or modified. ``row_no`` is its position and ``source_file`` its source table.
    Returns None if the dataset has no tables.

    Fails if any part file is empty or unreadable. The source tables are retired in the same commit
    that publishes the compacted table, and only if that table is intact, its row count matches the
    source footers, and no source part file changed during compaction.
    """
    output.recover()
    folder = output.folder
    names = output.table_names(dataset)
    if not names:
        return None
    listing = list_parts(folder, names)
    inspection = Inspection.of_listing(folder, listing)
    row_count = sum(inspection.row_counts().values())
    files = [(part.key, name) for name, parts in listing.items() for part in parts]
    sources_df = create_local_df(
        output.spark, files, "_file bigint, source_file string"
    )
    merged_df = _concat_in_order(
        output.scan(dataset, inspection), sources_df, row_count
    )
    transaction = FolderTransaction(folder)
    target = compacted_name(dataset)
    parquet.write_table(merged_df, transaction.staging_path(target))
    staged = Inspection.of(Folder(output.spark, transaction.staging_path("")), [target])
    if (staged_count := staged.require_whole().row_counts()[target]) != row_count:
        raise RunRefusedError(f"{target} would hold {staged_count} of {row_count} rows")
    if list_parts(folder, names) != listing:
        raise RunRefusedError(
            f"the tables of {dataset.name} changed while they were compacted"
        )
    for name in names:
        if name != target:
            transaction.retire(name)
    transaction.publish(target)
    transaction.commit()
    return parquet.read_table(output.spark, folder.path(target), merged_df.schema)


def _concat_in_order(df: DataFrame, sources_df: DataFrame, row_count: int) -> DataFrame:
    """Number and order the rows by source table, then by position within that table.

    A scan of only the row IDs computes each chunk's starting offset in the result. Full rows are
    then shuffled once, directly to their output partition.
    """
    # Previously compacted tables keep their order; files without row IDs keep their physical order.
    order_cols = [name for name in ("row_no", "row_id") if name in df.columns]
    sort_key = f"coalesce({', '.join(order_cols)}, _metadata.row_index)"
    data_cols = [ident(name) for name in df.columns if name not in PROVENANCE_COLUMNS]
    chunked_df = df.selectExpr(
        FILE_KEY,
        f"{sort_key} AS _place",
        f"{sort_key} DIV {_ROWS_PER_CHUNK} AS _stretch",
        *data_cols,
    )
    file_chunks = pin(
        aggregate(chunked_df, ["_file", "_stretch"], "count(*) AS n").join(
            sources_df, "_file"
        )
    )
    chunk_keys = ["source_file", "_stretch"]
    sizes = aggregate(file_chunks, chunk_keys, "sum(n) AS n", "0 AS _all")
    offsets = file_chunks.join(
        with_running_totals(sizes, ["_all"], chunk_keys, ["n"]), chunk_keys
    ).selectExpr("_file", *chunk_keys, "n_before AS _start")
    num_partitions = task_count(df.sparkSession, row_count)
    partitioned_df = with_columns(
        lookup_join(
            chunked_df, with_accurate_size_stats(offsets), ["_file", "_stretch"]
        ),
        _task=f"int(_start DIV {row_count // num_partitions + 1})",
    ).repartitionById(num_partitions, "_task")
    chunk_row_no = (
        "row_number() OVER (PARTITION BY _start, _task ORDER BY _place, _file)"
    )
    return partitioned_df.selectExpr(
        f"_start + {chunk_row_no} AS row_no", "source_file", *data_cols
    )

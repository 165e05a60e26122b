"""Read and write Parquet tables in a folder. A table is a single file or a folder of part files."""

from collections.abc import Mapping, Sequence
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from understudy.errors import MissingInputError
from understudy.functions.sql import ident
from understudy.session import map_concurrently, create_local_df
from understudy.sources.changes import FolderTransaction, recover_pending_commit
from understudy.sources.folders import Folder, without_globbing
from understudy.sources.inspection import Inspection
from understudy.sources.parts import Listing, list_parts, scan_tables, source_table_expr

SUFFIX = ".parquet"
BYTES_PER_MIB = 1_048_576

_INVENTORY_SCHEMA = """is_total boolean, file_name string, row_count bigint, column_count int,
    size_mib double"""


def write_table(rows: DataFrame, path: str, partition_by: str | None = None) -> None:
    """Write Snappy-compressed Parquet to a path that does not exist yet."""
    rows.write.parquet(path, partitionBy=partition_by, compression="snappy")


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read one table. Passing a schema avoids a schema inference job."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(without_globbing(path))


def replace_tables(
    folder: Folder, tables: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write each table as ``<name>.parquet`` and return DataFrames backed by the new files.

    Existing tables with the same names stay in place until all new ones are fully written.
    """
    if not tables:
        return {}
    recover_pending_commit(folder)
    txn = FolderTransaction(folder)
    map_concurrently(
        folder.spark,
        lambda name: write_table(tables[name], txn.staging_path(name + SUFFIX)),
        tables,
    )
    for name in tables:
        txn.publish(name + SUFFIX)
    txn.commit()
    return {
        name: read_table(folder.spark, folder.path(name + SUFFIX), df.schema)
        for name, df in tables.items()
    }


def table_names(folder: Folder, pattern: str = "*" + SUFFIX) -> list[str]:
    """List the tables whose full name matches a glob pattern, in code point order."""
    visible_names = (entry.name for entry in folder.entries() if not entry.is_hidden)
    return [name for name in visible_names if fnmatchcase(name, pattern)]


def require_table_names(folder: Folder, pattern: str) -> list[str]:
    """Like :func:`table_names`, but raise ``MissingInputError`` if no table matches."""
    names = table_names(folder, pattern)
    if not names:
        raise MissingInputError(f"no file matches {pattern} in {folder.root}")
    return names


def read_matching(
    folder: Folder,
    pattern: str,
    columns: Sequence[str] | None = None,
    *,
    source_column: str | None = None,
    skip_unreadable: bool = False,
) -> DataFrame:
    """Read all tables matching a glob pattern into one DataFrame.

    Schema mismatches raise an error, because Spark would silently drop columns or fill them
    with nulls. So do zero-byte files, which Spark would silently skip. With
    ``skip_unreadable``, corrupt files are skipped and schemas are merged instead.
    ``source_column`` adds a column with each row's source table name.
    """
    listing = list_parts(folder, require_table_names(folder, pattern))
    select_exprs = [ident(name) for name in columns] if columns else ["*"]
    if source_column:
        select_exprs.append(f"{source_table_expr(folder)} AS {ident(source_column)}")
    return read_listed(folder, listing, skip_unreadable).selectExpr(*select_exprs)


def read_listed(
    folder: Folder, listing: Listing, skip_unreadable: bool = False
) -> DataFrame:
    """Like :func:`read_matching`, but use an existing part file listing."""
    if skip_unreadable:
        return scan_tables(
            folder, list(listing), mergeSchema=True, ignoreCorruptFiles=True
        )
    schema = Inspection.of_listing(folder, listing).require_whole().common_schema()
    return scan_tables(folder, list(listing), schema)


def build_inventory(folder: Folder, pattern: str = "*" + SUFFIX) -> DataFrame:
    """Report the row count, column count and size of each table, plus a totals row.

    Only Parquet footers are read. If a table has an empty or unreadable part file, its row count
    and the total row count are unknown and reported as null.
    """
    return inventory_from_inspection(
        Inspection.of(folder, table_names(folder, pattern))
    )


def inventory_from_inspection(inspection: Inspection) -> DataFrame:
    """Like :func:`build_inventory`, but use an existing inspection."""
    row_counts = inspection.row_counts()
    corrupt_tables = inspection.damaged()
    table_stats = [
        (
            False,
            name,
            None if name in corrupt_tables else row_counts[name],
            len({field.name for part in parts for field in part.fields}),
            sum(part.file.size for part in parts) / BYTES_PER_MIB,
        )
        for name, parts in inspection.tables.items()
    ]
    size_mib = sum(part.file.size for part in inspection.parts()) / BYTES_PER_MIB
    totals_row = (
        True,
        None,
        None if corrupt_tables else sum(row_counts.values()),
        None,
        size_mib,
    )
    return create_local_df(
        inspection.folder.spark, [*table_stats, totals_row], _INVENTORY_SCHEMA
    )

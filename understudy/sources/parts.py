"""List and scan Parquet data files. A table is a single file or a folder of part files."""

import hashlib
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from understudy.sources.folders import Folder, is_hidden, without_globbing

# Identifies a row's source file. Grouping by this hash is much cheaper than grouping by path.
FILE_KEY = "xxhash64(_metadata.file_path) AS _file"


class PartFile(NamedTuple):
    """A data file's relative path, size in bytes, modification time in ms and ``FILE_KEY``."""

    name: str
    size: int = 0
    modified: int = 0
    key: int | None = None


Listing = dict[str, list[PartFile]]


def list_parts(folder: Folder, tables: Sequence[str]) -> Listing:
    """List each table's part files by name, excluding markers and checksums. No file is opened.

    Spark does the listing, in parallel when there are many files. Its readers silently skip
    zero-byte files, so those are taken from ``inputFiles()``.
    """
    listing: Listing = {table: [] for table in tables}
    if not tables:
        return listing
    reader = folder.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(_paths(folder, tables))
    metadata_df = files_df.selectExpr(
        "_metadata.file_path", "length", "unix_millis(modificationTime)", FILE_KEY
    ).coalesce(folder.spark.sparkContext.defaultParallelism)
    metadata_by_name = {
        folder.name_of(url): metadata for url, *metadata in metadata_df.collect()
    }
    for name in sorted(map(folder.name_of, files_df.inputFiles())):
        if not is_hidden(name.rpartition("/")[2]):
            listing[name.partition("/")[0]].append(
                PartFile(name, *metadata_by_name.get(name, ()))
            )
    return listing


def fingerprint(parts: Iterable[PartFile], *settings: object) -> str:
    """Hash the name, size and modification time of each part file together with the settings."""
    metadata = [(part.name, part.size, part.modified) for part in parts]
    return hashlib.sha256(repr((metadata, settings)).encode()).hexdigest()[:32]


def scan_tables(
    folder: Folder,
    names: Sequence[str],
    schema: StructType | str | None = None,
    **options: bool,
) -> DataFrame:
    """Read multiple tables or part files from the folder in a single scan."""
    reader = folder.spark.read if schema is None else folder.spark.read.schema(schema)
    return reader.options(**options).parquet(*_paths(folder, names))


def source_table_expr(folder: Folder) -> str:
    """Return a SQL expression for the name of a row's source table within the folder."""
    table_url = f"substring_index(_metadata.file_path, '/', {folder.depth + 1})"
    name = f"substring_index({table_url}, '/', -1)"
    return f"if(contains({name}, '%'), url_decode(replace({name}, '+', '%2B')), {name})"


def _paths(folder: Folder, names: Sequence[str]) -> list[str]:
    return [without_globbing(folder.path(name)) for name in names]

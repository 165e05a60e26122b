"""Inspect the schema, row count and readability of every file in a set of Parquet tables.

Spark infers a table's schema from one file and skips zero-byte files, which can silently drop
columns and rows. An inspection holds a small metadata record per file instead, and is the starting
point for every job that reads stored tables.
"""

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from understudy.errors import (
    STEP_FAILURES,
    SchemaMismatchError,
    UnreadableFileError,
    summarize_error,
)
from understudy.functions.sql import aggregate, ident, union_all
from understudy.session import map_concurrently_to_dict
from understudy.sources.folders import Folder
from understudy.sources.footers import read_footers
from understudy.sources.parts import (
    FILE_KEY,
    Listing,
    PartFile,
    list_parts,
    scan_tables,
)


class InspectedPart(NamedTuple):
    """A part file with its row count and schema fields, or an ``error`` if it is unreadable."""

    file: PartFile
    row_count: int = 0
    fields: tuple[StructField, ...] = ()
    error: str | None = None


@dataclass(frozen=True)
class Inspection:
    """Inspection results for part files in a folder, grouped by table name."""

    folder: Folder
    tables: Mapping[str, Sequence[InspectedPart]]

    @classmethod
    def of(cls, folder: Folder, table_names: Sequence[str]) -> Self:
        """List the tables and read all footers. The job count does not grow with the file count."""
        return cls.of_listing(folder, list_parts(folder, table_names))

    @classmethod
    def of_listing(cls, folder: Folder, listing: Listing) -> Self:
        footers = read_footers(
            folder, [part for parts in listing.values() for part in parts]
        )
        sample_files = {
            footer.layout: name for name, footer in footers.items() if footer.layout
        }

        def infer_schema(
            schema_hash: str,
        ) -> tuple[tuple[StructField, ...], str | None]:
            """Return the fields Spark infers from a file with this schema hash, or the error."""
            try:
                return (
                    tuple(scan_tables(folder, [sample_files[schema_hash]]).schema),
                    None,
                )
            except STEP_FAILURES as error:
                return (), summarize_error(error)

        inferred_schemas = map_concurrently_to_dict(
            folder.spark, infer_schema, sample_files
        )

        def inspect_part(part: PartFile) -> InspectedPart:
            row_count, schema_hash, error = footers[part.name]
            fields, error = inferred_schemas.get(schema_hash, ((), error))
            return InspectedPart(part, 0 if error else row_count, fields, error)

        return cls(
            folder,
            {name: list(map(inspect_part, parts)) for name, parts in listing.items()},
        )

    def parts(self) -> Iterator[InspectedPart]:
        return (part for parts in self.tables.values() for part in parts)

    def row_counts(self) -> dict[str, int]:
        """Return each table's row count, counting only readable part files."""
        return {
            name: sum(p.row_count for p in parts) for name, parts in self.tables.items()
        }

    def damaged(self) -> dict[str, str]:
        """Return the first error for each table that has an unreadable part file or no files."""

        def get_first_error(parts: Sequence[InspectedPart]) -> str | None:
            errors = (f"{part.file.name}: {part.error}" for part in parts if part.error)
            return next(errors, None) if parts else "it has no part file"

        return {
            name: error
            for name, parts in self.tables.items()
            if (error := get_first_error(parts))
        }

    def only(self, table_names: Iterable[str]) -> Self:
        return replace(self, tables={name: self.tables[name] for name in table_names})

    def whole(self) -> Self:
        """Exclude corrupt tables so that no table is read partially."""
        table_errors = self.damaged()
        return self.only(name for name in self.tables if name not in table_errors)

    def require_whole(self) -> Self:
        """Return this inspection, or raise ``UnreadableFileError`` if any table is corrupt."""
        require_readable(self.folder, self.damaged())
        return self

    def with_column(self, column: str) -> Self:
        """Keep only tables where at least one part file has the column, even if it is all null."""
        return self.only(
            name
            for name, parts in self.tables.items()
            if any(field.name == column for part in parts for field in part.fields)
        )

    def decoded(self, columns: Collection[str] | None = None) -> Self:
        """Fully scan ``columns`` (default: all) to detect corrupt data in files with valid footers.

        Runs as one job. Spark stops reading a file at the point of corruption, so a corrupt file
        yields fewer rows than its footer reports.
        """
        count_dfs = []
        for df in self.scans(columns, ignoreCorruptFiles=True):
            non_null_count = " + ".join(
                ["0", *(f"count({ident(name)})" for name in df.columns)]
            )
            count_dfs.append(
                aggregate(
                    df, [FILE_KEY], "count(*) AS n", f"{non_null_count} AS filled"
                )
            )
        decoded_counts = (
            {key: n for key, n, _ in union_all(count_dfs).collect()}
            if count_dfs
            else {}
        )

        def validate_row_count(part: InspectedPart) -> InspectedPart:
            if (count := decoded_counts.get(part.file.key, 0)) == part.row_count:
                return part
            error = f"only {count} of its {part.row_count} rows can be decoded"
            return InspectedPart(part.file, error=error)

        tables = {
            name: list(map(validate_row_count, parts))
            for name, parts in self.tables.items()
        }
        return replace(self, tables=tables)

    def scans(
        self, columns: Collection[str] | None = None, **options: bool
    ) -> list[DataFrame]:
        """Return one DataFrame per group of readable files that share a schema for ``columns``.

        All columns are read by default. Each DataFrame has the requested columns present in its
        files, in their stored types. Differences in other columns do not affect the grouping.
        """
        paths_by_schema: dict[tuple[StructField, ...], list[str]] = defaultdict(list)
        for table, parts in self.tables.items():
            table_files_by_schema = defaultdict(list)
            for part in parts:
                if not part.error:
                    selected_fields = (
                        f for f in part.fields if columns is None or f.name in columns
                    )
                    table_files_by_schema[tuple(selected_fields)].append(part.file.name)
            for fields, paths in table_files_by_schema.items():
                paths_by_schema[fields] += (
                    [table] if len(paths) == len(parts) else paths
                )
        return [
            scan_tables(self.folder, paths, StructType(list(fields)), **options)
            for fields, paths in paths_by_schema.items()
        ]

    def schemas(self) -> dict[str, StructType]:
        """Return the distinct schemas of readable files, each keyed by the first file using it."""
        fields_by_file: dict[str, tuple[StructField, ...]] = {}
        for part in self.parts():
            if not part.error and part.fields not in fields_by_file.values():
                fields_by_file[part.file.name] = part.fields
        return {
            name: StructType(list(fields)) for name, fields in fields_by_file.items()
        }

    def common_schema(self) -> StructType:
        """Return the schema shared by all part files, or raise ``SchemaMismatchError``."""
        (first_name, schema), *others = self.schemas().items()
        for name, other_schema in others:
            if other_schema.simpleString() != schema.simpleString():
                raise SchemaMismatchError(
                    f"{name} has {other_schema.simpleString()} but {first_name} has {schema.simpleString()}"
                )
        return schema

    def merged_schema(self) -> StructType:
        """Merge the schemas of all part files, raising ``SchemaMismatchError`` on type conflicts."""
        schemas = self.schemas()
        fields = {
            field.name: field
            for schema in reversed(schemas.values())
            for field in schema
        }
        for name, schema in schemas.items():
            if conflicts := [
                f.name for f in schema if _type_name(f) != _type_name(fields[f.name])
            ]:
                raise SchemaMismatchError(
                    f"{name} has other types for {conflicts} than the rest"
                )
        return StructType(list(fields.values()))


def require_readable(folder: Folder, table_errors: Mapping[str, str]) -> None:
    """Raise ``UnreadableFileError`` for the first table in ``table_errors``, if any."""
    for name, reason in table_errors.items():
        raise UnreadableFileError(f"{folder.path(name)} cannot be read: {reason}")


def _type_name(field: StructField) -> str:
    return field.dataType.simpleString()

"""A table that is updated by adding numbered versions, so it stays readable during writes."""

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from understudy.errors import MissingInputError
from understudy.functions.sql import aggregate, ident, idents, literal, with_columns
from understudy.sources.changes import STAGING
from understudy.sources.folders import Folder
from understudy.sources.parquet import write_table
from understudy.sources.parts import scan_tables

# After this many incremental versions, the next write compacts the table to keep reads fast.
MAX_UPSERTS_IN_A_ROW = 64

_VERSION_NAME = re.compile(r"([0-9]{12})-(whole|added)")


@dataclass(frozen=True)
class _Version:
    number: int
    is_whole: bool

    @property
    def name(self) -> str:
        return f"{self.number:012d}-{'whole' if self.is_whole else 'added'}"


class VersionedTable:
    """A table stored as Parquet folders, each a full snapshot or an incremental version.

    If the table has ``keys``, added rows are upserted by key. Once fully written, a version is
    published with a single rename. Writes are idempotent per version number, so a stream can
    safely replay a micro-batch.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str] = ()
    ) -> None:
        self._folder = Folder(spark, path)
        self._keys = list(keys)
        self.name = self._folder.root.rpartition("/")[2]

    def latest_version(self) -> int | None:
        return max((version.number for version in self._live_versions()), default=None)

    def has_version(self, version_no: int) -> bool:
        """Return whether this version or a later one has been written."""
        latest = self.latest_version()
        return latest is not None and latest >= version_no

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        versions = self._live_versions()
        if not versions:
            raise MissingInputError(f"nothing was written to {self._folder.root}")
        rows = self._scan(versions)
        if self._keys and len(versions) > 1:
            return self._newest_per_key(rows)
        return rows.drop("_version")

    def replace(self, rows: DataFrame, version_no: int | None = None) -> None:
        """Overwrite the table with a snapshot of ``rows``, by default as the next version."""
        if version_no is None:
            version_no = (self.latest_version() or 0) + 1
        if not self.has_version(version_no):
            self._write(rows, _Version(version_no, is_whole=True))

    def add(self, rows: DataFrame, version_no: int) -> None:
        """Append rows, or upsert them if the table has keys."""
        if self.has_version(version_no):
            return
        versions = self._live_versions()
        if len(versions) > MAX_UPSERTS_IN_A_ROW:
            combined_df = self._scan(versions).unionByName(
                with_columns(rows, _version=literal(version_no))
            )
            snapshot_df = (
                self._newest_per_key(combined_df) if self._keys else combined_df
            )
            self._write(snapshot_df, _Version(version_no, is_whole=True))
        else:
            self._write(rows, _Version(version_no, is_whole=not versions))

    def _live_versions(self) -> list[_Version]:
        """Return the latest full snapshot and the incremental versions after it."""
        live_versions: list[_Version] = []
        for entry in self._folder.entries():
            if match := _VERSION_NAME.fullmatch(entry.name):
                version = _Version(int(match[1]), match[2] == "whole")
                live_versions = (
                    [version] if version.is_whole else [*live_versions, version]
                )
        return live_versions

    def _scan(self, versions: Sequence[_Version]) -> DataFrame:
        return scan_tables(self._folder, [version.name for version in versions])

    def _newest_per_key(self, rows: DataFrame) -> DataFrame:
        columns = idents(name for name in rows.columns if name != "_version")
        latest_row_expr = f"max_by(struct({columns}), _version) AS _row"
        return aggregate(
            rows, [ident(key) for key in self._keys], latest_row_expr
        ).select("_row.*")

    def _write(self, rows: DataFrame, version: _Version) -> None:
        staging_path = f"{STAGING}/{uuid.uuid4().hex}"
        write_table(
            with_columns(rows, _version=literal(version.number)),
            self._folder.path(staging_path),
        )
        self._folder.move(staging_path, version.name)

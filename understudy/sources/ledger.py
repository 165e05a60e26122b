"""A ledger of parent tables verified by a full scan, so that each is verified only once.

Each verified table gets a *ledger entry*: an empty marker file under ``_verified``, whose name
encodes the table's batch range and a digest of its part files' names, sizes and timestamps.
Verifying a dataset then takes two listings and opens only new or changed tables. The batch ranges
also allow pruning tables by date without opening any file.

The ledger is append-only. Losing an entry only causes its table to be scanned again.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from understudy.functions.sql import aggregate
from understudy.settings import Dataset
from understudy.sources.inspection import Inspection
from understudy.sources.output import OutputFolder
from understudy.sources.parts import Listing, fingerprint, list_parts
from understudy.sources.stored import ARCHIVE, StoredBatches

VERIFIED_DIR = "_verified"

# Batch numbers are days since the Unix epoch, or run numbers. Rows without a batch sort first.
NO_BATCH = -(2**31)
_EPOCH = date(1970, 1, 1)


class LedgerEntry(NamedTuple):
    """A table's file digest and batch range. ``batches`` is empty if the table has no rows."""

    digest: str
    batches: range

    @classmethod
    def from_name(cls, name: str) -> Self:
        digest, start, stop = name.split("_")
        return cls(digest, range(int(start), int(stop)))

    @property
    def name(self) -> str:
        return f"{self.digest}_{self.batches.start}_{self.batches.stop}"


@dataclass(frozen=True)
class VerifiedBatches:
    """Verification results for a dataset.

    ``receipts`` maps valid tables to ledger entries, and ``damaged`` maps corrupt tables to errors.
    """

    output: OutputFolder
    dataset: Dataset
    receipts: Mapping[str, LedgerEntry]
    damaged: Mapping[str, str]
    listing: Listing
    opened: Inspection

    @classmethod
    def of(
        cls, output: OutputFolder, dataset: Dataset, columns: Collection[str]
    ) -> Self:
        """Verify ``columns`` in each table without a ledger entry, and record those that pass.

        Archive integrity is managed externally, so only the archive's batch range is recorded.
        """
        folder = output.folder
        ledger_dir = f"{VERIFIED_DIR}/{dataset.name}"
        listing = list_parts(folder, output.table_names(dataset))
        digests = {
            name: fingerprint(parts, sorted(columns), dataset.date_column)
            for name, parts in (listing | output.archive_listing(dataset)).items()
        }
        stored_entries = (
            LedgerEntry.from_name(e.name)
            for e in folder.entries(ledger_dir)
            if not e.is_hidden
        )
        ledger = {entry.digest: entry for entry in stored_entries}
        unverified_tables = [
            name for name, digest in digests.items() if digest not in ledger
        ]

        unverified_listing = {
            name: listing[name] for name in unverified_tables if name != ARCHIVE
        }
        inspection = Inspection.of_listing(folder, unverified_listing)
        inspection = inspection.decoded(
            {*columns, *_batch_source_columns(dataset, inspection)}
        )
        archive = output.read_archive(dataset) if ARCHIVE in unverified_tables else None
        ranges = _batch_ranges(StoredBatches(dataset, inspection.whole(), archive))
        errors = inspection.damaged()
        for name in unverified_tables:
            if name not in errors:
                entry = ledger[digests[name]] = LedgerEntry(
                    digests[name], ranges.get(name, range(0))
                )
                folder.touch(f"{ledger_dir}/{entry.name}")
        entries = {
            name: ledger[digest]
            for name, digest in digests.items()
            if name not in errors
        }
        return cls(output, dataset, entries, errors, listing, inspection)

    @property
    def latest_batch(self) -> int:
        return max(
            (entry.batches[-1] for entry in self.receipts.values() if entry.batches),
            default=0,
        )

    def read(self, table_names: Collection[str], *columns: str) -> DataFrame:
        """Read ``columns`` and the batch number (``_number``), opening only the named tables."""
        folder = self.output.folder
        inspected = self.opened.tables
        tables = [name for name in table_names if name != ARCHIVE]
        uninspected = {
            name: self.listing[name] for name in tables if name not in inspected
        }
        inspection = Inspection(
            folder, {**inspected, **Inspection.of_listing(folder, uninspected).tables}
        )
        archive = (
            self.output.read_archive(self.dataset) if ARCHIVE in table_names else None
        )
        stored = StoredBatches(
            self.dataset, inspection.only(tables).require_whole(), archive
        )
        return _with_batch_number(stored, *columns)

    def read_batches(
        self, first_batch: int, last_batch: int, *columns: str
    ) -> DataFrame:
        """Like :meth:`read`, but for the rows in an inclusive range of batches."""
        matching_tables = [
            name
            for name, (_, batches) in self.receipts.items()
            if batches and batches[0] <= last_batch and first_batch <= batches[-1]
        ]
        df = self.read(matching_tables, *columns)
        column = self.dataset.batch_column
        if last_batch == NO_BATCH:
            return df.filter(f"{column} IS NULL")
        # Filter on the stored column so that predicate pushdown can skip row groups.
        template = "date_from_unix_date({})" if self.dataset.date_column else "{}"
        return df.filter(
            f"{column} BETWEEN {template.format(first_batch)} AND {template.format(last_batch)}"
        )


def batch_number(batch: date | int) -> int:
    return (batch - _EPOCH).days if isinstance(batch, date) else batch


def mark_verified(
    output: OutputFolder,
    dataset: Dataset,
    name: str,
    columns: Collection[str],
    batches: range,
) -> None:
    """Add a ledger entry for a table this job just wrote, so it needs no verification scan."""
    (parts,) = list_parts(output.folder, [name]).values()
    entry = LedgerEntry(
        fingerprint(parts, sorted(columns), dataset.date_column), batches
    )
    output.folder.touch(f"{VERIFIED_DIR}/{dataset.name}/{entry.name}")


def _batch_source_columns(dataset: Dataset, inspection: Inspection) -> set[str]:
    """Return the columns needed to determine each row's batch."""
    if all(
        dataset.batch_column in schema.names for schema in inspection.schemas().values()
    ):
        return {dataset.batch_column}
    return {dataset.batch_column, dataset.date_column} - {None}


def _with_batch_number(stored: StoredBatches, *columns: str) -> DataFrame:
    dataset = stored.dataset
    batch_expr = (
        f"coalesce(bigint({dataset.batch_key(dataset.batch_column)}), {NO_BATCH}L)"
    )
    return stored.select(dataset.batch_column, *columns).selectExpr(
        "*", f"{batch_expr} AS _number"
    )


def _batch_ranges(stored: StoredBatches) -> dict[str, range]:
    """Return the batch range of each non-empty table."""
    if not stored:
        return {}
    bounds_df = aggregate(
        _with_batch_number(stored, "_table"), ["_table"], "min(_number)", "max(_number)"
    )
    return {name: range(first, last + 1) for name, first, last in bounds_df.collect()}

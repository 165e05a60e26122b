"""A pool of parent keys, persisted across runs and updated incrementally.

Keys are numbered by the first batch they appear in, then by their hash. A new batch therefore only
appends a *segment*, and the pool is identical whether built at once or incrementally, before or
after compaction. Each segment stores a digest of the ledger entries of all tables up to its last
batch. If one of those entries changes or is removed, or the segment's own files are truncated or
missing, that segment and all later ones are rebuilt.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import takewhile
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, xxhash64
from pyspark.sql.types import NullType

from understudy.functions.sql import aggregate, type_name
from understudy.operators.joins import is_broadcastable
from understudy.operators.keys import POOL_BYTES_EXPR, KeyPool
from understudy.operators.ordering import number_rows
from understudy.sources.changes import FolderTransaction
from understudy.sources.folders import Folder
from understudy.sources.ledger import LedgerEntry
from understudy.sources.parquet import SUFFIX, write_table
from understudy.sources.parts import scan_tables

KEYS_DIR = "_keys"

# Reads the named ledger tables, returning each row's ``key`` and batch number (``_number``).
KeyReader = Callable[[Sequence[str]], DataFrame]


@dataclass(frozen=True)
class _Segment:
    """Metadata for the keys added since the previous segment, up to ``last_batch``.

    ``table`` is None if there are no new keys. ``size_in_bytes`` is the keys' size in memory, and
    ``stored_bytes`` is their size on disk.
    """

    last_batch: int
    covers: str
    table: str | None = None
    key_type: str | None = None
    size: int = 0
    size_in_bytes: int = 0
    stored_bytes: int = 0


class KeyIndex:
    """The persisted pool for one key column, stored under a folder's ``_keys`` directory."""

    def __init__(self, folder: Folder, *name: str) -> None:
        self._folder = folder
        self._home = "/".join([KEYS_DIR, *(quote(part, safe="") for part in name)])
        self._manifest = f"{self._home}/segments.json"

    def pool(
        self, entries: Mapping[str, LedgerEntry], read_keys: KeyReader
    ) -> KeyPool | None:
        """Return the pool of distinct non-null keys, or None. Only unindexed tables are read."""
        non_empty = {name: entry for name, entry in entries.items() if entry.batches}
        stored_segments = self._stored_segments()

        def is_valid(segment: _Segment) -> bool:
            is_intact = (
                not segment.table
                or self._folder.size(segment.table) == segment.stored_bytes
            )
            return is_intact and segment.covers == _digest_up_to_batch(
                non_empty.values(), segment.last_batch
            )

        reusable = list(takewhile(is_valid, stored_segments))
        new_tables = [
            name
            for name in non_empty
            if not reusable or non_empty[name].batches[0] > reusable[-1].last_batch
        ]
        if not new_tables:
            return self._pool_of(reusable)
        keys_df = read_keys(new_tables)
        if (
            len(
                {_key_type(keys_df), *(segment.key_type for segment in reusable)}
                - {None}
            )
            > 1
        ):
            # Rebuild the index: keys are compared in the tables' common type, which may have changed.
            reusable, keys_df = [], read_keys(list(non_empty))

        transaction = FolderTransaction(self._folder)
        last_batch = max(entry.batches[-1] for entry in non_empty.values())
        new_segment = _Segment(
            last_batch, _digest_up_to_batch(non_empty.values(), last_batch)
        )
        segments = [
            *reusable,
            self._fill(new_segment, transaction, keys_df, self._pool_of(reusable)),
        ]
        for stale_segment in stored_segments[len(reusable) :]:
            if stale_segment.table and self._folder.exists(stale_segment.table):
                transaction.retire(stale_segment.table)
        transaction.publish_text(
            self._manifest, json.dumps(list(map(asdict, segments)), indent=2)
        )
        transaction.commit()
        return self._pool_of(segments)

    def _stored_segments(self) -> list[_Segment]:
        if not self._folder.exists(self._manifest):
            return []
        return [
            _Segment(**fields)
            for fields in json.loads(self._folder.read_text(self._manifest))
        ]

    def _pool_of(self, segments: Sequence[_Segment]) -> KeyPool | None:
        non_empty = [segment for segment in segments if segment.table]
        if not non_empty:
            return None
        schema = f"key {non_empty[0].key_type}, place bigint"
        return KeyPool(
            scan_tables(self._folder, [segment.table for segment in non_empty], schema),
            sum(segment.size for segment in non_empty),
            sum(segment.size_in_bytes for segment in non_empty),
        )

    def _fill(
        self,
        segment: _Segment,
        transaction: FolderTransaction,
        keys_df: DataFrame,
        pool: KeyPool | None,
    ) -> _Segment:
        """Stage the keys that are not already in ``pool`` as the new segment's table."""
        if _key_type(keys_df) is None:
            return segment
        new_keys_df = aggregate(
            keys_df.filter("key IS NOT NULL"), ["key"], "min(_number) AS first_batch"
        )
        if pool:
            existing_df = pool.table.select("key")
            # Broadcast a small daily batch of keys to avoid shuffling the whole pool.
            if is_broadcastable(incoming_df := keys_df.select("key")):
                existing_df = existing_df.join(broadcast(incoming_df), "key", "semi")
            new_keys_df = new_keys_df.join(existing_df, "key", "anti")
        sort_keys = ["first_batch", xxhash64("key"), "key"]
        numbered = number_rows(new_keys_df, sort_keys, "place", [POOL_BYTES_EXPR])
        if not numbered.count:
            return segment
        table = f"{self._home}/{uuid.uuid4().hex}{SUFFIX}"
        indexed_df = numbered.rows.selectExpr(
            "key", f"place + {pool.size if pool else 0} AS place"
        )
        write_table(indexed_df, transaction.staging_path(table))
        transaction.publish(table)
        return replace(
            segment,
            table=table,
            key_type=_key_type(keys_df),
            size=numbered.count,
            size_in_bytes=numbered.measures[0],
            stored_bytes=Folder(self._folder.spark, transaction.staging_path("")).size(
                table
            ),
        )


def _digest_up_to_batch(entries: Iterable[LedgerEntry], last_batch: int) -> str:
    """Hash the ledger entries of the tables that start at or before ``last_batch``."""
    names = sorted(entry.name for entry in entries if entry.batches[0] <= last_batch)
    return hashlib.sha256(" ".join(names).encode()).hexdigest()[:32]


def _key_type(keys_df: DataFrame) -> str | None:
    """Return the key column's type name, or None if no table had the column."""
    data_type = keys_df.schema["key"].dataType
    return None if isinstance(data_type, NullType) else type_name(data_type)

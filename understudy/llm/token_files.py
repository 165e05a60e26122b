"""Store a corpus as flat files of token ids that a training job can memory-map.

Documents are range-partitioned by ``doc_id``, and each range is written as a part with three files::

    <part>.tokens    token ids of all its documents, little-endian uint16 (uint32 if needed)
    <part>.offsets   little-endian int64: each document's start offset in the part, then the total
    <part>.docs      per document, a little-endian int64 id and one byte that is 1 if the id is null

The Parquet table ``manifest`` lists the parts in order with their ``base``, the prefix sum of the
token counts of earlier parts. It is written last, and every task attempt uses unique file names, so
orphaned files from a lost executor are never read.
"""

import json
import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, islice
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from understudy.errors import RunRefusedError, SettingsError
from understudy.functions.sql import aggregate
from understudy.llm.arrays import Ragged
from understudy.llm.stages import materialize
from understudy.llm.tasks import Columns, arrow_schema, to_record_batch, pieces
from understudy.operators.ordering import with_running_totals
from understudy.session import shuffle_partitions
from understudy.sources.folders import Folder, resolve_filesystem, without_globbing

MANIFEST = "manifest"
CHUNK_BYTES = 1 << 21
MAX_CACHED_WORDS = 680_000
MAX_CACHED_WORD_LENGTH = 64

_DOCUMENT_DTYPE = np.dtype([("id", "<i8"), ("is_null", "?")])
# The last field is a tiebreaker that lets heavily duplicated rows span several parts.
_SORT_KEY_DTYPE = np.dtype(
    [("has_id", "?"), ("id", "i8"), ("tie", "i8"), ("origin", "i8")]
)
_OFFSET_DTYPE = np.dtype("<i8")
_PART_SCHEMA = "part int, name string, token_type string, n_docs long, n_tokens long"
_SEPARATOR, _WORDS_PER_CALL = "^", 256
_TOKENS_PER_BATCH = 1 << 19


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    part_bytes: int = 1 << 28,
) -> DataFrame:
    """Tokenize all texts into a new folder in ascending ``doc_id`` order and return its manifest.

    The only special token added is ``eos_id`` after each document, so a null or empty text encodes
    to just that id. Null ids sort first, ties on id are broken by text hash, and duplicate rows are
    all written. Other columns are ignored. Texts are never split or truncated, so a part holds at
    most ``part_bytes`` of text plus one document. Larger parts improve the hit rate of each task's
    word cache.
    """
    spark = docs.sparkSession
    folder = Folder(spark, path)
    if folder.exists(MANIFEST):
        raise RunRefusedError(f"{folder.root} already holds token files")
    if not 0 <= eos_id < 1 << 32:
        raise SettingsError("the end id must fit an unsigned 32-bit integer")
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    root = folder.root
    schema = arrow_schema(_PART_SCHEMA)

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            # Each task has one core, so tokenizer threads would only add contention.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            encoder = CachingEncoder(tokenizer_json.value, eos_id)
            manifest_entry = _write_part(chain([first_batch], batches), encoder, root)
            yield pa.RecordBatch.from_pylist([manifest_entry], schema)

    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(coalesce(text, '')) AS text"
    )
    ordered = _partition_by_bytes(texts, part_bytes).sortWithinPartitions(
        *_SORT_KEY_DTYPE.names
    )
    parts = materialize(
        ordered.select("doc_id", "text").mapInArrow(write_part, _PART_SCHEMA)
    ).rows
    base_offset = (
        "sum(n_tokens) OVER (PARTITION BY token_type ORDER BY part) - n_tokens AS base"
    )
    parts.selectExpr("*", base_offset).write.parquet(folder.path(MANIFEST))
    return _manifest(folder)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder's documents as ``doc_id``, ``start`` (global token offset) and ``ids``."""
    return map_tokens(
        spark, path, lambda ids: {"ids": ids.as_lists()}, "ids array<long>"
    )


def map_tokens(
    spark: SparkSession,
    path: str,
    transform: Callable[[Ragged], Columns],
    columns_ddl: str,
) -> DataFrame:
    """Like :func:`read_tokens`, but compute the given columns directly from the mapped token ids."""
    folder = Folder(spark, path)
    row_schema = f"doc_id long, start long, {columns_ddl}"
    root = folder.root
    schema = arrow_schema(row_schema)

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            reader = PartReader.open(root, entry["name"], entry["token_type"])
            batch_ids = reader.offsets[:-1] // _TOKENS_PER_BATCH
            batch_starts = np.flatnonzero(np.diff(batch_ids, prepend=-1))
            for start, end in zip(batch_starts, [*batch_starts[1:], len(batch_ids)]):
                docs = reader.docs[start:end]
                doc_columns = {
                    "doc_id": pa.array(docs["id"].copy(), mask=docs["is_null"].copy()),
                    "start": entry["base"] + reader.offsets[start:end],
                }
                yield to_record_batch(
                    doc_columns | transform(reader.read(start, end)), schema
                )

    parts = _manifest(folder).repartition(shuffle_partitions(spark), "part")
    return parts.mapInArrow(read_parts, row_schema)


@dataclass(frozen=True)
class PartReader:
    """Random access to one part, using memory mapping for local files and range reads otherwise."""

    tokens: pa.NativeFile
    token_type: np.dtype
    offsets: np.ndarray
    docs: np.ndarray

    @classmethod
    def open(cls, root: str, name: str, token_type: str) -> Self:
        fs, folder = resolve_filesystem(root)
        opener = (
            pa.memory_map if isinstance(fs, LocalFileSystem) else fs.open_input_file
        )
        tokens_file, offsets_file, docs_file = (
            opener(f"{folder}/{name}.{extension}")
            for extension in ("tokens", "offsets", "docs")
        )
        with offsets_file, docs_file:
            offsets = np.frombuffer(offsets_file.read_buffer(), _OFFSET_DTYPE)
            docs = np.frombuffer(docs_file.read_buffer(), _DOCUMENT_DTYPE)
        return cls(tokens_file, np.dtype(token_type), offsets, docs)

    def read(self, start: int, end: int) -> Ragged:
        """Return the token ids of the part's documents in the range ``[start, end)``."""
        offsets = self.offsets[start : end + 1]
        self.tokens.seek(offsets[0] * self.token_type.itemsize)
        data = self.tokens.read_buffer(
            (offsets[-1] - offsets[0]) * self.token_type.itemsize
        )
        return Ragged(np.frombuffer(data, self.token_type), offsets - offsets[0])


class CachingEncoder:
    """Tokenizer wrapper that caches token ids per word when that does not change the output."""

    def __init__(self, tokenizer_json: str, eos_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_token_id = max(eos_id, *self._tokenizer.get_vocab().values())
        self.token_type = np.dtype("<u2" if max_token_id < 1 << 16 else "<u4")
        self._end_id = eos_id
        self._separator = self._join(self._ids([_SEPARATOR])).values
        self._by_word = len(self._separator) == 1 and self._ignores_spacing(
            json.loads(tokenizer_json)
        )
        self._cache: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text, followed by the EOS id."""
        ids = (
            self._encode_words(texts)
            if self._by_word
            else self._join(self._ids(texts.tolist()))
        )
        ids_with_eos = np.insert(ids.values, ids.offsets[1:], self._end_id)
        return Ragged.from_sizes(ids_with_eos, ids.sizes + 1)

    def _ignores_spacing(self, config: dict) -> bool:
        """Check whether the model uses an end-of-word suffix and drops whitespace between words."""
        if not config["model"].get("end_of_word_suffix") or config["model"].get(
            "dropout"
        ):
            return False
        if any(len(token["content"].split()) != 1 for token in config["added_tokens"]):
            return False
        sample_text = " One's two,\t3 45\r\n(six)  ! ?\x0b\x0cseven "
        return self._ids([sample_text])[0] == b"".join(self._ids(sample_text.split()))

    def _encode_words(self, texts: pa.Array) -> Ragged:
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.flatten().dictionary_encode()
        words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._cache) > MAX_CACHED_WORDS:
            # Evict the newest entries, since the words seen first tend to be the most frequent.
            self._cache = dict(islice(self._cache.items(), MAX_CACHED_WORDS * 3 // 4))
        encoded = list(map(self._cache.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        word_batches = batched(
            (words[index] for index in cache_misses), _WORDS_PER_CALL
        )
        for index, ids in zip(
            cache_misses, chain.from_iterable(map(self._word_ids, word_batches))
        ):
            encoded[index] = ids
            if len(words[index]) <= MAX_CACHED_WORD_LENGTH:
                self._cache[words[index]] = ids
        ids_by_word = self._join(encoded).take(dict_encoded.indices.to_numpy())
        word_offsets = np.append(0, np.cumsum(word_lists.value_lengths().to_numpy()))
        return Ragged(ids_by_word.values, ids_by_word.offsets[word_offsets])

    def _word_ids(self, words: Sequence[str]) -> list[bytes]:
        """Encode a batch of words as one text, then split the ids on the separator token."""
        (data,) = self._ids([f" {_SEPARATOR} ".join(words)])
        separator_positions = np.flatnonzero(
            np.frombuffer(data, self.token_type) == self._separator[0]
        )
        if len(separator_positions) != len(words) - 1:
            return self._ids(words)
        width = self.token_type.itemsize
        ends = (separator_positions * width).tolist()
        return [
            data[prev_end + width : end]
            for prev_end, end in zip([-width, *ends], [*ends, len(data)])
        ]

    def _ids(self, texts: Sequence[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(
            list(texts), add_special_tokens=False
        )
        return [
            np.array(encoding.ids, self.token_type).tobytes() for encoding in encodings
        ]

    def _join(self, encoded: list[bytes]) -> Ragged:
        sizes = (
            np.fromiter(map(len, encoded), np.int64, len(encoded))
            // self.token_type.itemsize
        )
        return Ragged.from_sizes(
            np.frombuffer(b"".join(encoded), self.token_type), sizes
        )


def _partition_by_bytes(texts: DataFrame, part_bytes: int) -> DataFrame:
    """Range-partition texts by cumulative byte size, with one partition per part.

    Only keys and sizes are sorted to find each part's first document; those keys are the range
    bounds for shuffling the texts. A small corpus is still split into one part per core.
    """
    keyed = texts.selectExpr(
        "*",
        "doc_id IS NOT NULL AS has_id",
        "coalesce(doc_id, 0L) AS id",
        "xxhash64(text) AS tie",
        "monotonically_increasing_id() AS origin",
    )
    sizes = keyed.selectExpr(
        *_SORT_KEY_DTYPE.names, "octet_length(text) + 1L AS bytes", "0 AS corpus"
    )
    num_cores = texts.sparkSession.sparkContext.defaultParallelism
    part_expr = (
        f"bytes_before DIV least({part_bytes}L, bytes_total DIV {num_cores} + 1)"
    )
    totals = with_running_totals(
        materialize(sizes).rows, ["corpus"], _SORT_KEY_DTYPE.names, ["bytes"]
    )
    first_keys = aggregate(
        totals, [part_expr], f"min(struct({', '.join(_SORT_KEY_DTYPE.names)})) AS first"
    )
    bounds = np.array(
        sorted(map(tuple, first_keys.select("first.*").collect()))[1:], _SORT_KEY_DTYPE
    )

    @arrow_udf("int")
    def get_partition_id(*key_columns: pa.Array) -> pa.Array:
        keys = np.rec.fromarrays(
            [col.to_numpy(zero_copy_only=False) for col in key_columns],
            dtype=_SORT_KEY_DTYPE,
        )
        return pa.array(np.searchsorted(bounds, keys, "right"), pa.int32())

    with_partition_id = keyed.withColumn(
        "part", get_partition_id(*_SORT_KEY_DTYPE.names)
    )
    return with_partition_id.repartitionById(len(bounds) + 1, "part")


def _write_part(
    batches: Iterator[pa.RecordBatch], encoder: CachingEncoder, root: str
) -> dict:
    """Write the three files of this task's part and return its manifest entry."""
    fs, folder = resolve_filesystem(root)
    fs.create_dir(folder)
    partition_id = TaskContext.get().partitionId()
    name = f"part-{partition_id:05d}-{uuid.uuid4().hex}"
    n_docs = n_tokens = 0
    with (
        fs.open_output_stream(f"{folder}/{name}.tokens") as tokens_file,
        fs.open_output_stream(f"{folder}/{name}.offsets") as offsets_file,
        fs.open_output_stream(f"{folder}/{name}.docs") as docs_file,
    ):
        offsets_file.write(np.zeros(1, _OFFSET_DTYPE))
        for batch in batches:
            for chunk in pieces(batch["text"], CHUNK_BYTES):
                ids, doc_ids = (
                    encoder.encode(batch["text"][chunk]),
                    batch["doc_id"][chunk],
                )
                records = np.empty(len(ids), _DOCUMENT_DTYPE)
                records["id"], records["is_null"] = (
                    doc_ids.fill_null(0),
                    doc_ids.is_null(),
                )
                tokens_file.write(ids.values)
                offsets_file.write((n_tokens + ids.offsets[1:]).astype(_OFFSET_DTYPE))
                docs_file.write(records.tobytes())
                n_docs, n_tokens = n_docs + len(ids), n_tokens + len(ids.values)
    token_type = encoder.token_type.str
    return {
        "part": partition_id,
        "name": name,
        "token_type": token_type,
        "n_docs": n_docs,
        "n_tokens": n_tokens,
    }


def _manifest(folder: Folder) -> DataFrame:
    reader = folder.spark.read.schema(f"{_PART_SCHEMA}, base long")
    return reader.parquet(without_globbing(folder.path(MANIFEST)))

"""Audit chat data and repair its role order with minimum-cost edits.

Turns are grouped into bounded-size chunks, indexed by the ``piece`` column, and most conversations
fit in one chunk. Spark detects faults and applies the edits; the solver sees only one code per
turn. Chunks of a long conversation are solved independently: each is reduced to one layer, the
layers are merged hierarchically, and the shortest path at the root determines each chunk's entry
and exit states.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode
from pyspark.sql.pandas.types import to_arrow_schema

from understudy.errors import SettingsError
from understudy.functions.sql import aggregate, literal
from understudy.llm import turn_edits
from understudy.llm.documents import once
from understudy.llm.stages import materialize
from understudy.llm.turn_edits import END, OTHER, SILENCE, UNUSABLE
from understudy.operators.joins import lookup_join
from understudy.operators.ordering import number_rows
from understudy.session import fixed_partitions

WHITE_SPACE = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
FAULT_TYPES = ("blank", "duplicate", "truncated")

_COUNT_COLUMNS = ("gaps", *FAULT_TYPES, "illegal", "cost")
_CHUNK_KEY = ["conv", "piece"]
_SINGLE_CHUNK_STATES = (f"{SILENCE} AS entry", f"{SILENCE} AS exit")


@dataclass(frozen=True)
class RepairResult:
    """Repaired chunks of single-chunk (``whole``) and multi-chunk (``cut``) conversations."""

    whole: DataFrame
    cut: DataFrame | None

    def turns(self) -> DataFrame:
        """Return repaired turns: ``conv_id``, ``position``, ``edit``, ``turn``, ``role``, ``text``.

        Positions increase within a conversation but may not be consecutive. ``turn`` is the
        original turn number, or null for an inserted row.
        """
        chunks = self.whole if self.cut is None else self.whole.unionByName(self.cut)
        return chunks.selectExpr(
            *_CHUNK_KEY, "posexplode(repaired) AS (place, own)"
        ).selectExpr(
            "conv.conv_id", "shiftleft(piece, 24) + place AS position", "own.*"
        )

    def report(self) -> DataFrame:
        """Return one row per conversation with fault counts, edits and a digest of the result.

        ``gaps`` counts the turn numbers missing between the minimum and maximum, and is null if it
        overflows a long. ``blank``, ``duplicate`` and ``truncated`` count turns, and ``illegal``
        counts invalid role transitions between adjacent turns. ``audit`` is the sequence of edit
        codes and ``cost`` their total cost. ``repaired_sha256`` hashes the ``role:text`` lines.
        """
        lines = (
            r"array_join(transform(repaired, own -> own.role || ':' || own.text), '\n')"
        )
        report = self.whole.selectExpr(
            "conv", *_COUNT_COLUMNS, "audit", f"sha2({lines}, 256) AS repaired_sha256"
        )
        if self.cut is not None:
            totals = aggregate(
                self.cut,
                ["conv"],
                *(f"sum({name}) AS {name}" for name in _COUNT_COLUMNS),
            )
            texts = self.cut.selectExpr(
                *_CHUNK_KEY, "audit", f"binary({lines}) AS lines"
            )
            report = report.unionByName(
                totals.join(_assemble_audit_and_digest(texts), "conv")
            )
        return report.selectExpr(
            "conv.conv_id", "try_cast(gaps AS long) AS gaps", "* EXCEPT (conv, gaps)"
        )


def repair_conversations(turns: DataFrame, chunk_size: int = 64) -> RepairResult:
    """Edit each conversation in ``(conv_id, turn, role, text)`` into a valid one.

    A valid conversation is empty, or an optional system turn followed by user/assistant exchanges.
    Roles are matched by first letter. Each turn gets the first fault that applies: blank (only
    whitespace), duplicate (same role and text as an earlier turn) or truncated (no sentence-ending
    punctuation). Keeping a turn (K) costs 0, reassigning its role (R) 1 and deleting it (D) 2;
    blank and duplicate turns must be deleted. Inserting an empty turn (I) costs 5, and retaining a
    truncated one adds 5. Ties between minimum-cost edit sequences are broken alphabetically.

    Turns are ordered by number, nulls first, then by role and text, so a repeated row is a
    duplicate. A null role or text is treated as one space, and null ids form one conversation.
    Texts are checked in full regardless of length, and other columns are ignored. ``chunk_size``
    limits the number of turns stored in one row and does not affect the result.
    """
    if not 2 <= chunk_size <= 1 << 20:
        raise SettingsError("a piece must hold from 2 to 2**20 turns")
    # Wrap the id in a struct, which is never null, to get a null-safe join key.
    rows = turns.selectExpr(
        "struct(conv_id) AS conv",
        "bigint(turn) AS turn",
        "coalesce(role, ' ') AS role",
        "coalesce(text, ' ') AS text",
    )
    turn_counts = aggregate(rows, ["conv"], "count(*) AS n")
    long_convs = materialize(turn_counts.where(f"n > {chunk_size}").select("conv"))
    if not long_convs.count:
        return RepairResult(_repair_chunks(_build_single_chunks(rows)), None)
    single_chunks = _build_single_chunks(
        lookup_join(rows, long_convs.rows, ["conv"], "anti")
    )
    split_chunks = materialize(
        _split_into_chunks(
            lookup_join(rows, long_convs.rows, ["conv"], "semi"), chunk_size
        )
    ).rows
    turn_codes = split_chunks.select(*_CHUNK_KEY, "pieces", "marks").repartition(
        fixed_partitions(split_chunks.sparkSession)
    )
    layers = turn_codes.select(
        *_CHUNK_KEY, "pieces", turn_edits.merged_layer_column("marks").alias("layer")
    )
    with_states = split_chunks.join(_find_shortest_path(layers, chunk_size), _CHUNK_KEY)
    return RepairResult(
        _repair_chunks(single_chunks), materialize(_repair_chunks(with_states)).rows
    )


def _build_single_chunks(rows: DataFrame) -> DataFrame:
    """Build one chunk for each short conversation."""
    sorted_turns = "sort_array(collect_list(struct(turn, role, text))) AS said"
    is_duplicate = (
        "exists(slice(said, 1, i), e -> e.role = own.role AND e.text = own.text)"
    )
    turns_with_faults = (
        f"transform(said, (own, i) -> {_turn_with_fault('own.', is_duplicate)})"
    )
    chunks = aggregate(rows, ["conv"], sorted_turns).selectExpr(
        "conv",
        "0L AS piece",
        "1L AS pieces",
        "cast(NULL AS struct<turn: long, role: string>) AS previous",
        once(turns_with_faults, "turns"),
    )
    return _with_turn_codes(chunks).selectExpr("*", *_SINGLE_CHUNK_STATES)


def _split_into_chunks(rows: DataFrame, chunk_size: int) -> DataFrame:
    """Split long conversations into chunks, each with its preceding turn as ``previous``."""
    # The last sort key spreads heavily duplicated rows over several ranges to avoid skew.
    rows = rows.selectExpr(
        "*",
        "unhex(sha2(text, 256)) AS digest",
        "monotonically_increasing_id() AS origin",
    )
    rows = number_rows(rows, ["conv", "turn", "role", "text", "origin"], "place").rows
    dedup_key = ["conv", "role", "digest"]
    duplicates = aggregate(
        rows, dedup_key, "min(place) AS first_said", "count(*) AS n"
    ).where("n > 1")
    spans = aggregate(
        rows,
        ["conv"],
        "min(place) AS start",
        f"(count(*) - 1) DIV {chunk_size} + 1 AS pieces",
    )
    enriched = lookup_join(
        rows, materialize(duplicates.drop("n")).rows, dedup_key, "left"
    )
    enriched = lookup_join(enriched, materialize(spans).rows, ["conv"], keys_like=rows)

    turn_chunk, next_turn_chunk = (
        f"(place - start + {offset}) DIV {chunk_size}" for offset in (0, 1)
    )
    assigned = enriched.selectExpr(
        "*",
        f"explode(array_distinct(array({turn_chunk}, least({next_turn_chunk}, pieces - 1)))) AS piece",
    )
    indexed_turn = f"struct(place, {_turn_with_fault('', 'place > first_said')} AS own)"
    chunks = aggregate(
        assigned,
        [*_CHUNK_KEY, "pieces"],
        f"any_value(if({turn_chunk} < piece, struct(turn, role), NULL), true) AS previous",
        f"sort_array(collect_list(if({turn_chunk} = piece, {indexed_turn}, NULL))).own AS turns",
    )
    return _with_turn_codes(chunks)


def _turn_with_fault(prefix: str, is_duplicate: str) -> str:
    """Return SQL for a struct of the turn fields at ``prefix`` and the first ``fault``, or null."""
    trimmed = f"trim(TRAILING {literal(WHITE_SPACE)} FROM {prefix}text)"
    ends_sentence = " OR ".join(
        f"endswith({trimmed}, '{char}')" for char in SENTENCE_ENDS
    )
    fault = f"""CASE WHEN {trimmed} = '' THEN 'blank' WHEN {is_duplicate} THEN 'duplicate'
                     WHEN NOT ({ends_sentence}) THEN 'truncated' END"""
    fields = ", ".join(f"{prefix}{name} AS {name}" for name in ("turn", "role", "text"))
    return f"struct({fields}, {fault} AS fault)"


def _with_turn_codes(chunks: DataFrame) -> DataFrame:
    role_code = (
        f"if(left(own.role, 1) IN ('s', 'u', 'a'), left(own.role, 1), '{OTHER}')"
    )
    turn_code = f"""CASE WHEN own.fault IS NULL THEN {role_code}
                    WHEN own.fault = 'truncated' THEN upper({role_code}) ELSE '{UNUSABLE}' END"""
    end_marker = f"if(piece = pieces - 1, {literal(END)}, '')"
    return chunks.selectExpr(
        "*",
        f"array_join(transform(turns, own -> {turn_code}), '') || {end_marker} AS marks",
    )


def _find_shortest_path(layers: DataFrame, fan_in: int) -> DataFrame:
    """Return each chunk's ``entry`` and ``exit`` states on the first minimum-cost path."""
    parent_key = [
        "conv",
        f"piece DIV {fan_in} AS piece",
        f"(pieces - 1) DIV {fan_in} + 1 AS pieces",
    ]
    sorted_layers = "sort_array(collect_list(struct(piece, layer))).layer AS layers"
    groups = materialize(aggregate(layers, parent_key, sorted_layers)).rows
    with_states = groups.where("pieces = 1").selectExpr("*", *_SINGLE_CHUNK_STATES)
    if not (unresolved := groups.where("pieces > 1")).isEmpty():
        merged = unresolved.select(
            *_CHUNK_KEY, "pieces", turn_edits.merged("layers").alias("layer")
        )
        with_states = with_states.unionByName(
            unresolved.join(_find_shortest_path(merged, fan_in), _CHUNK_KEY)
        )
    path_arcs = posexplode(
        turn_edits.shortest_path_arcs_column("layers", "entry", "exit")
    ).alias("place", "arc")
    return with_states.select(*_CHUNK_KEY, path_arcs).selectExpr(
        "conv", f"piece * {fan_in} + place AS piece", "arc.entry", "arc.exit"
    )


def _repair_chunks(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's counts, ``audit`` string and ``repaired`` turns."""

    def lag_expr(field: str) -> str:
        return f"if(i = 0, previous.{field}, get(turns, i - 1).{field})"

    def count_if(condition: str) -> str:
        return f"bigint(size(filter(turns, (own, i) -> {condition})))"

    gap_size = f"greatest(cast(own.turn AS decimal(20)) - {lag_expr('turn')} - 1, 0)"
    role_transition = f"left({lag_expr('role')}, 1) || left(own.role, 1)"
    repaired_turn = """struct(e.edit AS edit, turns[e.source].turn AS turn,
                         coalesce(e.role, turns[e.source].role) AS role,
                         coalesce(turns[e.source].text, '') AS text)"""
    return chunks.withColumn(
        "edits", turn_edits.min_cost_edits_column("marks", "entry", "exit")
    ).selectExpr(
        *_CHUNK_KEY,
        f"""aggregate(transform(turns, (own, i) -> {gap_size}), cast(0 AS decimal(38)),
                      (sum, gap) -> sum + gap) AS gaps""",
        *(
            f"{count_if(f'own.fault = {literal(fault)}')} AS {fault}"
            for fault in FAULT_TYPES
        ),
        f"""{count_if(f"{role_transition} NOT IN ('su', 'ua', 'au')")} AS illegal""",
        "aggregate(edits.cost, 0L, (sum, cost) -> sum + cost) AS cost",
        "array_join(edits.edit, '') AS audit",
        f"transform(filter(edits, e -> e.edit != 'D'), e -> {repaired_turn}) AS repaired",
    )


def _assemble_audit_and_digest(chunks: DataFrame) -> DataFrame:
    """Build the full ``audit`` string and digest of each multi-chunk conversation.

    Partial SHA-256 digests cannot be merged, so each conversation's lines are hashed in order.
    """
    spark_schema = chunks.selectExpr("conv", "audit", "audit AS repaired_sha256").schema
    arrow_schema = to_arrow_schema(spark_schema)

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv, conv_chunks in groupby(rows, itemgetter("conv")):
            audits = []
            digest = hashlib.sha256()
            separator = b""
            for chunk in conv_chunks:
                audits.append(chunk["audit"])
                if chunk["lines"]:
                    digest.update(separator + chunk["lines"])
                    separator = b"\n"
            record = {
                "conv": conv,
                "audit": "".join(audits),
                "repaired_sha256": digest.hexdigest(),
            }
            yield pa.RecordBatch.from_pylist([record], arrow_schema)

    return (
        chunks.repartition("conv")
        .sortWithinPartitions(*_CHUNK_KEY)
        .mapInArrow(merge_chunks, spark_schema)
    )

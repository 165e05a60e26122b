"""Parallel CSV reader that supports line breaks inside quoted fields.

Spark's ``multiLine`` option reads each file in a single task. This module reads the file as plain
text instead, which is splittable at any size. Usually each line is a record; lines are grouped into
multiline records only if some line has an unclosed quote.

To allow parallel writes, a file may also be multipart: a directory with the file's name, containing
an empty ``_ORDERED_PARTS`` marker and part files named ``part-<number>`` or ``part-<number>-...``,
each holding complete lines.
"""

import re
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from understudy.errors import MalformedCsvError
from understudy.functions import csv_fields
from understudy.functions.sql import aggregate, ident, literal, union_all, with_columns
from understudy.operators.csv_records import cast_records, parse_records, profile_fields
from understudy.operators.joins import HotKeys, lookup_join
from understudy.operators.ordering import POSITION_MASK, number_rows
from understudy.session import create_local_df
from understudy.sources.folders import Entry, Folder, without_globbing
from understudy.sources.scratch import pin

PARTS_MARKER = "_ORDERED_PARTS"

_PART_NAME = re.compile(r"part-([0-9]{1,6})(-.*)?")
_PART_SIZE_BITS = 43
_BYTE_ORDER_MARK = "\ufeff"
_IS_FIRST_LINE = "block = 0 AND line = 0"
_FINAL_CARRIAGE_RETURN = literal(r"\r\z")


@dataclass(frozen=True)
class CsvParseResult:
    """Rows that match the schema, and rejected records with their ``reject_reason``."""

    accepted: DataFrame
    rejected: DataFrame


def read_csv(spark: SparkSession, path: str, *, parse_dates: bool = True) -> DataFrame:
    """Read a CSV file with a header, inferring the narrowest type that fits each column.

    Raises ``MalformedCsvError`` if a record has invalid quoting or the wrong number of fields.
    """
    csv_file = _CsvFile(spark, path)
    records_df, header = csv_file.lines_as_records(), csv_file.first_line_fields
    if csv_file.has_open_quotes():
        records_df = csv_file.joined_records(len(header) if header else None)
        header = header or _header_fields(records_df)
    types, error_counts = _inspect_records(records_df, header)
    if error_counts:
        summary = ", ".join(
            f"{count} with {error}" for error, count in sorted(error_counts.items())
        )
        raise MalformedCsvError(f"{path} has malformed records: {summary}")
    if not parse_dates:
        types = [
            "string" if dtype in ("date", "timestamp_ntz") else dtype for dtype in types
        ]
    ddl = ", ".join(
        f"{ident(name)} {dtype}"
        for name, dtype in zip(_normalize_column_names(header), types)
    )
    return cast_records(
        records_df.filter(f"NOT ({_IS_FIRST_LINE})"), StructType.fromDDL(ddl)
    )


def read_csv_with_schema(
    spark: SparkSession, path: str, schema: StructType
) -> CsvParseResult:
    """Read a CSV file with a header, applying ``schema`` by position and separating bad records."""
    csv_file = _CsvFile(spark, path)
    if csv_file.has_open_quotes():
        records_df = csv_file.joined_records(len(schema))
    else:
        records_df = csv_file.lines_as_records()
    parsed_df = parse_records(records_df.filter(f"NOT ({_IS_FIRST_LINE})"), schema)
    return CsvParseResult(
        accepted=parsed_df.filter("reject_reason IS NULL").select("parsed.*"),
        rejected=parsed_df.filter("reject_reason IS NOT NULL").select(
            "record_text", "reject_reason"
        ),
    )


def is_multipart(folder: Folder, name: str = "") -> bool:
    """Return whether a directory is marked as a multipart file."""
    return Entry(PARTS_MARKER, is_folder=False, size=0) in folder.entries(name)


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each line of a single or multipart file as ``block``, ``line`` and ``text``."""
    folder = Folder(spark, path)
    if not is_multipart(folder):
        return _read_blocks(spark, [path]).drop("part")
    first_part, *other_parts = _part_names(folder)
    # Spark strips a leading byte order mark from every part, but after the first part it is data.
    bom_parts = {
        name
        for name in other_parts
        if folder.starts_with(name, _BYTE_ORDER_MARK.encode())
    }
    text_with_bom = f"if({_IS_FIRST_LINE}, {literal(_BYTE_ORDER_MARK)} || text, text)"
    part_dfs = [
        with_columns(_read_blocks(spark, [folder.path(n)]), text=text_with_bom)
        for n in bom_parts
    ]
    if non_bom_paths := [
        folder.path(name) for name in other_parts if name not in bom_parts
    ]:
        part_dfs.append(_read_blocks(spark, non_bom_paths))
    block_expr = (
        f"shiftleft(bigint(split_part(part, '-', 2)), {_PART_SIZE_BITS}) + block"
    )
    # Read the first part in its own tasks so that its line numbers start at 0.
    first_df = _read_blocks(spark, [folder.path(first_part)])
    return union_all(
        [first_df, *(with_columns(df, block=block_expr) for df in part_dfs)]
    ).drop("part")


def _read_blocks(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.text(list(map(without_globbing, paths)), lineSep="\n").selectExpr(
        "_metadata.file_name AS part",
        "_metadata.file_block_start AS block",
        f"monotonically_increasing_id() & {POSITION_MASK} AS line",
        "value AS text",
    )


def _part_names(folder: Folder) -> list[str]:
    """Return the names of the non-empty part files, sorted by part number."""
    parts: dict[int, str] = {}
    for entry in folder.entries():
        if entry.is_hidden or not (entry.size or entry.is_folder):
            continue
        match = _PART_NAME.fullmatch(entry.name)
        if not match or entry.is_folder or int(match[1]) in parts:
            raise MalformedCsvError(
                f"{folder.path(entry.name)} has no place among the parts"
            )
        parts[int(match[1])] = entry.name
    if not parts:
        raise MalformedCsvError(f"{folder.root} has no header")
    return [parts[number] for number in sorted(parts)]


class _CsvFile:
    """The lines of a CSV file. Sorting by ``block`` and ``line`` restores file order."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._lines = _read_lines(spark, path)
        stripped_text = f"regexp_replace(text, {_FINAL_CARRIAGE_RETURN}, '')"
        first_row = (
            self._lines.filter(_IS_FIRST_LINE)
            .selectExpr(f"text != {stripped_text}", _field_texts(stripped_text))
            .first()
        )
        if first_row is None:
            raise MalformedCsvError(f"{path} has no header")
        self._ends_lines_with_crlf, self.first_line_fields = first_row

    def has_open_quotes(self) -> bool:
        return not self._lines.filter(csv_fields.has_open_quote("text")).isEmpty()

    def lines_as_records(self) -> DataFrame:
        return self._as_records(self._lines)

    def joined_records(self, width: int | None) -> DataFrame:
        """Assemble lines into records, merging those that form a multiline record.

        Each line with an unbalanced quote starts a span. A span and the first line of the next
        form one record if their combined quoting is valid. A candidate without ``width`` fields
        is dropped if an adjacent candidate has that many. Every other line is its own record, so
        an unclosed quote invalidates only that line rather than the rest of the file.
        """
        lines_df = self._lines_with_spans()
        spans_df = _drop_overlapping_spans(self._well_formed_spans(lines_df, width))
        record_lookup_df = spans_df.selectExpr(
            "span AS record",
            """inline(array(struct(span AS span, true AS is_cut),
                            struct(span AS span, false AS is_cut),
                            struct(span + 1 AS span, true AS is_cut)))""",
        )
        hot_keys = HotKeys(lines_df, ["span", "is_cut"])
        grouped_df = aggregate(
            hot_keys.join(lines_df, record_lookup_df),
            ["record"],
            "sort_array(collect_list(struct(block, line, text))) AS pieces",
        )
        multiline_df = grouped_df.selectExpr(
            "pieces[0].block AS block",
            "pieces[0].line AS line",
            "array_join(pieces.text, '\\n')",
        )
        single_line_df = hot_keys.join(lines_df, record_lookup_df, "anti").select(
            "block", "line", "text"
        )
        return pin(self._as_records(single_line_df.union(multiline_df)))

    def _as_records(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.selectExpr(
            "block", "line", f"{self._without_line_end('text')} AS record_text"
        )

    def _without_line_end(self, text_expr: str) -> str:
        if self._ends_lines_with_crlf:
            return f"regexp_replace({text_expr}, {_FINAL_CARRIAGE_RETURN}, '')"
        return text_expr

    def _lines_with_spans(self) -> DataFrame:
        """Flag unbalanced quotes as ``is_cut`` and add its inclusive running count as ``span``."""
        flagged_df = with_columns(self._lines, is_cut=csv_fields.has_open_quote("text"))
        window_spec = "PARTITION BY block ORDER BY line ROWS UNBOUNDED PRECEDING"
        counted_df = pin(
            with_columns(flagged_df, cuts=f"count_if(is_cut) OVER ({window_spec})")
        )
        block_counts = sorted(aggregate(counted_df, ["block"], "max(cuts)").collect())
        offsets = accumulate((count for _, count in block_counts), initial=0)
        offsets_df = create_local_df(
            counted_df.sparkSession,
            zip((block for block, _ in block_counts), offsets),
            "block bigint, earlier_cuts bigint",
        )
        return counted_df.join(offsets_df, "block").selectExpr(
            "block", "line", "text", "is_cut", "earlier_cuts + cuts AS span"
        )

    def _well_formed_spans(self, lines_df: DataFrame, width: int | None) -> DataFrame:
        """Return the spans that form valid multiline records.

        Each line is validated separately with its quotes balanced, to avoid collecting whole spans.
        """
        last_text = self._without_line_end("text")
        fragments_df = lines_df.filter("span > 0").selectExpr(
            f"""inline(if(is_cut,
                    array(struct(span AS span, text || '"' AS part, false AS is_last),
                          struct(span - 1 AS span, '"' || {last_text} AS part, true AS is_last)),
                    array(struct(span AS span, '"' || text || '"' AS part, false AS is_last))))"""
        )
        comma_counts_df = with_columns(
            fragments_df,
            commas=f"array_size({csv_fields.split_raw_fields('part')}) - 1",
        )
        width_check = "true" if width is None else f"sum(commas) = {width - 1}"
        validated_df = aggregate(
            comma_counts_df.filter("span > 0"),
            ["span"],
            "bool_or(is_last) AND bool_and(commas IS NOT NULL) AS is_record",
            f"{width_check} AS fits",
        )
        adjacent_df = validated_df.filter("is_record").selectExpr(
            "*", "explode(array(-1, 0, 1)) AS step"
        )
        keep_expr = "bool_or(step = 0 AND fits) OR bool_or(step = 0) AND NOT bool_or(fits) AS stays"
        return (
            aggregate(adjacent_df, ["span + step AS span"], keep_expr)
            .filter("stays")
            .select("span")
        )


def _drop_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Keep the first, third, etc. of each consecutive run, since adjacent spans share a line."""
    runs_df = number_rows(spans_df, ["span"], "place").rows.selectExpr(
        "span", "span - place AS run"
    )
    starts_df = aggregate(runs_df, ["run"], "min(span) AS start")
    return pin(
        lookup_join(runs_df, starts_df, ["run"])
        .filter("(span - start) % 2 = 0")
        .select("span")
    )


def _inspect_records(
    records_df: DataFrame, header: list[str] | None
) -> tuple[list[str], dict[str, int]]:
    """Infer the column types and count malformed records by error type."""
    if header is None:
        return [], {"broken_quoting": 1}
    field_stats = profile_fields(
        records_df.filter(f"NOT ({_IS_FIRST_LINE})"), str(len(header))
    ).collect()
    types = {row.position: row.data_type for row in field_stats}
    error_counts = {row.fault: row.record_count for row in field_stats if row.fault}
    return [
        types.get(position, "string") for position in range(len(header))
    ], error_counts


def _header_fields(records_df: DataFrame) -> list[str] | None:
    return (
        records_df.filter(_IS_FIRST_LINE)
        .selectExpr(_field_texts("record_text"))
        .first()[0]
    )


def _field_texts(record_expr: str) -> str:
    return f"transform({csv_fields.split_raw_fields(record_expr)}, field -> {csv_fields.unquote_field('field')})"


def _normalize_column_names(header: list[str | None]) -> list[str]:
    """Return unique column names, adding the column position to empty and duplicate ones."""
    names: list[str] = []
    for ordinal, field in enumerate(header, start=1):
        name = field or f"column_{ordinal}"
        while name.lower() in map(str.lower, names):
            name = f"{name}_{ordinal}"
        names.append(name)
    return names

"""Shards that each have the corpus's mixture of sources, with DataFrame operations only.

The rows of each source are shuffled by a seeded hash and ranked. Sorting all rows by *fractional*
rank, the rank over the source's size, spaces every source evenly along one sequence, so that any
stretch of it has the mixture of the whole. The shards are stretches of equal length.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import AtomicType

from understudy.errors import SettingsError
from understudy.functions.sql import aggregate, ident
from understudy.llm.documents import restore_input_columns, prefix_input_columns
from understudy.llm.stages import materialize
from understudy.operators.joins import lookup_join
from understudy.operators.ordering import (
    expand_ranges,
    number_rows,
    with_running_totals,
)

_ROW_KEY_COLUMNS = ["stratum", "row_hash", "row_check"]


def assign_shards(
    docs: DataFrame, shards: int, by: str = "source", seed: int = 0
) -> DataFrame:
    """Add ``shard``, from 0, and ``slot``, the row's gapless place in its shard.

    Row counts of shards are at most one apart, and the result depends on the rows and the seed
    but not on how they are partitioned. Only hashes are ranked, in range partitions, so a source
    may be of any size; the rows themselves are shuffled once.

    A null source is a source of its own, and other nulls or the length of texts do not matter.
    Each repeat of a row gets its own slot. With fewer rows than shards, some stay empty. Input
    columns named like the results are replaced.
    """
    if shards < 1:
        raise SettingsError("there must be at least one shard")
    content = ", ".join(_hash_args(docs, name) for name in docs.columns)
    keyed = prefix_input_columns(
        docs,
        f"xxhash64({_hash_args(docs, by)}) AS stratum",
        f"xxhash64({content}) AS row_hash",
        f"hash({content}) AS row_check",
    )
    distinct = aggregate(keyed, _ROW_KEY_COLUMNS, "count(*) AS copies")
    shuffled = expand_ranges(distinct, "1", "copies", "copy").selectExpr(
        *_ROW_KEY_COLUMNS,
        f"xxhash64({seed}L, row_hash, row_check, copy) AS draw",
        "1L AS n",
    )
    ranked = with_running_totals(
        materialize(shuffled).rows, ["stratum"], ["draw", "row_hash"], ["n"]
    )

    # Each source starts at a phase of its own, or all small ones would meet in the middle.
    phase = f"pmod(xxhash64({seed}L, stratum), 1048576) / 1048576D"
    fractions = ranked.selectExpr(
        *_ROW_KEY_COLUMNS, "draw", f"(n_before + {phase}) / n_total AS fraction"
    )
    sequence = number_rows(
        materialize(fractions).rows, ["fraction", "draw", "row_hash"], "place"
    )

    total = max(sequence.count, 1)
    placed = sequence.rows.selectExpr(
        *_ROW_KEY_COLUMNS, "place", f"int((place - 1) * {shards} div {total}L) AS shard"
    )
    joined = lookup_join(
        placed, keyed.dropDuplicates(_ROW_KEY_COLUMNS), _ROW_KEY_COLUMNS
    )
    first_place = f"(shard * {total}L + {shards - 1}) div {shards} + 1"
    return restore_input_columns(joined, shard="shard", slot=f"place - ({first_place})")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new folder ``shard=N`` per shard, whose files in name order are in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _hash_args(docs: DataFrame, name: str) -> str:
    """Hash arguments for a column. Hashes pass over nulls and refuse maps."""
    column = ident(name)
    is_plain = isinstance(docs.select(column).schema[0].dataType, AtomicType)
    return f"isnull({column}), {column if is_plain else f'to_json(array({column}))'}"

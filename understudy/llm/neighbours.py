"""Nearest-neighbour search by inner product, using one vantage-point tree per shard.

Rows are sorted by descending norm and split into bounded-size shards; queries are split into
blocks. A task searches one tile, a (shard, block) pair. Shards are searched in rounds of increasing
size, each using the k-th best scores from earlier rounds as lower bounds. Later shards are
therefore pruned more aggressively and return only improvements.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import asc_nulls_last, expr, xxhash64

from understudy.errors import SettingsError
from understudy.functions.sql import aggregate
from understudy.llm.stages import materialize
from understudy.llm.tasks import arrow_schema, to_record_batch
from understudy.llm.vantage_tree import (
    DISTANCE_TOLERANCE,
    KnnSearch,
    VantageTree,
    build_tree_layout,
    cosine_to_euclidean,
)
from understudy.llm.vectors import to_matrix, is_finite
from understudy.operators.ordering import number_rows
from understudy.session import fixed_partitions, create_local_df

# Vector elements per shard and per query block: 16 and 32 MiB in double precision.
SHARD_VALUES, BLOCK_VALUES = 1 << 21, 1 << 22
WAVE_GROWTH = 8
# Bounds the shuffle size of each round, regardless of the number of shards and blocks.
TILES_PER_PARTITION = 8
MAX_PRUNING_FACTOR = 64.0

_QUERY_BATCH_SIZE = 2_048
_NO_PRUNING = 0.0

_SHARD_KEY = ["dimension", "shard"]
_TILE_KEY = [*_SHARD_KEY, "block"]
_TREE_SCHEMA = """dimension int, shard int, position int, row long, vec_id long,
    vector array<double>, copy_no int, radius double"""
_HIT_SCHEMA = """query long, query_id long, row long, vec_id long, score double, gap double,
    scale double"""


class TuningResult(NamedTuple):
    """A pruning factor and its guaranteed recall on the tuning queries."""

    factor: float
    recall: float


@dataclass(frozen=True)
class VantagePointIndex:
    """Materialized ``trees`` (one row per vector) and ``shards`` (shard count per dimension)."""

    trees: DataFrame
    shards: DataFrame

    @classmethod
    def build(cls, vectors: DataFrame, shard_values: int = SHARD_VALUES) -> Self:
        """Index ``(vec_id, embedding)`` rows in shards of at most ``shard_values`` elements.

        Null, empty and zero vectors are skipped, as are those with a null or non-finite element.
        Vectors of different dimensions are never compared. Duplicate rows and duplicate ids are
        indexed separately, and null ids are preserved. Other columns are ignored.
        """
        # The last sort key lets a heavily duplicated row span several range partitions and shards.
        sort_keys = [
            "dimension",
            expr("-aggregate(vector, 0D, (sum, x) -> sum + x * x)"),
            expr("xxhash64(vector)"),
            asc_nulls_last("vec_id"),
            "origin",
        ]
        valid_df = _select_valid_vectors(vectors, "vec_id").selectExpr(
            "*", "monotonically_increasing_id() AS origin"
        )
        valid_df = number_rows(valid_df, sort_keys, "row").rows
        rows_per_shard = f"greatest({shard_values} DIV dimension, 1)"
        shard_count_expr = f"int((count(*) - 1) DIV {rows_per_shard} + 1) AS shards"
        shards = materialize(
            aggregate(
                valid_df, ["dimension"], "min(row) AS first_row", shard_count_expr
            )
        )
        sharded_df = valid_df.join(shards.lookup, "dimension").selectExpr(
            "* EXCEPT (origin, first_row, shards)",
            f"int((row - first_row) DIV {rows_per_shard}) AS shard",
        )
        trees_df = _repartition_and_group(sharded_df, _SHARD_KEY).applyInArrow(
            _build_tree, _TREE_SCHEMA
        )
        return cls(materialize(trees_df).rows, shards.rows.drop("first_row"))

    def own_queries(self, condition: str) -> DataFrame:
        """Build queries from indexed rows that meet a ``vec_id`` condition, excluding self-matches."""
        queries_df = self.trees.filter(condition).selectExpr(
            "row AS query",
            "vec_id AS query_id",
            "row AS own_row",
            "dimension",
            "vector",
        )
        return materialize(queries_df).rows

    @staticmethod
    def new_queries(vectors: DataFrame) -> DataFrame:
        """Build a query against the whole index from each valid ``(query_id, embedding)`` row."""
        queries_df = _select_valid_vectors(vectors, "query_id").selectExpr(
            "monotonically_increasing_id() AS query", "bigint(NULL) AS own_row", "*"
        )
        return materialize(queries_df).rows

    def search(
        self, queries: DataFrame, k: int, pruning_factor: float = 1.0
    ) -> DataFrame:
        """Return the top ``k`` hits per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        The score is the double-precision inner product of the original vectors. Ties are broken by
        ascending id, nulls last. A query with fewer than ``k`` candidates returns all of them.
        ``pruning_factor`` scales the triangle-inequality bound: 1 is exact, and higher prunes more.
        """
        if not 1 <= pruning_factor < math.inf:
            raise SettingsError("the pruning factor must be finite and at least 1")
        return self._search(queries, k, pruning_factor).select(
            "query_id", "rank", "vec_id", "score"
        )

    def tune(
        self, queries: DataFrame, k: int, recall: float = 0.97, max_queries: int = 256
    ) -> TuningResult:
        """Find the largest pruning factor that meets the target ``recall``.

        Ground truth comes from an exhaustive search for at most ``max_queries`` queries. The search
        radius never drops below the distance to the true k-th neighbour, so each true neighbour's
        gap gives the largest factor at which it is guaranteed to be found.
        """
        if not 0 < recall <= 1:
            raise SettingsError("the recall must lie in (0, 1]")
        sample_df = materialize(
            queries.orderBy(xxhash64("query_id", "vector")).limit(max_queries)
        ).rows
        ground_truth_df = self._search(sample_df, k, _NO_PRUNING).selectExpr(
            "gap", "min(score) OVER (PARTITION BY query) / scale AS cosine"
        )
        gaps, cosines = (
            column.to_numpy() for column in ground_truth_df.toArrow().columns
        )
        if not len(gaps):
            return TuningResult(1.0, 1.0)
        max_factors = np.clip(
            cosine_to_euclidean(cosines) / np.maximum(gaps, DISTANCE_TOLERANCE),
            1,
            MAX_PRUNING_FACTOR,
        )
        pruning_factor = np.quantile(max_factors, 1 - recall, method="lower")
        return TuningResult(
            float(pruning_factor), float(np.mean(max_factors >= pruning_factor))
        )

    def _search(self, queries: DataFrame, k: int, pruning_factor: float) -> DataFrame:
        if k < 1:
            raise SettingsError("a search must ask for at least one neighbour")
        spark = queries.sparkSession
        block_count_expr = f"int(ceil(count(*) * dimension / {BLOCK_VALUES})) AS blocks"
        grid = materialize(
            aggregate(queries, ["dimension"], block_count_expr).join(
                self.shards, "dimension"
            )
        )
        shard_count, block_count = grid.rows.selectExpr(
            "max(shards)", "sum(blocks)"
        ).first()
        max_shards_per_round = max(
            TILES_PER_PARTITION * fixed_partitions(spark) // (block_count or 1), 1
        )
        schema = arrow_schema(_HIT_SCHEMA)

        def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                _search_shard(block, shard, k, pruning_factor, schema), schema
            )

        top_k_df = create_local_df(spark, [], f"{_HIT_SCHEMA}, rank int")
        for start, end in _iter_shard_ranges(shard_count or 0, max_shards_per_round):
            min_scores_df = top_k_df.filter(f"rank = {k}").selectExpr(
                "query", "score AS floor"
            )
            query_tiles_df = (
                queries.join(grid.lookup, "dimension")
                .filter(f"shards > {start}")
                .join(min_scores_df, "query", "left")
                .selectExpr(
                    "* EXCEPT (blocks, shards)",
                    "int(pmod(xxhash64(query), blocks)) AS block",
                    f"explode(sequence({start}, least({end}, shards) - 1)) AS shard",
                )
            )
            tree_tiles_df = (
                self.trees.filter(f"shard >= {start} AND shard < {end}")
                .join(grid.lookup, "dimension")
                .selectExpr(
                    *self.trees.columns, "explode(sequence(0, blocks - 1)) AS block"
                )
            )
            tiles = _repartition_and_group(query_tiles_df, _TILE_KEY).cogroup(
                _repartition_and_group(tree_tiles_df, _TILE_KEY)
            )
            candidates_df = tiles.applyInArrow(search_tile, _HIT_SCHEMA).unionByName(
                top_k_df.drop("rank")
            )
            rank_window = (
                "PARTITION BY query ORDER BY score DESC, vec_id NULLS LAST, row"
            )
            ranked_df = candidates_df.selectExpr(
                "*", f"row_number() OVER ({rank_window}) AS rank"
            )
            top_k_df = materialize(ranked_df.filter(f"rank <= {k}")).rows
        return top_k_df


def _select_valid_vectors(vectors: DataFrame, id_column: str) -> DataFrame:
    valid_df = vectors.filter(
        f"{is_finite('embedding')} AND exists(embedding, x -> x != 0)"
    )
    return valid_df.selectExpr(
        f"bigint({id_column}) AS {id_column}",
        "size(embedding) AS dimension",
        "cast(embedding AS array<double>) AS vector",
    )


def _repartition_and_group(rows: DataFrame, keys: list[str]) -> GroupedData:
    """Group rows using a fixed partition count, since small groups can be expensive to process."""
    return rows.repartition(fixed_partitions(rows.sparkSession), *keys).groupBy(*keys)


def _iter_shard_ranges(
    shard_count: int, max_shards_per_round: int
) -> Iterator[tuple[int, int]]:
    start = 0
    while start < shard_count:
        end = min(max(WAVE_GROWTH * start, 1), start + max_shards_per_round)
        yield start, end
        start = end


def _build_tree(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("row")
    vectors = to_matrix(shard["vector"])
    positions = np.arange(len(shard), dtype=np.int32)
    is_duplicate = np.append(False, (vectors[1:] == vectors[:-1]).all(1))
    copy_no = positions - np.maximum.accumulate(np.where(is_duplicate, 0, positions))
    order, radii = build_tree_layout(vectors)
    columns = {name: shard[name].take(order) for name in shard.column_names}
    return pa.table(
        columns | {"position": positions, "copy_no": copy_no[order], "radius": radii}
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, pruning_factor: float, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    (shard,) = shard.sort_by("position").combine_chunks().to_batches()
    id_order = pc.sort_indices(shard, [("vec_id", "ascending"), ("row", "ascending")])
    tree = VantageTree(
        to_matrix(shard["vector"]),
        shard["radius"].to_numpy(),
        np.argsort(id_order.to_numpy()),
        shard["copy_no"].to_numpy(),
    )
    for queries in (
        block.sort_by("query").combine_chunks().to_batches(_QUERY_BATCH_SIZE)
    ):
        excluded_rows = (
            pc.index_in(queries["own_row"], shard["row"]).fill_null(-1).to_numpy()
        )
        min_scores = queries["floor"].fill_null(-math.inf).to_numpy()
        search = KnnSearch(
            tree,
            to_matrix(queries["vector"]),
            excluded_rows,
            min_scores,
            k,
            pruning_factor,
        )
        hits = search.run()
        columns = {
            name: queries[name].take(hits.queries) for name in ("query", "query_id")
        }
        columns |= {name: shard[name].take(hits.rows) for name in ("row", "vec_id")}
        columns |= {
            "score": hits.scores,
            "gap": hits.gaps,
            "scale": search.scales[hits.queries],
        }
        yield to_record_batch(columns, schema)

"""Lookup joins that handle skewed join keys.

Spark's built-in skew handling does not apply when the lookup comes directly from an aggregation
on the join keys, which is the usual case here.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from understudy.functions.sql import ident, idents, literal, type_name
from understudy.session import shuffle_partitions
from understudy.sources.scratch import pin

# Keys that account for more than this fraction of the rows are considered for salting.
HOT_KEY_FRACTION = 0.001


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Run ``rows.join(lookup, keys, how)`` with skew handling, for inner, left, semi or anti joins.

    ``keys_like`` is an optional DataFrame with the same keys that is cheaper to scan for hot keys,
    such as the input to an earlier join.
    """
    return HotKeys(rows if keys_like is None else keys_like, keys).join(
        rows, lookup, how
    )


class HotKeys:
    """A table's most frequent keys, detected lazily when a join needs them and then cached."""

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        self._rows = rows
        self._keys = list(keys)
        self._known_shares: dict[str, dict[int, float]] = {}

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join to a lookup table that has few rows per key.

        A lookup within Spark's broadcast threshold is broadcast, so skew does not matter.
        Otherwise, hot keys are salted and their lookup rows are replicated once per salt value.
        """
        if is_broadcastable(lookup) or not self._shares(
            hash_expr := self._key_hash(rows, lookup)
        ):
            return rows.join(lookup, self._keys, how)
        num_salts = self._salts_per_key(hash_expr)
        # Salting by partition ID also spreads identical rows, which a row hash would not.
        salted = rows.selectExpr(
            "*", f"pmod(spark_partition_id(), {num_salts}) AS _salt"
        )
        replicated = lookup.selectExpr(
            "*", f"explode(sequence(0, {num_salts} - 1)) AS _salt"
        )
        return salted.join(replicated, [*self._keys, "_salt"], how).drop("_salt")

    def _key_hash(self, rows: DataFrame, lookup: DataFrame) -> str:
        """Build a SQL expression that hashes the join keys, cast to both sides' common types."""
        left, right = (df.select(*map(ident, self._keys)) for df in (rows, lookup))
        if left.dtypes == right.dtypes:
            return f"xxhash64({idents(self._keys)})"
        common_schema = left.union(right).schema
        casts = (
            f"cast({ident(field.name)} AS {type_name(field.dataType)})"
            for field in common_schema
        )
        return f"xxhash64({', '.join(casts)})"

    def _shares(self, hash_expr: str) -> dict[int, float]:
        """Map each hot key's hash to its fraction of all rows, using a fixed-size top-k sketch."""
        if hash_expr not in self._known_shares:
            sketch = f"approx_top_k({hash_expr}, {int(1 / HOT_KEY_FRACTION)})"
            top_keys, total = self._rows.selectExpr(sketch, "count(*)").first()
            threshold = max(1, HOT_KEY_FRACTION * total)
            self._known_shares[hash_expr] = {
                key: n / total for key, n in top_keys if n > threshold
            }
        return self._known_shares[hash_expr]

    def _salts_per_key(self, hash_expr: str) -> str:
        """Build a salt count expression that keeps each bucket well below the average task size."""
        num_tasks = shuffle_partitions(self._rows.sparkSession)
        keys_by_salt_count: dict[int, list[str]] = {}
        for key, fraction in self._shares(hash_expr).items():
            keys_by_salt_count.setdefault(
                1 << int(4 * fraction * num_tasks).bit_length(), []
            ).append(literal(key))
        when_clauses = " ".join(
            f"WHEN {hash_expr} IN ({', '.join(keys)}) THEN {n}"
            for n, keys in keys_by_salt_count.items()
        )
        return f"CASE {when_clauses} ELSE 1 END"


def with_accurate_size_stats(lookup: DataFrame) -> DataFrame:
    """Materialise a lookup that is expected to be small, unless it is already broadcastable.

    Spark estimates an aggregation's size from its input, so it would otherwise shuffle the entire
    other side of the join before finding that the lookup can be broadcast.
    """
    return lookup if is_broadcastable(lookup) else pin(lookup)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the session's broadcast threshold."""
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= get_broadcast_threshold(rows.sparkSession)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()

"""SparkSession setup and helpers that depend only on a session."""

import math
import threading
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import understudy

# Pickle the library's code by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(understudy)

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8
MIN_ROWS_PER_TASK = 25_000
MAX_ROWS_PER_TASK = 2_000_000

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The JVM does not JIT-compile larger methods, which codegen for wide tables would produce.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the library's defaults. Without ``master``, spark-submit sets it."""
    builder = SparkSession.builder.appName("understudy")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(conf or {})}).getOrCreate()


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    This overlaps the short stages of one table with the long stages of another, instead of
    leaving the cluster idle. Worker threads inherit the job group and scheduler pool.
    """
    items = list(items)
    if len(items) <= 1:
        return [action(item) for item in items]
    with ThreadPoolExecutor(min(len(items), MAX_CONCURRENT_JOBS)) as pool:
        # Wrapping once per item gives each thread its own copy of the local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]


def map_concurrently_to_dict(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Like :func:`map_concurrently`, but return the results keyed by item."""
    items = list(items)
    return dict(zip(items, map_concurrently(spark, action, items)))


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run zero-argument actions concurrently using :func:`map_concurrently`."""
    return map_concurrently(spark, lambda action: action(), actions)


def memoize(func: Callable[..., Result]) -> Callable[..., Result]:
    """Cache results by arguments. Concurrent calls with the same arguments wait for the first."""
    cache: dict[tuple, Result] = {}
    locks: dict[tuple, threading.Lock] = {}

    def wrapper(*args: Any) -> Result:
        with locks.setdefault(args, threading.Lock()):
            if args not in cache:
                cache[args] = func(*args)
            return cache[args]

    return wrapper


def task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of write tasks for ``row_count``, balancing parallelism and file size."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, row_count // MIN_ROWS_PER_TASK
    )
    return max(1, parallelism, math.ceil(row_count / MAX_ROWS_PER_TASK))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fixed_partitions(spark: SparkSession) -> int:
    """Return the partition count for a shuffle that Spark cannot coalesce at runtime.

    Uses ``spark.sql.shuffle.partitions`` if explicitly set, otherwise a few partitions per core.
    """
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured or 4 * max(spark.sparkContext.defaultParallelism, 8))


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame of report or parameter rows as a local relation in the plan."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )

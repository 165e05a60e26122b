"""Shared scratch storage for intermediate results that must survive executor loss."""

import tempfile
import threading
import uuid
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from understudy.errors import SettingsError

_scratch_root_lock = threading.Lock()


def pin(rows: DataFrame, dense: bool = False) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared storage, truncating its lineage.

    Unlike a checkpoint, Parquet gives the optimizer an accurate size and supports column pruning.
    ``dense`` uses zstd compression, which is slower to write but roughly halves string storage.
    """
    path = scratch_folder(rows.sparkSession, "pinned")
    rows.write.parquet(path, compression="zstd" if dense else None)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def pin_and_measure(
    rows: DataFrame, *aggregates: str, dense: bool = False
) -> tuple[DataFrame, list[Any]]:
    """Materialize a DataFrame and compute global aggregates in the same pass."""
    observation = Observation()
    metrics = [F.expr(f"{expr} AS m{index}") for index, expr in enumerate(aggregates)]
    materialized_df = pin(rows.observe(observation, *metrics), dense)
    return materialized_df, list(observation.get.values())


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path that is accessible to all executors."""
    return f"{_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def _checkpoint_folder(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    with _scratch_root_lock:
        if sc.getCheckpointDir() is None:
            root = spark.conf.get("spark.checkpoint.dir", None)
            if not root and sc.master.partition("[")[0] != "local":
                raise SettingsError(
                    "set spark.checkpoint.dir to a folder all executors share"
                )
            sc.setCheckpointDir(root or tempfile.mkdtemp(prefix="understudy-"))
        return sc.getCheckpointDir()

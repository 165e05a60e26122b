"""Configuration and I/O context for generation jobs."""

from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import SparkSession

from understudy.functions.draws import DEFAULT_SEED
from understudy.operators.regions import Regions
from understudy.settings import Catalog
from understudy.sources.history import History
from understudy.sources.output import OutputFolder


@dataclass(frozen=True)
class Workspace:
    """A job's folders, settings, seed and clock, which make output reproducible on any cluster."""

    history: History
    output: OutputFolder
    catalog: Catalog = field(default_factory=Catalog.marketplace)
    regions: Regions = field(default_factory=Regions.brazil)
    seed: int = DEFAULT_SEED
    clock: Callable[[], datetime] = datetime.now

    @classmethod
    def open(
        cls, spark: SparkSession, history_dir: str, output_dir: str, **options: Any
    ) -> "Workspace":
        """Create a workspace with profiles under ``output_dir``; ``options`` set other fields."""
        history = History(spark, history_dir, profile_dir=f"{output_dir}/_profiles")
        return cls(history, OutputFolder(spark, output_dir), **options)

    @property
    def spark(self) -> SparkSession:
        return self.output.spark

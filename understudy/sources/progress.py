"""Progress tracking for dataset generation."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from understudy.functions.ids import IdSpec
from understudy.functions.sql import aggregate, literal
from understudy.session import create_local_df
from understudy.settings import Dataset


@dataclass(frozen=True)
class Run:
    """Consecutive batches of equal size that are written together.

    In its SQL expressions, ``step`` is the zero-based index of a batch within the run.
    """

    first_no: int
    first_day: date | None
    first_row_id: int
    batches: int
    rows_per_batch: int

    @property
    def row_count(self) -> int:
        return self.batches * self.rows_per_batch

    @property
    def last_day(self) -> date | None:
        return self.first_day and self.first_day + timedelta(days=self.batches - 1)

    def batch(self, step: str) -> str:
        """Return a SQL expression for the batch date, or the batch number if undated."""
        if self.first_day:
            return f"date_add({literal(self.first_day)}, int({step}))"
        return f"int({self.first_no} + {step})"

    def step_of(self, row_id: str) -> str:
        """Return a SQL expression for a row's batch index within this run."""
        if self.batches == 1:
            return "0L"
        return f"(({row_id} - {self.first_row_id}) DIV {self.rows_per_batch})"


@dataclass(frozen=True)
class Progress:
    """Generation state. A reset clears the first four fields; the rest describe stored data."""

    batch_count: int = 0
    last_batch_date: date | None = None
    last_batch_rows: int | None = None
    last_run_ts: datetime | None = None
    last_batch_no: int = 0
    last_row_id: int = 0
    newest_day: date | None = None
    last_run: Run | None = None
    id_recipes: dict[str, IdSpec] = field(default_factory=dict)

    @classmethod
    def of_rows(cls, dataset: Dataset, stored_df: DataFrame) -> "Progress":
        """Infer progress from stored rows, for batches that have no progress record."""
        batch_stats_df = aggregate(
            stored_df,
            [f"{dataset.batch_column} AS batch"],
            "count(*) AS row_count",
            "max(run_ts) AS run_ts",
            "max(row_id) AS row_id",
        )
        count, last_batch, last_batch_rows, run_ts, row_id = batch_stats_df.selectExpr(
            "count(*)",
            "max(batch)",
            "max_by(row_count, batch)",
            "max(run_ts)",
            "greatest(max(row_id), sum(row_count), 0)",
        ).first()
        day, batch_no = (
            (last_batch, count) if dataset.date_column else (None, last_batch or 0)
        )
        return cls(
            count, day, last_batch_rows, run_ts, batch_no, row_id, newest_day=day
        )

    @classmethod
    def from_record(cls, record: dict[str, Any]) -> "Progress":
        def parse_date(text: str | None) -> date | None:
            return text and date.fromisoformat(text)

        run = record["last_run"]
        run_ts = record["last_run_ts"]
        return replace(
            cls(**record),
            last_batch_date=parse_date(record["last_batch_date"]),
            last_run_ts=run_ts and datetime.fromisoformat(run_ts),
            newest_day=parse_date(record["newest_day"]),
            last_run=run and Run(**run | {"first_day": parse_date(run["first_day"])}),
            id_recipes={
                name: IdSpec(**spec) for name, spec in record["id_recipes"].items()
            },
        )

    def to_record(self) -> dict[str, Any]:
        return asdict(self)

    @property
    def last_run_date(self) -> date | None:
        return self.last_run_ts and self.last_run_ts.date()

    @property
    def latest_batch(self) -> date | int:
        """The batch date or number that child datasets with the ``recent`` strategy sample from."""
        return self.last_batch_date or self.newest_day or self.last_batch_no

    def may_run_on(self, today: date) -> bool:
        return self.last_run_date is None or self.last_run_date < today

    def next_run(
        self, first_day: date | None, rows_per_batch: int, batches: int = 1
    ) -> Run:
        return Run(
            self.last_batch_no + 1,
            first_day,
            self.last_row_id + 1,
            batches,
            rows_per_batch,
        )

    def has_passed(self, day: date | None) -> bool:
        return bool(day and self.last_batch_date) and day <= self.last_batch_date

    def after_earlier_day(
        self, run: Run, run_ts: datetime, was_stored: bool
    ) -> "Progress":
        """Return the progress after backfilling a day, counting it only if it was missing."""
        updated = self.after_days({run.first_day: run.row_count}, run_ts)
        count = self.batch_count if was_stored else updated.batch_count
        return replace(updated, batch_count=count, last_batch_no=self.last_batch_no)

    def after(
        self, run: Run, run_ts: datetime, id_specs: dict[str, IdSpec]
    ) -> "Progress":
        """Return the progress after appending a run that follows all previous runs."""
        return Progress(
            batch_count=self.batch_count + run.batches,
            last_batch_date=run.last_day,
            last_batch_rows=run.rows_per_batch,
            last_run_ts=run_ts,
            last_batch_no=self.last_batch_no + run.batches,
            last_row_id=self.last_row_id + run.row_count,
            newest_day=run.last_day and max(run.last_day, self.newest_day or date.min),
            last_run=run,
            id_recipes=id_specs,
        )

    def after_days(
        self, counts_by_day: dict[date, int], run_ts: datetime
    ) -> "Progress":
        """Return the progress after storing batches for an arbitrary set of days."""
        last_day = max(*counts_by_day, self.last_batch_date or date.min)
        return Progress(
            batch_count=self.batch_count + len(counts_by_day),
            last_batch_date=last_day,
            last_batch_rows=counts_by_day.get(last_day, self.last_batch_rows),
            last_run_ts=run_ts,
            last_batch_no=self.last_batch_no + len(counts_by_day),
            last_row_id=self.last_row_id + sum(counts_by_day.values()),
            newest_day=max(last_day, self.newest_day or date.min),
        )

    def after_reset(self) -> "Progress":
        """Restart dates after the historical data. Batch numbers and row ids are never reused."""
        return Progress(
            last_batch_no=self.last_batch_no,
            last_row_id=self.last_row_id,
            newest_day=self.newest_day,
        )


def progress_table(spark: SparkSession, progress: Mapping[str, Progress]) -> DataFrame:
    """Build a progress report with one row per dataset."""
    return create_local_df(
        spark,
        [
            (name, p.batch_count, p.last_batch_date, p.last_run_ts)
            for name, p in progress.items()
        ],
        "dataset string, batch_count bigint, last_batch_date date, last_run_ts timestamp_ntz",
    )

"""Ingest a raw CSV export, then generate and validate each dataset's first synthetic batch."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from understudy.errors import MissingInputError, RunRefusedError
from understudy.operators.columns import Tables
from understudy.operators.integrity import count_invalid_foreign_keys
from understudy.plans.batches import StoredRun
from understudy.plans.conversion import (
    CSV_SUFFIX,
    ConversionResult,
    convert_file,
    list_csv_files,
)
from understudy.plans.generation import SUCCESS, generate_all
from understudy.plans.validation import ValidationReport, validate
from understudy.plans.workspace import Workspace
from understudy.session import (
    map_concurrently_to_dict,
    map_concurrently,
    create_local_df,
)
from understudy.settings import RECENT, Dataset
from understudy.sources.folders import Folder


@dataclass(frozen=True)
class FirstDayResult:
    """Per-dataset results of the conversion, generation and validation stages."""

    workspace: Workspace
    conversions: dict[str, ConversionResult]
    batches: dict[str, StoredRun]
    validation: ValidationReport

    def summary(self) -> DataFrame:
        """Report source and generated row counts, and orphans of a ``recent`` dependency."""
        catalog = self.workspace.catalog
        tables_by_origin = {
            "source": self.workspace.history.read_all(catalog),
            "generated": {name: batch.rows for name, batch in self.batches.items()},
        }

        def count_orphans(dataset: Dataset, tables: Tables) -> int | None:
            dep = next(
                (d for d in dataset.dependencies if d.sample_strategy == RECENT), None
            )
            return dep and count_invalid_foreign_keys(
                tables[dataset.name],
                dep.foreign_key,
                tables[dep.dataset],
                dep.reference_key,
            )

        def build_summary_row(dataset: Dataset) -> tuple:
            batch = self.batches[dataset.name]
            row_counts = (self.conversions[dataset.name].row_count, batch.rows.count())
            orphan_counts = (
                count_orphans(dataset, tables) for tables in tables_by_origin.values()
            )
            return dataset.name, *row_counts, batch.run.first_day, *orphan_counts

        return create_local_df(
            self.workspace.spark,
            map_concurrently(self.workspace.spark, build_summary_row, catalog),
            """dataset string, source_rows bigint, generated_rows bigint, batch_date date,
               source_orphans bigint, generated_orphans bigint""",
        )


def run_first_day(
    workspace: Workspace, raw_dir: str, scale: float | None = None
) -> FirstDayResult:
    """Load each ``<dataset>.csv`` into the history, then generate and validate one batch each.

    The batch size is ``scale`` times the source row count, or the daily target by default. Raises
    if a file is missing, empty or malformed, or if a dataset cannot be generated.
    """
    raw_folder = Folder(workspace.spark, raw_dir)
    names = workspace.catalog.names
    files = {
        file.name.removesuffix(CSV_SUFFIX): file for file in list_csv_files(raw_folder)
    }
    if missing := [name + CSV_SUFFIX for name in names if name not in files]:
        raise MissingInputError(f"{raw_folder.root} lacks {', '.join(missing)}")

    def convert_dataset(name: str) -> ConversionResult:
        conversion = convert_file(raw_folder, files[name], workspace.history.folder)
        if not conversion.row_count:
            raise MissingInputError(f"{conversion.file_name} has no records")
        return conversion

    conversions = map_concurrently_to_dict(workspace.spark, convert_dataset, names)
    batch_sizes = scale and {
        name: int(scale * c.row_count) for name, c in conversions.items()
    }
    results = generate_all(workspace, batch_sizes)
    if failures := [
        f"{r.dataset.name}: {r.reason}" for r in results if r.status != SUCCESS
    ]:
        raise RunRefusedError("; ".join(failures))
    batches = {result.dataset.name: result.batch for result in results}
    return FirstDayResult(
        workspace, conversions, batches, validate(workspace.output, workspace.catalog)
    )

"""Preflight checks that validate settings against the history before a long run."""

from collections.abc import Iterator

from pyspark.sql import DataFrame

from understudy.errors import STEP_FAILURES, summarize_error
from understudy.plans.batches import RESERVED_COLUMNS
from understudy.session import map_concurrently, create_local_df
from understudy.settings import Catalog, Dataset
from understudy.sources.history import History


def find_problems(history: History, catalog: Catalog) -> DataFrame:
    """Return one row per problem that would block generation; empty if all checks pass."""

    def check_dataset(dataset: Dataset) -> list[tuple[str, str]]:
        try:
            return [
                (dataset.name, problem)
                for problem in _find_dataset_problems(history, catalog, dataset)
            ]
        except STEP_FAILURES as error:
            return [(dataset.name, summarize_error(error))]

    results = map_concurrently(history.spark, check_dataset, catalog)
    problems = [problem for dataset_problems in results for problem in dataset_problems]
    return create_local_df(history.spark, problems, "dataset string, problem string")


def _find_dataset_problems(
    history: History, catalog: Catalog, dataset: Dataset
) -> Iterator[str]:
    history_df = history.read(dataset)
    deps = (dep for child in catalog for dep in child.dependencies)
    referenced_cols = {dep.reference_key for dep in deps if dep.dataset == dataset.name}
    required_cols = dataset.named_columns | referenced_cols
    for name in sorted(required_cols - set(history_df.columns)):
        yield f"the history has no column {name}"
    for name in sorted(RESERVED_COLUMNS & set(map(str.lower, history_df.columns))):
        yield f"the column name {name} is reserved"
    if history_df.isEmpty():
        yield "the history has no rows"
    elif (
        dataset.date_column in history_df.columns and history.last_day(dataset) is None
    ):
        yield f"{dataset.date_column} holds no date"

"""Compare the column distributions of a dataset's generated batches and historical data."""

from pyspark.sql import DataFrame

from understudy.operators import fidelity
from understudy.plans.workspace import Workspace


def compare_with_history(
    workspace: Workspace, dataset_name: str
) -> dict[str, DataFrame]:
    """Return the ``numbers``, ``shares`` (categories and foreign keys) and ``drift`` reports.

    A report is omitted if the dataset has no applicable columns; drift also requires dated batches.
    """
    dataset = workspace.catalog[dataset_name]
    generated_df = workspace.output.require(dataset)
    history_df = workspace.history.read(dataset)
    columns = workspace.history.profile(dataset).columns.values()
    numeric_cols = [
        column.column_name for column in columns if column.kind == "numeric"
    ]
    categorical_cols = [
        column.column_name
        for column in columns
        if column.kind in ("categorical", "boolean")
    ]
    categorical_cols += [
        dep.foreign_key
        for dep in dataset.dependencies
        if dep.foreign_key not in categorical_cols
    ]

    reports = {}
    if numeric_cols:
        reports["numbers"] = fidelity.compare_numeric_distributions(
            history_df, generated_df, numeric_cols
        )
    if categorical_cols:
        reports["shares"] = fidelity.compare_categorical_distributions(
            history_df, generated_df, categorical_cols
        )
    if numeric_cols and dataset.date_column:
        reports["drift"] = fidelity.measure_batch_drift(
            generated_df, history_df, numeric_cols
        )
    return reports

"""Evaluate synthetic data as a substitute for real data when training a linear model."""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from understudy.functions.numbers import finite
from understudy.functions.sql import ident, literal
from understudy.session import map_concurrently, create_local_df

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_COLLINEARITY_TOLERANCE = 1e-11


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> tuple[int, list[float] | None]:
    """Fit ordinary least squares on the rows where all features and the target are finite.

    Returns the row count and ``[intercept, *slopes]``, with None in place of the coefficients if
    there is no unique solution. Covariances are computed in a single aggregation, and only that
    small matrix is solved on the driver.
    """
    n_features = len(features)
    columns = [f"v{index}" for index in range(n_features + 1)]
    count, means, all_features_vary, covariances = (
        _select_finite_rows(df, [*features, target])
        .selectExpr(
            "count(*)",
            f"array({', '.join(f'avg({name})' for name in columns)})",
            " AND ".join(f"min({name}) < max({name})" for name in columns[:n_features]),
            f"array({', '.join(f'covar_pop({a}, {b})' for a in columns[:n_features] for b in columns)})",
        )
        .first()
    )
    if not all_features_vary:
        return count, None
    cov_matrix = np.reshape(covariances, (n_features, n_features + 1))
    stds = np.sqrt(np.diag(cov_matrix))
    correlations = cov_matrix[:, :n_features] / np.outer(stds, stds)
    if (
        not np.isfinite(correlations).all()
        or np.linalg.eigvalsh(correlations)[0] < _COLLINEARITY_TOLERANCE
    ):
        return count, None
    slopes = np.linalg.solve(correlations, cov_matrix[:, n_features] / stds) / stds
    return count, [
        float(means[n_features] - slopes @ means[:n_features]),
        *slopes.tolist(),
    ]


def compare_training_sets(
    training_sets: Mapping[str, DataFrame],
    test_df: DataFrame,
    features: Sequence[str],
    target: str,
) -> DataFrame:
    """Fit the same linear model on each training set and report its RMSE on ``test_df``."""
    spark = test_df.sparkSession
    fits = map_concurrently(
        spark,
        lambda df: fit_least_squares(df, features, target),
        training_sets.values(),
    )

    def rmse_expr(coefficients: list[float] | None) -> str:
        intercept, *slopes = coefficients or [None]
        terms = [
            literal(intercept),
            *(f"{literal(s)} * v{i}" for i, s in enumerate(slopes)),
        ]
        return f"sqrt(avg(pow(v{len(features)} - ({' + '.join(terms)}), 2)))"

    finite_df = _select_finite_rows(test_df, [*features, target])
    rmse_values = finite_df.selectExpr(
        *(rmse_expr(coefficients) for _, coefficients in fits)
    ).first()
    return create_local_df(
        spark,
        [
            (name, count, fit and fit[0], fit and fit[1:], rmse)
            for name, (count, fit), rmse in zip(training_sets, fits, rmse_values)
        ],
        """trained_on string, training_rows bigint, intercept double, slopes array<double>,
           rmse double""",
    )


def _select_finite_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    finite_exprs = (
        f"{finite(ident(name))} AS v{index}" for index, name in enumerate(columns)
    )
    return df.selectExpr(*finite_exprs).dropna()

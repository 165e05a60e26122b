"""Gaussian copula that preserves marginal distributions and rank correlations."""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType, StructField, StructType

from understudy.functions.draws import Draws
from understudy.functions.numbers import finite
from understudy.functions.sql import constant, ident, literal, with_columns
from understudy.operators.fidelity import correlations
from understudy.operators.quantiles import rank_values
from understudy.session import run_concurrently

# Number of equal-probability intervals used to approximate each marginal distribution.
QUANTILE_STEPS = 1000
_HERMITE_TERMS = 600


@dataclass(frozen=True)
class Copula:
    """A fitted Gaussian copula.

    ``knots`` holds each column's quantiles, and ``mixing`` is the matrix that transforms
    independent normals into correlated ones.
    """

    schema: StructType
    row_count: int
    knots: np.ndarray
    mixing: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Copula":
        """Fit the copula using exact ranks of the rows where all ``columns`` are finite."""
        finite_df = df.selectExpr(
            *(f"{finite(ident(c))} AS {ident(c)}" for c in columns)
        ).dropna()
        (row_count, knots), pairs = run_concurrently(
            df.sparkSession,
            lambda: _compute_quantile_knots(finite_df),
            lambda: correlations(finite_df, columns).collect(),
        )
        expansions = [
            _rank_hermite_coefficients(column_knots) for column_knots in knots
        ]
        latent_corr = np.eye(len(columns))
        for pair in pairs:
            if pair.spearman is not None:
                i = columns.index(pair.column_a)
                j = columns.index(pair.column_b)
                latent_corr[i, j] = latent_corr[j, i] = _solve_latent_correlation(
                    pair.spearman, expansions[i] * expansions[j]
                )
        return cls(
            df.select(*map(ident, columns)).schema,
            row_count,
            knots,
            _factor_correlation_matrix(latent_corr),
        )

    def draw(self, df: DataFrame, draws: Draws) -> DataFrame:
        """Append one joint sample of the fitted columns to each row."""
        noise_exprs = {
            f"_e{j}": draws.normal(f"noise {j}") for j in range(len(self.schema))
        }
        latent_exprs = {
            f"_z{i}": " + ".join(
                f"{literal(weight)} * _e{j}" for j, weight in enumerate(weights)
            )
            for i, weights in enumerate(self.mixing.tolist())
        }
        # Logistic approximation of the normal CDF (Bowling et al., 2009).
        position_exprs = {
            z: f"{QUANTILE_STEPS} / (1 + exp(-1.5976D * {z} - 0.07056D * pow({z}, 3)))"
            for z in latent_exprs
        }
        positions_df = with_columns(
            with_columns(with_columns(df, **noise_exprs), **latent_exprs),
            **position_exprs,
        )

        def interpolate_quantile(
            position: str, column_knots: np.ndarray, field: StructField
        ) -> str:
            knots = constant(column_knots.tolist(), "array<double>")
            index = f"least(int({position}), {QUANTILE_STEPS - 1})"
            low = f"{knots}[{index}]"
            high = f"{knots}[{index} + 1]"
            value_expr = f"{low} + ({position} - {index}) * ({high} - {low})"
            value_expr = (
                f"rint({value_expr})"
                if isinstance(field.dataType, IntegralType)
                else value_expr
            )
            return f"cast({value_expr} AS {field.dataType.simpleString()}) AS {ident(field.name)}"

        return positions_df.selectExpr(
            *map(ident, df.columns),
            *map(interpolate_quantile, position_exprs, self.knots, self.schema),
        )


def _compute_quantile_knots(finite_df: DataFrame) -> tuple[int, np.ndarray]:
    """Return the row count and each column's values at QUANTILE_STEPS + 1 evenly spaced ranks."""
    unpivoted_df = finite_df.selectExpr("posexplode(array(*)) AS (column_no, value)")
    knot_ranges = rank_values(unpivoted_df, ["column_no"]).selectExpr(
        "column_no",
        "value",
        f"ceil(n_before * {QUANTILE_STEPS} / n_total) AS first",
        f"ceil((n_before + n) * {QUANTILE_STEPS} / n_total) + int(n_before + n = n_total) AS until",
        "n_total",
    )
    knots = np.zeros((len(finite_df.columns), QUANTILE_STEPS + 1))
    row_count = 0
    for column_no, value, start, stop, row_count in knot_ranges.filter(
        "first < until"
    ).collect():
        knots[column_no, start:stop] = value
    return row_count, knots


def _rank_hermite_coefficients(knots: np.ndarray) -> np.ndarray:
    """Return the Hermite coefficients of a column's standardised mid-rank function.

    The function maps the column's latent normal to its rank. Ties flatten it, which weakens
    correlations. With these coefficients, the Spearman correlation of two columns is a power
    series in the correlation of their latent normals.
    """
    _, counts = np.unique(knots, return_counts=True)
    probabilities = counts / counts.sum()
    ranks = np.cumsum(probabilities) - probabilities / 2
    normal = NormalDist()
    thresholds = np.array([normal.inv_cdf(p) for p in np.cumsum(probabilities)[:-1]])
    jumps = np.diff(ranks) * np.array(
        [normal.pdf(threshold) for threshold in thresholds]
    )
    previous_poly = np.zeros_like(thresholds)
    current_poly = np.ones_like(thresholds)
    coefficients = []
    for degree in range(1, _HERMITE_TERMS + 1):
        coefficients.append(jumps @ current_poly / np.sqrt(degree))
        next_poly = (
            thresholds * current_poly - np.sqrt(degree - 1) * previous_poly
        ) / np.sqrt(degree)
        previous_poly = current_poly
        current_poly = next_poly
    return np.array(coefficients) / (np.sqrt(probabilities @ (ranks - 0.5) ** 2) or 1.0)


def _solve_latent_correlation(spearman: float, coefficients: np.ndarray) -> float:
    """Grid-search for the latent correlation at which the power series best fits ``spearman``."""
    if not coefficients.any():
        return 0.0
    candidates = np.linspace(-1, 1, 2001)
    implied_spearman = np.polynomial.polynomial.polyval(
        candidates, [0.0, *coefficients]
    )
    return float(candidates[np.abs(implied_spearman - spearman).argmin()])


def _factor_correlation_matrix(matrix: np.ndarray) -> np.ndarray:
    """Return a factor, with unit-norm rows, of a valid correlation matrix close to ``matrix``."""
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    root = (eigenvectors * np.sqrt(np.maximum(eigenvalues, 0))) @ eigenvectors.T
    return root / np.linalg.norm(root, axis=1, keepdims=True)

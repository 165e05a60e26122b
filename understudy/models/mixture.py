"""Log-normal mixture model for amounts that a single clipped normal distribution fits poorly.

Expectation-maximization (EM) needs hundreds of iterations, so it runs on a fine-grained histogram
to avoid a full scan per iteration. The final iterations and the reported likelihood use all rows.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from understudy.errors import ConvergenceError
from understudy.functions.draws import Draws
from understudy.functions.numbers import is_finite
from understudy.functions.sql import aggregate, constant, ident, literal, with_columns
from understudy.session import create_local_df

MIN_LOG_STD = 0.05

# Logarithms of doubles span under 1,500 units, so the histogram has at most 375,000 bins.
_BINS_PER_UNIT = 256
_HISTOGRAM_STEPS, _HISTOGRAM_GAIN = 500, 1e-7
_EXACT_STEPS, _EXACT_GAIN = 1_000, 1e-4
_MIN_WEIGHT = 1e-12


@dataclass(frozen=True)
class Mixture:
    """Gaussian mixture over log-transformed amounts."""

    weights: np.ndarray
    means: np.ndarray
    stds: np.ndarray

    @property
    def log_heights(self) -> np.ndarray:
        """Log of each component's weighted density at its mean."""
        return np.log(self.weights / self.stds / math.sqrt(2 * math.pi))

    def refitted(
        self, mass: np.ndarray, first_moment: np.ndarray, second_moment: np.ndarray
    ) -> "Mixture":
        """Run the M-step using responsibility-weighted moments about each component's mean."""
        mass = np.maximum(mass, _MIN_WEIGHT)
        shift = first_moment / mass
        variance = np.maximum(second_moment / mass - shift**2, 0.0)
        stds = np.maximum(np.sqrt(variance), MIN_LOG_STD)
        return Mixture(mass / mass.sum(), self.means + shift, stds)

    def amount(self, draws: Draws) -> str:
        """Return a SQL expression that samples an amount, usable as a column override."""
        uniform_expr = draws.uniform("component")
        bounds = np.cumsum(self.weights)[:-1].tolist()
        index = " + ".join(
            ["0", *(f"int({uniform_expr} >= {literal(bound)})" for bound in bounds)]
        )
        mean, std = (
            f"{_array_literal(values)}[{index}]" for values in (self.means, self.stds)
        )
        return f"exp({mean} + {std} * {draws.normal('amount')})"


def fit_log_mixture(
    df: DataFrame, column: str, n_components: int = 3
) -> tuple[Mixture, float] | None:
    """Fit a log-normal mixture to the finite, positive values of ``column``.

    Returns the mixture and its mean log-likelihood on the log scale, or None if there are fewer
    values than components.
    """
    quoted_column = ident(column)
    log_values_df = df.filter(
        f"{quoted_column} > 0 AND {is_finite(quoted_column)}"
    ).selectExpr(f"ln({quoted_column}) AS x")
    bins = aggregate(
        log_values_df,
        [f"floor(x * {_BINS_PER_UNIT})"],
        "count(*)",
        "avg(x)",
        "var_pop(x)",
    )
    _, counts, centres, variances = np.reshape(sorted(bins.collect()), (-1, 4)).T
    if counts.sum() < n_components:
        return None
    histogram = _Histogram(counts / counts.sum(), centres, variances)
    mixture, _ = max(
        map(histogram.improve, histogram.starts(n_components)), key=lambda fit: fit[1]
    )

    likelihood, candidate = _exact_em_step(log_values_df, mixture)
    for _ in range(_EXACT_STEPS):
        next_likelihood, next_candidate = _exact_em_step(log_values_df, candidate)
        if next_likelihood - likelihood < _EXACT_GAIN:
            return mixture, likelihood
        mixture = candidate
        likelihood = next_likelihood
        candidate = next_candidate
    raise ConvergenceError(
        f"the mixture for {column} still gained after {_EXACT_STEPS} steps"
    )


def describe_log_mixture(
    df: DataFrame, column: str, n_components: int = 3
) -> DataFrame:
    """Return the fitted components by ascending mean, each with the overall mean log-likelihood."""
    rows = []
    if fit := fit_log_mixture(df, column, n_components):
        mixture, likelihood = fit
        components = sorted(
            zip(mixture.means.tolist(), mixture.stds.tolist(), mixture.weights.tolist())
        )
        rows = [
            (component_no, weight, mean, std, likelihood)
            for component_no, (mean, std, weight) in enumerate(components, start=1)
        ]
    return create_local_df(
        df.sparkSession,
        rows,
        "component int, weight double, log_mean double, log_std double, mean_log_likelihood double",
    )


@dataclass(frozen=True)
class _Histogram:
    """Sorted bins, each with its relative frequency, mean and variance."""

    shares: np.ndarray
    centres: np.ndarray
    variances: np.ndarray

    def starts(self, n_components: int) -> list[Mixture]:
        """Return initial mixtures for EM: a single normal and several quantile-based splits."""
        uniform_edges = np.linspace(0, 1, n_components + 1)
        cdf_upper = np.cumsum(self.shares)[:, None]
        cdf_lower = cdf_upper - self.shares[:, None]
        initial_masses = [
            np.tile(self.shares[:, None] / n_components, n_components)
        ] + [
            np.maximum(
                np.minimum(cdf_upper, edges[1:]) - np.maximum(cdf_lower, edges[:-1]), 0
            )
            for edges in (uniform_edges, uniform_edges**3, 1 - (1 - uniform_edges) ** 3)
        ]
        ones = np.ones(n_components)
        base_mixture = Mixture(
            ones / n_components, ones * (self.shares @ self.centres), ones
        )
        return [self._refit(base_mixture, bin_mass) for bin_mass in initial_masses]

    def improve(self, mixture: Mixture) -> tuple[Mixture, float]:
        best_likelihood = -math.inf
        for _ in range(_HISTOGRAM_STEPS):
            squared_offsets = (
                self.centres[:, None] - mixture.means
            ) ** 2 + self.variances[:, None]
            log_densities = mixture.log_heights - squared_offsets / (
                2 * mixture.stds**2
            )
            max_log_density = log_densities.max(axis=1, keepdims=True)
            scaled_densities = np.exp(log_densities - max_log_density)
            normaliser = scaled_densities.sum(axis=1, keepdims=True)
            likelihood = float(
                self.shares @ (np.log(normaliser) + max_log_density)[:, 0]
            )
            if likelihood - best_likelihood < _HISTOGRAM_GAIN:
                break
            best_likelihood = likelihood
            mixture = self._refit(
                mixture, self.shares[:, None] * scaled_densities / normaliser
            )
        return mixture, best_likelihood

    def _refit(self, mixture: Mixture, bin_mass: np.ndarray) -> Mixture:
        offsets = self.centres[:, None] - mixture.means
        squared_offsets = offsets**2 + self.variances[:, None]
        return mixture.refitted(
            bin_mass.sum(0),
            (bin_mass * offsets).sum(0),
            (bin_mass * squared_offsets).sum(0),
        )


def _exact_em_step(log_values_df: DataFrame, mixture: Mixture) -> tuple[float, Mixture]:
    """Run one EM iteration over all rows.

    Returns the input mixture's mean log-likelihood and the updated mixture.
    """
    components = range(len(mixture.weights))
    means, stds, log_heights = map(
        _array_literal, (mixture.means, mixture.stds, mixture.log_heights)
    )
    df = with_columns(
        log_values_df, **{f"d{k}": f"x - {means}[{k}]" for k in components}
    )
    df = with_columns(
        df,
        **{
            f"l{k}": f"{log_heights}[{k}] - pow(d{k} / {stds}[{k}], 2) / 2"
            for k in components
        },
    )
    df = with_columns(
        df, top=f"array_max(array({', '.join(f'l{k}' for k in components)}))"
    )
    df = with_columns(
        df, whole=f"top + ln({' + '.join(f'exp(l{k} - top)' for k in components)})"
    )
    moment_exprs = [
        f"avg(exp(l{k} - whole) * pow(d{k}, {power}))"
        for power in range(3)
        for k in components
    ]
    likelihood, *moments = df.selectExpr("avg(whole)", *moment_exprs).first()
    return likelihood, mixture.refitted(*np.reshape(moments, (3, -1)))


def _array_literal(values: np.ndarray) -> str:
    return constant(values.tolist(), "array<double>")

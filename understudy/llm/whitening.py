"""PCA whitening: project embeddings onto their top components and scale to unit variance."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from understudy.errors import SettingsError
from understudy.functions.sql import ident
from understudy.llm.chebyshev import Eigenpairs, leading_eigenpairs
from understudy.llm.covariance import Covariance
from understudy.llm.vectors import to_matrix, to_list_array, is_finite

# Variances below this fraction of the largest are rounding noise and unsafe to divide by.
MIN_VARIANCE_RATIO = 1e-11


@dataclass(frozen=True)
class Whitening:
    """A whitening transform fitted to ``count`` vectors.

    ``components`` holds unit column vectors, ordered by descending ``variances``. Each variance is
    within ``residual`` of an eigenvalue of the covariance matrix. ``passes`` is the number of
    passes over the data needed to find them.
    """

    count: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    residual: float
    passes: int

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def applies_to(self, column: str) -> str:
        """Return a SQL predicate that is true for finite vectors of the fitted dimension."""
        return f"{is_finite(ident(column))} AND array_size({ident(column)}) = {len(self.mean)}"

    def transform(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Add or replace the ``whitened`` column. It is null where :meth:`applies_to` is false."""
        mean = self.mean
        projection = self.components / np.sqrt(self.variances)

        @arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            is_null = vectors.is_null().to_numpy(zero_copy_only=False)
            if is_null.all():
                return pa.nulls(len(vectors), pa.list_(pa.float64()))
            whitened = to_list_array(
                (to_matrix(vectors.drop_null()) - mean) @ projection
            )
            return whitened.take(pa.array(np.cumsum(~is_null) - 1, mask=is_null))

        valid_vector_expr = f"if({self.applies_to(column)}, cast({ident(column)} AS array<double>), NULL)"
        return df.withColumn("whitened", whiten(expr(valid_vector_expr)))


def fit_whitening(
    df: DataFrame,
    max_components: int,
    column: str = "embedding",
    tolerance: float = 1e-13,
) -> Whitening:
    """Fit up to ``max_components`` principal components of the population covariance (divisor n).

    Vectors are skipped if they are null or empty, contain a null or non-finite value, or differ
    from the most common length. Zero vectors and duplicate rows are included. Zero-variance
    directions are dropped, so an empty table or a single vector yields no components. Components
    with equal variances form an arbitrary basis of their eigenspace. Other columns are ignored.
    """
    if max_components < 1:
        raise SettingsError("whitening needs at least one component")
    covariance = Covariance.of(df, column)
    dimension = covariance.dimension
    eigenpairs = Eigenpairs(np.zeros(0), np.zeros((dimension, 0)), 0.0, 0, 0)
    if covariance.trace:
        num_components = min(max_components, dimension)
        eigenpairs = leading_eigenpairs(
            covariance.times, dimension, num_components, tolerance
        )
    has_variance = eigenpairs.values > MIN_VARIANCE_RATIO * eigenpairs.values.max(
        initial=0
    )
    return Whitening(
        count=covariance.count,
        mean=covariance.mean,
        components=eigenpairs.vectors[:, has_variance],
        variances=eigenpairs.values[has_variance],
        total_variance=covariance.trace,
        residual=eigenpairs.residual,
        passes=eigenpairs.products,
    )


def compute_whitening_error(df: DataFrame, column: str = "whitened") -> float:
    """Return the largest absolute entry of (covariance - identity), or 0 if there are no vectors."""
    covariance = Covariance.of(df, column)
    if not covariance.count:
        return 0.0
    identity = np.eye(covariance.dimension)
    return float(np.abs(covariance.times(identity) - identity).max())

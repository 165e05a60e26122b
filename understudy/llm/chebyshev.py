"""Matrix-free solver for the leading eigenpairs of a covariance matrix.

Implements Chebyshev-filtered subspace iteration (Zhou, Saad, Tiago and Chelikowsky, 2006). A
Chebyshev polynomial stays within [-1, 1] over the unwanted end of the spectrum and grows faster
than any other beyond it. Each iteration filters a block of vectors using the three-term recurrence,
reorthonormalises it with QR, and rotates it to Ritz vectors. Iteration stops once the residual of
every requested pair, which bounds its distance to a true eigenvalue, is within tolerance.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MAX_DEGREE = 8
# Maximum amplification of one direction relative to another before QR loses the smaller one.
MAX_AMPLIFICATION = 1e12
# Widen the block after this many matrix products without convergence, which indicates that an
# eigenvalue cluster straddles the block boundary.
PATIENCE = 64

Operator = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Eigenpairs:
    """Descending ``values`` with unit ``vectors`` as columns, each with its largest entry positive.

    ``residual`` is the maximum ``|Cv - value v|``, ``products`` is the number of matrix
    multiplications performed, and ``width`` is the final block size.
    """

    values: np.ndarray
    vectors: np.ndarray
    residual: float
    products: int
    width: int


def leading_eigenpairs(
    times: Operator, dimension: int, count: int, tolerance: float = 1e-13, seed: int = 0
) -> Eigenpairs:
    """Compute the top ``count`` pairs, with residuals <= ``tolerance`` * the largest eigenvalue."""
    rng = np.random.default_rng(seed)
    operator = _LanczosOperator(times, rng.normal(size=dimension))

    def expand_block(block: np.ndarray, width: int) -> np.ndarray:
        n_extra = min(width + max(width // 2, 8), dimension) - block.shape[1]
        return np.hstack([block, rng.normal(size=(dimension, n_extra))])

    block, product_limit = expand_block(np.zeros((dimension, 0)), count), PATIENCE
    while True:
        basis = np.linalg.qr(block).Q
        values, vectors, images = _rayleigh_ritz(basis, operator(basis))
        residuals = np.linalg.norm(images - vectors * values, axis=0)
        n_locked = int(np.cumprod(residuals <= tolerance * values[0]).sum())
        # No filtering is needed once the block spans the whole space.
        if n_locked >= count or len(values) == dimension:
            top = vectors[:, :count]
            signs = np.sign(top[np.abs(top).argmax(0), np.arange(count)])
            residual = float(residuals[:count].max())
            return Eigenpairs(
                values[:count], top * signs, residual, operator.products, len(values)
            )
        is_stalled = operator.products >= product_limit
        outliers, low = operator.low_end(
            values[-1] - residuals[-1], tolerance * values[0] / 10
        )
        radius = max((values[-1] - low) / 2, values[0] * np.finfo(float).eps)
        cheb_filter = _ChebyshevFilter(
            operator, low + radius, radius, np.hstack([vectors[:, :n_locked], outliers])
        )
        filtered = cheb_filter.apply(
            vectors[:, n_locked:], images[:, n_locked:], values[n_locked]
        )
        block = np.hstack([vectors[:, :n_locked], filtered])
        if is_stalled:
            block, product_limit = (
                expand_block(block, len(values)),
                operator.products + PATIENCE,
            )


def _rayleigh_ritz(
    basis: np.ndarray, images: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return descending Ritz values, Ritz vectors and their images for an orthonormal basis."""
    projected = basis.T @ images
    values, rotation = np.linalg.eigh((projected + projected.T) / 2)
    return values[::-1], basis @ rotation[:, ::-1], images @ rotation[:, ::-1]


@dataclass(frozen=True)
class _ChebyshevFilter:
    """Damps the spectrum within ``radius`` of ``centre`` and deflates ``known`` eigenvectors."""

    times: Operator
    centre: float
    radius: float
    known: np.ndarray

    def apply(
        self, vectors: np.ndarray, images: np.ndarray, max_ritz_value: float
    ) -> np.ndarray:
        """Filter ``vectors``, given their precomputed images and largest Ritz value."""
        log_growth_rate = math.acosh(
            max((max_ritz_value - self.centre) / self.radius, 2.0)
        )
        degree = min(int(math.log(MAX_AMPLIFICATION) / log_growth_rate), MAX_DEGREE)
        previous = self._deflated(vectors)
        current = self._mapped(vectors, images)
        for _ in range(degree - 1):
            previous, current = (
                current,
                2 * self._mapped(current, self.times(current)) - previous,
            )
        return current

    def _mapped(self, block: np.ndarray, image: np.ndarray) -> np.ndarray:
        return self._deflated((image - self.centre * block) / self.radius)

    def _deflated(self, block: np.ndarray) -> np.ndarray:
        return block - self.known @ (self.known.T @ block)


class _LanczosOperator:
    """An operator that runs a Lanczos step with each product to bound its spectrum from below.

    The step only adds one column to an existing pass. A narrower damped interval reduces the
    number of passes needed for a flat spectrum.
    """

    def __init__(self, times: Operator, start: np.ndarray) -> None:
        self._times = times
        self._probes = (start / np.linalg.norm(start))[:, None]
        self._images = np.zeros((len(start), 0))
        self.products = 0

    def __call__(self, block: np.ndarray) -> np.ndarray:
        self.products += 1
        probe = self._probes[:, self._images.shape[1] :]
        images, probe_image = np.hsplit(
            self._times(np.hstack([block, probe])), [block.shape[1]]
        )
        self._images = np.hstack([self._images, probe_image])
        krylov_basis = np.linalg.qr(np.hstack([self._probes, probe_image])).Q
        self._probes = np.hstack(
            [self._probes, krylov_basis[:, self._probes.shape[1] :]]
        )
        return images

    def low_end(self, limit: float, tolerance: float) -> tuple[np.ndarray, float]:
        """Return the converged lowest eigenvectors and a lower bound on the other eigenvalues.

        A few isolated eigenvalues, such as those of constant dimensions, would otherwise widen the
        damped interval. Neither those eigenvalues nor the bound exceed ``limit``.
        """
        steps = self._images.shape[1]
        values, vectors, images = _rayleigh_ritz(self._probes[:, :steps], self._images)
        residuals = np.linalg.norm(images - vectors * values, axis=0)
        cutoff = steps - int(
            np.cumprod(((residuals <= tolerance) & (values < limit))[::-1]).sum()
        )
        bound = (
            (values - residuals)[:cutoff][-1:].min(initial=limit)
            if steps >= MAX_DEGREE
            else 0
        )
        return vectors[:, cutoff:], max(float(bound), 0.0)

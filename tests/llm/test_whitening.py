"""Test Chebyshev-filtered subspace iteration against a dense eigendecomposition."""

import numpy as np
import pytest

from tests.llm.vector_tables import make_invalid_vector_rows, create_vector_df
from understudy.llm import covariance
from understudy.llm.chebyshev import leading_eigenpairs
from understudy.llm.whitening import fit_whitening, compute_whitening_error

SPECTRA = {
    "flat": np.linspace(66, 58, 120),
    "two outliers over a flat rest": np.append([400, 130], np.linspace(66, 58, 118)),
    "a constant direction under a flat rest": np.append(np.linspace(66, 58, 119), 0),
    "power law": 1 / np.arange(1, 121) ** 2,
    "steep": 0.5 ** np.arange(120),
    "one huge": np.append(1e9, np.linspace(2, 1, 119)),
    "low rank": np.append([3, 2, 1], np.zeros(117)),
    "all equal": np.ones(120),
    "a cluster across the edge": np.append(
        1 + 1e-9 * np.arange(60)[::-1], np.linspace(0.9, 0, 60)
    ),
}


def make_matrix_with_spectrum(eigenvalues: np.ndarray) -> np.ndarray:
    rotation = np.linalg.qr(
        np.random.default_rng(7).normal(size=(len(eigenvalues),) * 2)
    ).Q
    return (rotation * eigenvalues) @ rotation.T


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_meet_error_bounds(name):
    eigenvalues = SPECTRA[name]
    matrix = make_matrix_with_spectrum(SPECTRA[name])
    pairs = leading_eigenpairs(matrix.__matmul__, len(eigenvalues), 24)
    assert np.abs(pairs.values - eigenvalues[:24]).max() <= 1e-13 * eigenvalues[0]
    residuals = np.linalg.norm(
        matrix @ pairs.vectors - pairs.vectors * pairs.values, axis=0
    )
    assert max(residuals.max(), pairs.residual) <= 2e-13 * eigenvalues[0]
    assert np.abs(pairs.vectors.T @ pairs.vectors - np.eye(24)).max() < 1e-13
    assert (pairs.width > 36) == (name == "a cluster across the edge")


def test_chebyshev_filter_needs_far_fewer_passes_than_unfiltered_iteration():
    eigenvalues = SPECTRA["flat"]
    unfiltered_passes = np.log(1e-13) / np.log(eigenvalues[36] / eigenvalues[23])
    pairs = leading_eigenpairs(
        make_matrix_with_spectrum(eigenvalues).__matmul__, len(eigenvalues), 24
    )
    assert pairs.products < unfiltered_passes / 30


def test_whitening_handles_large_mean_and_invalid_vectors(spark, monkeypatch):
    monkeypatch.setattr(covariance, "TASK_VALUES", 3000)
    monkeypatch.setattr(covariance, "BLOCK_VALUES", 1000)
    matrix = 1e8 + np.random.default_rng(0).normal(size=(400, 30)) * 0.8 ** np.arange(
        30
    )
    matrix[:130] = matrix[0]
    rows = [(None if i == 5 else i, vector) for i, vector in enumerate(matrix.tolist())]
    df = create_vector_df(
        spark, [*rows, *make_invalid_vector_rows(30), (9100, [1.0, 2.0])]
    )

    model = fit_whitening(df, 6)
    centred = (matrix - 1e8) - (matrix - 1e8).mean(0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / 400)
    assert model.count == 400 and model.passes > 2
    assert model.explained == pytest.approx(
        eigenvalues[:-7:-1] / eigenvalues.sum(), rel=1e-10
    )

    whitened = model.transform(df)
    assert whitened.columns == df.columns and compute_whitening_error(whitened) < 1e-12
    whitened_by_id = {row.vec_id: row.whitened for row in whitened.collect()}
    assert {i for i, vec in whitened_by_id.items() if vec is None} == {
        *range(9000, 9005),
        9100,
    }
    expected = centred @ eigenvectors[:, :-7:-1] / np.sqrt(eigenvalues[:-7:-1])
    actual = np.array([whitened_by_id[i] for i, _ in rows])
    assert np.abs(actual * np.sign((actual * expected).sum(0)) - expected).max() < 1e-7


@pytest.mark.parametrize(
    ("vectors", "components"),
    [
        ([], 0),
        ([[0.1, 2.0]] * 3, 0),
        ([[0.0, 0.0, 0.0], [1.0, 2.0, 0.0], [2.0, 4.0, 0.0]], 1),
    ],
)
def test_drops_zero_variance_components(spark, vectors, components):
    df = create_vector_df(spark, enumerate(vectors))
    whitened = fit_whitening(df, 5).transform(df)
    assert [len(row.whitened) for row in whitened.collect()] == [components] * len(
        vectors
    )
    assert compute_whitening_error(whitened) < 1e-12

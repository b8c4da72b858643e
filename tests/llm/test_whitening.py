"""Test that the matrix-free solver matches a dense solver and that whitened vectors have identity covariance."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from foldwise.llm.davidson import largest_eigenpairs, minres
from foldwise.llm.jobs import whitened_embeddings
from foldwise.llm.whitening import fit_whitening
from tests.llm.texts import collect_sorted_by_id, with_conflicting_columns

VECTOR_COLUMN = "embedding"
SPECTRA = {
    "nearly flat": np.linspace(1, 1.2, 200),
    "falling": 1 / np.arange(1, 301),
    "tied": np.r_[np.full(20, 3.0), np.linspace(0, 1, 80)],
    "rank three": np.r_[5, 4, 3, np.zeros(60)],
    "zero": np.zeros(30),
    "three dimensions": np.array([1.0, 2.0, 3.0]),
}


def make_matrix_with_eigenvalues(eigenvalues: np.ndarray) -> np.ndarray:
    basis = np.linalg.qr(
        np.random.default_rng(0).normal(size=(len(eigenvalues), len(eigenvalues)))
    )[0]
    return basis * eigenvalues @ basis.T


def embeddings(spark, vectors):
    return spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<double>"
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_reach_double_precision_with_bounded_block_size(name):
    matrix = make_matrix_with_eigenvalues(SPECTRA[name])
    block_sizes = []

    def multiply(block: np.ndarray) -> np.ndarray:
        block_sizes.append(block.shape[1])
        return matrix @ block

    eigenvalues, eigenvectors, _ = largest_eigenpairs(multiply, len(matrix), 8)
    np.testing.assert_allclose(eigenvalues, np.sort(SPECTRA[name])[:-9:-1], atol=1e-13)
    np.testing.assert_allclose(
        matrix @ eigenvectors, eigenvectors * eigenvalues, atol=1e-13
    )
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), atol=1e-13
    )
    assert max(block_sizes) <= 14


def test_minres_solves_an_indefinite_system_per_column():
    matrix = make_matrix_with_eigenvalues(np.arange(12.0))
    shifts = np.array([2.5, 7.3, 1.0])
    rhs = np.random.default_rng(1).normal(size=(12, 3)) * [1, 1, 0]
    solutions = minres(lambda block: matrix @ block - block * shifts, rhs, 40, 1e-12)
    np.testing.assert_allclose(matrix @ solutions - solutions * shifts, rhs, atol=1e-10)


def test_whitening_matches_dense_decomposition_with_many_partitions_and_large_mean(
    spark, monkeypatch
):
    monkeypatch.setattr("foldwise.llm.whitening.LEAST_PARTITION_BYTES", 1000)
    rng = np.random.default_rng(0)
    matrix = 1e7 + rng.normal(size=(600, 24)) @ make_matrix_with_eigenvalues(
        np.geomspace(9, 1, 24)
    )
    matrix[:200] = matrix[0]
    invalid = [None, [], [1.0], [None] * 24, [float("nan")] * 24, [float("-inf")] * 24]
    df = with_conflicting_columns(
        embeddings(spark, [*matrix.tolist(), *invalid]), "block", "dimension", "count"
    )
    model = fit_whitening(df, F.col(VECTOR_COLUMN), 3)

    eigenvalues, eigenvectors = (
        part[..., :-4:-1] for part in np.linalg.eigh(np.cov(matrix.T, bias=True))
    )
    whitened = [
        row.whitened
        for row in collect_sorted_by_id(
            df.withColumn("whitened", model.whiten(F.col(VECTOR_COLUMN))), "vec_id"
        )
    ]
    assert whitened[600:] == [None] * len(invalid) and model.n_rows == 600
    expected = (matrix - matrix.mean(0)) @ eigenvectors / np.sqrt(eigenvalues)
    np.testing.assert_allclose(np.abs(whitened[:600]), np.abs(expected), atol=1e-6)
    np.testing.assert_allclose(
        model.explained, eigenvalues / matrix.var(0).sum(), rtol=1e-12
    )
    assert (
        model.identity_error < 1e-13
        and (model.residuals < 1e-13 * eigenvalues[0]).all()
    )


@pytest.mark.parametrize(
    "vectors, expected",
    [
        ([], []),
        ([None], [None]),
        ([[0.1, 0.7]] * 3, [[]] * 3),
        ([[0.0, 5.0, 0.0], [3.0, 5.0, 4.0]], [[pytest.approx(-1)], [pytest.approx(1)]]),
    ],
    ids=["no rows", "no vectors", "equal vectors", "one direction"],
)
def test_zero_variance_components_are_dropped(spark, as_folder, vectors, expected):
    whitened_df = whitened_embeddings(
        spark, as_folder(embeddings=embeddings(spark, vectors))
    )
    assert [
        row.whitened for row in collect_sorted_by_id(whitened_df, "vec_id")
    ] == expected

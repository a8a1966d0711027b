"""Test whitening against a dense eigendecomposition of the covariance matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import rows_of
from tests.llm.samples import table, make_invalid_vectors, make_vectors_df
from trackterm.llm import jacobi_davidson, queries
from trackterm.llm.jacobi_davidson import largest_eigenpairs, minres
from trackterm.llm.whitening import fit_whitening

SPECTRA = {
    "flat": np.linspace(2, 1, 300),
    "steep": 0.3 ** np.arange(100),
    "tied": np.repeat([5.0, 3.0, 1.0], [3, 30, 67]),
    "nearly tied": np.r_[1 + 1e-9 * np.arange(12)[::-1], np.linspace(0.9, 0, 88)],
    "low rank": np.r_[3.0, 2.0, np.zeros(98)],
    "zero": np.zeros(40),
    "narrow": np.array([4.0, 2.0, 1.0]),
}


def make_matrix_with_spectrum(eigenvalues: np.ndarray) -> np.ndarray:
    basis, _ = np.linalg.qr(
        np.random.default_rng(1).standard_normal((len(eigenvalues), len(eigenvalues)))
    )
    return basis * eigenvalues @ basis.T


@pytest.mark.parametrize("name", SPECTRA)
def test_eigenpairs_converge_to_double_precision_with_bounded_block_width(name):
    spectrum, block_widths = SPECTRA[name], []
    operator = make_matrix_with_spectrum(spectrum)
    values, vectors, residuals = largest_eigenpairs(
        lambda block: block_widths.append(block.shape[1]) or operator @ block,
        len(spectrum),
        8,
    )
    assert (
        values == pytest.approx(spectrum[:8], abs=3e-14 * spectrum[0], rel=0)
        and max(block_widths) <= 16
    )
    assert vectors.T @ vectors == pytest.approx(np.eye(len(values)), abs=1e-13)
    assert (
        max(*residuals, *np.linalg.norm(operator @ vectors - vectors * values, axis=0))
        <= 5e-14 * spectrum[0]
    )


def test_minres_solves_indefinite_systems_per_column():
    operator = make_matrix_with_spectrum(np.linspace(-3, 5, 12))
    shifts = np.array([0.1, 1.0, 2.0])
    rhs = np.random.default_rng(2).standard_normal((12, 3)) * [1, 0, 1e-9]
    solutions = minres(
        lambda block: operator @ block - shifts * block,
        rhs,
        40,
        np.array([1e-12, 0, 1e-21]),
    )
    assert operator @ solutions - shifts * solutions == pytest.approx(
        rhs, rel=1e-8, abs=0
    )


def test_eigensolver_raises_when_noise_prevents_convergence(monkeypatch):
    monkeypatch.setattr(jacobi_davidson, "_PATIENCE", 5)
    operator = make_matrix_with_spectrum(SPECTRA["flat"])
    rng = np.random.default_rng(3)
    with pytest.raises(ArithmeticError):
        largest_eigenpairs(
            lambda block: operator @ block + 1e-6 * rng.standard_normal(block.shape),
            300,
            2,
        )


def test_query_matches_dense_eigendecomposition_despite_large_offset(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    ids, vectors = zip(
        *sorted(
            rows_of(
                queries.read_embeddings(spark, data_dir).select("vec_id", "embedding")
            )
        )
    )
    points = np.floor(1024 * np.array(vectors)).astype(np.int64) + 100_000
    scaled = len(points) * points - points.sum(axis=0)
    centred = scaled / len(points)
    variances, eigenvectors = (
        part[..., ::-1] for part in np.linalg.eigh(centred.T @ centred / len(points))
    )
    expected = centred @ eigenvectors[:, :8] / np.sqrt(variances[:8])

    actual = sorted(rows_of(queries.whitened_embeddings(spark, data_dir)))
    squared_norms = dict(zip(ids, np.square(scaled).sum(axis=1)))
    expected_ints = [
        (vec_id, component, len(ids), squared_norms[vec_id])
        for vec_id in ids
        for component in range(1, 9)
    ]
    assert [row[:4] for row in actual] == expected_ints
    whitened, explained, error = (
        np.array([row[column] for row in actual]).reshape(-1, 8) for column in (4, 5, 6)
    )
    assert whitened == pytest.approx(
        expected * np.sign((whitened * expected).sum(axis=0)), abs=1e-9
    )
    assert (
        explained[0] == pytest.approx(variances[:8] / variances.sum(), rel=1e-12)
        and error.max() < 1e-12
    )


def test_fit_uses_all_valid_rows_and_drops_zero_variance_components(spark):
    valid_rows = [
        (1, [1, 2, 0, 0, 0]),
        (1, [1, 2, 0, 0, 0]),
        (None, [-3, 1, 0, 0, 0]),
        (2, [2, -5, 0, 0, 0]),
    ]
    vectors_df = make_vectors_df(spark, [*valid_rows, *make_invalid_vectors(10, 5)])
    model = fit_whitening(vectors_df)
    points = np.array([*(vector for _, vector in valid_rows), np.zeros(5)])
    assert model.rows == 5 and model.variances == pytest.approx(
        np.linalg.eigvalsh(np.cov(points.T, ddof=0))[:-3:-1]
    )
    whitened = np.array([row[2] for row in rows_of(model.apply(vectors_df))])
    assert whitened.shape == (5, 2) and np.cov(whitened.T, ddof=0) == pytest.approx(
        np.eye(2)
    )
    assert (
        model.identity_error(vectors_df)
        < 1e-12
        < 0.1
        < model.identity_error(vectors_df.filter("vec_id < 3"))
    )


def test_identical_float64_vectors_yield_no_components(spark):
    rows = [(vec_id, [0.1, 1e9 / 3]) for vec_id in range(7)]
    assert not len(
        fit_whitening(
            table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))
        ).variances
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [0.5, 1.0]), (3, [3e38, 0.0])]])
def test_query_is_empty_with_fewer_than_two_distinct_valid_vectors(
    spark, tmp_path, rows
):
    make_vectors_df(spark, rows).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert rows_of(queries.whitened_embeddings(spark, str(tmp_path))) == []

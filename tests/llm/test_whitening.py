"""Test whitening against NumPy's eigenvectors, and its SVD solver on numerically hard matrices."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from partlife.llm import whitening
from partlife.llm.bidiagonal import (
    Bidiagonal,
    bidiagonalise,
    right_vectors,
    singular_values,
)
from partlife.llm.queries import whitened_components
from partlife.llm.whitening import fit_whitening, identity_error, whiten
from tests.comparing import rows_of
from tests.llm.corpus import read_sample_column

SPECTRA = {
    "spread": np.linspace(1, 0.1, 40),
    "graded": np.logspace(0, -11, 24),
    "tied": np.repeat([1, 0.5, 0.01], 7),
    "all equal": np.ones(16),
    "nearly tied": 1 - np.cumsum(np.logspace(-16, -6, 30)),
    "singular": np.array([1, 0.5, 0.2, 0, 0, 0]),
    "single": np.array([0.3]),
}


def create_vectors_df(spark, vectors):
    rows = [
        (i, vec.tolist() if hasattr(vec, "tolist") else vec)
        for i, vec in enumerate(vectors)
    ]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def count_singular_values_below(matrix: Bidiagonal, threshold: float) -> int:
    """Count the singular values below a threshold using a Sturm sequence in exact arithmetic."""
    entries = np.column_stack([matrix.diagonal, np.append(matrix.above, 0)]).ravel()[
        :-1
    ]
    pivots = [-Fraction(threshold)]
    for entry in entries:
        pivots.append(-Fraction(threshold) - Fraction(entry) ** 2 / pivots[-1])
    return sum(pivot < 0 for pivot in pivots) - len(matrix.diagonal)


@pytest.mark.parametrize("is_rotated", [True, False])
@pytest.mark.parametrize("name", SPECTRA)
def test_recovers_singular_values_and_vectors_of_known_spectra(name, is_rotated):
    expected, size = SPECTRA[name], len(SPECTRA[name])
    for seed in range(10):
        rng = np.random.default_rng(seed)
        left, right = (
            np.linalg.qr(rng.standard_normal((size, size))).Q for _ in range(2)
        )
        matrix = (
            left * expected @ right
            if is_rotated
            else np.diag(rng.permutation(expected))
        )
        bidiagonal = bidiagonalise(matrix)
        values = singular_values(bidiagonal)
        assert values == pytest.approx(expected, abs=1e-14)
        nonzero_values = values[values > 1e-13]
        vectors = right_vectors(bidiagonal, nonzero_values)
        assert np.abs(vectors.T @ vectors - np.eye(len(nonzero_values))).max() < 1e-13
        assert (
            np.abs(matrix.T @ (matrix @ vectors) - vectors * nonzero_values**2).max()
            < 1e-9
        )
        whitened = matrix @ vectors / nonzero_values
        assert np.abs(whitened.T @ whitened - np.eye(len(nonzero_values))).max() < 1e-4


def test_smallest_singular_values_have_high_relative_accuracy():
    rng = np.random.default_rng(0)
    for _ in range(5):
        matrix = Bidiagonal(10 ** rng.uniform(-9, 0, 10), 10 ** rng.uniform(-9, 0, 9))
        for rank, value in enumerate(singular_values(matrix)[::-1]):
            assert count_singular_values_below(matrix, value * (1 - 1e-14)) <= rank
            assert count_singular_values_below(matrix, value * (1 + 1e-14)) > rank


def test_whitens_component_with_variance_below_covariance_precision(spark, monkeypatch):
    monkeypatch.setattr(whitening, "_MOST_MERGED_BYTES", 1)
    rng = np.random.default_rng(1)
    rotation = np.linalg.qr(rng.standard_normal((4, 4))).Q
    data = rng.standard_normal((4000, 4)) * [1, 1e-3, 1e-6, 1e-9] @ rotation + 3
    vectors_df = create_vectors_df(spark, data).repartition(7)
    model = fit_whitening(vectors_df)
    expected = np.linalg.svd(data - data.mean(0), compute_uv=False) / np.sqrt(len(data))
    assert model.spreads == pytest.approx(expected, rel=1e-6)
    assert identity_error(whiten(vectors_df, model)) < 1e-5
    assert identity_error(vectors_df, "embedding") > 0.5


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [None, [1.0, None], [float("nan"), 1.0], [float("inf")]]
    vectors_df = create_vectors_df(
        spark, [[1.0], [-1.0], [0.0, 2.0, 0.0], [0.0, -2.0], [], [], *invalid_vectors]
    )
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(("row", "pos", "col", "whitened"), F.lit("clash"))
    )
    model = fit_whitening(vectors_df, components=8)
    assert model.count == 6 and model.explained == pytest.approx([0.8, 0.2])
    actual = [
        vec for _, vec in rows_of(whiten(vectors_df, model), "vec_id", "whitened")
    ]
    assert actual[6:] == [None] * 4
    expected = np.sqrt(3) * np.array([[0, 1], [0, -1], [1, 0], [-1, 0], [0, 0], [0, 0]])
    assert np.array(actual[:6]) == pytest.approx(expected)


@pytest.mark.parametrize(
    "rows", [[], [None], [[]], [[0.1, 1e5 / 3]], [[0.1, 1e5 / 3]] * 777]
)
def test_zero_variance_yields_no_components(spark, rows, tmp_path):
    vectors_df = create_vectors_df(spark, rows)
    whitened_df = whiten(vectors_df, fit_whitening(vectors_df))
    assert (
        whitened_df.filter("size(whitened) > 0").count()
        == identity_error(whitened_df)
        == 0
    )
    vectors_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert whitened_components(spark, str(tmp_path)).count() == 0


def test_three_vectors_span_two_components(spark):
    data = np.random.default_rng(2).standard_normal((3, 30)) + 1e5
    assert len(fit_whitening(create_vectors_df(spark, data)).spreads) == 2


def test_whitening_matches_covariance_eigendecomposition_on_sample_data(
    spark, sample_dir
):
    embeddings = dict(
        sorted(read_sample_column(sample_dir, "embedding", "embeddings").items())
    )
    quantized = (
        np.floor(1024 * np.array(list(embeddings.values()))).astype(np.int64) + 100_000
    )
    count = len(quantized)
    centred = quantized - quantized.mean(0)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / count)
    expected = (centred @ eigenvectors / np.sqrt(eigenvalues))[:, :-9:-1]

    result_table = (
        whitened_components(spark, sample_dir).orderBy("vec_id", "component").toArrow()
    )
    actual = {
        name: result_table[name].to_numpy().reshape(count, 8)
        for name in result_table.column_names
    }
    assert actual["vec_id"][:, 0].tolist() == list(embeddings)
    assert (actual["component"] == np.arange(1, 9)).all() and (
        actual["n"] == count
    ).all()
    assert (
        actual["deviation"].T == ((count * quantized - quantized.sum(0)) ** 2).sum(1)
    ).all()
    signs = np.sign(actual["whitened"][0] * expected[0])
    assert np.abs(actual["whitened"] - expected * signs).max() < 1e-9
    assert actual["explained"][0] == pytest.approx(
        eigenvalues[:-9:-1] / eigenvalues.sum(), rel=1e-12
    )
    assert actual["identity_error"].max() < 1e-12

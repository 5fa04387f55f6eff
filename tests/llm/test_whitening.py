"""Test the bidiagonal SVD solver and embedding whitening against dense NumPy linear algebra."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from numpy.testing import assert_allclose

from portolan.llm import queries, whitening
from portolan.llm.bidiagonal import Bidiagonal
from portolan.llm.whitening import Whitening
from tests.helpers import collect_sorted_rows, table
from tests.llm.helpers import read_table_rows, add_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_VECTORS = [
    None,
    [],
    [1.0, None, 2.0],
    [math.nan, 0.0, 1.0],
    [1.0, -math.inf, 1.0],
]


def make_matrix_with_spectrum(
    singular_values, rows: int | None = None, seed: int = 0
) -> np.ndarray:
    """Return a random matrix with the given singular values."""
    rng = np.random.default_rng(seed)
    size = len(singular_values)
    left, right = (
        np.linalg.qr(rng.normal(size=(n, size)))[0] for n in (rows or size, size)
    )
    return left * singular_values @ right.T


def assert_valid_decomposition(matrix: np.ndarray) -> None:
    bidiagonal = Bidiagonal.of(matrix)
    expected = np.linalg.svd(matrix, compute_uv=False)
    eigenvalues = bidiagonal.eigenvalues()
    assert_allclose(np.sqrt(eigenvalues), expected, rtol=0, atol=1e-13 * expected[0])
    eigenvalues = eigenvalues[eigenvalues > 1e-24 * eigenvalues[0]]
    vectors = bidiagonal.right_vectors(eigenvalues)
    assert_allclose(vectors @ vectors.T, np.eye(len(eigenvalues)), atol=1e-8)
    residuals = matrix.T @ (matrix @ vectors.T) - vectors.T * eigenvalues
    assert np.abs(residuals).max(initial=0) <= 1e-11 * expected[0] ** 2


@pytest.mark.parametrize(
    "values",
    [
        [3.0],
        np.linspace(1, 2, 100),
        np.logspace(0, -11, 30),
        np.ones(40),
        [5, 5, 5, 2, 2, 1, 0, 0, 0],
        *(1 + gap * np.arange(25) for gap in (1e-15, 1e-13, 1e-10, 4e-7, 6e-7)),
        np.linspace(1, 2, 9) * 1e-70,
        np.linspace(1, 2, 9) * 1e70,
    ],
)
def test_decomposes_uniform_graded_clustered_and_singular_spectra(values):
    assert_valid_decomposition(make_matrix_with_spectrum(values))
    assert_valid_decomposition(np.diag(values))


@settings(deadline=None, max_examples=500, database=None)
@given(st.lists(st.sampled_from([0, 0, 0, 1, 1, -1, 2]), min_size=1, max_size=49))
def test_decomposes_small_matrices_with_zeros_and_repeated_entries(entries):
    size = math.isqrt(len(entries))
    assert_valid_decomposition(np.array(entries[: size**2], float).reshape(size, size))


def test_tiny_singular_values_have_high_relative_accuracy():
    diagonal = np.random.default_rng(1).permutation(np.logspace(0, -60, 21))
    eigenvalues = Bidiagonal(diagonal, diagonal[1:] * 3, np.eye(21)).eigenvalues()
    assert np.log(eigenvalues).sum() == pytest.approx(
        2 * np.log(diagonal).sum(), abs=1e-11
    )


def test_whitens_low_variance_directions_with_tree_reduction(
    spark, setting, monkeypatch
):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    half = make_matrix_with_spectrum(np.logspace(0, -9, 10), rows=500)
    matrix = np.vstack([half, -half]) + 0.01
    vectors_df = table(spark, VECTORS_SCHEMA, enumerate(matrix.tolist()))
    model = Whitening.fit(vectors_df)
    assert_allclose(model.variances, np.logspace(0, -18, 10) / 500, rtol=1e-6)
    whitened = np.array(
        [
            vector
            for _, vector in collect_sorted_rows(
                model.transform(vectors_df), "vec_id", "whitened"
            )
        ]
    )
    error = np.abs(np.cov(whitened.T, bias=True) - np.eye(10)).max()
    assert error < 1e-6 and model.identity_error(vectors_df) == pytest.approx(
        error, abs=1e-9
    )


def test_invalid_vectors_yield_null_and_zero_variance_directions_are_dropped(spark):
    square_corners = [
        [0.0, 0.0, 7.0],
        [2.0, 0.0, 7.0],
        [0.0, 2.0, 7.0],
        [2.0, 2.0, 7.0],
    ] * 2
    rows = enumerate([*square_corners, *INVALID_VECTORS, [1.0, 2.0], [0.0] * 50_000])
    vectors_df = add_conflicting_columns(
        table(spark, VECTORS_SCHEMA, rows), "whitened", "vector", "pos"
    )
    model = Whitening.fit(vectors_df)
    assert model.rows == 8 and list(model.explained) == pytest.approx([0.5, 0.5])
    _, whitened, passthrough = zip(
        *collect_sorted_rows(
            model.transform(vectors_df), "vec_id", "whitened", "vector"
        )
    )
    assert_allclose(np.cov(np.array(whitened[:8]).T, bias=True), np.eye(2), atol=1e-12)
    assert set(whitened[8:]) == {None} and set(passthrough) == {"mine"}


@pytest.mark.parametrize("vectors", [[], INVALID_VECTORS, [[0.1, 0.7]] * 3])
def test_input_without_variance_yields_no_components(spark, tmp_path, vectors):
    vectors_df = table(spark, VECTORS_SCHEMA, enumerate(vectors))
    model = Whitening.fit(vectors_df)
    assert not any(
        vector for (vector,) in model.transform(vectors_df).select("whitened").collect()
    )
    vectors_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert queries.whitened_embeddings(spark, str(tmp_path)).isEmpty()


def test_query_matches_eigendecomposition_of_deduplicated_points(
    spark, medium_dir, tmp_path
):
    rows = read_table_rows(medium_dir, "embeddings", "vec_id embedding")
    rows += [(10_000 + i, rows[0][1]) for i in range(200)] + [(None, rows[1][1])]
    invalid_rows = [(-1, None), (-2, [None] * 64), (-3, [math.inf] * 64)]
    table(spark, VECTORS_SCHEMA, rows + invalid_rows).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    result_df = queries.whitened_embeddings(spark, str(tmp_path))
    assert " ".join(map(":".join, result_df.dtypes)) == (
        "vec_id:bigint component:int n:bigint deviation:bigint whitened:double explained:double "
        "identity_error:double"
    )
    result_pdf = result_df.toPandas().sort_values(["vec_id", "component"])

    points = np.floor(
        256 * np.array([vector for _, vector in sorted(rows[:-1]) + rows[-1:]])
    )
    distinct_points = np.unique(points, axis=0)
    variances, eigenvectors = np.linalg.eigh(np.cov(distinct_points.T, bias=True))
    expected = (
        (points - distinct_points.mean(axis=0)) @ eigenvectors / np.sqrt(variances)
    )[:, :-5:-1]
    whitened = result_pdf.whitened.to_numpy().reshape(-1, 4)
    assert_allclose(whitened * np.sign(whitened[0] * expected[0]), expected, atol=1e-10)
    assert_allclose(
        result_pdf.explained[:4], variances[:-5:-1] / variances.sum(), rtol=1e-12
    )
    scaled_deviations = (
        len(distinct_points) * points - distinct_points.sum(axis=0)
    ).astype(np.int64)
    assert list(result_pdf.deviation[::4]) == list((scaled_deviations**2).sum(axis=1))
    assert (
        set(result_pdf.n) == {len(distinct_points)}
        and result_pdf.identity_error.max() < 1e-12
    )


@pytest.mark.parametrize("count", [0, 1, 40])
def test_saved_and_loaded_model_transforms_new_vectors_identically(
    spark, tmp_path, count
):
    vectors = np.random.default_rng(5).normal(size=(count + 3, 6)).tolist()
    train_df, test_df = (
        table(spark, "vec_id bigint, embedding array<double>", enumerate(split))
        for split in (vectors[:count], [*vectors[count:], None, []])
    )
    model = Whitening.fit(train_df, components=4)
    model.save(spark, str(tmp_path / "whitening"))
    loaded = Whitening.load(spark, str(tmp_path / "whitening"))
    for name, value in vars(model).items():
        np.testing.assert_array_equal(getattr(loaded, name), value, strict=True)
    assert collect_sorted_rows(loaded.transform(test_df)) == collect_sorted_rows(
        model.transform(test_df)
    )

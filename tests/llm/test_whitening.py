import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwise.llm import jobs
from foldwise.llm.eigenpairs import leading_eigenpairs, sturm_counts, tridiagonalize
from foldwise.llm.whitening import (
    Whitening,
    compute_centred_moments,
    fit_whitening,
    identity_error,
    whiten,
)
from tests.llm.corpus import with_conflicting_columns
from tests.support import get_physical_plan, plans_that_scale, read_rows, values

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def make_matrix_with_spectrum(spectrum, seed: int = 0) -> np.ndarray:
    basis, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(len(spectrum), len(spectrum)))
    )
    matrix = basis * spectrum @ basis.T
    return (matrix + matrix.T) / 2


def assert_eigenpairs(matrix: np.ndarray, k: int) -> None:
    eigenvalues, eigenvectors = leading_eigenpairs(matrix, k)
    tolerance = 1e-12 * max(np.linalg.norm(matrix, 2), 1e-300)
    assert np.abs(eigenvalues - np.linalg.eigvalsh(matrix)[::-1][:k]).max() <= tolerance
    assert (
        np.abs(eigenvectors @ matrix - eigenvalues[:, None] * eigenvectors).max()
        <= tolerance
    )
    assert (
        np.abs(eigenvectors @ eigenvectors.T - np.eye(len(eigenvalues))).max() <= 1e-11
    )


WILKINSON_MATRIX = (
    np.diag(np.abs(np.arange(-10.0, 11))) + np.eye(21, k=1) + np.eye(21, k=-1)
)
EDGE_CASE_MATRICES = {
    "distinct": make_matrix_with_spectrum(np.arange(64.0)),
    "repeated": make_matrix_with_spectrum([5.0] * 20 + [2.0] * 20 + [0.0] * 8),
    "nearly repeated": make_matrix_with_spectrum(1 + 1e-13 * np.arange(40)),
    "graded": make_matrix_with_spectrum(10.0 ** -np.arange(30)),
    "close pairs": WILKINSON_MATRIX,
    "uncoupled blocks": np.kron(np.eye(3), WILKINSON_MATRIX),
    "identity": np.eye(40),
    "huge": 1e150 * make_matrix_with_spectrum(np.arange(9.0)),
    "zero": np.zeros((3, 3)),
    "single": np.array([[3.0]]),
}


@pytest.mark.parametrize("name", EDGE_CASE_MATRICES)
def test_eigenpairs_are_accurate_and_orthonormal(name):
    assert_eigenpairs(EDGE_CASE_MATRICES[name], 32)


@settings(deadline=None, database=None, derandomize=True)
@given(st.integers(1, 9), st.integers(0, 10**6), st.floats(0.1, 1))
def test_eigenpairs_of_sparse_integer_matrices(size, seed, density):
    rng = np.random.default_rng(seed)
    sparse_matrix = rng.integers(-2, 3, (size, size)) * (
        rng.random((size, size)) < density
    )
    assert_eigenpairs((sparse_matrix + sparse_matrix.T).astype(float), size)


def test_sturm_counts_equal_number_of_eigenvalues_below_shift():
    diagonal, off_diagonal, _ = tridiagonalize(
        make_matrix_with_spectrum(np.arange(12.0))
    )
    assert sturm_counts(diagonal, off_diagonal, np.arange(13) - 0.5).tolist() == list(
        range(13)
    )


def test_whitening_is_numerically_stable_with_large_offset(table):
    vectors = np.random.default_rng(0).integers(-9, 9, (600, 6)) @ np.triu(
        np.ones((6, 6))
    )
    vectors[:200] = vectors[0]
    shifted_df = table(
        EMBEDDING_SCHEMA, *enumerate((vectors + 1e13).tolist())
    ).repartition(5)
    assert np.allclose(
        compute_centred_moments(shifted_df).covariance,
        np.cov(vectors.T, ddof=0),
        rtol=1e-12,
        atol=0,
    )
    whitening = fit_whitening(shifted_df, 4)
    expected = (
        (vectors - vectors.mean(axis=0))
        @ whitening.components.T
        / np.sqrt(whitening.variances)
    )
    assert np.allclose(
        values(whiten(shifted_df, whitening), "whitened"), expected, rtol=0, atol=1e-12
    )
    assert (
        identity_error(whiten(shifted_df, whitening))
        < 1e-12
        < identity_error(shifted_df, "embedding")
    )


def test_ignores_invalid_vectors_and_drops_zero_variance_components(table):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None, 1.0],
        [np.nan, 1.0, 1.0],
        [1.0, -np.inf, 1.0],
    ]
    collinear_rows = [
        (None, [1.0, 2.0, 7.0]),
        (9, [3.0, 6.0, 7.0]),
        (9, [3.0, 6.0, 7.0]),
        (None, [1.0, 2.0, 7.0]),
    ]
    embeddings_df = with_conflicting_columns(
        table(EMBEDDING_SCHEMA, *enumerate(invalid_vectors), *collinear_rows)
    )
    whitening = fit_whitening(embeddings_df, 32)
    assert whitening.moments.count == 4 and whitening.explained == pytest.approx([1])
    actual = values(whiten(embeddings_df, whitening), "whitened")
    assert (
        actual
        == [pytest.approx([-1])] * 2
        + [None] * len(invalid_vectors)
        + [pytest.approx([1])] * 2
    )
    assert "Exchange" not in get_physical_plan(whiten(embeddings_df, whitening))


@pytest.mark.parametrize(
    "rows", [[], [(1, [0.1, 0.7])], [(1, [0.1, 0.7])] * 3, [(1, None)]]
)
def test_tables_without_variance_have_no_components(spark, table, tmp_path, rows):
    assert not len(fit_whitening(table(EMBEDDING_SCHEMA, *rows), 2).variances)
    table(EMBEDDING_SCHEMA, *rows).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert jobs.whitened_embeddings(spark, str(tmp_path)).isEmpty()


def test_job_matches_dense_eigendecomposition(spark, medium_data):
    rows = sorted(read_rows(medium_data, "embeddings"), key=lambda row: row["vec_id"])
    x = (
        np.floor(64 * np.array([row["embedding"] for row in rows])).astype(np.int64)
        + 1_000_000
    )
    scaled_deviations = len(x) * x - x.sum(axis=0)
    variances, components = np.linalg.eigh(np.cov(scaled_deviations.T / len(x), ddof=0))
    expected = (scaled_deviations / len(x) @ components / np.sqrt(variances))[
        :, :-33:-1
    ]
    with plans_that_scale(spark):
        result = (
            jobs.whitened_embeddings(spark, medium_data)
            .orderBy("vec_id", "component")
            .toPandas()
        )
    whitened = result.whitened.to_numpy().reshape(len(x), 32)
    assert np.allclose(
        whitened,
        expected * np.sign((whitened * expected).sum(axis=0)),
        rtol=0,
        atol=1e-9,
    )
    assert result.deviation[::32].tolist() == np.square(scaled_deviations).sum(
        axis=1
    ).tolist() and set(result.n) == {len(x)}
    assert np.allclose(
        result.explained[:32], variances[:-33:-1] / variances.sum(), rtol=1e-12
    )
    assert (
        result.component[:32].tolist() == list(range(1, 33))
        and result.identity_error.max() < 1e-12
    )


def test_saved_whitening_supports_incremental_updates(spark, table, tmp_path):
    rng = np.random.default_rng(5)
    first_batch = 1e9 + rng.normal(size=(90, 5)) * [1, 2, 3, 4, 5]
    second_batch = 1e9 + 3 + rng.normal(size=(40, 5))
    fitted = fit_whitening(table(EMBEDDING_SCHEMA, *enumerate(first_batch)), 3)
    fitted.save(spark, str(tmp_path / "whitening.npz"))
    loaded = Whitening.load(spark, str(tmp_path / "whitening.npz"))
    assert (loaded.components == fitted.components).all() and (
        loaded.variances == fitted.variances
    ).all()

    moments = compute_centred_moments(table(EMBEDDING_SCHEMA)).merge(loaded.moments)
    moments = moments.merge(
        compute_centred_moments(table(EMBEDDING_SCHEMA, *enumerate(second_batch)))
    )
    combined = np.vstack([first_batch, second_batch])
    assert moments.count == 130 and moments.covariance == pytest.approx(
        np.cov((combined - 1e9).T, bias=True), abs=1e-12
    )
    assert (
        identity_error(
            whiten(
                table(EMBEDDING_SCHEMA, *enumerate(combined)), Whitening.of(moments, 3)
            )
        )
        < 1e-12
    )

"""Test whitening against NumPy's full eigendecomposition and exact integer arithmetic."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.compare import rows
from ticketveil.llm import whitening
from ticketveil.llm.whitening import (
    fit_whitening,
    leading_eigenpairs,
    load_projection,
    whiten_embeddings,
)

SPECTRA = {
    "spread": np.geomspace(1e6, 1e-3, 30),
    "close": 1 + np.arange(30) * 1e-9,
    "closer_than_rounding": 1 + np.arange(30) * 1e-14,
    "repeated": np.repeat([5.0, 2.0, 1.0], 4),
    "identity": np.ones(6),
    "singular": np.array([3.0, 1.0, 0.0, 0.0, 0.0]),
    "single": np.array([7.0]),
}


def table(spark, vectors):
    df = spark.createDataFrame(
        list(enumerate(vectors)), "vec_id long, embedding array<double>"
    )
    return df.select(
        "*",
        *(
            lit("clash").alias(name)
            for name in ("vector", "size", "count", "point", "n")
        ),
    )


@pytest.mark.parametrize("rotated", [True, False])
@pytest.mark.parametrize("name", SPECTRA)
def test_spectrum_slicing_returns_leading_eigenpairs_in_order(name, rotated):
    spectrum = SPECTRA[name]
    for seed in range(5):
        rng = np.random.default_rng(seed)
        rotation = (
            np.linalg.qr(rng.standard_normal((len(spectrum),) * 2)).Q
            if rotated
            else np.eye(len(spectrum))
        )
        matrix = rotation @ np.diag(rng.permutation(spectrum)) @ rotation.T
        eigenvalues, eigenvectors = leading_eigenpairs(matrix, 9)
        np.testing.assert_allclose(
            eigenvalues, np.sort(spectrum[spectrum > 0])[::-1][:9], rtol=1e-12
        )
        np.testing.assert_allclose(
            eigenvectors @ matrix,
            eigenvalues[:, None] * eigenvectors,
            atol=1e-12 * spectrum.max(),
        )
        np.testing.assert_allclose(
            eigenvectors @ eigenvectors.T, np.eye(len(eigenvalues)), atol=1e-13
        )


def test_isolated_eigenvalues_converge_in_few_linear_solves(monkeypatch):
    solve_calls, original_solve = [], np.linalg.solve
    monkeypatch.setattr(
        np.linalg, "solve", lambda *args: solve_calls.append(1) or original_solve(*args)
    )
    leading_eigenpairs(np.cov(np.random.default_rng(0).standard_normal((64, 500))), 10)
    assert len(solve_calls) <= 6 * 10


def test_whiten_embeddings_matches_full_eigendecomposition(spark, given):
    data_dir, read_table = given
    quantized = {
        row["vec_id"]: tuple(math.floor(256 * value) for value in row["embedding"])
        for row in read_table("embeddings")
    }
    distinct_vectors = np.array(sorted(set(quantized.values())))
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct_vectors.T, bias=True))

    actual = sorted(whiten_embeddings(spark, data_dir).collect())
    assert [row[:3] for row in actual] == [
        (vec_id, k, len(distinct_vectors))
        for vec_id in sorted(quantized)
        for k in (1, 2, 3, 4)
    ]
    matrix = np.array([quantized[vec_id] for vec_id in sorted(quantized)])
    deviations = (
        (len(distinct_vectors) * matrix - distinct_vectors.sum(axis=0)) ** 2
    ).sum(axis=1)
    assert [row.deviation for row in actual] == np.repeat(deviations, 4).tolist()
    whitened = np.reshape([row.whitened for row in actual], (-1, 4))
    expected = (
        (matrix - distinct_vectors.mean(axis=0))
        @ eigenvectors[:, :-5:-1]
        / np.sqrt(eigenvalues[:-5:-1])
    )
    np.testing.assert_allclose(
        whitened, expected * np.sign((whitened * expected).sum(axis=0)), atol=1e-10
    )
    np.testing.assert_allclose(
        [row.explained for row in actual[:4]],
        eigenvalues[:-5:-1] / eigenvalues.sum(),
        rtol=1e-12,
    )
    assert (
        len({row.identity_error for row in actual}) == 1
        and actual[0].identity_error < 1e-12
    )


def test_fit_ignores_duplicate_and_invalid_vectors_and_is_stable_at_large_offsets(
    spark,
):
    valid_vectors = [
        [1e9 + x, 1e9 + y, 1e9]
        for x, y in ((2.0, 0.0), (-2.0, 0.0), (0.0, 1.0), (0.0, -1.0))
    ]
    invalid_vectors = [
        None,
        [],
        [1.0, 2.0],
        [1.0, None, 3.0],
        [math.nan, 0.0, 0.0],
        [0.0, -math.inf, 0.0],
    ]
    vectors_df = table(spark, valid_vectors + invalid_vectors + valid_vectors[:1] * 50)
    model = fit_whitening(vectors_df, col("embedding"), 3)
    assert (
        model.count == 4
        and model.variances == pytest.approx([2.0, 0.5])
        and model.identity_error() < 1e-12
    )
    whitened = [
        vector
        for _, vector in sorted(
            rows(vectors_df.select("vec_id", model.whiten(col("embedding"))))
        )
    ]
    np.testing.assert_allclose(
        whitened[:4],
        math.sqrt(2) * np.array([[1, 0], [-1, 0], [0, 1], [0, -1]]),
        atol=1e-12,
    )
    assert whitened[4:10] == [None] * 6
    np.testing.assert_allclose(whitened[10:], whitened[:1] * 50, atol=1e-12)


@pytest.mark.parametrize(
    ("vectors", "n_rows"),
    [
        ([], 0),
        ([None, []], 0),
        ([[0.5, 0.5]] * 3, 0),
        ([[1e30, 0.0], [0.0, 0.0], None], 2),
    ],
)
def test_whiten_embeddings_handles_degenerate_input_and_extreme_values(
    spark, tmp_path, vectors, n_rows
):
    table(spark, vectors).withColumn("vec_id", lit(None).cast("long")).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    actual = whiten_embeddings(spark, str(tmp_path)).collect()
    assert [
        (row.vec_id, row.deviation, round(abs(row.whitened), 9)) for row in actual
    ] == [(None, None, 1.0)] * n_rows


def test_fit_rejects_vectors_exceeding_max_dimensions(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MAX_DIMENSIONS", 2)
    with pytest.raises(ValueError, match="longer than 2"):
        fit_whitening(table(spark, [[1.0, 2.0, 3.0]]), col("embedding"), 1)


@pytest.mark.parametrize(
    "shape", [(3, 5), (0, 5), (0, 0)], ids=["usual", "no variance", "no rows"]
)
def test_projection_round_trips_through_save_and_load(spark, tmp_path, shape):
    rand = np.random.default_rng(1).random
    model_dir = f"{tmp_path}/model"
    projection = whitening.WhiteningProjection(
        rand(shape[1]), rand(), rand(shape[0]), rand(shape)
    )
    with pytest.raises(FileNotFoundError):
        load_projection(spark, model_dir)
    projection.save(spark, model_dir)
    assert all(
        map(
            np.array_equal,
            vars(load_projection(spark, model_dir)).values(),
            vars(projection).values(),
        )
    )
    with pytest.raises(FileExistsError):
        projection.save(spark, model_dir)


def test_drift_detects_mean_and_variance_changes_and_skips_invalid_vectors(spark):
    model = whitening.WhiteningProjection(
        np.zeros(2), 5.0, np.array([4.0, 1.0]), np.eye(2)
    )
    drifted = [[6.0 + x, y] for x in (-2.0, 2.0) for y in (-3.0, 3.0)]
    invalid = [None, [1.0], [1.0, None], [math.nan, 0.0]]
    assert model.drift(
        table(spark, drifted + drifted[:1] * 9 + invalid), col("embedding")
    ) == pytest.approx((4, 3, 8))
    assert model.drift(table(spark, invalid), col("embedding")) == (0, 0, 0)

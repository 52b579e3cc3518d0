"""PCA whitening: project embeddings onto the leading eigenvectors of their covariance and scale to unit variance.

Spark aggregates the mean and then the centred outer products of all vectors. Only the leading eigenpairs of the
resulting small matrix are computed, using spectrum slicing (Parlett, *The Symmetric Eigenvalue Problem*):

1. By Sylvester's law of inertia, the number of positive pivots in the LDL^T factorization of the shifted covariance
   equals the number of eigenvalues above the shift. Bisection on that count brackets each target eigenvalue.
2. Rayleigh quotient iteration, restricted to that bracket, converges cubically to the eigenpair.
3. Two more counts, just below and above the computed eigenvalue, verify its position in the spectrum.

The matrix is first tridiagonalized, which preserves its eigenvalues and makes the factorization stable without pivoting.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    arrow_udf,
    coalesce,
    col,
    desc,
    floor,
    forall,
    get,
    lit,
    posexplode,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    try_sum,
    zip_with,
)

from ticketveil.llm.arrays import counts_to_bounds
from ticketveil.sources.storage import (
    ensure_checkpoint_dir,
    published,
    publishing,
    read_json_record,
    new_scratch_path,
    write_record,
)

# The eigensolver runs on the driver, so longer vectors are rejected. At this size the covariance takes 128 MiB.
MAX_DIMENSIONS = 4096

# Eigenvalues within this fraction of the trace are indistinguishable from each other, or from zero.
TOLERANCE = 2.0**-44

# Convergence takes far fewer iterations, even if every step falls back to bisection.
MAX_ITERATIONS = 200


class _Tridiagonal:
    """Householder tridiagonalization of a symmetric matrix, factored as ``basis @ matrix @ basis.T``."""

    def __init__(self, symmetric: np.ndarray):
        reduced = symmetric.copy()
        self.basis = np.eye(len(symmetric))
        for column in range(len(reduced) - 2):
            trailing = slice(column + 1, None)
            reflector = reduced[trailing, column].copy()
            reflector[0] += math.copysign(math.hypot(*reflector), reflector[0])
            if (norm := math.hypot(*reflector)) > TOLERANCE**2:
                reflector /= norm
                for block in (
                    reduced[column:, trailing],
                    reduced.T[column:, trailing],
                    self.basis[:, trailing],
                ):
                    block -= 2 * np.outer(block @ reflector, reflector)
        self.diagonal = reduced.diagonal().copy()
        self.beside = reduced.diagonal(1).copy()
        self.matrix = (
            np.diag(self.diagonal) + np.diag(self.beside, 1) + np.diag(self.beside, -1)
        )

    def count_above(self, shift: float) -> int:
        """Count eigenvalues above ``shift`` as the positive pivots in ``matrix - shift * I = L D L^T``."""
        count, pivot = 0, 1.0
        for diag, off_diag in zip(self.diagonal.tolist(), [0.0, *self.beside.tolist()]):
            pivot = (diag - shift - off_diag * off_diag / pivot) or -(TOLERANCE**2)
            count += pivot > 0
        return count


def _next_eigenpair(
    reduced: _Tridiagonal, prev_vectors: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the next largest eigenpair of a matrix with eigenvalues in [0, 1].

    The rows of ``prev_vectors`` are the eigenvectors computed so far.
    """
    rank = len(prev_vectors) + 1
    matrix = reduced.matrix

    def bisect(low: float, high: float) -> tuple[float, float]:
        mid = (low + high) / 2
        return (mid, high) if reduced.count_above(mid) >= rank else (low, mid)

    low, high = 0.0, 2.0
    while (
        reduced.count_above(low) - reduced.count_above(high) > 1
        and high - low > TOLERANCE / 16
    ):
        low, high = bisect(low, high)

    vector = np.random.default_rng(rank).standard_normal(len(matrix))
    shift = (low + high) / 2
    was_converged = False
    for _ in range(MAX_ITERATIONS):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:
            shift += TOLERANCE / 64
            continue
        # Repeated eigenvalues share an eigenspace, so orthogonalize against the previous eigenvectors. The second
        # pass removes rounding error left by the first.
        for _ in range(2):
            vector -= prev_vectors.T @ (prev_vectors @ vector)
            vector /= math.hypot(*vector)
        value = vector @ matrix @ vector
        is_converged = np.linalg.norm(matrix @ vector - value * vector) <= TOLERANCE
        has_expected_rank = (
            reduced.count_above(value + TOLERANCE)
            < rank
            <= reduced.count_above(value - TOLERANCE)
        )
        if was_converged and is_converged and has_expected_rank:
            return value, vector
        was_converged, (low, high) = is_converged, bisect(low, high)
        shift = value if low <= value <= high else (low + high) / 2
    raise ArithmeticError(f"eigenvalue {rank} could not be certified")


def leading_eigenpairs(
    covariance: np.ndarray, n_components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to ``n_components`` of the largest positive eigenvalues, and their unit eigenvectors as rows.

    Each eigenvector's largest-magnitude entry is positive. Repeated eigenvalues get deterministic, orthogonal vectors.
    """
    values = []
    vectors = np.empty((0, len(covariance)))
    trace = np.trace(covariance)
    if trace <= 0:
        return np.array(values), vectors
    reduced = _Tridiagonal(covariance / trace)
    for _ in range(min(n_components, reduced.count_above(2 * TOLERANCE))):
        value, vector = _next_eigenpair(reduced, vectors)
        values = [*values, value * trace]
        vectors = np.vstack([vectors, vector])
    vectors = vectors @ reduced.basis.T
    return np.array(values), vectors * np.sign(
        np.take_along_axis(vectors, np.abs(vectors).argmax(axis=1)[:, None], 1)
    )


def _as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    return (
        vectors.flatten()
        .to_numpy(zero_copy_only=False)
        .astype(np.float64)
        .reshape(len(vectors), width)
    )


def is_finite(vector: Column) -> Column:
    """Check whether a vector is non-null and contains only finite values."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < math.inf), lit(False)
    )


def _mean_and_covariance(
    vectors_df: DataFrame, width: int, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and population covariance of the ``vector`` column, given its row ``count``.

    Vectors are centred before multiplying so that a large mean does not lose precision. Each task emits one matrix.
    """

    def average_by_cell(partial_sums_df: DataFrame, size: int) -> np.ndarray:
        sums = (
            partial_sums_df.toDF("cell", "value")
            .groupBy("cell")
            .agg(F.sum("value").alias("value"))
            .toArrow()
        )
        return np.bincount(
            sums["cell"].to_numpy(), sums["value"].to_numpy(), size
        ) / max(count, 1)

    mean = average_by_cell(
        vectors_df.select(posexplode(col("vector").cast("array<double>"))), width
    )

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        scatter_matrix = np.zeros((width, width))
        for batch in batches:
            centred = _as_matrix(batch["vector"], width) - mean
            scatter_matrix += centred.T @ centred
        cells = np.flatnonzero(np.triu(scatter_matrix))
        yield pa.record_batch({"cell": cells, "value": scatter_matrix.flat[cells]})

    upper = average_by_cell(
        vectors_df.mapInArrow(sum_outer_products, "cell long, value double"), width**2
    ).reshape(width, width)
    return mean, upper + np.triu(upper, 1).T


class Drift(NamedTuple):
    """Maximum absolute deviations of ``count`` whitened vectors from zero mean and identity covariance."""

    count: int
    mean_error: float
    identity_error: float


@dataclass(frozen=True)
class WhiteningProjection:
    """A fitted whitening transform that can also be applied to new vectors, such as index queries.

    Attributes:
        mean, trace: The mean and total variance of the training vectors.
        variances, components: The leading covariance eigenvalues in descending order, and unit eigenvectors as rows.
    """

    mean: np.ndarray
    trace: float
    variances: np.ndarray
    components: np.ndarray

    def whiten(self, vector: Column) -> Column:
        """Return the whitened vector, or null if the input is null, has the wrong length or has a non-finite entry."""
        # The UDF closure captures the projection, which has at most MAX_DIMENSIONS^2 values.
        mean = self.mean
        projection = self.components.T / np.sqrt(self.variances)

        @arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            is_valid = np.array(
                pc.equal(vectors.value_lengths(), len(mean)).fill_null(False)
            )
            matrix = _as_matrix(vectors.filter(is_valid), len(mean))
            is_valid[is_valid] = finite = np.isfinite(matrix).all(axis=1)
            whitened = (matrix[finite] - mean) @ projection
            bounds = counts_to_bounds(is_valid * projection.shape[1])
            return pa.ListArray.from_arrays(
                bounds, whitened.ravel(), mask=pa.array(~is_valid)
            )

        return project(vector)

    def drift(self, rows: DataFrame, vector: Column) -> Drift:
        """Measure the whitening error on another DataFrame's distinct vectors, to help decide when to refit.

        Vectors for which :meth:`whiten` returns null are excluded. If none remain, both errors are 0.
        """
        ensure_checkpoint_dir(rows.sparkSession)
        distinct_df = rows.select(vector.alias("vector")).distinct()
        n_components = len(self.variances)
        whitened_df = (
            distinct_df.select(self.whiten(col("vector")).alias("vector"))
            .checkpoint()
            .dropna()
        )
        if not (count := whitened_df.count()):
            return Drift(0, 0.0, 0.0)
        mean, covariance = _mean_and_covariance(whitened_df, n_components, count)
        return Drift(
            count,
            *(
                float(np.abs(error).max(initial=0))
                for error in (mean, covariance - np.eye(n_components))
            ),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Atomically publish the projection to a new folder at full precision. Training vectors are not stored."""
        width = len(self.mean)
        n_components = len(self.variances)
        loadings = pa.ListArray.from_arrays(
            n_components * np.arange(width + 1), self.components.T.ravel()
        )
        dimensions = pa.table(
            {
                "dimension": np.arange(width),
                "mean": pa.array(self.mean, "f8"),
                "loadings": loadings,
            }
        )
        with publishing(spark, folder) as staging_dir:
            spark.createDataFrame(dimensions).coalesce(1).write.parquet(
                f"{staging_dir}/dimensions"
            )
            write_record(
                spark,
                f"{staging_dir}/spectrum.json",
                {"trace": self.trace, "variances": self.variances.tolist()},
            )


def load_projection(spark: SparkSession, folder: str) -> WhiteningProjection:
    """Load a projection published by :meth:`WhiteningProjection.save`.

    Raises:
        FileNotFoundError: If no projection has been published to ``folder``.
    """
    model_dir = published(spark, folder)
    if not (spectrum := read_json_record(spark, f"{model_dir}/spectrum.json")):
        raise FileNotFoundError(f"no whitening is published in {folder}")
    dimensions = (
        spark.read.parquet(f"{model_dir}/dimensions").toArrow().sort_by("dimension")
    )
    components = _as_matrix(
        dimensions["loadings"].combine_chunks(), len(spectrum["variances"])
    ).T.copy()
    return WhiteningProjection(
        dimensions["mean"].to_numpy(),
        spectrum["trace"],
        np.array(spectrum["variances"]),
        components,
    )


@dataclass(frozen=True)
class WhiteningFit(WhiteningProjection):
    """A projection with its distinct training vectors (the ``vector`` column of ``fitted``) and their ``count``."""

    fitted: DataFrame
    count: int

    def identity_error(self) -> float:
        """Recompute the whitened training covariance and return its maximum absolute deviation from the identity."""
        whitened_df = self.fitted.select(self.whiten(col("vector")).alias("vector"))
        n_components = len(self.variances)
        return float(
            np.abs(
                _mean_and_covariance(whitened_df, n_components, self.count)[1]
                - np.eye(n_components)
            ).max(initial=0)
        )


def fit_whitening(rows: DataFrame, vector: Column, n_components: int) -> WhiteningFit:
    """Fit a whitening projection on the distinct vectors in ``rows``, so that duplicates do not bias the result.

    Null vectors and vectors with null or non-finite entries are excluded. If lengths differ, only the most common
    length is used, with ties going to the longest. Zero-variance directions cannot be scaled, so the result may have
    fewer than ``n_components`` components, and has none for empty input or a single distinct vector. See
    :func:`leading_eigenpairs` for how repeated eigenvalues are handled. Other columns are ignored.

    Vectors are shuffled once, after map-side deduplication, and written to the shared scratch directory.

    Raises:
        ValueError: If the vectors are longer than ``MAX_DIMENSIONS``.
    """
    spark = rows.sparkSession
    size = array_size("vector")
    distinct_df = (
        rows.select(vector.alias("vector")).filter(is_finite(col("vector"))).distinct()
    )
    scratch_path = new_scratch_path(spark, "distinct-vectors")
    distinct_df.write.parquet(scratch_path)
    staged_df = spark.read.schema(distinct_df.schema).parquet(scratch_path)

    width, count = staged_df.groupBy(size.alias("size")).count().orderBy(
        desc("count"), desc("size")
    ).first() or (0, 0)
    if width > MAX_DIMENSIONS:
        raise ValueError(f"vectors of {width} numbers are longer than {MAX_DIMENSIONS}")
    train_df = staged_df.filter(size == width)
    mean, covariance = _mean_and_covariance(train_df, width, count)
    return WhiteningFit(
        mean,
        float(np.trace(covariance)),
        *leading_eigenpairs(covariance, n_components),
        train_df,
        count,
    )


def whiten_embeddings(
    spark: SparkSession, sf_dir: str, n_components: int = 4, grid: int = 256
) -> DataFrame:
    """Whiten all embeddings after quantizing to ``grid`` steps per unit, so near-duplicates count once in the fit.

    Returns one row per finite vector and component. ``deviation`` is the vector's squared distance from the mean,
    multiplied by n^2 to make it an integer. It is exact, or null on 64-bit overflow.
    """
    embeddings_df = spark.read.parquet(f"{sf_dir}/embeddings.parquet").filter(
        is_finite(col("embedding"))
    )
    quantized = transform("embedding", lambda x: floor(grid * x.cast("double")))
    points_df = embeddings_df.select("vec_id", quantized.alias("point"))
    model = fit_whitening(points_df, col("point"), n_components)

    by_dimension = model.fitted.select(posexplode("vector")).groupBy("pos")
    sums = [total for _, total in sorted(by_dimension.agg(try_sum("col")).collect())]
    n = lit(model.count).cast("long")
    offsets = zip_with(
        "point",
        lit(sums).cast("array<long>"),
        lambda x, s: try_subtract(try_multiply(n, x), s),
    )
    deviation = aggregate(
        offsets, lit(0).cast("long"), lambda acc, x: try_add(acc, try_multiply(x, x))
    )
    explained_variance_ratio = lit((model.variances / model.trace).tolist()).cast(
        "array<double>"
    )
    return (
        points_df.select(
            "vec_id",
            deviation.alias("deviation"),
            model.whiten(col("point")).alias("coordinates"),
        )
        .select(
            "vec_id", "deviation", posexplode("coordinates").alias("axis", "whitened")
        )
        .select(
            "vec_id",
            (col("axis") + 1).alias("component"),
            n.alias("n"),
            "deviation",
            "whitened",
            get(explained_variance_ratio, "axis").alias("explained"),
            lit(model.identity_error()).alias("identity_error"),
        )
    )

"""Embedding whitening using shifted CholeskyQR (Fukaya et al., 2020).

Forming the covariance matrix squares the condition number, losing precision in the low-variance
directions that whitening amplifies. Instead, the centred rows X are factored as QR. Each pass
applies the previous Cholesky factors by triangular solves, aggregates the Gram matrix of the
result, and factors it to orthogonalise the rows further. The first Gram matrix is shifted to make
it positive definite. The product of all factors is R, which has the same singular values and
right singular vectors as X.

Q is never materialised and no vectors are shuffled. Each task emits the upper triangle of a
partial Gram matrix. Only their sum is collected, and its size depends only on the dimension.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from fractions import Fraction
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from marketledger.llm.workers import prepare_workers

_ROUNDOFF = np.finfo(np.float64).eps / 2

# Three passes orthogonalise any matrix of full numerical rank; rank-deficient ones never converge.
_MAX_PASSES = 4

# Within this tolerance, one more factor makes the columns orthonormal to full precision.
_ORTHONORMALITY_TOLERANCE = 0.1

# Saved model schema. Sums are stored as fraction strings because integer sums may exceed 64 bits.
_SAVED_SCHEMA = """count long, sums array<string>, components array<array<double>>,
    variances array<double>, total_variance double"""


@dataclass(frozen=True, eq=False)
class WhiteningModel:
    """A PCA whitening model fitted on ``count`` vectors with per-dimension totals ``sums``.

    ``components`` has one unit vector per row, sorted by descending variance and signed so that
    its largest-magnitude entry is positive. ``variances`` are population variances (divided by
    ``count``). Zero-variance directions are omitted.
    """

    count: int
    sums: Sequence[float]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def top(self, k: int) -> WhiteningModel:
        """Return a model with only the ``k`` highest-variance components."""
        return replace(
            self, components=self.components[:k], variances=self.variances[:k]
        )

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """Centre the rows, project them onto the components, and scale to unit variance."""
        centred = rows - _mean(self.sums, self.count)
        return centred @ self.components.T / np.sqrt(self.variances)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new Parquet directory, to whiten later vectors consistently."""
        sums = [str(Fraction(total)) for total in self.sums]
        arrays = self.components.tolist(), self.variances.tolist()
        row = self.count, sums, *arrays, float(self.total_variance)
        spark.createDataFrame([row], _SAVED_SCHEMA).repartition(1).write.parquet(
            str(path)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WhiteningModel:
        """Load a saved model without loss of precision."""
        count, sums, components, variances, total_variance = spark.read.parquet(
            str(path)
        ).first()
        exact_sums = [
            int(n) if n.denominator == 1 else float(n) for n in map(Fraction, sums)
        ]
        matrix = np.array(components).reshape(len(variances), len(sums))
        return cls(
            count, tuple(exact_sums), matrix, np.array(variances), total_variance
        )


def fit_whitening(df: DataFrame, column: str = "embedding") -> WhiteningModel:
    """Fit a whitening model on the valid vectors in a column, scanning it up to five times.

    A vector is valid if all its entries are finite and it has the most common length among such
    vectors, with ties going to the greater length. Null and empty vectors are ignored. Rows are
    not deduplicated, and integers are summed exactly. Components with equal variances form an
    arbitrary orthonormal basis of their subspace. With fewer than two distinct vectors, the model
    has no components.
    """
    prepare_workers(df.sparkSession)
    count, sums = _count_and_sums(df, column)
    if not count:
        return WhiteningModel(0, (), np.empty((0, 0)), np.empty(0), 0.0)

    dim = len(sums)
    mean = _mean(sums, count)
    factors = ()
    for _ in range(_MAX_PASSES):
        gram = _compute_gram_matrix(
            df, column, dim, partial(_orthogonalise, mean, factors), dim
        )
        if not gram.any():
            return WhiteningModel(count, sums, np.empty((0, dim)), np.empty(0), 0.0)
        # Rounding errors in a sum grow with the square root of its number of terms.
        shift = 0 if factors else 11 * dim * (math.sqrt(count) + dim + 1) * _ROUNDOFF
        factors += (_shifted_cholesky(gram, shift),)
        if not shift and np.linalg.norm(gram - np.eye(dim)) < _ORTHONORMALITY_TOLERANCE:
            break

    _, singular_values, components = np.linalg.svd(reduce(np.matmul, reversed(factors)))
    stds = singular_values / math.sqrt(count)
    is_nonzero = stds > 8 * _ROUNDOFF * (dim * stds[0] + np.linalg.norm(mean))
    largest_entries = components[np.arange(dim), np.abs(components).argmax(axis=1)]
    components *= np.sign(largest_entries)[:, None]
    return WhiteningModel(
        count, sums, components[is_nonzero], stds[is_nonzero] ** 2, stds @ stds
    )


def whitened(vector: Column, whitening: WhiteningModel) -> Column:
    """Return a vector's whitened coordinates, one per component, or null if it is invalid."""
    spark = SparkSession.active()
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(whitening)
    dim = len(whitening.sums)

    def apply(vectors: pa.Array) -> pa.Array:
        coordinates = broadcast_model.value.apply(_to_matrix(vectors, dim))
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        offsets = np.append(0, is_valid.cumsum() * coordinates.shape[1]).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, coordinates.ravel(), mask=vectors.is_null()
        )

    valid_vector = F.when(is_usable(vector, dim), vector.cast("array<double>"))
    return F.arrow_udf(apply, "array<double>")(valid_vector)


def identity_error(
    df: DataFrame, whitening: WhiteningModel, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity.

    Requires a separate pass over the data. Returns 0 if the model has no components.
    """
    num_components = len(whitening.variances)
    if not num_components:
        return 0.0
    transform = partial(_whiten_with_ones_column, whitening)
    gram = _compute_gram_matrix(
        df, column, len(whitening.sums), transform, num_components + 1
    )
    moments = gram / max(gram[-1, -1], 1)
    covariance = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1])
    return float(np.abs(covariance - np.eye(num_components)).max())


def is_usable(vector: Column, dim: int | None = None) -> Column:
    """Check that a vector is non-empty, has only finite entries and has length ``dim`` if given."""
    # Spark orders NaN above infinity.
    is_finite = F.forall(vector, lambda entry: F.abs(entry.cast("double")) < math.inf)
    has_expected_dim = F.lit(True) if dim is None else F.size(vector) == dim
    return F.coalesce((F.size(vector) > 0) & has_expected_dim & is_finite, F.lit(False))


def _count_and_sums(df: DataFrame, column: str) -> tuple[int, tuple[float, ...]]:
    """Return the number of valid vectors and their per-dimension sums."""
    is_integral = isinstance(df.schema[column].dataType.elementType, IntegralType)
    entries_df = df.filter(is_usable(F.col(column))).select(
        F.size(column).alias("size"), F.posexplode(column).alias("dimension", "entry")
    )
    total = F.sum(F.col("entry").cast("decimal(28, 0)" if is_integral else "double"))
    most_common = (
        entries_df.groupBy("size", "dimension")
        .agg(F.count("*").alias("vectors"), total.alias("total"))
        .groupBy("size", "vectors")
        .agg(
            F.sort_array(F.collect_list(F.struct("dimension", "total"))).total.alias(
                "sums"
            )
        )
        .orderBy(F.desc("vectors"), F.desc("size"))
        .first()
    )
    if most_common is None:
        return 0, ()
    return most_common.vectors, tuple(
        map(int if is_integral else float, most_common.sums)
    )


def _compute_gram_matrix(
    df: DataFrame,
    column: str,
    input_dim: int,
    transform: Callable[[np.ndarray], np.ndarray],
    output_dim: int,
) -> np.ndarray:
    """Apply ``transform`` to the valid vectors and return the Gram matrix of the result."""
    broadcast_transform = df.sparkSession.sparkContext.broadcast(transform)

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((output_dim, output_dim))
        for batch in batches:
            rows = broadcast_transform.value(_to_matrix(batch[0], input_dim))
            gram += rows.T @ rows
        flat_indices = np.flatnonzero(np.triu(gram))
        yield pa.record_batch(
            {"cell": flat_indices, "product": gram.ravel()[flat_indices]}
        )

    valid_df = df.filter(is_usable(F.col(column), input_dim)).select(column)
    products_df = valid_df.mapInArrow(compute_partial_gram, "cell long, product double")
    totals = products_df.groupBy("cell").agg(F.sum("product").alias("total")).toArrow()
    upper = np.zeros((output_dim, output_dim))
    upper.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    if not np.isfinite(upper).all():
        raise ValueError("the vectors are so large that their products overflow")
    return upper + np.triu(upper, 1).T


def _shifted_cholesky(gram: np.ndarray, shift: float) -> np.ndarray:
    """Return the upper Cholesky factor after adding ``shift`` times the norm to the diagonal.

    A numerically singular matrix is shifted just enough to make it positive definite.
    """
    dim = len(gram)
    eigenvalues = np.linalg.eigvalsh(gram)
    min_shift = 4 * dim * _ROUNDOFF * eigenvalues[-1] - eigenvalues[0]
    shifted = gram + max(shift * eigenvalues[-1], min_shift) * np.eye(dim)
    return np.linalg.cholesky(shifted).T


def _orthogonalise(
    mean: np.ndarray, factors: Sequence[np.ndarray], rows: np.ndarray
) -> np.ndarray:
    return reduce(_solve_triangular, factors, rows - mean)


def _whiten_with_ones_column(whitening: WhiteningModel, rows: np.ndarray) -> np.ndarray:
    """Whiten rows and append a column of ones so the Gram matrix includes their count and sums."""
    return np.column_stack([whitening.apply(rows), np.ones(len(rows))])


def _solve_triangular(rows: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """Compute ``rows @ inv(upper)`` for an upper triangular matrix by blocked substitution."""
    if len(upper) == 1:
        return rows / upper
    half = len(upper) // 2
    left = _solve_triangular(rows[:, :half], upper[:half, :half])
    right = _solve_triangular(
        rows[:, half:] - left @ upper[:half, half:], upper[half:, half:]
    )
    return np.hstack([left, right])


def _to_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    entries = vectors.flatten().to_numpy().astype(np.float64)
    return entries.reshape(len(vectors) - vectors.null_count, dim)


def _mean(sums: Sequence[float], count: int) -> np.ndarray:
    return np.array([total / count for total in sums])

"""PCA whitening: project embeddings onto their leading principal components and scale to unit variance.

Executors sum centred outer products, so the driver receives only a width-by-width matrix regardless of the row
count. Its leading eigenpairs define the projection, which is broadcast. Vectors are never shuffled.
"""

import io
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    avg,
    coalesce,
    col,
    desc,
    forall,
    lit,
    posexplode,
    when,
)

from foldwise.llm.batches import map_batches, lengths_to_offsets
from foldwise.llm.eigenpairs import leading_eigenpairs
from foldwise.sources.filesystem import read_bytes, write_bytes

# Caps the covariance matrix, and therefore the projection, at 128 MiB.
MAX_DIMENSIONS = 4096


@dataclass(frozen=True)
class Moments:
    """The population ``covariance`` and the mean (``origin + offset``) of ``count`` vectors.

    The mean is stored in two parts because a single double would lose precision for data far from zero.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    covariance: np.ndarray

    def merge(self, other: "Moments") -> "Moments":
        """Combine the moments of two sets of vectors, allowing incremental updates without rescanning earlier data."""
        if not (self.count and other.count):
            return self if self.count else other
        if len(self.origin) != len(other.origin):
            raise ValueError(
                f"Vectors of {len(self.origin)} and {len(other.origin)} dimensions cannot be merged."
            )
        count = self.count + other.count
        delta = (other.origin - self.origin) + (other.offset - self.offset)
        w_self = self.count / count
        w_other = other.count / count
        covariance = (
            w_self * self.covariance
            + w_other * other.covariance
            + w_self * w_other * np.outer(delta, delta)
        )
        return Moments(count, self.origin, self.offset + w_other * delta, covariance)


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model: unit-length ``components``, one per row, and their ``variances`` in descending order."""

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @classmethod
    def of(cls, moments: Moments, n_components: int) -> "Whitening":
        """Compute up to ``n_components`` principal components from ``moments``, dropping those with no variance."""
        variances, components = leading_eigenpairs(moments.covariance, n_components)
        has_variance = variances > 16 * len(moments.origin) * np.finfo(
            float
        ).eps * variances.max(initial=0)
        return cls(moments, variances[has_variance], components[has_variance])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        arrays = np.load(
            io.BytesIO(read_bytes(spark, path, max_bytes=17 * MAX_DIMENSIONS**2))
        )
        count, *moments, variances, components = arrays.values()
        return cls(Moments(int(count), *moments), variances, components)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to the file ``path``, so the same projection can be applied to new vectors."""
        np.savez(
            buffer := io.BytesIO(),
            *astuple(self.moments),
            self.variances,
            self.components,
        )
        write_bytes(spark, path, buffer.getvalue())

    @property
    def width(self) -> int:
        return len(self.moments.origin)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)


def is_valid_vector(column: str, width: int | None = None) -> Column:
    """Check that a vector is non-null, has only finite entries, and has length ``width`` (by default, is non-empty)."""
    all_finite = forall(
        column, lambda x: coalesce(F.abs(x.cast("double")) < np.inf, lit(False))
    )
    size = array_size(column)
    return coalesce(
        (size > 0 if width is None else size == width) & all_finite, lit(False)
    )


def compute_centred_moments(df: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of all valid vectors of the most common width. Ties go to the larger width.

    Uses the corrected two-pass algorithm (Chan, Golub and LeVeque, 1983). The first pass computes the mean. The
    second centres the vectors before multiplying, and also sums the residuals to correct the mean's rounding error.
    """
    vectors = df.select(col(column).cast("array<double>").alias("vector")).filter(
        is_valid_vector("vector")
    )
    entries = vectors.select(array_size("vector").alias("width"), posexplode("vector"))
    means = entries.groupBy("width", "pos").agg(
        F.count("*").alias("n"), avg("col").alias("mean")
    )
    mean_rows = means.orderBy(desc("n"), desc("width"), "pos").take(MAX_DIMENSIONS)
    count, width = (mean_rows[0].n, mean_rows[0].width) if mean_rows else (0, 0)
    if width > MAX_DIMENSIONS:
        raise ValueError(
            f"The vectors have {width} dimensions; a covariance is kept for at most {MAX_DIMENSIONS}."
        )
    origin = np.array([row.mean for row in mean_rows[:width]])
    sums = np.zeros(width * (width + 3) // 2)
    if count:
        matching_vectors = vectors.filter(array_size("vector") == width)
        partial_sums = map_batches(
            matching_vectors,
            partial(_centred_sums, origin=origin),
            "cell int, sum double",
        )
        totals = partial_sums.groupBy("cell").agg(F.sum("sum").alias("sum")).toArrow()
        sums[totals["cell"].to_numpy()] = totals["sum"].to_numpy() / count
    offset = sums[:width]
    products = np.zeros((width, width))
    products[np.triu_indices(width)] = sums[width:]
    return Moments(
        count,
        origin,
        offset,
        products + np.triu(products, 1).T - np.outer(offset, offset),
    )


def fit_whitening(
    df: DataFrame, n_components: int, column: str = "embedding"
) -> Whitening:
    """Fit up to ``n_components`` to the vectors used by :func:`compute_centred_moments`, including duplicate rows.

    Zero-variance directions cannot be scaled to unit variance and are dropped, so an empty table or a table of
    identical vectors yields no components. Components with equal variances form an arbitrary orthogonal basis.
    """
    return Whitening.of(compute_centred_moments(df, column), n_components)


def whiten(
    df: DataFrame,
    whitening: Whitening,
    column: str = "embedding",
    output: str = "whitened",
) -> DataFrame:
    """Add each vector's projection onto the components, in standard deviations. All rows are preserved.

    The result is null if the vector is null, has null or non-finite entries, or has the wrong width.
    """
    moments = whitening.moments
    width = whitening.width
    scaled_components = whitening.components.T / np.sqrt(whitening.variances)
    broadcast_model = df.sparkSession.sparkContext.broadcast(
        (moments.origin, moments.offset, scaled_components)
    )

    @arrow_udf("array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        origin, offset, projection = broadcast_model.value
        is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
        coordinates = (
            vectors.flatten().to_numpy().reshape(is_valid.sum(), width)
            - origin
            - offset
        ) @ projection
        list_offsets = lengths_to_offsets(is_valid * projection.shape[1]).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            list_offsets, coordinates.ravel(), mask=pa.array(~is_valid)
        )

    return df.withColumn(
        output,
        project(
            when(is_valid_vector(column, width), col(column).cast("array<double>"))
        ),
    )


def identity_error(df: DataFrame, column: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance and the identity matrix; 0 if perfectly whitened."""
    covariance = compute_centred_moments(df, column).covariance
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _centred_sums(
    batches: Iterator[pa.RecordBatch], origin: np.ndarray
) -> Iterator[dict]:
    """Yield a partition's sum of centred vectors, followed by the upper triangle of their summed outer products."""
    total = np.zeros(len(origin))
    products = np.zeros((len(origin), len(origin)))
    for batch in batches:
        centred = (
            batch["vector"].flatten().to_numpy().reshape(len(batch), len(origin))
            - origin
        )
        total += centred.sum(axis=0)
        products += centred.T @ centred
    sums = np.append(total, products[np.triu_indices(len(origin))])
    nonzero_indices = np.flatnonzero(sums)
    yield {"cell": nonzero_indices, "sum": sums[nonzero_indices]}

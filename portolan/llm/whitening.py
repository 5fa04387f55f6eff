"""PCA whitening: rotate and scale embeddings so that their covariance is the identity.

Each task reduces its centred vectors, block by block, to the triangular R factor of their QR
factorisation. The R factors are then combined in a tree reduction (TSQR; Demmel et al., 2012). The
final R has the same singular values and right singular vectors as the full centred data, and its
size depends only on the vector dimension. The covariance matrix is never formed, which preserves
numerical precision in low-variance directions.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.bidiagonal import Bidiagonal
from portolan.operators.batches import to_list_array, flatten_values
from portolan.operators.shared import SharedBroadcast
from portolan.operators.sizing import collect_small, get_parallelism

MAX_DIMENSIONS = 4096
FAN_IN = 32

# Directions whose standard deviation is below this fraction of the data scale are rounding noise.
_NOISE_TOLERANCE = 1e-13


def is_valid_vector(column: str) -> Column:
    """Return whether a vector is non-empty and contains only finite numbers."""
    all_finite = F.forall(column, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.coalesce(all_finite & (F.size(column) > 0), F.lit(False))


@dataclass(frozen=True)
class Whitening:
    """A whitening transform fitted on ``rows`` vectors with the given ``mean``.

    ``directions`` are the principal axes as unit vectors, ordered by descending ``variances`` and
    signed so that each one's largest-magnitude entry is positive. ``explained`` is the explained
    variance ratio of each direction.
    """

    rows: int
    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    @classmethod
    def fit(
        cls, rows: DataFrame, column: str = "embedding", components: int | None = None
    ) -> Self:
        """Fit the top ``components`` directions (default: all) of the population covariance.

        Only vectors that pass `is_valid_vector` and have the most common length are used; ties go
        to the shorter length. Duplicates are not removed. Zero-variance directions are dropped, so
        an empty table or a single vector yields none. Directions of equal variance are determined
        only up to rotation. The input is scanned three times.
        """
        valid_rows = rows.filter(is_valid_vector(column))
        dimensions = valid_rows.select(
            F.mode(F.size(column), deterministic=True)
        ).first()[0]
        if dimensions is None:
            return cls(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros(0))
        if dimensions > MAX_DIMENSIONS:
            raise ValueError(
                f"vectors have {dimensions} entries, more than {MAX_DIMENSIONS}"
            )
        vectors = _select_valid_vectors(rows, column, dimensions)
        by_dimension = vectors.select(F.posexplode("vector")).groupBy("pos")
        _, counts, means = zip(
            *sorted(by_dimension.agg(F.count("*"), F.avg("col")).collect())
        )
        count, mean = counts[0], np.array(means)

        bidiagonal = Bidiagonal.of(_compute_r_factor(vectors, mean) / math.sqrt(count))
        variances = bidiagonal.eigenvalues()
        top_variances = variances[
            variances > _NOISE_TOLERANCE**2 * (variances[0] + mean @ mean)
        ][:components]
        directions = bidiagonal.right_vectors(top_variances)
        largest = np.take_along_axis(
            directions, np.abs(directions).argmax(1, keepdims=True), 1
        )
        return cls(
            count,
            mean,
            directions * np.sign(largest),
            top_variances,
            top_variances / variances.sum(),
        )

    def transform(self, rows: DataFrame, column: str = "embedding") -> DataFrame:
        """Add or replace the ``whitened`` array column; null for invalid or wrong-length vectors."""
        matrix = self.directions.T / np.sqrt(self.variances)
        broadcast = SharedBroadcast(rows.sparkSession, (self.mean, matrix))

        @F.arrow_udf("array<double>")
        def whiten(vectors: pa.Array) -> pa.Array:
            mean, weights = broadcast.value
            not_null = pc.is_valid(vectors).to_numpy(zero_copy_only=False)
            centred = flatten_values(vectors).reshape(not_null.sum(), len(mean)) - mean
            return to_list_array(centred @ weights).take(
                pa.array(np.cumsum(not_null) - 1, mask=~not_null)
            )

        valid_vector = F.when(
            _is_valid_with_dimensions(column, len(self.mean)),
            F.col(column).cast("array<double>"),
        )
        return rows.withColumn("whitened", whiten(valid_vector))

    def identity_error(self, rows: DataFrame, column: str = "embedding") -> float:
        """Return the max absolute deviation of the fitted rows' whitened covariance from identity."""
        n_components = len(self.variances)
        if n_components == 0:
            return 0.0
        whitened = self.transform(
            _select_valid_vectors(rows, column, len(self.mean)), "vector"
        )
        r_factor = _compute_r_factor(
            whitened.selectExpr("whitened AS vector"), np.zeros(n_components)
        )
        return float(
            np.abs(r_factor.T @ r_factor / self.rows - np.eye(n_components)).max()
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a new Parquet table, so that later embeddings can be whitened into the same space.

        The table has one row per ``component``, numbered from 1. Component 0 holds the mean.
        """
        n_rows = len(self.variances) + 1
        columns = {
            "component": np.arange(n_rows),
            "rows": np.full(n_rows, self.rows),
            "vector": pa.array([self.mean, *self.directions], pa.list_(pa.float64())),
            "variance": pa.array([None, *self.variances], pa.float64()),
            "explained": pa.array([None, *self.explained], pa.float64()),
        }
        spark.createDataFrame(pa.table(columns)).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a whitening transform written by `save`."""
        table = collect_small(spark.read.parquet(path), MAX_DIMENSIONS + 1).sort_by(
            "component"
        )
        values = flatten_values(table["vector"].combine_chunks())
        vectors = values.reshape(len(table), len(values) // len(table))
        variance_stats = (
            table[name][1:].to_numpy() for name in ("variance", "explained")
        )
        return cls(table["rows"][0].as_py(), vectors[0], vectors[1:], *variance_stats)


def _is_valid_with_dimensions(column: str, dimensions: int) -> Column:
    return is_valid_vector(column) & (F.size(column) == dimensions)


def _select_valid_vectors(rows: DataFrame, column: str, dimensions: int) -> DataFrame:
    vector = F.col(column).cast("array<double>").alias("vector")
    return rows.filter(_is_valid_with_dimensions(column, dimensions)).select(vector)


def _compute_r_factor(vectors: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Compute the square R factor of the vectors after subtracting ``centre``.

    Each partial R factor is flattened into a single row for the shuffle.
    """
    dimensions = len(centre)

    def reduce_batches(
        batches: Iterable[pa.RecordBatch], offset: np.ndarray | int
    ) -> pa.RecordBatch:
        r_factor = np.zeros((dimensions, dimensions))
        for batch in batches:
            block = flatten_values(batch["vector"]).reshape(-1, dimensions) - offset
            r_factor = np.linalg.qr(np.vstack([r_factor, block]), mode="r")
        return pa.record_batch({"vector": to_list_array(r_factor.reshape(1, -1))})

    def reduce_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield reduce_batches(batches, centre)

    def reduce_r_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield reduce_batches(batches, 0)

    schema = "vector array<double>"
    n_branches = get_parallelism(vectors) * FAN_IN
    r_factors = vectors.mapInArrow(reduce_vectors, schema)
    while n_branches > 1:
        n_branches = math.ceil(n_branches / FAN_IN)
        with_branch = r_factors.withColumn(
            "branch", F.spark_partition_id() % n_branches
        )
        r_factors = with_branch.groupBy("branch").applyInArrow(reduce_r_factors, schema)
    return flatten_values(r_factors.toArrow()["vector"].combine_chunks()).reshape(
        dimensions, dimensions
    )

"""PCA whitening: project embeddings onto their principal axes to get uncorrelated coordinates with unit variance.

The covariance matrix is never materialized. Multiplying it by a block of vectors takes one pass over the embeddings,
which are centred first so that a large common offset causes no loss of precision. Jacobi-Davidson finds the leading
axes from these products. Each pass shuffles one block of partial sums per task, and the driver collects only the total.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackterm.llm.jacobi_davidson import largest_eigenpairs
from trackterm.llm.vectors import (
    infer_dimensions,
    is_finite,
    matrix_to_list_array,
    to_matrix,
    pack_rows,
    unpack_rows,
)
from trackterm.workspace import materialize_and_measure, scratch_scope

COMPONENTS = 8
# Axes below this fraction of the largest variance are indistinguishable from rounding error and are dropped.
MIN_VARIANCE_SHARE = 1e-11
# Axes whose standard deviation is below this fraction of the norm of the mean are also dropped.
_MIN_SPREAD_SHARE = 1e-14


class _RowMatrix:
    """A distributed row matrix, backed by a materialized table of vectors and accessed only through sums."""

    def __init__(self, vectors: DataFrame, column: str, dimensions: int):
        @F.arrow_udf("binary")
        def pack(embeddings: pa.Array) -> pa.Array:
            return pack_rows(to_matrix(embeddings, dimensions))

        self._table, metrics = materialize_and_measure(
            vectors.select(pack(column).alias("row")), rows=F.count("*")
        )
        self.count: int = metrics["rows"]
        self.mean = np.zeros(dimensions)
        # The second pass corrects the rounding error in the first estimate of the mean.
        for _ in range(2):
            self.mean = self.mean + self.average(lambda centred: centred.sum(axis=0))

    def average(self, batch_fn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum ``batch_fn`` over all batches of centred rows and divide by the row count."""
        mean = self.mean
        zero_value = batch_fn(np.empty((0, len(mean))))

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partial_sums = (
                batch_fn(unpack_rows(batch["row"], np.float64) - mean)
                for batch in batches
                if len(batch)
            )
            cells = np.ravel(sum(partial_sums, zero_value))
            yield pa.record_batch({"cell": np.arange(len(cells)), "value": cells})

        sums = (
            self._table.mapInArrow(sum_partition, "cell long, value double")
            .groupBy("cell")
            .sum("value")
            .toArrow()
        )
        if not len(sums):
            return zero_value
        return sums.sort_by("cell")[1].to_numpy().reshape(zero_value.shape) / max(
            self.count, 1
        )

    def times_covariance(self, block: np.ndarray) -> np.ndarray:
        return self.average(lambda centred: centred.T @ (centred @ block))


def _usable(vectors: DataFrame, dimensions: int) -> DataFrame:
    return vectors.select("vec_id", "embedding").filter(
        is_finite() & (F.array_size("embedding") == dimensions)
    )


@dataclass(frozen=True)
class WhiteningModel:
    """PCA whitening fitted on ``rows`` vectors. Columns of ``axes`` match the descending population ``variances``.

    ``residuals`` are the norms of ``covariance @ axis - variance * axis``, computed in a separate pass.
    """

    rows: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float
    residuals: np.ndarray

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Return ``(vec_id, embedding, whitened)`` for each finite vector of the fitted length, without a shuffle."""
        mean = self.mean
        projection = self.axes / np.sqrt(self.variances)

        @F.arrow_udf("array<double>")
        def whiten(embeddings: pa.Array) -> pa.Array:
            return matrix_to_list_array(
                (to_matrix(embeddings, len(mean)) - mean) @ projection
            )

        return _usable(vectors, len(mean)).withColumn("whitened", whiten("embedding"))

    def identity_error(self, vectors: DataFrame) -> float:
        """Return the maximum absolute difference between the covariance of whitened ``vectors`` and the identity."""
        if not len(self.variances):
            return 0.0
        with scratch_scope(vectors.sparkSession):
            identity = np.eye(len(self.variances))
            covariance = _RowMatrix(
                self.apply(vectors), "whitened", len(identity)
            ).times_covariance(identity)
        return float(np.abs(covariance - identity).max())


def fit_whitening(
    vectors: DataFrame, components: int = COMPONENTS, seed: int = 0
) -> WhiteningModel:
    """Fit the leading principal axes of all vectors to double precision. Each axis's dominant entry is positive.

    Zero vectors, duplicates and rows with a null id are included. Vectors that are null, have a null or non-finite
    component, or differ from the most common length are excluded. Zero-variance axes are dropped, so input with few
    dimensions or few distinct vectors yields fewer than ``components`` axes, and empty input yields none. For tied
    variances, an arbitrary orthonormal basis of the shared eigenspace is used.
    """
    if components < 1:
        raise ValueError("components must be positive")
    dimensions = infer_dimensions(vectors.filter(is_finite()))
    with scratch_scope(vectors.sparkSession):
        matrix = _RowMatrix(_usable(vectors, dimensions), "embedding", dimensions)
        total_variance = float(matrix.average(lambda centred: np.square(centred).sum()))
        variances, axes, residuals = largest_eigenpairs(
            matrix.times_covariance, dimensions, components, seed
        )
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(len(variances))])
    keep = variances > max(
        MIN_VARIANCE_SHARE * variances[0],
        (_MIN_SPREAD_SHARE * np.linalg.norm(matrix.mean)) ** 2,
    )
    return WhiteningModel(
        matrix.count,
        matrix.mean,
        axes[:, keep],
        variances[keep],
        total_variance,
        residuals[keep],
    )

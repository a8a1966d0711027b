"""Shared helpers for the vector operators: vector validation and matrix conversion."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackterm.llm.texts import binary_array, list_array

_CPU_CACHE_BYTES = 2**18


def is_finite(vector: Column | str = "embedding") -> Column:
    """Check that the vector is not null and has no null, infinite or NaN component."""
    all_finite = F.forall(
        vector,
        lambda value: F.coalesce(
            F.abs(value.cast("double")) < float("inf"), F.lit(False)
        ),
    )
    return F.coalesce(all_finite, F.lit(False))


def infer_dimensions(vectors: DataFrame) -> int:
    """Return the most common length of the non-empty vectors (the smallest on a tie), or 1 if there are none."""
    length = F.nullif(F.array_size("embedding"), F.lit(0))
    return vectors.agg(F.mode(length, deterministic=True)).first()[0] or 1


def validate_vectors(
    vectors: DataFrame, dimensions: int | None = None, allow_zero: bool = False
) -> tuple[DataFrame, int]:
    """Return one ``(vec_id, embedding)`` row per id, with invalid vectors set to null, and the number of dimensions.

    A vector is invalid if it is null, has a null or non-finite component, is zero (unless ``allow_zero``), or its
    length differs from ``dimensions``, which defaults to the most common length. Ids are deduplicated by keeping the
    lexicographically largest valid vector. Rows with a null id are dropped.
    """
    is_valid = (
        is_finite()
        if allow_zero
        else is_finite() & F.exists("embedding", lambda value: value != 0)
    )
    validated = F.when(is_valid, F.col("embedding"))
    df = vectors.select(
        F.col("vec_id").cast("long"), validated.alias("embedding")
    ).filter(F.col("vec_id").isNotNull())
    dimensions = dimensions or infer_dimensions(df)
    size_checked = F.when(F.array_size("embedding") == dimensions, F.col("embedding"))
    return df.groupBy("vec_id").agg(F.max(size_checked).alias("embedding")), dimensions


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_matrix(
    column: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return _combine_chunks(column).flatten().to_numpy().astype(dtype).reshape(-1, width)


def explode_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and value of every element in a list column."""
    lists = _combine_chunks(column)
    return (
        np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()),
        lists.flatten().to_numpy(),
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to a list column with one list per row."""
    return list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialise each matrix row to raw bytes, which Spark transfers far more cheaply than numeric arrays."""
    offsets = np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    return binary_array(matrix.ravel().view(np.uint8), offsets).cast(pa.binary())


def unpack_rows(column: pa.Array | pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Deserialise a column from :func:`pack_rows` into a matrix. The column must have at least one row."""
    packed = _combine_chunks(column).cast(pa.large_binary())
    _, offsets, data = packed.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [packed.offset, packed.offset + len(packed)]
    ]
    return np.frombuffer(data, np.uint8)[start:end].view(dtype).reshape(len(packed), -1)


def chunk_slices(num_rows: int, chunk_size: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``chunk_size`` rows that cover ``num_rows``."""
    return (
        slice(start, min(start + chunk_size, num_rows))
        for start in range(0, num_rows, chunk_size)
    )


def paired_dot_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    """Compute row-wise dot products of ``left[left_idx]`` and ``right[right_idx]`` in chunks that fit the CPU cache."""
    products = np.empty(len(left_idx), left.dtype)
    for chunk in chunk_slices(
        len(left_idx), 1 + _CPU_CACHE_BYTES // (left.shape[1] * left.itemsize)
    ):
        products[chunk] = np.einsum(
            "ij,ij->i", left.take(left_idx[chunk], 0), right.take(right_idx[chunk], 0)
        )
    return products


def ranks_within_groups(groups: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run of equal values."""
    indices = np.arange(len(groups))
    return indices - np.maximum.accumulate(
        np.where(np.diff(groups, prepend=groups[:1]) != 0, indices, 0)
    )


def norms(matrix: np.ndarray) -> np.ndarray:
    """Compute the L2 norm of each row, avoiding overflow and underflow for extreme values."""
    scale = np.abs(matrix).max(axis=1, initial=np.finfo(np.float64).tiny)
    return scale * np.linalg.norm(matrix / scale[:, None], axis=1)


def normalise_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm. Zero rows stay zero."""
    row_norms = norms(matrix)
    return matrix / np.where(row_norms > 0, row_norms, 1.0)[:, None]


def sample_vectors(vectors: DataFrame, max_rows: int) -> pa.Table:
    """Collect a sample of at most ``max_rows`` rows, selected by a hash of their ids."""
    return vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(max_rows).toArrow()


def random_isometry(input_dim: int, output_dim: int, seed: int) -> np.ndarray:
    """Return a random rotation into ``output_dim >= input_dim`` dimensions that preserves all inner products."""
    basis, _ = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((output_dim, input_dim))
    )
    return basis.T

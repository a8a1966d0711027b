"""Non-negative matrix factorization (NMF) of a sparse document-term matrix by alternating least squares.

Each document is approximated by a non-negative mixture of ``k`` topics, and each topic by non-negative term weights. In
each iteration, every task fits the mixtures of its partition to the current topics and emits sufficient statistics,
which Spark then aggregates. Only topic-level matrices, whose size is fixed by ``k`` and the number of dimensions, are
ever broadcast or collected.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

_SWEEPS = 8
_EPSILON = 1e-12

# Pickle the batch functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def fit_topics(
    vectors: DataFrame, dimensions: int, k: int, iterations: int, seed: int
) -> np.ndarray:
    """Fit unit-length topics, one per column, to ``vectors`` with the array columns ``indices`` and ``values``."""
    # Initialising each topic with a few large weights separates the topics faster than uniform initialisation.
    topics = _normalise_columns(
        np.random.default_rng(seed).random((dimensions, k)) ** 4
    )
    for _ in range(iterations):
        topics_bc = vectors.sparkSession.sparkContext.broadcast(topics)
        partial_stats = vectors.select("indices", "values").mapInArrow(
            partial(_compute_sufficient_stats, topics_bc),
            "topic int, sums array<double>",
        )
        totals = np.zeros((dimensions + k, k))
        for topic, sums in (
            partial_stats.groupBy("topic")
            .agg(Summarizer.sum(array_to_vector("sums")))
            .collect()
        ):
            totals[:, topic] = sums.toArray()
        topics_bc.unpersist()
        topics = _normalise_columns(
            _solve_nnls(totals[:dimensions], totals[dimensions:], topics)
        )
    return topics


def assign_dominant_topics(vectors: DataFrame, topics: np.ndarray) -> DataFrame:
    """Return ``(doc_id, topic, share)``: each document's dominant topic and its share of the mixture."""
    topics_bc = vectors.sparkSession.sparkContext.broadcast(topics)
    return vectors.mapInArrow(
        partial(_dominant_topic_batches, topics_bc),
        "doc_id string, topic int, share double",
    )


def _normalise_columns(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=0), _EPSILON)


def _solve_nnls(
    products: np.ndarray, gram: np.ndarray, initial: np.ndarray
) -> np.ndarray:
    """Solve ``solution @ gram = products`` subject to non-negativity, by coordinate descent over the columns."""
    solution = initial.copy()
    for _ in range(_SWEEPS):
        for column, weights in enumerate(gram):
            step = (products[:, column] - solution @ weights) / max(
                weights[column], _EPSILON
            )
            solution[:, column] = np.maximum(solution[:, column] + step, 0)
    return solution


def _entries(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the batch in coordinate (COO) format: document indices, term indices and values."""
    doc_idx = pc.list_parent_indices(batch["indices"])
    return (
        doc_idx.to_numpy(),
        batch["indices"].flatten().to_numpy(),
        batch["values"].flatten().to_numpy(),
    )


def _infer_mixtures(batch: pa.RecordBatch, topics: np.ndarray) -> np.ndarray:
    doc_idx, term_idx, values = _entries(batch)
    products = np.column_stack(
        [
            np.bincount(doc_idx, values * topic[term_idx], batch.num_rows)
            for topic in topics.T
        ]
    )
    return _solve_nnls(products, topics.T @ topics, np.zeros_like(products))


def _compute_sufficient_stats(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per topic: the dot products of its mixture weights with every dimension, then with every topic."""
    dimensions, k = shared.value.shape
    sums = np.zeros((k, dimensions + k))
    for batch in batches:
        doc_idx, term_idx, values = _entries(batch)
        mixtures = _infer_mixtures(batch, shared.value)
        sums[:, :dimensions] += [
            np.bincount(term_idx, values * weights[doc_idx], dimensions)
            for weights in mixtures.T
        ]
        sums[:, dimensions:] += mixtures.T @ mixtures
    yield pa.record_batch({"topic": np.arange(k, dtype=np.int32), "sums": list(sums)})


def _dominant_topic_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        mixtures = _infer_mixtures(batch, shared.value)
        share = mixtures.max(axis=1) / np.maximum(mixtures.sum(axis=1), _EPSILON)
        topic = mixtures.argmax(axis=1).astype(np.int32)
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "topic": topic, "share": share}
        )

"""Exact maximum inner product search using a vector-approximation file (Weber, Schek and Blott, VLDB 1998).

Each vector is quantized to a grid cell using a few bits per dimension, and the cell's corners bound its score for any
query. Distance is the negated score here, so ordering by lower distance bound equals ordering by upper score bound.

1. Scan only the approximations, in query batches, to build a candidate list per query sorted by upper bound.
2. Fetch the exact vectors in that order, doubling the batch size until no remaining bound beats the k-th best score.
3. If near ties leave a query unresolved at the end of its list, send it to the shards and refine it there with the
   same stopping rule. This avoids materializing all candidate pairs for a large cluster of near-duplicates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from trackterm.llm.shelves import rows_per_shard, search_shards
from trackterm.llm.vectors import (
    validate_vectors,
    to_matrix,
    pack_rows,
    sample_vectors,
    unpack_rows,
)
from trackterm.operators.ranking import top_per_group
from trackterm.workspace import materialize, materialize_and_measure, scratch_scope

QUANTIZATION_BITS = 5
GRID_SAMPLE_ROWS = 10_000
# Oversampling factor: the number of candidates listed per requested result.
CANDIDATES_PER_RESULT = 8
_QUERY_BATCH_SIZE = 32
_CANDIDATE_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "bound": pa.float64()}
)
# Squared norm limits that keep inner products from overflowing each type.
_MAX_MAGNITUDE = {"long": 2.0**62, "double": 1e300}


@dataclass(frozen=True)
class QuantizationGrid:
    """A scalar quantizer. ``marks[d, c]`` is the lower edge of cell ``c`` in dimension ``d``; outer cells are unbounded."""

    marks: np.ndarray
    bits: int
    is_integral: bool

    @classmethod
    def fit(cls, sample: np.ndarray, bits: int, is_integral: bool) -> QuantizationGrid:
        """Fit cell edges at quantiles spaced more densely in the tails, where equal-frequency cells would be very wide."""
        quantiles = (1 - np.cos(np.linspace(0, np.pi, 2**bits + 1))) / 2
        edges = np.quantile(
            sample if len(sample) else np.zeros((1, sample.shape[1])), quantiles, axis=0
        ).T
        edges[:, 0], edges[:, -1] = -np.inf, np.inf
        return cls(np.ceil(edges) if is_integral else edges, bits, is_integral)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each vector as its cell indices, packed into ``bits`` bits per dimension."""
        cells = [
            np.searchsorted(edges[1:-1], values, side="right")
            for edges, values in zip(self.marks, vectors.T)
        ]
        cell_bits = np.unpackbits(
            np.array(cells, np.uint8).T[..., None],
            axis=2,
            count=self.bits,
            bitorder="little",
        )
        return np.packbits(
            cell_bits.reshape(len(vectors), len(self.marks) * self.bits), axis=1
        )

    def boxes(
        self, codes: np.ndarray, extents: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return cell centres and half-widths, clipped to each vector's max absolute value and padded for rounding error."""
        dimensions = len(self.marks)
        extents = extents[:, None]
        cell_bits = np.unpackbits(codes, axis=1, count=dimensions * self.bits).reshape(
            len(codes), dimensions, self.bits
        )
        cells = sum(
            cell_bits[..., bit].astype(np.int16) << bit for bit in range(self.bits)
        )
        low = np.maximum(self.marks[np.arange(dimensions), cells], -extents)
        high = np.minimum(
            self.marks[np.arange(dimensions), cells + 1] - self.is_integral, extents
        )
        return (low + high) / 2, (high - low) / 2 + extents * (
            4 * (dimensions + 2) * np.finfo(np.float64).eps
        )

    def vectors(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        return to_matrix(
            rows["embedding"],
            len(self.marks),
            np.int64 if self.is_integral else np.float64,
        )


def _candidates(
    grid: QuantizationGrid, k: int, shelf: pa.Table, visitors: pa.Table
) -> Iterator[tuple]:
    """Yield each query's id, vector, top-``k`` candidate row indices and their upper bounds, highest bound first."""
    ids = shelf["vec_id"].to_numpy()
    centres, half_widths = grid.boxes(
        unpack_rows(shelf["cells"], np.uint8), shelf["extent"].to_numpy()
    )
    for batch in visitors.to_batches(_QUERY_BATCH_SIZE):
        queries = grid.vectors(batch)
        estimates = queries.astype(float) @ centres.T
        margins = np.abs(queries.astype(float)) @ half_widths.T
        for query_id, query, estimate, margin in zip(
            batch["query_id"].to_pylist(), queries, estimates, margins
        ):
            upper_bounds = (
                np.floor(estimate + margin) if grid.is_integral else estimate + margin
            )
            not_self = ids != query_id
            kth_lower_bound = (
                np.partition((estimate - margin)[not_self], -k)[-k]
                if len(ids) > k
                else -np.inf
            )
            rows = np.flatnonzero(not_self & (upper_bounds >= kth_lower_bound))
            rows = rows[np.lexsort((ids[rows], -upper_bounds[rows]))]
            yield query_id, query, rows, upper_bounds[rows]


def _list_candidates(
    grid: QuantizationGrid, k: int, length: int, shelf: pa.Table, visitors: pa.Table
) -> pa.Table:
    ids, results = shelf["vec_id"].to_numpy(), []
    for query_id, _, rows, bounds in _candidates(grid, k, shelf, visitors):
        results.append(
            (
                np.full(len(rows[:length]), query_id),
                ids[rows[:length]],
                bounds[:length].copy(),
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_CANDIDATE_SCHEMA
    )


def _refine_candidates(
    grid: QuantizationGrid, k: int, shelf: pa.Table, visitors: pa.Table
) -> pa.Table:
    ids = shelf["vec_id"].to_numpy()
    vectors = grid.vectors(shelf)
    results = []
    for query_id, query, rows, bounds in _candidates(grid, k, shelf, visitors):
        scores, offset = np.empty(0, vectors.dtype), 0
        while True:
            scores = np.concatenate(
                [scores, (vectors[rows[offset : 2 * offset + k]] * query).sum(axis=1)]
            )
            offset = len(scores)
            top_k = np.lexsort((ids[rows[:offset]], -scores))[:k]
            if offset == len(rows) or (-bounds[offset], ids[rows[offset]]) > (
                -scores[top_k[-1]],
                ids[rows[top_k[-1]]],
            ):
                break
        results.append((np.full(len(top_k), query_id), ids[rows[top_k]], scores[top_k]))
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _inner_product(left: str, right: str, number_type: str) -> Column:
    products = F.zip_with(
        left, right, lambda a, b: a.cast(number_type) * b.cast(number_type)
    )
    return F.aggregate(
        products, F.lit(0).cast(number_type), lambda acc, product: acc + product
    )


def _is_integral(vectors: DataFrame) -> bool:
    return isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType)


def _best(scored: DataFrame, k: int) -> DataFrame:
    return top_per_group(
        scored.select("query_id", "vec_id", "score"),
        ["query_id"],
        [F.desc("score"), "vec_id"],
        k,
    )


class ApproximationFile:
    """An index of valid vectors, stored as ``(shelf, vec_id, cells, extent, embedding)``; scans skip ``embedding``.

    Integer vectors are scored exactly as longs, and all others as doubles. The grid is fitted on at most
    ``GRID_SAMPLE_ROWS`` vectors, which affects search cost but never the results. Zero vectors are included; vectors
    whose norm could overflow a score are excluded. See :func:`validate_vectors` for null and duplicate handling.
    """

    def __init__(
        self,
        vectors: DataFrame,
        bits: int = QUANTIZATION_BITS,
        shelf_rows: int | None = None,
    ):
        if not 1 <= bits <= 8:
            raise ValueError("bits must lie between 1 and 8")
        self._number_type = "long" if _is_integral(vectors) else "double"
        with scratch_scope(vectors.sparkSession) as retain:
            valid_vectors, dimensions = self._usable(vectors)
            valid_vectors, metrics = materialize_and_measure(
                valid_vectors, rows=F.count("*")
            )
            sample = to_matrix(
                sample_vectors(valid_vectors, GRID_SAMPLE_ROWS)["embedding"], dimensions
            )
            self.grid = grid = QuantizationGrid.fit(sample, bits, _is_integral(vectors))
            self._shelf_rows = shelf_rows or rows_per_shard(dimensions)
            self._shelves = max(1, math.ceil(metrics["rows"] / self._shelf_rows))

            @F.arrow_udf("struct<cells: binary, extent: double>")
            def quantize(embeddings: pa.Array) -> pa.Array:
                matrix = to_matrix(embeddings, dimensions)
                columns = [
                    pack_rows(grid.encode(matrix)),
                    pa.array(np.abs(matrix).max(axis=1)),
                ]
                return pa.StructArray.from_arrays(columns, ["cells", "extent"])

            shard_id = (
                F.pmod(F.xxhash64("vec_id"), F.lit(self._shelves))
                .cast("int")
                .alias("shelf")
            )
            quantized = valid_vectors.withColumn("coded", quantize("embedding"))
            self.table = retain(
                quantized.select(shard_id, "vec_id", "coded.*", "embedding")
            )

    def _usable(
        self, vectors: DataFrame, dimensions: int | None = None
    ) -> tuple[DataFrame, int]:
        rows, dimensions = validate_vectors(vectors, dimensions, allow_zero=True)
        return (
            rows.filter(
                _inner_product("embedding", "embedding", "double")
                < _MAX_MAGNITUDE[self._number_type]
            ),
            dimensions,
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the exact top ``k`` vectors by inner product for each query, as ``(query_id, rank, vec_id, score)``.

        Ties are broken by the smaller id. A query never matches its own id, and matches all vectors if there are fewer
        than ``k``. Invalid queries produce no rows. The result is empty if there are no queries or no vectors.
        """
        if k < 1 or (self.grid.is_integral and not _is_integral(queries)):
            raise ValueError(
                "k must be positive, and a file of integers takes only queries of integers"
            )
        with scratch_scope(queries.sparkSession) as retain:
            valid_queries = materialize(
                self._usable(queries, len(self.grid.marks))[0].toDF(
                    "query_id", "embedding"
                )
            )
            # The extra candidate is never fetched; it provides an upper bound for all unlisted vectors.
            max_candidates = CANDIDATES_PER_RESULT * k + 1
            scan_fn = partial(_list_candidates, self.grid, k, max_candidates)
            candidates = self._visit_all(
                self.table.drop("embedding"), valid_queries, scan_fn, _CANDIDATE_SCHEMA
            )
            candidates = materialize(
                top_per_group(
                    candidates,
                    ["query_id"],
                    [F.desc("bound"), "vec_id"],
                    max_candidates,
                )
            )
            top_k, unresolved_ids = self._fetch_in_order(valid_queries, candidates, k)

            if unresolved_ids is not None:
                score_field = pa.field(
                    "score", pa.int64() if self.grid.is_integral else pa.float64()
                )
                unresolved = materialize(
                    valid_queries.join(unresolved_ids, "query_id", "left_semi")
                )
                refine_fn = partial(_refine_candidates, self.grid, k)
                refined = _best(
                    self._visit_all(
                        self.table,
                        unresolved,
                        refine_fn,
                        _CANDIDATE_SCHEMA.set(2, score_field),
                    ),
                    k,
                )
                top_k = top_k.join(unresolved_ids, "query_id", "left_anti").unionByName(
                    refined
                )
            return retain(top_k.select("query_id", "rank", "vec_id", "score"))

    def _visit_all(
        self,
        shards: DataFrame,
        queries: DataFrame,
        search_fn: partial,
        schema: pa.Schema,
    ) -> DataFrame:
        replicated_queries = queries.withColumn(
            "shelf", F.explode(F.sequence(F.lit(0), F.lit(self._shelves - 1)))
        )
        return search_shards(
            shards, replicated_queries, search_fn, schema, self._shelf_rows
        )

    def _fetch_in_order(
        self, queries: DataFrame, candidates: DataFrame, k: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """Rerank candidates by exact score. Return the top ``k`` per query and any unresolved query ids (else ``None``)."""
        exact_vectors = self.table.select("vec_id", F.col("embedding").alias("vector"))
        top_k, max_rank = None, 2 * k
        while max_rank <= CANDIDATES_PER_RESULT * k:
            batch = (
                candidates.filter(F.col("rank") <= max_rank)
                .join(exact_vectors, "vec_id")
                .join(queries, "query_id")
            )
            scored = batch.withColumn(
                "score", _inner_product("embedding", "vector", self._number_type)
            )
            top_k = materialize(
                _best(scored if top_k is None else scored.unionByName(top_k, True), k)
            )

            kth_result = top_k.filter(F.col("rank") == k).select(
                "query_id", "score", F.col("vec_id").alias("kth_id")
            )
            wins_tie = (F.col("bound") == F.col("score")) & (
                F.col("vec_id") < F.col("kth_id")
            )
            unscored = candidates.filter(F.col("rank") > max_rank).join(
                kth_result, "query_id"
            )
            remaining = unscored.filter(
                (F.col("bound") > F.col("score")) | wins_tie
            ).select(*candidates.columns)
            candidates, metrics = materialize_and_measure(remaining, rows=F.count("*"))
            if not metrics["rows"]:
                return top_k, None
            max_rank *= 2
        return top_k, candidates.select("query_id")

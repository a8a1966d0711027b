"""Approximate nearest neighbour search by inner product, using an inverted file (IVF) index with binary quantization.

Each vector's residual from its list centroid is randomly rotated and quantized to sign bits. The Hamming distance to a
query code, corrected for the residual norm and for each side's alignment with its code, estimates the inner product
with a known error bound (based on Gao and Long, "RaBitQ", SIGMOD 2024). Queries are routed to the lists in two passes:

1. Score the candidates with the best estimates in the query's nearest lists. The k-th best score becomes the query's
   threshold (the ``bar`` column).
2. Probe every list whose upper bound meets the threshold, and score the vectors whose own upper bounds meet it.

The upper bound of a list is its centroid score plus a radius factor times its radius. A factor of 1 guarantees the
bound. The factor and the error bound width needed for the target recall are calibrated on the exact neighbours of a
sample of queries.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackterm.llm.clusters import MAX_CENTROIDS, k_means, nearest_centroid
from trackterm.llm.shelves import rows_per_shard, search_shards
from trackterm.llm.texts import list_array, lengths_to_offsets
from trackterm.llm.vectors import (
    validate_vectors,
    chunk_slices,
    normalise_rows,
    explode_lists,
    to_matrix,
    norms,
    pack_rows,
    paired_dot_products,
    random_isometry,
    ranks_within_groups,
    sample_vectors,
    unpack_rows,
)
from trackterm.operators.ranking import top_per_group
from trackterm.workspace import materialize, materialize_and_measure, scratch_scope

# Low-dimensional vectors are projected up to this many dimensions, as the error falls with the square root of the bits.
MIN_BITS = 256
# Target fractions of the true neighbours whose lists are probed, and whose upper bounds meet the threshold.
LIST_RECALL, CODE_RECALL = 0.95, 0.994
SAMPLE_ROWS_PER_LIST = 16
AUDIT_QUERIES = 200
# A query always probes enough of its nearest lists to cover this many vectors per result.
CANDIDATES_PER_RESULT = 200
_WIDTHS = np.linspace(0, 6, 121)
_PAIR_BATCH_SIZE = 2**20
_WORD_BATCH_SIZE = 2**15
_QUERY_BATCH_SIZE = 128
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

ScoredPairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def encode(vectors: np.ndarray, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each rotated vector's sign bits as 64-bit words, and its alignment (cosine similarity to those signs)."""
    rotated = normalise_rows(vectors).astype(np.float32) @ rotation
    alignment = np.abs(rotated).sum(axis=1) / math.sqrt(rotated.shape[1])
    return np.packbits(rotated > 0, axis=1).view(np.uint64), np.where(
        alignment > 0, alignment, 1.0
    )


def hamming_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Hamming distances between the codes in ``left`` and ``right``."""
    distances = np.zeros((len(left), len(right)), np.uint16)
    right_words = right.T.copy()
    with np.errstate():
        # With the default buffer size, NumPy copies short rows before processing them.
        np.setbufsize(16)
        for chunk in chunk_slices(len(left), 1 + _WORD_BATCH_SIZE // len(right)):
            popcounts = [
                np.bitwise_count(lhs[:, None] ^ rhs)
                for lhs, rhs in zip(left[chunk].T, right_words)
            ]
            # The popcounts of three words can be summed without overflowing a byte.
            for group in chunk_slices(len(popcounts), 3):
                distances[chunk] += reduce(np.add, popcounts[group]).astype(np.uint16)
    return distances


def cosine_upper_bound(
    hamming: np.ndarray, alignment: np.ndarray, bits: int, z_score: float
) -> np.ndarray:
    """Estimate the cosine plus ``z_score`` standard errors. ``alignment`` is the product of both codes' alignments."""
    agreement = 1 - hamming * np.float32(2 / bits)
    std_error = np.sqrt(np.maximum(1 - alignment**2, 0) / (bits - 1))
    return np.sin(
        np.clip((agreement + z_score * std_error) / alignment, -np.pi / 2, np.pi / 2)
    )


def _relax_thresholds(thresholds: np.ndarray) -> np.ndarray:
    """Lower the thresholds slightly so that rounding errors cannot exclude ties."""
    return thresholds * (1 - 1e-9 * np.sign(thresholds))


def _top(batches: Iterable[ScoredPairs], k: int) -> ScoredPairs:
    """Return the top ``k`` ``(query, vector, score)`` entries per query, breaking ties by the smaller vector id."""
    query_ids, vec_ids, scores = map(np.concatenate, zip(*batches))
    order = np.lexsort((vec_ids, -scores, query_ids))
    top_k = order[ranks_within_groups(query_ids[order]) < k]
    return query_ids[top_k], vec_ids[top_k], scores[top_k]


def _best(scored_df: DataFrame, k: int) -> DataFrame:
    return top_per_group(scored_df, ["query_id"], [F.desc("score"), "vec_id"], k)


@dataclass(frozen=True)
class _InvertedLists:
    """Inverted lists laid out contiguously at the offsets in ``bounds`` and sharded; a large list spans many shards."""

    centroids: np.ndarray
    rotation: np.ndarray
    radii: np.ndarray
    bounds: np.ndarray
    shelf_rows: int

    def reach_needed(
        self, queries: np.ndarray, thresholds: np.ndarray, k: int
    ) -> np.ndarray:
        """Return the minimum radius factor at which each query probes each list."""
        centroid_scores = normalise_rows(queries) @ self.centroids.T
        sizes = np.diff(self.bounds)
        gaps = (_relax_thresholds(thresholds) / norms(queries))[
            :, None
        ] - centroid_scores
        min_factors = np.divide(
            gaps, self.radii, out=np.where(gaps > 0, np.inf, 0), where=self.radii > 0
        )
        order = np.argsort(-centroid_scores, axis=1)
        query, rank = np.nonzero(
            sizes[order].cumsum(axis=1) - sizes[order] < CANDIDATES_PER_RESULT * k
        )
        min_factors[query, order[query, rank]] = 0
        return np.where(sizes > 0, min_factors, np.inf)

    def route(
        self, k: int, radius_factor: float, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield one row per query and probed shard, with the ``lists`` to scan there and their number of ``codes``."""
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in chunk_slices(len(batch), _QUERY_BATCH_SIZE)
        ):
            queries = to_matrix(chunk["embedding"], self.centroids.shape[1])
            query, probed = np.nonzero(
                self.reach_needed(queries, chunk["bar"].to_numpy(), k) <= radius_factor
            )
            first = self.bounds[probed] // self.shelf_rows
            last = (self.bounds[probed + 1] - 1) // self.shelf_rows
            pair = np.repeat(np.arange(len(probed)), last - first + 1)
            query = query[pair]
            probed = probed[pair]
            shard = first[pair] + ranks_within_groups(pair)
            offsets = np.clip(
                self.bounds[[probed, probed + 1]],
                shard * self.shelf_rows,
                (shard + 1) * self.shelf_rows,
            )
            starts = np.flatnonzero(
                np.diff(query, prepend=-1) | np.diff(shard, prepend=-1)
            )
            lists = list_array(probed.astype(np.int16), np.append(starts, len(probed)))
            routing_columns = [
                shard[starts],
                lists,
                np.add.reduceat(offsets[1] - offsets[0], starts),
            ]
            columns = [*chunk.take(query[starts]).columns, *routing_columns]
            yield pa.record_batch(
                columns, [*chunk.column_names, "shelf", "lists", "codes"]
            )


class _ShardSearch:
    """Search over one shard (``shelf``) for the queries routed to it (``visitors``)."""

    def __init__(self, lists: _InvertedLists, shelf: pa.Table, visitors: pa.Table):
        self.centroids = lists.centroids
        self.bits = lists.rotation.shape[1]
        shelf = shelf.sort_by([("list", "ascending"), ("vec_id", "ascending")])
        self.list_of = shelf["list"].to_numpy()
        self.ids = shelf["vec_id"].to_numpy()
        self.codes = unpack_rows(shelf["code"], np.uint64)
        self.distance = shelf["distance"].to_numpy()
        self.alignment = shelf["alignment"].to_numpy()
        self.vectors, self.queries = (
            to_matrix(rows["embedding"], len(lists.rotation))
            for rows in (shelf, visitors)
        )
        self.query_ids = visitors["query_id"].to_numpy()
        self.bars = visitors["bar"].to_numpy()
        self.query_codes, self.query_alignment = encode(self.queries, lists.rotation)
        self.lengths = norms(self.queries)
        self.wanted = explode_lists(visitors["lists"])

    def _scan(self) -> Iterator[tuple[np.ndarray, slice, np.ndarray, np.ndarray]]:
        """Yield query indices, list rows, centroid scores and row-by-query Hamming distances per list and batch."""
        query, probed = self.wanted
        order = np.argsort(probed, kind="stable")
        list_ids, group_starts = np.unique(probed[order], return_index=True)
        for list_id, query_indices in zip(
            list_ids, np.split(query[order], group_starts[1:])
        ):
            start, end = np.searchsorted(self.list_of, [list_id, list_id + 1])
            centroid_scores = self.queries @ self.centroids[list_id]
            for chunk in (
                chunk_slices(len(query_indices), 1 + _PAIR_BATCH_SIZE // (end - start))
                if start < end
                else ()
            ):
                hamming = hamming_distances(
                    self.codes[start:end], self.query_codes[query_indices[chunk]]
                )
                yield query_indices[chunk], slice(start, end), centroid_scores, hamming

    def _offset(
        self, query: np.ndarray, row: np.ndarray, hamming: np.ndarray, z_score: float
    ) -> np.ndarray:
        """Estimate how much each vector's residual adds to its centroid score."""
        cosine = cosine_upper_bound(
            hamming,
            self.query_alignment[query] * self.alignment[row],
            self.bits,
            z_score,
        )
        return self.lengths[query] * self.distance[row] * cosine

    def _exact(self, query: np.ndarray, row: np.ndarray, k: int) -> ScoredPairs:
        scores = paired_dot_products(self.queries, self.vectors, query, row)
        matches = np.flatnonzero(scores >= self.bars[query])
        matches = matches[self.query_ids[query[matches]] != self.ids[row[matches]]]
        return _top(
            [(self.query_ids[query[matches]], self.ids[row[matches]], scores[matches])],
            k,
        )

    def most_promising(self, k: int) -> Iterator[ScoredPairs]:
        candidates = []
        for query_indices, rows, centroid_scores, hamming in self._scan():
            closest = np.argsort(hamming.T, axis=1, kind="stable")[:, : k + 1]
            query = np.repeat(query_indices, closest.shape[1])
            row = rows.start + closest.ravel()
            residual_scores = self._offset(
                query, row, np.take_along_axis(hamming.T, closest, axis=1).ravel(), 0
            )
            candidates.append((query, row, centroid_scores[query] + residual_scores))
        if candidates:
            query, row, estimate = map(np.concatenate, zip(*candidates))
            order = np.argsort(-estimate)
            order = order[np.argsort(query[order] * len(order) + np.arange(len(order)))]
            best = order[ranks_within_groups(query[order]) < 2 * k]
            yield self._exact(query[best], row[best], k)

    def within_bounds(self, k: int, confidence: float) -> Iterator[ScoredPairs]:
        thresholds = _relax_thresholds(self.bars)
        # Bound the cosine per Hamming distance at the best-case alignment, to prefilter codes by integer comparison.
        extremes = [
            [agg(self.query_alignment) * agg(self.alignment)]
            for agg in (np.min, np.max)
        ]
        max_cos = cosine_upper_bound(
            np.arange(self.bits + 1), np.array(extremes), self.bits, confidence
        ).max(axis=0)
        for query_indices, rows, centroid_scores, hamming in self._scan():
            gaps = (
                thresholds[query_indices] - centroid_scores[query_indices]
            ) / self.lengths[query_indices]
            hamming_limits = np.searchsorted(
                -max_cos.clip(0) * self.distance[rows].max(), -gaps, side="right"
            )
            flat_indices = np.flatnonzero(hamming < hamming_limits.astype(np.uint16))
            row_offset = flat_indices // len(query_indices)
            query = query_indices[flat_indices - row_offset * len(query_indices)]
            row = rows.start + row_offset
            upper_bounds = centroid_scores[query] + self._offset(
                query, row, hamming.take(flat_indices), confidence
            )
            candidates = np.flatnonzero(upper_bounds >= thresholds[query])
            yield self._exact(query[candidates], row[candidates], k)


def _search_shard(
    lists: _InvertedLists,
    k: int,
    confidence: float | None,
    shelf: pa.Table,
    visitors: pa.Table,
) -> pa.Table:
    search = _ShardSearch(lists, shelf, visitors)
    results = list(
        search.most_promising(k)
        if confidence is None
        else search.within_bounds(k, confidence)
    )
    return (
        pa.table(list(_top(results, k)), schema=_RESULT_SCHEMA)
        if results
        else _RESULT_SCHEMA.empty_table()
    )


class RecallAudit(NamedTuple):
    """The recall of a search and the fraction of codes it scans; each is None if there is nothing to measure."""

    recall: float | None
    scanned: float | None


class CodeIndex:
    """An index of all valid vectors, stored as ``(shelf, list, vec_id, embedding, code, distance, alignment)``.

    For ``n`` vectors there are ``2 * sqrt(n)`` lists, capped at ``MAX_CENTROIDS``, with centroids fitted on
    ``SAMPLE_ROWS_PER_LIST`` vectors each. See :func:`validate_vectors` for null, zero, non-finite and duplicate rows.
    """

    def __init__(
        self, vectors: DataFrame, seed: int = 0, shelf_rows: int | None = None
    ):
        with scratch_scope(vectors.sparkSession) as keep:
            vectors_df, dimensions = validate_vectors(vectors)
            vectors_df, metrics = materialize_and_measure(
                vectors_df.dropna(), rows=F.count("*")
            )
            self.size: int = metrics["rows"]
            num_lists = min(2 * math.isqrt(self.size), MAX_CENTROIDS)
            sample = to_matrix(
                sample_vectors(vectors_df, num_lists * SAMPLE_ROWS_PER_LIST)[
                    "embedding"
                ],
                dimensions,
            )
            centroids = (
                k_means(sample, num_lists, seed)
                if num_lists
                else np.zeros((1, dimensions))
            )
            bits = max(MIN_BITS, 64 * math.ceil(dimensions / 64))
            rotation = random_isometry(dimensions, bits, seed).astype(np.float32)

            @F.arrow_udf(
                "struct<list: int, code: binary, distance: double, alignment: float>"
            )
            def quantize(embeddings: pa.Array) -> pa.Array:
                points = to_matrix(embeddings, dimensions)
                nearest = nearest_centroid(points, centroids)
                residuals = points - centroids[nearest]
                codes, alignment = encode(residuals, rotation)
                columns = [nearest, pack_rows(codes), norms(residuals), alignment]
                return pa.StructArray.from_arrays(
                    columns, ["list", "code", "distance", "alignment"]
                )

            encoded_df = keep(
                vectors_df.withColumn("coded", quantize("embedding")).select(
                    "vec_id", "embedding", "coded.*"
                )
            )

        sizes = np.zeros(len(centroids), np.int64)
        radii = np.zeros(len(centroids))
        for list_id, size, radius in (
            encoded_df.groupBy("list").agg(F.count("*"), F.max("distance")).collect()
        ):
            sizes[list_id], radii[list_id] = size, radius
        self._lists = _InvertedLists(
            centroids,
            rotation,
            radii,
            lengths_to_offsets(sizes),
            shelf_rows or rows_per_shard(dimensions),
        )
        offsets = F.from_json(F.lit(str(self._lists.bounds.tolist())), "array<long>")
        start = F.get(offsets, F.col("list"))
        end = F.get(offsets, F.col("list") + 1)
        position = start + F.pmod(F.xxhash64("vec_id"), end - start)
        self.table = encoded_df.withColumn(
            "shelf", F.floor(position / self._lists.shelf_rows)
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        confidence: float | None = None,
        list_recall: float = LIST_RECALL,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` vectors by inner product as ``(query_id, rank, vec_id, score)``.

        Scores are exact, in double precision, and ties are broken by the smaller id. A query never matches its own id,
        matches all vectors if there are fewer than ``k``, and has no results if it is invalid or its dimension differs
        from that of the index. The result is empty if there are no queries or no vectors.

        ``confidence`` overrides the calibrated width of the error bounds, in standard deviations.
        """
        with scratch_scope(queries.sparkSession) as keep:
            return keep(
                self._search(self._usable(queries), k, confidence, list_recall)[0]
            )

    def audit(
        self,
        queries: DataFrame,
        k: int,
        confidence: float | None = None,
        list_recall: float = LIST_RECALL,
    ) -> RecallAudit:
        """Run a search and compare it with brute force on a fresh sample of ``AUDIT_QUERIES`` queries."""
        with scratch_scope(queries.sparkSession):
            valid_df = self._usable(queries)
            results_df, routed_df = self._search(valid_df, k, confidence, list_recall)
            sample = (
                valid_df.orderBy(F.desc(F.xxhash64("query_id")))
                .limit(AUDIT_QUERIES)
                .toArrow()
            )
            comparison_df = (
                self._brute_force(sample, k)
                .select("query_id", "vec_id")
                .join(results_df, ["query_id", "vec_id"], "left")
            )
            recall = comparison_df.agg(
                F.try_divide(F.count("rank"), F.count("*"))
            ).first()[0]
            return RecallAudit(
                recall,
                routed_df.agg(
                    F.try_divide(F.sum("codes"), F.lit(valid_df.count() * self.size))
                ).first()[0],
            )

    def _usable(self, queries: DataFrame) -> DataFrame:
        validated_df, _ = validate_vectors(queries, self._lists.centroids.shape[1])
        return materialize(validated_df.dropna().toDF("query_id", "embedding"))

    def _search(
        self, valid_df: DataFrame, k: int, confidence: float | None, list_recall: float
    ) -> tuple[DataFrame, DataFrame]:
        """Return the search results and the routed queries of the second pass."""
        if k < 1 or not 0 <= list_recall <= 1:
            raise ValueError("k must be positive, and list_recall must lie in [0, 1]")
        lists = self._lists

        def route_queries(queries: DataFrame, radius_factor: float) -> DataFrame:
            schema = (
                f"{queries.schema.toDDL()}, shelf long, lists array<short>, codes long"
            )
            return queries.mapInArrow(
                lambda batches: lists.route(k, radius_factor, batches), schema
            )

        def run_search(routed_df: DataFrame, z_score: float | None) -> DataFrame:
            search = partial(_search_shard, lists, k, z_score)
            return search_shards(
                self.table, routed_df, search, _RESULT_SCHEMA, lists.shelf_rows
            )

        nearest_df = route_queries(
            valid_df.withColumn("bar", F.lit(math.inf)), 0.0
        ).withColumn("bar", F.lit(-math.inf))
        first_pass_df = materialize(_best(run_search(nearest_df, None), k))
        thresholds_df = first_pass_df.filter(F.col("rank") == k).select(
            "query_id", F.col("score").alias("bar")
        )
        with_thresholds_df = materialize(
            valid_df.join(thresholds_df, "query_id", "left").fillna(-math.inf, ["bar"])
        )
        radius_factor, width = self._calibrate(with_thresholds_df, k, list_recall)
        routed_df = route_queries(
            with_thresholds_df, radius_factor if list_recall < 1 else 1.0
        )
        scored_df = run_search(
            routed_df, width if confidence is None else confidence
        ).unionByName(first_pass_df.drop("rank"))
        top_k_df = _best(
            scored_df.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")),
            k,
        )
        return top_k_df.select("query_id", "rank", "vec_id", "score"), routed_df

    def _calibrate(
        self, with_thresholds_df: DataFrame, k: int, list_recall: float
    ) -> tuple[float, float]:
        """Return the smallest radius factor and error bound width that meet the recall targets on sampled queries."""
        lists = self._lists
        sample = (
            with_thresholds_df.orderBy(F.xxhash64("query_id"))
            .limit(AUDIT_QUERIES)
            .toArrow()
            .sort_by("query_id")
        )
        ground_truth = self._brute_force(sample, k).toArrow()
        if not len(ground_truth):
            return 1.0, _WIDTHS[-1]
        queries = to_matrix(sample["embedding"], lists.centroids.shape[1])
        thresholds = sample["bar"].to_numpy()
        query = np.searchsorted(sample["query_id"], ground_truth["query_id"])
        list_ids = ground_truth["list"].to_numpy()
        radius_factor = np.quantile(
            lists.reach_needed(queries, thresholds, k)[query, list_ids].clip(0, 1),
            list_recall,
            method="higher",
        )

        codes, alignment = encode(queries[query], lists.rotation)
        hamming = np.bitwise_count(
            codes ^ unpack_rows(ground_truth["code"], np.uint64)
        ).sum(axis=1)
        cosines = cosine_upper_bound(
            hamming,
            alignment * ground_truth["alignment"],
            lists.rotation.shape[1],
            _WIDTHS[:, None],
        )
        centroid_scores = paired_dot_products(queries, lists.centroids, query, list_ids)
        upper_bounds = (
            centroid_scores + norms(queries)[query] * ground_truth["distance"] * cosines
        )
        recall_by_width = (upper_bounds >= _relax_thresholds(thresholds)[query]).mean(
            axis=1
        )
        return float(radius_factor), float(
            _WIDTHS.take(np.searchsorted(recall_by_width, CODE_RECALL), mode="clip")
        )

    def _brute_force(self, sample: pa.Table, k: int) -> DataFrame:
        """Return the exact nearest neighbours of a small query sample, with their lists and codes."""
        query_ids = sample["query_id"].to_numpy()
        queries = to_matrix(sample["embedding"], self._lists.centroids.shape[1])

        def score_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                batch = batch.sort_by("vec_id")
                scores = queries @ to_matrix(batch["embedding"], queries.shape[1]).T
                kth = -min(k + 1, len(batch))
                query, row = np.nonzero(
                    scores >= np.partition(scores, kth, axis=1)[:, [kth]]
                )
                query, row, score = _top([(query, row, scores[query, row])], k + 1)
                neighbours = batch.drop_columns("embedding").take(row)
                yield pa.record_batch(
                    [query_ids[query], score, *neighbours.columns], schema.names
                )

        schema = StructType.fromDDL(
            f"query_id long, score double, {self.table.drop('embedding').schema.toDDL()}"
        )
        scored_df = self.table.mapInArrow(score_all, schema)
        return _best(scored_df.filter(F.col("query_id") != F.col("vec_id")), k)

"""Near-duplicate vector detection using a proximity graph built and searched on overlapping cluster shards.

1. Identical vectors are deduplicated into one node, and each node is assigned to a cluster in each of a few independent
   clusterings (the ``homes`` column).
2. A graph is built for each shard with robust pruning. Each node's adjacency lists are then merged across shards.
3. Starting from the medoid, each node searches its assigned clusters and any whose boundaries lie within a margin of
   it. The margin is calibrated so that nearly all pairs at the threshold co-occur in some shard. Searches expand all
   nodes in range, and each candidate is verified in double precision. A link is counted only in the first cluster where
   its nodes co-occur. Shards return counts and a spanning forest, so a large group of near-duplicates is never
   materialized as pairs.
4. An audit compares the links of sampled nodes with brute force. As links may be too rare to appear in a sample, it
   also injects synthetic probes: zero-weight nodes whose similarity to a real node is exactly the threshold. Until the
   audit confirms the target recall, the same graph is searched with a wider margin and beam, and finally exhaustively.

A cluster too large for one shard is hash-partitioned, and queries routed to it search every partition.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackterm.llm.clusters import MAX_CENTROIDS, ProductClusters
from trackterm.llm.proximity_graph import (
    BATCH_SIZE,
    NO_NODE,
    Graph,
    Pairs,
    build_graph,
    medoid_entry_points,
    range_search,
)
from trackterm.llm.shelves import search_shards
from trackterm.llm.texts import list_array, lengths_to_offsets
from trackterm.llm.vectors import (
    validate_vectors,
    chunk_slices,
    normalise_rows,
    explode_lists,
    matrix_to_list_array,
    to_matrix,
    paired_dot_products,
    sample_vectors,
)
from trackterm.operators.graphs import connected_components
from trackterm.operators.joins import Lookup
from trackterm.workspace import (
    materialize,
    materialize_and_measure,
    release_materialized,
    scratch_scope,
    repartition_for_parallelism,
)

COSINE_THRESHOLD = 0.9
MIN_RECALL = 0.95
CLUSTER_SAMPLE_ROWS = 32_768
AUDIT_ROWS = 1_024
SYNTHETIC_PROBES = 1_024
# The audit's lower bound on recall has a confidence level of 99%.
AUDIT_Z_SCORE = 2.33
# The search also traverses nodes up to this far below the threshold.
RANGE_MARGIN = 0.05
# The fraction of the allowed recall loss that may come from pairs never routed to the same shard.
_ROUTING_SHARE = 0.2
_QUERIES_PER_SHARD_ROW = 32
_ADJACENCY_SCHEMA = "vec_id long, neighbours array<long>"
_LINKS_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "links": pa.int64(), "anchor": pa.int64()}
)


@dataclass(frozen=True)
class GraphSettings:
    """``overlap`` is the number of clusterings. If ``margin`` is None, it is calibrated to the target recall."""

    shard_rows: int = 512
    overlap: int = 2
    degree: int = 12
    beam: int = 8
    alpha: float = 1.2
    margin: float | None = None
    seed: int = 0


class RecallAudit(NamedTuple):
    """Link recall on sampled nodes, if they have any links, and a lower bound from the synthetic probes."""

    audited_recall: float | None = None
    recall_bound: float | None = None


def perturb_to_cosine(points: np.ndarray, cosine: float, seed: int) -> np.ndarray:
    """Rotate each unit vector in a random direction so its similarity to the original is just above ``cosine``."""
    cosine = min(cosine + 1e-6, 1.0)
    noise = np.random.default_rng([seed, len(points)]).standard_normal(points.shape)
    orthogonal = normalise_rows(
        noise - points * (noise * points).sum(axis=1, keepdims=True)
    )
    return cosine * points + math.sqrt(1 - cosine**2) * orthogonal


def wilson_lower_bound(rate: float, trials: int) -> float:
    """Return the lower bound of the Wilson score interval for an observed success rate."""
    z2_over_n = AUDIT_Z_SCORE**2 / trials
    return (
        rate
        + z2_over_n / 2
        - math.sqrt(z2_over_n * rate * (1 - rate) + z2_over_n**2 / 4)
    ) / (1 + z2_over_n)


def _build_shard(shard: pa.Table, dimensions: int, settings: GraphSettings) -> pa.Table:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    points = normalise_rows(to_matrix(shard["embedding"], dimensions)).astype(
        np.float32
    )
    adjacency = build_graph(
        points, settings.degree, settings.beam, settings.alpha, settings.seed
    )
    is_edge = adjacency != NO_NODE
    return pa.table(
        {
            "vec_id": ids,
            "neighbours": list_array(
                ids[adjacency[is_edge]], lengths_to_offsets(is_edge.sum(axis=1))
            ),
        }
    )


class _Nodes:
    """The member nodes of a shard, or a batch of the query nodes routed to it."""

    def __init__(self, rows: pa.Table, dimensions: int):
        self.ids = rows["vec_id"].to_numpy()
        self.copies = rows["copies"].to_numpy()
        self.exact = normalise_rows(to_matrix(rows["embedding"], dimensions))
        self.points = self.exact.astype(np.float32)
        self.homes = to_matrix(rows["homes"], len(rows["homes"][0]), np.int64)
        node, cluster = explode_lists(rows["probes"])
        self._probes = np.sort(node << 32 | cluster)
        self._neighbours = explode_lists(rows["neighbours"])

    def neighbours_among(self, ids: np.ndarray) -> Pairs:
        """Return the edges whose target is in ``ids``, which must be sorted."""
        sources, neighbour_ids = self._neighbours
        targets = np.searchsorted(ids, neighbour_ids).clip(max=len(ids) - 1)
        return (
            sources[ids[targets] == neighbour_ids],
            targets[ids[targets] == neighbour_ids],
        )

    def visit_before(
        self, cluster: int, nodes: np.ndarray, assignments: np.ndarray
    ) -> np.ndarray:
        """Return whether each node probes a cluster in its row of ``assignments`` with an id below ``cluster``."""
        probe_keys = nodes[:, None] << 32 | assignments
        is_probed = (
            self._probes.take(np.searchsorted(self._probes, probe_keys), mode="clip")
            == probe_keys
        )
        return (is_probed & (assignments < cluster)).any(axis=1)


def _link_shard(
    dimensions: int,
    threshold: float,
    beam: int | None,
    shard: pa.Table,
    visitors: pa.Table,
) -> pa.Table:
    """Return each node's link count for this shard and a connected member. Search exhaustively if ``beam`` is None."""
    members = _Nodes(shard.sort_by("vec_id"), dimensions)
    cluster = shard["cluster"][0].as_py()
    graph = Graph.undirected(*members.neighbours_among(members.ids), len(shard))
    member_links = np.zeros(len(shard), np.int64)
    roots = np.arange(len(shard))
    results = []
    for batch in chunk_slices(len(visitors), BATCH_SIZE):
        queries = _Nodes(visitors[batch], dimensions)
        if beam is None:
            query, member = np.nonzero(
                queries.points @ members.points.T >= threshold - RANGE_MARGIN
            )
        else:
            starts = medoid_entry_points(
                members.points, len(queries.ids), queries.neighbours_among(members.ids)
            )
            query, member = range_search(
                members.points,
                graph,
                queries.points,
                starts,
                beam,
                threshold - RANGE_MARGIN,
            )

        # Two nodes assigned to this cluster find each other, so count the pair only from the smaller id.
        is_canonical = ~(queries.homes == cluster).any(axis=1)[query] | (
            queries.ids[query] < members.ids[member]
        )
        query = query[is_canonical]
        member = member[is_canonical]
        already_seen = queries.visit_before(cluster, query, members.homes[member])
        already_seen |= members.visit_before(cluster, member, queries.homes[query])
        query = query[~already_seen]
        member = member[~already_seen]
        is_link = (
            paired_dot_products(queries.exact, members.exact, query, member)
            >= threshold
        )
        query, member = query[is_link], member[is_link]

        links = np.zeros(len(queries.ids), np.int64)
        anchor_ids = queries.ids.copy()
        np.add.at(links, query, members.copies[member])
        np.add.at(member_links, member, queries.copies[query])
        is_real = (queries.copies[query] > 0) & (members.copies[member] > 0)
        linked_queries, group_starts = np.unique(query[is_real], return_index=True)
        for linked_query, neighbours in zip(
            linked_queries, np.split(member[is_real], group_starts[1:])
        ):
            neighbour_roots, anchor_ids[linked_query] = (
                roots[neighbours],
                members.ids[neighbours[0]],
            )
            if neighbour_roots.min() != neighbour_roots.max():
                roots[np.isin(roots, neighbour_roots)] = neighbour_roots.min()
        results.append((queries.ids, links, anchor_ids))
    ids, links, anchor_ids = map(
        np.concatenate, zip(*results, (members.ids, member_links, members.ids[roots]))
    )
    return pa.table([ids, links, anchor_ids], schema=_LINKS_SCHEMA).filter(links > 0)


class _ShardedGraph:
    """The merged proximity graph over ``(vec_id, embedding, copies)``, reusable across searches."""

    def __init__(
        self, nodes: DataFrame, size: int, sample: np.ndarray, settings: GraphSettings
    ):
        self._sample = sample
        self._settings = settings
        dimensions = sample.shape[1]
        seeds = range(settings.seed, settings.seed + settings.overlap)
        self._clusterings = [
            ProductClusters.fit(sample, size / settings.shard_rows, seed)
            for seed in seeds
        ]

        assigned_df = materialize(self._routed(nodes, 0.0).drop("probes"))
        num_partitions = F.ceil(F.count("*") / (2 * settings.shard_rows)).alias("parts")
        clusters = assigned_df.select(F.explode("homes").alias("cluster")).groupBy(
            "cluster"
        )
        self._parts = Lookup(clusters.agg(num_partitions), ["cluster"])

        # Graph construction costs far more per byte than adaptive query execution assumes, so fix the task count.
        cores = nodes.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(
            cores,
            size * settings.overlap // (_QUERIES_PER_SHARD_ROW * settings.shard_rows),
        )
        shards = (
            self._members(assigned_df).repartition(num_tasks, "shelf").groupBy("shelf")
        )
        adjacency_df = shards.applyInArrow(
            lambda shard: _build_shard(shard, dimensions, settings), _ADJACENCY_SCHEMA
        )
        neighbours = F.array_sort(
            F.array_distinct(F.flatten(F.collect_list("neighbours")))
        ).alias("neighbours")
        self._nodes = materialize(
            assigned_df.drop("homes").join(
                adjacency_df.groupBy("vec_id").agg(neighbours), "vec_id"
            )
        )
        release_materialized(assigned_df)

    def _routed(self, nodes: DataFrame, margin: float) -> DataFrame:
        clusterings = self._clusterings
        dimensions = self._sample.shape[1]

        @F.arrow_udf("struct<homes: array<long>, probes: array<long>>")
        def route(embeddings: pa.Array) -> pa.Array:
            points = normalise_rows(to_matrix(embeddings, dimensions))
            routes = []
            for index, clustering in enumerate(clusterings):
                assignments, rows, probes = clustering.route(points, margin)
                routes.append(
                    (
                        assignments + index * MAX_CENTROIDS**2,
                        rows,
                        probes + index * MAX_CENTROIDS**2,
                    )
                )
            assignments, rows, probes = map(np.concatenate, zip(*routes))
            probes = list_array(
                probes[np.argsort(rows, kind="stable")],
                lengths_to_offsets(np.bincount(rows)),
            )
            assignments = matrix_to_list_array(assignments.reshape(-1, len(points)).T)
            return pa.StructArray.from_arrays(
                [assignments, probes], ["homes", "probes"]
            )

        return nodes.withColumn("route", route("embedding")).select(
            *nodes.columns, "route.*"
        )

    def _members(self, nodes: DataFrame) -> DataFrame:
        members_df = self._parts.join(nodes.withColumn("cluster", F.explode("homes")))
        return members_df.withColumn(
            "shelf",
            F.shiftleft("cluster", 32) + F.pmod(F.xxhash64("vec_id"), F.col("parts")),
        )

    def margin_for(self, threshold: float, target_recall: float) -> float:
        """Estimate from perturbed samples the margin that co-locates ``target_recall`` of pairs at the threshold."""
        points = np.resize(self._sample, (2 * SYNTHETIC_PROBES, self._sample.shape[1]))
        perturbed = perturb_to_cosine(points, threshold, self._settings.seed)
        min_margins = np.min(
            [
                clustering.margin_to_meet(points, perturbed)
                for clustering in self._clusterings
            ],
            axis=0,
        )
        return float(np.quantile(min_margins, target_recall))

    def links(self, threshold: float, margin: float, beam: int | None) -> DataFrame:
        """Return ``(vec_id, links, anchor)`` per node and search: links weighted by copies, and a connected node."""
        with scratch_scope(self._nodes.sparkSession) as keep:
            nodes = materialize(
                self._routed(repartition_for_parallelism(self._nodes, "vec_id"), margin)
            )
            queries_df = self._parts.join(
                nodes.withColumn("cluster", F.explode("probes"))
            )
            first_shard = F.shiftleft("cluster", 32)
            queries_df = queries_df.withColumn(
                "shelf",
                F.explode(F.sequence(first_shard, first_shard + F.col("parts") - 1)),
            )
            queries_df = queries_df.withColumn("query_id", F.col("vec_id"))
            search = partial(_link_shard, self._sample.shape[1], threshold, beam)
            queries_per_group = _QUERIES_PER_SHARD_ROW * self._settings.shard_rows
            return keep(
                search_shards(
                    self._members(nodes),
                    queries_df,
                    search,
                    _LINKS_SCHEMA,
                    queries_per_group,
                )
            )


def _count_exact_links(
    nodes: DataFrame, probe_ids: np.ndarray, probes: np.ndarray, threshold: float
) -> DataFrame:
    """Compute ``(vec_id, true_links)`` by brute force for a small set of probes, omitting those without links."""

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = np.zeros(len(probe_ids), np.int64)
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in chunk_slices(len(batch), BATCH_SIZE)
        ):
            probe, row = np.nonzero(
                probes
                @ normalise_rows(to_matrix(chunk["embedding"], probes.shape[1])).T
                >= threshold
            )
            not_self = probe_ids[probe] != chunk["vec_id"].to_numpy()[row]
            np.add.at(links, probe[not_self], chunk["copies"].to_numpy()[row[not_self]])
        yield pa.record_batch({"vec_id": probe_ids, "links": links}).filter(links > 0)

    counts = nodes.mapInArrow(count_links, "vec_id long, links long").groupBy("vec_id")
    return materialize(counts.agg(F.sum("links").alias("true_links")))


def _audit_recall(
    ground_truth_df: DataFrame, synthetic_df: DataFrame, links_df: DataFrame
) -> RecallAudit:
    counts_df = (
        links_df.join(ground_truth_df, "vec_id", "left_semi")
        .groupBy("vec_id")
        .agg(F.sum("links").alias("links"))
    )
    probes_df = ground_truth_df.join(counts_df, "vec_id", "left").join(
        synthetic_df.select("vec_id", "copies"), "vec_id", "left"
    )
    recall = F.coalesce("links", F.lit(0)) / F.col("true_links")
    is_real = F.col("copies").isNull()
    sample_recall, synthetic_recall, trials = probes_df.agg(
        F.avg(F.when(is_real, recall)),
        F.avg(F.when(~is_real, recall)),
        F.count_if(~is_real),
    ).first()
    return RecallAudit(
        sample_recall,
        wilson_lower_bound(min(synthetic_recall, 1.0), trials) if trials else 0.0,
    )


def _find_links_with_audit(
    nodes: DataFrame,
    size: int,
    dimensions: int,
    threshold: float,
    settings: GraphSettings,
    min_recall: float,
) -> tuple[DataFrame, RecallAudit]:
    sample_table = sample_vectors(nodes, CLUSTER_SAMPLE_ROWS)
    sample = normalise_rows(to_matrix(sample_table["embedding"], dimensions))
    synthetic = normalise_rows(
        perturb_to_cosine(
            np.resize(sample, (SYNTHETIC_PROBES, dimensions)), threshold, settings.seed
        )
    )
    synthetic_ids = np.random.default_rng(settings.seed).integers(
        -(2**63), 2**63, SYNTHETIC_PROBES
    )
    synthetic_df = nodes.sparkSession.createDataFrame(
        pa.table(
            {"vec_id": synthetic_ids, "embedding": matrix_to_list_array(synthetic)}
        )
    )
    synthetic_df = synthetic_df.select(
        "vec_id", F.col("embedding").cast("array<float>"), F.lit(0).alias("copies")
    )
    synthetic_df = materialize(
        synthetic_df.join(nodes.select("vec_id"), "vec_id", "left_anti")
    )
    probe_ids = np.concatenate(
        [sample_table["vec_id"].to_numpy()[:AUDIT_ROWS], synthetic_ids]
    )
    ground_truth_df = _count_exact_links(
        nodes, probe_ids, np.vstack([sample[:AUDIT_ROWS], synthetic]), threshold
    )

    graph = _ShardedGraph(
        nodes.unionByName(synthetic_df), size + SYNTHETIC_PROBES, sample, settings
    )
    calibrated_margin = graph.margin_for(
        threshold, 1 - _ROUTING_SHARE * (1 - min_recall)
    )
    margin = calibrated_margin if settings.margin is None else settings.margin
    beam = settings.beam
    while (
        beam < settings.shard_rows / 4
        and wilson_lower_bound(1.0, SYNTHETIC_PROBES) >= min_recall
    ):
        links_df = graph.links(threshold, margin, beam)
        audit = _audit_recall(ground_truth_df, synthetic_df, links_df)
        if all(metric is None or metric >= min_recall for metric in audit):
            return links_df, audit
        release_materialized(links_df)
        margin = max(1.5 * margin, calibrated_margin)
        beam = 2 * beam
    # Every near-duplicate lies within this distance, so the boundaries of its assigned cluster do too.
    links_df = graph.links(threshold, math.sqrt(2 - 2 * threshold) + 1e-6, None)
    return links_df, RecallAudit(
        _audit_recall(ground_truth_df, synthetic_df, links_df).audited_recall, 1.0
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    settings: GraphSettings = GraphSettings(),
    min_recall: float = MIN_RECALL,
) -> DataFrame:
    """Return one row per id with ``vec_id, n_links, component_id, kept, audited_recall, recall_bound``.

    ``n_links`` counts the other vectors found with cosine similarity of at least ``threshold``, with no false
    positives. ``component_id`` is the smallest id in the connected component, and that vector is marked ``kept``.
    Clusters are fitted on at most ``CLUSTER_SAMPLE_ROWS`` nodes, but every node is indexed and searched.

    ``audited_recall`` is the link recall on ``AUDIT_ROWS`` sampled vectors, or null if they have no links.
    ``recall_bound`` is a lower confidence bound on recall for the hardest links, those at the threshold. Both are at
    least ``min_recall``; setting it to 1 skips straight to the exhaustive search.

    Invalid vectors (see :func:`validate_vectors`) have no links and are kept. If there are no valid vectors, both
    recall metrics are null. Empty input returns no rows.
    """
    if not (0 < threshold <= 1 and 0 <= min_recall <= 1):
        raise ValueError("threshold must lie in (0, 1] and min_recall in [0, 1]")
    with scratch_scope(vectors.sparkSession) as keep:
        vectors_df, dimensions = validate_vectors(vectors)
        hashes = F.xxhash64("embedding").alias("first"), F.xxhash64(
            F.lit(1), "embedding"
        ).alias("second")
        vectors_df = materialize(
            vectors_df.withColumn(
                "fingerprint", F.when(F.col("embedding").isNotNull(), F.struct(*hashes))
            )
        )
        nodes = (
            vectors_df.dropna()
            .groupBy("fingerprint")
            .agg(
                F.min("vec_id").alias("vec_id"),
                F.first("embedding").alias("embedding"),
                F.count("*").alias("copies"),
            )
        )
        nodes, metrics = materialize_and_measure(nodes, size=F.count("*"))

        links_df, audit = (
            nodes.sparkSession.createDataFrame(_LINKS_SCHEMA.empty_table()),
            RecallAudit(),
        )
        if size := metrics["size"]:
            links_df, audit = _find_links_with_audit(
                nodes.drop("fingerprint"),
                size,
                dimensions,
                threshold,
                settings,
                min_recall,
            )

        edges_df = links_df.select(
            F.col("vec_id").alias("a"), F.col("anchor").alias("b")
        ).filter("a != b")
        components_df = nodes.join(
            links_df.groupBy("vec_id").agg(F.sum("links").alias("links")),
            "vec_id",
            "left",
        )
        components_df = components_df.join(
            connected_components(edges_df).toDF("vec_id", "component"), "vec_id", "left"
        )
        components_df = components_df.select(
            "fingerprint",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
        members_df = vectors_df.select("vec_id", "fingerprint").join(
            materialize(components_df), "fingerprint", "left"
        )
        component_id = F.coalesce("component_id", "vec_id")
        return keep(
            members_df.select(
                "vec_id",
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                component_id.alias("component_id"),
                (component_id == F.col("vec_id")).alias("kept"),
                *(
                    F.lit(metric).cast("double").alias(name)
                    for name, metric in audit._asdict().items()
                ),
            )
        )

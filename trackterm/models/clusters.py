"""Unsupervised clustering of documents by the cosine similarity of their term vectors."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackterm.models.vectors import (
    MIN_DOC_FREQUENCY,
    mllib_vectors,
    model_vectors,
    l2_normalise,
    unit_vectors,
)
from trackterm.operators.joins import lookup_join
from trackterm.workspace import (
    materialize,
    materialize_and_measure,
    repartition_for_parallelism,
)

CLUSTERS = 20
ITERATIONS = 10
STARTS = 2


def _assign_clusters(
    vectors: DataFrame, dimensions: int, k: int, iterations: int, seed: int
) -> DataFrame:
    norm = F.sqrt(F.aggregate("values", F.lit(0.0), lambda acc, x: acc + x * x))
    vectors, metrics = materialize_and_measure(
        vectors.filter(norm > 0), stories=F.count("*")
    )
    if metrics["stories"] == 0:
        return vectors.select("doc_id", F.lit(0).alias("cluster"))
    # MLlib normalises every point to unit length, so the weight restores its norm after rare terms were dropped.
    weight = (F.count("*") * norm).alias("weight")
    deduplicated = vectors.groupBy("indices", "values").agg(
        F.min("doc_id").alias("doc_id"), weight
    )
    points = repartition_for_parallelism(
        mllib_vectors(deduplicated, dimensions), "doc_id"
    )
    k_means = KMeans(
        k=k,
        maxIter=iterations,
        distanceMeasure="cosine",
        weightCol="weight",
        predictionCol="cluster",
    )
    candidates = (
        k_means.setSeed(seed + restart).fit(points) for restart in range(STARTS)
    )
    model = min(candidates, key=lambda candidate: candidate.summary.trainingCost)
    return materialize(
        model.transform(mllib_vectors(vectors, dimensions)).select("doc_id", "cluster")
    )


def cluster_documents(
    doc_terms: DataFrame,
    k: int = CLUSTERS,
    iterations: int = ITERATIONS,
    seed: int = 0,
    min_stories: int = MIN_DOC_FREQUENCY,
) -> DataFrame:
    """Run spherical k-means and return ``(doc_id, cluster, similarity)`` for each document with a positive weight.

    ``similarity`` is the cosine similarity between a document and its cluster centroid. Duplicate vectors are fitted as
    one weighted point, so they cannot be picked as several initial centroids. The best of ``STARTS`` runs is kept. Only
    terms in at least ``min_stories`` documents affect the clustering; a document with none is assigned to cluster 0.
    """
    postings = materialize(unit_vectors(doc_terms))
    assignments = _assign_clusters(
        *model_vectors(postings, k, min_stories), k, iterations, seed
    )
    clustered_postings = postings.join(assignments, "doc_id", "left").fillna(
        0, ["cluster"]
    )

    weight_sums = clustered_postings.groupBy("cluster", "term_id").agg(
        F.sum("weight").alias("weight")
    )
    centroids = l2_normalise(weight_sums, "cluster").withColumnRenamed(
        "weight", "centre"
    )
    cosine = F.least(F.sum(F.col("weight") * F.col("centre")), F.lit(1.0))
    with_centroids = lookup_join(clustered_postings, centroids, ["cluster", "term_id"])
    return with_centroids.groupBy("doc_id", "cluster").agg(cosine.alias("similarity"))

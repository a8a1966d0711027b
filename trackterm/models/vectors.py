"""Build document vectors, either as one row per term weight or as one sparse vector per document."""

from __future__ import annotations

import math

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackterm.operators.joins import lookup_join
from trackterm.workspace import materialize, materialize_and_measure

# Size limit for a model with a dense column of doubles per topic or cluster, as it is broadcast to every executor.
MAX_MODEL_BYTES = 256 * 2**20
MIN_DOC_FREQUENCY = 2
_SPARSE_VECTOR_TYPE = 0
_VOCABULARY_PARTITIONS = 256


def l2_normalise(weights: DataFrame, key: str) -> DataFrame:
    """Divide the ``weight`` column by its L2 norm within each ``key`` group."""
    norms = weights.groupBy(key).agg(
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length")
    )
    return (
        weights.join(norms, key)
        .withColumn("weight", F.col("weight") / F.col("length"))
        .drop("length")
    )


def unit_vectors(doc_terms: DataFrame) -> DataFrame:
    """Return ``(doc_id, term_id, weight)`` with each term's largest positive weight, L2-normalised per document."""
    weight = F.col("weight")
    doc_window = Window.partitionBy("doc_id")
    positive = doc_terms.filter((weight > 0) & (weight < math.inf))
    max_weights = positive.groupBy("doc_id", "term_id").agg(
        F.max(weight).alias("weight")
    )
    # Scale by the document's largest weight first, so the squares can neither overflow nor all underflow to zero.
    scaled = max_weights.withColumn("weight", weight / F.max(weight).over(doc_window))
    return scaled.withColumn(
        "weight", weight / F.sqrt(F.sum(weight * weight).over(doc_window))
    )


def term_index(postings: DataFrame) -> tuple[DataFrame, int]:
    """Return ``(term_id, index)`` numbered consecutively from 0, and the term count. No task processes all terms."""
    bucket = F.pmod(F.xxhash64("term_id"), F.lit(_VOCABULARY_PARTITIONS))
    terms = postings.select("term_id").distinct().withColumn("part", bucket)
    terms = terms.withColumn(
        "place", F.row_number().over(Window.partitionBy("part").orderBy("term_id")) - 1
    )
    terms, metrics = materialize_and_measure(terms, terms=F.count("*"))
    bucket_offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    with_offsets = terms.join(
        F.broadcast(terms.groupBy("part").count().withColumn("before", bucket_offset)),
        "part",
    )
    index = (F.col("before") + F.col("place")).cast("int").alias("index")
    return with_offsets.select("term_id", index), metrics["terms"]


def sparse_vectors(postings: DataFrame) -> tuple[DataFrame, int]:
    """Return a ``(doc_id, indices, values)`` vector per document, and the number of dimensions (one per term)."""
    index, dimensions = term_index(postings)
    entries = F.sort_array(F.collect_list(F.struct("index", "weight")))
    vectors = lookup_join(postings, index, ["term_id"]).groupBy("doc_id")
    return vectors.agg(
        entries["index"].alias("indices"), entries["weight"].alias("values")
    ), max(dimensions, 1)


def model_vectors(
    postings: DataFrame, num_columns: int, min_stories: int = MIN_DOC_FREQUENCY
) -> tuple[DataFrame, int]:
    """Return :func:`sparse_vectors` restricted to terms that occur in at least ``min_stories`` documents.

    A term unique to one document cannot relate it to any other, so rare terms count towards document norms but never
    enlarge a model. Documents with no remaining terms are dropped. Raises ``ValueError`` if a model with
    ``num_columns`` columns would exceed ``MAX_MODEL_BYTES``.
    """
    vocabulary = (
        postings.groupBy("term_id")
        .count()
        .filter(F.col("count") >= min_stories)
        .select("term_id")
    )
    vectors, dimensions = sparse_vectors(lookup_join(postings, vocabulary, ["term_id"]))
    if 8 * dimensions * num_columns > MAX_MODEL_BYTES:
        raise ValueError(
            f"a model of {dimensions} terms by {num_columns} columns is too large to share; raise min_stories"
        )
    return vectors, dimensions


def mllib_vectors(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Convert the ``indices`` and ``values`` columns into an MLlib ``features`` column.

    The vectors are written in MLlib's storage layout and read back as ``VectorUDT``, which needs no Python worker.
    """
    vector_type = F.lit(_SPARSE_VECTOR_TYPE).cast("tinyint").alias("type")
    size = F.lit(dimensions).alias("size")
    passthrough = vectors.drop("indices", "values")
    encoded = vectors.select(
        *passthrough.columns,
        F.struct(vector_type, size, "indices", "values").alias("features"),
    )
    return materialize(
        encoded,
        read_as=StructType(passthrough.schema.fields.copy()).add(
            "features", VectorUDT()
        ),
    )

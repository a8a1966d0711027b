"""Predefined training-data queries over a data directory. Each query takes ``(spark, data_dir)``."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackterm.llm import quality, toxicity
from trackterm.llm.approximation_files import ApproximationFile
from trackterm.llm.binary_codes import CodeIndex
from trackterm.llm.embedding_dedup import find_near_duplicate_vectors
from trackterm.llm.labels import is_held_out
from trackterm.llm.licenses import scan_licenses
from trackterm.llm.manifest import Manifest, compute_leaf_hashes
from trackterm.llm.mixing import sample_mixture
from trackterm.llm.ngram_join import JaccardJoin
from trackterm.llm.packing import pack_documents
from trackterm.llm.token_files import read_token_files, write_token_files
from trackterm.llm.vectors import is_finite
from trackterm.llm.whitening import fit_whitening
from trackterm.sources.tables import table_path
from trackterm.workspace import new_scratch_path, materialize, scratch_scope

NEIGHBOURS = 20
QUERY_STRIDE = 20
SEARCH_FIXED_POINT_SCALE = 64
WHITENING_STEPS, WHITENING_OFFSET = 1024, 100_000


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "embeddings"))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels")).filter(~is_held_out())


def _to_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        *scores.columns[2:],
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and contributing terms. Training excludes the held-out fold."""
    docs = documents(spark, data_dir)
    lexicon = toxicity.learn_lexicon(docs, read_training_labels(spark, data_dir))
    return _to_predictions(toxicity.score_toxicity(docs, lexicon), toxicity.THRESHOLD)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. Training excludes the held-out fold."""
    docs = documents(spark, data_dir)
    model = quality.train_quality_model(docs, read_training_labels(spark, data_dir))
    return _to_predictions(
        quality.score_quality(docs, model), quality.QUALITY_THRESHOLD
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the licence notices in each document."""
    return scan_licenses(documents(spark, data_dir))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group."""
    return JaccardJoin(documents(spark, data_dir)).groups()


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each vector to a near-duplicate group."""
    return find_near_duplicate_vectors(read_embeddings(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbours of every twentieth vector among all other vectors."""
    vectors = read_embeddings(spark, data_dir)
    return CodeIndex(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), NEIGHBOURS
    )


def _to_fixed_point(vectors: DataFrame, scale: int, offset: int = 0) -> DataFrame:
    """Quantise components to integer units of ``1 / scale``, or null if non-finite or too large for a long."""

    def quantise(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**62, F.floor(scaled) + offset)

    return vectors.select(
        "vec_id", F.transform("embedding", quantise).alias("embedding")
    )


def exact_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact nearest neighbours of every twentieth vector by fixed-point inner product."""
    vectors = _to_fixed_point(
        read_embeddings(spark, data_dir), SEARCH_FIXED_POINT_SCALE
    )
    return ApproximationFile(vectors).search(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), NEIGHBOURS
    )


def _scaled_deviation(vectors: DataFrame, num_rows: int) -> Column:
    """Return each vector's exact squared distance from the mean times ``num_rows ** 2``, or null on long overflow."""
    sums = (
        vectors.select(F.posexplode("embedding"))
        .groupBy("pos")
        .agg(F.try_sum("col"))
        .toArrow()
        .sort_by("pos")
    )
    totals = F.lit(sums[1].to_pylist()).cast("array<long>")
    diffs = F.zip_with(
        "embedding",
        totals,
        lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(num_rows)), total),
    )
    return F.aggregate(
        diffs,
        F.lit(0).cast("long"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten the fixed-point vectors and return one row per vector component, with fit diagnostics."""
    with scratch_scope(spark) as keep:
        vectors = _to_fixed_point(
            read_embeddings(spark, data_dir), WHITENING_STEPS, WHITENING_OFFSET
        )
        vectors = materialize(vectors.filter(is_finite()))
        model = fit_whitening(vectors)
        whitened = model.apply(vectors)
        whitened = keep(
            whitened.select(
                "vec_id",
                _scaled_deviation(whitened, model.rows).alias("deviation"),
                "whitened",
            )
        )
        identity_error = model.identity_error(vectors)
    explained_variance_ratio = F.lit(
        (model.variances / model.total_variance).tolist()
    ).cast("array<double>")
    return whitened.select(
        "vec_id", "deviation", F.posexplode("whitened").alias("axis", "value")
    ).select(
        "vec_id",
        (F.col("axis") + 1).alias("component"),
        F.lit(model.rows).cast("long").alias("n"),
        "deviation",
        F.col("value").alias("whitened"),
        F.get(explained_variance_ratio, "axis").alias("explained"),
        F.lit(identity_error).alias("identity_error"),
    )


def document_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's digest and Merkle proof, with the root hashes of its source and of the corpus."""
    return Manifest(compute_leaf_hashes(documents(spark, data_dir))).proofs()


def verify_copy(docs: DataFrame, copied_docs: DataFrame) -> DataFrame:
    """Verify each document in ``copied_docs`` against the manifest of ``docs``, and include a digest of its proof."""
    results = Manifest(compute_leaf_hashes(docs)).verify(
        compute_leaf_hashes(copied_docs)
    )
    proof_digest = F.sha2(F.array_join(F.flatten("proof.siblings"), ""), 256).alias(
        "proof_sha256"
    )
    return results.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def sample_document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample documents for a mixture of half the tokens, rebalanced by source, language and topic."""
    categories = (
        F.col("categories")[i].alias(name)
        for i, name in enumerate(("source", "lang", "topic"))
    )
    sampled = sample_mixture(documents(spark, data_dir), columns=["doc_id"])
    return sampled.select("row.doc_id", *categories, "tokens", "probability", "is_met")


def with_checksums(chunks: DataFrame) -> DataFrame:
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, with a checksum of its token ids."""
    return with_checksums(pack_documents(documents(spark, data_dir))).drop("ids")


def _compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, offsets = (
            batch["token_ids"].values.to_numpy(),
            batch["token_ids"].offsets.to_pylist(),
        )
        checksums = [
            zlib.crc32(ids[start:end].astype("<u4"))
            for start, end in zip(offsets, offsets[1:])
        ]
        yield batch.drop_columns("token_ids").append_column(
            "ids_crc32", pa.array(np.array(checksums, np.int64))
        )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and return each document's offset and checksum."""
    path = new_scratch_path(spark, "tokens")
    write_token_files(documents(spark, data_dir), path)
    stored = read_token_files(spark, path)
    return stored.mapInArrow(
        _compute_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )

"""Select labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the evaluation fold. Null ids are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0, F.lit(False)
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``(text, label)`` for at most ``max_rows`` labelled documents, sampled by a hash of their ids.

    Labels other than 0 and 1 are ignored. Texts are deduplicated, with null treated as empty. Ids and texts with
    conflicting labels are dropped.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    consistent_label = F.when(F.min("label") == F.max("label"), F.min("label")).alias(
        "label"
    )
    matched_labels = (
        valid_labels.groupBy("doc_id")
        .agg(consistent_label)
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(sampled), "doc_id"
    )
    deduped_by_id = texts.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    return deduped_by_id.groupBy("text").agg(consistent_label).dropna()

"""Build training sequences from raw documents: toxicity and quality filtering, near-deduplication, mixing and packing.

Each stage consumes the full output of the previous stage. That output is materialized as Parquet and read back, so
losing an executor only requires recomputing part of one stage, and each stage's output can be inspected. A stage's
scratch tables are deleted when it finishes.

Extra columns pass through the first four stages unchanged, regardless of their names. Even a very long text is held in
memory by a single task. Every stage returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackterm.llm.mixing import sample_mixture
from trackterm.llm.ngram_join import drop_near_duplicates
from trackterm.llm.packing import pack_documents
from trackterm.llm.quality import drop_low_quality, train_quality_model
from trackterm.llm.queries import documents, read_training_labels, with_checksums
from trackterm.llm.toxicity import drop_toxic, learn_lexicon
from trackterm.sources.sinks import write_table
from trackterm.workspace import new_scratch_path, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the learned lexicon flags as toxic. Null and empty texts are kept."""
    return drop_toxic(docs, learn_lexicon(docs, read_training_labels(spark, sf_dir)))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Null text is treated as empty; without labels, all rows are kept."""
    return drop_low_quality(
        docs, train_quality_model(docs, read_training_labels(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate group, choosing the smallest id. Texts without words are kept."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to half the tokens, rebalancing by source, language and topic. Null is a separate category."""
    return sample_mixture(docs).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return each chunk with its position, token ids and token id checksum.

    Null or empty text yields only the end-of-text token, and long text is split into multiple chunks. Every row is
    packed, including duplicates.
    """
    return with_checksums(pack_documents(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. An empty table produces no chunks."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = write_table(
                stage(spark, docs, sf_dir), new_scratch_path(spark, name)
            )
    return docs

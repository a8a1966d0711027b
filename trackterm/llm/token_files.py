"""Store token ids as a Parquet dataset that supports selective reads: by document, by token range, or metadata only.

``documents`` has one row per document in ascending ``doc_id`` order, with the token ids in a list column. Small row
groups and pages, with Parquet's page indexes, let predicate pushdown skip most pages. ``shards`` has one row per file
and maps file-local offsets to global offsets in the token stream, so the token ids are written only once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackterm.llm.texts import list_array, slice_batches
from trackterm.llm.tokenization import Encoder, broadcast_tokenizer
from trackterm.operators.joins import lookup_join

_DOCUMENTS_SCHEMA = (
    "doc_id long, shard int, shard_offset long, n_tokens long, token_ids array<int>"
)
_SHARDS_SCHEMA = "shard int, first_doc_id long, last_doc_id long, documents long, tokens long, shard_start long"


@dataclass(frozen=True)
class StorageLayout:
    """Parquet settings for token ids. Dictionary encoding suits text; delta encoding suits slowly increasing ids."""

    encoding: str = "dictionary"
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 128
    compression: str = "zstd"

    def writer_options(self) -> dict[str, str]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        # With dictionary encoding disabled, the Parquet v2 writer stores integers as bit-packed deltas.
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": "false",
            "parquet.enable.dictionary#token_ids.list.element": str(
                self.encoding == "dictionary"
            ).lower(),
            "parquet.dictionary.page.size": str(4 * 2**20),
            "parquet.block.size": str(self.row_group_bytes),
            "parquet.page.size": str(self.page_bytes),
            "parquet.page.row.count.limit": str(self.page_rows),
            "parquet.page.size.row.check.min": "1",
            "parquet.page.size.row.check.max": str(self.page_rows),
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    eos_id: int = 0,
    layout: StorageLayout = StorageLayout(),
) -> None:
    """Tokenize each text, append ``eos_id`` and write the dataset to ``path``, which must not already contain one.

    Rows are sorted before tokenization because the text is smaller than its token ids. ``shards`` is written last, so
    its presence marks the dataset as complete.

    Null or empty text is encoded as just ``eos_id``. Duplicate rows are kept. Null ``doc_id`` values sort first, and
    rows with the same id are ordered by a hash of their text. Empty input produces an empty dataset.
    """
    spark = docs.sparkSession
    options = layout.writer_options()
    tokenizer = broadcast_tokenizer(spark, tokenizer_path)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer.value)
        tokens_written = 0
        for batch in slice_batches(batches):
            ids, offsets = encoder.encode(batch["text"], eos_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": np.full(
                        len(batch), TaskContext.get().partitionId(), np.int32
                    ),
                    "shard_offset": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "token_ids": list_array(ids, offsets),
                }
            )
            tokens_written += len(ids)

    sort_keys = [F.col("doc_id"), F.xxhash64("text")]
    sorted_docs = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    sorted_docs.mapInArrow(encode_partition, _DOCUMENTS_SCHEMA).write.options(
        **options
    ).parquet(f"{path}/documents")

    shards = (
        _read_documents(spark, path)
        .groupBy("shard")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.count("*").alias("documents"),
            F.sum("n_tokens").alias("tokens"),
        )
    )
    shard_start = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    shards.withColumn("shard_start", shard_start).write.parquet(f"{path}/shards")


def _read_documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_DOCUMENTS_SCHEMA).parquet(f"{path}/documents")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per file with its ``doc_id`` range, document and token counts, and global start offset."""
    return spark.read.schema(_SHARDS_SCHEMA).parquet(f"{path}/shards")


def _with_global_offset(documents: DataFrame, shards: DataFrame) -> DataFrame:
    joined = lookup_join(documents, shards.select("shard", "shard_start"), ["shard"])
    start = F.col("shard_start") + F.col("shard_offset")
    return joined.select("doc_id", start.alias("start"), "n_tokens", "token_ids")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, token_ids)``, where ``start`` is the document's global token offset.

    Filters on ``doc_id`` are pushed down to the page indexes, and ``token_ids`` is read only if selected.
    """
    return _with_global_offset(_read_documents(spark, path), read_shards(spark, path))


def read_token_range(
    spark: SparkSession, path: str, range_start: int, range_end: int
) -> DataFrame:
    """Read ``(doc_id, start, token_ids)``, clipped to the global token range ``[range_start, range_end)``."""
    shard_start = F.col("shard_start")
    shards = read_shards(spark, path).filter(
        (shard_start < range_end) & (shard_start + F.col("tokens") > range_start)
    )
    min_shard, max_shard, base_offset = shards.agg(
        F.min("shard"), F.max("shard"), F.min("shard_start")
    ).first()
    predicate = F.lit(False)
    if min_shard is not None and range_start < range_end:
        predicate = F.col("shard").between(min_shard, max_shard) & (
            F.col("shard_offset") < range_end - base_offset
        )
    documents = _with_global_offset(
        _read_documents(spark, path).filter(predicate), shards
    )

    start = F.greatest("start", F.lit(range_start))
    end = F.least(F.col("start") + F.col("n_tokens"), F.lit(range_end))
    ids = F.slice(
        "token_ids", (start - F.col("start") + 1).cast("int"), (end - start).cast("int")
    )
    return documents.filter(start < end).select(
        "doc_id", start.alias("start"), ids.alias("token_ids")
    )

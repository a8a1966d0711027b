"""Replay stored data as a stream to backfill a live table before it processes new data."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from trackterm.sources.position_logs import read_logs, stream_logs
from trackterm.sources.tables import load_table, table_path
from trackterm.workspace import new_scratch_path

REPLAY_BATCHES = 3


def _files_per_batch(df: DataFrame, num_batches: int) -> int:
    return max(math.ceil(len(df.inputFiles()) / num_batches), 1)


def replay_table(
    spark: SparkSession, data_dir: str, name: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream all rows of a table in approximately ``num_batches`` micro-batches.

    A file stream cannot split a file across batches, so a table with too few files is first copied into smaller ones.
    """
    df = load_table(spark, data_dir, name)
    folder = table_path(data_dir, name)
    if len(df.inputFiles()) < max(num_batches, 2):
        folder = new_scratch_path(spark, "replay")
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(folder)
        df = spark.read.schema(df.schema).parquet(folder)
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", _files_per_batch(df, num_batches)
    )
    return reader.parquet(folder)


def replay_logs(
    spark: SparkSession, folder: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream the position logs in ``folder`` in approximately ``num_batches`` micro-batches."""
    return stream_logs(
        spark, folder, _files_per_batch(read_logs(spark, folder), num_batches)
    )

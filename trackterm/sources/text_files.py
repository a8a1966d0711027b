"""Read text files into DataFrames of lines, and write line tables back to files.

A *line table* has the columns ``src_file``, ``line_no`` (1-based) and ``line``. Raw input files are archived in
this format because it keeps every line addressable.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackterm.operators.joins import lookup_join
from trackterm.workspace import materialize

Paths = str | os.PathLike | Iterable[str | os.PathLike]

# Directories are searched recursively. Carriage returns stay in the line and are treated as whitespace.
TEXT_OPTIONS = {"recursiveFileLookup": "true", "lineSep": "\n"}
LINES_PER_FILE = 500_000


def to_path_list(paths: Paths) -> list[str]:
    """Normalize one or more paths to a list of strings."""
    path_list = [paths] if isinstance(paths, (str, os.PathLike)) else list(paths)
    if not path_list:
        raise ValueError("at least one path is needed")
    return [os.fspath(path) for path in path_list]


def union_shards(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files, directories or globs into one DataFrame with a ``line`` column. Duplicates are preserved."""
    return spark.read.options(**TEXT_OPTIONS).text(to_path_list(paths)).toDF("line")


def batch_options(files_per_batch: int | None) -> dict[str, int]:
    """Return file stream options that limit each micro-batch to ``files_per_batch`` files, if set."""
    return {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files arriving in ``folder`` as a DataFrame with a ``line`` column."""
    reader = spark.readStream.options(**TEXT_OPTIONS, **batch_options(files_per_batch))
    return reader.text(os.fspath(folder)).toDF("line")


def read_line_table(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read files as a line table.

    Large files are split into blocks and read in parallel. Lines are numbered within each block and offset by the
    line counts of the preceding blocks, so no task has to process a whole file.
    """
    block_keys = ["src_file", "block_start"]
    raw_df = spark.read.options(**TEXT_OPTIONS).text(to_path_list(paths))
    lines = materialize(
        raw_df.select(
            F.col("_metadata.file_path").alias("src_file"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("serial"),
            F.regexp_replace("value", r"\r\z", "").alias("line"),
        )
    )
    block_stats = lines.groupBy(*block_keys).agg(
        F.min("serial").alias("first_serial"), F.count("*").alias("lines")
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("src_file").orderBy("block_start")
    ) - F.col("lines")
    offsets = block_stats.select(
        *block_keys, (lines_before + 1 - F.col("first_serial")).alias("offset")
    )
    lines_with_offsets = lookup_join(lines, offsets, block_keys)
    return lines_with_offsets.select(
        "src_file", (F.col("serial") + F.col("offset")).alias("line_no"), "line"
    )


def unpack_files(lines: DataFrame, folder: str, header: str | None = None) -> str:
    """Write a line table as text files under ``folder``, partitioned by ``src_file``, and return ``folder``.

    Large files are written in multiple parts. If ``header`` is set, line 1 of each file is dropped and every part
    starts with ``header``. Otherwise line order is not guaranteed and no shuffle is needed.
    """
    if header is None:
        lines.select("src_file", "line").write.partitionBy("src_file").text(folder)
        return folder
    partition_columns = ["src_file", "part"]
    data_lines = lines.filter(F.col("line_no") > 1).withColumn(
        "part", F.floor(F.col("line_no") / LINES_PER_FILE)
    )
    headers = (
        data_lines.select(*partition_columns)
        .distinct()
        .withColumns({"line_no": F.lit(1), "line": F.lit(header)})
    )
    sorted_lines = (
        data_lines.unionByName(headers)
        .repartition(*partition_columns)
        .sortWithinPartitions(*partition_columns, "line_no")
    )
    sorted_lines.select(*partition_columns, "line").write.partitionBy(
        *partition_columns
    ).text(folder)
    return folder

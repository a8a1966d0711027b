"""Ingest raw files into Parquet tables. Each load overwrites its table, so reruns never duplicate rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trackterm.operators.corpus.quality import stem_dictionary
from trackterm.sources.corpus_files import (
    one_field_lines,
    parse_assignments,
    parse_stems,
    read_term_vectors,
)
from trackterm.sources.position_logs import read_positions
from trackterm.sources.sinks import write_table
from trackterm.sources.text_files import Paths, union_shards


def default_quarantine_path(output_path: str) -> str:
    """Return a sibling directory of ``output_path``, keeping rejected records separate from the results."""
    return f"{os.fspath(output_path).rstrip('/')}_rejected"


def quarantine_short_lines(lines: DataFrame, quarantine_path: str) -> None:
    """Overwrite ``quarantine_path`` with the raw lines that have only one of the two required fields."""
    one_field_lines(lines).select("line").write.mode("overwrite").text(
        os.fspath(quarantine_path)
    )


def ingest_position_logs(
    spark: SparkSession, log_paths: Paths, table_path: str
) -> DataFrame:
    """Load position logs into a table partitioned by day. Malformed values become null; no report is dropped."""
    return write_table(read_positions(spark, log_paths), table_path, by_day=True)


def ingest_assignments(
    spark: SparkSession, assignment_paths: Paths, table_path: str, quarantine_path: str
) -> DataFrame:
    """Load assignment files into ``(doc_id, category)``."""
    lines = union_shards(spark, assignment_paths)
    quarantine_short_lines(lines, quarantine_path)
    return write_table(parse_assignments(lines), table_path)


def ingest_term_vectors(
    spark: SparkSession, vector_paths: Paths, table_path: str
) -> DataFrame:
    """Load any number of vector files into ``(doc_id, term_id, weight)``."""
    return write_table(read_term_vectors(spark, vector_paths), table_path)


def ingest_stem_dictionary(
    spark: SparkSession, dictionary_paths: Paths, table_path: str, quarantine_path: str
) -> DataFrame:
    """Load the stem dictionary into ``(term_id, stem, line_count, ambiguous)``."""
    lines = union_shards(spark, dictionary_paths)
    quarantine_short_lines(lines, quarantine_path)
    return write_table(stem_dictionary(parse_stems(lines)), table_path)

"""Parquet tables in a data directory, each stored as a file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackterm.sources import schemas

TABLE_SCHEMAS = {
    "ais_reports": schemas.REPORTS_SCHEMA,
    "ais_log_lines": schemas.LINES_SCHEMA,
    "story_topics": schemas.ASSIGNMENTS_SCHEMA,
    "story_terms": schemas.POSTINGS_SCHEMA,
    "topic_lines": schemas.LINES_SCHEMA,
    "vector_lines": schemas.LINES_SCHEMA,
    "stem_lines": schemas.LINES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load a table with an explicit schema, so no file is opened until a job runs."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))

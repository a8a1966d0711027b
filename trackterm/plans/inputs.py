"""Input loaders shared across queries, and the equivalent SQL definitions for use as CTEs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackterm.operators.vessels.traffic import with_day
from trackterm.sources.corpus_files import parse_stems
from trackterm.sources.position_logs import LOG_HEADER
from trackterm.sources.tables import load_table
from trackterm.sources.text_files import unpack_files
from trackterm.workspace import new_scratch_path


def reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "ais_reports")


def load_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_day(reports(spark, data_dir))


def assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "story_topics")


def postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "story_terms")


def load_corpus(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return assignments(spark, data_dir), postings(spark, data_dir)


def stems(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_stems(load_table(spark, data_dir, "stem_lines"))


def unpack_log_files(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived position logs as CSV files into a scratch directory and return its path."""
    return unpack_files(
        load_table(spark, data_dir, "ais_log_lines"),
        new_scratch_path(spark, "logs"),
        LOG_HEADER,
    )


def unpack_text_files(spark: SparkSession, data_dir: str, table_name: str) -> str:
    """Unpack a corpus line table as text files into a scratch directory and return its path."""
    return unpack_files(
        load_table(spark, data_dir, table_name), new_scratch_path(spark, table_name)
    )


def distance_sql(lon_a: str, lat_a: str, lon_b: str, lat_b: str) -> str:
    """Build a SQL expression for the haversine (great-circle) distance in kilometres."""
    return f"""(2 * 6371 * asin(least(1, sqrt(pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b})) * pow(sin(radians({lon_b} - {lon_a}) / 2), 2)))))"""


def jaccard_sql(intersection_size: str, size_a: str, size_b: str) -> str:
    union_size = f"({size_a} + {size_b} - {intersection_size})"
    return f"(CASE WHEN {union_size} = 0 THEN 'Infinity'::DOUBLE ELSE {intersection_size}::DOUBLE / {union_size} END)"


def overlaps_sql(
    doc_categories: str, doc_terms: str, distinct: bool, name: str = "scored"
) -> str:
    """Build the CTE ``name`` with category-term counts and Jaccard scores: set-based if ``distinct``, otherwise raw."""
    count_expr = "count(DISTINCT doc_id)" if distinct else "count(*)"
    return f"""{name} AS (
    SELECT category, term_id, both_docs, category_docs, term_docs, category_docs + term_docs - both_docs AS union_docs,
           {jaccard_sql("both_docs", "category_docs", "term_docs")} AS jaccard
    FROM (SELECT category, term_id, {count_expr} AS both_docs
          FROM {doc_categories} JOIN {doc_terms} USING (doc_id) GROUP BY ALL)
    JOIN (SELECT category, {count_expr} AS category_docs FROM {doc_categories} GROUP BY ALL) USING (category)
    JOIN (SELECT term_id, count(DISTINCT doc_id) AS term_docs FROM {doc_terms} GROUP BY ALL) USING (term_id))"""


VALID_POSITION_SQL = "longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90"
VALID_SPEED_SQL = "speedoverground BETWEEN 0 AND 102.2"
POSITIONS_SQL = "positions AS (SELECT *, report_time::DATE AS day FROM ais_reports)"

LOG_FIELDS_SQL = r"""log_fields AS (
    SELECT src_file, list_transform(
               regexp_extract_all(',' || regexp_replace(line, '\r$', ''), ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda field: nullif(regexp_replace(field, '^"(.*)"$', '\1'), '')) AS f
    FROM ais_log_lines WHERE line_no > 1 AND regexp_matches(line, '[^\x00-\x20]'))"""
_INTEGER_SQL = r"try_cast(regexp_extract(f[{}], '^[+-]?\d+$') AS {})"
_DECIMAL_SQL = r"try_cast(regexp_extract(f[{}], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$') AS DOUBLE)"
LOGS_SQL = rf"""{LOG_FIELDS_SQL},
logs AS (
    SELECT src_file, f,
           try_strptime(replace(regexp_extract(f[1], '^\d{{4}}-\d\d-\d\d[ T]\d\d:\d\d:\d\d'), 'T', ' '),
                        '%Y-%m-%d %H:%M:%S') AS report_time,
           try_cast(regexp_extract(f[1], '^\d{{4}}-\d\d-\d\d') AS DATE) AS day,
           {_INTEGER_SQL.format(2, "INTEGER")} AS station,
           {_INTEGER_SQL.format(3, "BIGINT")} AS mmsi,
           {_DECIMAL_SQL.format(4)} AS longitude,
           {_DECIMAL_SQL.format(5)} AS latitude,
           {_DECIMAL_SQL.format(6)} AS speedoverground,
           {_DECIMAL_SQL.format(7)} AS courseoverground,
           {_INTEGER_SQL.format(8, "INTEGER")} AS heading,
           {_INTEGER_SQL.format(9, "INTEGER")} AS status
    FROM log_fields)"""

_FIELDS_SQL = r"SELECT src_file, regexp_extract_all(line, '[^ \t\n\v\f\r]+') AS f FROM"
STEMS_SQL = f"stems AS (SELECT f[2] AS term_id, f[1] AS stem FROM ({_FIELDS_SQL} stem_lines) WHERE len(f) > 1)"
DELIVERY_SQL = rf"""delivered_topics AS (
    SELECT f[2] AS doc_id, f[1] AS category FROM ({_FIELDS_SQL} topic_lines) WHERE len(f) > 1),
vectors AS (SELECT src_file, f[1] AS doc_id, f[2:] AS entries FROM ({_FIELDS_SQL} vector_lines) WHERE len(f) > 0),
delivered_terms AS (
    SELECT src_file, doc_id, f[1] AS term_id, {_DECIMAL_SQL.format(2)} AS weight
    FROM (SELECT src_file, doc_id, string_split(unnest(entries), ':') AS f FROM vectors))"""

SET_SCORES_SQL = overlaps_sql("story_topics", "story_terms", distinct=True)
RAW_SCORES_SQL = overlaps_sql("story_topics", "story_terms", distinct=False)

"""Queries for category-term association scores on the stored corpus, including intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackterm.jobs.association import publish_scores
from trackterm.operators.corpus import association, estimates
from trackterm.plans.inputs import (
    RAW_SCORES_SQL,
    SET_SCORES_SQL,
    STEMS_SQL,
    assignments,
    load_corpus,
    jaccard_sql,
    postings,
    stems,
)
from trackterm.sources.sinks import write_tuple_text
from trackterm.sources.text_files import union_shards
from trackterm.workspace import new_scratch_path


def stem_scores_sql(doc_categories: str, doc_terms: str) -> str:
    """Build SQL for category-stem scores without deduplication. Must follow a ``WITH`` clause defining ``stems``."""
    return f"""doc_stems AS (SELECT doc_id, stem FROM {doc_terms} JOIN stems USING (term_id))
SELECT category, stem, {jaccard_sql("b", "c", "t")} AS jaccard
FROM (SELECT category, stem, count(*) AS b FROM {doc_categories} JOIN doc_stems USING (doc_id) GROUP BY ALL)
JOIN (SELECT category, count(*) AS c FROM {doc_categories} GROUP BY ALL) USING (category)
JOIN (SELECT stem, count(*) AS t FROM doc_stems GROUP BY ALL) USING (stem)"""


CATEGORY_DOC_COUNTS_SQL = (
    "SELECT category, count(*) AS category_docs FROM story_topics GROUP BY ALL"
)


def category_doc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count assignment rows per category."""
    return association.category_doc_counts(assignments(spark, data_dir))


DISTINCT_POSTINGS_SQL = "SELECT DISTINCT doc_id, term_id FROM story_terms"


def distinct_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ``(doc_id, term_id)`` pairs."""
    return association.distinct_postings(postings(spark, data_dir))


TERM_DOC_COUNTS_SQL = (
    "SELECT term_id, count(DISTINCT doc_id) AS term_docs FROM story_terms GROUP BY ALL"
)


def term_doc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct documents per term."""
    return association.term_doc_counts(postings(spark, data_dir))


CATEGORIZED_POSTINGS_SQL = """
SELECT doc_id, category, term_id, count(*) AS copies FROM story_topics JOIN story_terms USING (doc_id) GROUP BY ALL"""


def categorized_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join categories to terms on ``doc_id``, counting duplicates in ``copies`` instead of emitting duplicate rows."""
    return association.join_with_duplicate_counts(*load_corpus(spark, data_dir))


CATEGORY_TERM_COUNTS_SQL = (
    f"WITH {RAW_SCORES_SQL} SELECT category, term_id, both_docs FROM scored"
)


def category_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-occurrences of each category-term pair."""
    return association.category_term_counts(*load_corpus(spark, data_dir))


PAIRS_WITH_CATEGORY_COUNTS_SQL = f"WITH {RAW_SCORES_SQL} SELECT category, term_id, both_docs, category_docs FROM scored"


def pairs_with_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join category-term co-occurrence counts with per-category counts."""
    pair_counts = category_term_counts(spark, data_dir)
    return association.attach_category_counts(
        pair_counts, category_doc_counts(spark, data_dir)
    )


PAIRS_WITH_ALL_COUNTS_SQL = (
    f"WITH {RAW_SCORES_SQL} SELECT * EXCLUDE (union_docs, jaccard) FROM scored"
)


def pairs_with_all_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join category-term co-occurrence counts with per-category and per-term counts."""
    pair_counts = pairs_with_category_counts(spark, data_dir)
    all_counts = association.attach_term_counts(
        pair_counts, term_doc_counts(spark, data_dir)
    )
    return all_counts.select(*association.COUNT_COLUMNS)


CATEGORY_TERM_OVERLAP_COUNTS_SQL = f"WITH {RAW_SCORES_SQL} SELECT * FROM scored"


def category_term_overlap_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw Jaccard scores with their underlying counts."""
    return association.raw_overlaps(*load_corpus(spark, data_dir))


CATEGORY_TERM_SET_COUNTS_SQL = f"WITH {SET_SCORES_SQL} SELECT * FROM scored"


def category_term_set_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return set-based Jaccard scores with their underlying counts."""
    return association.set_overlaps(*load_corpus(spark, data_dir))


CATEGORY_TERM_JACCARD_SQL = (
    f"WITH {RAW_SCORES_SQL} SELECT category, term_id, jaccard FROM scored"
)


def category_term_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw Jaccard score for each co-occurring category-term pair."""
    return association.category_term_jaccard(*load_corpus(spark, data_dir))


SCORE_LINES_SQL = f"WITH {RAW_SCORES_SQL} SELECT category || ',' || term_id AS pair, jaccard FROM scored"


def score_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw scores as text and parse them back, splitting on the last comma because names may contain commas."""
    output_path = new_scratch_path(spark, "scores")
    write_tuple_text(category_term_jaccard(spark, data_dir), output_path)
    line_pattern = r"^\((.*),([^,]*)\)$"
    return union_shards(spark, output_path).select(
        F.regexp_extract("line", line_pattern, 1).alias("pair"),
        F.regexp_extract("line", line_pattern, 2).cast("double").alias("jaccard"),
    )


CATEGORY_TERM_JACCARD_DISTINCT_SQL = (
    f"WITH {SET_SCORES_SQL} SELECT category, term_id, jaccard FROM scored"
)


def category_term_jaccard_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute set-based Jaccard scores for co-occurring category-term pairs and publish them as text."""
    scores = association.category_term_jaccard_distinct(*load_corpus(spark, data_dir))
    return publish_scores(scores, new_scratch_path(spark, "scores"))


def approx_category_term_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate set-based Jaccard scores for strongly associated pairs from a bounded sample of each category."""
    return estimates.approx_category_term_jaccard(*load_corpus(spark, data_dir))


STEMMED_POSTINGS_SQL = (
    f"WITH {STEMS_SQL} SELECT doc_id, stem FROM story_terms JOIN stems USING (term_id)"
)


def stemmed_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return postings with term IDs replaced by their stems."""
    return association.attach_stems(postings(spark, data_dir), stems(spark, data_dir))


CATEGORY_STEM_JACCARD_SQL = (
    f"WITH {STEMS_SQL}, {stem_scores_sql('story_topics', 'story_terms')}"
)


def category_stem_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the raw Jaccard score for each co-occurring category-stem pair."""
    return association.category_stem_jaccard(
        *load_corpus(spark, data_dir), stems(spark, data_dir)
    )

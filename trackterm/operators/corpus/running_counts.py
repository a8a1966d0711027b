"""Additive counts for the set score that can be stored and updated incrementally.

One ``(category, term_id, docs)`` table holds all three count types: a null term marks a category count, a null
category marks a term count, and a row with both counts their overlap. Deltas use the same schema and may be negative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackterm.functions.nulls import all_not_null
from trackterm.operators.corpus.association import (
    PAIR_KEYS,
    SCORE_COLUMNS,
    distinct_assignments,
    distinct_postings,
    join_categories_terms,
    score_pairs,
)
from trackterm.operators.joins import union_all

COUNTS_SCHEMA = "category string, term_id string, docs bigint"
SCORES_SCHEMA = "category string, term_id string, jaccard double"


def count_memberships(*memberships: DataFrame) -> DataFrame:
    """Count documents per key. Each input row represents one document and has a ``category``, a ``term_id`` or both."""
    return union_all(*memberships).groupBy(*PAIR_KEYS).agg(F.count("*").alias("docs"))


def corpus_counts(doc_categories: DataFrame, doc_terms: DataFrame) -> DataFrame:
    """Compute the category, term and overlap counts for a corpus or a subset of its documents."""
    assignments = distinct_assignments(doc_categories)
    postings = distinct_postings(doc_terms)
    return count_memberships(
        assignments, postings, join_categories_terms(assignments, postings)
    )


def negate_counts(counts: DataFrame) -> DataFrame:
    return counts.withColumn("docs", -F.col("docs"))


def add_up(counts: DataFrame) -> DataFrame:
    """Sum counts and deltas per key, dropping keys whose total is zero."""
    return (
        counts.groupBy(*PAIR_KEYS)
        .agg(F.sum("docs").alias("docs"))
        .filter(F.col("docs") != 0)
    )


def scores_from_counts(counts: DataFrame) -> DataFrame:
    """Compute ``(category, term_id, jaccard)`` from counts alone, so the cost depends only on the number of pairs."""
    pairs = counts.filter(all_not_null(*PAIR_KEYS)).withColumnRenamed(
        "docs", "both_docs"
    )
    category_counts = counts.filter(F.col("term_id").isNull()).select(
        "category", F.col("docs").alias("category_docs")
    )
    term_counts = counts.filter(F.col("category").isNull()).select(
        "term_id", F.col("docs").alias("term_docs")
    )
    return score_pairs(pairs, category_counts, term_counts).select(*SCORE_COLUMNS)

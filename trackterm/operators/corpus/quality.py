"""Corpus profiling, data quality and drift checks to review before relying on association scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackterm.functions.nulls import all_not_null
from trackterm.functions.scores import jaccard
from trackterm.operators.corpus.association import (
    PAIR_KEYS,
    distinct_assignments,
    distinct_doc_ids,
    join_with_duplicate_counts,
    set_overlaps,
    term_doc_counts,
    count_duplicates,
)
from trackterm.operators.joins import union_all

MIN_DRIFT_DOCS = 3


def category_sizes(doc_categories: DataFrame, doc_terms: DataFrame) -> DataFrame:
    """Count the assignment rows, distinct documents and documents with terms in each category."""
    docs_with_terms = distinct_doc_ids(doc_terms).withColumn("has_terms", F.lit(True))
    assignments = count_duplicates(doc_categories, "category", "copies").join(
        docs_with_terms, "doc_id", "left"
    )
    return assignments.groupBy("category").agg(
        F.sum("copies").alias("category_docs"),
        F.count("*").alias("distinct_docs"),
        F.count("has_terms").alias("docs_with_terms"),
    )


def term_document_frequency(doc_terms: DataFrame) -> DataFrame:
    """Return each term's document frequency, posting count and inverse document frequency (``idf``)."""
    total_docs = doc_terms.agg(F.count_distinct("doc_id")).scalar()
    term_counts = (
        count_duplicates(doc_terms, "term_id", "copies")
        .groupBy("term_id")
        .agg(F.count("*").alias("term_docs"), F.sum("copies").alias("postings"))
    )
    return term_counts.withColumn("idf", F.log(total_docs / F.col("term_docs")))


def stem_dictionary(stems: DataFrame) -> DataFrame:
    """Deduplicate entries, adding ``line_count`` and flagging mappings that are not one-to-one as ``ambiguous``."""
    entries = stems.groupBy("term_id", "stem").agg(F.count("*").alias("line_count"))
    stems_per_id = entries.groupBy("term_id").agg(F.count("line_count").alias("stems"))
    ids_per_stem = entries.groupBy("stem").agg(F.count("line_count").alias("ids"))
    is_ambiguous = (F.col("stems") > 1) | (F.col("ids") > 1)
    with_counts = entries.join(stems_per_id, "term_id").join(ids_per_stem, "stem")
    return with_counts.select(
        "term_id", "stem", "line_count", is_ambiguous.alias("ambiguous")
    )


def corpus_integrity_audit(
    doc_categories: DataFrame, doc_terms: DataFrame, stems: DataFrame
) -> DataFrame:
    """Return one row per duplicate or dangling reference, with the number of affected input rows."""
    assignments = count_duplicates(doc_categories, "category", "row_count")
    postings = count_duplicates(doc_terms, "term_id", "row_count")

    def sum_row_counts(df: DataFrame, key: str, output_col: str) -> DataFrame:
        return df.groupBy(key).agg(F.sum("row_count").alias(output_col))

    def find_duplicates(df: DataFrame, issue: str, item_col: str) -> DataFrame:
        duplicates = df.filter(F.col("row_count") > 1)
        return duplicates.select(
            F.lit(issue).alias("issue"),
            "doc_id",
            F.col(item_col).alias("item"),
            "row_count",
        )

    documents = sum_row_counts(assignments, "doc_id", "labels").join(
        sum_row_counts(postings, "doc_id", "terms"), "doc_id", "full"
    )
    unmatched_docs = documents.filter(~all_not_null("labels", "terms")).select(
        F.when(all_not_null("labels"), "no_terms")
        .otherwise("no_category")
        .alias("issue"),
        "doc_id",
        F.coalesce("labels", "terms").alias("row_count"),
    )
    unknown_terms = sum_row_counts(postings, "term_id", "row_count").join(
        stems.select("term_id").distinct(), "term_id", "left_anti"
    )
    return union_all(
        find_duplicates(assignments, "repeated_assignment", "category"),
        find_duplicates(postings, "repeated_posting", "term_id"),
        unmatched_docs,
        unknown_terms.select(
            F.lit("unknown_term").alias("issue"),
            F.col("term_id").alias("item"),
            "row_count",
        ),
    )


def jaccard_duplicate_effect(
    doc_categories: DataFrame, doc_terms: DataFrame
) -> DataFrame:
    """Measure how far duplicates shift each category's raw scores from its set scores, using one join for both."""
    pairs = (
        join_with_duplicate_counts(doc_categories, doc_terms)
        .groupBy(*PAIR_KEYS)
        .agg(F.sum("copies").alias("both_rows"), F.count("*").alias("both_docs"))
    )
    category_counts = (
        count_duplicates(doc_categories, "category", "assignments")
        .groupBy("category")
        .agg(
            F.sum("assignments").alias("category_rows"),
            F.count("*").alias("category_docs"),
        )
    )
    counts = pairs.join(category_counts, "category").join(
        term_doc_counts(doc_terms), "term_id"
    )
    raw_score = jaccard(F.col("both_rows"), F.col("category_rows"), F.col("term_docs"))
    set_score = jaccard(F.col("both_docs"), F.col("category_docs"), F.col("term_docs"))
    return counts.groupBy("category").agg(
        F.count("*").alias("pairs"),
        F.count_if(raw_score != set_score).alias("changed_pairs"),
        F.count_if(~raw_score.between(0, 1)).alias("out_of_range"),
        F.max(F.abs(raw_score - set_score)).alias("max_difference"),
    )


def split_overlaps(
    doc_categories: DataFrame, documents: DataFrame, doc_terms: DataFrame
) -> DataFrame:
    """Compute set scores for one corpus split, restricting category assignments to the split's ``documents``."""
    return set_overlaps(
        distinct_assignments(doc_categories).join(documents, "doc_id", "left_semi"),
        doc_terms,
    )


def jaccard_drift(
    train: DataFrame, test: DataFrame, min_docs: int = MIN_DRIFT_DOCS
) -> DataFrame:
    """Compare two :func:`split_overlaps` results for pairs with at least ``min_docs`` documents in either split."""

    def prefix_metrics(overlaps: DataFrame, name: str) -> DataFrame:
        return overlaps.select(*PAIR_KEYS, "both_docs", "jaccard").toDF(
            *PAIR_KEYS, f"{name}_docs", f"{name}_jaccard"
        )

    def zero_if_null(name: str) -> Column:
        return F.coalesce(name, F.lit(0)).alias(name)

    joined = prefix_metrics(train, "train").join(
        prefix_metrics(test, "test"), PAIR_KEYS, "full"
    )
    supported = joined.filter(F.greatest("train_docs", "test_docs") >= min_docs)
    return supported.select(
        *PAIR_KEYS,
        *map(
            zero_if_null, ["train_docs", "test_docs", "train_jaccard", "test_jaccard"]
        ),
    )

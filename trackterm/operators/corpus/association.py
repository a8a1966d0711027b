"""Category-term association scores, computed as the Jaccard index of their document sets.

There are two scores. The *set* score counts distinct documents and lies in (0, 1]. The *raw* score assumes the input
is deduplicated: it counts rows for the category and the intersection, and distinct documents only for the term.
On clean input they are equal; duplicates can push the raw score above 1, below 0 or to infinity.

Both pre-aggregate duplicate rows on the map side, so a document loaded a million times is joined once. Each side is
counted before the join, so documents missing from the other side still count towards the union.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackterm.functions.nulls import all_not_null
from trackterm.functions.scores import jaccard
from trackterm.operators.joins import lookup_join

PAIR_KEYS = ["category", "term_id"]
SCORE_COLUMNS = [*PAIR_KEYS, "jaccard"]
COUNT_COLUMNS = [*PAIR_KEYS, "both_docs", "category_docs", "term_docs"]


def _distinct_doc_labels(df: DataFrame, label_col: str) -> DataFrame:
    # Spark would infer this filter from the joins, but only on their branch. Applying it up front makes all branches
    # of the plan identical up to the shuffle, so the table is scanned and shuffled once.
    return (
        df.filter(all_not_null("doc_id", label_col))
        .select("doc_id", label_col)
        .distinct()
    )


def count_duplicates(df: DataFrame, label_col: str, count_col: str) -> DataFrame:
    """Return the distinct non-null ``(doc_id, label_col)`` pairs with their row counts in ``count_col``."""
    return (
        df.filter(all_not_null("doc_id", label_col))
        .groupBy("doc_id", label_col)
        .agg(F.sum(F.lit(1)).alias(count_col))
    )


def distinct_assignments(doc_categories: DataFrame) -> DataFrame:
    return _distinct_doc_labels(doc_categories, "category")


def distinct_postings(doc_terms: DataFrame) -> DataFrame:
    return _distinct_doc_labels(doc_terms, "term_id")


def distinct_doc_ids(df: DataFrame) -> DataFrame:
    """Return the distinct ``doc_id`` values of assignments or postings."""
    return df.select("doc_id").distinct()


def category_doc_counts(doc_categories: DataFrame) -> DataFrame:
    """Return ``(category, category_docs)``: the number of assignment rows per category, including duplicates."""
    return doc_categories.groupBy("category").agg(F.count("*").alias("category_docs"))


def term_doc_counts(doc_terms: DataFrame) -> DataFrame:
    """Return ``(term_id, term_docs)``: the number of distinct documents per term."""
    # Counting the postings column instead of using count(*) lets Spark reuse the shuffle from category_term_counts.
    postings = count_duplicates(doc_terms, "term_id", "postings")
    return postings.groupBy("term_id").agg(F.count("postings").alias("term_docs"))


def join_categories_terms(doc_categories: DataFrame, doc_terms: DataFrame) -> DataFrame:
    """Join assignments to postings on ``doc_id``. The result is large, so aggregate it instead of storing it."""
    return doc_categories.join(doc_terms, "doc_id")


def join_with_duplicate_counts(
    doc_categories: DataFrame, doc_terms: DataFrame
) -> DataFrame:
    """Return the distinct rows of :func:`join_categories_terms` with their row counts in ``copies``."""
    assignments = count_duplicates(doc_categories, "category", "assignments")
    joined = join_categories_terms(
        assignments, count_duplicates(doc_terms, "term_id", "postings")
    )
    return joined.select(
        "doc_id", *PAIR_KEYS, (F.col("assignments") * F.col("postings")).alias("copies")
    )


def category_term_counts(doc_categories: DataFrame, doc_terms: DataFrame) -> DataFrame:
    """Return ``(category, term_id, both_docs)``: the number of joined assignment-posting rows, including duplicates."""
    return (
        join_with_duplicate_counts(doc_categories, doc_terms)
        .groupBy(*PAIR_KEYS)
        .agg(F.sum("copies").alias("both_docs"))
    )


def attach_category_counts(pairs: DataFrame, category_counts: DataFrame) -> DataFrame:
    """Add ``category_docs``. Adaptive execution broadcasts the counts if runtime statistics show they are small."""
    return pairs.join(category_counts, "category")


def attach_term_counts(pairs: DataFrame, term_counts: DataFrame) -> DataFrame:
    """Add ``term_docs``. The vocabulary is unbounded, so the join strategy is left to adaptive execution."""
    return pairs.join(term_counts, "term_id")


def with_jaccard(counts: DataFrame) -> DataFrame:
    """Add ``union_docs`` and ``jaccard``, computed from ``both_docs``, ``category_docs`` and ``term_docs``."""
    both_docs = F.col("both_docs")
    category_docs = F.col("category_docs")
    term_docs = F.col("term_docs")
    return counts.withColumns(
        {
            "union_docs": category_docs + term_docs - both_docs,
            "jaccard": jaccard(both_docs, category_docs, term_docs),
        }
    )


def score_pairs(
    pairs: DataFrame, category_counts: DataFrame, term_counts: DataFrame
) -> DataFrame:
    """Join the category and term counts to each pair, then add the union size and Jaccard score."""
    counts = attach_term_counts(
        attach_category_counts(pairs, category_counts), term_counts
    )
    return with_jaccard(counts.select(*COUNT_COLUMNS))


def raw_overlaps(doc_categories: DataFrame, doc_terms: DataFrame) -> DataFrame:
    """Return the raw score and its underlying counts for every co-occurring category-term pair."""
    pairs = category_term_counts(doc_categories, doc_terms)
    return score_pairs(
        pairs, category_doc_counts(doc_categories), term_doc_counts(doc_terms)
    )


def set_overlaps(doc_categories: DataFrame, doc_terms: DataFrame) -> DataFrame:
    """Return the set score and its underlying counts for every co-occurring category-term pair."""
    assignments = distinct_assignments(doc_categories)
    postings = distinct_postings(doc_terms)
    pairs = (
        join_categories_terms(assignments, postings)
        .groupBy(*PAIR_KEYS)
        .agg(F.count("*").alias("both_docs"))
    )
    term_counts = postings.groupBy("term_id").agg(F.count("*").alias("term_docs"))
    return score_pairs(pairs, category_doc_counts(assignments), term_counts)


def category_term_jaccard(doc_categories: DataFrame, doc_terms: DataFrame) -> DataFrame:
    """Return ``(category, term_id, jaccard)`` using the raw score."""
    return raw_overlaps(doc_categories, doc_terms).select(*SCORE_COLUMNS)


def category_term_jaccard_distinct(
    doc_categories: DataFrame, doc_terms: DataFrame
) -> DataFrame:
    """Return ``(category, term_id, jaccard)`` using the set score."""
    return set_overlaps(doc_categories, doc_terms).select(*SCORE_COLUMNS)


def attach_stems(doc_terms: DataFrame, stems: DataFrame) -> DataFrame:
    """Return one ``(doc_id, stem)`` row per posting and matching dictionary entry. Unknown terms are dropped."""
    return lookup_join(
        doc_terms, stems.filter(all_not_null("term_id")), ["term_id"]
    ).select("doc_id", "stem")


def category_stem_jaccard(
    doc_categories: DataFrame, doc_terms: DataFrame, stems: DataFrame
) -> DataFrame:
    """Return ``(category, stem, jaccard)`` for the output of :func:`attach_stems`. All counts include duplicates.

    The counts are additive, so the dictionary is joined to the per-term aggregates instead of the postings.
    """
    entry_counts = stems.groupBy("term_id", "stem").agg(F.count("*").alias("entries"))

    def aggregate_by_stem(counts: DataFrame, count_col: str, *keys: str) -> DataFrame:
        total = F.sum(F.col(count_col) * F.col("entries")).alias(count_col)
        return (
            counts.join(entry_counts, "term_id")
            .groupBy(*keys, F.col("stem").alias("term_id"))
            .agg(total)
        )

    postings = count_duplicates(doc_terms, "term_id", "postings")
    term_postings = postings.groupBy("term_id").agg(
        F.sum("postings").alias("term_docs")
    )
    pairs = aggregate_by_stem(
        category_term_counts(doc_categories, doc_terms), "both_docs", "category"
    )
    scores = score_pairs(
        pairs,
        category_doc_counts(doc_categories),
        aggregate_by_stem(term_postings, "term_docs"),
    )
    return scores.select("category", F.col("term_id").alias("stem"), "jaccard")

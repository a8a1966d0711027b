"""Sampling-based estimates of strong category-term associations, at a cost that does not grow with category size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackterm.functions.scores import jaccard
from trackterm.operators.corpus.association import (
    PAIR_KEYS,
    category_doc_counts,
    distinct_assignments,
    distinct_postings,
    distinct_doc_ids,
)
from trackterm.operators.joins import Lookup, lookup_join
from trackterm.workspace import materialize

# A sample of this size estimates a score with a standard error below 0.015.
DOCS_PER_CATEGORY = 2500
# Common terms use a sample at least this many times larger, which estimates their document frequency to about 1%.
TERM_SAMPLE_FACTOR = 4
# Midpoint between scores that should be reported (0.15) and scores that should be excluded (0.05).
MIN_ESTIMATE = 0.1
_HASH_RANGE = 2**40


def approx_category_term_jaccard(
    doc_categories: DataFrame,
    doc_terms: DataFrame,
    docs_per_category: int = DOCS_PER_CATEGORY,
    min_estimate: float = MIN_ESTIMATE,
) -> DataFrame:
    """Return ``(category, term_id, estimate)`` for pairs whose estimated set score is at least ``min_estimate``.

    Category sizes are exact. The overlap is estimated from about ``docs_per_category`` documents per category, and
    the document frequency of a common term from a larger sample, so small categories and rare terms are scored
    exactly. Documents are sampled by a hash of their id, which makes the result deterministic and lets all samples
    share documents. Postings outside the samples are never shuffled.
    """
    assignments = distinct_assignments(doc_categories)
    category_counts = Lookup(category_doc_counts(assignments), ["category"])
    hash_fraction = F.pmod(F.xxhash64("doc_id"), F.lit(_HASH_RANGE)) / _HASH_RANGE
    sample = materialize(
        category_counts.join(assignments).filter(
            hash_fraction * F.col("category_docs") < docs_per_category
        )
    )
    sample_sizes = sample.groupBy("category").agg(F.count("*").alias("sampled"))

    sampled_postings = distinct_postings(
        lookup_join(doc_terms, distinct_doc_ids(sample), ["doc_id"], "left_semi")
    )
    hits = (
        sampled_postings.join(sample, "doc_id")
        .groupBy(*PAIR_KEYS, "category_docs")
        .agg(F.count("*").alias("hits"))
    )
    # A score cannot exceed the fraction of the category's documents containing the term, so prune terms early.
    hits = materialize(
        hits.join(sample_sizes, "category").filter(
            F.col("hits") / F.col("sampled") >= min_estimate
        )
    )
    overlap = F.col("hits") / F.col("sampled") * F.col("category_docs")
    # A term's largest category overlap is a lower bound on its document frequency, so use it to set the sampling rate.
    sample_rate = F.least(
        TERM_SAMPLE_FACTOR * docs_per_category / F.max(overlap), F.lit(1.0)
    ).alias("rate")
    postings = lookup_join(
        doc_terms, hits.groupBy("term_id").agg(sample_rate), ["term_id"]
    ).filter(hash_fraction < F.col("rate"))
    term_docs = (F.count_distinct("doc_id") / F.max("rate")).alias("term_docs")
    counts = hits.join(postings.groupBy("term_id").agg(term_docs), "term_id")

    both_docs = F.least(overlap, F.col("term_docs"))
    estimate = F.least(
        jaccard(both_docs, F.col("category_docs"), F.col("term_docs")), F.lit(1.0)
    )
    return counts.select(*PAIR_KEYS, estimate.alias("estimate")).filter(
        F.col("estimate") >= min_estimate
    )

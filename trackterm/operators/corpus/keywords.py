"""Keyword extraction for categories, and category suggestions for terms and documents, based on the set score."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackterm.functions.scores import chi_square, lift
from trackterm.operators.corpus.association import (
    PAIR_KEYS,
    category_term_jaccard_distinct,
    distinct_assignments,
    distinct_postings,
    distinct_doc_ids,
    set_overlaps,
)
from trackterm.operators.graphs import connected_components
from trackterm.operators.joins import lookup_join
from trackterm.operators.ranking import top_per_group
from trackterm.workspace import (
    materialize,
    materialize_and_measure,
    repartition_for_parallelism,
)

MIN_TESTED_DOCS = 5
THEME_MIN_DOCS = 3
THEME_MIN_JACCARD = Fraction(3, 20)
# The last digits of a floating-point sum depend on summation order, so round to this precision when ranking.
RANKING_DECIMALS = 9


def preferred_stems(stems: DataFrame) -> DataFrame:
    """Return one display ``stem`` per ``term_id``, choosing the smallest if the dictionary has several."""
    return stems.groupBy("term_id").agg(F.min("stem").alias("stem"))


def top_stems_per_category(
    doc_categories: DataFrame, doc_terms: DataFrame, stems: DataFrame, k: int = 20
) -> DataFrame:
    """Return the top ``k`` terms by score for each category, with their stem where the dictionary has one."""
    scores = category_term_jaccard_distinct(doc_categories, doc_terms)
    top_terms = top_per_group(scores, ["category"], [F.desc("jaccard"), "term_id"], k)
    with_stems = top_terms.join(preferred_stems(stems), "term_id", "left")
    return with_stems.select("category", "rank", "term_id", "stem", "jaccard")


def best_category_per_term(
    doc_categories: DataFrame, doc_terms: DataFrame
) -> DataFrame:
    """Return each term's top two categories and the number of categories it co-occurs with."""
    scores = materialize(category_term_jaccard_distinct(doc_categories, doc_terms))
    top_categories = top_per_group(
        scores, ["term_id"], [F.desc("jaccard"), "category"], 2
    )
    pivoted = top_categories.groupBy("term_id").agg(
        *(
            F.max(F.when(F.col("rank") == rank, F.col(name))).alias(prefix + name)
            for rank, prefix in [(1, ""), (2, "second_")]
            for name in ("category", "jaccard")
        )
    )
    return pivoted.join(
        scores.groupBy("term_id").agg(F.count("*").alias("categories")), "term_id"
    )


def shared_overlaps(doc_categories: DataFrame, doc_terms: DataFrame) -> DataFrame:
    """Compute set overlaps over the documents present in both inputs, adding their total count as ``documents``."""
    joined_ids = distinct_doc_ids(doc_categories).join(
        distinct_doc_ids(doc_terms), "doc_id"
    )
    shared_ids, metrics = materialize_and_measure(joined_ids, documents=F.count("*"))
    overlaps = set_overlaps(
        distinct_assignments(doc_categories).join(shared_ids, "doc_id", "left_semi"),
        distinct_postings(doc_terms).join(shared_ids, "doc_id", "left_semi"),
    )
    return overlaps.withColumn("documents", F.lit(metrics["documents"]).cast("bigint"))


def category_term_chi_square(
    doc_categories: DataFrame, doc_terms: DataFrame, min_docs: int = MIN_TESTED_DOCS
) -> DataFrame:
    """Compute ``lift`` and the ``chi_square`` independence test for pairs sharing at least ``min_docs`` documents."""
    pairs = shared_overlaps(doc_categories, doc_terms).filter(
        F.col("both_docs") >= min_docs
    )
    counts = [
        F.col(name) for name in ("both_docs", "category_docs", "term_docs", "documents")
    ]
    return pairs.select(
        *PAIR_KEYS,
        "both_docs",
        lift(*counts).alias("lift"),
        chi_square(*counts).alias("chi_square"),
    )


def suggest_document_categories(
    doc_categories: DataFrame, doc_terms: DataFrame, k: int = 3
) -> DataFrame:
    """Suggest the top ``k`` categories for each unlabelled document, ranked by the sum of its terms' scores."""
    unlabelled = materialize(
        distinct_postings(doc_terms).join(
            distinct_doc_ids(doc_categories), "doc_id", "left_anti"
        )
    )
    scores = category_term_jaccard_distinct(doc_categories, doc_terms)
    scored_postings = lookup_join(
        repartition_for_parallelism(unlabelled, "doc_id"), scores, ["term_id"]
    )
    totals = scored_postings.groupBy("doc_id", "category").agg(
        F.sum("jaccard").alias("score")
    )
    top_categories = top_per_group(
        totals, ["doc_id"], [F.round("score", RANKING_DECIMALS).desc(), "category"], k
    )
    return top_categories.select("doc_id", "rank", "category", "score")


def category_term_groups(
    doc_categories: DataFrame,
    doc_terms: DataFrame,
    min_docs: int = THEME_MIN_DOCS,
    min_jaccard: Fraction = THEME_MIN_JACCARD,
) -> DataFrame:
    """Find themes: connected components of strong category-term associations, labelled by their minimum category."""
    is_strong = (
        F.col("both_docs") * min_jaccard.denominator
        >= F.col("union_docs") * min_jaccard.numerator
    )
    strong_pairs = set_overlaps(doc_categories, doc_terms).filter(
        (F.col("both_docs") >= min_docs) & is_strong
    )
    # The prefix prevents collisions between category and term ids, and sorts every category before every term.
    edges = strong_pairs.select(
        F.concat(F.lit("category:"), "category").alias("a"),
        F.concat(F.lit("term:"), "term_id").alias("b"),
    )
    members = connected_components(edges)
    sizes = members.groupBy("component").agg(F.count("*").alias("theme_size"))
    node_parts = F.split("node", ":", 2)
    component_parts = F.split("component", ":", 2)
    return members.join(sizes, "component").select(
        node_parts[0].alias("kind"),
        node_parts[1].alias("name"),
        component_parts[1].alias("theme"),
        "theme_size",
    )

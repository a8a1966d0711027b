"""Greedy selection of a small keyword set that best matches each category.

A keyword set covers every document containing any of its terms, and its score is the Jaccard index of those documents
and the category's. Sets are built for all categories at once. Each candidate term tracks how many of its documents
``inside`` and ``outside`` the category are still uncovered, so each step only needs to join the documents newly
covered by the previous step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackterm.operators.corpus.association import (
    PAIR_KEYS,
    distinct_assignments,
    distinct_postings,
    set_overlaps,
)
from trackterm.operators.joins import Lookup
from trackterm.operators.ranking import top_per_group
from trackterm.workspace import materialize

MAX_TERMS = 5


def category_keyword_sets(
    doc_categories: DataFrame, doc_terms: DataFrame, max_terms: int = MAX_TERMS
) -> DataFrame:
    """Return ``(category, step, term_id, jaccard)`` for the term added at each step, while the score improves."""
    assignments = distinct_assignments(doc_categories)
    postings = materialize(distinct_postings(doc_terms))
    candidates = materialize(
        set_overlaps(assignments, postings).select(
            *PAIR_KEYS,
            F.col("both_docs").alias("inside"),
            (F.col("term_docs") - F.col("both_docs")).alias("outside"),
            F.lit(0).cast("bigint").alias("hits"),
            F.col("category_docs").alias("union_docs"),
        )
    )
    selected = Lookup(_select_best_terms(candidates, step=1), ["term_id"])
    for step in range(1, max_terms):
        covered_docs = (
            selected.join(postings)
            .groupBy("category", "doc_id")
            .agg(F.min("step").alias("step"))
        )
        newly_covered = covered_docs.filter(F.col("step") == step).drop("step")
        running_totals = selected.table.filter(F.col("step") == step).select(
            "category", "hits", "union_docs"
        )
        remaining = _subtract_covered_docs(
            candidates.drop("hits", "union_docs"), newly_covered, assignments, postings
        )
        candidates = materialize(remaining.join(running_totals, "category"))
        selected = Lookup(
            selected.table.unionByName(_select_best_terms(candidates, step + 1)),
            ["term_id"],
        )
    return selected.table.select(
        "category",
        "step",
        "term_id",
        (F.col("hits") / F.col("union_docs")).alias("jaccard"),
    )


def _select_best_terms(candidates: DataFrame, step: int) -> DataFrame:
    """Select the term that most improves each category's score, with the updated ``hits`` and ``union_docs``."""
    hits = F.col("hits") + F.col("inside")
    union_docs = F.col("union_docs") + F.col("outside")
    improving = candidates.filter(
        hits / union_docs > F.col("hits") / F.col("union_docs")
    )
    best = top_per_group(
        improving, ["category"], [(hits / union_docs).desc(), "term_id"], 1
    )
    return best.select(
        *PAIR_KEYS,
        F.lit(step).alias("step"),
        hits.alias("hits"),
        union_docs.alias("union_docs"),
    )


def _subtract_covered_docs(
    candidates: DataFrame,
    newly_covered: DataFrame,
    assignments: DataFrame,
    postings: DataFrame,
) -> DataFrame:
    """Subtract newly covered documents from the candidate counts and drop candidates with none left ``inside``."""
    flagged_docs = materialize(
        newly_covered.join(
            assignments.withColumn("is_inside", F.lit(True)),
            ["category", "doc_id"],
            "left",
        )
    )
    covered_counts = (
        flagged_docs.join(postings, "doc_id")
        .groupBy(*PAIR_KEYS)
        .agg(
            F.count("is_inside").alias("taken_inside"),
            F.count_if(F.isnull("is_inside")).alias("taken_outside"),
        )
    )
    remaining = [
        (F.col(side) - F.coalesce(f"taken_{side}", F.lit(0))).alias(side)
        for side in ("inside", "outside")
    ]
    return (
        candidates.join(covered_counts, PAIR_KEYS, "left")
        .select(*PAIR_KEYS, *remaining)
        .filter(F.col("inside") > 0)
    )

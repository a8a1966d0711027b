"""Category similarity, hierarchy and association rules, derived from co-occurrence in documents."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackterm.functions.nulls import all_not_null
from trackterm.functions.scores import jaccard
from trackterm.operators.cooccurrence import distinct_sets, item_overlaps, item_sizes
from trackterm.operators.corpus.association import distinct_assignments
from trackterm.operators.graphs import resolve_roots
from trackterm.operators.itemsets import association_rules, frequent_itemsets
from trackterm.operators.joins import lookup_join
from trackterm.workspace import materialize, scratch_scope

MIN_PARENT_COVERAGE = Fraction(9, 10)
MIN_RULE_DOCS = 5
MIN_RULE_SUPPORT = Fraction(1, 1000)
MIN_RULE_CATEGORIES = 3


def _label_sets(doc_categories: DataFrame) -> DataFrame:
    return materialize(distinct_sets(doc_categories, ["doc_id"], "category"))


def category_pair_jaccard(doc_categories: DataFrame) -> DataFrame:
    """Return the overlap of each co-occurring category pair as a count, a Jaccard index and a share of each side."""
    both_docs = F.col("both")
    size_a = F.col("size_a")
    size_b = F.col("size_b")
    return item_overlaps(_label_sets(doc_categories)).select(
        F.col("item_a").alias("category_a"),
        F.col("item_b").alias("category_b"),
        both_docs.alias("both_docs"),
        jaccard(both_docs, size_a, size_b).alias("jaccard"),
        (both_docs / size_a).alias("share_of_a"),
        (both_docs / size_b).alias("share_of_b"),
    )


def category_hierarchy(
    doc_categories: DataFrame, min_coverage: Fraction = MIN_PARENT_COVERAGE
) -> DataFrame:
    """Infer the category hierarchy.

    A category's ``parent`` is the smallest larger category that contains at least ``min_coverage`` of its documents.
    """
    label_sets = _label_sets(doc_categories)
    a = F.struct(F.col("size_a").alias("docs"), F.col("item_a").alias("category"))
    b = F.struct(F.col("size_b").alias("docs"), F.col("item_b").alias("category"))
    pairs = item_overlaps(label_sets).filter(F.col("size_a") != F.col("size_b"))
    pairs = pairs.select(
        "both", F.least(a, b).alias("narrow"), F.greatest(a, b).alias("broad")
    )
    candidates = pairs.filter(
        F.col("both") * min_coverage.denominator
        >= F.col("narrow.docs") * min_coverage.numerator
    )
    parents = candidates.groupBy(F.col("narrow.category").alias("node")).agg(
        F.min("broad")["category"].alias("parent")
    )

    tree = materialize(
        item_sizes(label_sets).toDF("node", "docs").join(parents, "node", "left")
    )
    hierarchy = tree.join(resolve_roots(tree.select("node", "parent")), "node")
    return hierarchy.select(
        F.col("node").alias("category"), "docs", "parent", "root", "depth"
    )


def missing_parent_labels(doc_categories: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Return ``(doc_id, category, parent)`` for each assignment whose document is missing the parent category."""
    assignments = distinct_assignments(doc_categories)
    implied = lookup_join(
        assignments,
        hierarchy.filter(all_not_null("parent")).select("category", "parent"),
        ["category"],
    )
    missing = implied.join(
        assignments.toDF("doc_id", "parent"), ["doc_id", "parent"], "left_anti"
    )
    return missing.select("doc_id", "category", "parent")


def category_rules(
    doc_categories: DataFrame,
    min_docs: int = MIN_RULE_DOCS,
    min_support: Fraction = MIN_RULE_SUPPORT,
    min_categories: int = MIN_RULE_CATEGORIES,
) -> DataFrame:
    """Mine association rules that predict each member of a frequent category set from the other members.

    A set is frequent if it occurs in at least ``min_docs`` documents and meets ``min_support``. Infrequent categories
    are filtered out before each document's labels are collected, so one-off codes cannot inflate the label arrays.
    """
    with scratch_scope(doc_categories.sparkSession) as keep_result:
        assignments = materialize(
            distinct_assignments(
                doc_categories.filter(all_not_null("doc_id", "category"))
            )
        )
        doc_count = assignments.select("doc_id").distinct().count()
        min_count = max(min_docs, math.ceil(doc_count * min_support))
        frequent = (
            assignments.groupBy("category")
            .count()
            .filter(F.col("count") >= min_count)
            .select("category")
        )
        label_sets = _label_sets(lookup_join(assignments, frequent, ["category"]))
        rules = association_rules(
            frequent_itemsets(label_sets, min_count), doc_count, min_categories
        )
        return keep_result(rules.withColumnRenamed("count", "docs"))

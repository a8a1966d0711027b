"""Frequent itemset mining and association rules.

Itemsets are extended by one item per iteration, in sorted order. Each tracks the *suffixes* of the baskets containing
it, with identical suffixes merged into one weighted row. Only frequent itemsets are extended, which avoids enumerating
every subset of a basket, and partial aggregation prevents skew even for an itemset found in a third of all baskets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackterm.operators.joins import union_all
from trackterm.workspace import (
    materialize,
    materialize_and_measure,
    release_materialized,
)


def frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Return ``(itemset, count)`` for every non-empty itemset, of any size, found in at least ``min_count`` baskets.

    ``baskets`` must have sorted, deduplicated ``items`` and a ``groups`` count of the baskets each row represents.
    """
    suffixes = baskets.select(
        F.slice("items", 1, 0).alias("stem"), F.col("items").alias("rest"), "groups"
    )
    levels = []
    while True:
        candidates = suffixes.select("*", F.posexplode("rest").alias("place", "item"))
        candidates = candidates.withColumn(
            "itemset", F.array_append("stem", F.col("item"))
        )
        support_counts = candidates.groupBy("itemset").agg(
            F.sum("groups").alias("count")
        )
        levels.append(materialize(support_counts.filter(F.col("count") >= min_count)))

        extendable = candidates.filter(F.col("place") + 1 < F.size("rest")).join(
            levels[-1], "itemset", "left_semi"
        )
        next_suffix = F.slice("rest", F.col("place") + 2, F.size("rest"))
        previous = suffixes
        merged = (
            extendable.groupBy("itemset", next_suffix)
            .sum("groups")
            .toDF(*suffixes.columns)
        )
        suffixes, metrics = materialize_and_measure(merged, rows=F.count("*"))
        release_materialized(previous)
        if not metrics["rows"]:
            return union_all(*levels)


def association_rules(
    itemsets: DataFrame, basket_count: int, min_items: int = 2
) -> DataFrame:
    """Generate one rule per member of each itemset with at least ``min_items`` items.

    ``itemsets`` comes from :func:`frequent_itemsets`, and ``basket_count`` is the total number of baskets.
    Returns ``(antecedent, consequent, count, support, confidence, lift)``.
    """
    rules = itemsets.filter(F.size("itemset") >= min_items).withColumn(
        "consequent", F.explode("itemset")
    )
    rules = rules.withColumn(
        "antecedent", F.array_remove("itemset", F.col("consequent"))
    )
    item_counts = (
        itemsets.filter(F.size("itemset") == 1)
        .select(F.col("itemset")[0], "count")
        .toDF("consequent", "alone")
    )
    rules = rules.join(itemsets.toDF("antecedent", "without"), "antecedent").join(
        item_counts, "consequent"
    )
    confidence = F.col("count") / F.col("without")
    return rules.select(
        "antecedent",
        "consequent",
        "count",
        (F.col("count") / basket_count).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("alone") / basket_count)).alias("lift"),
    )

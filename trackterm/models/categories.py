"""Multi-label classifier that predicts a document's categories from its terms.

Each category has a profile: all terms significantly associated with it, each weighted by how much its presence raises
the probability of the category. A document's score is the sum of its term weights divided by the square root of its
length. Each category uses the threshold that maximises F1 on the training documents. Training is count-based, so it
takes a fixed number of passes regardless of the number of categories.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackterm.functions.scores import chi_square
from trackterm.operators.corpus.association import (
    PAIR_KEYS,
    category_doc_counts,
    distinct_assignments,
    distinct_postings,
    distinct_doc_ids,
)
from trackterm.operators.corpus.keywords import shared_overlaps
from trackterm.operators.joins import Lookup
from trackterm.workspace import materialize

# Chi-square critical value for a category-term pair at p = 0.001.
MIN_CHI_SQUARE = 10.83
MIN_TERM_DOCS = 2
# Pseudo-count of documents without the category, which keeps a rare term from getting full weight.
SMOOTHING_DOCS = 2
# Scores are quantised to steps of this size, which bounds the threshold search.
SCORE_STEP = 0.002


def _score_documents(profiles: Lookup, postings: DataFrame) -> DataFrame:
    doc_lengths = postings.groupBy("doc_id").agg(F.count("*").alias("length"))
    weight_sums = (
        profiles.join(postings)
        .groupBy("doc_id", "category")
        .agg(F.sum("weight").alias("total"))
    )
    score = F.floor(F.col("total") / F.sqrt("length") / SCORE_STEP)
    return weight_sums.join(doc_lengths, "doc_id").select(
        "doc_id", "category", score.alias("score")
    )


@dataclass(frozen=True)
class CategoryClassifier:
    profiles: Lookup
    thresholds: Lookup

    @classmethod
    def fit(cls, doc_categories: DataFrame, doc_terms: DataFrame) -> CategoryClassifier:
        """Train on the documents present in both inputs; all others are ignored."""
        postings = materialize(
            distinct_postings(doc_terms).join(
                distinct_doc_ids(doc_categories), "doc_id"
            )
        )
        labels = materialize(
            distinct_assignments(doc_categories).join(
                distinct_doc_ids(postings), "doc_id"
            )
        )

        n_both, n_category, n_term, n_total = map(
            F.col, ("both_docs", "category_docs", "term_docs", "documents")
        )
        weight = (n_both - n_term * (n_category / n_total)) / (n_term + SMOOTHING_DOCS)
        candidates = shared_overlaps(labels, postings).filter(
            (n_both >= MIN_TERM_DOCS) & (weight > 0)
        )
        significant = candidates.filter(
            chi_square(n_both, n_category, n_term, n_total) >= MIN_CHI_SQUARE
        )
        profiles = Lookup(
            significant.select(*PAIR_KEYS, weight.alias("weight")), ["term_id"]
        )

        positives = labels.withColumn("hit", F.lit(True))
        scored = _score_documents(profiles, postings).join(
            positives, ["doc_id", "category"], "left"
        )
        histogram = scored.groupBy("category", "score").agg(
            F.count("hit").alias("hits"), F.count("*").alias("stories")
        )
        score_window = Window.partitionBy("category").orderBy(F.desc("score"))
        f1 = (
            2
            * F.sum("hits").over(score_window)
            / (F.sum("stories").over(score_window) + n_category)
        )
        f1_curves = histogram.join(category_doc_counts(labels), "category").withColumn(
            "f1", f1
        )
        thresholds = f1_curves.groupBy("category").agg(
            F.max(F.struct("f1", "score"))["score"].alias("threshold")
        )
        return cls(profiles, Lookup(thresholds, ["category"]))

    def predict(self, documents: DataFrame, doc_terms: DataFrame) -> DataFrame:
        """Return ``(doc_id, categories)`` with a sorted, possibly empty list for each of the distinct ``documents``."""
        scores = _score_documents(
            self.profiles, materialize(distinct_postings(doc_terms))
        )
        accepted = self.thresholds.join(scores).filter(
            F.col("score") >= F.col("threshold")
        )
        predictions = accepted.groupBy("doc_id").agg(
            F.sort_array(F.collect_set("category")).alias("categories")
        )
        categories = F.coalesce("categories", F.array().cast("array<string>"))
        return documents.join(predictions, "doc_id", "left").select(
            "doc_id", categories.alias("categories")
        )


def evaluate_predictions(
    predictions: DataFrame, doc_categories: DataFrame
) -> DataFrame:
    """Compute precision, recall and F1 per category over the predicted documents that have labels.

    A metric is null when its denominator is zero, such as the precision of a category that was never predicted.
    """
    predictions = materialize(predictions)
    labels = distinct_assignments(doc_categories)
    labelled = predictions.join(labels, "doc_id", "left_semi")
    predicted = labelled.select(
        "doc_id",
        F.explode("categories").alias("category"),
        F.lit(True).alias("is_predicted"),
    )
    assigned = labels.join(predictions, "doc_id", "left_semi").withColumn(
        "is_assigned", F.lit(True)
    )
    counts = (
        predicted.join(assigned, ["doc_id", "category"], "full")
        .groupBy("category")
        .agg(
            F.count("is_assigned").alias("assigned"),
            F.count("is_predicted").alias("predicted"),
            F.count_if(F.col("is_assigned") & F.col("is_predicted")).alias("correct"),
        )
    )
    return counts.withColumns(
        {
            "precision": F.try_divide("correct", "predicted"),
            "recall": F.try_divide("correct", "assigned"),
            "f1": 2 * F.col("correct") / (F.col("assigned") + F.col("predicted")),
        }
    )

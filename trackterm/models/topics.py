"""Learn latent topics from an unlabelled corpus and relate them to the editorial categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackterm.models.factorization import fit_topics, assign_dominant_topics
from trackterm.models.vectors import MIN_DOC_FREQUENCY, model_vectors, unit_vectors
from trackterm.operators.corpus.association import set_overlaps
from trackterm.operators.corpus.keywords import preferred_stems
from trackterm.operators.ranking import top_per_group
from trackterm.workspace import materialize, repartition_for_parallelism

TOPICS = 20
ITERATIONS = 10
TOP_STEMS = 10
TOP_CATEGORIES = 3


def story_topics(
    doc_terms: DataFrame,
    k: int = TOPICS,
    iterations: int = ITERATIONS,
    seed: int = 0,
    min_stories: int = MIN_DOC_FREQUENCY,
) -> DataFrame:
    """Return ``(doc_id, topic, share)``: each document's dominant topic and its share of the mixture.

    Topics come from a non-negative factorization of all document term vectors, restricted to terms with a positive
    weight in at least ``min_stories`` documents. Documents without any such term are omitted.
    """
    vectors, dimensions = model_vectors(
        materialize(unit_vectors(doc_terms)), k, min_stories
    )
    vectors = repartition_for_parallelism(materialize(vectors), "doc_id")
    return materialize(
        assign_dominant_topics(
            vectors, fit_topics(vectors, dimensions, k, iterations, seed)
        )
    )


def describe_topics(
    topics: DataFrame, doc_categories: DataFrame, doc_terms: DataFrame, stems: DataFrame
) -> DataFrame:
    """Summarise each dominant topic from :func:`story_topics`, with its document count in ``stories``.

    Terms and categories are ranked by the Jaccard index between their documents and the topic's. ``stems`` holds the
    top terms, falling back to the term id when missing from the dictionary. ``categories`` holds the top categories and
    ``jaccards`` their scores. All lists are sorted by descending score.
    """

    def top_matches(
        overlaps: DataFrame, topic_col: str, label_col: str, k: int
    ) -> DataFrame:
        return top_per_group(
            overlaps.withColumnRenamed(topic_col, "topic"),
            ["topic"],
            [F.desc("jaccard"), label_col],
            k,
        )

    def collect_by_rank(value: Column) -> Column:
        return F.sort_array(F.collect_list(F.struct("rank", value.alias("value"))))[
            "value"
        ]

    term_overlaps = set_overlaps(
        topics.withColumnRenamed("topic", "category"), doc_terms
    )
    terms = top_matches(term_overlaps, "category", "term_id", TOP_STEMS).join(
        preferred_stems(stems), "term_id", "left"
    )
    topic_stems = terms.groupBy("topic").agg(
        collect_by_rank(F.coalesce("stem", "term_id")).alias("stems")
    )

    category_overlaps = set_overlaps(
        doc_categories, topics.withColumnRenamed("topic", "term_id")
    )
    topic_categories = (
        top_matches(category_overlaps, "term_id", "category", TOP_CATEGORIES)
        .groupBy("topic")
        .agg(
            collect_by_rank(F.col("category")).alias("categories"),
            collect_by_rank(F.col("jaccard")).alias("jaccards"),
        )
    )

    topic_stats = topics.groupBy("topic").agg(
        F.count("*").alias("stories"), F.avg("share").alias("mean_share")
    )
    summary = topic_stats.join(topic_stems, "topic").join(
        topic_categories, "topic", "left"
    )
    return summary.withColumns(
        {name: F.coalesce(name, F.array()) for name in ("categories", "jaccards")}
    )

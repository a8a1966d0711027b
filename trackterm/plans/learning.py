"""Queries that fit and apply models. Supervised models are applied only to held-out data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackterm.models import anomalies, clusters, routes, topics
from trackterm.models.arrivals import ArrivalForecaster
from trackterm.models.categories import CategoryClassifier, evaluate_predictions
from trackterm.models.forecast import PositionForecaster
from trackterm.models.status import StatusClassifier
from trackterm.plans.inputs import load_corpus, postings, reports, stems
from trackterm.sources.corpus_files import (
    explode_postings,
    is_training_file,
    parse_assignments,
    vector_documents,
)
from trackterm.sources.tables import load_table

HOLDOUT_MODULUS = 5


def split_vessels(all_reports: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split reports into training and holdout sets, holding out vessels whose MMSI is divisible by five."""
    is_holdout = F.col("mmsi") % HOLDOUT_MODULUS == 0
    return all_reports.filter(~is_holdout), all_reports.filter(is_holdout)


def status_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the navigational status of held-out vessels from their movement."""
    train_reports, holdout_reports = split_vessels(reports(spark, data_dir))
    return StatusClassifier.fit(train_reports).predict(holdout_reports.drop("status"))


def position_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out vessel's position at each report from its previous report."""
    train_reports, holdout_reports = split_vessels(reports(spark, data_dir))
    return PositionForecaster.fit(train_reports).predict(holdout_reports)


def arrival_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the destination and minutes to arrival for each held-out vessel under way."""
    train_reports, holdout_reports = split_vessels(reports(spark, data_dir))
    return ArrivalForecaster.fit(train_reports).predict(holdout_reports)


def route_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find common sea routes, each with its traffic volume and a representative track."""
    return routes.route_patterns(reports(spark, data_dir))


def passage_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each vessel passage with the route it followed."""
    return routes.passage_routes(reports(spark, data_dir))


def abnormal_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each trip relative to normal traffic in the same area."""
    return anomalies.score_trip_anomalies(reports(spark, data_dir))


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a classifier on the training files and predict categories for documents found only in the test files."""
    vector_lines = load_table(spark, data_dir, "vector_lines")
    train_lines = vector_lines.filter(is_training_file())
    test_lines = vector_lines.filter(~is_training_file())
    labels = parse_assignments(load_table(spark, data_dir, "topic_lines"))
    test_only_docs = vector_documents(test_lines).join(
        vector_documents(train_lines), "doc_id", "left_anti"
    )
    return CategoryClassifier.fit(labels, explode_postings(train_lines)).predict(
        test_only_docs, explode_postings(test_lines)
    )


def category_classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate test set predictions against the delivered assignments for each category."""
    labels = parse_assignments(load_table(spark, data_dir, "topic_lines"))
    return evaluate_predictions(category_classifier(spark, data_dir), labels)


def story_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored documents into 20 clusters, with each document's similarity to its cluster centroid."""
    return clusters.cluster_documents(postings(spark, data_dir))


def latent_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract 20 latent topics from the stored documents, with each topic's stems and closest categories."""
    doc_categories, doc_terms = load_corpus(spark, data_dir)
    return topics.describe_topics(
        topics.story_topics(doc_terms),
        doc_categories,
        doc_terms,
        stems(spark, data_dir),
    )

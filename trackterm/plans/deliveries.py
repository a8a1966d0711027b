"""Queries over the raw files of a document delivery."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from trackterm.jobs import ingest
from trackterm.jobs.association import run_association
from trackterm.jobs.delivery import StoredCorpus
from trackterm.operators.corpus.quality import jaccard_drift, split_overlaps
from trackterm.plans.association import stem_scores_sql
from trackterm.plans.inputs import (
    DELIVERY_SQL,
    STEMS_SQL,
    load_corpus,
    overlaps_sql,
    unpack_text_files,
)
from trackterm.sources import corpus_files
from trackterm.sources.tables import load_table
from trackterm.sources.text_files import union_shards, unpack_files
from trackterm.workspace import new_scratch_path

_IS_TRAINING_SQL = "ends_with(src_file, 'train.dat')"


def _unpack_vector_files(spark: SparkSession, data_dir: str, chosen: Column) -> str:
    return unpack_files(
        load_table(spark, data_dir, "vector_lines").filter(chosen),
        new_scratch_path(spark, "vectors"),
    )


def _unpack_train_test_vectors(spark: SparkSession, data_dir: str) -> list[str]:
    """Unpack the training and test vector files into separate directories and return both paths."""
    is_training = corpus_files.is_training_file()
    return [
        _unpack_vector_files(spark, data_dir, is_training),
        _unpack_vector_files(spark, data_dir, ~is_training),
    ]


VECTOR_FILE_LINES_SQL = "SELECT line FROM vector_lines"


def vector_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the training and test vector files into a single DataFrame."""
    return union_shards(spark, _unpack_train_test_vectors(spark, data_dir))


DELIVERED_ASSIGNMENTS_SQL = f"WITH {DELIVERY_SQL} SELECT * FROM delivered_topics"


def delivered_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read category assignments from the delivered files."""
    return corpus_files.read_category_assignments(
        spark, unpack_text_files(spark, data_dir, "topic_lines")
    )


def topic_assignment_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the delivered assignments into a table, quarantining single-field lines."""
    input_dir = unpack_text_files(spark, data_dir, "topic_lines")
    output_dir = new_scratch_path(spark, "assignments")
    return ingest.ingest_assignments(
        spark, input_dir, f"{output_dir}/table", f"{output_dir}/rejected"
    )


DELIVERED_POSTINGS_SQL = (
    f"WITH {DELIVERY_SQL} SELECT doc_id, term_id, weight FROM delivered_terms"
)


def archived_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivery's postings directly from the ``vector_lines`` table."""
    return corpus_files.explode_postings(load_table(spark, data_dir, "vector_lines"))


def delivered_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read postings from the delivered vector files."""
    return corpus_files.read_term_vectors(
        spark, unpack_text_files(spark, data_dir, "vector_lines")
    )


def term_vector_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest postings from all delivered vector files into a table."""
    input_dir = unpack_text_files(spark, data_dir, "vector_lines")
    return ingest.ingest_term_vectors(
        spark, input_dir, new_scratch_path(spark, "postings")
    )


DICTIONARY_ENTRIES_SQL = f"WITH {STEMS_SQL} SELECT * FROM stems"


def dictionary_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all entries from the stem dictionary file, including duplicates."""
    return corpus_files.read_stem_dictionary(
        spark, unpack_text_files(spark, data_dir, "stem_lines")
    )


STEM_DICTIONARY_SQL = f"""WITH {STEMS_SQL}
SELECT term_id, stem, count(*) AS line_count,
       count(*) OVER (PARTITION BY term_id) > 1 OR count(*) OVER (PARTITION BY stem) > 1 AS ambiguous
FROM stems GROUP BY term_id, stem"""


def stem_dictionary_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stem dictionary, flagging mappings that are not one-to-one and quarantining single-field lines."""
    input_dir = unpack_text_files(spark, data_dir, "stem_lines")
    output_dir = new_scratch_path(spark, "dictionary")
    return ingest.ingest_stem_dictionary(
        spark, input_dir, f"{output_dir}/table", f"{output_dir}/rejected"
    )


DELIVERY_SCORES_SQL = f"""WITH {DELIVERY_SQL}, {overlaps_sql("delivered_topics", "delivered_terms", distinct=False)}
SELECT category, term_id, jaccard FROM scored"""


def category_term_jaccard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the association job on all delivered files."""
    topics_dir = unpack_text_files(spark, data_dir, "topic_lines")
    vectors_dir = unpack_text_files(spark, data_dir, "vector_lines")
    return run_association(
        spark, topics_dir, vectors_dir, new_scratch_path(spark, "scores")
    )


TRAINING_SCORES_SQL = f"""WITH {DELIVERY_SQL}, training AS (SELECT * FROM delivered_terms WHERE {_IS_TRAINING_SQL}),
{overlaps_sql("delivered_topics", "training", distinct=False)}
SELECT category, term_id, jaccard FROM scored"""


def category_term_jaccard_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the association job on all assignments but only the training vectors."""
    vectors_dir = _unpack_vector_files(spark, data_dir, corpus_files.is_training_file())
    return run_association(
        spark,
        unpack_text_files(spark, data_dir, "topic_lines"),
        vectors_dir,
        new_scratch_path(spark, "scores"),
    )


DELIVERY_STEM_SCORES_SQL = f"WITH {DELIVERY_SQL}, {STEMS_SQL}, {stem_scores_sql('delivered_topics', 'delivered_terms')}"


def category_stem_jaccard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the association job with the stem dictionary so scores are keyed by stem instead of term ID."""
    topics_dir = unpack_text_files(spark, data_dir, "topic_lines")
    vectors_dir = unpack_text_files(spark, data_dir, "vector_lines")
    stems_dir = unpack_text_files(spark, data_dir, "stem_lines")
    return run_association(
        spark,
        topics_dir,
        vectors_dir,
        new_scratch_path(spark, "scores"),
        dictionary=stems_dir,
    )


UPSERTED_SCORES_SQL = f"""WITH {DELIVERY_SQL},
topics AS (FROM story_topics ANTI JOIN delivered_topics USING (doc_id) UNION ALL BY NAME FROM delivered_topics),
terms AS (FROM story_terms ANTI JOIN vectors USING (doc_id) UNION ALL BY NAME FROM delivered_terms),
{overlaps_sql("topics", "terms", distinct=True)}
SELECT category, term_id, jaccard FROM scored"""


def jaccard_delivery_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivered documents into a copy of the stored corpus and return its set-based Jaccard scores."""
    corpus = StoredCorpus(spark, new_scratch_path(spark, "corpus"))
    corpus.seed(*load_corpus(spark, data_dir))
    corpus.apply(
        load_table(spark, data_dir, "topic_lines"),
        load_table(spark, data_dir, "vector_lines"),
    )
    return corpus.scores()


def _split_scores_sql(name: str, condition: str) -> str:
    topics_sql = f"(FROM delivered_topics WHERE doc_id IN (SELECT doc_id FROM vectors WHERE {condition}))"
    return overlaps_sql(
        topics_sql,
        f"(FROM delivered_terms WHERE {condition})",
        distinct=True,
        name=name,
    )


TRAIN_TEST_DRIFT_SQL = f"""WITH {DELIVERY_SQL},
{_split_scores_sql("train", _IS_TRAINING_SQL)}, {_split_scores_sql("test", f"NOT {_IS_TRAINING_SQL}")}
SELECT category, term_id, coalesce(train.both_docs, 0) AS train_docs, coalesce(test.both_docs, 0) AS test_docs,
       coalesce(train.jaccard, 0) AS train_jaccard, coalesce(test.jaccard, 0) AS test_jaccard
FROM train FULL JOIN test USING (category, term_id) WHERE train_docs >= 3 OR test_docs >= 3"""


def jaccard_train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare set-based Jaccard scores between the training and test splits."""
    doc_categories = corpus_files.parse_assignments(
        load_table(spark, data_dir, "topic_lines")
    )
    vector_lines = load_table(spark, data_dir, "vector_lines")
    is_training = corpus_files.is_training_file()
    train_scores, test_scores = (
        split_overlaps(
            doc_categories,
            corpus_files.vector_documents(lines),
            corpus_files.explode_postings(lines),
        )
        for lines in (
            vector_lines.filter(is_training),
            vector_lines.filter(~is_training),
        )
    )
    return jaccard_drift(train_scores, test_scores)

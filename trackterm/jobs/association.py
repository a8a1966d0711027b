"""Compute category association scores from raw corpus files and write them as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackterm.jobs.ingest import default_quarantine_path, quarantine_short_lines
from trackterm.operators.corpus.association import (
    attach_stems,
    category_stem_jaccard,
    category_term_jaccard,
    category_term_jaccard_distinct,
)
from trackterm.sources.corpus_files import (
    parse_assignments,
    parse_stems,
    read_term_vectors,
)
from trackterm.sources.sinks import write_tuple_text
from trackterm.sources.text_files import Paths, union_shards
from trackterm.workspace import materialize


def publish_scores(scores: DataFrame, output_path: str) -> DataFrame:
    """Overwrite ``output_path`` with one ``(category,term,jaccard)`` line per row and return the scores.

    The scores are materialized before writing, so a failure caused by bad input leaves the previous output intact.
    """
    scores = materialize(scores)
    write_tuple_text(scores, output_path)
    return scores


def run_association(
    spark: SparkSession,
    assignment_paths: Paths,
    vector_paths: Paths,
    output_path: str,
    dictionary: Paths | None = None,
    distinct: bool = False,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Compute the Jaccard score of every category and term that co-occur in a document.

    If ``dictionary`` is given, terms are mapped to stems. If ``distinct`` is set, duplicate rows count once. Assignment
    and dictionary lines with a single field are written to ``quarantine_path`` (default: ``<output_path>_rejected``).
    """
    quarantine_path = quarantine_path or default_quarantine_path(output_path)
    assignment_lines = union_shards(spark, assignment_paths)
    quarantine_short_lines(assignment_lines, f"{quarantine_path}/assignments")
    doc_categories = parse_assignments(assignment_lines)
    doc_terms = read_term_vectors(spark, vector_paths)
    if dictionary is None:
        score_fn = category_term_jaccard_distinct if distinct else category_term_jaccard
        return publish_scores(score_fn(doc_categories, doc_terms), output_path)

    dictionary_lines = union_shards(spark, dictionary)
    quarantine_short_lines(dictionary_lines, f"{quarantine_path}/dictionary")
    stems = parse_stems(dictionary_lines)
    if distinct:
        doc_stems = attach_stems(doc_terms, stems).withColumnRenamed("stem", "term_id")
        scores = category_term_jaccard_distinct(
            doc_categories, doc_stems
        ).withColumnRenamed("term_id", "stem")
    else:
        scores = category_stem_jaccard(doc_categories, doc_terms, stems)
    return publish_scores(scores, output_path)

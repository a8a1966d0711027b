"""Test category-term Jaccard scores against hand-computed values on a small corpus."""

from __future__ import annotations

import math

import pytest

from tests.builders import (
    make_assignments_df,
    read_part_lines,
    make_postings_df,
    write_lines,
)
from tests.comparison import assert_rows
from trackterm.jobs.association import run_association
from trackterm.operators.corpus import association
from trackterm.sources.corpus_files import read_category_assignments, read_term_vectors

# Document 2 has two categories, 4 has none, 5 has no vector and 6 an empty one. Term 40 is not in the dictionary.
FILES = {
    "topics.txt": [
        "ECAT 1 1",
        "ECAT 2 1",
        "GCAT 2 1",
        "",
        "GCAT 3 1",
        " LONELY ",
        "GCAT 5 1",
    ],
    "vectors_a.dat": ["1  10:0.5 20:0.25", "2  10:0.7 30:0.0"],
    "vectors_b.dat": ["3  30:0.9 40:0.1", "4  10:0.2 50:0.3", "6"],
    "stems.txt": [
        "market 10 1.5",
        "price 20 2.5",
        "govern 30 2.0",
        "orphan 50 3.0",
        "stray",
    ],
}
SCORES = [
    ("ECAT", "10", 2 / 3),
    ("ECAT", "20", 1 / 2),
    ("ECAT", "30", 1 / 3),
    ("GCAT", "10", 1 / 5),
    ("GCAT", "30", 2 / 3),
    ("GCAT", "40", 1 / 3),
]
STEMS = {"10": "market", "20": "price", "30": "govern"}


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    return {
        name: write_lines(corpus_dir / name, lines) for name, lines in FILES.items()
    }


@pytest.fixture(scope="module")
def vectors(files):
    return [files["vectors_a.dat"], files["vectors_b.dat"]]


@pytest.fixture(scope="module")
def corpus(spark, files, vectors):
    return read_category_assignments(spark, files["topics.txt"]), read_term_vectors(
        spark, vectors
    )


def test_doc_counts_are_computed_before_join(corpus):
    doc_categories, doc_terms = corpus
    assert_rows(
        association.category_doc_counts(doc_categories), [("ECAT", 2), ("GCAT", 3)]
    )
    assert_rows(
        association.term_doc_counts(doc_terms),
        [("10", 3), ("20", 1), ("30", 2), ("40", 1), ("50", 1)],
    )


def test_raw_and_distinct_scores_match_without_duplicates(corpus):
    assert_rows(association.category_term_jaccard(*corpus), SCORES)
    assert_rows(association.category_term_jaccard_distinct(*corpus), SCORES)


@pytest.mark.parametrize(
    ("assignments", "postings", "raw_score"),
    [(1, 1, 1.0), (2, 1, 2.0), (1, 2, math.inf), (1, 3, -3.0)],
)
def test_duplicates_affect_only_raw_score(spark, assignments, postings, raw_score):
    corpus = make_assignments_df(spark, [("1", "C")] * assignments), make_postings_df(
        spark, [("1", "t")] * postings
    )
    assert_rows(association.category_term_jaccard(*corpus), [("C", "t", raw_score)])
    assert_rows(association.category_term_jaccard_distinct(*corpus), [("C", "t", 1.0)])


def test_job_writes_tuples_and_rejects_lines_with_missing_fields(
    spark, files, vectors, tmp_path
):
    assert_rows(
        run_association(spark, files["topics.txt"], vectors, str(tmp_path / "scores")),
        SCORES,
    )
    assert read_part_lines(tmp_path / "scores") == [
        f"({category},{term},{score})" for category, term, score in SCORES
    ]
    assert read_part_lines(tmp_path / "scores_rejected" / "assignments") == [" LONELY "]


@pytest.mark.parametrize("distinct", [False, True])
def test_job_with_dictionary_drops_unknown_terms(
    spark, files, vectors, tmp_path, distinct
):
    output_dir = str(tmp_path / "scores")
    scores_df = run_association(
        spark, files["topics.txt"], vectors, output_dir, files["stems.txt"], distinct
    )
    assert scores_df.columns == ["category", "stem", "jaccard"]
    assert_rows(
        scores_df,
        [
            (category, STEMS[term], score)
            for category, term, score in SCORES
            if term in STEMS
        ],
    )
    assert read_part_lines(tmp_path / "scores_rejected" / "dictionary") == ["stray"]


def test_rerun_with_fewer_files_overwrites_previous_output(
    spark, files, vectors, tmp_path
):
    output_dir = tmp_path / "scores"
    run_association(spark, files["topics.txt"], vectors, str(output_dir))
    run_association(spark, files["topics.txt"], files["vectors_b.dat"], str(output_dir))
    assert read_part_lines(output_dir) == [f"(GCAT,30,{1 / 3})", f"(GCAT,40,{1 / 3})"]

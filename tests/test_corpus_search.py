"""Test keyword set and term pair searches against brute-force reference implementations."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict
from fractions import Fraction

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.builders import make_assignments_df, make_postings_df
from tests.comparison import assert_rows, rows_of
from trackterm.operators.corpus.keyword_sets import category_keyword_sets
from trackterm.operators.corpus.term_pairs import term_pair_jaccard
from trackterm.plans import inputs


def group_doc_ids(rows: list[tuple]) -> dict[str, set[str]]:
    docs_by_label = defaultdict(set)
    for doc_id, label, *_ in rows:
        docs_by_label[label].add(doc_id)
    return docs_by_label


def greedy_keywords(assignments: list[tuple], postings: list[tuple]) -> list[tuple]:
    docs_by_term, steps = group_doc_ids(postings), []
    for category, category_docs in group_doc_ids(assignments).items():
        candidates = {
            term: docs for term, docs in docs_by_term.items() if docs & category_docs
        }
        matched_docs, score = set(), 0.0
        for step in range(1, 6):
            scored_candidates = (
                (
                    -len((matched_docs | docs) & category_docs)
                    / len(matched_docs | docs | category_docs),
                    term,
                )
                for term, docs in candidates.items()
            )
            neg_score, term = min(scored_candidates, default=(0.0, None))
            if -neg_score <= score:
                break
            matched_docs, score = matched_docs | docs_by_term[term], -neg_score
            steps.append((category, step, term, score))
    return steps


def test_keyword_sets_match_reference_on_edge_cases(spark):
    tables = generate_edge_case_tables()
    assignments = tables["story_topics"]
    postings = tables["story_terms"]
    result_df = category_keyword_sets(
        make_assignments_df(spark, assignments), make_postings_df(spark, postings)
    )
    assert_rows(result_df, greedy_keywords(assignments, postings))


def test_keyword_sets_match_reference_on_typical_corpus(spark, data_root):
    corpus = inputs.load_corpus(spark, f"{data_root}/sf0.01")
    assert_rows(category_keyword_sets(*corpus), greedy_keywords(*map(rows_of, corpus)))


@pytest.mark.parametrize(
    ("min_docs", "min_jaccard"),
    [(5, Fraction(1, 5)), (1, Fraction(1, 2)), (8, Fraction(1, 10))],
)
def test_finds_all_term_pairs_including_those_cooccurring_mostly_in_long_docs(
    spark, min_docs, min_jaccard
):
    rng = random.Random(5)
    postings = []
    for doc_id in range(300):
        doc_length = rng.choice([3, 5, 8, 12, 20]) if doc_id >= 9 else 150 + 30 * doc_id
        postings += [
            (str(doc_id), f"t{int(400 * rng.random() ** 2)}") for _ in range(doc_length)
        ]
    expected = []
    for (term_a, docs_a), (term_b, docs_b) in itertools.combinations(
        sorted(group_doc_ids(postings).items()), 2
    ):
        intersection_size = len(docs_a & docs_b)
        union_size = len(docs_a | docs_b)
        if (
            intersection_size >= min_docs
            and Fraction(intersection_size, union_size) >= min_jaccard
        ):
            expected.append(
                (term_a, term_b, intersection_size, intersection_size / union_size)
            )

    assert len(expected) > 20
    assert_rows(
        term_pair_jaccard(make_postings_df(spark, postings), min_docs, min_jaccard),
        expected,
    )

"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from tests.comparison import assert_rows, rows_of
from tests.llm.samples import (
    reference_connected_components,
    make_docs_df,
    make_edge_case_documents,
    generate_words,
)
from tests.test_execution_plans import get_final_plan
from trackterm.llm import ngram_join, queries
from trackterm.llm.ngram_join import JaccardJoin, drop_near_duplicates
from trackterm.operators.joins import union_all


def shingle_set(text: str | None, size: int = 5) -> frozenset:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def brute_force_similar_pairs(
    shingles: dict[int, frozenset], threshold: Fraction
) -> list[tuple]:
    pairs = (
        (a, b, len(shingles[a] & shingles[b]))
        for a, b in combinations(sorted(shingles), 2)
    )
    scored = (
        (a, b, Fraction(overlap, len(shingles[a]) + len(shingles[b]) - overlap))
        for a, b, overlap in pairs
        if overlap
    )
    return [(a, b, float(score)) for a, b, score in scored if score >= threshold]


def expected_groups(
    rows: list[tuple], threshold: Fraction = Fraction(3, 4), size: int = 5
) -> list[tuple]:
    shingles = {doc_id: shingle_set(text, size) for doc_id, text in rows}
    components = reference_connected_components(
        list(shingles),
        [pair[:2] for pair in brute_force_similar_pairs(shingles, threshold)],
    )
    return [(doc_id, len(shingles[doc_id]), components[doc_id]) for doc_id, _ in rows]


def make_overlapping_corpus() -> list[tuple]:
    """Build a corpus with clusters of edited copies, a chain of sliding windows, a shared passage, and short texts."""
    rng, texts, passage = random.Random(1), [], generate_words(60, 0)
    for cluster in range(12):
        members = [
            generate_words(rng.randint(8, 150), cluster + 1) + passage * (cluster % 2)
        ]
        for _ in range(rng.randint(1, 18)):
            edited = list(rng.choice(members))
            for _ in range(rng.randint(0, 3)):
                position = rng.randrange(len(edited))
                edited[position : position + rng.randint(0, 2)] = generate_words(
                    rng.randint(0, 2), rng.random()
                )
            members.append(edited)
        texts += members
    texts += [
        generate_words(400, 99)[start : start + 100] for start in range(0, 300, 12)
    ]
    texts += [passage + generate_words(n, 200 + n) for n in range(0, 40, 3)]
    texts += [
        ["One"],
        ["one"],
        ["É"],
        ["é"],
        ["one", "two"],
        ["a"] * 5,
        ["a"] * 50,
        ["a"] * 4,
    ]
    rng.shuffle(texts)
    return [
        (doc_id, rng.choice([" ", "\n", " \t "]).join(text))
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    ("threshold", "size"), [(Fraction(3, 4), 5), (Fraction(2, 5), 2)]
)
def test_groups_and_pairs_match_brute_force(spark, threshold, size):
    rows = make_overlapping_corpus()
    join = JaccardJoin(make_docs_df(spark, rows), float(threshold), size)
    assert_rows(join.groups(), expected_groups(rows, threshold, size))
    representatives = {
        shingle_set(text, size): doc_id for doc_id, text in reversed(rows)
    }
    assert_rows(
        join.pairs(),
        brute_force_similar_pairs(
            {doc_id: shingles for shingles, doc_id in representatives.items()},
            threshold,
        ),
    )


def test_deduplication_handles_edge_case_rows_and_inclusive_threshold(
    spark, without_broadcasts
):
    short_words = generate_words(7, 70)
    long_words = generate_words(15, 71)
    # A Jaccard similarity of 3/4 meets the threshold; 8/11 does not.
    boundary_texts = [short_words + ["more"], short_words, long_words, long_words[:12]]
    rows = (
        make_edge_case_documents()
        + [(10 + n, " ".join(text)) for n, text in enumerate(boundary_texts)]
        + [(20, make_edge_case_documents()[-1][1])]
    )
    deduplicated_df = drop_near_duplicates(make_docs_df(spark, rows))
    assert deduplicated_df.columns == make_docs_df(spark, rows).columns
    assert_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in (None, 1, 2, 3, 4, 5, 6, 10, 12, 13)],
    )


def test_handles_duplicate_rows_duplicate_ids_and_nulls_across_partitions(spark):
    words = generate_words(44, 7)
    first, middle, last = (" ".join(words[start : start + 36]) for start in (0, 4, 8))
    duplicates = [(1, first), (3, last)]
    partitions = [
        duplicates * 2,
        duplicates,
        [(2, middle), (4, None)],
        [(1, "another text")],
        [(None, first.upper())],
    ]
    join = JaccardJoin(
        union_all(*(make_docs_df(spark, rows).coalesce(1) for rows in partitions))
    )
    assert_rows(join.pairs(), [(1, 2, 28 / 36), (2, 3, 28 / 36)])
    assert_rows(
        join.groups(),
        [(1, 32, 1), (3, 32, 1)] * 3
        + [(2, 32, 1), (4, 0, 4), (1, 1, 1), (None, 32, 1)],
    )


def test_shingles_are_deduplicated_per_slice_and_shuffled_once(
    spark, without_broadcasts, monkeypatch
):
    plans = []
    shuffled_shingles = []
    materialize = ngram_join.materialize

    def materialize_spy(df):
        plans.append(get_final_plan(df.select("*")))
        if "shingles" in df.columns:
            shuffled_shingles.extend(
                shingle for row in df.collect() for shingle in row.shingles
            )
        return materialize(df)

    monkeypatch.setattr(ngram_join, "materialize", materialize_spy)
    JaccardJoin(
        make_docs_df(
            spark,
            [(n, " ".join([*generate_words(44, 8), f"end{n}"])) for n in range(50)],
        ).coalesce(1)
    )
    # The second exchange shuffles one row per passage.
    assert "".join(plans).count("- Exchange hashpartitioning(shingle") == 2
    assert len(shuffled_shingles) == 40 + 50


def test_large_near_duplicate_cluster_is_verified_once_per_member(spark, monkeypatch):
    base = generate_words(120, 5)
    pair_counts = []
    verify = JaccardJoin._verify
    rows = [
        (n, " ".join([*base[: n % 120], f"edit{n}", *base[n % 120 + 1 :]]))
        for n in range(1500)
    ]
    monkeypatch.setattr(
        JaccardJoin,
        "_verify",
        lambda join, pairs: pair_counts.append(pairs.count()) or verify(join, pairs),
    )
    assert {
        row.component_id
        for row in JaccardJoin(make_docs_df(spark, rows)).groups().collect()
    } == {0}
    assert sum(pair_counts) < 2 * len(rows)


def make_boilerplate_documents(count: int) -> list[tuple]:
    """Build documents that each contain six of forty boilerplate paragraphs in random order."""
    rng = random.Random(count)
    paragraphs = [" ".join(generate_words(50, seed)) for seed in range(40)]
    return [(doc_id, "\n".join(rng.sample(paragraphs, 6))) for doc_id in range(count)]


def test_boilerplate_yields_few_candidate_pairs_without_missing_matches(
    spark, monkeypatch
):
    rows = make_boilerplate_documents(3000)
    pair_counts = []
    verify = JaccardJoin._verify
    for doc_id, text in rows[:90]:
        paragraphs = text.split("\n")
        rows.append(
            (
                len(rows),
                "\n".join(
                    [paragraphs[::-1], paragraphs[1:], paragraphs[2:]][doc_id % 3]
                ),
            )
        )
    columns = {}
    cells = [
        (row, columns.setdefault(shingle, len(columns)))
        for row, text in rows
        for shingle in shingle_set(text)
    ]
    incidence = np.zeros((len(rows), len(columns)), np.float32)
    incidence[tuple(np.array(cells).T)] = 1
    overlaps = incidence @ incidence.T
    sizes = incidence.sum(axis=1)
    edges = np.argwhere(
        np.triu(4 * overlaps >= 3 * (sizes[:, None] + sizes - overlaps), 1)
    ).tolist()

    monkeypatch.setattr(
        JaccardJoin,
        "_verify",
        lambda join, pairs: pair_counts.append(pairs.count()) or verify(join, pairs),
    )
    groups_df = JaccardJoin(make_docs_df(spark, rows)).groups().drop("n_shingles")
    assert_rows(
        groups_df, reference_connected_components(list(range(len(rows))), edges).items()
    )
    assert len(edges) >= 60 and sum(pair_counts) < 15 * len(rows), sum(pair_counts)


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).count() == 0


def test_near_duplicate_query_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = rows_of(queries.documents(spark, data_dir).select("doc_id", "text"))
    assert_rows(
        queries.near_duplicate_documents(spark, data_dir), expected_groups(rows)
    )

"""Tests that raking satisfies all target margins simultaneously and that sampling follows the raked probabilities."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_rows, rows_of
from tests.llm.samples import (
    STOP_WORDS,
    make_docs_df,
    make_edge_case_documents,
    generate_prose,
    table,
)
from trackterm.llm.mixing import (
    UNKNOWN,
    Margin,
    default_margins,
    sample_mixture,
    rake,
    word_count,
)
from trackterm.llm.topics import (
    DEFAULT_TOPIC,
    WORD_BUCKETS,
    _select_seed_documents,
    learn_topics,
)

TARGETS = {
    "source": {"web": 2, "books": 1, "news": 1},
    "lang": {"en": 1, "de": 1},
    "topic": {"art": 1, "law": 3},
}


def make_skewed_corpus(spark):
    """Build a corpus skewed towards English web text, with correlated margins that must be fitted jointly."""

    def bernoulli(seed: int, percent):
        return F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(100)) < percent

    source = (
        F.when(bernoulli(1, 70), "web")
        .when(bernoulli(2, 50), "books")
        .when(bernoulli(3, 90), "news")
        .otherwise("spam")
    )
    return spark.range(60_000).select(
        F.col("id").alias("doc_id"),
        source.alias("source"),
        F.when(bernoulli(4, F.when(source == "web", 85).otherwise(40)), "en")
        .otherwise("de")
        .alias("lang"),
        F.when(bernoulli(5, F.when(source == "books", 70).otherwise(30)), "art")
        .otherwise("law")
        .alias("topic"),
        (F.col("id") % 50 + 1).alias("tokens"),
    )


def compute_token_shares(rows: list[tuple], dimension: int) -> dict[str, float]:
    totals = Counter()
    for categories, tokens in rows:
        totals[categories[dimension]] += tokens
    return {name: tokens / totals.total() for name, tokens in totals.items() if tokens}


def test_expected_and_sampled_token_shares_match_all_margins(spark):
    docs = make_skewed_corpus(spark)
    margins = [Margin(name, weights) for name, weights in TARGETS.items()]
    cells = rows_of(rake(docs, margins, F.col("tokens"), 0.2))
    expected = [(cell[:3], cell[3] * cell[4]) for cell in cells]
    assert sum(tokens for _, tokens in expected) == pytest.approx(
        0.2 * sum(cell[3] for cell in cells)
    )
    sample_df = sample_mixture(docs, margins, F.col("tokens"), 0.2)
    sampled_rows = rows_of(sample_df.select("categories", "tokens"))
    for dimension, weights in enumerate(TARGETS.values()):
        target_shares = {
            name: weight / sum(weights.values()) for name, weight in weights.items()
        }
        assert compute_token_shares(expected, dimension) == pytest.approx(
            target_shares, abs=0.002
        )
        assert compute_token_shares(sampled_rows, dimension) == pytest.approx(
            target_shares, abs=0.02
        )
    assert "Python" not in sample_df._jdf.queryExecution().executedPlan().toString()
    resampled_df = sample_mixture(docs.repartition(3), margins, F.col("tokens"), 0.2)
    assert_rows(
        resampled_df.select("row.doc_id"), rows_of(sample_df.select("row.doc_id"))
    )


def test_undersized_category_is_fully_sampled(spark):
    cells = rake(
        make_skewed_corpus(spark), [Margin("source", exponent=0)], F.col("tokens"), 0.4
    )
    probabilities = {
        source: probability for source, _, probability, *_ in rows_of(cells)
    }
    assert probabilities["spam"] == 1 and probabilities["web"] == pytest.approx(
        0.1 / 0.7, rel=0.03
    )
    assert [cell[0] for cell in rows_of(cells.filter("not is_met"))] == ["spam"]


def test_highly_correlated_margins_match_reference_raking(spark):
    tokens = np.array([[10**6, 10**4], [10**4, 10**6]])
    source_targets = [0.6, 0.4]
    lang_targets = [0.55, 0.45]
    fitted = tokens.astype(float)
    for _ in range(1000):
        fitted *= (source_targets / fitted.sum(axis=1))[:, None]
        fitted *= lang_targets / fitted.sum(axis=0)
    rows = [
        (source, lang, int(count)) for (source, lang), count in np.ndenumerate(tokens)
    ]
    docs = table(spark, rows, source=pa.int32(), lang=pa.int32(), size=pa.int64())
    margins = [
        Margin("source", dict(zip("01", source_targets))),
        Margin("lang", dict(zip("01", lang_targets))),
    ]
    cells = sorted(rows_of(rake(docs, margins, F.col("size"), 0.05)))
    assert [cell[3] for cell in cells] == pytest.approx(
        (fitted * 0.05 * tokens.sum() / tokens).ravel(), rel=0.01
    )
    assert cells[0][5] == pytest.approx([0.6, 0.55], abs=0.0005) and all(
        cell[6] for cell in cells
    )


def test_conflicting_targets_are_flagged(spark):
    margins = [Margin("lang", {"en": 3, "de": 1}), Margin("lang", {"en": 1, "de": 3})]
    assert not any(
        cell[-1]
        for cell in rows_of(
            rake(make_skewed_corpus(spark), margins, F.col("tokens"), 0.1)
        )
    )


def test_nested_topic_margin_splits_token_budget_within_language(spark):
    rows = [("en", "art", 9000), ("en", "law", 1000), ("de", "Kunst", 2000)]
    docs = table(spark, rows, lang=pa.string(), topic=pa.string(), size=pa.int64())
    cells = rake(
        docs,
        [Margin("lang", exponent=0), Margin("topic", exponent=0.5, within="lang")],
        F.col("size"),
        0.1,
    )
    actual = [(cell[1], cell[2] * cell[3], cell[-1]) for cell in rows_of(cells)]
    assert_rows(
        actual, [("art", 450.0, True), ("law", 150.0, True), ("Kunst", 600.0, True)]
    )


def test_topics_depend_on_full_text_vocabulary_not_contact_details(spark):
    def make_text(subject: int, length: int, rng=random.Random(0)) -> str:
        return " ".join(
            rng.choice([rng.choice(STOP_WORDS), f"term{subject}-{rng.randrange(60)}"])
            for _ in range(length)
        )

    rows = [
        (n, make_text(n % 3, 120) + " phone or write to kim@example.org" * (n % 7 == 0))
        for n in range(300)
    ]
    rows.append((300, f"{make_text(1, 500)}\n{make_text(0, 50_000)}"))
    docs = make_docs_df(spark, [*rows, (-1, None), (-2, ""), (-3, "of  the\n\tand")])
    actual = {
        row[0]: row[1:]
        for row in rows_of(docs.select("doc_id", learn_topics(docs).of(), word_count()))
    }
    assert (
        len({(doc_id % 3, actual[doc_id][0]) for doc_id, _ in rows})
        == len({actual[n][0] for n in range(3)})
        == 3
    )
    assert [actual[-1], actual[-2], actual[-3][1], actual[300][1]] == [
        (DEFAULT_TOPIC, 1)
    ] * 2 + [4, 50_501]


def test_topic_model_learns_from_every_document_and_detects_rare_topic(spark):
    # Synthetic corpus: two common subjects, a rare one in three documents, and one unique word per document.
    subjects = [n % 2 for n in range(9000)] + [2] * 3
    rows = [
        (n, " ".join([*(f"term{s}-{k}" for k in range(10)), f"own{n}"]))
        for n, s in enumerate(subjects)
    ]
    docs = make_docs_df(spark, rows)
    model = learn_topics(docs)
    unique_word = F.substring_index("text", " ", -1)
    actual = rows_of(
        docs.select(
            "doc_id",
            model.of(),
            model.of(unique_word),
            F.pmod(F.hash(unique_word), F.lit(WORD_BUCKETS)),
        )
    )
    words = docs.select(F.explode(F.split("text", " ")).alias("word")).distinct()
    bucket_sizes = Counter(
        bucket
        for (bucket,) in rows_of(
            words.select(F.pmod(F.hash("word"), F.lit(WORD_BUCKETS)))
        )
    )
    matches = [
        doc_topic == word_topic
        for _, doc_topic, word_topic, bucket in actual
        if bucket_sizes[bucket] == 1
    ]
    assert len(matches) > 7000 and all(matches)
    topics = {topic for _, topic, *_ in actual}
    assert (
        len({(subjects[n], topic) for n, topic, *_ in actual})
        == len(topics - {DEFAULT_TOPIC})
        == 3
    )


def test_seed_documents_match_greedy_reference_over_full_corpus(spark):
    rng = random.Random(1)
    lengths = [1 + int(rng.expovariate(0.05)) for _ in range(3000)]
    rows = [
        sorted({int(2000 ** rng.random()) for _ in range(length)}) for length in lengths
    ]
    doc_freq = Counter(bucket for row in rows for bucket in row)
    p99_length = sorted(map(len, rows))[2969]
    expected, covered = [], set()

    def rank(row: list[int]) -> tuple:
        return (
            -sum(doc_freq[bucket] for bucket in set(row) - covered)
            * min(p99_length / len(row), 1) ** 2,
            row,
        )

    for _ in range(4):
        expected.append(
            set(
                min(
                    (row for row in rows if 2 * len(set(row) - covered) > len(row)),
                    key=rank,
                )
            )
        )
        covered |= expected[-1]
    docs = table(
        spark,
        list(enumerate([*rows, *[[]] * 500])),
        doc_id=pa.int64(),
        buckets=pa.list_(pa.int32()),
    )
    assert _select_seed_documents(docs.repartition(5), 4) == expected


@pytest.mark.parametrize("counted", [None, "size"])
def test_default_mixture_labels_documents_once_and_matches_explicit_margins(
    spark, counted
):
    texts = [
        *((n, generate_prose(30, n)) for n in range(200)),
        *make_edge_case_documents(),
    ]
    rows = [
        (*row, None if n % 3 else "web", "en", n % 9) for n, row in enumerate(texts)
    ]
    columns = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "lang": pa.string(),
    }
    docs = table(spark, rows, **columns, size=pa.int64())
    tokens = F.col(counted) if counted else None
    default_df = sample_mixture(docs, tokens=tokens)
    explicit_df = sample_mixture(docs, default_margins(docs), tokens)
    assert "split(" not in default_df._jdf.queryExecution().executedPlan().toString()
    projection = (
        "row.*",
        F.array_join("categories", "/"),
        "tokens",
        "probability",
        "is_met",
    )
    assert default_df.count() > 50 and default_df.dtypes == explicit_df.dtypes
    assert_rows(
        default_df.select(*projection), rows_of(explicit_df.select(*projection))
    )


def test_full_token_share_preserves_edge_case_rows(spark):
    rows = [
        (*row, None if n % 2 else "web", None)
        for n, row in enumerate(make_edge_case_documents())
    ]
    columns = {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "lang": pa.string(),
    }
    docs = table(spark, rows, **columns)
    sample_df = sample_mixture(
        docs, [Margin("source"), Margin("lang")], token_share=1.0
    )
    assert_rows(sample_df.select("row.*"), rows_of(docs))
    assert {tuple(row.categories) for row in sample_df.collect()} == {
        ("web", UNKNOWN),
        (UNKNOWN, UNKNOWN),
    }
    assert sample_mixture(table(spark, [], **columns)).count() == 0

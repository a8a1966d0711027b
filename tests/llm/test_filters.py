"""Tests for toxicity, quality and licence detection. The abusive, obfuscated and corrupted texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.comparison import assert_rows, rows_of
from tests.llm.samples import (
    make_docs_df,
    make_edge_case_documents,
    generate_prose,
    table,
    generate_words,
)
from trackterm.llm import licenses, quality, queries, toxicity
from trackterm.llm.labels import sample_labelled_docs
from trackterm.llm.license_notices import NOTICES
from trackterm.llm.toxicity import Lexicon, TermMatcher, fold


def make_labels_df(spark, rows, label_col):
    return table(spark, rows, doc_id=pa.int64(), **{label_col: pa.int32()})


@pytest.mark.parametrize(
    ("text", "terms"),
    [
        ("You 1D10T!!! what a l0$er", {"idiot*": 1, "loser*": 1}),
        ("ѕсum, ＭＯＲＯＮ and mo​ron", {"scum": 1, "moron*": 2}),
        ("ΜΟRΟΝ, UGLΥ and ԝortһӏess", {"moron*": 1, "ugly": 1, "worthless": 1}),
        (
            "1oser, ug1y worth1ess ídiot",
            {"loser*": 1, "ugly": 1, "worthless": 1, "idiot*": 1},
        ),
        (
            "ki11 yourself, 1mbeci1e, but not ioser or ldiot",
            {"kill yourself": 1, "imbecile*": 1},
        ),
        ("you trash cannot read", {"trash": 1}),
        ("shut\n   up", {"shut up": 1}),
        ("an oxymoron in Scunthorpe, closer to 455 than 1055", {}),
        ("put it in the trash-can, you trash", {"trash": 1}),
        ("pond scum and idiot-proof garbage collection", {}),
    ],
)
def test_matches_obfuscated_terms_but_not_substrings_or_exceptions(text, terms):
    assert (
        TermMatcher(Lexicon().weights, Lexicon().exceptions).count(fold(text)) == terms
    )


@given(
    st.lists(
        st.sampled_from(
            "trash can cans take out the shut up idiot idiots proof loser ioser 1oser".split()
        )
    )
)
def test_term_counts_match_regex_reference(words):
    def find_spans(term: str) -> list[tuple]:
        pattern = re.sub("[il]", r"[\g<0>1]", term).replace("*", r"\w*")
        return [
            match.span(1)
            for match in re.finditer(rf"(?=\b({pattern})\b)", " ".join(words))
        ]

    exception_offsets = {
        offset
        for phrase in Lexicon().exceptions
        for span in find_spans(phrase)
        for offset in range(*span)
    }
    expected = Counter(
        term
        for term in Lexicon().weights
        for start, _ in find_spans(term)
        if start not in exception_offsets
    )
    assert (
        TermMatcher(Lexicon().weights, Lexicon().exceptions).count(
            fold(" ".join(words))
        )
        == expected
    )


def test_fold_is_case_insensitive_for_greek():
    assert fold("ΜΗΝΥΜΑ and Μηνυμα") == fold("μηνυμα and μηνυμα")


@given(st.text() | st.text("aé1!$ \n\u200b—Ν字"))
def test_fold_delimits_words_with_single_spaces(text):
    normalized = fold(text)
    assert normalized == " ".join(["", *filter(None, normalized.split(" ")), ""])
    assert all(
        character.isalnum() for character in normalized if not character.isascii()
    )


def test_toxicity_score_handles_edge_cases_and_normalizes_by_length(spark):
    insult = " you stupid idiot"
    rows = make_edge_case_documents() + [
        (7, insult),
        (8, generate_prose(5000, 1) + insult),
        (9, generate_prose(5000, 1) + insult * 30),
    ]
    scores = rows_of(toxicity.score_toxicity(make_docs_df(spark, rows)))
    assert len(scores) == len(rows) and {
        doc_id for doc_id, score, _ in scores if score >= 0.5
    } == {7, 9}
    assert {tuple(terms) for _, score, terms in scores if 0 < score < 0.02} == {()}
    non_toxic_docs = toxicity.drop_toxic(make_docs_df(spark, rows))
    assert_rows(
        non_toxic_docs,
        rows_of(
            make_docs_df(spark, rows).filter("doc_id is null or doc_id not in (7, 9)")
        ),
    )


def test_lexicon_learns_stem_of_unknown_toxic_terms(spark):
    def make_text(n):
        return generate_prose(80, n) + "".join(
            f" zorbl{suffix}" for suffix in generate_words(3 * (n % 8 == 0), n)
        )

    docs = make_docs_df(spark, [(n, make_text(n)) for n in range(600)])
    lexicon = toxicity.learn_lexicon(
        docs, make_labels_df(spark, [(n, int(n % 8 == 0)) for n in range(400)], "toxic")
    )
    assert lexicon.weights.keys() - Lexicon().weights.keys() == {"zorbl*"}
    assert_rows(
        toxicity.drop_toxic(docs, lexicon).select("doc_id"),
        [(n,) for n in range(600) if n % 8],
    )


def test_lexicon_learns_all_1000_injected_terms(spark):
    injected_terms = [word for word in generate_words(4000, 0) if len(word) > 6][:1000]
    rows = [
        (n, f"so it is said {injected_terms[n // 2 % 1000] * (n % 2)} {n}")
        for n in range(16_000)
    ]
    lexicon = toxicity.learn_lexicon(
        make_docs_df(spark, rows),
        make_labels_df(spark, [(n, n % 2) for n, _ in rows], "toxic"),
    )
    held_out_docs = make_docs_df(
        spark, [(-1, "so it is said"), *enumerate(injected_terms)]
    )
    assert_rows(toxicity.drop_toxic(held_out_docs, lexicon).select("doc_id"), [(-1,)])


def test_lexicon_downweights_seed_term_that_is_benign_in_corpus(spark):
    docs = make_docs_df(
        spark,
        [
            (n, generate_prose(30, n) + [" you moron", " bastard file", "", ""][n % 4])
            for n in range(200)
        ],
    )
    lexicon = toxicity.learn_lexicon(
        docs, make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(200)], "toxic")
    )
    assert (
        lexicon.weights.get("bastard*", 0) < 3
        and toxicity.drop_toxic(docs, lexicon).count() == 150
    )


def test_training_sample_respects_limit_and_excludes_conflicting_labels(spark):
    docs = make_docs_df(
        spark,
        [
            (1, "a"),
            *enumerate(["a", "a", None, "b", "c", "c", "d"], start=1),
            (None, "e"),
        ],
    )
    labels = [
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 0),
        (4, 1),
        (5, 0),
        (6, 1),
        (7, None),
        (None, 1),
        (99, 1),
    ]
    assert_rows(
        sample_labelled_docs(docs, make_labels_df(spark, labels, "y"), "y", 100),
        [("a", 1), ("", 0)],
    )
    assert (
        sample_labelled_docs(docs, make_labels_df(spark, labels, "y"), "y", 1).count()
        == 1
    )


def generate_low_quality_text(seed: int) -> str:
    words = generate_words(40 + seed % 200, seed)
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:3] * 40),
        "$$$ ".join(words),
    ][seed // 5 % 4]


def test_quality_model_drops_held_out_low_quality_docs_and_scores_edge_cases(spark):
    docs = make_docs_df(
        spark,
        [
            (
                n,
                (
                    generate_prose(5 + n % 300, n)
                    if n % 5
                    else generate_low_quality_text(n)
                ),
            )
            for n in range(100, 900)
        ],
    )
    model = quality.train_quality_model(
        docs,
        make_labels_df(spark, [(n, int(n % 5 > 0)) for n in range(600)], "quality"),
    )
    assert_rows(
        quality.drop_low_quality(docs, model), rows_of(docs.filter("doc_id % 5 > 0"))
    )
    scores = rows_of(
        quality.score_quality(make_docs_df(spark, make_edge_case_documents()), model)
    )
    assert len(scores) == len(make_edge_case_documents()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2]


@given(st.lists(st.text("aaB7#., \né"), max_size=4))
def test_text_statistics_match_per_text_reference(texts):
    for text, actual in zip(
        texts, quality.text_statistics(pa.array(texts, pa.string()))
    ):
        words = text.encode().lower().split()
        trigrams, smoothed_byte_count, smoothed_word_count = (
            list(zip(words, words[1:], words[2:])),
            len(text.encode()) + 60,
            len(words) + 10,
        )
        byte_ratios = [
            sum(map(text.count, char_class)) / smoothed_byte_count
            for char_class in ("B", "7", "#", ".,", "\n")
        ]
        word_features = [
            sum(word.endswith(b"#") for word in words),
            sum(len(word) <= 3 for word in words),
            sum(first == second for first, second in zip(words, words[1:])),
            len(words) - len(set(words)),
            len(trigrams) - len(set(trigrams)),
        ]
        assert np.allclose(
            actual,
            [
                *np.log(
                    [smoothed_word_count, smoothed_byte_count / smoothed_word_count]
                ),
                *np.sqrt(
                    [*byte_ratios, *np.divide(word_features, smoothed_word_count)]
                ),
            ],
        )


@pytest.mark.parametrize(("pooling", "sphering"), [(0, 0), (0.1, 0.2)])
def test_discriminant_score_matches_gaussian_posterior(pooling, sphering):
    rng = np.random.default_rng(0)
    points = np.vstack([rng.normal(0, 3, (300, 3)), rng.normal(0, 1, (100, 3))])
    labels = np.repeat([0, 1], [300, 100])

    def compute_weighted_density(class_points):
        pooled = (301 * np.cov(points[:300].T) + 101 * np.cov(points[300:].T)) / 402
        covariance = (1 - pooling) * np.cov(class_points.T) + pooling * pooled
        deviations = points - class_points.mean(axis=0)
        covariance = (1 - sphering) * covariance + sphering * np.diag(
            points.var(axis=0) + 1e-4
        )
        mahalanobis_sq = (deviations * np.linalg.solve(covariance, deviations.T).T).sum(
            axis=1
        )
        return (
            (len(class_points) + 1)
            * np.exp(-mahalanobis_sq / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    neg_density = compute_weighted_density(points[:300])
    pos_density = compute_weighted_density(points[300:])
    assert np.allclose(
        quality.fit_discriminant(points, labels, pooling, sphering).score(points),
        pos_density / (pos_density + neg_density),
    )


def test_discriminant_accepts_all_points_when_all_labels_are_negative():
    points = np.arange(6.0).reshape(2, 3)
    assert (
        quality.fit_discriminant(points, np.zeros(2), 0, 0).score(points)
        >= quality.QUALITY_THRESHOLD
    ).all()


@pytest.mark.parametrize("rows", [[], [(1, "only one kind of label")]])
def test_filters_keep_benign_docs_with_empty_or_single_class_labels(spark, rows):
    docs = make_docs_df(spark, rows)
    ids = [row[:1] for row in rows]
    lexicon = toxicity.learn_lexicon(
        docs, make_labels_df(spark, [(*row, 0) for row in ids], "toxic")
    )
    model = quality.train_quality_model(
        docs, make_labels_df(spark, [(*row, 1) for row in ids], "quality")
    )
    assert lexicon == Lexicon()
    assert quality.drop_low_quality(
        toxicity.drop_toxic(docs, lexicon), model
    ).count() == len(rows)


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.toxicity_scores, "toxic"), (queries.quality_scores, "quality")],
)
def test_per_class_recall_on_held_out_labels(spark, data_root, query, label):
    predictions = query(spark, f"{data_root}/sf0.1").join(
        spark.read.parquet(f"{data_root}/sf0.1/labels.parquet"), "doc_id"
    )
    recall_by_class = (
        predictions.filter("held_out")
        .groupBy(label)
        .agg(F.avg((F.col("predicted") == F.col(label)).cast("int")))
    )
    assert min(recall for _, recall in rows_of(recall_by_class)) >= 0.9


def test_scanner_identifies_every_notice_at_varying_offsets():
    scanner = licenses.LicenseScanner(NOTICES, 0.8, 1e-4)
    rng = random.Random(0)
    cases = [
        (name, f"{generate_prose(n, n)} é\n", notice)
        for name, notice in NOTICES
        for n in rng.sample(range(300), 12)
    ]
    texts = pa.array(
        [
            f"{prefix}{notice.upper()} {generate_prose(30, 1)}"
            for _, prefix, notice in cases
        ]
    )
    for (name, prefix, notice), matches in zip(cases, scanner.scan(texts)):
        span = {"start": len(prefix), "end": len(prefix) + len(notice.rstrip("."))}
        assert matches == [{"license": name, "containment": 1.0, **span}]


@pytest.mark.parametrize(
    ("text", "names"),
    [
        (
            "It is licensed under the GNU General Public License, version 1.",
            ["GPL-1.0"],
        ),
        ("It is licensed under the GNU General Public License, version 7.", []),
        ("Licensed under the Apache License, Version 2.1", []),
        ("# SPDX-License-Identifier: MIT", ["MIT"]),
    ],
)
def test_scanner_detects_spdx_tags_and_requires_exact_version(text, names):
    assert [
        match["license"]
        for match in licenses.LicenseScanner(NOTICES, 0.8, 1e-4).scan(pa.array([text]))[
            0
        ]
    ] == names


def test_corrupted_notice_matches_iff_shingle_containment_meets_threshold():
    rng = random.Random(1)
    notice = generate_words(60, 1)
    texts = []
    expected = []
    notice_shingles = set(zip(notice, notice[1:], notice[2:]))
    for n in range(200):
        words = (
            generate_words(n, n + 2)
            + [word if rng.random() > 0.07 else "other" for word in notice]
            + generate_words(20, 0)
        )
        containment = len(
            notice_shingles & set(zip(words, words[1:], words[2:]))
        ) / len(notice_shingles)
        texts.append(" ".join(words))
        expected.append([containment] * (containment >= 0.8))
    actual = licenses.LicenseScanner([("Own", " ".join(notice))], 0.8, 1e-4).scan(
        pa.array(texts)
    )
    assert [
        [match["containment"] for match in matches] for matches in actual
    ] == expected
    assert 50 < expected.count([]) < 150


def test_lsh_band_count_is_minimal_for_target_miss_probability():
    bands = licenses.bands_needed(0.2, 1e-4)
    assert (
        (1 - 0.2**licenses.BAND_ROWS) ** bands
        <= 1e-4
        < (1 - 0.2**licenses.BAND_ROWS) ** (bands - 1)
    )


def test_license_scan_handles_edited_partial_and_repeated_notices_and_edge_cases(spark):
    mit_notice = next(
        text for _, text in NOTICES if text.startswith("Permission is hereby")
    )
    rows = make_edge_case_documents() + [
        (7, mit_notice.replace("free of charge", "free of any charge")),
        (8, mit_notice[: len(mit_notice) // 2]),
        (
            9,
            f"All rights reserved. {generate_prose(20_000, 9)} Released under the\nMIT license. All rights reserved",
        ),
    ]
    actual = licenses.scan_licenses(make_docs_df(spark, rows)).collect()
    assert len(actual) == len(rows)
    matches_by_doc = {
        row.doc_id: (row.licenses, len(row.matches)) for row in actual if row.matches
    }
    assert matches_by_doc == {
        7: (["MIT"], 1),
        9: (["LicenseRef-All-Rights-Reserved", "MIT"], 3),
    }
    assert licenses.scan_licenses(make_docs_df(spark, [])).count() == 0


def test_license_query_includes_all_exact_substring_matches(spark, data_root):
    sf_dir = f"{data_root}/sf0.01"
    licenses_by_doc = {
        row.doc_id: row.licenses
        for row in queries.license_matches(spark, sf_dir).collect()
    }
    for doc_id, text in rows_of(
        queries.documents(spark, sf_dir).select("doc_id", "text")
    ):
        assert {name for name, notice in NOTICES if notice.rstrip(".") in text} <= set(
            licenses_by_doc[doc_id]
        )
    assert 0 < sum(map(bool, licenses_by_doc.values())) < len(licenses_by_doc) / 10

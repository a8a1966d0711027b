"""Test category association rules against brute-force counts of each document's label subsets."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

from tests.builders import make_assignments_df
from tests.comparison import assert_rows
from trackterm.operators.corpus.categories import category_rules


def test_rules_match_brute_force_with_duplicates_and_many_rare_labels(
    spark, without_broadcasts
):
    # The last two names sort differently by code point and by UTF-16 code unit.
    rng = random.Random(1)
    names = ["A", "a", "B", "10", "9", "😀", "ｚ"]
    doc_labels = [sorted(rng.sample(names, rng.randint(1, 6))) for _ in range(199)]
    counts = Counter(
        subset
        for labels in doc_labels
        for size in range(8)
        for subset in combinations(labels, size)
    )
    expected = []
    for labels, doc_count in counts.items():
        for consequent in labels if doc_count >= 6 and len(labels) >= 3 else ():
            antecedent = tuple(label for label in labels if label != consequent)
            confidence = doc_count / counts[antecedent]
            expected.append(
                (
                    list(antecedent),
                    consequent,
                    doc_count,
                    doc_count / 200,
                    confidence,
                    confidence * 200 / counts[consequent,],
                )
            )

    rows = [
        (str(doc_id), label)
        for doc_id, labels in enumerate(doc_labels)
        for label in labels * (1 + doc_id % 2)
    ]
    rows += [("bulletin", f"code {number}") for number in range(2000)]
    assert {5, 6} <= set(counts.values()) and max(len(row[0]) for row in expected) == 5
    assert_rows(
        category_rules(make_assignments_df(spark, rows), min_support=Fraction(3, 100)),
        expected,
    )

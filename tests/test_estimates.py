"""Test that estimates stay within their error bounds on inputs large enough to require approximation."""

from __future__ import annotations

import bisect
import random
from collections import Counter, defaultdict

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.builders import (
    make_assignments_df,
    make_timestamp,
    make_postings_df,
    make_report,
    make_reports_df,
)
from tests.comparison import assert_rows, rows_of
from trackterm.operators.corpus.association import category_term_jaccard_distinct
from trackterm.operators.corpus.estimates import approx_category_term_jaccard
from trackterm.operators.vessels import sketches
from trackterm.operators.vessels.traffic import with_day
from trackterm.sources.sinks import write_table


@pytest.fixture(scope="module")
def busy_reports():
    """Generate reports for two stations and tens of thousands of vessels, with heavy hitters and edge cases."""
    rng = random.Random(6)
    heavy_hitters = [100] * 300 + [101] * 25 + [102] * 21 + [103] * 15 + [104] * 9
    rows = [
        make_report(
            make_timestamp(days=rng.randrange(3)),
            (
                rng.choice(heavy_hitters)
                if rng.random() < len(heavy_hitters) / 1000
                else rng.randrange(10**9, 10**9 + 60_000)
            ),
            speed=min(rng.expovariate(0.1), 102.3),
            status=rng.choice([0, 0, 0, 5, None]),
            station=rng.choice([1, 1, 1, 2]),
        )
        for _ in range(120_000)
    ]
    return rows + generate_edge_case_tables()["ais_reports"]


@pytest.fixture(scope="module")
def busy(spark, busy_reports):
    return make_reports_df(spark, busy_reports).repartition(6)


def test_distinct_vessels_from_stored_sketches(busy, busy_reports, tmp_path):
    vessels = defaultdict(set)
    for time, station, mmsi, *_ in busy_reports:
        if None not in (time, station, mmsi):
            vessels[station, time.date()].add(mmsi)
            vessels[station, None].add(mmsi)
    sketches_df = write_table(
        sketches.build_daily_vessel_sketches(with_day(busy)), tmp_path / "sketches"
    )
    estimates = {
        (station, day): count
        for station, day, count in rows_of(
            sketches.estimate_distinct_vessels(sketches_df)
        )
    }

    assert estimates.keys() == vessels.keys()
    assert all(
        abs(estimates[key] - len(mmsis)) <= max(0.05 * len(mmsis), 2)
        for key, mmsis in vessels.items()
    )
    assert max(len(sketch) for _, _, sketch in rows_of(sketches_df)) < 10_000


def test_speed_quantile_rank_error_is_within_one_percent(busy, busy_reports):
    speeds = defaultdict(list)
    for _, station, _, _, _, speed, _, _, status in busy_reports:
        if speed is not None and 0 <= speed <= 102.2:
            speeds[station, status].append(speed)
    estimates = rows_of(sketches.approx_speed_quantiles(busy))

    assert len(estimates) == len(speeds)
    for station, status, count, *quantiles in estimates:
        sorted_speeds = sorted(speeds[station, status])
        assert count == len(sorted_speeds) and quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert (
                bisect.bisect_left(sorted_speeds, value)
                <= (probability + 0.01) * count + 1
            )
            assert (
                bisect.bisect_right(sorted_speeds, value)
                >= (probability - 0.01) * count - 1
            )


def test_frequent_vessels_have_full_recall_and_bounded_count_error(busy, busy_reports):
    counts = Counter(
        (station, mmsi)
        for time, station, mmsi, *_ in busy_reports
        if None not in (time, station, mmsi)
    )
    totals = Counter(station for station, _ in counts.elements())
    estimates = rows_of(sketches.approx_frequent_vessels(busy))

    assert {key for key, count in counts.items() if count > 0.02 * totals[key[0]]} <= {
        row[:2] for row in estimates
    }
    for station, mmsi, total, estimate in estimates:
        assert total == totals[station]
        assert counts[station, mmsi] >= 0.01 * total
        assert abs(estimate - counts[station, mmsi]) <= total / 100


def test_approx_jaccard_finds_high_scoring_pairs(spark):
    rng = random.Random(8)
    assignments, postings = [], []
    for doc_id in map(str, range(24_000)):
        category = rng.choice("AAAABBC")
        assignments += [(doc_id, category)] * rng.choice([0, 1, 1, 1, 1, 1, 2])
        postings += [
            (doc_id, f"{category}{n}")
            for n in range(12)
            if rng.random() < 1 / (n + 1) ** 1.3
        ]
        postings += [(doc_id, f"any{rng.randrange(40)}") for _ in range(3)]
    corpus = make_assignments_df(spark, assignments), make_postings_df(spark, postings)
    exact = {
        row[:2]: row[2] for row in rows_of(category_term_jaccard_distinct(*corpus))
    }
    estimated = rows_of(approx_category_term_jaccard(*corpus))

    assert {pair for pair, score in exact.items() if score >= 0.15} <= {
        row[:2] for row in estimated
    }
    assert all(
        exact[row[:2]] >= 0.05 and abs(row[2] - exact[row[:2]]) <= 0.05
        for row in estimated
    )
    assert any(row[2] != exact[row[:2]] for row in estimated)
    assert_rows(
        approx_category_term_jaccard(*(df.repartition(5) for df in corpus)), estimated
    )


def test_small_categories_are_scored_exactly(spark):
    tables = generate_edge_case_tables()
    corpus = make_assignments_df(spark, tables["story_topics"]), make_postings_df(
        spark, tables["story_terms"]
    )
    expected = [
        row for row in rows_of(category_term_jaccard_distinct(*corpus)) if row[2] >= 0.1
    ]
    assert_rows(approx_category_term_jaccard(*corpus), expected)

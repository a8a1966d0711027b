"""Tests for track operators against brute-force reference implementations."""

from __future__ import annotations

import itertools
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.awkward_data import generate_edge_case_tables
from tests.builders import make_timestamp, haversine_km, make_report, make_reports_df
from tests.comparison import assert_rows, rows_of
from trackterm.operators.vessels import encounters, shared_ids, simplification
from trackterm.operators.vessels.tracks import COORDINATES
from trackterm.plans import inputs
from trackterm.workspace import materialize


def split_into_trips(reports: list[tuple]) -> list[list[tuple]]:
    """Split reports into trips, each a list of ``(mmsi, time, longitude, latitude)`` position fixes."""
    fixes = {}
    for time, _, mmsi, lon, lat, *_ in reports:
        if (
            None not in (time, mmsi, lon, lat)
            and -180 <= lon <= 180
            and -90 <= lat <= 90
        ):
            fixes[mmsi, time] = min(fixes.get((mmsi, time), (lon, lat)), (lon, lat))
    trips = []
    for fix in sorted(key + position for key, position in fixes.items()):
        if (
            trips
            and trips[-1][-1][0] == fix[0]
            and (fix[1] - trips[-1][-1][1]).total_seconds() <= 1800
        ):
            trips[-1].append(fix)
        else:
            trips.append([fix])
    return trips


def interpolation_error_km(fix: tuple, start: tuple, end: tuple) -> float:
    fraction = (fix[1] - start[1]) / (end[1] - start[1])
    return haversine_km(
        *fix[2:], *(a + (b - a) * fraction for a, b in zip(start[2:], end[2:]))
    )


def greedy_size(trip: list[tuple]) -> int:
    """Count the fixes retained by time-aware Douglas-Peucker simplification with a 100-metre tolerance."""
    size, stack = min(len(trip), 2), [trip]
    while stack:
        segment = stack.pop()
        errors = [
            (interpolation_error_km(fix, segment[0], segment[-1]), index)
            for index, fix in enumerate(segment[1:-1], start=1)
        ]
        max_error, index = max(errors, default=(0, 0))
        if max_error > 0.1:
            size += 1
            stack += [segment[: index + 1], segment[index:]]
    return size


def assert_accurate_and_compact(simplified: list[tuple], reports: list[tuple]) -> None:
    trips = split_into_trips(reports)
    retained = set(simplified)
    assert len(retained) == len(simplified) and retained <= {
        fix for trip in trips for fix in trip
    }
    for trip in trips:
        indices = [index for index, fix in enumerate(trip) if fix in retained]
        assert (indices[0], indices[-1]) == (0, len(trip) - 1)
        for start, end in itertools.pairwise(indices):
            assert all(
                interpolation_error_km(fix, trip[start], trip[end]) <= 0.1
                for fix in trip[start + 1 : end]
            )
    assert len(retained) <= 1.25 * sum(map(greedy_size, trips))


def test_simplifies_typical_tracks(spark, data_root):
    reports = inputs.reports(spark, f"{data_root}/sf0.01")
    assert_accurate_and_compact(
        rows_of(simplification.simplified_tracks(reports)), rows_of(reports)
    )


def test_simplifies_edge_case_tracks(spark):
    reports = generate_edge_case_tables()["ais_reports"]
    assert_accurate_and_compact(
        rows_of(simplification.simplified_tracks(make_reports_df(spark, reports))),
        reports,
    )


def test_multi_day_stationary_track_simplifies_to_two_fixes(spark):
    reports = [make_report(make_timestamp(minute)) for minute in range(0, 5 * 1440, 10)]
    assert (
        simplification.simplified_tracks(make_reports_df(spark, reports)).count() == 2
    )


def test_simplifies_long_tracks_across_batches_and_blocks(spark):
    rng = random.Random(3)
    sinusoidal_track = [
        make_report(
            make_timestamp(n / 4), 1, 24 + n * 1e-4, 37 + 0.02 * math.sin(n / 150)
        )
        for n in range(25_000)
    ]
    noisy_track = [
        make_report(make_timestamp(n), 2, 24 + n * 1e-7, 37 + rng.choice([0, 0.0012]))
        for n in range(1500)
    ]
    reports = sinusoidal_track + noisy_track
    simplified = simplification.simplified_tracks(
        make_reports_df(spark, reports), fixes_per_block=11_000
    )
    assert_accurate_and_compact(rows_of(simplified), reports)


@pytest.mark.parametrize(
    "centre",
    [(24.0, 37.0), (180.0, -10.0), (0.0, 89.995)],
    ids=["sea", "date line", "pole"],
)
def test_encounters_in_dense_traffic_match_brute_force(spark, monkeypatch, centre):
    monkeypatch.setattr(encounters, "POINTS_PER_LANE", 8)
    rng = random.Random(4)
    lon_spread = min(0.01 / math.cos(math.radians(centre[1])) * 3, 180)
    points = [
        (
            make_timestamp(rng.randrange(-300, 300) / 60, days=1),
            rng.choice([1] * 10 + list(range(2, 22))),
            (centre[0] + rng.uniform(-lon_spread, lon_spread) + 180) % 360 - 180,
            min(centre[1] + rng.uniform(-0.03, 0.03), 90.0),
        )
        for _ in range(400)
    ]
    matches_by_pair_day = defaultdict(list)
    for a, b in itertools.combinations(points, 2):
        km = haversine_km(*a[2:], *b[2:])
        start_time = min(a[0], b[0])
        if a[1] != b[1] and km <= 0.5 and abs((a[0] - b[0]).total_seconds()) <= 60:
            matches_by_pair_day[
                min(a[1], b[1]), max(a[1], b[1]), start_time.date()
            ].append((start_time, km))
    expected = [
        (*key, *map(min, zip(*matches))) for key, matches in matches_by_pair_day.items()
    ]

    assert len(expected) > 50
    assert_rows(
        encounters.close_encounters(
            make_reports_df(spark, [make_report(*point) for point in points * 2])
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("step_seconds", "copies"), [(1, 0), (600, 60_000)], ids=["every second", "copies"]
)
def test_stationary_track_simplifies_to_two_fixes_regardless_of_row_count(
    spark, step_seconds, copies
):
    seconds = spark.range(0, 5 * 86_400, step_seconds).union(
        spark.range(5 * copies).selectExpr("id % 5 * 86400")
    )
    time = F.lit(str(make_timestamp())).cast("timestamp_ntz") + F.col("id").cast(
        "interval second"
    )
    reports = seconds.select(
        time.alias("report_time"),
        F.lit(1).alias("mmsi"),
        *map(F.lit(9.0).alias, COORDINATES),
    )
    assert simplification.simplified_tracks(reports).count() == 2


def test_simplification_is_independent_of_block_size(spark):
    rng = random.Random(5)
    minutes = [n * 7 + 40 * (n // 700) for n in range(1500)]
    drifting_track = [
        make_report(
            make_timestamp(m),
            1,
            24 + 1e-9 * m * m,
            37 + 0.01 * (m == 700) + rng.uniform(0, 1e-4),
        )
        for m in minutes
    ]
    reports = make_reports_df(
        spark, [*drifting_track, make_report(make_timestamp(), 2)]
    )
    baseline = rows_of(simplification.simplified_tracks(reports))
    assert_accurate_and_compact(baseline, rows_of(reports))
    assert_rows(
        simplification.simplified_tracks(reports, fixes_per_block=200), baseline
    )


def is_plausible_continuation(prev_fix: tuple, next_fix: tuple) -> bool:
    seconds = (next_fix[1] - prev_fix[1]).total_seconds()
    km = haversine_km(*prev_fix[2:], *next_fix[2:])
    return 0 < seconds <= 1800 and (km <= 1 or km / (seconds / 3600) / 1.852 <= 60)


@pytest.mark.parametrize("size", ["awkward", "sf0.1"])
def test_shared_mmsi_tracks_are_plausible_unfragmented_and_smooth(
    spark, data_root, size
):
    use_dataset = size != "awkward"
    edge_case_df = make_reports_df(spark, generate_edge_case_tables()["ais_reports"])
    reports = (
        inputs.reports(spark, f"{data_root}/{size}") if use_dataset else edge_case_df
    )
    valid_df = reports.filter(
        "longitude between -180 and 180 and latitude between -90 and 90"
    )
    fixes = valid_df.dropna(subset=["mmsi", "report_time"]).groupBy(
        "mmsi", "report_time", *COORDINATES
    )
    motion_by_fix = {
        row[:4]: row[4:]
        for row in rows_of(fixes.min("speedoverground", "courseoverground"))
    }
    actual = sorted(rows_of(shared_ids.shared_id_tracks(reports)))
    assert [row[:4] for row in actual] == sorted(motion_by_fix)

    tracks_by_mmsi = defaultdict(lambda: defaultdict(list))
    for row in actual:
        tracks_by_mmsi[row[0]][row[4]].append(row[:4])
    for tracks in tracks_by_mmsi.values():
        assert all(
            is_plausible_continuation(*step)
            for track in tracks.values()
            for step in itertools.pairwise(track)
        )
        assert not any(
            is_plausible_continuation(a[-1], b[0])
            for a, b in itertools.permutations(tracks.values(), 2)
        )

    if use_dataset:
        top_mmsi_tracks = max(
            tracks_by_mmsi.values(), key=lambda tracks: sum(map(len, tracks.values()))
        )
        steps = [
            (motion_by_fix[a], motion_by_fix[b])
            for track in top_mmsi_tracks.values()
            for a, b in itertools.pairwise(track)
        ]
        steps = [
            step
            for step in steps
            if all(None not in e and 3 <= e[0] <= 102.2 and e[1] < 360 for e in step)
        ]
        smooth_count = sum(
            abs(a[0] - b[0]) <= 2 and abs((a[1] - b[1] + 180) % 360 - 180) <= 20
            for a, b in steps
        )
        assert len(steps) >= 1000 and smooth_count >= 0.9 * len(steps), (
            smooth_count,
            len(steps),
        )


def make_shared_mmsi_reports(num_ships: int) -> dict[tuple, int]:
    """Generate a report-to-ship mapping for ships sharing an MMSI, on straight tracks across midnight at fixed density."""
    rng = random.Random(num_ships)
    extent = math.sqrt(num_ships) / 25
    reports = {}
    for ship in range(num_ships):
        lon = rng.uniform(0, extent)
        lat = rng.uniform(0, extent)
        speed = rng.uniform(5, 25)
        course = rng.uniform(0, 360)
        for minutes in range(rng.randrange(-30, -24), 30, 6):
            degrees = speed / 60 * minutes / 60
            bearing = math.radians(course)
            position = lon + degrees * math.sin(bearing), lat + degrees * math.cos(
                bearing
            )
            reports[
                make_report(make_timestamp(minutes), 1, *position, speed, course)
            ] = ship
    return reports


def test_shared_mmsi_yields_one_track_per_ship_and_candidates_scale_linearly(
    spark, monkeypatch
):
    candidate_counts = defaultdict(int)
    original_candidates = shared_ids._candidates

    def candidates_spy(*args):
        pairs = materialize(original_candidates(*args))
        candidate_counts[num_ships] += pairs.count()
        return pairs

    monkeypatch.setattr(shared_ids, "_candidates", candidates_spy)
    for num_ships in (500, 2000):
        reports = make_shared_mmsi_reports(num_ships)
        ship_by_fix = {(row[0], row[3], row[4]): ship for row, ship in reports.items()}
        actual = rows_of(shared_ids.shared_id_tracks(make_reports_df(spark, reports)))
        assert (
            len({row[4] for row in actual})
            <= len({(row[4], ship_by_fix[row[1:4]]) for row in actual})
            <= 1.02 * num_ships
        )
    assert candidate_counts[2000] < 5 * candidate_counts[500]


def test_tracks_span_regions_without_shuffling_by_box(spark, monkeypatch, capsys):
    original_matching = shared_ids.greedy_matching

    def explain_and_match(steps):
        steps.explain()
        return original_matching(steps)

    monkeypatch.setattr(shared_ids, "greedy_matching", explain_and_match)
    # Synthetic data: two ships sharing an MMSI cross the equator, a region boundary. Every report is duplicated.
    reports = [
        make_report(make_timestamp(6 * n), 1, lon, (n - 4.5) / 60, 10.0, 0.0)
        for lon in (24.0, 24.5)
        for n in range(10)
    ]
    fix_counts = (
        shared_ids.shared_id_tracks(make_reports_df(spark, reports * 2))
        .groupBy("track", "longitude")
        .count()
    )
    assert sorted(row[1:] for row in rows_of(fix_counts)) == [(24.0, 10), (24.5, 10)]
    assert len({row[0] for row in rows_of(fix_counts)}) == 2
    shuffles = [
        line
        for line in capsys.readouterr().out.splitlines()
        if "Exchange hashpartitioning" in line
    ]
    assert shuffles and not any("box#" in line for line in shuffles)


def test_simultaneous_fixes_exceeding_candidate_limit_are_all_matched(spark):
    reports = [
        make_report(make_timestamp(10 * leg), 1, 24 + ship / 1e5 + leg / 10, speed=None)
        for ship in range(40)
        for leg in (0, 1)
    ]
    fix_counts = (
        shared_ids.shared_id_tracks(make_reports_df(spark, reports))
        .groupBy("track")
        .count()
    )
    assert [size for _, size in rows_of(fix_counts)] == [2] * 40

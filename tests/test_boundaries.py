"""Test boundary conditions of the track, station and place operators against hand-computed values."""

from __future__ import annotations

import math

import pytest

from tests.builders import make_timestamp, make_report, make_reports_df
from tests.comparison import assert_rows
from trackterm.jobs.clean_tracks import clean_tracks
from trackterm.operators.vessels import places, stations, tracks

SECOND = 1 / 60
# Along a meridian, distance is proportional to latitude.
KM_PER_DEGREE = 6371 * math.pi / 180


@pytest.fixture
def run(spark):
    return lambda operator, reports: operator(make_reports_df(spark, reports))


def test_stop_requires_30_minutes_below_one_knot_with_no_gap_over_one_hour(run):
    tracks_by_vessel = {
        1: [(-10, 0.9), (20, 0.0)],
        2: [(0, 0.0), (30 - SECOND, 0.0)],
        3: [(0, 0.0), (20, 1.0), (40, 0.0)],
        4: [(0, 0.0), (60, 0.0), (120 + SECOND, 0.0)],
    }
    reports = [
        make_report(make_timestamp(m), mmsi, speed=speed)
        for mmsi, fixes in tracks_by_vessel.items()
        for m, speed in fixes
    ]
    expected = [
        (1, make_timestamp(-10), make_timestamp(20), 2, 24.0, 37.0),
        (4, make_timestamp(0), make_timestamp(60), 2, 24.0, 37.0),
    ]
    assert_rows(run(tracks.vessel_stops, reports), expected)


def test_status_interval_spans_days_and_nulls_until_status_changes(run):
    statuses = [
        (make_timestamp(), 5),
        (make_timestamp(days=1), None),
        (make_timestamp(days=2), 5),
        (make_timestamp(days=3), 7),
        (make_timestamp(days=3), 0),
        (make_timestamp(days=4), 5),
    ]
    expected = [
        (1, make_timestamp(), make_timestamp(days=3), 5, 2),
        (1, make_timestamp(days=3), make_timestamp(days=4), 0, 1),
        (1, make_timestamp(days=4), None, 5, 1),
    ]
    assert_rows(
        run(
            tracks.vessel_status_spells,
            [make_report(time, status=code) for time, code in statuses],
        ),
        expected,
    )


def test_jump_must_exceed_distance_and_speed_thresholds(run):
    steps = {1: (0.99, SECOND), 2: (1.01, SECOND), 3: (111.0, 60), 4: (111.3, 60)}
    reports = [make_report(make_timestamp(), mmsi) for mmsi in steps]
    reports += [
        make_report(make_timestamp(minutes), mmsi, lat=37 + km / KM_PER_DEGREE)
        for mmsi, (km, minutes) in steps.items()
    ]
    expected = [
        (2, 1, 1, make_timestamp(SECOND), 1.01 * 3600 / 1.852),
        (4, 1, 1, make_timestamp(60), 111.3 / 1.852),
    ]
    assert_rows(run(tracks.implausible_jumps, reports), expected)


def test_resampling_interpolates_only_gaps_up_to_30_minutes(run):
    fixes = [(-5, 24.0), (25, 27.0), (55 + SECOND, 28.0), (90, 29.0)]
    expected = [
        (1, make_timestamp(minute), lon, 37.0)
        for minute, lon in [(0, 24.5), (10, 25.5), (20, 26.5), (90, 29.0)]
    ]
    assert_rows(
        run(
            tracks.resampled_tracks,
            [make_report(make_timestamp(minute), lon=lon) for minute, lon in fixes],
        ),
        expected,
    )


def test_outage_requires_gap_over_one_hour(run):
    reports = [
        make_report(make_timestamp(minute)) for minute in (-60, 0, 60 + SECOND)
    ] + [make_report(make_timestamp(30), station=None)]
    assert_rows(
        run(stations.station_outages, reports),
        [(8006, make_timestamp(), make_timestamp(60 + SECOND), 3601)],
    )


def test_station_range_is_95th_percentile_distance(run):
    latitudes = [37.0] * 18 + [38.0, 47.0, 91.0]
    expected = [(8006, 20, 24.0, 37.0, KM_PER_DEGREE, 10 * KM_PER_DEGREE)]
    assert_rows(
        run(
            stations.station_coverage,
            [make_report(make_timestamp(), lat=lat) for lat in latitudes],
        ),
        expected,
    )


def make_moored_reports(
    lon: float, lat: float, mmsis: range, speed: float = 0.0
) -> list[tuple]:
    return [
        make_report(make_timestamp(days=-9), mmsi, lon, lat, speed) for mmsi in mmsis
    ]


def test_anchorage_merges_diagonal_cells_with_three_stationary_vessels(run):
    reports = make_moored_reports(24.005, 37.015, range(3)) + make_moored_reports(
        24.015, 37.005, range(2, 5)
    )
    reports += make_moored_reports(24.025, 37.005, range(2)) * 2 + make_moored_reports(
        24.005, 37.005, range(3), speed=0.5
    )
    assert_rows(
        run(places.anchorage_areas, reports), [(2400, 3701, 2, 6, 5, 24.01, 37.01)]
    )


def test_port_call_spans_reporting_gaps_but_ends_on_outside_fix(run):
    inside, outside = (24.005, 37.005), (25.0, 37.0)
    tracks_by_vessel = {
        7: [(0, inside), (30, inside)],
        8: [(0, inside), (2880, inside)],
        9: [(0, inside), (29, inside), (30, outside), (31, inside)],
    }
    reports = [
        make_report(make_timestamp(minute), mmsi, *position)
        for mmsi, fixes in tracks_by_vessel.items()
        for minute, position in fixes
    ]
    expected = [
        (7, make_timestamp(), make_timestamp(30), 2, 2400, 3700, 0.5),
        (8, make_timestamp(), make_timestamp(2880), 2, 2400, 3700, 48.0),
    ]
    assert_rows(
        run(places.port_calls, reports + make_moored_reports(*inside, range(3))),
        expected,
    )


def test_dark_period_requires_moving_vessel_and_gap_over_two_hours(run):
    gaps_by_vessel = {1: (10.0, 120), 2: (10.0, 180), 3: (0.0, 180)}
    reports = [
        make_report(make_timestamp(m), mmsi, 24.05, 37.05, speed)
        for mmsi, (speed, end) in gaps_by_vessel.items()
        for m in (0, end)
    ]
    nearby_reports = [
        make_report(make_timestamp(60), 8, 24.05, 37.05),
        make_report(make_timestamp(60 - SECOND), 9, 24.05, 37.05),
    ]
    assert_rows(
        run(places.vessel_dark_periods, reports + nearby_reports),
        [(2, make_timestamp(), make_timestamp(180), 3.0, 0.0, 240, 370, 1)],
    )


def test_flow_spans_last_stationary_fix_at_origin_to_first_at_destination(run):
    def make_voyage(mmsi: int, hours: int) -> list[tuple]:
        fixes = [
            (-60, 24.05, 0.0),
            (0, 24.05, 0.4),
            (30, 24.55, 0.5),
            (60 * hours, 25.05, 0.0),
        ]
        return [
            make_report(make_timestamp(minute), mmsi, lon, 37.05, speed)
            for minute, lon, speed in fixes
        ]

    assert_rows(
        run(places.origin_destination_flows, make_voyage(1, 2) + make_voyage(2, 5)),
        [(240, 370, 250, 370, 2, 2, 3.5)],
    )


def test_every_report_is_counted_in_clean_fix_or_quarantined(spark, tmp_path):
    first = make_report(make_timestamp(-1), speed=102.3, heading=511)
    last = make_report(make_timestamp(1), lon=24.001)
    rejected = {
        "spike": make_report(make_timestamp(), lon=26.0),
        "other_position": make_report(make_timestamp(1), lon=25.0),
        "no_position": make_report(make_timestamp(2), lon=0.0, lat=0.0),
        "unidentified": make_report(None),
    }
    reports_df = make_reports_df(spark, [first, last, last, *rejected.values()])
    fixes_df = clean_tracks(reports_df, f"{tmp_path}/fixes", f"{tmp_path}/quarantine")
    expected = [
        (1, make_timestamp(-1), 24.0, 37.0, None, 90.0, None, 0, 1),
        (1, make_timestamp(1), 24.001, 37.0, 10.0, 90.0, 90, 0, 2),
    ]
    assert_rows(fixes_df, expected)
    assert_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"),
        [(*row, reason) for reason, row in rejected.items()],
    )

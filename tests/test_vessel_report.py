"""Tests for the five traffic queries, using a small log with hand-computed results."""

from __future__ import annotations

from datetime import date

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.builders import make_df, read_part_lines, make_reports_df, write_lines
from tests.comparison import assert_rows, rows_of
from trackterm.jobs.vessel_report import run_vessel_report
from trackterm.operators.ranking import preview
from trackterm.operators.vessels import headings, shared_days, traffic
from trackterm.operators.vessels.summary import TrafficSummary
from trackterm.sources.position_logs import LOG_HEADER, read_positions

# Synthetic reports. The last three have no valid date, and one heading is not an integer.
LOG = [
    LOG_HEADER,
    "2024-03-01 00:10:00,8006,111,25.1,37.4,10.0,90.0,100,0",
    "2024-03-01 08:00:00,10003,111,25.2,37.5,14.0,350.0,10,0",
    "2024-03-01T23:30:00-05:00,9000,111,25.3,37.6,30.0,11.0,511,0",
    "2024-03-02 00:00:00,8006,111,25.4,37.7,99.0,45.5,45,5",
    "2024-03-01 09:00:00,8006,222,24.1,36.4,5.0,180.0,180,5",
    "2024-03-01 09:30:00,8006,222,24.2,36.5,7.0,180.0,,1",
    "2024-03-02 09:00:00,10003,222,24.3,36.6,9.0,200.0,190,1",
    "2024-03-02 10:00:00,10003,222,24.4,36.7,9.0,200.0,45.0,15",
    "2024-03-02 11:00:00,8006,333,26.1,38.4,2.0,10.0,20,",
    "2024-03-02 12:00:00,10003,333,26.2,38.5,,10.0,20,",
    "bad,8006,333,26.3,38.6,50.0,0.0,0,",
    "bad,10003,333,26.4,38.7,50.0,0.0,0,",
    "bad,9000,333,26.5,38.8,50.0,0.0,0,",
]
FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)


@pytest.fixture(scope="module")
def log_file(tmp_path_factory):
    return write_lines(tmp_path_factory.mktemp("logs") / "positions.csv", LOG)


@pytest.fixture(scope="module")
def positions(spark, log_file):
    return read_positions(spark, log_file)


def test_daily_counts_ignore_utc_offset_and_keep_null_groups(positions):
    expected = [
        (FIRST, 8006, 3),
        (FIRST, 9000, 1),
        (FIRST, 10003, 1),
        (SECOND, 8006, 2),
        (SECOND, 10003, 3),
    ]
    expected += [(None, 8006, 1), (None, 9000, 1), (None, 10003, 1)]
    assert_rows(traffic.station_daily_counts(positions), expected)


def test_position_counts_exclude_null_dates_and_ties_break_by_lowest_mmsi(positions):
    assert_rows(
        traffic.vessel_position_counts(positions), [(111, 4), (222, 4), (333, 2)]
    )
    assert_rows(traffic.top_vessels(positions), [(111, 4)])


def test_vessel_day_requires_both_stations_on_same_day(positions):
    assert_rows(
        shared_days.vessel_days_at_all_stations(positions),
        [(111, FIRST), (333, SECOND), (333, None)],
    )


def test_avg_speed_includes_other_stations_and_excludes_null_dates(positions):
    assert_rows(shared_days.avg_speed_at_all_stations(positions), [(14.0,)])
    assert_rows(
        shared_days.avg_speed_at_all_stations(positions, [8006, 10003, 9000, 9000]),
        [(18.0,)],
    )


def test_duplicate_join_keys_do_not_duplicate_reports(positions):
    vessel_days = shared_days.vessel_days_at_all_stations(positions)
    assert (
        shared_days.positions_on_vessel_days(
            positions, vessel_days.union(vessel_days)
        ).count()
        == 5
    )


def test_rejects_empty_station_list(positions):
    with pytest.raises(ValueError, match="at least one station"):
        shared_days.avg_speed_at_all_stations(positions, [])


def test_raw_heading_gap_does_not_wrap_angles_or_drop_sentinel_values(positions):
    assert_rows(
        headings.station_heading_gap(positions),
        [(8006, 4.1), (9000, 250.0), (10003, 90.0)],
    )


def test_null_status_has_zero_count(positions):
    assert_rows(
        traffic.status_counts(positions), [(0, 3), (1, 2), (5, 2), (15, 1), (None, 0)]
    )
    assert_rows(traffic.top_statuses(positions), [(0, 3), (1, 2), (5, 2)])


def test_preview_sorts_nulls_last(positions):
    assert [row.day for row in preview(positions, 11, ["day"]).collect()] == [
        FIRST
    ] * 5 + [SECOND] * 5 + [None]
    assert preview(positions, 4).count() == 4


def test_with_day_parses_strings_without_time_zone_conversion(spark):
    times = make_df(
        spark,
        [("2024-03-01T23:30:00-05:00",), ("2024-02-30",), ("2024",), (None,)],
        "time string",
    )
    assert_rows(
        traffic.with_day(times, "time").select("day"),
        [(FIRST,), (None,), (None,), (None,)],
    )


def test_summary_matches_operators_on_raw_reports(spark):
    positions = traffic.with_day(
        make_reports_df(spark, generate_edge_case_tables()["ais_reports"])
    )
    summary = TrafficSummary.of(positions)
    assert summary.totals.count() < positions.count()
    for actual_df, expected_df in (
        (summary.station_daily_counts(), traffic.station_daily_counts(positions)),
        (summary.top_vessels(100), traffic.top_vessels(positions, 100)),
        (summary.top_statuses(100), traffic.top_statuses(positions, 100)),
        (
            summary.avg_speed_at_all_stations(),
            shared_days.avg_speed_at_all_stations(positions),
        ),
        (summary.station_heading_gap(), headings.station_heading_gap(positions)),
    ):
        assert actual_df.dtypes == expected_df.dtypes
        assert_rows(actual_df, rows_of(expected_df))


def test_report_writes_five_directories_and_rerun_overwrites_them(
    spark, log_file, tmp_path
):
    run_vessel_report(spark, log_file, str(tmp_path))
    assert read_part_lines(tmp_path / "question1")[-2:] == [
        "2024-03-02,10003,3",
        "2024-03-02,8006,2",
    ]
    assert read_part_lines(tmp_path / "question2") == ["111,4"]
    assert read_part_lines(tmp_path / "question3") == ["14.0"]
    assert read_part_lines(tmp_path / "question4") == [
        "10003,90.0",
        "8006,4.1",
        "9000,250.0",
    ]
    assert read_part_lines(tmp_path / "question5") == ["0,3", "1,2", "5,2"]

    results = run_vessel_report(
        spark, write_lines(tmp_path / "empty.csv", [LOG_HEADER]), str(tmp_path)
    )
    assert [
        read_part_lines(tmp_path / f"question{number}") for number in range(1, 6)
    ] == [[], [], ['""'], [], []]
    assert_rows(results[3], [(None,)])

"""Test rule-based arrival detection and forecasts trained on other vessels' voyages."""

from __future__ import annotations

import math
import statistics
from collections import Counter

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.builders import make_timestamp, haversine_km, make_report, make_reports_df
from tests.comparison import assert_rows, connect_duckdb, rows_of
from trackterm.models.arrivals import ArrivalForecaster, with_arrivals
from trackterm.operators.vessels.tracks import speed_fixes
from trackterm.plans import inputs, learning

TRUE_ARRIVALS_SQL = f"""
WITH fixes AS (
    FROM ais_reports WHERE mmsi % 5 = 0 AND report_time IS NOT NULL
    AND {inputs.VALID_POSITION_SQL} AND {inputs.VALID_SPEED_SQL}
    QUALIFY row_number() OVER (PARTITION BY mmsi, report_time ORDER BY speedoverground, longitude, latitude) = 1),
gaps AS (
    SELECT *, epoch(report_time - lag(report_time) OVER (PARTITION BY mmsi ORDER BY report_time)) AS gap FROM fixes),
trips AS (
    SELECT *, sum(coalesce(gap > 1800, true)::int) OVER (PARTITION BY mmsi ORDER BY report_time) AS trip FROM gaps)
SELECT f.mmsi, f.report_time, f.longitude, f.latitude, a.longitude, a.latitude,
    epoch(a.report_time - f.report_time) / 60
FROM (FROM trips WHERE speedoverground >= 3) f ASOF LEFT JOIN (FROM trips WHERE speedoverground < 0.5) a
    ON f.mmsi = a.mmsi AND f.trip = a.trip AND f.report_time < a.report_time
"""


def make_voyage_reports(mmsi: int, port_lon: float, days: int = 0) -> list[tuple]:
    """Build reports for a vessel that sails east from longitude 24 for an hour, then stops at ``port_lon``."""
    moving_reports = [
        make_report(make_timestamp(20 * n, days), mmsi, 24.05 + 0.1 * n, 37.05)
        for n in range(3)
    ]
    return [
        *moving_reports,
        make_report(make_timestamp(60, days), mmsi, port_lon, 37.05, 0.0),
    ]


def test_arrival_is_next_stationary_fix_in_same_trip(spark):
    def make_fix(minute: float, mmsi: int, speed: float) -> tuple:
        return make_report(make_timestamp(minute), mmsi, 24.0 + mmsi, 37.0, speed)

    overnight_track = [
        make_fix(1400, 1, 3.0),
        make_fix(1430, 1, 0.5),
        make_fix(1460, 1, 0.4),
        make_fix(1470, 1, 0.0),
        make_fix(1480, 1, 9.0),
    ]
    track_with_gap = [
        make_fix(0, 2, 9.0),
        make_fix(30.5, 2, 9.0),
        make_fix(40, 2, 0.0),
        make_fix(45, 2, 9.0),
        make_fix(50, 2, 0.0),
    ]
    result_df = with_arrivals(
        speed_fixes(make_reports_df(spark, overnight_track + track_with_gap))
    )
    assert_rows(
        result_df.select("mmsi", "report_time", "arrival.longitude", "minutes"),
        [
            (1, make_timestamp(1400), 25.0, 60.0),
            (2, make_timestamp(30.5), 26.0, 9.5),
            (2, make_timestamp(45), 26.0, 5.0),
        ],
    )


def test_forecast_weights_vessels_equally_and_has_no_lookahead(spark):
    ferry_reports = [
        row for day in range(5) for row in make_voyage_reports(1, 24.35, day)
    ]
    model = ArrivalForecaster.fit(
        make_reports_df(
            spark,
            ferry_reports
            + make_voyage_reports(2, 24.55)
            + make_voyage_reports(3, 24.55),
        )
    )
    slow_report = make_report(make_timestamp(), 10, 24.05, 37.05, 5.0)
    unseen_area_report = make_report(make_timestamp(), 15, -100.0, -50.0)
    forecasts = sorted(
        rows_of(
            model.predict(
                make_reports_df(
                    spark,
                    [*make_voyage_reports(5, 24.95), slow_report, unseen_area_report],
                )
            )
        )
    )

    assert forecasts[0][2:] == pytest.approx((24.55, 37.05, 60.0))
    assert forecasts[3][2:] == pytest.approx((24.55, 37.05, 120.0))
    assert forecasts[4][2:] == (-100.0, -50.0, 40.0)
    assert_rows(
        model.predict(make_reports_df(spark, make_voyage_reports(5, 24.35)[:1])),
        forecasts[:1],
    )


def test_forecasts_are_finite_with_empty_training_data(spark):
    model = ArrivalForecaster.fit(make_reports_df(spark, []))
    forecasts = rows_of(
        model.predict(
            make_reports_df(spark, generate_edge_case_tables()["ais_reports"])
        )
    )
    assert forecasts and all(
        math.isfinite(value) for row in forecasts for value in row[2:]
    )


def test_holdout_median_error_is_at_most_quarter_of_baseline(spark, data_root):
    with connect_duckdb(f"{data_root}/sf0.1") as connection:
        fixes = connection.sql(TRUE_ARRIVALS_SQL).fetchall()
    rows = rows_of(learning.arrival_forecast(spark, f"{data_root}/sf0.1"))
    assert Counter(row[:2] for row in rows) == Counter(fix[:2] for fix in fixes)

    forecasts = {row[:2]: row[2:] for row in rows}
    labeled_fixes = [fix for fix in fixes if fix[6] is not None]
    error_km = statistics.median(
        haversine_km(*forecasts[fix[:2]][:2], *fix[4:6]) for fix in labeled_fixes
    )
    error_minutes = statistics.median(
        abs(forecasts[fix[:2]][2] - fix[6]) for fix in labeled_fixes
    )
    baseline_minutes = statistics.median(fix[6] for fix in labeled_fixes)
    assert error_km <= 0.25 * statistics.median(
        haversine_km(*fix[2:6]) for fix in labeled_fixes
    )
    assert error_minutes <= 0.25 * statistics.median(
        abs(baseline_minutes - fix[6]) for fix in labeled_fixes
    )

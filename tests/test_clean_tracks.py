"""Test that track cleaning validates each fix against its adjacent fixes without extra scans."""

from __future__ import annotations

from pyspark.sql import DataFrameWriter

from tests.builders import make_timestamp, make_report, make_reports_df, write_data_dir
from tests.comparison import assert_rows
from tests.test_execution_plans import get_final_plan, get_scan_columns
from trackterm.jobs.clean_tracks import clean_tracks
from trackterm.plans import inputs


def test_detects_spikes_at_day_boundaries_with_duplicate_and_incomplete_reports(
    spark, tmp_path, without_broadcasts
):
    valid_rows = [
        make_report(make_timestamp(minutes), mmsi)
        for mmsi in (1, 2)
        for minutes in (-3, 3)
    ]
    valid_rows += [
        make_report(make_timestamp(-1), 3),
        make_report(make_timestamp(1, days=1), 3),
        make_report(make_timestamp(1), 4),
        make_report(make_timestamp(4), 4, lon=26.0),
        make_report(make_timestamp(), 5),
    ]
    day_end_spike = make_report(make_timestamp(-1), 1, lon=26.0)
    day_start_spike = make_report(make_timestamp(), 2, lon=26.0)
    isolated_spike = make_report(make_timestamp(720), 3, lon=90.0)
    rejected = {
        "spike": [
            day_end_spike,
            day_end_spike,
            day_start_spike,
            isolated_spike,
            make_report(make_timestamp(2), 4, lon=26.0),
            make_report(make_timestamp(3), 4),
        ],
        "other_position": [
            make_report(make_timestamp(-1), 1, lon=27.0),
            make_report(make_timestamp(), 5, lat=38.0),
        ]
        * 2,
        "no_position": [
            make_report(make_timestamp(-1), 1, lon=None),
            make_report(make_timestamp(), 5, lon=0.0, lat=0.0),
            make_report(make_timestamp(), 6, lon=181.0),
        ],
        "unidentified": [
            make_report(None),
            make_report(make_timestamp(), None),
            (None,) * 9,
        ]
        * 2,
    }
    quarantined = [(*row, reason) for reason, rows in rejected.items() for row in rows]
    reports_df = make_reports_df(
        spark, valid_rows * 2 + [row[:-1] for row in quarantined]
    )
    fixes_df = clean_tracks(reports_df, f"{tmp_path}/fixes", f"{tmp_path}/quarantine")
    assert_rows(
        fixes_df, [(mmsi, time, *values, 2) for time, _, mmsi, *values in valid_rows]
    )
    assert_rows(spark.read.parquet(f"{tmp_path}/quarantine"), quarantined)


def test_scans_reports_twice_and_orders_fixes_in_one_shuffle(
    spark, tmp_path, monkeypatch
):
    rows = [
        make_report(make_timestamp(minute), lon=lon)
        for minute, lon in enumerate([24.0, 26.0, 24.0])
    ]
    reports_df = inputs.reports(spark, write_data_dir(tmp_path, {"ais_reports": rows}))
    plans = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(get_final_plan(writer._df))
        or original_write(writer, path),
    )
    clean_tracks(reports_df, f"{tmp_path}/fixes", f"{tmp_path}/quarantine")
    # Expect two scans each of the reports and the classified fixes, and one of the conflicting fixes.
    assert len(get_scan_columns("".join(plans), "mmsi")) == 5
    assert ["ReusedExchange" in plan for plan in plans if "Window" in plan] == [True]

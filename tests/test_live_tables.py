"""Test that live tables converge to the batch result despite out-of-order data and restarts."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_data import generate_edge_case_tables
from tests.builders import (
    make_arrow_table,
    make_timestamp,
    make_report,
    write_data_dir,
    write_lines,
)
from tests.comparison import assert_matches_sql, assert_rows
from tests.failures import crash_after_commit, crash_before_commit
from trackterm.operators.vessels.traffic import with_day
from trackterm.plans import streams, traffic
from trackterm.sources import schemas
from trackterm.sources.text_files import stream_lines
from trackterm.streaming import vessels
from trackterm.streaming.corpus import LiveAssociation, corpus_stream
from trackterm.streaming.silences import LiveSilenceAlerts

LIVE_TABLES = {
    vessels.LiveDailyCounts: traffic.STATION_DAILY_COUNTS_SQL,
    vessels.LiveVesselState: streams.VESSEL_STATE_SQL,
    vessels.LiveDistinctReports: streams.DISTINCT_REPORTS_SQL,
    vessels.LiveSharedDaySpeed: streams.SHARED_DAY_SPEEDS_SQL,
    vessels.LiveHeadingGap: streams.HEADING_GAP_WINDOWS_SQL,
    vessels.LiveStationContacts: streams.STATION_CONTACTS_SQL,
    LiveSilenceAlerts: streams.SILENCE_ALERTS_SQL,
}


class Inbox:
    """Landing directory for Parquet report files, used as a streaming source."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, folder
        folder.mkdir()

    def deliver(self, reports: list[tuple]):
        name = f"{len(list(self.folder.iterdir()))}.parquet"
        # File sources ignore hidden files, so a running query never reads a partially written file.
        pq.write_table(
            make_arrow_table(reports, schemas.REPORTS_SCHEMA), self.folder / f".{name}"
        )
        (self.folder / f".{name}").rename(self.folder / name)
        return self.stream()

    def stream(self):
        return with_day(
            self.spark.readStream.schema(schemas.REPORTS_SCHEMA).parquet(
                str(self.folder)
            )
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return Inbox(spark, tmp_path / "inbox")


@pytest.mark.parametrize("live_table", LIVE_TABLES, ids=lambda table: table.__name__)
def test_reports_are_processed_exactly_once_with_crashes_before_and_after_commit(
    spark, inbox, tmp_path, live_table
):
    reports = generate_edge_case_tables()["ais_reports"]
    path = str(tmp_path / "live")
    live_table(spark, path).catch_up(inbox.deliver(reports[0::3]))
    with crash_before_commit(number=1), pytest.raises(StreamingQueryException):
        live_table(spark, path).catch_up(inbox.deliver(reports[1::3]))
    with crash_after_commit(number=1), pytest.raises(StreamingQueryException):
        live_table(spark, path).catch_up(inbox.stream())
    result = live_table(spark, path).catch_up(inbox.deliver(reports[2::3]))
    assert_matches_sql(
        result,
        LIVE_TABLES[live_table],
        write_data_dir(tmp_path, {"ais_reports": reports}),
    )


def test_late_report_merges_contact_sessions_across_midnight(spark, inbox, tmp_path):
    contacts = vessels.LiveStationContacts(spark, str(tmp_path / "live"))
    assert (
        contacts.catch_up(
            inbox.deliver(
                [make_report(make_timestamp(-40)), make_report(make_timestamp(20))]
            )
        ).count()
        == 2
    )
    assert_rows(
        contacts.catch_up(inbox.deliver([make_report(make_timestamp(-10))])),
        [(8006, 1, make_timestamp(-40), make_timestamp(20), 3)],
    )


def test_vessel_day_is_emitted_after_both_stations_report(spark, inbox, tmp_path):
    speeds = vessels.LiveSharedDaySpeed(spark, str(tmp_path / "live"))
    first_batch = [
        make_report(make_timestamp(50), speed=4.0),
        make_report(make_timestamp(9), speed=None, station=None),
    ]
    assert speeds.catch_up(inbox.deliver(first_batch)).count() == 0
    result = speeds.catch_up(
        inbox.deliver([make_report(make_timestamp(20), speed=8.0, station=10003)])
    )
    assert_rows(result, [(1, make_timestamp().date(), make_timestamp(50), 3, 6.0)])


def test_alerts_open_on_timeout_and_are_closed_split_or_withdrawn_by_late_reports(
    spark, inbox, tmp_path
):
    silences = LiveSilenceAlerts(spark, str(tmp_path / "live"), state_partitions=2)

    def ingest_and_get_alerts(*events: tuple[int, float]):
        silences.catch_up(
            inbox.deliver(
                [make_report(make_timestamp(minutes), mmsi) for mmsi, minutes in events]
            )
        )
        return silences.alerts()

    assert_rows(ingest_and_get_alerts((1, 0), (2, 120)), [])
    assert_rows(
        ingest_and_get_alerts((2, 120 + 1e-7)), [(1, make_timestamp(0), None, "open")]
    )
    closed_alert = (1, make_timestamp(0), make_timestamp(600), "closed")
    assert_rows(
        ingest_and_get_alerts((1, 600)),
        [closed_alert, (2, make_timestamp(120 + 1e-7), None, "open")],
    )
    split_alerts = [
        (1, make_timestamp(0), make_timestamp(300), "closed"),
        (1, make_timestamp(360), make_timestamp(600), "closed"),
    ]
    updated_alerts = [
        (2, make_timestamp(120 + 1e-7), None, "withdrawn"),
        (2, make_timestamp(200), None, "open"),
        (3, make_timestamp(days=-30_000), None, "open"),
    ]
    assert_rows(
        ingest_and_get_alerts((1, 300), (1, 360), (2, 200), (3, -30_000 * 1440)),
        split_alerts + updated_alerts,
    )
    durations = [(1, 18_000), (1, 14_400), (2, 24_000), (3, 30_000 * 86_400 + 36_000)]
    assert_rows(silences.result().select("mmsi", "seconds"), durations)


def test_result_includes_alert_before_its_timer_fires(spark, inbox, tmp_path):
    silences = LiveSilenceAlerts(
        spark, str(tmp_path / "live"), seconds=60, state_partitions=1
    )
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "false")
    try:
        assert_rows(
            silences.catch_up(
                inbox.deliver(
                    [
                        make_report(make_timestamp(0), 1),
                        make_report(make_timestamp(2), 2),
                    ]
                )
            ),
            [(1, make_timestamp(0), None, 120)],
        )
    finally:
        spark.conf.unset("spark.sql.streaming.noDataMicroBatches.enabled")
    assert silences.alerts().count() == 0


def test_table_stays_up_to_date_and_readable_while_stream_runs(spark, inbox, tmp_path):
    vessel_state = vessels.LiveVesselState(spark, str(tmp_path / "live"))
    query = vessel_state.start(
        inbox.deliver([make_report(make_timestamp(10), lon=25.0)]),
        every="200 milliseconds",
    )
    try:
        query.processAllAvailable()
        assert_rows(vessel_state.result(), [(1, 1, make_timestamp(10), 25.0, 37.0)])
        inbox.deliver(
            [
                make_report(make_timestamp(5), lon=20.0),
                make_report(make_timestamp(20), lon=181.0),
            ]
        )
        query.processAllAvailable()
        assert_rows(vessel_state.result(), [(1, 3, make_timestamp(10), 25.0, 37.0)])
    finally:
        query.stop()


def test_missing_checkpoint_raises_instead_of_skipping_input(spark, inbox, tmp_path):
    gaps = vessels.LiveHeadingGap(spark, str(tmp_path / "live"))
    gaps.catch_up(inbox.deliver([make_report(make_timestamp())]))
    shutil.rmtree(tmp_path / "live" / "_progress")
    with pytest.raises(RuntimeError, match="checkpoint"):
        gaps.catch_up(inbox.deliver([make_report(make_timestamp(1))]))


def test_assignments_and_vectors_are_joined_across_batches(spark, tmp_path):
    def ingest_batch(name: str, topics: list[str], vectors: list[str]):
        write_lines(tmp_path / "topics" / name, topics)
        write_lines(tmp_path / "vectors" / name, vectors)
        stream_df = corpus_stream(
            stream_lines(spark, tmp_path / "topics"),
            stream_lines(spark, tmp_path / "vectors"),
        )
        return LiveAssociation(spark, str(tmp_path / "live")).catch_up(stream_df)

    assert ingest_batch("a", ["A 1", "lonely"], ["2 x:1 y:1"]).count() == 0
    with crash_before_commit(number=1), pytest.raises(StreamingQueryException):
        ingest_batch("b", ["A 2", "A 1", "B 3"], ["1 x:1 x:2", "3 y"])
    scores = ingest_batch("c", ["A 2", "B 4"], ["2 x:5 z", "5 z"])
    assert_rows(
        scores,
        [("A", "x", 1.0), ("A", "y", 1 / 3), ("A", "z", 1 / 3), ("B", "y", 1 / 3)],
    )

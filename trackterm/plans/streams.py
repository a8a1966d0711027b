"""Streaming queries that replay stored data through a live table and return its final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackterm.plans.inputs import (
    DELIVERY_SQL,
    LOGS_SQL,
    VALID_POSITION_SQL,
    POSITIONS_SQL,
    unpack_log_files,
    overlaps_sql,
)
from trackterm.streaming import vessels
from trackterm.streaming.corpus import LiveAssociation, corpus_stream
from trackterm.streaming.live_table import LiveTable
from trackterm.streaming.replay import replay_logs, replay_table
from trackterm.streaming.silences import LiveSilenceAlerts
from trackterm.workspace import new_scratch_path


def _replay_reports(
    spark: SparkSession, data_dir: str, table: type[LiveTable]
) -> DataFrame:
    return table(spark, new_scratch_path(spark, "live")).catch_up(
        replay_table(spark, data_dir, "ais_reports")
    )


LOGGED_DAILY_COUNTS_SQL = (
    f"WITH {LOGS_SQL} SELECT day, station, count(*) AS count FROM logs GROUP BY ALL"
)


def stream_station_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update daily station counts as log files arrive."""
    stream_df = replay_logs(spark, unpack_log_files(spark, data_dir))
    return vessels.LiveDailyCounts(spark, new_scratch_path(spark, "live")).catch_up(
        stream_df
    )


DISTINCT_REPORTS_SQL = "SELECT DISTINCT * FROM ais_reports"


def stream_report_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the report stream, emitting each distinct report once."""
    return _replay_reports(spark, data_dir, vessels.LiveDistinctReports)


VESSEL_STATE_SQL = f"""WITH dated AS (FROM ais_reports WHERE mmsi IS NOT NULL AND report_time IS NOT NULL),
latest AS (
    SELECT mmsi, report_time AS last_time, longitude, latitude FROM dated WHERE {VALID_POSITION_SQL}
    QUALIFY row_number() OVER (PARTITION BY mmsi ORDER BY report_time DESC, longitude, latitude) = 1)
FROM (SELECT mmsi, count(*) AS positions_count FROM dated GROUP BY ALL) LEFT JOIN latest USING (mmsi)"""


def stream_vessel_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each vessel's latest position and report count."""
    return _replay_reports(spark, data_dir, vessels.LiveVesselState)


SHARED_DAY_SPEEDS_SQL = f"""WITH {POSITIONS_SQL}
SELECT mmsi, day,
       greatest(min(report_time) FILTER (station = 8006), min(report_time) FILTER (station = 10003)) AS qualified_at,
       count(*) AS reports, avg(speedoverground) AS avg_sog
FROM positions WHERE mmsi IS NOT NULL AND day IS NOT NULL
GROUP BY mmsi, day HAVING bool_or(station = 8006) AND bool_or(station = 10003)"""


def stream_both_station_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean speed of each vessel-day observed by both station 8006 and station 10003."""
    return _replay_reports(spark, data_dir, vessels.LiveSharedDaySpeed)


HEADING_GAP_WINDOWS_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTES, report_time) - back * INTERVAL 15 MINUTES AS window_start, station,
       count(*) AS reports, avg(abs(heading - courseoverground)) AS mean_gap
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM ais_reports WHERE report_time IS NOT NULL) GROUP BY ALL"""


def stream_heading_gap_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute difference between heading and course per station over one-hour sliding windows."""
    return _replay_reports(spark, data_dir, vessels.LiveHeadingGap)


STATION_CONTACTS_SQL = """WITH times AS (
    SELECT station, mmsi, report_time, count(*) AS reports,
           epoch(report_time - lag(report_time) OVER (PARTITION BY station, mmsi ORDER BY report_time)) AS pause
    FROM ais_reports WHERE station IS NOT NULL AND mmsi IS NOT NULL AND report_time IS NOT NULL
    GROUP BY station, mmsi, report_time),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY station, mmsi ORDER BY report_time) AS contact
    FROM times)
SELECT station, mmsi, min(report_time) AS first_time, max(report_time) AS last_time, sum(reports)::BIGINT AS reports
FROM numbered GROUP BY station, mmsi, contact"""


def stream_station_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize reports into periods of continuous contact per station and vessel."""
    return _replay_reports(spark, data_dir, vessels.LiveStationContacts)


SILENCE_ALERTS_SQL = """WITH heard AS (
    SELECT DISTINCT mmsi, report_time FROM ais_reports WHERE mmsi IS NOT NULL AND report_time IS NOT NULL),
silences AS (
    SELECT mmsi, report_time AS silent_from,
           lead(report_time) OVER (PARTITION BY mmsi ORDER BY report_time) AS resumed_at,
           epoch_us(coalesce(resumed_at, (SELECT max(report_time) FROM heard))) - epoch_us(report_time) AS micros
    FROM heard)
SELECT mmsi, silent_from, resumed_at, micros // 1000000 AS seconds FROM silences WHERE micros > 7200000000"""


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open an alert once a vessel's reporting gap exceeds two hours, and close it when reports resume."""
    return _replay_reports(spark, data_dir, LiveSilenceAlerts)


DELIVERY_SET_SCORES_SQL = f"""WITH {DELIVERY_SQL}, {overlaps_sql("delivered_topics", "delivered_terms", distinct=True)}
SELECT category, term_id, jaccard FROM scored"""


def stream_category_term_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update set-based Jaccard scores as category assignments and term vectors arrive separately."""
    topics_df = replay_table(spark, data_dir, "topic_lines")
    vectors_df = replay_table(spark, data_dir, "vector_lines")
    stream_df = corpus_stream(topics_df, vectors_df)
    return LiveAssociation(spark, new_scratch_path(spark, "live")).catch_up(stream_df)

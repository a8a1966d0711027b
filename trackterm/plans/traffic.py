"""Aggregate queries over the archived reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackterm.operators import ranking
from trackterm.operators.vessels import sketches, traffic
from trackterm.plans.inputs import (
    POSITIONS_SQL,
    VALID_SPEED_SQL,
    load_positions,
    reports,
)
from trackterm.sources import sinks
from trackterm.sources.schemas import REPORT_COLUMNS
from trackterm.workspace import new_scratch_path

DATED_REPORTS_SQL = f"WITH {POSITIONS_SQL} SELECT * FROM positions"


def dated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reports with a calendar ``day`` column."""
    return load_positions(spark, data_dir)


STATION_DAILY_COUNTS_SQL = f"WITH {POSITIONS_SQL} SELECT day, station, count(*) AS count FROM positions GROUP BY ALL"


def station_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per day and station and write the result as CSV."""
    counts_df = traffic.station_daily_counts(load_positions(spark, data_dir))
    return sinks.write_csv(counts_df, new_scratch_path(spark, "station_daily_counts"))


DAILY_COUNTS_PREVIEW_SQL = (
    f"{STATION_DAILY_COUNTS_SQL} ORDER BY day NULLS LAST, station NULLS LAST LIMIT 20"
)


def daily_counts_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the daily counts."""
    return ranking.preview(
        traffic.station_daily_counts(load_positions(spark, data_dir)),
        order_by=["day", "station"],
    )


REPORT_PREVIEW_SQL = "SELECT * FROM ais_reports ORDER BY ALL NULLS LAST LIMIT 100"


def report_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 earliest reports, sorted by all columns so the result is deterministic."""
    return ranking.preview(reports(spark, data_dir), 100, REPORT_COLUMNS)


VESSEL_POSITION_COUNTS_SQL = (
    "SELECT mmsi, count(report_time) AS positions_count FROM ais_reports GROUP BY ALL"
)


def vessel_position_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports with a non-null timestamp per vessel."""
    return traffic.vessel_position_counts(load_positions(spark, data_dir))


TOP_VESSELS_SQL = f"{VESSEL_POSITION_COUNTS_SQL} ORDER BY positions_count DESC, mmsi NULLS LAST LIMIT 10"


def top_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten vessels by position count."""
    return traffic.top_vessels(load_positions(spark, data_dir), k=10)


MOST_TRACKED_VESSEL_SQL = f"{VESSEL_POSITION_COUNTS_SQL} ORDER BY positions_count DESC, mmsi NULLS LAST LIMIT 1"


def most_tracked_vessel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the vessel with the most timestamped reports and write the result as CSV."""
    return sinks.write_csv(
        traffic.top_vessels(load_positions(spark, data_dir)),
        new_scratch_path(spark, "most_tracked_vessel"),
    )


STATUS_COUNTS_SQL = (
    "SELECT status, count(status) AS status_count FROM ais_reports GROUP BY ALL"
)


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports per navigational status."""
    return traffic.status_counts(reports(spark, data_dir))


TOP_STATUSES_SQL = (
    f"{STATUS_COUNTS_SQL} ORDER BY status_count DESC, status NULLS LAST LIMIT 3"
)


def top_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the three most frequent statuses and write the result as CSV."""
    return sinks.write_csv(
        traffic.top_statuses(reports(spark, data_dir)),
        new_scratch_path(spark, "top_statuses"),
    )


VESSEL_ACTIVITY_SUMMARY_SQL = f"""WITH {POSITIONS_SQL}
SELECT mmsi, count(report_time) AS positions_count, count(DISTINCT day) AS active_days,
       count(DISTINCT station) AS stations, min(report_time) AS first_seen, max(report_time) AS last_seen
FROM positions GROUP BY mmsi"""


def vessel_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each vessel's position count, active days, station count, and first and last report times."""
    return traffic.vessel_activity_summary(reports(spark, data_dir))


STATION_DAILY_TOP_VESSELS_SQL = f"""WITH {POSITIONS_SQL},
counts AS (
    SELECT day, station, mmsi, count(*) AS positions_count FROM positions
    WHERE day IS NOT NULL AND station IS NOT NULL AND mmsi IS NOT NULL GROUP BY ALL)
SELECT day, station, row_number() OVER (PARTITION BY day, station ORDER BY positions_count DESC, mmsi)::INTEGER AS rank,
       mmsi, positions_count, positions_count / sum(positions_count) OVER (PARTITION BY day, station) AS share
FROM counts QUALIFY rank <= 3"""


def station_daily_top_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three vessels by position count per station and day."""
    return traffic.station_daily_top_vessels(load_positions(spark, data_dir))


STATION_STATUS_MIX_SQL = f"""
SELECT station, status, count(*) AS reports, count(*) / sum(count(*)) OVER (PARTITION BY station) AS share,
       count(DISTINCT mmsi) AS vessels, avg(speedoverground) FILTER ({VALID_SPEED_SQL}) AS avg_sog
FROM ais_reports GROUP BY station, status"""


def station_status_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each station's traffic by navigational status."""
    return traffic.station_status_mix(reports(spark, data_dir))


STATION_TRAFFIC_TOTALS_SQL = f"""WITH {POSITIONS_SQL}
SELECT ['day_station', 'day', 'station', 'all'][grouping(day, station) + 1] AS level, day, station,
       count(*) AS reports, count(DISTINCT mmsi) AS vessels
FROM positions GROUP BY CUBE (day, station)"""


def station_traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports and distinct vessels by day and station, including all cube subtotals."""
    return traffic.station_traffic_totals(load_positions(spark, data_dir))


STATION_DAILY_TREND_SQL = f"""WITH {POSITIONS_SQL},
daily AS (
    SELECT station, day, count(*) AS reports FROM positions WHERE station IS NOT NULL AND day IS NOT NULL GROUP BY ALL),
weeks AS (
    SELECT station, day, reports, min(day) OVER (PARTITION BY station) AS first_day,
           unnest(range(1, 8))::INTEGER AS back
    FROM daily),
trend AS (
    SELECT w.station, w.day, w.reports, avg(coalesce(d.reports, 0)) FILTER (w.day - back >= first_day) AS baseline
    FROM weeks w LEFT JOIN daily d ON d.station = w.station AND d.day = w.day - back GROUP BY ALL)
SELECT *, reports / nullif(baseline, 0) AS ratio FROM trend"""


def station_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's daily count with its average over the previous seven days to detect drops and spikes."""
    return traffic.station_daily_trend(load_positions(spark, data_dir))


def approx_station_daily_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vessels per station, by day and across all days, from a persisted sketch table."""
    daily_sketches_df = sketches.build_daily_vessel_sketches(
        load_positions(spark, data_dir)
    )
    return sketches.estimate_distinct_vessels(
        sinks.write_table(daily_sketches_df, new_scratch_path(spark, "vessel_sketches"))
    )


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of speed per station and status."""
    return sketches.approx_speed_quantiles(reports(spark, data_dir))


def approx_frequent_vessels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's most frequent vessels (heavy hitters), with approximate counts."""
    return sketches.approx_frequent_vessels(reports(spark, data_dir))

"""Queries about the receiver network."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackterm.operators.vessels import stations
from trackterm.plans.inputs import VALID_POSITION_SQL, distance_sql, reports

_OVERLAPS_SQL = f"""heard AS (
    SELECT DISTINCT station, mmsi, report_time, longitude, latitude FROM ais_reports
    WHERE station IS NOT NULL AND mmsi IS NOT NULL AND report_time IS NOT NULL AND {VALID_POSITION_SQL}),
sizes AS (SELECT station, count(*) AS messages FROM heard GROUP BY ALL),
pairs AS (
    SELECT station_a, station_b, shared, a.messages AS messages_a, b.messages AS messages_b
    FROM (SELECT a.station AS station_a, b.station AS station_b, count(*) AS shared
          FROM heard a JOIN heard b USING (mmsi, report_time, longitude, latitude)
          WHERE a.station < b.station GROUP BY ALL)
    JOIN sizes a ON a.station = station_a JOIN sizes b ON b.station = station_b)"""

STATION_OUTAGES_SQL = """
SELECT station, lag(report_time) OVER (PARTITION BY station ORDER BY report_time) AS silent_from,
       report_time AS silent_until, floor(epoch(silent_until - silent_from))::BIGINT AS seconds
FROM (SELECT DISTINCT station, report_time FROM ais_reports WHERE station IS NOT NULL AND report_time IS NOT NULL)
QUALIFY epoch(silent_until - silent_from) > 3600"""


def station_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than an hour in which a station received no reports."""
    return stations.station_outages(reports(spark, data_dir))


STATION_COVERAGE_SQL = f"""WITH heard AS (SELECT * FROM ais_reports WHERE station IS NOT NULL AND {VALID_POSITION_SQL}),
centres AS (
    SELECT station, count(*) AS reports, median(longitude) AS centre_lon, median(latitude) AS centre_lat
    FROM heard GROUP BY ALL),
ranges AS (
    SELECT station, list_sort(list({distance_sql("centre_lon", "centre_lat", "longitude", "latitude")})) AS km
    FROM heard JOIN centres USING (station) GROUP BY station)
SELECT centres.*, km[(95 * reports + 99) // 100] AS reach_km, km[-1] AS max_km
FROM centres JOIN ranges USING (station)"""


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's coverage centre and reception range."""
    return stations.station_coverage(reports(spark, data_dir))


MERGED_TRANSMISSIONS_SQL = """
SELECT mmsi, report_time, longitude, latitude, count(*) AS receptions,
       list_sort(list_distinct(list(station))) AS stations
FROM ais_reports WHERE mmsi IS NOT NULL AND report_time IS NOT NULL GROUP BY mmsi, report_time, longitude, latitude"""


def merged_transmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all receptions of the same message into one row."""
    return stations.merged_transmissions(reports(spark, data_dir))


STATION_OVERLAP_JACCARD_SQL = f"""WITH {_OVERLAPS_SQL}
SELECT *, shared / (messages_a + messages_b - shared) AS jaccard FROM pairs"""


def station_overlap_jaccard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the redundancy of each station pair as the Jaccard similarity of their received messages."""
    return stations.station_overlap_jaccard(reports(spark, data_dir))


STATION_NETWORK_COMPONENTS_SQL = f"""WITH RECURSIVE {_OVERLAPS_SQL},
links AS (
    SELECT unnest([station_a, station_b]) AS a, unnest([station_b, station_a]) AS b FROM pairs
    WHERE 20 * shared >= least(messages_a, messages_b)),
reach(station, other) AS (SELECT station, station FROM sizes UNION SELECT station, b FROM reach JOIN links ON other = a)
SELECT station, min(other) AS network, count(*) AS network_size FROM reach GROUP BY ALL"""


def station_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into connected components by overlapping coverage."""
    return stations.station_network_components(reports(spark, data_dir))

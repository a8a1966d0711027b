"""Spatiotemporal queries over vessel tracks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackterm.jobs.clean_tracks import clean_tracks
from trackterm.operators.vessels import (
    convoys,
    encounters,
    places,
    shared_ids,
    simplification,
    tracks,
)
from trackterm.plans.inputs import (
    VALID_POSITION_SQL,
    VALID_SPEED_SQL,
    distance_sql,
    reports,
)
from trackterm.workspace import new_scratch_path


def _fixes_sql(condition: str, order_by: str) -> str:
    return f"""fixes AS (
    SELECT * FROM ais_reports WHERE mmsi IS NOT NULL AND report_time IS NOT NULL AND {condition}
    QUALIFY row_number() OVER (PARTITION BY mmsi, report_time ORDER BY {order_by}) = 1)"""


def _steps_sql(source: str = "fixes") -> str:
    return f"""steps AS (
    SELECT *, lag(report_time) OVER track AS time0, lag(longitude) OVER track AS lon0, lag(latitude) OVER track AS lat0,
           lag(speedoverground) OVER track AS speed0, lag(status) OVER track AS status0,
           epoch(report_time - time0) AS seconds, {distance_sql("lon0", "lat0", "longitude", "latitude")} AS km
    FROM {source} WINDOW track AS (PARTITION BY mmsi ORDER BY report_time))"""


def _runs_sql(continues: str) -> str:
    return f"""runs AS (
    SELECT *, count(*) FILTER (({continues}) IS NOT TRUE) OVER (PARTITION BY mmsi ORDER BY report_time) AS run
    FROM steps)"""


_POSITION_FIXES_SQL = _fixes_sql(VALID_POSITION_SQL, "longitude, latitude")
_SPEED_FIXES_SQL = _fixes_sql(
    f"{VALID_POSITION_SQL} AND {VALID_SPEED_SQL}",
    "speedoverground, longitude, latitude",
)
_CELL_CHANGES_SQL = """changes AS (
    SELECT mmsi, seconds, km, floor(lon0 * 10)::INTEGER AS from_x, floor(lat0 * 10)::INTEGER AS from_y,
           floor(longitude * 10)::INTEGER AS to_x, floor(latitude * 10)::INTEGER AS to_y
    FROM steps WHERE from_x <> to_x OR from_y <> to_y)"""

VESSEL_TRIPS_SQL = f"""WITH {_POSITION_FIXES_SQL}, {_steps_sql()}, {_runs_sql("seconds <= 1800")}
SELECT mmsi, min(report_time) AS start_time, max(report_time) AS end_time, count(*) AS fixes,
       sum(CASE WHEN seconds <= 1800 THEN km ELSE 0 END) AS distance_km
FROM runs GROUP BY mmsi, run"""


def vessel_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each vessel's track into trips at long reporting gaps and compute the distance per trip."""
    return tracks.vessel_trips(reports(spark, data_dir))


VESSEL_STOPS_SQL = f"""WITH {_SPEED_FIXES_SQL}, {_steps_sql()}, {_runs_sql("speed0 < 1 AND seconds <= 3600")}
SELECT mmsi, min(report_time) AS start_time, max(report_time) AS end_time, count(*) AS fixes,
       avg(longitude) AS longitude, avg(latitude) AS latitude
FROM runs WHERE speedoverground < 1 GROUP BY mmsi, run HAVING epoch(end_time - start_time) >= 1800"""


def vessel_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where and when each vessel was stationary for at least 30 minutes."""
    return tracks.vessel_stops(reports(spark, data_dir))


VESSEL_STATUS_SPELLS_SQL = f"""WITH {_fixes_sql("status IS NOT NULL", "status")}, {_steps_sql()},
{_runs_sql("status = status0")},
spells AS (
    SELECT mmsi, min(report_time) AS valid_from, status, count(*) AS observations
    FROM runs GROUP BY mmsi, run, status)
SELECT mmsi, valid_from, lead(valid_from) OVER (PARTITION BY mmsi ORDER BY valid_from) AS valid_to, status, observations
FROM spells"""


def vessel_status_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each vessel's status history as validity intervals (SCD Type 2)."""
    return tracks.vessel_status_spells(reports(spark, data_dir))


IMPLAUSIBLE_JUMPS_SQL = f"""WITH {_POSITION_FIXES_SQL}, {_steps_sql()},
speeds AS (SELECT *, km / (seconds / 3600) / 1.852 AS knots, km > 1 AND knots > 60 AS jump FROM steps WHERE seconds > 0)
SELECT mmsi, count(*) AS steps, count(*) FILTER (jump) AS jumps, min(report_time) FILTER (jump) AS first_jump,
       max(knots) FILTER (jump) AS max_knots
FROM speeds GROUP BY mmsi HAVING jumps > 0"""


def implausible_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find MMSIs whose consecutive positions imply an implausible speed."""
    return tracks.implausible_jumps(reports(spark, data_dir))


RESAMPLED_TRACKS_SQL = f"""WITH {_POSITION_FIXES_SQL}, {_steps_sql()},
ticks AS (
    SELECT *, unnest(range(time_bucket(INTERVAL 10 MINUTES, time0), report_time, INTERVAL 10 MINUTES)) AS tick
    FROM steps WHERE seconds <= 1800)
SELECT mmsi, report_time AS tick, longitude, latitude FROM fixes
WHERE report_time = time_bucket(INTERVAL 10 MINUTES, report_time)
UNION ALL
SELECT mmsi, tick, lon0 + (longitude - lon0) * epoch(tick - time0) / seconds,
       lat0 + (latitude - lat0) * epoch(tick - time0) / seconds
FROM ticks WHERE tick > time0"""


def resampled_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all tracks to aligned ten-minute intervals."""
    return tracks.resampled_tracks(reports(spark, data_dir))


def simplified_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify tracks for storage and mapping, with a tolerance of 100 metres from every original fix."""
    return simplification.simplified_tracks(reports(spark, data_dir))


CLOSE_ENCOUNTERS_SQL = f"""WITH points AS (
    SELECT DISTINCT mmsi, report_time, longitude, latitude FROM ais_reports
    WHERE {VALID_POSITION_SQL} AND speedoverground BETWEEN 3 AND 102.2),
meetings AS (
    SELECT a.mmsi AS mmsi_a, b.mmsi AS mmsi_b, least(a.report_time, b.report_time) AS met,
           {distance_sql("a.longitude", "a.latitude", "b.longitude", "b.latitude")} AS km
    FROM points a JOIN points b
      ON b.report_time BETWEEN a.report_time - INTERVAL 60 SECONDS AND a.report_time + INTERVAL 60 SECONDS
    WHERE a.mmsi < b.mmsi)
SELECT mmsi_a, mmsi_b, met::DATE AS day, min(met) AS first_time, min(km) AS closest_km
FROM meetings WHERE km <= 0.5 GROUP BY ALL"""


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of moving vessels that came within 500 metres of each other."""
    return encounters.close_encounters(reports(spark, data_dir))


VESSEL_CONVOYS_SQL = f"""WITH RECURSIVE {_SPEED_FIXES_SQL}, {_steps_sql()},
ticks AS (
    SELECT *, unnest(generate_series(ceil(epoch(time0) / 600)::BIGINT, floor(epoch(report_time) / 600)::BIGINT)) AS tick
    FROM steps WHERE seconds <= 1800 AND speed0 >= 3 AND speedoverground >= 3),
positions AS MATERIALIZED (
    SELECT mmsi, tick, arg_max(lon0 + (longitude - lon0) * part, time0) AS lon,
           arg_max(lat0 + (latitude - lat0) * part, time0) AS lat
    FROM (SELECT *, (tick * 600 - epoch(time0)) / seconds AS part FROM ticks) GROUP BY ALL),
links AS MATERIALIZED (
    SELECT tick, a.mmsi, b.mmsi AS other FROM positions a JOIN positions b USING (tick)
    WHERE a.mmsi <> b.mmsi AND {distance_sql("a.lon", "a.lat", "b.lon", "b.lat")} <= 0.5),
together(tick, mmsi, other) AS (
    FROM links
    UNION SELECT t.tick, t.mmsi, l.other FROM together t JOIN links l ON l.tick = t.tick AND l.mmsi = t.other),
spells AS MATERIALIZED (
    SELECT mmsi, other, min(tick) AS since, max(tick) AS until
    FROM (SELECT *, tick - row_number() OVER (PARTITION BY mmsi, other ORDER BY tick) AS run FROM together)
    WHERE mmsi <> other GROUP BY mmsi, other, run HAVING count(*) >= 7),
spans AS (
    SELECT DISTINCT mmsi, greatest(a.since, b.since) AS since, least(a.until, b.until) AS until
    FROM spells a JOIN spells b USING (mmsi))
SELECT DISTINCT list_sort(list_append(list(other), mmsi)) AS vessels,
       make_timestamp(spans.since * 600000000) AS start_time, make_timestamp(spans.until * 600000000) AS end_time
FROM spans JOIN spells USING (mmsi)
WHERE spans.until - spans.since >= 6 AND spells.since <= spans.since AND spells.until >= spans.until
GROUP BY mmsi, spans.since, spans.until"""


def vessel_convoys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of vessels that travel together for at least an hour."""
    return convoys.vessel_convoys(reports(spark, data_dir))


TRAFFIC_DENSITY_GRID_SQL = f"""
SELECT floor(longitude * 10)::INTEGER AS cell_x, floor(latitude * 10)::INTEGER AS cell_y, count(*) AS reports,
       count(DISTINCT mmsi) AS vessels, count(DISTINCT station) AS stations,
       avg(speedoverground) FILTER ({VALID_SPEED_SQL}) AS avg_sog
FROM ais_reports WHERE {VALID_POSITION_SQL} GROUP BY ALL"""


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic counts and mean speed per 0.1-degree grid cell."""
    return places.traffic_density_grid(reports(spark, data_dir))


ORIGIN_DESTINATION_FLOWS_SQL = f"""WITH {_SPEED_FIXES_SQL},
{_steps_sql("(SELECT * FROM fixes WHERE speedoverground < 0.5)")}, {_CELL_CHANGES_SQL}
SELECT from_x, from_y, to_x, to_y, count(*) AS passages, count(DISTINCT mmsi) AS vessels,
       median(seconds) / 3600 AS median_hours
FROM changes GROUP BY ALL"""


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count passages between vessel stop locations and compute their median duration."""
    return places.origin_destination_flows(reports(spark, data_dir))


_AREAS_SQL = f"""resting AS (
    SELECT *, floor(longitude * 100)::INTEGER AS x, floor(latitude * 100)::INTEGER AS y FROM ais_reports
    WHERE mmsi IS NOT NULL AND {VALID_POSITION_SQL} AND speedoverground >= 0 AND speedoverground < 0.5),
busy AS (SELECT x, y FROM resting GROUP BY ALL HAVING count(DISTINCT mmsi) >= 3),
reach(x, y, other_x, other_y) AS (
    SELECT x, y, x, y FROM busy
    UNION
    SELECT r.x, r.y, b.x, b.y FROM reach r JOIN busy b ON abs(b.x - other_x) <= 1 AND abs(b.y - other_y) <= 1),
areas AS (SELECT x, y, min([other_x, other_y]) AS area FROM reach GROUP BY ALL)"""
ANCHORAGE_AREAS_SQL = f"""WITH RECURSIVE {_AREAS_SQL}
SELECT area[1] AS cell_x, area[2] AS cell_y, count(DISTINCT [x, y]) AS cells, count(*) AS reports,
       count(DISTINCT mmsi) AS vessels, avg(longitude) AS longitude, avg(latitude) AS latitude
FROM resting JOIN areas USING (x, y) GROUP BY area"""


def anchorage_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect ports and anchorages as connected components of grid cells where several vessels were stationary."""
    return places.anchorage_areas(reports(spark, data_dir))


PORT_CALLS_SQL = f"""WITH RECURSIVE {_AREAS_SQL}, {_POSITION_FIXES_SQL},
steps AS (
    SELECT mmsi, report_time, area, lag(area) OVER (PARTITION BY mmsi ORDER BY report_time) AS area0
    FROM fixes LEFT JOIN areas ON x = floor(longitude * 100) AND y = floor(latitude * 100)),
{_runs_sql("area = area0")}
SELECT mmsi, min(report_time) AS start_time, max(report_time) AS end_time, count(*) AS fixes,
       area[1] AS cell_x, area[2] AS cell_y, epoch(end_time - start_time) / 3600 AS hours
FROM runs WHERE area IS NOT NULL GROUP BY mmsi, run, area HAVING hours >= 0.5"""


def port_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vessel's port and anchorage visits with their start and end times."""
    return places.port_calls(reports(spark, data_dir))


VESSEL_DARK_PERIODS_SQL = f"""WITH {_SPEED_FIXES_SQL}, {_steps_sql()},
silences AS (
    SELECT mmsi, time0 AS dark_from, report_time AS dark_until, seconds / 3600 AS hours, km,
           floor(lon0 * 10)::INTEGER AS cell_x, floor(lat0 * 10)::INTEGER AS cell_y
    FROM steps WHERE seconds > 7200 AND speed0 >= 3)
SELECT s.*, count(DISTINCT r.mmsi) AS others_heard
FROM silences s LEFT JOIN (FROM ais_reports WHERE {VALID_POSITION_SQL} AND {VALID_SPEED_SQL}) r
  ON floor(longitude * 10) = cell_x AND floor(latitude * 10) = cell_y
 AND date_trunc('hour', report_time) = date_trunc('hour', dark_from) + INTERVAL 1 HOUR AND r.mmsi <> s.mmsi
GROUP BY ALL"""


def vessel_dark_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find long reporting gaps of moving vessels and count other vessels still observed in the same grid cell."""
    return places.vessel_dark_periods(reports(spark, data_dir))


SEA_CELL_RANK_SQL = f"""WITH RECURSIVE {_POSITION_FIXES_SQL}, {_steps_sql()}, {_CELL_CHANGES_SQL},
moves AS MATERIALIZED (
    SELECT [from_x, from_y] AS source, [to_x, to_y] AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY from_x, from_y) AS share
    FROM changes WHERE seconds <= 1800 GROUP BY from_x, from_y, to_x, to_y),
cells AS MATERIALIZED (SELECT source AS cell FROM moves UNION SELECT target FROM moves),
ranks(pass, cell, score) AS (
    SELECT 0, cell, 1 / count(*) OVER () FROM cells
    UNION ALL
    SELECT r.pass + 1, r.cell,
           0.85 * coalesce(inflow, 0)
           + (0.15 + 0.85 * sum(CASE WHEN r.cell IN (SELECT source FROM moves) THEN 0 ELSE r.score END) OVER ())
             / count(*) OVER ()
    FROM ranks r
    LEFT JOIN (SELECT target, sum(score * share) AS inflow FROM ranks JOIN moves ON cell = source GROUP BY ALL)
      ON r.cell = target
    WHERE r.pass < 20)
SELECT cell[1] AS cell_x, cell[2] AS cell_y, score FROM ranks WHERE pass = 20"""


def sea_cell_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score grid cells by PageRank over the traffic flow graph."""
    return places.sea_cell_rank(reports(spark, data_dir))


_CELL_CENTRE_EXPRS = [
    f"(({coord} + 0.5::DOUBLE) / 10)" for coord in ("from_x", "from_y", "to_x", "to_y")
]
SEA_LINKS_SQL = f"""WITH {_SPEED_FIXES_SQL}, {_steps_sql()}, {_CELL_CHANGES_SQL}
SELECT from_x, from_y, to_x, to_y, {distance_sql(*_CELL_CENTRE_EXPRS)} AS length FROM changes WHERE seconds <= 1800 AND km <= 20
GROUP BY from_x, from_y, to_x, to_y HAVING count(DISTINCT mmsi) >= 2"""
PORT_CELLS_SQL = f"""WITH {_SPEED_FIXES_SQL}
SELECT floor(longitude * 10)::INTEGER AS x, floor(latitude * 10)::INTEGER AS y FROM fixes WHERE speedoverground < 0.5
GROUP BY ALL HAVING count(DISTINCT mmsi) >= 3"""


def shortest_sea_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest paths and distances between ports over the graph of observed vessel movements."""
    return places.shortest_sea_passages(reports(spark, data_dir))


def shared_id_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each fix a track number to distinguish vessels that share an MMSI."""
    return shared_ids.shared_id_tracks(reports(spark, data_dir))


def clean_track_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of cleaned fixes, quarantining rejected reports in a sibling directory."""
    output_dir = new_scratch_path(spark, "clean-tracks")
    return clean_tracks(
        reports(spark, data_dir), f"{output_dir}/fixes", f"{output_dir}/quarantine"
    )


def _is_jump_sql(a: str, b: str) -> str:
    km_expr = distance_sql(f"{a}.lon", f"{a}.lat", f"{b}.lon", f"{b}.lat")
    return f"({km_expr} > 1 AND {km_expr} / (epoch({b}.t - {a}.t) / 3600) / 1.852 > 60)"


CLEAN_FIXES_SQL = f"""WITH fixes AS (
    SELECT mmsi, report_time, longitude, latitude,
           min(speedoverground) FILTER ({VALID_SPEED_SQL}) AS speedoverground,
           min(courseoverground) FILTER (courseoverground >= 0 AND courseoverground < 360) AS courseoverground,
           min(heading) FILTER (heading BETWEEN 0 AND 359) AS heading, min(status) AS status, count(*) AS receptions
    FROM ais_reports
    WHERE mmsi IS NOT NULL AND report_time IS NOT NULL AND {VALID_POSITION_SQL} AND (longitude <> 0 OR latitude <> 0)
    GROUP BY mmsi, report_time, longitude, latitude
    QUALIFY row_number() OVER (PARTITION BY mmsi, report_time ORDER BY longitude, latitude) = 1),
triples AS (
    SELECT *, lag(b) OVER track AS a, lead(b) OVER track AS c
    FROM (SELECT *, {{'t': report_time, 'lon': longitude, 'lat': latitude}} AS b FROM fixes)
    WINDOW track AS (PARTITION BY mmsi ORDER BY report_time))
SELECT * EXCLUDE (a, b, c) FROM triples
WHERE a IS NULL OR c IS NULL OR
      NOT ({_is_jump_sql("a", "b")} AND {_is_jump_sql("b", "c")} AND NOT {_is_jump_sql("a", "c")})"""

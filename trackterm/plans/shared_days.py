"""Queries over shared vessel-days: days on which multiple stations observed the same vessel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackterm.operators.vessels import shared_days
from trackterm.plans.inputs import POSITIONS_SQL, load_positions, reports
from trackterm.sources import sinks
from trackterm.workspace import new_scratch_path

# Two stations with overlapping coverage, plus a third nearby.
NEIGHBOURING_STATIONS = (*shared_days.DEFAULT_STATIONS, 18006)


def _shared_vessel_days_sql(stations: tuple[int, ...]) -> str:
    return f"""{POSITIONS_SQL},
vessel_days AS (
    SELECT mmsi, day FROM positions WHERE station IN {stations} GROUP BY ALL
    HAVING count(DISTINCT station) = {len(stations)})"""


_DEFAULT_SHARED_VESSEL_DAYS_SQL = _shared_vessel_days_sql(shared_days.DEFAULT_STATIONS)

REPORTS_OF_BOTH_STATIONS_SQL = (
    "SELECT * FROM ais_reports WHERE station IN (8006, 10003)"
)


def reports_of_both_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports received by station 8006 or station 10003."""
    return shared_days.filter_stations(reports(spark, data_dir))


VESSEL_DAY_STATION_SETS_SQL = f"""WITH {POSITIONS_SQL}
SELECT mmsi, day, list_sort(list_distinct(list(station))) AS stations, list_has_all(stations, [8006, 10003]) AS at_both
FROM positions GROUP BY mmsi, day"""


def vessel_day_station_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the set of receiving stations per vessel and day."""
    return shared_days.vessel_day_station_sets(load_positions(spark, data_dir))


VESSEL_DAYS_AT_BOTH_STATIONS_SQL = (
    f"WITH {_DEFAULT_SHARED_VESSEL_DAYS_SQL} SELECT * FROM vessel_days"
)


def vessel_days_at_both_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vessel-days observed by both station 8006 and station 10003."""
    return shared_days.vessel_days_at_all_stations(load_positions(spark, data_dir))


POSITIONS_ON_SHARED_VESSEL_DAYS_SQL = f"""WITH {_DEFAULT_SHARED_VESSEL_DAYS_SQL}
SELECT positions.* FROM positions JOIN vessel_days USING (mmsi, day)"""


def positions_on_shared_vessel_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reports for vessel-days shared by stations 8006 and 10003, with a ``day`` column."""
    positions_df = load_positions(spark, data_dir)
    return shared_days.positions_on_vessel_days(
        positions_df, shared_days.vessel_days_at_all_stations(positions_df)
    )


REPORTS_ON_SHARED_VESSEL_DAYS_SQL = (
    f"SELECT * EXCLUDE (day) FROM ({POSITIONS_ON_SHARED_VESSEL_DAYS_SQL})"
)


def reports_on_shared_vessel_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all reports for vessel-days shared by stations 8006 and 10003, in their original schema."""
    return positions_on_shared_vessel_days(spark, data_dir).drop("day")


AVG_SPEED_AT_BOTH_STATIONS_SQL = f"SELECT avg(speedoverground) AS avg_sog FROM ({POSITIONS_ON_SHARED_VESSEL_DAYS_SQL})"


def avg_speed_at_both_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean speed over vessel-days shared by stations 8006 and 10003 and write it as CSV."""
    avg_speed_df = shared_days.avg_speed_at_all_stations(
        load_positions(spark, data_dir)
    )
    return sinks.write_csv(
        avg_speed_df, new_scratch_path(spark, "avg_speed_at_both_stations")
    )


AVG_SPEED_AT_THREE_STATIONS_SQL = f"""WITH {_shared_vessel_days_sql(NEIGHBOURING_STATIONS)}
SELECT avg(speedoverground) AS avg_sog FROM positions JOIN vessel_days USING (mmsi, day)"""


def avg_speed_at_three_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean speed over vessel-days shared by stations 8006, 10003 and 18006."""
    return shared_days.avg_speed_at_all_stations(
        load_positions(spark, data_dir), NEIGHBOURING_STATIONS
    )


STATION_PAIR_AVG_SPEED_SQL = f"""WITH {POSITIONS_SQL},
heard AS (SELECT DISTINCT mmsi, day, station FROM positions),
totals AS (
    SELECT mmsi, day, count(*) AS reports, sum(speedoverground) AS speed_sum, count(speedoverground) AS speeds
    FROM positions GROUP BY ALL)
SELECT a.station AS station_a, b.station AS station_b, count(*) AS vessel_days, sum(reports)::BIGINT AS reports,
       sum(speed_sum) / sum(speeds) AS avg_sog
FROM heard a JOIN heard b USING (mmsi, day) JOIN totals USING (mmsi, day)
WHERE a.station < b.station GROUP BY ALL"""


def station_pair_avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean speed over the shared vessel-days of each station pair."""
    return shared_days.station_pair_avg_speed(load_positions(spark, data_dir))

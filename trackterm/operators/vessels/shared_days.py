"""Operators for vessel-days observed by multiple stations. A vessel-day is an ``(mmsi, day)`` pair."""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackterm.functions.nulls import all_not_null
from trackterm.operators.cooccurrence import sum_over_pairs
from trackterm.operators.joins import lookup_join

# Two high-traffic receivers with overlapping coverage.
DEFAULT_STATIONS = (8006, 10003)
VESSEL_DAY = ["mmsi", "day"]


def station_list(stations: Collection[int]) -> list[int]:
    """Deduplicate and sort the stations. Reject an empty collection, which would match every vessel-day."""
    if not stations:
        raise ValueError("at least one station is needed")
    return sorted(set(stations))


def _seen_by_all_stations(stations: Collection[int]) -> Column:
    return reduce(
        and_,
        (F.bool_or(F.col("station") == station) for station in station_list(stations)),
    )


def speed_totals() -> list[Column]:
    """Return the partial aggregates ``speed_sum`` and ``speeds``, so a mean can be computed after any rollup."""
    return [
        F.sum("speedoverground").alias("speed_sum"),
        F.count("speedoverground").alias("speeds"),
    ]


def filter_stations(
    positions: DataFrame, stations: Collection[int] = DEFAULT_STATIONS
) -> DataFrame:
    """Filter reports to the given stations. The predicate is pushed down to the file scan."""
    return positions.filter(F.col("station").isin(station_list(stations)))


def vessel_day_station_sets(
    positions: DataFrame, stations: Collection[int] = DEFAULT_STATIONS
) -> DataFrame:
    """Collect the sorted ``stations`` per vessel-day; ``at_both`` is true if they include all the given stations."""
    station_sets = positions.groupBy(*VESSEL_DAY).agg(
        F.sort_array(F.collect_set("station")).alias("stations")
    )
    return station_sets.withColumn(
        "at_both",
        reduce(and_, (F.array_contains("stations", s) for s in station_list(stations))),
    )


def vessel_days_at_all_stations(
    positions: DataFrame, stations: Collection[int] = DEFAULT_STATIONS
) -> DataFrame:
    """Return the ``(mmsi, day)`` groups observed by every given station, including groups with null keys."""
    vessel_days = (
        filter_stations(positions, stations)
        .groupBy(*VESSEL_DAY)
        .agg(_seen_by_all_stations(stations).alias("at_all"))
    )
    return vessel_days.filter("at_all").select(*VESSEL_DAY)


def positions_on_vessel_days(positions: DataFrame, vessel_days: DataFrame) -> DataFrame:
    """Semi-join reports from any station to the given vessel-days. Null keys never match, and no row is duplicated."""
    join_keys = vessel_days.filter(all_not_null(*VESSEL_DAY)).select(*VESSEL_DAY)
    return lookup_join(positions, join_keys, VESSEL_DAY, "left_semi")


def avg_speed_at_all_stations(
    positions: DataFrame, stations: Collection[int] = DEFAULT_STATIONS
) -> DataFrame:
    """Return one row with ``avg_sog``, the mean speed over all reports of vessel-days seen by every given station.

    The mean includes reports from other stations and the "not available" sentinel speed 102.3. Speeds are summed per
    vessel-day in the same aggregation that checks the stations, so the reports are scanned once with no join.
    """
    return avg_speed_from_totals(positions, speed_totals(), stations)


def avg_speed_from_totals(
    df: DataFrame, speed_aggs: list[Column], stations: Collection[int]
) -> DataFrame:
    """Compute :func:`avg_speed_at_all_stations` on any DataFrame where ``speed_aggs`` yields :func:`speed_totals`."""
    grouped = df.filter(all_not_null(*VESSEL_DAY)).groupBy(*VESSEL_DAY)
    vessel_days = grouped.agg(
        _seen_by_all_stations(stations).alias("at_all"), *speed_aggs
    )
    return vessel_days.filter("at_all").agg(
        F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_sog")
    )


def station_pair_avg_speed(positions: DataFrame) -> DataFrame:
    """Compute :func:`avg_speed_at_all_stations` for every pair of stations that share a vessel-day."""
    vessel_days = (
        positions.filter(all_not_null(*VESSEL_DAY))
        .groupBy(*VESSEL_DAY)
        .agg(
            F.sort_array(F.collect_set("station")).alias("items"),
            F.count("*").alias("reports"),
            *speed_totals(),
        )
        .select(
            "items", F.lit(1).alias("vessel_days"), "reports", "speed_sum", "speeds"
        )
    )
    return sum_over_pairs(vessel_days).select(
        F.col("item_a").alias("station_a"),
        F.col("item_b").alias("station_b"),
        "vessel_days",
        "reports",
        F.try_divide("speed_sum", "speeds").alias("avg_sog"),
    )

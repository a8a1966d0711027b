"""Vessel tracks: trips, stops, status history, jumps and resampling.

A *fix* is a single position per vessel and timestamp. Repeated messages and reports from vessels sharing an MMSI are
deduplicated into fixes before any shuffle or sort, so even the busiest MMSI has at most one fix per second.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackterm.functions.clock import (
    HOUR,
    MINUTE,
    epoch_seconds,
    from_epoch_seconds,
    seconds_between,
    time_bucket,
)
from trackterm.functions.geo import KMH_PER_KNOT, distance_km
from trackterm.functions.nulls import all_not_null
from trackterm.functions.reports import has_position, has_speed
from trackterm.operators.sequences import collapse_runs, with_previous

COORDINATES = ["longitude", "latitude"]
TRIP_GAP = 30 * MINUTE
STOP_SPEED = 1.0
STOP_GAP = 60 * MINUTE
MIN_STOP_DURATION = 30 * MINUTE
JUMP_KM = 1.0
JUMP_KNOTS = 60.0
RESAMPLE_INTERVAL = 10 * MINUTE


def _deduplicate_fixes(reports: DataFrame, order_cols: list[str]) -> DataFrame:
    valid_reports = reports.filter(all_not_null("mmsi", "report_time") & has_position())
    deduplicated = valid_reports.groupBy("mmsi", "report_time").agg(
        F.min(F.struct(*order_cols)).alias("fix")
    )
    return deduplicated.select("mmsi", "report_time", "fix.*")


def position_fixes(reports: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate valid positions per vessel and time, keeping the lowest (longitude, latitude, ``extra_cols``)."""
    return _deduplicate_fixes(reports, [*COORDINATES, *extra_cols])


def speed_fixes(reports: DataFrame, *extra_cols: str) -> DataFrame:
    """Deduplicate like :func:`position_fixes`, but require a valid speed and order by lowest speed first."""
    return _deduplicate_fixes(
        reports.filter(has_speed()), ["speedoverground", *COORDINATES, *extra_cols]
    )


def _with_steps(
    fixes: DataFrame, extra_cols: Sequence[str], lookback_seconds: int | None
) -> DataFrame:
    previous = F.col("previous")
    return with_previous(
        fixes, "mmsi", "report_time", [*COORDINATES, *extra_cols], lookback_seconds
    ).withColumns(
        {
            "seconds": seconds_between(previous["report_time"], F.col("report_time")),
            "km": distance_km(previous, {name: F.col(name) for name in COORDINATES}),
        }
    )


def pair_consecutive_fixes(
    fixes: DataFrame, *extra_cols: str, max_gap: int | None = None
) -> DataFrame:
    """Return the fixes that have a preceding fix for the same vessel, within ``max_gap`` seconds if given.

    Adds a ``previous`` struct (time, position and ``extra_cols``) and the ``seconds`` and ``km`` between the two fixes.
    """
    steps = _with_steps(fixes, extra_cols, max_gap)
    return steps.filter(
        all_not_null("previous") if max_gap is None else F.col("seconds") <= max_gap
    )


def speed_knots(km: Column, seconds: Column) -> Column:
    return km / (seconds / HOUR) / KMH_PER_KNOT


def is_jump(km: Column, seconds: Column) -> Column:
    """Return whether a step exceeds both the distance and speed thresholds for plausible vessel movement."""
    return (km > JUMP_KM) & (speed_knots(km, seconds) > JUMP_KNOTS)


def gap_seconds(before: Mapping[str, Column], after: Mapping[str, Column]) -> Column:
    """Return the elapsed seconds between two fixes."""
    return seconds_between(before["report_time"], after["report_time"])


def run_span_columns() -> list[Column]:
    """Return the MMSI, start time, end time and fix count of a run, aliased to their output column names."""
    return [
        F.col("mmsi"),
        F.col("first_report_time").alias("start_time"),
        F.col("last_report_time").alias("end_time"),
        F.col("rows").alias("fixes"),
    ]


def vessel_trips(reports: DataFrame, max_gap: int = TRIP_GAP) -> DataFrame:
    """Sessionize each vessel's fixes into trips at gaps over ``max_gap`` seconds and sum the distance per trip."""
    trips = collapse_runs(
        position_fixes(reports),
        "mmsi",
        "report_time",
        continues=lambda before, after: gap_seconds(before, after) <= max_gap,
        state=COORDINATES,
        step_totals={"distance_km": distance_km},
    )
    return trips.select(*run_span_columns(), "distance_km")


def vessel_stops(reports: DataFrame, min_seconds: int = MIN_STOP_DURATION) -> DataFrame:
    """Find where and when a vessel stayed below one knot for at least ``min_seconds``, with no gap over an hour."""
    runs = collapse_runs(
        speed_fixes(reports).withColumn("still", F.col("speedoverground") < STOP_SPEED),
        "mmsi",
        "report_time",
        continues=lambda before, after: (before["still"] == after["still"])
        & (gap_seconds(before, after) <= STOP_GAP),
        state=["still"],
        totals={name: F.col(name) for name in COORDINATES},
    )
    duration = seconds_between(F.col("first_report_time"), F.col("last_report_time"))
    stops = runs.filter(F.col("first_still") & (duration >= min_seconds))
    return stops.select(
        *run_span_columns(),
        *((F.col(name) / F.col("rows")).alias(name) for name in COORDINATES),
    )


def vessel_status_spells(reports: DataFrame) -> DataFrame:
    """Build each vessel's SCD Type 2 status history. An interval ends when the next starts; the last is open-ended."""
    observations = (
        reports.filter(all_not_null("mmsi", "report_time", "status"))
        .groupBy("mmsi", "report_time")
        .agg(F.min("status").alias("status"))
    )
    intervals = collapse_runs(
        observations,
        "mmsi",
        "report_time",
        continues=lambda before, after: before["status"] == after["status"],
        state=["status"],
    )
    return intervals.select(
        "mmsi",
        F.col("first_report_time").alias("valid_from"),
        F.col("next_start").alias("valid_to"),
        F.col("first_status").alias("status"),
        F.col("rows").alias("observations"),
    )


def implausible_jumps(reports: DataFrame) -> DataFrame:
    """Find MMSIs with steps of over 1 km at over 60 knots, which indicate faulty fixes or a shared MMSI."""
    steps = pair_consecutive_fixes(position_fixes(reports))
    km, seconds = F.col("km"), F.col("seconds")
    speeds = steps.select(
        "mmsi",
        "report_time",
        F.when(is_jump(km, seconds), speed_knots(km, seconds)).alias("jump"),
    )
    vessel_stats = speeds.groupBy("mmsi").agg(
        F.count("*").alias("steps"),
        F.count("jump").alias("jumps"),
        F.min(F.when(all_not_null("jump"), F.col("report_time"))).alias("first_jump"),
        F.max("jump").alias("max_knots"),
    )
    return vessel_stats.filter(F.col("jumps") > 0)


def resampled_tracks(
    reports: DataFrame, tick: int = RESAMPLE_INTERVAL, max_gap: int = TRIP_GAP
) -> DataFrame:
    """Resample tracks at every multiple of ``tick`` seconds, interpolating between fixes at most ``max_gap`` apart."""
    steps = _with_steps(position_fixes(reports), [], max_gap).withColumn(
        "end", epoch_seconds(F.col("report_time"))
    )
    end, seconds = F.col("end"), F.col("seconds")
    # Each step emits the ticks in (start, end]. A fix with no incoming step is emitted only if it falls on a tick.
    first_tick = F.when(
        seconds <= max_gap, time_bucket(F.col("previous.report_time"), tick) + 1
    )
    bounds = steps.withColumns(
        {
            "first": F.coalesce(first_tick, F.ceil(end / tick)),
            "last": F.floor(end / tick),
        }
    )
    ticks = bounds.withColumn(
        "number",
        F.explode(F.when(F.col("first") <= F.col("last"), F.sequence("first", "last"))),
    )
    tick_time = F.col("number") * tick

    def interpolate(name: str) -> Column:
        start = F.col("previous")[name]
        interpolated = start + (F.col(name) - start) * (
            (tick_time - (end - seconds)) / seconds
        )
        return F.when(tick_time == end, F.col(name)).otherwise(interpolated).alias(name)

    return ticks.select(
        "mmsi",
        from_epoch_seconds(tick_time).alias("tick"),
        *map(interpolate, COORDINATES),
    )

"""Top-down (Douglas-Peucker) track simplification using time-synchronized distance as the error metric.

Spark partitions the fixes into sorted blocks of bounded size. The recursion within a block cannot be written as column
expressions, so it runs on Arrow batches, vectorized across all trips in a batch. Tracks too long for one task are first
split by the same rule in iterative Spark jobs, so block boundaries do not affect the result.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackterm.functions.clock import epoch_seconds
from trackterm.functions.geo import EARTH_RADIUS_KM, great_circle_km
from trackterm.functions.reports import report_day
from trackterm.operators.joins import Lookup, lookup_join, union_all
from trackterm.operators.vessels.tracks import COORDINATES, TRIP_GAP, position_fixes
from trackterm.workspace import (
    materialize,
    materialize_and_measure,
    release_materialized,
)

TOLERANCE_KM = 0.1
FIXES_PER_BLOCK = 50_000

_FIX_COLUMNS = ["t", "report_time", *COORDINATES]
_OUTPUT_COLUMNS = ["mmsi", "report_time", *COORDINATES]

# Pickle the batch functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def simplified_tracks(
    reports: DataFrame,
    tolerance_km: float = TOLERANCE_KM,
    fixes_per_block: int = FIXES_PER_BLOCK,
) -> DataFrame:
    """Return a subset of fixes from which all others can be interpolated in time to within ``tolerance_km``.

    Trip endpoints are always retained. ``fixes_per_block`` bounds per-task memory and does not affect the result.
    """
    fixes = materialize(
        position_fixes(reports).withColumn("t", epoch_seconds(F.col("report_time")))
    )
    long_tracks = Lookup(
        fixes.groupBy("mmsi")
        .count()
        .filter(F.col("count") > fixes_per_block)
        .drop("count"),
        ["mmsi"],
    )
    if long_tracks.size_bytes == 0:
        return _simplify_blocks(
            fixes.withColumn("block", F.lit(0.0)), tolerance_km
        ).select(*_OUTPUT_COLUMNS)

    short_tracks = long_tracks.join(fixes, "left_anti").withColumn("block", F.lit(0.0))
    bounded = _with_anchor_bounds(long_tracks.join(fixes, "left_semi"), tolerance_km)
    anchors, interior = _split_long_segments(bounded, tolerance_km, fixes_per_block)
    block = F.col("start.t").alias("block")
    endpoints = (
        interior.select("mmsi", "start", "end")
        .distinct()
        .select("mmsi", block, F.inline(F.array("start", "end")))
    )
    blocks = union_all(
        short_tracks,
        interior.select("mmsi", block, "fix.*"),
        endpoints.withColumn("is_anchor", F.lit(True)),
    )
    simplified = _simplify_blocks(blocks, tolerance_km).filter(
        F.col("is_anchor").isNull()
    )
    return simplified.select(*_OUTPUT_COLUMNS).unionByName(
        anchors.select("mmsi", "fix.*").select(*_OUTPUT_COLUMNS)
    )


def _interpolation_error_km(fix: Column, start: Column, end: Column) -> Column:
    fraction = (fix["t"] - start["t"]) / (end["t"] - start["t"])
    interpolated = (
        start[axis] + (end[axis] - start[axis]) * fraction for axis in COORDINATES
    )
    return great_circle_km(*interpolated, *(fix[axis] for axis in COORDINATES))


def _with_anchor_bounds(fixes: DataFrame, tolerance_km: float) -> DataFrame:
    """Return ``(mmsi, fix, is_anchor, start, end)``. Anchors are always retained and bound all other fixes."""
    fix, is_anchor = F.col("fix"), F.col("is_anchor")
    df = _with_nearest_bounds(
        fixes.select("mmsi", report_day(), F.struct(*_FIX_COLUMNS).alias("fix")), fix
    )
    is_interior = (fix["t"] - F.col("start.t") <= TRIP_GAP) & (
        F.col("end.t") - fix["t"] <= TRIP_GAP
    )
    is_near_line = (
        _interpolation_error_km(fix, F.col("start"), F.col("end")) <= 2 * tolerance_km
    )
    df = materialize(
        df.withColumn(
            "is_anchor", ~F.coalesce(is_interior & is_near_line, F.lit(False))
        ).drop("start", "end")
    )
    return materialize(_with_nearest_bounds(df, F.when(is_anchor, fix)).drop("day"))


def _with_nearest_bounds(df: DataFrame, boundary: Column) -> DataFrame:
    """Add the nearest non-null ``boundary`` before (``start``) and after (``end``) each fix, windowing by day."""

    def last_before(
        value: Column | str, partition_cols: list[str], order_by: Column
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.last(value, ignorenulls=True).over(window)

    day_keys = ["mmsi", "day"]
    daily_bounds = df.groupBy(*day_keys).agg(
        F.min(boundary).alias("first"), F.max(boundary).alias("last")
    )
    daily_bounds = daily_bounds.select(
        *day_keys,
        last_before("last", ["mmsi"], F.asc("day")).alias("start"),
        last_before("first", ["mmsi"], F.desc("day")).alias("end"),
    )
    return df.join(daily_bounds, day_keys).withColumns(
        {
            "start": F.coalesce(
                last_before(boundary, day_keys, F.asc("fix.t")), "start"
            ),
            "end": F.coalesce(last_before(boundary, day_keys, F.desc("fix.t")), "end"),
        }
    )


def _split_long_segments(
    df: DataFrame, tolerance_km: float, fixes_per_block: int
) -> tuple[DataFrame, DataFrame]:
    """Split segments at their maximum-error fix until each fits in a task. Return the anchors and interior fixes."""
    fix, start, end, is_anchor = map(F.col, ("fix", "start", "end", "is_anchor"))
    segment_keys = ["mmsi", "block"]
    while True:
        midpoint_offset = F.abs(2 * fix["t"] - start["t"] - end["t"])
        max_error_fix = F.max(
            F.struct(
                _interpolation_error_km(fix, start, end).alias("error"),
                (-midpoint_offset).alias("central"),
                fix,
            )
        )
        segments = df.filter(~is_anchor).groupBy("mmsi", start["t"].alias("block"))
        segments = segments.agg(
            F.count("*").alias("fixes"), max_error_fix.alias("worst")
        )
        oversized = segments.filter(F.col("fixes") > fixes_per_block).select(
            *segment_keys, "worst.error", "worst.fix.*"
        )
        splits, metrics = materialize_and_measure(oversized, segments=F.count("*"))
        if metrics["segments"] == 0:
            return df.filter(is_anchor), df.filter(~is_anchor)

        joined = lookup_join(
            df.withColumn("block", F.when(~is_anchor, start["t"])),
            splits,
            segment_keys,
            "left",
        )
        split_time = F.col("t")
        split_fix = F.struct(*_FIX_COLUMNS)
        updated = joined.filter(
            F.col("error").isNull() | (F.col("error") > tolerance_km)
        ).select(
            "mmsi",
            "fix",
            (is_anchor | fix["t"].eqNullSafe(split_time)).alias("is_anchor"),
            F.when(split_time < fix["t"], split_fix).otherwise(start).alias("start"),
            F.when(split_time > fix["t"], split_fix).otherwise(end).alias("end"),
        )
        previous, df = df, materialize(updated)
        release_materialized(previous, splits)


def _simplify_blocks(fixes: DataFrame, tolerance_km: float) -> DataFrame:
    sorted_fixes = fixes.repartition("mmsi", "block").sortWithinPartitions(
        "mmsi", "block", "t"
    )
    return sorted_fixes.mapInArrow(
        partial(_simplify_batches, tolerance_km=tolerance_km), fixes.schema
    )


def _simplify_batches(
    batches: Iterator[pa.RecordBatch], tolerance_km: float
) -> Iterator[pa.RecordBatch]:
    """Simplify complete trips, buffering the last trip of each batch because it may continue in the next batch."""
    buffered = None
    for batch in batches:
        fixes = batch if buffered is None else pa.concat_batches([buffered, batch])
        if fixes.num_rows:
            last_start = np.flatnonzero(_trip_start_mask(fixes))[-1]
            buffered = fixes.slice(last_start)
            if last_start:
                yield _simplify_fixes(fixes.slice(0, last_start), tolerance_km)
    if buffered is not None:
        yield _simplify_fixes(buffered, tolerance_km)


def _trip_start_mask(fixes: pa.RecordBatch) -> np.ndarray:
    mmsi, block, time = (fixes[name].to_numpy() for name in ("mmsi", "block", "t"))
    return np.r_[
        True,
        (mmsi[1:] != mmsi[:-1])
        | (block[1:] != block[:-1])
        | (np.diff(time) > TRIP_GAP),
    ]


def _simplify_fixes(fixes: pa.RecordBatch, tolerance_km: float) -> pa.RecordBatch:
    time = fixes["t"].to_numpy()
    lon, lat = (
        np.radians(fixes[name].to_numpy()) for name in ("longitude", "latitude")
    )

    def interpolation_error_km(
        fix: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        fraction = (time[fix] - time[start]) / (time[end] - time[start])
        interp_lon, interp_lat = (
            axis[start] + (axis[end] - axis[start]) * fraction for axis in (lon, lat)
        )
        sin_half_dlat = np.sin((lat[fix] - interp_lat) / 2)
        sin_half_dlon = np.sin((lon[fix] - interp_lon) / 2)
        half_chord = np.sqrt(
            sin_half_dlat**2 + np.cos(lat[fix]) * np.cos(interp_lat) * sin_half_dlon**2
        )
        return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(half_chord, 1))

    start_mask = _trip_start_mask(fixes)
    keep_mask = start_mask | np.r_[start_mask[1:], True]
    # No line is within tolerance of three fixes if the middle one's interpolation error exceeds twice the tolerance.
    # Retaining these fixes up front splits noisy tracks into short segments.
    pending = np.flatnonzero(~keep_mask)
    keep_mask[pending] = (
        interpolation_error_km(pending, pending - 1, pending + 1) > 2 * tolerance_km
    )

    pending = np.flatnonzero(~keep_mask)
    while pending.size:
        anchors = np.flatnonzero(keep_mask)
        segment_ids = np.searchsorted(anchors, pending)
        start, end = anchors[segment_ids - 1], anchors[segment_ids]
        error = interpolation_error_km(pending, start, end)
        _, segment_offsets, segment_sizes = np.unique(
            segment_ids, return_index=True, return_counts=True
        )
        max_error = np.repeat(
            np.maximum.reduceat(error, segment_offsets), segment_sizes
        )
        exceeds_tolerance = max_error > tolerance_km
        # Break ties by proximity to the midpoint, so regular zigzags are bisected instead of split one fix at a time.
        splits = np.flatnonzero(exceeds_tolerance & (error == max_error))
        splits = splits[
            np.argsort(
                np.abs(2 * time[pending] - time[start] - time[end])[splits],
                kind="stable",
            )
        ]
        keep_mask[
            pending[splits][np.unique(segment_ids[splits], return_index=True)[1]]
        ] = True
        pending = pending[exceeds_tolerance & ~keep_mask[pending]]
    return fixes.filter(pa.array(keep_mask))

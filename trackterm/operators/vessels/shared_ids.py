"""Separate the tracks of vessels that transmit under the same MMSI, such as a factory default.

A track is a chain of links. Each fix has at most one incoming and one outgoing link, so the links form a matching.

1. Within each time bucket and spatial cell, consecutive fixes of an MMSI that agree under dead reckoning are linked
   into *tracklets* (the ``piece`` column). This resolves nearly all fixes of an MMSI used by a single vessel.
2. Tracklet endpoints are extrapolated along their courses to common timestamps and assigned to a spatiotemporal grid,
   which groups the endpoints of one vessel regardless of traffic density. Each start is paired with the latest few
   ends in its grid box, and the lowest-cost links are selected by iterative greedy matching.
3. Unmatched starts are retried with a relaxed cost threshold, and finally against every feasible end, which makes the
   matching maximal.

Only reported values are shuffled and stored. Cartesian positions and velocities, and the many grid boxes of each
endpoint, are computed in the task that needs them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackterm.functions.clock import HOUR, epoch_seconds, time_bucket
from trackterm.functions.geo import (
    KMH_PER_KNOT,
    cartesian_km,
    cartesian_velocity,
    distance_km,
)
from trackterm.functions.nulls import all_not_null
from trackterm.functions.reports import has_course, has_position, has_speed
from trackterm.operators.graphs import greedy_matching, resolve_roots
from trackterm.operators.joins import union_all
from trackterm.operators.vessels.tracks import (
    COORDINATES,
    JUMP_KNOTS,
    STOP_SPEED,
    TRIP_GAP,
    is_jump,
    gap_seconds,
)
from trackterm.session import setting
from trackterm.workspace import (
    materialize,
    materialize_and_measure,
    release_materialized,
    scratch_scope,
)

# Link cost is in kilometres from the predicted position, plus this penalty per knot of velocity change.
KM_PER_KNOT_CHANGED = 0.5
# Link costs below NOISE_KM are treated as equal. A small time-gap penalty avoids skipping a vessel's own fixes.
NOISE_KM = 0.25
KM_PER_HOUR_WAITED = 12.0
GOOD_FIT_KM = 1.5
FAIR_FIT_KM = 8.0
SEGMENT_SECONDS = 4 * HOUR
SEGMENT_KM = 200.0
MAX_CANDIDATE_ENDS = 8
# Endpoints are partitioned into cubic regions of about this size, aligned with the box boundaries of every grid.
REGION_KM = 432.0
# Tasks are sized so that they sort in memory.
REPORTS_PER_TASK = 1_000_000
ENDS_PER_TASK = 100_000

_FIX_COLUMNS = ["mmsi", "report_time", *COORDINATES]
_MOTION_COLUMNS = ["speedoverground", "courseoverground"]
_PAYLOAD_COLUMNS = [*_FIX_COLUMNS[1:], *_MOTION_COLUMNS]
_AXES = "xyz"
_KM_PER_SECOND_PER_KNOT = KMH_PER_KNOT / HOUR
_MAX_STEP_KM = JUMP_KNOTS * _KM_PER_SECOND_PER_KNOT * TRIP_GAP
_MICROS_PER_SECOND = 10**6
_COST_CLASSES_PER_DOUBLING = 8


class _Grid(NamedTuple):
    reach_km: float
    box_km: float
    follows_course: bool

    def touched(self, axis: str) -> tuple[Column, Column]:
        """Return the first and last box index on an axis. Requires ``fix``, ``slot``, ``t`` and ``is_end`` columns."""
        offset_seconds = ((F.col("slot") + 0.5) * TRIP_GAP - F.col("t")) * int(
            self.follows_course
        )
        position = (
            F.col("fix")[axis]
            + F.coalesce(F.col("fix")[f"v{axis}"], F.lit(0.0)) * offset_seconds
        )
        radius = F.col("is_end").cast("int") * self.reach_km
        return F.floor((position - radius) / self.box_km), F.floor(
            (position + radius) / self.box_km
        )

    @property
    def boxes_per_region(self) -> int:
        return math.ceil(REGION_KM / self.box_km)


_FINE = _Grid(0.5, 2.0, True)
_COARSE = _Grid(4.0, 16.0, True)
_FULL_RANGE_GRID = _Grid(_MAX_STEP_KM, 2 * _MAX_STEP_KM, False)
# Each pass is (grids, maximum candidate ends per start in each grid, maximum link cost).
_MATCHING_PASSES = [
    ([_FINE, _COARSE], MAX_CANDIDATE_ENDS, FAIR_FIT_KM),
    ([_COARSE, _FULL_RANGE_GRID], MAX_CANDIDATE_ENDS, math.inf),
    ([_FULL_RANGE_GRID], None, math.inf),
]


def _repartition_by_key(rows: DataFrame, key: str, min_partitions: float) -> DataFrame:
    return rows.repartition(
        max(
            math.ceil(min_partitions), rows.sparkSession.sparkContext.defaultParallelism
        ),
        key,
    )


def _with_fix_vectors(rows: DataFrame) -> DataFrame:
    """Add a ``fix`` struct with the time, coordinates, Cartesian position and velocity (km/s, null if unknown)."""
    speed = F.when(has_speed(), F.col("speedoverground"))
    coords = [F.col(name) for name in COORDINATES]
    reported_velocity = cartesian_velocity(
        *coords,
        speed * _KM_PER_SECOND_PER_KNOT,
        F.when(has_course(), F.col("courseoverground")),
    )
    zero_if_stopped = F.when(speed < STOP_SPEED, 0.0)
    velocity = (
        F.coalesce(component, zero_if_stopped).alias(f"v{axis}")
        for axis, component in zip(_AXES, reported_velocity)
    )
    position = (
        component.alias(axis) for axis, component in zip(_AXES, cartesian_km(*coords))
    )
    return rows.withColumn(
        "fix", F.struct("report_time", *COORDINATES, *position, *velocity)
    )


def _link_cost(before: Column, after: Column) -> Column:
    """Return the dead-reckoning error plus the velocity-change penalty, or null if the fixes cannot be linked."""
    seconds = gap_seconds(before, after)
    position_error_sq = F.lit(0.0)
    velocity_change_sq = F.lit(0.0)
    for axis in _AXES:
        v0, v1 = before[f"v{axis}"], after[f"v{axis}"]
        position_error_sq += (
            after[axis]
            - before[axis]
            - seconds * F.coalesce((v0 + v1) / 2, v0, v1, F.lit(0.0))
        ) ** 2
        velocity_change_sq += F.coalesce(v1 - v0, F.lit(0.0)) ** 2
    is_feasible = F.when(
        (seconds > 0) & (seconds <= TRIP_GAP),
        ~is_jump(distance_km(before, after), seconds),
    )
    return F.when(
        is_feasible,
        F.sqrt(position_error_sq)
        + F.sqrt(velocity_change_sq) * (KM_PER_KNOT_CHANGED / _KM_PER_SECOND_PER_KNOT),
    )


def _split_into_tracklets(reports: DataFrame) -> DataFrame:
    """Assign distinct fixes to tracklets (``piece``). Only endpoints (``opens``/``closes``) keep speed and course."""
    # Adding zero normalizes -0.0 to 0.0.
    coords = [(F.col(name) + 0).alias(name) for name in COORDINATES]
    df = reports.filter(all_not_null("mmsi", "report_time") & has_position()).select(
        "mmsi", "report_time", *coords, *_MOTION_COLUMNS
    )
    cell_indices = (
        F.floor(component / SEGMENT_KM)
        for component in cartesian_km(*map(F.col, COORDINATES))
    )
    df = df.withColumn(
        "patch",
        F.xxhash64(
            "mmsi", time_bucket(F.col("report_time"), SEGMENT_SECONDS), *cell_indices
        ),
    )
    df = _repartition_by_key(df, "patch", reports.count() / REPORTS_PER_TASK)

    fix_window = Window.partitionBy("patch", "mmsi").orderBy(*_FIX_COLUMNS[1:])
    duplicate_window = fix_window.rangeBetween(Window.currentRow, Window.currentRow)
    is_first = F.row_number().over(fix_window) == F.rank().over(fix_window)
    motion_cols = (
        F.min(name).over(duplicate_window).alias(name) for name in _MOTION_COLUMNS
    )
    df = _with_fix_vectors(
        df.select(
            "patch", *_FIX_COLUMNS, *motion_cols, is_first.alias("is_first")
        ).filter("is_first")
    )
    df = df.withColumn("before", F.lag("fix").over(fix_window))
    df = df.withColumn(
        "opens",
        F.coalesce(
            _link_cost(F.col("before"), F.col("fix")) > GOOD_FIT_KM, F.lit(True)
        ),
    )
    tracklet_id = F.last(
        F.when(F.col("opens"), F.xxhash64(*_FIX_COLUMNS)), ignorenulls=True
    ).over(fix_window)
    df = df.withColumns(
        {"piece": tracklet_id, "closes": F.lead("opens", default=True).over(fix_window)}
    )
    motion_cols = (
        F.when(F.col("opens") | F.col("closes"), F.col(name)).alias(name)
        for name in _MOTION_COLUMNS
    )
    return df.select(*_FIX_COLUMNS, *motion_cols, "piece", "opens", "closes")


def _assign_grid_boxes(
    ends: DataFrame, starts: DataFrame, grids: Sequence[_Grid], min_partitions: float
) -> DataFrame:
    """Assign each start to one box per grid, and each end to all boxes in range, in its own time slot and the next.

    Each endpoint is shuffled once per overlapping ``region`` and is only exploded into boxes after the shuffle.
    """

    def with_fix_and_time(df: DataFrame) -> DataFrame:
        return _with_fix_vectors(df).withColumn(
            "t", epoch_seconds(F.col("report_time"))
        )

    df = with_fix_and_time(
        union_all(
            ends.withColumn("is_end", F.lit(True)),
            starts.withColumn("is_end", F.lit(False)),
        )
    )
    slot = F.floor(F.col("t") / TRIP_GAP)
    df = df.withColumn(
        "slot", F.explode(F.sequence(slot, slot + F.col("is_end").cast("int")))
    )
    for axis in _AXES:
        region_indices = [
            F.floor(box_index / grid.boxes_per_region)
            for grid in grids
            for box_index in grid.touched(axis)
        ]
        df = df.withColumn(
            axis,
            F.explode(
                F.sequence(F.least(*region_indices), F.greatest(*region_indices))
            ),
        )
    df = df.select(
        "mmsi",
        "piece",
        *_PAYLOAD_COLUMNS,
        "is_end",
        "slot",
        F.hash("mmsi", "slot", *_AXES).alias("region"),
    )

    df = with_fix_and_time(_repartition_by_key(df, "region", min_partitions))
    spans = (
        F.struct(
            F.lit(grid.box_km).alias("box_km"),
            F.lit(grid.boxes_per_region).alias("per_region"),
            *(F.sequence(*grid.touched(axis)).alias(axis) for axis in _AXES),
        )
        for grid in grids
    )
    df = df.withColumn("span", F.explode(F.array(*spans)))
    for axis in _AXES:
        df = df.withColumn(axis, F.explode(F.col("span")[axis]))
    box_region = F.hash(
        "mmsi",
        "slot",
        *(F.floor(F.col(axis) / F.col("span.per_region")) for axis in _AXES),
    )
    box_id = F.xxhash64("mmsi", "span.box_km", "slot", *_AXES)
    micros = F.floor(F.col("t") * _MICROS_PER_SECOND + 0.5)
    df = df.filter(box_region == F.col("region"))
    return df.select(
        "region",
        box_id.alias("box"),
        micros.alias("micros"),
        "piece",
        "is_end",
        *_PAYLOAD_COLUMNS,
    )


def _candidates(boxes: DataFrame, latest: int | None) -> DataFrame:
    """Pair each start with up to ``latest`` preceding ends per box within ``TRIP_GAP``, or all of them if ``None``.

    Returns ``(region, a, end, b, start)``. The ends in each box are numbered in time order and equi-joined on that
    number, so no other pairs are generated.
    """
    box_window = Window.partitionBy("region", "box")
    end_count = F.count_if("is_end")
    expired_count, preceding_count = (
        end_count.over(
            box_window.orderBy("micros").rangeBetween(
                Window.unboundedPreceding, -gap_micros - 1
            )
        )
        for gap_micros in (TRIP_GAP * _MICROS_PER_SECOND, 0)
    )
    df = boxes.select(
        "*", end_count.over(box_window.orderBy("micros", "piece")).alias("number")
    )
    df = df.withColumns({"expired": expired_count, "last": preceding_count})
    first_number = (
        F.col("expired")
        if latest is None
        else F.greatest("expired", F.col("last") - latest)
    ) + 1
    eligible_starts = df.filter(~F.col("is_end") & (first_number <= F.col("last")))
    starts = _with_fix_vectors(eligible_starts).withColumn(
        "number", F.explode(F.sequence(first_number, "last"))
    )
    starts = starts.select(
        "region",
        "box",
        "number",
        F.col("piece").alias("b"),
        F.col("fix").alias("start"),
    )
    ends = df.filter("is_end").select(
        "region", "box", "number", F.col("piece").alias("a"), *_PAYLOAD_COLUMNS
    )
    pairs = _with_fix_vectors(
        ends.hint("merge").join(starts, ["region", "box", "number"])
    )
    # Use explode to evaluate the fix once. A plain column would be inlined into every filter that references it.
    return pairs.select(
        "region", "a", F.explode(F.array("fix")).alias("end"), "b", "start"
    )


def shared_id_tracks(reports: DataFrame) -> DataFrame:
    """Label each distinct fix with a ``track`` id that identifies one continuous track of a single vessel.

    A fix can be linked to an earlier one within 30 minutes unless the step is an implausible jump. The matching is
    maximal: no track starts with a fix that could be linked to the last fix of another track.
    """
    spark = reports.sparkSession
    tracklets, metrics = materialize_and_measure(
        _split_into_tracklets(reports), ends=F.count_if("closes")
    )
    # This setting lets data partitioned by region be joined on region and box without another shuffle.
    with scratch_scope(spark) as keep, setting(
        spark, "spark.sql.requireAllClusterKeysForCoPartition", False
    ):
        ends, starts = (
            tracklets.filter(flag).select("mmsi", "piece", *_PAYLOAD_COLUMNS)
            for flag in ("closes", "opens")
        )
        matches = []
        for grids, max_candidates, max_link_cost in _MATCHING_PASSES:
            links = _candidates(
                _assign_grid_boxes(
                    ends, starts, grids, metrics["ends"] / ENDS_PER_TASK
                ),
                max_candidates,
            )
            links = links.withColumn(
                "misfit", F.explode(F.array(_link_cost(F.col("end"), F.col("start"))))
            )
            gap_penalty = gap_seconds(F.col("end"), F.col("start")) * (
                KM_PER_HOUR_WAITED / HOUR
            )
            cost = (
                F.log2(F.greatest(F.col("misfit") - NOISE_KM, F.lit(0.0)) + gap_penalty)
                * _COST_CLASSES_PER_DOUBLING
            )
            links = links.filter(F.col("misfit") <= max_link_cost).select(
                "region", "a", "b", F.floor(cost).alias("cost")
            )
            # Deduplicate per region to avoid a shuffle. Duplicate links across regions do not affect the matching.
            matches.append(greedy_matching(links.distinct()))
            if max_candidates is not None:
                previous, (matched_ends, matched_starts) = (ends, starts), (
                    matches[-1].select(side).toDF("piece") for side in "ab"
                )
                ends, metrics = materialize_and_measure(
                    ends.join(matched_ends, "piece", "left_anti"), ends=F.count("*")
                )
                starts = materialize(starts.join(matched_starts, "piece", "left_anti"))
                release_materialized(*previous)

        nodes = tracklets.filter("opens").select(F.col("piece").alias("b"))
        forest = (
            nodes.join(union_all(*matches), "b", "left")
            .select("b", "a")
            .toDF("node", "parent")
        )
        tracks = keep(
            resolve_roots(forest).select(
                F.col("node").alias("piece"), F.col("root").alias("track")
            )
        )
    return tracklets.join(tracks, "piece").select(*_FIX_COLUMNS, "track")

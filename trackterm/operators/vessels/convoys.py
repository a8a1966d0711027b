"""Convoy detection: vessels that travel together over time, such as tows, escorts and fleets.

Positions are resampled to common ticks and grouped into connected components by proximity. Vessels that have shared
every group since a given tick form a *candidate*. A candidate can only split over time, and it is a convoy when its
full vessel set cannot be extended to an earlier or later tick. Neither step enumerates the vessel pairs in a group.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackterm.functions.clock import epoch_seconds, from_epoch_seconds
from trackterm.functions.geo import cartesian_km, distance_km
from trackterm.functions.nulls import all_not_null
from trackterm.functions.reports import UNDER_WAY_SPEED
from trackterm.operators.graphs import connected_components
from trackterm.operators.joins import union_all
from trackterm.operators.vessels.tracks import (
    COORDINATES,
    RESAMPLE_INTERVAL,
    TRIP_GAP,
    speed_fixes,
    pair_consecutive_fixes,
)
from trackterm.workspace import materialize, materialize_and_measure, scratch_scope

CONVOY_KM = 0.5
MIN_CONVOY_TICKS = 7
MIN_CONVOY_VESSELS = 2

_AXES = "xyz"
# A cell's diagonal is slightly shorter than the maximum link distance, so a link spans at most two cells per axis.
_CELL_SIZE_RATIO = 0.99 / math.sqrt(3)
_LINK_RADIUS_CELLS = 2
_BLOCK_CELLS = 16
_GROWTH_FACTOR = 8


def _resample_positions(reports: DataFrame) -> DataFrame:
    """Interpolate ``(mmsi, tick, place)`` at each tick between consecutive fixes (inclusive) of a vessel under way."""
    segments = pair_consecutive_fixes(
        speed_fixes(reports), "speedoverground", max_gap=TRIP_GAP
    )
    segments = segments.filter(
        F.least("speedoverground", "previous.speedoverground") >= UNDER_WAY_SPEED
    )
    start = epoch_seconds(F.col("previous.report_time"))
    end = epoch_seconds(F.col("report_time"))
    first_tick = F.ceil(start / RESAMPLE_INTERVAL)
    last_tick = F.floor(end / RESAMPLE_INTERVAL)
    tick_time = F.col("tick") * RESAMPLE_INTERVAL

    def interpolate(name: str) -> Column:
        start_value = F.col("previous")[name]
        interpolated = start_value + (F.col(name) - start_value) * (
            (tick_time - start) / F.col("seconds")
        )
        return F.when(tick_time == end, F.col(name)).otherwise(interpolated).alias(name)

    ticks = segments.withColumn(
        "tick",
        F.explode(F.when(first_tick <= last_tick, F.sequence(first_tick, last_tick))),
    )
    return ticks.select(
        "mmsi", "tick", F.struct(*map(interpolate, COORDINATES)).alias("place")
    ).distinct()


def _neighbour_cell_pairs(cells: DataFrame) -> DataFrame:
    """Return the cell pairs ``a < b`` within link range. Each join block has a bounded cell count at any density."""

    def assign_blocks(side: str, margin: int) -> DataFrame:
        df = cells.toDF(side, f"place_{side}", f"vessels_{side}").withColumn(
            "tick", F.col(side)["tick"]
        )
        for axis in _AXES:
            low, high = (
                F.floor((F.col(side)[axis] + offset) / _BLOCK_CELLS)
                for offset in (-margin, margin)
            )
            df = df.withColumn(axis, F.explode(F.sequence(low, high)))
        return df

    cell_distance = F.greatest(
        *(F.abs(F.col("a")[axis] - F.col("b")[axis]) for axis in _AXES)
    )
    pairs = assign_blocks("a", 0).join(
        assign_blocks("b", _LINK_RADIUS_CELLS), ["tick", *_AXES]
    )
    return pairs.filter(
        (F.col("a") < F.col("b")) & (cell_distance <= _LINK_RADIUS_CELLS)
    ).drop("tick", *_AXES)


def proximity_groups(positions: DataFrame, km: float) -> DataFrame:
    """Return ``(mmsi, tick, group)`` for vessels transitively connected by links of at most ``km`` at each tick.

    Isolated vessels are dropped. Cells are small enough that all vessels in a cell are linked, and one representative
    position per cell connects most cells. Only neighbouring cells still in different components are compared pairwise.
    """
    coords = cartesian_km(*(F.col("place")[name] for name in COORDINATES))
    cell = F.struct(
        "tick",
        *(
            F.floor(coord / (km * _CELL_SIZE_RATIO)).alias(axis)
            for axis, coord in zip(_AXES, coords)
        ),
    )
    points = materialize(positions.select("mmsi", "place", cell.alias("cell")))
    cells = materialize(
        points.groupBy("cell").agg(
            F.min("place").alias("place"), F.count("*").alias("vessels")
        )
    )
    is_linked = distance_km(F.col("place_a"), F.col("place_b")) <= km
    pairs = materialize(
        _neighbour_cell_pairs(cells).filter(
            is_linked | (F.col("vessels_a") + F.col("vessels_b") > 2)
        )
    )
    links = pairs.filter(is_linked).select("a", "b")
    components = connected_components(links)

    unresolved = pairs.filter(~is_linked).select("a", "b")
    cell_positions = points.select("cell", "place").distinct()
    for side in "ab":
        unresolved = unresolved.join(
            components.toDF(side, f"component_{side}"), side, "left"
        )
    unresolved = unresolved.filter(
        F.coalesce("component_a", "a") != F.coalesce("component_b", "b")
    )
    matches = (
        unresolved.join(cell_positions.toDF("a", "place_a"), "a")
        .join(cell_positions.toDF("b", "place_b"), "b")
        .filter(is_linked)
    )
    extra_links, metrics = materialize_and_measure(
        matches.select("a", "b").distinct(), rows=F.count("*")
    )
    if metrics["rows"]:
        components = connected_components(links.unionByName(extra_links))

    labelled_cells = cells.join(components.toDF("cell", "component"), "cell", "left")
    grouped_cells = labelled_cells.filter(
        all_not_null("component") | (F.col("vessels") > 1)
    )
    groups = materialize(
        grouped_cells.select(
            "cell", F.xxhash64(F.coalesce("component", "cell")).alias("group")
        )
    )
    return points.join(groups, "cell").select("mmsi", "cell.tick", "group")


def _is_split(group_col: str) -> Column:
    return (F.count(group_col) < F.count("*")) | (F.min(group_col) != F.max(group_col))


def find_persistent_groups(
    members: DataFrame, min_ticks: int, min_vessels: int
) -> DataFrame:
    """Return ``(vessels, first, last)`` for each maximal vessel set and run of ticks in which it shares a group.

    ``members`` has ``(mmsi, tick, group)``. A candidate is identified by its first tick and a 64-bit hash of its group
    history. Each iteration extends the remaining candidates over several times as many ticks as the previous one.
    """
    members = with_adjacent_groups = materialize(members)
    for name, offset in (("before", 1), ("after", -1)):
        shifted = members.select(
            "mmsi", (F.col("tick") + offset).alias("tick"), F.col("group").alias(name)
        )
        with_adjacent_groups = with_adjacent_groups.join(
            shifted, ["mmsi", "tick"], "left"
        )
    members = materialize(with_adjacent_groups)

    candidate_keys = ["first", "tick", "trail"]
    run_length = F.col("tick") - F.col("first") + 1
    active = members.select(
        F.col("tick").alias("first"),
        "mmsi",
        "before",
        F.lit(0).cast("long").alias("trail"),
    )
    window = Window.partitionBy("first", "mmsi").orderBy("tick")
    results = []
    ticks_scanned = 0
    batch_ticks = 1
    while True:
        ticks = F.sequence(
            F.col("first") + ticks_scanned,
            F.col("first") + (ticks_scanned + batch_ticks - 1),
        )
        extended = active.withColumn("tick", F.explode(ticks)).join(
            members.drop("before"), ["mmsi", "tick"]
        )
        history_hash = F.col("trail").bitwiseXOR(F.bit_xor("group").over(window))
        extended = extended.withColumns(
            {
                "trail": history_hash,
                "is_unbroken": F.row_number().over(window) + ticks_scanned
                == run_length,
            }
        )
        extended = materialize(extended.filter("is_unbroken"))
        ticks_scanned = ticks_scanned + batch_ticks

        # Prune candidates that were already together one tick earlier: the earlier one covers them and all their splits.
        is_eligible = ((F.count("*") >= min_vessels) & _is_split("before")).alias(
            "counts"
        )
        candidates = extended.groupBy(*candidate_keys).agg(
            is_eligible,
            (_is_split("after") & (run_length >= min_ticks)).alias("is_convoy"),
        )
        candidates = materialize(
            candidates.filter(
                F.col("counts") & (F.col("is_convoy") | (run_length == ticks_scanned))
            )
        )
        candidate_members, metrics = materialize_and_measure(
            extended.join(candidates, candidate_keys),
            lasting=F.count_if(run_length == ticks_scanned),
        )
        results.append(candidate_members.filter("is_convoy"))
        if not metrics["lasting"]:
            convoys = (
                union_all(*results)
                .groupBy(*candidate_keys)
                .agg(F.sort_array(F.collect_list("mmsi")).alias("vessels"))
            )
            return convoys.select("vessels", "first", F.col("tick").alias("last"))
        active = candidate_members.filter(run_length == ticks_scanned).select(
            *active.columns
        )
        batch_ticks = batch_ticks * _GROWTH_FACTOR


def vessel_convoys(
    reports: DataFrame,
    km: float = CONVOY_KM,
    min_ticks: int = MIN_CONVOY_TICKS,
    min_vessels: int = MIN_CONVOY_VESSELS,
) -> DataFrame:
    """Find vessel sets that share a group for at least ``min_ticks`` consecutive ten-minute ticks, with their times.

    A convoy is omitted only if another contains all its vessels and all its ticks, so convoys may overlap.
    """
    with scratch_scope(reports.sparkSession) as keep_result:
        convoys = find_persistent_groups(
            proximity_groups(_resample_positions(reports), km), min_ticks, min_vessels
        )
        start, end = (
            from_epoch_seconds(F.col(name) * RESAMPLE_INTERVAL)
            for name in ("first", "last")
        )
        return keep_result(
            convoys.select("vessels", start.alias("start_time"), end.alias("end_time"))
        )

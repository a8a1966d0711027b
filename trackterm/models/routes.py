"""Find common sea routes by clustering passages.

A *passage* is an unbroken run of under-way fixes. Its *shape* consists of its start cell, its end cell and its
deviation from the straight line, which distinguishes two paths around an island. Each shape points to the most
frequent shape in its neighbourhood, and all shapes that lead to the same density peak form a route. Unlike
single-linkage clustering, this does not chain different routes together along a busy coast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackterm.functions.clock import HOUR, seconds_between
from trackterm.functions.geo import (
    KM_PER_DEGREE,
    distance_km,
    great_circle_km,
    grid_index,
    wrap_degrees,
)
from trackterm.functions.reports import UNDER_WAY_SPEED, report_day
from trackterm.operators.graphs import resolve_roots
from trackterm.operators.joins import Lookup, lookup_join
from trackterm.operators.ranking import top_per_group
from trackterm.operators.sequences import collapse_runs
from trackterm.operators.vessels.places import SEA_CELLS_PER_DEGREE
from trackterm.operators.vessels.tracks import (
    COORDINATES,
    TRIP_GAP,
    is_jump,
    gap_seconds,
    run_span_columns,
    speed_fixes,
)
from trackterm.workspace import materialize

MIN_PASSAGE_KM = 10.0
MIN_PASSAGE_FIXES = 4
BEND_STEP_KM = 5.0
MIN_ROUTE_PASSAGES = 3
WAYPOINTS = 16

_ENDPOINT_COLUMNS = {
    "from_x": "first_longitude",
    "from_y": "first_latitude",
    "to_x": "last_longitude",
    "to_y": "last_latitude",
}
_MEASURES = ["from_lon", "from_lat", "to_lon", "to_lat", "bend_km"]


def find_passages(fixes: DataFrame) -> DataFrame:
    """Return the passages whose endpoints are at least ``MIN_PASSAGE_KM`` apart, with their measures and ``shape``."""

    def continues_run(previous, current) -> Column:
        seconds = gap_seconds(previous, current)
        is_plausible = (seconds <= TRIP_GAP) & ~is_jump(
            distance_km(previous, current), seconds
        )
        return (previous["moving"] == current["moving"]) & (
            ~current["moving"] | is_plausible
        )

    runs = collapse_runs(
        fixes.withColumn("moving", F.col("speedoverground") >= UNDER_WAY_SPEED),
        "mmsi",
        "report_time",
        continues_run,
        state=[*COORDINATES, "moving"],
        # Longitudes use a circular mean, which also works across the antimeridian.
        totals={
            "lat": F.col("latitude"),
            "sin": F.sin(F.radians("longitude")),
            "cos": F.cos(F.radians("longitude")),
        },
        step_totals={"distance_km": distance_km},
    )
    from_lon, from_lat, to_lon, to_lat = (
        F.col(name) for name in _ENDPOINT_COLUMNS.values()
    )
    span_km = great_circle_km(from_lon, from_lat, to_lon, to_lat)

    def offset_km(longitude: Column, latitude: Column) -> tuple[Column, Column]:
        east = wrap_degrees(longitude - from_lon) * F.cos(F.radians(from_lat))
        return east * KM_PER_DEGREE, (latitude - from_lat) * KM_PER_DEGREE

    end_east, end_north = offset_km(to_lon, to_lat)
    mean_east, mean_north = offset_km(
        F.degrees(F.atan2("sin", "cos")), F.col("lat") / F.col("rows")
    )
    bend_km = (mean_east * end_north - mean_north * end_east) / span_km
    is_passage = (
        F.col("first_moving")
        & (F.col("rows") >= MIN_PASSAGE_FIXES)
        & (span_km >= MIN_PASSAGE_KM)
    )
    passages = runs.filter(is_passage).select(
        *run_span_columns(),
        "distance_km",
        *(
            measure.alias(name)
            for measure, name in zip(
                (from_lon, from_lat, to_lon, to_lat, bend_km), _MEASURES
            )
        ),
        *(
            grid_index(F.col(source), SEA_CELLS_PER_DEGREE).alias(name)
            for name, source in _ENDPOINT_COLUMNS.items()
        ),
        F.round(bend_km / BEND_STEP_KM).cast("int").alias("bend"),
    )
    return passages.withColumn(
        "shape", F.format_string("%d,%d>%d,%d~%d", *_ENDPOINT_COLUMNS, "bend")
    )


def assign_routes(passages: DataFrame) -> DataFrame:
    """Add ``route``, the shape at the density peak reached from the passage's own shape."""
    shapes = materialize(passages.groupBy("shape", *_ENDPOINT_COLUMNS, "bend").count())

    def expand_cells(df: DataFrame, *axes: str) -> DataFrame:
        for axis in axes:
            df = df.withColumn(
                axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1))
            )
        return df

    # Expand one side to adjacent start cells and the other to adjacent end cells, so each needs only 9 copies per row.
    left = expand_cells(shapes, "from_x", "from_y").alias("own")
    right = expand_cells(shapes, "to_x", "to_y").alias("other")
    neighbours = left.join(right, list(_ENDPOINT_COLUMNS)).filter(
        F.abs(F.col("own.bend") - F.col("other.bend")) <= 1
    )
    most_common = F.max(F.struct("other.count", "other.shape"))["shape"]
    parent = F.nullif(most_common, F.col("own.shape"))
    parents = neighbours.groupBy(F.col("own.shape").alias("node")).agg(
        parent.alias("parent")
    )
    routes = resolve_roots(parents).select(
        F.col("node").alias("shape"), F.col("root").alias("route")
    )
    return lookup_join(passages, routes, ["shape"])


def passage_routes(reports: DataFrame) -> DataFrame:
    """Return every passage with its times, distance and ``route``, using the same ids as :func:`route_patterns`."""
    passages = assign_routes(materialize(find_passages(speed_fixes(reports))))
    return passages.select(
        "mmsi", "start_time", "end_time", "fixes", "distance_km", "route"
    )


def route_patterns(
    reports: DataFrame, min_passages: int = MIN_ROUTE_PASSAGES
) -> DataFrame:
    """Return traffic statistics and a representative track for each route with at least ``min_passages`` passages.

    The track is the observed passage closest to the route's mean shape, averaged into at most ``WAYPOINTS`` points.
    """
    fixes = materialize(speed_fixes(reports))
    passages = materialize(assign_routes(materialize(find_passages(fixes))))
    hours = seconds_between(F.col("start_time"), F.col("end_time")) / HOUR
    summary = passages.groupBy("route").agg(
        F.count("*").alias("passages"),
        F.count_distinct("mmsi").alias("vessels"),
        F.avg("distance_km").alias("mean_km"),
        F.avg(hours).alias("mean_hours"),
        *(F.avg(name).alias(f"mean_{name}") for name in _MEASURES),
    )
    routes = Lookup(summary.filter(F.col("passages") >= min_passages), ["route"])

    def km_from_mean(end: str) -> Column:
        return great_circle_km(
            *(
                F.col(f"{prefix}{end}_{axis}")
                for prefix in ("", "mean_")
                for axis in ("lon", "lat")
            )
        )

    deviation = (
        km_from_mean("from")
        + km_from_mean("to")
        + F.abs(F.col("bend_km") - F.col("mean_bend_km"))
    )
    representatives = top_per_group(
        routes.join(passages),
        ["route"],
        [F.round(deviation, 6), "mmsi", "start_time"],
        1,
    )
    tracks = _extract_waypoints(
        fixes,
        representatives.select("route", "mmsi", "start_time", "end_time", "from_lon"),
    )
    return routes.table.select(
        "route", "passages", "vessels", "mean_km", "mean_hours"
    ).join(tracks, "route")


def _extract_waypoints(fixes: DataFrame, passages: DataFrame) -> DataFrame:
    days = F.explode(
        F.sequence(F.col("start_time").cast("date"), F.col("end_time").cast("date"))
    )
    joined = lookup_join(
        fixes.select("*", report_day()),
        passages.withColumn("day", days),
        ["mmsi", "day"],
    )
    start = F.col("start_time")
    end = F.col("end_time")
    progress = seconds_between(start, F.col("report_time")) / seconds_between(
        start, end
    )
    longitude = F.col("from_lon") + wrap_degrees(F.col("longitude") - F.col("from_lon"))
    waypoints = (
        joined.filter(F.col("report_time").between(start, end))
        .groupBy(
            "route",
            "mmsi",
            "start_time",
            F.round(progress * (WAYPOINTS - 1)).alias("place"),
        )
        .agg(
            wrap_degrees(F.avg(longitude)).alias("lon"), F.avg("latitude").alias("lat")
        )
    )
    track = F.sort_array(F.collect_list(F.struct("place", "lon", "lat")))
    return waypoints.groupBy(
        "route",
        F.col("mmsi").alias("example_mmsi"),
        F.col("start_time").alias("example_start"),
    ).agg(track["lon"].alias("track_lon"), track["lat"].alias("track_lat"))

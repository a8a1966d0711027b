"""Grid-based traffic analyses: density, anchorages, port calls, dark periods, flows, shortest paths and PageRank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackterm.functions.clock import HOUR, seconds_between, time_bucket
from trackterm.functions.geo import great_circle_km, grid_index
from trackterm.functions.nulls import all_not_null
from trackterm.functions.reports import UNDER_WAY_SPEED, has_position, has_speed
from trackterm.operators.graphs import connected_components, page_rank
from trackterm.operators.joins import lookup_join
from trackterm.operators.paths import shortest_paths
from trackterm.operators.quantiles import exact_median
from trackterm.operators.sequences import collapse_runs
from trackterm.operators.vessels.tracks import (
    MIN_STOP_DURATION,
    TRIP_GAP,
    position_fixes,
    run_span_columns,
    speed_fixes,
    pair_consecutive_fixes,
)
from trackterm.workspace import materialize, scratch_scope

SEA_CELLS_PER_DEGREE = 10
HARBOUR_CELLS_PER_DEGREE = 100
RESTING_SPEED = 0.5
BUSY_CELL_VESSELS = 3
DARK_SECONDS = 2 * HOUR
DAMPING = 0.85
RANK_ITERATIONS = 20
LINK_VESSELS = 2
LINK_KM = 20.0
# Side length, in sea cells, of the square regions that partition the shortest-path search.
REGION_CELLS = 128

CELL_KEYS = ["cell_x", "cell_y"]
# Four of a cell's eight neighbours; the other four are covered by symmetry.
_NEIGHBOUR_OFFSETS = [(0, 1), (1, -1), (1, 0), (1, 1)]
_AXIS_RANGE = 2**16


def cell_columns(
    cells_per_degree: int, prefix: str = "cell", source: str = ""
) -> list[Column]:
    """Return grid indices ``<prefix>_x`` and ``<prefix>_y`` for the row's position, or the one in struct ``source``."""
    qualifier = f"{source}." if source else ""
    return [
        grid_index(F.col(f"{qualifier}longitude"), cells_per_degree).alias(
            f"{prefix}_x"
        ),
        grid_index(F.col(f"{qualifier}latitude"), cells_per_degree).alias(
            f"{prefix}_y"
        ),
    ]


def _cell_id(x: Column, y: Column) -> Column:
    """Encode a cell as a single id that sorts by x, then by y."""
    return (x.cast("bigint") + _AXIS_RANGE // 2) * _AXIS_RANGE + y + _AXIS_RANGE // 2


def _decode_cell_id(cell_id: Column) -> list[Column]:
    x = F.floor(cell_id / _AXIS_RANGE)
    y = F.pmod(cell_id, F.lit(_AXIS_RANGE))
    return [
        (index - _AXIS_RANGE // 2).cast("int").alias(name)
        for index, name in zip((x, y), CELL_KEYS)
    ]


def _cell_transitions(fixes: DataFrame, max_gap: int | None = None) -> DataFrame:
    """Return the segments between consecutive fixes that end in a different sea cell."""
    segments = pair_consecutive_fixes(fixes, max_gap=max_gap).select(
        "mmsi",
        "seconds",
        "km",
        *cell_columns(SEA_CELLS_PER_DEGREE, "from", source="previous"),
        *cell_columns(SEA_CELLS_PER_DEGREE, "to"),
    )
    return segments.filter(
        (F.col("from_x") != F.col("to_x")) | (F.col("from_y") != F.col("to_y"))
    )


def traffic_density_grid(
    reports: DataFrame, cells_per_degree: int = SEA_CELLS_PER_DEGREE
) -> DataFrame:
    """Compute the report count, distinct vessel and station counts, and mean valid speed per cell."""
    speed = F.when(has_speed(), F.col("speedoverground"))
    partial_aggs = (
        reports.filter(has_position())
        .groupBy(*cell_columns(cells_per_degree), "mmsi", "station")
        .agg(
            F.count("*").alias("reports"),
            F.sum(speed).alias("speed_sum"),
            F.count(speed).alias("speeds"),
        )
    )
    return partial_aggs.groupBy(*CELL_KEYS).agg(
        F.sum("reports").alias("reports"),
        F.count_distinct("mmsi").alias("vessels"),
        F.count_distinct("station").alias("stations"),
        F.try_divide(F.sum("speed_sum"), F.sum("speeds")).alias("avg_sog"),
    )


def _harbour_cell() -> Column:
    return _cell_id(*cell_columns(HARBOUR_CELLS_PER_DEGREE)).alias("node")


def _resting_visits(reports: DataFrame) -> DataFrame:
    """Aggregate stationary reports to one row per harbour cell and vessel."""
    stationary = reports.filter(
        all_not_null("mmsi")
        & has_position()
        & has_speed()
        & (F.col("speedoverground") < RESTING_SPEED)
    )
    return materialize(
        stationary.groupBy(_harbour_cell(), "mmsi").agg(
            F.count("*").alias("reports"),
            F.sum("longitude").alias("lon_sum"),
            F.sum("latitude").alias("lat_sum"),
        )
    )


def _assign_cell_areas(visits: DataFrame, min_vessels: int) -> DataFrame:
    """Return ``(node, area)`` for each cell in which at least ``min_vessels`` vessels were stationary."""
    busy_cells = (
        visits.groupBy("node")
        .count()
        .filter(F.col("count") >= min_vessels)
        .select("node")
    )
    neighbours = F.array(
        *(F.col("node") + (dx * _AXIS_RANGE + dy) for dx, dy in _NEIGHBOUR_OFFSETS)
    )
    edges = busy_cells.select(
        F.col("node").alias("a"), F.explode(neighbours).alias("b")
    ).join(busy_cells.toDF("b"), "b")
    labelled_cells = busy_cells.join(connected_components(edges), "node", "left")
    return labelled_cells.select("node", F.coalesce("component", "node").alias("area"))


def anchorage_areas(
    reports: DataFrame, min_vessels: int = BUSY_CELL_VESSELS
) -> DataFrame:
    """Find ports and anchorages: clusters of adjacent cells, each with at least ``min_vessels`` stationary vessels.

    An area is identified by its westernmost, then southernmost, 0.01-degree cell.
    """
    visits = _resting_visits(reports)
    summary = (
        lookup_join(visits, _assign_cell_areas(visits, min_vessels), ["node"])
        .groupBy("area")
        .agg(
            F.count_distinct("node").alias("cells"),
            F.sum("reports").alias("reports"),
            F.count_distinct("mmsi").alias("vessels"),
            (F.sum("lon_sum") / F.sum("reports")).alias("longitude"),
            (F.sum("lat_sum") / F.sum("reports")).alias("latitude"),
        )
    )
    return summary.select(*_decode_cell_id(F.col("area")), *summary.columns[1:])


def port_calls(
    reports: DataFrame,
    min_vessels: int = BUSY_CELL_VESSELS,
    min_seconds: int = MIN_STOP_DURATION,
) -> DataFrame:
    """Find each stay of at least ``min_seconds`` in one of the :func:`anchorage_areas`, using the same area keys.

    A stay ends at the first fix outside the area. Reporting gaps do not end it, as moored ships often stop transmitting.
    """
    areas = _assign_cell_areas(_resting_visits(reports), min_vessels)
    fixes = position_fixes(reports).select("mmsi", "report_time", _harbour_cell())
    fixes_with_area = lookup_join(fixes, areas, ["node"], "left")
    stays = collapse_runs(
        fixes_with_area,
        "mmsi",
        "report_time",
        continues=lambda previous, current: previous["area"].eqNullSafe(
            current["area"]
        ),
        state=["area"],
    )
    seconds = seconds_between(F.col("first_report_time"), F.col("last_report_time"))
    calls = stays.filter(all_not_null("first_area") & (seconds >= min_seconds))
    return calls.select(
        *run_span_columns(),
        *_decode_cell_id(F.col("first_area")),
        (seconds / HOUR).alias("hours"),
    )


def vessel_dark_periods(reports: DataFrame) -> DataFrame:
    """Find reporting gaps of more than two hours that began while a vessel was under way.

    ``others_heard`` counts the vessels with a fix in the same sea cell during the next full hour, which falls entirely
    within the gap. A non-zero count means the cell had receiver coverage, so a station outage is unlikely.
    """
    segments = pair_consecutive_fixes(speed_fixes(reports), "speedoverground")
    is_dark_period = (F.col("seconds") > DARK_SECONDS) & (
        F.col("previous.speedoverground") >= UNDER_WAY_SPEED
    )
    dark_periods = segments.filter(is_dark_period).select(
        "mmsi",
        F.col("previous.report_time").alias("dark_from"),
        F.col("report_time").alias("dark_until"),
        (F.col("seconds") / HOUR).alias("hours"),
        "km",
        *cell_columns(SEA_CELLS_PER_DEGREE, source="previous"),
        (time_bucket(F.col("previous.report_time"), HOUR) + 1).alias("hour"),
    )
    hourly_coverage = (
        reports.filter(
            all_not_null("mmsi", "report_time") & has_position() & has_speed()
        )
        .groupBy(
            *cell_columns(SEA_CELLS_PER_DEGREE),
            time_bucket(F.col("report_time"), HOUR).alias("hour"),
        )
        .agg(F.count_distinct("mmsi").alias("others_heard"))
    )
    with_coverage = dark_periods.join(
        hourly_coverage, [*CELL_KEYS, "hour"], "left"
    ).fillna(0, ["others_heard"])
    return with_coverage.select(
        "mmsi", "dark_from", "dark_until", "hours", "km", *CELL_KEYS, "others_heard"
    )


def origin_destination_flows(reports: DataFrame) -> DataFrame:
    """Compute the passage count, vessel count and median duration between the cells of consecutive vessel stops."""
    # Deduplication keeps the slowest report per vessel and timestamp, so filtering by speed first gives the same fixes.
    stationary = speed_fixes(reports.filter(F.col("speedoverground") < RESTING_SPEED))
    passages = materialize(_cell_transitions(stationary))
    route_keys = ["from_x", "from_y", "to_x", "to_y"]
    return exact_median(
        passages, route_keys, "seconds", F.count_distinct("mmsi").alias("vessels")
    ).select(
        *route_keys,
        F.col("rows").alias("passages"),
        "vessels",
        (F.col("median") / HOUR).alias("median_hours"),
    )


def sea_cell_rank(
    reports: DataFrame, damping: float = DAMPING, iterations: int = RANK_ITERATIONS
) -> DataFrame:
    """Compute the PageRank of sea cells from the cell-to-cell transitions that vessels made within a trip."""
    transitions = _cell_transitions(position_fixes(reports), TRIP_GAP)
    edges = transitions.groupBy(
        _cell_id(F.col("from_x"), F.col("from_y")).alias("source"),
        _cell_id(F.col("to_x"), F.col("to_y")).alias("target"),
    ).agg(F.count("*").alias("weight"))
    return page_rank(edges, damping, iterations).select(
        *_decode_cell_id(F.col("node")), "score"
    )


def sea_links(fixes: DataFrame, min_vessels: int = LINK_VESSELS) -> DataFrame:
    """Return ``(source, target, length)`` for short sea cell transitions made by at least ``min_vessels`` vessels.

    ``length`` is the distance between the cell centres, in kilometres.
    """
    endpoints = [F.col(name) for name in ("from_x", "from_y", "to_x", "to_y")]
    transitions = (
        _cell_transitions(fixes, TRIP_GAP)
        .filter(F.col("km") <= LINK_KM)
        .groupBy(*endpoints)
    )
    links = transitions.agg(F.count_distinct("mmsi").alias("vessels")).filter(
        F.col("vessels") >= min_vessels
    )
    length = great_circle_km(
        *((index + 0.5) / SEA_CELLS_PER_DEGREE for index in endpoints)
    )
    return links.select(
        _cell_id(*endpoints[:2]), _cell_id(*endpoints[2:]), length
    ).toDF("source", "target", "length")


def shortest_sea_passages(
    reports: DataFrame,
    min_port_vessels: int = BUSY_CELL_VESSELS,
    region_cells: int = REGION_CELLS,
) -> DataFrame:
    """Return the distance and cells of a shortest path for each ordered pair of ports connected by :func:`sea_links`.

    A port is a sea cell in which at least ``min_port_vessels`` vessels were stationary. Links are directed, so the
    return path may differ.
    """

    def region_id(node: Column) -> Column:
        return _cell_id(
            *(F.floor(index / region_cells) for index in _decode_cell_id(node))
        )

    with scratch_scope(reports.sparkSession) as keep_result:
        # Deduplication keeps the slowest report per vessel and timestamp, so filtering by speed first gives the same fixes.
        stationary = speed_fixes(
            reports.filter(F.col("speedoverground") < RESTING_SPEED)
        )
        by_cell = stationary.groupBy(
            _cell_id(*cell_columns(SEA_CELLS_PER_DEGREE)).alias("node")
        )
        ports = by_cell.agg(F.count_distinct("mmsi").alias("vessels")).filter(
            F.col("vessels") >= min_port_vessels
        )
        paths = shortest_paths(sea_links(speed_fixes(reports)), ports, region_id)
        path_cells = F.transform(
            "path", lambda node: F.struct(*_decode_cell_id(node))
        ).cast("array<struct<x: int, y: int>>")
        passages = paths.select(
            *_decode_cell_id(F.col("origin")),
            *_decode_cell_id(F.col("destination")),
            "distance",
            path_cells,
        )
        return keep_result(
            passages.toDF("from_x", "from_y", "to_x", "to_y", "distance_km", "path")
        )

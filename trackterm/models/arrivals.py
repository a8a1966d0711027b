"""Predict the destination and arrival time of a vessel under way.

Ships follow lanes, so grid cell and direction are strong predictors of the destination. For each cell and direction
sector, the model stores the destination with the most vessels and their ``detour``: the ratio of the distance implied
by speed and travel time to the straight-line distance. Each vessel counts once per destination, so neither a ferry nor
an MMSI shared by many ships can dominate.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackterm.functions.clock import HOUR, MINUTE, seconds_between, time_bucket
from trackterm.functions.geo import KMH_PER_KNOT, great_circle_km
from trackterm.functions.reports import UNDER_WAY_SPEED, direction_of_travel
from trackterm.operators.joins import Lookup
from trackterm.operators.sequences import collapse_runs
from trackterm.operators.vessels.places import (
    CELL_KEYS,
    RESTING_SPEED,
    SEA_CELLS_PER_DEGREE,
    cell_columns,
)
from trackterm.operators.vessels.tracks import (
    COORDINATES,
    TRIP_GAP,
    gap_seconds,
    speed_fixes,
)
from trackterm.workspace import (
    materialize,
    materialize_and_measure,
    release_materialized,
)

# (cells per degree, degrees per direction sector), from fine to coarse. The first resolution with a match is used.
RESOLUTIONS = ((10, 30), (2, 45), (1, 360))
# Lower bound on the distance to a destination, which keeps detour ratios finite.
MIN_KM = 0.1
_MEDIAN_ACCURACY = 200
_LOCATION_KEYS = [*CELL_KEYS, "sector"]
_OUTCOME_COLUMNS = ("longitude", "latitude", "detour")


def _fixes_with_direction(reports: DataFrame) -> DataFrame:
    return speed_fixes(
        reports.withColumn("direction", direction_of_travel()), "direction"
    )


def _filter_under_way(fixes: DataFrame) -> DataFrame:
    return fixes.filter(F.col("speedoverground") >= UNDER_WAY_SPEED)


def with_arrivals(fixes: DataFrame) -> DataFrame:
    """Return the under-way fixes whose vessel came to rest before any reporting gap longer than ``TRIP_GAP``.

    Adds the struct ``arrival``, the position of the first resting fix, and the ``minutes`` until that fix. Fixes are
    joined to voyages on vessel and hour, so no task processes more than a day of one track.
    """
    runs = collapse_runs(
        fixes.withColumn("resting", F.col("speedoverground") < RESTING_SPEED),
        "mmsi",
        "report_time",
        continues=lambda previous, current: ~previous["resting"]
        & (gap_seconds(previous, current) <= TRIP_GAP),
        state=["resting", *COORDINATES],
    )
    time, start, end = map(
        F.col, ("report_time", "first_report_time", "last_report_time")
    )
    voyages = runs.filter(F.col("last_resting") & (F.col("rows") > 1)).select(
        "mmsi",
        start,
        end,
        F.struct(*(F.col(f"last_{name}").alias(name) for name in COORDINATES)).alias(
            "arrival"
        ),
        F.explode(F.sequence(time_bucket(start, HOUR), time_bucket(end, HOUR))).alias(
            "hour"
        ),
    )
    joined = (
        _filter_under_way(fixes)
        .withColumn("hour", time_bucket(time, HOUR))
        .join(voyages, ["mmsi", "hour"])
    )
    minutes = (seconds_between(time, end) / MINUTE).alias("minutes")
    return joined.filter(time.between(start, end)).select(
        *fixes.columns, "arrival", minutes
    )


def _location_columns(cells_per_degree: int, sector_degrees: int) -> dict[str, Column]:
    sector = (
        F.floor(F.coalesce("direction", F.lit(360)) / sector_degrees)
        if sector_degrees < 360
        else F.lit(0)
    )
    return dict(zip(_LOCATION_KEYS, [*cell_columns(cells_per_degree), sector]))


def _straight_line_minutes(longitude: Column, latitude: Column) -> Column:
    """Return the great-circle travel time in minutes from a fix to the given position at its current speed."""
    km = F.greatest(
        great_circle_km(F.col("longitude"), F.col("latitude"), longitude, latitude),
        F.lit(MIN_KM),
    )
    return km / (F.col("speedoverground") * KMH_PER_KNOT) * (HOUR / MINUTE)


def _build_destination_lookup(
    examples: DataFrame, location_columns: dict[str, Column], prefix: str
) -> Lookup:
    """Map each location to the destination with the most vessels, breaking ties by westernmost, then southernmost."""
    destinations = examples.withColumns(location_columns).select(
        *_LOCATION_KEYS,
        *cell_columns(SEA_CELLS_PER_DEGREE, "to", source="arrival"),
        "mmsi",
        "arrival.*",
        "detour",
    )
    per_vessel = destinations.groupBy(*_LOCATION_KEYS, "to_x", "to_y", "mmsi").agg(
        *(F.avg(name).alias(name) for name in _OUTCOME_COLUMNS)
    )
    medians = (
        F.percentile_approx(name, 0.5, _MEDIAN_ACCURACY).alias(f"{prefix}_{name}")
        for name in _OUTCOME_COLUMNS
    )
    outcomes = per_vessel.groupBy(*_LOCATION_KEYS, "to_x", "to_y")
    outcomes = outcomes.agg(
        F.count("*").alias("vessels"), F.struct(*medians).alias("usual")
    )
    most_common = F.min_by("usual", F.struct(-F.col("vessels"), "to_x", "to_y")).alias(
        "usual"
    )
    return Lookup(
        outcomes.groupBy(*_LOCATION_KEYS)
        .agg(most_common)
        .select(*_LOCATION_KEYS, "usual.*"),
        _LOCATION_KEYS,
    )


@dataclass(frozen=True)
class ArrivalForecaster:
    outcomes: tuple[Lookup, ...]
    usual_minutes: float

    @classmethod
    def fit(cls, reports: DataFrame) -> ArrivalForecaster:
        fixes = materialize(_fixes_with_direction(reports))
        detour = F.col("minutes") / _straight_line_minutes(
            F.col("arrival.longitude"), F.col("arrival.latitude")
        )
        examples, metrics = materialize_and_measure(
            with_arrivals(fixes).withColumn("detour", detour).drop("report_time"),
            minutes=F.percentile_approx("minutes", 0.5, _MEDIAN_ACCURACY),
        )
        outcomes = tuple(
            _build_destination_lookup(
                examples, _location_columns(*resolution), f"level_{level}"
            )
            for level, resolution in enumerate(RESOLUTIONS)
        )
        release_materialized(fixes, examples)
        return cls(outcomes, metrics["minutes"] or 0.0)

    def predict(self, reports: DataFrame) -> DataFrame:
        """Return ``(mmsi, report_time, predicted_lon, predicted_lat, predicted_minutes)`` for each under-way fix.

        Each prediction uses only that fix. Locations without training data fall back to the vessel's current position
        and the overall median time to arrival, or zero minutes if the training data had no voyages.
        """
        fixes = _filter_under_way(_fixes_with_direction(reports))
        for resolution, outcomes in zip(RESOLUTIONS, self.outcomes):
            fixes = outcomes.join(
                fixes.withColumns(_location_columns(*resolution)), "left"
            )
        longitude, latitude, detour = (
            F.coalesce(*(f"level_{level}_{name}" for level in range(len(RESOLUTIONS))))
            for name in _OUTCOME_COLUMNS
        )
        minutes = F.coalesce(
            detour * _straight_line_minutes(longitude, latitude),
            F.lit(self.usual_minutes),
        )
        return fixes.select(
            "mmsi",
            "report_time",
            F.coalesce(longitude, "longitude").alias("predicted_lon"),
            F.coalesce(latitude, "latitude").alias("predicted_lat"),
            minutes.alias("predicted_minutes"),
        )

"""Predict the position of a moving vessel at its next report.

The baseline is dead reckoning: constant speed and course over the elapsed time. The model learns the actual
displacement as two ratios to the dead-reckoning distance: along-track (``ahead``) and cross-track (``aside``).
Ratios are learned per grid cell and direction sector, to capture bends in lanes and slowdowns near ports, with ratios
by elapsed time as the fallback. Medians keep the model robust to faulty fixes and shared MMSIs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackterm.functions.clock import HOUR, MINUTE
from trackterm.functions.geo import KM_PER_DEGREE, KMH_PER_KNOT, wrap_degrees
from trackterm.functions.nulls import all_not_null
from trackterm.functions.reports import UNDER_WAY_SPEED, direction_of_travel
from trackterm.operators.joins import Lookup
from trackterm.operators.vessels.places import (
    CELL_KEYS,
    SEA_CELLS_PER_DEGREE,
    cell_columns,
)
from trackterm.operators.vessels.tracks import (
    TRIP_GAP,
    is_jump,
    speed_fixes,
    pair_consecutive_fixes,
)
from trackterm.workspace import materialize

SECTOR_DEGREES = 30
ELAPSED_STEP = 5 * MINUTE
MIN_EXAMPLES = 10
_MEDIAN_ACCURACY = 200
_LOCATION_KEYS = [*CELL_KEYS, "sector"]


def _extract_steps(reports: DataFrame) -> DataFrame:
    """Return the fixes that follow an under-way fix in the same trip, with features from that previous fix."""
    fixes = speed_fixes(
        reports.withColumn("direction", direction_of_travel()), "direction"
    )
    steps = pair_consecutive_fixes(
        fixes, "speedoverground", "direction", max_gap=TRIP_GAP
    )
    previous = F.col("previous")
    return steps.filter(previous["speedoverground"] >= UNDER_WAY_SPEED).select(
        "*",
        *cell_columns(SEA_CELLS_PER_DEGREE, source="previous"),
        F.floor(previous["direction"] / SECTOR_DEGREES).alias("sector"),
        F.floor(F.col("seconds") / ELAPSED_STEP).alias("elapsed"),
        F.radians(previous["direction"]).alias("angle"),
        (previous["speedoverground"] * KMH_PER_KNOT * F.col("seconds") / HOUR).alias(
            "reckoned_km"
        ),
        # The lower bound avoids dividing by zero at the poles.
        F.greatest(
            F.cos(F.radians(previous["latitude"])) * KM_PER_DEGREE, F.lit(1e-3)
        ).alias("km_per_lon"),
    )


def _build_ratio_lookup(examples: DataFrame, keys: list[str], prefix: str) -> Lookup:
    medians = [
        F.percentile_approx(name, 0.5, _MEDIAN_ACCURACY).alias(f"{prefix}_{name}")
        for name in ("ahead", "aside")
    ]
    ratios = examples.groupBy(*keys).agg(F.count("*").alias("examples"), *medians)
    return Lookup(
        ratios.filter(F.col("examples") >= MIN_EXAMPLES).drop("examples"), keys
    )


@dataclass(frozen=True)
class PositionForecaster:
    by_place: Lookup
    by_elapsed: Lookup

    @classmethod
    def fit(cls, reports: DataFrame) -> PositionForecaster:
        steps = _extract_steps(reports).filter(
            all_not_null("angle") & ~is_jump(F.col("km"), F.col("seconds"))
        )
        east = wrap_degrees(F.col("longitude") - F.col("previous.longitude")) * F.col(
            "km_per_lon"
        )
        north = (F.col("latitude") - F.col("previous.latitude")) * KM_PER_DEGREE
        sin, cos = F.sin("angle"), F.cos("angle")
        examples = materialize(
            steps.select(
                *_LOCATION_KEYS,
                "elapsed",
                ((east * sin + north * cos) / F.col("reckoned_km")).alias("ahead"),
                ((east * cos - north * sin) / F.col("reckoned_km")).alias("aside"),
            )
        )
        return cls(
            _build_ratio_lookup(examples, _LOCATION_KEYS, "place"),
            _build_ratio_lookup(examples, ["elapsed"], "elapsed"),
        )

    def predict(self, reports: DataFrame) -> DataFrame:
        """Return ``(mmsi, report_time, predicted_lon, predicted_lat)`` from only the previous fix and elapsed time."""
        steps = self.by_elapsed.join(
            self.by_place.join(_extract_steps(reports), "left"), "left"
        )

        def offset_km(name: str, default_ratio: float) -> Column:
            return F.coalesce(
                f"place_{name}", f"elapsed_{name}", F.lit(default_ratio)
            ) * F.col("reckoned_km")

        along = offset_km("ahead", 1.0)
        cross = offset_km("aside", 0.0)
        sin = F.sin("angle")
        cos = F.cos("angle")
        # Fall back to the previous position when the vessel reported no direction.
        east, north = (
            F.coalesce(km, F.lit(0.0))
            for km in (along * sin + cross * cos, along * cos - cross * sin)
        )
        latitude = F.col("previous.latitude") + north / KM_PER_DEGREE
        return steps.select(
            "mmsi",
            "report_time",
            wrap_degrees(
                F.col("previous.longitude") + east / F.col("km_per_lon")
            ).alias("predicted_lon"),
            F.least(F.greatest(latitude, F.lit(-90.0)), F.lit(90.0)).alias(
                "predicted_lat"
            ),
        )

"""Approximate aggregations using mergeable, bounded-size sketches. Each task shuffles only one sketch per group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackterm.functions.nulls import all_not_null
from trackterm.functions.reports import has_speed

# 2**13 registers estimate distinct counts with a standard error of about 1.2%.
REGISTER_BITS = 13
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 500
SPEED_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# With this many counters, the error in a vessel's count is at most 0.2% of its station's reports.
VESSEL_COUNTERS = 1024
# Halfway between the 2% share that must be reported and the 1% share that must be excluded.
FREQUENT_SHARE = 0.015


def build_daily_vessel_sketches(positions: DataFrame) -> DataFrame:
    """Return ``(station, day, sketch)`` with a HyperLogLog sketch of vessels that can be stored and merged later."""
    valid_positions = positions.filter(all_not_null("station", "day", "mmsi"))
    return valid_positions.groupBy("station", "day").agg(
        F.hll_sketch_agg("mmsi", REGISTER_BITS).alias("sketch")
    )


def estimate_distinct_vessels(sketches: DataFrame) -> DataFrame:
    """Estimate distinct ``vessels`` per station and day, plus a rollup row per station with a null ``day``."""
    station_sketches = sketches.groupBy("station").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    all_sketches = sketches.unionByName(station_sketches, allowMissingColumns=True)
    return all_sketches.select(
        "station", "day", F.hll_sketch_estimate("sketch").alias("vessels")
    )


def approx_speed_quantiles(reports: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of valid speeds per station and status."""
    quantiles = F.percentile_approx(
        "speedoverground", list(SPEED_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        reports.filter(has_speed())
        .groupBy("station", "status")
        .agg(
            F.count("*").alias("reports"),
            *(quantiles[i].alias(name) for i, name in enumerate(SPEED_QUANTILES)),
        )
    )


def approx_frequent_vessels(reports: DataFrame) -> DataFrame:
    """Find vessels that send more than about 1.5% of a station's reports, using a frequent-items sketch."""
    # Fewer than k vessels can reach the threshold, so the top-k limit never drops a frequent vessel.
    k = int(2 / FREQUENT_SHARE)
    top_vessels = F.call_function(
        "approx_top_k", F.col("mmsi"), F.lit(k), F.lit(VESSEL_COUNTERS)
    )
    stations = (
        reports.filter(all_not_null("station", "mmsi", "report_time"))
        .groupBy("station")
        .agg(F.count("*").alias("station_reports"), top_vessels.alias("leaders"))
    )
    vessels = stations.select(
        "station",
        "station_reports",
        F.inline("leaders").alias("mmsi", "positions_count"),
    )
    frequent_vessels = vessels.filter(
        F.col("positions_count") > F.col("station_reports") * FREQUENT_SHARE
    )
    return frequent_vessels.select(
        "station", "mmsi", "station_reports", "positions_count"
    )

"""Differences between a vessel's heading and its course over ground."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackterm.functions.nulls import all_not_null
from trackterm.functions.reports import is_steering
from trackterm.operators.quantiles import exact_median

MIN_BIAS_REPORTS = 20
MIN_STEADINESS = 0.01


def with_heading_gap(reports: DataFrame) -> DataFrame:
    """Add ``abs_head_minus_cog`` without angle wrapping: 10 vs. 350 gives 340, and heading 511 is used as is."""
    return reports.withColumn(
        "abs_head_minus_cog", F.abs(F.col("heading") - F.col("courseoverground"))
    )


def station_heading_gap(reports: DataFrame) -> DataFrame:
    """Compute the mean unwrapped gap per station. See :func:`station_heading_gap_wrapped` for the true angle."""
    mean_gap = F.avg("abs_head_minus_cog").alias("average_abs_head_minus_cog")
    return with_heading_gap(reports).groupBy("station").agg(mean_gap)


def station_heading_gap_wrapped(reports: DataFrame) -> DataFrame:
    """Compute the mean and exact median angle (0 to 180) between heading and course of moving vessels per station."""
    raw_gap = F.col("abs_head_minus_cog")
    gaps = with_heading_gap(reports.filter(is_steering())).select(
        "station", F.least(raw_gap, 360 - raw_gap).alias("gap")
    )
    summary = exact_median(gaps, ["station"], "gap", F.avg("gap").alias("mean_gap"))
    return summary.select(
        "station",
        F.col("rows").alias("reports"),
        "mean_gap",
        F.col("median").alias("median_gap"),
    )


def vessel_compass_bias(
    reports: DataFrame, min_reports: int = MIN_BIAS_REPORTS
) -> DataFrame:
    """Compute the circular mean of heading minus course per vessel.

    ``steadiness`` is the mean resultant length: 1 for a constant offset and near 0 for a random one, in which case
    ``bias`` is null. A steady bias far from 0 suggests a misaligned compass.
    """
    offset = F.radians(F.col("heading") - F.col("courseoverground"))
    means = (
        reports.filter(all_not_null("mmsi") & is_steering())
        .groupBy("mmsi")
        .agg(
            F.count("*").alias("reports"),
            F.avg(F.sin(offset)).alias("y"),
            F.avg(F.cos(offset)).alias("x"),
        )
        .filter(F.col("reports") >= min_reports)
    )
    resultant_length = F.least(F.hypot("x", "y"), F.lit(1.0))
    angle = F.degrees(F.atan2("y", "x"))
    bias = F.when(
        resultant_length >= MIN_STEADINESS,
        F.when(angle <= -180, 180.0).otherwise(angle),
    )
    return means.select(
        "mmsi", "reports", bias.alias("bias"), resultant_length.alias("steadiness")
    )

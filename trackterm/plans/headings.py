"""Queries for the difference between heading and course over ground."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackterm.operators.vessels import headings
from trackterm.plans.inputs import reports
from trackterm.sources import sinks
from trackterm.workspace import new_scratch_path

_HEADING_GAPS_SQL = """steering AS (
    SELECT station, mmsi, heading - courseoverground AS turn FROM ais_reports
    WHERE heading BETWEEN 0 AND 359 AND courseoverground >= 0 AND courseoverground < 360
      AND speedoverground BETWEEN 2 AND 102.2)"""

REPORT_HEADING_GAPS_SQL = (
    "SELECT *, abs(heading - courseoverground) AS abs_head_minus_cog FROM ais_reports"
)


def report_heading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the absolute heading-course difference, without angle wrapping, to each report."""
    return headings.with_heading_gap(reports(spark, data_dir))


STATION_HEADING_GAP_SQL = """
SELECT station, avg(abs(heading - courseoverground)) AS average_abs_head_minus_cog FROM ais_reports GROUP BY ALL"""


def station_heading_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute heading-course difference per station, without angle wrapping, and write it as CSV."""
    gaps = headings.station_heading_gap(reports(spark, data_dir))
    return sinks.write_csv(gaps, new_scratch_path(spark, "station_heading_gap"))


STATION_HEADING_GAP_WRAPPED_SQL = f"""WITH {_HEADING_GAPS_SQL}
SELECT station, count(*) AS reports, avg(gap) AS mean_gap, median(gap) AS median_gap
FROM (SELECT station, least(abs(turn), 360 - abs(turn)) AS gap FROM steering) GROUP BY ALL"""


def station_heading_gap_wrapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the wrapped heading-course difference of moving vessels per station, excluding sentinel values."""
    return headings.station_heading_gap_wrapped(reports(spark, data_dir))


VESSEL_COMPASS_BIAS_SQL = f"""WITH {_HEADING_GAPS_SQL},
means AS (
    SELECT mmsi, count(*) AS reports, avg(cos(radians(turn))) AS x, avg(sin(radians(turn))) AS y
    FROM steering WHERE mmsi IS NOT NULL GROUP BY ALL HAVING reports >= 20)
SELECT mmsi, reports, CASE WHEN sqrt(x * x + y * y) >= 0.01 THEN degrees(atan2(y, x)) END AS bias,
       sqrt(x * x + y * y) AS steadiness
FROM means"""


def vessel_compass_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vessel's circular mean heading-course offset to detect compass misalignment."""
    return headings.vessel_compass_bias(reports(spark, data_dir))

"""Predicates and derived columns for position reports.

Transponders send out-of-range sentinel values for "not available": longitude 181, latitude 91, speed 102.3, course 360
and heading 511. Each predicate excludes both sentinels and nulls.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Speeds in knots.
STEERAGE_SPEED = 2.0
UNDER_WAY_SPEED = 3.0
MAX_VALID_SPEED = 102.2


def has_position() -> Column:
    return F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90)


def has_speed(min_speed: float = 0.0) -> Column:
    return F.col("speedoverground").between(min_speed, MAX_VALID_SPEED)


def has_course() -> Column:
    return (F.col("courseoverground") >= 0) & (F.col("courseoverground") < 360)


def has_heading() -> Column:
    return F.col("heading").between(0, 359)


def direction_of_travel() -> Column:
    """Return the course, falling back to the heading as an estimate, or null if neither is available."""
    return F.when(has_course(), F.col("courseoverground")).when(
        has_heading(), F.col("heading")
    )


def is_steering() -> Column:
    """Check that heading and course are valid and the speed is high enough for the course to be meaningful."""
    return has_heading() & has_course() & has_speed(STEERAGE_SPEED)


def report_day() -> Column:
    """Return the calendar date of ``report_time``, aliased as ``day``."""
    return F.col("report_time").cast("date").alias("day")

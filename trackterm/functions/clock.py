"""Arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a double, including fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def epoch_seconds(timestamp: Column) -> Column:
    """Return the wall-clock seconds since 1970-01-01 00:00:00."""
    return seconds_between(_epoch(), timestamp)


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert whole ``seconds`` since 1970-01-01 00:00:00 to a ``timestamp_ntz``."""
    return _epoch() + seconds.cast("interval second")


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the bucket index of ``timestamp``. Buckets are ``bucket_seconds`` long and start-inclusive."""
    return F.floor(epoch_seconds(timestamp) / bucket_seconds)

"""Detection of close encounters between moving vessels."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackterm.functions.clock import MINUTE, epoch_seconds
from trackterm.functions.geo import cartesian_km, great_circle_km
from trackterm.functions.nulls import all_not_null
from trackterm.functions.reports import UNDER_WAY_SPEED, has_position, has_speed
from trackterm.operators.joins import Lookup
from trackterm.workspace import materialize

ENCOUNTER_KM = 0.5
ENCOUNTER_SECONDS = MINUTE
POINTS_PER_LANE = 128

# Bucket sizes as multiples of the search range. Larger buckets mean less replication but more comparisons.
_BOX_RANGES = 8
_SLOT_RANGES = 3
_TOLERANCE_KM = 1e-6


def close_encounters(
    reports: DataFrame, km: float = ENCOUNTER_KM, seconds: int = ENCOUNTER_SECONDS
) -> DataFrame:
    """Return the first time and minimum distance of reports within ``km`` and ``seconds``, per vessel pair and day.

    Reports are bucketed by space and time (``box``), and each is compared only with those in the buckets that overlap
    its search range. Skewed buckets are salted (``lane``) to spread their comparisons across tasks.
    """
    moving = reports.filter(
        all_not_null("mmsi", "report_time")
        & has_position()
        & has_speed(UNDER_WAY_SPEED)
    )
    points = materialize(
        moving.select("mmsi", "report_time", "longitude", "latitude").distinct()
    )

    time = epoch_seconds(F.col("report_time"))
    coords = cartesian_km(F.col("longitude"), F.col("latitude"))
    points = points.select(
        "*", time.alias("t"), *(coord.alias(name) for coord, name in zip(coords, "xyz"))
    )
    radius = km + _TOLERANCE_KM
    bucket_sizes = {
        "x": radius * _BOX_RANGES,
        "y": radius * _BOX_RANGES,
        "z": radius * _BOX_RANGES,
        "t": seconds * _SLOT_RANGES,
    }

    def bucket_index(axis: str, offset: float = 0.0) -> Column:
        return F.floor((F.col(axis) + offset) / bucket_sizes[axis])

    later = points.withColumn("box", F.xxhash64(*map(bucket_index, bucket_sizes)))
    earlier = points
    for axis in bucket_sizes:
        low, high = (0, seconds) if axis == "t" else (-radius, radius)
        earlier = earlier.withColumn(
            f"box_{axis}",
            F.explode(F.sequence(bucket_index(axis, low), bucket_index(axis, high))),
        )
    earlier = earlier.withColumn(
        "box", F.xxhash64(*(f"box_{axis}" for axis in bucket_sizes))
    )

    salt_counts = later.groupBy("box").agg(
        F.ceil(F.count("*") / POINTS_PER_LANE).alias("lanes")
    )
    skewed_buckets = Lookup(salt_counts.filter(F.col("lanes") > 1), ["box"])
    num_salts = F.coalesce("lanes", F.lit(1))
    salt = F.pmod(F.xxhash64("mmsi", "t", "longitude", "latitude"), num_salts)
    later = skewed_buckets.join(later, "left").withColumn("lane", salt)
    earlier = skewed_buckets.join(earlier, "left").withColumn(
        "lane", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )

    a, b = earlier.alias("a"), later.alias("b")
    distance = great_circle_km(
        F.col("a.longitude"),
        F.col("a.latitude"),
        F.col("b.longitude"),
        F.col("b.latitude"),
    )
    encounters = a.join(b, ["box", "lane"]).filter(
        (F.col("a.mmsi") != F.col("b.mmsi"))
        & (F.col("b.t") - F.col("a.t")).between(0, seconds)
        & (distance <= km)
    )
    return encounters.groupBy(
        F.least("a.mmsi", "b.mmsi").alias("mmsi_a"),
        F.greatest("a.mmsi", "b.mmsi").alias("mmsi_b"),
        F.col("a.report_time").cast("date").alias("day"),
    ).agg(
        F.min("a.report_time").alias("first_time"), F.min(distance).alias("closest_km")
    )

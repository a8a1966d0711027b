"""Receiver network analysis: outages, coverage and redundancy.

A *message* is one transmission, identified by vessel, time and position. Multiple stations may receive it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackterm.functions.clock import HOUR, seconds_between, time_bucket
from trackterm.functions.geo import great_circle_km
from trackterm.functions.nulls import all_not_null
from trackterm.functions.reports import has_position
from trackterm.functions.scores import jaccard
from trackterm.operators.cooccurrence import distinct_sets, item_overlaps, item_sizes
from trackterm.operators.graphs import connected_components
from trackterm.operators.joins import lookup_join
from trackterm.operators.quantiles import exact_median, exact_percentile
from trackterm.workspace import materialize

MESSAGE_KEY_COLUMNS = ["mmsi", "report_time", "longitude", "latitude"]
RANGE_PERCENTILE = 95
# Two stations are linked if they share at least 1 / LINK_THRESHOLD_DENOMINATOR of the lower-volume station's messages.
LINK_THRESHOLD_DENOMINATOR = 20


def station_outages(reports: DataFrame, min_seconds: int = HOUR) -> DataFrame:
    """Find gaps longer than ``min_seconds`` between consecutive reports from each station.

    Such a gap cannot fit in a time bucket of that length, so only each bucket's first and last timestamps are sorted.
    """
    buckets = (
        reports.filter(all_not_null("station", "report_time"))
        .groupBy(
            "station", time_bucket(F.col("report_time"), min_seconds).alias("slot")
        )
        .agg(
            F.min("report_time").alias("silent_until"),
            F.max("report_time").alias("last_time"),
        )
    )
    gaps = buckets.withColumn(
        "silent_from",
        F.lag("last_time").over(Window.partitionBy("station").orderBy("slot")),
    )
    seconds = seconds_between(F.col("silent_from"), F.col("silent_until"))
    return gaps.filter(seconds > min_seconds).select(
        "station", "silent_from", "silent_until", F.floor(seconds).alias("seconds")
    )


def station_coverage(reports: DataFrame) -> DataFrame:
    """Compute each station's median report position and the 95th percentile and maximum distance from it."""
    positions = reports.filter(all_not_null("station") & has_position()).select(
        "station", "longitude", "latitude"
    )
    unpivoted = positions.unpivot(
        "station", ["longitude", "latitude"], "axis", "degrees"
    )
    centres = materialize(
        exact_median(unpivoted, ["station", "axis"], "degrees")
        .groupBy("station")
        .agg(
            F.max(F.when(F.col("axis") == "longitude", F.col("median"))).alias(
                "centre_lon"
            ),
            F.max(F.when(F.col("axis") == "latitude", F.col("median"))).alias(
                "centre_lat"
            ),
        )
    )
    km = great_circle_km(
        F.col("centre_lon"), F.col("centre_lat"), F.col("longitude"), F.col("latitude")
    )
    distances = lookup_join(positions, centres, ["station"]).select(
        "station", km.alias("km")
    )
    ranges = exact_percentile(
        distances, ["station"], "km", RANGE_PERCENTILE, F.max("km").alias("max_km")
    )
    return ranges.join(centres, "station").select(
        "station",
        F.col("rows").alias("reports"),
        "centre_lon",
        "centre_lat",
        F.col("percentile").alias("reach_km"),
        "max_km",
    )


def merged_transmissions(reports: DataFrame) -> DataFrame:
    """Deduplicate reports to one row per message, with its ``receptions`` count and sorted receiving ``stations``."""
    return (
        reports.filter(all_not_null("mmsi", "report_time"))
        .groupBy(*MESSAGE_KEY_COLUMNS)
        .agg(
            F.count("*").alias("receptions"),
            F.sort_array(F.collect_set("station")).alias("stations"),
        )
    )


def _count_messages_by_station_set(reports: DataFrame) -> DataFrame:
    """Count messages for each distinct set of receiving stations."""
    valid_reports = reports.filter(
        all_not_null("station", "mmsi", "report_time") & has_position()
    )
    return materialize(distinct_sets(valid_reports, MESSAGE_KEY_COLUMNS, "station"))


def station_overlap_jaccard(reports: DataFrame) -> DataFrame:
    """Compute the Jaccard similarity of message sets for each pair of stations that share a message."""
    pairs = item_overlaps(_count_messages_by_station_set(reports)).select(
        F.col("item_a").alias("station_a"),
        F.col("item_b").alias("station_b"),
        F.col("both").alias("shared"),
        F.col("size_a").alias("messages_a"),
        F.col("size_b").alias("messages_b"),
    )
    return pairs.withColumn(
        "jaccard", jaccard(F.col("shared"), F.col("messages_a"), F.col("messages_b"))
    )


def station_network_components(reports: DataFrame) -> DataFrame:
    """Return each station's connected component in the overlap graph: its lowest station id (``network``) and size."""
    station_sets = _count_messages_by_station_set(reports)
    edges = item_overlaps(station_sets).filter(
        F.col("both") * LINK_THRESHOLD_DENOMINATOR >= F.least("size_a", "size_b")
    )
    components = connected_components(
        edges.select(F.col("item_a").alias("a"), F.col("item_b").alias("b"))
    )
    stations = item_sizes(station_sets).select(F.col("item").alias("node"))
    networks = stations.join(components, "node", "left").select(
        F.col("node").alias("station"), F.coalesce("component", "node").alias("network")
    )
    sizes = networks.groupBy("network").agg(F.count("*").alias("network_size"))
    return networks.join(sizes, "network").select("station", "network", "network_size")

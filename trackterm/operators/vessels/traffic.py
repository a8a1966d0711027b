"""Report counts by day, station, vessel and status. Duplicate reports are included in the counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from trackterm.functions.nulls import all_not_null
from trackterm.functions.parsing import parse_leading_date
from trackterm.functions.reports import has_speed, report_day
from trackterm.operators.ranking import top_per_group

TREND_DAYS = 7


def with_day(df: DataFrame, time_col: str = "report_time") -> DataFrame:
    """Add a ``day`` date column from a timestamp or a date-prefixed string. Unparseable values become null."""
    timestamp = F.col(time_col)
    is_string = isinstance(df.schema[time_col].dataType, StringType)
    return df.withColumn(
        "day", parse_leading_date(timestamp) if is_string else timestamp.cast("date")
    )


def top_k_by_count(
    counts: DataFrame, key_col: str, count_col: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows by ``count_col``, breaking ties by ascending ``key_col`` with nulls last."""
    return counts.orderBy(F.desc(count_col), F.asc_nulls_last(key_col)).limit(k)


def station_daily_counts(positions: DataFrame) -> DataFrame:
    """Count reports per day and station as ``(day, station, count)``. Null keys form their own groups."""
    return positions.groupBy("day", "station").count()


def vessel_position_counts(positions: DataFrame) -> DataFrame:
    """Count reports with a non-null ``day`` per vessel as ``(mmsi, positions_count)``."""
    return positions.groupBy("mmsi").agg(F.count("day").alias("positions_count"))


def top_vessels(positions: DataFrame, k: int = 1) -> DataFrame:
    """Return the top ``k`` vessels by position count, breaking ties by ascending MMSI."""
    return top_k_by_count(
        vessel_position_counts(positions), "mmsi", "positions_count", k
    )


def status_counts(positions: DataFrame) -> DataFrame:
    """Return ``(status, status_count)``. A null status gets a count of 0 so it never outranks a non-null status."""
    return positions.groupBy("status").agg(F.count("status").alias("status_count"))


def top_statuses(positions: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most frequent statuses, breaking ties by ascending status code."""
    return top_k_by_count(status_counts(positions), "status", "status_count", k)


def vessel_activity_summary(reports: DataFrame) -> DataFrame:
    """Return each vessel's timestamped report count, distinct day and station counts, and first and last timestamps."""
    daily_activity = reports.groupBy("mmsi", report_day(), "station").agg(
        F.count("report_time").alias("positions_count"),
        F.min("report_time").alias("first_seen"),
        F.max("report_time").alias("last_seen"),
    )
    return daily_activity.groupBy("mmsi").agg(
        F.sum("positions_count").alias("positions_count"),
        F.count_distinct("day").alias("active_days"),
        F.count_distinct("station").alias("stations"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def station_daily_top_vessels(positions: DataFrame, k: int = 3) -> DataFrame:
    """Return the top ``k`` vessels by report count per day and station. ``share`` excludes reports with a null MMSI."""
    keys = ["day", "station"]
    counts = (
        positions.filter(all_not_null(*keys, "mmsi"))
        .groupBy(*keys, "mmsi")
        .agg(F.count("*").alias("positions_count"))
    )
    totals = counts.groupBy(*keys).agg(F.sum("positions_count").alias("total"))
    ranked = top_per_group(counts, keys, [F.desc("positions_count"), "mmsi"], k)
    share = F.col("positions_count") / F.col("total")
    return ranked.join(totals, keys).select(
        *keys, "rank", "mmsi", "positions_count", share.alias("share")
    )


def station_status_mix(reports: DataFrame) -> DataFrame:
    """Return report count, share of station total, distinct vessels and mean valid speed per station and status."""
    status_stats = reports.groupBy("station", "status").agg(
        F.count("*").alias("reports"),
        F.count_distinct("mmsi").alias("vessels"),
        F.avg(F.when(has_speed(), F.col("speedoverground"))).alias("avg_sog"),
    )
    share = F.col("reports") / F.sum("reports").over(Window.partitionBy("station"))
    return status_stats.select(
        "station", "status", "reports", share.alias("share"), "vessels", "avg_sog"
    )


def station_traffic_totals(positions: DataFrame) -> DataFrame:
    """Count reports and distinct vessels by (day, station), day, station and overall. ``level`` marks the grain."""
    vessel_counts = positions.groupBy("day", "station", "mmsi").agg(
        F.count("*").alias("reports")
    )
    measures = [
        F.coalesce(F.sum("reports"), F.lit(0)).alias("reports"),
        F.count_distinct("mmsi").alias("vessels"),
    ]
    level = (
        F.when(F.grouping("day") == 1, "station")
        .when(F.grouping("station") == 1, "day")
        .otherwise("day_station")
    )
    grouping_sets = [["day", "station"], ["day"], ["station"]]
    subtotals = vessel_counts.groupingSets(grouping_sets, "day", "station").agg(
        level.alias("level"), *measures
    )
    # Aggregate the grand total separately because an empty grouping set returns no row for empty input.
    grand_total = vessel_counts.agg(F.lit("all").alias("level"), *measures)
    totals = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return totals.select("level", "day", "station", "reports", "vessels")


def station_daily_trend(positions: DataFrame) -> DataFrame:
    """Compare each station's daily report count to ``baseline``, the rolling mean of the previous seven calendar days.

    Days without reports count as 0. Days before the station's first report are excluded.
    """
    daily_counts = (
        positions.filter(all_not_null("station", "day"))
        .groupBy("station", "day")
        .agg(F.count("*").alias("reports"))
    )
    epoch_day = F.unix_date("day")
    station_window = Window.partitionBy("station").orderBy(epoch_day)
    rolling_sum = F.coalesce(
        F.sum("reports").over(station_window.rangeBetween(-TREND_DAYS, -1)), F.lit(0)
    )
    lookback_days = F.least(
        epoch_day - F.min(epoch_day).over(station_window), F.lit(TREND_DAYS)
    )
    trend = daily_counts.withColumn(
        "baseline", F.try_divide(rolling_sum, lookback_days)
    )
    return trend.withColumn("ratio", F.try_divide("reports", "baseline"))

"""Live tables over a stream of position reports."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackterm.functions.clock import MINUTE, from_epoch_seconds, time_bucket
from trackterm.functions.nulls import all_not_null
from trackterm.functions.reports import has_position, report_day
from trackterm.jobs.archive import ARCHIVE_SCHEMAS, append_missing_reports
from trackterm.jobs.daily_counts import COUNTS_SCHEMA
from trackterm.operators.sequences import merge_intervals
from trackterm.operators.vessels.headings import with_heading_gap
from trackterm.operators.vessels.shared_days import (
    DEFAULT_STATIONS,
    VESSEL_DAY,
    station_list,
)
from trackterm.operators.vessels.traffic import station_daily_counts
from trackterm.sources.schemas import REPORT_COLUMNS
from trackterm.sources.store import TableStore
from trackterm.streaming.live_table import LiveTable

WINDOW_DURATION = 60 * MINUTE
SLIDE_DURATION = 15 * MINUTE
CONTACT_GAP = 30 * MINUTE


class LiveDailyCounts(LiveTable):
    """Report counts per day and station, from a stream with ``day`` and ``station`` columns."""

    schemas = {"counts": COUNTS_SCHEMA}
    stateful = True

    def prepare(self, stream: DataFrame) -> DataFrame:
        return station_daily_counts(stream)

    def apply(self, store: TableStore, batch: DataFrame) -> None:
        store.upsert("counts", batch, ["day", "station"])

    def result(self) -> DataFrame:
        return self.open_store().read_newest("counts", ["day", "station"])


class LiveVesselState(LiveTable):
    """Report count and latest valid position per vessel. A late report never overwrites a newer one."""

    schemas = {
        "vessels": "mmsi bigint, positions_count bigint, last_time timestamp_ntz, longitude double, latitude double"
    }
    stateful = True

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Negate the coordinates so that max() breaks timestamp ties in favor of the smallest coordinates.
        position_key = F.struct(
            "report_time",
            (-F.col("longitude")).alias("west"),
            (-F.col("latitude")).alias("south"),
        )
        vessels = (
            stream.filter(all_not_null("mmsi", "report_time"))
            .groupBy("mmsi")
            .agg(
                F.count("*").alias("positions_count"),
                F.max(F.when(has_position(), position_key)).alias("latest"),
            )
        )
        return vessels.select(
            "mmsi",
            "positions_count",
            F.col("latest.report_time").alias("last_time"),
            (-F.col("latest.west")).alias("longitude"),
            (-F.col("latest.south")).alias("latitude"),
        )

    def apply(self, store: TableStore, batch: DataFrame) -> None:
        store.upsert("vessels", batch, ["mmsi"])

    def result(self) -> DataFrame:
        return self.open_store().read_newest("vessels", ["mmsi"])


class LiveDistinctReports(LiveTable):
    """Reports deduplicated with no time bound. The output table serves as the deduplication state."""

    schemas = ARCHIVE_SCHEMAS
    by_day = ["reports"]

    def apply(self, store: TableStore, batch: DataFrame) -> None:
        append_missing_reports(store, batch)

    def result(self) -> DataFrame:
        return self.open_store().read("reports").select(*REPORT_COLUMNS)


class LiveSharedDaySpeed(LiveTable):
    """Qualification time, report count and mean speed for each vessel-day observed by all of ``stations``.

    Totals are kept for every vessel-day, because the aggregates include reports received before it qualified.
    """

    by_day = ["totals", "qualified"]

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        stations: Collection[int] = DEFAULT_STATIONS,
    ):
        super().__init__(spark, path)
        self._first_heard = {
            f"first_at_{station}": station for station in station_list(stations)
        }
        first_seen_ddl = ", ".join(
            f"`{name}` timestamp_ntz" for name in self._first_heard
        )
        self.schemas = {
            "totals": f"mmsi bigint, day date, reports bigint, speed_sum double, speeds bigint, {first_seen_ddl}",
            "qualified": "mmsi bigint, day date, qualified_at timestamp_ntz, reports bigint, avg_sog double",
        }

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(all_not_null("mmsi", "report_time")).select(
            "mmsi",
            report_day(),
            F.lit(1).alias("reports"),
            F.col("speedoverground").alias("speed_sum"),
            all_not_null("speedoverground").cast("int").alias("speeds"),
            *(
                F.when(F.col("station") == s, F.col("report_time")).alias(name)
                for name, s in self._first_heard.items()
            ),
        )

    def apply(self, store: TableStore, batch: DataFrame) -> None:
        sum_aggs = [
            F.sum(name).alias(name) for name in ("reports", "speed_sum", "speeds")
        ]
        first_seen_aggs = [F.min(name).alias(name) for name in self._first_heard]
        store.merge(
            "totals",
            batch,
            lambda df: df.groupBy(*VESSEL_DAY).agg(*sum_aggs, *first_seen_aggs),
        )
        qualified_df = store.read_latest("totals").filter(
            all_not_null(*self._first_heard)
        )
        derived_columns = {
            "qualified_at": F.array_max(F.array(*self._first_heard)),
            "avg_sog": F.try_divide("speed_sum", "speeds"),
        }
        store.replace("qualified", qualified_df.withColumns(derived_columns))

    def result(self) -> DataFrame:
        return self.open_store().read("qualified")


class LiveHeadingGap(LiveTable):
    """Mean absolute difference between heading and course per station, over a 1-hour window sliding every 15 minutes.

    Only 15-minute buckets are stored, and four are summed per window on read, so each report is aggregated once.
    """

    schemas = {
        "quarters": "day date, quarter bigint, station int, reports bigint, gap_sum double, gaps bigint"
    }
    by_day = ["quarters"]

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_heading_gap(stream.filter(all_not_null("report_time"))).select(
            report_day(),
            time_bucket(F.col("report_time"), SLIDE_DURATION).alias("quarter"),
            "station",
            F.lit(1).alias("reports"),
            F.col("abs_head_minus_cog").alias("gap_sum"),
            all_not_null("abs_head_minus_cog").cast("int").alias("gaps"),
        )

    def apply(self, store: TableStore, batch: DataFrame) -> None:
        sum_aggs = [F.sum(name).alias(name) for name in ("reports", "gap_sum", "gaps")]
        store.merge(
            "quarters",
            batch,
            lambda df: df.groupBy("day", "quarter", "station").agg(*sum_aggs),
        )

    def result(self) -> DataFrame:
        buckets = self.open_store().read("quarters")
        window = F.window(
            from_epoch_seconds(F.col("quarter") * SLIDE_DURATION),
            f"{WINDOW_DURATION} seconds",
            f"{SLIDE_DURATION} seconds",
        )
        windows = buckets.groupBy(window["start"].alias("window_start"), "station")
        return windows.agg(
            F.sum("reports").alias("reports"),
            F.try_divide(F.sum("gap_sum"), F.sum("gaps")).alias("mean_gap"),
        )


class LiveStationContacts(LiveTable):
    """Contact sessions per station and vessel, split on reporting gaps longer than 30 minutes.

    Stored contacts are also split at midnight, so a late report that bridges two of them rewrites only its own day
    partition. Contacts that span days are merged on read.
    """

    schemas = {
        "contacts": "day date, station int, mmsi bigint, "
        "first_time timestamp_ntz, last_time timestamp_ntz, reports bigint"
    }
    by_day = ["contacts"]

    def prepare(self, stream: DataFrame) -> DataFrame:
        valid_df = stream.filter(all_not_null("station", "mmsi", "report_time"))
        return valid_df.select(report_day(), "station", "mmsi", "report_time")

    def apply(self, store: TableStore, batch: DataFrame) -> None:
        keys = ["day", "station", "mmsi"]
        # Reports in one bucket share a contact, so pre-aggregating leaves at most 48 intervals to sort per key and day.
        buckets = batch.groupBy(
            *keys, time_bucket(F.col("report_time"), CONTACT_GAP).alias("slot")
        ).agg(
            F.min("report_time").alias("first_time"),
            F.max("report_time").alias("last_time"),
            F.count("*").alias("reports"),
        )
        intervals = store.read_days_of("contacts", batch).unionByName(
            buckets.drop("slot")
        )
        store.replace(
            "contacts", merge_intervals(intervals, keys, CONTACT_GAP, ["reports"])
        )

    def result(self) -> DataFrame:
        return merge_intervals(
            self.open_store().read("contacts"),
            ["station", "mmsi"],
            CONTACT_GAP,
            ["reports"],
        )

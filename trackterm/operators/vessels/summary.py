"""Pre-aggregated position reports for answering common traffic queries without rescanning the raw data."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackterm.functions.nulls import all_not_null
from trackterm.operators.vessels.headings import with_heading_gap
from trackterm.operators.vessels.shared_days import (
    DEFAULT_STATIONS,
    avg_speed_from_totals,
    speed_totals,
)
from trackterm.operators.vessels.traffic import top_k_by_count
from trackterm.workspace import materialize


@dataclass(frozen=True)
class TrafficSummary:
    """Counts and sums aggregated by day, station, vessel and status. Null keys form their own groups.

    Each query method returns the same result as the operator of the same name applied to the raw reports.
    """

    totals: DataFrame

    @classmethod
    def of(cls, positions: DataFrame) -> TrafficSummary:
        gap = F.col("abs_head_minus_cog")
        totals = (
            with_heading_gap(positions)
            .groupBy("day", "station", "mmsi", "status")
            .agg(
                F.count("*").alias("reports"),
                *speed_totals(),
                F.sum(gap).alias("gap_sum"),
                F.count(gap).alias("gaps"),
            )
        )
        return cls(materialize(totals))

    def _top(self, key: str, count_col: str, output_col: str, k: int) -> DataFrame:
        count = F.sum(
            F.when(all_not_null(count_col), F.col("reports")).otherwise(0)
        ).alias(output_col)
        return top_k_by_count(self.totals.groupBy(key).agg(count), key, output_col, k)

    def station_daily_counts(self) -> DataFrame:
        return self.totals.groupBy("day", "station").agg(
            F.sum("reports").alias("count")
        )

    def top_vessels(self, k: int = 1) -> DataFrame:
        return self._top("mmsi", "day", "positions_count", k)

    def top_statuses(self, k: int = 3) -> DataFrame:
        return self._top("status", "status", "status_count", k)

    def avg_speed_at_all_stations(
        self, stations: Collection[int] = DEFAULT_STATIONS
    ) -> DataFrame:
        return avg_speed_from_totals(
            self.totals,
            [F.sum(name).alias(name) for name in ("speed_sum", "speeds")],
            stations,
        )

    def station_heading_gap(self) -> DataFrame:
        mean_gap = F.try_divide(F.sum("gap_sum"), F.sum("gaps")).alias(
            "average_abs_head_minus_cog"
        )
        return self.totals.groupBy("station").agg(mean_gap)

"""A deduplicated archive of position reports, partitioned by day."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackterm.functions.reports import report_day
from trackterm.operators.joins import join_null_safe, lookup_join
from trackterm.sources import schemas
from trackterm.sources.store import TableStore
from trackterm.workspace import materialize, materialize_and_measure, scratch_scope

ARCHIVE_SCHEMAS = {"reports": f"{schemas.REPORTS_SCHEMA}, day date"}


def _time_range_aggregates() -> dict[str, Column]:
    """Return aggregates for the reports' time range. Times are strings so that any year round-trips through Python."""
    return {
        "first": F.min("report_time").cast("string"),
        "last": F.max("report_time").cast("string"),
        "days": F.collect_set("day").cast("array<string>"),
        "undated": F.count_if(F.col("day").isNull()),
    }


def find_candidate_duplicates(
    store: TableStore, incoming: DataFrame, time_range: Mapping[str, Any] | None = None
) -> DataFrame:
    """Return stored reports that may duplicate a row of ``incoming``, without shuffling the rest of the archive.

    The scan is pruned to the incoming day partitions and, within their time-sorted files, to the incoming time range.
    The remaining rows are semi-joined to the incoming fingerprints, which are broadcast if small enough.
    Pass a ``time_range`` precomputed with :func:`_time_range_aggregates` to avoid an extra pass over ``incoming``.
    """
    time = F.col("report_time")
    fingerprint = F.xxhash64(*schemas.REPORT_COLUMNS)
    time_range = (
        time_range
        or incoming.agg(
            *(expr.alias(name) for name, expr in _time_range_aggregates().items())
        )
        .first()
        .asDict()
    )
    in_range = (
        time.between(
            *(
                F.lit(time_range[bound]).cast("timestamp_ntz")
                for bound in ("first", "last")
            )
        )
        | time.isNull()
    )
    days = pa.array(
        [*time_range["days"], None] if time_range["undated"] else time_range["days"],
        pa.string(),
    )
    stored = store.read_days_of(
        "reports", store.spark.createDataFrame(pa.table({"day": days}))
    )
    stored = stored.filter(in_range).withColumn("fingerprint", fingerprint)
    incoming_fingerprints = incoming.select(fingerprint.alias("fingerprint"))
    return lookup_join(
        stored, incoming_fingerprints, ["fingerprint"], "left_semi"
    ).drop("fingerprint")


def append_missing_reports(store: TableStore, reports: DataFrame) -> None:
    """Append the distinct ``reports`` not already stored, using null-safe equality. Call within a transaction."""
    new_reports = (
        reports.select(*schemas.REPORT_COLUMNS).distinct().select("*", report_day())
    )
    with scratch_scope(store.spark):
        if not store.is_empty("reports"):
            incoming, time_range = materialize_and_measure(
                new_reports, **_time_range_aggregates()
            )
            # Materialize the candidates so Spark knows their size and, if small, avoids shuffling the incoming reports.
            candidates = materialize(
                find_candidate_duplicates(store, incoming, time_range).hint(
                    "rebalance", "day"
                )
            )
            new_reports = join_null_safe(
                incoming, candidates, incoming.columns, "left_anti"
            )
        store.append("reports", new_reports, order_by=["report_time"])


class ReportArchive:
    """A report archive stored under ``path``. Merges are idempotent, so an interrupted run can be retried."""

    def __init__(self, spark: SparkSession, path: str):
        self._store = TableStore(spark, path, ARCHIVE_SCHEMAS, by_day=["reports"])

    def reports(self) -> DataFrame:
        return self._store.read("reports")

    def merge(self, reports: DataFrame) -> DataFrame:
        """Insert reports not yet archived and return daily counts of existing (``kept``) and new (``added``) rows."""
        with self._store.transaction():
            append_missing_reports(self._store, reports)
        is_new = F.col("version") == self._store.version
        grouped_by_day = self._store.read("reports", with_version=True).groupBy("day")
        return grouped_by_day.agg(
            F.count_if(~is_new).alias("kept"), F.count_if(is_new).alias("added")
        )

"""Incrementally maintain report counts per day and station, counting each log file exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackterm.operators.vessels.traffic import station_daily_counts
from trackterm.sources.store import TableStore
from trackterm.workspace import materialize_and_measure, scratch_scope

COUNTS_SCHEMA = "day date, station int, count bigint"


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("day", "station").agg(F.sum("count").alias("count"))


class DailyCounts:
    """Daily counts and a manifest of processed files, stored under ``path``.

    Both are committed atomically, so after a failure each file is either fully counted and recorded, or neither.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._store = TableStore(
            spark,
            path,
            {"counts": COUNTS_SCHEMA, "files": "src_file string, reports bigint"},
        )

    def counts(self) -> DataFrame:
        return self._store.read("counts")

    def applied_files(self) -> DataFrame:
        return self._store.read("files")

    def seed(self, positions: DataFrame) -> None:
        """Initialize the counts from archived positions. Does nothing if the table is already initialized."""
        if self._store.version < 0:
            with self._store.transaction():
                self._store.replace("counts", station_daily_counts(positions))

    def apply(self, logs: DataFrame, batches: int = 1) -> None:
        """Add report counts from the unprocessed files in ``logs``, in up to ``batches`` commits."""
        file_counts = logs.groupBy("src_file", "day", "station").count()
        unprocessed = file_counts.join(self.applied_files(), "src_file", "left_anti")
        batched = unprocessed.withColumn(
            "batch", F.pmod(F.xxhash64("src_file"), F.lit(batches))
        )
        with scratch_scope(self._store.spark):
            pending, metrics = materialize_and_measure(
                batched, batches=F.collect_set("batch")
            )
            for batch_id in sorted(metrics["batches"]):
                self._commit(pending.filter(F.col("batch") == batch_id))

    def _commit(self, file_counts: DataFrame) -> None:
        with self._store.transaction():
            self._store.merge(
                "counts", file_counts.select("day", "station", "count"), _sum_counts
            )
            self._store.append(
                "files",
                file_counts.groupBy("src_file").agg(F.sum("count").alias("reports")),
            )

"""Base class for streaming jobs: one store, one checkpoint, and one commit per micro-batch."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trackterm import filesystem
from trackterm.session import setting
from trackterm.sources.store import TableStore
from trackterm.workspace import scratch_scope

# A reader may lag this many batches behind before the files of its version are removed.
RETAINED_VERSIONS = 16
# Fixed when the query first starts. Each partition writes files every batch and can hold millions of vessel or
# station-day keys.
STATE_PARTITIONS = 8


class LiveTable(ABC):
    """A table under ``path`` that a stream updates with exactly-once semantics across restarts.

    Each micro-batch commits its batch ID as the store version. On restart Spark replays the last batch: if that
    version is already committed the replay is a no-op; otherwise nothing from the first attempt was ever visible.
    """

    schemas: Mapping[str, str]
    by_day: Collection[str] = ()
    stateful: bool = False

    def __init__(
        self, spark: SparkSession, path: str, state_partitions: int = STATE_PARTITIONS
    ):
        self.spark = spark
        self.state_partitions = state_partitions
        self.path = str(path).rstrip("/")
        self._checkpoint = f"{self.path}/_progress"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations. If they aggregate, set ``stateful``; batches then hold the updated groups."""
        return stream

    @abstractmethod
    def apply(self, store: TableStore, batch: DataFrame) -> None:
        """Write one micro-batch to the store, inside its transaction."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result as of the last committed batch."""

    def open_store(self) -> TableStore:
        return TableStore(self.spark, self.path, self.schemas, self.by_day)

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. ``"5 minutes"``), or with ``availableNow`` if omitted."""
        store = self.open_store()
        if store.version >= 0 and not filesystem.exists(self.spark, self._checkpoint):
            raise RuntimeError(
                f"{self.path} has lost its checkpoint; starting over would skip or repeat input"
            )
        writer = (
            self.prepare(stream)
            .writeStream.foreachBatch(partial(self._commit_batch, store))
            .outputMode("update" if self.stateful else "append")
            .option("checkpointLocation", self._checkpoint)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        if not self.stateful:
            return writer.start()
        with setting(self.spark, "spark.sql.shuffle.partitions", self.state_partitions):
            return writer.start()

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run, stop, and return the result."""
        self.start(stream).awaitTermination()
        return self.result()

    def _commit_batch(self, store: TableStore, batch: DataFrame, batch_id: int) -> None:
        if batch_id == store.version + 1:
            with scratch_scope(self.spark), store.transaction():
                self.apply(store, batch)
            store.expire(RETAINED_VERSIONS)
        elif batch_id != store.version:
            raise RuntimeError(
                f"{self.path} is at version {store.version}, but its checkpoint at batch {batch_id}"
            )
        elif self.stateful:
            # Spark's state store only advances when the batch is consumed.
            batch.write.format("noop").mode("overwrite").save()

"""Alerts for vessels that stop reporting, using keyed streaming state with event-time timeouts.

A vessel's state holds its *sessions*: periods in which it reported without a long gap. Alerts are the gaps between
sessions, and a timeout raises the alert after the last session. Each task sessionizes its reports before the
shuffle, so even a hot key produces only a few rows per task and day.

Times are integer microseconds since year 1, because Spark's timeouts do not accept timestamps before 1970.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from trackterm.functions.clock import HOUR
from trackterm.functions.nulls import all_not_null
from trackterm.sources.store import TableStore
from trackterm.streaming.live_table import STATE_PARTITIONS, LiveTable
from trackterm.workspace import materialize

SILENCE_SECONDS = 2 * HOUR

_MICROS, _MICROS_PER_MILLI = 10**6, 1000
_EPOCH_SQL = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_SESSION_COLUMNS = ["mmsi", "first", "last"]
_ALERT_KEY_COLUMNS = ["mmsi", "silent_from"]
_STATE_SCHEMA = "first array<long>, last array<long>, is_silent boolean"
_CHANGES_SCHEMA = "mmsi long, silent_from long, resumed_at long, status string"

# Pickle the state function by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _timestamp_to_micros(column_name: str) -> Column:
    return (
        (F.col(column_name) - F.expr(_EPOCH_SQL)).cast("decimal(18,6)") * _MICROS
    ).cast("long")


def _micros_to_timestamp(column_name: str) -> Column:
    return F.expr(_EPOCH_SQL) + F.expr("INTERVAL '0.000001' SECOND") * F.col(
        column_name
    )


def _merge_sessions(sessions: np.ndarray, max_gap: int) -> np.ndarray:
    """Merge each vessel's ``(mmsi, first, last)`` sessions that overlap or are at most ``max_gap`` apart."""
    mmsi, starts, ends = sessions.T
    # Starts and ends can be sorted independently: a gap occurs wherever as many sessions have ended as have started.
    mmsi, starts, ends = (
        np.sort(mmsi),
        starts[np.lexsort((starts, mmsi))],
        ends[np.lexsort((ends, mmsi))],
    )
    is_new_session = np.ones(len(sessions), bool)
    is_new_session[1:] = (mmsi[1:] != mmsi[:-1]) | (starts[1:] - ends[:-1] > max_gap)
    return np.column_stack(
        [
            mmsi[is_new_session],
            starts[is_new_session],
            ends[np.roll(is_new_session, -1)],
        ]
    )


def _sessionize_partition(
    batches: Iterable[pa.RecordBatch], max_gap: int
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's sessions, then a watermark row with a null ``mmsi`` and the partition's latest event time."""
    sessions = np.empty((0, 3), np.int64)
    for batch in batches:
        mmsi, event_time = (column.to_numpy() for column in batch.columns)
        sessions = _merge_sessions(
            np.vstack([sessions, np.column_stack([mmsi, event_time, event_time])]),
            max_gap,
        )
    if len(sessions):
        yield pa.record_batch(list(sessions.T), _SESSION_COLUMNS)
        yield pa.record_batch(
            [pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), [sessions[:, 2].max()]],
            _SESSION_COLUMNS,
        )


def _get_silence_intervals(
    starts: list[int], ends: list[int], is_silent: bool
) -> dict[int, int | None]:
    return dict(zip(ends, starts[1:] + [None] * is_silent))


def _update_silence_state(
    mmsi: int, batches: Iterable[pd.DataFrame], state: GroupState, max_gap: int
) -> Iterator[pd.DataFrame]:
    """Merge new sessions into a vessel's state or handle its timeout. Yield changed alerts and its last report time."""
    starts, ends, is_silent = state.get if state.exists else ([], [], False)
    previous_silences = _get_silence_intervals(starts, ends, is_silent)
    sessions = np.array([[mmsi] * len(starts), starts, ends], np.int64).T
    for batch in () if state.hasTimedOut else batches:
        sessions = _merge_sessions(
            np.vstack([sessions, batch[_SESSION_COLUMNS].to_numpy(np.int64)]), max_gap
        )

    _, starts, ends = sessions.T.tolist()
    timeout_ms = (ends[-1] + max_gap) // _MICROS_PER_MILLI
    is_silent = state.getCurrentWatermarkMs() > timeout_ms
    state.update((starts, ends, is_silent))
    if not is_silent:
        state.setTimeoutTimestamp(timeout_ms)

    current_silences = _get_silence_intervals(starts, ends, is_silent)
    changes = [
        (start, end, "closed" if end else "open")
        for start, end in current_silences.items() - previous_silences.items()
    ]
    changes += [
        (start, None, "withdrawn")
        for start in previous_silences.keys() - current_silences.keys()
    ]
    silence_starts, silence_ends, statuses = zip(*changes, (ends[-1], None, "heard"))
    yield pd.DataFrame(
        {
            "mmsi": mmsi,
            "silent_from": silence_starts,
            "resumed_at": pd.array(silence_ends, "Int64"),
            "status": statuses,
        }
    )


class LiveSilenceAlerts(LiveTable):
    """Alerts for reporting gaps longer than ``seconds``, measured against the latest event time across all vessels.

    Late reports are always processed and can close, split or withdraw an alert.
    """

    schemas = {
        "alerts": "mmsi bigint, silent_from timestamp_ntz, resumed_at timestamp_ntz, status string",
        "vessels": "mmsi bigint, silent_from timestamp_ntz",
    }
    stateful = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        seconds: int = SILENCE_SECONDS,
        state_partitions: int = STATE_PARTITIONS,
    ):
        super().__init__(spark, path, state_partitions)
        self._limit = seconds * _MICROS

    def prepare(self, stream: DataFrame) -> DataFrame:
        max_gap = self._limit
        events = stream.where(all_not_null("mmsi", "report_time")).select(
            "mmsi", _timestamp_to_micros("report_time").alias("time")
        )
        sessions = events.mapInArrow(
            lambda batches: _sessionize_partition(batches, max_gap),
            "mmsi long, first long, last long",
        )
        # Only rows with a null mmsi get an event time, so the watermark advances without dropping late sessions.
        event_time_ms = F.expr(f"(last - 1) div {_MICROS_PER_MILLI} + 1")
        timestamped_df = sessions.withColumn(
            "clock", F.when(F.col("mmsi").isNull(), F.timestamp_millis(event_time_ms))
        )
        sessions_by_vessel = (
            timestamped_df.withWatermark("clock", "0 seconds")
            .where(F.col("clock").isNull())
            .groupBy("mmsi")
        )
        return sessions_by_vessel.applyInPandasWithState(
            lambda key, batches, state: _update_silence_state(
                *key, batches, state, max_gap
            ),
            _CHANGES_SCHEMA,
            _STATE_SCHEMA,
            "update",
            "EventTimeTimeout",
        )

    def apply(self, store: TableStore, batch: DataFrame) -> None:
        changes = materialize(
            batch.withColumns(
                {
                    name: _micros_to_timestamp(name)
                    for name in ("silent_from", "resumed_at")
                }
            )
        )
        store.upsert(
            "alerts", changes.where(F.col("status") != "heard"), _ALERT_KEY_COLUMNS
        )
        store.upsert(
            "vessels",
            changes.where(F.col("status") == "heard").select(*_ALERT_KEY_COLUMNS),
            ["mmsi"],
        )

    def alerts(self) -> DataFrame:
        """Return every alert ever stored, with its current ``status``: open, closed or withdrawn."""
        return self.open_store().read_newest("alerts", _ALERT_KEY_COLUMNS)

    def result(self) -> DataFrame:
        """Return open and closed alerts with their duration in whole ``seconds``. Open alerts run to the latest event time.

        Timeouts fire one batch after the watermark advances. If the query stopped between those batches, alerts that
        are due but not yet stored are also included.
        """
        store = self.open_store()
        vessels = store.read_newest("vessels", ["mmsi"])
        max_event_time = vessels.agg(
            F.max(_timestamp_to_micros("silent_from"))
        ).first()[0]
        stored_alerts = store.read_newest("alerts", _ALERT_KEY_COLUMNS).where(
            F.col("status") != "withdrawn"
        )
        duration = F.coalesce(
            _timestamp_to_micros("resumed_at"), F.lit(max_event_time)
        ) - _timestamp_to_micros("silent_from")
        silences = (
            stored_alerts.join(vessels, _ALERT_KEY_COLUMNS, "full")
            .where(duration > self._limit)
            .withColumn("length", duration)
        )
        return silences.select(
            *_ALERT_KEY_COLUMNS,
            "resumed_at",
            F.expr(f"length div {_MICROS}").alias("seconds"),
        )

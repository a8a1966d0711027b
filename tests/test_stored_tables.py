"""Tests for crash recovery and idempotent writes in stored tables."""

from __future__ import annotations

from datetime import date

import pytest

from tests.builders import (
    make_assignments_df,
    make_timestamp,
    make_df,
    make_lines_df,
    make_postings_df,
    make_report,
    make_reports_df,
    write_lines,
)
from tests.comparison import assert_rows
from tests.failures import SimulatedCrash, crash_before_commit
from trackterm.jobs.archive import (
    ARCHIVE_SCHEMAS,
    ReportArchive,
    find_candidate_duplicates,
)
from trackterm.jobs.daily_counts import DailyCounts
from trackterm.jobs.delivery import StoredCorpus
from trackterm.operators.vessels.traffic import with_day
from trackterm.sources import store as store_module
from trackterm.sources.position_logs import LOG_HEADER, read_logs
from trackterm.sources.store import TableStore

FIRST = make_timestamp().date()
SECOND = make_timestamp(days=1).date()
VALUES_SCHEMA = "day date, key int, value int"


def open_store(spark, path) -> TableStore:
    return TableStore(
        spark,
        str(path),
        {"values": VALUES_SCHEMA, "notes": "text string"},
        by_day=["values"],
    )


def test_upsert_rewrites_only_affected_day_partitions(spark, tmp_path):
    store = open_store(spark, tmp_path)
    first_batch = [(FIRST, 1, 1), (SECOND, 1, 1), (SECOND, 2, 1), (None, None, 1)]
    for changes in [first_batch, [(SECOND, 1, None), (None, None, 2)]]:
        with store.transaction():
            store.upsert(
                "values", make_df(spark, changes, VALUES_SCHEMA), ["day", "key"]
            )
    expected = [
        (FIRST, 1, 1, 0),
        (SECOND, 1, None, 1),
        (SECOND, 2, 1, 1),
        (None, None, 2, 1),
    ]
    assert_rows(open_store(spark, tmp_path).read("values", with_version=True), expected)


def test_upsert_handles_extreme_dates(spark, tmp_path):
    store = open_store(spark, tmp_path / "with space, comma")
    days = [date(1, 1, 1), date(1500, 2, 28), date.max]
    for value in (1, 2):
        with store.transaction():
            store.upsert(
                "values",
                make_df(spark, [(day, value, value) for day in days], VALUES_SCHEMA),
                ["day", "key"],
            )
    assert_rows(
        store.read("values"), [(day, value, value) for day in days for value in (1, 2)]
    )


def test_failed_transaction_rolls_back(spark, tmp_path):
    store = open_store(spark, tmp_path)
    with pytest.raises(SimulatedCrash), store.transaction():
        store.append(
            "values", make_df(spark, [(date(2000, 1, 1), 1, 1)], VALUES_SCHEMA)
        )
        store.append("notes", make_df(spark, [("lost",)], "text string"))
        raise SimulatedCrash
    for handle in (store, open_store(spark, tmp_path)):
        assert (
            handle.version,
            handle.read("notes").count(),
            handle.read("values").count(),
        ) == (-1, 0, 0)

    with store.transaction():
        store.append("values", make_df(spark, [(FIRST, 2, 2)], VALUES_SCHEMA))
    assert_rows(store.read("values"), [(FIRST, 2, 2)])


def test_store_rejects_unsafe_writes(spark, tmp_path):
    store = open_store(spark, tmp_path)
    notes = make_df(spark, [("note",)], "text string")
    with pytest.raises(RuntimeError, match="inside a transaction"):
        store.append("notes", notes)
    with pytest.raises(RuntimeError, match="already written"), store.transaction():
        store.append("notes", notes)
        store.append("notes", notes)


def test_stale_handle_does_not_overwrite_newer_commit(spark, tmp_path):
    stale_store = open_store(spark, tmp_path)
    current_store = open_store(spark, tmp_path)
    with current_store.transaction():
        current_store.append("notes", make_df(spark, [("first",)], "text string"))
    with pytest.raises(RuntimeError, match="has changed"), stale_store.transaction():
        stale_store.append("notes", make_df(spark, [("second",)], "text string"))
    assert_rows(open_store(spark, tmp_path).read("notes"), [("first",)])


def test_log_files_are_counted_exactly_once_across_crashes_and_replays(spark, tmp_path):
    logs = [
        write_lines(
            tmp_path / f"{n}.csv", [LOG_HEADER, f"{FIRST},8006", f"{SECOND},{n}", "bad"]
        )
        for n in range(8)
    ]
    seed_df = with_day(
        make_reports_df(
            spark, [make_report(make_timestamp()), make_report(None, station=None)]
        )
    )
    path = str(tmp_path / "store")
    DailyCounts(spark, path).seed(seed_df)
    DailyCounts(spark, path).apply(read_logs(spark, logs[:2]))
    with crash_before_commit(number=1), pytest.raises(SimulatedCrash):
        DailyCounts(spark, path).apply(read_logs(spark, logs), batches=3)

    table = DailyCounts(spark, path)
    table.seed(seed_df)
    for _ in range(2):
        table.apply(read_logs(spark, logs), batches=2)
        assert_rows(
            table.counts(),
            [(FIRST, 8006, 9), (None, None, 9), *((SECOND, n, 1) for n in range(8))],
        )
    assert [row.reports for row in table.applied_files().collect()] == [3] * 8


def test_archive_deduplicates_reports_across_crashes_and_replays(spark, tmp_path):
    existing_rows = [
        make_report(make_timestamp()),
        make_report(make_timestamp(), station=1),
        make_report(None, mmsi=None),
    ]
    new_rows = [
        make_report(make_timestamp(), speed=None),
        make_report(make_timestamp(days=1)),
    ]
    ReportArchive(spark, str(tmp_path)).merge(make_reports_df(spark, existing_rows * 2))
    batch_df = make_reports_df(spark, existing_rows + new_rows * 3)
    with crash_before_commit(number=1), pytest.raises(SimulatedCrash):
        ReportArchive(spark, str(tmp_path)).merge(batch_df)

    archive = ReportArchive(spark, str(tmp_path))
    assert_rows(archive.merge(batch_df), [(FIRST, 2, 1), (SECOND, 0, 1), (None, 1, 0)])
    assert_rows(archive.merge(batch_df), [(FIRST, 3, 0), (SECOND, 1, 0), (None, 1, 0)])
    assert_rows(archive.reports().drop("day"), existing_rows + new_rows)


def test_delivery_replaces_assignments_and_postings_independently(spark, tmp_path):
    assignments = make_assignments_df(spark, [("1", "A"), ("2", "A"), ("3", "B")])
    postings = make_postings_df(spark, [("1", "x"), ("2", "x"), ("2", "y"), ("3", "z")])
    StoredCorpus(spark, str(tmp_path)).seed(assignments, postings)
    # Document 1 is relabelled, 2 gets new terms, 3 loses all its terms and 4 is new.
    delivery = make_lines_df(spark, ["B 1", "A 4", "A 4", "lonely"]), make_lines_df(
        spark, ["2 x:0.5", "3", "4 x", "4 w"]
    )
    with crash_before_commit(number=1), pytest.raises(SimulatedCrash):
        StoredCorpus(spark, str(tmp_path)).apply(*delivery)
    assert_rows(
        StoredCorpus(spark, str(tmp_path)).scores(),
        [("A", "x", 1.0), ("A", "y", 0.5), ("B", "z", 1.0)],
    )

    corpus = StoredCorpus(spark, str(tmp_path))
    for _ in range(2):
        corpus.apply(*delivery)
        assert_rows(
            corpus.scores(), [("A", "x", 2 / 3), ("A", "w", 1 / 2), ("B", "x", 1 / 4)]
        )
        assert_rows(
            corpus.postings(),
            [("1", "x", 1.0), ("2", "x", 0.5), ("4", "x", None), ("4", "w", None)],
        )


def test_duplicate_lookup_for_small_batch_returns_only_matches_without_shuffle(
    spark, tmp_path
):
    existing_rows = [
        make_report(time, mmsi)
        for time in (make_timestamp(), make_timestamp(5), None)
        for mmsi in range(500)
    ]
    ReportArchive(spark, str(tmp_path)).merge(make_reports_df(spark, existing_rows))
    batch_df = with_day(
        make_reports_df(
            spark,
            [
                make_report(make_timestamp(5), 7),
                make_report(None, 8),
                make_report(None, 999),
            ],
        )
    )
    candidates = find_candidate_duplicates(
        TableStore(spark, str(tmp_path), ARCHIVE_SCHEMAS, ["reports"]), batch_df
    )
    assert_rows(
        candidates.drop("day"),
        [make_report(make_timestamp(5), 7), make_report(None, 8)],
    )
    assert (
        "Exchange hashpartitioning"
        not in candidates._jdf.queryExecution().executedPlan().toString()
    )


def test_delivery_writes_only_changed_documents_until_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 2)
    corpus = StoredCorpus(spark, str(tmp_path))
    doc_ids = [str(n) for n in range(100)]
    assignments = make_assignments_df(spark, [(doc_id, "A") for doc_id in doc_ids])
    corpus.seed(
        assignments, make_postings_df(spark, [(doc_id, "x") for doc_id in doc_ids])
    )
    for version, (line, expected_count) in enumerate(
        [("1 y", 1), ("2 y", 100), ("1 z", 1)], start=1
    ):
        corpus.apply(make_lines_df(spark, []), make_lines_df(spark, [line]))
        assert (
            spark.read.parquet(
                str(tmp_path / "postings" / f"version={version}")
            ).count()
            == expected_count
        )
    assert_rows(corpus.scores(), [("A", "x", 0.98), ("A", "y", 0.01), ("A", "z", 0.01)])


def test_upsert_appends_changed_rows_and_handle_expires_only_its_own_versions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_CHANGE_SETS", 3)
    schema = "key int, value int"
    previous_store = TableStore(spark, str(tmp_path), {"values": schema})
    rows = [(key, 0) for key in (None, 1, 2)]
    with previous_store.transaction():
        previous_store.upsert("values", make_df(spark, rows, schema), ["key"])

    store = TableStore(spark, str(tmp_path), {"values": schema})
    for value, expected_count in [(1, 1), (2, 1), (3, 3), (None, 1)]:
        with store.transaction():
            store.upsert("values", make_df(spark, [(None, value)], schema), ["key"])
        assert store.read_latest("values").count() == expected_count
        store.expire(kept_versions=2)
        assert_rows(store.read_newest("values", ["key"]), [(None, value), *rows[1:]])
    assert store.superseded() == [f"{tmp_path}/values/version=0"]

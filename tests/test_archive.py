"""Test that archive merges deduplicate against stored reports without extra scans of the batch."""

from __future__ import annotations

from tests.builders import make_timestamp, make_report, make_reports_df
from tests.comparison import assert_rows
from tests.test_execution_plans import get_final_plan
from trackterm.jobs.archive import ReportArchive
from trackterm.sources.store import TableStore


def test_merge_deduplicates_across_empty_undated_and_replayed_batches(
    spark, tmp_path, without_broadcasts
):
    undated = [make_report(None), (None,) * 9]
    dated = [
        make_report(make_timestamp().replace(year=1)),
        make_report(make_timestamp(), None),
        make_report(make_timestamp(days=3), lon=None),
    ]
    archive = ReportArchive(spark, str(tmp_path))
    for batch in (
        (dated + undated) * 2,
        [],
        [*undated, make_report(None, 2)],
        [*dated, make_report(make_timestamp(days=1))] * 2,
    ):
        archive.merge(make_reports_df(spark, batch))
    assert_rows(
        archive.reports().drop("day"),
        [*dated, *undated, make_report(None, 2), make_report(make_timestamp(days=1))],
    )


def test_merge_avoids_date_scan_and_shuffle_with_few_duplicates(
    spark, tmp_path, monkeypatch
):
    archive = ReportArchive(spark, str(tmp_path))
    batch_df = make_reports_df(
        spark, [make_report(make_timestamp()), make_report(make_timestamp(1))]
    )
    archive.merge(make_reports_df(spark, [make_report(make_timestamp())]))
    scanned_files = []
    plans = []
    original_collect = type(batch_df).collect

    def fake_append(store, name, rows, order_by):
        assert scanned_files == []
        plans.append(get_final_plan(rows))

    monkeypatch.setattr(
        type(batch_df),
        "collect",
        lambda df: scanned_files.extend(df.inputFiles()) or original_collect(df),
    )
    monkeypatch.setattr(TableStore, "append", fake_append)
    archive.merge(batch_df)
    assert "LeftAnti" in plans[0] and "Exchange hashpartitioning" not in plans[0]

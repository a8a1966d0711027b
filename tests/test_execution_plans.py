"""Test physical plan properties that do not affect results but matter at scale."""

from __future__ import annotations

import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from trackterm import workspace
from trackterm.operators.vessels import shared_days
from trackterm.plans import association, corpus, inputs, stations, tracks, traffic


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.001"


def get_final_plan(df) -> str:
    """Execute the query and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_scan_columns(plan: str, identifying_column: str) -> list[str]:
    """Return the column list of each Parquet scan of a table, identified by a column unique to that table."""
    return [
        columns
        for columns in re.findall(r"FileScan parquet \[(.*?)\]", plan)
        if identifying_column in columns
    ]


def test_station_filter_is_pushed_down(spark, data_dir):
    plan = get_final_plan(shared_days.filter_stations(inputs.reports(spark, data_dir)))
    assert "PushedFilters: [In(station, [10003,8006])]" in plan


def test_daily_counts_read_two_columns(spark, data_dir):
    plan = get_final_plan(traffic.daily_counts_preview(spark, data_dir))
    assert "ReadSchema: struct<report_time:timestamp_ntz,station:int>" in plan


@pytest.mark.parametrize("query", [traffic.top_vessels, traffic.report_preview])
def test_top_n_queries_avoid_global_sort(spark, data_dir, query):
    assert "TakeOrderedAndProject" in get_final_plan(query(spark, data_dir))


@pytest.mark.parametrize(
    "query", [traffic.station_daily_top_vessels, corpus.top_stems_per_category]
)
def test_window_group_limit_is_applied_before_shuffle(spark, data_dir, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_final_plan(query(spark, data_dir))
    )


def test_avg_speed_at_all_stations_avoids_join(spark, data_dir):
    assert "Join" not in get_final_plan(
        shared_days.avg_speed_at_all_stations(inputs.load_positions(spark, data_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        association.category_term_jaccard,
        association.category_term_set_counts,
        association.category_stem_jaccard,
        association.approx_category_term_jaccard,
        corpus.jaccard_repeat_effect,
        corpus.corpus_integrity_audit,
    ],
)
def test_postings_are_scanned_once_with_weight_column_pruned(
    spark, data_dir, without_broadcasts, query
):
    columns = get_scan_columns(get_final_plan(query(spark, data_dir)), "term_id")
    assert len(
        [scan for scan in columns if "doc_id" in scan]
    ) == 1 and "weight" not in "".join(columns)


@pytest.mark.parametrize(
    "query",
    [
        tracks.vessel_trips,
        tracks.vessel_stops,
        tracks.implausible_jumps,
        tracks.resampled_tracks,
        stations.station_outages,
    ],
)
def test_track_queries_scan_reports_once_and_aggregate_before_shuffle(
    spark, data_dir, query
):
    plan = get_final_plan(query(spark, data_dir))
    assert len(get_scan_columns(plan, "report_time")) == 1
    below_first_shuffle = plan[: plan.index("FileScan")].rsplit("Exchange", 1)[1]
    assert "partial_min" in below_first_shuffle


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = workspace.materialize(spark.range(3)).inputFiles()
    assert files and all(spark.conf.get("spark.checkpoint.dir") in uri for uri in files)


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def files_exist(df) -> bool:
        return all(Path(urlparse(uri).path).exists() for uri in df.inputFiles())

    unscoped_df = workspace.materialize(spark.range(3))
    with workspace.scratch_scope(spark):
        outer_df = workspace.materialize(unscoped_df)
        with workspace.scratch_scope(spark):
            inner_df = workspace.materialize(outer_df)
        assert (files_exist(outer_df), files_exist(inner_df)) == (True, False)
    assert (
        files_exist(unscoped_df),
        files_exist(outer_df),
        files_exist(workspace.materialize(unscoped_df)),
    ) == (True, False, True)


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(cluster_session)


def test_local_checkpoint_dir_on_cluster_must_be_visible_to_executors(
    spark, monkeypatch
):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="cannot see"
    ):
        patch.setattr(type(spark.range(0)), "count", lambda df: 0)
        workspace.get_shared_folder(spark)
    assert workspace.get_shared_folder(spark) == spark.conf.get(
        workspace.CHECKPOINT_SETTING
    )
    spark.conf.unset(workspace.MOUNT_SETTING)

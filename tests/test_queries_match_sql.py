"""Test that every query with a SQL equivalent matches it on typical, edge-case and empty tables."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.builders import write_data_dir
from tests.comparison import assert_matches_sql
from trackterm.plans import (
    association,
    corpus,
    deliveries,
    headings,
    logs,
    shared_days,
    stations,
    streams,
    tracks,
    traffic,
)
from trackterm.plans.catalog import available_queries

QUERIES_WITH_SQL = [
    (logs.vessel_report_job, logs.VESSEL_REPORT_SQL),
    (logs.ais_log_ingest, logs.LOGGED_POSITIONS_SQL),
    (logs.ais_log_validation, logs.LOG_VALIDATION_SQL),
    (logs.station_daily_counts_upsert, logs.UPSERTED_DAILY_COUNTS_SQL),
    (logs.ais_archive_merge, logs.ARCHIVE_MERGE_SQL),
    (logs.logged_positions, logs.LOGGED_POSITIONS_SQL),
    (logs.cleaned_logs, logs.CLEANED_LOGS_SQL),
    (traffic.station_daily_counts, traffic.STATION_DAILY_COUNTS_SQL),
    (traffic.most_tracked_vessel, traffic.MOST_TRACKED_VESSEL_SQL),
    (traffic.top_statuses, traffic.TOP_STATUSES_SQL),
    (traffic.report_preview, traffic.REPORT_PREVIEW_SQL),
    (traffic.vessel_activity_summary, traffic.VESSEL_ACTIVITY_SUMMARY_SQL),
    (traffic.station_daily_top_vessels, traffic.STATION_DAILY_TOP_VESSELS_SQL),
    (traffic.station_status_mix, traffic.STATION_STATUS_MIX_SQL),
    (traffic.station_traffic_totals, traffic.STATION_TRAFFIC_TOTALS_SQL),
    (traffic.station_daily_trend, traffic.STATION_DAILY_TREND_SQL),
    (traffic.dated_reports, traffic.DATED_REPORTS_SQL),
    (traffic.vessel_position_counts, traffic.VESSEL_POSITION_COUNTS_SQL),
    (traffic.status_counts, traffic.STATUS_COUNTS_SQL),
    (traffic.top_vessels, traffic.TOP_VESSELS_SQL),
    (traffic.daily_counts_preview, traffic.DAILY_COUNTS_PREVIEW_SQL),
    (
        shared_days.avg_speed_at_both_stations,
        shared_days.AVG_SPEED_AT_BOTH_STATIONS_SQL,
    ),
    (shared_days.vessel_day_station_sets, shared_days.VESSEL_DAY_STATION_SETS_SQL),
    (
        shared_days.reports_on_shared_vessel_days,
        shared_days.REPORTS_ON_SHARED_VESSEL_DAYS_SQL,
    ),
    (shared_days.station_pair_avg_speed, shared_days.STATION_PAIR_AVG_SPEED_SQL),
    (shared_days.reports_of_both_stations, shared_days.REPORTS_OF_BOTH_STATIONS_SQL),
    (
        shared_days.vessel_days_at_both_stations,
        shared_days.VESSEL_DAYS_AT_BOTH_STATIONS_SQL,
    ),
    (
        shared_days.positions_on_shared_vessel_days,
        shared_days.POSITIONS_ON_SHARED_VESSEL_DAYS_SQL,
    ),
    (
        shared_days.avg_speed_at_three_stations,
        shared_days.AVG_SPEED_AT_THREE_STATIONS_SQL,
    ),
    (headings.station_heading_gap, headings.STATION_HEADING_GAP_SQL),
    (headings.station_heading_gap_wrapped, headings.STATION_HEADING_GAP_WRAPPED_SQL),
    (headings.vessel_compass_bias, headings.VESSEL_COMPASS_BIAS_SQL),
    (headings.report_heading_gaps, headings.REPORT_HEADING_GAPS_SQL),
    (stations.station_outages, stations.STATION_OUTAGES_SQL),
    (stations.station_coverage, stations.STATION_COVERAGE_SQL),
    (stations.merged_transmissions, stations.MERGED_TRANSMISSIONS_SQL),
    (stations.station_overlap_jaccard, stations.STATION_OVERLAP_JACCARD_SQL),
    (stations.station_network_components, stations.STATION_NETWORK_COMPONENTS_SQL),
    (tracks.vessel_trips, tracks.VESSEL_TRIPS_SQL),
    (tracks.vessel_stops, tracks.VESSEL_STOPS_SQL),
    (tracks.vessel_status_spells, tracks.VESSEL_STATUS_SPELLS_SQL),
    (tracks.implausible_jumps, tracks.IMPLAUSIBLE_JUMPS_SQL),
    (tracks.resampled_tracks, tracks.RESAMPLED_TRACKS_SQL),
    (tracks.close_encounters, tracks.CLOSE_ENCOUNTERS_SQL),
    (tracks.traffic_density_grid, tracks.TRAFFIC_DENSITY_GRID_SQL),
    (tracks.origin_destination_flows, tracks.ORIGIN_DESTINATION_FLOWS_SQL),
    (tracks.anchorage_areas, tracks.ANCHORAGE_AREAS_SQL),
    (tracks.port_calls, tracks.PORT_CALLS_SQL),
    (tracks.vessel_dark_periods, tracks.VESSEL_DARK_PERIODS_SQL),
    (tracks.sea_cell_rank, tracks.SEA_CELL_RANK_SQL),
    (deliveries.category_term_jaccard_job, deliveries.DELIVERY_SCORES_SQL),
    (deliveries.category_stem_jaccard_job, deliveries.DELIVERY_STEM_SCORES_SQL),
    (deliveries.category_term_jaccard_train_job, deliveries.TRAINING_SCORES_SQL),
    (deliveries.topic_assignment_ingest, deliveries.DELIVERED_ASSIGNMENTS_SQL),
    (deliveries.term_vector_ingest, deliveries.DELIVERED_POSTINGS_SQL),
    (deliveries.stem_dictionary_ingest, deliveries.STEM_DICTIONARY_SQL),
    (deliveries.jaccard_delivery_upsert, deliveries.UPSERTED_SCORES_SQL),
    (deliveries.jaccard_train_test_drift, deliveries.TRAIN_TEST_DRIFT_SQL),
    (deliveries.delivered_assignments, deliveries.DELIVERED_ASSIGNMENTS_SQL),
    (deliveries.delivered_postings, deliveries.DELIVERED_POSTINGS_SQL),
    (deliveries.dictionary_entries, deliveries.DICTIONARY_ENTRIES_SQL),
    (deliveries.archived_postings, deliveries.DELIVERED_POSTINGS_SQL),
    (deliveries.vector_file_lines, deliveries.VECTOR_FILE_LINES_SQL),
    (
        association.category_term_jaccard_distinct,
        association.CATEGORY_TERM_JACCARD_DISTINCT_SQL,
    ),
    (
        association.category_term_overlap_counts,
        association.CATEGORY_TERM_OVERLAP_COUNTS_SQL,
    ),
    (association.stemmed_postings, association.STEMMED_POSTINGS_SQL),
    (association.category_term_jaccard, association.CATEGORY_TERM_JACCARD_SQL),
    (association.category_stem_jaccard, association.CATEGORY_STEM_JACCARD_SQL),
    (association.category_doc_counts, association.CATEGORY_DOC_COUNTS_SQL),
    (association.distinct_postings, association.DISTINCT_POSTINGS_SQL),
    (association.term_doc_counts, association.TERM_DOC_COUNTS_SQL),
    (association.categorized_postings, association.CATEGORIZED_POSTINGS_SQL),
    (association.category_term_counts, association.CATEGORY_TERM_COUNTS_SQL),
    (
        association.pairs_with_category_counts,
        association.PAIRS_WITH_CATEGORY_COUNTS_SQL,
    ),
    (association.pairs_with_all_counts, association.PAIRS_WITH_ALL_COUNTS_SQL),
    (association.category_term_set_counts, association.CATEGORY_TERM_SET_COUNTS_SQL),
    (association.score_lines, association.SCORE_LINES_SQL),
    (corpus.category_sizes, corpus.CATEGORY_SIZES_SQL),
    (corpus.term_document_frequency, corpus.TERM_DOCUMENT_FREQUENCY_SQL),
    (corpus.corpus_integrity_audit, corpus.CORPUS_INTEGRITY_AUDIT_SQL),
    (corpus.jaccard_repeat_effect, corpus.JACCARD_REPEAT_EFFECT_SQL),
    (corpus.top_stems_per_category, corpus.TOP_STEMS_PER_CATEGORY_SQL),
    (corpus.best_category_per_term, corpus.BEST_CATEGORY_PER_TERM_SQL),
    (corpus.category_term_chi_square, corpus.CATEGORY_TERM_CHI_SQUARE_SQL),
    (corpus.story_category_suggestions, corpus.STORY_CATEGORY_SUGGESTIONS_SQL),
    (corpus.category_term_groups, corpus.CATEGORY_TERM_GROUPS_SQL),
    (corpus.category_pair_jaccard, corpus.CATEGORY_PAIR_JACCARD_SQL),
    (corpus.category_hierarchy, corpus.CATEGORY_HIERARCHY_SQL),
    (corpus.missing_parent_labels, corpus.MISSING_PARENT_LABELS_SQL),
    (corpus.term_pair_jaccard, corpus.TERM_PAIR_JACCARD_SQL),
    (streams.stream_station_daily_counts, streams.LOGGED_DAILY_COUNTS_SQL),
    (streams.stream_report_dedup, streams.DISTINCT_REPORTS_SQL),
    (streams.stream_vessel_state, streams.VESSEL_STATE_SQL),
    (streams.stream_both_station_speed, streams.SHARED_DAY_SPEEDS_SQL),
    (streams.stream_heading_gap_windows, streams.HEADING_GAP_WINDOWS_SQL),
    (streams.stream_station_contacts, streams.STATION_CONTACTS_SQL),
    (streams.stream_category_term_jaccard, streams.DELIVERY_SET_SCORES_SQL),
    (tracks.clean_track_job, tracks.CLEAN_FIXES_SQL),
    (tracks.vessel_convoys, tracks.VESSEL_CONVOYS_SQL),
    (corpus.category_rules, corpus.CATEGORY_RULES_SQL),
    (streams.stream_silence_alerts, streams.SILENCE_ALERTS_SQL),
]
SAMPLED_QUERIES = QUERIES_WITH_SQL[::6]
# Approximate queries and models, which other test modules check against error bounds and brute-force references.
QUERIES_WITHOUT_SQL = sorted(
    set(available_queries()) - {query.__name__ for query, _ in QUERIES_WITH_SQL}
)


@pytest.fixture(scope="module")
def typical(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables()
    )


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def written_plans(spark, monkeypatch, data_set):
    """Capture the physical plan of every DataFrame a query writes, for the typical dataset only."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_write = dataframe_cls.write.fget

    def capture_write_plan(df):
        plans.append(df._jdf.queryExecution().sparkPlan().toString())
        return original_write(df)

    if data_set == "typical":
        monkeypatch.setattr(dataframe_cls, "write", property(capture_write_plan))
    return plans


@pytest.mark.parametrize("data_set", ["typical", "awkward", "empty"])
@pytest.mark.parametrize(
    ("query", "sql"),
    QUERIES_WITH_SQL,
    ids=[query.__name__ for query, _ in QUERIES_WITH_SQL],
)
def test_query_matches_reference_sql(
    spark, request, written_plans, query, sql, data_set
):
    data_dir = request.getfixturevalue(data_set)
    result = query(spark, data_dir)
    assert_matches_sql(result, sql, data_dir)

    for plan in [
        *written_plans,
        result._jdf.queryExecution().executedPlan().toString(),
    ]:
        for expensive_operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
            assert expensive_operator not in plan


@pytest.mark.parametrize(
    ("query", "sql"),
    SAMPLED_QUERIES,
    ids=[query.__name__ for query, _ in SAMPLED_QUERIES],
)
def test_query_matches_reference_sql_with_nulls_and_duplicates(
    spark, data_root, query, sql
):
    if not Path(data_root, "odd").exists():
        pytest.skip("the data folder has no odd data set")
    assert_matches_sql(query(spark, f"{data_root}/odd"), sql, f"{data_root}/odd")


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_for_empty_tables(spark, empty, name):
    assert available_queries()[name](spark, empty).count() == 0

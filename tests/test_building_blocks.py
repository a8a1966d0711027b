"""Test the generic operators against plain Python, covering the code paths for large and skewed data."""

from __future__ import annotations

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict
from pathlib import Path
from urllib.parse import urlparse

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import make_timestamp, make_df
from tests.comparison import assert_rows, rows_of
from trackterm.functions.clock import HOUR, seconds_between
from trackterm import workspace
from trackterm.operators import cooccurrence, graphs, joins, quantiles, sequences

HYPOTHESIS_SETTINGS = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
# Use four-hour steps over ten days so that runs often cross midnight and some days have no rows.
HISTORIES = st.dictionaries(
    st.tuples(st.integers(1, 3), st.integers(0, 60)), st.integers(0, 1), min_size=30
)
HISTORY_SCHEMA = "key int, time timestamp_ntz, value int"


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_is_correct_when_table_is_too_large_to_broadcast(
    spark, without_broadcasts, monkeypatch, how
):
    monkeypatch.setattr(joins, "HOT_KEYS", 2)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 1)
    rows = (
        [(1, "hot")] * 50
        + [(None, "null")] * 20
        + [(key, "cold") for key in range(2, 9)]
    )
    lookup_rows = [(1, "a"), (1, "b"), (None, "c"), (3, "d"), (99, "e")]
    matches = {
        row: [value for key, value in lookup_rows if key == row[0]] for row in rows
    }
    expected = {
        "inner": [(*row, value) for row in rows for value in matches[row]],
        "left": [(*row, value) for row in rows for value in matches[row] or [None]],
        "left_semi": [row for row in rows if matches[row]],
        "left_anti": [row for row in rows if not matches[row]],
    }
    left_df = make_df(spark, rows, "key int, kind string")
    right_df = make_df(spark, lookup_rows, "key int, value string")
    joined_df = joins.lookup_join(left_df, right_df, ["key"], how)
    assert_rows(joined_df, expected[how])


@pytest.mark.parametrize(
    ("hot_entry_bytes", "other_entry_bytes", "strategy"),
    [(1, 1, "broadcast"), (1, 100, "hot keys apart"), (10_000, 1, "shuffle")],
)
def test_lookup_join_respects_broadcast_threshold(
    spark, monkeypatch, hot_entry_bytes, other_entry_bytes, strategy
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 5000)
    df = spark.range(3 * joins.MIN_HOT_ROWS).select(
        F.least("id", F.lit(99)).alias("key")
    )
    entry_bytes = F.when(F.col("key") == 99, hot_entry_bytes).otherwise(
        other_entry_bytes
    )
    joined_df = joins.lookup_join(
        df, df.distinct().withColumn("text", F.repeat(F.lit("x"), entry_bytes)), ["key"]
    )

    plan = joined_df._jdf.queryExecution().analyzed().toString()
    assert strategy == (
        "hot keys apart"
        if "Union" in plan
        else "broadcast" if "broadcast" in plan else "shuffle"
    )
    assert joined_df.count() == 3 * joins.MIN_HOT_ROWS


def test_lookup_rejects_nested_columns_of_unknown_size(spark):
    with pytest.raises(TypeError, match="nested column items"):
        joins.Lookup(
            make_df(spark, [(1, [1, 2])], "key int, items array<int>"), ["key"]
        )


@HYPOTHESIS_SETTINGS
@given(HISTORIES)
def test_with_previous_crosses_day_boundaries(spark, history):
    rows = sorted(
        (key, make_timestamp(240 * step), value)
        for (key, step), value in history.items()
    )
    for max_gap in (None, 8 * HOUR, 36 * HOUR):
        expected = [(*rows[0], None)]
        for prev_row, row in itertools.pairwise(rows):
            has_previous = prev_row[0] == row[0] and (
                row[1] - prev_row[1]
            ).total_seconds() <= (max_gap or math.inf)
            expected.append((*row, prev_row[1] if has_previous else None))
        result_df = sequences.with_previous(
            make_df(spark, rows, HISTORY_SCHEMA), "key", "time", [], max_gap
        )
        prev_row = F.col("previous.time")
        within_gap = F.when(
            seconds_between(prev_row, F.col("time")) <= (max_gap or math.inf), prev_row
        )
        assert_rows(result_df.select("key", "time", "value", within_gap), expected)


@HYPOTHESIS_SETTINGS
@given(HISTORIES)
def test_collapse_runs_merges_across_day_boundaries(spark, history):
    rows = sorted(
        (key, make_timestamp(240 * step), value)
        for (key, step), value in history.items()
    )
    expected = []
    for key, key_rows in itertools.groupby(rows, lambda row: row[0]):
        runs = [
            [time for _, time, _ in run]
            for _, run in itertools.groupby(key_rows, lambda row: row[2])
        ]
        for run, next_run in itertools.zip_longest(runs, runs[1:], fillvalue=[None]):
            expected.append(
                (
                    key,
                    run[0],
                    run[-1],
                    len(run),
                    (run[-1] - run[0]).total_seconds(),
                    next_run[0],
                )
            )

    result_df = sequences.collapse_runs(
        make_df(spark, rows, HISTORY_SCHEMA),
        "key",
        "time",
        continues=lambda prev, curr: prev["value"] == curr["value"],
        state=["value"],
        step_totals={
            "seconds": lambda prev, curr: seconds_between(prev["time"], curr["time"])
        },
    )
    assert_rows(
        result_df.select(
            "key", "first_time", "last_time", "rows", "seconds", "next_start"
        ),
        expected,
    )


def test_merge_intervals_handles_nested_intervals(spark):
    minute_ranges = [(0, 100), (10, 20), (90, 95), (110, 111), (122, 130)]
    rows = [
        (1, make_timestamp(start), make_timestamp(end), 1)
        for start, end in minute_ranges
    ]
    intervals_df = make_df(
        spark,
        rows,
        "key int, first_time timestamp_ntz, last_time timestamp_ntz, n bigint",
    )
    merged_df = sequences.merge_intervals(intervals_df, ["key"], 600, ["n"])
    assert_rows(
        merged_df,
        [
            (1, make_timestamp(0), make_timestamp(111), 4),
            (1, make_timestamp(122), make_timestamp(130), 1),
        ],
    )


def test_quantiles_are_exact_for_groups_exceeding_sketch_size(spark):
    rng = random.Random(1)
    groups = {
        1: [rng.lognormvariate(0, 3) for _ in range(120_000)],
        2: [0.0] * 30_000 + [1.0] * 30_000,
        3: [float(number) for number in range(50_001)],
        4: [2.0, -1.0],
        None: [7.0],
    }
    df = make_df(
        spark,
        [(key, value) for key, values in groups.items() for value in values],
        "key int, value double",
    )
    df = df.repartition(7)
    medians_df = quantiles.exact_median(df, ["key"], "value").select("key", "median")
    assert dict(rows_of(medians_df)) == {
        key: statistics.median(values) for key, values in groups.items()
    }
    percentiles_df = quantiles.exact_percentile(df, ["key"], "value", 95).select(
        "key", "percentile"
    )
    assert dict(rows_of(percentiles_df)) == {
        k: sorted(v)[-(-95 * len(v) // 100) - 1] for k, v in groups.items()
    }


def test_sum_over_pairs_counts_each_pair_once_across_tiles(spark):
    width = cooccurrence.TILE_WIDTH
    itemsets = [
        (list(range(size)), 1)
        for size in (0, 1, 2, width, width + 1, 3 * width + 5, 3 * width + 5)
    ]
    expected = Counter(
        pair for items, _ in itemsets for pair in itertools.combinations(items, 2)
    )
    result_df = cooccurrence.sum_over_pairs(
        make_df(spark, itemsets, "items array<int>, n int")
    )
    assert_rows(result_df, [(*pair, count) for pair, count in expected.items()])


def test_explode_pairs_respects_per_item_upper_bound(spark):
    items = list(range(3 * cooccurrence.TILE_WIDTH))
    upper_bounds = [min(2 * item + 1, len(items)) for item in items]
    result_df = cooccurrence.explode_pairs(
        make_df(spark, [(items, upper_bounds)], "items array<int>, reach array<int>")
    )
    assert_rows(
        result_df, [(a, b) for a, b in itertools.combinations(items, 2) if b <= 2 * a]
    )


def test_page_rank_retains_only_node_and_final_iteration_tables(spark):
    scratch_dir = Path(
        urlparse(workspace.new_scratch_path(spark, "unused")).path
    ).parent
    existing_paths = set(scratch_dir.glob("stage-*"))
    graphs.page_rank(
        make_df(spark, [(1, 2, 1)], "source int, target int, weight int"), 0.85, 4
    ).collect()
    assert len(set(scratch_dir.glob("stage-*")) - existing_paths) == 2


def test_connected_components_on_long_chains_and_star_graph(spark):
    nodes = list(range(900))
    random.Random(2).shuffle(nodes)
    shuffled_chain = nodes[:500]
    sorted_chain = sorted(nodes[500:800])
    star = nodes[800:]
    edges = [
        *itertools.pairwise(shuffled_chain),
        *itertools.pairwise(sorted_chain),
        *((star[0], node) for node in star),
    ]
    expected = [
        (node, min(component))
        for component in (shuffled_chain, sorted_chain, star)
        for node in component
    ]
    assert_rows(
        graphs.connected_components(make_df(spark, edges + edges[:9], "a int, b int")),
        expected,
    )


def test_resolve_roots_returns_root_and_depth_for_deep_tree(spark):
    parents = [(0, None), (-1, None), *((node, node - 1) for node in range(1, 100))]
    expected = [(-1, -1, 0), *((node, 0, node) for node in range(100))]
    assert_rows(
        graphs.resolve_roots(make_df(spark, parents, "node int, parent int")), expected
    )


def test_resolve_roots_raises_on_cycle(spark):
    with pytest.raises(ValueError, match="cycle"):
        graphs.resolve_roots(
            make_df(spark, [(1, 2), (2, 1), (3, None)], "node int, parent int")
        )


@pytest.mark.parametrize("iterations", [0, 1, 7])
def test_page_rank_redistributes_dangling_node_mass_uniformly(spark, iterations):
    edges = [(1, 2, 3), (1, 3, 1), (2, 3, 1), (3, 1, 2), (3, 4, 2), (5, 1, 1)]
    out_weights = Counter()
    for source, _, weight in edges:
        out_weights[source] += weight
    scores = dict.fromkeys(range(1, 6), 0.2)
    for _ in range(iterations):
        contributions = defaultdict(float)
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / 5 + 0.85 * (contributions[node] + scores[4] / 5)
            for node in scores
        }

    result_df = graphs.page_rank(
        make_df(spark, edges, "source int, target int, weight int"), 0.85, iterations
    )
    assert_rows(result_df, scores.items())
    assert math.isclose(sum(scores.values()), 1)


def test_greedy_matching_equals_sequential_lowest_cost_first(spark):
    rng = random.Random(3)
    pairs = rng.sample(list(itertools.product(range(30), repeat=2)), 120)
    expected = {}
    for a, b in pairs:
        if a not in expected and b not in expected.values():
            expected[a] = b
    edges_df = make_df(
        spark,
        [(a, b, cost) for cost, (a, b) in enumerate(pairs, -60)],
        "a bigint, b bigint, cost int",
    )
    assert_rows(graphs.greedy_matching(edges_df), expected.items())


def test_scratch_scope_retains_only_result_until_outer_scope_exits(spark):
    def exists_on_disk(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    with workspace.scratch_scope(spark):
        with workspace.scratch_scope(spark) as retain:
            intermediate_df = workspace.materialize(spark.range(3))
            result_df = retain(intermediate_df.filter("id > 0"))
        assert not exists_on_disk(intermediate_df) and result_df.count() == 2
    assert not exists_on_disk(result_df)

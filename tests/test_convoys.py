"""Test convoy detection against a brute-force search over all vessel subsets and tick ranges."""

from __future__ import annotations

import itertools
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tests.builders import (
    make_timestamp,
    make_df,
    haversine_km,
    make_report,
    make_reports_df,
)
from tests.comparison import assert_rows, rows_of
from trackterm.operators.vessels import convoys


def test_proximity_groups_match_connected_components_in_dense_antimeridian_and_polar_areas(
    spark,
):
    rng, rows = random.Random(1), []
    for tick, (lon, lat, width) in enumerate(
        [(24, 37, 0.06), (24, 37, 0.004), (179.97, 0, 0.06), (-180, 89.94, 360)]
    ):
        for mmsi in range(150):
            rows.append(
                (
                    mmsi,
                    tick,
                    (lon + rng.uniform(0, width) + 180) % 360 - 180,
                    lat + rng.uniform(0, 0.06),
                )
            )
    components = {row: {row} for row in rows}
    for a, b in itertools.combinations(rows, 2):
        if (
            a[1] == b[1]
            and components[a] is not components[b]
            and haversine_km(*a[2:], *b[2:]) <= 0.5
        ):
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)

    positions_df = make_df(
        spark, rows, "mmsi bigint, tick bigint, longitude double, latitude double"
    )
    positions_df = positions_df.withColumn("place", F.struct("longitude", "latitude"))
    groups = defaultdict(set)
    for mmsi, tick, group in rows_of(convoys.proximity_groups(positions_df, 0.5)):
        groups[group].add((mmsi, tick))
    expected = {
        frozenset(row[:2] for row in component)
        for component in components.values()
        if len(component) > 1
    }
    assert set(map(frozenset, groups.values())) == expected


def test_persistent_groups_are_maximal_under_changing_membership(
    spark, without_broadcasts
):
    rng = random.Random(4)
    cluster_ids = [0] * 6
    groups = {}
    for tick, mmsi in itertools.product(range(90), range(6)):
        if mmsi > 1 and rng.random() < 0.12:
            cluster_ids[mmsi] = rng.choice([0, 0, 1, None])
        if cluster_ids[mmsi] is not None:
            groups[mmsi, tick] = random.Random(
                2 * tick + cluster_ids[mmsi]
            ).getrandbits(63)

    runs = []
    for vessels in (
        subset
        for size in range(2, 7)
        for subset in itertools.combinations(range(6), size)
    ):
        groups_by_tick = [
            {groups.get((mmsi, tick), -mmsi - 1) for mmsi in vessels}
            for tick in range(90)
        ]
        for in_same_group, ticks in itertools.groupby(
            range(90), lambda tick: len(groups_by_tick[tick]) == 1
        ):
            if in_same_group and len(ticks := set(ticks)) >= 4:
                runs.append((set(vessels), ticks))
    maximal_runs = [
        run
        for run in runs
        if sum(run[0] <= other[0] and run[1] <= other[1] for other in runs) == 1
    ]

    members_df = make_df(
        spark,
        [(*key, group) for key, group in groups.items()],
        "mmsi bigint, tick bigint, group bigint",
    )
    expected = [
        (sorted(vessels), min(ticks), max(ticks)) for vessels, ticks in maximal_runs
    ]
    assert len(expected) > 10
    assert_rows(convoys.find_persistent_groups(members_df, 4, 2), expected)


def test_convoy_requires_seven_ticks_under_way_and_can_span_midnight(spark):
    def make_track(
        mmsi: int, lat: float, minutes: list[int], speed: float = 3.0
    ) -> list[tuple]:
        return [
            make_report(make_timestamp(minute), mmsi, 24 + minute / 1000, lat, speed)
            for minute in minutes
        ]

    # Vessels 1 and 3 are connected only via 2. Vessel 4 misses a tick, 5 exceeds the maximum gap and 6 is too slow.
    reports = make_track(1, 37.0, [-30, 0, 30]) * 2 + make_track(
        2, 37.004, [-35, -5, 25, 45]
    )
    reports += make_track(3, 37.008, [-30, 0, 30])
    reports += (
        make_track(4, 37.0, [-29, 0, 30])
        + make_track(5, 37.0, [-30, 1, 30])
        + make_track(6, 37.0, [-30, 0, 30], 2.9)
    )
    assert_rows(
        convoys.vessel_convoys(make_reports_df(spark, reports)),
        [([1, 2, 3], make_timestamp(-30), make_timestamp(30))],
    )

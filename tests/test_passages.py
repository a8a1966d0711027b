"""Test shortest paths against a Floyd-Warshall reference computed on the full graph."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import (
    make_timestamp,
    make_df,
    haversine_km,
    make_report,
    make_reports_df,
)
from tests.comparison import assert_rows, connect_duckdb, rows_of
from trackterm.operators import paths
from trackterm.operators.vessels import places
from trackterm.plans import inputs, tracks


def assert_shortest_paths(
    actual: list[tuple], edge_weights: dict[tuple, float], terminals: list
) -> None:
    """Assert that the ``(origin, destination, distance, path)`` rows are the shortest paths between terminals."""
    node_index = {
        node: index
        for index, node in enumerate({*itertools.chain(*edge_weights), *terminals})
    }
    distances = np.full((len(node_index), len(node_index)), np.inf)
    for (source, target), weight in edge_weights.items():
        distances[node_index[source], node_index[target]] = weight
    for via in range(len(node_index)):
        np.minimum(distances, distances[:, [via]] + distances[[via]], out=distances)
    expected = (
        (a, b, float(distances[node_index[a], node_index[b]]))
        for a, b in itertools.permutations(terminals, 2)
    )
    assert_rows(
        [row[:3] for row in actual], [row for row in expected if row[2] < np.inf]
    )
    for origin, destination, distance, path in actual:
        assert (path[0], path[-1]) == (origin, destination)
        assert sum(
            edge_weights[edge] for edge in itertools.pairwise(path)
        ) == pytest.approx(distance)


def test_shortest_paths_across_regions_with_directed_zero_weight_and_tied_edges(
    spark, monkeypatch
):
    rng = random.Random(4)
    edge_weights = {
        (rng.randrange(60), rng.randrange(60)): float(rng.randrange(4))
        for _ in range(170)
    }
    terminals = [*rng.sample(range(60), 12), 99]
    monkeypatch.setattr(paths, "ORIGINS_PER_TASK", 5)
    edges_df = make_df(
        spark,
        [(*edge, km) for edge, km in edge_weights.items()],
        "source bigint, target bigint, length double",
    )
    terminals_df = make_df(spark, [(node,) for node in terminals], "node bigint")
    assert_shortest_paths(
        rows_of(
            paths.shortest_paths(
                edges_df, terminals_df, lambda node: F.floor(node / 25)
            )
        ),
        edge_weights,
        terminals,
    )


@pytest.mark.parametrize("region_cells", [places.REGION_CELLS, 16])
def test_passages_between_all_ports_are_independent_of_region_size(
    spark, data_root, region_cells
):
    data_dir = f"{data_root}/sf0.01"
    with connect_duckdb(data_dir) as connection:
        edge_weights = {
            (row[:2], row[2:4]): row[4]
            for row in connection.sql(tracks.SEA_LINKS_SQL).fetchall()
        }
        ports = connection.sql(tracks.PORT_CELLS_SQL).fetchall()
    passages = rows_of(
        places.shortest_sea_passages(
            inputs.reports(spark, data_dir), region_cells=region_cells
        )
    )
    actual = [
        (row[:2], row[2:4], row[4], [(cell["x"], cell["y"]) for cell in row[5]])
        for row in passages
    ]
    assert actual
    assert_shortest_paths(actual, edge_weights, ports)


def test_ports_require_three_vessels_and_edges_require_two_within_step_limits(spark):
    port_longitudes = enumerate([-0.05, 0.05, 0.15, 0.35])
    reports = [
        make_report(make_timestamp(days=day), mmsi, lon, -0.05, speed=0.4)
        for day, lon in port_longitudes
        for mmsi in (1, 2, 3)
    ]
    # Only the first transition forms an edge: the others have one vessel or exceed the time or distance limit.
    transitions = [
        ((4, 5), 30, -0.05, 0.05),
        ((4,), 5, 0.05, -0.05),
        ((4, 5), 31, 0.05, 0.15),
        ((4, 5), 5, 0.15, 0.35),
    ]
    for day, (vessels, minutes, start, end) in enumerate(transitions):
        for mmsi in vessels:
            reports += [
                make_report(make_timestamp(0, day), mmsi, start, -0.05),
                make_report(make_timestamp(minutes, day), mmsi, end, -0.05),
            ] * 2
    expected = (
        -1,
        -1,
        0,
        -1,
        haversine_km(-0.05, -0.05, 0.05, -0.05),
        [{"x": -1, "y": -1}, {"x": 0, "y": -1}],
    )
    assert_rows(
        places.shortest_sea_passages(make_reports_df(spark, reports)), [expected]
    )

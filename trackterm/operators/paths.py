"""Shortest paths between the terminals of a weighted graph that is too large for one task.

Nodes are partitioned into regions. Dijkstra's algorithm runs to completion within each region and only paths that cross
a boundary are propagated, so the number of Spark iterations depends on a path's boundary crossings, not its edge count.
"""

from __future__ import annotations

import heapq
import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trackterm.operators.joins import union_all
from trackterm.workspace import (
    materialize,
    materialize_and_measure,
    release_materialized,
)

ORIGINS_PER_TASK = 32

# ``leg`` is the path segment from the region entry node ``via`` to ``node``. A gate is a node just across the boundary.
_LABEL_SCHEMA = pa.schema(
    {
        "origin": pa.int64(),
        "node": pa.int64(),
        "distance": pa.float64(),
        "is_gate": pa.bool_(),
        "via": pa.int64(),
        "leg": pa.list_(pa.int64()),
    }
)

# Pickle the cogroup function by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _rows(table: pa.Table, *columns: str) -> Iterator[tuple]:
    return zip(*(table[name].to_pylist() for name in columns))


def _dijkstra(
    adjacency: dict[int, list[tuple[int, float]]], distances: dict[int, float]
) -> dict[int, int]:
    """Update ``distances`` in place, starting from its existing nodes, and return each improved node's predecessor."""
    queue = sorted((distance, node) for node, distance in distances.items())
    predecessors = {}
    while queue:
        distance, node = heapq.heappop(queue)
        if distance == distances[node]:
            for target, length in adjacency.get(node, ()):
                if distance + length < distances.get(target, math.inf):
                    distances[target], predecessors[target] = distance + length, node
                    heapq.heappush(queue, (distance + length, target))
    return predecessors


def _search_region(arrivals: pa.Table, links: pa.Table) -> pa.Table:
    """Search one region from each origin's entry nodes and return labels for the terminals and gates reached."""
    adjacency = defaultdict(list)
    entry_distances = defaultdict(dict)
    labels = []
    for source, target, length in sorted(_rows(links, "source", "target", "length")):
        adjacency[source].append((target, length))
    targets = _rows(links, "target", "is_gate", "is_terminal")
    goals = {
        node: is_gate
        for node, is_gate, is_terminal in targets
        if is_gate or is_terminal
    }
    for origin, node, distance in _rows(arrivals, "origin", "node", "distance"):
        entry_distances[origin][node] = distance

    for origin, distances in entry_distances.items():
        predecessors = _dijkstra(adjacency, distances)
        for node in goals.keys() & predecessors.keys():
            reversed_path = [node]
            while reversed_path[-1] in predecessors:
                reversed_path.append(predecessors[reversed_path[-1]])
            labels.append(
                (
                    origin,
                    node,
                    distances[node],
                    goals[node],
                    reversed_path[-1],
                    reversed_path[-2::-1],
                )
            )
    return pa.Table.from_struct_array(pa.array(labels, pa.struct(_LABEL_SCHEMA)))


def _compute_distance_labels(
    links: DataFrame,
    terminals: DataFrame,
    region: Callable[[Column], Column],
    num_buckets: int,
) -> DataFrame:
    """Compute the shortest-distance label from every origin to each reachable terminal and gate."""
    node = F.col("node")
    empty_leg = F.array().cast("array<long>")
    labels = terminals.select(
        node, node, F.lit(0.0), F.lit(True), node, empty_leg
    ).toDF(*_LABEL_SCHEMA.names)
    labels = labels.withColumn("found_in", F.lit(0))
    iteration = 0
    while True:
        frontier = labels.where(
            F.col("is_gate") & (F.col("found_in") == iteration)
        ).select("origin", "node", "distance")
        frontier = frontier.withColumns(
            {"region": region(node), "lane": F.pmod(F.xxhash64("origin"), num_buckets)}
        )
        replicated_links = links.join(
            frontier.select("region", "lane").distinct(), "region"
        )
        grouped = [
            df.toDF(*df.columns).groupBy("region", "lane")
            for df in (frontier, replicated_links)
        ]
        new_labels = (
            grouped[0]
            .cogroup(grouped[1])
            .applyInArrow(_search_region, from_arrow_schema(_LABEL_SCHEMA))
        )

        # Break ties in favour of the older label, so only strict improvements are propagated.
        iteration, previous_labels = iteration + 1, labels
        candidates = labels.unionByName(
            new_labels.withColumn("found_in", F.lit(iteration))
        ).groupBy("origin", "node")
        best_labels = candidates.agg(
            F.min(F.struct("distance", "found_in", "is_gate", "via", "leg")).alias(
                "best"
            )
        )
        improved_count = F.count_if(F.col("is_gate") & (F.col("found_in") == iteration))
        labels, metrics = materialize_and_measure(
            best_labels.select("origin", "node", "best.*"), improved=improved_count
        )
        release_materialized(previous_labels)
        if not metrics["improved"]:
            return labels


def shortest_paths(
    links: DataFrame, terminals: DataFrame, region: Callable[[Column], Column]
) -> DataFrame:
    """Return ``(origin, destination, distance, path)`` for each connected ordered pair of distinct terminals.

    ``links`` has ``(source, target, length)`` with long node ids and non-negative lengths. ``terminals`` must be unique
    on ``node``. ``region`` maps a node to a partition whose links fit in one task. Paths include both endpoints.
    """
    terminals, metrics = materialize_and_measure(
        terminals.select("node"), rows=F.count("*")
    )
    terminal_flags = terminals.select(
        F.col("node").alias("target"), F.lit(True).alias("is_terminal")
    )
    src_region = region(F.col("source"))
    dst_region = region(F.col("target"))
    links = materialize(
        links.join(terminal_flags, "target", "left").withColumns(
            {"region": src_region, "is_gate": src_region != dst_region}
        )
    )
    labels = _compute_distance_labels(
        links, terminals, region, max(1, math.ceil(metrics["rows"] / ORIGINS_PER_TASK))
    )

    end_labels = labels.where(F.col("node") != F.col("origin")).join(
        terminals, "node", "left_semi"
    )
    paths = end_labels.select(
        "origin",
        F.col("node").alias("destination"),
        "distance",
        "via",
        F.col("leg").alias("path"),
    )
    legs = labels.select(
        "origin", F.col("node").alias("via"), F.col("via").alias("earlier"), "leg"
    )
    is_complete = F.col("via") == F.col("origin")
    complete_paths = []
    while True:
        paths, metrics = materialize_and_measure(
            paths, unfinished=F.count_if(~is_complete)
        )
        complete_paths.append(paths.where(is_complete))
        if not metrics["unfinished"]:
            release_materialized(terminals, links, labels)
            return (
                union_all(*complete_paths)
                .withColumn("path", F.array_prepend("path", F.col("origin")))
                .drop("via")
            )
        partial_paths = paths.where(~is_complete).join(legs, ["origin", "via"])
        paths = partial_paths.withColumns(
            {"via": F.col("earlier"), "path": F.concat("leg", "path")}
        ).select(*paths.columns)

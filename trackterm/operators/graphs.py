"""Graph algorithms implemented as iterative joins.

Every iteration is materialized to shared storage. This truncates lineage, limits recomputation after an executor
failure to the current iteration, and makes both sides of each join plain tables whose skewed partitions adaptive
execution can split. An iteration's output is deleted as soon as the next one is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackterm.operators.joins import union_all
from trackterm.workspace import (
    materialize,
    materialize_and_measure,
    release_materialized,
)

_JUMPS_PER_PASS = 3
_RANDOM_PRIORITY_BITS = 48


def resolve_roots(parents: DataFrame) -> DataFrame:
    """Return ``(node, root, depth)`` for a forest of ``(node, parent)`` rows, where roots have a null parent.

    Pointer jumping quadruples the distance covered in each iteration, so deep trees converge quickly. Nodes whose
    root is resolved are not advanced further.
    """
    is_root = F.col("parent").isNull()
    ancestors = materialize(
        parents.select(
            "node",
            F.coalesce("parent", "node").alias("root"),
            F.when(is_root, 0).otherwise(1).alias("depth"),
            is_root.alias("done"),
        )
    )
    previous_unresolved_count = None
    while True:
        previous = ancestors
        jump_table = ancestors.toDF("root", "_root", "_depth", "_done")
        ancestors = previous.filter(~F.col("done"))
        for _ in range(_JUMPS_PER_PASS):
            ancestors = ancestors.join(jump_table, "root").select(
                "node",
                F.col("_root").alias("root"),
                (F.col("depth") + F.col("_depth")).alias("depth"),
                F.col("_done").alias("done"),
            )
        ancestors = ancestors.unionByName(previous.filter("done"))
        ancestors, metrics = materialize_and_measure(
            ancestors, open=F.count_if(~F.col("done"))
        )
        release_materialized(previous)
        if metrics["open"] == 0:
            return ancestors.drop("done")
        if metrics["open"] == previous_unresolved_count:
            raise ValueError("the parent links contain a cycle")
        previous_unresolved_count = metrics["open"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for the undirected edges ``(a, b)``, labelling each component by its minimum node.

    Each iteration links every node to its smallest neighbour and contracts the resulting trees to single nodes. This
    at least halves the graph every two iterations, regardless of its diameter.
    """
    edges, metrics = materialize_and_measure(edges.select("a", "b"), edges=F.count("*"))
    if metrics["edges"] == 0:
        return edges.toDF("node", "component")
    labels = None
    while True:
        endpoints = edges.select(
            F.explode(F.array("a", "b")).alias("node"), F.least("a", "b").alias("lower")
        )
        parents = endpoints.groupBy("node").agg(
            F.nullif(F.min("lower"), F.col("node")).alias("parent")
        )
        roots = resolve_roots(parents).select("node", "root")
        if labels is None:
            labels = roots.toDF("node", "component")
        else:
            relabelled = labels.join(
                roots.toDF("component", "root"), "component", "left"
            )
            labels = relabelled.select(
                "node", F.coalesce("root", "component").alias("component")
            )
        contracted = (
            edges.join(roots.toDF("a", "root_a"), "a")
            .join(roots.toDF("b", "root_b"), "b")
            .filter(F.col("root_a") != F.col("root_b"))
            .select(
                F.least("root_a", "root_b").alias("a"),
                F.greatest("root_a", "root_b").alias("b"),
            )
        )
        previous_edges = edges
        edges, metrics = materialize_and_measure(
            contracted.distinct(), edges=F.count("*")
        )
        release_materialized(previous_edges)
        if metrics["edges"] == 0:
            return labels


def greedy_matching(edges: DataFrame) -> DataFrame:
    """Return the greedy maximal matching ``(a, b)`` of the bipartite edges ``(a, b, cost)``, lowest cost first.

    Each iteration selects every edge that has the lowest cost at both endpoints. Costs must be small integers. A hash
    breaks ties, so long chains of equal-cost edges are resolved in a few iterations.
    """
    tiebreaker = F.shiftrightunsigned(F.xxhash64("a", "b"), 64 - _RANDOM_PRIORITY_BITS)
    edges, matches = (
        edges.select(
            "a",
            "b",
            (
                F.col("cost").cast("long") * 2**_RANDOM_PRIORITY_BITS + tiebreaker
            ).alias("order"),
        ),
        [],
    )
    remaining = edges
    while True:
        previous_edges = edges
        edges, metrics = materialize_and_measure(remaining, edges=F.count("*"))
        release_materialized(previous_edges)
        if metrics["edges"] == 0:
            return union_all(edges.select("a", "b"), *matches)
        left, right = (
            edges.groupBy(side).agg(F.min_by(other, "order").alias(other))
            for side, other in ("ab", "ba")
        )
        matches.append(materialize(left.join(right, ["a", "b"])))
        remaining = edges.join(matches[-1].select("a"), "a", "left_anti").join(
            matches[-1].select("b"), "b", "left_anti"
        )


def page_rank(edges: DataFrame, damping: float, iterations: int) -> DataFrame:
    """Return PageRank ``(node, score)`` after a fixed number of iterations over the edges ``(source, target, weight)``.

    Scores start uniform and always sum to 1: rank mass lost to damping or to dangling nodes is redistributed evenly
    across all nodes.
    """
    edges = materialize(edges.select("source", "target", "weight"))
    nodes, metrics = materialize_and_measure(
        edges.select(F.explode(F.array("source", "target")).alias("node")).distinct(),
        nodes=F.count("*"),
    )
    node_count = max(metrics["nodes"], 1)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    transitions = materialize(
        edges.join(out_weights, "source").select(
            F.col("source").alias("node"),
            "target",
            (F.col("weight") * damping / F.col("outflow")).alias("share"),
        )
    )

    inflow = nodes.withColumn("inflow", F.lit(0.0))
    base_score = 1 / node_count
    for _ in range(iterations):
        contribution = F.col("share") * (F.coalesce("inflow", F.lit(0.0)) + base_score)
        by_target = transitions.join(inflow, "node", "left").groupBy(
            F.col("target").alias("node")
        )
        previous_inflow = inflow
        inflow, metrics = materialize_and_measure(
            by_target.agg(F.sum(contribution).alias("inflow")), total=F.sum("inflow")
        )
        release_materialized(previous_inflow)
        base_score = (1 - (metrics["total"] or 0.0)) / node_count
    release_materialized(edges, transitions)
    score = F.coalesce("inflow", F.lit(0.0)) + base_score
    return nodes.join(inflow, "node", "left").select("node", score.alias("score"))

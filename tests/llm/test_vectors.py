"""Tests for vector search and vector deduplication against brute-force references."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pytest

from tests.comparison import assert_rows, rows_of
from tests.llm.samples import (
    reference_connected_components,
    exact_neighbours,
    generate_gaussian_vectors,
    make_invalid_vectors,
    make_vectors_df,
)
from trackterm.llm import embedding_dedup, proximity_graph, queries
from trackterm.llm.binary_codes import (
    CodeIndex,
    cosine_upper_bound,
    hamming_distances,
    encode,
)
from trackterm.llm.clusters import ProductClusters
from trackterm.llm.embedding_dedup import (
    GraphSettings,
    perturb_to_cosine,
    find_near_duplicate_vectors,
)
from trackterm.llm.vectors import normalise_rows, random_isometry
from trackterm.workspace import get_shared_folder


def test_cosine_estimates_are_unbiased_and_within_error_bound():
    points = generate_gaussian_vectors(2000, 48) + 0.5
    query_points = generate_gaussian_vectors(200, 48, 1)
    rotation = random_isometry(48, 256, 0)
    (codes, alignment), (query_codes, query_alignment) = encode(
        points, rotation
    ), encode(query_points, rotation)
    distances = hamming_distances(query_codes, codes)
    pair_alignment = np.outer(query_alignment, alignment)
    assert (
        distances[0]
        == ((query_points[0] @ rotation > 0) != (points @ rotation > 0)).sum(axis=1)
    ).all()
    low, estimates, high = (
        cosine_upper_bound(distances, pair_alignment, 256, z_score)
        for z_score in (-3, 0, 3)
    )
    cosines = normalise_rows(query_points) @ normalise_rows(points).T
    assert (
        codes.nbytes == 2000 * 32
        and abs(((estimates - cosines) / (high - low) * 6).mean()) < 0.05
    )
    assert ((cosines < low) | (cosines > high)).mean() < 0.005


def test_search_across_blocks_handles_varying_norms_duplicates_and_invalid_rows(spark):
    points = (
        generate_gaussian_vectors(900, 24)
        * np.linspace(0.2, 3, 900, dtype=np.float32)[:, None]
    )
    points[600:] = points[599]
    rows = [
        *enumerate(points),
        (0, points[0]),
        (None, points[1]),
        *make_invalid_vectors(1000, 24),
    ]
    vectors = make_vectors_df(spark, rows)
    result_df = CodeIndex(vectors, shelf_rows=250).search(
        vectors.filter("vec_id % 10 = 0 or vec_id > 999"), 7, 4.0
    )
    assert_rows(result_df, exact_neighbours(points, range(0, 900, 10), 7))


@pytest.mark.parametrize("size", [0, 1, 3])
def test_search_returns_all_candidates_when_fewer_than_k(spark, size):
    vectors = make_vectors_df(
        spark, list(enumerate(generate_gaussian_vectors(size, 4)))
    )
    assert_rows(
        CodeIndex(vectors).search(vectors, 20),
        exact_neighbours(generate_gaussian_vectors(size, 4), range(size), 20),
    )


def test_nearest_neighbour_query_has_high_recall(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    points = np.array(
        [row[1] for row in sorted(rows_of(queries.read_embeddings(spark, data_dir)))]
    )
    expected = {
        (query, row)
        for query, _, row, _ in exact_neighbours(points, range(0, len(points), 20), 20)
    }
    actual = {
        (query, row)
        for query, _, row, _ in rows_of(queries.nearest_embeddings(spark, data_dir))
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.99 * len(
        expected
    )


def test_audit_measures_recall_against_exhaustive_search(spark):
    vectors = make_vectors_df(
        spark, list(enumerate(generate_gaussian_vectors(3000, 256)))
    )
    index = CodeIndex(vectors)
    query_df = vectors.filter("vec_id < 40")
    assert (
        index.audit(query_df, 10, confidence=0.0).recall
        < 0.95
        < index.audit(query_df, 10).recall
    )


def test_larger_index_scans_smaller_fraction_at_same_recall(spark):
    scan_fractions = []
    for size in (3_000, 30_000):
        points = generate_gaussian_vectors(size, 24)
        vectors = make_vectors_df(spark, list(enumerate(points)))
        index, query_df = CodeIndex(vectors, shelf_rows=5_000), vectors.filter(
            "vec_id < 500"
        )
        scan_fractions.append(index.audit(query_df, 5).scanned)
    expected = {
        (query, row) for query, _, row, _ in exact_neighbours(points, range(500), 5)
    }
    actual = {(query, row) for query, _, row, _ in rows_of(index.search(query_df, 5))}
    assert len(actual) == len(expected) and len(actual & expected) >= 0.93 * len(
        expected
    )
    assert scan_fractions[1] < 0.75 * scan_fractions[0] and scan_fractions[1] < 0.4


def test_valid_query_returns_results_when_most_queries_have_wrong_dimension(spark):
    points = generate_gaussian_vectors(30, 4)
    query_df = make_vectors_df(spark, [(0, points[0]), (1, [1.0]), (2, [2.0])])
    result_df = CodeIndex(make_vectors_df(spark, list(enumerate(points)))).search(
        query_df, 3, list_recall=1
    )
    assert_rows(result_df, exact_neighbours(points, [0], 3))


def test_robust_prune_drops_candidate_occluded_by_nearer_neighbour():
    angles = np.radians([0, 10, 20, -40])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbours = proximity_graph.robust_prune(
        points, np.array([0]), np.array([[2, 1, 3, 0, 1, -1]]), 3, 1.2
    )
    assert neighbours.tolist() == [[1, 3, -1]]


def test_high_degree_node_retains_all_edges():
    graph = proximity_graph.Graph.undirected(
        np.r_[1:500, 0], np.r_[np.zeros(499, int), 1], 500
    )
    assert graph.neighbours(np.array([0, 1]), np.array([0, 7]))[1].tolist() == [
        *range(1, 500),
        0,
    ]


def test_routing_probes_primary_cluster_of_every_point_within_margin():
    points = normalise_rows(generate_gaussian_vectors(400, 9).astype(float))
    clusters = ProductClusters.fit(points, 100, 0)
    primary_clusters, rows, probes = clusters.route(points, 0.6)
    probed = set(zip(rows, probes))
    close_pairs = np.argwhere(np.linalg.norm(points[:, None] - points, axis=2) <= 0.6)
    assert {
        (row, primary_clusters[neighbour]) for row, neighbour in close_pairs
    } <= probed and len(probed) < 400 * 100
    assert clusters.route(points, 0.0)[2].tolist() == primary_clusters.tolist()


def make_near_duplicate_vectors() -> np.ndarray:
    """Build unrelated vectors, near-threshold pairs, a cluster larger than a shard, exact duplicates, and a chain."""
    base = normalise_rows(generate_gaussian_vectors(1200, 32))
    pairs = base[:200] + np.linspace(0.02, 0.1, 200)[
        :, None
    ] * generate_gaussian_vectors(200, 32, 1)
    cluster = base[300] + 0.03 * generate_gaussian_vectors(500, 32, 2)
    angles = np.radians(np.arange(8) * 20)[:, None]
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    return np.vstack([base, 3 * pairs, cluster, base[[5] * 40], chain]).astype(
        np.float32
    )


@pytest.mark.parametrize("settings", [GraphSettings(), GraphSettings(shard_rows=150)])
def test_links_and_components_approximate_brute_force(spark, settings):
    points = make_near_duplicate_vectors()
    invalid_rows = make_invalid_vectors(len(points), 32)
    vectors = make_vectors_df(
        spark, [*enumerate(points), *invalid_rows, (5, points[5]), (None, points[6])]
    )
    actual = sorted(rows_of(find_near_duplicate_vectors(vectors, settings=settings)))
    assert [row[:4] for row in actual[len(points) :]] == [
        (vec_id, 0, vec_id, True) for vec_id, _ in invalid_rows
    ]

    adjacency = (
        normalise_rows(points.astype(float)) @ normalise_rows(points.astype(float)).T
        >= 0.9
    )
    true_degrees = adjacency.sum(axis=1) - 1
    true_components = reference_connected_components(
        list(range(len(points))), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    _, degrees, components, is_kept, recall, _ = map(
        np.array, zip(*actual[: len(points)])
    )
    assert (
        degrees <= true_degrees
    ).all() and degrees.sum() >= 0.98 * true_degrees.sum()
    assert (
        recall[0] >= 0.95 and (degrees[:200][true_degrees[:200] > 0] > 0).mean() >= 0.95
    )
    assert all(
        true_components[node] == true_components[label] <= label <= node
        for node, label in enumerate(components)
    )
    assert (is_kept == (components == np.arange(len(points)))).all() and len(
        set(components[-8:])
    ) == 1


def test_failed_recall_audit_widens_search_on_same_graph(spark, monkeypatch):
    vectors = make_vectors_df(
        spark, list(enumerate(make_near_duplicate_vectors()[:1400]))
    )
    calls = []
    narrow_settings = GraphSettings(shard_rows=100, overlap=1, margin=0.0)
    links = embedding_dedup._ShardedGraph.links
    assert (
        find_near_duplicate_vectors(vectors, settings=narrow_settings, min_recall=0)
        .first()
        .audited_recall
        < 0.9
    )
    monkeypatch.setattr(
        embedding_dedup._ShardedGraph,
        "links",
        lambda *args: calls.append(args) or links(*args),
    )
    assert (
        min(
            find_near_duplicate_vectors(
                vectors, settings=narrow_settings, min_recall=0.9
            ).first()[-2:]
        )
        >= 0.9
    )
    assert len(calls) > 1 and len({call[0] for call in calls}) == 1


@pytest.mark.parametrize("size", [1_000, 30_000])
def test_near_duplicate_query_finds_rare_pairs_just_above_threshold(
    spark, tmp_path, size
):
    base = normalise_rows(generate_gaussian_vectors(size, 64).astype(float))
    points = np.vstack(
        [
            base,
            perturb_to_cosine(base[:100], 0.902, 7),
            perturb_to_cosine(base[100:200], 0.898, 8),
        ]
    )
    make_vectors_df(spark, list(enumerate(points))).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    existing_tables = set(Path(get_shared_folder(spark)).rglob("stage-*"))
    linked_rows = rows_of(
        queries.near_duplicate_embeddings(spark, str(tmp_path)).filter("n_links > 0")
    )
    assert all(
        n_links == 1 and component == vec_id % size < 100
        for vec_id, n_links, component, *_ in linked_rows
    )
    assert len(linked_rows) >= 0.95 * 200 and linked_rows[0][-1] >= 0.95
    assert (
        len(set(Path(get_shared_folder(spark)).rglob("stage-*")) - existing_tables) == 1
    )


def test_exhaustive_search_matches_brute_force_with_inclusive_threshold(spark):
    # The first two vectors have a cosine similarity of exactly 9 / 10.
    boundary_points = np.pad(
        [[1, 0, 0, 0], [9, 3, 3, 1], [8.999, -3, -3, -1]], [(0, 0), (28, 0)]
    )
    points = np.vstack([boundary_points, make_near_duplicate_vectors()[::3]]).astype(
        np.float32
    )
    adjacency = (
        normalise_rows(points.astype(float)) @ normalise_rows(points.astype(float)).T
        >= 0.9
    )
    true_components = reference_connected_components(
        list(range(len(points))), np.argwhere(np.triu(adjacency, 1)).tolist()
    )
    result_df = find_near_duplicate_vectors(
        make_vectors_df(spark, list(enumerate(points))), min_recall=1
    )
    expected = [
        (n, int(adjacency[n].sum()) - 1, label, label == n, 1.0, 1.0)
        for n, label in true_components.items()
    ]
    assert [row[1] for row in expected[:3]] == [1, 1, 0]
    assert_rows(result_df, expected)


def test_audited_recall_is_null_without_links(spark):
    result_df = find_near_duplicate_vectors(
        make_vectors_df(spark, list(enumerate(np.eye(3))))
    )
    assert {(row[1], row[4], row[5] > 0.95) for row in rows_of(result_df)} == {
        (0, None, True)
    }


def test_empty_or_invalid_input_yields_no_links(spark):
    assert find_near_duplicate_vectors(make_vectors_df(spark, [])).count() == 0
    result_df = find_near_duplicate_vectors(
        make_vectors_df(spark, [(1, None), (2, [0.0])])
    )
    assert_rows(result_df, [(n, 0, n, True, None, None) for n in (1, 2)])

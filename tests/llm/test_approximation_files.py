"""Tests that vector approximation file (VA-file) search returns the same results as brute-force search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparison import assert_rows, rows_of
from tests.llm.samples import (
    exact_neighbours,
    generate_gaussian_vectors,
    table,
    make_invalid_vectors,
    make_vectors_df,
)
from trackterm.llm import approximation_files, queries
from trackterm.llm.approximation_files import ApproximationFile, QuantizationGrid


def make_integer_vectors_df(spark, points):
    return table(
        spark,
        list(enumerate(points)),
        vec_id=pa.int64(),
        embedding=pa.list_(pa.int64()),
    )


@pytest.mark.parametrize("bits", [1, 5, 8])
@pytest.mark.parametrize("is_integral", [False, True])
def test_cell_bounds_contain_all_vectors_including_out_of_sample(bits, is_integral):
    points = (
        generate_gaussian_vectors(500, 13).astype(float)
        * np.geomspace(1, 1e6, 500)[:, None]
    )
    points = np.floor(points) if is_integral else points
    grid = QuantizationGrid.fit(points[:100], bits, is_integral)
    codes = grid.encode(points)
    centres, half_widths = grid.boxes(codes, np.abs(points).max(axis=1))
    assert (
        codes.shape[1] == -(13 * bits // -8)
        and (np.abs(points - centres) <= half_widths).all()
    )


@pytest.mark.parametrize("bits", [1, 5])
def test_float_search_handles_duplicates_near_ties_zeros_and_invalid_rows(
    spark, without_broadcasts, bits
):
    points = (
        generate_gaussian_vectors(900, 12)
        * np.linspace(0.2, 3, 900, dtype=np.float32)[:, None]
    )
    points[500:700], points[700:], points[[10, 11]] = (
        points[499],
        points[498] + 1e-4 * generate_gaussian_vectors(200, 12, 1),
        0,
    )
    invalid_rows = [
        row for row in make_invalid_vectors(1000, 12) if row[1] != [0.0] * 12
    ]
    vectors = make_vectors_df(
        spark, [*enumerate(points), (0, points[0]), (None, points[1]), *invalid_rows]
    )
    actual = ApproximationFile(vectors, bits, 250).search(
        vectors.filter("vec_id % 10 = 0 or vec_id > 999"), 4
    )
    assert_rows(actual, exact_neighbours(points.astype(float), range(0, 900, 10), 4))


def test_integer_search_handles_ties_and_scores_beyond_double_precision(spark):
    points = np.random.default_rng(0).integers(-1, 2, (400, 4))
    points[:40] += 10**9
    vectors = make_integer_vectors_df(spark, [*points.tolist(), [2**40, 0, 0, 0]])
    actual = ApproximationFile(vectors, shelf_rows=150).search(
        vectors.filter("vec_id % 5 = 0"), 3
    )
    assert_rows(actual, exact_neighbours(points, range(0, 400, 5), 3))


@pytest.mark.parametrize("size", [0, 1, 3])
def test_search_returns_all_candidates_when_at_most_k_exist(spark, size):
    points = np.arange(2 * size).reshape(size, 2)
    vectors = make_integer_vectors_df(spark, points.tolist())
    assert_rows(
        ApproximationFile(vectors).search(vectors, 2),
        exact_neighbours(points, range(size), 2),
    )


def test_query_is_exact_and_prunes_most_candidates(spark, data_root, monkeypatch):
    sf_dir = f"{data_root}/sf0.1"
    scored_counts = []
    original_best = approximation_files._best
    monkeypatch.setattr(
        approximation_files,
        "_best",
        lambda rows, k: scored_counts.append(rows.count()) or original_best(rows, k),
    )
    points = np.floor(
        64
        * np.array(
            [row[1] for row in sorted(rows_of(queries.read_embeddings(spark, sf_dir)))]
        )
    )
    expected = exact_neighbours(points.astype(np.int64), range(0, len(points), 20), 20)
    assert_rows(queries.exact_nearest_embeddings(spark, sf_dir), expected)
    assert sum(scored_counts) < 5 * len(expected)

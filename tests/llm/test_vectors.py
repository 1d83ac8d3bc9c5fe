"""Tests for nearest-neighbour search and embedding deduplication, validated against brute force."""

from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pytest

from demoyard.llm import embedding_dedup, queries
from demoyard.llm.embedding_dedup import find_embedding_duplicates, principal_axes
from demoyard.llm.kd_tree import KdTree
from demoyard.llm.neighbours import chi_square_quantile, nearest_neighbours
from demoyard.llm.vectors import as_matrix, partition_into_tiles, get_rows_per_chunk
from tests.llm.support import (
    INVALID_VECTORS,
    VECTOR_FIELDS,
    make_df,
    min_reachable_ids,
    build_valid_matrix,
)
from tests.support import assert_same_rows, read_rows, to_sorted_tuples

EDGE_CASE_ROWS = [
    *enumerate(INVALID_VECTORS, 9000),
    (None, [1.0, 1.0]),
    (9100, [2.0]),
    (9100, [2.0]),
]


def generate_clustered_rows(count, noise_scale, dim=24):
    """Generate clustered vectors with varying norms, a third of which are identical."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(12, dim))[rng.integers(0, 12, count)]
    vectors = (vectors + noise_scale * rng.normal(size=vectors.shape)) * rng.uniform(
        1, 2, (count, 1)
    )
    vectors[::3] = vectors[0]
    return list(enumerate(vectors.tolist(), -50))


def exact_neighbours(rows, query_ids, k):
    ids, matrix = build_valid_matrix(rows)
    neighbours = []
    for query_id, query in zip(ids, matrix):
        if query_id in query_ids:
            scores = (matrix * query).sum(axis=1)
            top_k = [i for i in np.lexsort([ids, -scores]) if ids[i] != query_id][:k]
            neighbours += [
                (query_id, rank, ids[i], scores[i]) for rank, i in enumerate(top_k, 1)
            ]
    return [tuple(np.array(value).item() for value in row) for row in neighbours]


def assert_recall(actual, expected):
    scores = {(row[0], row[2]): row[3] for row in expected}
    hits = [row for row in actual if (row[0], row[2]) in scores]
    assert len(actual) == len(expected) and len(hits) >= 0.93 * len(expected)
    assert [row[3] for row in hits] == pytest.approx(
        [scores[r[0], r[2]] for r in hits], rel=1e-12
    )
    assert sorted(actual) == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))


def exact_components(rows, threshold):
    ids, matrix = build_valid_matrix(rows)
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= threshold) & ~np.eye(
        len(ids), dtype=bool
    )
    roots = min_reachable_ids(ids.tolist(), ids[np.argwhere(adjacency)].tolist())
    degrees = dict(zip(ids.tolist(), adjacency.sum(axis=1).tolist()))
    return [
        (k, degrees.get(k, 0), roots.get(k, k), roots.get(k, k) == k) for k, _ in rows
    ]


def test_chi_square_quantiles_match_reference_values():
    actual = [
        chi_square_quantile(*case)
        for case in [(1, 0.95), (6, 0.5), (12, 0.99), (30, 0.05)]
    ]
    assert actual == pytest.approx([3.8415, 5.3481, 26.2170, 18.4927], abs=1e-3)


@pytest.mark.parametrize("count", [1, 5, 3000])
@pytest.mark.parametrize("reach", [1.005, np.inf])
def test_kd_tree_yields_all_points_within_radius_in_distance_order(count, reach):
    points = np.random.default_rng(0).normal(size=(count, 3)).round(1)
    distances = ((points - 1) ** 2).sum(axis=1)
    batches = list(KdTree(points, 40).nearest_first(np.ones(3), lambda: reach))
    assert sorted(chain(*batches)) == np.flatnonzero(distances <= reach).tolist()
    assert all(
        distances[a].max() <= distances[b].min() + 1e-12 for a, b in pairwise(batches)
    )


def test_tile_size_is_bounded_with_many_duplicate_vectors(spark):
    vectors = make_df(spark, generate_clustered_rows(900, 0.3), VECTOR_FIELDS).select(
        "vec_id", "embedding"
    )
    tiles, _ = partition_into_tiles(
        vectors, 900, lambda batch: as_matrix(batch, 24)[:, :4], tile_rows=60
    )
    sizes = [row["count"] for row in tiles.groupBy("region", "tile").count().collect()]
    assert sum(sizes) == 900 and max(sizes) < 90


def test_tile_size_scales_with_row_count_up_to_limit():
    cases = [(100, 64), (200_000, 64), (10**12, 64), (10**12, 4096)]
    sizes = [get_rows_per_chunk(count, 10, dim) for count, dim in cases]
    assert sizes == [1024, 20_000, 65_536, 8192]


def test_recall_on_sample_data(spark, data_dir):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(data_dir, "embeddings")
    ]
    expected = exact_neighbours(rows, range(0, len(rows), 20), 20)
    assert_recall(
        to_sorted_tuples(queries.embedding_neighbours(spark, data_dir)), expected
    )


def test_recall_across_many_tiles_and_blocks(spark):
    rows = generate_clustered_rows(900, 0.3) + EDGE_CASE_ROWS
    vectors = make_df(spark, rows, VECTOR_FIELDS)
    query_vectors = vectors.where("vec_id % 5 = 0")
    result = nearest_neighbours(vectors, query_vectors, 8, tile_rows=100, block_rows=40)
    assert_recall(
        to_sorted_tuples(result), exact_neighbours(rows, range(-50, 9999, 5), 8)
    )


def test_lower_confidence_stops_search_earlier(spark):
    rows = list(enumerate(np.random.default_rng(0).normal(size=(2000, 32)).tolist()))
    vectors = make_df(spark, rows, VECTOR_FIELDS)
    actual = to_sorted_tuples(
        nearest_neighbours(vectors, vectors.where("vec_id < 50"), 10, confidence=0.3)
    )
    expected = {(row[0], row[2]) for row in exact_neighbours(rows, range(50), 10)}
    assert (
        0.25
        < len(expected & {(row[0], row[2]) for row in actual}) / len(expected)
        < 0.8
    )


def test_returns_all_candidates_when_fewer_than_k_and_breaks_ties_by_lowest_id(spark):
    rows = [
        (3, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [1.0, 0.0]),
        (4, [-1.0, 0.5]),
        *EDGE_CASE_ROWS,
    ]
    vectors = make_df(spark, rows, VECTOR_FIELDS)
    result = nearest_neighbours(vectors, vectors, tile_rows=2)
    assert_same_rows(to_sorted_tuples(result), exact_neighbours(rows, range(9999), 20))


def test_principal_axes_are_sorted_by_descending_eigenvalue(spark):
    vectors = np.random.default_rng(0).normal(size=(500, 3)) * [1, 9, 3]
    axes = principal_axes(
        make_df(spark, list(enumerate(vectors.tolist())), VECTOR_FIELDS), 3
    )
    assert np.abs(axes).argmax(axis=0).tolist() == [1, 2, 0]
    assert axes.T @ axes == pytest.approx(np.eye(3))


@pytest.mark.parametrize("tile_rows", [70, 8192, None])
def test_embedding_duplicates_match_brute_force(spark, tile_rows):
    rows = generate_clustered_rows(1200, 0.45) + EDGE_CASE_ROWS
    expected = exact_components(rows, 0.9)
    assert 20 < len({row[2] for row in expected}) < 700
    result = find_embedding_duplicates(
        make_df(spark, rows, VECTOR_FIELDS), 0.9, tile_rows
    )
    assert_same_rows(to_sorted_tuples(result), expected)


def test_distant_segments_within_tile_are_not_compared(monkeypatch):
    def links_spy(segmented_vectors, left, right, threshold):
        comparison_counts.append(len(left) * len(right))
        return original_links(segmented_vectors, left, right, threshold)

    original_links = embedding_dedup._SegmentedVectors.links
    comparison_counts = []
    count = 20_000
    monkeypatch.setattr(embedding_dedup._SegmentedVectors, "links", links_spy)
    angles = np.random.default_rng(0).permutation(count) * 2 * np.pi / count
    unit_vectors = np.column_stack([np.cos(angles), np.sin(angles)]).tolist()
    common_fields = {"low": 0, "high": 0, "second": False, "copies": 1}
    rows = [
        {"first_id": n, "embedding": vector, **common_fields}
        for n, vector in enumerate(unit_vectors)
    ]
    comparator = embedding_dedup._TileComparator(
        np.eye(2), np.cos(3.5 * 2 * np.pi / count)
    )
    result = comparator.tally(pa.Table.from_pylist(rows))
    assert (
        result["links"].to_pylist() == [6] * count and len(result["root"].unique()) == 1
    )
    assert sum(comparison_counts) < count**2 / 20


def test_transitive_matches_form_one_component_across_distant_tiles(spark):
    angles = np.linspace(0, 5, 200)
    ids = np.random.default_rng(0).permutation(200).tolist()
    rows = list(zip(ids, np.column_stack([np.cos(angles), np.sin(angles)]).tolist()))
    actual = to_sorted_tuples(
        find_embedding_duplicates(
            make_df(spark, rows, VECTOR_FIELDS), 0.999, tile_rows=20
        )
    )
    assert_same_rows(actual, exact_components(rows, 0.999))
    assert {row[2] for row in actual} == {0}


def test_invalid_vectors_have_no_neighbours_or_duplicates(spark):
    vectors = make_df(spark, list(enumerate(INVALID_VECTORS)), VECTOR_FIELDS)
    assert to_sorted_tuples(nearest_neighbours(vectors, vectors)) == []
    assert to_sorted_tuples(find_embedding_duplicates(vectors)) == [
        (n, 0, n, True) for n in range(6)
    ]

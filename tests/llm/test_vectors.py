"""Tests for top-k search and vector deduplication against brute-force pairwise comparison."""

from math import inf, nan

import numpy as np
import pytest

from marketmesh.llm import embedding_dedup, vector_search
from marketmesh.llm.embedding_dedup import CoverForest
from marketmesh.llm.vector_search import BitSlicedIndex
from tests.costs import bytes_shuffled
from tests.llm.corpus import make_vectors_df
from tests.llm.test_arrays import make_clustered_vectors
from tests.llm.test_components import reference_components

DIMENSIONS = 6
INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [nan] * DIMENSIONS),
    (-4, [0.5, -inf]),
    (None, [1.0]),
]
ZERO_VECTORS = [(-5, []), (-6, [0.0, -0.0])]


def pad_vector(vector) -> np.ndarray:
    return np.pad(np.array(vector, float), (0, DIMENSIONS - len(vector)))


@pytest.mark.parametrize(
    "segment_rows, block_queries, k", [(8_192, 1_024, 500), (70, 30, 7)]
)
def test_top_k_matches_brute_force(spark, monkeypatch, segment_rows, block_queries, k):
    monkeypatch.setattr(vector_search, "SEGMENT_ROWS", segment_rows)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", block_queries)
    valid_rows = [
        *enumerate(make_clustered_vectors(8, 300, DIMENSIONS).tolist()),
        *ZERO_VECTORS,
        (600, [1e5, -3.0]),
    ]
    vectors_df = make_vectors_df(
        spark,
        valid_rows + valid_rows[:5] + INVALID_VECTORS,
        "score",
        "rank",
        "number",
        "tile",
    )
    actual = (
        BitSlicedIndex(vectors_df)
        .search(vectors_df.filter("vec_id % 3 = 0"), k)
        .collect()
    )

    quantised = {
        vec_id: np.floor(64 * pad_vector(vector)).astype(int)
        for vec_id, vector in valid_rows
    }
    expected = []
    for query_id in (vec_id for vec_id in quantised if vec_id % 3 == 0):
        ranked = sorted(
            (-quantised[query_id] @ quantised[vec_id], vec_id)
            for vec_id in quantised
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        ]
    assert sorted(actual) == sorted(expected)


def test_search_deduplicates_ids_keeping_minimum_vector(spark):
    duplicate_id_rows = [(1, [1 + i / 1_000, 3.0 - i]) for i in range(3_000)]
    vectors_df = make_vectors_df(
        spark, [*reversed(duplicate_id_rows), (1, None), (2, [1.0, 1.0])]
    )
    actual = BitSlicedIndex(vectors_df, scale=1).search(vectors_df, 5).collect()
    assert sorted(actual) == [(1, 1, 2, 4), (2, 1, 1, 4)]


def test_search_handles_empty_input_and_rejects_score_overflow(spark):
    empty_df = make_vectors_df(spark, [])
    large_values_df = make_vectors_df(spark, [(1, [1e9]), (2, [1e9])])
    assert BitSlicedIndex(empty_df).search(large_values_df, 3).collect() == []
    assert BitSlicedIndex(large_values_df).search(empty_df, 3).collect() == []
    with pytest.raises(Exception, match="may not fit 64 bits"):
        BitSlicedIndex(large_values_df).search(large_values_df, 3).collect()


@pytest.mark.parametrize("tree_points", [4_096, 25])
def test_pairs_and_groups_match_brute_force(
    spark, monkeypatch, tiny_pieces, tree_points
):
    monkeypatch.setattr(embedding_dedup, "TREE_POINTS", tree_points)
    valid_rows = [
        *enumerate(make_clustered_vectors(9, 400, DIMENSIONS).tolist()),
        (500, [2.0]),
        (501, [1e-30, 0.0]),
    ]
    vectors_df = make_vectors_df(
        spark,
        valid_rows + valid_rows[:5] + INVALID_VECTORS + ZERO_VECTORS,
        "cell",
        "copies",
        "kept",
    )
    forest = CoverForest(vectors_df)

    unit_vectors = {
        vec_id: pad_vector(vector) / np.linalg.norm(vector)
        for vec_id, vector in valid_rows
    }
    neighbours = {
        a: [
            b
            for b in unit_vectors
            if a != b and unit_vectors[a] @ unit_vectors[b] >= 0.95
        ]
        for a in unit_vectors
    }
    groups = reference_components(
        unit_vectors, [(a, b) for a in neighbours for b in neighbours[a]]
    )
    expected = {
        (a, len(neighbours[a]), groups[a], a == groups[a]) for a in unit_vectors
    }
    expected |= {
        (vec_id, 0, vec_id, True) for vec_id, _ in INVALID_VECTORS + ZERO_VECTORS
    }
    actual = forest.groups(0.95).collect()
    assert len(actual) == len(expected) and set(actual) == expected

    canonical_ids = dict(forest.copies().collect())
    pairs = {
        (canonical_ids[a], canonical_ids[b])
        for a in neighbours
        for b in neighbours[a]
        if canonical_ids[a] < canonical_ids[b]
    }
    actual = sorted(forest.pairs(0.95).collect())
    assert [row[:2] for row in actual] == sorted(pairs)
    assert all(
        cosine == pytest.approx(unit_vectors[a] @ unit_vectors[b])
        for a, b, cosine in actual
    )


def test_distant_cell_pairs_are_pruned(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TREE_POINTS", 20)
    circle_points = [(i, [np.cos(i / 100), np.sin(i / 100)]) for i in range(628)]
    forest = CoverForest(make_vectors_df(spark, circle_points))
    assert forest._tiles(0.999).count() < forest._tiles(-1).count() / 2


def test_trees_are_not_reshuffled_for_each_tree_pair(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TREE_POINTS", 50)
    points = np.random.default_rng(0).normal(size=(1_000, 64))
    forest = CoverForest(make_vectors_df(spark, list(enumerate(points.tolist()))))
    assert forest._tiles(0.95).count() > 200
    assert bytes_shuffled(spark, forest.pairs(0.95).collect) < points.nbytes


def test_groups_with_empty_input(spark):
    assert CoverForest(make_vectors_df(spark, [])).groups().collect() == []

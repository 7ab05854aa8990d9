"""Test executor-side array routines against plain Python reference implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from marketmesh.llm import arrays, bit_slices
from marketmesh.llm.cover_tree import CoverTree, matching_nodes, normalize_rows
from marketmesh.llm.tasks import text_slices


@given(st.lists(st.integers(0, 2**63 - 1) | st.integers(0, 300)))
def test_varints_round_trip_and_decode_from_offset(values):
    data, offsets = arrays.to_varints(np.array(values, np.int64))
    mid = len(values) // 2
    assert arrays.from_varints(data).tolist() == values
    assert arrays.from_varints(data[offsets[mid] :]).tolist() == values[mid:]


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=30)), st.integers(1, 40))
def test_text_slices_preserve_texts_and_stay_near_target_size(texts, target_size):
    batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    slices = [part["text"].to_pylist() for part in text_slices([batch], target_size)]
    assert sum(slices, []) == texts
    assert all(len("".join(part[:-1])) <= target_size for part in slices)


@settings(deadline=None, max_examples=60)
@given(
    st.integers(0, 999),
    st.integers(1, 1500),
    st.sampled_from([0, 1, 40, 10**8]),
    st.integers(1, 9),
)
def test_bit_sliced_arithmetic_matches_integer_arithmetic(seed, num_rows, max_abs, k):
    rng = np.random.default_rng(seed)
    values, weights = (
        rng.integers(-max_abs, max_abs + 1, (count, 5)) for count in (num_rows, 4)
    )
    scores = weights @ values.T
    bit_width = int(np.abs(scores).max()).bit_length() + 1
    sums = bit_slices.weighted_sums(bit_slices.to_slices(values), weights, bit_width)
    queries, row_ids = bit_slices.top_rows(
        sums, bit_slices.to_bitmaps(np.ones_like(scores)), k
    )
    assert (
        bit_slices.values_at(sums, queries, row_ids) == scores[queries, row_ids]
    ).all()
    for query, query_scores in enumerate(scores):
        assert sorted(row_ids[queries == query]) == sorted(
            np.argsort(-query_scores, kind="stable")[:k]
        )


def make_clustered_vectors(seed: int, count: int, dimensions: int) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centers = rng.normal(size=(6, dimensions))[rng.integers(0, 6, count)]
    noise_scales = rng.choice([0, 1e-9, 1e-3, 0.2, 3], (count, 1))
    return normalize_rows(centers + noise_scales * rng.normal(size=centers.shape))


def test_cover_tree_levels_are_nested_and_radii_halve():
    tree, order = CoverTree.build(make_clustered_vectors(1, 800, 4))
    assert sorted(order) == list(range(800))
    for node in tree.nodes[tree.nodes["radius"] > 1e-5]:
        covered = tree.points[node["start"] :][: node["size"]]
        children = tree.nodes[node["first_child"] :][: node["children"]]
        level_radius = 2.0 ** np.ceil(np.log2(node["radius"]))
        centers = tree.points[children["start"]]
        distances = np.linalg.norm(centers - centers[:, None], axis=2) + 9 * np.eye(
            len(centers)
        )
        assert (
            np.linalg.norm(covered - covered[0], axis=1).max() <= node["radius"] + 1e-7
        )
        assert (
            children["size"].sum() == node["size"]
            and node["start"] in children["start"]
        )
        assert (
            children["radius"].max() - 1e-7
            <= level_radius / 2
            <= distances.min() + 1e-7
        )


@settings(deadline=None, max_examples=25)
@given(
    st.integers(0, 999),
    st.sampled_from([2, 8, 64]),
    st.sampled_from([-0.3, 0.6, 0.95, 0.9999]),
)
def test_dual_tree_traversal_matches_each_similar_pair_once(
    seed, dimensions, min_cosine
):
    points = make_clustered_vectors(seed, 700, dimensions)
    left = CoverTree.build(points[: 1 + seed % 400])[0]
    right = CoverTree.build(points[400:])[0]
    match_counts = np.zeros((len(left.points), len(right.points)), int)
    for a, b in matching_nodes(left, right, min_cosine):
        for rows, columns in zip(
            map(slice, *left.extents(a)), map(slice, *right.extents(b))
        ):
            match_counts[rows, columns] += 1
    assert (match_counts == (left.points @ right.points.T >= min_cosine)).all()


def test_tight_cluster_matches_as_single_node_pair():
    rng = np.random.default_rng(0)
    points = np.vstack(
        [rng.normal(size=(5, 64)), 1 + 0.01 * rng.normal(size=(2000, 64))]
    )
    tree, _ = CoverTree.build(normalize_rows(points))
    assert sum(len(a) for a, _ in matching_nodes(tree, tree, 0.95)) == 6
    cluster_tree, _ = CoverTree.build(normalize_rows(points[5:]))
    assert sum(len(a) for a, _ in matching_nodes(cluster_tree, cluster_tree, 0.95)) == 1

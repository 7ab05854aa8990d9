"""Cover trees over unit vectors (Beygelzimer et al., 2006) and dual-tree traversal.

Distances are Euclidean, which ranks pairs of unit vectors the same way as cosine distance. A tree
is stored as two flat arrays, so it fits in a single table row and whole levels can be compared
with matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil, log2

import numpy as np

from marketmesh.llm.arrays import positions_within, run_lengths, run_starts

# A node covers ``size`` points from offset ``start``. The first is its centre, and ``radius`` is
# the distance to the farthest. Children are stored contiguously. A leaf's only child is itself.
NODE = np.dtype(
    [
        ("start", "i4"),
        ("size", "i4"),
        ("radius", "f8"),
        ("first_child", "i4"),
        ("children", "i4"),
    ]
)

NodePairs = tuple[np.ndarray, np.ndarray]

# Safety margin for distance bounds, well above the floating-point error of a distance.
SLACK = 1e-6

# Rounding tolerance: the cosine of parallel vectors can evaluate to slightly less than 1.
_ROUNDING = 2e-15

_BLOCK_SIDE = 256
_GATHERED_PAIRS = 8_192


def cosine_to_distance(cosine: np.ndarray | float) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, avoiding overflow and underflow."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class CoverTree:
    points: np.ndarray
    nodes: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> tuple[CoverTree, np.ndarray]:
        """Build a tree from one or more points and return it with each point's input row index.

        The children of a node with radius at most 2r cover it within r and are more than r apart.
        One child shares the parent's centre. Levels where a node does not split are omitted.
        """
        order = np.arange(len(points))
        extents = [
            (0, len(points), cosine_to_distance(points[1:] @ points[0]).max(initial=0))
        ]
        nodes = []
        while len(nodes) < len(extents):
            start, size, radius = extent = extents[len(nodes)]
            if size == 1:
                nodes.append((*extent, len(nodes), 1))
                continue
            members = order[start : start + size]
            centres, radii = _select_centres(points[members], radius)
            by_centre = np.argsort(centres, kind="stable")
            members[:] = members[by_centre]
            is_centre = run_starts(centres[by_centre])
            nodes.append((*extent, len(extents), is_centre.sum()))
            starts = start + np.flatnonzero(is_centre)
            extents.extend(
                zip(starts, run_lengths(is_centre), radii[by_centre][is_centre])
            )
        return cls(points[order], np.array(nodes, NODE)), order

    def centres(self, nodes: np.ndarray) -> np.ndarray:
        return self.points[self.nodes["start"][nodes]]

    def extents(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start (inclusive) and end (exclusive) point offsets of each node."""
        starts = self.nodes["start"][nodes].astype(np.int64)
        return starts, starts + self.nodes["size"][nodes]


def matching_nodes(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> Iterator[NodePairs]:
    """Yield batches of node pairs whose point pairs all have a cosine of at least ``min_cosine``.

    Each matching point pair belongs to exactly one node pair. A node pair is pruned when the
    distance between its centres minus the covering radii exceeds the threshold, and accepted in
    full when that distance plus the radii is within it. Tight clusters are thus never enumerated.
    """
    max_dist = cosine_to_distance(min_cosine)
    root = np.zeros(1, np.int64)
    # Traverse depth-first to keep only one batch per level in memory.
    stack = [iter([(root, root, left.points[:1] @ right.points[0])])]
    while stack:
        if (batch := next(stack[-1], None)) is None:
            stack.pop()
            continue
        a, b, cosines = batch
        dist = cosine_to_distance(cosines)
        radii = left.nodes["radius"][a] + right.nodes["radius"][b]
        is_near = dist - radii <= max_dist + SLACK
        a = a[is_near]
        b = b[is_near]
        cosines = cosines[is_near]
        upper = (dist + radii)[is_near]
        are_leaves = (left.nodes["size"][a] == 1) & (right.nodes["size"][b] == 1)
        is_match = np.where(
            are_leaves, cosines >= min_cosine - _ROUNDING, upper < max_dist - SLACK
        )
        if is_match.any():
            yield a[is_match], b[is_match]
        if (should_expand := ~is_match & ~are_leaves).any():
            stack.append(
                _child_pairs(left, right, a[should_expand], b[should_expand], max_dist)
            )


def range_products(
    left_starts: np.ndarray,
    left_sizes: np.ndarray,
    right_starts: np.ndarray,
    right_sizes: np.ndarray,
) -> Iterator[NodePairs]:
    """Yield, in batches, the Cartesian product of each pair of ``(start, size)`` index ranges."""
    rows = np.repeat(np.arange(len(left_starts)), left_sizes)
    left_idx = left_starts[rows] + positions_within(left_sizes)
    widths = right_sizes[rows]
    chunk_starts = np.flatnonzero(run_starts(np.cumsum(widths) // _GATHERED_PAIRS))
    for chunk in map(slice, chunk_starts, [*chunk_starts[1:], None]):
        right_idx = np.repeat(
            right_starts[rows[chunk]], widths[chunk]
        ) + positions_within(widths[chunk])
        yield np.repeat(left_idx[chunk], widths[chunk]), right_idx


def _select_centres(points: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """Greedily select the next level's centres and return each point's centre and its radius."""
    centres = np.arange(len(points))
    radii = np.zeros(len(points))
    if radius <= SLACK:
        return centres, radii
    min_cosine = 1 - (2.0 ** (ceil(log2(radius)) - 1)) ** 2 / 2
    is_unassigned = np.ones(len(points), bool)
    while len(unassigned := np.flatnonzero(is_unassigned)):
        candidates = unassigned[:_BLOCK_SIDE]
        for centre, cosines in zip(
            candidates, points[candidates] @ points[unassigned].T
        ):
            if is_unassigned[centre]:
                is_unassigned[centre] = False
                near = np.flatnonzero(cosines >= min_cosine)
                if len(near := near[is_unassigned[unassigned[near]]]):
                    is_unassigned[unassigned[near]], centres[unassigned[near]] = (
                        False,
                        centre,
                    )
                    radii[centre] = cosine_to_distance(cosines[near].min())
    return centres, radii[centres]


def _child_pairs(
    left: CoverTree, right: CoverTree, a: np.ndarray, b: np.ndarray, max_dist: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Expand node pairs into batches of child pairs, with the cosines between their centres."""
    a, b = left.nodes[a], right.nodes[b]
    is_wide = a["children"].astype(np.int64) * b["children"] >= _BLOCK_SIDE
    for left_node, right_node in zip(a[is_wide], b[is_wide]):
        column_blocks = list(_child_blocks(right, right_node))
        for rows, row_centres, row_radius in _child_blocks(left, left_node):
            for columns, column_centres, column_radius in column_blocks:
                cosines = (row_centres @ column_centres.T).ravel()
                limit = max_dist + row_radius + column_radius + SLACK
                if len(near := np.flatnonzero(cosines >= 1 - limit**2 / 2)):
                    yield rows[near // len(columns)], columns[
                        near % len(columns)
                    ], cosines[near]
    a, b = a[~is_wide], b[~is_wide]
    narrow_pairs = range_products(
        a["first_child"], a["children"], b["first_child"], b["children"]
    )
    for rows, columns in narrow_pairs:
        yield rows, columns, np.einsum(
            "ij,ij->i", left.centres(rows), right.centres(columns)
        )


def _child_blocks(
    tree: CoverTree, node: np.void
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Yield ``(indices, centres, max radius)`` for blocks of children with similar radii."""
    children = node["first_child"] + np.arange(node["children"])
    radii = tree.nodes["radius"]
    children = children[np.argsort(radii[children])]
    for group in (children[radii[children] == 0], children[radii[children] > 0]):
        for start in range(0, len(group), _BLOCK_SIDE):
            block = group[start : start + _BLOCK_SIDE]
            yield block, tree.centres(block), radii[block[-1]]

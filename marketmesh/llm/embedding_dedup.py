"""Exact near-duplicate detection by cosine similarity, using dual traversal of cover trees.

Identical vectors are counted and indexed once. Each is assigned to the cell of its nearest pivot,
and each cell is split into trees of bounded size, which spreads dense regions across many tasks.
Two cells are compared only if their covering radii allow a match, and trees are pruned the same way
at every level. The pivots are a sample of at most ``MAX_CELLS`` vectors and never affect results.

Pruning depends on structure in the data. For uniformly distributed high-dimensional vectors, every
pair of trees is compared, so the work is quadratic in the row count, though it runs as matrix
multiplications. The on-disk index still grows linearly.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    coalesce,
    col,
    count,
    exists,
    expr,
    isnotnull,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from marketmesh.llm import cover_tree
from marketmesh.llm.arrays import lengths_to_offsets, padded_matrix
from marketmesh.llm.columns import ids_and_vectors
from marketmesh.llm.components import merge_roots, with_component_ids
from marketmesh.llm.cover_tree import (
    CoverTree,
    cosine_to_distance,
    matching_nodes,
    normalize_rows,
)
from marketmesh.llm.tasks import Batches, map_batches, packed_rows, save_packed_rows
from marketmesh.operators.skew import salted_join
from marketmesh.storage.scratch import MaterializedResult, save

TREE_POINTS = 4_096
MAX_CELLS = 1_024


class CoverForest:
    """A vector index materialized in scratch storage, reusable across similarity thresholds.

    Cosines are computed in double precision. A vector has no matches if it or its id is null, if
    it is empty or all zeros, or if any component is null or non-finite. Shorter vectors are
    zero-padded. Duplicate rows count once. Empty input produces empty output.
    """

    def __init__(self, vectors: DataFrame):
        is_nonzero = exists("embedding", lambda component: component != 0)
        valid = when(is_nonzero & isnotnull("vec_id"), col("embedding"))
        self._rows = save(
            ids_and_vectors(vectors).withColumn("embedding", valid).distinct()
        ).rows
        counts = (
            self._rows.dropna()
            .groupBy("embedding")
            .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        )
        distinct = save(counts, width=coalesce(F.max(size("embedding")), lit(1)))
        self._distinct = distinct.rows
        self._width = distinct.measures["width"]
        self._pivots = self._sample_pivots(distinct)

        schema = (
            "embedding array<double>, first_id long, copies long, cell long, gap double"
        )
        assigned = save(
            map_batches(distinct.rows, _assign_cells, schema, pivots=self._pivots)
        )
        n_trees = F.ceil(count("*") / TREE_POINTS).alias("trees")
        self._cells = (
            assigned.rows.groupBy("cell")
            .agg(n_trees, F.max("gap").alias("radius"))
            .toArrow()
        )
        self._trees = save_packed_rows(self._grow_trees(assigned.rows)).rows
        assigned.discard()

    def groups(self, min_cosine: float = 0.95) -> DataFrame:
        """Return ``(vec_id, n_links, component_id, kept)`` for every vector.

        ``n_links`` counts the other vectors at ``min_cosine`` or above. ``component_id`` is the
        minimum id in the connected component, and the vector with that id is flagged as ``kept``.
        """
        schema = "src long, dst long, reached long"
        tiles = self._tiles(min_cosine)
        edges = save_packed_rows(
            map_batches(tiles, _summarise, schema, min_cosine=min_cosine)
        )
        match_counts = edges.rows.groupBy(col("src").alias("first_id")).agg(
            F.sum("reached").alias("reached")
        )
        components = with_component_ids(
            self._distinct.drop("embedding"), "first_id", edges
        )
        link_stats = components.join(match_counts, "first_id", "left").select(
            "first_id",
            "component_id",
            expr("coalesce(reached, 0) + copies - 1 AS n_links"),
        )
        lookup = self._distinct.join(link_stats, "first_id")
        valid_df = salted_join(self._rows.dropna(), lookup, ["embedding"])
        invalid_df = self._rows.filter("embedding IS NULL").select(
            "vec_id", lit(0), "vec_id"
        )
        result = valid_df.select("vec_id", "n_links", "component_id").union(invalid_df)
        return result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))

    def pairs(self, min_cosine: float = 0.95) -> DataFrame:
        """Return ``(left_id, right_id, cosine)`` for matching distinct vectors, smaller id first.

        Identical vectors are represented by their minimum id; see ``copies`` for the mapping.
        """
        schema = "left_id long, right_id long, cosine double"
        return map_batches(
            self._tiles(min_cosine), _list_pairs, schema, min_cosine=min_cosine
        )

    def copies(self) -> DataFrame:
        """Map each valid vector's ``vec_id`` to ``first_id``, the minimum id with its embedding."""
        joined = salted_join(self._rows.dropna(), self._distinct, ["embedding"])
        return joined.select("vec_id", "first_id")

    def _sample_pivots(self, distinct: MaterializedResult) -> np.ndarray:
        n_cells = min(MAX_CELLS, ceil(distinct.count / (2 * TREE_POINTS)))
        sample = (
            distinct.rows.orderBy(xxhash64("first_id"))
            .limit(n_cells)
            .select("embedding")
        )
        return normalize_rows(
            padded_matrix(sample.toArrow()[0].combine_chunks(), self._width)
        )

    def _grow_trees(self, assigned: DataFrame) -> DataFrame:
        width = self._width

        def build_tree(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by([("gap", "ascending"), ("first_id", "ascending")])
            points = normalize_rows(
                padded_matrix(rows["embedding"].combine_chunks(), width)
            )
            tree, order = CoverTree.build(points)
            row = {
                "tree": rows["tree"][:1],
                "ids": [rows["first_id"].to_numpy()[order].tobytes()],
                "copies": [rows["copies"].to_numpy()[order].tobytes()],
                "points": [tree.points.tobytes()],
                "nodes": [tree.nodes.tobytes()],
            }
            return pa.table(row)

        cells = broadcast(assigned.sparkSession.createDataFrame(self._cells))
        tree_id = pmod(xxhash64("first_id"), "trees") * MAX_CELLS + col("cell")
        bucketed = assigned.join(cells, "cell").select(
            *assigned.columns, tree_id.alias("tree")
        )
        schema = "tree long, ids binary, copies binary, points binary, nodes binary"
        return bucketed.groupBy("tree").applyInArrow(build_tree, schema)

    def _tiles(self, min_cosine: float) -> DataFrame:
        """Return one row (tile) per pair of ``left`` and ``right`` trees that may contain a match.

        Each task reads two splits of the materialized trees and joins them on the fly. Tiles are
        never shuffled or persisted, so each tree is stored once however many pairs include it.
        """
        if not -1 <= min_cosine <= 1:
            raise ValueError("min_cosine must lie between -1 and 1")
        cells, n_trees, radii = (column.to_numpy() for column in self._cells.columns)
        min_dist = (
            cosine_to_distance(self._pivots[cells] @ self._pivots[cells].T)
            - radii
            - radii[:, None]
        )
        may_match = min_dist <= cosine_to_distance(min_cosine) + cover_tree.SLACK
        candidate_cells = pa.array(
            [cells[row] for row in may_match], pa.list_(pa.int64())
        )
        spark = self._trees.sparkSession
        neighbours = spark.createDataFrame(
            pa.table({"cell": cells, "near": candidate_cells})
        )

        left, right = (
            self._trees.select(struct("*").alias(side)) for side in ("left", "right")
        )
        left_tree = col("left.tree")
        right_tree = col("right.tree")
        left = left.join(broadcast(neighbours), left_tree % MAX_CELLS == col("cell"))
        condition = (left_tree <= right_tree) & array_contains(
            "near", right_tree % MAX_CELLS
        )
        return left.join(right.hint("shuffle_replicate_nl"), condition).select(
            "left", "right"
        )


@dataclass(frozen=True)
class _Side:
    """One tree of a tile, with the minimum id and occurrence count of each point."""

    tree: CoverTree
    ids: np.ndarray
    copies: np.ndarray

    @classmethod
    def of(cls, row: dict[str, Any]) -> "_Side":
        ids = np.frombuffer(row["ids"], np.int64)
        copies = np.frombuffer(row["copies"], np.int64)
        points = np.frombuffer(row["points"]).reshape(len(ids), -1)
        return cls(
            CoverTree(points, np.frombuffer(row["nodes"], cover_tree.NODE)), ids, copies
        )


def _iter_tile_sides(batches: Batches) -> Iterator[tuple[_Side, _Side]]:
    for tile in packed_rows(batches):
        left = _Side.of(tile["left"])
        is_self_join = tile["left"]["tree"] == tile["right"]["tree"]
        yield left, left if is_self_join else _Side.of(tile["right"])


def _assign_cells(batches: Batches, pivots: np.ndarray) -> Batches:
    for batch in batches:
        cosines = (
            normalize_rows(padded_matrix(batch["embedding"], pivots.shape[1]))
            @ pivots.T
        )
        batch = batch.append_column("cell", pa.array(cosines.argmax(axis=1)))
        yield batch.append_column(
            "gap", pa.array(cosine_to_distance(cosines.max(axis=1)))
        )


def _summarise(batches: Batches, min_cosine: float) -> Batches:
    """Emit one row per matched point in each tile, with its local match count and component root.

    Nodes are contiguous point ranges, so each matching node pair costs the same regardless of size.
    """
    for left, right in _iter_tile_sides(batches):
        sides = [left] if left is right else [left, right]
        ids, copies = np.hstack([np.stack([side.ids, side.copies]) for side in sides])
        right_offset = len(ids) - len(right.ids)
        copy_offsets = lengths_to_offsets(copies)
        roots = np.arange(len(ids))
        count_deltas, merge_deltas = np.zeros((2, len(ids) + 1), np.int64)
        for a, b in matching_nodes(left.tree, right.tree, min_cosine):
            lhs = np.stack(left.tree.extents(a))
            rhs = right_offset + np.stack(right.tree.extents(b))
            roots = merge_roots(roots, lhs[0], rhs[0])
            # A self-join already yields every pair in both directions.
            for (start, stop), match_ranges in [(lhs, rhs), (rhs, lhs)][: len(sides)]:
                n_matches = (
                    copy_offsets[match_ranges[1]] - copy_offsets[match_ranges[0]]
                )
                np.add.at(count_deltas, start, n_matches)
                np.add.at(count_deltas, stop, -n_matches)
                np.add.at(merge_deltas, start, 1)
                np.add.at(merge_deltas, stop - 1, -1)
        merge_with_next = np.flatnonzero(np.cumsum(merge_deltas))
        roots = merge_roots(roots, merge_with_next, merge_with_next + 1)
        match_counts = np.cumsum(count_deltas[:-1]) - copies * (left is right)
        edges = pa.record_batch(
            {"src": ids, "dst": ids[roots], "reached": match_counts}
        )
        yield edges.filter(match_counts > 0)


def _list_pairs(batches: Batches, min_cosine: float) -> Batches:
    for left, right in _iter_tile_sides(batches):
        for a, b in matching_nodes(left.tree, right.tree, min_cosine):
            a, b = left.tree.nodes[a], right.tree.nodes[b]
            for i, j in cover_tree.range_products(
                a["start"], a["size"], b["start"], b["size"]
            ):
                columns = {
                    "left_id": np.minimum(left.ids[i], right.ids[j]),
                    "right_id": np.maximum(left.ids[i], right.ids[j]),
                    "cosine": np.einsum(
                        "ij,ij->i", left.tree.points[i], right.tree.points[j]
                    ),
                }
                yield pa.record_batch(columns).filter((i < j) | (left is not right))

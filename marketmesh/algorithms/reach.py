"""Estimate each vertex's k-hop reach by exchanging HyperLogLog sketches between graph blocks.

Most sketches get nearly all their register values from a nearby hub. The sketches of a bounded
number of hubs are therefore broadcast, and each vertex's sketch is delta-encoded: it stores the
index of a broadcast sketch that it contains, its *base*, plus the registers that exceed that base.
Neighbours send only the registers that exceed the receiver's base, which is lossless.

The blocks must hold every edge in both directions. A vertex then has a link to each neighbour,
except that a hub's links may be stored with the neighbour, where they are marked ``inward``.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, xxhash64

from marketmesh.algorithms import registers
from marketmesh.algorithms.blocks import (
    Arrays,
    Block,
    BlockedGraph,
    ArrayMessage,
    collect,
    split_by_block,
    filter_by_name,
)
from marketmesh.algorithms.registers import VALUE_SHIFT, WEIGHTS

# Batch sizes within a task: registers unpacked per sketch, and approximate links per chunk.
_SLICE = 64
_STRETCH_LINKS = 16_000

_COUPON = 2**32 - 1


def estimate_reach(
    blocks: BlockedGraph,
    vertices: DataFrame,
    hubs: np.ndarray,
    max_hops: int,
    precision: int,
) -> DataFrame:
    """Return ``vertex`` with one reach column per hop: ``reach_1``, ``reach_2``, ...

    ``hubs`` must be sorted in ascending order and include the hubs of ``blocks``.
    """
    coupon = registers.hll_coupon(xxhash64("id"), precision).alias("coupon")
    coupons = blocks.load(vertices.groupBy("vertex").agg(coupon), _read_coupons)
    width = min(_SLICE, 2**precision)
    bases = np.zeros((2**precision // width, 1, width), np.uint8)
    states = []
    for hops in range(max_hops + 1):
        broadcast_bases = vertices.sparkSession.sparkContext.broadcast(bases)
        step = _HopStep(hops, hops == max_hops, precision, hubs, broadcast_bases)
        messages = (
            step.after(blocks, states[-1].rows)
            if states
            else blocks.relay(coupons, step.begin)
        )
        states.append(blocks.keep(messages))
        broadcast_bases.destroy()
        if len(hubs) and hops < max_hops:
            hub_arrays = collect(
                filter_by_name(states[-1].rows, "hubs", "hub sketches")
            )
            sketches = hub_arrays["hub sketches"].view(np.uint8)[
                ..., np.argsort(hub_arrays["hubs"])
            ]
            bases = np.concatenate([bases, sketches.transpose(0, 2, 1)], axis=1).copy(
                order="C"
            )

    members = filter_by_name(states[0].rows, "coupons")
    for hops, state in enumerate(states[1:], 1):
        sparse_inputs = members.union(filter_by_name(state.rows, "small", "far small"))
        members = blocks.relay(sparse_inputs, partial(_send_sparse_members, hops, hubs))
    hop_stats = (
        filter_by_name(state.rows, "filled", "weight", "neighbours")
        for state in states[1:]
    )
    schema_fields = (
        f"exact_{n} long, summary_{n} binary" for n in range(2, max_hops + 1)
    )
    rows = blocks.unload(
        reduce(lambda acc, df: acc.union(df), hop_stats, members),
        partial(_build_reach_columns, max_hops, precision),
        ", ".join(["reach_1 long", *schema_fields]),
    )
    for n in range(2, max_hops + 1):
        reach = coalesce(
            f"exact_{n}", registers.estimate_cardinality(f"summary_{n}", precision)
        )
        rows = rows.withColumn(f"reach_{n}", greatest(reach, f"reach_{n - 1}"))
        rows = rows.drop(f"exact_{n}", f"summary_{n}")
    result = blocks.keep(rows)
    for state in states:
        state.discard()
    return result.rows


@dataclass(frozen=True)
class _HopStep:
    """One iteration that builds each vertex's sketch of the vertices within ``hops`` hops.

    For each register slice, ``bases`` holds an empty sketch followed by the hub sketches from each
    earlier hop.
    """

    hops: int
    is_last: bool
    precision: int
    hubs: np.ndarray
    bases: Broadcast

    def begin(self, number: int, block: Block, inbox: Arrays) -> Iterator[ArrayMessage]:
        coupons, (slice_count, _, width) = inbox["coupons"], self.bases.value.shape
        slice_ids, offsets = np.divmod(coupons % 2**self.precision, width)

        def iter_sketch_slices() -> Iterator[np.ndarray]:
            for index in range(slice_count):
                rows = np.zeros((len(coupons), width), np.uint8)
                row_indices = np.flatnonzero(slice_ids == index)
                rows[row_indices, offsets[row_indices]] = (
                    coupons[row_indices] >> VALUE_SHIFT
                )
                yield rows

        yield number, "coupons", coupons
        yield from self._store(
            number, block, np.zeros_like(coupons), iter_sketch_slices()
        )

    def after(self, blocks: BlockedGraph, state: DataFrame) -> DataFrame:
        bases = filter_by_name(state, "base", "far base")
        next_bases = blocks.relay(bases, self._choose)
        deltas = blocks.relay(
            next_bases.union(filter_by_name(state, "base", "own")), self._send
        )
        return blocks.relay(deltas.union(bases), self._receive)

    def _choose(
        self, number: int, block: Block, inbox: Arrays
    ) -> Iterator[ArrayMessage]:
        """Choose each vertex's next base from its own and its neighbours', by largest register sum."""
        order = np.argsort(self.bases.value.sum(axis=(0, 2)), kind="stable")
        ranks = np.argsort(order)
        best_ranks = ranks[inbox["base"]]
        np.maximum.at(best_ranks, block.near, ranks[inbox["far base"]][block.far])
        yield number, "next base", order[best_ranks]
        yield from split_by_block(
            "far next base", order[best_ranks][block.shared], block.shared_cuts
        )

    def _send(self, number: int, block: Block, inbox: Arrays) -> Iterator[ArrayMessage]:
        base_ids = inbox["next base"]
        vertex_indices = np.arange(len(block.vertices))
        yield number, "next base", base_ids
        # Inward links are stored with the neighbour, so its base must be sent to the hub explicitly.
        inward_bases = (block.far << 32 | inbox["base"][block.near])[block.inward > 0]
        yield from _split_coupons_by_block(
            "behind", _distinct(inward_bases), block.far_cuts
        )

        chunk_bounds = np.union1d(block.far_cuts, block.far[::_STRETCH_LINKS])
        target_blocks = (
            np.searchsorted(block.far_cuts, chunk_bounds, side="right") - 1
        ).tolist()
        link_chunks = [
            slice(*bounds)
            for bounds in pairwise(np.searchsorted(block.far, chunk_bounds))
        ]
        for index, bases in enumerate(self.bases.value):
            sketches = registers.PackedSketches(inbox.pop(f"own {index}"), bases)
            yield number, f"own {index}", sketches.news(
                vertex_indices, vertex_indices, base_ids
            )
            deltas = defaultdict(list, {number: [np.empty(0, "S1")]})
            for target, (start, stop), links in zip(
                target_blocks, pairwise(chunk_bounds), link_chunks
            ):
                receiver_base_ids = inbox["far next base"][start:stop]
                deltas[target].append(
                    sketches.news(
                        block.near[links], block.far[links] - start, receiver_base_ids
                    )
                )
            yield from (
                (target, f"news {index}", np.concatenate(frames))
                for target, frames in deltas.items()
            )

    def _receive(
        self, number: int, block: Block, inbox: Arrays
    ) -> Iterator[ArrayMessage]:
        base_ids = inbox["next base"]
        vertex_indices = np.arange(len(block.vertices))
        targets = np.concatenate(
            [
                vertex_indices,
                block.near,
                np.repeat(block.shared, inbox["behind counts"]),
            ]
        )
        old_base_ids = np.concatenate(
            [inbox["base"], inbox["far base"][block.far], inbox["behind"]]
        )
        targets, old_base_ids = np.divmod(
            _distinct(
                (targets << 32 | old_base_ids)[
                    (old_base_ids > 0) & (old_base_ids != base_ids[targets])
                ]
            ),
            2**32,
        )
        merge_groups, targets = registers.make_group_merger(targets), _distinct(targets)

        def iter_sketch_slices() -> Iterator[np.ndarray]:
            for index, bases in enumerate(self.bases.value):
                rows = bases.take(base_ids, axis=0)
                rows[targets] = np.maximum(
                    rows[targets], merge_groups(bases.take(old_base_ids, axis=0))
                )
                registers.merge_packed_registers(
                    rows, vertex_indices, inbox.pop(f"own {index}")
                )
                registers.merge_packed_registers(
                    rows, block.shared, inbox.pop(f"news {index}")
                )
                yield rows

        yield from self._store(number, block, base_ids, iter_sketch_slices())
        if self.hops == 1:
            inward_hubs = block.far[(block.inward > 0) & ~block.is_loop]
            counts = np.bincount(inward_hubs, minlength=block.far_cuts[-1])
            yield from split_by_block("neighbours", counts, block.far_cuts)

    def _store(
        self,
        number: int,
        block: Block,
        base_ids: np.ndarray,
        sketch_slices: Iterator[np.ndarray],
    ) -> Iterator[ArrayMessage]:
        """Emit sketch statistics and, unless this is the last hop, the sketches themselves."""
        is_hub = np.isin(block.vertices, self.hubs)
        vertex_count = len(base_ids)
        nonzero_counts = np.zeros_like(base_ids)
        weights = np.zeros(vertex_count)
        hub_slices = []
        for index, (rows, bases) in enumerate(zip(sketch_slices, self.bases.value)):
            base_values = bases.take(base_ids, axis=0)
            flat_indices = np.flatnonzero(rows > base_values)
            row_indices = flat_indices // rows.shape[1]
            values = rows.take(flat_indices)
            base_values = base_values.take(flat_indices)
            nonzero_counts += np.count_nonzero(bases, axis=1)[base_ids]
            nonzero_counts += np.bincount(
                row_indices[base_values == 0], minlength=vertex_count
            )
            if self.hops > 1:
                weights += WEIGHTS[bases].sum(axis=1)[base_ids]
                weights += np.bincount(
                    row_indices, WEIGHTS[values] - WEIGHTS[base_values], vertex_count
                )
            if not self.is_last:
                hub_slices.append(rows[is_hub].T)
                is_non_hub = ~is_hub[row_indices]
                yield number, f"own {index}", registers.pack_registers(
                    vertex_count, flat_indices[is_non_hub], values[is_non_hub]
                )
        yield number, f"filled {self.hops}", nonzero_counts
        yield number, f"weight {self.hops}", weights
        # Up to this size Spark's sketches are sparse: they store each coupon and count them exactly.
        is_sparse = nonzero_counts <= max(7, 3 * 2**self.precision // 32)
        yield number, "small", is_sparse
        yield from split_by_block(
            "far small", is_sparse[block.shared], block.shared_cuts
        )
        if not self.is_last:
            hub_indices = np.searchsorted(self.hubs, block.vertices[is_hub])
            base_ids[is_hub] = self.bases.value.shape[1] + hub_indices
            yield number, "hubs", hub_indices
            yield number, "hub sketches", np.stack(hub_slices).view("S1")
            yield number, "base", base_ids
            yield from split_by_block(
                "far base", base_ids[block.shared], block.shared_cuts
            )


def _read_coupons(rows: pa.Table) -> Arrays:
    return {"coupons": np.frombuffer(b"".join(rows["coupon"].to_pylist()), "<u4")}


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.diff(values, prepend=-1) > 0]


def _propagate_coupons(
    members: np.ndarray, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Copy each source's coupons to its target and deduplicate them.

    ``members`` and the result are sorted arrays of ``vertex_index << 32 | coupon``.
    """
    starts = np.searchsorted(members, sources << 32)
    counts = np.searchsorted(members, sources + 1 << 32) - starts
    gather_indices = np.arange(counts.sum()) + np.repeat(
        starts + counts - np.cumsum(counts), counts
    )
    return _distinct(
        np.repeat(targets, counts) << 32 | members[gather_indices] & _COUPON
    )


def _split_coupons_by_block(
    name: str, members: np.ndarray, bounds: np.ndarray
) -> Iterator[ArrayMessage]:
    yield from split_by_block(
        f"{name} counts", np.bincount(members >> 32, minlength=bounds[-1]), bounds
    )
    yield from split_by_block(
        name, members & _COUPON, np.searchsorted(members, bounds << 32)
    )


def _sparse_members(block: Block, inbox: Arrays) -> np.ndarray:
    """Return the coupons reached so far by each vertex whose sketch is still sparse."""
    vertex_indices = np.arange(len(block.vertices))
    if "coupons" in inbox:
        return vertex_indices << 32 | inbox["coupons"]
    indices_by_message = {
        "kept": vertex_indices,
        "sent": block.shared,
        "lent": np.arange(block.far_cuts[-1]),
    }
    own_members, neighbour_members, hub_members = (
        np.repeat(indices, inbox[f"{name} counts"]) << 32 | inbox.pop(name)
        for name, indices in indices_by_message.items()
    )
    is_sparse_inward = (block.inward > 0) & inbox["was small"][block.near]
    inward_members = _propagate_coupons(
        hub_members, block.far[is_sparse_inward], block.near[is_sparse_inward]
    )
    return _distinct(np.concatenate([own_members, neighbour_members, inward_members]))


def _send_sparse_members(
    hops: int, hubs: np.ndarray, number: int, block: Block, inbox: Arrays
) -> Iterator[ArrayMessage]:
    """Propagate coupons to the vertices whose sketches are still sparse at this hop.

    No coupons are missed: a sparse sketch only merges sketches that were sparse at the previous hop.
    """
    members = _sparse_members(block, inbox)
    is_sparse = inbox["small"]
    vertex_count = len(block.vertices)
    counts = np.bincount(members >> 32, minlength=vertex_count)
    yield from (
        (number, name, inbox[name]) for name in inbox if name.startswith("exact")
    )
    yield number, f"exact {hops - 1}", counts
    yield number, "was small", is_sparse
    yield number, "kept counts", counts * is_sparse
    yield number, "kept", members[is_sparse[members >> 32]] & _COUPON
    has_sparse_target = inbox["far small"][block.far]
    yield from _split_coupons_by_block(
        "sent",
        _propagate_coupons(
            members, block.near[has_sparse_target], block.far[has_sparse_target]
        ),
        block.far_cuts,
    )
    hub_indices = np.flatnonzero(np.isin(block.vertices, hubs)[block.shared])
    yield from _split_coupons_by_block(
        "lent",
        _propagate_coupons(members, block.shared[hub_indices], hub_indices),
        block.shared_cuts,
    )


def _build_reach_columns(
    max_hops: int, precision: int, block: Block, inbox: Arrays
) -> dict:
    vertex_count = len(block.vertices)
    inbox[f"exact {max_hops}"] = np.bincount(
        _sparse_members(block, inbox) >> 32, minlength=vertex_count
    )
    columns = {
        "reach_1": 1 + np.bincount(block.near[~block.is_loop], minlength=vertex_count)
    }
    np.add.at(columns["reach_1"], block.shared, inbox["neighbours"])
    for n in range(2, max_hops + 1):
        exact_counts, weights, nonzero_counts = (
            inbox[f"{name} {n}"] for name in ("exact", "weight", "filled")
        )
        columns[f"exact_{n}"] = pa.array(exact_counts, mask=exact_counts == 0)
        columns[f"summary_{n}"] = registers.build_sketch_summaries(
            weights, nonzero_counts, precision
        )
    return columns

"""Supersteps that aggregate neighbour values over a ``BlockedGraph``.

Each link is processed in the block that stores it. Outbound messages are combined per far endpoint
before the shuffle. For inbound messages, the block receives one copy of each far endpoint's values.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from marketmesh.algorithms.blocks import Arrays, Block, ArrayMessage, split_by_block

# Computes a neighbour's weight from the forward (neighbour to receiver) and backward edge counts.
WeightFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _inward_weights(block: Block, weight_fn: WeightFunction) -> np.ndarray:
    """Return inbound link weights, zeroing self-loops because they were already counted outbound."""
    return weight_fn(block.inward, block.outward) * ~block.is_loop


@dataclass(frozen=True)
class NeighbourSums:
    """Pass ``update`` the state and the weighted neighbour sum of each array from ``offer``."""

    offer: Callable[[Arrays], Sequence[np.ndarray]]
    update: Callable[..., Arrays]
    weigh: WeightFunction = np.add

    def send(self, block: Block, state: Arrays) -> Iterator[ArrayMessage]:
        outgoing = np.stack(self.offer(state))
        weights = self.weigh(block.outward, block.inward)
        num_far_vertices = block.far_cuts[-1]
        sums = [
            np.bincount(block.far, values[block.near] * weights, num_far_vertices)
            for values in outgoing
        ]
        yield from split_by_block("sums", np.stack(sums), block.far_cuts)
        yield from split_by_block(
            "values", outgoing.take(block.shared, axis=1), block.shared_cuts
        )

    def receive(self, block: Block, state: Arrays, inbox: Arrays) -> Arrays:
        num_vertices = len(block.vertices)
        weights = _inward_weights(block, self.weigh)
        totals = (
            np.bincount(block.near, values[block.far] * weights, num_vertices)
            + np.bincount(block.shared, sums, num_vertices)
            for values, sums in zip(inbox["values"], inbox["sums"])
        )
        return self.update(state, *totals)


@dataclass(frozen=True)
class Tally:
    """Total ``votes`` per vertex index (``at``) and received value, sorted by index, then value."""

    at: np.ndarray
    values: Arrays
    votes: np.ndarray

    @classmethod
    def of(
        cls,
        vertex_indices: np.ndarray,
        values: Arrays,
        value_indices: np.ndarray,
        votes: np.ndarray,
    ) -> "Tally":
        """Sum votes per vertex for the rows at ``value_indices``, keyed by the first value column."""
        distinct, codes = np.unique(next(iter(values.values())), return_inverse=True)
        row_by_code = np.zeros(len(distinct), np.int64)
        row_by_code[codes] = np.arange(len(codes))
        code_bits = len(distinct).bit_length()
        keys = vertex_indices << code_bits | codes[value_indices]
        order = np.argsort(keys)
        keys = keys[order]
        group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
        keys = keys[group_starts]
        rows = row_by_code[keys & (1 << code_bits) - 1]
        group_values = {name: column[rows] for name, column in values.items()}
        return cls(
            keys >> code_bits, group_values, np.add.reduceat(votes[order], group_starts)
        )

    def greatest(self, scores: np.ndarray, num_vertices: int) -> np.ndarray:
        """Return each vertex's maximum integer score, or the int64 minimum if it has no entries."""
        max_scores = np.full(num_vertices, np.iinfo(np.int64).min)
        np.maximum.at(max_scores, self.at, scores)
        return max_scores


@dataclass(frozen=True)
class NeighbourTally:
    """Tally neighbours' integer ``columns``, where the first column must determine the others.

    ``speaks`` selects the senders. ``update`` gets the state and the ``Tally`` of received values.
    With ``hears_itself``, the tally includes each vertex's own value even if it has no votes.
    """

    columns: Sequence[str]
    speaks: Callable[[Arrays], np.ndarray]
    update: Callable[[Arrays, Tally], Arrays]
    weigh: WeightFunction = np.add
    hears_itself: bool = False

    def send(self, block: Block, state: Arrays) -> Iterator[ArrayMessage]:
        is_sender = self.speaks(state)
        votes = self.weigh(block.outward, block.inward)
        values = {name: state[name] * is_sender for name in self.columns}
        active_links = np.flatnonzero(is_sender[block.near] & (votes > 0))
        tally = Tally.of(
            block.far[active_links],
            values,
            block.near[active_links],
            votes[active_links],
        )
        offsets = np.searchsorted(tally.at, block.far_cuts)
        entry_counts = np.bincount(tally.at, minlength=block.far_cuts[-1])
        yield from split_by_block("entries", entry_counts, block.far_cuts)
        yield from split_by_block("votes", tally.votes, offsets)
        yield from split_by_block("speaks", is_sender[block.shared], block.shared_cuts)
        for name in self.columns:
            yield from split_by_block(f"tallied {name}", tally.values[name], offsets)
            yield from split_by_block(
                f"far {name}", values[name][block.shared], block.shared_cuts
            )

    def receive(self, block: Block, state: Arrays, inbox: Arrays) -> Arrays:
        votes = _inward_weights(block, self.weigh)
        active_links = np.flatnonzero(inbox["speaks"][block.far] & (votes > 0))
        self_indices = np.arange(len(block.vertices) if self.hears_itself else 0)
        values = {
            name: np.concatenate(
                [
                    state[name][self_indices],
                    inbox[f"tallied {name}"],
                    inbox[f"far {name}"],
                ]
            )
            for name in self.columns
        }
        far_offset = len(self_indices) + len(inbox["votes"])
        vertex_indices = np.concatenate(
            [
                self_indices,
                np.repeat(block.shared, inbox["entries"]),
                block.near[active_links],
            ]
        )
        value_indices = np.concatenate(
            [np.arange(far_offset), far_offset + block.far[active_links]]
        )
        votes = np.concatenate(
            [np.zeros_like(self_indices), inbox["votes"], votes[active_links]]
        )
        return self.update(
            state, Tally.of(vertex_indices, values, value_indices, votes)
        )


@dataclass(frozen=True)
class NeighbourMinimum:
    """Take the minimum of a long ``column`` over a vertex and its neighbours; set ``has_changed``."""

    column: str

    def send(self, block: Block, state: Arrays) -> Iterator[ArrayMessage]:
        values = state[self.column]
        min_values = np.full(block.far_cuts[-1], np.iinfo(np.int64).max)
        np.minimum.at(min_values, block.far, values[block.near])
        yield from split_by_block("least", min_values, block.far_cuts)
        yield from split_by_block("values", values[block.shared], block.shared_cuts)

    def receive(self, block: Block, state: Arrays, inbox: Arrays) -> Arrays:
        min_values = state[self.column].copy()
        np.minimum.at(min_values, block.near, inbox["values"][block.far])
        np.minimum.at(min_values, block.shared, inbox["least"])
        return {self.column: min_values, "has_changed": min_values < state[self.column]}

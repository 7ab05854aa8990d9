"""HyperLogLog sketches stored as rows of one-byte registers for vectorized merging.

Spark hashes the items and estimates the cardinalities. A *coupon* is a sketch's encoding of one
item: a register value packed above 26 hash bits, the lowest of which select the register.
"""

import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import expr, hll_sketch_agg, substring

VALUE_SHIFT = 26
_VALUE_BITS = 6

# Each register value's contribution to the sketch's weight (the HyperLogLog harmonic sum).
WEIGHTS = 0.5 ** np.arange(2**_VALUE_BITS)

_FRAME = struct.Struct("<III")

# Header of a merged sketch in the Apache DataSketches serialization format, which Spark reads.
_SUMMARY = np.dtype(
    {
        "names": ["format", "weight", "empty"],
        "formats": ["8u1", "<f8", "<i4"],
        "offsets": [0, 16, 32],
        "itemsize": 40,
    }
)


def hll_coupon(item: Column, precision: int) -> Column:
    """Aggregate a single-item group into that item's coupon, as four little-endian bytes."""
    return substring(hll_sketch_agg(item, precision), 9, 4)


def build_sketch_summaries(
    weights: np.ndarray, nonzero_counts: np.ndarray, precision: int
) -> pa.Array:
    """Build sketch headers for ``estimate_cardinality`` from weights and nonzero register counts."""
    headers = np.zeros(len(nonzero_counts), _SUMMARY)
    headers["format"] = 10, 1, 7, precision, 0, 16, 0, 10
    headers["weight"], headers["empty"] = weights, 2**precision - nonzero_counts
    arrow_type = pa.binary(_SUMMARY.itemsize)
    data = pa.py_buffer(headers.tobytes())
    return pa.Array.from_buffers(arrow_type, len(headers), [None, data]).cast(
        pa.binary()
    )


def estimate_cardinality(summary_column: str, precision: int) -> Column:
    return expr(
        f"hll_sketch_estimate(rpad({summary_column}, {_SUMMARY.itemsize + 2**precision}))"
    )


def make_group_merger(group_ids: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Return a function that merges sketch rows into one row per group, overwriting its input.

    ``group_ids`` must be in ascending order. Rows are merged pairwise in a tree reduction, so a
    large group takes few passes.
    """
    starts = np.flatnonzero(np.diff(group_ids, prepend=-1))
    ranks = np.arange(len(group_ids)) - np.repeat(
        starts, np.diff(starts, append=len(group_ids))
    )
    strides = ranks & -ranks
    depth = int(ranks.max(initial=0)).bit_length()
    passes = [
        (indices := np.flatnonzero(strides == 2**n), indices - 2**n)
        for n in range(depth)
    ]

    def merge_groups(rows: np.ndarray) -> np.ndarray:
        for source, target in passes:
            rows[target] = np.maximum(
                rows.take(source, axis=0), rows.take(target, axis=0)
            )
        return rows.take(starts, axis=0)

    return merge_groups


def pack_registers(
    row_count: int, flat_indices: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Serialize a sparse set of registers into a compressed frame.

    ``flat_indices`` must be in ascending order. Frames can be concatenated to append rows.
    """
    byte_planes = np.empty((5, len(flat_indices)), np.uint8)
    byte_planes[:4] = (
        np.diff(flat_indices, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T
    )
    byte_planes[4] = values
    payload = pa.compress(byte_planes.tobytes(), "zstd", asbytes=True)
    return np.frombuffer(
        _FRAME.pack(row_count, len(flat_indices), len(payload)) + payload, "S1"
    )


def _unpack_registers(
    frames: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    remaining = memoryview(frames.view(np.uint8))
    while remaining:
        row_count, register_count, payload_size = _FRAME.unpack_from(remaining)
        payload = remaining[_FRAME.size :][:payload_size]
        remaining = remaining[_FRAME.size + payload_size :]
        byte_planes = np.frombuffer(
            (
                pa.decompress(payload, 5 * register_count, "zstd")
                if register_count
                else b""
            ),
            np.uint8,
        )
        *delta_planes, values = byte_planes.reshape(5, register_count)
        yield row_count, np.cumsum(
            np.stack(delta_planes, axis=1).view("<u4"), dtype=np.int64
        ), values


def merge_packed_registers(
    registers: np.ndarray, row_indices: np.ndarray, frames: np.ndarray
) -> None:
    """Merge packed rows into ``registers`` in place at ``row_indices``, which may repeat."""
    width = registers.shape[1]
    for row_count, flat_indices, values in _unpack_registers(frames):
        offsets = (row_indices[:row_count] - np.arange(row_count)) * width
        row_indices = row_indices[row_count:]
        np.maximum.at(
            registers.ravel(), flat_indices + offsets[flat_indices // width], values
        )


class PackedSketches:
    """Sketch rows from one ``pack_registers`` frame, indexed to compute deltas against ``bases``."""

    def __init__(self, frame: np.ndarray, bases: np.ndarray):
        ((row_count, flat_indices, values),) = _unpack_registers(frame)
        self._width = width = bases.shape[1]
        self._counts = np.bincount(flat_indices // width, minlength=row_count)
        self._ends = np.cumsum(self._counts)
        self._entries = (flat_indices & width - 1).astype(
            np.uint16
        ) << _VALUE_BITS | values
        self._known = (np.arange(width, dtype=np.uint16) << _VALUE_BITS | bases).ravel()

    def news(
        self,
        row_indices: np.ndarray,
        receivers: np.ndarray,
        receiver_base_ids: np.ndarray,
    ) -> np.ndarray:
        """Merge each receiver's source rows into one packed row of the registers exceeding its base."""
        counts = self._counts[row_indices]
        nonempty = np.flatnonzero(counts > 0)
        row_indices = row_indices[nonempty]
        receivers = receivers[nonempty]
        counts = counts[nonempty]
        offsets = np.repeat(self._ends[row_indices] - np.cumsum(counts), counts)
        entries = self._entries.take(offsets + np.arange(len(offsets)))
        receivers = np.repeat(receivers, counts)
        base_entries = self._known.take(
            (receiver_base_ids * self._width).take(receivers) + (entries >> _VALUE_BITS)
        )
        above_base = np.flatnonzero(entries > base_entries)
        keys = np.sort(
            receivers[above_base] * self._width << _VALUE_BITS | entries[above_base]
        )
        keys = keys[np.diff(keys >> _VALUE_BITS, append=-1) != 0]
        return pack_registers(
            len(receiver_base_ids), keys >> _VALUE_BITS, keys & 2**_VALUE_BITS - 1
        )

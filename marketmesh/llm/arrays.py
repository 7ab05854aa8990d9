"""NumPy and Arrow helpers for ragged arrays, stored as flat values plus offsets."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def positions_within(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given consecutive segment lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any key."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return is_start


def run_lengths(is_start: np.ndarray) -> np.ndarray:
    """Return the length of each run in a ``run_starts`` mask."""
    return np.diff(np.flatnonzero(is_start), append=len(is_start))


def splitmix64_mix(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit keys with the bijective SplitMix64 finalizer."""
    keys = (keys ^ keys >> 30) * 0xBF58476D1CE4E5B9
    keys ^= keys >> 27
    keys *= 0x94D049BB133111EB
    keys ^= keys >> 31
    return keys


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and value offsets of a string or binary column without nulls."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        column.offset : column.offset + len(column) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of each segment of ``values``."""
    byte_offsets = pa.array(np.asarray(offsets) * values.itemsize, pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def list_column(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative integers as LEB128 varints and return the bytes and value offsets."""
    sizes = np.ones(len(values), np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    offsets = lengths_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(positions):
        data[positions] = values.astype(np.uint8)
        pending = np.flatnonzero(values > 127)
        data[positions[pending]] |= 128
        positions = positions[pending] + 1
        values = values[pending] >> 7
    return data, offsets


def from_varints(data: np.ndarray) -> np.ndarray:
    """Decode ``to_varints`` bytes, which may be sliced and concatenated at value boundaries."""
    last_positions = np.flatnonzero(data < 128)
    values = data[last_positions].astype(np.int64)
    pending = np.flatnonzero(data[last_positions - 1] > 127)
    positions = last_positions[pending] - 1
    while len(positions):
        values[pending] = values[pending] << 7 | data[positions] & 127
        has_more = data[positions - 1] > 127
        pending = pending[has_more]
        positions = positions[has_more] - 1
    return values


def padded_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Convert a list column without nulls to a matrix, zero-padding shorter rows."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), width or lengths.max(initial=1)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix

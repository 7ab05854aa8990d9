"""Arithmetic on bit-sliced integers (O'Neil and Quass, 1997; Rinfret, O'Neil and O'Neil, 2001).

Slice b of an integer column is a bitmap of bit b of every row, packed 64 rows per word. Arrays of
slices have the bit as their first axis, least significant first, and the word as their last. Values
use two's complement, so a sum is correct whenever its final value fits the bit width.
"""

import numpy as np

# Sums are computed in blocks of this many words, so that they stay in the CPU cache.
_STRIP_WORDS = 16


def to_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis of a boolean array into 64-bit words."""
    padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view("<u8")


def to_slices(values: np.ndarray) -> np.ndarray:
    """Convert a (row, attribute) matrix to bit slices with axes (bit, attribute, word)."""
    num_bits = int(np.abs(values).max(initial=0)).bit_length() + 1
    return np.stack([to_bitmaps(values.T >> bit & 1) for bit in range(num_bits)])


def weighted_sums(slices: np.ndarray, weights: np.ndarray, num_bits: int) -> np.ndarray:
    """Return each query's weighted attribute sum as ``num_bits`` slices of (bit, query, word)."""
    sign_extended = np.minimum(np.arange(num_bits), len(slices) - 1)
    factors = [np.unique(column, return_inverse=True) for column in weights.T]
    sums = []
    for start in range(0, slices.shape[-1], _STRIP_WORDS):
        block = slices[sign_extended, :, start : start + _STRIP_WORDS]
        signed = np.stack([block, _negate(block)], axis=2)
        total = _CarrySaveAccumulator((num_bits, len(weights), block.shape[-1]))
        for attribute, (unique_weights, inverse) in zip(signed.swapaxes(0, 1), factors):
            total.add(
                _multiply_by_factors(attribute, unique_weights).take(inverse, axis=1)
            )
        sums.append(total.value())
    return np.concatenate(sums, axis=-1)


def top_rows(
    scores: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(query, row)`` indices of the top ``k`` eligible rows for each query.

    Slices are scanned from the most significant bit, selecting rows and narrowing the candidates.
    The remaining candidates have equal scores, and ties are broken by lowest row index.
    """
    selected = np.zeros_like(eligible)
    candidates = eligible
    for is_high in (~scores[-1], *scores[-2::-1]):
        tentative = selected | candidates & is_high
        within_k = np.bitwise_count(tentative).sum(axis=1, keepdims=True) <= k
        selected = np.where(within_k, tentative, selected)
        candidates = candidates & np.where(within_k, ~is_high, is_high)

    selected_idx = _find_set_bits(selected)
    tied_idx = _find_set_bits(candidates)
    remaining = k - np.bincount(selected_idx[0], minlength=len(eligible))
    tie_rank = (
        np.arange(tied_idx.shape[1])
        - np.searchsorted(tied_idx[0], np.arange(len(eligible)))[tied_idx[0]]
    )
    queries, rows = np.hstack(
        [selected_idx, tied_idx[:, tie_rank < remaining[tied_idx[0]]]]
    )
    return queries, rows


def values_at(slices: np.ndarray, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Decode the integer at each (query, row) index from slices of (bit, query, word)."""
    bits = slices[:, queries, rows // 64].view(np.int64) >> rows % 64 & 1
    bit_weights = 1 << np.arange(len(slices))
    bit_weights[-1:] *= -1
    return bit_weights @ bits


class _CarrySaveAccumulator:
    """A running sum in carry-save form, so that all slices are added at once."""

    def __init__(self, shape: tuple[int, ...]):
        self._digits, self._carries, self._both = np.zeros((3, *shape), np.uint64)

    def add(self, addend: np.ndarray) -> None:
        np.bitwise_and(self._digits, self._carries, out=self._both)
        self._digits ^= self._carries
        np.bitwise_and(self._digits[:-1], addend[:-1], out=self._carries[1:])
        self._carries[1:] |= self._both[:-1]
        self._digits ^= addend

    def value(self) -> np.ndarray:
        total = self._digits ^ self._carries
        carries = self._digits & self._carries
        for bit in range(1, len(total) - 1):
            carries[bit] |= total[bit] & carries[bit - 1]
        total[1:] ^= carries[:-1]
        return total


def _negate(slices: np.ndarray) -> np.ndarray:
    """Negate in two's complement by flipping every bit above the lowest set bit."""
    negated = slices.copy()
    negated[1:] ^= np.bitwise_or.accumulate(slices[:-1])
    return negated


def _multiply_by_factors(signed: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Multiply an attribute by each factor, using shift-and-add on it or its negation."""
    operands = signed.take(factors < 0, axis=1)
    magnitudes = np.abs(factors)
    product = _CarrySaveAccumulator(operands.shape)
    for shift in range(min(int(magnitudes.max()).bit_length(), len(operands))):
        shifted = np.zeros_like(operands)
        mask = (-(magnitudes >> shift & 1)).view(np.uint64)[:, None]
        np.bitwise_and(operands[: len(operands) - shift], mask, out=shifted[shift:])
        product.add(shifted)
    return product.value()


def _find_set_bits(bitmaps: np.ndarray) -> np.ndarray:
    """Return the bitmap index and row index of every set bit, in ascending order."""
    bitmap_idx, word_idx = np.nonzero(bitmaps)
    bits = np.unpackbits(
        bitmaps[bitmap_idx, word_idx].view(np.uint8), bitorder="little"
    )
    nonzero_idx, bit_offsets = np.divmod(np.flatnonzero(bits), 64)
    return np.stack([bitmap_idx[nonzero_idx], 64 * word_idx[nonzero_idx] + bit_offsets])

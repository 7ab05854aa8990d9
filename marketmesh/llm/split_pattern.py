"""Pre-tokenization pattern for byte-level BPE. Merges never cross word boundaries."""

import sys
from functools import cache

import numpy as np
import regex
import tiktoken

# Published split pattern for the rank files: contractions, letters, numbers, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_SURROGATES = range(0xD800, 0xE000)


@cache
def word_pattern() -> str:
    """Adapt ``SPLIT_PATTERN`` so ``regex`` matches the same letters and numbers as ``tiktoken``.

    The two libraries use different Unicode versions. A character that only one of them treats as a
    letter would shift a word boundary and change the surrounding token ids.
    """
    code_points = np.r_[: _SURROGATES.start, _SURROGATES.stop : sys.maxunicode + 1]
    characters = code_points.astype("<u4").tobytes().decode("utf-32-le")
    pattern = SPLIT_PATTERN
    for category in (r"\p{L}", r"\p{N}"):
        regex_matches = _code_points("".join(regex.findall(f"{category}+", characters)))
        tiktoken_matches = _code_points(_matched_by_tiktoken(category, characters))
        if len(
            mismatches := np.setxor1d(
                regex_matches, tiktoken_matches, assume_unique=True
            )
        ):
            pattern = pattern.replace(
                category, f"[{category}~~{_character_class(mismatches)}]"
            )
    return f"(?V1){pattern}"


def _matched_by_tiktoken(pattern: str, text: str) -> str:
    """Return the text ``tiktoken`` matches. Without merges, the token ids are the matched bytes."""
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return bytes(encoding.encode_ordinary(text)).decode()


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _character_class(code_points: np.ndarray) -> str:
    """Build a regex class from sorted code points, checking their overall span first for speed."""
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    span, *ranges = (rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in (code_points, *runs))
    return f"[[{span}]&&[{''.join(ranges)}]]"

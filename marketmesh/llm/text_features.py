"""Document-level text features for quality classification, without language-specific word lists."""

from collections import Counter
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa

from marketmesh.llm.arrays import flat_bytes

# Byte categories. The fraction of a text's bytes in each category is a feature.
_BYTE_KINDS = {
    "lower_case": ascii_lowercase.encode(),
    "upper_case": ascii_uppercase.encode(),
    "digits": digits.encode(),
    "spaces": b" \t",
    "line_ends": b"\n",
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+=@^_`|~\\",
    "markup": b"<>{}[]/",
    "non_ascii": bytes(range(128, 256)),
}
_IS_KIND = np.array(
    [[byte in category for category in _BYTE_KINDS.values()] for byte in range(256)],
    float,
)

_WORD_FEATURES = (
    "words",
    "word_length",
    "word_length_spread",
    "short_words",
    "long_words",
    "distinct_words",
    "top_word",
    "distinct_word_pairs",
    "words_per_line",
    "distinct_lines",
    "repeated_line_bytes",
)
FEATURES = (*_BYTE_KINDS, "byte_entropy", *_WORD_FEATURES)


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. All features are 0 for empty text."""
    data, offsets = flat_bytes(texts)
    byte_counts = np.zeros((len(texts), 256))
    word_features = np.zeros((len(texts), len(_WORD_FEATURES)))
    for row_index, text in enumerate(
        map(data.__getitem__, map(slice, offsets, offsets[1:]))
    ):
        byte_counts[row_index] = np.bincount(text, minlength=256)
        word_features[row_index] = _word_features(text)
    sizes = np.maximum(np.diff(offsets), 1)[:, None]
    entropy = (byte_counts * np.log2(sizes / np.maximum(byte_counts, 1))).sum(
        axis=1, keepdims=True
    ) / sizes
    return np.hstack([byte_counts @ _IS_KIND / sizes, entropy, word_features])


def _word_features(data: np.ndarray) -> tuple[float, ...]:
    text = data.tobytes().lower()
    if not (words := text.split()):
        return (0.0,) * len(_WORD_FEATURES)
    word_counts = Counter(words)
    lengths = np.fromiter(map(len, words), float, len(words))
    mean_length = lengths.sum() / len(words)
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    distinct_lines = set(lines)
    return (
        len(words),
        mean_length,
        max(lengths @ lengths / len(words) - mean_length**2, 0) ** 0.5,
        np.count_nonzero(lengths <= 3) / len(words),
        np.count_nonzero(lengths > 20) / len(words),
        len(word_counts) / len(words),
        max(word_counts.values()) / len(words),
        (len(set(zip(words, words[1:]))) + 1) / len(words),
        len(words) / len(lines),
        len(distinct_lines) / len(lines),
        1 - sum(map(len, distinct_lines)) / sum(map(len, lines)),
    )

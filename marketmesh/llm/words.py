"""Deduplicate and cache words so that expensive processing runs once per distinct word."""

from collections.abc import Callable
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketmesh.llm.arrays import binary_column, flat_bytes, list_column

# Whether a character that starts with this UTF-8 byte is guaranteed not to be whitespace.
_STARTS_WORD = np.arange(256) > 0x20
_STARTS_WORD[[0xC2, 0xE1, 0xE2, 0xE3]] = False

_IS_LETTER = np.isin(np.arange(256), list(ascii_letters.encode()))

_WORDS_PER_CALL = 2_048


class SpacedWords:
    """Dictionary-encoded words, split losslessly before each space that precedes a word.

    Byte-level tokenizers attach that space to the next word and never merge across it. Many also
    split before a newline that precedes a word, and between a letter and a comma or full stop.
    Setting ``finely`` splits at those boundaries too, which leaves far fewer distinct words.
    """

    def __init__(self, texts: pa.Array, finely: bool = True):
        data, text_offsets = flat_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        for whitespace in b" \n" if finely else b" ":
            positions = np.flatnonzero(data[:-1] == whitespace)
            is_boundary[positions] = _STARTS_WORD[data[positions + 1]]
        # The last byte of a text never precedes a word, regardless of how the next text starts.
        is_boundary[text_offsets - 1] = False
        for punctuation in b".," if finely else b"":
            positions = np.flatnonzero(data == punctuation)
            is_boundary[positions] = _IS_LETTER[data[positions - 1]]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        encoded = binary_column(data, word_offsets).dictionary_encode()
        self.distinct: pa.Array = encoded.dictionary
        self._codes = encoded.indices
        self._text_offsets = np.searchsorted(word_offsets, text_offsets)

    def counts(self) -> np.ndarray:
        """Count the occurrences of each distinct word."""
        return np.bincount(self._codes.to_numpy(), minlength=len(self.distinct))

    def expand(self, word_results: pa.ListArray) -> pa.ListArray:
        """Given one list per distinct word, concatenate the lists for each text in word order."""
        lists = word_results.take(self._codes)
        return list_column(lists.values, lists.offsets.to_numpy()[self._text_offsets])


class WordCache:
    """Wrap a function from words to lists, caching up to ``capacity`` bytes of its results."""

    def __init__(
        self,
        function: Callable[[list[str]], list[list]],
        item_type: pa.DataType,
        capacity: int,
    ):
        self._function = function
        self._capacity = capacity
        self._words = pa.array([], pa.binary())
        self._results = pa.array([], pa.list_(item_type))

    def __call__(self, distinct_words: pa.Array) -> pa.ListArray:
        input_indices = pc.index_in(self._words, value_set=distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        is_miss = cache_indices < 0
        misses = distinct_words.filter(is_miss)
        cache_indices[is_miss] = len(self._words) + np.arange(len(misses))
        computed = [
            self._compute(misses[i:][:_WORDS_PER_CALL])
            for i in range(0, len(misses), _WORDS_PER_CALL)
        ]
        words = pa.concat_arrays([self._words, misses])
        results = pa.concat_arrays([self._results, *computed])
        output = results.take(cache_indices)
        is_full = words.nbytes + results.nbytes > self._capacity
        self._words, self._results = (
            (distinct_words, output) if is_full else (words, results)
        )
        return output

    def _compute(self, words: pa.Array) -> pa.ListArray:
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        return pa.array(self._function(texts), self._results.type)

"""Byte-level BPE as Spark expressions, for rank files in the format of the ``tiktoken`` library.

A higher-order function folds the ranked merges over the bytes of a word, looking ranks up in a
literal map. The fold runs once for each of the corpus's most frequent distinct words, and the
resulting size-bounded lookup table is broadcast. Rarer words are encoded inline in their rows, so
neither texts nor token ids are ever shuffled. Decoding concatenates the bytes of each token.
"""

from __future__ import annotations

import heapq
import json
import zlib
from base64 import b64decode, b64encode
from collections.abc import Mapping
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    crc32,
    flatten,
    floor,
    from_json,
    get,
    length,
    lit,
    log2,
    raise_error,
    sequence,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from marketmesh.llm.arrays import list_column, lengths_to_offsets
from marketmesh.llm.columns import ids_and_texts, let
from marketmesh.llm.split_pattern import word_pattern
from marketmesh.llm.tasks import Batches, dropping_shuffles, map_batches, text_slices
from marketmesh.llm.words import SpacedWords, WordCache
from marketmesh.storage.scratch import save

# Limits for the broadcast lookup table: number of words and bytes per word.
TABLE_WORDS = 1_000_000
TABLE_WORD_BYTES = 24

# The fold is quadratic in word length. Longer words use an equivalent heap-based merge.
FOLDED_WORD_BYTES = 256

_MEMO_BYTES = 24 * 2**20
_MAP_BUCKETS = 8_192
_NO_RANK = 2**31 - 1


class BytePairEncoding:
    """A byte-level BPE tokenizer. A token's rank is both its id and its merge priority.

    A word that is in the vocabulary is one token, even if no sequence of merges produces it.
    """

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a rank for every single byte"
            )
        self._ranks = dict(ranks)

    @classmethod
    def from_file(cls, path: str | Path) -> BytePairEncoding:
        """Load a rank file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({b64decode(token): int(rank) for token, rank in lines})

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Tokenize every row into ``(doc_id, ids)``, without special tokens.

        Null or empty text produces no ids. Texts and words are never truncated. Duplicate rows
        and null document ids are preserved, and empty input produces an empty result.
        """
        texts_df = ids_and_texts(docs_df)
        sc = docs_df.sparkSession.sparkContext
        partially_encoded_df = map_batches(
            texts_df,
            _look_up_tokens,
            "doc_id long, known array<array<int>>, rare array<binary>",
            pattern=word_pattern(),
            table=sc.broadcast(self._frequent_words(texts_df)),
            ranks=sc.broadcast(self._ranks),
        )

        def assemble_ids(ranks: Column) -> Column:
            def append_rare_word(known_ids: Column, word: Column) -> Column:
                return when(word.isNull(), known_ids).otherwise(
                    concat(known_ids, _merge_with_fold(word, ranks))
                )

            return flatten(zip_with("known", "rare", append_rare_word))

        return partially_encoded_df.select(
            "doc_id", let(self._rank_map(), assemble_ids).alias("ids")
        )

    def encode_word(self, word: Column) -> Column:
        """Return the token ids of one non-empty word, given as binary."""
        return let(self._rank_map(), lambda ranks: _merge_with_fold(word, ranks))

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids to bytes. Null input returns null; unknown ids raise."""
        tokens = [None] * (max(self._ranks.values()) + 1)
        for token, rank in self._ranks.items():
            tokens[rank] = b64encode(token).decode()
        # Casts between binary and string preserve the bytes, even for partial UTF-8 sequences.
        # Only strings can be joined in one pass.
        vocab = from_json(lit(json.dumps(tokens)), "array<binary>").cast(
            "array<string>"
        )
        unknown_id_error = raise_error(
            lit("cannot decode an id that is not in the vocabulary")
        )
        parts = transform(
            ids, lambda rank: coalesce(get(vocab, rank), unknown_id_error)
        )
        return array_join(parts, "").cast("binary")

    def _rank_map(self) -> Column:
        """Return the ranks as one literal, hash-bucketed as Spark map lookups are linear scans."""
        buckets = [{} for _ in range(_MAP_BUCKETS)]
        for token, rank in self._ranks.items():
            buckets[zlib.crc32(token) % _MAP_BUCKETS][token.hex().upper()] = rank
        return from_json(lit(json.dumps(buckets)), "array<map<string, int>>")

    def _frequent_words(self, texts: DataFrame) -> pa.Table:
        """Build the ``(word, ids)`` table with the lowest frequency cutoff within its size cap."""
        counts_df = map_batches(
            texts, _count_words, "word binary, uses long", pattern=word_pattern()
        )
        with dropping_shuffles(texts.sparkSession):
            word_counts = save(
                counts_df.groupBy("word").agg(F.sum("uses").alias("uses"))
            )
        # Bucket counts on a log scale, eight buckets per doubling, giving a few hundred at most.
        freq_bucket = floor(8 * log2("uses")).alias("level")
        capacity, min_bucket = TABLE_WORDS, _NO_RANK
        for bucket, size in sorted(
            word_counts.rows.groupBy(freq_bucket).count().collect(), reverse=True
        ):
            if (capacity := capacity - size) >= 0:
                min_bucket = bucket
        num_partitions = texts.sparkSession.sparkContext.defaultParallelism
        frequent_df = (
            word_counts.rows.filter(freq_bucket >= min_bucket)
            .select("word")
            .repartition(num_partitions)
        )
        table = frequent_df.withColumn("ids", self.encode_word(col("word"))).toArrow()
        word_counts.discard()
        return table.combine_chunks()


def merge_with_heap(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Return the same ids as ``_merge_with_fold``, in O(n log n) time for an n-byte word."""
    if word in ranks:
        return [ranks[word]]
    ends = list(range(1, len(word) + 1))
    starts = list(range(-1, len(word)))
    heap: list[tuple[int, int, int, int]] = []

    def push_candidate(boundary: int) -> None:
        if (
            0 < boundary < len(word)
            and (token := word[starts[boundary] : ends[boundary]]) in ranks
        ):
            heapq.heappush(
                heap, (ranks[token], starts[boundary], boundary, ends[boundary])
            )

    for boundary in range(len(word)):
        push_candidate(boundary)
    while heap:
        _, start, boundary, end = heapq.heappop(heap)
        if ends[start] == boundary and ends[boundary] == end:
            ends[start], starts[end], ends[boundary] = end, start, None
            push_candidate(start)
            push_candidate(end)
    return [ranks[word[start:end]] for start, end in enumerate(ends) if end is not None]


def _merge_with_fold(word: Column, ranks: Column) -> Column:
    """Merge the lowest-ranked adjacent token pair, leftmost on ties, until no pair has a rank.

    The state holds the token boundaries as byte positions (``edges``) and the rank of each adjacent
    pair (``pairs``). A merge removes one boundary and looks up only the two neighbouring pairs.
    """

    def get_rank(start: Column, stop: Column) -> Column:
        token = substring(word, start, stop - start)
        bucket = get(ranks, crc32(token).bitwiseAND(_MAP_BUCKETS - 1).cast("int"))
        return coalesce(bucket[F.hex(token)], lit(_NO_RANK))

    def merge_pair(bounds: Column, pair_ranks: Column, pos: Column) -> Column:
        left = concat(
            F.slice(pair_ranks, 1, pos - 2),
            array(get_rank(bounds[pos - 2], bounds[pos + 1])),
        )
        tail = F.slice(pair_ranks, pos + 2, F.size(pair_ranks))
        right = concat(array(get_rank(bounds[pos - 1], bounds[pos + 2])), tail)
        empty = array().cast("array<int>")
        new_ranks = concat(
            when(pos > 1, left).otherwise(empty),
            when(pos < F.size(pair_ranks), right).otherwise(empty),
        )
        return struct(
            array_remove(bounds, bounds[pos]).alias("edges"), new_ranks.alias("pairs")
        )

    def merge_best_pair(state: Column, _: Column) -> Column:
        bounds = state["edges"]
        pair_ranks = state["pairs"]
        best_pos = array_position(pair_ranks, array_min(pair_ranks)).cast("int")
        merged = let(best_pos, lambda pos: merge_pair(bounds, pair_ranks, pos))
        return when(array_min(pair_ranks) < _NO_RANK, merged).otherwise(state)

    def to_token_ids(state: Column) -> Column:
        bounds = state["edges"]
        stops = F.slice(bounds, 2, F.size(bounds))
        return transform(stops, lambda stop, index: get_rank(bounds[index], stop))

    bounds = sequence(lit(1), length(word) + 1)
    pair_starts = F.slice(bounds, 1, length(word) - 1)
    pair_ranks = transform(pair_starts, lambda start: get_rank(start, start + 2))
    initial_state = struct(bounds.alias("edges"), pair_ranks.alias("pairs"))
    merged_ids = aggregate(pair_starts, initial_state, merge_best_pair, to_token_ids)
    word_rank = get_rank(lit(1), length(word) + 1)
    return when(word_rank < _NO_RANK, array(word_rank)).otherwise(merged_ids)


@lru_cache(maxsize=1)
def _get_splitter(pattern: str) -> WordCache:
    """Return a regex pre-tokenizer for ``SpacedWords`` entries, cached per Python worker."""
    find_all = regex.compile(pattern).findall
    return WordCache(lambda texts: list(map(find_all, texts)), pa.binary(), _MEMO_BYTES)


def _count_words(batches: Batches, pattern: str) -> Batches:
    for docs in text_slices(batches):
        spaced_words = SpacedWords(docs["text"])
        words = _get_splitter(pattern)(spaced_words.distinct)
        counts = np.repeat(spaced_words.counts(), words.value_lengths().to_numpy())
        dict_encoded = words.flatten().dictionary_encode()
        totals = np.bincount(dict_encoded.indices.to_numpy(), counts).astype(np.int64)
        word_counts = pa.record_batch({"word": dict_encoded.dictionary, "uses": totals})
        yield word_counts.filter(
            pc.less_equal(pc.binary_length(dict_encoded.dictionary), TABLE_WORD_BYTES)
        )


def _look_up_tokens(
    batches: Batches, pattern: str, table: Broadcast, ranks: Broadcast
) -> Batches:
    """Split each text into segments of ``known`` token ids, separated by single ``rare`` words."""
    for docs in text_slices(batches):
        spaced_words = SpacedWords(docs["text"])
        words = _get_splitter(pattern)(spaced_words.distinct)
        dict_encoded = words.flatten().dictionary_encode()
        ids_per_word = _ids_or_placeholders(
            dict_encoded.dictionary, table.value, ranks
        ).take(dict_encoded.indices)
        offsets = ids_per_word.offsets.to_numpy()[words.offsets.to_numpy()]
        ids_per_text = spaced_words.expand(list_column(ids_per_word.values, offsets))

        ids = ids_per_text.values.to_numpy()
        text_offsets = ids_per_text.offsets.to_numpy()
        rare_idx = np.flatnonzero(ids < 0)
        rare_offsets = np.searchsorted(rare_idx, text_offsets)
        segment_offsets = np.sort(
            np.concatenate(
                [text_offsets - rare_offsets, rare_idx - np.arange(len(rare_idx))]
            )
        )
        segments = list_column(ids[ids >= 0], segment_offsets)
        columns = {
            "doc_id": docs["doc_id"],
            "known": list_column(
                segments, lengths_to_offsets(np.diff(rare_offsets) + 1)
            ),
            "rare": list_column(
                dict_encoded.dictionary.take(~ids[rare_idx]), rare_offsets
            ),
        }
        yield pa.record_batch(columns)


def _ids_or_placeholders(
    words: pa.Array, table: pa.Table, ranks: Broadcast
) -> pa.ListArray:
    """Return each distinct word's ids, or the negative placeholder ``~index`` if unresolved."""
    indices = np.arange(len(words), dtype=np.int32)
    placeholders = list_column(~indices, np.arange(len(words) + 1))
    match_idx = pc.index_in(table["word"], value_set=words)
    known_ids = (
        table["ids"]
        .filter(match_idx.is_valid())
        .combine_chunks()
        .cast(placeholders.type)
    )
    indices[match_idx.drop_null().to_numpy()] = len(placeholders) + np.arange(
        len(known_ids)
    )
    long_word_idx = np.flatnonzero(
        pc.binary_length(words).to_numpy() > FOLDED_WORD_BYTES
    )
    merged_ids = [merge_with_heap(words[i].as_py(), ranks.value) for i in long_word_idx]
    indices[long_word_idx] = (
        len(placeholders) + len(known_ids) + np.arange(len(merged_ids))
    )
    return pa.concat_arrays(
        [placeholders, known_ids, pa.array(merged_ids, placeholders.type)]
    ).take(indices)

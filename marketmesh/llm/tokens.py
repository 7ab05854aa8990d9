"""Tokenize documents using a ``tokenizers`` definition file and compute global token offsets."""

import os
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from marketmesh.llm.arrays import list_column
from marketmesh.llm.tasks import Batches, text_slices
from marketmesh.llm.words import SpacedWords, WordCache

MEMO_BYTES = 48 * 2**20

# Smaller than the default, since the worker also holds the tokenizer and the word cache.
_SLICE_BYTES = 4 * 2**20

# Encodes to a single token in common vocabularies and is never part of an alphabetic word.
_SEPARATOR = " ~"

# Synthetic text for detecting tokenizers whose output depends on context across word boundaries.
_PROBE = (
    "It's one of the  best, in the U.S. : 12 345 ways\n\n to be\t or not . . . é ΟΔΟΣ 'll a \n"
    "end.\nNext, e.g. www.example.com etc.\n\nMr. X \n"
)


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(tokenizer_dir, name)


def broadcast_tokenizer(spark: SparkSession, file: str | Path) -> Broadcast:
    """Broadcast a tokenizer definition so that executors do not need a copy of the file."""
    return spark.sparkContext.broadcast(Path(file).read_text(encoding="utf-8"))


class Encoder:
    """Wraps a tokenizer with a cache, producing the same ids but encoding each distinct word once.

    Falls back to encoding full texts if a word's token ids depend on the surrounding words.
    Special token strings are encoded as ordinary text, so a document cannot inject an end token.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = WordCache(self._word_ids, pa.int32(), MEMO_BYTES)
        strategies = [
            partial(self._by_words, finely=True),
            partial(self._by_words, finely=False),
        ]
        probe = pa.array([_PROBE])
        self._encode = next(
            (encode for encode in strategies if encode(probe) == self._whole(probe)),
            self._whole,
        )

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        return self._encode(texts)

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(self._ids(texts.to_pylist()), pa.list_(pa.int32()))

    def _by_words(self, texts: pa.Array, finely: bool) -> pa.ListArray:
        words = SpacedWords(texts, finely)
        return words.expand(self._memo(words.distinct))

    def _word_ids(self, words: list[str]) -> list[list[int]]:
        """Return each word's ids. Alphabetic words are encoded as one text, which is much faster."""
        alpha_words = [word for word in words if word[0] == " " and word[1:].isalpha()]
        joined_ids, separator_ids = self._ids(
            [_SEPARATOR.join([*alpha_words, ""]), _SEPARATOR]
        )
        ids_by_word, start = {}, 0
        if len(separator_ids) == 1 and joined_ids.count(separator_ids[0]) == len(
            alpha_words
        ):
            for word in alpha_words:
                stop = joined_ids.index(separator_ids[0], start)
                ids_by_word[word], start = joined_ids[start:stop], stop + 1
        remaining_words = [word for word in words if word not in ids_by_word]
        ids_by_word.update(zip(remaining_words, self._ids(remaining_words)))
        return [ids_by_word[word] for word in words]

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> Encoder:
    """Return this Python worker's shared encoder, so its word cache is reused across tasks."""
    # Spark already runs one task on each core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def encode_partition(batches: Batches, tokenizer: Broadcast, end_id: int) -> Batches:
    """Tokenize ``(doc_id, text)`` batches into ``(doc_id, n_tokens, local_start, ids)``.

    Every document ends with ``end_id``. ``local_start`` is its token offset within the partition.
    """
    local_offset = 0
    for docs in text_slices(batches, _SLICE_BYTES):
        ids = _get_worker_encoder(tokenizer.value)(docs["text"])
        offsets = ids.offsets.to_numpy().astype(np.int64)
        terminated_ids = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
        offsets += np.arange(len(offsets))
        columns = {
            "doc_id": docs["doc_id"],
            "n_tokens": np.diff(offsets),
            "local_start": local_offset + offsets[:-1],
            "ids": list_column(terminated_ids, offsets),
        }
        yield pa.record_batch(columns)
        local_offset += len(terminated_ids)
        pa.default_memory_pool().release_unused()


def partition_starts(df: DataFrame) -> DataFrame:
    """Return ``(part, part_start, part_tokens)`` using prefix sums of ``n_tokens`` per ``part``.

    There is one row per task that encoded documents, so the table is safe to broadcast.
    """
    totals = df.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    start = F.sum("part_tokens").over(Window.orderBy("part")) - col("part_tokens")
    return totals.select("part", start.alias("part_start"), "part_tokens")

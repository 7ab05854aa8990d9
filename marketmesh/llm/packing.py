"""Pack documents into fixed-length training sequences by concatenating and splitting token ids.

The first pass tokenizes each partition and records partition-local offsets. Prefix sums over the
partition totals convert these to global offsets, which the second pass uses to split sequences.
Only the few sequences that span document batches are shuffled, so their fragments can be merged.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    flatten,
    inline,
    lit,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    when,
)

from marketmesh.llm.arrays import binary_column, list_column, lengths_to_offsets
from marketmesh.llm.columns import ids_and_texts
from marketmesh.llm.tasks import Batches, map_batches, packed_rows, save_packed_rows
from marketmesh.llm.tokens import (
    encode_partition,
    partition_starts,
    broadcast_tokenizer,
)

ID_TYPE = np.dtype("<u4")

_RUN_SCHEMA = "doc_ids array<long>, lengths array<long>, n_tokens long, local_start long, ids binary"
_WINDOW_SCHEMA = (
    "sequence_id long, n_tokens long, ids binary, "
    "boundaries array<struct<offset long, length long, doc_id long, start long, doc_tokens long>>"
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    length: int = 2048,
    pad_id: int = 0,
) -> DataFrame:
    """Return one ``(sequence_id, n_tokens, ids, boundaries)`` row per sequence, numbered from 0.

    ``ids`` holds little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``. Every
    sequence but the last is full. The last is padded to ``length``, unless its ``n_tokens`` is a
    power of two. ``boundaries`` has a record for each document segment: its ``offset`` in the
    sequence, its ``length``, the ``doc_id``, its ``start`` in that document, and ``doc_tokens``.

    Documents are packed in input order, so sort or shuffle the input first if order matters. Each
    document ends with ``end_id``; null or empty text produces only that token. Long documents span
    as many sequences as needed. Duplicate rows are packed separately, null document ids are
    preserved, and empty input produces no sequences.
    """
    if length < 1:
        raise ValueError("length must be at least 1")
    tokenizer = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    encoded = map_batches(
        ids_and_texts(docs),
        _encode_runs,
        _RUN_SCHEMA,
        tokenizer=tokenizer,
        end_id=end_id,
    )
    runs = save_packed_rows(encoded.withColumn("part", spark_partition_id())).rows
    runs_with_offsets = runs.join(broadcast(partition_starts(runs)), "part").select(
        "doc_ids",
        "lengths",
        "ids",
        (col("part_start") + col("local_start")).alias("start"),
    )
    full_sequences = map_batches(
        runs_with_offsets,
        _split_into_windows,
        _WINDOW_SCHEMA,
        length=length,
        whole=True,
    )
    fragments = map_batches(
        runs_with_offsets,
        _split_into_windows,
        _WINDOW_SCHEMA,
        length=length,
        whole=False,
    )
    return full_sequences.unionByName(_merge_fragments(fragments, length, pad_id))


def document_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per document segment, with its ``sequence_id`` and ``ids``."""
    segments = sequences.select("sequence_id", "ids", inline("boundaries"))
    byte_start = col("offset") * ID_TYPE.itemsize + 1
    byte_length = col("length") * ID_TYPE.itemsize
    return segments.withColumn(
        "ids", substring("ids", byte_start.cast("int"), byte_length.cast("int"))
    )


def _merge_fragments(fragments: DataFrame, length: int, pad_id: int) -> DataFrame:
    """Concatenate the fragments of each sequence, which total at most ``length`` tokens."""
    fragment = struct(col("boundaries")[0]["offset"], "ids", "boundaries")
    grouped = fragments.groupBy("sequence_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        sort_array(collect_list(fragment)).alias("parts"),
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    padded = rpad(
        ids, length * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded).alias("ids"),
        flatten("parts.boundaries").alias("boundaries"),
    )


def _encode_runs(batches: Batches, tokenizer: Broadcast, end_id: int) -> Batches:
    """Yield one row per run (a batch of consecutive documents), with token ids concatenated."""
    for docs in encode_partition(batches, tokenizer, end_id):
        ids = docs["ids"].values.to_numpy().astype(ID_TYPE)
        row = {
            "doc_ids": list_column(docs["doc_id"], [0, len(docs)]),
            "lengths": list_column(docs["n_tokens"], [0, len(docs)]),
            "n_tokens": [len(ids)],
            "local_start": docs["local_start"][:1],
            "ids": binary_column(ids, [0, len(ids)]),
        }
        yield pa.record_batch(row)


def _split_into_windows(batches: Batches, length: int, whole: bool) -> Batches:
    """Split runs at multiples of ``length``. Yield full windows if ``whole``, else partial ones."""
    for run in packed_rows(batches):
        doc_offsets = run["start"] + lengths_to_offsets(run["lengths"])
        start, end = doc_offsets[0], doc_offsets[-1]
        window_offsets = np.union1d(
            [start, end], np.arange(start + -start % length, end, length)
        )
        segment_offsets = np.union1d(doc_offsets, window_offsets)
        doc_indices = (
            np.searchsorted(doc_offsets, segment_offsets[:-1], side="right") - 1
        )
        records = {
            "offset": segment_offsets[:-1] % length,
            "length": np.diff(segment_offsets),
            "doc_id": pa.array(run["doc_ids"], pa.int64()).take(doc_indices),
            "start": segment_offsets[:-1] - doc_offsets[doc_indices],
            "doc_tokens": np.diff(doc_offsets)[doc_indices],
        }
        boundaries = pa.record_batch(records).to_struct_array()
        windows = {
            "sequence_id": window_offsets[:-1] // length,
            "n_tokens": np.diff(window_offsets),
            "ids": binary_column(
                np.frombuffer(run["ids"], ID_TYPE), window_offsets - start
            ),
            "boundaries": list_column(
                boundaries, np.searchsorted(segment_offsets, window_offsets)
            ),
        }
        yield pa.record_batch(windows).filter(
            (np.diff(window_offsets) == length) == whole
        )

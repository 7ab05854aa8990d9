"""Remove boilerplate by deduplicating long lines that occur in many documents.

Lines are hashed to 128 bits, range-partitioned, and sorted by hash, document and position. A single
streaming pass then keeps each frequent line in its first document and drops it from the rest.
Partitioning on the full sort key avoids skew: a line found in every document spans many partitions.
The result is a small bitmap per document, computed without shuffling any text.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    desc,
    flatten,
    get,
    greatest,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from marketmesh.llm.arrays import positions_within, run_starts
from marketmesh.llm.columns import ids_and_texts, let
from marketmesh.llm.tasks import Batches, map_batches, text_slices
from marketmesh.storage.scratch import save

_LINE_HASH_COLUMNS = ("hash_high", "hash_low")
_TEXT_KEY = ("doc_id", "text_hash")
_LINE_SCHEMA = (
    "hash_high long, hash_low long, doc_id long, text_hash long, position int"
)


def build_keep_bitmaps(
    docs: DataFrame, min_length: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return ``(doc_id, text_hash, keep)`` for texts with lines to drop. Others keep every line.

    Texts of any length are split on line feeds. Lines are compared after trimming ASCII whitespace
    and ASCII-lowercasing. A line of at least ``min_length`` code points that occurs in at least
    ``min_documents`` documents is kept only in the one with the largest id, including any repeats.

    ``keep`` is a run-length encoded bitmap. It starts as "keep" and toggles at each listed
    position, so ``[2, 5]`` drops lines 2, 3 and 4 (zero-based).

    Null or empty text is treated as one empty line. Rows with the same id count as one document,
    with a separate bitmap for each distinct ``text_hash``. Rows with a null id are ignored. Empty
    input produces empty output.
    """
    texts = ids_and_texts(docs, _text_hash()).filter("doc_id IS NOT NULL")
    # Materialize first, because sampling the range boundaries scans the input a second time.
    lines = save(map_batches(texts, _hash_lines, _LINE_SCHEMA, min_length=min_length))
    sort_keys = [*_LINE_HASH_COLUMNS, desc("doc_id"), "position"]
    sorted_df = lines.rows.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    schema = f"{_LINE_SCHEMA}, is_frequent boolean, is_dropped boolean"
    flagged = save(
        map_batches(sorted_df, _scan_sorted_lines, schema, min_documents=min_documents)
    ).rows
    lines.discard()

    dropped = flagged.filter("is_dropped").select(*_TEXT_KEY, "position")
    dropped = dropped.union(_settle(flagged.filter("NOT is_dropped"), min_documents))
    positions = dropped.groupBy(*_TEXT_KEY).agg(collect_set("position").alias("at"))
    next_positions = transform("at", lambda position: position + 1)
    toggles = concat(
        array_except("at", next_positions), array_except(next_positions, "at")
    )
    return positions.select(*_TEXT_KEY, sort_array(toggles).alias("keep"))


def apply_bitmaps(
    docs: DataFrame, bitmaps: DataFrame, count_as: str | None = None
) -> DataFrame:
    """Remove the dropped lines from ``text``, preserving all rows and columns of ``docs``.

    Text becomes empty if all its lines are dropped, and null text stays null. ``count_as`` names a
    column to add or replace with the number of dropped lines.
    """
    # Nest the document in a struct to avoid column name collisions with the bitmaps.
    nested = docs.select("doc_id", _text_hash(), struct("*").alias("doc"))
    nested = nested.join(bitmaps, list(_TEXT_KEY), "left")
    text, bitmap = col("doc.text"), col("keep")
    filtered_text = when(bitmap.isNull(), text).otherwise(_filter_lines(text, bitmap))
    doc = col("doc").withField("text", filtered_text)
    if count_as is not None:
        signed_toggles = transform(
            bitmap, lambda toggle, index: toggle * (index % 2 * 2 - 1)
        )
        n_dropped = aggregate(signed_toggles, lit(0), lambda acc, x: acc + x)
        doc = doc.withField(count_as, coalesce(n_dropped, lit(0)).cast("long"))
    return nested.select(doc.alias("doc")).select("doc.*")


def _text_hash() -> Column:
    return xxhash64(col("text").cast("string")).alias("text_hash")


def _filter_lines(text: Column, bitmap: Column) -> Column:
    def select_lines(lines: Column) -> Column:
        def slice_run(index: Column) -> Column:
            start = coalesce(get(bitmap, index - 1), lit(0))
            stop = coalesce(get(bitmap, index), greatest(size(lines), start))
            return F.slice(lines, start + 1, stop - start)

        return flatten(transform(sequence(lit(0), size(bitmap), lit(2)), slice_run))

    return array_join(let(split(text, "\n"), select_lines), "\n")


def _settle(boundary_lines: DataFrame, min_documents: int) -> DataFrame:
    """Return the lines to drop among those whose hash may span batches (only a few per batch)."""
    is_frequent = bool_or("is_frequent") | (count_distinct("doc_id") >= min_documents)
    hash_stats = boundary_lines.groupBy(*_LINE_HASH_COLUMNS).agg(
        F.max("doc_id").alias("keeper"), is_frequent.alias("is_shared")
    )
    lines = boundary_lines.join(
        hash_stats.filter("is_shared"), list(_LINE_HASH_COLUMNS)
    )
    return lines.filter("doc_id != keeper").select(*_TEXT_KEY, "position")


def _hash_lines(batches: Batches, min_length: int) -> Batches:
    for docs in text_slices(batches):
        lines = pc.split_pattern(pc.ascii_lower(docs["text"]), "\n")
        keys, counts = (
            pc.ascii_trim_whitespace(lines.flatten()),
            lines.value_lengths().to_numpy(),
        )
        is_long = pc.utf8_length(keys).to_numpy() >= min_length
        keys = keys.filter(is_long).cast(pa.binary()).to_numpy(zero_copy_only=False)
        hashes = np.frombuffer(b"".join(map(xxh3_128_digest, keys)), np.int64)
        columns = {
            "hash_high": hashes[0::2],
            "hash_low": hashes[1::2],
            **{
                name: np.repeat(docs[name].to_numpy(), counts)[is_long]
                for name in _TEXT_KEY
            },
            "position": positions_within(counts)[is_long].astype(np.int32),
        }
        yield pa.record_batch(columns)


def _scan_sorted_lines(batches: Batches, min_documents: int) -> Batches:
    """Scan sorted lines and emit those to drop, plus those that their batch cannot resolve.

    A batch's first and last hash may continue in other batches. If such a hash is frequent within
    the batch, only its first document is unresolved. Otherwise fewer than ``min_documents`` are.
    """
    for lines in filter(len, batches):
        high, low, doc_ids = (
            lines[name].to_numpy() for name in (*_LINE_HASH_COLUMNS, "doc_id")
        )
        is_new_hash = run_starts(high, low)
        run = np.cumsum(is_new_hash) - 1
        is_frequent = (
            np.bincount(run, is_new_hash | run_starts(doc_ids)) >= min_documents
        )[run]
        is_dropped = is_frequent & (doc_ids != doc_ids[is_new_hash][run])
        lines = lines.append_column("is_frequent", pa.array(is_frequent))
        lines = lines.append_column("is_dropped", pa.array(is_dropped))
        yield lines.filter(is_dropped | (run == 0) | (run == run[-1]))

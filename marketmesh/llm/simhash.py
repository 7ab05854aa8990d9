"""Detect near-duplicate documents with SimHash (Charikar, 2002) and an inverted index on bytes.

Two 64-bit fingerprints within Hamming distance k match in at least 8 - k of their 8 bytes. The
index maps each (position, byte) to a posting list of fingerprints. Pairs in the same list are
candidates: their matching bytes are counted, and only pairs that reach the threshold get an exact
distance check. These optimisations introduce no false negatives:

- Such a pair's first matching byte is among the first k + 1, so only those bytes are indexed.
- Single-byte posting lists grow with the corpus. Beyond ``LIST_SIZE``, the index uses composite
  keys of two or more bytes, since the first n matching bytes are likewise among the first k + n.
- Fingerprints are deduplicated before indexing, and oversized lists are tiled across tasks.
  Each tile emits only the edges needed to connect its matches, rather than all pairs.
"""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
)
from xxhash import xxh64_intdigest

from marketmesh.llm.columns import ids_and_texts
from marketmesh.llm.components import merge_roots, with_component_ids
from marketmesh.llm.tasks import Batches, map_batches, text_slices
from marketmesh.operators.skew import salted_join
from marketmesh.session import spread
from marketmesh.storage.scratch import MaterializedResult, save

SEED = 42

# Maximum mean posting list length, and minimum number of entries per tile side.
LIST_SIZE = 2_048
MIN_TILE_SIDE = 256

_BYTES = 8


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``(doc_id, fingerprint)``, setting each bit that over half of the shingle hashes set.

    Text is split on ASCII whitespace and only A to Z are lowercased. Every shingle, including
    duplicates, is hashed as the XXH64 of its space-joined words. Text shorter than
    ``shingle_words`` forms a single shingle. Null text or text without words has fingerprint 0.
    The 64-bit fingerprint is returned as a signed long.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    schema = "doc_id long, fingerprint long"
    return map_batches(
        ids_and_texts(docs), _fingerprints, schema, shingle_words=shingle_words
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    minimum id in the connected component. Texts without words are matched like any others.
    Duplicate rows get the same result. A row with a null id is assigned to a component but never
    determines its id. Empty input produces no rows.
    """
    return fingerprint_groups(fingerprints(docs, shingle_words), max_distance)


def fingerprint_groups(doc_fingerprints: DataFrame, max_distance: int = 3) -> DataFrame:
    """Compute ``near_duplicate_groups`` from precomputed or stored ``fingerprints``."""
    if not 0 <= max_distance < _BYTES:
        raise ValueError(f"max_distance must lie between 0 and {_BYTES - 1}")
    doc_fingerprints = save(doc_fingerprints.select("doc_id", "fingerprint")).rows
    distinct_fingerprints = save(
        doc_fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    tiles = _tiles(distinct_fingerprints, max_distance)
    edges = map_batches(
        tiles, _link_tiles, "src long, dst long", max_distance=max_distance
    )
    components = with_component_ids(
        distinct_fingerprints.rows, "fingerprint", save(edges)
    ).drop("first_id")
    return salted_join(doc_fingerprints, components, ["fingerprint"]).select(
        *doc_fingerprints.columns, "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the document with the minimum id in each near-duplicate group, preserving all columns.

    Rows are deduplicated by id. Rows with a null id cannot represent a group and are dropped.
    """
    groups = near_duplicate_groups(docs, shingle_words, max_distance)
    canonical_ids = groups.filter("doc_id = component_id").select("doc_id")
    canonical_docs = docs.select("doc_id", struct("*").alias("doc")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc.text"))
    return (
        canonical_docs.withColumn("copy", row_number).filter("copy = 1").select("doc.*")
    )


def _tiles(distinct_fingerprints: MaterializedResult, max_distance: int) -> DataFrame:
    """Build index tiles: ``rows`` to compare with ``columns``, or with each other if it is empty."""
    n_key_bytes = 1
    while (
        distinct_fingerprints.count > LIST_SIZE * 256**n_key_bytes
        and n_key_bytes < _BYTES - max_distance
    ):
        n_key_bytes += 1
    tile_side = max(MIN_TILE_SIDE, 2 * distinct_fingerprints.count // 256**n_key_bytes)

    index_keys = []
    for mask_id, positions in enumerate(
        combinations(range(max_distance + n_key_bytes), n_key_bytes)
    ):
        mask = bytes(255 * (position in positions) for position in range(_BYTES))
        masked = col("fingerprint").bitwiseAND(
            int.from_bytes(mask, "little", signed=True)
        )
        index_keys.append(
            struct(lit(mask_id).alias("positions"), masked.alias("bytes"))
        )
    postings = distinct_fingerprints.rows.select(
        "fingerprint", inline(array(*index_keys))
    )
    key_cols = ["positions", "bytes"]
    bucket_counts = postings.groupBy(*key_cols).agg(
        ceil(count("*") / tile_side).cast("int").alias("pieces")
    )
    skewed_keys = save(bucket_counts.filter("pieces > 1")).rows

    n_buckets = coalesce("pieces", lit(1))
    salted = postings.join(skewed_keys, key_cols, "left").select(
        *postings.columns,
        pmod(F.hash("fingerprint"), n_buckets).alias("piece"),
        explode(sequence(lit(0), n_buckets - 1)).alias("other"),
    )
    salted = salted.select(
        *postings.columns,
        least("piece", "other").alias("row"),
        greatest("piece", "other").alias("column"),
        (col("piece") <= col("other")).alias("is_row"),
    )
    tile_key_cols = [*key_cols, "row", "column"]
    tiles = (
        spread(salted, *tile_key_cols)
        .groupBy(*tile_key_cols)
        .agg(
            collect_list(when(col("is_row"), col("fingerprint"))).alias("rows"),
            collect_list(when(~col("is_row"), col("fingerprint"))).alias("columns"),
        )
    )
    return tiles.select("rows", "columns").filter(size("rows") + size("columns") > 1)


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]


def _fingerprints(batches: Batches, shingle_words: int) -> Batches:
    for docs in text_slices(batches):
        texts = docs["text"].cast(pa.binary()).to_numpy(zero_copy_only=False)
        doc_fingerprints = np.fromiter(
            map(_fingerprint, texts, repeat(shingle_words)), np.int64
        )
        yield pa.record_batch(
            {"doc_id": docs["doc_id"], "fingerprint": doc_fingerprints}
        )


def _find_close_pairs(
    rows: np.ndarray, columns: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices of pairs within ``max_distance`` bits, prefiltering by matching byte count."""
    match_counts = np.zeros((len(rows), len(columns)), np.uint8)
    for shift in range(0, 64, 8):
        left = (rows >> shift).astype(np.uint8)
        right = (columns >> shift).astype(np.uint8)
        match_counts += (left[:, None] == right).view(np.uint8)
    left, right = np.divmod(
        np.flatnonzero(match_counts >= _BYTES - max_distance), len(columns)
    )
    is_close = (
        np.bitwise_count((rows[left] ^ columns[right]).view(np.uint64)) <= max_distance
    )
    return left[is_close], right[is_close]


def _link_tiles(batches: Batches, max_distance: int) -> Batches:
    for tiles in filter(len, batches):
        edges = []
        for rows, columns in zip(tiles["rows"], tiles["columns"]):
            nodes = np.concatenate([rows.values.to_numpy(), columns.values.to_numpy()])
            column_offset = len(rows) if len(columns) else 0
            left, right = _find_close_pairs(
                nodes[: len(rows)], nodes[column_offset:], max_distance
            )
            roots = nodes[
                merge_roots(np.arange(len(nodes)), left, column_offset + right)
            ]
            edges.append(np.stack([nodes, roots])[:, nodes != roots])
        yield pa.record_batch(list(np.hstack(edges)), names=["src", "dst"])

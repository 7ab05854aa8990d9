"""Exact top-k search by integer inner product, on a bit-sliced index.

Rows are hash-partitioned into segments and queries into blocks, both of a fixed target size. A tile
scores one block against one segment with bitmap arithmetic and emits k rows per query. Nothing is
broadcast, so either side may be of any size; the cost is proportional to the product of the two.
"""

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from marketmesh.llm import bit_slices
from marketmesh.llm.arrays import padded_matrix
from marketmesh.llm.columns import ids_and_vectors
from marketmesh.llm.tasks import Batches, map_batches, packed_rows, save_packed_rows
from marketmesh.operators.ordering import top_per_group
from marketmesh.session import spread
from marketmesh.storage.package import ship_package

SEGMENT_ROWS = 8_192
BLOCK_QUERIES = 1_024

# Top-k selection runs on this many queries at a time to bound the memory used by ties.
_SELECTION_QUERIES = 128


class BitSlicedIndex:
    """A vector index that quantises each component x to ``floor(scale * x)``, one bitmap per bit.

    Query and candidate rows are dropped if the id or vector is null, or if a component is null or
    not finite. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the
    lexicographically smallest vector. If either side is empty, there are no results.
    """

    def __init__(self, vectors: DataFrame, scale: float = 64):
        self._scale = scale
        segments, self._segment_count = _quantize_and_pack(
            vectors, SEGMENT_ROWS, scale, bit_slices.to_slices
        )
        self._segments = save_packed_rows(segments).rows

    def search(self, queries: DataFrame, k: int, skip_own_id: bool = True) -> DataFrame:
        """Return up to ``k`` top matches per query as ``(query_id, rank, vec_id, score)``.

        Ranks start at 1 and ties go to the smaller id. Fails if the vector norms are so large that
        a score could overflow 64 bits.
        """
        if k < 1:
            raise ValueError("k must be at least 1")
        blocks, block_count = _quantize_and_pack(
            queries, BLOCK_QUERIES, self._scale, np.asarray
        )
        group_id = col("number")
        last_tile = self._segment_count * block_count - 1
        segment_tile_ids = sequence(
            group_id * block_count, (group_id + 1) * block_count - 1
        )
        block_tile_ids = sequence(group_id, lit(last_tile), lit(block_count))
        tiles = _replicate_to_tiles(self._segments, "segment", segment_tile_ids).join(
            _replicate_to_tiles(blocks, "block", block_tile_ids).hint("merge"), "tile"
        )
        schema = "query_id long, vec_id long, score long"
        candidates = map_batches(
            tiles, _search_tiles, schema, k=k, skip_own_id=skip_own_id
        )
        ranked = top_per_group(candidates, ["query_id"], [desc("score"), "vec_id"], k)
        return ranked.select("query_id", "rank", "vec_id", "score")


def _replicate_to_tiles(packed_df: DataFrame, name: str, tile_ids: Column) -> DataFrame:
    return spread(
        packed_df.select(struct("*").alias(name), explode(tile_ids).alias("tile")),
        "tile",
    )


def _quantize_and_pack(
    vectors: DataFrame,
    size: int,
    scale: float,
    encode: Callable[[np.ndarray], np.ndarray],
) -> tuple[DataFrame, int]:
    """Quantise and pack about ``size`` vectors per row. Return the rows and the group count."""
    ship_package(vectors.sparkSession)
    group_count = max(1, ceil(vectors.count() / size))

    def pack_group(rows: pa.Table) -> pa.Table:
        ids = rows["vec_id"].to_numpy()
        values = np.floor(scale * padded_matrix(rows["embedding"].combine_chunks()))
        order = np.argsort(ids)
        max_norm = np.linalg.norm(values, axis=1).max()
        if max_norm >= 2**62:
            raise OverflowError(
                "a quantised vector does not fit 64 bits; use a smaller scale"
            )
        data = encode(values[order].astype(np.int64))
        row = {
            "number": rows["number"][:1],
            "ids": [ids[order].tobytes()],
            "data": [data.tobytes()],
            "shape": [list(data.shape)],
            "longest": [max_norm],
        }
        return pa.table(row)

    group_id = pmod(xxhash64("vec_id"), lit(group_count))
    # Deduplicate by id before the shuffle, so that a repeated id cannot skew its group.
    grouped_by_id = ids_and_vectors(vectors).dropna().groupBy("vec_id")
    deduplicated = grouped_by_id.agg(F.min("embedding").alias("embedding")).withColumn(
        "number", group_id
    )
    schema = "number long, ids binary, data binary, shape array<long>, longest double"
    return deduplicated.groupBy("number").applyInArrow(pack_group, schema), group_count


def _search_tiles(batches: Batches, k: int, skip_own_id: bool) -> Batches:
    for tile in packed_rows(batches):
        segment, block = tile["segment"], tile["block"]
        ids, query_ids = (
            np.frombuffer(side["ids"], np.int64) for side in (segment, block)
        )
        slices = np.frombuffer(segment["data"], np.uint64).reshape(segment["shape"])
        weights = np.frombuffer(block["data"], np.int64).reshape(block["shape"])
        # The product of the norms bounds the inner product (Cauchy-Schwarz). Add one sign bit.
        bits = ceil(segment["longest"] * block["longest"] * (1 + 1e-9)).bit_length() + 1
        if bits > 64:
            raise OverflowError("scores may not fit 64 bits; use a smaller scale")
        sums = bit_slices.weighted_sums(slices, weights, bits)
        for start in range(0, len(query_ids), _SELECTION_QUERIES):
            query_batch = slice(start, start + _SELECTION_QUERIES)
            eligible = (query_ids[query_batch, None] != ids) | (not skip_own_id)
            queries, rows = bit_slices.top_rows(
                sums[:, query_batch], bit_slices.to_bitmaps(eligible), k
            )
            columns = {
                "query_id": query_ids[query_batch][queries],
                "vec_id": ids[rows],
                "score": bit_slices.values_at(sums[:, query_batch], queries, rows),
            }
            yield pa.record_batch(columns)

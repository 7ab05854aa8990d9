"""Store a tokenized corpus in Parquet, laid out for predicate pushdown and column pruning.

``documents/`` has one row per document, with its token ids as a list column, sorted by ``doc_id``
within and across files. ``parts/`` has one row per file with its global token offset, so no file is
rewritten to add offsets. It is written last, so its presence marks the store as complete.
Row groups and pages are small and every column has a page index. Filters on document ids or offsets
therefore skip files, row groups and pages, and reading the lengths never scans the tokens.
"""

from dataclasses import dataclass
from pathlib import Path
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
)

from marketmesh.llm.columns import ids_and_texts
from marketmesh.llm.tasks import dropping_shuffles, map_batches
from marketmesh.llm.tokens import (
    encode_partition,
    partition_starts,
    broadcast_tokenizer,
)

_ENCODED_SCHEMA = "doc_id long, n_tokens long, local_start long, ids array<int>"
_SCHEMAS = {
    "documents": f"{_ENCODED_SCHEMA}, local_stop long, part int",
    "parts": "part int, part_start long, part_tokens long",
}


@dataclass(frozen=True)
class StorageLayout:
    """Parquet settings. Dictionary encoding suits natural text; delta suits ids close in value."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 * 2**20
    page_bytes: int = 256 * 2**10
    page_rows: int = 256

    def options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(f"unknown encoding {self.encoding!r}")
        return {
            "compression": "zstd",
            # The v2 writer stores integers as bit-packed deltas when dictionary encoding is off.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            # Document lengths vary so much that Parquet's estimates would overshoot both limits.
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


class TokenStore:
    """Reads and writes a directory of token ids on any file system that Spark can access."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, str(path)

    def write(
        self,
        docs: DataFrame,
        tokenizer_file: str | Path,
        end_id: int,
        layout: StorageLayout = StorageLayout(),
    ) -> None:
        """Tokenize full documents into a new store. Fails if the store already exists.

        Each document ends with ``end_id``; null or empty text produces only that token. Rows with
        duplicate ids are all stored, ordered by text, and null ids sort first. Empty input produces
        an empty store.
        """
        partitioned = ids_and_texts(docs).repartitionByRange("doc_id")
        encoded = map_batches(
            partitioned.sortWithinPartitions("doc_id", "text"),
            encode_partition,
            _ENCODED_SCHEMA,
            tokenizer=broadcast_tokenizer(self.spark, tokenizer_file),
            end_id=end_id,
        )
        local_stop = col("local_start") + col("n_tokens")
        output = encoded.withColumns(
            {"local_stop": local_stop, "part": spark_partition_id()}
        )
        with dropping_shuffles(self.spark):
            output.write.options(**layout.options()).parquet(f"{self.path}/documents")
        partition_starts(self._table("documents")).write.parquet(f"{self.path}/parts")

    def documents(self) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, ids)``, where ``start`` is the global token offset.

        Filters on ``doc_id`` and column selections are pushed down to the Parquet reader.
        """
        return self._placed(lit(True))

    def token_range(self, start: int, stop: int) -> DataFrame:
        """Return the token ids at offsets ``[start, stop)`` as ``(doc_id, start, ids)`` rows."""
        part_start = col("part_start")
        part_stop = expr("part_start + part_tokens")
        overlapping_parts = self._table("parts").filter(
            (part_start < stop) & (part_stop > start)
        )
        part_info = struct("part", "part_start")
        first, last = overlapping_parts.agg(F.min(part_info), F.max(part_info)).first()
        overlaps, part = lit(False), col("part")
        if first is not None and start < stop:
            overlaps = (
                part.between(first.part, last.part)
                & ((part > first.part) | (col("local_stop") > start - first.part_start))
                & ((part < last.part) | (col("local_start") < stop - last.part_start))
            )
        slice_start = greatest("start", lit(start))
        slice_stop = least(col("start") + col("n_tokens"), lit(stop))
        ids = F.slice(
            "ids",
            (slice_start - col("start") + 1).cast("int"),
            (slice_stop - slice_start).cast("int"),
        )
        return self._placed(overlaps).select(
            "doc_id", slice_start.alias("start"), ids.alias("ids")
        )

    def _placed(self, condition: Column) -> DataFrame:
        docs = self._table("documents").filter(condition)
        start = (col("part_start") + col("local_start")).alias("start")
        docs_with_offsets = docs.join(broadcast(self._table("parts")), "part")
        return docs_with_offsets.select("doc_id", start, "n_tokens", "ids")

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.schema(_SCHEMAS[name]).parquet(f"{self.path}/{name}")

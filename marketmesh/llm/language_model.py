"""Score documents by n-grams smoothed with deleted interpolation (Jelinek and Mercer, 1980).

    P_n(word | context) = weight * count(context, word) / count(context) + (1 - weight) * P_n-1

``P_0`` is uniform over the vocabulary plus one unknown word. The weight depends on the n-gram order
and the context frequency, bucketed by powers of two. Weights are fitted by leave-one-out
estimation: each training document is removed from the counts and predicted from the rest.

The model grows with the corpus, so it stays distributed. The corpus is split into blocks. Each
block pre-aggregates its n-gram counts, sends them to the shard that owns their hash range, and
receives the corpus totals in the same order. Frequent n-grams therefore cause no skew, and each
shuffled row carries a whole array of n-grams. N-grams are identified by 64-bit hashes, so with
10^12 distinct n-grams about one in 18 million shares its count with another due to a collision.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import islice
from math import ceil
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id
from xxhash import xxh3_64_intdigest

from marketmesh.llm import arrays
from marketmesh.llm.columns import ids_and_texts
from marketmesh.llm.tasks import (
    Batches,
    dropping_shuffles,
    map_batches,
    packed_rows,
    save_packed_rows,
    text_slices,
)
from marketmesh.storage.scratch import MaterializedResult

# Approximate upper bound on the entries that a shard aggregates in memory.
SHARD_ENTRIES = 2_000_000
BUCKETS = 64

# Held-out tokens are binned by the ratio of their two estimates, with 16 bins per power of two
# from 2^-64 to 2^64. This fixed-size histogram is sufficient to fit the weights.
_STEPS_PER_OCTAVE = 16
_RATIOS = np.exp2(np.arange(-64, 64, 1 / _STEPS_PER_OCTAVE))

_START_OF_TEXT = 0x9E3779B97F4A7C15

_BLOCK_SCHEMA = (
    "doc_ids array<long>, is_training array<boolean>, lengths array<int>, vocabulary binary, "
    "words binary, tokens long, train_tokens long, train_documents long"
)
_SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class Mixture:
    """In-memory model parameters: training totals and weights by order and context bucket."""

    train_tokens: int
    train_documents: int
    vocabulary_size: int
    weights: tuple[np.ndarray, ...] = ()

    def interpolate(
        self,
        order: int,
        counts: np.ndarray,
        ctx_counts: np.ndarray,
        lower_prob: np.ndarray | float,
    ) -> np.ndarray:
        weight = self.weights[order - 1][_context_buckets(order, ctx_counts)]
        return lower_prob + weight * (counts / np.maximum(ctx_counts, 1) - lower_prob)


@dataclass(frozen=True)
class CorpusModel:
    """A corpus in scratch storage, its n-gram training counts, and the fitted mixture."""

    blocks: DataFrame
    counts: Sequence[DataFrame]
    mixture: Mixture

    def scores(self) -> DataFrame:
        """Return one row per input row, with the log10 probability of its text as ``score``.

        ``n_tokens`` counts all tokens and ``n_known`` those seen in training. ``base_score`` is the
        score under a unigram model with add-one smoothing, a baseline that needs no fitting.
        """
        scored = self.per_block(_score, _SCORES_SCHEMA)
        return scored.select(
            *scored.columns[:4],
            lit(self.mixture.train_tokens).cast("long").alias("train_tokens"),
            "base_score",
            "score",
            F.pow(10.0, -col("score") / col("n_tokens")).alias("perplexity"),
        )

    def per_block(self, func: Callable[..., pa.Table], schema: str) -> DataFrame:
        """Apply ``func(block, n-gram totals by order, mixture)`` to every block."""
        mixture = self.mixture
        orders = range(1, len(self.counts) + 1)

        def process_block(packed: pa.Table, responses: pa.Table) -> pa.Table:
            responses = responses.sort_by("shard")
            by_order = (
                responses.filter(pc.field("order") == order)["totals"]
                for order in orders
            )
            totals = [_unpack(column.combine_chunks()) for column in by_order]
            return func(_Block(packed.to_pylist()[0]), totals, mixture)

        responses = reduce(DataFrame.union, self.counts).groupBy("block")
        return (
            self.blocks.groupBy("block")
            .cogroup(responses)
            .applyInArrow(process_block, schema)
        )


def fit_corpus(docs: DataFrame, held_out: Column, order: int = 3) -> CorpusModel:
    """Fit a model of n-grams up to ``order`` on the documents that are not ``held_out``.

    Text is ASCII-lowercased and split on ASCII whitespace, and an end token is appended. Null or
    empty text yields only the end token, and text is never truncated. Duplicate rows each count,
    null ids pass through, and a null ``held_out`` condition is treated as false.
    With no training documents, every token is the unknown word and has probability 1.
    """
    if order < 1:
        raise ValueError("order must be at least 1")
    texts = ids_and_texts(docs, (~coalesce(held_out, lit(False))).alias("is_training"))
    metric_columns = ("tokens", "train_tokens", "train_documents")
    packed = map_batches(texts, _pack_blocks, _BLOCK_SCHEMA)
    materialized = save_packed_rows(
        packed.withColumn("block", monotonically_increasing_id()),
        **{name: coalesce(F.sum(name), lit(0)) for name in metric_columns},
    )
    blocks = materialized.rows.drop(*metric_columns)
    stats = materialized.measures
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    shards = max(parallelism, ceil(stats["tokens"] / SHARD_ENTRIES))
    results = [_count(blocks, n, shards) for n in range(1, order + 1)]
    counts = [result.rows.drop("seen") for result in results]

    mixture = Mixture(
        stats["train_tokens"], stats["train_documents"], results[0].measures["seen"]
    )
    for n in range(1, order + 1):
        weights = _fit_top_order(CorpusModel(blocks, counts[:n], mixture))
        mixture = replace(mixture, weights=(*mixture.weights, weights))
    return CorpusModel(blocks, counts, mixture)


def expectation_maximisation(
    buckets: np.ndarray, ratios: np.ndarray, counts: np.ndarray, tolerance: float = 1e-7
) -> np.ndarray:
    """Estimate the higher-order weight that maximises held-out likelihood in each bucket.

    ``counts`` is the number of tokens whose higher-order estimate is ``ratios`` times the
    lower-order one. Each side gets a pseudocount of 0.5 so that no weight reaches 1. Empty buckets
    are interpolated from their neighbours, and bucket 0 (unseen context) has weight 0.
    """
    totals = np.bincount(buckets, counts, BUCKETS)
    weights, delta = np.full(BUCKETS, 0.5), 1.0
    while delta > tolerance:
        higher = weights[buckets] * ratios
        expected = np.bincount(
            buckets, counts * higher / (higher + 1 - weights[buckets]), BUCKETS
        )
        previous = weights
        weights = (expected + 0.5) / (totals + 1)
        delta = np.abs(weights - previous).max()
    if len(observed := np.flatnonzero(totals)):
        weights = np.interp(np.arange(BUCKETS), observed, weights[observed])
    weights[0] = 0
    return weights


def _count(blocks: DataFrame, order: int, shards: int) -> MaterializedResult:
    """Compute training totals for each block's distinct n-grams, one row per block and shard."""
    schema = "block long, shard int, hashes binary, counts binary"
    requests = map_batches(
        blocks, _build_shard_requests, schema, order=order, shards=shards
    )
    schema = "block long, shard int, totals binary, seen long"
    responses = map_batches(
        requests.repartitionById(shards, "shard"), _answer_shard_requests, schema
    )
    n_distinct = coalesce(F.sum("seen"), lit(0))
    return save_packed_rows(responses.withColumn("order", lit(order)), seen=n_distinct)


def _fit_top_order(model: CorpusModel) -> np.ndarray:
    with dropping_shuffles(model.blocks.sparkSession):
        block_histograms = model.per_block(
            _count_leave_one_out, "cell long, tokens long"
        )
        histogram = (
            block_histograms.groupBy("cell")
            .agg(F.sum("tokens").alias("tokens"))
            .toArrow()
        )
    cells, counts = (column.to_numpy() for column in histogram.sort_by("cell").columns)
    buckets, bins = np.divmod(cells, len(_RATIOS))
    return expectation_maximisation(buckets, _RATIOS[bins], counts)


def _context_buckets(order: int, ctx_counts: np.ndarray) -> np.ndarray:
    """Bucket context counts by bit length. All unigrams share the same empty context."""
    return np.minimum(ctx_counts, 1) if order == 1 else np.frexp(ctx_counts)[1]


def _unpack(column: pa.Array) -> np.ndarray:
    return arrays.from_varints(arrays.flat_bytes(column)[0])


class _GroupedHashes:
    """Hashes grouped into runs of equal values, sorted by hash and then by original position."""

    def __init__(self, hashes: np.ndarray):
        # Sorting with the position in the low bits is several times faster than a stable argsort.
        position_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
        packed = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        packed.sort()
        self.positions = (packed & position_mask).view(np.int64)
        sorted_hashes = hashes[self.positions]
        if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
            sort_order = np.argsort(sorted_hashes, kind="stable")
            self.positions = self.positions[sort_order]
            sorted_hashes = sorted_hashes[sort_order]
        self.starts = arrays.run_starts(sorted_hashes)
        self.distinct = sorted_hashes[self.starts]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` grouped by hash."""
        prefix_sums = arrays.lengths_to_offsets(values[self.positions])
        return np.diff(prefix_sums[np.append(self.starts, True)])

    def spread(
        self, values: np.ndarray, starts: np.ndarray | None = None
    ) -> np.ndarray:
        """Scatter each run's value back to the original positions of its members."""
        result = np.empty(len(self.positions), values.dtype)
        result[self.positions] = values[
            np.cumsum(self.starts if starts is None else starts) - 1
        ]
        return result

    def repeats_within(self, doc_indices: np.ndarray) -> np.ndarray:
        """Return the within-document frequency of the hash at each position."""
        starts = self.starts | arrays.run_starts(doc_indices[self.positions])
        return self.spread(arrays.run_lengths(starts), starts)


class _Block:
    """Complete documents concatenated into one sequence of token hashes."""

    def __init__(self, row: dict[str, Any]):
        self.doc_ids = pa.array(row["doc_ids"], pa.int64())
        self.is_training = np.array(row["is_training"])
        self.lengths = np.array(row["lengths"], np.int64)
        self.starts = arrays.lengths_to_offsets(self.lengths)[:-1]
        token_ids = arrays.from_varints(np.frombuffer(row["words"], np.uint8))
        self._hashes = np.frombuffer(row["vocabulary"], np.uint64)[token_ids]

    def per_token(self, values: np.ndarray) -> np.ndarray:
        return np.repeat(values, self.lengths)

    def per_document(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token, using ``fill_value`` at the start of each document."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def ngrams(self) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each token, for n = 1, 2, and so on."""
        hashes = self._hashes
        while True:
            yield hashes
            hashes = (
                arrays.splitmix64_mix(self.previous(hashes, _START_OF_TEXT))
                + self._hashes
            )


def _pack_blocks(batches: Batches) -> Batches:
    for docs in text_slices(batches):
        # Append a space so the split ends with an empty string, which serves as the end token.
        text = pc.ascii_trim_whitespace(pc.ascii_lower(docs["text"].cast(pa.string())))
        text = pc.ascii_ltrim_whitespace(pc.binary_join_element_wise(text, "", " "))
        tokens = pc.ascii_split_whitespace(text)
        encoded = tokens.flatten().dictionary_encode()
        lengths = tokens.value_lengths().to_numpy()
        vocabulary = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        is_training = docs["is_training"].to_numpy(zero_copy_only=False)
        row = {
            "doc_ids": arrays.list_column(docs["doc_id"], [0, len(docs)]),
            "is_training": [is_training],
            "lengths": [lengths],
            "vocabulary": [
                np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64).tobytes()
            ],
            "words": [arrays.to_varints(encoded.indices.to_numpy())[0].tobytes()],
            "tokens": [len(encoded)],
            "train_tokens": [int(lengths[is_training].sum())],
            "train_documents": [int(is_training.sum())],
        }
        yield pa.record_batch(row)


def _build_shard_requests(batches: Batches, order: int, shards: int) -> Batches:
    lower_bounds = np.arange(shards, dtype=np.uint64) * np.uint64((2**64 - 1) // shards)
    for row in packed_rows(batches):
        block = _Block(row)
        ngrams = _GroupedHashes(next(islice(block.ngrams(), order - 1, None)))
        counts, count_offsets = arrays.to_varints(
            ngrams.sums(block.per_token(block.is_training))
        )
        offsets = np.append(
            np.searchsorted(ngrams.distinct, lower_bounds), len(ngrams.distinct)
        )
        shard_ids = np.flatnonzero(np.diff(offsets))
        offsets = np.unique(offsets)
        columns = {
            "block": np.full(len(shard_ids), row["block"]),
            "shard": shard_ids.astype(np.int32),
            "hashes": arrays.binary_column(ngrams.distinct, offsets),
            "counts": arrays.binary_column(counts, count_offsets[offsets]),
        }
        yield pa.record_batch(columns)


def _answer_shard_requests(batches: Batches) -> Batches:
    """Emit totals per request. The first row also counts the shard's distinct training n-grams."""
    if not (requests := list(batches)):
        return
    requests = pa.concat_batches(requests)
    hashes, offsets = arrays.flat_bytes(requests["hashes"])
    ngrams = _GroupedHashes(hashes.view(np.uint64))
    totals = ngrams.sums(_unpack(requests["counts"]))
    encoded_totals, total_offsets = arrays.to_varints(ngrams.spread(totals))
    n_distinct = np.zeros(len(requests), np.int64)
    n_distinct[0] = np.count_nonzero(totals)
    columns = {
        "block": requests["block"],
        "shard": requests["shard"],
        "totals": arrays.binary_column(encoded_totals, total_offsets[offsets // 8]),
        "seen": n_distinct,
    }
    yield pa.record_batch(columns)


def _count_leave_one_out(
    block: _Block, totals: Sequence[np.ndarray], mixture: Mixture
) -> pa.Table:
    """Count training tokens by bucket and ratio, leaving each token's own document out."""
    doc_indices = block.per_token(np.arange(len(block.lengths), dtype=np.int32))
    is_training = block.per_token(block.is_training)
    ctx_counts = block.per_token(mixture.train_tokens - block.lengths) * is_training
    lower_prob = np.full(len(doc_indices), 1 / (mixture.vocabulary_size + 1))
    for order, (order_totals, hashes) in enumerate(zip(totals, block.ngrams()), 1):
        ngrams = _GroupedHashes(hashes)
        counts = (
            ngrams.spread(order_totals) - ngrams.repeats_within(doc_indices)
        ) * is_training
        if order < len(totals):
            lower_prob = mixture.interpolate(order, counts, ctx_counts, lower_prob)
            ctx_counts = (
                block.previous(counts, mixture.train_documents - 1) * is_training
            )

    known = np.flatnonzero(ctx_counts)
    ratios = np.maximum(
        counts[known] / ctx_counts[known] / lower_prob[known], _RATIOS[0]
    )
    bins = np.rint(np.log2(ratios / _RATIOS[0]) * _STEPS_PER_OCTAVE).astype(np.int64)
    histogram = np.bincount(
        _context_buckets(len(totals), ctx_counts[known]) * len(_RATIOS) + bins
    )
    return pa.table(
        {"cell": np.flatnonzero(histogram), "tokens": histogram[histogram > 0]}
    )


def _score(block: _Block, totals: Sequence[np.ndarray], mixture: Mixture) -> pa.Table:
    columns = {
        "doc_id": block.doc_ids,
        "held_out": ~block.is_training,
        "n_tokens": block.lengths,
    }
    ctx_counts = np.array([mixture.train_tokens])
    probability = 1 / (mixture.vocabulary_size + 1)
    for order, (order_totals, hashes) in enumerate(zip(totals, block.ngrams()), 1):
        counts = _GroupedHashes(hashes).spread(order_totals)
        if order == 1:
            add_one_prob = (counts + 1) / (
                mixture.train_tokens + mixture.vocabulary_size + 1
            )
            columns["n_known"] = block.per_document(np.minimum(counts, 1))
            columns["base_score"] = block.per_document(np.log10(add_one_prob))
        probability = mixture.interpolate(order, counts, ctx_counts, probability)
        # Every token but the end token has one successor, so n-gram counts are also context counts.
        ctx_counts = block.previous(counts, mixture.train_documents)
    return pa.table(columns | {"score": block.per_document(np.log10(probability))})

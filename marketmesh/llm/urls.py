"""Allow or block pages by URL, using explicit rules first and a trained model as the fallback.

The model is a logistic regression on hashed character n-grams of the host and the path. It is
fitted on a bounded sample of labelled URLs. Classification is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
    xxhash64,
)

from marketmesh.llm.additive_model import logistic
from marketmesh.llm.arrays import splitmix64_mix
from marketmesh.llm.model_files import read_model, write_model
from marketmesh.storage.package import ship_package

NGRAM_SIZES = (3, 4, 5)
HASH_BUCKETS = 2**18

_MODEL_INPUTS = {"ngram_sizes": list(NGRAM_SIZES), "hash_buckets": HASH_BUCKETS}
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_URL_BATCH_SIZE = 2_048


class Rule(NamedTuple):
    """Allow or block URLs on a host and all its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A to Z."""
    host = coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1), lit(""))
    return translate(host, ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return coalesce(regexp_extract(url, _HOST_AND_PATH_PATTERN, 2), lit(""))


@dataclass(frozen=True)
class UrlModel:
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        labelled_df: DataFrame,
        max_examples: int = 10_000,
        reg_param: float = 1e-4,
        steps: int = 150,
    ) -> UrlModel:
        """Fit the model on ``(url, blocked)`` rows with balanced class weights.

        At most ``max_examples`` distinct rows are sampled by hash. Rows with a null are dropped.
        With no training examples, every URL gets probability 0.5 and none is blocked.
        """
        url = col("url")
        label = col("blocked").cast("boolean").cast("int")
        examples = labelled_df.dropna(subset=["url", "blocked"]).select(
            extract_host(url).alias("host"),
            extract_path(url).alias("path"),
            label.alias("label"),
        )
        sort_keys = [xxhash64(*examples.columns), *examples.columns]
        sample = examples.distinct().orderBy(*sort_keys).limit(max_examples).toArrow()
        labels = sample["label"].to_numpy()
        sample_weights = 0.5 / np.bincount(labels)[labels]
        rows, buckets, values = _extract_features(
            sample["host"].to_pylist(), sample["path"].to_pylist()
        )
        active_buckets, columns = np.unique(buckets, return_inverse=True)

        # Nesterov's method. Rows have a squared L2 norm of at most 3, so a step size of 1 is safe.
        lookahead = current = np.zeros(len(active_buckets) + 1)
        for step in range(steps):
            log_odds = lookahead[-1] + np.bincount(
                rows, values * lookahead[columns], len(labels)
            )
            errors = sample_weights * (logistic(log_odds) - labels)
            gradient = (
                np.bincount(columns, values * errors[rows], len(active_buckets))
                + reg_param * lookahead[:-1]
            )
            previous = current
            current = lookahead - np.append(gradient, errors.sum()) / (1 + reg_param)
            lookahead = current + step / (step + 3) * (current - previous)
        weights = np.zeros(HASH_BUCKETS, np.float32)
        weights[active_buckets] = current[:-1]
        return cls(weights, float(current[-1]))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the intercept and nonzero weights to a JSON file. Fails if the file exists."""
        active_buckets = np.flatnonzero(self.weights)
        fields = {
            "intercept": self.intercept,
            "buckets": active_buckets,
            "weights": self.weights[active_buckets],
        }
        write_model(spark, path, _MODEL_INPUTS, fields)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> UrlModel:
        """Load a model written by ``save``. Its probabilities match the original's exactly."""
        fields = read_model(spark, path, _MODEL_INPUTS)
        weights = np.zeros(HASH_BUCKETS, np.float32)
        weights[fields["buckets"]] = fields["weights"]
        return cls(weights, fields["intercept"])

    def probabilities(self, hosts: Sequence[str], paths: Sequence[str]) -> np.ndarray:
        """Return the probability that each URL should be blocked."""
        log_odds = np.full(len(hosts), self.intercept)
        for start in range(0, len(hosts), _URL_BATCH_SIZE):
            batch = slice(start, start + _URL_BATCH_SIZE)
            rows, buckets, values = _extract_features(hosts[batch], paths[batch])
            np.add.at(log_odds[batch], rows, values * self.weights[buckets])
        return logistic(log_odds)


def classify_urls(
    pages: DataFrame, model: UrlModel, rules: Sequence[Rule] = ()
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability``.

    The longest rule matching ``url`` applies, with block rules taking precedence on ties. If none
    matches, ``rule`` is null and the URL is blocked when its probability exceeds 0.5. A null URL or
    one without ``://`` has an empty host and path. Every row is classified, including duplicates.
    """
    ship_package(pages.sparkSession)

    @arrow_udf("double")
    def block_probability(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(hosts.to_pylist(), paths.to_pylist()))

    url = col("url").cast("string")
    parsed = pages.withColumns({"host": extract_host(url), "path": extract_path(url)})
    scored = parsed.withColumns(
        {
            "rule": _matching_rule(rules),
            "block_probability": block_probability("host", "path"),
        }
    )
    model_verdict = when(col("block_probability") > 0.5, "block").otherwise("allow")
    classified = scored.withColumn(
        "verdict", coalesce(col("rule")["verdict"], model_verdict)
    )
    return classified.withColumn("rule", col("rule")["name"])


def _matching_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")
    path = col("path")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path),
            struct(lit(rule.name).alias("name"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(
            rules, key=lambda rule: (-len(rule.name), rule.verdict != "block")
        )
    ]
    return coalesce(*matches, lit(None).cast("struct<name string, verdict string>"))


def _extract_features(
    hosts: Sequence[str], paths: Sequence[str]
) -> tuple[np.ndarray, ...]:
    """Return sparse features as ``(row, bucket, value)``, weighting host and path equally."""
    field_features = [
        _hash_ngrams(texts, field_id)
        for field_id, texts in enumerate((hosts, paths), 1)
    ]
    return tuple(np.concatenate(column) for column in zip(*field_features))


def _hash_ngrams(
    texts: Sequence[str], field_id: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    # Neither a host nor a path can contain "#", so it is safe to use as a boundary marker.
    padded = [f"#{text}#" for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    row_ids = np.repeat(np.arange(len(padded)), np.fromiter(map(len, padded), np.int64))
    hashes = np.full(len(code_points), field_id << 32, np.uint64)
    flat_indices = []
    for size in range(1, max(NGRAM_SIZES) + 1):
        ngram_ends = slice(size - 1, None)
        hashes = splitmix64_mix(
            hashes[: len(code_points[ngram_ends])] + code_points[ngram_ends]
        )
        if size in NGRAM_SIZES:
            indices = row_ids[ngram_ends] * HASH_BUCKETS + (
                hashes % HASH_BUCKETS
            ).astype(np.int64)
            flat_indices.append(indices[row_ids[: len(hashes)] == row_ids[ngram_ends]])
    flat_indices = np.sort(np.concatenate(flat_indices))
    rows, buckets = np.divmod(
        flat_indices[np.diff(flat_indices, prepend=-1) > 0], HASH_BUCKETS
    )
    return rows, buckets, np.bincount(rows)[rows] ** -0.5

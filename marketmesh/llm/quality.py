"""Score document quality with an additive model over text features.

The model is fitted on a bounded sample of labelled documents and consists of a few kilobytes of
lookup tables. Scoring takes a single pass over the texts, without a shuffle.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    xxhash64,
)

from marketmesh.llm.additive_model import AdditiveModel, BoostingParams
from marketmesh.llm.arrays import list_column
from marketmesh.llm.columns import ids_and_texts
from marketmesh.llm.model_files import read_model, write_model
from marketmesh.llm.tasks import Batches, map_batches, text_slices
from marketmesh.llm.text_features import FEATURES, text_features
from marketmesh.storage.package import ship_package

_MODEL_INPUTS = {"features": list(FEATURES)}


@dataclass(frozen=True)
class QualityClassifier:
    """Scores each document using only its full text. Null text is treated as empty."""

    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        boosting_params: BoostingParams = BoostingParams(),
    ) -> QualityClassifier:
        """Fit the classifier on ``(doc_id, quality)`` labels, where 1 is good and 0 is bad.

        At most ``max_examples`` documents are sampled by a hash of their id. Other label values,
        null ids, labels with no matching document and documents with conflicting labels are
        ignored. Duplicate rows count once. If there are no negative examples, every text scores 1;
        if there are only negative examples, every text scores 0.
        """
        texts = ids_and_texts(docs)
        labels_by_doc = labels.filter(col("quality").isin(0, 1)).groupBy("doc_id")
        consistent_labels = labels_by_doc.agg(avg("quality").alias("label")).filter(
            "label IN (0, 1)"
        )
        matched_labels = consistent_labels.join(
            texts.select("doc_id"), "doc_id", "left_semi"
        )
        sample = matched_labels.orderBy(xxhash64("doc_id")).limit(max_examples)
        schema = "doc_id long, label double, features array<double>"
        features = map_batches(
            texts.join(broadcast(sample), "doc_id"), _extract_features, schema
        )
        deduplicated = features.groupBy("doc_id", "label").agg(
            F.min("features").alias("features")
        )
        examples = deduplicated.toArrow().sort_by("doc_id")

        targets = examples["label"].to_numpy()
        if targets.all() or not targets.any():
            return cls(AdditiveModel(np.inf if targets.all() else -np.inf, ()))
        feature_values = examples["features"].combine_chunks().flatten().to_numpy()
        return cls(
            AdditiveModel.fit(
                feature_values.reshape(len(targets), -1), targets, boosting_params
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the lookup tables to a new JSON file. Fails if the file already exists."""
        write_model(spark, path, _MODEL_INPUTS, asdict(self.model))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        """Load a classifier written by ``save``. It reproduces the original scores exactly."""
        return cls(AdditiveModel.from_dict(read_model(spark, path, _MODEL_INPUTS)))

    def scores(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, score)`` per row, where ``score`` is the probability of good quality."""
        return ids_and_texts(docs).select("doc_id", self._score(docs).alias("score"))

    def keep(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows whose text scores at least ``min_score``, preserving all columns."""
        return docs.filter(self._score(docs) >= min_score)

    def influence(self) -> dict[str, float]:
        """Return each term's log-odds range, keyed by its feature names, largest first."""
        log_odds_ranges = {
            " x ".join(FEATURES[feature] for feature in term.features): float(
                np.ptp(term.table)
            )
            for term in self.model.terms
        }
        return dict(sorted(log_odds_ranges.items(), key=lambda item: -item[1]))

    def _score(self, docs: DataFrame) -> Column:
        ship_package(docs.sparkSession)
        model = self.model

        @arrow_udf("double")
        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(model.probabilities(text_features(texts)))

        return quality_score(coalesce(col("text").cast("string"), lit("")))


def _extract_features(batches: Batches) -> Batches:
    for docs in text_slices(batches):
        offsets = np.arange(len(docs) + 1) * len(FEATURES)
        features = list_column(text_features(docs["text"]).ravel(), offsets)
        yield docs.select(["doc_id", "label"]).append_column("features", features)

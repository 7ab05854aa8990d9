"""Infer the category of new and uncategorised products from their users, sellers and prices."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    log1p,
    log2,
    struct,
    when,
    xxhash64,
)

from marketmesh.functions.events import all_not_null, has_usable_price
from marketmesh.operators.ordering import top_per_group
from marketmesh.storage.scratch import save

_PRICE_BANDS_PER_DOUBLING = 2
_SMOOTHING = 0.3


def infer_categories(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return ``(product_id, known_cat, predicted_cat)`` for products outside the training set.

    Training products have a category and an event before ``cutoff``. A product's features are its
    users, sellers and price bands. The model counts training products per feature and category,
    and scores categories as in naive Bayes. Products with no feature seen in training fall back to
    the most frequent category.
    """
    products = save(_known_categories(events, cutoff)).rows
    train_df = products.filter("teaches").select(
        "product_id", col("known_cat").alias("category")
    )
    inference_df = products.filter(~col("teaches")).select("product_id", "known_cat")
    features = save(_extract_features(events)).rows

    feature_counts = save(
        features.join(train_df, "product_id").groupBy("clue", "category").count()
    ).rows
    scores = (
        features.join(inference_df, "product_id", "left_semi")
        .join(feature_counts, "clue")
        .groupBy("product_id", "category")
        .agg(F.sum(log1p(col("count") / _SMOOTHING)).cast("float").alias("score"))
    )
    top_categories = top_per_group(
        scores, ["product_id"], [desc("score"), "category"], 1
    )
    sort_keys = [desc("count"), "category"]
    fallback_category = (
        train_df.groupBy("category")
        .count()
        .orderBy(*sort_keys)
        .limit(1)
        .select("category")
    )
    predicted = coalesce("category", fallback_category.scalar()).alias("predicted_cat")
    return inference_df.join(top_categories, "product_id", "left").select(
        "product_id", "known_cat", predicted
    )


def _known_categories(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each product's most frequent category (smallest on ties) and a training-set flag."""
    sort_key = when(all_not_null("product_cat"), struct(-col("count"), "product_cat"))
    known_category = F.min(sort_key)["product_cat"]
    seen_before_cutoff = coalesce(F.min("first_seen") < lit(cutoff), lit(False))
    return (
        events.filter(all_not_null("product_id"))
        .groupBy("product_id", "product_cat")
        .agg(count("*").alias("count"), F.min("event_time").alias("first_seen"))
        .groupBy("product_id")
        .agg(
            known_category.alias("known_cat"),
            (known_category.isNotNull() & seen_before_cutoff).alias("teaches"),
        )
    )


def _extract_features(events: DataFrame) -> DataFrame:
    """Return distinct ``(product_id, clue)`` rows, where ``clue`` is a hashed feature."""
    price_band = when(
        has_usable_price(), floor(log2("price") * _PRICE_BANDS_PER_DOUBLING)
    )
    feature_columns = (col("user_id"), col("seller_id"), price_band)
    hashes = (
        when(column.isNotNull(), xxhash64(lit(index), column))
        for index, column in enumerate(feature_columns)
    )
    features = events.select("product_id", explode(array(*hashes)).alias("clue"))
    return features.filter(all_not_null("product_id", "clue")).distinct()

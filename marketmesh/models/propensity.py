"""Predict whether a user's first touch (like or intent) on a product converts to a purchase."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    exp,
    isnotnull,
    lit,
    log,
    struct,
    when,
)

from marketmesh.functions.events import (
    all_not_null,
    has_usable_price,
    is_action,
    normalize_text,
)
from marketmesh.functions.time import DAY, plus_seconds
from marketmesh.operators.skew import salted_join
from marketmesh.schema import INTENT, LIKE, PURCHASE
from marketmesh.storage.scratch import save

_USER_PRODUCT_KEY = ["user_id", "product_id"]

# Keys whose historical conversion rate is a feature, and the pseudo-count that smooths each rate
# towards the base rate.
_RATE_PRIORS = {"user_id": 5, "product_id": 20, "category": 50}


def purchase_propensity(
    events: DataFrame, cutoff: datetime, horizon_seconds: int = DAY
) -> DataFrame:
    """Return ``bought`` and its predicted ``probability`` for each first touch from ``cutoff`` on.

    Fits a logistic regression on the touch's action and price and on historical conversion rates.
    To avoid leakage, it trains only on touches whose whole horizon lies before the cutoff.
    """
    is_training = plus_seconds("touch_time", horizon_seconds) < lit(cutoff)
    label = when(is_training, col("bought").cast("double"))
    touches = save(
        _first_touches(events, horizon_seconds).withColumn("label", label),
        base_rate=avg("label"),
        usual_log_price=avg(when(is_training, col("log_price"))),
    )
    base_rate = touches.measures["base_rate"] or 0.0
    df, probability = touches.rows, lit(base_rate)
    if 0 < base_rate < 1:
        df = _with_rates(df, base_rate)
        features = [
            col("is_intent").cast("double"),
            coalesce("log_price", lit(touches.measures["usual_log_price"] or 0.0)),
            *(col(f"{key}_odds") for key in _RATE_PRIORS),
        ]
        probability = _fit_logistic_regression(
            df.filter(all_not_null("label")), features
        )
    inference_df = df.filter(col("touch_time") >= lit(cutoff))
    return inference_df.select(
        *_USER_PRODUCT_KEY, "touch_time", "bought", probability.alias("probability")
    )


def _first_touches(events: DataFrame, horizon_seconds: int) -> DataFrame:
    valid_events = events.filter(all_not_null(*_USER_PRODUCT_KEY, "event_time"))
    touch = struct(
        col("event_time").alias("touch_time"),
        is_action(INTENT).alias("is_intent"),
        when(has_usable_price(), log("price")).alias("log_price"),
        "product_cat",
    )
    earliest = (
        valid_events.filter(is_action(LIKE, INTENT))
        .groupBy(*_USER_PRODUCT_KEY)
        .agg(F.min(touch).alias("touch"))
    )
    touches = earliest.select(*_USER_PRODUCT_KEY, "touch.*")
    purchases = (
        valid_events.filter(is_action(PURCHASE))
        .select(*_USER_PRODUCT_KEY, "event_time")
        .distinct()
    )
    horizon_end = plus_seconds("touch_time", horizon_seconds)
    conversions = (
        salted_join(purchases, touches, _USER_PRODUCT_KEY)
        .filter(col("event_time").between(col("touch_time"), horizon_end))
        .select(*_USER_PRODUCT_KEY, lit(True).alias("bought"))
        .distinct()
    )
    category = coalesce(normalize_text("product_cat"), lit(""))
    labelled_df = touches.join(conversions, _USER_PRODUCT_KEY, "left").fillna(
        False, ["bought"]
    )
    return labelled_df.withColumn("category", category).drop("product_cat")


def _with_rates(touches: DataFrame, base_rate: float) -> DataFrame:
    """Add the log odds of each smoothed conversion rate, using leave-one-out target encoding."""
    train_df = touches.filter(all_not_null("label"))
    for key, prior in _RATE_PRIORS.items():
        # Materialise the totals so that Spark broadcasts them if small, or else splits hot keys.
        aggregates = [F.sum("label").alias("hits"), count("*").alias("n")]
        totals = save(train_df.groupBy(key).agg(*aggregates))
        conversions = coalesce("hits", lit(0.0)) - coalesce("label", lit(0.0))
        touch_count = coalesce("n", lit(0)) - isnotnull("label").cast("int")
        odds = (conversions + prior * base_rate) / (
            touch_count - conversions + prior * (1 - base_rate)
        )
        touches = touches.join(totals.rows, key, "left")
        touches = touches.withColumn(f"{key}_odds", log(odds)).drop("hits", "n")
    return touches


def _fit_logistic_regression(train_df: DataFrame, features: list[Column]) -> Column:
    """Fit the regression and return its prediction as a plain column expression."""
    examples = train_df.select(
        "label", array_to_vector(array(*features)).alias("features")
    )
    model = LogisticRegression(regParam=1e-4, maxIter=25, tol=1e-4).fit(examples)
    terms = (
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))

"""Anomaly scores for users and sellers, relative to other accounts of the same type."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    lit,
    log,
    log1p,
    pmod,
    sqrt,
    struct,
)

from marketmesh.functions.events import action_counts, all_not_null, sums
from marketmesh.functions.time import HOUR, period_number
from marketmesh.schema import WINDOW_SECONDS
from marketmesh.session import bind_to_session, scale_shuffle_partitions
from marketmesh.storage.scratch import save

_ACCOUNT_KEY = ["type", "id"]
_NIGHT_ENDS_AT_HOUR = 6

# Pseudo-count added to the denominator of each rate, so that a few events cannot look extreme.
_SHARE_PRIOR = 10

# Added to every variance, so that near-constant features stay comparable with the others.
_RIDGE = 1e-3


def _feature_columns() -> dict[str, Column]:
    def smoothed_rate(name: str) -> Column:
        return col(name) / (col("events") + _SHARE_PRIOR)

    return {
        "volume": log("events"),
        "burst_peak": log1p("peak_events"),
        "pace": log1p("dated") - log1p("windows"),
        "night_activity": smoothed_rate("at_night"),
        "liking": smoothed_rate("likes"),
        "buying": smoothed_rate("purchases"),
        "self_dealing": smoothed_rate("with_itself"),
        "repetition": log1p("events") - log1p("products"),
        "concentration": log1p("products") - log1p("partners"),
    }


def score_accounts(events: DataFrame) -> DataFrame:
    """Return each account's anomaly ``score``, with its most extreme feature as the ``reason``.

    The baseline is the mean and covariance of nine timing and graph features, fitted separately for
    users and sellers. The score is the Mahalanobis distance divided by the square root of the
    feature count, so about 1 is typical.
    """
    features = _feature_columns()
    base_columns = ["id", "type", "events", "products", "partners", "peak_events"]
    profiles = (
        _build_account_profiles(events)
        .withColumns(features)
        .select(*base_columns, *features)
    )
    accounts = bind_to_session(
        events.sparkSession, save(scale_shuffle_partitions(profiles)).rows
    )
    means = {name: f"sum({name}) / count(*)" for name in features}
    # Built from shared sums, since ``covar_pop`` would keep four running values for every pair.
    covariances = (
        f"sum({a} * {b}) / count(*) - ({means[a]}) * ({means[b]})"
        for a, b in combinations_with_replacement(features, 2)
    )
    stats_by_type = accounts.groupBy("type").agg(
        expr(f"array({', '.join(means.values())}) AS means"),
        expr(f"array({', '.join(covariances)}) AS covariances"),
    )
    scored = accounts.limit(0).selectExpr(*base_columns, "0D AS score", "'' AS reason")
    for stats in stats_by_type.collect():
        deviations = {
            name: col(name) - mean for name, mean in zip(features, stats["means"])
        }
        centred = accounts.filter(col("type") == stats["type"]).withColumns(deviations)
        scored = scored.union(
            centred.select(
                *base_columns, *_score_and_reason(list(features), stats["covariances"])
            )
        )
    return scored


def _build_account_profiles(events: DataFrame) -> DataFrame:
    """Aggregate counts per account. A user's partners are sellers, and vice versa."""
    stack_expr = "stack(2, 'user', user_id, seller_id, 'seller', seller_id, user_id)"
    account_events = events.selectExpr(
        "*", f"{stack_expr} AS (type, id, partner)"
    ).filter(all_not_null("id"))
    is_night = pmod(period_number("event_time", HOUR), lit(24)) < _NIGHT_ENDS_AT_HOUR
    timing_stats = (
        account_events.groupBy(
            *_ACCOUNT_KEY, period_number("event_time", WINDOW_SECONDS).alias("window")
        )
        .agg(
            count("*").alias("events"),
            count("event_time").alias("dated"),
            count_if(is_night).alias("at_night"),
            count_if(col("id") == col("partner")).alias("with_itself"),
            *action_counts(),
        )
        .groupBy(*_ACCOUNT_KEY)
        .agg(
            *sums("events", "dated", "at_night", "with_itself", "likes", "purchases"),
            count("window").alias("windows"),
            F.max("dated").alias("peak_events"),
        )
    )
    graph_stats = account_events.groupBy(*_ACCOUNT_KEY).agg(
        count_distinct("product_id").alias("products"),
        count_distinct("partner").alias("partners"),
    )
    return timing_stats.join(graph_stats, _ACCOUNT_KEY)


def _score_and_reason(
    centred_columns: list[str], covariances: list[float]
) -> list[Column]:
    """Build the ``score`` and ``reason`` expressions from mean-centred feature columns."""
    feature_count = len(centred_columns)
    covariance = np.zeros((feature_count, feature_count))
    covariance[np.triu_indices(feature_count)] = covariances
    covariance += np.triu(covariance, 1).T + _RIDGE * np.eye(feature_count)
    whitening = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
    stddevs = np.sqrt(np.diag(covariance)).tolist()

    whitened = (
        " + ".join(
            f"{weight}D * {name}"
            for weight, name in zip(row[: index + 1], centred_columns)
        )
        for index, row in enumerate(whitening)
    )
    squared_distance = " + ".join(f"pow({component}, 2)" for component in whitened)
    abs_z_scores = (
        struct((F.abs(name) / stddev).alias("by"), lit(name).alias("trait"))
        for name, stddev in zip(centred_columns, stddevs)
    )
    reason = greatest(*abs_z_scores)["trait"]
    return [
        sqrt(expr(squared_distance) / feature_count).alias("score"),
        reason.alias("reason"),
    ]

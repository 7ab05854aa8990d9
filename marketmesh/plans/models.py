"""Model queries. Predictive models train on events before a cutoff and predict the period after."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from marketmesh.algorithms.numbering import NumberedGraph
from marketmesh.models import propensity, segments
from marketmesh.models.anomalies import score_accounts
from marketmesh.models.categories import infer_categories
from marketmesh.models.embeddings import embed_vertices
from marketmesh.models.forecast import forecast_day
from marketmesh.models.pricing import estimate_prices
from marketmesh.models.recommendations import recommend
from marketmesh.operators.graph import graph_edges, graph_vertices
from marketmesh.sources.tables import read_events

CUTOFF = datetime(2026, 10, 24, tzinfo=timezone.utc)
FORECAST_DAY = date(2026, 10, 25)


def recommend_products(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Recommend ten products to each user, excluding those they have already interacted with."""
    return recommend(
        read_events(spark, data_dir).filter(col("event_time") < lit(cutoff))
    )


def purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict whether a user buys a product within a day of their first like or intent on it."""
    return propensity.purchase_propensity(read_events(spark, data_dir), cutoff)


def price_estimate(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Estimate a fair initial price for each new product and return it with the actual price."""
    return estimate_prices(read_events(spark, data_dir), cutoff)


def infer_product_category(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Infer the category of new and uncategorised products from their users, sellers and prices."""
    return infer_categories(read_events(spark, data_dir), cutoff)


def traffic_forecast(
    spark: SparkSession, data_dir: str, day: date = FORECAST_DAY
) -> DataFrame:
    """Forecast a day's hourly likes, intents and purchases from the preceding days."""
    return forecast_day(read_events(spark, data_dir), day)


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into five segments by their like, intent, purchase and browsing activity."""
    return segments.user_segments(read_events(spark, data_dir))


def vertex_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed each vertex as a low-dimensional unit vector for similarity search and modelling."""
    events = read_events(spark, data_dir)
    return embed_vertices(graph_vertices(events), NumberedGraph.of(graph_edges(events)))


def suspicious_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each user and seller from event timing and graph connections."""
    return score_accounts(read_events(spark, data_dir))

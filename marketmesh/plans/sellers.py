"""Seller analytics queries."""

from pyspark.sql import DataFrame, SparkSession

from marketmesh.analytics import sellers
from marketmesh.plans import sql
from marketmesh.sources.tables import read_events
from marketmesh.storage.scratch import create_scratch_folder


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each seller's products, audience, sales, repeat buyers and rank by purchases."""
    return sellers.scorecard(read_events(spark, data_dir))


SELLER_SCORECARD_SQL = f"""
WITH repeaters AS (
    SELECT seller_id, user_id, true AS repeats FROM interactions WHERE action_type = 'ACHAT'
    GROUP BY seller_id, user_id HAVING count(DISTINCT product_id) >= 2
)
SELECT seller_id, count(DISTINCT product_id) AS products, count(DISTINCT user_id) AS users,
       count(*) FILTER (action_type = 'AIME') AS likes,
       count(*) FILTER (action_type = 'VOUT') AS intents,
       count(*) FILTER (action_type = 'ACHAT') AS purchases,
       coalesce(sum(price) FILTER (action_type = 'ACHAT' AND {sql.USABLE_PRICE}), 0) AS revenue,
       count(DISTINCT user_id) FILTER (repeats) AS repeat_buyers,
       rank() OVER (ORDER BY count(*) FILTER (action_type = 'ACHAT') DESC) AS purchase_rank
FROM interactions LEFT JOIN repeaters USING (seller_id, user_id)
WHERE seller_id IS NOT NULL GROUP BY seller_id
"""


def user_seller_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each user to every seller who offers a product that the user interacted with."""
    return sellers.user_seller_links(read_events(spark, data_dir))


USER_SELLER_LINKS_SQL = """
SELECT user_id, seller_id, count(DISTINCT product_id) AS products,
       count(DISTINCT product_id) FILTER (action_type = 'ACHAT') AS bought_products
FROM (SELECT DISTINCT user_id, product_id, action_type FROM interactions)
JOIN (SELECT DISTINCT seller_id, product_id FROM interactions) USING (product_id)
WHERE user_id IS NOT NULL AND seller_id IS NOT NULL AND action_type IS NOT NULL
GROUP BY ALL
"""


def competing_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seller pairs with shared products and count how often each has the lower price."""
    return sellers.competing_sellers(read_events(spark, data_dir))


COMPETING_SELLERS_SQL = f"""
WITH offers AS (
    SELECT seller_id, product_id, min(price) FILTER ({sql.USABLE_PRICE}) AS price
    FROM interactions GROUP BY seller_id, product_id
)
SELECT a.seller_id AS seller_a, b.seller_id AS seller_b, count(*) AS shared_products,
       count(*) FILTER (a.price < b.price) AS a_cheaper,
       count(*) FILTER (b.price < a.price) AS b_cheaper
FROM offers AS a JOIN offers AS b ON a.product_id = b.product_id AND a.seller_id < b.seller_id
GROUP BY ALL
"""


def approx_seller_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each seller's daily, three-day and cumulative audience from stored sketches."""
    events = read_events(spark, data_dir)
    table = sellers.store_daily_audiences(
        events, output_dir or create_scratch_folder(spark, "audiences")
    )
    return sellers.audience_reach(table.read())

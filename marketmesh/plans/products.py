"""Reports on products, prices and categories."""

from pyspark.sql import DataFrame, SparkSession

from marketmesh.analytics import baskets, listings, market, related
from marketmesh.plans import sql
from marketmesh.sources.stored_graph import StoredGraph
from marketmesh.sources.tables import read_events
from marketmesh.storage.scratch import bound_task_size


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each product's top five related products by Jaccard similarity of their user sets."""
    return related.related_products(read_events(spark, data_dir))


RELATED_PRODUCTS_SQL = """
WITH interests AS (
    SELECT user_id, product_id, count(*) OVER (PARTITION BY product_id) AS audience
    FROM interactions WHERE user_id IS NOT NULL AND product_id IS NOT NULL
    GROUP BY user_id, product_id
), pairs AS (
    SELECT a.product_id, b.product_id AS related_id, count(*) AS shared_users,
           count(*) / (a.audience + b.audience - count(*)) AS similarity
    FROM interests AS a JOIN interests AS b
        ON a.user_id = b.user_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.audience, b.audience HAVING count(*) >= 2
)
SELECT product_id,
       (row_number() OVER (
           PARTITION BY product_id ORDER BY similarity DESC, shared_users DESC, related_id
       ))::INT AS rank,
       related_id, shared_users, similarity
FROM pairs QUALIFY rank <= 5
"""


def bought_together_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine co-purchase association rules with at least three buyers and 20% confidence."""
    return baskets.bought_together(read_events(spark, data_dir))


BOUGHT_TOGETHER_RULES_SQL = """
WITH bought AS (
    SELECT DISTINCT user_id, product_id FROM interactions
    WHERE action_type = 'ACHAT' AND user_id IS NOT NULL AND product_id IS NOT NULL
), leads AS (
    SELECT *, count(*) OVER (PARTITION BY if_first, if_second) AS leading_buyers
    FROM (SELECT user_id, product_id AS if_first, NULL AS if_second FROM bought
          UNION ALL
          SELECT user_id, a.product_id, b.product_id
          FROM bought AS a JOIN bought AS b USING (user_id) WHERE a.product_id < b.product_id)
), follows AS (
    SELECT user_id, product_id AS then_product,
           count(*) OVER (PARTITION BY product_id) / count(DISTINCT user_id) OVER () AS then_share
    FROM bought
)
SELECT if_first, if_second, then_product, count(*) AS buyers,
       count(*) / leading_buyers AS confidence, count(*) / leading_buyers / then_share AS lift
FROM leads JOIN follows USING (user_id)
WHERE then_product <> if_first AND then_product IS DISTINCT FROM if_second
GROUP BY if_first, if_second, then_product, leading_buyers, then_share
HAVING count(*) >= 3 AND 5 * count(*) >= leading_buyers
"""


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each offer's asking-price history (SCD Type 2) from like and intent events."""
    return market.price_history(read_events(spark, data_dir))


PRICE_HISTORY_SQL = f"""
WITH {sql.EVENTS},
observations AS (
    SELECT product_id, seller_id, event_time AS valid_from, min(price) AS price FROM ev
    WHERE action_type IN ('AIME', 'VOUT') AND {sql.USABLE_PRICE}
        AND product_id IS NOT NULL AND seller_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY 1, 2, 3
), changes AS (
    SELECT *,
           lag(price) OVER (
               PARTITION BY product_id, seller_id ORDER BY valid_from) AS previous_price
    FROM observations QUALIFY price IS DISTINCT FROM previous_price
)
SELECT product_id, seller_id, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id, seller_id ORDER BY valid_from) AS valid_to,
       price, previous_price
FROM changes
"""


def price_drop_alerts(
    spark: SparkSession, data_dir: str, min_drop: float = 0.1
) -> DataFrame:
    """List users to alert when an offer they liked or wanted is at least ``min_drop`` cheaper."""
    return listings.price_drop_alerts(read_events(spark, data_dir), min_drop)


PRICE_DROP_ALERTS_SQL = f"""
WITH {sql.EVENTS},
watched AS (
    SELECT user_id, product_id, seller_id, event_time AS seen_at, ev.price AS seen_price,
           first(ev.price) OVER (
               PARTITION BY product_id, seller_id ORDER BY event_time DESC, ev.price) AS price
    FROM ev WHERE action_type IN ('AIME', 'VOUT') AND {sql.USABLE_PRICE}
        AND product_id || seller_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY user_id, product_id, seller_id ORDER BY event_time DESC, ev.price) = 1
)
SELECT * FROM watched
ANTI JOIN (SELECT * FROM ev WHERE action_type = 'ACHAT') USING (user_id, product_id)
WHERE user_id IS NOT NULL AND price <= seen_price * 0.9
"""


def time_to_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of listings still unsold by category and age in hours (Kaplan-Meier)."""
    return listings.time_to_sale(
        read_events(spark, data_dir), StoredGraph.load(spark, data_dir)
    )


TIME_TO_SALE_SQL = f"""
WITH {sql.EVENTS}, {sql.STORE},
listings AS (
    SELECT product_id,
           first(product_cat ORDER BY moment, product_cat)
               FILTER (product_cat IS NOT NULL) AS category,
           min(moment) AS first_seen, min(moment) FILTER (action_type = 'ACHAT') AS sold_at,
           least(min(moment), (
               SELECT min(first_commit) FROM kept_vertices
               WHERE id = product_id AND type = 'product')) AS listed_at,
           (SELECT max(landed_at) FROM ev) AS archive_end
    FROM (SELECT *, least(event_time, landed_at) AS moment FROM ev)
    WHERE product_id IS NOT NULL AND event_time IS NOT NULL GROUP BY product_id
), aged AS (
    SELECT nullif(lower(trim(category, ' ')), '') AS product_cat, sold_at,
           date_sub('hour', listed_at, first_seen) AS entry_age,
           date_sub('hour', listed_at, coalesce(sold_at, archive_end)) AS exit_age
    FROM listings WHERE product_id NOT IN (SELECT dst FROM kept_edges WHERE action = 'ACHAT')
), ages AS (
    SELECT exits.product_cat, age_hours, count(*) AS on_sale,
           count(sold_at) FILTER (exit_age = age_hours) AS sold
    FROM (SELECT DISTINCT product_cat, exit_age AS age_hours FROM aged) AS exits
    JOIN aged ON exits.product_cat IS NOT DISTINCT FROM aged.product_cat
        AND age_hours BETWEEN entry_age AND exit_age
    GROUP BY 1, 2
)
SELECT *,
       product(1 - sold / on_sale) OVER (
           PARTITION BY product_cat ORDER BY age_hours) AS unsold_share
FROM ages
"""


def city_category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report events, users, purchases and revenue by city and category, with all subtotals."""
    return bound_task_size(market.city_category_totals(read_events(spark, data_dir)))


CITY_CATEGORY_TOTALS_SQL = f"""
SELECT ['city_category', 'city', 'category', 'all'][1 + grouping(user_city, product_cat)] AS level,
       user_city, product_cat, count(*) AS events, count(DISTINCT user_id) AS users,
       count(*) FILTER (action_type = 'ACHAT') AS purchases,
       coalesce(sum(price) FILTER (action_type = 'ACHAT' AND {sql.USABLE_PRICE}), 0) AS revenue
FROM (SELECT * REPLACE (nullif(lower(trim(user_city, ' ')), '') AS user_city,
                        nullif(lower(trim(product_cat, ' ')), '') AS product_cat)
      FROM interactions)
GROUP BY CUBE (user_city, product_cat) HAVING count(*) > 0
"""


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th, 90th and 99th price percentile of each category and action."""
    return market.price_quantiles(read_events(spark, data_dir))

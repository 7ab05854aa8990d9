"""Exact top-k related products by Jaccard similarity of their user sets.

Pairing all products of each user is quadratic, so a single crawler could dominate the cost. Only
low-activity (``casual``) users, whose product count is bounded, are exploded into pairs. The
contribution of high-activity (``avid``) users is looked up per pair instead. Pairs that share only
high-activity users are generated last, and only if they could still enter a product's top k.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    row_number,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from marketmesh.functions.events import all_not_null
from marketmesh.operators.ordering import top_per_group
from marketmesh.operators.skew import tiled_join
from marketmesh.session import spread
from marketmesh.storage.scratch import save

MIN_SHARED = 2
CASUAL_LIMIT = 200


def related_products(
    events: DataFrame, size: int = 5, casual_limit: int = CASUAL_LIMIT
) -> DataFrame:
    """Return each product's ``size`` most similar products among those sharing at least two users.

    Ties are broken by most shared users, then smallest id. ``casual_limit`` affects only performance.
    """
    interests, products = _build_interest_tables(events, casual_limit)
    user_products = interests.join(products, "product_id")
    high_activity = save(user_products.filter("is_avid"))
    pairs = _low_activity_pairs(user_products.filter(~col("is_avid")))
    if high_activity.count:
        known_pairs = save(_add_high_activity_users(pairs, high_activity.rows)).rows
        thresholds = (
            _top_related_products(known_pairs, size)
            .filter(col("rank") == size)
            .select("product_id", "similarity")
        )
        candidate_pairs = _avid_pairs(high_activity.rows, products, thresholds, size)
        candidate_pairs = candidate_pairs.join(known_pairs, ["a", "b"], "left_anti")
        pairs = known_pairs.unionByName(
            _add_high_activity_users(candidate_pairs, high_activity.rows)
        )
    return _top_related_products(pairs, size)


def _top_related_products(pairs: DataFrame, size: int) -> DataFrame:
    overlap = col("shared_users")
    scored = pairs.filter(overlap >= MIN_SHARED).select(
        explode(array(array("a", "b"), array("b", "a"))).alias("ends"),
        "shared_users",
        (overlap / (col("audiences") - overlap)).alias("similarity"),
    )
    directed = scored.withColumns(
        {"product_id": col("ends")[0], "related_id": col("ends")[1]}
    )
    order = [desc("similarity"), desc("shared_users"), "related_id"]
    top_pairs = top_per_group(directed, ["product_id"], order, size)
    return top_pairs.select(
        "product_id", "rank", "related_id", "shared_users", "similarity"
    )


def _build_interest_tables(
    events: DataFrame, casual_limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return distinct user-product pairs with user activity, and statistics per eligible product.

    Join inputs are materialized so that Spark can broadcast small sides and split skewed keys.
    """
    key_cols = ["user_id", "product_id"]
    user_products = save(
        events.filter(all_not_null(*key_cols)).select(*key_cols).distinct()
    ).rows
    activity = save(
        user_products.groupBy("user_id").agg(count("*").alias("activity"))
    ).rows
    interests = user_products.join(activity, "user_id")
    interests = interests.withColumn("is_avid", col("activity") > casual_limit)

    def when_high_activity(value: Column) -> Column:
        return when(col("is_avid"), value)

    # 128-bit fingerprint of the set of a product's high-activity users.
    fingerprint = [
        bit_xor(when_high_activity(xxhash64(lit(seed), "user_id"))) for seed in range(2)
    ]
    products = interests.groupBy("product_id").agg(
        count("*").alias("audience"),
        count_if("is_avid").alias("avid_users"),
        array(*fingerprint).alias("circle"),
        F.max(when_high_activity(struct("activity", "user_id")))["user_id"].alias(
            "busiest_user"
        ),
    )
    return interests, save(products.filter(col("audience") >= MIN_SHARED)).rows


def _low_activity_pairs(user_products: DataFrame) -> DataFrame:
    """Count shared low-activity users per product pair.

    Pairs are ordered so that ``a`` has no more high-activity users than ``b``. A pair with one
    shared user is kept only if high-activity users could bring it up to ``MIN_SHARED``.
    """
    sorted_products = sort_array(
        collect_list(struct("avid_users", "product_id", "audience"))
    )
    remaining_products = F.slice("products", col("position") + 2, F.size("products"))
    return (
        spread(user_products, "user_id")
        .groupBy("user_id")
        .agg(sorted_products.alias("products"))
        .select("products", posexplode("products").alias("position", "first"))
        .select("first", explode(remaining_products).alias("second"))
        .groupBy(*_pair_columns())
        .agg(count("*").alias("shared_users"))
        .filter((col("shared_users") >= MIN_SHARED) | col("may_share_avid"))
    )


def _pair_columns() -> list[Column]:
    return [
        col("first.product_id").alias("a"),
        col("second.product_id").alias("b"),
        (col("first.audience") + col("second.audience")).alias("audiences"),
        (col("first.avid_users") > 0).alias("may_share_avid"),
    ]


def _avid_pairs(
    avid: DataFrame, products: DataFrame, floors: DataFrame, size: int
) -> DataFrame:
    """Generate all pairs that could enter a product's top k on high-activity users alone.

    Candidates with the same high-activity users differ only in audience size, so only the
    ``size + 1`` smallest per fingerprint can qualify. The similarity threshold in ``floors`` bounds
    a candidate's audience size, and the join probes only the audience buckets up to that bound
    (size filtering). It also implies a minimum overlap. The probing product skips half that many
    users, most active first (prefix filtering), and the users matched by the join then give an
    upper bound on the similarity.
    """
    eligible_products = products.filter(col("avid_users") >= MIN_SHARED)
    candidates = top_per_group(
        eligible_products, ["circle"], ["audience", "product_id"], size + 1
    )
    user_products = avid.filter(col("user_id") != col("busiest_user"))
    product_stats = struct("avid_users", "product_id", "audience")
    inverted_index = user_products.join(candidates.select("product_id"), "product_id")
    inverted_index = inverted_index.select(
        "user_id",
        _audience_bucket(col("audience")).alias("band"),
        product_stats.alias("offer"),
    )

    # Lower the threshold slightly so that floating-point error never drops a pair that ties with it.
    threshold = coalesce(col("similarity") * (1 - 1e-9), lit(0.0)).alias("floor")
    high_activity_count = col("avid_users")
    audience_size = col("audience")
    max_audience_size = (
        try_divide(high_activity_count, "floor") + high_activity_count - audience_size
    )
    activity_window = Window.partitionBy("product_id").orderBy("activity", "user_id")
    probes = (
        user_products.join(floors, "product_id", "left")
        .select(
            "*",
            threshold,
            eligible_products.agg(F.max("audience")).scalar().alias("largest"),
        )
        .filter(col("floor") * audience_size <= high_activity_count)
        .withColumn("place", row_number().over(activity_window))
        .withColumn(
            "left_out", greatest(lit(1), floor((col("floor") * audience_size + 1) / 2))
        )
        .filter(col("place") <= high_activity_count - col("left_out"))
        .withColumn(
            "band",
            explode(
                sequence(lit(0), _audience_bucket(least(max_audience_size, "largest")))
            ),
        )
        .select("user_id", "band", "floor", "left_out", product_stats.alias("seeker"))
    )

    def can_reach_threshold(overlap: Column | str) -> Column:
        max_overlap = least(overlap, "offer.avid_users")
        union_size = col("seeker.audience") + col("offer.audience") - max_overlap
        return max_overlap / union_size >= col("floor")

    return (
        tiled_join(save(probes).rows, save(inverted_index).rows, ["user_id", "band"])
        .filter(
            (col("seeker") != col("offer")) & can_reach_threshold("seeker.avid_users")
        )
        .groupBy("seeker", "offer", "floor", "left_out")
        .count()
        .filter(can_reach_threshold(col("count") + col("left_out")))
        .select(least("seeker", "offer"), greatest("seeker", "offer"))
        .toDF("first", "second")
        .select(*_pair_columns(), lit(0).alias("shared_users"))
        .distinct()
    )


def _audience_bucket(audience_size: Column) -> Column:
    return floor(log2(audience_size))


def _add_high_activity_users(pairs: DataFrame, avid: DataFrame) -> DataFrame:
    """Add shared high-activity users by looking up those of ``a``, the smaller set, in ``b``."""
    pair_key = ["a", "b", "audiences"]
    pairs = save(pairs).rows
    users = avid.select("product_id", "user_id")
    matches = (
        tiled_join(
            pairs.filter("may_share_avid").select(*pair_key),
            users.toDF("a", "user_id"),
            ["a"],
        )
        .join(users.toDF("b", "user_id"), ["b", "user_id"], "left_semi")
        .select(*pair_key, lit(1).alias("shared_users"))
    )
    return (
        pairs.select(*pair_key, "shared_users")
        .unionByName(matches)
        .groupBy(*pair_key)
        .agg(F.sum("shared_users").alias("shared_users"))
        .filter(col("shared_users") >= MIN_SHARED)
    )

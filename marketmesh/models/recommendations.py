"""Product recommendations from a weighted mixture of product popularity in each user's niches.

A *niche* is the whole market, a category in a town, or a seller's catalogue. A product's score is
the probability that the user picks one of their niches and then that product within it.

Each niche ranks all its products by popularity. A user's candidates are the top products of each of
their niches, to a depth of the number they have seen there plus the number of recommendations. The
cost is thus linear in the history, and the market ranking alone supplies enough unseen products.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from marketmesh.functions.events import all_not_null, normalize_text
from marketmesh.operators.ordering import with_running_aggregates, top_per_group
from marketmesh.operators.skew import build_hot_key_predicate
from marketmesh.session import spread
from marketmesh.storage.scratch import save

_USER_PRODUCT_KEY = ["user_id", "product_id"]

# Maps each niche type to its key columns and its mixture weight.
_NICHES = {
    "market": ((), 0.4),
    "local": (("town", "category"), 1.0),
    "seller": (("seller",), 0.3),
}
_NICHE_PRIOR = 20
_TIE_BLOCKS = 64


def recommend(history: DataFrame, k: int = 10) -> DataFrame:
    """Return each user's top ``k`` unseen products as ``(user_id, rank, product_id, score)``.

    A user gets fewer only if ``history`` has fewer than ``k`` products that they have not seen.
    """
    interactions = save(
        history.filter(all_not_null(*_USER_PRODUCT_KEY))
        .groupBy(*_USER_PRODUCT_KEY)
        .agg(
            normalize_text(F.max("user_city")).alias("town"),
            normalize_text(F.max("product_cat")).alias("category"),
            F.max("seller_id").alias("seller"),
        )
    ).rows
    scores = _score_unseen_products(
        _candidate_pages(interactions, k), interactions.select(*_USER_PRODUCT_KEY)
    )
    ranked = top_per_group(scores, ["user_id"], [desc("score"), "product_id"], k)
    return ranked.select("user_id", "rank", "product_id", "score")


def _candidate_pages(interactions: DataFrame, page_size: int) -> DataFrame:
    """Return each user's candidates in pages of ``page_size`` products.

    ``per_fan`` is the weight that converts a product's user count (``fans``) into a score.
    """

    def build_niche_struct(niche_type: str) -> Column:
        columns, weight = _NICHES[niche_type]
        niche_key = when(all_not_null(*columns), xxhash64(lit(niche_type), *columns))
        return struct(lit(weight).alias("weight"), niche_key.alias("niche"))

    memberships = interactions.select(
        *_USER_PRODUCT_KEY, inline(array(*map(build_niche_struct, _NICHES)))
    )
    memberships = memberships.filter(all_not_null("niche"))

    popularity = save(
        memberships.groupBy("niche", "product_id").agg(count("*").alias("fans"))
    ).rows
    # Break ties by hash first, so that a long tail of tied products is split into blocks.
    sort_key = struct(-col("fans"), pmod(xxhash64("product_id"), lit(_TIE_BLOCKS)))
    pages = save(
        with_running_aggregates(
            popularity,
            ["niche"],
            sort_key,
            [sort_key, "product_id"],
            place=(F.sum, lit(1)),
        )
        .groupBy("niche", floor((col("place") - 1) / page_size).alias("page"))
        .agg(collect_list(struct("product_id", "fans")).alias("chart"))
    ).rows
    niche_sizes = save(
        popularity.groupBy("niche").agg(F.sum("fans").alias("niche_size"))
    ).rows

    user_niche_counts = memberships.groupBy("user_id", "weight", "niche").agg(
        count("*").alias("visits")
    )
    user_totals = interactions.groupBy("user_id").agg(count("*").alias("activity"))
    affinity = col("weight") * col("visits") / (col("activity") + 1)
    page = explode(sequence(lit(0), ceil(col("visits") / page_size))).alias("page")
    user_niches = user_niche_counts.join(user_totals, "user_id")
    user_pages = save(
        user_niches.select("user_id", "niche", page, affinity.alias("affinity"))
    ).rows
    popularity_weight = (col("affinity") / (col("niche_size") + _NICHE_PRIOR)).alias(
        "per_fan"
    )
    candidates = user_pages.join(niche_sizes, "niche").join(pages, ["niche", "page"])
    return candidates.select("user_id", "chart", popularity_weight)


def _score_unseen_products(candidates: DataFrame, seen: DataFrame) -> DataFrame:
    """Sum candidate scores per user and product, excluding products that the user has seen.

    Seen products are unioned in as exclusion markers and partitioned by user with the candidates,
    which avoids shuffling the exploded scores. Only the scores of hot users are shuffled, to
    distribute them across all tasks.
    """

    def aggregate_scores(pages: DataFrame) -> DataFrame:
        # Round to single precision so that summation order does not decide ties.
        score = expr("double(float(sum(per_fan * fans))) AS score")
        grouped = pages.select("user_id", "per_fan", inline("chart")).groupBy(
            *_USER_PRODUCT_KEY
        )
        return grouped.agg(score, expr("every(per_fan IS NOT NULL) AS is_new")).filter(
            "is_new"
        )

    exclusions = seen.selectExpr(
        "user_id", "array(struct(product_id, 0L AS fans)) AS chart"
    )
    pages = candidates.unionByName(exclusions, allowMissingColumns=True)
    if (is_hot := build_hot_key_predicate(seen, ["user_id"])) is None:
        return aggregate_scores(spread(pages, "user_id"))
    return aggregate_scores(spread(pages.filter(~is_hot), "user_id")).union(
        aggregate_scores(pages.filter(is_hot))
    )

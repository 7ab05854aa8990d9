"""Exact association rules over itemsets of up to three products bought by the same users.

Frequent itemsets are extended one product at a time from their buyer lists, as in Eclat (Zaki,
2000). A frequent itemset has at least ``min_buyers`` buyers, so one of them is not among the
``min_buyers - 1`` largest baskets of any of its subsets. Those largest baskets are therefore only
looked up, never expanded into combinations, so the cost of a wholesaler who buys everything stays
linear in its row count.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_remove,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    get,
    struct,
)

from marketmesh.functions.events import all_not_null, is_action
from marketmesh.operators.ordering import top_per_group
from marketmesh.operators.skew import tiled_join
from marketmesh.schema import PURCHASE
from marketmesh.storage.scratch import save

# An itemset is a prefix of products (``stem``) plus a final ``item``, all in ascending order.
_ITEMSET_KEY = ["stem", "item"]


def bought_together(
    events: DataFrame, min_buyers: int = 3, min_confidence: float = 0.2
) -> DataFrame:
    """Mine association rules from one or two products to another, with buyers, confidence and lift."""
    if min_buyers < 2:
        raise ValueError("min_buyers must be at least 2")
    purchase_key = ["user_id", "product_id"]
    purchase_events = events.filter(is_action(PURCHASE) & all_not_null(*purchase_key))
    purchases = save(purchase_events.select(*purchase_key).distinct()).rows
    baskets = save(purchases.groupBy("user_id").agg(count("*").alias("basket_size")))
    itemset_buyers = purchases.join(baskets.rows, "user_id").select(
        array().cast("array<string>").alias("stem"),
        col("product_id").alias("item"),
        struct("basket_size", "user_id").alias("buyer"),
    )

    singletons = save(_frequent_itemsets(itemset_buyers, min_buyers)).rows
    itemset_buyers = save(_extend_itemsets(itemset_buyers, singletons)).rows
    pairs = save(_frequent_itemsets(itemset_buyers, min_buyers)).rows
    triples = _count(_extend_itemsets(itemset_buyers, pairs), min_buyers)

    def union_itemsets(*levels: DataFrame) -> DataFrame:
        products = array_append("stem", col("item")).alias("products")
        first, second = (level.select(products, "buyers") for level in levels)
        return first.union(second)

    rules = _association_rules(
        union_itemsets(pairs, triples),
        union_itemsets(singletons, pairs),
        singletons,
        baskets.count,
    )
    return rules.filter(col("confidence") >= min_confidence)


def _count(itemset_buyers: DataFrame, min_buyers: int) -> DataFrame:
    support_counts = itemset_buyers.groupBy(*_ITEMSET_KEY).agg(
        count("*").alias("buyers")
    )
    return support_counts.filter(col("buyers") >= min_buyers)


def _frequent_itemsets(itemset_buyers: DataFrame, min_buyers: int) -> DataFrame:
    """Return frequent itemsets, each with its top ``min_buyers - 1`` buyers by basket size."""
    largest_baskets = (
        top_per_group(itemset_buyers, _ITEMSET_KEY, [desc("buyer")], min_buyers - 1)
        .groupBy(*_ITEMSET_KEY)
        .agg(collect_list("buyer").alias("largest"))
    )
    return _count(itemset_buyers, min_buyers).join(largest_baskets, _ITEMSET_KEY)


def _extend_itemsets(
    itemset_buyers: DataFrame, frequent_itemsets: DataFrame
) -> DataFrame:
    """Generate candidate itemsets one product larger and return all buyers of each."""
    frequent_rows = itemset_buyers.join(frequent_itemsets, _ITEMSET_KEY)
    is_largest = array_contains("largest", col("buyer"))
    expandable = frequent_rows.filter(~is_largest).select(
        "stem", "buyer", "item", "largest"
    )
    extensions = expandable.toDF("stem", "buyer", "next", "next_largest")
    candidates = tiled_join(expandable, extensions, ["stem", "buyer"]).filter(
        col("item") < col("next")
    )

    # The basket that generated a candidate contains it. The largest baskets of its two parent
    # itemsets may also contain it, so they are checked with semi joins.
    candidate_buyers = array_append(concat("largest", "next_largest"), col("buyer"))
    known_buyers = frequent_rows.select("stem", "item", "buyer")
    return (
        candidates.select(
            *_ITEMSET_KEY, "next", explode(candidate_buyers).alias("buyer")
        )
        .distinct()
        .join(known_buyers, ["stem", "item", "buyer"], "left_semi")
        .join(
            known_buyers.toDF("stem", "next", "buyer"),
            ["stem", "next", "buyer"],
            "left_semi",
        )
        .select(
            array_append("stem", col("item")).alias("stem"),
            col("next").alias("item"),
            "buyer",
        )
    )


def _association_rules(
    itemsets: DataFrame,
    antecedents: DataFrame,
    singletons: DataFrame,
    basket_count: int,
) -> DataFrame:
    """Build one rule per product in each itemset, with the remaining products as the antecedent."""
    antecedent = array_remove("products", col("then_product"))
    confidence = col("buyers") / col("leading_buyers")
    return (
        itemsets.withColumn("then_product", explode("products"))
        .withColumn("leading", antecedent)
        .join(antecedents.toDF("leading", "leading_buyers"), "leading")
        .join(
            singletons.select("item", "buyers").toDF("then_product", "then_buyers"),
            "then_product",
        )
        .select(
            get("leading", 0).alias("if_first"),
            get("leading", 1).alias("if_second"),
            "then_product",
            "buyers",
            confidence.alias("confidence"),
            (confidence * basket_count / col("then_buyers")).alias("lift"),
        )
    )

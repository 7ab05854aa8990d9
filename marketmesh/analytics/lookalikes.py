"""Find pairs of users with similar product sets using locality-sensitive hashing (LSH).

In each band, a user is bucketed by their three smallest product hashes (a bottom-k signature).
Unlike classic MinHash rows, these come from three distinct products, so one popular product is
never enough to put users in the same bucket. Candidate pairs are then verified exactly.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    transform,
    xxhash64,
)

from marketmesh.functions.events import all_not_null
from marketmesh.operators.skew import tiled_join
from marketmesh.session import spread
from marketmesh.storage.scratch import save

_SIGNATURE_LENGTH = 3
_CHUNK_PRODUCTS = 2_000


def lookalike_users(
    events: DataFrame,
    min_similarity: float = 0.6,
    min_products: int = 5,
    num_bands: int = 28,
) -> DataFrame:
    """Return user pairs meeting ``min_similarity``, with exact overlap and Jaccard similarity.

    With the defaults, a pair at the threshold collides in each band with probability at least 1/6,
    so the false negative rate is below 1 in 150. Lower thresholds need a higher ``num_bands``.
    """
    key_cols = ["user_id", "product_id"]
    interests = save(
        events.filter(all_not_null(*key_cols)).select(*key_cols).distinct()
    ).rows
    set_sizes = interests.groupBy("user_id").agg(count("*").alias("size"))
    eligible = interests.join(
        save(set_sizes.filter(col("size") >= min_products)).rows, "user_id"
    )
    buckets = save(_lsh_buckets(eligible, num_bands)).rows

    size_ratio = least("size_a", "size_b") / greatest("size_a", "size_b")
    candidates = save(
        tiled_join(
            buckets.toDF("user_a", "size_a", "bucket"),
            buckets.toDF("user_b", "size_b", "bucket"),
            ["bucket"],
        )
        .filter((col("user_a") < col("user_b")) & (size_ratio >= min_similarity))
        .drop("bucket")
        .distinct()
    ).rows
    overlap = col("shared_products")
    return (
        tiled_join(candidates, interests.toDF("user_a", "product_id"), ["user_a"])
        .join(interests.toDF("user_b", "product_id"), ["user_b", "product_id"])
        .groupBy("user_a", "user_b", "size_a", "size_b")
        .agg(count("*").alias("shared_products"))
        .withColumn("similarity", overlap / (col("size_a") + col("size_b") - overlap))
        .filter(col("similarity") >= min_similarity)
        .select("user_a", "user_b", "shared_products", "similarity")
    )


def _smallest_hashes(hashes: Column) -> Column:
    return F.slice(sort_array(hashes), 1, _SIGNATURE_LENGTH)


def _lsh_buckets(interests: DataFrame, num_bands: int) -> DataFrame:
    """Return ``(user_id, size, bucket)`` per band, merging per-chunk signatures for large sets."""
    chunk_id = pmod(xxhash64("product_id"), ceil(col("size") / _CHUNK_PRODUCTS))
    band_hashes = transform(
        "hashes", lambda product_hash: xxhash64("band", product_hash)
    )
    chunk_signatures = (
        spread(interests.withColumn("chunk", chunk_id), "user_id", "chunk")
        .groupBy("user_id", "size", "chunk")
        .agg(collect_list(xxhash64("product_id")).alias("hashes"))
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .select(
            "user_id", "size", "band", _smallest_hashes(band_hashes).alias("signature")
        )
    )
    is_single_chunk = col("size") <= _CHUNK_PRODUCTS
    merged_signatures = (
        chunk_signatures.filter(~is_single_chunk)
        .groupBy("user_id", "size", "band")
        .agg(_smallest_hashes(flatten(collect_list("signature"))).alias("signature"))
    )
    signatures = chunk_signatures.filter(is_single_chunk).unionByName(merged_signatures)
    return signatures.select("user_id", "size", xxhash64("signature").alias("bucket"))

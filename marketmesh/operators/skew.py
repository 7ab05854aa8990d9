"""Salted joins for skewed data, where one key accounts for a large share of the rows.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a shuffle,
and it considers input bytes rather than join fan-out. These joins cover the remaining cases.
Inputs should be distinct or pre-aggregated, since duplicate rows hash to the same salt bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from marketmesh.session import spread

PIECE_ROWS = 50_000
TILE_ROWS = 1_000
MAX_PIECES = 4_096
MAX_HOT_KEYS = 10_000

_SAMPLED_ROWS_PER_PIECE = 100


def select_largest_keys(
    key_sizes: DataFrame, keys: Sequence[str], rows_per_bucket: int
) -> DataFrame:
    """Return the largest keys whose ``size`` exceeds ``rows_per_bucket``.

    ``_pieces`` is the number of salt buckets each key needs. The result is capped at
    ``MAX_HOT_KEYS`` rows, so it is safe to broadcast. A key excluded by the cap is not salted; it
    accounts for at most about ``1 / MAX_HOT_KEYS`` of the rows.
    """
    ranked = key_sizes.filter(col("size") > rows_per_bucket).orderBy(
        desc("size"), *keys
    )
    num_buckets = expr(
        f"int(least(ceil(size / {rows_per_bucket}), {MAX_PIECES})) AS _pieces"
    )
    return ranked.limit(MAX_HOT_KEYS).select(*keys, num_buckets)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_bucket: int
) -> DataFrame:
    """Find the hot keys in ``df`` using ``select_largest_keys``.

    Key sizes are estimated from a deterministic sample; they affect partitioning, never results.
    """
    sample_modulus = max(1, rows_per_bucket // _SAMPLED_ROWS_PER_PIECE)
    sample = df.filter(F.hash(*df.columns) % sample_modulus == 0)
    key_sizes = sample.groupBy(*keys).agg((count("*") * sample_modulus).alias("size"))
    return select_largest_keys(key_sizes, keys, rows_per_bucket)


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Eagerly detect hot keys and return a predicate matching them, or None if there are none."""
    key_hash_expr = f"xxhash64({', '.join(keys)})"
    hot_key_hashes = (
        find_hot_keys(df, keys, PIECE_ROWS)
        .selectExpr(f"string({key_hash_expr})")
        .collect()
    )
    return (
        expr(f"{key_hash_expr} IN ({', '.join(row[0] for row in hot_key_hashes)})")
        if hot_key_hashes
        else None
    )


def add_salt(
    df: DataFrame,
    hot: DataFrame,
    keys: Sequence[str],
    salt_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Assign each row to a salt bucket of its key by hashing the ``by`` columns (default: all).

    The salt is deterministic, so task retries are safe.
    """
    salt = pmod(xxhash64(*(by or df.columns)), col("_pieces")).cast("int")
    joined = df.join(broadcast(hot), list(keys), "left")
    return joined.withColumn(salt_col, coalesce(salt, lit(0))).drop("_pieces")


def replicate_across_salts(
    df: DataFrame, hot: DataFrame, keys: Sequence[str], salt_col: str
) -> DataFrame:
    """Replicate each row once per salt value of its key."""
    salts = sequence(lit(0), coalesce("_pieces", lit(1)) - 1)
    joined = df.join(broadcast(hot), list(keys), "left")
    return joined.withColumn(salt_col, explode(salts)).drop("_pieces")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Join a skewed ``df`` to a ``lookup`` with few rows per key (inner, left, semi or anti).

    Hot keys are detected eagerly unless ``hot`` is given. If none are found, this falls back to a
    plain join, which can share its shuffles with adjacent operations.
    """
    if hot is None:
        hot_keys_arrow = find_hot_keys(df, keys, PIECE_ROWS).toArrow()
        if hot_keys_arrow.num_rows == 0:
            return df.join(lookup, list(keys), how)
        hot = df.sparkSession.createDataFrame(hot_keys_arrow)
    left = add_salt(df, hot, keys, "_piece")
    right = replicate_across_salts(lookup, hot, keys, "_piece")
    return left.join(right, [*keys, "_piece"], how).drop("_piece")


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    hot_right: DataFrame | None = None,
) -> DataFrame:
    """Run a many-to-many inner join, salting both sides to split each hot key into a grid of tiles.

    Detecting hot keys takes one pass over each side. Passing ``hot_right`` skips the right side's.
    """
    hot_left = find_hot_keys(left, keys, TILE_ROWS)
    if hot_right is None:
        hot_right = find_hot_keys(right, keys, TILE_ROWS)
    left = replicate_across_salts(
        add_salt(left, hot_left, keys, "_row"), hot_right, keys, "_column"
    )
    right = replicate_across_salts(
        add_salt(right, hot_right, keys, "_column"), hot_left, keys, "_row"
    )
    tile_keys = [*keys, "_row", "_column"]
    return (
        spread(left, *tile_keys)
        .join(spread(right, *tile_keys), tile_keys)
        .drop("_row", "_column")
    )

"""Mergeable HyperLogLog sketches for approximate distinct counts.

A sketch of precision ``p`` takes at most ``2**p`` bytes and has a relative standard error of about
``1.04 / sqrt(2**p)``. Small sets use a sparse representation and are counted almost exactly.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    when,
    xxhash64,
)

DEFAULT_PRECISION = 12


def distinct_sketch(value: Column | str, precision: int = DEFAULT_PRECISION) -> Column:
    """Build a sketch of the non-null values, hashed first as the sketch ignores empty strings."""
    return hll_sketch_agg(when(isnotnull(value), xxhash64(value)), precision)


def distinct_estimate(
    value: Column | str, precision: int = DEFAULT_PRECISION
) -> Column:
    return hll_sketch_estimate(distinct_sketch(value, precision))

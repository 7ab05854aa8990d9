"""Column expressions that several jobs share."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    forall,
    lit,
    transform,
    when,
)


def ids_and_texts(docs_df: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id`` as a long, ``text`` with nulls as empty strings, and any extra columns."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs_df.select(
        col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_cols
    )


def ids_and_vectors(vectors_df: DataFrame) -> DataFrame:
    """Select ``vec_id`` as a long and ``embedding`` as doubles (null unless all are finite)."""
    embedding = col("embedding").cast("array<double>")
    is_finite = forall(embedding, lambda component: F.abs(component) < float("inf"))
    vec_id = col("vec_id").cast("long").alias("vec_id")
    return vectors_df.select(vec_id, when(is_finite, embedding).alias("embedding"))


def assign_fold(key_col: str, num_folds: int) -> Column:
    """Assign a deterministic, zero-based fold: CRC-32 of the key string modulo ``num_folds``."""
    return crc32(col(key_col).cast("string").cast("binary")) % num_folds


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in the body uses it."""
    return transform(array(value), lambda bound: body(bound))[0]

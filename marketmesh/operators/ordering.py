"""Skew-resistant window operations that avoid shuffling a large group into a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import col, isnotnull, lit, row_number, when

from marketmesh.operators import skew

Combiner = Callable[[str], Column]


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    **aggregates: tuple[Combiner, Column],
) -> DataFrame:
    """Add running aggregates per key, each given as ``name=(F.sum or F.min or F.max, value)``.

    ``block`` partitions the rows of a hot key, or all rows if there are no keys, into ranges, for
    example by hour. It must be non-decreasing in ``order``. Each block is processed independently,
    seeded with an offset row that aggregates all earlier blocks. Only the per-block totals are
    shuffled into a single task.
    """
    value_exprs = {name: value for name, (_, value) in aggregates.items()}
    agg_exprs = {name: agg_func(name) for name, (agg_func, _) in aggregates.items()}

    def aggregate_over_window(
        input_df: DataFrame, window: WindowSpec, frame_end: int
    ) -> DataFrame:
        frame = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return input_df.withColumns(
            {name: expr.over(frame) for name, expr in agg_exprs.items()}
        )

    if keys:
        is_hot = skew.build_hot_key_predicate(df, keys)
        if is_hot is None:
            key_window = Window.partitionBy(*keys).orderBy(*order)
            return aggregate_over_window(
                df.withColumns(value_exprs), key_window, frame_end=0
            )
        block = when(is_hot, block)
    data_rows = df.withColumns({"_block": block, "_is_row": lit(True), **value_exprs})
    block_totals = (
        data_rows.filter(isnotnull("_block"))
        .groupBy(*keys, "_block")
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    block_offsets = (
        aggregate_over_window(
            block_totals, Window.partitionBy(*keys).orderBy("_block"), frame_end=-1
        )
        .withColumn("_is_row", lit(False))
        .dropna(how="all", subset=list(aggregates))
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy("_is_row", *order)
    rows_with_offsets = data_rows.unionByName(block_offsets, allowMissingColumns=True)
    return (
        aggregate_over_window(rows_with_offsets, block_window, frame_end=0)
        .filter("_is_row")
        .drop("_block", "_is_row")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based ``rank``.

    For ``n`` up to 1,000, Spark applies the limit in every task before the shuffle, so each task
    shuffles only a few rows for a hot key.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= n)

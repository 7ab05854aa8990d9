"""Data quality checks for the event feed and the published metric files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    inline,
    isnull,
    lit,
    map_entries,
    map_values,
    schema_of_variant,
    sort_array,
    struct,
    transform_values,
    when,
)

from marketmesh.functions.documents import window_file_name
from marketmesh.functions.events import all_not_null, is_action
from marketmesh.functions.json import parse_object
from marketmesh.functions.time import (
    HOUR,
    period_number,
    period_start,
    plus_seconds,
    utc_date,
)
from marketmesh.operators.ordering import with_running_aggregates
from marketmesh.operators.windows import window_documents
from marketmesh.schema import (
    EVENT_FIELDS,
    TRIGGER_SECONDS,
    USER_ACTIONS,
    WINDOW_SECONDS,
)
from marketmesh.storage.scratch import save

# Expected values from producers: id prefixes, each followed by digits, and the price range.
ID_PREFIXES = {"user_id": "usr_", "product_id": "prod_", "seller_id": "sel_"}
PRICE_RANGE = (5, 2500)

AUDITED_DELAYS = (0, 10, 30, 60, 300, 3600, 86400)


def _is_empty_or_untrimmed(field: str) -> Column:
    value = col(field)
    if field == "event_time":
        return value > col("landed_at")
    if field == "action_type":
        return ~is_action(*USER_ACTIONS)
    if field == "price":
        return ~value.between(*PRICE_RANGE)
    if field in ID_PREFIXES:
        return ~value.rlike(rf"\A{ID_PREFIXES[field]}[0-9]+\z")
    return (value == "") | value.startswith(" ") | value.endswith(" ")


def field_profile(events: DataFrame) -> DataFrame:
    """Count null and unexpected values per landing date and field."""
    profiles = (
        struct(
            lit(field).alias("field"),
            F.count("*").alias("row_count"),
            count_if(isnull(field)).alias("null_count"),
            count_if(_is_empty_or_untrimmed(field)).alias("odd_count"),
        )
        for field in EVENT_FIELDS
    )
    return (
        events.groupBy(utc_date("landed_at").alias("landed_date"))
        .agg(array(*profiles).alias("profiles"))
        .select("landed_date", inline("profiles"))
    )


def late_events(
    events: DataFrame,
    delays: Sequence[int] = AUDITED_DELAYS,
    window_seconds: int = WINDOW_SECONDS,
    trigger_seconds: int = TRIGGER_SECONDS,
) -> DataFrame:
    """Count the late events a windowed stream would drop, per landing date and watermark delay.

    Arrivals are grouped into micro-batches by trigger interval. The maximum event time of each
    batch advances the watermark for all later batches.
    """
    batch_start = period_start("landed_at", trigger_seconds)
    window_end = plus_seconds(
        period_start("event_time", window_seconds), window_seconds
    )
    keys = (
        utc_date("landed_at").alias("landed_date"),
        batch_start.alias("slot"),
        window_end.alias("end"),
    )
    batch_counts = save(
        events.filter(all_not_null("event_time"))
        .groupBy(*keys)
        .agg(F.count("*").alias("count"), F.max("event_time").alias("newest"))
    ).rows
    arrivals = batch_counts.drop("newest")
    watermark_updates = batch_counts.select(
        plus_seconds("slot", trigger_seconds).alias("slot"), "newest"
    )
    with_max_event_time = with_running_aggregates(
        arrivals.unionByName(watermark_updates, allowMissingColumns=True),
        [],
        block=period_number("slot", HOUR),
        order=["slot", asc_nulls_last("newest")],
        clock=(F.max, col("newest")),
    )

    def count_late_rows(delay: int) -> Column:
        is_late = col("end") <= plus_seconds("clock", -delay)
        return F.sum(when(is_late, col("count")).otherwise(0)).alias(f"late_{delay}")

    def summarize_delay(delay: int) -> Column:
        return struct(
            lit(delay).alias("delay_seconds"),
            F.sum("rows").alias("dated_rows"),
            F.sum(f"late_{delay}").alias("late_rows"),
            count_if(col(f"late_{delay}") > 0).alias("windows_hit"),
        )

    return (
        with_max_event_time.filter(isnull("newest"))
        .groupBy("landed_date", "end")
        .agg(F.sum("count").alias("rows"), *map(count_late_rows, delays))
        .groupBy("landed_date")
        .agg(array(*map(summarize_delay, delays)).alias("delays"))
        .select("landed_date", inline("delays"))
    )


def _read_documents(files: DataFrame) -> DataFrame:
    """Parse each metric file and flag whether all fields are present and correctly typed."""
    schema = (
        "window_start variant, window_end variant,"
        " actions map<string, variant>, total_actions bigint"
    )
    parsed = files.select("file_name", parse_object("body", schema).alias("document"))

    def cast_if_type_matches(value: Column, data_type: str) -> Column:
        return when(
            schema_of_variant(value) == data_type.upper(), value.try_cast(data_type)
        )

    counts = transform_values(
        "document.actions", lambda _, count: cast_if_type_matches(count, "bigint")
    )
    documents = parsed.select(
        "file_name",
        window_file_name(
            cast_if_type_matches(col("document.window_start"), "string"),
            cast_if_type_matches(col("document.window_end"), "string"),
        ).alias("stated_name"),
        sort_array(map_entries(counts)).alias("stated_actions"),
        aggregate(
            map_values(counts),
            lit(0).cast("decimal(38,0)"),
            lambda total, count: total + count,
        ).alias("stated_sum"),
        col("document.total_actions").alias("stated_total"),
    )
    is_readable = all_not_null("stated_name", "stated_sum", "stated_total")
    return documents.withColumn("is_readable", is_readable)


def reconcile_metric_files(
    files: DataFrame, events: DataFrame, window_seconds: int = WINDOW_SECONDS
) -> DataFrame:
    """Return the ``status`` of each stored or expected window file against recomputed counts."""
    expected = window_documents(events, window_seconds).select(
        window_file_name().alias("file_name"),
        map_entries("actions").alias("actions"),
        "total_actions",
    )
    status = (
        when(isnull("is_readable"), "missing")
        .when(~col("is_readable"), "unreadable")
        .when(col("stated_name") != col("file_name"), "misnamed")
        .when(col("stated_total") != col("stated_sum"), "bad_total")
        .when(isnull("actions"), "no_events")
        .when(col("stated_actions") != col("actions"), "stale")
        .otherwise("ok")
    )
    return (
        _read_documents(files)
        .join(expected, "file_name", "full")
        .select(
            "file_name",
            status.alias("status"),
            when(col("is_readable"), col("stated_total")).alias("stored_total"),
            coalesce("total_actions", lit(0)).alias("actual_total"),
        )
    )

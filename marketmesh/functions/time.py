"""UTC date and time arithmetic on epoch microseconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    date_from_unix_date,
    format_string,
    lit,
    lpad,
    pmod,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the half-open, epoch-aligned period containing the timestamp."""
    micros = unix_micros(timestamp)
    period_micros = lit(seconds * MICROS)
    return call_function("div", micros - pmod(micros, period_micros), period_micros)


def period_start(timestamp: Column | str, seconds: int) -> Column:
    """Return the start of the half-open, epoch-aligned period containing the timestamp."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS)))


def plus_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    return timestamp_micros(unix_micros(timestamp) + lit(seconds).cast("long") * MICROS)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (unix_micros(end) - unix_micros(start)) / MICROS


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def iso_seconds(timestamp: Column | str) -> Column:
    """Format in UTC without fractional seconds or a time zone, e.g. ``2026-10-19T08:00:10``."""

    def format_field(unit: int, modulus: int) -> Column:
        return lpad(
            pmod(period_number(timestamp, unit), lit(modulus)).cast("string"), 2, "0"
        )

    time_of_day = concat_ws(
        ":", format_field(HOUR, 24), format_field(MINUTE, 60), format_field(1, 60)
    )
    return concat(utc_date(timestamp).cast("string"), lit("T"), time_of_day)


def iso_instant(timestamp: Column | str) -> Column:
    """Format losslessly as ISO 8601 ending in ``Z``, with fractional seconds only if non-zero."""
    micros = pmod(unix_micros(timestamp), lit(MICROS))
    fraction = when(micros == 0, "").otherwise(format_string(".%06d", micros))
    return concat(iso_seconds(timestamp), fraction, lit("Z"))


_DATE_HOUR_MINUTE_PATTERN = r"\A[+-]?\d{4,6}-\d\d-\d\d[T ]\d\d:\d\d"
_SECONDS_PATTERN = r"(:\d\d(\.\d+)?)"
_ZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset. Return null if invalid."""
    with_seconds = regexp_replace(text, rf"{_DATE_HOUR_MINUTE_PATTERN}(?!:)", "$0:00")
    normalized = (
        when(
            text.rlike(
                rf"{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}{_ZONE_PATTERN}\z"
            ),
            text,
        )
        .when(
            text.rlike(rf"{_DATE_HOUR_MINUTE_PATTERN}{_ZONE_PATTERN}\z"), with_seconds
        )
        .when(
            text.rlike(rf"{_DATE_HOUR_MINUTE_PATTERN}{_SECONDS_PATTERN}?\z"),
            concat(with_seconds, lit("Z")),
        )
    )
    return normalized.try_cast("timestamp")

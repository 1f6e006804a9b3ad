"""Date and time column expressions. Timestamps are represented as `timestamp_ntz` in UTC."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    hour,
    lit,
    octet_length,
    substring,
    timestamp_add,
    to_timestamp_ntz,
    trunc,
    try_to_timestamp,
    unix_micros,
    when,
)

# Spark's cast also accepts strings such as "2024" and "2024-1-2 3", so validate the format first.
_ISO_8601 = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]++)?+(?:Z|[+-][0-9]{2}:[0-9]{2})?+)?+\z"
)


def coerce_timestamp(text: Column, formats: Sequence[str] = ()) -> Column:
    """Parse ISO 8601 text as a UTC timestamp, falling back to the first match in `formats`.

    Values with an offset are converted to UTC and date-only values to midnight. Malformed text and
    invalid dates return null. `formats` are Spark datetime patterns without a time zone, such as
    "dd/MM/yyyy".
    """
    # The cast keeps the local time and drops the UTC offset, so subtract the offset explicitly.
    local_time = text.try_cast("timestamp_ntz")
    has_time = octet_length(text) > len("YYYY-MM-DD")
    has_offset = has_time & substring(text, -6, 1).isin("+", "-")
    offset = substring(text, -6, 6).try_cast("interval hour to minute")
    parsed = when(has_offset, local_time - offset).otherwise(local_time)
    fallbacks = [
        when(
            try_to_timestamp(text, lit(pattern)).isNotNull(),
            to_timestamp_ntz(text, lit(pattern)),
        )
        for pattern in formats
    ]
    return coalesce(when(text.rlike(_ISO_8601), parsed), *fallbacks)


def utc_literal(value: date) -> Column:
    """Build a UTC literal from a date or naive datetime. `lit` would use the local time zone."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def in_utc(instant: Column) -> Column:
    """Convert a time-zone-aware `timestamp` to a `timestamp_ntz` in UTC."""
    return timestamp_add(
        "MICROSECOND", unix_micros(instant), utc_literal(date(1970, 1, 1))
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact seconds from `start` to `end` as a decimal; negative if `end` is earlier."""
    return (end - start).cast("decimal(18, 6)")


def epoch_seconds(value: Column) -> Column:
    """Return the exact seconds since the Unix epoch."""
    return seconds_between(utc_literal(date(1970, 1, 1)), value)


def hour_start(value: Column) -> Column:
    """Truncate a timestamp to the hour. `date_trunc` would depend on the session time zone."""
    return timestamp_add("HOUR", hour(value), value.cast("date").cast("timestamp_ntz"))


def week_start(value: Column) -> Column:
    """Return the Monday on or before the timestamp."""
    return trunc(value.cast("date"), "week")


def month_start(value: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(value.cast("date"), "month")

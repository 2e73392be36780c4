"""Strict ISO 8601 parsing and calendar attributes, independent of the session time zone."""

from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_format,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    floor,
    lit,
    month,
    quarter,
    regexp_extract,
    rpad,
    substring,
    timestamp_micros,
    translate,
    unix_date,
    unix_seconds,
    weekday,
    weekofyear,
    when,
    year,
)

from jobmart.functions.text import extract_first_match

MICROS_PER_MINUTE = 60_000_000
MINUTES_PER_DAY = 1440
DEFAULT_WEEKEND_DAYS = (5, 6)

_HOUR_MINUTE_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_ISO_8601_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    rf"(?:[T ]{_HOUR_MINUTE_PATTERN}(?::[0-5][0-9](?:\.[0-9]+)?)?(?:Z|[+-]{_HOUR_MINUTE_PATTERN})?)?\z"
)


def today() -> date:
    """Return the current date in UTC."""
    return datetime.now(timezone.utc).date()


def current_timestamp_iso() -> Column:
    """Return the current UTC time as an ISO 8601 string. It is a literal, so retried tasks write the same value."""
    return lit(datetime.now(timezone.utc).isoformat(timespec="microseconds"))


def written_date(text: Column) -> Column:
    """Parse the date part of an ISO 8601 string without time zone conversion; null for invalid input."""
    return when(text.rlike(_ISO_8601_PATTERN), substring(text, 1, 10).try_cast("date"))


def instant(text: Column) -> Column:
    """Parse an ISO 8601 string to a timestamp, truncated to microseconds; null for invalid input.

    The offset defaults to UTC and the time to midnight. A cast would default to the session time zone
    and reject an offset after ``HH:MM``, so the timestamp is computed from the digits.
    """
    time_digits = rpad(
        translate(regexp_extract(text, "[T ]([0-9:.]+)", 1), ":.", ""), 12, "0"
    )
    offset = translate(
        coalesce(extract_first_match(text, r"[+-][0-9]{2}:[0-9]{2}\z"), lit("0")),
        ":",
        "",
    )
    epoch_minutes = (
        unix_date(written_date(text)).cast("bigint") * MINUTES_PER_DAY
        + _offset_to_minutes(substring(time_digits, 1, 4))
        - _offset_to_minutes(offset)
    )
    return timestamp_micros(
        epoch_minutes * MICROS_PER_MINUTE
        + substring(time_digits, 5, 8).try_cast("bigint")
    )


def _offset_to_minutes(signed_hhmm: Column) -> Column:
    hhmm = signed_hhmm.try_cast("int")
    return (hhmm / 100).cast("int") * 60 + hhmm % 100


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / (MINUTES_PER_DAY * 60)).cast("int")
    )


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def calendar_attributes(
    day: Column, weekend_days: Sequence[int] = DEFAULT_WEEKEND_DAYS
) -> dict[str, Column]:
    """Build the date dimension columns. Weeks are ISO weeks, and days of the week start at 0 for Monday."""
    return {
        "year": year(day),
        "quarter": quarter(day),
        "month": month(day),
        "month_name": date_format(day, "MMMM"),
        "week": weekofyear(day),
        "day_of_month": dayofmonth(day),
        "day_of_week": weekday(day),
        "day_name": date_format(day, "EEEE"),
        "is_weekend": weekday(day).isin(*weekend_days),
    }

"""Conversions between UTC timestamps and local calendar dates.

All conversions use epoch arithmetic, so results are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketledger.functions.numbers import floor_div

SECONDS_PER_DAY = 86_400


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def local_date(timestamp: Column | str, zone: Column) -> Column:
    """Return the date of a timestamp in an IANA time zone."""
    return utc_date(F.from_utc_timestamp(timestamp, zone))


def local_hour(timestamp: Column | str, zone: Column) -> Column:
    """Return the local hour of day, from 0 to 23."""
    seconds = F.unix_seconds(F.from_utc_timestamp(timestamp, zone))
    return F.floor(F.pmod(seconds, F.lit(SECONDS_PER_DAY)) / 3600)


def day_start(day: Column | str, zone: Column) -> Column:
    """Return the UTC timestamp of local midnight at the start of a day."""
    seconds = F.unix_date(day).cast("bigint") * SECONDS_PER_DAY
    return F.to_utc_timestamp(F.timestamp_seconds(seconds), zone)


def day_end(day: Column | str, zone: Column) -> Column:
    """Return the UTC timestamp of the next local midnight, 23 to 25 hours after the day starts."""
    return day_start(F.date_add(day, 1), zone)


def iso_utc(timestamp: Column | str) -> Column:
    """An instant as UTC text in whole seconds, such as ``2026-03-28T23:00:00Z``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    utc_string = F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast(
        "string"
    )
    return F.concat(F.translate(utc_string, " ", "T"), F.lit("Z"))


def epoch_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return floor_div(F.unix_seconds(timestamp), 3600)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds elapsed from ``start`` to ``end``, rounded down."""
    return floor_div(F.unix_micros(end) - F.unix_micros(start), 1_000_000)


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def parse_date_by_position(text: Column | str) -> Column:
    """Parse year, month and day from fixed positions, ignoring separators and trailing text.

    Returns null unless those eight characters are ASCII digits that form a valid date.
    """
    pattern = r"(?s)\A(?!0000)([0-9]{4}).([0-9]{2}).([0-9]{2})"
    parts = [F.regexp_extract(text, pattern, group) for group in (1, 2, 3)]
    return F.concat_ws("-", *parts).try_cast("date")

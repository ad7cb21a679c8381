"""Scalar column functions: parsing, calendar parts, flags and distances.

Calendar parts are computed from epoch seconds, so they are UTC whatever the
session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted event-time text: a date, optionally followed by a time (after 'T' or
# a space) with optional fraction of a second, and an optional 'Z' or +hh:mm
# offset.  Anything else (time only, bare numbers, other layouts) is rejected.
EVENT_TIME_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,9})?)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?$"
)

SECONDS_PER_DAY = 86400
EARTH_RADIUS_KM = 6371.0


def flag(condition: Column) -> Column:
    """1 when the condition is true, 0 when it is false or null."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def parse_event_time(text: Column) -> Column:
    """Event-time text to a timestamp, converted to UTC.

    Null for impossible dates (``try_cast`` rejects them) and for every text
    that is not a date with optional time, fraction and zone.
    """
    return F.when(text.rlike(EVENT_TIME_PATTERN), text.try_cast("timestamp"))


def utc_hour(seconds: Column) -> Column:
    """Hour of day 0-23 in UTC from epoch seconds."""
    return F.floor(F.pmod(seconds, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_day_number(seconds: Column) -> Column:
    """Days since 1970-01-01 (UTC) from epoch seconds."""
    return F.floor(seconds / SECONDS_PER_DAY).cast("int")


def weekday_sunday_1(seconds: Column) -> Column:
    """Weekday with Sunday 1 to Saturday 7 (1970-01-01 was a Thursday)."""
    return (F.pmod(utc_day_number(seconds) + 4, F.lit(7)) + 1).cast("int")


def weekday_monday_0(seconds: Column) -> Column:
    """Weekday with Monday 0 to Sunday 6."""
    return F.pmod(utc_day_number(seconds) + 3, F.lit(7)).cast("int")


def utc_date(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(utc_day_number(seconds))


def utc_hour_start(seconds: Column) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    return F.timestamp_seconds(F.floor(seconds / 3600) * 3600)


def trim_spaces(col: Column) -> Column:
    """Strip ASCII spaces (only spaces) from both ends."""
    return F.trim(col)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371; null if any input is."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = (F.pow(F.sin(dlat / 2), 2)
         + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(F.sin(dlon / 2), 2))
    known = lat1.isNotNull() & lon1.isNotNull() & lat2.isNotNull() & lon2.isNotNull()
    # least() skips nulls, so the guard keeps a missing coordinate from reading as 1.
    return F.when(known, F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(F.least(F.lit(1.0), a))))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, 0 when the denominator is 0."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")),
                      F.lit(0.0))


def cents(amount: Column) -> Column:
    """Money as an exact decimal with two places, for sums exact to the cent.

    Amounts of 10^26 or more count as the largest value below that.
    """
    most = F.lit("9" * 26 + ".99").cast("decimal(28,2)")
    return F.when(amount.isNotNull(), F.coalesce(amount.try_cast("decimal(28,2)"), most))


def money_sum(amount: Column) -> Column:
    """Exact sum of amounts, returned as a double."""
    return F.sum(cents(amount)).cast("double")

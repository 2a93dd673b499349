"""Date and timestamp arithmetic that is independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendsight.functions.numbers import integer_divide

UNKNOWN_PERIOD = "unknown"

# Month index of December 9999, the last supported month. This bounds every per-month table.
MAX_MONTH_INDEX = 9999 * 12 + 11

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``YYYY-MM-DD`` string as a date; null if it is malformed or invalid."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def year_label(text: Column) -> Column:
    """Return ``YYYY`` from a date string, or ``unknown`` if the date is invalid."""
    return _period_label(text, len("YYYY"))


def month_label(text: Column) -> Column:
    """Return ``YYYY-MM`` from a date string, or ``unknown`` if the date is invalid."""
    return _period_label(text, len("YYYY-MM"))


def _period_label(text: Column, length: int) -> Column:
    return F.when(parse_iso_date(text).isNotNull(), text.substr(1, length)).otherwise(
        UNKNOWN_PERIOD
    )


def month_index(date: Column) -> Column:
    """Return a sequential index for the date's calendar month."""
    return (F.year(date) * 12 + F.month(date) - 1).cast("bigint")


def month_start(index: Column) -> Column:
    """Return the first day of the month with the given ``month_index``."""
    return F.make_date(integer_divide(index, 12), index % 12 + 1, F.lit(1))


def time_bucket(timestamp: Column, duration: timedelta) -> Column:
    """Return the index of the timestamp's fixed-duration bucket, counted from the epoch."""
    return F.floor(F.unix_seconds(timestamp) / duration.total_seconds())


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(time_bucket(timestamp, timedelta(days=1)).cast("int"))


def is_within(max_gap: timedelta, start: Column, end: Column) -> Column:
    """Check whether ``end`` is at most ``max_gap`` after ``start``."""
    return _micros_between(start, end) <= max_gap // timedelta(microseconds=1)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds elapsed from ``start`` to ``end``."""
    return integer_divide(_micros_between(start, end), 1_000_000)


def _micros_between(start: Column, end: Column) -> Column:
    # Subtracting timestamps directly would use wall-clock time, which jumps at DST transitions.
    return F.unix_micros(end) - F.unix_micros(start)

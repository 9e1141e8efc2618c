"""Timestamp arithmetic, formatting and parsing in UTC, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from clicksieve.config import DAY
from clicksieve.functions import ColumnOrName, to_column

MICROS_PER_SECOND = 1_000_000

# 9999-12-31T23:59:59Z, the maximum supported event time.
LAST_EPOCH_SECOND = 253_402_300_799

_DATE_SLOTS = 4096

_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_HOUR_MINUTE = "(?:[01][0-9]|2[0-3]):[0-5][0-9]"
_SECOND = ":[0-5][0-9]"
_ZONE = "(?:Z|[+-][0-9]{2}(?::?[0-9]{2})?)"


def epoch_micros(time: dt.datetime | None = None) -> int:
    """Convert a datetime to epoch microseconds, defaulting to the current time."""
    return round((time or dt.datetime.now(dt.UTC)).timestamp() * MICROS_PER_SECOND)


def instant(micros: int | None) -> Column:
    """Convert epoch microseconds to a timestamp literal, or null for ``None``."""
    return F.timestamp_micros(F.lit(micros).cast("long"))


def floor_to(value: ColumnOrName, step: Column | int) -> Column:
    """Round an integer down to a multiple of ``step``."""
    return to_column(value) - F.pmod(value, F.lit(step))


def floor_divide(value: ColumnOrName, step: Column | int) -> Column:
    """Divide using exact integer arithmetic, rounding towards negative infinity."""
    return F.call_function("div", floor_to(value, step), F.lit(step))


def floor_time(time: ColumnOrName, step: Column | int) -> Column:
    """Round a timestamp down to a multiple of ``step`` seconds since the epoch."""
    return F.timestamp_seconds(floor_to(F.unix_seconds(time), step))


def next_tick(time: ColumnOrName, step: int) -> Column:
    """Return the first multiple of ``step`` seconds strictly after a timestamp."""
    return F.timestamp_seconds(floor_to(F.unix_seconds(time), step) + step)


def ceil_time(time: ColumnOrName, step: int) -> Column:
    """Return the first multiple of ``step`` seconds at or after a timestamp."""
    return F.timestamp_micros(-floor_to(-F.unix_micros(time), step * MICROS_PER_SECOND))


def plus_seconds(time: ColumnOrName, seconds: Column | int) -> Column:
    """Add elapsed seconds, unaffected by daylight saving."""
    return F.timestamp_micros(
        F.unix_micros(time) + F.lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` after truncating both to whole seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def millis_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return ``end - start`` in milliseconds, rounded down."""
    return floor_divide(F.unix_micros(end) - F.unix_micros(start), 1000)


def utc_date(time: ColumnOrName) -> Column:
    return F.date_from_unix_date(floor_divide(F.unix_seconds(time), DAY).cast("int"))


def date_slot(date: ColumnOrName) -> Column:
    """Bucket a date by its epoch day modulo 4096 (about eleven years), or return -1 for null.

    This bounds the number of distinct values, since senders' clocks can report any date.
    """
    return F.coalesce(F.pmod(F.unix_date(date), F.lit(_DATE_SLOTS)), F.lit(-1))


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    """Convert whole epoch seconds to a timestamp, or null outside the years 1970 to 9999."""
    return F.when(
        to_column(seconds).between(0, LAST_EPOCH_SECOND), F.timestamp_seconds(seconds)
    )


def epoch_text(time: ColumnOrName) -> Column:
    """Format a timestamp as epoch seconds, such as ``1709111107``."""
    return F.unix_seconds(time).cast("string")


def plain_text(time: ColumnOrName) -> Column:
    """Format a timestamp like ``2024-02-28 09:05:07``."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return (epoch + F.unix_seconds(time).cast("interval second")).cast("string")


def iso_text(time: ColumnOrName) -> Column:
    """Format a timestamp like ``2024-02-28T09:05:07``, omitting the seconds if they are zero."""
    is_whole_minute = F.unix_seconds(time) % 60 == 0
    return F.left(_iso_with_seconds(time), F.when(is_whole_minute, 16).otherwise(19))


def zoned_iso_text(time: ColumnOrName) -> Column:
    """Format a timestamp like ``2024-02-28T09:05:07.000+0000``."""
    millis = F.lpad(F.pmod(F.unix_millis(time), 1000).cast("string"), 3, "0")
    return F.concat(_iso_with_seconds(time), F.lit("."), millis, F.lit("+0000"))


def parse_iso_timestamp(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp with a time zone, returning null for any other input."""
    pattern = rf"^{_DATE}T{_HOUR_MINUTE}(?:{_SECOND}(?:\.[0-9]+)?)?{_ZONE}\z"
    with_seconds = F.regexp_replace(text, f"(T{_HOUR_MINUTE})(?!:)", "$1:00")
    return F.when(to_column(text).rlike(pattern), with_seconds.try_cast("timestamp"))


def parse_stored_timestamp(text: ColumnOrName) -> Column:
    """Parse :func:`plain_text`, :func:`iso_text` or :func:`epoch_text` output; null otherwise."""
    text = to_column(text)

    def parse_with_suffix(suffix: str) -> Column:
        return F.concat(text, F.lit(suffix)).try_cast("timestamp")

    return (
        F.when(
            text.rlike(rf"^{_DATE}[ T]{_HOUR_MINUTE}{_SECOND}\z"),
            parse_with_suffix("Z"),
        )
        .when(text.rlike(rf"^{_DATE}T{_HOUR_MINUTE}\z"), parse_with_suffix(":00Z"))
        .when(text.rlike(r"^[0-9]{1,10}\z"), F.timestamp_seconds(text.cast("long")))
    )


def _iso_with_seconds(time: ColumnOrName) -> Column:
    return F.replace(plain_text(time), F.lit(" "), F.lit("T"))

"""Strict parsing of trip time strings into UTC timestamps.

Accepted text: ``yyyy-M-d``, optionally followed by a space or ``T`` and
``H:m:s`` with an optional fraction of a second, optionally ending in ``Z`` or
an offset ``+HH:MM`` / ``-HH:MM`` that is converted to UTC.  Surrounding white
space is ignored and the date and time must exist.  Everything else (slashed
dates, bare years, junk, empty text, NULL) gives NULL.

The result does not depend on the session time zone: zone-less text is read as
UTC.  All work stays in JVM expressions so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Groups: 1 date, 2 time of day (with optional fraction), 3 zone designator.
TIME_TEXT_PATTERN = (
    r"^\s*(\d{4}-\d{1,2}-\d{1,2})"
    r"(?:[ T](\d{1,2}:\d{1,2}:\d{1,2}(?:\.\d+)?))?"
    r"(Z|[+-]\d{2}:\d{2})?\s*$"
)


def parse_utc_timestamp(col: Column | str) -> Column:
    """Parse trip time text into a UTC ``timestamp`` (NULL when it is not valid).

    The pattern decides what is accepted; the text is then rebuilt as
    ``date time zone`` (midnight and ``Z`` when absent) and cast, so the cast
    rejects dates and times that do not exist and never consults the session
    zone.  Text already in the canonical ``yyyy-MM-dd HH:mm:ss`` shape skips the
    pattern and is cast directly.
    """
    text = F.col(col) if isinstance(col, str) else col
    # Fast path: the canonical shape needs no pattern match (same result as below).
    canonical = F.translate(text, "0123456789", "9999999999") == F.lit("9999-99-99 99:99:99")
    date = F.regexp_extract(text, TIME_TEXT_PATTERN, 1)
    time = F.regexp_extract(text, TIME_TEXT_PATTERN, 2)
    zone = F.regexp_extract(text, TIME_TEXT_PATTERN, 3)
    rebuilt = F.concat(
        date,
        F.lit(" "),
        F.when(time == "", F.lit("00:00:00")).otherwise(time),
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    return F.when(canonical, F.try_to_timestamp(F.concat(text, F.lit("Z")))).when(
        date != "", F.try_to_timestamp(rebuilt)
    )


def calendar_year(ts: Column | str) -> Column:
    """Calendar year of a timestamp in the session zone (UTC in every job)."""
    return F.year(ts).cast("int")


def calendar_quarter(ts: Column | str) -> Column:
    """Calendar quarter 1-4 of a timestamp in the session zone."""
    return F.quarter(ts).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` with microsecond fraction, as a double."""
    return (F.unix_micros(F.col(end) if isinstance(end, str) else end)
            - F.unix_micros(F.col(start) if isinstance(start, str) else start)) / F.lit(1e6)

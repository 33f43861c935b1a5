"""Dates, times and epochs.

The tables store zone-less times (``TIMESTAMP_NTZ``) and epochs in seconds or
milliseconds. Conversions here use ``TIMESTAMP_NTZ`` arithmetic so results do
not depend on the session time zone; "UTC-8" is a fixed offset with no
daylight saving.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import col

# Text date layouts sent by providers: (regular expression the whole text must match, parse format).
LISTING_DATE_LAYOUTS = (
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{2}/\d{2}/\d{4}$", "MM/dd/yyyy"),
    (r"^\d{4}-\d{2}-\d{2}T00:00:00$", "yyyy-MM-dd'T'HH:mm:ss"),
)


def ntz(text: str) -> Column:
    """A ``TIMESTAMP_NTZ`` literal such as ``ntz('2026-07-01 00:00:00')``."""
    return F.expr(f"TIMESTAMP_NTZ'{text}'")


EPOCH = "1970-01-01 00:00:00"


def parse_listing_date(c: str | Column) -> Column:
    """Date from ``YYYY-MM-DD``, ``MM/DD/YYYY`` or ``YYYY-MM-DDT00:00:00``; else null."""
    c = col(c)
    out = F.lit(None).cast("date")
    for pattern, fmt in reversed(LISTING_DATE_LAYOUTS):
        out = F.when(c.rlike(pattern), F.try_to_date(c, fmt)).otherwise(out)
    return out


def millis_to_ntz(c: str | Column) -> Column:
    """Epoch milliseconds to a zone-less UTC time."""
    return F.timestamp_add("MILLISECOND", col(c).cast("bigint"), ntz(EPOCH))


def seconds_to_ntz(c: str | Column) -> Column:
    """Epoch seconds to a zone-less UTC time."""
    return F.timestamp_add("SECOND", col(c).cast("bigint"), ntz(EPOCH))


def ntz_to_millis(c: str | Column) -> Column:
    """Zone-less UTC time to epoch milliseconds."""
    return F.timestamp_diff("MILLISECOND", ntz(EPOCH), col(c))


def ntz_to_seconds(c: str | Column) -> Column:
    return F.timestamp_diff("SECOND", ntz(EPOCH), col(c))


def date_at_offset(ntz_utc: Column, offset_hours: int = -8) -> Column:
    """Calendar date of a UTC time at a fixed offset (UTC-8 by default, no daylight saving)."""
    return F.to_date(F.timestamp_add("HOUR", F.lit(offset_hours), ntz_utc))


def midnight_millis(ntz_utc: Column) -> Column:
    """Epoch milliseconds of 00:00 UTC on the UTC calendar date of the time."""
    return ntz_to_millis(F.to_timestamp_ntz(F.to_date(ntz_utc)))


def face_value_time(c: str | Column) -> Column:
    """ISO text time (``2026-06-30T15:30:40Z``) read at face value, zone marker ignored."""
    m = r"^\s*(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})"
    c = col(c)
    parts = [F.regexp_extract(c, m, i) for i in range(1, 7)]
    ok = c.rlike(m)
    return F.when(ok, F.try_make_timestamp_ntz(*[p.try_cast("int") for p in parts[:5]],
                                              parts[5].try_cast("decimal(8,6)")))


def ntz_as_instant(c: str | Column) -> Column:
    """A zone-less UTC time as a ``TIMESTAMP`` instant, independent of the session time zone
    (streams need instants for event-time watermarks)."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", ntz(EPOCH), col(c)))


def instant_as_ntz(c: str | Column) -> Column:
    """A ``TIMESTAMP`` instant back to the zone-less UTC time, independent of the session time zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col(c)), ntz(EPOCH))

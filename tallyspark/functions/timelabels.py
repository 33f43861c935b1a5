"""Open-house time range labels.

Providers send start and end times as ``13:00`` (24-hour) or ``01:00PM``
(12-hour). Serving documents show one 12-hour range such as ``1:00-4:00PM``,
with the start's AM/PM dropped when both ends share it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .text import col

# H:MM or HH:MM, optionally followed by AM or PM (any case): hour, minutes, suffix.
_TIME = r"^(\d{1,2}):(\d{2})\s*([AaPp][Mm])?$"


def parse_time(c: str | Column) -> Column:
    """Struct (hour, minute, suffix) of a time in 12-hour form, or null when blank, ``00:00`` or unreadable."""
    t = F.trim(col(c))
    h = F.regexp_extract(t, _TIME, 1).try_cast("int")
    m = F.regexp_extract(t, _TIME, 2)
    suf = F.upper(F.regexp_extract(t, _TIME, 3))
    twelve = suf != ""
    ok = (t.rlike(_TIME) & (t != "00:00") & (m.try_cast("int") <= 59)
          & F.when(twelve, h.between(1, 12)).otherwise(h.between(0, 23)))
    hour = F.when(twelve, h).when(h % 12 == 0, 12).otherwise(h % 12)
    suffix = F.when(twelve, suf).when(h < 12, "AM").otherwise("PM")
    return F.when(F.coalesce(ok, F.lit(False)),
                  F.struct(hour.cast("string").alias("hour"), m.alias("minute"), suffix.alias("suffix")))


def label_from_parts(s: Column, e: Column) -> Column:
    """The range label from two parsed times; null when either is null."""
    start = F.concat(s["hour"], F.lit(":"), s["minute"], F.when(s["suffix"] != e["suffix"], s["suffix"]).otherwise(""))
    return F.when(s.isNotNull() & e.isNotNull(),
                  F.concat(start, F.lit("-"), e["hour"], F.lit(":"), e["minute"], e["suffix"]))


def time_range_label(start: str | Column, end: str | Column) -> Column:
    """12-hour range label, or null when either time is null, empty, ``00:00`` or unreadable."""
    return label_from_parts(parse_time(start), parse_time(end))


def with_time_label(df: DataFrame, start: str, end: str, name: str = "label") -> DataFrame:
    """Adds the range label as ``name``, parsing each time once in its own projection."""
    parsed = df.withColumns({"_start_t": parse_time(start), "_end_t": parse_time(end)})
    return parsed.withColumn(name, label_from_parts(F.col("_start_t"), F.col("_end_t"))).drop("_start_t", "_end_t")

"""Calendar columns from epoch seconds, independent of the session time zone.

Times arrive as ``bigint`` epoch seconds. All bucketing is integer arithmetic
on (optionally zone-shifted) wall-clock seconds, and timestamps are produced
as ``timestamp_ntz`` so that a session time zone never moves a trip between
hours or days.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH_NTZ = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_epoch(text: str) -> int:
    """Seconds since 1970-01-01 00:00 of a wall-clock time written 'YYYY-MM-DD HH:MM:SS'."""
    return int(datetime.fromisoformat(text).replace(tzinfo=timezone.utc).timestamp())


def local_seconds(epoch_s, tz: str = "UTC") -> Column:
    """Wall-clock seconds in ``tz`` of a UTC epoch, as a long.

    For UTC this is the input itself. Otherwise the instant is converted with
    the zone's rules (daylight saving included) and measured back from the
    wall-clock epoch, so the result is an ordinary number again.
    """
    epoch_s = _col(epoch_s)
    if tz.upper() == "UTC":
        return epoch_s
    utc_ntz = F.timestamp_add("SECOND", epoch_s, F.expr(EPOCH_NTZ))
    local_ntz = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_ntz)
    return F.timestamp_diff("SECOND", F.expr(EPOCH_NTZ), local_ntz)


def floor_to(seconds, step: int) -> Column:
    """Round seconds down to a multiple of ``step`` (exact for negatives too)."""
    seconds = _col(seconds)
    return seconds - F.pmod(seconds, F.lit(step))


def ntz(seconds) -> Column:
    """Wall-clock seconds as a ``timestamp_ntz``."""
    return F.timestamp_add("SECOND", _col(seconds), F.expr(EPOCH_NTZ))


def hour_start(seconds) -> Column:
    """Start of the hour holding the given wall-clock seconds, as seconds."""
    return floor_to(seconds, 3600)


def hour_ts(seconds) -> Column:
    """Wall-clock hour of the given seconds as a ``timestamp_ntz``."""
    return ntz(hour_start(seconds))


def day_number(seconds) -> Column:
    """Days since 1970-01-01 of the given wall-clock seconds."""
    seconds = _col(seconds)
    return (floor_to(seconds, 86400) / F.lit(86400)).cast("long")


def date_of(seconds) -> Column:
    """Calendar date of the given wall-clock seconds."""
    return F.date_from_unix_date(day_number(seconds).cast("int"))


def dow(seconds) -> Column:
    """Weekday with Sunday = 0 through Saturday = 6 (1970-01-01 was a Thursday)."""
    return F.pmod(day_number(seconds) + F.lit(4), F.lit(7)).cast("int")


def hour_of_day(seconds) -> Column:
    """Hour of day, 0 to 23."""
    return (F.pmod(_col(seconds), F.lit(86400)) / F.lit(3600)).cast("int")


def month_start(seconds) -> Column:
    """First day of the calendar month of the given wall-clock seconds."""
    return F.trunc(date_of(seconds), "month")


def week_start(seconds) -> Column:
    """Monday of the week of the given wall-clock seconds."""
    seconds = _col(seconds)
    days = day_number(seconds)
    # 1970-01-05 (day 4) was a Monday
    monday = days - F.pmod(days - F.lit(4), F.lit(7))
    return F.date_from_unix_date(monday.cast("int"))


def time_id(hour_seconds, span_start: str, span_end: str) -> Column:
    """Row of the dense hourly time dimension holding an hour, null outside the span.

    The dimension numbers every hour from ``span_start`` to ``span_end`` from 1,
    so the key is arithmetic on the hour and needs no join.
    """
    hour_seconds = _col(hour_seconds)
    start, end = wall_epoch(span_start), wall_epoch(span_end)
    key = ((hour_seconds - F.lit(start)) / F.lit(3600)).cast("long") + F.lit(1)
    return F.when((hour_seconds >= F.lit(start)) & (hour_seconds <= F.lit(end)), key)

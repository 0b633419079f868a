"""Reading times: strict validation of the text and conversion to UTC instants.

A reading time is ``yyyy-MM-dd``, ``T`` or one space, ``HH:mm:ss``, an optional
fraction of 1 to 6 digits and an optional ``Z`` or ``+hh:mm`` / ``-hh:mm``
offset, with white space around it ignored.  Text without an offset is UTC.
None of the functions here depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATETIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
OFFSET_PATTERN = r"(Z|[+-]\d{2}:\d{2})$"
MICROS_PER_DAY = 86_400_000_000


def strip_space(c: Column) -> Column:
    """Remove white space (space, tab, line breaks, form feed) at both ends."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def reading_instant(text) -> Column:
    """The instant a reading-time text names, or null when it is not valid.

    The pattern is checked first; the cast then rejects impossible calendar
    dates and times (February 30, hour 24).  A ``Z`` is appended to text
    without an offset so the cast never consults the session time zone.
    """
    c = F.col(text) if isinstance(text, str) else text
    s = strip_space(c)
    with_zone = F.when(s.rlike(OFFSET_PATTERN), s).otherwise(F.concat(s, F.lit("Z")))
    return F.when(s.rlike(DATETIME_PATTERN), with_zone.try_cast("timestamp"))


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant, independent of the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(c) / F.lit(float(MICROS_PER_DAY))).cast("int")
    return F.date_from_unix_date(days)


def utc_hour(ts) -> Column:
    """The UTC hour of day (0-23) of an instant, independent of the session zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros_of_day = F.pmod(F.unix_micros(c), F.lit(MICROS_PER_DAY))
    return F.floor(micros_of_day / F.lit(3_600_000_000)).cast("int")


def date_part_columns(ts) -> list[Column]:
    """``year``, ``month`` and ``day`` (ints) of the UTC date of an instant."""
    d = utc_date(ts)
    return [F.year(d).alias("year"), F.month(d).alias("month"), F.dayofmonth(d).alias("day")]

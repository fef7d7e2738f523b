"""Column expressions for zone-less trip times.

All expressions stay inside Spark's generated code.  Times are
``TIMESTAMP_NTZ`` throughout; nothing here consults the session time zone, so a
wall-clock hour such as 02:30 on a daylight-saving night stays where it is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trip time is yyyy-MM-dd, a space or T, HH:mm:ss and an optional fraction of
# 1 to 6 digits.  The cast afterwards rejects impossible dates and hours.
TRIP_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"

# A weather time is yyyy-MM-ddTHH:mm.
WEATHER_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"

def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_trip_time(c) -> Column:
    """Parse trip time text to ``TIMESTAMP_NTZ``; null when the text is invalid."""
    text = F.trim(_col(c))
    return F.when(text.rlike(TRIP_TIME_PATTERN), F.translate(text, "T", " ").try_cast("timestamp_ntz"))


def parse_weather_time(c) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm`` to ``TIMESTAMP_NTZ``; null otherwise."""
    text = _col(c)
    return F.when(text.rlike(WEATHER_TIME_PATTERN),
                  F.concat(F.regexp_replace(text, "T", " "), F.lit(":00")).try_cast("timestamp_ntz"))


def hour_floor(c) -> Column:
    """Truncate a zone-less timestamp to its clock hour, keeping ``TIMESTAMP_NTZ``."""
    ts = _col(c)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def _as_utc_instant(c) -> Column:
    """The instant whose UTC wall clock equals the zone-less time ``c``.

    Differences of such instants ignore the session zone, so a span across a
    daylight-saving change keeps its wall-clock length.
    """
    ts = _col(c)
    return F.make_timestamp(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
                            F.date_part(F.lit("SECOND"), ts), F.lit("UTC"))


def micros_between(start, end) -> Column:
    """Signed microseconds from ``start`` to ``end``.

    On ``TIMESTAMP_NTZ`` values the difference is taken on the wall clock and
    does not consult the session time zone.
    """
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def duration_mins(start, end) -> Column:
    """Fractional minutes from ``start`` to ``end``, negative when end is earlier."""
    return micros_between(start, end).cast("double") / F.lit(60_000_000.0)


def epoch_seconds(c) -> Column:
    """Seconds since 1970-01-01 00:00 of a zone-less timestamp (for range frames)."""
    return F.unix_seconds(_as_utc_instant(c))


def add_hours(c, hours) -> Column:
    """``c`` plus a whole or column number of hours."""
    n = hours if isinstance(hours, Column) else F.lit(hours)
    return F.timestamp_add("HOUR", n, _col(c))


def month_key(c) -> Column:
    """``yyyyMM`` of a timestamp or date."""
    return F.concat(F.lpad(F.year(_col(c)).cast("string"), 4, "0"), F.lpad(F.month(_col(c)).cast("string"), 2, "0"))


def month_start(c) -> Column:
    """Midnight on the first day of the timestamp's month, as ``TIMESTAMP_NTZ``."""
    ts = _col(c)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.lit(1), F.lit(0), F.lit(0), F.lit(0))

"""Time helpers: calendar days and hours in a given zone, and injected clocks.

Every helper here is independent of ``spark.sql.session.timeZone``: UTC days
and hours are computed from epoch seconds, and other zones go through a
zone-less wall-clock value built from epoch microseconds.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = "UTC"
# The three cities share one zone, UTC+7 with no daylight saving.
CITY_ZONE = "Asia/Ho_Chi_Minh"

_SECONDS_PER_DAY = 86400
_SECONDS_PER_HOUR = 3600


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(ts: Column | str, zone: str = UTC) -> Column:
    """Wall-clock time of an instant in ``zone``, as TIMESTAMP_NTZ."""
    ts = _col(ts)
    utc_wall = F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp_ntz"))
    if zone.upper() in ("UTC", "Z", "+00:00", "ETC/UTC"):
        return utc_wall
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall)


def event_date(ts: Column | str = "timestamp", zone: str = UTC) -> Column:
    """Calendar date of an instant in ``zone``; null for a null instant."""
    ts = _col(ts)
    if zone.upper() in ("UTC", "Z", "+00:00", "ETC/UTC"):
        return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / _SECONDS_PER_DAY).cast("int"))
    return F.to_date(wall_clock(ts, zone))


def utc_hour(ts: Column | str = "timestamp") -> Column:
    """Instant truncated to the start of its UTC hour."""
    ts = _col(ts)
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / _SECONDS_PER_HOUR) * _SECONDS_PER_HOUR)


def utc_month(ts: Column | str = "timestamp") -> Column:
    """First day of the UTC calendar month of an instant."""
    return F.trunc(event_date(ts), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down."""
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return F.floor(micros / 1_000_000).cast("bigint")


def clock(at: _dt.datetime | None) -> Column:
    """Processing-time column: a fixed instant when given, else ``current_timestamp()``.

    ``current_timestamp()`` is fixed per query, so in a stream every row of
    one micro-batch gets the same value.
    """
    if at is None:
        return F.current_timestamp()
    if at.tzinfo is None:
        at = at.replace(tzinfo=_dt.timezone.utc)
    return F.lit(at).cast("timestamp")


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0, second: int = 0) -> _dt.datetime:
    """An aware UTC datetime, for clocks and parameters."""
    return _dt.datetime(year, month, day, hour, minute, second, tzinfo=_dt.timezone.utc)

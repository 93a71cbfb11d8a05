"""Local minute and day keys of an instant.

The keys are computed from the instant's wall-clock milliseconds in the
target zone, so they do not depend on ``spark.sql.session.timeZone``: a
job gives the same minute on a cluster whose sessions run in any zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from edgelens.config import LOCAL_TZ

_MS_PER_DAY = 86_400_000


def _wall_millis(ts: Column, tz: str) -> Column:
    # from_utc_timestamp shifts the instant by the zone's offset at that
    # instant; the session zone plays no part in the shift.
    return F.unix_millis(F.from_utc_timestamp(ts, tz))


def _day_number(wall: Column) -> Column:
    """yyyyMMdd as an integer, from wall-clock milliseconds."""
    date = F.date_from_unix_date(F.floor(wall / F.lit(_MS_PER_DAY)).cast("int"))
    return (F.year(date) * 100 + F.month(date)) * 100 + F.dayofmonth(date)


def local_day(ts: Column, tz: str = LOCAL_TZ) -> Column:
    """``yyyyMMdd`` of the instant in zone ``tz``; NULL for a NULL instant.

    Built from integer date parts and one cast, not a per-row format call.
    """
    return F.lpad(_day_number(_wall_millis(ts, tz)).cast("string"), 8, "0")


def local_minute(ts: Column, tz: str = LOCAL_TZ) -> Column:
    """``yyyyMMddHHmm`` of the instant in zone ``tz``; NULL for a NULL instant."""
    wall = _wall_millis(ts, tz)
    minute_of_day = F.floor(F.pmod(wall, F.lit(_MS_PER_DAY)) / F.lit(60_000))
    hhmm = F.floor(minute_of_day / 60) * 100 + F.pmod(minute_of_day, F.lit(60))
    stamp = _day_number(wall).cast("long") * 10_000 + hhmm
    return F.lpad(stamp.cast("string"), 12, "0")

"""Parsing of epoch text, calendar fields and free-form wall-clock times.

Calendar fields of epoch seconds are computed with integer arithmetic in UTC,
so they never depend on the session time zone.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# 1970-01-01 was a Thursday; with Monday = 0 that is weekday 3.
EPOCH_WEEKDAY = 3


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_epoch_text(c: str | Column) -> Column:
    """Whole epoch seconds from text: optional minus sign then digits only."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^-?[0-9]+$"), t.try_cast("bigint"))


def epoch_day(c: str | Column) -> Column:
    """Days since 1970-01-01 of an epoch second, floored (UTC)."""
    e = _col(c)
    return (F.try_subtract(e, F.pmod(e, F.lit(SECONDS_PER_DAY))) / SECONDS_PER_DAY).try_cast("int")


def epoch_date(c: str | Column) -> Column:
    """UTC calendar date of an epoch second."""
    return F.date_from_unix_date(epoch_day(c))


def epoch_calendar(c: str | Column, prefix: str = "") -> list[Column]:
    """Weekday (Monday 0), day, month, hour, minute and second in UTC."""
    e = _col(c)
    secs = F.pmod(e, F.lit(SECONDS_PER_DAY))
    d = epoch_date(e)
    return [
        F.pmod(epoch_day(e) + EPOCH_WEEKDAY, F.lit(7)).cast("int").alias(prefix + "weekday"),
        F.dayofmonth(d).alias(prefix + "day"),
        F.month(d).alias(prefix + "month"),
        (secs / 3600).cast("int").alias(prefix + "hour"),
        (F.pmod(secs, F.lit(3600)) / 60).cast("int").alias(prefix + "minute"),
        F.pmod(secs, F.lit(60)).cast("int").alias(prefix + "second"),
    ]


def ntz_calendar(ts: Column, prefix: str) -> list[Column]:
    """Weekday (Monday 0), day, month, hour, minute, second of a wall-clock time."""
    return [
        F.weekday(ts).alias(prefix + "weekday"),
        F.dayofmonth(ts).alias(prefix + "day"),
        F.month(ts).alias(prefix + "month"),
        F.hour(ts).alias(prefix + "hour"),
        F.minute(ts).alias(prefix + "minute"),
        F.second(ts).alias(prefix + "second"),
    ]


MONTHS = "jan feb mar apr may jun jul aug sep oct nov dec".split()

# Wall-clock formats of the click data, tried in order:
#   yyyy-MM-dd HH:mm:ss | yyyy-MM-ddTHH:mm:ss | dd MMM yyyy hh:mm a
_ISO = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):([0-5]\d)$"
_DMY = r"^(\d{2}) ([A-Za-z]{3}) (\d{4}) (\d{2}):(\d{2}) ([AaPp][Mm])$"


def strip_offset(c: str | Column, offset: str = "+5:30") -> Column:
    """Trimmed text with one trailing zone offset removed (wall-clock kept)."""
    return F.regexp_replace(F.trim(_col(c)), re.escape(offset) + "$", "")


def parse_wallclock(s: Column) -> Column:
    """Parse text as a wall-clock ``timestamp_ntz``; null when no format fits.

    Impossible dates (month 13, day 0, year 0, Feb 30) give null.
    """
    def grp(p: str, i: int) -> Column:
        return F.regexp_extract(s, p, i)

    iso = F.try_make_timestamp_ntz(
        grp(_ISO, 1).try_cast("int"), grp(_ISO, 2).try_cast("int"), grp(_ISO, 3).try_cast("int"),
        grp(_ISO, 4).try_cast("int"), grp(_ISO, 5).try_cast("int"),
        grp(_ISO, 6).try_cast("decimal(16,6)"),
    )
    mon = F.array_position(
        F.array(*[F.lit(m) for m in MONTHS]), F.lower(grp(_DMY, 2))
    ).cast("int")
    hour12 = grp(_DMY, 4).try_cast("int")
    pm = F.lower(grp(_DMY, 6)) == "pm"
    hour24 = F.when((hour12 >= 1) & (hour12 <= 12), F.pmod(hour12, F.lit(12)) + F.when(pm, 12).otherwise(0))
    dmy = F.try_make_timestamp_ntz(
        grp(_DMY, 3).try_cast("int"), F.when(mon > 0, mon), grp(_DMY, 1).try_cast("int"),
        hour24, grp(_DMY, 5).try_cast("int"), F.lit(0).cast("decimal(16,6)"),
    )
    return (
        F.when(s.rlike(_ISO) & (grp(_ISO, 1).try_cast("int") > 0), iso)
        .when(s.rlike(_DMY) & (grp(_DMY, 3).try_cast("int") > 0), dmy)
    )

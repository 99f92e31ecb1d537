"""Parsing of the two time layouts and the date features built on them.

Event start and join times look like ``2012-11-04T19:00:00.003Z``; invitation
time stamps look like ``2012-10-30 23:53:05.754000+00:00``. Both are read as
local times without zone, in whole seconds. Impossible dates (February 30) and
other layouts give NULL instead of failing the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string layout of start and join times: yyyy-MM-ddTHH:mm:ss.SSSZ
START_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z\z"
# Leading layout of invitation time stamps: yyyy-MM-dd HH:mm:ss, then anything
INVITE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _as_of(as_of: dt.datetime | Column) -> Column:
    """The as-of time as a zone-free timestamp, independent of session and process time zones."""
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def parse_start_time(text: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSZ`` as timestamp_ntz without the fraction, else NULL."""
    t = _col(text)
    local = F.concat(F.substring(t, 1, 10), F.lit(" "), F.substring(t, 12, 8))
    return F.when(t.rlike(START_TIME_PATTERN), local.try_cast("timestamp_ntz"))


def parse_invite_time(text: Column | str) -> Column:
    """Leading ``yyyy-MM-dd HH:mm:ss`` (24-hour) as timestamp_ntz, else NULL."""
    t = _col(text)
    return F.when(t.rlike(INVITE_TIME_PATTERN), F.substring(t, 1, 19).try_cast("timestamp_ntz"))


def start_facts(ts: Column) -> Column:
    """Struct of month (1-12), ISO weekday (Monday 1 to Sunday 7) and hour (0-23)."""
    return F.struct(
        F.month(ts).alias("month"),
        (F.weekday(ts) + 1).alias("dayofweek"),
        F.hour(ts).alias("hour"),
    )


def invite_ahead_days(invite_at: Column, start_at: Column) -> Column:
    """Calendar days from the invitation date to the start date."""
    return F.datediff(F.to_date(start_at), F.to_date(invite_at))


def start_ahead_days(start_at: Column, as_of: dt.datetime | Column) -> Column:
    """Calendar days from the as-of date to the start date; negative if past."""
    return F.datediff(F.to_date(start_at), F.to_date(_as_of(as_of)))


def elapsed_days(start: Column, end: dt.datetime | Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, truncated toward zero, plus 1."""
    return (F.timestamp_diff("DAY", start, _as_of(end)) + 1).cast("int")


def age(birth_year: Column | str, as_of: dt.datetime | Column) -> Column:
    """Year of ``as_of`` minus the birth year; NULL when that is not an integer."""
    from rsvpcast.functions.profile import strict_int

    return F.year(_as_of(as_of)) - strict_int(birth_year)


def member_years(joined_at: Column | str, as_of: dt.datetime | Column) -> Column:
    """Year of ``as_of`` minus the year of joining; NULL when the join time does not parse."""
    return F.year(_as_of(as_of)) - F.year(parse_start_time(joined_at))

"""Date expressions that do not depend on the session time zone.

Call dates are UTC calendar dates. ``to_date`` on a timestamp follows the session
zone, so a job submitted from a Tokyo session would shift late-evening calls to the
next day; the expressions here derive the date from the instant itself.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(col)
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def utc_midnight(day: dt.date) -> Column:
    """Timestamp literal for 00:00 UTC of ``day``; folds to a constant and pushes down."""
    seconds = int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())
    return F.timestamp_seconds(F.lit(seconds))


def epoch_micros(value: dt.datetime) -> int:
    """Microseconds since 1970 of an instant; naive values are taken as UTC."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return (value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)


def timestamp_literal(value: dt.datetime) -> Column:
    """Timestamp literal for an instant; naive values are taken as UTC."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def in_utc_day_range(ts: Column | str, start: dt.date, end: dt.date) -> Column:
    """``ts`` falls on a UTC date in ``[start, end)``.

    Compared on the raw timestamp so Parquet receives the bounds as pushed filters.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    return (col >= utc_midnight(start)) & (col < utc_midnight(end))


def week_start(day: Column | str) -> Column:
    """The Monday on or before ``day``."""
    col = F.col(day) if isinstance(day, str) else day
    # dayofweek: Sunday = 1, Monday = 2, ... Saturday = 7.
    return F.date_sub(col, (F.dayofweek(col) + F.lit(5)) % F.lit(7))

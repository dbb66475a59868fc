"""Calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def minus_days(ts: Column | str, days: int) -> Column:
    """Move an instant back by ``days`` days of exactly 24 hours."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.unix_micros(ts) - F.lit(days * MICROS_PER_DAY))


def in_days(first: Column | dt.datetime, last: Column | dt.datetime, time: str, day: str) -> Column:
    """Whether column ``time`` lies between two instants, both included, said
    of the UTC day in column ``day`` as well. Where ``day`` partitions a table,
    days outside the range are skipped without a look at their files."""
    first, last = (t if isinstance(t, Column) else F.lit(t) for t in (first, last))
    return F.col(time).between(first, last) & F.col(day).between(utc_date(first), utc_date(last))

"""Calendar expressions.

A *local date* is the Europe/Amsterdam calendar day of an instant. It is computed
without the session time zone: ``from_utc_timestamp`` shifts the instant by the
zone's offset at that instant, and the shifted epoch microseconds are floored to
whole days. The result is the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ZONE = "Europe/Amsterdam"
MICROS_PER_DAY = 86_400_000_000


def local_date(ts: Column | str, zone: str = ZONE) -> Column:
    """Calendar date of instant ``ts`` in ``zone``; NULL stays NULL."""
    col = F.col(ts) if isinstance(ts, str) else ts
    shifted = F.unix_micros(F.from_utc_timestamp(col, zone))
    return F.date_from_unix_date(F.floor(shifted / F.lit(MICROS_PER_DAY)).cast("int"))


def month_start(d: Column | str) -> Column:
    """First day of the month of date ``d``."""
    col = F.col(d) if isinstance(d, str) else d
    return F.trunc(col, "month")


def iso_day_of_week(d: Column) -> Column:
    """Monday 1 to Sunday 7 (Spark's ``weekday`` is Monday 0)."""
    return (F.weekday(d) + 1).cast("bigint")


def iso_year(d: Column) -> Column:
    """The ISO-8601 week-numbering year."""
    return F.extract(F.lit("YEAROFWEEK"), d).cast("bigint")


def iso_week(d: Column) -> Column:
    return F.weekofyear(d).cast("bigint")

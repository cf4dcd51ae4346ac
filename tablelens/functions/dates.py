"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever ``spark.sql.session.timeZone`` is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def parse_compact_date(c: Column | str) -> Column:
    """``yyyyMMdd`` text to a date; NULL unless it is exactly eight digits forming a real date."""
    t = _c(c)
    return F.when(t.rlike(r"^[0-9]{8}$"), F.try_to_date(t, "yyyyMMdd"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds with microsecond precision, as a double."""
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(1_000_000.0)

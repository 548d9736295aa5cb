"""Date expressions.  The session runs in UTC, so ``to_date`` of a timestamp is its UTC date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    return F.to_date(_col(ts))


def local_date(ts: Column | str, tz: Column | str) -> Column:
    """Calendar date of an instant in an IANA zone given per row (a Column) or fixed."""
    zone = F.lit(tz) if isinstance(tz, str) else tz
    return F.to_date(F.from_utc_timestamp(_col(ts), zone))


def week_start_sunday(d: Column | str) -> Column:
    """Sunday that starts the week holding the date (``dayofweek`` gives Sunday = 1)."""
    day = _col(d)
    return F.date_sub(day, F.dayofweek(day) - 1)


def month_start(d: Column | str) -> Column:
    return F.trunc(_col(d), "month")


def quarter_start(d: Column | str) -> Column:
    return F.trunc(_col(d), "quarter")


def months_between_boundaries(later: Column | str, earlier: Column | str) -> Column:
    """Calendar-month boundaries crossed: Jan 31 to Feb 1 counts 1."""
    a, b = F.to_date(_col(earlier)), F.to_date(_col(later))
    return (F.year(b) * 12 + F.month(b)) - (F.year(a) * 12 + F.month(a))
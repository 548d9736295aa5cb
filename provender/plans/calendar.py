"""The calendar that dated tables join to."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.functions.dates import utc_date

FIRST_DAY = dt.date(2015, 1, 4)
DAYS_AHEAD = 370


def date_dimension(facts: DataFrame, ts: str, first: dt.date = FIRST_DAY, ahead: int = DAYS_AHEAD) -> DataFrame:
    """One row per date from ``first`` to ``ahead`` days after the latest ``ts`` of ``facts``.

    ``fiscal_year_start`` is the first Sunday of the calendar year that holds the Sunday on
    or before the date.  Without any ``ts`` there are no rows.
    """
    days = facts.agg(F.max(utc_date(ts)).alias("_latest")).select(F.explode(F.sequence(
        F.lit(first), F.date_add("_latest", ahead))).alias("calendar_date"))
    return days.selectExpr(
        "calendar_date", "date(date_trunc('week', calendar_date)) as week_monday",
        "date_sub(calendar_date, dayofweek(calendar_date) - 1) as week_sunday").selectExpr(
        "*", "trunc(calendar_date, 'month') as month_start", "last_day(calendar_date) as month_end",
        "trunc(calendar_date, 'quarter') as quarter_start", "trunc(calendar_date, 'year') as year_start",
        "month(calendar_date) as month", "quarter(calendar_date) as quarter", "year(calendar_date) as year",
        "weekofyear(calendar_date) as iso_week", "dayofweek(calendar_date) - 1 as day_of_week",
        "date_format(calendar_date, 'EEEE') as day_name", "dayofweek(calendar_date) in (1, 7) as is_weekend",
        "next_day(date_sub(trunc(week_sunday, 'year'), 1), 'SUN') as fiscal_year_start")

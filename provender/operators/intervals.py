"""Joins and expansions over validity intervals.

Intervals are half-open ``[valid_from, valid_to)`` with a NULL end meaning open.
Every join here has an equality key, so Spark plans a hash or sort-merge join
with the range as a residual condition, never a nested loop.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPOCH_START = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
FAR_FUTURE = dt.datetime(2999, 1, 1, tzinfo=dt.timezone.utc)


def in_interval(ts: Column, start: Column, end: Column) -> Column:
    """``start <= ts < end`` with a NULL end meaning open."""
    return (start <= ts) & (end.isNull() | (ts < end))


def widen_validity(history: DataFrame, key: str, valid_from: str = "valid_from", valid_to: str = "valid_to",
                   from_out: str = "valid_from_adj", to_out: str = "valid_to_adj") -> DataFrame:
    """First version of each key starts at 1970-01-01 and the open one ends at 2999-01-01,
    so facts older than the first snapshot still find a version."""
    first = F.min(valid_from).over(Window.partitionBy(key))
    return (history
            .withColumn(from_out, F.when(F.col(valid_from) == first, F.lit(EPOCH_START)).otherwise(F.col(valid_from)))
            .withColumn(to_out, F.coalesce(F.col(valid_to), F.lit(FAR_FUTURE))))


def point_in_time_join(fact: DataFrame, dim: DataFrame, on: Sequence[tuple[str, str]], ts: str,
                       valid_from: str, valid_to: str, how: str = "left") -> DataFrame:
    """Attach the dimension version in force at ``fact[ts]``.

    ``on`` pairs fact columns with dimension columns; the dimension's columns must
    not collide with the fact's.  Unmatched facts stay when ``how`` is left.
    """
    cond = [fact[f] == dim[d] for f, d in on]
    cond.append(in_interval(fact[ts], dim[valid_from], dim[valid_to]))
    return fact.join(dim, cond, how)


def expand_to_days(df: DataFrame, start_day: Column, end_day_exclusive: Column, out: str = "day") -> DataFrame:
    """One row per covered date in ``[start_day, end_day_exclusive)``; an empty range gives none.

    A generator on each interval row replaces a calendar x interval range join.
    """
    days = F.when(end_day_exclusive > start_day,
                  F.sequence(start_day, F.date_sub(end_day_exclusive, 1)))
    return df.withColumn(out, F.explode(days))


def intervals_from_points(df: DataFrame, keys: Sequence[str], ts: str, end: str = "valid_to") -> DataFrame:
    """Turn dated rows (rates, change log entries) into intervals closed by the next row of the key."""
    w = Window.partitionBy(*keys).orderBy(F.col(ts))
    return df.withColumn(end, F.lead(ts).over(w))


def asof_join_backward(fact: DataFrame, rates: DataFrame, on: Sequence[tuple[str, str]], fact_ts: str,
                       rate_ts: str) -> DataFrame:
    """Attach the latest rate at or before the fact; the last rate carries forward."""
    keyed = intervals_from_points(rates, [d for _, d in on], rate_ts, "_rate_until")
    return point_in_time_join(fact, keyed, on, fact_ts, rate_ts, "_rate_until").drop("_rate_until")


def asof_join_forward(fact: DataFrame, events: DataFrame, on: Sequence[tuple[str, str]], fact_ts: str,
                      event_ts: str) -> DataFrame:
    """Attach the first event at or after the fact (a next delivery); events of a key have distinct times.

    Each event covers the time since the event before it, so this is an equality join with a
    range as residual.  Facts after the last event stay, with NULLs.
    """
    before = F.lag(event_ts).over(Window.partitionBy(*(d for _, d in on)).orderBy(event_ts))
    keyed = events.withColumn("_after", before)
    cond = [fact[f] == keyed[d] for f, d in on]
    cond += [fact[fact_ts] <= keyed[event_ts], keyed["_after"].isNull() | (fact[fact_ts] > keyed["_after"])]
    return fact.join(keyed, cond, "left").drop("_after")


def any_span_contains(fact: DataFrame, spans: DataFrame, on: Sequence[tuple[str, str]], ts: str,
                      start: str, end: str, out: str) -> DataFrame:
    """Flag facts whose time lies in any span of the same key; overlapping spans count once.

    A left-semi join finds the matching facts and a left join brings the flag back,
    so the fact grain never multiplies.
    """
    fact_keys = [f for f, _ in on]
    probe = fact.select(*fact_keys, ts).dropDuplicates()
    cond = [probe[f] == spans[d] for f, d in on] + [in_interval(probe[ts], spans[start], spans[end])]
    hits = probe.join(spans, cond, "left_semi").withColumn(out, F.lit(True))
    return (fact.join(hits, [*fact_keys, ts], "left")
            .withColumn(out, F.coalesce(F.col(out), F.lit(False))))

"""Incremental loads, restarts and the publish gate behave like full rebuilds."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq

from provender.jobs import clickstream
from provender.sources.raw import SCHEMAS


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_stored_revenue_pipeline_equals_the_lazy_plan(spark, small):
    from provender.jobs import orders

    tables = orders.build_revenue_tables(spark, small)
    lazy = orders.revenue_waterfall(spark, small)
    assert _rows(tables["revenue_waterfall"]) == _rows(lazy)
    assert tables["stage_shop_orders"].count() == orders.OrderFacts(spark, small).orders.count()


def test_site_events_table_refresh_replaces_the_latest_days(spark, small, scratch):
    from provender.jobs import clickstream

    source = f"{scratch}/source"
    os.makedirs(source)
    events = pq.read_table(f"{small}/web_events.parquet")
    recent = events.filter(pc.greater_equal(events["occurred_at"],
                                            pa.scalar(dt.datetime(2024, 12, 20, tzinfo=dt.timezone.utc))))
    pq.write_table(recent, f"{source}/web_events.parquet")
    path = f"{scratch}/events"
    clickstream.build_site_events_table(spark, source, path)
    full = _rows(spark.read.parquet(path).select("event_id", "event_date"))
    clickstream.refresh_site_events_table(spark, source, path, dt.date(2024, 12, 31))
    assert _rows(spark.read.parquet(path).select("event_id", "event_date")) == full


def test_refreshed_days_keep_the_numbers_of_visits_that_began_earlier(spark, scratch):
    rows = [(1, 7, 29, 12), (2, 7, 30, 9), (2, 7, 30, 9), (3, 7, 31, 8), (4, 7, 31, 7), (5, None, 31, 7), (6, 8, 31, 9)]
    rows = [(event, visit, None, "click", at := dt.datetime(2024, 12, day, hour, tzinfo=dt.timezone.utc), at, "{}")
            for event, visit, day, hour in rows]
    spark.createDataFrame(rows, SCHEMAS["web_events"]).write.parquet(f"{scratch}/source/web_events.parquet")
    path = f"{scratch}/events"
    assert clickstream.build_site_events_table(spark, f"{scratch}/source", path) == dt.date(2024, 12, 31)
    clickstream.refresh_site_events_table(spark, f"{scratch}/source", path, dt.date(2024, 12, 31))
    got = _rows(spark.read.parquet(path).selectExpr("event_id", "day(event_date)", "sequence_number"))
    assert got == [(1, 29, 1), (2, 30, 2), (3, 31, 4), (4, 31, 3), (5, 31, None), (6, 31, 1)]


def test_incremental_attribution_equals_a_full_build(spark, medium):
    from provender.jobs import clickstream

    incremental = clickstream.customer_attribution_incremental(spark, medium)
    full = clickstream.customer_attribution(spark, medium)
    assert _rows(incremental) == _rows(full.select(*incremental.columns))

"""Hand-worked edge cases of order and click analyses."""

import datetime as dt
import json

from pyspark.sql import functions as F

from provender.plans.clickstream import filter_changes
from provender.plans.orders import shipment_performance

UTC = dt.timezone.utc


def test_deeply_nested_filters_are_compared(spark):
    def nest(value, levels=10):
        for i in range(levels, 0, -1):
            value = {f"k{i}": value}
        return json.dumps({**value, "text {{{": "a"})

    rows = spark.createDataFrame([(1, "filter_changed", nest(100), nest(250))], "event_id long, name string, b string, a string")
    got = filter_changes(rows.select("event_id", "name", F.struct(F.col("b").alias("before"), F.col("a").alias("after")).alias("props")))
    assert [(r.path, r.change, r.before_number, r.after_number) for r in got.collect()] == [
        (".".join(f"k{i}" for i in range(1, 11)), "modified", 1.0, 2.5)]


def test_lateness_is_unknown_without_delivery_or_estimate(spark):
    day = [dt.datetime(2024, 5, i, 12, tzinfo=UTC) for i in range(1, 9)]
    rows = [(1, day[1], day[4]), (2, None, day[4]), (3, day[4], None), (4, day[6], day[4])]
    parcels = spark.createDataFrame(
        [(i, 10 + i, 1, 1, "ups", 500, "UTC", day[0], estimate, delivered) for i, delivered, estimate in rows],
        "shipment_id long, order_id long, site_id long, box_type_id long, carrier string, postage_cents long, "
        "destination_tz string, shipped_at timestamp, estimated_delivery_at timestamp, delivered_at timestamp")
    orders = spark.createDataFrame([(11, 2.0, day[0])], "order_id long, coolant_lbs double, updated_at timestamp")
    got = {r.shipment_id: r.days_late for r in shipment_performance(parcels, orders).collect()}
    assert got == {1: 0, 2: None, 3: None, 4: 2}

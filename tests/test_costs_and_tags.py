"""Cost rates and marketing tags on small tables made up for the tests."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import Row

from provender.plans import costs, tags
from provender.sources.raw import SCHEMAS

JAN, FEB, MAR = (dt.date(2024, m, 1) for m in (1, 2, 3))


def _sheet(spark, rows):
    """Rows of (type, month, site, box, cents)."""
    return spark.createDataFrame([(i, kind, month, site, box, None, None, None, None, None, cents)
                                  for i, (kind, month, site, box, cents) in enumerate(rows)], SCHEMAS["monthly_costs"])


def _shipments(spark, rows):
    """Rows of (order, site, box, scanned box, month)."""
    return spark.createDataFrame([(order, site, box, scanned, dt.datetime(2024, month, 5, tzinfo=dt.timezone.utc))
                                  for order, site, box, scanned, month in rows],
                                 "order_id long, site_id long, box_type_id long, scanned_box_type_id long, shipped_at timestamp")


def test_support_cost_uses_the_last_known_rate(spark):
    sheet = _sheet(spark, [("SUPPORT", FEB, None, None, 600), (" support ", FEB, None, None, 400)])
    parcels = _shipments(spark, [(1, 1, 1, None, 1), (2, 1, 1, None, 2), (3, 1, 1, None, 2), (3, 1, 1, None, 3), (4, 1, 1, None, 3)])
    got = {r.order_id: r.support_cost for r in costs.support_cost_per_order(sheet, parcels).collect()}
    assert got == {1: None, 2: Decimal("5.00"), 3: Decimal("5.00"), 4: Decimal("5.00")}


def test_coolant_cost_follows_site_and_pounds(spark):
    sheet = _sheet(spark, [("COOLANT", JAN, 1, None, 1000), ("COOLANT", JAN, 2, None, 300)])
    parcels = _shipments(spark, [(1, 1, 1, None, 1), (2, 1, 1, None, 1), (3, 2, 1, None, 1), (4, 1, 1, None, 3), (5, 1, 1, None, 1)])
    orders = spark.createDataFrame([(1, 1.0), (2, 4.0), (3, 3.0), (4, 2.0), (5, None)], "order_id long, coolant_lbs double")
    got = {r.order_id: r.coolant_cost for r in costs.coolant_cost_per_order(sheet, orders, parcels).collect()}
    assert got == {1: Decimal("2.00"), 2: Decimal("8.00"), 3: Decimal("3.00"), 4: Decimal("4.00"), 5: Decimal("0.00")}


def test_packaging_takes_the_scanned_box_and_the_price_in_force(spark):
    sheet = _sheet(spark, [("BOX", JAN, 1, 7, 100), ("BOX", MAR, 1, 7, 150), ("BOX", FEB, 1, 8, 300)])
    parcels = _shipments(spark, [(1, 1, 7, None, 2), (1, 1, 7, 8, 3), (2, 1, 7, None, 3), (3, 1, 8, None, 1)])
    got = {r.order_id: (r.boxes, r.unpriced_boxes, r.packaging_cost) for r in costs.packaging_cost_per_order(sheet, parcels).collect()}
    assert got == {1: (2, 0, Decimal("4.00")), 2: (1, 0, Decimal("1.50")), 3: (1, 1, Decimal("0.00"))}


def test_defined_tags_hold_within_their_bounds(spark):
    customers = spark.createDataFrame([(1, {"orders": 3.0}), (2, {"orders": 4.0, "revenue:BEEF": 12.5}), (3, {})],
                                      "customer_id long, measures map<string, double>")
    rules = tags.defined_tags([
        Row(tag_key="few", purpose="p", definition="One to three", value_measure=None,
            rules=[Row(measure="orders", min_value=1.0, max_value=3.0)]),
        Row(tag_key="beef", purpose="p", definition="Bought beef", value_measure="revenue:BEEF",
            rules=[Row(measure="revenue:BEEF", min_value=0.01, max_value=None), Row(measure="orders", min_value=4.0, max_value=None)]),
        Row(tag_key="none", purpose="p", definition="No order", value_measure=None,
            rules=[Row(measure="orders", min_value=None, max_value=0.0)])])
    got = {(r.customer_id, r.tag_key, r.tag_value) for r in tags.apply_tags(customers, rules).collect()}
    assert got == {(1, "few", None), (2, "beef", "12.5"), (3, "none", None)}


def test_cost_types_become_columns(spark):
    sheet = _sheet(spark, [("SUPPORT", JAN, None, None, 600), (" support", JAN, None, None, 400), ("COOLANT", JAN, 1, None, 50),
                           ("BOX", JAN, 1, 7, 100), ("BOX", JAN, 1, 8, 100), ("OTHER", FEB, 2, None, 9)])
    got = {(r.site_id, r.cost_month): (r.support_cost, r.coolant_cost, r.box_prices, r.hours) for r in costs.monthly_costs_by_site(sheet).collect()}
    assert got == {(None, JAN): (Decimal("10.00"), None, None, None), (1, JAN): (None, Decimal("0.50"), 2, None), (2, FEB): (None,) * 4}

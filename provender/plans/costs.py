"""Costs per order from the monthly cost sheet.

The sheet holds monthly amounts and prices, and some months were never entered.  Every rate
is worked out on a small grid of months (and sites or boxes) with orders, where a missing
month takes the last known rate; orders then pick up their rate by an equality join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provender.functions.dates import utc_date
from provender.functions.text import clean_code
from provender.functions.units import cents_to_money, to_money
from provender.operators.attributes import pivot_attributes


def month_of(ts: str) -> Column:
    return F.trunc(utc_date(ts), "month")


def cost_rows(sheet: DataFrame, kind: str, keys: Sequence[str] = ()) -> DataFrame:
    """Amount per month (and key) of one type of cost; rows of the same month add up."""
    return sheet.filter(clean_code("cost_type") == kind).groupBy(*keys, F.col("cost_month").alias("month")) \
        .agg(cents_to_money(F.sum("amount_cents")).alias("amount"))


def carry_forward(grid: DataFrame, known: DataFrame, keys: Sequence[str], rate: str) -> DataFrame:
    """The rate of every key and month of ``grid``: the month's own, else the last one known before."""
    months = grid.select(*keys, "month").withColumn(rate, F.lit(None).cast(known.schema[rate].dataType)) \
        .unionByName(known.select(*keys, "month", rate)).groupBy(*keys, "month").agg(F.max(rate).alias(rate))
    last = Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return months.withColumn(rate, F.last(rate, ignorenulls=True).over(last))


def ship_months(shipments: DataFrame) -> DataFrame:
    """Each shipped order with the month of its first parcel and the site that sent it."""
    return shipments.groupBy("order_id").agg(F.min(F.struct("shipped_at", "site_id")).alias("_first")).select(
        "order_id", month_of("_first.shipped_at").alias("month"), F.col("_first.site_id").alias("site_id"))


def support_cost_per_order(sheet: DataFrame, shipments: DataFrame) -> DataFrame:
    """Customer support: the month's cost divided by the orders shipped in it.

    One row per shipped order: ``order_id, month, support_cost``; NULL before the first entry.
    """
    shipped = ship_months(shipments)
    orders = shipped.groupBy("month").agg(F.count("*").alias("_orders"))
    known = orders.join(cost_rows(sheet, "SUPPORT"), "month").withColumn("rate", F.col("amount") / F.col("_orders"))
    return shipped.join(carry_forward(orders, known, [], "rate"), "month") \
        .select("order_id", "month", to_money("rate").alias("support_cost"))


def coolant_cost_per_order(sheet: DataFrame, staged_orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Coolant: the site's price per pound in the ship month times the order's pounds.

    The price is the site's cost of the month divided by the pounds it sent out.  One row per
    shipped order: ``order_id, site_id, month, coolant_lbs, coolant_cost``; NULL before the
    site's first entry, 0 for orders without coolant.
    """
    pounds = ship_months(shipments).join(
        staged_orders.select("order_id", F.coalesce("coolant_lbs", F.lit(0.0)).alias("coolant_lbs")), "order_id")
    used = pounds.groupBy("site_id", "month").agg(F.sum("coolant_lbs").alias("_pounds"))
    known = used.filter("_pounds > 0").join(cost_rows(sheet, "COOLANT", ["site_id"]), ["site_id", "month"]) \
        .withColumn("rate", F.col("amount").cast("double") / F.col("_pounds"))
    cost = F.when(F.col("coolant_lbs") == 0, 0.0).otherwise(F.col("coolant_lbs") * F.col("rate"))
    return pounds.join(carry_forward(used, known, ["site_id"], "rate"), ["site_id", "month"]) \
        .select("order_id", "site_id", "month", "coolant_lbs", to_money(cost).alias("coolant_cost"))


def packaging_cost_per_order(sheet: DataFrame, shipments: DataFrame) -> DataFrame:
    """Boxes: the price in force in the ship month of the box scanned, else of the one planned.

    One row per shipped order: ``order_id, boxes, unpriced_boxes, packaging_cost``.  A box
    without a price yet adds nothing and is counted in ``unpriced_boxes``.
    """
    keys = ["site_id", "box_type_id"]
    boxes = shipments.select("order_id", "site_id", month_of("shipped_at").alias("month"),
                             F.coalesce("scanned_box_type_id", "box_type_id").alias("box_type_id"))
    prices = carry_forward(boxes.select(*keys, "month").distinct(), cost_rows(sheet, "BOX", keys), keys, "amount")
    return boxes.join(prices, [*keys, "month"], "left").groupBy("order_id").agg(
        F.count("*").alias("boxes"), F.count_if(F.col("amount").isNull()).alias("unpriced_boxes"),
        to_money(F.coalesce(F.sum("amount"), F.lit(0))).alias("packaging_cost"))


def order_service_costs(sheet: DataFrame, staged_orders: DataFrame, shipments: DataFrame) -> DataFrame:
    """Support, coolant and packaging cost of every shipped order."""
    return support_cost_per_order(sheet, shipments).select("order_id", "support_cost") \
        .join(coolant_cost_per_order(sheet, staged_orders, shipments).select("order_id", "coolant_cost"), "order_id", "left") \
        .join(packaging_cost_per_order(sheet, shipments).select("order_id", "packaging_cost"), "order_id", "left")


def monthly_costs_by_site(sheet: DataFrame) -> DataFrame:
    """The cost sheet with a column per type of cost: one row per site and month (site NULL: costs of all sites)."""
    amount = cents_to_money(F.sum("amount_cents"))
    return pivot_attributes(sheet, ["site_id", "cost_month"], clean_code("cost_type"), {
        "support_cost": ("SUPPORT", amount), "labor_cost": ("LABOR", amount), "coolant_cost": ("COOLANT", amount),
        "freight_cost": ("FREIGHT", amount), "hours": ("HOURS", F.sum("hours")), "lot_weight_lbs": ("LOT", F.sum("weight_lbs")),
        "box_prices": ("BOX", F.count_distinct("box_type_id"))})

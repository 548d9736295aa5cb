"""Warehouse jobs: what was sent, and its labour and freight."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from provender.jobs.orders import OrderFacts
from provender.plans import warehouse as pw


def fulfilled_lines(spark: SparkSession, root: str) -> DataFrame:
    """Packed units with their lots in place of the ordered ones."""
    return OrderFacts(spark, root).fulfilled()


def labor_cost_per_order(spark: SparkSession, root: str) -> DataFrame:
    raw = OrderFacts(spark, root).raw
    return pw.labor_cost_per_order(raw.monthly_costs, raw.shipments, raw.pick_scans)


def inbound_freight_cost(spark: SparkSession, root: str) -> DataFrame:
    f = OrderFacts(spark, root)
    return pw.inbound_freight_cost(f.raw.monthly_costs, f.fulfilled())


def pick_pack_durations(spark: SparkSession, root: str) -> DataFrame:
    raw = OrderFacts(spark, root).raw
    return pw.pick_pack_durations(raw.pick_scans, raw.sku_versions)


def scan_weights(spark: SparkSession, root: str) -> DataFrame:
    return pw.scan_weights(OrderFacts(spark, root).raw.pick_scans)

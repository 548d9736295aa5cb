"""Ledger, catalogue and inventory-feed jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from provender.jobs.catalog import AS_OF, INVENTORY_START
from provender.jobs.orders import OrderFacts
from provender.plans import catalog as pcat
from provender.plans import ledgers as pl
from provender.plans import orders as po
from provender.sources.staging import valid_orders


def loyalty_ledger(spark: SparkSession, root: str) -> DataFrame:
    return pl.loyalty_ledger(OrderFacts(spark, root).credits)


def store_credit_awards(spark: SparkSession, root: str) -> DataFrame:
    f = OrderFacts(spark, root)
    return pl.store_credit_awards(f.credits, f.orders)


def points_at_purchase(spark: SparkSession, root: str) -> DataFrame:
    f = OrderFacts(spark, root)
    return pl.points_at_purchase(f.credits, f.orders)


def gift_card_ledger(spark: SparkSession, root: str) -> DataFrame:
    f = OrderFacts(spark, root)
    return pl.gift_card_ledger(valid_orders(f.raw.shop_orders), f.lines, f.credits)


def credit_targets(spark: SparkSession, root: str) -> DataFrame:
    f = OrderFacts(spark, root)
    return pl.credit_targets(f.credits, f.orders, f.lines)


def inventory_movements(spark: SparkSession, root: str) -> DataFrame:
    return pcat.inventory_movements(OrderFacts(spark, root).raw.box_versions)


def planning_feeds(spark: SparkSession, root: str) -> DataFrame:
    raw = OrderFacts(spark, root).raw
    inventory = pcat.daily_inventory(raw.box_versions, raw.sku_versions, INVENTORY_START, AS_OF)
    return pcat.planning_feeds(inventory, raw.box_versions)


def promotion_catalog(spark: SparkSession, root: str) -> DataFrame:
    f = OrderFacts(spark, root)
    return po.promotion_catalog(f.lines, f.credits)


def channel_order_items(spark: SparkSession, root: str) -> DataFrame:
    f = OrderFacts(spark, root)
    return po.channel_order_items(f.orders, f.lines, f.raw.shipments)

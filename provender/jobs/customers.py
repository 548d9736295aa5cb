"""Customer and subscription jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from provender.jobs.orders import OrderFacts
from provender.plans import customers as pc
from provender.plans import orders as po
from provender.plans import tags as pt
from provender.sources.staging import unique_visits

AS_OF = dt.date(2025, 1, 1)
FIRST_BRIDGE_WEEK = dt.date(2021, 12, 26)


def valid_orders_with_revenue(f: OrderFacts) -> DataFrame:
    """Valid orders carrying their revenue waterfall."""
    w = f.waterfall(keep=("customer_id", "order_type", "created_at", "paid_at", "cancelled_at"))
    return w.filter(F.col("paid_at").isNotNull() & F.col("cancelled_at").isNull())


def customer_activity(spark: SparkSession, root: str) -> DataFrame:
    return pc.customer_activity(valid_orders_with_revenue(OrderFacts(spark, root)), AS_OF)


def purchase_cadence(spark: SparkSession, root: str) -> DataFrame:
    f = OrderFacts(spark, root)
    return pc.purchase_cadence(f.orders.filter(F.col("paid_at").isNotNull() & F.col("cancelled_at").isNull()))


def acquisition_promotion(spark: SparkSession, root: str) -> DataFrame:
    f = OrderFacts(spark, root)
    return pc.acquisition_promotion(f.orders, f.raw.order_credits)


def subscription_history(spark: SparkSession, root: str) -> DataFrame:
    f = OrderFacts(spark, root)
    return pc.subscription_history(f.raw.memberships, f.orders, AS_OF)


def lifecycle_segments(spark: SparkSession, root: str) -> DataFrame:
    f = OrderFacts(spark, root)
    return pc.lifecycle_segments(f.raw.members, f.raw.memberships, f.orders, AS_OF)


def cohort_ltv(spark: SparkSession, root: str) -> DataFrame:
    f = OrderFacts(spark, root)
    return pc.cohort_ltv(valid_orders_with_revenue(f), f.raw.members, f.raw.memberships)


def retention_bridge(spark: SparkSession, root: str) -> DataFrame:
    return pc.retention_bridge(valid_orders_with_revenue(OrderFacts(spark, root)), FIRST_BRIDGE_WEEK, AS_OF)


def subscription_movements(spark: SparkSession, root: str) -> DataFrame:
    return pc.subscription_movements(OrderFacts(spark, root).raw.memberships)


def audience_export(spark: SparkSession, root: str) -> DataFrame:
    f = OrderFacts(spark, root)
    return pc.audience_export(f.raw.members, f.raw.memberships, f.orders)


def _profile(f: OrderFacts) -> DataFrame:
    return pc.customer_profile(f.raw.members, f.raw.memberships, f.orders, unique_visits(f.raw.web_visits))


def customer_profile(spark: SparkSession, root: str) -> DataFrame:
    return _profile(OrderFacts(spark, root))


def customer_tags(spark: SparkSession, root: str) -> DataFrame:
    """All marketing tags: those of the table of definitions and those read off the profile."""
    f = OrderFacts(spark, root)
    measures = pt.tag_measures(
        f.raw.members, f.raw.memberships, pc.customer_activity(valid_orders_with_revenue(f), AS_OF),
        pc.lifecycle_segments(f.raw.members, f.raw.memberships, f.orders, AS_OF),
        po.category_affinity(f.sku_details(sku_cols=("category",)), f.orders), AS_OF)
    return pt.apply_tags(measures, pt.defined_tags(f.raw.tag_definitions.collect())) \
        .unionByName(pt.apply_tags(_profile(f), pt.profile_tags()))


def order_buckets(spark: SparkSession, root: str) -> DataFrame:
    f = OrderFacts(spark, root)
    return pc.order_buckets(f.orders, f.raw.memberships)


def retention_by_day(spark: SparkSession, root: str) -> DataFrame:
    valid = OrderFacts(spark, root).orders.filter("paid_at is not null and cancelled_at is null")
    return pc.retention_by_day(valid, AS_OF)

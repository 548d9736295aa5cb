"""Marketing and site-navigation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from provender.jobs.clickstream import Clicks
from provender.jobs.customers import AS_OF
from provender.plans import clickstream as pk
from provender.plans import marketing as pm
from provender.plans import planning as pp
from provender.session import materialize
from provender.sources import staging as st


def _orders_with_revenue(c: Clicks) -> DataFrame:
    w = c.waterfall(keep=("customer_id", "order_type", "created_at", "paid_at", "cancelled_at"))
    valid = F.col("paid_at").isNotNull() & F.col("cancelled_at").isNull()
    first = F.row_number().over(Window.partitionBy("customer_id", valid).orderBy("created_at", "order_id")) == 1
    return w.withColumn("is_first", valid & first)


def spread_weekly_plan(spark: SparkSession, root: str) -> DataFrame:
    c = Clicks(spark, root)
    return pp.spread_weekly_plan(c.raw.weekly_plan, _orders_with_revenue(c), AS_OF)


def performance_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """The scorecard with its plan; both read the orders, which are stored once."""
    c = Clicks(spark, root)
    orders = materialize(_orders_with_revenue(c), "orders_with_revenue")
    plan = pp.plan_measures(pp.spread_weekly_plan(c.raw.weekly_plan, orders, AS_OF))
    return pm.performance_scorecard(orders, AS_OF, plan)


def daily_acquisition_cost(spark: SparkSession, root: str) -> DataFrame:
    c = Clicks(spark, root)
    staged = c.staged_visits
    channels = pk.classify_channels(staged)
    attribution = pk.customer_attribution(c.raw.members, c.visits, st.current_orders(c.raw.shop_orders), staged,
                                          channels)
    firsts = _orders_with_revenue(c).filter(F.col("is_first"))
    members = c.raw.members.select("customer_id", F.col("referred_by_customer_id").isNotNull().alias("was_referred"))
    f = (firsts.join(attribution.select("customer_id", "channel"), "customer_id", "left")
         .join(members, "customer_id", "left")
         .withColumn("was_referred", F.coalesce("was_referred", F.lit(False))))
    names = [r.channel for r in pk.default_channel_rules()] + ["DIRECT"]
    return pm.daily_acquisition_cost(f, names)


def path_funnels(spark: SparkSession, root: str) -> DataFrame:
    c = Clicks(spark, root)
    return pk.path_funnels(c.staged_visits, c.events)


def flow_navigation(spark: SparkSession, root: str) -> DataFrame:
    c = Clicks(spark, root)
    return pk.flow_navigation(c.events, c.staged_visits)

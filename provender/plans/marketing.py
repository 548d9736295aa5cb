"""Marketing reports: the daily performance scorecard and acquisition cost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provender.functions.dates import local_date, week_start_sunday
from provender.functions.units import MONEY
from provender.operators.keys import attach_single_row

# Reports are cut by the shop's local day.
REPORT_TZ = "America/Los_Angeles"


def _scorecard_measures() -> list[tuple[str, Column, bool]]:
    """Daily measures: (name, aggregate, additive over periods)."""
    valid = F.col("paid_at").isNotNull() & F.col("cancelled_at").isNull()

    def vsum(c: str) -> Column:
        return F.coalesce(F.sum(F.when(valid, F.col(c))), F.lit(0)).cast("double")

    discounts = (F.col("member") + F.col("merchandising") + F.col("free_product") + F.col("item_promotion")
                 + F.col("loyalty_item") + F.col("free_shipping") + F.col("loyalty_order") + F.col("new_member")
                 + F.col("gift") + F.col("other"))
    return [
        ("orders", F.count(F.lit(1)).cast("double"), True),
        ("valid_orders", F.count_if(valid).cast("double"), True),
        ("cancelled_orders", F.count_if(F.col("cancelled_at").isNotNull()).cast("double"), True),
        ("first_orders", F.count_if(valid & F.col("is_first")).cast("double"), True),
        ("subscription_orders", F.count_if(valid & (F.col("order_type") == "SUBSCRIPTION")).cast("double"), True),
        ("alc_orders", F.count_if(valid & (F.col("order_type") == "ALC")).cast("double"), True),
        ("gift_orders", F.count_if(valid & F.col("order_type").isin("GIFT", "GIFT_CARD")).cast("double"), True),
        ("gross_product", vsum("gross_product"), True),
        ("discounts", F.coalesce(F.sum(F.when(valid, discounts)), F.lit(0)).cast("double"), True),
        ("shipping", vsum("shipping"), True),
        ("refunds", vsum("refund"), True),
        ("net_product", vsum("net_product"), True),
        ("net_revenue", vsum("net_revenue"), True),
        ("average_order_value", F.avg(F.when(valid, F.col("net_revenue").cast("double"))), False),
    ]


def performance_scorecard(waterfall: DataFrame, as_of: dt.date, plan: DataFrame | None = None,
                          tz: str = REPORT_TZ) -> DataFrame:
    """Fourteen daily order and revenue measures (local days) through the day before
    ``as_of``, each against plan, the same weekday last week and 52 weeks earlier,
    with week (Sunday start), month and quarter to date for the additive ones.

    ``waterfall`` carries order_type, created_at, paid_at, cancelled_at and is_first;
    ``plan`` (optional) has day, measure, plan.  Shifted comparisons are equi-joins on
    shifted dates, to-date totals windows over one measure and period each.
    """
    w = waterfall.withColumn("day", local_date("created_at", tz))
    measures = _scorecard_measures()
    daily = w.groupBy("day").agg(*[m.alias(name) for name, m, _ in measures])
    end = F.lit(as_of - dt.timedelta(days=1))
    spine = w.agg(F.min("day").alias("lo")).select(F.explode(F.sequence("lo", end)).alias("day"))
    d = spine.join(daily, "day", "left")
    stacked = d.select("day", F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(name).alias("value"), F.lit(additive).alias("additive"))
        for name, _, additive in measures])))
    stacked = stacked.withColumn("value", F.when(F.col("additive"), F.coalesce("value", F.lit(0.0)))
                                 .otherwise(F.col("value")))
    prior = stacked.select("measure", "day", F.col("value").alias("_v"))
    s = (stacked
         .join(prior.select("measure", F.date_add("day", 7).alias("day"), F.col("_v").alias("last_week")),
               ["measure", "day"], "left")
         .join(prior.select("measure", F.date_add("day", 364).alias("day"), F.col("_v").alias("year_ago")),
               ["measure", "day"], "left"))
    if plan is not None:
        s = s.join(plan.select("day", "measure", F.col("plan").cast("double")), ["day", "measure"], "left")
    else:
        s = s.withColumn("plan", F.lit(None).cast("double"))

    def to_date(period: Column, name: str) -> Column:
        win = Window.partitionBy("measure", period).orderBy("day").rowsBetween(Window.unboundedPreceding,
                                                                              Window.currentRow)
        return F.when(F.col("additive"), F.sum("value").over(win)).alias(name)

    def pct(a: str, b: str) -> Column:
        return F.try_divide(F.col(a) - F.col(b), F.abs(F.col(b)))

    return s.select(
        "day", "measure", "value", "plan", "last_week", "year_ago",
        to_date(week_start_sunday(F.col("day")), "week_to_date"), to_date(F.trunc("day", "month"), "month_to_date"),
        to_date(F.trunc("day", "quarter"), "quarter_to_date"),
        (F.col("value") - F.col("plan")).alias("vs_plan"), pct("value", "plan").alias("vs_plan_pct"),
        (F.col("value") - F.col("last_week")).alias("vs_last_week"), pct("value", "last_week").alias("vs_last_week_pct"),
        (F.col("value") - F.col("year_ago")).alias("vs_year_ago"), pct("value", "year_ago").alias("vs_year_ago_pct"))


# Affiliate commission as a share of the acquired customer's first order; referral
# cost as a multiple of the new-member discount given on it.
AFFILIATE_RATE = 0.04
REFERRAL_MULTIPLE = 2.0


def daily_acquisition_cost(first_orders: DataFrame, channels: list[str], spend: DataFrame | None = None,
                           tz: str = REPORT_TZ) -> DataFrame:
    """Dense local-day x channel grid of new customers and acquisition spend.

    ``first_orders``: each customer's first valid order with channel (attributed,
    NULL as UNATTRIBUTED), net_revenue, new_member (negative) and was_referred.
    Affiliate spend is a commission on the first order, referral spend a multiple of
    its new-member discount; other channels' spend comes from ``spend`` (day,
    channel, amount) when given.  Cost per acquisition is NULL without new customers.
    """
    f = first_orders.withColumn("day", local_date("created_at", tz)) \
        .withColumn("channel", F.coalesce(F.col("channel"), F.lit("UNATTRIBUTED")))
    commission = F.when(F.col("channel") == "AFFILIATE", F.col("net_revenue") * AFFILIATE_RATE).otherwise(0)
    referral = F.when(F.col("was_referred"), -F.col("new_member") * REFERRAL_MULTIPLE).otherwise(0)
    daily = f.groupBy("day", "channel").agg(
        F.count(F.lit(1)).alias("new_customers"), F.sum(commission).alias("affiliate_spend"),
        F.sum(referral).alias("referral_spend"))
    spark = first_orders.sparkSession
    chans = spark.createDataFrame([(c,) for c in [*channels, "UNATTRIBUTED"]], "channel string")
    bounds = f.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    cells = attach_single_row(chans, bounds).select("channel", F.explode(F.sequence("lo", "hi")).alias("day"))
    g = cells.join(daily, ["day", "channel"], "left")
    if spend is not None:
        g = g.join(spend.groupBy("day", "channel").agg(F.sum("amount").alias("other_spend")), ["day", "channel"],
                   "left")
    else:
        g = g.withColumn("other_spend", F.lit(None).cast("double"))
    total = (F.coalesce("affiliate_spend", F.lit(0)) + F.coalesce("referral_spend", F.lit(0))
             + F.coalesce("other_spend", F.lit(0))).cast("double")
    n = F.coalesce(F.col("new_customers"), F.lit(0)).cast("bigint")
    return g.select("day", "channel", n.alias("new_customers"),
                    F.coalesce("affiliate_spend", F.lit(0)).cast(MONEY).alias("affiliate_spend"),
                    F.coalesce("referral_spend", F.lit(0)).cast(MONEY).alias("referral_spend"),
                    F.col("other_spend").cast(MONEY).alias("other_spend"),
                    total.cast(MONEY).alias("spend"),
                    F.when(n > 0, (total / n)).cast(MONEY).alias("cost_per_acquisition"))

"""Looking ahead: the weekly marketing plan by day, and stock that will run out."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.functions.dates import local_date
from provender.operators.allocation import split_exactly
from provender.operators.intervals import asof_join_forward
from provender.operators.keys import attach_single_row
from provender.plans.marketing import REPORT_TZ

PLANNED_ORDERS = ("new_alc_orders", "new_member_orders", "existing_alc_orders", "existing_member_orders")
PLANNED_CENTS = ("new_alc_cents", "new_member_cents", "existing_alc_cents", "existing_member_cents")


def spread_weekly_plan(plan: DataFrame, orders: DataFrame, as_of: dt.date, weeks: int = 12, tz: str = REPORT_TZ) -> DataFrame:
    """The weekly plan by day: ``day, week_start``, four counts of orders and four sums of cents.

    Orders and revenue of existing customers follow the weekdays of the last ``weeks`` weeks
    before ``as_of``, one-off buyers and members apart; those of new customers are spread
    evenly.  Planned revenue is first divided between members and one-off buyers as their
    revenue was in these weeks, new and existing customers apart.  Everything is in whole
    orders and cents, and the seven days of a week add up to its plan.  A number that the plan
    leaves open stays NULL.

    ``orders`` has order_type, created_at, paid_at, cancelled_at, is_first and net_revenue.
    """
    recent = orders.withColumn("day", local_date("created_at", tz)).filter(
        F.col("paid_at").isNotNull() & F.col("cancelled_at").isNull()
        & F.col("day").between(F.lit(as_of - dt.timedelta(days=7 * weeks)), F.lit(as_of - dt.timedelta(days=1)))) \
        .selectExpr("dayofweek(day) as weekday", "order_type <=> 'SUBSCRIPTION' as member", "is_first", "double(net_revenue) as revenue")
    shares = recent.selectExpr(
        "coalesce(sum(if(member and is_first, revenue, 0)) / sum(if(is_first, revenue, 0)), 0D) as new_share",
        "coalesce(sum(if(member and not is_first, revenue, 0)) / sum(if(not is_first, revenue, 0)), 0D) as existing_share")
    weekdays = recent.groupBy("weekday").agg(
        F.count_if(~F.col("member")).cast("double").alias("alc"), F.count_if("member").cast("double").alias("members"))

    parts = attach_single_row(plan, shares).selectExpr(
        "week_start", *PLANNED_ORDERS,
        "cast(round(new_customer_revenue_cents * new_share) as bigint) as new_member_cents",
        "cast(round(existing_customer_revenue_cents * existing_share) as bigint) as existing_member_cents",
        "new_customer_revenue_cents", "existing_customer_revenue_cents").selectExpr(
        "*", "new_customer_revenue_cents - new_member_cents as new_alc_cents",
        "existing_customer_revenue_cents - existing_member_cents as existing_alc_cents")
    names = (*PLANNED_ORDERS, *PLANNED_CENTS)
    stacked = parts.selectExpr("week_start", f"inline(array({', '.join(f'''struct('{n}' as measure, {n} as total)''' for n in names)}))") \
        .selectExpr("*", "explode(sequence(1, 7)) as weekday").join(weekdays, "weekday", "left") \
        .withColumn("weight", F.expr("case when measure like 'new%' then 1D when measure like '%member%' then members else alc end"))
    split = split_exactly(stacked, "total", "weight", ["week_start", "measure"], "weekday", "planned")
    return split.groupBy(F.expr("date_add(week_start, weekday - 1)").alias("day"), "week_start").agg(
        *(F.max(F.when(F.col("measure") == name, F.col("planned"))).alias(name) for name in names))


def plan_measures(daily: DataFrame) -> DataFrame:
    """A daily plan as the measures of the performance scorecard: ``day, measure, plan``."""
    orders, cents = " + ".join(PLANNED_ORDERS), " + ".join(PLANNED_CENTS)
    values = {"valid_orders": orders, "first_orders": "new_alc_orders + new_member_orders",
              "subscription_orders": "new_member_orders + existing_member_orders", "alc_orders": "new_alc_orders + existing_alc_orders",
              "net_revenue": f"({cents}) / 100", "average_order_value": f"try_divide({cents}, {orders}) / 100"}
    return daily.selectExpr("day", f"""inline(array({', '.join(
        f"struct('{name}' as measure, double({value}) as plan)" for name, value in values.items())}))""")


def stockout_risk(inventory: DataFrame, sales: DataFrame, deliveries: DataFrame, days: int = 7) -> DataFrame:
    """When the stock of each SKU and site runs out, day by day, against expected sales and the next delivery.

    ``inventory`` is the daily stock per box, ``sales`` the expected units (day, sku_id,
    site_id, units) and ``deliveries`` the units to come (day, sku_id, site_id, units).
    ``weekly_units`` is the average of the next ``days`` days times 7.  One row per day of the
    inventory, SKU and site with stock or expected sales:

    * ``weeks_of_supply``: sellable units over weekly units, and ``stockout_date`` from those not
      reserved (NULL beyond a hundred years);
    * ``is_out``: less than a week's supply is left;
    * ``is_at_risk``: one to four weeks are left and end before the next delivery, if any is known;
    * ``should_check``: under two weeks can be sold although more is on hand.

    Without expected sales nothing runs out, and all of these are NULL or false.
    """
    key = ["day", "sku_id", "site_id"]
    stock = inventory.groupBy(*key).agg(*(F.sum(c).cast("bigint").alias(c) for c in ("on_hand", "reserved", "sellable")))
    # Each day's sales count in the averages of the days before it.
    ahead = sales.selectExpr("sku_id", "site_id", "units", f"explode(sequence(date_sub(day, {days - 1}), day)) as day") \
        .groupBy(*key).agg((F.sum("units") * 7 / days).alias("weekly_units")).filter("weekly_units > 0") \
        .join(inventory.select("day").distinct(), "day", "left_semi")
    due = deliveries.groupBy(*key).agg(F.sum("units").alias("next_units")).selectExpr(
        "sku_id as _sku", "site_id as _site", "day as next_delivery", "next_units")
    rows = stock.join(ahead, key, "full").fillna(0, ["on_hand", "reserved", "sellable", "weekly_units"])
    rows = asof_join_forward(rows, due, [("sku_id", "_sku"), ("site_id", "_site")], "day", "next_delivery").drop("_sku", "_site")
    rows = rows.withColumns({
        "weeks_of_supply": F.expr("try_divide(sellable, weekly_units)"),
        "days_left": F.expr("try_divide(greatest(sellable - reserved, 0), weekly_units) * 7")})
    rows = rows.withColumn("stockout_date", F.expr("if(days_left < 36500, date_add(day, int(days_left)), null)"))
    return rows.selectExpr(
        *key, "on_hand", "reserved", "sellable", "weekly_units", "weeks_of_supply", "stockout_date", "next_delivery", "next_units",
        "coalesce(weeks_of_supply < 1, false) as is_out",
        "coalesce(weeks_of_supply between 1 and 4 and (next_delivery is null or stockout_date < next_delivery), false) as is_at_risk",
        "coalesce(weeks_of_supply < 2 and on_hand > sellable, false) as should_check")

"""Plan by day, stock-out risk and daily retention on small tables made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

from provender.jobs import marketing as jobs
from provender.operators.allocation import split_exactly
from provender.plans import planning
from provender.plans.customers import retention_by_day
from provender.sources.raw import SCHEMAS

UTC = dt.timezone.utc
D = lambda month, day: dt.date(2024, month, day)


def test_whole_numbers_are_split_without_loss(spark):
    rows = [("a", i, 100, w) for i, w in enumerate([1.0, 1.0, 1.0])] + [("b", i, 2, w) for i, w in enumerate([0.0, None, 0.0, 0.0])] \
        + [("c", 0, None, 1.0)] + [("d", i, 7, w) for i, w in enumerate([0.0, 3.0, 0.0, 4.0])]
    got = split_exactly(spark.createDataFrame(rows, "g string, i int, total long, w double"), "total", "w", ["g"], "i", "part").collect()
    parts = {g: [r.part for r in sorted(got, key=lambda r: r.i) if r.g == g] for g in "abcd"}
    assert parts == {"a": [33, 34, 33], "b": [1, 0, 1, 0], "c": [None], "d": [0, 3, 0, 4]}


def test_days_of_a_week_add_up_to_its_plan(spark):
    order = lambda kind, day, first, amount: (kind, dt.datetime(2024, 6, day, 20, tzinfo=UTC), dt.datetime(2024, 6, day, 21, tzinfo=UTC), None, first, Decimal(amount))
    orders = spark.createDataFrame(
        [order("ALC", 3, False, "10.00")] * 3 + [order("ALC", 4, False, "10.00")] + [order("SUBSCRIPTION", 5, False, "60.00")]
        + [order("ALC", 6, True, "1.00"), order("SUBSCRIPTION", 6, True, "3.00")],
        "order_type string, created_at timestamp, paid_at timestamp, cancelled_at timestamp, is_first boolean, net_revenue decimal(18,2)")
    plan = spark.createDataFrame([(D(6, 16), 15, 7, 101, 50, 1001, 50003), (D(6, 23), 0, 0, 9, None, 0, 0)], SCHEMAS["weekly_plan"])
    rows = planning.spread_weekly_plan(plan, orders, D(6, 9)).toPandas().sort_values("day")
    first = rows[rows["week_start"] == D(6, 16)]
    assert len(rows) == 14 and list(first["day"]) == [D(6, 16 + i) for i in range(7)]
    sums = first[[*planning.PLANNED_ORDERS, *planning.PLANNED_CENTS]].sum()
    assert list(sums[:4]) == [15, 7, 101, 50]
    # Members brought 3 of 4 in first orders and 60 of 100 in later ones.
    assert list(sums[4:]) == [250, 751, 20001, 30002]
    # One-off orders of existing customers: three on Monday, one on Tuesday, one (a first order) on Thursday; members: Wednesday, Thursday.
    assert list(first["existing_alc_orders"]) == [0, 61, 20, 0, 20, 0, 0] and list(first["existing_member_orders"]) == [0, 0, 0, 25, 25, 0, 0]
    assert list(first["new_member_orders"]) == [1] * 7
    assert rows[rows["week_start"] == D(6, 23)]["existing_member_orders"].isna().all()


def test_scorecard_compares_with_the_plan(spark, small):
    rows = jobs.performance_scorecard(spark, small).filter("plan is not null").toPandas()
    assert set(rows["measure"]) == {"valid_orders", "first_orders", "subscription_orders", "alc_orders", "net_revenue", "average_order_value"}
    plan = spark.read.parquet(f"{small}/weekly_plan.parquet").filter("week_start = '2024-06-02'").first()
    week = rows[(rows["day"] >= D(6, 2)) & (rows["day"] <= D(6, 8))].groupby("measure")["plan"].sum()
    assert week["first_orders"] == plan.new_alc_orders + plan.new_member_orders
    assert round(week["net_revenue"] * 100) == plan.new_customer_revenue_cents + plan.existing_customer_revenue_cents


def test_stock_runs_out_by_hand(spark):
    day = D(3, 1)
    stock = spark.createDataFrame([(day, 1, 1, 30, 7, 10), (day, 1, 1, 5, 0, 4), (day, 2, 1, 50, 0, 50), (day, 3, 1, 9, 0, 9), (day, 4, 1, 100, 90, 10)],
                                  "day date, sku_id long, site_id long, on_hand long, reserved long, sellable long")
    sales = spark.createDataFrame([(D(3, 1), 1, 1, 3), (D(3, 7), 1, 1, 4), (D(3, 8), 1, 1, 99), (D(2, 29), 1, 1, 99),
                                   (D(3, 2), 2, 1, 20), (D(3, 3), 4, 1, 7), (D(3, 5), 5, 2, 2)], "day date, sku_id long, site_id long, units long")
    due = spark.createDataFrame([(D(3, 1), 5, 2, 8), (D(3, 4), 1, 1, 6), (D(3, 4), 1, 1, 2), (D(3, 9), 1, 1, 50), (D(2, 1), 2, 1, 9)],
                                "day date, sku_id long, site_id long, units long")
    got = {r.sku_id: r for r in planning.stockout_risk(stock, sales, due).collect()}
    assert len(got) == 5 and got[1].weekly_units == 7 and got[1].weeks_of_supply == 2 and got[1].stockout_date == D(3, 8)
    assert (got[1].next_delivery, got[1].next_units, got[1].is_at_risk, got[1].is_out) == (D(3, 4), 8, False, False)
    assert (got[2].weeks_of_supply, got[2].next_delivery, got[2].is_at_risk) == (2.5, None, True)
    assert (got[3].weeks_of_supply, got[3].stockout_date, got[3].is_out) == (None, None, False)
    assert (got[4].stockout_date, got[4].should_check) == (day, True)
    assert (got[5].on_hand, got[5].is_out, got[5].next_delivery, got[5].site_id) == (0, True, D(3, 1), 2)


def test_daily_retention_equals_looking_back_every_day(spark):
    rng = random.Random(8)
    start, as_of = dt.datetime(2024, 1, 1, tzinfo=UTC), D(12, 1)
    rows = [(rng.randrange(12), start + dt.timedelta(hours=24 * rng.randrange(330) + rng.choice([0, 5, 23])), rng.choice(["SUBSCRIPTION", "ALC", "GIFT"]))
            for _ in range(60)]
    got = {(r.day, r.audience, r.lookback_days): tuple(r)[3:] for r in retention_by_day(
        spark.createDataFrame(rows, "customer_id long, created_at timestamp, order_type string"), as_of, (20, 90)).collect()}
    for audience in ("MEMBER", "ONE_OFF"):
        own = [(c, t) for c, t, kind in rows if (kind == "SUBSCRIPTION") == (audience == "MEMBER")]
        first = min(t for _, t in own)
        for back in (20, 90):
            active = lambda at: {c for c, t in own if at - dt.timedelta(days=back) <= t < at}
            day = start + dt.timedelta(days=(first - start).days)
            while day.date() < as_of:
                end = day + dt.timedelta(days=1)
                before, after = active(day), active(end)
                new = {c for c in after - before if min(t for x, t in own if x == c) >= day}
                assert got.pop((day.date(), audience, back)) == (
                    len(before), len(new), len(after - before) - len(new), -len(before - after), len(after))
                day = end
    assert not got

"""Boundary cases of the interval and window operators on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from provender.operators.intervals import any_span_contains, asof_join_backward, expand_to_days
from provender.operators.windows import conditional_rank

UTC = dt.timezone.utc


def test_interval_within_one_day_covers_no_day(spark):
    df = spark.createDataFrame([(1, dt.date(2024, 1, 5), dt.date(2024, 1, 5)), (2, dt.date(2024, 1, 5), dt.date(2024, 1, 7))],
                               "id int, s date, e date")
    got = sorted((r.id, r.day) for r in expand_to_days(df, F.col("s"), F.col("e")).collect())
    assert got == [(2, dt.date(2024, 1, 5)), (2, dt.date(2024, 1, 6))]


def test_overlapping_spans_flag_a_fact_once(spark):
    facts = spark.createDataFrame([(1, 7, dt.datetime(2024, 1, 10, tzinfo=UTC)), (2, 7, dt.datetime(2025, 1, 1, tzinfo=UTC))],
                                  "order_id int, customer_id int, t timestamp")
    spans = spark.createDataFrame([(7, dt.datetime(2024, 1, 1, tzinfo=UTC), None),
                                   (7, dt.datetime(2024, 1, 5, tzinfo=UTC), dt.datetime(2024, 2, 1, tzinfo=UTC))],
                                  "customer_id int, start timestamp, stop timestamp")
    got = any_span_contains(facts, spans, [("customer_id", "customer_id")], "t", "start", "stop", "member")
    assert sorted((r.order_id, r.member) for r in got.collect()) == [(1, True), (2, True)]


def test_last_rate_carries_forward(spark):
    # January's rate applies to a February order when February has no rate of its own.
    rates = spark.createDataFrame([(1, dt.datetime(2024, 1, 1, tzinfo=UTC), 25.0)], "site int, month_start timestamp, rate double")
    orders = spark.createDataFrame([(10, 1, dt.datetime(2024, 1, 20, tzinfo=UTC)), (11, 1, dt.datetime(2024, 2, 3, tzinfo=UTC))],
                                   "order_id int, site_id int, t timestamp")
    got = asof_join_backward(orders, rates, [("site_id", "site")], "t", "month_start")
    assert sorted((r.order_id, r.rate) for r in got.collect()) == [(10, 25.0), (11, 25.0)]


def test_conditional_rank_counts_only_qualifying_rows(spark):
    df = spark.createDataFrame([(1, 1, True), (1, 2, False), (1, 3, True), (2, 1, True)], "c int, t int, ok boolean")
    got = df.select("c", "t", conditional_rank(F.col("ok"), ["c"], ["t"]).alias("r"))
    assert sorted(tuple(r) for r in got.collect()) == [(1, 1, 1), (1, 2, None), (1, 3, 2), (2, 1, 1)]


def test_running_balance_ties_share_one_total(spark):
    from decimal import Decimal

    from provender.plans.ledgers import store_credit_awards

    t1, t2 = dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2024, 1, 2, tzinfo=UTC)
    credits = spark.createDataFrame(
        [(1, 5, None, t1, Decimal("100.00"), "STORE_CREDIT"), (2, 5, None, t2, Decimal("-30.00"), "STORE_CREDIT"),
         (3, 5, None, t2, Decimal("-20.00"), "STORE_CREDIT")],
        "credit_id bigint, customer_id bigint, order_id bigint, created_at timestamp, discount decimal(18,2), "
        "credit_type string")
    orders = spark.createDataFrame([], "order_id bigint, order_type string")
    got = sorted((r.credit_id, r.running_amount) for r in store_credit_awards(credits, orders).collect())
    assert [v for _, v in got] == [Decimal("100.00"), Decimal("50.00"), Decimal("50.00")]


def test_funnel_tests_presence_not_order(spark):
    from provender.plans.clickstream import cumulative_steps, funnel_flags

    t = [dt.datetime(2024, 5, 1, 10, m, tzinfo=UTC) for m in range(3)]
    events = spark.createDataFrame([(1, 9, "$view", t[0]), (2, 9, "added_to_cart", t[1]), (3, 9, "viewed_product", t[2])],
                                   "event_id bigint, visit_id bigint, name string, occurred_at timestamp")
    r = cumulative_steps(funnel_flags(events)).first()
    assert (r.s1_landed, r.s2_product, r.s3_cart, r.s4_checkout) == (True, True, True, False)


def test_attribution_window_is_ten_days(spark):
    # Made-up members, visits and orders for the test.
    from provender.plans.clickstream import classify_channels, customer_attribution
    from provender.sources import raw
    from provender.sources.staging import current_orders, stage_visits, unique_visits

    signup = dt.datetime(2024, 3, 1, 12, tzinfo=UTC)
    members = spark.createDataFrame([(1, "t1", None, None, None, None, None, None, None, signup, signup),
                                     (2, "t2", None, None, None, None, None, None, None, signup, signup)],
                                    raw.SCHEMAS["members"])
    visit_rows = []
    for vid, cust, day in ((11, 1, 1), (12, 1, 11), (21, 2, 1), (22, 2, 12)):
        visit_rows.append((vid, f"v{vid}", "b", cust, "10.0.0.1", "https://shop.example.com/", "", None, None, None,
                           "Desktop", "Mozilla", dt.datetime(2024, 3, day, 13, tzinfo=UTC), "live"))
    visits = spark.createDataFrame(visit_rows, raw.SCHEMAS["web_visits"])
    order_rows = []
    for oid, cust, vid, day in ((101, 1, 12, 11), (201, 2, 22, 12)):
        at = dt.datetime(2024, 3, day, 14, tzinfo=UTC)
        order_rows.append((oid, cust, None, None, vid, 1, None, "ALC", 0, None, None, None, None, at, at, at, None, at,
                           None))
    orders = spark.createDataFrame(order_rows, raw.SCHEMAS["shop_orders"])
    staged = stage_visits(visits)
    got = customer_attribution(members, unique_visits(visits), current_orders(orders), staged, classify_channels(staged))
    assert sorted((r.customer_id, r.attributed_visit_id, r.rule) for r in got.collect()) == [
        (1, 11, "first_visit"), (2, 22, "order_visit")]

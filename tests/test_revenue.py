"""Hand-computed waterfall cases on rows built here (made-up shop data for the test)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from provender.plans import revenue as rv
from provender.sources import raw
from provender.sources import staging as st

T0 = dt.datetime(2024, 3, 1, 12, 0, tzinfo=dt.timezone.utc)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, raw.SCHEMAS[name])


def order(order_id, shipping_cents, charge_id=None):
    return (order_id, 1, None, None, None, 1, charge_id, "ALC", shipping_cents, None, None, None, None,
            T0, T0, None, None, T0, None)


def line(line_id, order_id, list_cents, paid_cents, qty, member=True, promotion_id=None):
    return (line_id, order_id, 1, 10, promotion_id, None, qty, list_cents, paid_cents, member, "x", T0, T0, None)


def credit(credit_id, order_id, credit_type, cents, line_id=None):
    return (credit_id, order_id, line_id, 1, None, None, credit_type, cents, None, "x", T0, None)


def waterfall(spark, orders, lines, credits, ledger=()):
    o = st.stage_shop_orders(frame(spark, "shop_orders", orders))
    l = st.stage_order_lines(frame(spark, "order_lines", lines))
    c = st.stage_order_credits(frame(spark, "order_credits", credits))
    p = st.stage_payment_entries(frame(spark, "payment_ledger", list(ledger)))
    priced = rv.order_line_pricing(l, c, frame(spark, "offer_components", []), frame(spark, "sku_versions", []))
    return priced, rv.revenue_waterfall(o, priced, c, rv.net_refunds(p))


def test_member_line_without_promotion(spark):
    priced, _ = waterfall(spark, [order(1, 0)], [line(11, 1, 2000, 1600, 2)], [])
    r = priced.first()
    assert (r.gross, r.member_discount, r.merchandising_discount) == (Decimal("40.00"), Decimal("2.00"),
                                                                      Decimal("6.00"))
    assert r.net == Decimal("32.00")


def test_zero_free_shipping_credit_cancels_the_fee(spark):
    _, w = waterfall(spark, [order(1, 1000)], [line(11, 1, 2000, 1600, 2)],
                     [credit(21, 1, " free_shipping ", 0)])
    r = w.first()
    assert (r.net_product, r.free_shipping, r.net_revenue) == (Decimal("32.00"), Decimal("-10.00"), Decimal("32.00"))


def test_order_without_lines_keeps_shipping(spark):
    _, w = waterfall(spark, [order(1, 1000)], [], [])
    assert w.first().net_revenue == Decimal("10.00")


def test_only_full_refunds_count(spark):
    ledger = [("e1", "ch_a", "charge", 10000, 0, "{}"), ("e2", "ch_a", "refund", 4000, 1, "{}"),
              ("e3", "ch_b", "charge", 10000, 0, "{}"), ("e4", "ch_b", " REFUND", 6000, 1, "{}"),
              ("e5", "ch_b", "refund", 4000, 2, "{}")]
    p = st.stage_payment_entries(frame(spark, "payment_ledger", ledger))
    got = {r.charge_id: r.net_refund for r in rv.net_refunds(p).collect()}
    assert got == {"ch_a": Decimal("0.00"), "ch_b": Decimal("100.00")}


def test_waterfall_adds_up(spark, medium):
    from provender.jobs.orders import revenue_waterfall
    from pyspark.sql import functions as F
    w = revenue_waterfall(spark, medium)
    bad = w.filter(F.col("net_revenue") != F.col("gross_revenue") + F.col("loyalty_order") + F.col("new_member")
                   + F.col("gift") + F.col("other") + F.col("refund"))
    assert bad.count() == 0
    assert w.count() == w.select("order_id").distinct().count()


def test_bundle_shares_are_capped_not_normalised(spark):
    # A made-up bundle: line gross 50, two SKUs each priced 30 at order time.
    t_from = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    components = frame(spark, "offer_components", [(10, 1, 1, t_from, None), (10, 2, 1, t_from, None)])
    skus = frame(spark, "sku_versions", [
        ("k1", 1, 5, "BEEF", None, "a", 1.0, 3000, 1000, False, t_from, t_from, None, None),
        ("k2", 2, 5, "BEEF", None, "b", 1.0, 3000, 1000, False, t_from, t_from, None, None)])
    lines = st.stage_order_lines(frame(spark, "order_lines", [line(11, 1, 5000, 5000, 1, member=False)]))
    credits = st.stage_order_credits(frame(spark, "order_credits", []))
    priced = rv.order_line_pricing(lines, credits, components, skus, keep=("created_at",))
    got = sorted((r.sku_id, r.share, r.allocated_gross) for r in rv.order_sku_details(priced, components, skus).collect())
    assert got == [(1, 0.6, Decimal("30.00")), (2, 0.6, Decimal("30.00"))]


def test_a_line_without_recipe_is_a_single_sku_of_unknown_category(spark):
    at = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)
    lines = spark.createDataFrame([(1, 10, 500, 2, Decimal("8.00"), Decimal("6.00"), at)],
                                  "line_id long, order_id long, offer_id long, quantity long, gross decimal(18,2), net decimal(18,2), created_at timestamp")
    none = lambda name: frame(spark, name, [])
    got = rv.order_sku_details(lines, none("offer_components"), none("sku_versions"), sku_cols=("category",)) \
        .withColumn("label", rv.sku_category(F.col("single_sku"), F.col("category"))).first()
    assert (got.single_sku, got.sku_id, got.share, got.allocated_net, got.label) == (True, None, 1.0, Decimal("6.00"), "UNKNOWN")

"""Packed units, labour and freight on small tables made up for the tests, worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from provender.jobs import orders as order_jobs
from provender.jobs import warehouse as jobs
from provender.jobs.orders import OrderFacts
from provender.plans import profit, warehouse
from provender.sources.raw import SCHEMAS

JAN, FEB, MAR = (dt.date(2024, m, 1) for m in (1, 2, 3))


def at(day, minute=0, month=1):
    return dt.datetime(2024, month, day, 12, minute, tzinfo=dt.timezone.utc)


def scans(spark, rows):
    """Rows of (order, SKU, lot, action, minute[, weight])."""
    return spark.createDataFrame([(i, order, 7, sku, lot, action, weight[0] if weight else 1.0, at(3, minute))
                                  for i, (order, sku, lot, action, minute, *weight) in enumerate(rows)], SCHEMAS["pick_scans"])


def sheet(spark, rows):
    """Rows of (type, month, task, hours, load, lot, pounds, cents)."""
    return spark.createDataFrame([(i, kind, month, None, None, task, hours, load, lot, pounds, cents)
                                  for i, (kind, month, task, hours, load, lot, pounds, cents) in enumerate(rows)], SCHEMAS["monthly_costs"])


def parcels(spark, rows):
    """Rows of (order, site, month)."""
    return spark.createDataFrame([(o, s, at(5, month=m)) for o, s, m in rows], "order_id long, site_id long, shipped_at timestamp")


def fulfilled(spark):
    details = spark.createDataFrame([
        (1, 11, 100, 2), (1, 12, 100, 3), (1, 12, 200, 1), (1, 13, None, 1), (1, 14, 300, 0),  # lines 11 and 12 hold five units of SKU 100
        (2, 21, 100, 2), (3, 31, 100, 1), (9, 91, 100, 1)], "order_id long, line_id long, sku_id long, sku_quantity long")
    orders = spark.createDataFrame([(1, at(1), at(2), "ALC"), (2, at(1), None, "ALC"), (3, at(1), at(2), "GIFT_CARD")],
                                   "order_id long, created_at timestamp, completed_at timestamp, order_type string")
    packed = scans(spark, [
        (1, 100, 5, "PACKED_ITEM", 3), (1, 100, 6, " packed_item", 1), (1, 100, 6, "PACKED_ITEM", 2), (1, 100, None, "PACKED_ITEM", 4),
        (1, 200, 8, "PACKED_ITEM", 1), (1, 200, 8, "PACKED_ITEM", 2), (1, 100, 5, "ADD_TO_BOX", 0),
        (2, 100, 5, "PACKED_ITEM", 1), (3, 100, 5, "PACKED_ITEM", 1), (9, 100, 5, "PACKED_ITEM", 1)])
    dimension = spark.createDataFrame([(100, Decimal("2.00"), 1.5, at(1), at(1, month=2)), (100, Decimal("9.00"), 9.0, at(1, month=2), None)],
                                      "sku_id long, unit_cost decimal(18,2), weight_lbs double, valid_from_adj timestamp, valid_to_adj timestamp")
    return warehouse.fulfilled_lines(details, orders, packed, dimension)


def test_packed_units_fill_lines_in_order(spark):
    got = {tuple(r)[:6] for r in fulfilled(spark).collect()}
    assert got == {
        (1, 11, 100, 6, True, 2), (1, 12, 100, 5, True, 1), (1, 12, 100, None, True, 1), (1, 12, 100, None, False, 1),
        (1, 12, 200, 8, True, 1), (1, None, 200, 8, True, 1),
        (2, 21, 100, None, False, 2), (3, 31, 100, None, False, 1)}
    costs = {(r.sku_id, r.unit_cost, r.unit_weight_lbs) for r in fulfilled(spark).collect()}
    assert costs == {(100, Decimal("2.00"), 1.5), (200, None, None)}


def test_units_add_up_over_the_shop(spark, small):
    rows = jobs.fulfilled_lines(spark, small).toPandas()
    assert not rows.duplicated(["order_id", "line_id", "sku_id", "lot_id", "is_packed"]).any() and (rows["quantity"] > 0).all()
    facts = OrderFacts(spark, small)
    ordered = facts.sku_details().filter("sku_id is not null").join(facts.orders, "order_id", "left_semi").agg({"sku_quantity": "sum"}).first()[0]
    assert rows[rows["line_id"].notna()]["quantity"].sum() == ordered
    packed = facts.raw.pick_scans.filter("action = 'PACKED_ITEM'").join(
        facts.orders.filter("completed_at is not null and order_type != 'GIFT_CARD'"), "order_id", "left_semi").count()
    assert rows[rows["is_packed"]]["quantity"].sum() == packed > 0


def test_labour_is_shared_by_hours_and_charged_in_full(spark):
    costs = sheet(spark, [
        ("LABOR", JAN, None, None, None, None, None, 6000), ("labor ", JAN, None, None, None, None, None, 3000),
        ("HOURS", JAN, "FC 1, Packing late shift", 10.0, None, None, None, 0), ("HOURS", JAN, "fc 1, PICKING DAY SHIFT", 20.0, None, None, None, 0),
        ("HOURS", JAN, "FC 2, CLEANING", 15.0, None, None, None, 0),
        ("HOURS", JAN, "FC 3, PACKING", 99.0, None, None, None, 0)])  # site 3 sent nothing
    sent = parcels(spark, [(1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 2, 1), (4, 5, 1), (5, 1, 2)])
    packed = scans(spark, [(1, 1, 1, "PACKED_ITEM", 0)] * 3 + [(2, 1, 1, "PACKED_ITEM", 0)] + [(3, 1, 1, "PACKED_ITEM", 0)] * 2
                   + [(5, 1, 1, "PACKED_ITEM", 0)])
    got = {r.order_id: r for r in warehouse.labor_cost_per_order(costs, sent, packed).collect()}
    # 90.00 over 45 hours: 20 for three parcels, 40 for four items of site 1; 30 for two items of site 2.
    assert float(got[1].packing_cost) == pytest.approx(40 / 3, abs=1e-5) and float(got[1].picking_cost) == 30
    assert float(got[2].labor_cost) == pytest.approx(20 / 3 + 10, abs=1e-5) and float(got[3].other_cost) == 30 and got[4].labor_cost == 0
    assert float(sum(got[i].labor_cost for i in range(1, 5))) == pytest.approx(90, abs=1e-5)
    assert float(got[5].labor_cost) == pytest.approx(20 / 3 + 10, abs=1e-5)  # February takes the last known rates


def test_freight_follows_loads_lots_and_pounds(spark):
    costs = sheet(spark, [
        ("FREIGHT", JAN, None, None, 1, None, None, 6000), ("FREIGHT", FEB, None, None, 1, None, None, 3000),  # two bills of one load
        ("LOT", JAN, None, None, 1, 5, 100.0, 0), ("LOT", JAN, None, None, 1, 6, None, 0), ("LOT", JAN, None, None, 1, 7, 200.0, 0),
        ("FREIGHT", FEB, None, None, 2, None, None, 8000), ("LOT", FEB, None, None, 2, 5, 100.0, 0),  # lot 5 came twice
        ("LOT", FEB, None, None, 3, 8, 50.0, 0)])  # no bill
    rates = {r.lot_id: (r.weight_lbs, r.freight_per_lb) for r in warehouse.lot_freight(costs).collect()}
    # Load 1: 90.00 over 450 pounds, lot 6 taken as 150; lot 5: 20 + 80 over 200 pounds.
    assert rates == {5: (200, pytest.approx(0.5)), 6: (150, pytest.approx(0.2)), 7: (200, pytest.approx(0.2))}
    got = {tuple(r) for r in warehouse.inbound_freight_cost(costs, fulfilled(spark)).collect()}
    # Order 1 got two units of lot 6, one of lot 5 and one without lot, 1.5 pounds each.
    assert got == {(1, 6.0, 1.5, Decimal("1.35"))}


def test_durations_and_weights_of_scans(spark):
    rows = scans(spark, [(1, 100, 5, "ADD_TO_BOX", 0, 2.0), (1, 100, 5, "ADD_TO_BOX", 4, 3.0), (1, 100, 5, "REMOVED_FROM_BOX", 5, 3.0),
                         (1, 100, 5, "PACKED_ITEM", 6, 9.0), (1, 100, 5, "PACKED_ITEM", 7, 8.0), (1, 999, None, "PACKED_ITEM", 30, None)])
    skus = spark.createDataFrame([(100, "BEEF", 1.0, None), (999, " ", 0.01, None)], "sku_id long, category string, weight_lbs double, valid_to timestamp")
    got = {(r.action, r["items"], r.skus, r.seconds) for r in warehouse.pick_pack_durations(rows, skus).collect()}
    assert got == {("ADD_TO_BOX", 2, 1, 240), ("REMOVED_FROM_BOX", 1, 1, 0), ("PACKED_ITEM", 2, 1, 60)}
    assert {(r.scan_id, r.weight_lbs, r.read_at_picking) for r in warehouse.scan_weights(rows).collect()} == {
        (3, 2.0, True), (4, 8.0, False), (5, None, False)}


def test_profit_of_one_order_by_hand(spark):
    money = lambda x: Decimal(x)
    waterfall = spark.createDataFrame([(1, 70, 1, "ALC", at(1), money("95.00"), money("100.00"), "c1"), (5, 70, 1, "ALC", at(1), money("8.00"), money("9.00"), None),
                                       (6, 70, 1, "BULK", at(1), money("0.00"), money("0.00"), None)],
                                      "order_id long, customer_id long, site_id long, order_type string, created_at timestamp, "
                                      "net_product decimal(18,2), net_revenue decimal(18,2), charge_id string")
    table = lambda row, schema: spark.createDataFrame([row], schema)
    service = table((1, money("1.00"), money("2.00"), money("3.00")), "order_id long, support_cost decimal(18,2), coolant_cost decimal(18,2), packaging_cost decimal(18,2)")
    got = {r.order_id: r for r in profit.order_profit(
        waterfall, warehouse.sent_units(fulfilled(spark)), service, table((1, money("4.125000")), "order_id long, labor_cost decimal(18,6)"),
        table((1, money("1.35")), "order_id long, inbound_cost decimal(18,2)"), table((1, money("7.50")), "order_id long, postage decimal(18,2)"),
        table(("c1", money("100.00")), "charge_id string, amount decimal(18,2)"), profit.CostRates(dropship_per_order=5, dropship_sites=(1,))).collect()}
    # Four units of SKU 100 at 2.00 were packed; the ordered one that nobody packed costs nothing.
    one = got[1]
    assert [str(one[c]) for c in profit.COSTS] == ["8.00", "7.50", "3.00", "2.74", "2.00", "1.00", "4.13", "5.00", "1.35"]
    assert (str(one.product_profit), str(one.gross_profit)) == ("87.00", "65.28")
    assert set(got) == {1, 5} and str(got[5].gross_profit) == "4.00"


def test_every_order_keeps_one_row_with_labour_and_freight(spark, small):
    rows = order_jobs.order_profit(spark, small).toPandas()
    assert rows["order_id"].is_unique and rows["labour_cost"].sum() > 0 and rows["inbound_cost"].sum() > 0

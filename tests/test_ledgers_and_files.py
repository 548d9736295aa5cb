"""Dated exports, references by type, and the gift-card ledger on rows made up for the tests."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest

from provender.operators.polymorphic import polymorphic_join
from provender.plans.ledgers import credit_targets, gift_card_ledger
from provender.sources.dated_files import ingest_dated_files

UTC = dt.timezone.utc
T = lambda day: dt.datetime(2024, 5, day, tzinfo=UTC)
COLUMNS = {"task": ("string", ["task", "task_description"]), "pay": ("decimal(18,2)", ["gross_pay", "pay"]), "staff": ("int", ["staff"])}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_each_export_is_read_by_its_own_header(spark, scratch):
    files = {
        "labor_20240101.csv": 'Task,Gross Pay,Staff\nPick,"$1,234.50",3\nPack,($20.00),x\n,,\nTask,Gross Pay,Staff\n',
        "v12_20240201_final.csv": 'Pay ,Remark,Task description\n7,late,"two\nlines"\n, ,Clean\n',
        "99999999.csv": "Staff,Task\n4,Load\n",
        "empty_20240301.csv": "",
        "header_20240401.csv": "Task,Pay\n",
    }
    for name, text in files.items():
        Path(scratch, name).write_text(text)
    jan, feb = dt.date(2024, 1, 1), dt.date(2024, 2, 1)
    got = ingest_dated_files(spark, scratch, COLUMNS)
    assert got.columns == ["period", "task", "pay", "staff"]
    assert rows(got) == sorted([
        (jan, "Pick", Decimal("1234.50"), 3), (jan, "Pack", Decimal("-20.00"), None), (feb, "two\nlines", Decimal("7.00"), None),
        (feb, "Clean", None, None), (None, "Load", None, 4)], key=str)


def test_too_wide_exports_are_an_error(spark, scratch):
    Path(scratch, "wide_20240101.csv").write_text(",".join(f"c{i}" for i in range(70)) + "\n")
    with pytest.raises(Exception, match="More than 64 columns"):
        ingest_dated_files(spark, scratch, COLUMNS).collect()


def test_references_find_their_table_by_type(spark):
    refs = spark.createDataFrame([(1, "A", 7), (2, "B", 7), (3, "C", 7), (4, "A", None), (5, None, 7), (6, "B", 8)], "n int, kind string, id int")
    a, b = (spark.createDataFrame([(7, name)], "id int, found string") for name in ("in a", "in b"))
    joined = polymorphic_join(refs, "kind", "id", {"A": a, "B": b})
    assert rows(joined.select("n", "found")) == [(1, "in a"), (2, "in b"), (3, None), (4, None), (5, None), (6, None)]


LINES = "line_id long, order_id long, quantity long, list_price decimal(18,2), paid_price decimal(18,2), created_at timestamp"
CREDITS = "credit_id long, order_id long, line_id long, customer_id long, credit_type string, discount decimal(18,2), created_at timestamp"


def test_gift_cards_bought_and_redeemed(spark):
    orders = spark.createDataFrame([(1, 10, "GIFT_CARD", T(1)), (2, 10, "ALC", T(2)), (3, 10, "GIFT_CARD", T(4))],
                                   "order_id long, customer_id long, order_type string, created_at timestamp")
    lines = spark.createDataFrame([(o, o, 2, Decimal(30), Decimal(25), T(1)) for o in (1, 2, 3)], LINES)
    credit = lambda n, customer, kind, amount, day: (n, 2, None, customer, kind, Decimal(amount), T(day))
    credits = spark.createDataFrame([credit(1, 10, "GIFT_CODE", 20, 2), credit(2, 10, "GIFT_CODE", 5, 4), credit(3, 10, "STORE_CREDIT", 9, 3),
                                     credit(4, 11, "GIFT_CODE", 8, 3)], CREDITS)
    got = gift_card_ledger(orders, lines, credits).select(
        "entry_id", "amount", "balance", "current_balance", "purchase_order_id", "has_outstanding_balance", "is_bulk_generated")
    assert rows(got) == [("credit-1", -20, 30, 75, 1, True, False), ("credit-2", -5, 75, 75, 1, True, False),
                         ("credit-4", -8, -8, -8, None, False, True), ("order-1", 50, 50, 75, 1, True, False),
                         ("order-3", 50, 75, 75, 1, True, False)]


def test_credits_find_their_line_or_order(spark):
    orders = spark.createDataFrame([(1, T(1)), (5, T(3))], "order_id long, created_at timestamp")
    lines = spark.createDataFrame([(5, 1, 2, Decimal(30), Decimal(25), T(2)), (6, 1, 1, Decimal(10), Decimal(10), T(2))], LINES)
    credit = lambda n, order, line, amount: (n, order, line, 10, "DOLLAR_AMOUNT", Decimal(amount), T(2))
    credits = spark.createDataFrame([credit(1, 1, 5, 61), credit(2, 1, None, 70), credit(3, 5, None, 1), credit(4, None, None, 1), credit(5, 1, 99, 1)], CREDITS)
    got = credit_targets(credits, orders, lines).select("credit_id", "target_type", "target_price", "exceeds_target", "is_late")
    assert rows(got) == [(1, "LINE", 60, True, False), (2, "ORDER", 70, False, True), (3, "ORDER", None, None, False),
                         (4, None, None, None, None), (5, "LINE", None, None, None)]

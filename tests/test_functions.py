import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from provender.functions import (
    cents_to_money,
    clean_code,
    months_between_boundaries,
    normalize_percent,
    normalize_postal_code,
    scrub_free_text,
    week_start_sunday,
)


def test_clean_code_trims_all_white_space_and_nulls_empty(spark):
    df = spark.createDataFrame([("",), ("  ",), (" ab ",), (None,), ("\tgift_card\n",)], "s string")
    got = [r[0] for r in df.select(clean_code("s")).collect()]
    assert got == [None, None, "AB", None, "GIFT_CARD"]


def test_percent_is_divided_only_above_one(spark):
    df = spark.createDataFrame([(0.5,), (1.0,), (15.0,), (None,)], "p double")
    got = [r[0] for r in df.select(normalize_percent("p")).collect()]
    assert got == [0.5, 1.0, 0.15, None]


def test_month_boundaries_count_calendar_months(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 31), dt.date(2024, 2, 1))], "a date, b date")
    assert df.select(months_between_boundaries("b", "a")).first()[0] == 1


def test_cents_are_exact_money(spark):
    df = spark.createDataFrame([(1999,), (None,), (-5,)], "c bigint")
    got = [r[0] for r in df.select(cents_to_money("c")).collect()]
    assert got == [Decimal("19.99"), None, Decimal("-0.05")]


def test_postal_codes(spark):
    df = spark.createDataFrame([("02139-4307",), (" 2139 ",), ("123456",), (None,)], "p string")
    got = [r[0] for r in df.select(normalize_postal_code("p")).collect()]
    assert got == ["02139", "02139", "12345", None]


def test_reason_scrub_folds_one_pair_of_spaces_per_pass(spark):
    df = spark.createDataFrame([("Moving / relocating",), (" na ",), ("I'm away",), (None,)], "r string")
    got = [r[0] for r in df.select(scrub_free_text("r")).collect()]
    assert got == ["MOVING  RELOCATING", None, "I M AWAY", None]


def test_week_starts_on_sunday(spark):
    df = spark.createDataFrame([(dt.date(2024, 12, 31),), (dt.date(2024, 12, 29),)], "d date")
    got = [r[0] for r in df.select(week_start_sunday(F.col("d"))).collect()]
    assert got == [dt.date(2024, 12, 29), dt.date(2024, 12, 29)]

"""Skew-safe window operators equal their plain single-window formulations."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from provender.operators.windows import bucketed_row_number, global_row_number, ntile_from_row_number, sessionize

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def test_gap_of_exactly_the_threshold_starts_a_session(spark):
    rows = [(1, "a", T0), (2, "a", T0 + dt.timedelta(minutes=419)), (3, "a", T0 + dt.timedelta(minutes=839)),
            (4, None, T0)]
    df = spark.createDataFrame(rows, "id bigint, ip string, ts timestamp")
    got = {r.id: r.session_number for r in sessionize(df, "ip", "ts", "id", 420 * 60).collect()}
    assert got == {1: 1, 2: 1, 3: 2, 4: None}


def test_bucketed_sessions_equal_one_window_per_key(spark, medium):
    v = spark.read.parquet(f"{medium}/web_visits.parquet").dropDuplicates(["visit_id"])
    got = sessionize(v, "ip", "started_at", "visit_id", 420 * 60, bucket="hour")
    w = Window.partitionBy("ip").orderBy("started_at", "visit_id")
    gap = F.unix_seconds("started_at") - F.unix_seconds(F.lag("started_at").over(w))
    new = F.when(F.lag("started_at").over(w).isNull() | (gap >= 420 * 60), 1).otherwise(0)
    plain = (v.filter(F.col("ip").isNotNull()).withColumn("n", new)
             .withColumn("expected", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    diff = got.join(plain.select("visit_id", "expected"), "visit_id").filter(F.col("session_number") != F.col("expected"))
    assert diff.count() == 0


def test_bucketed_row_number_equals_row_number(spark, medium):
    e = spark.read.parquet(f"{medium}/web_events.parquet").dropDuplicates(["event_id"])
    got = bucketed_row_number(e, "visit_id", "occurred_at", "event_id", out="rn")
    w = Window.partitionBy("visit_id").orderBy("occurred_at", "event_id")
    plain = e.filter(F.col("visit_id").isNotNull()).withColumn("expected", F.row_number().over(w))
    diff = got.join(plain.select("event_id", "expected"), "event_id").filter(F.col("rn") != F.col("expected"))
    assert diff.count() == 0


def test_distributed_ntile_equals_sql_ntile(spark):
    df = spark.range(0, 1037).select(F.col("id").alias("k"), (F.col("id") % 3 == 0).alias("g"),
                                     ((F.col("id") * 7919) % 1000).alias("v"))
    ranked = global_row_number(df, ["g"], ["v", "k"], out="rn", group_size="n")
    got = ranked.withColumn("tile", ntile_from_row_number(F.col("rn"), F.col("n"), 100))
    w = Window.partitionBy("g").orderBy("v", "k")
    plain = df.withColumn("expected", F.ntile(100).over(w))
    diff = got.join(plain.select("k", "expected"), "k").filter(F.col("tile") != F.col("expected"))
    assert diff.count() == 0


def test_row_numbers_of_many_rows_lose_none(spark):
    df = spark.range(400_000).selectExpr("id as k", "id % 7919 as v", "repeat('x', 60) as pad", "id % 2 = 0 as g")
    ranked = global_row_number(df, ["g"], ["v", "k"], out="rn", group_size="n")
    got = ranked.groupBy("g").agg(F.count("*").alias("rows"), F.countDistinct("rn").alias("numbers"), F.max("rn").alias("top"))
    assert sorted(tuple(r)[1:] for r in got.collect()) == [(200_000, 200_000, 200_000)] * 2

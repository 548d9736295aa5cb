"""SCD2 history operators on small made-up histories."""

import datetime as dt

from pyspark.sql import functions as F

from provender.operators import history as hist
from provender.operators.intervals import widen_validity
from provender.plans.revenue import sku_version_at

UTC = dt.timezone.utc
D = [dt.datetime(2024, 1, d, tzinfo=UTC) for d in range(1, 10)]
SCHEMA = "version_key string, sku_id bigint, price_cents bigint, updated_at timestamp, valid_from timestamp, valid_to timestamp"


def history(spark):
    return spark.createDataFrame([("a1", 1, 100, D[0], D[0], D[2]), ("a2", 1, 120, D[2], D[2], None),
                                  ("b1", 2, 50, D[1], D[1], None)], SCHEMA)


def test_replaying_a_batch_changes_nothing(spark):
    h = history(spark)
    batch = spark.createDataFrame([(1, 130, D[5]), (3, 10, D[4])], "sku_id bigint, price_cents bigint, updated_at timestamp")
    once = hist.scd2_by_timestamp(h, batch, "sku_id")
    twice = hist.scd2_by_timestamp(once, batch, "sku_id")
    assert sorted(once.collect()) == sorted(twice.collect())
    open_rows = {r.sku_id: r.price_cents for r in hist.table_as_of(once).collect()}
    assert open_rows == {1: 130, 2: 50, 3: 10}
    assert hist.check_intervals(once, "sku_id", "skus").count() == 0


def test_fact_at_a_version_change_gets_the_newer_version_once(spark):
    skus = widen_validity(history(spark), "sku_id")
    facts = spark.createDataFrame([(1, D[2]), (1, dt.datetime(2000, 1, 1, tzinfo=UTC))], "sku_id bigint, t timestamp")
    got = sorted((r.t.year, r.version_key) for r in sku_version_at(facts, skus, "t", ["version_key"]).collect())
    assert got == [(2000, "a1"), (2024, "a2")]


def test_comparison_snapshot_is_idempotent(spark):
    h = spark.createDataFrame([("k1", 7, 5, None, D[0], None)],
                              "version_key string, box_id bigint, quantity bigint, reserved bigint, valid_from timestamp, valid_to timestamp")
    batch = spark.createDataFrame([(7, 4, None)], "box_id bigint, quantity bigint, reserved bigint")
    once = hist.scd2_by_comparison(h, batch, "box_id", ["quantity", "reserved"], D[8])
    twice = hist.scd2_by_comparison(once, batch, "box_id", ["quantity", "reserved"], D[8])
    assert once.count() == 2 and sorted(once.collect()) == sorted(twice.collect())


def test_merged_history_has_no_gaps_or_overlaps(spark):
    h = history(spark)
    new = h.filter(F.col("valid_from") >= F.lit(D[1])).withColumn("price_cents", F.col("price_cents") + 1)
    merged = hist.merge_histories(h, new, "sku_id", D[3])
    assert hist.check_intervals(merged, "sku_id", "skus").count() == 0
    assert {(r.sku_id, r.source) for r in merged.collect()} == {(1, "old"), (1, "new"), (2, "new")}

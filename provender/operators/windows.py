"""Window operators that stay distributed when the natural window would not.

A window with no (or a nearly constant) partition key runs in a single task.  The
helpers here rank over a whole table with a range-partitioned sort plus per-partition
offsets, and sessionize a hot key in time buckets, so no task ever holds a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from provender.session import materialize


def global_row_number(df: DataFrame, group: Sequence[str], order: Sequence[str], out: str = "row_number",
                      group_size: str = "group_size") -> DataFrame:
    """1-based row number within ``group`` by ``order`` (which must make rows unique),
    plus the group's size, without a single-task window.  Needs ``spark.checkpoint.dir``.

    The table is range-partitioned by (group, order); each partition numbers its own
    rows, and a per-partition offset (one row per partition, so its size is bounded by
    the partition count) turns local numbers into global ones.
    """
    keys = [*group, *order]
    # Store each row's range number: numbering, offsets and group bounds must agree on it,
    # and separately planned passes may merge or cut partitions differently.
    ordered = materialize(df.repartitionByRange(*[F.col(k).asc_nulls_first() for k in keys])
                          .withColumn("_part", F.spark_partition_id()), "ranking_input")
    local_w = Window.partitionBy("_part").orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    numbered = ordered.withColumn("_local", F.row_number().over(local_w))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    numbered = numbered.join(F.broadcast(offsets), "_part").withColumn("_global", F.col("_offset") + F.col("_local"))
    grouping = list(group) or ["_all"]
    if not group:
        numbered = numbered.withColumn("_all", F.lit(1))
    bounds = numbered.groupBy(*grouping).agg(F.min("_global").alias("_first"), F.count(F.lit(1)).alias(group_size))
    numbered = numbered.join(bounds, grouping).withColumn(out, F.col("_global") - F.col("_first") + 1)
    numbered = numbered.drop("_first", "_all")
    return numbered.drop("_part", "_local", "_offset", "_global")


def conditional_rank(cond: Column, partition: Sequence[str], order: Sequence[Column | str]) -> Column:
    """1-based running count of qualifying rows within the partition; NULL on rows
    that do not qualify (a rank among the rows a condition selects)."""
    w = Window.partitionBy(*partition).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.when(cond, F.count_if(cond).over(w).cast("int"))


def ntile_from_row_number(row_number: Column, group_size: Column, buckets: int) -> Column:
    """SQL ``ntile(buckets)`` from a row's number and its group's size: the first
    ``size % buckets`` tiles hold one row more than the rest."""
    base = F.floor(group_size / buckets)
    extra = group_size % buckets
    big_rows = extra * (base + 1)
    in_big = F.floor((row_number - 1) / (base + 1)) + 1
    in_small = extra + F.floor((row_number - 1 - big_rows) / F.greatest(base, F.lit(1))) + 1
    return F.when(row_number <= big_rows, in_big).otherwise(in_small).cast("int")


def sessionize(df: DataFrame, key: str, ts: str, tiebreak: str, gap_seconds: int, bucket: str = "day",
               number_out: str = "session_number") -> DataFrame:
    """Number sessions per ``key``: a row starts a new session when it is the key's
    first or follows the previous row by at least ``gap_seconds``.

    The work is split by (key, time bucket) so one busy key spreads over many tasks:
    the previous row across a bucket edge comes from a per-bucket summary, and the
    session count before each bucket is a running sum over those summaries (one row
    per key and bucket).  Rows with a NULL key get NULL.
    """
    d = df.withColumn("_bucket", F.date_trunc(bucket, F.col(ts)))
    w_in = Window.partitionBy(key, "_bucket").orderBy(ts, tiebreak)
    d = d.withColumn("_prev_in", F.lag(ts).over(w_in))
    last_per_bucket = d.filter(F.col(key).isNotNull()).groupBy(key, "_bucket").agg(F.max(ts).alias("_last"))
    w_b = Window.partitionBy(key).orderBy("_bucket")
    prev_bucket = last_per_bucket.select(key, "_bucket", F.lag("_last").over(w_b).alias("_prev_bucket_last"))
    d = d.join(prev_bucket, [key, "_bucket"], "left")
    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_bucket_last"))
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(prev)
    d = d.withColumn("_new", (prev.isNull() | (gap >= F.lit(gap_seconds * 1_000_000))).cast("int"))
    d = d.withColumn("_local", F.sum("_new").over(w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    starts = d.filter(F.col(key).isNotNull()).groupBy(key, "_bucket").agg(F.sum("_new").alias("_starts"))
    before = starts.select(key, "_bucket", (F.sum("_starts").over(w_b.rowsBetween(Window.unboundedPreceding, -1)))
                           .alias("_before"))
    d = d.join(before, [key, "_bucket"], "left")
    number = (F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local")).cast("bigint")
    d = d.withColumn(number_out, F.when(F.col(key).isNotNull(), number))
    return d.drop("_bucket", "_prev_in", "_prev_bucket_last", "_new", "_local", "_before")


def bucketed_row_number(df: DataFrame, key: str, ts: str, tiebreak: str, out: str = "row_number",
                        bucket: str = "day", whole: DataFrame | None = None) -> DataFrame:
    """1-based position within ``key`` by (``ts``, ``tiebreak``), NULL for a NULL key.

    Rows are numbered per (key, time bucket); a running sum of bucket sizes per key
    (one row per key and bucket) supplies each bucket's offset, so a key with a huge
    share of rows is numbered by many tasks.  If ``df`` holds only some buckets of a
    table, ``whole`` is that table, and its rows in other buckets count as well.
    """
    d = df.withColumn("_bucket", F.date_trunc(bucket, F.col(ts)))
    local = F.row_number().over(Window.partitionBy(key, "_bucket").orderBy(ts, tiebreak))
    d = d.withColumn("_local", local)
    counted = d if whole is None else whole.withColumn("_bucket", F.date_trunc(bucket, F.col(ts)))
    sizes = counted.filter(F.col(key).isNotNull()).groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w_b = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(key, "_bucket", F.coalesce(F.sum("_n").over(w_b), F.lit(0)).alias("_offset"))
    d = d.join(offsets, [key, "_bucket"], "left")
    d = d.withColumn(out, F.when(F.col(key).isNotNull(), (F.col("_offset") + F.col("_local")).cast("bigint")))
    return d.drop("_bucket", "_local", "_offset")

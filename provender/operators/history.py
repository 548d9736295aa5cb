"""Slowly changing (SCD2) history: apply batches, read the table as of an instant,
merge and repair histories, and audit intervals.

Histories hold one row per version with ``valid_from``/``valid_to`` (NULL = current).
Applying a batch touches only the open version of each key in the batch: the join
is on the key against open rows, so its cost follows the batch, and the untouched
history is carried over by a union.  There is no in-place MERGE on plain Parquet,
so each function returns the complete new history for the caller to write to a new
path; re-applying the same batch returns the same history.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def table_as_of(history: DataFrame, at: dt.datetime | None = None, valid_from: str = "valid_from",
                valid_to: str = "valid_to") -> DataFrame:
    """Rows in force at ``at`` (``valid_from <= at < valid_to``, NULL end open), or
    the current rows when ``at`` is None."""
    if at is None:
        return history.filter(F.col(valid_to).isNull())
    t = F.lit(at)
    return history.filter((F.col(valid_from) <= t) & (F.col(valid_to).isNull() | (t < F.col(valid_to))))


def _version_key(key: str, stamp: Column) -> Column:
    return F.md5(F.concat_ws("-", F.col(key).cast("string"), stamp.cast("string")))


def scd2_by_timestamp(history: DataFrame, batch: DataFrame, key: str, updated_at: str = "updated_at",
                      version_key: str = "version_key") -> DataFrame:
    """Apply a batch of current rows: a newer ``updated_at`` closes the open version
    and opens a new one from the batch; new keys open their first version; keys
    missing from the batch stay open."""
    cols = history.columns
    open_rows = history.filter(F.col("valid_to").isNull())
    probe = open_rows.select(F.col(key).alias("_k"), F.col(updated_at).alias("_open_updated"))
    b = batch.join(probe, batch[key] == probe["_k"], "left")
    changed = b.filter(F.col("_open_updated").isNull() | (F.col(updated_at) > F.col("_open_updated")))
    closes = changed.filter(F.col("_k").isNotNull()).select(F.col(key).alias("_ck"), F.col(updated_at).alias("_close"))
    new_rows = changed.withColumn("valid_from", F.col(updated_at)).withColumn("valid_to", F.lit(None).cast("timestamp")) \
        .withColumn(version_key, _version_key(key, F.col(updated_at)))
    h = history.join(closes, (history[key] == closes["_ck"]) & history["valid_to"].isNull(), "left")
    h = h.withColumn("valid_to", F.coalesce(F.col("valid_to"), F.col("_close"))).select(*cols)
    return h.unionByName(new_rows.select(*cols))


def scd2_by_comparison(history: DataFrame, batch: DataFrame, key: str, tracked: Sequence[str], run_ts: dt.datetime,
                       version_key: str = "version_key") -> DataFrame:
    """Apply a batch by comparing tracked columns with the open version (NULL equals
    NULL); a difference closes the open version at ``run_ts`` and opens a new one."""
    cols = history.columns
    stamp = F.lit(run_ts)
    open_rows = history.filter(F.col("valid_to").isNull()).select(
        F.col(key).alias("_k"), *[F.col(c).alias(f"_o_{c}") for c in tracked])
    b = batch.join(open_rows, batch[key] == open_rows["_k"], "left")
    differs = F.lit(False)
    for c in tracked:
        differs = differs | ~F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    changed = b.filter(F.col("_k").isNull() | differs)
    closes = changed.filter(F.col("_k").isNotNull()).select(F.col(key).alias("_ck"))
    new_rows = changed.withColumn("valid_from", stamp).withColumn("valid_to", F.lit(None).cast("timestamp")) \
        .withColumn(version_key, _version_key(key, stamp))
    h = history.join(closes, (history[key] == closes["_ck"]) & history["valid_to"].isNull(), "left")
    h = h.withColumn("valid_to", F.when(F.col("_ck").isNotNull(), stamp).otherwise(F.col("valid_to"))).select(*cols)
    return h.unionByName(new_rows.select(*cols))


def merge_histories(old: DataFrame, new: DataFrame, key: str, cutoff: dt.datetime) -> DataFrame:
    """Old versions before min(cutoff, the key's first new version) plus all new
    versions, re-closed so each version ends where the next kept one starts (new
    before old on ties).  Adds ``source`` ('old' / 'new')."""
    first_new = new.groupBy(key).agg(F.min("valid_from").alias("_first_new"))
    limit = F.least(F.lit(cutoff), F.coalesce(F.col("_first_new"), F.lit(cutoff)))
    kept_old = old.join(first_new, key, "left").filter(F.col("valid_from") < limit).drop("_first_new") \
        .withColumn("source", F.lit("old"))
    both = kept_old.unionByName(new.withColumn("source", F.lit("new")))
    w = Window.partitionBy(key).orderBy(F.col("valid_from"), F.when(F.col("source") == "new", 0).otherwise(1))
    return both.withColumn("valid_to", F.lead("valid_from").over(w))


def correct_history(history: DataFrame, fixes: DataFrame, key: str, column: str, since: dt.datetime,
                    flag: str = "corrected") -> DataFrame:
    """Overwrite ``column`` with the fix in versions of fixed keys that are open or
    end on or after ``since``; validity never changes.  ``fixes``: (key, value)."""
    f = fixes.select(F.col(key).alias("_fk"), F.col("value").alias("_fix"))
    h = history.join(f, history[key] == f["_fk"], "left")
    hit = F.col("_fk").isNotNull() & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.lit(since)))
    return h.withColumn(column, F.when(hit, F.col("_fix").cast(history.schema[column].dataType))
                        .otherwise(F.col(column))) \
        .withColumn(flag, hit).drop("_fk", "_fix")


def check_intervals(history: DataFrame, key: str, table_name: str) -> DataFrame:
    """Gaps and overlaps between consecutive versions, and keys with several open ones."""
    w = Window.partitionBy(key).orderBy("valid_from", "version_key")
    h = history.select(key, "version_key", "valid_from", "valid_to",
                       F.lead("valid_from").over(w).alias("_next_from"),
                       F.lead("version_key").over(w).alias("next_version_key"))
    issue = (F.when(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("_next_from")), F.lit("overlap"))
             .when(F.col("_next_from") > F.col("valid_to"), F.lit("gap")))
    pairs = h.filter(F.col("_next_from").isNotNull()).withColumn("issue", issue).filter(F.col("issue").isNotNull())
    pairs = pairs.select(F.lit(table_name).alias("table_name"), F.col(key).cast("bigint").alias("entity_id"),
                         "version_key", "next_version_key", "issue")
    open_twice = (history.filter(F.col("valid_to").isNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                  .filter(F.col("_n") > 1)
                  .select(F.lit(table_name).alias("table_name"), F.col(key).cast("bigint").alias("entity_id"),
                          F.lit(None).cast("string").alias("version_key"),
                          F.lit(None).cast("string").alias("next_version_key"), F.lit("two_open").alias("issue")))
    return pairs.unionByName(open_twice)


def compare_totals(a: DataFrame, b: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """Row counts and sums of two builds of one table, one row per measure."""
    def totals(df: DataFrame, side: str) -> DataFrame:
        row = df.agg(*[m.cast("bigint").alias(name) for name, m in measures.items()])
        pairs = F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).alias("v")) for n in measures])
        return row.select(F.inline(pairs)).withColumnRenamed("v", f"value_{side}")

    t = totals(a, "a").join(totals(b, "b"), "measure")
    return t.select("measure", "value_a", "value_b", (F.col("value_b") - F.col("value_a")).alias("difference"))

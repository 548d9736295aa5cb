"""Row selection by key: newest row per key, replays counted once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: Sequence[Column | str], ascending: bool) -> list[Column]:
    out = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        out.append(col.asc_nulls_last() if ascending else col.desc_nulls_last())
    return out


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], ascending: bool = False) -> DataFrame:
    """Keep one row per key: the first by ``order`` (descending unless ``ascending``).

    Written as ``row_number() = 1`` so that Spark plans a ``WindowGroupLimit``: a
    partial top-1 runs before the shuffle, so a key with many rows (a replayed
    order, a hot visit) is cut down map-side instead of in one task.
    """
    w = Window.partitionBy(*keys).orderBy(*_order(order, ascending))
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def once_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Drop exact replays that share a key (rows equal in the key are copies)."""
    return df.dropDuplicates(list(keys))


def attach_single_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate (a global total or mean) to every row.

    The aggregate is exactly one row, so broadcasting it is size-safe; the join is a
    broadcast hash join on a constant key rather than a cartesian product.
    """
    right = F.broadcast(one_row.withColumn("_one_row_key", F.lit(1)))
    return df.withColumn("_one_row_key", F.lit(1)).join(right, "_one_row_key", "left").drop("_one_row_key")

"""Splitting whole numbers so that the parts add up."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def split_exactly(df: DataFrame, total: str, weight: str, group: Sequence[str], order: str, out: str) -> DataFrame:
    """Give each row of a group its part of the group's whole number ``total``, in proportion to ``weight``.

    A row takes the rounded total up to its own place in ``order`` less what the rows before it
    took, so no part is off by more than one and the parts add up exactly.  A group without any
    weight is split evenly.  A NULL total has NULL parts.
    """
    whole = Window.partitionBy(*group)
    line = whole.orderBy(order)
    own = F.coalesce(F.col(weight), F.lit(0.0))
    d = df.withColumn("_weight", F.when(F.sum(own).over(whole) > 0, own).otherwise(1.0))
    d = d.withColumn("_upto", F.round(F.col(total) * F.sum("_weight").over(line) / F.sum("_weight").over(whole)).cast("bigint"))
    return d.withColumn(out, F.col("_upto") - F.lag("_upto", 1, 0).over(line)).drop("_weight", "_upto")

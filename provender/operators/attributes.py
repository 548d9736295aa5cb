"""Key-value rows as columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def pivot_attributes(rows: DataFrame, keys: Sequence[str], name: Column, columns: Mapping[str, tuple[str, Column]]) -> DataFrame:
    """One row per ``keys`` with a column for each attribute.

    ``columns`` gives each output column the attribute it shows and how its rows are
    aggregated, for example ``{"support": ("SUPPORT", F.sum("amount"))}``; the aggregate sees
    only rows of that attribute and is NULL without any.  The attributes are fixed, so one
    aggregation does it all and new names in the data can't change the schema.  Rows with other
    names count only towards the keys; keys may be NULL.
    """
    held = rows.withColumn("_name", name)
    by_name = held.groupBy(*keys, "_name").agg(*(value.alias(out) for out, (_, value) in columns.items()))
    return by_name.groupBy(*keys).agg(*(
        F.max(F.when(F.col("_name") == attribute, F.col(out))).alias(out) for out, (attribute, _) in columns.items()))

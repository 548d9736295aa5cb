"""References whose type column says which table they point to."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def polymorphic_join(rows: DataFrame, kind: str, key: str, targets: Mapping[str, DataFrame]) -> DataFrame:
    """Add the columns of the row that (``kind``, ``key``) points to.

    ``targets`` gives each kind its table: a column named ``key``, unique in it, and the columns to add, which
    have the same names in every table.  The tables are stacked with their kind and joined once,
    so ``rows`` is shuffled a single time however many kinds there are.  Every row stays; the
    added columns are NULL if its kind is unknown, its key is NULL or nothing has this key.
    """
    stacked = reduce(DataFrame.unionByName, (table.withColumn(kind, F.lit(name)) for name, table in targets.items()))
    return rows.join(stacked, [kind, key], "left")

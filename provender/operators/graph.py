"""Connected components by alternating stars.

Every round hangs each node's larger neighbours, then its smaller ones, below the
smallest neighbour.  Paths shorten by a constant factor each time, so the number of
rounds grows with the logarithm of the longest chain and no round limit is needed.  A
round is spread by node id and written to the shared folder; the only value brought to
Spark's driver is a two-number fingerprint of the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.session import materialize


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("parent", "node")).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("parent")) \
        .select("node", F.least("node", "parent").alias("parent"))
    return both.join(least, "node").filter("near > node").select(F.col("near").alias("node"), "parent").distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("parent").alias("least"))
    moved = edges.join(least, "node").filter("parent > least").select(F.col("parent").alias("node"), "least")
    return moved.union(least).toDF("node", "parent").distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, component`` for every node that has an edge to another node.

    ``component`` is the smallest node id that can be reached.  Edges may repeat, point
    either way or join a node to itself; edges with a NULL end are ignored.
    """
    links = materialize(
        edges.filter(F.col(left) != F.col(right))
        .select(F.greatest(left, right).alias("node"), F.least(left, right).alias("parent")).distinct(), "links")
    seen = None
    while True:
        links = materialize(_hang_smaller(_hang_larger(links)), "links")
        mark = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "parent").cast("decimal(38,0)"))).first()
        if mark == seen:
            return links.union(links.select("parent", "parent").distinct()).toDF("node", "component")
        seen = mark


def bipartite_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Label every node of a bipartite graph with the smallest ``right`` id in its component.

    Returns (left labels, right labels) as ``left, label`` and ``right, label``.  The
    edges are stored once; right nodes that share a left node are linked through that
    node's smallest right id, which leaves an ordinary graph over the right ids.
    """
    edges = materialize(edges.select(left, right).dropna().distinct(), "bipartite_edges")
    hub = edges.groupBy(left).agg(F.min(right).alias("_hub"))
    parts = connected_components(edges.join(hub, left), right, "_hub")
    rights = edges.select(right).distinct().join(parts.withColumnRenamed("node", right), right, "left") \
        .select(right, F.coalesce("component", right).alias("label"))
    lefts = hub.join(rights.withColumnRenamed(right, "_hub"), "_hub").select(left, "label")
    return lefts, rights

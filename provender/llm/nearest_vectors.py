"""Exact top-k search by inner product with a KD-tree per shard of vectors.

Each task gathers its vectors into shards and splits a shard at medians into leaves with
tight bounding boxes.  A query visits leaves from the best box bound downwards and stops
when no box can beat its k-th score so far.  That score carries over from shard to shard,
and starts from a first look at the queries themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from provender.session import materialize

LEAF = 128
SHARD = 16384
QUERY_BLOCK = 16384  # queries that go to the tasks at once: 8 MB at 64 components
LOWEST = np.iinfo(np.int64).min


def quantize(batch: pa.RecordBatch, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and whole-number components, floor(scale * x)."""
    column = batch.column("vector")
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return (batch.column("id").to_numpy(zero_copy_only=False),
            np.floor(values * scale).reshape(len(batch), -1))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number rows."""
    if not a.size or not b.size or np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def split(vectors: np.ndarray) -> list[np.ndarray]:
    """Row numbers of the leaves after median splits along the widest side."""
    leaves, todo = [], [np.arange(len(vectors))]
    while todo:
        rows = todo.pop()
        if len(rows) <= LEAF:
            leaves.append(rows)
            continue
        own = vectors[rows]
        order = np.argpartition(own[:, np.argmax(own.max(0) - own.min(0))], len(rows) // 2)
        todo += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
    return leaves


class Best:
    """The k best (score, id) of every query; better is a higher score, then a smaller id."""

    def __init__(self, queries: np.ndarray, ids: np.ndarray, k: int, floor: np.ndarray):
        self.queries, self.own, self.k = queries, ids, k
        self.floor = floor  # a score that k rows are known to reach
        self.scores = np.full((len(ids), k), LOWEST)
        self.ids = np.full((len(ids), k), np.iinfo(np.int64).max)

    def offer(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        scores = products(self.queries[rows], vectors)
        scores[self.own[rows, None] == ids] = LOWEST
        scores = np.concatenate([self.scores[rows], scores], axis=1)
        ids = np.concatenate([self.ids[rows], np.broadcast_to(ids, (len(rows), len(ids)))], axis=1)
        top = np.lexsort((ids, -1 - scores), axis=1)[:, :self.k]  # -1 - x reverses without overflow
        self.scores[rows] = np.take_along_axis(scores, top, 1)
        self.ids[rows] = np.take_along_axis(ids, top, 1)
        self.floor[rows] = np.maximum(self.floor[rows], self.scores[rows, -1])

    def search(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Visit the leaves of one shard, for each query from the best bound down."""
        leaves = split(vectors)
        high = np.stack([vectors[x].max(0) for x in leaves])
        low = np.stack([vectors[x].min(0) for x in leaves])
        bounds = np.maximum(self.queries, 0) @ high.T + np.minimum(self.queries, 0) @ low.T
        order = np.argsort(-bounds, axis=1)
        active = np.arange(len(self.own))
        for step in range(len(leaves)):
            leaf = order[active, step]
            useful = bounds[active, leaf] >= self.floor[active]
            active, leaf = active[useful], leaf[useful]
            if not len(active):
                return
            for x in np.unique(leaf):
                self.offer(active[leaf == x], ids[leaves[x]], vectors[leaves[x]])


def _search(queries: np.ndarray, own: np.ndarray, floor: np.ndarray, k: int, scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, held = Best(queries, own, k, floor.copy()), []

        def flush():
            best.search(np.concatenate([i for i, _ in held]), np.concatenate([v for _, v in held]))
            held.clear()

        for batch in batches:
            for at in range(0, len(batch), SHARD):
                held.append(quantize(batch.slice(at, SHARD), scale))
                if sum(len(i) for i, _ in held) >= SHARD:
                    flush()
        if held:
            flush()
        row, place = np.nonzero(best.scores > LOWEST)
        yield pa.RecordBatch.from_arrays(
            [pa.array(own[row]), pa.array(best.ids[row, place]), pa.array(best.scores[row, place])],
            ["query_id", "vec_id", "score"])

    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` best partners of each query row by inner product, over all rows.

    ``vectors`` has ``vec_id`` and ``embedding``; components count as floor(scale * x), so
    scores are exact whole numbers (within 63 bits).  Rows are compared with every row of another vec_id.
    Returns ``query_id, rank`` (from 1)``, vec_id, score``, ties to the smaller vec_id; fewer
    rows if there are fewer partners.  Rows take no part if the id or vector is NULL, the
    vector is empty, holds NULL or a non-finite number, or differs in length from most; of
    rows that repeat a vec_id the one with the smallest vector counts.  Queries are searched
    for in blocks of bounded size, one after the other, so Spark's driver never holds more than one.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<double>").alias("vector"),
                          is_query.alias("asked")).filter(
        "id is not null and size(vector) > 0 and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('inf'))")
    length = rows.agg(F.mode(F.size("vector"))).first()[0]
    rows = rows.filter(F.size("vector") == (length or 0)).groupBy("id").agg(
        F.min("vector").alias("vector"), F.bool_or("asked").alias("asked"))
    asked = rows.filter("asked")
    blocks = asked.count() // QUERY_BLOCK * 2 + 1
    found = None
    for block in range(blocks):
        table = asked.filter(F.expr(f"pmod(xxhash64(id), {blocks}) = {block}")).select("id", "vector").toArrow()
        if not len(table):
            continue
        own, queries = quantize(table.combine_chunks().to_batches()[0], scale)
        first = Best(queries, own, k, np.full(len(own), LOWEST))
        first.offer(np.arange(len(own)), own[:1024], queries[:1024])
        part = rows.select("id", "vector").mapInArrow(
            _search(queries, own, first.floor, k, scale), "query_id long, vec_id long, score long")
        part = materialize(part, "nearest")  # lets go of the block before the next one is fetched
        found = part if found is None else found.union(part)
    if found is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return found.withColumn("rank", F.expr("row_number() over (partition by query_id order by score desc, vec_id)")) \
        .filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Shards of nearly equal bytes by histogram sort.

Documents are ordered by a hash of their text, then of their id, so equal texts are
neighbours.  Each round counts the exact bytes in the cells around the wanted cut points
and narrows them, until every cut is within tolerance; only then do rows move, once.
A round returns at most a few hundred sums to Spark's driver.  A cut goes between
different texts unless a group of equal texts is itself too large for that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.session import materialize

CELLS = 64
BIN_ROWS = 4096
KEY = "struct(xxhash64(text) as text_key, xxhash64(doc_id) as id_key)"


def _literal(key) -> str:
    return f"named_struct('text_key', {key[0]}L, 'id_key', {key[1]}L)".replace("-9223372036854775808L", "bigint(-9223372036854775808)")


def _cell(number: int, low, high) -> str:
    """SQL case that numbers the cells between two keys in key order."""
    part = "text_key" if low[0] < high[0] else "id_key"
    a, b = (low[0], high[0]) if part == "text_key" else (low[1], high[1])
    width = (float(b) - float(a)) / CELLS or 1.0
    return (f"when place between {_literal(low)} and {_literal(high)} then {number * (CELLS + 1)} + "
            f"least({CELLS}, int((double(place.{part}) - double({a})) / {width!r}))")


def find_splitters(keys: DataFrame, shards: int, tolerance: float) -> list[tuple[int, int]]:
    """First keys of shards 1, 2, ...; ``keys`` holds ``place`` and ``size``."""
    ends = keys.agg(F.sum("size"), F.min("place"), F.max("place")).first()
    if not ends[0]:
        return []
    slack = tolerance * ends[0] / shards
    wanted = {ends[0] * i / shards: None for i in range(1, shards)}
    ranges = [(0, tuple(ends[1]), tuple(ends[2]))]  # bytes before, first and last key
    while ranges:
        cell = "case " + " ".join(_cell(i, low, high) for i, (_, low, high) in enumerate(ranges)) + " end"
        found = keys.groupBy(F.expr(cell).alias("cell")).agg(
            F.sum("size"), F.min("place"), F.max("place")).filter("cell is not null").orderBy("cell").collect()
        following = {}
        for i, (before, _, _) in enumerate(ranges):
            for _, size, low, high in (r for r in found if r[0] // (CELLS + 1) == i):
                low, high = tuple(low), tuple(high)
                for goal in (g for g, cut in wanted.items() if cut is None and before <= g <= before + size):
                    if min(goal - before, before + size - goal) <= slack or low == high:
                        # The next cell's first key isn't known here: name the cut by the last key before it.
                        wanted[goal] = (low, False) if goal - before <= before + size - goal else (high, True)
                    else:
                        following[low] = (before, low, high)
                before += size
        ranges = list(following.values())
    return [wanted[goal] for goal in sorted(wanted)]


def shard_documents(docs: DataFrame, shards: int = 8, tolerance: float = 0.001) -> DataFrame:
    """Deal documents into ``shards`` parts of nearly equal size.

    The size of a document is the UTF-8 length of its text (NULL: 0) plus 1.  Each shard
    comes within ``tolerance`` of an equal share, or as near as whole documents allow.
    Returns every input row with ``size``, ``shard`` (from 0) and ``slot`` (from 0 without
    gaps in each shard); input columns of those names are replaced.  Equal texts share a
    shard or lie in neighbouring ones.  Rows that repeat both doc_id and text stay together.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1
    keys = materialize(docs.select(F.expr(KEY).alias("place"), size.alias("size")), "shard_keys")
    cuts = find_splitters(keys, shards, tolerance)
    passed = [f"int(place {'>' if after else '>='} {_literal(key)})" for key, after in cuts]
    shard = F.expr(" + ".join(passed) or "0")
    # Slots are numbered in small bins, each starting where the bins before it end.
    bins = keys.count() // (shards * BIN_ROWS) + 1
    cell = F.expr(f"int(pmod(place.id_key, {bins}))")
    counts = keys.groupBy(shard.alias("_shard"), cell.alias("_bin")).agg(F.count("*").alias("_rows"))
    starts = counts.selectExpr("_shard", "_bin", "sum(_rows) over (partition by _shard order by _bin) - _rows as _start")
    kept = [c for c in docs.columns if c.lower() not in ("size", "shard", "slot")]
    placed = docs.select(F.struct(*(docs[c] for c in kept)).alias("_row"), size.alias("_size"), F.expr(KEY).alias("place")) \
        .select("_row", "_size", "place", shard.alias("_shard"), cell.alias("_bin"))
    return placed.join(starts, ["_shard", "_bin"]).selectExpr(
        "_row.*", "_size as size", "_shard as shard",
        "_start + row_number() over (partition by _shard, _bin order by place) - 1 as slot")

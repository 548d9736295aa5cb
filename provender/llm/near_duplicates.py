"""Near-duplicate documents by b-bit MinHash.

Each document's set of word shingles is reduced to a signature of minima.  Bands of
minima gather documents that may be alike; the low four bits of every minimum, packed,
give a collision-corrected estimate of the similarity of two documents by counting
equal fields; pairs that the estimate can't rule out are confirmed on the full sets.

Documents with equal sets are folded first, so a group of exact copies costs one row.
Loose groups (documents joined by any band) are first split by signatures alone, so pages
that share little more than a template part without their texts being moved.  What still
belongs together is confirmed on texts.  In both steps a group is cut into blocks, and every
pair of blocks is a task of its own that reports only a spanning forest of its links.  No
task holds more than two blocks and no list of pairs is ever produced.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.llm.words import Words, distinct, mix, slices
from provender.operators.graph import connected_components
from provender.session import materialize

ROWS = 4  # minima per band
MISSED = 1e-5  # chance that a pair at the threshold shares no band
MINIMA = 256  # minima packed for the estimate; bands use the first of them
SIGNATURE_BLOCK = 2048  # documents per block when signatures are compared
TEXT_BLOCK = 256  # documents per block when texts are compared
CHANCE = 1 / 16  # two unrelated minima agree in their low four bits

SIGNED = "doc_id long, n_shingles long, set_hash long, bands array<long>, packed binary"


def band_count(percent: int) -> int:
    """Bands needed for the accepted chance to miss a pair of this similarity."""
    return ceil(log(MISSED) / log(1 - (percent / 100) ** ROWS))


def minima(values: np.ndarray, bounds: np.ndarray, count: int) -> np.ndarray:
    """``count`` MinHash values of each non-empty set, one row per set."""
    keys = np.random.default_rng(7).integers(1, 2**32, (2, count), dtype=np.uint32)
    short = (values >> np.uint64(32)).astype(np.uint32)
    out = np.empty((len(bounds) - 1, count), np.uint32)
    for i, (a, b) in enumerate(keys.T):
        out[:, i] = np.minimum.reduceat(short * (a | np.uint32(1)) + b, bounds[:-1])
    return out


def pack(signature: np.ndarray) -> np.ndarray:
    """The low four bits of each minimum, two to a byte."""
    low = (signature & 15).astype(np.uint8)
    return low[:, ::2] | low[:, 1::2] << 4


def estimate(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of every row of ``a`` to every row of ``b`` from packed signatures (as 64-bit words)."""
    differ = np.zeros((len(a), len(b)), np.int32)
    for x, y in zip(a.T, b.T, strict=True):
        bits = x[:, None] ^ y
        bits |= bits >> np.uint64(1)
        bits |= bits >> np.uint64(2)
        differ += np.bitwise_count(bits & np.uint64(0x1111111111111111))
    return (1 - differ / MINIMA - CHANCE) / (1 - CHANCE)


def likely_pairs(table: pa.Table, percent: int) -> np.ndarray:
    """Matrix of the pairs that set sizes and signatures can't rule out."""
    packed = np.frombuffer(b"".join(table.column("packed").to_pylist()), np.uint64).reshape(len(table), -1)
    sizes = table.column("n_shingles").to_numpy()
    limit = percent / 100
    limit -= 6 * (limit * (1 - limit) / MINIMA) ** 0.5 / (1 - CHANCE)
    likely = np.empty((len(table),) * 2, bool)
    for at in range(0, len(table), 256):
        part = slice(at, at + 256)
        low, high = np.minimum(sizes[part, None], sizes), np.maximum(sizes[part, None], sizes)
        likely[part] = (estimate(packed[part], packed) >= limit) & (100 * low >= percent * high)
    np.fill_diagonal(likely, False)
    return likely


def sign_documents(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Set size, a hash of the whole set, band hashes and packed bits of each document."""
    bands = band_count(percent)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, bounds = distinct(*Words(part.column("text"), lower=True).shingles(width))
                sizes = np.diff(bounds)
                full = np.flatnonzero(sizes)
                hashes, folded, packed = np.zeros(len(sizes), np.uint64), [None] * len(sizes), [None] * len(sizes)
                if len(full):
                    starts = np.append(bounds[:-1][full], bounds[-1])
                    hashes[full] = mix(np.add.reduceat(mix(values), starts[:-1]) + sizes[full].astype(np.uint64))
                    signature = minima(values, starts, MINIMA)
                    keys = np.zeros((len(full), bands), np.uint64)
                    for r in range(ROWS):
                        keys = mix(keys + signature[:, r:bands * ROWS:ROWS] + np.uint64(1))
                    keys = mix(keys + np.arange(bands, dtype=np.uint64)).view(np.int64)
                    for i, k, p in zip(full, keys, pack(signature), strict=True):
                        folded[i], packed[i] = k, p.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()), pa.array(sizes), pa.array(hashes.view(np.int64)),
                     pa.array(folded, pa.list_(pa.int64())), pa.array(packed, pa.binary())],
                    ["doc_id", "n_shingles", "set_hash", "bands", "packed"])

    return docs.select("doc_id", "text").mapInArrow(sign, SIGNED)


def _overlaps(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sizes of the pairwise intersections of sorted sets."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    _, column, times = np.unique(values, return_inverse=True, return_counts=True)
    shared = times > 1
    column, owner = (np.cumsum(shared) - 1)[column][shared[column]], owner[shared[column]]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    out = np.zeros((len(bounds) - 1,) * 2, np.float32)
    for low in range(0, int(shared.sum()), 4096):
        a, b = np.searchsorted(column, (low, low + 4096))
        has = np.zeros((len(out), 4096), np.float32)
        has[owner[a:b], column[a:b] - low] = 1
        out += has @ has.T
    return out.astype(np.int64)


def _forest(linked: np.ndarray) -> list[tuple[int, int]]:
    """Edges of a spanning forest of a symmetric link matrix."""
    edges, free = [], linked.any(axis=0)
    while free.any():
        queue = [int(np.argmax(free))]
        free[queue[0]] = False
        while queue:
            node = queue.pop()
            found = np.flatnonzero(linked[node] & free)
            free[found] = False
            edges += [(node, int(x)) for x in found]
            queue += found.tolist()
    return edges


def _links(ids: np.ndarray, linked: np.ndarray) -> pa.Table:
    edges = ids[np.array(_forest(linked), np.int64).reshape(-1, 2)]
    return pa.table({"left": edges[:, 0], "right": edges[:, 1]})


def likely_links(table: pa.Table, percent: int) -> pa.Table:
    """Links between the documents of two blocks that signatures can't rule out."""
    return _links(table.column("doc_id").to_numpy(), likely_pairs(table, percent))


def confirm_links(table: pa.Table, width: int, percent: int) -> pa.Table:
    """Links between the documents of two blocks, confirmed on their full shingle sets."""
    likely = likely_pairs(table, percent)
    kept = np.flatnonzero(likely.any(axis=0))
    linked = likely[np.ix_(kept, kept)]
    if len(kept):
        sets = [distinct(*Words(part.column("text"), lower=True).shingles(width)) for part in slices(table.take(kept))]
        sizes = np.concatenate([np.diff(b) for _, b in sets])
        both = _overlaps(np.concatenate([v for v, _ in sets]), np.concatenate([[0], np.cumsum(sizes)]))
        linked &= 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    return _links(table.column("doc_id").to_numpy()[kept], linked)


def _block_pairs(groups: DataFrame, size: int) -> DataFrame:
    """``doc_id, component, pairs``: the pairs of blocks that each document takes part in.

    A group of one block has one pair, the block with itself.
    """
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / size).cast("int").alias("blocks"))
    return groups.join(blocks, "component").withColumn("own", F.expr("cast(pmod(xxhash64(node), blocks) as int)")).selectExpr(
        "node as doc_id", "component", "transform(filter(sequence(0, blocks - 1), x -> blocks = 1 or x != own),"
        " x -> struct(least(x, own) as a, greatest(x, own) as b)) as pairs")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles are at least ``percent`` % alike.

    Similarity is intersection over union of the sets, with A-Z in lower case.  Returns
    one row per input row: ``doc_id``, ``n_shingles`` (set size), ``component_id`` (the
    smallest doc_id that links lead to, itself included) and ``kept`` (whether it is that
    document).  Texts that are NULL, empty or blank have an empty set and link to nothing.
    Rows that repeat a doc_id count as one document.  A row without doc_id is never linked:
    its ``component_id`` is NULL and it is kept.  Other columns are ignored.
    """
    signed = materialize(sign_documents(docs, width, percent), "signatures")
    known = signed.filter("doc_id is not null and n_shingles > 0")
    folded = known.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("first_id"))
    firsts = materialize(known.join(folded, ["set_hash", "n_shingles"]), "equal_sets")

    members = firsts.filter("doc_id = first_id").select("doc_id", F.explode("bands").alias("band"))
    buckets = materialize(members.groupBy("band").agg(F.min("doc_id").alias("near"), F.count("*").alias("n"))
                          .filter("n > 1").drop("n"), "buckets")
    loose = materialize(connected_components(members.join(buckets, "band"), "doc_id", "near"), "loose_groups")
    packed = firsts.filter("doc_id = first_id").select("doc_id", "n_shingles", "packed")
    likely = packed.join(_block_pairs(loose, SIGNATURE_BLOCK), "doc_id").withColumn("pair", F.explode("pairs")).drop("pairs") \
        .groupBy("component", "pair").applyInArrow(lambda table: likely_links(table, percent), "left long, right long")
    tight = materialize(connected_components(likely, "left", "right"), "tight_groups")
    texts = docs.select("doc_id", "text").join(_block_pairs(tight, TEXT_BLOCK).join(packed, "doc_id"), "doc_id")
    links = texts.withColumn("pair", F.explode("pairs")).drop("pairs").groupBy("component", "pair").applyInArrow(
        lambda table: confirm_links(table, width, percent), "left long, right long")
    copies = firsts.filter("doc_id != first_id").select(F.col("doc_id").alias("left"), F.col("first_id").alias("right"))
    parts = connected_components(links.union(copies), "left", "right")
    return signed.select("doc_id", "n_shingles").join(parts.withColumnRenamed("node", "doc_id"), "doc_id", "left") \
        .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")) \
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest doc_id.

    Rows that repeat both doc_id and text are reduced to one.
    """
    copies = near_duplicates(docs, width, percent).filter(~F.col("kept")).select("doc_id").distinct()
    row, again = F.struct("*").alias("row"), F.xxhash64("text").alias("text_key")
    return docs.join(copies, "doc_id", "left_anti").select(row, "doc_id", again).withColumn(
        "number", F.expr("row_number() over (partition by doc_id, text_key order by doc_id)")) \
        .filter("number = 1").select("row.*")

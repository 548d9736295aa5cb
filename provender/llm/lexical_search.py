"""Ranked search for many queries at once, term by term with limited accumulators.

The texts are read once.  Each document's terms are joined to those that the queries ask for,
which leaves short posting lists; these are dealt to shards of whole documents.  In a shard a
query takes its terms from the rarest to the most common and keeps a running score (an
accumulator) for every document met.  As soon as all terms still to come can't lift a new
document past the k-th best score so far, no accumulators are added; those that exist are
still updated, so their final scores are exact.  The best of all shards are the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.llm.words import Words, slices
from provender.session import materialize

POSTINGS = 1 << 20  # in a shard, about
QUERY_TERMS = 1 << 16  # of the queries that a task holds at once, about
BREAKS = np.ones(256, bool)  # bytes that end a term: ASCII but for digits and letters
for low, high in ((0x30, 0x3A), (0x41, 0x5B), (0x61, 0x7B), (0x80, 0x100)):
    BREAKS[low:high] = False


def count_terms(texts: DataFrame, keys: dict[str, str]) -> DataFrame:
    """The columns ``keys`` (with their types) of ``texts``, ``size`` (terms) and arrays of distinct ``terms`` with ``times``.

    Terms are named by a 64-bit hash.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = Words(part.column("text"), lower=True, breaks=BREAKS)
                names = words.hashes().view(np.int64)
                owner = np.repeat(np.arange(len(part)), np.diff(words.docs))
                order = np.lexsort((names, owner))
                names, owner = names[order], owner[order]
                first = np.flatnonzero(np.append(True, (names[1:] != names[:-1]) | (owner[1:] != owner[:-1]))[:len(names)])
                times = np.diff(first, append=len(names)).astype(np.int32)
                bounds = pa.array(np.searchsorted(owner[first], np.arange(len(part) + 1)).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(key) for key in keys), pa.array(np.diff(words.docs)),
                     pa.ListArray.from_arrays(bounds, pa.array(names[first])), pa.ListArray.from_arrays(bounds, pa.array(times))],
                    [*keys, "size", "terms", "times"])

    kinds = ", ".join(f"{key} {kind}" for key, kind in keys.items())
    return texts.select(*keys, "text").mapInArrow(count, f"{kinds}, size long, terms array<long>, times array<int>")


def best_documents(postings: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """The ``k`` best documents of one shard for each query.

    ``postings`` (``row, doc_id, term, gain``) says what a term adds to a document's score,
    ``queries`` (``item, term, df``) which terms count.
    """
    order = np.argsort(postings["term"].to_numpy(), kind="stable")
    term, gain = postings["term"].to_numpy()[order], postings["gain"].to_numpy()[order]
    rows, first, place = np.unique(postings["row"].to_numpy()[order], return_index=True, return_inverse=True)
    ids = postings["doc_id"].to_numpy()[order][first]
    if not len(term) or not len(queries):
        return pa.table({name: np.zeros(0, np.int64) for name in ("item", "doc_id", "score")})
    starts = np.flatnonzero(np.append(True, term[1:] != term[:-1]))
    names, ends = term[starts], np.append(starts[1:], len(term))
    most = np.maximum.reduceat(gain, starts)

    asked = np.lexsort((queries["term"].to_numpy(), queries["df"].to_numpy(), queries["item"].to_numpy()))
    item, wanted = queries["item"].to_numpy()[asked], queries["term"].to_numpy()[asked]
    at = np.minimum(np.searchsorted(names, wanted), len(names) - 1)
    held = names[at] == wanted
    item, at = item[held], at[held]
    found = [], [], []
    edges = np.append(np.flatnonzero(np.diff(item, prepend=item[:1] - 1)), len(item))
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        terms = at[low:high]  # rarest first
        to_come = np.cumsum(most[terms][::-1])[::-1]
        score, open_ = np.zeros(len(rows), np.int64), True
        for t, bound in zip(terms, to_come, strict=True):
            if open_ and np.count_nonzero(score) >= k:
                open_ = bound >= np.partition(score, -k)[-k]
            docs, gains = place[starts[t]:ends[t]], gain[starts[t]:ends[t]]
            if not open_:
                known = score[docs] > 0
                docs, gains = docs[known], gains[known]
            score[docs] += gains
        hits = np.flatnonzero(score)
        if len(hits) > k:
            hits = hits[score[hits] >= np.partition(score[hits], -k)[-k]]
        hits = hits[np.lexsort((ids[hits], -score[hits]))[:k]]
        for values, value in zip(found, (np.full(len(hits), item[low]), ids[hits], score[hits]), strict=True):
            values.append(value)
    return pa.table({name: np.concatenate([np.zeros(0, np.int64), *values])
                     for name, values in zip(("item", "doc_id", "score"), found, strict=True)})


def search_texts(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that best answer each item: ``item_id, rank`` (from 1)``, doc_id, score``.

    Terms are runs of digits, letters and characters beyond ASCII, with A-Z in lower case.  An
    item's text is a set of terms.  A term that df of N documents hold weighs
    floor(1000 * ln((2N + 2) / (2df + 1))); tf occurrences in a document add that weight times
    10^9 * tf / (1000 * tf + 20 * m), where m is 50 to 100 and more, growing with the
    document's length over the mean.  Scores are whole numbers above 0; ties go to the smaller
    doc_id.  Texts that are NULL or without terms answer nothing and don't count.  Documents
    without doc_id are left out; rows that repeat a doc_id are documents of their own.  Items
    that share an item_id count as one, also those without.  Other columns are ignored.
    """
    kind = items.schema["item_id"].dataType.simpleString()
    asked = count_terms(items, {"item_id": kind}).select(
        "item_id", F.xxhash64("item_id", F.col("item_id").isNull()).alias("item"), F.explode("terms").alias("term")).distinct()
    asked = materialize(asked, "query_terms")

    # Every document also has term 0, so that those without any wanted term count in the means.
    rows = docs.filter("doc_id is not null").select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    held = count_terms(rows, {"row": "long", "doc_id": "long"}).filter("size > 0").selectExpr(
        "row", "doc_id", "size", "inline(arrays_zip(concat(array(0L), terms), concat(array(0), times))) as (term, tf)")
    wanted = asked.select("term").union(docs.sparkSession.range(1).toDF("term")).distinct()
    postings = materialize(held.join(wanted, "term"), "postings")
    n, total, number = postings.selectExpr(
        "count_if(term = 0)", "sum(if(term = 0, size, 0))", "count(*)").first()

    weights = postings.filter("term != 0").groupBy("term").agg(F.count("*").alias("df")).selectExpr(
        "term", "df", f"cast(floor(1000 * ln((2D * {n} + 2) / (2 * df + 1))) as long) as weight").filter("weight > 0")
    blocks, shards = asked.count() // QUERY_TERMS + 1, number // POSTINGS + 1
    queries = materialize(asked.join(weights, "term").selectExpr(
        "item", "term", "df", "weight", f"int(pmod(item, {blocks})) as block"), "queries")
    gains = postings.join(queries.select("term", "weight", "block").distinct(), "term").selectExpr(
        "block as part", f"int(pmod(xxhash64(row), {shards})) as shard", "row", "doc_id", "term",
        f"weight * ((1000000000L * tf) div (1000L * tf + 20 * (50 + ((50L * size * {n}) div {total or 1})))) as gain")
    best = gains.groupBy("part", "shard").cogroup(
        queries.selectExpr("block", f"explode(sequence(0, {shards - 1})) as shard", "item", "term", "df").groupBy("block", "shard")
    ).applyInArrow(lambda own, queries: best_documents(own, queries, k), "item long, doc_id long, score long")
    ranked = best.withColumn("rank", F.expr("row_number() over (partition by item order by score desc, doc_id)")).filter(F.col("rank") <= k)
    return ranked.join(asked.select("item", "item_id").distinct(), "item").select("item_id", "rank", "doc_id", "score")

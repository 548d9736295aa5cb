"""Text quality by a Kneser-Ney language model of trusted text.

The model predicts each character from the three before it, with interpolated modified
Kneser-Ney smoothing.  It is a table of character sequences that grows with the trusted text
and never leaves Spark.  Documents stay together in packets of some megabytes: a packet names
each sequence in it once, a join with the model's counts finds the surprise of each, and the
answers meet the packet again, which gives every document its perplexity.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from provender.llm.token_counts import code_points
from provender.llm.words import slices
from provender.session import materialize

ORDER, BITS = 4, 16
PACKET_BYTES = 16 << 20


def sequences(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A number for every character with the three before it, and the n + 1 document bounds.

    Each character has 16 bits: those beyond U+FFFF share 2,048 numbers of their own, and 0
    stands for what precedes a document.
    """
    column = pc.fill_null(column, "").cast(pa.large_string())
    texts = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    codes, at = code_points(np.frombuffer(column.buffers()[2] or b"", np.uint8)[texts[0]: texts[-1]])
    codes = np.where(codes > 0xFFFF, 0xD800 | codes >> 9 & 0x7FF, codes).astype(np.uint64)
    bounds = np.searchsorted(at, texts - texts[0])
    out = codes.copy()
    for back in range(1, ORDER):
        out[back:] |= codes[:-back] << np.uint64(BITS * back)
    for place in range(ORDER - 1):  # cut what reaches into the document before
        first = bounds[:-1][np.diff(bounds) > place] + place
        out[first] &= np.uint64((1 << BITS * (place + 1)) - 1)
    return out.view(np.int64), bounds


def pack(docs: DataFrame, whole: bool) -> DataFrame:
    """Packets of documents: ``packet`` (a hash of its rows), ``grams``, its different sequences, and ``ids``.

    With ``whole`` the rows themselves come along, compressed, instead of the sequences.
    """

    def seal(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            for part in held:
                stream.write_batch(part)
        rows = sink.getvalue()
        packet = int.from_bytes(blake2b(rows, digest_size=8).digest(), "little", signed=True)
        if whole:
            return pa.RecordBatch.from_arrays([pa.array([packet]), pa.array([rows.to_pybytes()], pa.binary())], ["packet", "rows"])
        grams = np.unique(np.concatenate([np.unique(sequences(part.column("text"))[0]) for part in held]))
        ids = pa.chunked_array([part.column("doc_id").cast(pa.int64()) for part in held]).combine_chunks()
        return pa.RecordBatch.from_arrays([
            pa.array([packet]), pa.ListArray.from_arrays([0, len(grams)], pa.array(grams)), pa.ListArray.from_arrays([0, len(ids)], ids)],
            ["packet", "grams", "ids"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for part in slices(batch):
                held.append(part)
                size += part.nbytes
                if size >= PACKET_BYTES:
                    yield seal(held)
                    held, size = [], 0
        if held:
            yield seal(held)

    return docs.mapInArrow(run, "packet long, rows binary" if whole else "packet long, grams array<long>, ids array<long>")


def unpack(packets: pa.Table) -> Iterator[pa.RecordBatch]:
    for rows in packets["rows"]:
        with pa.ipc.open_stream(rows.as_buffer()) as stream:
            yield from stream


def count_sequences(docs: DataFrame, packets: DataFrame, trusted: DataFrame) -> DataFrame:
    """How often each sequence occurs in the documents that ``trusted`` (``doc_id``) names: ``gram, times``."""

    def count(packets: pa.Table, chosen: pa.Table) -> pa.Table:
        codes, times = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for part in unpack(packets) if len(chosen) else ():
            own = part.filter(pc.is_in(part.column("doc_id").cast(pa.int64()), chosen["doc_id"].combine_chunks()))
            for values, value in zip((codes, times), np.unique(sequences(own.column("text"))[0], return_counts=True), strict=True):
                values.append(value)
        return pa.table({"gram": np.concatenate(codes), "times": np.concatenate(times)})

    chosen = packets.select("packet", F.explode("ids").alias("doc_id")).join(trusted.hint("merge"), "doc_id").groupBy("packet")
    return pack(docs, whole=True).groupBy("packet").cogroup(chosen).applyInArrow(count, "gram long, times long") \
        .groupBy("gram").agg(F.sum("times").alias("times"))


def train(grams: DataFrame) -> DataFrame:
    """The model as ``kind, key, value``, from the counts of all sequences.

    Kind k holds the probability that a sequence of k characters keeps after discounting, kind
    k + 4 the share that the k - 1 characters before the last one free for shorter sequences.
    """
    tables = []
    for order in range(ORDER, 0, -1):
        grams = materialize(grams, "sequence_counts")
        n = [x or 0 for x in grams.agg(*(F.expr(f"count_if(times = {i})") for i in (1, 2, 3, 4))).first()]
        share = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
        cuts = [min(max(i - (i + 1) * share * n[i] / n[i - 1] if n[i - 1] else i / 2, 0.1), i) for i in (1, 2, 3)]
        cut = f"case times when 1 then {cuts[0]}D when 2 then {cuts[1]}D else {cuts[2]}D end"
        known = grams.selectExpr("gram", "times", f"{cut} as cut", f"shiftrightunsigned(gram, {BITS}) as context")
        totals = known.groupBy("context").agg(F.sum("times").alias("total"), F.sum("cut").alias("freed"))
        tables.append(known.join(totals.hint("merge"), "context").selectExpr(f"{order} as kind", "gram as key", "(times - cut) / total as value"))
        tables.append(totals.selectExpr(f"{order + ORDER} as kind", "context as key", "freed / total as value"))
        # Shorter sequences count in how many contexts they occur, not how often.
        grams = grams.groupBy(F.expr(f"gram & {(1 << BITS * (order - 1)) - 1}L").alias("gram")).agg(F.count("*").alias("times"))
    return reduce(DataFrame.union, tables)


def surprise(grams: DataFrame, model: DataFrame) -> DataFrame:
    """``gram, surprise``: minus the logarithm of the chance of each sequence's last character."""
    asked = []
    for order in range(1, ORDER + 1):
        gram = "gram" if order == ORDER else f"gram & {(1 << BITS * order) - 1}L"
        asked += [f"struct({order} as kind, {gram} as key)", f"struct({order + ORDER} as kind, shiftrightunsigned({gram}, {BITS}) as key)"]
    found = grams.selectExpr("gram", f"inline(array({', '.join(asked)}))").join(model.hint("merge"), ["kind", "key"], "left")
    chance = f"{1 / (1 << BITS)}D"
    for order in range(1, ORDER + 1):
        chance = f"(coalesce(max(if(kind = {order}, value, null)), 0D) + coalesce(max(if(kind = {order + ORDER}, value, null)), 1D) * {chance})"
    return found.groupBy("gram").agg(F.expr(f"float(-ln({chance}))").alias("surprise"))


def add_perplexity(docs: DataFrame, packets: DataFrame, model: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every document as ``row``, with ``id``, ``size`` in bytes and ``perplexity``.

    Perplexity is per character, and NULL for texts without any.
    """
    schema = StructType([StructField("row", docs.select(*keep).schema), StructField("id", LongType()),
                         StructField("size", LongType()), StructField("perplexity", DoubleType())])

    def score(packets: pa.Table, known: pa.Table) -> pa.Table:
        order = np.argsort(known["gram"].to_numpy())
        grams, values = known["gram"].to_numpy()[order], known["surprise"].to_numpy()[order]
        out = []
        for part in unpack(packets):
            codes, bounds = sequences(part.column("text"))
            at = np.searchsorted(grams, codes)
            if len(codes) and (at.max() == len(grams) or (grams[at] != codes).any()):
                raise ValueError("documents changed between two readings; store them first")
            total = np.concatenate([[0.0], np.cumsum(values[at], dtype=np.float64)])[bounds]
            length = np.diff(bounds)
            out.append(pa.table([
                pa.StructArray.from_arrays([part.column(c) for c in keep], keep), part.column("doc_id").cast(pa.int64()),
                pc.fill_null(pc.binary_length(part.column("text")), 0).cast(pa.int64()),
                pa.array(np.exp(np.diff(total) / np.maximum(length, 1)), mask=length == 0)], schema.names))
        return pa.concat_tables(out)

    asked = packets.select("packet", F.explode("grams").alias("gram"))
    known = materialize(surprise(asked.select("gram").distinct(), model), "surprise")
    answers = asked.join(known.hint("merge"), "gram").groupBy("packet")
    return pack(docs, whole=True).groupBy("packet").cogroup(answers).applyInArrow(score, schema)


def judge_quality(docs: DataFrame, labels: DataFrame, quantile: float = 0.99, margin: float = 1.15,
                  short: int = 20, keep: list[str] | None = None) -> DataFrame:
    """Judge documents by how well a model of trusted text predicts them.

    Trusted are the documents that ``labels`` (``doc_id, quality``) marks 1; the model learns
    from all of them.  A text is rejected if its perplexity exceeds ``margin`` times the
    ``quantile`` of trusted texts in its language (the highest such limit if the language has
    none).  A text of n bytes is allowed ``short / n`` more, as short texts vary.  Returns every
    input row, repeated ones too, with the columns ``keep`` (by default all), ``perplexity`` and
    ``accepted``; input columns of those two names are replaced.  Texts that are NULL or empty
    have no perplexity and are accepted, as is everything if no text is trusted.  ``docs`` is
    read several times and must be a stored table.
    """
    keep = [c for c in keep or docs.columns if c not in ("perplexity", "accepted")]
    rows = docs.select(*dict.fromkeys(["doc_id", "lang", "text", *keep]))
    trusted = labels.filter("quality = 1 and doc_id is not null").select(F.col("doc_id").cast("long")).distinct()
    packets = materialize(pack(rows, whole=False), "packets")
    model = materialize(train(count_sequences(rows, packets, trusted)), "language_model")
    scored = materialize(add_perplexity(rows, packets, model, list(dict.fromkeys([*keep, "lang"]))), "perplexity")

    limits = scored.select("id", "row.lang", "perplexity").join(trusted.withColumnRenamed("doc_id", "id"), "id").groupBy("lang").agg(
        F.percentile_approx("perplexity", quantile, 1000).alias("most")).filter("most is not null")
    limits = materialize(limits, "perplexity_limits")
    overall = limits.agg(F.max("most")).first()[0]
    limit = F.coalesce("l.most", F.lit(overall), F.lit(float("inf"))) * margin * (1 + F.lit(short) / F.col("s.size"))
    return scored.alias("s").join(limits.alias("l"), F.expr("s.row.lang <=> l.lang"), "left").select(
        *(F.col("s.row")[c].alias(c) for c in keep), "s.perplexity",
        F.coalesce(F.col("s.perplexity") <= limit, F.lit(True)).alias("accepted"))

"""Removal of long passages that an earlier document already holds.

Anchors are hashes of short windows at difference-cover positions: of every 31 word
positions only six are anchored, yet any two equal passages of 50 words share an anchor
at the same offset, because some shift below 31 puts both on cover positions.  An anchor
seen in two documents is extended: all full windows around it are hashed, each window's
smallest doc_id is found, and words of later copies are cut.

Documents are dealt into blocks, which send every distinct hash once.  A passage shared
by millions of documents therefore costs one row per block, never one per document.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.llm.words import SPACES, Words, mix, rolling, slices

PERIOD = 31
COVER = np.array([0, 1, 3, 8, 12, 18])  # every difference modulo 31 occurs between two of these
BLOCK_BYTES = 2 << 20, 32 << 20  # of text in a block, at least and at most
FIELDS = {"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "kept": pa.string()}
SECOND_BASE = np.uint64(0xD6E8FEB86659FD93)


class _Part:
    """A slice of a block with its word hashes and the windows that fit each document."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        self.ids = pc.fill_null(batch.column("doc_id"), np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
        self.words = Words(batch.column("text"))
        self.hashes, self.width = self.words.hashes(), width
        self.owner = np.repeat(np.arange(len(batch)), np.diff(self.words.docs))
        self.place = np.arange(len(self.owner)) - self.words.docs[:-1][self.owner]
        self.left = self.words.docs[1:][self.owner] - np.arange(len(self.owner))

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the short windows at cover positions."""
        short = self.width - PERIOD + 1
        at = np.flatnonzero(np.isin(np.arange(PERIOD), COVER)[self.place % PERIOD] & (self.left >= short))
        return at, mix(rolling(self.hashes, at, at + short)).view(np.int64)

    def windows(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Two independent hashes of the full windows that start at ``at``."""
        end = at + self.width
        return (mix(rolling(self.hashes, at, end)).view(np.int64),
                (mix(rolling(self.hashes, at, end, SECOND_BASE)) >> np.uint64(33)).astype(np.int32))

    def around(self, at: np.ndarray) -> np.ndarray:
        """Starts of all full windows that have one of the anchors in their first period."""
        change = np.zeros(len(self.owner) + 1, np.int32)
        np.add.at(change, np.maximum(at - PERIOD + 1, self.words.docs[:-1][self.owner[at]]), 1)
        change[at + 1] -= 1
        return np.flatnonzero((np.cumsum(change[:-1]) > 0) & (self.left >= self.width))


def _extremes(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct key, the index of one of its rows and its smallest and largest id."""
    order = np.argsort(keys, kind="stable")
    first = np.flatnonzero(np.diff(keys[order], prepend=keys[order[:1]] - 1)) if len(keys) else order
    if not len(first):
        return order, ids, ids
    return order[first], np.minimum.reduceat(ids[order], first), np.maximum.reduceat(ids[order], first)


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Index of each key in ``sorted_keys``, or -1."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    # A table of one bit per hash prefix settles most keys without a binary search.
    seen = np.zeros(1 << 22, bool)
    seen[sorted_keys & 0x3FFFFF] = True
    out, maybe = np.full(len(keys), -1), np.flatnonzero(seen[keys & 0x3FFFFF])
    at = np.minimum(np.searchsorted(sorted_keys, keys[maybe]), len(sorted_keys) - 1)
    hit = sorted_keys[at] == keys[maybe]
    out[maybe[hit]] = at[hit]
    return out


def _named(table: pa.Table) -> pa.Table:
    return table.filter(pc.is_valid(table["doc_id"]))


def _block_anchors(table: pa.Table, width: int) -> pa.Table:
    keys, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for batch in slices(_named(table)):
        part = _Part(batch, width)
        at, found = part.anchors()
        keys.append(found)
        ids.append(part.ids[part.owner[at]])
    keys, ids = np.concatenate(keys), np.concatenate(ids)
    row, low, high = _extremes(keys, ids)
    return pa.table({"anchor": keys[row], "block": np.full(len(row), table["block"][0].as_py(), np.int32),
                     "several": low < high})


def _block_windows(table: pa.Table, shared: pa.Table, width: int) -> pa.Table:
    wanted = np.sort(shared["anchor"].to_numpy())
    found = []
    for batch in slices(_named(table)) if len(wanted) else ():
        part = _Part(batch, width)
        at, keys = part.anchors()
        at = part.around(at[_find(wanted, keys) >= 0])
        found.append((*part.windows(at), part.ids[part.owner[at]]))
    keys, checks, ids = map(np.concatenate, zip(*found, strict=True)) if found else \
        (np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0, np.int64))
    row, low, high = _extremes(keys, ids)
    block = table["block"][0].as_py() if len(table) else 0
    return pa.table({"window": keys[row], "check": checks[row], "block": np.full(len(row), block, np.int32),
                     "low": low, "high": high})


def _cut(part: _Part, owners: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, list[bytes]]:
    """Words removed from each document, and the text that stays."""
    words, (keys, checks, firsts) = part.words, owners
    gone = np.zeros(len(part.owner), bool)
    if len(keys):
        at = np.flatnonzero(part.left >= part.width)
        found, check = part.windows(at)
        row = _find(keys, found)
        earlier = (row >= 0) & (checks[row] == check) & (firsts[row] < part.ids[part.owner[at]])
        change = np.zeros(len(gone) + 1, np.int32)
        change[at[earlier]] += 1
        change[at[earlier] + part.width] -= 1
        gone = np.cumsum(change[:-1]) > 0
    # Keep the bytes of each kept word and one blank after it.
    starts = np.zeros(len(words.data) + 1, bool)
    starts[words.starts[~gone]] = True
    edge = np.zeros(len(words.data) + 2, np.int8)
    edge[words.starts[~gone]] += 1
    edge[words.ends[~gone] + 1] -= 1
    keep = np.cumsum(edge[:-1], dtype=np.int8) > 0
    keep[words.texts] = starts[words.texts]  # a word at the very end of a text has no blank after it
    keep = keep[:-1]
    text = np.where(SPACES[words.data], np.uint8(0x20), words.data)[keep].tobytes()
    sizes = np.concatenate([[0], np.cumsum(keep)])[words.texts]
    removed = np.concatenate([[0], np.cumsum(gone)])[words.docs]
    return np.diff(removed), [text[a:b].rstrip(b" ") for a, b in zip(sizes[:-1], sizes[1:], strict=True)]


def _block_result(table: pa.Table, owners: pa.Table, width: int, digest: bool) -> pa.Table:
    order = np.argsort(owners["window"].to_numpy(), kind="stable")
    known = tuple(owners[c].to_numpy()[order] for c in ("window", "check", "first_id"))
    out = []
    for batch in slices(table):
        part = _Part(batch, width)
        removed, texts = _cut(part, known)
        kept = [hashlib.sha256(x).hexdigest() for x in texts] if digest else [x.decode() for x in texts]
        columns = batch.column("doc_id"), np.diff(part.words.docs), removed, kept
        out.append(pa.table([pa.array(c, kind) for c, kind in zip(columns, FIELDS.values(), strict=True)], [*FIELDS]))
    return pa.concat_tables(out)


def remove_repeated_passages(docs: DataFrame, width: int = 50, digest: bool = False) -> DataFrame:
    """Cut every word covered by a ``width``-word window that a smaller doc_id also holds.

    Windows are judged on the input, not on what is left.  Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept`` (the remaining words joined by one
    space; with ``digest`` their SHA-256 in hex instead).  A NULL text has no words.  A row
    without doc_id keeps all its words and cuts none elsewhere.  Rows that repeat a doc_id
    leave each other alone.  ``width`` must exceed 31.  Other columns are ignored.
    """
    if width <= PERIOD:
        raise ValueError(f"width must exceed {PERIOD}")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // min(max(size // 512, BLOCK_BYTES[0]), BLOCK_BYTES[1]) + 1
    per_block = docs.select(F.col("doc_id").cast("long"), "text", F.expr(
        f"cast(pmod(xxhash64(doc_id, length(text)), {blocks}) as int)").alias("block")).groupBy("block")
    anchors = per_block.applyInArrow(lambda t: _block_anchors(t, width), "anchor long, block int, several boolean")
    # A hash has at most one row per block here, so these windows stay small.
    shared = anchors.select("anchor", "block", F.expr(
        "count(*) over (partition by anchor) > 1 or several").alias("shared")).filter("shared")
    windows = per_block.cogroup(shared.groupBy("block")).applyInArrow(
        lambda t, s: _block_windows(t, s, width), "window long, check int, block int, low long, high long")
    owners = windows.select("window", "check", "block", "high", F.expr(
        "min(low) over (partition by window, check)").alias("first_id")).filter("first_id < high")
    return per_block.cogroup(owners.groupBy("block")).applyInArrow(
        lambda t, o: _block_result(t, o, width, digest), "doc_id long, n_words long, n_removed long, kept string")

"""Benchmark passages inside documents, found by the q-gram lemma.

A passage of m bytes that is copied with k edits keeps at least m + 1 - q - k*q of its
q-grams, all on neighbouring diagonals (position in the document less position in the
passage).  Shared q-grams are counted in overlapping diagonal bands; only bands that reach
the bound are checked by an edit-distance alignment confined to the band.

Some q-grams stand in many passages.  Each passage leaves up to half of its bound of them
out of the count and lowers the bound by as many, so no copy is lost.  Shared q-grams are
counted along the text a bounded number at a time, and bands that the text has passed are
settled, so memory doesn't grow with repetitive text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.llm.words import SPACES, Words, slices

Q = 8
PREFIX = np.uint64(0x9E3779B97F4A7C15)
ITEM_BYTES = 4 << 20  # of passages searched for at once
PASSAGE_BYTES = 400  # longer items are searched for in overlapping passages of this length
COMMON = 50  # passages of a block with the same q-gram, from which on it may be left out
PAIRS = 1 << 21  # shared q-grams counted at once
FOUND = "doc_id long, item_id long, start long, edits int"


def qgrams(data: np.ndarray) -> np.ndarray:
    """The eight bytes at each position as one number."""
    if len(data) < Q:
        return np.zeros(0, np.uint64)
    return np.ndarray(len(data) - Q + 1, "<u8", np.ascontiguousarray(data), strides=(1,)).copy()


def plain(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case bytes of the texts without padding, bounds of the texts, and each byte's old place.

    White space becomes one space, and longer runs of another byte, as in ruled lines, become four.
    """
    words = Words(texts, lower=True)
    data, space = words.data, SPACES[words.data]
    first = words.texts[:-1][np.diff(words.texts) > 0]
    padding = np.zeros(len(data), bool)
    padding[4:] = np.all([data[4:] == data[k:max(len(data) - 4, 0) + k] for k in range(4)], axis=0)
    for k in range(4):
        padding[first[first + k < len(data)] + k] = False
    again = np.zeros(len(data), bool)
    again[1:] = space[1:] & space[:-1]
    again[first] = False
    old = np.flatnonzero(~(padding | again))
    return np.where(space, np.uint8(32), data)[old], np.searchsorted(old, words.texts), old


class Passages:
    """A bounded set of passages with their q-grams, sorted for lookup.

    ``owner`` is the item that a passage belongs to; ``tiny`` holds items too short for a q-gram.
    """

    def __init__(self, ids: list[int], texts: list[str], percent: int):
        self.data, bounds, _ = plain(pa.array(texts, pa.string()))
        self.ids = np.array(ids, np.int64)
        cuts = [(i, a + at, min(n, PASSAGE_BYTES)) for i, (a, n) in enumerate(zip(bounds[:-1], np.diff(bounds), strict=True)) if n >= Q
                for at in [*range(0, max(n - PASSAGE_BYTES, 0), PASSAGE_BYTES // 2), max(n - PASSAGE_BYTES, 0)]]
        self.tiny = defaultdict(list)
        for i in np.flatnonzero(np.diff(bounds) < Q):
            self.tiny[self.data[bounds[i]:bounds[i + 1]].tobytes().strip()].append(i)
        self.owner, self.starts, self.sizes = np.array(cuts, np.int64).reshape(-1, 3).T
        self.edits = np.minimum(self.sizes * percent // 100, (self.sizes - Q) // Q)
        self.least = self.sizes + 1 - Q - self.edits * Q
        grams = [qgrams(self.data[a:a + n]) for a, n in zip(self.starts, self.sizes, strict=True)]
        counts = np.array([len(g) for g in grams], np.int64)
        codes = np.concatenate([np.zeros(0, np.uint64), *grams])
        item = np.repeat(np.arange(len(grams)), counts)
        first = np.cumsum(counts) - counts
        place = np.arange(len(codes)) - first[item]
        _, which, often = np.unique(codes, return_inverse=True, return_counts=True)
        commonest = np.lexsort((-often[which], item))
        left_out = np.zeros(len(codes), bool)
        left_out[commonest] = place < self.least[item] // 2
        left_out &= often[which] > COMMON
        self.least -= np.bincount(item[left_out], minlength=len(grams))
        order = np.flatnonzero(~left_out)
        order = order[np.argsort(codes[order], kind="stable")]
        self.codes, self.item, self.place = codes[order], item[order], place[order]
        self.known = np.zeros(1 << 22, bool)
        self.known[self.codes * PREFIX >> np.uint64(42)] = True

    def bands(self, data: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(document, item, first diagonal) of the bands that hold enough shared q-grams."""
        grams = qgrams(data)
        at = np.flatnonzero(self.known[grams * PREFIX >> np.uint64(42)])
        low = np.searchsorted(self.codes, grams[at])
        count = np.searchsorted(self.codes, grams[at], "right") - low
        width = self.edits + 1
        most = int(np.diff(texts).max(initial=0) + self.sizes.max(initial=0)) + 3
        cuts = np.flatnonzero(np.diff(np.cumsum(count) // PAIRS, prepend=-1))
        keys, total, settled = np.zeros(0, np.int64), np.zeros(0, np.int64), [np.zeros(0, np.int64)]
        for a, b in zip(cuts, np.append(cuts, len(at))[1:], strict=True):
            keys, which = np.unique(np.concatenate([keys, self._keys(at[a:b], low[a:b], count[a:b], texts, most)]), return_inverse=True)
            total = np.bincount(which, np.concatenate([total, np.ones(len(which) - len(total), np.int64)]), len(keys)).astype(np.int64)
            doc, item, band = self._split(keys, most)
            passed = texts[doc] + (band + 1) * width[item] <= at[b] if b < len(at) else np.ones(len(keys), bool)
            settled.append(keys[passed & (total >= self.least[item])])
            keys, total = keys[~passed], total[~passed]
        doc, item, band = self._split(np.concatenate(settled), most)
        return doc, item, (band - 1) * width[item] - self.sizes[item]

    def _keys(self, at: np.ndarray, low: np.ndarray, count: np.ndarray, texts: np.ndarray, most: int) -> np.ndarray:
        """The two bands, as one number each, of every q-gram that the text at ``at`` shares with a passage."""
        row = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        at = np.repeat(at, count)
        doc = np.searchsorted(texts, at, "right") - 1
        inside = at + Q <= texts[doc + 1]
        at, doc, item, place = at[inside], doc[inside], self.item[row[inside]], self.place[row[inside]]
        # Diagonals start at minus the passage's length; shift them to count bands from zero.
        band = (at - texts[doc] - place + self.sizes[item]) // (self.edits[item] + 1) + 1
        key = (doc * len(self.sizes) + item) * most + band
        return np.concatenate([key, key - 1])

    def _split(self, keys: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        doc, band = np.divmod(keys, most)
        return *np.divmod(doc, max(len(self.sizes), 1)), band

    def align(self, data: np.ndarray, texts: np.ndarray, doc: np.ndarray, item: np.ndarray,
              diagonal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Fewest edits that turn a stretch of the band into the passage, and where it ends."""
        edits, sizes = np.full(len(doc), 1 << 20, np.int32), self.sizes[item]
        ends = np.zeros(len(doc), np.int64)
        across = np.arange(2 * (int(self.edits[item].max(initial=0)) + 1), dtype=np.int32)
        outside = across >= 2 * (self.edits[item] + 1)[:, None]
        cost = np.where(outside, 1 << 20, 0).astype(np.int32)
        for step in range(int(sizes.max(initial=0))):
            place = texts[doc, None] + diagonal[:, None] + step + across
            valid = (place >= texts[doc, None]) & (place < texts[doc + 1, None])
            letter = self.data[np.minimum(self.starts[item] + step, len(self.data) - 1)]
            differs = ~valid | (data[np.clip(place, 0, len(data) - 1)] != letter[:, None])
            following = cost + differs
            following[:, :-1] = np.minimum(following[:, :-1], cost[:, 1:] + 1)
            following = np.minimum.accumulate(following - across, axis=1) + across
            cost = np.where(outside, 1 << 20, following).astype(np.int32)
            done = np.flatnonzero(sizes == step + 1)
            best = cost[done].argmin(axis=1)
            edits[done], ends[done] = cost[done, best], diagonal[done] + step + 1 + best
        return edits, ends

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                data, texts, old = plain(part.column("text"))
                doc, item, diagonal = self.bands(data, texts)
                best = {(d, i): (0, 0) for d in np.flatnonzero(np.diff(texts) < Q + 2)
                        for i in self.tiny.get(data[texts[d]:texts[d + 1]].tobytes().strip() or None, ())}
                for low in range(0, len(doc), 2048):
                    cut = slice(low, low + 2048)
                    edits, ends = self.align(data, texts, doc[cut], item[cut], diagonal[cut])
                    for d, i, e, end in zip(doc[cut], item[cut], edits, ends, strict=True):
                        if e <= self.edits[i]:
                            start = texts[d] + max(0, end - self.sizes[i])
                            found = (int(e), int(old[start] - old[texts[d]]))
                            best[d, self.owner[i]] = min(best.get((d, self.owner[i]), found), found)
                docs = np.array([d for d, _ in best], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()).take(pa.array(docs)),
                     pa.array(self.ids[[i for _, i in best]] if best else docs),
                     pa.array([s for _, s in best.values()], pa.int64()), pa.array([e for e, _ in best.values()], pa.int32())],
                    ["doc_id", "item_id", "start", "edits"])


def _blocks(items: DataFrame) -> Iterator[tuple[list[int], list[str]]]:
    """Passages in blocks of bounded size."""
    ids, texts, size = [], [], 0
    for item_id, text in items.filter(F.octet_length("text") > 0).select("item_id", "text").distinct().toLocalIterator():
        if ids and size + len(text) > ITEM_BYTES:
            yield ids, texts
            ids, texts, size = [], [], 0
        ids.append(item_id if item_id is not None else -1)
        texts.append(text)
        size += len(text)
    if ids:
        yield ids, texts


def benchmark_leaks(docs: DataFrame, items: DataFrame, percent: int = 10) -> DataFrame:
    """Find passages of ``items`` (``item_id, text``) that documents repeat almost literally.

    A document holds a passage if some stretch of it becomes the passage with edits to at
    most ``percent`` % of its UTF-8 bytes, after A-Z are put in lower case, white space is
    made one space and longer runs of another byte are made four.  Of items over 400 bytes any 400 bytes that start at a multiple of 200, or
    end the item, are enough.  Returns one row per document row and item: ``doc_id``,
    ``item_id`` (NULL: -1), ``start`` (about the byte where the copy begins) and ``edits``.
    Passages under 80 bytes allow fewer edits, as the lemma demands, and those under 16
    none; items under 8 bytes are found only as the whole text of a document, since
    ordinary text is full of them.  Empty texts and items hold nothing.
    """
    texts = docs.select("doc_id", "text")
    found = [texts.mapInArrow(Passages(ids, words, percent).search, FOUND) for ids, words in _blocks(items)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], FOUND)


def drop_leaking(docs: DataFrame, items: DataFrame, percent: int = 10) -> DataFrame:
    """Documents that hold no benchmark passage; rows without doc_id stay."""
    return docs.join(benchmark_leaks(docs, items, percent).select("doc_id").distinct(), "doc_id", "left_anti")

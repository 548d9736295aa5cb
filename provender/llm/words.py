"""Words and rolling hashes of Arrow text columns, computed on the raw UTF-8 bytes.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return.  Text is handled in slices of whole documents of a few megabytes, so
memory stays bounded whatever the batch size; a longer document makes its own slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
BASE = np.uint64(0x9E3779B97F4A7C15)
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@cache
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, np.uint64(base))
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(base: np.uint64, n: int) -> tuple[np.ndarray, np.ndarray]:
    """``base**i`` and its inverse modulo 2**64 for i < n; ``base`` is odd."""
    size = 1 << max(n - 1, 1).bit_length()
    return _powers(int(base), size)[:n], _powers(pow(int(base), -1, 1 << 64), size)[:n]


def rolling(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64 = BASE) -> np.ndarray:
    """Hashes of ``values[start:end]`` that depend on content alone, not on position."""
    up, down = powers(base, len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=total[1:])
    return (total[ends] - total[starts]) * down[starts]


class Words:
    """The words of a slice of documents.

    ``data`` holds the bytes and ``texts`` the n + 1 document bounds in it; ``starts``
    and ``ends`` bound each word, and document d has words ``docs[d]`` to ``docs[d + 1]``.
    ``breaks`` says which bytes lie between words.
    """

    def __init__(self, column: pa.Array, lower: bool = False, breaks: np.ndarray = SPACES):
        column = pc.fill_null(column, "").cast(pa.large_string())
        bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
        raw = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0]: bounds[-1]]
        self.data = LOWER[raw] if lower else raw
        self.texts = bounds - bounds[0]
        inside = np.zeros(len(raw) + 2, bool)
        inside[1:-1] = ~breaks[raw]
        before, after = inside[:-2].copy(), inside[2:].copy()
        full = self.texts[:-1][np.diff(self.texts) > 0]
        before[full] = False
        after[full[1:] - 1] = False
        self.starts = np.flatnonzero(inside[1:-1] & ~before)
        self.ends = np.flatnonzero(inside[1:-1] & ~after) + 1
        self.docs = np.searchsorted(self.starts, self.texts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return mix(rolling(BYTE_VALUES[self.data], self.starts, self.ends))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``width`` words and their n + 1 document bounds.

        A document with fewer words, but at least one, has its whole sequence as one.
        """
        words, count = self.hashes(), np.diff(self.docs)
        sizes = np.where(count >= width, count - width + 1, np.minimum(count, 1))
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        first = np.arange(bounds[-1]) + np.repeat(self.docs[:-1] - bounds[:-1], sizes)
        last = np.minimum(first + width, np.repeat(self.docs[1:], sizes))
        return mix(rolling(words, first, last) + (last - first).astype(np.uint64)), bounds


def slices(batch: pa.RecordBatch | pa.Table, text: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows with about ``size`` bytes of text each."""
    for part in batch.to_batches() if isinstance(batch, pa.Table) else [batch]:
        ends = np.cumsum(pc.fill_null(pc.binary_length(part.column(text)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(part):
            done = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, done + size, "right")))
            yield part.slice(at, stop - at)
            at = stop


def distinct(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and de-duplicate each document's values; returns them with new bounds."""
    parts = [np.unique(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    return (np.concatenate(parts) if parts else values[:0]), np.concatenate([[0], np.cumsum(sizes)])

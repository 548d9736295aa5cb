"""License notices in documents by MinHash over overlapping word windows.

Windows of 1, 2, 4, ... shingles start at every word.  Their minima come from one another:
the minimum over 2n shingles is the smaller of two minima over n.  A template is looked up
by its first and its last window of the largest such size, so a document that holds the
whole template holds windows with the very same minima; altered copies share a band with
high probability.  Every window found is confirmed by the share of the template's shingles
that the text around it contains.  Marks around words, as in comments, don't count.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from provender.llm.license_texts import WORDINGS
from provender.llm.words import Words, mix, slices

#: Common notices; license names follow the SPDX list.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
           "that the following conditions are met",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MIT-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
}
TEMPLATES = {name: (*([NOTICES[name]] if name in NOTICES else []), *WORDINGS.get(name, ())) for name in {**NOTICES, **WORDINGS}}
WIDTH = 3  # words in a shingle
BANDS = 6  # of two minima each: windows that are 70 % alike meet with a probability of 98 %
KEYS = np.random.default_rng(11).integers(1, 2**32, (2 * BANDS, 2), dtype=np.uint32)
FOUND = "doc_id long, license string, word long, contained double"


SOLID = np.array([i > 127 or chr(i).isalnum() for i in range(256)])


def bare_words(column: pa.Array) -> tuple[Words, np.ndarray]:
    """Words without the marks around them, and the place of each among all words of its document."""
    words = Words(column, lower=True)
    solid = SOLID[words.data]
    count, at = np.concatenate([[0], np.cumsum(solid)]), np.flatnonzero(solid)
    first, last = count[words.starts], count[words.ends]
    kept = np.flatnonzero(last > first)
    place = kept - np.repeat(words.docs[:-1], np.diff(words.docs))[kept]
    words.starts, words.ends = at[first[kept]], at[last[kept] - 1] + 1
    words.docs = np.searchsorted(kept, words.docs)
    return words, place


def window_keys(shingles: np.ndarray, sizes: list[int]) -> Iterator[tuple[int, np.ndarray]]:
    """Band hashes of the windows of each size, starting at every shingle."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = [short * (a | np.uint32(1)) + b for a, b in KEYS]
    for size in sizes:
        if len(least[0]) < 1:
            return
        yield size, np.stack([mix(least[i].astype(np.uint64) << np.uint64(32) | least[i + 1]) for i in range(0, 2 * BANDS, 2)])
        least = [np.minimum(x[:-size], x[size:]) for x in least]


class Templates:
    """Templates with their shingles and the band hashes of their first and last windows."""

    def __init__(self, texts: Mapping[str, str | Sequence[str]], share: float):
        pairs = [(name, text) for name, own in texts.items() for text in ([own] if isinstance(own, str) else own)]
        self.names, self.share = [name for name, _ in pairs], share
        values, bounds = bare_words(pa.array([text for _, text in pairs], pa.string()))[0].shingles(WIDTH)
        self.sets = [values[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        self.sizes = [1 << k for k in range(max(map(len, self.sets)).bit_length())]
        self.keys = {size: [] for size in self.sizes}
        for number, own in enumerate(self.sets):
            for size, keys in window_keys(own, self.sizes):
                if size <= len(own) < 2 * size:
                    self.keys[size] += [(int(keys[band, at]), band, number, at) for at in {0, len(own) - size} for band in range(BANDS)]

    def matches(self, shingles: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, str], tuple[float, int]]:
        """For each (document, license) confirmed: the share contained and where the match begins."""
        places = set()
        for size, keys in window_keys(shingles, self.sizes):
            for band in range(BANDS):
                wanted = {}
                for key, own, number, offset in self.keys[size]:
                    if own == band:
                        wanted.setdefault(key, []).append((number, offset))
                if wanted:
                    flags = np.zeros(1 << 16, bool)
                    flags[np.array([*wanted], np.uint64) >> np.uint64(48)] = True
                    for at in np.flatnonzero(flags[keys[band] >> np.uint64(48)]):
                        for number, offset in wanted.get(int(keys[band, at]), ()):
                            doc = int(np.searchsorted(bounds, at, "right")) - 1
                            places.add((doc, number, int(at) - offset))
        found = {}
        for doc, number, at in sorted(places):
            own, first = self.sets[number], int(bounds[doc])
            slack = len(own) // 4
            near = shingles[max(first, at - slack): min(int(bounds[doc + 1]), at + len(own) + slack)]
            contained = float(np.isin(own, near).mean())
            if contained >= self.share:
                found.setdefault(doc, []).append((contained, max(0, at - first), at - first + len(own), self.names[number]))
        best = {}
        for doc, own in found.items():
            for contained, start, end, name in own:
                # Licenses of a family share most of their wording: the closest one counts.
                closer = any(c > contained and a < end and start < b and n != name for c, a, b, n in own)
                if not closer and contained > best.get((doc, name), (0.0, 0))[0]:
                    best[doc, name] = contained, start
        return best

    def search(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words, place = bare_words(part.column("text"))
                best = self.matches(*words.shingles(WIDTH))
                docs = pa.array([d for d, _ in best], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").cast(pa.int64()).take(docs), pa.array([name for _, name in best], pa.string()),
                     pa.array([place[words.docs[d] + at] for (d, _), (_, at) in best.items()], pa.int64()),
                     pa.array([c for c, _ in best.values()], pa.float64())], ["doc_id", "license", "word", "contained"])


def license_notices(docs: DataFrame, templates: Mapping[str, str | Sequence[str]] = TEMPLATES, share: float = 0.8) -> DataFrame:
    """Licenses that documents name or quote, by one or more templates for each.

    A document matches if some stretch of it holds at least ``share`` of a template's
    three-word shingles, A-Z in lower case and without marks around words.  Where templates of
    several licenses match the same stretch, those that it holds the most of count.  Returns one row per document row and license
    found: ``doc_id``, ``license``, ``word`` (where the best match begins) and ``contained``.
    Texts that are NULL or empty match nothing.  Templates go to every task, so they should
    stay within a few megabytes.
    """
    return docs.select("doc_id", "text").mapInArrow(Templates(templates, share).search, FOUND)

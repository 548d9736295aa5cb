"""Vector search, benchmark leaks and license notices on made-up rows."""

import random
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from provender.llm import nearest_vectors as nearest_vectors_module
from provender.llm.benchmark_leaks import Passages, benchmark_leaks, drop_leaking
from provender.llm.license_notices import NOTICES, license_notices
from provender.llm.nearest_vectors import nearest_vectors


def test_nearest_vectors_equal_brute_force(monkeypatch, spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((900, 6)).round(2).tolist()
    vectors[10:200] = [vectors[10]] * 190  # ties
    rows = [(i, v, 0) for i, v in enumerate(vectors)] + [(1000, None, 0), (1100, [1.0, None] + [0.0] * 4, 0),
                                                       (1200, [float("nan")] * 6, 0), (None, vectors[0], 0)]
    whole = np.floor(np.array(vectors) * 1024).astype(int)
    expected = []
    for q in range(0, 900, 100):
        score = whole @ whole[q]
        best = sorted((-score[i], i) for i in range(900) if i != q)[:10]
        expected += [(q, k, i, -s) for k, (s, i) in enumerate(best, 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    for block in (nearest_vectors_module.QUERY_BLOCK, 4):  # one block of queries, then several
        monkeypatch.setattr(nearest_vectors_module, "QUERY_BLOCK", block)
        got = nearest_vectors(vectors, F.expr("vec_id % 100 = 0"))
        assert sorted(map(tuple, got.collect())) == sorted(expected)
    assert nearest_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>"), F.lit(True)).count() == 0


def test_edited_passages_are_found_and_clean_text_is_not(spark):
    rng = random.Random(1)
    text = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 9))) for _ in range(n))
    items = [(i, text(30)) for i in range(40)]
    docs = []
    for i, passage in items:
        letters = list(passage)
        for _ in range(len(letters) * 7 // 100):
            at = rng.randrange(len(letters))
            letters[at:at + 1] = rng.choice(["", "q", letters[at] + "z"])
        docs += [(i, text(50) + " " + "".join(letters).upper() + " " + text(9), i), (100 + i, text(90), i)]
    docs = spark.createDataFrame([*docs, (900, None, 0), (901, "", 0), (None, "short", 0)], "doc_id long, text string, item_id long")
    items = spark.createDataFrame([*items, (50, None), (51, "tiny")], "item_id long, text string")
    assert sorted((r.doc_id, r.item_id) for r in benchmark_leaks(docs, items).collect()) == [(i, i) for i in range(40)]
    assert drop_leaking(docs, items).count() == 43
    assert benchmark_leaks(docs, items.limit(0)).count() == 0


def test_license_notices_inside_text(spark):
    docs = [(i, f"some words before {notice.upper()} and after") for i, notice in enumerate(NOTICES.values())]
    docs = spark.createDataFrame([*docs, (90, "Licensed plumber under contract"), (91, None), (92, "")], "doc_id long, text string")
    got = {(r.doc_id, r.license) for r in license_notices(docs).collect()}
    assert got == set(enumerate(NOTICES))


def test_usual_license_wordings_are_found(spark):
    texts = {
        "GPL-3.0": "# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General "
                   "Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n"
                   "# (at your option) any later version.",
        "GPL-2.0": "modify it under the terms of the GNU General Public License as published by the Free Software Foundation; "
                   "either version 2 of the License, or (at your option) any later version.",
        "LGPL-2.1": "modify it under the terms of the GNU Lesser General Public License as published by the Free Software "
                    "Foundation; either version 2.1 of the License, or (at your option) any later version.",
        "AGPL-3.0": "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
                    "either version 3 of the License, or (at your option) any later version.",
        "MIT": "Copyright the authors. Licensed under the MIT License. See LICENSE.",
        "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
               "provided that the above copyright notice and this permission notice appear in all copies.",
        "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "CC-BY-SA-4.0": "The text is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Apache-2.0": " * Licensed under the Apache License, Version 2.0 (the \"License\");\n * you may not use this file except in "
                      "compliance with the License.",
    }
    docs = spark.createDataFrame([*enumerate(texts.values()), (90, "She was under the impression that the license had expired.")],
                                 "doc_id long, text string")
    got = {(r.doc_id, r.license): r.word for r in license_notices(docs).collect()}
    assert set(got) == set(enumerate(texts))
    assert got[4, "MIT"] in (3, 4)


def fewest_edits(passage, text):
    """Edit distance of ``passage`` to the nearest stretch of ``text``."""
    costs = [0] * (len(text) + 1)
    for letter in passage:
        row = [costs[0] + 1]
        for at, other in enumerate(text):
            row.append(min(costs[at] + (letter != other), costs[at + 1] + 1, row[at] + 1))
        costs = row
    return min(costs)


def test_leaks_equal_brute_force_on_indented_code():
    """Made-up code whose lines share most of their sequences."""
    rng = random.Random(8)
    line = lambda: " " * 8 * rng.randrange(1, 4) + f"return value_{rng.randrange(30)} == other[{rng.randrange(90)}];"
    items = ["\n".join(line() for _ in range(4)) for _ in range(120)]
    texts = []
    for k in range(30):
        letters = list(items[k])
        for _ in range(k % 20):
            letters[rng.randrange(len(letters))] = rng.choice("xyz")
        texts.append("\n".join([line(), "".join(letters), line()]))
    squeeze = lambda text: re.sub(r"\s+", " ", text.lower())
    expected = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(items)
                if fewest_edits(squeeze(item), squeeze(text)) <= len(squeeze(item)) // 10}
    search = Passages([*range(len(items))], items, 10).search
    batch = pa.RecordBatch.from_pydict({"doc_id": [*range(len(texts))], "text": texts})
    found = pa.Table.from_batches(search(iter([batch])))
    assert set(zip(found["doc_id"].to_pylist(), found["item_id"].to_pylist(), strict=True)) == expected
    assert 15 <= len(expected) < 200


def test_parts_of_long_items_and_short_items_are_found(spark):
    rng = random.Random(3)
    text = lambda n: " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(n))
    long = text(400)
    items = spark.createDataFrame([(1, long), (2, "twelve bytes"), (3, "Yes"), (None, "ünicode?")], "item_id long, text string")
    docs = spark.createDataFrame([(1, text(9) + "   \n" + long[900:1600]), (2, "about Twelve  bytes here"), (3, "yes"), (4, "yes, that"),
                                  (5, "ÜNICODE?"), (6, "ünicode?"), (7, text(200)), (8, "")], "doc_id long, text string")
    got = {(r.doc_id, r.item_id): r.start for r in benchmark_leaks(docs, items).collect()}
    assert set(got) == {(1, 1), (2, 2), (3, 3), (6, -1)}
    assert got[2, 2] == 6

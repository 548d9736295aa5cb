"""Grouping of misspelt words with the form they stand for, by pivotal grams.

One edit spoils at most one of two letter pairs that don't overlap.  Every word therefore
names its two cheapest such pairs (its pivots, chosen by dynamic programming) among its three
rarest ones (its prefix).  Of two words that are one edit apart, the one whose prefix ends
with the more common pair has a pivot of the other in its prefix, at the same place or one
beside it.  The edit lies to one side of that pivot, so the pivot and all that lies on its
other side are the same in both words: joining pivots to prefixes by these letters finds all
of them.  Each candidate is then checked: by length, by its letters, of which an edit changes
two at most, and by edit distance.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from provender.llm.words import LOWER
from provender.session import materialize

HELD = 1 << 17  # different words that a task counts before it passes them on
SHORT = 6  # a side of a word with up to so many characters, its end mark included, is common to many words
BUCKET = 512  # words with a pair and the letters to one side of it in common that are compared in one go


def count_words(docs: DataFrame, length: int) -> DataFrame:
    """Words of at least ``length`` letters in all texts and how often they occur: ``word, n``."""
    lower, runs = LOWER.tobytes(), re.compile(f"[a-zÀ-ÿ]{{{length},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()

        def flush() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])
            total.clear()
            return out

        for batch in batches:
            for text in batch.column("text"):
                total.update(runs.findall((text.as_py() or "").encode().translate(lower).decode()))
                if len(total) > HELD:
                    yield flush()
        yield flush()

    return docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def choose_pivots(pairs: list[tuple[int, int]], wanted: int = 2) -> set[int]:
    """Places of the ``wanted`` cheapest pairs that don't overlap; ``pairs`` are (place, cost) by place."""
    best = [[(0, ())] * (len(pairs) + 1)]
    for _ in range(wanted):
        row, apart = [None], 0
        for i, (place, cost) in enumerate(pairs):
            while pairs[apart][0] <= place - 2:
                apart += 1
            before = best[-1][apart]
            taken = before and (before[0] + cost, (*before[1], place))
            row.append(min(filter(None, (row[-1], taken)), default=None))
        best.append(row)
    return set(best[-1][-1][1])


def name_pairs(words: DataFrame) -> DataFrame:
    """Prefix pairs of every word: ``word, n, size, letters`` (a bit each)``, place, pivot``."""
    pairs = words.select(F.expr("explode(array_distinct(transform(sequence(1, length(word) - 1), i -> substr(word, i, 2))))").alias("pair"))
    # The alphabet has 90 letters, so there are at most 8,100 pairs.
    costs = {row.pair: row.words for row in pairs.groupBy("pair").agg(F.count("*").alias("words")).collect()}

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, letters = ([], [], []), []
            for row, word in enumerate(batch.column("word").to_pylist()):
                rare = sorted((costs[word[i:i + 2]], word[i:i + 2], i) for i in range(len(word) - 1))
                prefix = sorted((i, cost) for cost, pair, i in rare if (cost, pair) <= rare[2][:2])
                pivots = choose_pivots(prefix)
                letters.append(sum({1 << ord(x) % 63 for x in word}))
                for place, _ in prefix:
                    for values, value in zip(out, (row, place, place in pivots), strict=True):
                        values.append(value)
            rows, place, pivot = pa.array(out[0], pa.int64()), pa.array(out[1], pa.int32()), pa.array(out[2], pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch.column("word").take(rows), batch.column("n").take(rows), pc.utf8_length(batch.column("word")).take(rows),
                 pa.array(letters, pa.int64()).take(rows), place, pivot], ["word", "n", "size", "letters", "place", "pivot"])

    return words.mapInArrow(name, "word string, n long, size int, letters long, place int, pivot boolean")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word, n``) one edit apart, both ways round: ``word, n, near, near_n``."""
    sides = name_pairs(words).selectExpr(
        "word", "n", "size", "letters", "pivot", "stack(2, '<' || left(word, place + 2), substr(word, place + 3), "
        "substr(word, place + 1) || '>', left(word, place)) as (side, rest)")
    # Many words share a short side.  One edit in the rest leaves its first or its last two letters
    # as they are, unless the rest has three letters at most in both words.
    named = materialize(sides.selectExpr(
        "word", "n", "size", "letters", "pivot", f"explode(if(length(side) > {SHORT}, array(side), concat("
        "array(side || ' ' || left(rest, 2), side || '  ' || right(rest, 2)), if(length(rest) <= 3, array(side), array())))) as same"), "letter_pairs")
    crowded = materialize(named.groupBy("same").agg(F.count("*").alias("m")).filter(f"m > {BUCKET}")
                          .selectExpr("same", f"int(ceil(m / {BUCKET})) as parts"), "crowded_pairs")
    split = named.join(crowded, "same", "left").withColumn("parts", F.expr("coalesce(parts, 1)"))
    asking = split.filter("pivot").selectExpr("same", "word", "n", "size", "letters", "explode(sequence(0, parts - 1)) as part")
    asked = split.selectExpr("same", "word as near", "n as near_n", "size as near_size", "letters as near_letters",
                             "int(pmod(xxhash64(word), parts)) as part")
    # Few bytes, much work: the number of tasks follows the words, not the size of the table.
    tasks = named.count() // (128 * BUCKET) + 1
    found = asking.repartition(tasks, "same", "part").join(asked.repartition(tasks, "same", "part").hint("shuffle_hash"), ["same", "part"]) \
        .filter("abs(size - near_size) <= 1 and bit_count(letters ^ near_letters) <= 2 and levenshtein(word, near, 1) = 1") \
        .selectExpr("least(word, near) as word", "if(word < near, n, near_n) as n", "greatest(word, near) as near", "if(word < near, near_n, n) as near_n")
    return found.distinct().selectExpr("stack(2, word, n, near, near_n, near, near_n, word, n) as (word, n, near, near_n)")


def spelling_variants(docs: DataFrame, length: int = 6, times: int = 5, ratio: int = 5) -> DataFrame:
    """Find the usual form of every rarer spelling in the ``text`` of ``docs``.

    Words are runs of Latin letters up to U+00FF, A-Z in lower case, with at least ``length``
    letters (4 or more) and ``times`` occurrences.  A word's ``form`` is the most frequent
    word one edit away (one letter more, fewer or other; ties: the first in code-point order),
    if that occurs at least ``ratio`` (2 or more) times as often, else NULL.  Returns one row
    per word: ``word, form, root`` (the end of the chain of forms), ``n`` (occurrences),
    ``n_near`` (words one edit away) and ``form_n``.  NULL and empty texts have no words;
    repeated rows count each time; other columns are ignored.
    """
    if length < 4 or ratio < 2:
        raise ValueError("length must be at least 4 and ratio at least 2")
    words = materialize(count_words(docs, length).filter(F.col("n") >= times), "words")
    forms = near_words(words).groupBy("word", "n").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near"))).alias("top")) \
        .selectExpr("word", "n_near", f"if(-top.less >= {ratio} * n, struct(top.near as form, -top.less as form_n), null) as best")
    forms = materialize(forms.selectExpr("word", "n_near", "best.form", "best.form_n"), "forms")
    # Forms grow by the ratio, which bounds a chain's length; each round doubles the steps taken.
    most = words.agg(F.max("n")).first()[0] or 1
    roots = forms.filter("form is not null").selectExpr("word", "form as root")
    for _ in range(int(log(max(most / times, 1), ratio) + 1e-9).bit_length()):
        roots = materialize(roots.join(roots.selectExpr("word as root", "root as next"), "root", "left")
                            .selectExpr("word", "coalesce(next, root) as root"), "roots")
    return words.join(forms, "word", "left").join(roots, "word", "left").selectExpr(
        "word", "form", "coalesce(root, word) as root", "n", "coalesce(n_near, 0L) as n_near", "form_n")

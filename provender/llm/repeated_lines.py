"""Removal of runs of lines that occurred before.

All lines of all documents form one sequence of line ids, and the places in it are ranked
by the lines that follow.  Ranks start with one line and double: a place's rank by its first
2n lines follows from the ranks by n lines of the place itself and of the one n lines on.
Places with equal ranks form the interval of a common prefix; its earliest place stays, and
the lines of the others are deleted.

A run counts if it has enough lines or enough text, or if it is a whole document.  Longer
repeats are unions of such runs at neighbouring places, so the ranks need to reach no
further than the number of lines that is always enough.  Places that share their lines with
no other drop out of each round, and ranks are numbered for distinct pairs, so a line that
fills a third of the corpus is one row when ranks are given.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from provender.session import materialize

LAST = "9223372036854775807L"  # place in the order of rows without doc_id
ROW = ["place", "text_key"]


def _lines(docs: DataFrame, run: int, chars: int) -> DataFrame:
    """One row per line: ``place, text_key, line, id`` and ``enough``, how many lines from here make a run.

    A document that isn't blank and has fewer than ``run`` lines adds a row for its whole
    text, with minus its number of lines as ``line``.
    """
    size = " + ".join
    enough = " ".join(f"when {size(f'get(sizes, i + {k})' for k in range(width))} >= {chars} then {width}"
                      for width in range(1, run + 1))
    return docs.selectExpr(*ROW, "text", "split(text, '\\n') as lines") \
        .withColumn("sizes", F.expr("transform(lines, x -> char_length(trim(x)))")) \
        .selectExpr(*ROW, f"""inline(concat(
            transform(lines, (x, i) -> struct(i as line, xxhash64(x) as id, case {enough} else {run} end as enough)),
            if(size(lines) < {run} and trim(text) <> '',
               array(struct(-size(lines) as line, xxhash64(text, 'whole') as id, 1 as enough)), array())))""")


def _ranked(places: DataFrame, by: list[str], lines: int) -> DataFrame:
    """Places whose next ``lines`` lines occur again, with their ``rank`` in the order of ``by``.

    ``later`` says whether the lines also occur in an earlier document or further up.
    """
    shared = places.groupBy(*by).agg(F.count("*").alias("places"), F.min("place").alias("first")).filter("places > 1")
    ranks = materialize(shared.orderBy(*by).select(*by, "first", F.monotonically_increasing_id().alias("rank")), "line_ranks")
    above = F.rank().over(Window.partitionBy(*ROW, "rank").orderBy("line"))
    return materialize(places.join(ranks, by).select(
        *ROW, "line", "enough", "rank", ((F.col("place") > F.col("first")) | (above > 1)).alias("later")), f"ranked_{lines}")


def _later_runs(lines: DataFrame, run: int) -> DataFrame:
    """``place, text_key, line, width`` of the runs of up to ``run`` lines that occur earlier."""
    ranked, known, found = _ranked(lines, ["id"], 1), 1, []
    found.append(ranked.withColumn("width", F.lit(1)))
    while known < run:
        longest = min(2 * known, run)
        for width in range(known + 1, longest + 1):
            ahead = Window.partitionBy(*ROW).orderBy("line").rangeBetween(width - known, width - known)
            pairs = ranked.filter("line >= 0").select(
                *ROW, "line", "enough", F.col("rank").alias("head"), F.first("rank").over(ahead).alias("tail"))
            longer = _ranked(pairs.filter("tail is not null"), ["head", "tail"], width)
            found.append(longer.withColumn("width", F.lit(width)))
        ranked, known = longer, longest
    return reduce(DataFrame.union, found).filter("later and width >= enough").selectExpr(
        *ROW, "greatest(line, 0) as line", "if(line < 0, -line, width) as width")


def remove_repeated_lines(docs: DataFrame, run: int = 3, chars: int = 40) -> DataFrame:
    """Delete every line inside a run of lines that also occurs earlier.

    A run counts if it has at least ``run`` lines, or at least ``chars`` characters without the
    spaces around lines; so does a copy of a whole document that isn't blank, however short.
    Earlier means a smaller doc_id, or the same document further up.  Returns one row per
    input row: ``doc_id``, ``n_lines``, ``n_removed`` and ``text`` without the deleted lines.
    Lines are split at line feeds.  A NULL text stays NULL with 0 lines.  Rows without doc_id
    come last in order.  Rows that share a doc_id, or have none, take no lines from each
    other.  Other columns are ignored.
    """
    lines = materialize(_lines(docs.selectExpr(f"coalesce(doc_id, {LAST}) as place", "xxhash64(text) as text_key", "text"),
                               run, chars), "lines")
    cuts = _later_runs(lines, run).groupBy(*ROW).agg(F.collect_set(F.struct("line", "width")).alias("runs")).selectExpr(
        "place", "text_key", "sort_array(array_distinct(flatten(transform(runs, x -> sequence(x.line, x.line + x.width - 1))))) as cut")
    # What stays lies between one deleted line and the next.
    return docs.selectExpr("doc_id", f"coalesce(doc_id, {LAST}) as place", "text", "xxhash64(text) as text_key").join(
        cuts, ["place", "text_key"], "left").selectExpr(
        "doc_id", "text", "cut", "coalesce(split(text, '\\n'), array()) as lines") \
        .selectExpr("doc_id", "text", "cut", "lines", "concat(array(-1), cut, array(size(lines))) as edges") \
        .selectExpr("doc_id", "text", "size(lines) as n_lines", """if(cut is null, lines, flatten(transform(
            sequence(0, size(edges) - 2),
            i -> slice(lines, edges[i] + 2, edges[i + 1] - edges[i] - 1)))) as kept""") \
        .selectExpr("doc_id", "n_lines", "n_lines - size(kept) as n_removed",
                    "if(size(kept) = n_lines, text, array_join(kept, '\\n')) as text")

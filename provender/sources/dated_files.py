"""Spreadsheet exports: one CSV file per period, with the period in the file's name only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WIDTH = 64  # columns a sheet may have


def _plain(name: str) -> str:
    """SQL for a header in lower case with one underscore for each run of other signs."""
    return f"trim('_' from regexp_replace(lower({name}), '[^a-z0-9]+', '_'))"


def _period(path: Column) -> Column:
    """The first eight digits of the file's name that are a date; of its folder's name if a job wrote the export in parts."""
    name = F.regexp_extract(F.regexp_replace(path, "/part-[^/]*$", ""), "([^/]*)$", 1)
    digits = F.regexp_extract_all(name, F.lit(r"(?<![0-9])([0-9]{8})(?![0-9])"))
    dates = F.transform(digits, lambda x: F.try_to_timestamp(x, F.lit("yyyyMMdd")).cast("date"))
    return F.get(F.filter(dates, lambda x: x.isNotNull()), F.lit(0))


def ingest_dated_files(spark: SparkSession, paths: str | Sequence[str], columns: Mapping[str, tuple[str, Sequence[str]]],
                       period: str = "period") -> DataFrame:
    """All rows of the exports below ``paths`` in one table, each with the ``period`` of its file.

    ``columns`` gives each output column its type and the headers it has had over time, written
    in lower case with underscores (``Gross Pay ($)`` is ``gross_pay``); the first of them that
    holds a value counts.  Every file is read by its own header, so columns may change place, be
    added or be missing (NULL).  Numbers lose ``$``, ``,`` and spaces, and are negative in brackets;
    what doesn't fit its type is NULL, as is the period of a file without a date in its name.
    Blank lines and repeated header lines are left out.  A sheet of more than 64 columns is an error.
    """
    cells = spark.read.schema(", ".join(f"c{i} string" for i in range(WIDTH + 1))) \
        .option("recursiveFileLookup", True).option("multiLine", True).option("escape", '"') \
        .option("ignoreLeadingWhiteSpace", True).option("ignoreTrailingWhiteSpace", True) \
        .csv(paths).select(F.col("_metadata.file_path").alias("file"), F.array(*(f"c{i}" for i in range(WIDTH))).alias("cells"),
                           F.col(f"c{WIDTH}").alias("beyond"))
    cells = cells.withColumn("cells", F.when(F.col("beyond").isNull(), F.col("cells")).otherwise(
        F.raise_error(F.concat(F.lit(f"More than {WIDTH} columns in "), "file")))).drop("beyond")
    # A file is read by one task from its first line on, so the header has the smallest number.
    headers = cells.withColumn("line", F.monotonically_increasing_id()).groupBy("file").agg(F.min_by("cells", "line").alias("header")) \
        .withColumn("names", F.expr(f"transform(header, x -> {_plain('x')})"))
    rows = cells.join(headers, "file").filter("not (cells <=> header) and exists(cells, x -> x is not null)")

    def value(kind: str, names: Sequence[str]) -> str:
        found = "coalesce(" + ", ".join(f"get(cells, int(array_position(names, '{n}')) - 1)" for n in names) + ")"
        if kind in ("string", "date", "timestamp", "boolean"):
            return f"try_cast({found} as {kind})"
        return f"try_cast(regexp_replace(regexp_replace({found}, '[$,\\\\s]', ''), '^\\\\((.*)\\\\)$', '-$1') as {kind})"

    return rows.select(_period(F.col("file")).alias(period), *(F.expr(value(*how)).alias(out) for out, how in columns.items()))

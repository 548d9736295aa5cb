"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind (Spark's trim removes spaces only).
_EDGE_WS = r"^\s+|\s+$"
# The same pattern as a Spark SQL string literal (backslashes escaped).
_EDGE_WS_SQL = r"'^\\s+|\\s+$'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# SQL-text forms: a whole projection written as ``selectExpr`` text is built in one
# call to the JVM instead of one call per function, which keeps plan construction
# cheap for wide staging projections.

def strip_ws_sql(name: str) -> str:
    return f"regexp_replace(`{name}`, {_EDGE_WS_SQL}, '')"


def clean_code_sql(name: str) -> str:
    return f"nullif(upper({strip_ws_sql(name)}), '')"


def clean_lower_sql(name: str) -> str:
    return f"nullif(lower({strip_ws_sql(name)}), '')"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    if isinstance(c, str):
        return F.expr(strip_ws_sql(c))
    return F.regexp_replace(c, _EDGE_WS, "")


def clean_code(c: Column | str) -> Column:
    """Trim all white space and upper-case; an empty result becomes NULL."""
    if isinstance(c, str):
        return F.expr(clean_code_sql(c))
    return F.nullif(F.upper(strip_ws(c)), F.lit(""))


def clean_lower(c: Column | str) -> Column:
    """Trim all white space and lower-case; an empty result becomes NULL."""
    if isinstance(c, str):
        return F.expr(clean_lower_sql(c))
    return F.nullif(F.lower(strip_ws(c)), F.lit(""))


def scrub_free_text(c: Column | str, null_tokens: tuple[str, ...] = ("NA",)) -> Column:
    """Free-text reason codes: non-alphanumerics become spaces, one pass folds double
    spaces, then trim and upper-case; empty text and the ``null_tokens`` become NULL."""
    spaced = F.regexp_replace(_col(c), r"[^A-Za-z0-9]", " ")
    folded = F.regexp_replace(spaced, "  ", " ")
    cleaned = F.upper(strip_ws(folded))
    return F.when((cleaned == "") | cleaned.isin(*null_tokens), F.lit(None).cast("string")).otherwise(cleaned)


def normalize_postal_code(c: Column | str) -> Column:
    """Five-character postal code: cut a ``+4`` suffix at the first '-', then pad
    with leading zeros or cut to five characters.  NULL stays NULL."""
    base = F.substring_index(strip_ws(c), "-", 1)
    return F.lpad(base, 5, "0")

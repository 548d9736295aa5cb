"""URL parts as Column expressions; malformed URLs give NULL instead of failing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def url_host(c: Column | str) -> Column:
    return F.try_parse_url(_col(c), F.lit("HOST"))


def url_path(c: Column | str) -> Column:
    return F.try_parse_url(_col(c), F.lit("PATH"))


def url_param(c: Column | str, name: str) -> Column:
    """Value of one query parameter; NULL when absent or the URL does not parse."""
    return F.try_parse_url(_col(c), F.lit("QUERY"), F.lit(name))

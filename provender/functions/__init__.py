"""Column expressions shared by the staging jobs and analyses.

Every helper takes and returns a ``Column`` built from Spark's built-in functions,
so it stays inside whole-stage code generation; none runs Python per row.
"""

from provender.functions.dates import (
    local_date,
    month_start,
    months_between_boundaries,
    quarter_start,
    utc_date,
    week_start_sunday,
)
from provender.functions.text import (
    clean_code,
    clean_lower,
    normalize_postal_code,
    scrub_free_text,
    strip_ws,
)
from provender.functions.units import MONEY, cents_to_money, normalize_percent, to_money
from provender.functions.urls import url_host, url_param, url_path

__all__ = [
    "MONEY",
    "cents_to_money",
    "clean_code",
    "clean_lower",
    "local_date",
    "month_start",
    "months_between_boundaries",
    "normalize_percent",
    "normalize_postal_code",
    "quarter_start",
    "scrub_free_text",
    "strip_ws",
    "to_money",
    "url_host",
    "url_param",
    "url_path",
    "utc_date",
    "week_start_sunday",
]

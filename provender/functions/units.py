"""Money and ratio expressions.  Money is ``decimal(18,2)`` end to end, so sums are exact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents_to_money_sql(name: str) -> str:
    return f"cast(cast(`{name}` as decimal(20,0)) / 100 as decimal(18,2))"


def cents_to_money(c: Column | str) -> Column:
    """Integer cents to ``decimal(18,2)`` currency units; exact, NULL stays NULL."""
    if isinstance(c, str):
        return F.expr(cents_to_money_sql(c))
    return (c.cast("decimal(20,0)") / F.lit(100)).cast(MONEY)


def to_money(c: Column | str) -> Column:
    """Round half up to cents and type as money."""
    return F.round(_col(c), 2).cast(MONEY)


def normalize_percent_sql(name: str) -> str:
    return f"case when `{name}` > 1 then `{name}` / 100.0 else `{name}` end"


def normalize_percent(c: Column | str) -> Column:
    """Percent given either as a fraction (0.05) or as a percent (15.0): values above
    1 are divided by 100, others kept, NULL stays NULL."""
    x = _col(c)
    return F.when(x > 1, x / 100.0).otherwise(x)

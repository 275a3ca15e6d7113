"""Money and unit conversions done in exact decimal arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents(amount: Column | str) -> Column:
    """A money amount rounded half away from zero to whole cents, as a decimal."""
    return F.round(_as_col(amount), 2).cast(MONEY_TYPE)


def money_total(amount: Column | str) -> Column:
    """Exact sum of cents-rounded amounts; NULL when every amount is NULL."""
    return F.sum(to_cents(amount)).cast(MONEY_TYPE)


def tenths_celsius_to_fahrenheit(tenths: Column | str) -> Column:
    """Tenths of a degree Celsius to Fahrenheit, ``t * 0.1 * 9 / 5 + 32``, to 2 places.

    The product is formed in decimals so the half-up rounding never sees
    binary noise.
    """
    t = _as_col(tenths).cast("decimal(20,4)")
    return F.round(t * F.lit(0.18).cast("decimal(4,2)") + F.lit(32), 2).cast("double")

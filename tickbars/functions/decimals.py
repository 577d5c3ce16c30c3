"""Exact decimal arithmetic for prices.

Prices are NUMERIC values with nine decimal places. Spark's decimal division
keeps a limited number of digits and rounds more than once, so ratios are
computed here with integer arithmetic instead: for a ratio n / d rounded half
away from zero to nine places,

    round(n / d, 9) * 1e9 = sign(n) * sign(d) * floor((2 |n| * 1e9 + |d|) / (2 |d|))

The floor is taken by subtracting the remainder first, so the division is exact
and its result is not limited to a 64-bit integer. Operands are narrowed to
decimal(26,9) so that every intermediate value is exact; ANSI mode raises for a
larger operand.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(38,9)"
OPERAND_TYPE = "decimal(26,9)"
ONE_BILLIONTH = Decimal("0.000000001")


def price_from_double(col: Column | str, name: str | None = None) -> Column:
    """A double price as NUMERIC(38,9), rounded half away from zero.

    NULL stays NULL. NaN and infinities cannot be represented, so they fail the
    query instead of turning into NULL silently.
    """
    c = F.col(col) if isinstance(col, str) else col
    label = name or (col if isinstance(col, str) else "price")
    bad = F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    failure = F.raise_error(F.concat(F.lit(f"non-finite price in {label}: "), c.cast("string")))
    return F.when(bad, failure.cast(PRICE_TYPE)).otherwise(c.cast(PRICE_TYPE))


def round_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, exact, rounded half away from zero to nine places.

    NULL when either side is NULL or the denominator is zero.
    """
    n = numerator.cast(OPERAND_TYPE)
    d = denominator.cast(OPERAND_TYPE)
    twice_scaled_n = F.abs(n) * F.lit(Decimal(2_000_000_000)) + F.abs(d)
    twice_d = F.nullif(F.abs(d) * F.lit(Decimal(2)), F.lit(Decimal(0)))
    magnitude = ((twice_scaled_n - twice_scaled_n % twice_d) / twice_d).cast("decimal(38,0)")
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -magnitude).otherwise(magnitude)
    value = (signed.cast("decimal(28,0)") * F.lit(ONE_BILLIONTH)).cast(PRICE_TYPE)
    return F.when(d == 0, F.lit(None).cast(PRICE_TYPE)).otherwise(value)

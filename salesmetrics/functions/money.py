"""Exact money arithmetic as column expressions.

Prices arrive as doubles. They are rounded to 6 decimals into ``DECIMAL(18,6)`` so that
sums are exact and independent of row order and partitioning; values are turned back
into doubles only for output. Rounding to cents is half away from zero and happens once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_TYPE = "decimal(18,6)"
# A price of this size or more is treated as garbage, as are NaN and infinities.
PRICE_LIMIT = 1e12


def price_to_decimal(price: Column) -> Column:
    """Unit price rounded to 6 decimals; null when null, NaN, infinite or >= 10^12 in size."""
    usable = price.isNotNull() & ~F.isnan(price) & (F.abs(price) < F.lit(PRICE_LIMIT))
    return F.when(usable, price.try_cast(PRICE_TYPE))


def line_revenue(price_dec: Column, quantity: Column) -> Column:
    """Exact line revenue, price times quantity; null if either is null."""
    return price_dec * quantity


def round_cents(amount: Column) -> Column:
    """Round an exact decimal amount to cents, half away from zero, as a double."""
    return F.round(amount, 2).cast("double")


def ratio_cents(total: Column, count: Column) -> Column:
    """``total / count`` rounded once, half away from zero, to cents, as a double.

    Computed in integers so no intermediate rounding happens: for a sum ``r`` and count
    ``n`` the cents are ``sign(r) * floor((200|r| + n) / 2n)``. Null when ``n`` is 0 or
    ``r`` is null.
    """
    r = total.cast("decimal(38,6)")
    n = count.cast("bigint")
    numerator = F.abs(r) * F.lit(200) + n
    divisor = F.nullif((n * F.lit(2)).cast("decimal(20,0)"), F.lit(0))
    cents = (numerator - numerator % divisor) / divisor
    return F.when((n != 0) & r.isNotNull(), (F.signum(r) * cents.cast("double")) / F.lit(100.0))

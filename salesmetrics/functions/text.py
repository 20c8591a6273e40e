"""Display text for reports, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_text(amount: Column) -> Column:
    """'$' and the amount with comma separators and two decimals, as in $1,234.50.

    The double is rounded from its exact value, exact ties to even. A negative amount
    reads $-4.00; null stays null.
    """
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def money_text_half_up(amount: Column) -> Column:
    """Like :func:`money_text`, rounding the decimal form half away from zero first."""
    return F.concat(F.lit("$"), F.format_number(F.round(amount, 2), 2))


def whole_dollar_text(amount: Column) -> Column:
    """'$' and the amount rounded to whole dollars (ties to even), as in $166,878."""
    return F.concat(F.lit("$"), F.format_number(amount, 0))


def count_text(n: Column) -> Column:
    """A count with comma separators, as in 5,130."""
    return F.format_number(n.cast("long"), 0)


def utc_seconds_text(ts: Column) -> Column:
    """A timestamp as yyyy-MM-dd HH:mm:ss in UTC, whatever the session time zone.

    Fractions of a second are truncated, not rounded.
    """
    since_1970 = F.make_dt_interval(secs=F.unix_seconds(ts).cast("decimal(18,6)"))
    return (F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since_1970).cast("string")

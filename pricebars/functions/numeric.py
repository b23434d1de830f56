"""Exact decimal arithmetic for prices, volumes and percentages.

Every ratio in the warehouse is computed on decimals and rounded half away
from zero (Spark's ``round`` on a decimal).  A zero divisor yields NULL rather
than an error, which is what ``try_divide`` does under ANSI mode.

Spark caps decimal precision at 38 digits and silently reduces the scale of a
quotient when its operands are wide, so the helpers here keep operands at
fixed, narrow widths before dividing.  With the widths below a quotient keeps
at least 12 decimal places before it is rounded to 8, 4 or 2.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Column types of the stored tables.
PRICE = "decimal(20,8)"
PRICE_CHANGE = "decimal(21,8)"
VOLUME_SUM = "decimal(22,0)"
PCT4 = "decimal(27,4)"
PCT2 = "decimal(27,2)"
STD_DEV = "decimal(21,8)"

# Width a sum is narrowed to before it is divided by a row count.  Narrow
# operands leave room for decimal places in the quotient (see module doc).
_SUM_WIDTH = {8: "decimal(30,8)", 4: "decimal(28,4)", 0: "decimal(24,0)"}


def pct(numerator: Column, denominator: Column, places: int, out_type: str | None = None) -> Column:
    """``numerator * 100 / denominator`` rounded to ``places``; NULL on a zero divisor.

    Multiplying before dividing keeps the quotient's scale (12.34, not 12.35,
    for 1234496 of 10000000).
    """
    out = out_type or (PCT4 if places == 4 else PCT2 if places == 2 else f"decimal(27,{places})")
    return F.round(F.try_divide(numerator * F.lit(100), denominator), places).cast(out)


def exact_mean(value: Column, in_scale: int, places: int, out_type: str) -> Column:
    """Mean of the non-NULL ``value`` rows of a group or window frame.

    ``value`` is a decimal with scale ``in_scale`` (8 for prices, 4 for
    percentages, 0 for volumes).  The sum is exact; the division keeps at least
    12 places before the result is rounded half away from zero to ``places``.
    NULL when the group has no non-NULL value.
    """
    return mean_of_sum(F.sum(value), F.count(value), in_scale, places, out_type)


def mean_of_sum(total: Column, count: Column, in_scale: int, places: int, out_type: str) -> Column:
    """The mean that :func:`exact_mean` gives, from a sum and a count taken before."""
    return F.round(F.try_divide(total.cast(_SUM_WIDTH[in_scale]), count), places).cast(out_type)


def rounded_stddev(value: Column, places: int = 8, out_type: str = STD_DEV) -> Column:
    """Sample standard deviation rounded to ``places``; NULL for a single row.

    Spark computes it in double precision, so the last place may differ by one
    unit from an exact decimal computation.
    """
    return F.round(F.stddev_samp(value).cast("decimal(38,18)"), places).cast(out_type)


def volume_decimal(volume: Column) -> Column:
    """Volume as an exact decimal, so sums never overflow a long."""
    return volume.cast("decimal(19,0)")

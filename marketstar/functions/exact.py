"""Exact arithmetic for report figures.

Reports round once, at output, half away from zero. Doing that on doubles or
through Spark's decimal division (which may keep only six fractional digits)
can round twice, so every rounded ratio here is computed on whole numbers:
both operands are scaled to integers held in DECIMAL(38,0) and divided with an
exact integer division.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

WHOLE = "decimal(38,0)"
MONEY = "decimal(38,2)"


def _whole(col: Column) -> Column:
    return col.cast(WHOLE)


def cents(money: Column) -> Column:
    """A money amount with two decimals as a whole number of cents."""
    return _whole(money * F.lit(100))


def _exact_floor_div(num: Column, den: Column) -> Column:
    # For num >= 0 and den > 0, (num - num % den) is a multiple of den, so the
    # decimal quotient below is a whole number and never rounded.
    return _whole((num - num % den) / den)


def rounded_ratio(num: Column, den: Column, places: int = 2) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double.

    Both inputs must hold whole numbers (counts, cents, day sums). The result is
    NULL when ``den`` is 0 or NULL, or when ``num`` is NULL.
    """
    n = _whole(num) * F.lit(10**places).cast(WHOLE)
    d = _whole(den)
    a = F.abs(n) * F.lit(2) + F.abs(d)
    b = F.abs(d) * F.lit(2)
    q = _exact_floor_div(a, b)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -q).otherwise(q)
    # Scale by an exact decimal 10^-places and convert once: dividing a double
    # would round twice once the scaled value passes 2^53.
    unit = F.lit(Decimal(1).scaleb(-places))
    return F.when(d != 0, (signed * unit).cast("double"))


def percent(part: Column, whole: Column, places: int = 2) -> Column:
    """100 * part / whole, exactly rounded; both inputs whole numbers."""
    return rounded_ratio(_whole(part) * F.lit(100), whole, places)


def money_mean(total: Column, count: Column, places: int = 2) -> Column:
    """Mean of money amounts from their exact sum and their count."""
    return rounded_ratio(cents(total), _whole(count) * F.lit(100), places)


def money_ratio(num: Column, den: Column, places: int) -> Column:
    """Ratio of two money sums, exactly rounded; NULL when ``den`` is 0 or NULL."""
    return rounded_ratio(cents(num), cents(den), places)


def money_share_pct(part: Column, whole: Column, places: int = 2) -> Column:
    """100 * part / whole for two money sums."""
    return rounded_ratio(cents(part) * F.lit(100), cents(whole), places)


def money(col: Column) -> Column:
    """A money sum shown with two decimals, in the report type DECIMAL(38,2)."""
    return col.cast(MONEY)

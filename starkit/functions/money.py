"""Exact decimal arithmetic for money.

Money stays decimal end to end. Ratios are rounded once, half away from zero,
from the exact quotient: Spark's decimal division keeps only as many places as
fit in 38 digits, and rounding that already-rounded quotient again can be off
by one unit in the last place.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_ratio(num: Column | str, den: Column | str, scale: int, precision: int) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places.

    ``num`` and ``den`` are decimals with at most two places (money) or whole
    numbers (counts). NULL when either is NULL or ``den`` is zero. Both sides
    become whole numbers of hundredths, the quotient is taken as a floor and
    corrected with the exact remainder, and the remainder decides the last digit.
    """
    num, den = _col(num), _col(den)
    flip = F.when(den < 0, F.lit(-1)).otherwise(F.lit(1))
    n = (num * flip * F.lit(10 ** (2 + scale))).cast(_WHOLE)
    d = (den * flip * F.lit(100)).cast(_WHOLE)
    q0 = F.floor(n / d).cast(_WHOLE)
    r0 = n - q0 * d
    # the decimal quotient may be rounded in its last place; fix the floor
    q1 = F.when(r0 < 0, q0 - 1).when(r0 >= d, q0 + 1).otherwise(q0)
    r1 = n - q1 * d
    up = (r1 * 2 > d) | ((r1 * 2 == d) & (n >= 0))
    q = F.when(up, q1 + 1).otherwise(q1)
    value = (q / F.lit(10**scale).cast(_WHOLE)).cast(f"decimal({precision},{scale})")
    return F.when(num.isNull() | den.isNull() | (den == 0), F.lit(None).cast(f"decimal({precision},{scale})")).otherwise(value)


def percent(part: Column | str, whole: Column | str, scale: int = 2, precision: int = 10) -> Column:
    """``part * 100 / whole`` rounded half away from zero; NULL for a zero or NULL whole."""
    return exact_ratio(_col(part) * 100, whole, scale, precision)

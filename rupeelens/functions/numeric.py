"""Money and ratio expressions.

Money stays decimal end to end, so sums do not depend on how rows are split
across partitions. Ratios are divided in decimal with ten spare digits and
rounded half away from zero, then handed out as double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rupeelens.schemas import AMOUNT

# Wide enough for any sum of rupee amounts while leaving room for the division.
_EXACT = "decimal(24,4)"


def money(col: Column) -> Column:
    """Cast to the amount type DECIMAL(18,2)."""
    return col.cast(AMOUNT)


def round_money(col: Column) -> Column:
    """Round half up to paise and cast to DECIMAL(18,2)."""
    return F.round(col, 2).cast(AMOUNT)


def ratio(num: Column, den: Column, places: int = 2, scale: int = 1, zero=None) -> Column:
    """``num / den * scale`` rounded half away from zero to ``places``, as double.

    The quotient is computed in decimal from the exact inputs. When ``den`` is
    0 or null the result is ``zero`` (null by default).
    """
    n = num.cast(_EXACT)
    d = den.cast(_EXACT)
    if scale != 1:
        n = n * F.lit(scale)
    q = F.round(F.try_divide(n, d), places).cast("double")
    fallback = F.lit(zero).cast("double")
    return F.when(d.isNull() | (d == 0), fallback).otherwise(q)


def ratio_pct(num: Column, den: Column, places: int = 2, zero=None) -> Column:
    """Percentage ``num / den x 100`` rounded half away from zero."""
    return ratio(num, den, places=places, scale=100, zero=zero)

"""Exact arithmetic for shares, means and rounding.

Reports round half away from zero.  Rounding a double is only as good as its
binary value, so shares are computed from integers: for a part ``a`` and a
whole ``b > 0``, ``a / b`` rounded to ``k`` places is
``(2 * a * 10^k + b) div (2 * b) / 10^k`` (signs handled apart).
Intermediates are ``decimal(38,0)``, so large counts cannot overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_div(a: Column | str, b: Column | str) -> Column:
    """SQL integer division: truncates toward zero; NULL for a zero or NULL divisor."""
    a, b = _col(a), _col(b)
    return F.when(b != 0, F.call_function("div", a, b))


def rounded_ratio(part: Column | str, whole: Column | str, places: int, scale: int = 0) -> Column:
    """``part / whole`` rounded half away from zero to ``places`` decimals, as ``decimal(38, places)``.

    ``part`` and ``whole`` are exact numbers with at most ``scale`` decimals;
    both are scaled to integers first.  NULL when ``whole`` is zero or NULL.
    """
    factor = F.lit(10**scale).cast("decimal(38,0)")
    a = (_col(part).cast("decimal(38,10)") * factor).cast("decimal(38,0)")
    b = (_col(whole).cast("decimal(38,10)") * factor).cast("decimal(38,0)")
    unit = F.lit(10**places).cast("decimal(38,0)")
    two = F.lit(2).cast("decimal(38,0)")
    q = F.call_function("div", two * F.abs(a) * unit + F.abs(b), two * F.abs(b))
    signed = F.when((a < 0) != (b < 0), -q).otherwise(q)
    return F.when(b != 0, (signed.cast("decimal(38,0)") / unit).cast(f"decimal(38,{places})"))


def percent(part: Column | str, whole: Column | str, places: int = 1) -> Column:
    """``part * 100 / whole`` rounded half away from zero.

    ``decimal(4, places)`` for places > 0 (fits 0.0 to 100.0), ``bigint`` for
    whole percentages.
    """
    hundred = _col(part).cast("decimal(38,0)") * F.lit(100)
    r = rounded_ratio(hundred, whole, places)
    return r.cast(f"decimal(4,{places})") if places > 0 else r.cast("bigint")


def truncated_percent(part: Column | str, whole: Column | str) -> Column:
    """``100 * part`` integer-divided by ``whole``, truncating toward zero."""
    return int_div(F.lit(100) * _col(part).cast("bigint"), _col(whole).cast("bigint"))


def integer_mean(total: Column | str, count: Column | str) -> Column:
    """Mean of integers as ``total div count``, truncating toward zero; NULL for no values."""
    return int_div(_col(total).cast("bigint"), _col(count).cast("bigint"))

"""Numeric column helpers: rounding, clipping and per-capita rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, ties to even, by scaling and ``rint``.

    Scaling first (rather than rounding the decimal expansion) gives the same
    result as NumPy-style rounding of doubles. NULL stays NULL.
    """
    scale = float(10**digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def clip_lower(c: Column | str, lower: float) -> Column:
    """Values below ``lower`` become ``lower``; NULL stays NULL.

    ``greatest`` is not used because it turns NULL into the bound.
    """
    c = _col(c)
    return F.when(c < F.lit(lower), F.lit(float(lower))).otherwise(c)


def clip_upper(c: Column | str, upper: float) -> Column:
    """Values above ``upper`` become ``upper``; NULL stays NULL."""
    c = _col(c)
    return F.when(c > F.lit(upper), F.lit(float(upper))).otherwise(c)


def rate_per_100k(value: Column | str, population: Column | str) -> Column:
    """value ÷ population × 100,000, half-even to 2 dp; NULL without population."""
    ratio = F.try_divide(_col(value), _col(population).cast("double"))
    return round_half_even(ratio * F.lit(100000.0), 2)


def capped_percent(value: Column | str, population: Column | str, cap: float = 100.0) -> Column:
    """value ÷ population × 100, half-even to 2 dp, then capped at ``cap``."""
    ratio = F.try_divide(_col(value), _col(population).cast("double"))
    return clip_upper(round_half_even(ratio * F.lit(100.0), 2), cap)


def safe_ratio_pct(num: Column | str, den: Column | str, digits: int) -> Column:
    """num ÷ den × 100 rounded half-even; NULL when either is NULL or den is 0."""
    num, den = _col(num), _col(den)
    return F.when(den != 0, round_half_even(num / den * F.lit(100.0), digits))

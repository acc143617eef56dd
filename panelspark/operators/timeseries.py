"""Window operators over entity × day panels.

All frames count rows, not calendar days: a gap of several days between two
reports is still one step. Every operator takes its partition keys as a
parameter; with no keys it serves a single national series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelspark.functions.numeric import clip_lower, round_half_even


def ordered_window(keys: Sequence[str], *order: str | Column) -> WindowSpec:
    """``Window.partitionBy(keys).orderBy(order)``; no keys means one series."""
    w = Window.partitionBy(*keys) if keys else Window.partitionBy()
    return w.orderBy(*order)


def last_rows_per_group(
    df: DataFrame, group: Sequence[str], order_col: str, n: int, slot_col: str = "_slot"
) -> DataFrame:
    """Keep the last ``n`` rows of each group by ``order_col`` (largest last).

    Copies that share ``order_col`` count as separate rows. Spark plans the
    rank filter as a partial limit before the shuffle and a final one after,
    so a group holding a large share of all rows is cut down map-side and
    never lands whole in one task. ``slot_col`` is 1 for the last row.
    """
    w = Window.partitionBy(*group).orderBy(F.col(order_col).desc())
    return df.withColumn(slot_col, F.row_number().over(w)).where(F.col(slot_col) <= n)


def previous_value(c: str | Column, w: WindowSpec, offset: int = 1) -> Column:
    """Value of the row ``offset`` rows earlier, NULL on the first rows."""
    return F.lag(c, offset).over(w)


def delta_from_cumulative(cumulative: str, w: WindowSpec) -> Column:
    """Difference from the previous row, floored at 0.

    NULL on the first row or when either side is NULL.
    """
    return clip_lower(F.col(cumulative) - previous_value(cumulative, w), 0.0)


def impute_daily(daily: str, cumulative: str, w: WindowSpec) -> Column:
    """Fill a NULL daily value from its cumulative partner; reported values stay."""
    derived = F.when(F.col(cumulative).isNotNull(), delta_from_cumulative(cumulative, w))
    return F.coalesce(F.col(daily), derived)


def forward_fill(c: str, w: WindowSpec, limit: int) -> Column:
    """Carry the last non-NULL value of the ``limit`` previous rows into a NULL.

    Only original values are carried, so a gap longer than ``limit`` is filled
    in part and leading NULLs stay NULL.
    """
    carried = F.last(F.col(c), ignorenulls=True).over(w.rowsBetween(-limit, -1))
    return F.coalesce(F.col(c), carried)


def is_last_of_run(c: str, w: WindowSpec) -> Column:
    """True on the last row of each run of equal ``c`` values in window order."""
    nxt = F.lead(F.col(c)).over(w)
    return nxt.isNull() | (nxt != F.col(c))


def rolling_mean(c: str, w: WindowSpec, rows: int, digits: int) -> Column:
    """Mean of the non-NULL values over this row and ``rows - 1`` before it.

    NULL when all are NULL; rounded half-even to ``digits``.
    """
    return round_half_even(F.avg(F.col(c)).over(w.rowsBetween(-(rows - 1), 0)), digits)


def preceding_mean(c: str, w: WindowSpec, rows: int) -> Column:
    """Mean of the non-NULL values over the ``rows`` rows before this one."""
    return F.avg(F.col(c)).over(w.rowsBetween(-rows, -1))


def running_total(c: str, w: WindowSpec) -> Column:
    """Sum of non-NULL values up to and including this row; NULL until one."""
    return F.sum(F.col(c)).over(w.rowsBetween(Window.unboundedPreceding, 0))

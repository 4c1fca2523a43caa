"""Window helpers for panel series: one row per key and trading day, frames counting rows.

Closed days have no row, so every offset here counts rows, never calendar days.  pandas-style minimum
periods are emulated by counting the non-null values of the same frame.
"""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


def series(keys=("item",), order="price_date") -> WindowSpec:
    keys = [keys] if isinstance(keys, str) else list(keys)
    return Window.partitionBy(*keys).orderBy(order)


def trailing(w: WindowSpec, rows: int, include_today: bool = True) -> WindowSpec:
    """The ``rows`` rows ending today (or ending at the previous row when today is excluded)."""
    if include_today:
        return w.rowsBetween(1 - rows, 0)
    return w.rowsBetween(-rows, -1)


def guarded(agg: Column, c: Column, frame: WindowSpec, min_count: int) -> Column:
    """``agg`` over ``frame``, NULL unless the frame holds at least ``min_count`` non-null values of ``c``."""
    return F.when(F.count(c).over(frame) >= min_count, agg.over(frame))


def rolling_mean(c: Column, frame: WindowSpec, min_count: int) -> Column:
    return guarded(F.avg(c), c, frame, min_count)


def rolling_std(c: Column, frame: WindowSpec, min_count: int) -> Column:
    return guarded(F.stddev_samp(c), c, frame, min_count)


def rolling_sum(c: Column, frame: WindowSpec, min_count: int) -> Column:
    return guarded(F.sum(c), c, frame, min_count)


def rolling_min(c: Column, frame: WindowSpec, min_count: int) -> Column:
    return guarded(F.min(c), c, frame, min_count)


def rolling_max(c: Column, frame: WindowSpec, min_count: int) -> Column:
    return guarded(F.max(c), c, frame, min_count)


def rolling_median(c: Column, frame: WindowSpec, min_count: int) -> Column:
    """Interpolated median over an ordered frame (``median`` itself does not take frames)."""
    return guarded(F.percentile(c, F.lit(0.5)), c, frame, min_count)


def min_periods(window: int) -> int:
    """pandas-style minimum periods used by the rolling features: max(2, w // 3)."""
    return max(2, window // 3)


def price6(c) -> Column:
    """A price rounded half-even to 6 decimals, so that equality and log returns agree across engines."""
    return F.bround(F.col(c) if isinstance(c, str) else c, 6)

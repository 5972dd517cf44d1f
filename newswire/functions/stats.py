"""Aggregate expressions that must never fail on degenerate input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_corr(x: Column | str, y: Column | str) -> Column:
    """Pearson correlation over complete (x, y) pairs.

    Null with fewer than two pairs or when either side is constant but for rounding, where
    Spark's ``corr`` raises a division by zero under ANSI mode.
    """
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    both = xc.isNotNull() & yc.isNotNull()
    xs = F.when(both, xc.cast("double"))
    ys = F.when(both, yc.cast("double"))
    return F.try_divide(F.covar_samp(xs, ys), _spread(xs) * _spread(ys))


def _spread(values: Column) -> Column:
    """Standard deviation, zero where it is no more than the rounding error of the values."""
    deviation = F.stddev_samp(values)
    return F.when(deviation > 1e-12 * F.max(F.abs(values)), deviation).otherwise(0.0)

"""Column expressions shared by the feature jobs.

All are built-in Spark expressions, so whole projections stay inside generated code.
Each keeps NULL where an input is NULL: a clipped NULL is still NULL, never a bound.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def log1p(x: Column) -> Column:
    """ln(1 + x); NULL when x <= -1 or x is NULL."""
    return F.when(x > -1, F.log1p(x))


def flag(cond: Column) -> Column:
    """1 when the condition holds, else 0 (also when it meets a NULL)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def clip(x: Column, lo: float | None = None, hi: float | None = None) -> Column:
    """x bounded to [lo, hi]; NULL stays NULL."""
    out = x
    if lo is not None:
        out = F.when(out < lo, F.lit(float(lo))).otherwise(out)
    if hi is not None:
        out = F.when(out > hi, F.lit(float(hi))).otherwise(out)
    return out


def div(x: Column, y: Column) -> Column:
    """x / y as a double; NULL when y is 0 instead of failing under ANSI mode."""
    return F.try_divide(x.cast("double"), y.cast("double"))


def ratio(x: Column, y: Column, hi: float, eps: float) -> Column:
    """x / (y + eps) clipped to [0, hi]."""
    return clip(div(x, y + F.lit(eps)), 0.0, hi)


def zscore(x: Column, mean: Column, std: Column, eps: float, bound: float = 5.0) -> Column:
    """(x - mean) / (std + eps) clipped to [-bound, bound]."""
    return clip(div(x - mean, std + F.lit(eps)), -bound, bound)


def sample_std(c: Column, n: Column) -> Column:
    """Sample standard deviation, 0 when fewer than two values are present."""
    return F.when(n >= 2, F.stddev_samp(c)).otherwise(F.lit(0.0))


def normalise_operation(c: Column) -> Column:
    """Operation code with surrounding white space removed and in lower case."""
    return F.lower(F.trim(c))


def exact(x: Column) -> Column:
    """A money value as a decimal with four places, whose sums stay exact; NULL from 10^14 on."""
    return x.try_cast("decimal(18,4)")


def exact_sum(x: Column) -> Column:
    """The exact sum of decimals, 0 without any, so that one of them can be taken out again without an error."""
    return F.coalesce(F.sum(x), F.lit(0).cast("decimal(18,4)"))

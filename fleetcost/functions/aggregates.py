"""NULL-strict aggregate expressions.

The report never skips missing values: one unknown cost makes its group's sum, mean and
median unknown. Spark's aggregates skip NULLs, so each one here is guarded by comparing the
count of values with the count of rows. All are algebraic, so Spark combines them map-side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def complete(c) -> Column:
    """True when the group holds no NULL in ``c``."""
    return F.count(_col(c)) == F.count(F.lit(1))


def strict_sum(c) -> Column:
    """Exact sum; NULL if any value of the group is NULL (or the group is empty)."""
    return F.when(complete(c), F.sum(_col(c)))


def strict_mean(c) -> Column:
    """Arithmetic mean as a double; NULL if any value of the group is NULL."""
    return strict_sum(c).cast("double") / F.count(F.lit(1))


def thousands(c) -> Column:
    """Exact sum divided by 1000, as a double; NULL if any value is NULL."""
    return strict_sum(c).cast("double") / F.lit(1000.0)


def sum_skipping_nulls_thousands(c) -> Column:
    """Sum of the known values divided by 1000; NULL only if every value is NULL."""
    return F.sum(_col(c)).cast("double") / F.lit(1000.0)


def sum_rounded(c, scale: int = 1) -> Column:
    """Exact sum of already rounded doubles, re-added as decimals so the result does not
    depend on the order in which rows are combined; NULL if any value is NULL."""
    return strict_sum(_col(c).cast(f"decimal(28,{scale})")).cast("double")


def strict_avg_double(c) -> Column:
    """Mean of doubles; NULL if any value is NULL."""
    return F.when(complete(c), F.avg(_col(c)))

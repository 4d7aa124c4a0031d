"""Window operators: period-over-period change and parent totals on child rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.functions.numeric import percent_change, zero_if_missing


def with_change(df: DataFrame, value: str, order: str, partition: Sequence[str] = (),
                base: str = "current", out: str = "yoy_change") -> DataFrame:
    """Add the percentage change of ``value`` against the preceding row by ``order``
    (within ``partition``). Missing periods are skipped, not treated as zero. The first row
    and NULL or NaN results become 0; a zero after a nonzero value gives an infinity.

    Without ``partition`` the window runs in one task, so apply it to aggregated periods
    (one row per year), never to raw events.
    """
    w = Window.partitionBy(*partition).orderBy(F.col(order).asc_nulls_last()) if partition \
        else Window.orderBy(F.col(order).asc_nulls_last())
    staged = df.withColumn("_previous", F.lag(F.col(value)).over(w))
    change = zero_if_missing(percent_change(F.col(value), F.col("_previous"), base))
    return staged.withColumn(out, change).drop("_previous")


def partition_total(value: str, parent: Sequence[str]):
    """The parent's total of ``value`` on each child row (whole partition, no ordering)."""
    return F.sum(F.col(value)).over(Window.partitionBy(*parent))


def partition_mean(value: str, parent: Sequence[str]):
    """The unweighted mean of the children's ``value`` on each child row."""
    return F.avg(F.col(value)).over(Window.partitionBy(*parent))

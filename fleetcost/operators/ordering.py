"""Sorting, top-k and ordinal positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.session import ensure_checkpoint_dir


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows under ``order``; planned as a per-task top-k and one merge."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    out: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group with their 1-based rank. Spark limits each group
    to ``k`` rows before the shuffle, so a large group never travels whole."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).where(F.col(out) <= k)


def split_by_range(df: DataFrame, order: Sequence[Column], num_ranges: int | None = None,
                   local: str | None = None) -> DataFrame:
    """Range-partition ``df`` by ``order`` into ``num_ranges`` ranges (default: the shuffle
    partition count) and record each row's range number in ``_range``.

    Boundaries come from a sample, so a value that holds a large share of the rows spans
    several ranges and no task receives more than its share. The result is checkpointed to
    the shared checkpoint folder: range numbers are then data, so every later use of the
    frame sees the same split, also when a lost executor's tasks are recomputed. ``local``
    names an optional column holding each row's 0-based position within its range in
    ``order``.
    """
    n = num_ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id())
    if local is not None:
        ordered = ordered.sortWithinPartitions(*order).withColumn(
            local, F.monotonically_increasing_id() - F.shiftleft(F.col("_range").cast("long"), 33))
    ensure_checkpoint_dir(df.sparkSession)
    return ordered.checkpoint(eager=True)


def positions(df: DataFrame, order: Sequence[Column], out: str = "position",
              num_ranges: int | None = None) -> DataFrame:
    """Number the rows 1..n in ``order`` without moving them into one task.

    Rows are split into sorted ranges (see ``split_by_range``); each range's row count (one
    small row per range) gives its starting offset, which is added to the row's position
    within its range. Ties in ``order`` are numbered in an arbitrary but fixed order.
    """
    ordered = split_by_range(df, order, num_ranges, local="_local")
    sizes = ordered.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        (F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    return (ordered.join(F.broadcast(offsets), "_range")
                   .withColumn(out, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local") + 1).cast("int"))
                   .drop("_range", "_local", "_offset"))


def order_by_measure(df: DataFrame, category: str, measure: str, out: str = "position") -> DataFrame:
    """Order categories by the ascending mean of ``measure`` (NULL means last, ties by
    category): one row per category with ``mean_<measure>`` and its position."""
    means = df.groupBy(category).agg(F.avg(measure).alias(f"mean_{measure}"))
    return positions(means, [F.col(f"mean_{measure}").asc_nulls_last(), F.col(category).asc_nulls_last()], out)


def order_by_frequency(df: DataFrame, category: str, out: str = "position") -> DataFrame:
    """Order categories by descending row count, ties by category."""
    counts = df.groupBy(category).agg(F.count(F.lit(1)).alias("rows"))
    return positions(counts, [F.col("rows").desc(), F.col(category).asc_nulls_last()], out)

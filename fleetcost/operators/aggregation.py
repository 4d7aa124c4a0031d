"""Grouped statistics: exact and approximate medians, first row per key, period totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Buckets per e-fold of magnitude used by ``median_stats`` to split a group's values: bucket
# bounds grow by about 3%, so a bucket near 1,000 holds at most about 3,200 distinct amounts
# with two decimal places, and all decimal(18,2) values fit in fewer than 2,400 buckets.
VALUE_BUCKETS_PER_E = 32
_LAST_BUCKET = 1 << 62


def value_bucket(value: Column, per_e: int = VALUE_BUCKETS_PER_E) -> Column:
    """An order-preserving bucket number of ``value``: ``sign(v) * floor(ln(1 + |v|) * per_e)``.

    A larger value never gets a smaller bucket, so every value of one bucket sorts before
    (or equal to) every value of the next. The bucket depends on the value alone, so it is
    the same in every task and every recomputation. NULL goes to a bucket after all others.
    """
    d = value.cast("double")
    bucket = (F.signum(d) * F.floor(F.log1p(F.abs(d)) * F.lit(float(per_e)))).cast("long")
    return F.coalesce(bucket, F.lit(_LAST_BUCKET))


def median_stats(df: DataFrame, keys: Sequence[str], value: str,
                 per_e: int = VALUE_BUCKETS_PER_E) -> DataFrame:
    """Per group of ``keys``: ``n_rows``, the exact ``total`` and the exact ``median`` of
    ``value`` (an even count averages the two middle values). Both are NULL if any value of
    the group is NULL.

    No group has to fit in one task. Rows are first counted per (group, value) with map-side
    combining, so repeated values collapse. A group's distinct values are then split into
    order-preserving value buckets (see ``value_bucket``); each piece (group, bucket) is
    sorted on its own for running counts, and the piece totals, one small row per bucket,
    give each piece's offset within its group. The middle ranks are picked from the pieces
    that hold them and the results are combined map-side.
    """
    keys = list(keys)
    v = F.col(value)
    known = F.when(v.isNotNull(), F.col("_c")).otherwise(F.lit(0))
    counts = (df.select(F.struct(*keys).alias("_g"), value)
                .groupBy("_g", value).agg(F.count(F.lit(1)).alias("_c"))
                .withColumn("_b", value_bucket(v, per_e)))
    running = Window.partitionBy("_g", "_b").orderBy(v.asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = counts.select("_g", "_b", value, "_c", F.sum(known).over(running).alias("_local"))
    in_group = Window.partitionBy("_g")
    offsets = (counts.groupBy("_g", "_b").agg(F.sum(known).alias("_piece"))
                    .select(F.col("_g").alias("_piece_g"), F.col("_b").alias("_piece_b"),
                            F.coalesce(F.sum("_piece").over(in_group.orderBy("_b").rowsBetween(
                                Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
                            F.sum("_piece").over(in_group).alias("_known")))
    ranked = (local.join(offsets, (F.col("_g") == F.col("_piece_g")) & (F.col("_b") == F.col("_piece_b")))
                   .withColumn("_upto", F.col("_before") + F.col("_local")))
    low_rank = F.floor((F.col("_known") + 1) / 2)   # ceil(n / 2)
    high_rank = F.floor(F.col("_known") / 2) + 1
    covers = lambda rank: (F.col("_upto") - F.col("_c") < rank) & (F.col("_upto") >= rank) & v.isNotNull()
    stats = ranked.groupBy("_g").agg(
        F.sum("_c").alias("n_rows"),
        F.sum(known).alias("_n_known"),
        F.sum(v * F.col("_c")).alias("_total"),
        F.min(F.when(covers(low_rank), v)).alias("_low"),
        F.min(F.when(covers(high_rank), v)).alias("_high"),
    )
    complete = F.col("_n_known") == F.col("n_rows")
    return stats.select(
        *(F.col(f"_g.{k}").alias(k) for k in keys),
        "n_rows",
        F.when(complete, F.col("_total").cast("decimal(28,2)")).alias("total"),
        F.when(complete, ((F.col("_low") + F.col("_high")) / 2).cast("double")).alias("median"),
    )


def approx_median(value: str, accuracy: int = 10_000) -> Column:
    """Approximate median that is a value of the group (not interpolated), from a bounded
    quantile sketch; its rank error is at most ``n / accuracy``. NULL if any value is NULL."""
    v = F.col(value)
    return F.when(F.count(v) == F.count(F.lit(1)),
                  F.percentile_approx(v, 0.5, accuracy).cast("double"))


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first whole row of each key under an explicit order."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def period_totals(df: DataFrame, period: str, value: str, periods: Mapping[str, object],
                  scale: int = 1) -> DataFrame:
    """One row holding, per named period, the exact sum of the (already rounded) ``value`` over
    that period's rows, re-added as decimals of ``scale`` places; NULL when the period has no
    rows or a NULL value."""
    cols = []
    for name, p in periods.items():
        in_period = F.col(period) == F.lit(p)
        n_rows = F.count(F.when(in_period, F.lit(1)))
        n_values = F.count(F.when(in_period, F.col(value)))
        total = F.sum(F.when(in_period, F.col(value).cast(f"decimal(28,{scale})"))).cast("double")
        cols.append(F.when((n_rows > 0) & (n_rows == n_values), total).alias(name))
    return df.agg(*cols)


def strict_window_sum_rounded(value: str, window) -> Column:
    """Sum of rounded doubles over a window, re-added as decimals; NULL if any is NULL."""
    v = F.col(value)
    return F.when(F.count(v).over(window) == F.count(F.lit(1)).over(window),
                  F.sum(v.cast("decimal(28,1)")).over(window)).cast("double")


def strict_window_mean(value: str, window) -> Column:
    """Unweighted mean over a window; NULL if any member is NULL."""
    v = F.col(value)
    return F.when(F.count(v).over(window) == F.count(F.lit(1)).over(window), F.avg(v).over(window))

"""Table operators behind the report's charts and interactive tables: stacked-bar bounds,
row search and paging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def stack_offsets(df: DataFrame, x: str, category: str, value: str, vjust: float = 0.5) -> DataFrame:
    """Bounds of each bar segment when ``value`` is stacked per ``x``.

    Within each ``x`` the categories stack in descending order, so the greatest starts at
    zero. Positive values stack upward from 0 and negative values downward, separately; a
    zero has ``lower == upper``; a NULL value gets NULL bounds and adds nothing.
    ``label_y = lower + vjust * (upper - lower)``. Sums are exact decimals of the one-place
    values.
    """
    v = F.col(value).cast("decimal(28,1)")
    before = (Window.partitionBy(x).orderBy(F.col(category).desc_nulls_last())
              .rowsBetween(Window.unboundedPreceding, -1))
    pos_before = F.coalesce(F.sum(F.when(v > 0, v)).over(before), F.lit(0).cast("decimal(28,1)"))
    neg_before = F.coalesce(F.sum(F.when(v < 0, v)).over(before), F.lit(0).cast("decimal(28,1)"))
    staged = df.withColumn("_pos", pos_before).withColumn("_neg", neg_before)
    vv = F.col(value).cast("decimal(28,1)")
    lower = (F.when(vv.isNull(), F.lit(None))
              .when(vv >= 0, F.col("_pos"))
              .otherwise(F.col("_neg") + vv))
    upper = (F.when(vv.isNull(), F.lit(None))
              .when(vv >= 0, F.col("_pos") + vv)
              .otherwise(F.col("_neg")))
    out = (staged.withColumn("lower", lower.cast("double"))
                 .withColumn("upper", upper.cast("double"))
                 .drop("_pos", "_neg"))
    return out.withColumn("label_y", F.col("lower") + F.lit(vjust) * (F.col("upper") - F.col("lower")))


def display_text(df: DataFrame, column: str) -> Column:
    """How a cell reads in the report table: strings as stored, integers in plain decimal,
    decimals with their scale, doubles rounded half away from zero to two places; NULL as
    empty text."""
    dtype = df.schema[column].dataType
    c = F.col(column)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        text = F.format_string("%.2f", F.round(c, 2))
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def search_rows(df: DataFrame, search: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep rows in which every whitespace-separated word of ``search`` occurs, ignoring
    case, in the text of at least one column. No words keeps every row."""
    words = [w.lower() for w in search.split()]
    if not words:
        return df
    cols = list(columns or df.columns)
    texts = [F.lower(display_text(df, c)) for c in cols]
    condition = None
    for word in words:
        hit = None
        for t in texts:
            found = t.contains(F.lit(word))
            hit = found if hit is None else (hit | found)
        condition = hit if condition is None else (condition & hit)
    return df.where(condition)


def page_rows(df: DataFrame, sort_column: str, descending: bool = True, page: int = 1,
              page_size: int = 10, tie_breakers: Sequence[str] = ()) -> DataFrame:
    """One page of ``df`` sorted by ``sort_column`` (NULLs last), ties by ``tie_breakers``."""
    if page < 1 or page_size < 1:
        raise ValueError("page and page_size must be positive")
    first = F.col(sort_column).desc_nulls_last() if descending else F.col(sort_column).asc_nulls_last()
    order = [first] + [F.col(c).asc_nulls_last() for c in tie_breakers]
    return df.orderBy(*order).offset((page - 1) * page_size).limit(page_size)

"""Category levels and integer codes for string columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcost.operators.ordering import positions
from fleetcost.session import ensure_checkpoint_dir


def category_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (column, distinct non-NULL value) with its 1-based ``level_no`` when the
    column's values are sorted by their UTF-8 bytes. All columns are handled in one scan;
    the distinct values are found with map-side combining and numbered without gathering
    them into one task."""
    # Distinct combinations first: far fewer rows are then turned into one row per column.
    long = (df.select(*[F.col(c).cast("string").alias(c) for c in columns]).distinct()
              .unpivot([], list(columns), "column_name", "level")
              .where(F.col("level").isNotNull())
              .distinct())
    # Spark compares strings by their UTF-8 bytes, which is the order wanted here.
    numbered = positions(long, [F.col("column_name").asc(), F.col("level").asc()], "_pos")
    firsts = numbered.groupBy("column_name").agg(F.min("_pos").alias("_first"))
    return (numbered.join(F.broadcast(firsts), "column_name")
                    .select("column_name", "level",
                            (F.col("_pos") - F.col("_first") + 1).cast("int").alias("level_no")))


def encode_categories(df: DataFrame, codes: Mapping[str, str], levels: DataFrame | None = None) -> DataFrame:
    """Add an integer code column per category column: ``codes`` maps a column to the name
    of its code column. NULL values get NULL codes. Computed levels are
    checkpointed once, so the input is scanned once for them however many columns are coded."""
    if levels is None:
        ensure_checkpoint_dir(df.sparkSession)
        levels = category_levels(df, list(codes)).checkpoint()
    lookups = {column: levels.where(F.col("column_name") == F.lit(column))
                             .select(F.col("level").alias(column), F.col("level_no").alias(code))
               for column, code in codes.items()}
    out = df
    for column, lookup in lookups.items():
        out = out.join(lookup, column, "left")
    return out.select(*df.columns, *codes.values())

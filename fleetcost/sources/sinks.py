"""Writing result datasets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetcost.session import scratch_path


def write_dataset(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path``, replacing whatever was there before, also
    partitions that ``df`` no longer has."""
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.option("partitionOverwriteMode", "static").parquet(path)


def write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` partitioned by ``partition_by``, replacing only the partitions it holds.

    Partitions absent from ``df`` keep their earlier content (dynamic partition overwrite),
    so re-loading one year leaves the other years alone. Rows are gathered by partition first,
    large ones in several tasks, so a partition gets a few files, not one from every task.
    """
    (df.hint("rebalance", *partition_by).write.mode("overwrite")
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by)
       .parquet(path))


def row_count(spark: SparkSession, path: str) -> int:
    """Rows of a written Parquet dataset (answered from file footers)."""
    return spark.read.parquet(path).count()


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the session's checkpoint folder and read it back.

    Later steps then start from files that all executors share, not from work that a lost
    executor takes with it, and Spark knows the table's size before it plans a join with it.
    The files belong to the checkpoint folder and are removed with it.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""A keyed result table kept as Parquet snapshots, safe to update again after a failure.

Each update writes the *full current state* of the keys it touches into its own partition
``batch_id=<n>``, replacing that partition if it already exists. The table's content is, per
key, the row of the highest ``batch_id``. Replaying an update after a crash therefore
rewrites the same partition with the same rows and changes nothing, and no file is ever
modified in place. (On a lakehouse format this would be a ``MERGE INTO``.)

The snapshot log grows by one partition per update. ``compact_snapshots`` rewrites the current
content as a single snapshot into a new folder; updates then continue there. The compacted
folder records the id it was compacted through (its *base*) in a hidden ``_base`` dataset, so
an update with an id at or below the base, which is already part of the compacted content, is
skipped instead of overwriting the compacted partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from fleetcost.operators.joins import deal_out

BATCH_COLUMN = "batch_id"
BASE_FOLDER = "_base"


def write_batch(rows: DataFrame, path: str, batch_id: int, then_by: Sequence[str] = ()) -> None:
    """Write ``rows`` as partition ``batch_id``, divided further by ``then_by``, in place of what it held."""
    (rows.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long"))
         .write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH_COLUMN, *then_by)
         .parquet(path))


def compacted_through(spark: SparkSession, path: str) -> int | None:
    """The base id of a compacted table, or None if ``path`` was never compacted into."""
    try:
        row = spark.read.parquet(f"{path.rstrip('/')}/{BASE_FOLDER}").agg(F.max("base_batch_id")).first()
    except AnalysisException:
        return None
    return None if row is None or row[0] is None else int(row[0])


def already_applied(spark: SparkSession, path: str, batch_id: int) -> bool:
    """True if update ``batch_id`` is part of the table's compacted base."""
    base = compacted_through(spark, path)
    return base is not None and int(batch_id) <= base


def write_key_snapshots(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store ``rows`` (current state of the keys they hold) as update ``batch_id``; an id
    already covered by a compaction is skipped."""
    if already_applied(rows.sparkSession, path, batch_id):
        return
    write_batch(rows, path, batch_id)


def read_snapshots(spark: SparkSession, path: str) -> DataFrame | None:
    """All stored snapshots, or None if nothing was written yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def latest_rows(snapshots: DataFrame, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """Per key, the row of the highest ``batch_id`` (optionally only among ids < ``before``).

    NULL keys form their own key. The rows are dealt out by key before they are compared: an update
    has a key once, so there is next to nothing to combine where they are read."""
    if before is not None:
        snapshots = snapshots.where(F.col(BATCH_COLUMN) < F.lit(int(before)))
    values = [c for c in snapshots.columns if c not in set(keys) | {BATCH_COLUMN}]
    latest = deal_out(snapshots, *keys).groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(c) for c in values]), F.col(BATCH_COLUMN)).alias("_latest"))
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in values])


def read_table(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame | None:
    """The table's current content: the latest snapshot row of every key."""
    snapshots = read_snapshots(spark, path)
    return None if snapshots is None else latest_rows(snapshots, keys)


def compact_snapshots(spark: SparkSession, path: str, keys: Sequence[str], out_path: str) -> int | None:
    """Write the table at ``path`` as one snapshot into ``out_path`` (a new folder, or an earlier
    compaction of the same table) and return its base id, the highest id in ``path``.

    The content read from ``out_path`` equals that of ``path``; later updates, with higher ids,
    go to ``out_path``. ``path`` is left as it is. Returns None, writing nothing, if ``path``
    holds no snapshot yet. Rerunning after a failure rewrites the same partition."""
    snapshots = read_snapshots(spark, path)
    if snapshots is None:
        return None
    base = snapshots.agg(F.max(BATCH_COLUMN)).first()[0]
    if base is None:
        return None
    base = int(base)
    write_batch(latest_rows(snapshots, keys), out_path, base)
    (spark.createDataFrame([(base,)], "base_batch_id long").coalesce(1)
          .write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/{BASE_FOLDER}"))
    return base

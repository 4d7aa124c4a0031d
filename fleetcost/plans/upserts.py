"""Batch upserts: merging new batches of facts or cars into keyed tables.

Both tables are kept with ``streaming.keyed_table``: a batch writes the merged state of the
keys it touches as its own snapshot partition, so replaying a batch after a failure rewrites
the same partition and changes nothing. Batch ids must increase with arrival. A table may be
compacted (``compact_car_costs``, ``compact_cars``) into a new folder; merges continue there, and
a batch with an id at or below the compaction's base is already included and skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost.functions.text import paste
from fleetcost.plans import marts
from fleetcost.plans.cars import CAR_COST_COLUMNS, CAR_KEYS
from fleetcost.streaming.keyed_table import (BATCH_COLUMN, already_applied, compact_snapshots, latest_rows,
                                             read_snapshots, read_table, write_key_snapshots)

CAR_COST_KEYS = ["car_id", "calendar_year"]
_CAR_ATTRIBUTES = [c for c in CAR_KEYS if c not in CAR_COST_KEYS]


def merge_car_costs(spark: SparkSession, fact_batch: DataFrame, dim_calendar: DataFrame,
                    dim_service_type: DataFrame, dim_car: DataFrame, table_path: str, batch_id: int) -> None:
    """Merge one batch of raw service facts into the per-car yearly cost table.

    The batch is cleaned and joined as in the service mart and reduced to per (car, year)
    sums and counts; keys already in the table get those added to their state as of the
    previous batches, new keys are inserted. Only the touched keys are written.
    """
    if already_applied(spark, table_path, batch_id):
        return
    events = marts.service_events(fact_batch, dim_calendar, dim_service_type, dim_car)
    # Grouping by the car's texts too makes no more groups; to pick one of them Spark would sort all events.
    contribution = events.groupBy(*CAR_COST_KEYS, *_CAR_ATTRIBUTES).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count("service_cost").alias("_known"),
        F.sum("service_cost").cast("decimal(28,2)").alias("_sum"),
    )
    snapshots = read_snapshots(spark, table_path)
    if snapshots is None:
        merged = contribution
    else:
        sums = ["_rows", "_known", "_sum"]
        previous = latest_rows(snapshots.select(*CAR_COST_KEYS, BATCH_COLUMN, *sums), CAR_COST_KEYS, before=batch_id).select(
            *CAR_COST_KEYS, *[F.col(c).alias(f"_prev{c}") for c in sums])
        # By their packed files Spark takes many totals for few and would send them all to every task.
        joined = contribution.join(previous.hint("merge"), CAR_COST_KEYS, "left")
        merged = joined.select(
            *CAR_COST_KEYS, *_CAR_ATTRIBUTES,
            (F.col("_rows") + F.coalesce(F.col("_prev_rows"), F.lit(0))).alias("_rows"),
            (F.col("_known") + F.coalesce(F.col("_prev_known"), F.lit(0))).alias("_known"),
            (F.coalesce(F.col("_sum"), F.lit(0)) + F.coalesce(F.col("_prev_sum"), F.lit(0)))
            .cast("decimal(28,2)").alias("_sum"),
        )
    write_key_snapshots(merged.select(*CAR_COST_KEYS, *_CAR_ATTRIBUTES, "_rows", "_known", "_sum"),
                        table_path, batch_id)


def car_cost_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged per-car yearly cost table in the columns of ``cost_by_car``."""
    rows = read_table(spark, table_path, CAR_COST_KEYS)
    total = F.when(F.col("_known") == F.col("_rows"), F.col("_sum")).cast("decimal(28,2)")
    return rows.select(
        *CAR_KEYS,
        (total.cast("double") / F.col("_rows")).alias("mean_service_cost_car"),
        total.alias("total_service_cost_car"),
        F.col("_rows").alias("cnt"),
        (F.col("calendar_year") - F.col("production_year")).cast("int").alias("age"),
        paste("producer", "model").alias("producer_model"),
    ).select(*CAR_COST_COLUMNS)


def merge_cars(car_batch: DataFrame, table_path: str, batch_id: int) -> None:
    """Upsert one batch of raw car records by ``car_id``: records are cleaned as in the
    car dimension, and a later batch's record replaces all columns of an earlier one."""
    if already_applied(car_batch.sparkSession, table_path, batch_id):
        return
    write_key_snapshots(marts.clean_car_dimension(car_batch), table_path, batch_id)


def car_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The merged car table, one row per car id."""
    rows = read_table(spark, table_path, ["car_id"])
    return rows.select("car_id", "producer", "model", "fuel_type", "production_year")


def compact_car_costs(spark: SparkSession, table_path: str, out_path: str) -> int | None:
    """Compact the per-car yearly cost table into ``out_path``; returns the base batch id."""
    return compact_snapshots(spark, table_path, CAR_COST_KEYS, out_path)


def compact_cars(spark: SparkSession, table_path: str, out_path: str) -> int | None:
    """Compact the merged car table into ``out_path``; returns the base batch id."""
    return compact_snapshots(spark, table_path, ["car_id"], out_path)

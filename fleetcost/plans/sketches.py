"""Small summaries of service costs per model and month, from which any period's percentiles can be read.

Each summary is a KLL quantile sketch. Sketches can be merged, so the months of a period are put
together without going back to the facts, and a month that gets late facts is replaced alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost.sources.sinks import write_partitions

# Bounds a sketch to some thousand values and its error to well under 1% of the ranks, also after merging.
SKETCH_SIZE = 2000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def write_cost_sketches(service: DataFrame, path: str) -> None:
    """Summarise the known costs of ``service`` per producer, model and month in the table at ``path``.

    Only months that ``service`` has are replaced; pass all of a month's events to bring it up to date."""
    cost = F.col("service_cost").cast("double")
    sketches = service.groupBy("calendar_year_month", "producer", "model").agg(
        F.count("service_cost").alias("costs"), F.kll_sketch_agg_double(cost, SKETCH_SIZE).alias("sketch"))
    write_partitions(sketches, path, ["calendar_year_month"])


def cost_percentiles(spark: SparkSession, path: str, from_month: int, to_month: int) -> DataFrame:
    """Per producer and model over the months ``from_month`` to ``to_month`` (``yyyymm``, both included): the
    number of known costs and approximate percentiles, each a cost that occurs; NULL without known costs."""
    stored = spark.read.parquet(path).where(F.col("calendar_year_month").between(from_month, to_month))
    merged = stored.groupBy("producer", "model").agg(
        F.sum("costs").alias("costs"), F.kll_merge_agg_double(F.when(F.col("costs") > 0, F.col("sketch"))).alias("sketch"))
    known = F.when(F.col("costs") > 0, F.col("sketch"))
    return merged.select("producer", "model", "costs", *(
        F.when(F.col("costs") > 0, F.kll_sketch_get_quantile_double(known, F.lit(p))).alias(name) for name, p in PERCENTILES.items()))

"""Publishing the report: every query written as its own dataset from marts built once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcost.plans import activity, breakdowns, cars, marts, trends
from fleetcost.schemas import SERVICE_EVENTS_COLUMNS
from fleetcost.session import scratch_path
from fleetcost.sources.sinks import row_count, write_dataset, write_partitions
from fleetcost.sources.tables import ParquetTables

PUBLISHED_QUERIES = [
    "cost_two_years", "cost_yoy_by_type", "cost_headline", "cost_trend", "cost_trend_by_type",
    "income_by_year", "cost_vs_income", "monthly_activity_by_type", "monthly_activity_by_producer",
    "cost_by_model", "producer_summary", "cost_by_car", "car_cost_table",
]


def report_queries(service: DataFrame, income: DataFrame, months: DataFrame, prev: int, cur: int,
                   years: Iterable[int]) -> Mapping[str, Callable[[], DataFrame]]:
    """The report's queries over already built marts, keyed by dataset name."""
    years = [int(y) for y in years]
    return {
        "cost_two_years": lambda: trends.cost_two_years(service, prev, cur),
        "cost_yoy_by_type": lambda: trends.cost_yoy_by_type(service, prev, cur),
        "cost_headline": lambda: trends.cost_headline(service, prev, cur),
        "cost_trend": lambda: trends.cost_trend(service),
        "cost_trend_by_type": lambda: trends.cost_trend_by(service, "service_type_name"),
        "income_by_year": lambda: trends.income_by_year(income),
        "cost_vs_income": lambda: trends.cost_vs_income(service, income),
        "monthly_activity_by_type": lambda: activity.monthly_activity(service, months, "service_type_name", years),
        "monthly_activity_by_producer": lambda: activity.monthly_activity(service, months, "producer", years),
        "cost_by_model": lambda: breakdowns.cost_by_model(service, cur),
        "producer_summary": lambda: breakdowns.producer_summary(service, cur),
        "cost_by_car": lambda: cars.cost_by_car(service),
        "car_cost_table": lambda: cars.car_cost_table(service, cur),
    }


def stage_marts(spark: SparkSession, tables, staging: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the three marts once, write them (the service mart split by year) and return
    readers of the written copies. Later queries read the compact Parquet copies with
    column pruning and year pruning, and the lineage back to the raw tables is cut, so a
    lost executor costs a re-read of staged files, not a rebuild of the joins."""
    calendar = tables.read("dim_calendar")
    write_dataset(marts.service_events(tables.read("fact_service"), calendar, tables.read("dim_service_type"),
                                       tables.read("dim_car")),
                  f"{staging}/service_events", partition_by=["calendar_year"])
    write_dataset(marts.rental_income(tables.read("fact_rental"), calendar, tables.read("dim_car")),
                  f"{staging}/rental_income")
    write_dataset(marts.calendar_months(calendar), f"{staging}/calendar_months")
    service = spark.read.parquet(f"{staging}/service_events")
    service = service.select(*SERVICE_EVENTS_COLUMNS)
    return (service,
            spark.read.parquet(f"{staging}/rental_income"),
            spark.read.parquet(f"{staging}/calendar_months"))


def publish_report(spark: SparkSession, tables_dir: str | None, output_dir: str, prev: int = 2021,
                   cur: int = 2022, years: Iterable[int] = (2021, 2022),
                   partition_by: Mapping[str, str] | None = None, tables=None,
                   concurrency: int = 4) -> DataFrame:
    """Run the whole service report and write one Parquet dataset per query under
    ``output_dir/<query name>``, replacing earlier output.

    ``partition_by`` optionally maps a query name to a column to split its dataset by.
    Returns one row per written dataset with its row count. Up to ``concurrency`` datasets
    are computed at the same time.
    """
    tables = tables or ParquetTables(spark, tables_dir)
    service, income, months = stage_marts(spark, tables, scratch_path(spark, "publish-marts"))
    out = output_dir.rstrip("/")

    def publish_one(item):
        name, build = item
        split = (partition_by or {}).get(name)
        write_dataset(build(), f"{out}/{name}", partition_by=[split] if split else None)
        return name, row_count(spark, f"{out}/{name}")

    # The datasets are independent; submitting their jobs side by side keeps executors busy
    # while small final stages of other queries run.
    with ThreadPoolExecutor(max_workers=concurrency) as pool:
        counts = list(pool.map(publish_one, report_queries(service, income, months, prev, cur, years).items()))
    schema = T.StructType([T.StructField("dataset", T.StringType()), T.StructField("row_count", T.LongType())])
    return spark.createDataFrame(counts, schema)


def publish_by_producer(spark: SparkSession, tables, output_dir: str, cur: int = 2022,
                        years: Iterable[int] = (2021, 2022)) -> DataFrame:
    """Write each result that has a producer as its own dataset, one folder per producer, replacing all
    earlier output; returns dataset, producer and ``row_count``, counted from the written files.

    Folders are named by ``producer_folder``, so that a missing producer, an empty name and names that differ
    only in case stay apart on every file system. Use it to read one producer's part.
    """
    service, income, months = stage_marts(spark, tables, scratch_path(spark, "publish-marts"))
    results = report_queries(service, income, months, cur - 1, cur, years)
    counts = None
    for name in ("monthly_activity_by_producer", "cost_by_model", "producer_summary", "cost_by_car", "car_cost_table"):
        path = f"{output_dir.rstrip('/')}/{name}"
        write_dataset(results[name]().withColumn("producer_folder", producer_folder(F.col("producer"))), path, ["producer_folder"])
        written = spark.read.parquet(path).groupBy("producer").agg(F.count(F.lit(1)).alias("row_count"))
        written = written.select(F.lit(name).alias("dataset"), "producer", "row_count")
        counts = written if counts is None else counts.unionByName(written)
    return counts


def producer_folder(producer: Column) -> Column:
    """Name of a producer's folder: ``none`` for a missing one, else ``p`` and the name's bytes in hexadecimal."""
    return F.coalesce(F.concat(F.lit("p"), F.hex(producer)), F.lit("none"))


def service_mart_by_year(spark: SparkSession, tables, output_path: str) -> DataFrame:
    """Write the service mart split into one folder per calendar year, replacing only the
    years present in the input, and return the written table as read back."""
    mart = marts.service_events(tables.read("fact_service"), tables.read("dim_calendar"),
                                tables.read("dim_service_type"), tables.read("dim_car"))
    write_partitions(mart, output_path, ["calendar_year"])
    return spark.read.parquet(output_path).select(*SERVICE_EVENTS_COLUMNS)

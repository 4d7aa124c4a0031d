"""Incremental versions of the service mart and its aggregates with Structured Streaming.

Facts are read as a stream of appended Parquet files; dimensions are static tables joined
to every micro-batch. Each query keeps its progress (and aggregation state) in a checkpoint
folder, so a stopped query resumes where it left off without losing or repeating rows.
No watermark is set: late facts, whatever their date, still update their period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetcost.functions.numeric import r_round
from fleetcost.operators.windows import with_change
from fleetcost.plans import marts
from fleetcost.schemas import FACT_RENTAL, FACT_SERVICE, SERVICE_EVENTS_COLUMNS
from fleetcost.streaming.keyed_table import BATCH_COLUMN, read_table, write_batch, write_key_snapshots


SERVICE_ONCE_COLUMNS = ["service_date_id", "service_type_id", "car_id", "service_cost", "service_type_name", "producer", "model"]


def read_fact_stream(spark: SparkSession, source_dir: str, schema, file_glob: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files that land in ``source_dir`` (optionally only names matching
    ``file_glob``), each file read once."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def service_events_stream(service_stream: DataFrame, dim_calendar: DataFrame, dim_service_type: DataFrame,
                          dim_car: DataFrame, output_path: str, checkpoint_path: str,
                          available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Append every arriving fact, cleaned and joined as in the service mart, to a Parquet
    table. The file sink commits each micro-batch exactly once through its checkpoint."""
    mart = marts.service_events(service_stream, dim_calendar, dim_service_type, dim_car)
    writer = (mart.writeStream.format("parquet")
                  .option("checkpointLocation", checkpoint_path)
                  .outputMode("append"))
    return _trigger(writer, available_now, interval).start(output_path)


def _add_new_services(facts: DataFrame, dims: Sequence[DataFrame], table_path: str, batch_id: int) -> None:
    """Write the facts of one micro-batch that no earlier one brought, as the table's partition ``batch_id``."""
    spark, year = facts.sparkSession, F.floor(F.col("service_date_id") / 10000).cast("int")
    # Few facts are copies. Dealt out first, they are compared once, and a car with many facts fills no task.
    once = facts.select(*FACT_SERVICE.fieldNames()).repartition(*FACT_SERVICE.fieldNames()).distinct()
    new = marts.service_events(once, *dims, keep_date=True, keep_type=True).select(*SERVICE_ONCE_COLUMNS).withColumn("service_year", year)
    if batch_id:
        years = [r[0] for r in facts.select(year).distinct().collect()]  # copies have the same date, so other years are not read
        key = [F.col(f"new.{c}").eqNullSafe(F.col(f"earlier.{c}")) for c in FACT_SERVICE.fieldNames()]
        earlier = _services(spark, table_path).where((F.col(BATCH_COLUMN) < batch_id) & F.col("service_year").isin(years))
        new = new.alias("new").join(earlier.alias("earlier"), key, "left_anti")
    write_batch(new, table_path, batch_id, ["service_year"])


def service_once_stream(service_stream: DataFrame, dim_calendar: DataFrame, dim_service_type: DataFrame,
                        dim_car: DataFrame, output_path: str, checkpoint_path: str,
                        available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Append every arriving fact that was not delivered before, joined as in the service mart.

    Facts equal in all columns, also in an unknown cost, are one service, however far apart they arrive.
    That leaves no point at which a fact can be forgotten, so the table itself is the state: each micro-batch is
    compared with what earlier ones wrote. The checkpoint holds the progress; a micro-batch that is run again after
    a failure replaces its own partition."""
    dims = (dim_calendar, dim_service_type, dim_car)
    writer = (service_stream.writeStream.option("checkpointLocation", checkpoint_path)
                            .foreachBatch(lambda facts, batch_id: _add_new_services(facts, dims, output_path, batch_id)))
    return _trigger(writer, available_now, interval).start()


def _keyed_aggregate_stream(aggregated: DataFrame, table_path: str, checkpoint_path: str,
                            available_now: bool, interval: str | None) -> StreamingQuery:
    writer = (aggregated.writeStream.outputMode("update")
                        .option("checkpointLocation", checkpoint_path)
                        .foreachBatch(lambda rows, batch_id: write_key_snapshots(rows, table_path, batch_id)))
    return _trigger(writer, available_now, interval).start()


def _sum_state(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Streaming state per key: row count, count of known values and their exact sum."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.col(value)).alias("known"),
        F.sum(F.col(value)).alias("total"),
    )


def _strict_total():
    return F.when(F.col("known") == F.col("rows"), F.col("total"))


def monthly_activity_stream(service_stream: DataFrame, dim_calendar: DataFrame, dim_service_type: DataFrame,
                            dim_car: DataFrame, table_path: str, checkpoint_path: str,
                            available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep event count and exact cost per (month, service type) up to date."""
    mart = marts.service_events(service_stream, dim_calendar, dim_service_type, dim_car)
    state = _sum_state(mart, ["calendar_year_month", "service_type_name"], "service_cost")
    return _keyed_aggregate_stream(state, table_path, checkpoint_path, available_now, interval)


def monthly_activity_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Current monthly counts and costs (cost NULL if any cost of the group is NULL)."""
    rows = read_table(spark, table_path, ["calendar_year_month", "service_type_name"])
    return rows.select("calendar_year_month", "service_type_name",
                       F.col("rows").alias("service_cnt"),
                       _strict_total().cast("decimal(28,2)").alias("total_cost"))


def yearly_cost_stream(service_stream: DataFrame, dim_calendar: DataFrame, dim_service_type: DataFrame,
                       dim_car: DataFrame, table_path: str, checkpoint_path: str,
                       available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Keep the exact yearly service cost up to date."""
    mart = marts.service_events(service_stream, dim_calendar, dim_service_type, dim_car)
    state = _sum_state(mart, ["calendar_year"], "service_cost")
    return _keyed_aggregate_stream(state, table_path, checkpoint_path, available_now, interval)


def yearly_cost_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The cost trend over the current yearly totals (rounding and change as in the batch
    report; the change is a window over one row per year)."""
    rows = read_table(spark, table_path, ["calendar_year"])
    yearly = rows.select("calendar_year",
                         r_round(_strict_total().cast("double") / F.lit(1000.0), 1).alias("service_cost_k"))
    return with_change(yearly, "service_cost_k", "calendar_year").select(
        "calendar_year", "service_cost_k", "yoy_change")


def rental_income_stream(rental_stream: DataFrame, dim_calendar: DataFrame, dim_car: DataFrame,
                         table_path: str, checkpoint_path: str, available_now: bool = True,
                         interval: str | None = None) -> StreamingQuery:
    """Keep the exact rental income per payment year up to date."""
    income = marts.rental_income(rental_stream, dim_calendar, dim_car)
    state = _sum_state(income, ["payment_year"], "rental_amount")
    return _keyed_aggregate_stream(state, table_path, checkpoint_path, available_now, interval)


def rental_income_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Current income in thousands per payment year (NULL if any amount is NULL)."""
    rows = read_table(spark, table_path, ["payment_year"])
    return rows.select("payment_year", (_strict_total().cast("double") / F.lit(1000.0)).alias("income_k"))


def service_mart_table(spark: SparkSession, output_path: str) -> DataFrame:
    """The streamed service mart as committed so far."""
    return spark.read.parquet(output_path).select(*SERVICE_EVENTS_COLUMNS)


def _services(spark: SparkSession, output_path: str) -> DataFrame:
    """The distinct services with the partitions they are in; a table without any row can be read too."""
    schema = ("service_date_id int, service_type_id int, car_id long, service_cost decimal(18,2), service_type_name string, "
              f"producer string, model string, {BATCH_COLUMN} long, service_year int")
    return spark.read.schema(schema).parquet(output_path)


def service_once_table(spark: SparkSession, output_path: str) -> DataFrame:
    """The table of distinct services as committed so far."""
    return _services(spark, output_path).select(*SERVICE_ONCE_COLUMNS)


SOURCE_SCHEMAS = {"fact_service": FACT_SERVICE, "fact_rental": FACT_RENTAL}

__all__ = ["read_fact_stream", "service_events_stream", "monthly_activity_stream", "yearly_cost_stream",
           "rental_income_stream", "monthly_activity_table", "yearly_cost_table", "rental_income_table",
           "service_mart_table", "service_once_stream", "service_once_table", "SOURCE_SCHEMAS"]

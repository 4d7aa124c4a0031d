"""One entry point per report query: ``job(spark, tables_dir, **parameters) -> DataFrame``.

``tables_dir`` holds the five warehouse tables as ``<table>.parquet``. Each job reads them
with their declared schemas, builds the marts it needs (restricted to the years it needs,
which reaches the fact scans) and returns the query's DataFrame without running it, except
jobs whose purpose is to write datasets; those write and return what they wrote.
Parameters default to the fleet report's own choices (previous year 2021, current year
2022, monthly detail for 2021 and 2022).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetcost.operators.categories import category_levels as levels_of
from fleetcost.operators.categories import encode_categories as encode
from fleetcost.plans import activity, breakdowns, cars, marts, publish, quality, receivables, sketches, spelling, spending, trends, usage
from fleetcost.schemas import FACT_RENTAL, FACT_SERVICE
from fleetcost.session import scratch_path
from fleetcost.sources.sinks import write_dataset
from fleetcost.sources.tables import ParquetTables
from fleetcost.sources.warehouse import extract_service_facts, snapshot_tables
from fleetcost.streaming import service_streams as streams

PREV_YEAR = 2021
CUR_YEAR = 2022
MONTH_YEARS = (2021, 2022)
CATEGORY_COLUMNS = ["service_type_name", "month_name", "fuel_type", "producer", "model"]
CATEGORY_CODES = {"service_type_name": "service_type_code", "fuel_type": "fuel_type_code",
                  "producer": "producer_code", "model": "model_code"}


def _tables(spark: SparkSession, tables_dir: str) -> ParquetTables:
    return ParquetTables(spark, tables_dir)


def _service(spark: SparkSession, tables_dir: str, years: Iterable[int] | None = None) -> DataFrame:
    t = _tables(spark, tables_dir)
    return marts.service_events(t.read("fact_service"), t.read("dim_calendar"), t.read("dim_service_type"),
                                t.read("dim_car"), years=years)


def _income(spark: SparkSession, tables_dir: str, payment_years: Iterable[int] | None = None) -> DataFrame:
    t = _tables(spark, tables_dir)
    return marts.rental_income(t.read("fact_rental"), t.read("dim_calendar"), t.read("dim_car"),
                               payment_years=payment_years)


def _months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.calendar_months(_tables(spark, tables_dir).read("dim_calendar"))


# --- marts -----------------------------------------------------------------------------------

def calendar_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One cleaned row per calendar month with its short label."""
    return _months(spark, tables_dir)


def service_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned service mart."""
    return _service(spark, tables_dir)


def rental_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned income mart, dated by payment deadline."""
    return _income(spark, tables_dir)


def clean_car_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The car dimension with fuel recodes and whitespace removal applied."""
    return marts.clean_car_dimension(_tables(spark, tables_dir).read("dim_car"))


def _dated_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service mart with the day of each event."""
    t = _tables(spark, tables_dir)
    return marts.service_events(t.read("fact_service"), t.read("dim_calendar"), t.read("dim_service_type"),
                                t.read("dim_car"), keep_date=True)


# --- yearly trends -----------------------------------------------------------------------------

def cost_two_years(spark: SparkSession, tables_dir: str, prev: int = PREV_YEAR, cur: int = CUR_YEAR) -> DataFrame:
    return trends.cost_two_years(_service(spark, tables_dir, [prev, cur]), prev, cur)


def cost_two_years_by_type(spark: SparkSession, tables_dir: str, prev: int = PREV_YEAR,
                           cur: int = CUR_YEAR) -> DataFrame:
    return trends.cost_two_years_by_type(_service(spark, tables_dir, [prev, cur]), prev, cur)


def cost_yoy_by_type(spark: SparkSession, tables_dir: str, prev: int = PREV_YEAR, cur: int = CUR_YEAR) -> DataFrame:
    return trends.cost_yoy_by_type(_service(spark, tables_dir), prev, cur)


def cost_headline(spark: SparkSession, tables_dir: str, prev: int = PREV_YEAR, cur: int = CUR_YEAR) -> DataFrame:
    return trends.cost_headline(_service(spark, tables_dir, [prev, cur]), prev, cur)


def cost_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.cost_trend(_service(spark, tables_dir))


def cost_trend_previous_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.cost_trend(_service(spark, tables_dir), base="previous")


def cost_trend_skip_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.cost_trend(_service(spark, tables_dir), skip_nulls=True)


def cost_trend_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.cost_trend_by(_service(spark, tables_dir), "service_type_name")


def cost_trend_by_producer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.cost_trend_by(_service(spark, tables_dir), "producer")


def cost_trend_by_fuel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.cost_trend_by(_service(spark, tables_dir), "fuel_type")


def cost_by_year_and_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.cost_by_year_and_type(_service(spark, tables_dir))


def service_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.service_type_share(_service(spark, tables_dir))


def stack_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.stack_offsets(_service(spark, tables_dir))


def income_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.income_by_year(_income(spark, tables_dir))


def income_by_producer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.income_by_producer(_income(spark, tables_dir))


def cost_vs_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship query: what share of each year's rental income goes on servicing."""
    return trends.cost_vs_income(_service(spark, tables_dir), _income(spark, tables_dir))


def cost_vs_income_by_producer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trends.cost_vs_income_by_producer(_service(spark, tables_dir), _income(spark, tables_dir))


# --- monthly activity --------------------------------------------------------------------------

def monthly_activity_by_type(spark: SparkSession, tables_dir: str, years: Iterable[int] = MONTH_YEARS) -> DataFrame:
    years = list(years)
    return activity.monthly_activity(_service(spark, tables_dir, years), _months(spark, tables_dir),
                                     "service_type_name", years)


def monthly_activity_by_producer(spark: SparkSession, tables_dir: str,
                                 years: Iterable[int] = MONTH_YEARS) -> DataFrame:
    years = list(years)
    return activity.monthly_activity(_service(spark, tables_dir, years), _months(spark, tables_dir),
                                     "producer", years)


def monthly_activity_by_fuel(spark: SparkSession, tables_dir: str, years: Iterable[int] = MONTH_YEARS) -> DataFrame:
    years = list(years)
    return activity.monthly_activity(_service(spark, tables_dir, years), _months(spark, tables_dir),
                                     "fuel_type", years)


def monthly_count_by_producer(spark: SparkSession, tables_dir: str,
                              years: Iterable[int] = MONTH_YEARS) -> DataFrame:
    years = list(years)
    return activity.monthly_activity(_service(spark, tables_dir, years), _months(spark, tables_dir),
                                     "producer", years, with_average=False)


def income_by_month(spark: SparkSession, tables_dir: str, years: Iterable[int] = MONTH_YEARS) -> DataFrame:
    years = list(years)
    return activity.income_by_month(_income(spark, tables_dir, years), _months(spark, tables_dir), years)


def monthly_cost_vs_income(spark: SparkSession, tables_dir: str, years: Iterable[int] = MONTH_YEARS) -> DataFrame:
    years = list(years)
    return activity.monthly_cost_vs_income(_service(spark, tables_dir, years), _income(spark, tables_dir, years),
                                           _months(spark, tables_dir), years)


# --- breakdowns ----------------------------------------------------------------------------------

def cost_by_model(spark: SparkSession, tables_dir: str, year: int = CUR_YEAR) -> DataFrame:
    return breakdowns.cost_by_model(_service(spark, tables_dir, [year]), year)


def cost_by_model_mean(spark: SparkSession, tables_dir: str, year: int = CUR_YEAR) -> DataFrame:
    return breakdowns.cost_by_model(_service(spark, tables_dir, [year]), year, center="mean")


def approx_median_cost_by_model(spark: SparkSession, tables_dir: str, year: int = CUR_YEAR) -> DataFrame:
    return breakdowns.approx_median_cost_by_model(_service(spark, tables_dir, [year]), year)


def cost_by_fuel(spark: SparkSession, tables_dir: str, year: int = CUR_YEAR) -> DataFrame:
    return breakdowns.cost_by_fuel(_service(spark, tables_dir, [year]), year)


def producer_summary(spark: SparkSession, tables_dir: str, year: int = CUR_YEAR) -> DataFrame:
    return breakdowns.producer_summary(_service(spark, tables_dir, [year]), year)


def order_models_by_cost(spark: SparkSession, tables_dir: str, year: int = CUR_YEAR) -> DataFrame:
    return breakdowns.order_models_by_cost(_service(spark, tables_dir, [year]), year)


def order_producers_by_cost(spark: SparkSession, tables_dir: str, year: int = CUR_YEAR) -> DataFrame:
    return breakdowns.order_producers_by_cost(_service(spark, tables_dir, [year]), year)


def producer_fuel_share(spark: SparkSession, tables_dir: str, year: int = CUR_YEAR) -> DataFrame:
    return breakdowns.producer_fuel_share(_service(spark, tables_dir, [year]), year)


def median_cost_by_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakdowns.median_cost_by_type(_service(spark, tables_dir))


# --- cars ----------------------------------------------------------------------------------------

def cost_by_car(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cars.cost_by_car(_service(spark, tables_dir))


def top_cars(spark: SparkSession, tables_dir: str, year: int = CUR_YEAR, n: int = 6) -> DataFrame:
    return cars.top_cars(_service(spark, tables_dir, [year]), year, n)


def car_cost_table(spark: SparkSession, tables_dir: str, year: int = CUR_YEAR) -> DataFrame:
    return cars.car_cost_table(_service(spark, tables_dir, [year]), year)


def search_car_table(spark: SparkSession, tables_dir: str, search: str = "diesel", year: int = CUR_YEAR) -> DataFrame:
    return cars.search_car_table(_service(spark, tables_dir, [year]), year, search)


def page_car_table(spark: SparkSession, tables_dir: str, sort_column: str = "total_service_cost_car",
                   descending: bool = True, page: int = 1, page_size: int = 10, year: int = CUR_YEAR) -> DataFrame:
    return cars.page_car_table(_service(spark, tables_dir, [year]), year, sort_column, descending, page, page_size)


def car_history(spark: SparkSession, tables_dir: str, car_id: int = 1000) -> DataFrame:
    t = _tables(spark, tables_dir)
    # Only this car's record is joined, so its events stay where they were read, however many they are.
    car = t.read("dim_car").where(F.col("car_id") == F.lit(int(car_id)))
    return cars.car_history(marts.service_events(t.read("fact_service"), t.read("dim_calendar"), t.read("dim_service_type"), car), car_id)


def car_lifetime_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cars.car_lifetime_cost(_service(spark, tables_dir))


def cars_without_service(spark: SparkSession, tables_dir: str, year: int = CUR_YEAR) -> DataFrame:
    return cars.cars_without_service(_service(spark, tables_dir, [year]), _tables(spark, tables_dir).read("dim_car"),
                                     year)


def cost_by_car_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cars.cost_by_car_age(_service(spark, tables_dir))


def top_cars_by_producer(spark: SparkSession, tables_dir: str, year: int = CUR_YEAR, n: int = 3) -> DataFrame:
    return cars.top_cars_by_producer(_service(spark, tables_dir, [year]), year, n)


def service_interval_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cars.service_interval_days(_dated_service(spark, tables_dir))


def car_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    income = marts.rental_income(t.read("fact_rental"), t.read("dim_calendar"), t.read("dim_car"), keep_car=True)
    return cars.car_margin(_service(spark, tables_dir), income)


def service_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, cost and share of the type's events per service type and calendar month."""
    return activity.service_seasonality(_service(spark, tables_dir))


def payment_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rentals and amounts per rental year and payment term in days, with odd terms flagged."""
    t = _tables(spark, tables_dir)
    rentals = marts.rental_income(t.read("fact_rental"), t.read("dim_calendar"), t.read("dim_car"), keep_dates=True)
    return receivables.payment_terms(rentals)


def time_to_next_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long cars of each model go until their next service, those still waiting included."""
    t = _tables(spark, tables_dir)
    return cars.time_to_next_service(_dated_service(spark, tables_dir), t.read("dim_calendar"), t.read("dim_car"))


# --- controlling ---------------------------------------------------------------------------------

def unusual_service_costs(spark: SparkSession, tables_dir: str, times: int = 5) -> DataFrame:
    """Services that cost more than ``times`` what they usually do on the model, for invoice control."""
    return spending.unusual_service_costs(_dated_service(spark, tables_dir), times)


def cost_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service cost from the whole fleet down to one model's service type, for drill-down."""
    return spending.cost_rollup(_service(spark, tables_dir))


def cost_change_drivers(spark: SparkSession, tables_dir: str, prev: int = PREV_YEAR, cur: int = CUR_YEAR) -> DataFrame:
    """How much of the change in cost comes from more services, and how much from dearer ones."""
    return spending.cost_change_drivers(_service(spark, tables_dir, [prev, cur]), prev, cur)


def suggest_recodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer, model and fuel names that are probably misspelt, with the name that was meant."""
    return spelling.suggest_recodes(marts.clean_car_dimension(_tables(spark, tables_dir).read("dim_car")))


def service_cost_forecast(spark: SparkSession, tables_dir: str, year: int = CUR_YEAR) -> DataFrame:
    """Each month's expected service cost per type, for the maintenance budget of ``year``."""
    return spending.service_cost_forecast(_service(spark, tables_dir), year)


def cost_sketches(spark: SparkSession, tables_dir: str, from_month: int = 202101, to_month: int = 202212,
                  output_path: str | None = None) -> DataFrame:
    """Write the monthly cost summaries of every model and read a period's percentiles from them."""
    path = output_path or scratch_path(spark, "cost-sketches")
    sketches.write_cost_sketches(_service(spark, tables_dir), path)
    return sketches.cost_percentiles(spark, path, from_month, to_month)


# --- use of the cars -----------------------------------------------------------------------------

def service_during_rental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Services dated while the car was out with a customer: repairs to bill on, or wrong dates."""
    t = _tables(spark, tables_dir)
    return usage.service_during_rental(_dated_service(spark, tables_dir), t.read("fact_rental_period"), t.read("dim_calendar"))


def fleet_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rented days beside service events per car and month."""
    t = _tables(spark, tables_dir)
    return usage.fleet_utilisation(_dated_service(spark, tables_dir), t.read("fact_rental_period"), t.read("dim_calendar"), t.read("dim_car"))


def cost_per_rental_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Service cost per rented day for each model and year."""
    t = _tables(spark, tables_dir)
    return usage.cost_per_rental_day(fleet_utilisation(spark, tables_dir), t.read("dim_calendar"), t.read("dim_car"))


def peak_cars_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most cars of each producer out on one day of every month, for sizing the fleet."""
    t = _tables(spark, tables_dir)
    return usage.peak_cars_out(t.read("fact_rental_period"), t.read("dim_calendar"), t.read("dim_car"))


def service_due(spark: SparkSession, tables_dir: str, day: int = CUR_YEAR * 10000 + 1231) -> DataFrame:
    """Days and rented days since each car's last service of each type, to call in the right cars."""
    t = _tables(spark, tables_dir)
    dims = {name: t.read(name) for name in ("dim_calendar", "dim_car", "dim_service_type")}
    service = marts.service_events(t.read("fact_service"), **dims, keep_date=True, keep_type=True)
    return usage.service_due(service, t.read("fact_rental_period"), **dims, day=day)


def next_service_after_rental(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The car's next service after each returned rental, with its delay and cost."""
    t = _tables(spark, tables_dir)
    return usage.next_service_after_rental(_dated_service(spark, tables_dir), t.read("fact_rental_period"), t.read("dim_calendar"), t.read("dim_car"))


# --- categories ----------------------------------------------------------------------------------

def category_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return levels_of(_service(spark, tables_dir), CATEGORY_COLUMNS)


def encode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode(_service(spark, tables_dir), CATEGORY_CODES)


# --- input checks --------------------------------------------------------------------------------

def star_schema_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return quality.star_schema_checks(t.read("fact_service"), t.read("fact_rental"), t.read("dim_calendar"),
                                      t.read("dim_service_type"), t.read("dim_car"))


def duplicate_service_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_service_rows(_tables(spark, tables_dir).read("fact_service"))


def service_quarantine(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the service facts the mart drops, with reasons, and return the written rows."""
    t = _tables(spark, tables_dir)
    rows = quality.service_quarantine(t.read("fact_service"), t.read("dim_calendar"), t.read("dim_service_type"),
                                      t.read("dim_car"))
    path = output_path or scratch_path(spark, "service-quarantine")
    write_dataset(rows, path)
    return spark.read.parquet(path)


def rental_quarantine(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the rentals the income mart drops, with reasons, and return the written rows."""
    t = _tables(spark, tables_dir)
    rows = quality.rental_quarantine(t.read("fact_rental"), t.read("dim_calendar"), t.read("dim_car"))
    path = output_path or scratch_path(spark, "rental-quarantine")
    write_dataset(rows, path)
    return spark.read.parquet(path)


# --- writing jobs --------------------------------------------------------------------------------

def publish_report(spark: SparkSession, tables_dir: str, output_dir: str | None = None, prev: int = PREV_YEAR,
                   cur: int = CUR_YEAR, years: Iterable[int] = MONTH_YEARS,
                   partition_by: Mapping[str, str] | None = None) -> DataFrame:
    """Write every report query as a dataset; ``partition_by`` names a column to split a query's dataset by."""
    return publish.publish_report(spark, tables_dir, output_dir or scratch_path(spark, "report"), prev, cur, years,
                                  partition_by)


def publish_by_producer(spark: SparkSession, tables_dir: str, output_dir: str | None = None, cur: int = CUR_YEAR,
                        years: Iterable[int] = MONTH_YEARS) -> DataFrame:
    """Write the producer-level results split by producer; returns the rows written for each."""
    return publish.publish_by_producer(spark, _tables(spark, tables_dir), output_dir or scratch_path(spark, "by-producer"), cur, years)


def service_mart_by_year(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    return publish.service_mart_by_year(spark, _tables(spark, tables_dir),
                                        output_path or scratch_path(spark, "service-mart"))


def warehouse_snapshot(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    return snapshot_tables(spark, _tables(spark, tables_dir), output_dir or scratch_path(spark, "snapshot"))


def warehouse_service_extract(spark: SparkSession, tables_dir: str, output_path: str | None = None,
                              slices: int = 16) -> DataFrame:
    return extract_service_facts(spark, _tables(spark, tables_dir), output_path or scratch_path(spark, "extract"),
                                 slices)


# --- streaming -----------------------------------------------------------------------------------

def _run_stream(spark: SparkSession, tables_dir: str, table: str, start, work: str | None) -> str:
    """Stream the files of ``table``, one or many, to completion; returns the work folder. A
    later run with the same folder only reads files that have arrived since."""
    work = work or scratch_path(spark, f"{table}-stream")
    schema = FACT_SERVICE if table == "fact_service" else FACT_RENTAL
    # A pattern, because a plain path to stream from must be a folder; it fits one file and a folder of files.
    source = streams.read_fact_stream(spark, f"{tables_dir}/{table}.parque[t]", schema)
    query = start(source, f"{work}/table", f"{work}/checkpoint")
    query.awaitTermination()
    return work


def service_events_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    t = _tables(spark, tables_dir)
    dims = (t.read("dim_calendar"), t.read("dim_service_type"), t.read("dim_car"))
    work = _run_stream(spark, tables_dir, "fact_service",
                       lambda src, out, ck: streams.service_events_stream(src, *dims, out, ck), work)
    return streams.service_mart_table(spark, f"{work}/table")


def monthly_activity_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    t = _tables(spark, tables_dir)
    dims = (t.read("dim_calendar"), t.read("dim_service_type"), t.read("dim_car"))
    work = _run_stream(spark, tables_dir, "fact_service",
                       lambda src, out, ck: streams.monthly_activity_stream(src, *dims, out, ck), work)
    return streams.monthly_activity_table(spark, f"{work}/table")


def yearly_cost_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    t = _tables(spark, tables_dir)
    dims = (t.read("dim_calendar"), t.read("dim_service_type"), t.read("dim_car"))
    work = _run_stream(spark, tables_dir, "fact_service",
                       lambda src, out, ck: streams.yearly_cost_stream(src, *dims, out, ck), work)
    return streams.yearly_cost_table(spark, f"{work}/table")


def rental_income_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    t = _tables(spark, tables_dir)
    dims = (t.read("dim_calendar"), t.read("dim_car"))
    work = _run_stream(spark, tables_dir, "fact_rental",
                       lambda src, out, ck: streams.rental_income_stream(src, *dims, out, ck), work)
    return streams.rental_income_table(spark, f"{work}/table")


def service_once_stream(spark: SparkSession, tables_dir: str, work: str | None = None) -> DataFrame:
    """Stream the facts into a table in which those delivered more than once stand once."""
    t = _tables(spark, tables_dir)
    dims = (t.read("dim_calendar"), t.read("dim_service_type"), t.read("dim_car"))
    work = _run_stream(spark, tables_dir, "fact_service",
                       lambda src, out, ck: streams.service_once_stream(src, *dims, out, ck), work)
    return streams.service_once_table(spark, f"{work}/table")

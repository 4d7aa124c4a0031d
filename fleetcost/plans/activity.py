"""Monthly activity completed against the calendar: every month appears, empty ones once."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.functions.aggregates import thousands
from fleetcost.functions.numeric import divide, percent_of, r_round
from fleetcost.operators.joins import complete_periods


def _months_of(months: DataFrame, years: Iterable[int]) -> DataFrame:
    return months.where(F.col("calendar_year").isin([int(y) for y in years]))


def monthly_activity(service: DataFrame, months: DataFrame, category: str, years: Iterable[int],
                     with_average: bool = True) -> DataFrame:
    """Monthly cost (thousands, one place), event count and average cost per ``category``.

    The average is taken from the *rounded* monthly cost: ``round(k * 1000 / count, 1)``.
    Aggregates are right-joined to the months of ``years``: a month without events becomes
    exactly one row with a NULL category, NULL cost and count 0. Sorted by month.
    """
    years = [int(y) for y in years]
    events = service.where(F.col("calendar_year").isin(years))
    agg = events.groupBy("calendar_year_month", category).agg(
        r_round(thousands("service_cost"), 1).alias("service_cost_k"),
        F.count(F.lit(1)).alias("service_cnt"),
    )
    measures = ["service_cost_k", "service_cnt"]
    if with_average:
        agg = agg.withColumn(
            "avg_cost", r_round(divide(F.col("service_cost_k") * F.lit(1000.0), F.col("service_cnt")), 1))
        measures.append("avg_cost")
    periods = _months_of(months, years).select(
        "calendar_year_month", "calendar_year", "calendar_month", "month_name", "short_date")
    completed = complete_periods(agg, periods, "calendar_year_month")
    return (completed
            .withColumn("service_cnt", F.coalesce(F.col("service_cnt"), F.lit(0).cast("long")))
            .select("calendar_year_month", category, *measures,
                    "calendar_year", "calendar_month", "month_name", "short_date")
            .orderBy("calendar_year_month"))


def income_by_month(income: DataFrame, months: DataFrame, years: Iterable[int]) -> DataFrame:
    """Monthly rental income (thousands, unrounded) and rental count for ``years``; months
    without income appear with NULL income and count 0."""
    years = [int(y) for y in years]
    agg = (income.where(F.col("payment_year").isin(years))
                 .groupBy(F.col("payment_year_month").alias("calendar_year_month"))
                 .agg(thousands("rental_amount").alias("income_k"),
                      F.count(F.lit(1)).alias("rental_cnt")))
    periods = _months_of(months, years).select("calendar_year_month", "calendar_year", "calendar_month",
                                               "short_date")
    return (complete_periods(agg, periods, "calendar_year_month")
            .withColumn("rental_cnt", F.coalesce(F.col("rental_cnt"), F.lit(0).cast("long")))
            .select("calendar_year_month", "income_k", "rental_cnt", "calendar_year", "calendar_month",
                    "short_date")
            .orderBy("calendar_year_month"))


def monthly_cost_vs_income(service: DataFrame, income: DataFrame, months: DataFrame,
                           years: Iterable[int]) -> DataFrame:
    """Per month of ``years``: service cost (thousands, one place), income (thousands) and
    the cost as a percentage of income. Both facts are aggregated before they meet."""
    years = [int(y) for y in years]
    cost = (service.where(F.col("calendar_year").isin(years))
                   .groupBy("calendar_year_month")
                   .agg(r_round(thousands("service_cost"), 1).alias("service_cost_k")))
    inc = (income.where(F.col("payment_year").isin(years))
                 .groupBy(F.col("payment_year_month").alias("calendar_year_month"))
                 .agg(thousands("rental_amount").alias("income_k")))
    periods = _months_of(months, years).select("calendar_year_month")
    joined = periods.join(cost, "calendar_year_month", "left").join(inc, "calendar_year_month", "left")
    return (joined.select("calendar_year_month", "service_cost_k", "income_k",
                          percent_of(F.col("service_cost_k"), F.col("income_k")).alias("cost_of_rev"))
                  .orderBy("calendar_year_month"))


def service_seasonality(service: DataFrame) -> DataFrame:
    """Per service type and calendar month (1-12), over all years of the mart: the years with
    at least one event in that month, the event count, the cost in thousands (one place,
    NULL if any cost is NULL), the mean events per such year and the month's share of the
    type's events in percent. Shows when the workshop's load peaks (tire changes in spring
    and autumn) for capacity planning.

    Events are first reduced per (type, month, year) with map-side combining; the share is a
    window over at most twelve rows per type.
    """
    per_year = service.groupBy("service_type_name", "calendar_month", "calendar_year").agg(
        F.count(F.lit(1)).alias("_events"),
        F.count("service_cost").alias("_known"),
        F.sum("service_cost").alias("_cost"),
    )
    per_month = per_year.groupBy("service_type_name", "calendar_month").agg(
        F.count(F.lit(1)).alias("years"),
        F.sum("_events").alias("services"),
        F.when(F.sum("_known") == F.sum("_events"), F.sum("_cost")).alias("_cost"),
    )
    of_type = F.sum("services").over(Window.partitionBy("service_type_name"))
    return per_month.select(
        "service_type_name", "calendar_month", "years", "services",
        r_round(F.col("_cost").cast("double") / F.lit(1000.0), 1).alias("service_cost_k"),
        divide(F.col("services"), F.col("years")).alias("mean_services_per_year"),
        percent_of(F.col("services"), of_type).alias("share_of_type_pct"),
    )

"""Yearly cost trends, year-over-year change and cost as a share of rental income.

Each query aggregates first (map-side combined) and only then applies windows, so a window
sees one row per year (or per year and category), never raw events.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.functions.aggregates import sum_skipping_nulls_thousands, thousands
from fleetcost.functions.numeric import percent_of, r_round
from fleetcost.operators.aggregation import period_totals, strict_window_sum_rounded
from fleetcost.operators.joins import align_measures
from fleetcost.operators.presentation import stack_offsets as stack
from fleetcost.operators.windows import with_change


def yearly_cost(service: DataFrame, keys: Sequence[str] = (), skip_nulls: bool = False) -> DataFrame:
    """Service cost in thousands per year (and ``keys``), rounded to one place.

    The sum is exact (decimal) and NULL if any cost of the group is NULL, unless
    ``skip_nulls`` is set, in which case unknown costs are ignored.
    """
    k = sum_skipping_nulls_thousands("service_cost") if skip_nulls else thousands("service_cost")
    return service.groupBy(*keys, "calendar_year").agg(r_round(k, 1).alias("service_cost_k"))


def cost_trend(service: DataFrame, base: str = "current", skip_nulls: bool = False) -> DataFrame:
    """Cost in every year with its change against the preceding present year.

    ``base="current"`` divides the change by the current year's cost (the report's
    definition); ``base="previous"`` by the previous year's.
    """
    yearly = yearly_cost(service, skip_nulls=skip_nulls)
    return (with_change(yearly, "service_cost_k", "calendar_year", base=base)
            .select("calendar_year", "service_cost_k", "yoy_change"))


def cost_trend_by(service: DataFrame, key: str, base: str = "current") -> DataFrame:
    """Cost per ``key`` and year with the change within the same ``key`` (NULL a group)."""
    yearly = yearly_cost(service, [key])
    return (with_change(yearly, "service_cost_k", "calendar_year", partition=[key], base=base)
            .select(key, "calendar_year", "service_cost_k", "yoy_change"))


def cost_two_years(service: DataFrame, prev: int, cur: int) -> DataFrame:
    """Cost in two years; the change is taken between those two rows only."""
    return cost_trend(service.where(F.col("calendar_year").isin(prev, cur)))


def cost_two_years_by_type(service: DataFrame, prev: int, cur: int) -> DataFrame:
    """Cost per service type in two years, years filtered *before* the change is taken, so
    each type's earlier year has change 0."""
    return cost_trend_by(service.where(F.col("calendar_year").isin(prev, cur)), "service_type_name")


def cost_yoy_by_type(service: DataFrame, prev: int, cur: int) -> DataFrame:
    """Cost per service type in two years, the change taken against the type's preceding
    year in all history and only then filtered, so ``prev`` carries a real change."""
    return cost_trend_by(service, "service_type_name").where(F.col("calendar_year").isin(prev, cur))


def cost_headline(service: DataFrame, prev: int, cur: int) -> DataFrame:
    """One row: the two years' costs (sums of the rounded per-type costs), their difference
    and the change in percent of the current year, rounded to two places."""
    per_type = cost_yoy_by_type(service, prev, cur)
    totals = period_totals(per_type, "calendar_year", "service_cost_k",
                           {"prev_cost_k": prev, "cur_cost_k": cur})
    change = F.col("cur_cost_k") - F.col("prev_cost_k")
    return totals.select(
        "prev_cost_k", "cur_cost_k",
        change.alias("change_k"),
        r_round(percent_of(change, F.col("cur_cost_k")), 2).alias("change_pct"),
    )


def income_by_year(income: DataFrame) -> DataFrame:
    """Rental income in thousands per payment year, unrounded (a NULL year is its own row)."""
    return income.groupBy("payment_year").agg(thousands("rental_amount").alias("income_k"))


def income_by_producer(income: DataFrame) -> DataFrame:
    """Rental income in thousands and rental count per producer and payment year."""
    return income.groupBy("producer", "payment_year").agg(
        thousands("rental_amount").alias("income_k"),
        F.count(F.lit(1)).alias("rental_cnt"),
    )


def cost_vs_income(service: DataFrame, income: DataFrame) -> DataFrame:
    """Yearly cost, its change, and the cost as a percentage of the same year's income.

    Each fact is aggregated on its own before they meet, so the join pairs one row per
    year with one row per year. Years with income but no service are absent; the share is
    never filled (NULL without income, an infinity or NaN on zero income).
    """
    joined = align_measures(cost_trend(service), income_by_year(income), "calendar_year", "payment_year")
    return joined.select(
        "calendar_year", "service_cost_k", "income_k", "yoy_change",
        percent_of(F.col("service_cost_k"), F.col("income_k")).alias("cost_of_rev"),
    )


def cost_vs_income_by_producer(service: DataFrame, income: DataFrame) -> DataFrame:
    """Cost, income and cost share per producer and year (NULL producer matching NULL)."""
    cost = yearly_cost(service, ["producer"])
    inc = (income.groupBy("producer", "payment_year")
                 .agg(thousands("rental_amount").alias("income_k"))
                 .withColumnRenamed("producer", "_inc_producer"))
    joined = cost.join(
        inc,
        cost["producer"].eqNullSafe(inc["_inc_producer"]) & (cost["calendar_year"] == inc["payment_year"]),
        "left",
    )
    return joined.select(
        "producer", "calendar_year", "service_cost_k", "income_k",
        percent_of(F.col("service_cost_k"), F.col("income_k")).alias("cost_of_rev"),
    )


def cost_by_year_and_type(service: DataFrame) -> DataFrame:
    """Cost per year and service type; years are ranked by how many types they have (most
    first, ties by earlier year), every row of a year carrying its rank."""
    per_type = yearly_cost(service, ["service_type_name"])
    # Windows over the aggregate instead of a join with its own year counts, so the facts
    # are scanned once. The rows number years times service types, both bounded by their
    # dimensions, so the single ordered window is fine. A dense rank on (types, year) is the
    # row number of the year among years; a NULL year is ranked, then dropped.
    types = F.count(F.lit(1)).over(Window.partitionBy("calendar_year"))
    by_types = Window.orderBy(F.col("_types").desc(), F.col("calendar_year").asc())
    return (per_type.withColumn("_types", types)
                    .withColumn("year_rank", F.dense_rank().over(by_types))
                    .where(F.col("calendar_year").isNotNull())
                    .select("calendar_year", "service_type_name", "service_cost_k", "year_rank"))


def service_type_share(service: DataFrame) -> DataFrame:
    """Each service type's percentage of its year's cost (the year's total adds the rounded
    per-type costs; NULL if any of them is NULL)."""
    per_type = cost_trend_by(service, "service_type_name")
    year_total = strict_window_sum_rounded("service_cost_k", Window.partitionBy("calendar_year"))
    return per_type.withColumn("_year_k", year_total).select(
        "calendar_year", "service_type_name", "service_cost_k",
        percent_of(F.col("service_cost_k"), F.col("_year_k")).alias("share_pct"),
    )


def stack_offsets(service: DataFrame) -> DataFrame:
    """Stacked-bar bounds and label positions of yearly cost per service type."""
    per_type = cost_trend_by(service, "service_type_name").select(
        "calendar_year", "service_type_name", "service_cost_k")
    return stack(per_type, "calendar_year", "service_type_name", "service_cost_k").select(
        "calendar_year", "service_type_name", "service_cost_k", "lower", "upper", "label_y")

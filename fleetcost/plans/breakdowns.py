"""Child-and-parent cost breakdowns: per model or fuel type, with the producer's figures.

The report labels a rounded *median* as a "mean" of service cost; these queries keep its
column names and compute what it computes. ``center="mean"`` gives the arithmetic mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.functions.aggregates import strict_mean, thousands
from fleetcost.functions.numeric import percent_of, r_round
from fleetcost.operators.aggregation import (approx_median, median_stats, strict_window_mean,
                                             strict_window_sum_rounded)
from fleetcost.operators.ordering import order_by_measure, positions


def cost_breakdown(service: DataFrame, child: str, year: int | None = None, center: str = "median") -> DataFrame:
    """Per (producer, ``child``, year): total cost in thousands (one place) and the rounded
    median (or mean) event cost; per (producer, year): the sum of the rounded child totals
    and the unweighted mean of the child centres, rounded to one place. Any NULL cost makes
    its group's figures NULL, and a NULL child figure its producer's.
    """
    events = service if year is None else service.where(F.col("calendar_year") == F.lit(int(year)))
    keys = ["producer", child, "calendar_year"]
    if center == "median":
        stats = median_stats(events, keys, "service_cost").select(
            *keys,
            r_round(F.col("total").cast("double") / F.lit(1000.0), 1).alias("_k"),
            r_round(F.col("median"), 0).alias("_center"),
        )
    elif center == "mean":
        stats = events.groupBy(*keys).agg(
            r_round(thousands("service_cost"), 1).alias("_k"),
            r_round(strict_mean("service_cost"), 0).alias("_center"),
        )
    else:
        raise ValueError(f"center must be 'median' or 'mean', not {center!r}")
    producer = Window.partitionBy("producer", "calendar_year")
    with_parent = stats.select(
        *keys, "_k", "_center",
        strict_window_sum_rounded("_k", producer).alias("_producer_k"),
        strict_window_mean("_center", producer).alias("_producer_center"),
    )
    return with_parent.select(
        "producer", child, "calendar_year",
        F.col("_k").alias(f"service_cost_{child}_k"),
        F.col("_center").alias(f"mean_service_cost_{child}"),
        F.col("_producer_k").alias("service_cost_producer_k"),
        r_round("_producer_center", 1).alias("mean_service_cost_producer"),
    )


def cost_by_model(service: DataFrame, year: int | None = None, center: str = "median") -> DataFrame:
    """Model-level breakdown of service cost (see ``cost_breakdown``)."""
    return cost_breakdown(service, "model", year, center)


def cost_by_fuel(service: DataFrame, year: int | None = None, center: str = "median") -> DataFrame:
    """Fuel-type breakdown of service cost (see ``cost_breakdown``)."""
    return cost_breakdown(service, "fuel_type", year, center)


def producer_summary(service: DataFrame, year: int) -> DataFrame:
    """One row per producer for a year, costliest (by mean of model medians) first; the
    year stays the first column."""
    models = cost_by_model(service, year)
    return (models.select("calendar_year", "producer", "service_cost_producer_k", "mean_service_cost_producer")
                  .distinct()
                  .orderBy(F.col("mean_service_cost_producer").desc_nulls_last(),
                           F.col("producer").asc_nulls_last()))


def order_models_by_cost(service: DataFrame, year: int) -> DataFrame:
    """Models ordered as the model chart orders them: by the ascending mean of their
    producers' yearly cost (NULLs ignored in the mean, NULL means last, ties by model)."""
    # Only the producer totals are used; see ``producer_fuel_share``.
    models = cost_by_model(service, year, center="mean")
    ordered = order_by_measure(models, "model", "service_cost_producer_k")
    return ordered.select("model", F.col("mean_service_cost_producer_k").alias("mean_cost_k"), "position")


def order_producers_by_cost(service: DataFrame, year: int) -> DataFrame:
    """Producers by ascending yearly cost (NULL last, ties by producer), numbered from 1."""
    producers = cost_by_model(service, year, center="mean").select("producer", "service_cost_producer_k").distinct()
    return positions(producers, [F.col("service_cost_producer_k").asc_nulls_last(), F.col("producer").asc_nulls_last()])


def producer_fuel_share(service: DataFrame, year: int) -> DataFrame:
    """Each fuel type's percentage of its producer's (rounded) yearly cost."""
    # Only the totals are used, and they do not depend on the centre; the mean skips the
    # median's sorting work.
    fuels = cost_by_fuel(service, year, center="mean")
    return fuels.select(
        "producer", "fuel_type", "calendar_year", "service_cost_fuel_type_k", "service_cost_producer_k",
        percent_of(F.col("service_cost_fuel_type_k"), F.col("service_cost_producer_k")).alias("share_pct"),
    )


def median_cost_by_type(service: DataFrame) -> DataFrame:
    """Rounded exact median event cost and event count per service type and year."""
    stats = median_stats(service, ["service_type_name", "calendar_year"], "service_cost")
    return stats.select(
        "service_type_name", "calendar_year",
        r_round(F.col("median"), 0).alias("median_cost"),
        F.col("n_rows").alias("service_cnt"),
    )


def approx_median_cost_by_model(service: DataFrame, year: int | None = None, accuracy: int = 10_000) -> DataFrame:
    """Per model and year: exact total cost in thousands (one place) and an approximate
    median event cost from a bounded sketch, for groups too large for an exact median."""
    events = service if year is None else service.where(F.col("calendar_year") == F.lit(int(year)))
    return events.groupBy("producer", "model", "calendar_year").agg(
        r_round(thousands("service_cost"), 1).alias("service_cost_model_k"),
        approx_median("service_cost", accuracy).alias("approx_median_cost"),
    )


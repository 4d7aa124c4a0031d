"""The three cleaned marts every report query starts from, and the cleaned car dimension.

Dimensions are cleaned *before* they are joined, so the regular expressions run once per
dimension row instead of once per fact row. Facts come first in each join and dimensions
are attached to them (see ``operators.joins``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcost.functions.text import (FUEL_TYPE_RECODES, SERVICE_TYPE_RECODES, month_label, recode,
                                      strip_whitespace)
from fleetcost.operators.joins import attach_cars, existence_join
from fleetcost.schemas import CALENDAR_MONTHS_COLUMNS, RENTAL_INCOME_COLUMNS, SERVICE_EVENTS_COLUMNS


def clean_car_dimension(dim_car: DataFrame) -> DataFrame:
    """The car dimension with fuel typos recoded and all ASCII whitespace removed.

    ``diesle`` -> ``Diesel`` and ``Petol`` -> ``Petrol`` match exactly and run before the
    whitespace removal, so a padded ``'diesle '`` ends as ``diesle``. Producer, model and fuel
    lose every ASCII whitespace character, inner ones too (``Halden Motor`` -> ``HaldenMotor``);
    U+00A0 and case are kept.
    """
    return dim_car.select(
        "car_id",
        strip_whitespace("producer").alias("producer"),
        strip_whitespace("model").alias("model"),
        strip_whitespace(recode("fuel_type", FUEL_TYPE_RECODES)).alias("fuel_type"),
        "production_year",
    )


def calendar_months(dim_calendar: DataFrame) -> DataFrame:
    """One row per calendar month with a short label such as ``Jan'21``.

    The label takes the first three characters of the month name as stored; then whitespace
    is removed from the name and the label, and months are de-duplicated after cleaning, so
    names differing only in padding give one row.
    """
    labelled = dim_calendar.select(
        "calendar_year", "calendar_month", "calendar_year_month",
        strip_whitespace("month_name").alias("month_name"),
        strip_whitespace(month_label(F.col("month_name"), F.col("calendar_year"))).alias("short_date"),
    )
    return (labelled.groupBy("calendar_year", "calendar_month", "calendar_year_month", "month_name")
                    .agg(F.min("short_date").alias("short_date"))
                    .select(*CALENDAR_MONTHS_COLUMNS))


def _date_id_filter(column: str, years: Iterable[int]) -> Column:
    """Date-id ranges (``yyyymmdd``) of whole years, a form the Parquet reader can push down."""
    cond = F.lit(False)
    for y in sorted(set(years)):
        cond = cond | F.col(column).between(y * 10000, y * 10000 + 1231)
    return cond


def service_events(fact_service: DataFrame, dim_calendar: DataFrame, dim_service_type: DataFrame,
                   dim_car: DataFrame, years: Iterable[int] | None = None, keep_date: bool = False,
                   keep_type: bool = False) -> DataFrame:
    """The service mart: one row per service fact matching a calendar day, a service type
    and a car; repeated facts stay repeated and unmatched facts drop.

    Service type names are recoded (``oil service`` -> ``Oil service``, ``tire change`` ->
    ``Tire change``) and never stripped. Month name, fuel, producer and model lose all ASCII
    whitespace. Costs, ids and calendar integers are copied, NULL costs included.

    ``years`` restricts the mart to those calendar years. The restriction is applied to the
    calendar and, as one date-id range per year, to the fact scan itself, where
    Parquet skips row groups outside them. ``keep_date`` appends the event's ``service_date_id``,
    ``keep_type`` its ``service_type_id``.
    """
    calendar = dim_calendar.select(
        F.col("date_id").alias("service_date_id"),
        "calendar_month", "calendar_year", "calendar_year_month",
        strip_whitespace("month_name").alias("month_name"),
    )
    facts = fact_service.select("service_date_id", "service_type_id", "car_id", "service_cost")
    if years is not None:
        years = [int(y) for y in years]
        calendar = calendar.where(F.col("calendar_year").isin(years))
        facts = facts.where(_date_id_filter("service_date_id", years))
    types = dim_service_type.select(
        "service_type_id", recode("service_type_name", SERVICE_TYPE_RECODES).alias("service_type_name"))
    cars = clean_car_dimension(dim_car)
    joined = attach_cars(facts.join(calendar, "service_date_id").join(types, "service_type_id"), cars)
    return joined.select(*SERVICE_EVENTS_COLUMNS, *(["service_date_id"] if keep_date else []), *(["service_type_id"] if keep_type else []))


def _deadline_filter(years: Iterable[int]) -> Column:
    """Payment-deadline ranges of whole years, a form the Parquet reader can push down."""
    cond = F.lit(False)
    for y in sorted({int(y) for y in years}):
        cond = cond | F.col("payment_deadline").between(F.lit(dt.date(y, 1, 1)), F.lit(dt.date(y, 12, 31)))
    return cond


def rental_income(fact_rental: DataFrame, dim_calendar: DataFrame, dim_car: DataFrame,
                  payment_years: Iterable[int] | None = None, keep_car: bool = False, keep_dates: bool = False) -> DataFrame:
    """The income mart: one row per rental whose start day is in the calendar and whose car
    exists, dated by its payment deadline (the calendar only filters).

    ``payment_years`` keeps rentals due in those years; it is pushed into the fact scan.
    ``keep_car`` appends the rented ``car_id``; ``keep_dates`` appends ``rental_date_id`` and
    ``payment_deadline``.
    """
    rentals = fact_rental.select("rental_date_id", "car_id", "rental_amount", "payment_deadline")
    if payment_years is not None:
        rentals = rentals.where(_deadline_filter(payment_years))
    cars = dim_car.select(
        "car_id",
        strip_whitespace("producer").alias("producer"),
        strip_whitespace("model").alias("model"),
        "production_year",
    )
    joined = attach_cars(existence_join(rentals, dim_calendar, "rental_date_id", "date_id"), cars)
    year = F.year("payment_deadline")
    month = F.month("payment_deadline")
    extra = (["car_id"] if keep_car else []) + (["rental_date_id", "payment_deadline"] if keep_dates else [])
    return joined.select(
        "car_id", "rental_date_id", "payment_deadline", "rental_amount", "producer", "model", "production_year",
        year.alias("payment_year"),
        month.alias("payment_month"),
        (year * 100 + month).alias("payment_year_month"),
    ).select(*RENTAL_INCOME_COLUMNS, *extra)

"""Declared schemas of the warehouse tables and of the cleaned marts.

Money is ``DECIMAL(18,2)`` so that sums are exact and do not depend on the order in which
partitions are combined. Date ids are ``yyyymmdd`` integers.
"""

from __future__ import annotations

from pyspark.sql import types as T

DIM_CALENDAR = T.StructType([
    T.StructField("date_id", T.IntegerType()),
    T.StructField("calendar_year", T.IntegerType()),
    T.StructField("calendar_month", T.IntegerType()),
    T.StructField("calendar_year_month", T.IntegerType()),
    T.StructField("month_name", T.StringType()),
])

DIM_SERVICE_TYPE = T.StructType([
    T.StructField("service_type_id", T.IntegerType()),
    T.StructField("service_type_name", T.StringType()),
])

DIM_CAR = T.StructType([
    T.StructField("car_id", T.LongType()),
    T.StructField("producer", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("fuel_type", T.StringType()),
    T.StructField("production_year", T.IntegerType()),
])

FACT_SERVICE = T.StructType([
    T.StructField("service_date_id", T.IntegerType()),
    T.StructField("service_type_id", T.IntegerType()),
    T.StructField("car_id", T.LongType()),
    T.StructField("service_cost", T.DecimalType(18, 2)),
])

FACT_RENTAL = T.StructType([
    T.StructField("rental_date_id", T.IntegerType()),
    T.StructField("car_id", T.LongType()),
    T.StructField("rental_amount", T.DecimalType(18, 2)),
    T.StructField("payment_deadline", T.DateType()),
])

FACT_RENTAL_PERIOD = T.StructType([
    T.StructField("rental_date_id", T.IntegerType()),
    T.StructField("car_id", T.LongType()),
    T.StructField("return_date_id", T.IntegerType()),
])

# The star schema that the report is made of, and beside it the log of when rented cars came back.
TABLES = {
    "dim_calendar": DIM_CALENDAR,
    "dim_service_type": DIM_SERVICE_TYPE,
    "dim_car": DIM_CAR,
    "fact_service": FACT_SERVICE,
    "fact_rental": FACT_RENTAL,
}
READABLE_TABLES = {**TABLES, "fact_rental_period": FACT_RENTAL_PERIOD}

# Column order of the cleaned service mart (one row per accepted service event).
SERVICE_EVENTS_COLUMNS = [
    "service_type_name", "service_cost", "car_id", "calendar_month", "calendar_year",
    "calendar_year_month", "month_name", "fuel_type", "producer", "model", "production_year",
]

# Column order of the cleaned income mart (one row per accepted rental).
RENTAL_INCOME_COLUMNS = [
    "rental_amount", "producer", "model", "production_year",
    "payment_year", "payment_month", "payment_year_month",
]

CALENDAR_MONTHS_COLUMNS = [
    "calendar_year", "calendar_month", "calendar_year_month", "month_name", "short_date",
]

"""NULL, zero and shape edge cases of the report semantics, each on its own small input."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from fleetcost import jobs
from fleetcost.plans import trends
from tests.conftest import FIXTURE_CARS, SERVICE_TYPES, calendar_rows, money, write_tables


def test_zero_cost_years_give_infinite_or_zero_change(spark):
    service = spark.createDataFrame([(2020, 1000.0), (2021, 0.0), (2022, 0.0)], "calendar_year int, service_cost double")
    service = service.withColumn("service_cost", F.col("service_cost").cast("decimal(18,2)"))
    got = [r.yoy_change for r in trends.cost_trend(service).orderBy("calendar_year").collect()]
    assert got == [0.0, float("-inf"), 0.0]


def test_zero_income_gives_infinite_or_nan_share(spark):
    service = spark.createDataFrame([(2020, 1000.0), (2021, 0.0)], "calendar_year int, service_cost double")
    service = service.withColumn("service_cost", F.col("service_cost").cast("decimal(18,2)"))
    income = spark.createDataFrame([(2020, 0.0), (2021, 0.0)], "payment_year int, rental_amount double")
    income = income.withColumn("rental_amount", F.col("rental_amount").cast("decimal(18,2)"))
    got = {r.calendar_year: r.cost_of_rev for r in trends.cost_vs_income(service, income).collect()}
    assert got[2020] == float("inf") and math.isnan(got[2021])


def test_one_null_cost_makes_group_figures_null(spark, tmp_path):
    folder = write_tables(
        spark, tmp_path,
        dim_calendar=calendar_rows(dt.date(2022, 1, 1), dt.date(2022, 12, 31)),
        dim_service_type=SERVICE_TYPES, dim_car=FIXTURE_CARS,
        fact_service=[(20220110, 1, 1, money(100)), (20220111, 1, 1, None), (20220112, 2, 2, money(50))],
        fact_rental=[])
    cars = {r.car_id: r for r in jobs.cost_by_car(spark, folder).collect()}
    assert cars[1].total_service_cost_car is None and cars[1].mean_service_cost_car is None and cars[1].cnt == 2
    assert float(cars[2].total_service_cost_car) == 50.0
    models = {r.model: r for r in jobs.cost_by_model(spark, folder).collect()}
    assert models["Giulia"].service_cost_model_k is None and models["Giulia"].mean_service_cost_model is None
    assert models["Giulia"].service_cost_producer_k is None and models["Stelvio"].service_cost_producer_k is None
    assert models["Stelvio"].service_cost_model_k == 0.0  # 0.05 is a tie and goes to the even 0.0
    trend = jobs.cost_trend(spark, folder).collect()
    assert trend[0].service_cost_k is None and trend[0].yoy_change == 0.0
    skipping = jobs.cost_trend_skip_nulls(spark, folder).collect()
    assert skipping[0].service_cost_k == 0.1  # 0.15 rounds to 0.1
    medians = {r.service_type_name: r for r in jobs.median_cost_by_type(spark, folder).collect()}
    assert medians["Oil service"].median_cost is None and medians["Oil service"].service_cnt == 2


def test_headline_includes_a_third_service_type(spark, tmp_path):
    folder = write_tables(
        spark, tmp_path,
        dim_calendar=calendar_rows(dt.date(2021, 1, 1), dt.date(2022, 12, 31)),
        dim_service_type=SERVICE_TYPES + [(3, "brake check")], dim_car=FIXTURE_CARS,
        fact_service=[(20210110, 1, 1, money(1000)), (20210110, 3, 1, money(500)),
                      (20220110, 2, 1, money(2000)), (20220110, 3, 2, money(1000))],
        fact_rental=[])
    (row,) = jobs.cost_headline(spark, folder).collect()
    assert (row.prev_cost_k, row.cur_cost_k, row.change_k) == (1.5, 3.0, 1.5)
    assert row.change_pct == 50.0


def test_headline_of_a_missing_year_is_null(spark, fixture_dir):
    (row,) = jobs.cost_headline(spark, fixture_dir, prev=2019, cur=2022).collect()
    assert row.prev_cost_k is None and row.change_k is None and row.cur_cost_k == pytest.approx(3.7)


def test_empty_service_table(spark, tmp_path):
    folder = write_tables(
        spark, tmp_path,
        dim_calendar=calendar_rows(dt.date(2021, 1, 1), dt.date(2022, 12, 31)),
        dim_service_type=SERVICE_TYPES, dim_car=FIXTURE_CARS, fact_service=[], fact_rental=[])
    assert jobs.cost_trend(spark, folder).count() == 0
    months = jobs.monthly_activity_by_type(spark, folder).collect()
    assert len(months) == 24 and all(r.service_cnt == 0 and r.service_type_name is None for r in months)
    (headline,) = jobs.cost_headline(spark, folder).collect()
    assert headline.prev_cost_k is None and headline.cur_cost_k is None


def test_null_model_prints_as_na(spark, tmp_path):
    folder = write_tables(
        spark, tmp_path,
        dim_calendar=calendar_rows(dt.date(2022, 1, 1), dt.date(2022, 12, 31)),
        dim_service_type=SERVICE_TYPES, dim_car=[(1, "Fiat", None, None, None)],
        fact_service=[(20220110, 1, 1, money(10))], fact_rental=[])
    (row,) = jobs.cost_by_car(spark, folder).collect()
    assert row.producer_model == "Fiat NA" and row.age is None


def test_calendar_names_differing_in_padding_give_one_month(spark, tmp_path):
    cal = calendar_rows(dt.date(2022, 1, 1), dt.date(2022, 1, 31))
    cal = [r if r[0] % 2 else r[:4] + ("January\t",) for r in cal]
    folder = write_tables(spark, tmp_path, dim_calendar=cal)
    (row,) = jobs.calendar_months(spark, folder).collect()
    assert (row.month_name, row.short_date) == ("January", "Jan'22")

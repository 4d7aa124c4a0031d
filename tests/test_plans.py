"""Physical plans: no Python in the hot path, no cartesian products, filters reaching the
fact scan, small dimensions broadcast, top-k planned as bounded per-task work."""

from __future__ import annotations

import pytest

from fleetcost import jobs
from tests.frames import plan_text

ALL_BATCH_JOBS = [
    "service_events", "rental_income", "cost_trend", "cost_vs_income", "cost_yoy_by_type", "cost_headline",
    "monthly_activity_by_type", "income_by_month", "monthly_cost_vs_income", "cost_by_model", "cost_by_fuel",
    "producer_summary", "order_models_by_cost", "median_cost_by_type", "approx_median_cost_by_model",
    "cost_by_car", "top_cars", "car_cost_table", "search_car_table", "page_car_table", "car_history",
    "car_lifetime_cost", "cars_without_service", "top_cars_by_producer", "category_levels", "encode_categories",
    "star_schema_checks", "duplicate_service_rows", "cost_by_year_and_type", "stack_offsets",
    "service_seasonality", "payment_terms", "service_interval_days", "car_margin",
]


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.mark.parametrize("name", ALL_BATCH_JOBS)
def test_no_python_and_no_cartesian_product(spark, tables_dir, name):
    plan = plan_text(getattr(jobs, name)(spark, tables_dir))
    for forbidden in ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
                      "BroadcastNestedLoopJoin"]:
        assert forbidden not in plan, f"{name} plans {forbidden}"


def test_dimensions_are_broadcast_and_facts_scanned_once(spark, tables_dir):
    plan = plan_text(jobs.service_events(spark, tables_dir), "simple")
    assert plan.count("BroadcastHashJoin") == 3
    assert plan.count("fact_service.parquet") == 1
    assert "SortMergeJoin" not in plan


def test_contract_checks_scan_each_fact_once(spark, tables_dir):
    plan = plan_text(jobs.star_schema_checks(spark, tables_dir), "simple")
    assert plan.count("fact_service.parquet") == 1
    assert plan.count("fact_rental.parquet") == 1


@pytest.mark.parametrize("name", ["cost_by_year_and_type", "producer_fuel_share"])
def test_breakdowns_without_medians_scan_the_facts_once(spark, tables_dir, name):
    assert plan_text(getattr(jobs, name)(spark, tables_dir), "simple").count("fact_service.parquet") == 1


def test_year_filter_reaches_the_fact_scan(spark, tables_dir):
    plan = plan_text(jobs.cost_by_model(spark, tables_dir))
    scan = [line for line in plan.splitlines() if "PushedFilters" in line and "service_date_id" in line]
    assert scan and "GreaterThanOrEqual(service_date_id" in scan[0] and "LessThanOrEqual(service_date_id" in scan[0]


def test_car_filter_reaches_the_fact_scan(spark, tables_dir):
    plan = plan_text(jobs.car_history(spark, tables_dir, car_id=1000))
    assert "EqualTo(car_id,1000)" in plan


def test_top_cars_is_a_bounded_top_k(spark, tables_dir):
    assert "TakeOrderedAndProject" in plan_text(jobs.top_cars(spark, tables_dir))
    assert "TakeOrderedAndProject" in plan_text(jobs.page_car_table(spark, tables_dir))


def test_top_cars_per_producer_limits_before_the_shuffle(spark, tables_dir):
    plan = plan_text(jobs.top_cars_by_producer(spark, tables_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_income_year_filter_reaches_the_rental_scan(spark, tables_dir):
    plan = plan_text(jobs.income_by_month(spark, tables_dir))
    assert "GreaterThanOrEqual(payment_deadline" in plan


def test_fact_scan_reads_only_needed_columns(spark, tables_dir):
    plan = plan_text(jobs.duplicate_service_rows(spark, tables_dir))
    assert "ReadSchema: struct<service_date_id:int,service_type_id:int,car_id:bigint,service_cost:decimal(18,2)>" in plan
    plan = plan_text(jobs.income_by_year(spark, tables_dir))
    assert "ReadSchema: struct<rental_date_id:int,car_id:bigint,rental_amount:decimal(18,2),payment_deadline:date>" in plan
    plan = plan_text(jobs.cars_without_service(spark, tables_dir))
    assert "ReadSchema: struct<service_date_id:int,service_type_id:int,car_id:bigint>" in plan


def test_median_windows_never_span_a_whole_group(spark, tables_dir):
    # Every window that sorts costs is partitioned by group and value bucket, so a group
    # with many distinct costs is sorted in several tasks.
    plan = plan_text(jobs.median_cost_by_type(spark, tables_dir), "simple")
    windows = [line for line in plan.splitlines() if "Window [" in line and "service_cost" in line]
    assert windows
    for line in windows:
        spec = line[line.index("windowspecdefinition("):]
        assert "_b#" in spec.split("ASC")[0], line

"""Each query against its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from fleetcost import jobs
from fleetcost.plans import reference_sql as sql
from fleetcost.plans import usage_sql
from tests.frames import duckdb_rows, mismatches

# (job, reference SQL, whether the row order is part of the result)
CASES = {
    "calendar_months": (jobs.calendar_months, sql.CALENDAR_MONTHS_SQL, False),
    "service_events": (jobs.service_events, sql.SERVICE_EVENTS_SQL, False),
    "rental_income": (jobs.rental_income, sql.RENTAL_INCOME_SQL, False),
    "clean_car_dimension": (jobs.clean_car_dimension, sql.CLEAN_CAR_DIMENSION_SQL, False),
    "star_schema_checks": (jobs.star_schema_checks, sql.STAR_SCHEMA_CHECKS_SQL, False),
    "service_quarantine": (jobs.service_quarantine, sql.SERVICE_QUARANTINE_SQL, False),
    "rental_quarantine": (jobs.rental_quarantine, sql.RENTAL_QUARANTINE_SQL, False),
    "duplicate_service_rows": (jobs.duplicate_service_rows, sql.DUPLICATE_SERVICE_ROWS_SQL, False),
    "warehouse_service_extract": (jobs.warehouse_service_extract, sql.FACT_SERVICE_SQL, False),
    "cost_two_years": (jobs.cost_two_years, sql.COST_TWO_YEARS_SQL, False),
    "cost_two_years_by_type": (jobs.cost_two_years_by_type, sql.COST_TWO_YEARS_BY_TYPE_SQL, False),
    "cost_yoy_by_type": (jobs.cost_yoy_by_type, sql.COST_YOY_BY_TYPE_SQL, False),
    "cost_headline": (jobs.cost_headline, sql.COST_HEADLINE_SQL, False),
    "cost_trend": (jobs.cost_trend, sql.COST_TREND_SQL, False),
    "cost_trend_by_type": (jobs.cost_trend_by_type, sql.COST_TREND_BY_TYPE_SQL, False),
    "cost_trend_by_producer": (jobs.cost_trend_by_producer, sql.COST_TREND_BY_PRODUCER_SQL, False),
    "cost_trend_by_fuel": (jobs.cost_trend_by_fuel, sql.COST_TREND_BY_FUEL_SQL, False),
    "cost_trend_previous_base": (jobs.cost_trend_previous_base, sql.COST_TREND_PREVIOUS_BASE_SQL, False),
    "cost_trend_skip_nulls": (jobs.cost_trend_skip_nulls, sql.COST_TREND_SKIP_NULLS_SQL, False),
    "income_by_year": (jobs.income_by_year, sql.INCOME_BY_YEAR_SQL, False),
    "income_by_producer": (jobs.income_by_producer, sql.INCOME_BY_PRODUCER_SQL, False),
    "income_by_month": (jobs.income_by_month, sql.INCOME_BY_MONTH_SQL, True),
    "cost_vs_income": (jobs.cost_vs_income, sql.COST_VS_INCOME_SQL, False),
    "cost_vs_income_by_producer": (jobs.cost_vs_income_by_producer, sql.COST_VS_INCOME_BY_PRODUCER_SQL, False),
    "monthly_cost_vs_income": (jobs.monthly_cost_vs_income, sql.MONTHLY_COST_VS_INCOME_SQL, True),
    "cost_by_year_and_type": (jobs.cost_by_year_and_type, sql.COST_BY_YEAR_AND_TYPE_SQL, False),
    "service_type_share": (jobs.service_type_share, sql.SERVICE_TYPE_SHARE_SQL, False),
    "stack_offsets": (jobs.stack_offsets, sql.STACK_OFFSETS_SQL, False),
    "monthly_activity_by_type": (jobs.monthly_activity_by_type, sql.MONTHLY_ACTIVITY_BY_TYPE_SQL, False),
    "monthly_activity_by_producer": (jobs.monthly_activity_by_producer, sql.MONTHLY_ACTIVITY_BY_PRODUCER_SQL, False),
    "monthly_activity_by_fuel": (jobs.monthly_activity_by_fuel, sql.MONTHLY_ACTIVITY_BY_FUEL_SQL, False),
    "monthly_count_by_producer": (jobs.monthly_count_by_producer, sql.MONTHLY_COUNT_BY_PRODUCER_SQL, False),
    "cost_by_model": (jobs.cost_by_model, sql.COST_BY_MODEL_SQL, False),
    "cost_by_model_mean": (jobs.cost_by_model_mean, sql.COST_BY_MODEL_MEAN_SQL, False),
    "cost_by_fuel": (jobs.cost_by_fuel, sql.COST_BY_FUEL_SQL, False),
    "producer_summary": (jobs.producer_summary, sql.PRODUCER_SUMMARY_SQL, True),
    "order_models_by_cost": (jobs.order_models_by_cost, sql.ORDER_MODELS_BY_COST_SQL, False),
    "producer_fuel_share": (jobs.producer_fuel_share, sql.PRODUCER_FUEL_SHARE_SQL, False),
    "median_cost_by_type": (jobs.median_cost_by_type, sql.MEDIAN_COST_BY_TYPE_SQL, False),
    "cost_by_car": (jobs.cost_by_car, sql.COST_BY_CAR_SQL, False),
    "top_cars": (jobs.top_cars, sql.TOP_CARS_SQL, True),
    "car_cost_table": (jobs.car_cost_table, sql.CAR_COST_TABLE_SQL, False),
    "search_car_table": (lambda s, d: jobs.search_car_table(s, d, sql.SEARCH_WORD), sql.SEARCH_CAR_TABLE_SQL, False),
    "page_car_table": (jobs.page_car_table, sql.PAGE_CAR_TABLE_SQL, True),
    "car_history": (lambda s, d: jobs.car_history(s, d, sql.CAR_HISTORY_ID), sql.CAR_HISTORY_SQL, False),
    "car_lifetime_cost": (jobs.car_lifetime_cost, sql.CAR_LIFETIME_COST_SQL, False),
    "cars_without_service": (jobs.cars_without_service, sql.CARS_WITHOUT_SERVICE_SQL, False),
    "cost_by_car_age": (jobs.cost_by_car_age, sql.COST_BY_CAR_AGE_SQL, False),
    "top_cars_by_producer": (jobs.top_cars_by_producer, sql.TOP_CARS_BY_PRODUCER_SQL, False),
    "category_levels": (jobs.category_levels, sql.CATEGORY_LEVELS_SQL, False),
    "encode_categories": (jobs.encode_categories, sql.ENCODE_CATEGORIES_SQL, False),
    "yearly_cost_stream": (jobs.yearly_cost_stream, sql.COST_TREND_SQL, False),
    "rental_income_stream": (jobs.rental_income_stream, sql.INCOME_BY_YEAR_SQL, False),
    "monthly_activity_stream": (jobs.monthly_activity_stream, sql.MONTHLY_ACTIVITY_STATE_SQL, False),
    "service_interval_days": (jobs.service_interval_days, sql.SERVICE_INTERVAL_DAYS_SQL, False),
    "car_margin": (jobs.car_margin, sql.CAR_MARGIN_SQL, False),
    "service_seasonality": (jobs.service_seasonality, sql.SERVICE_SEASONALITY_SQL, False),
    "payment_terms": (jobs.payment_terms, sql.PAYMENT_TERMS_SQL, False),
    "service_once_stream": (jobs.service_once_stream, usage_sql.SERVICE_ONCE_SQL, False),
    "unusual_service_costs": (jobs.unusual_service_costs, usage_sql.UNUSUAL_SERVICE_COSTS_SQL, False),
    "cost_change_drivers": (jobs.cost_change_drivers, usage_sql.COST_CHANGE_DRIVERS_SQL, False),
    "service_due": (jobs.service_due, usage_sql.SERVICE_DUE_SQL, False),
    "suggest_recodes": (jobs.suggest_recodes, usage_sql.SUGGEST_RECODES_SQL, False),
    "cost_rollup": (jobs.cost_rollup, usage_sql.COST_ROLLUP_SQL, False),
    "time_to_next_service": (jobs.time_to_next_service, usage_sql.TIME_TO_NEXT_SERVICE_SQL, False),
    "service_during_rental": (jobs.service_during_rental, usage_sql.SERVICE_DURING_RENTAL_SQL, False),
    "fleet_utilisation": (jobs.fleet_utilisation, usage_sql.FLEET_UTILISATION_SQL, False),
    "cost_per_rental_day": (jobs.cost_per_rental_day, usage_sql.COST_PER_RENTAL_DAY_SQL, False),
    "peak_cars_out": (jobs.peak_cars_out, usage_sql.PEAK_CARS_OUT_SQL, False),
    "next_service_after_rental": (jobs.next_service_after_rental, usage_sql.NEXT_SERVICE_AFTER_RENTAL_SQL, False),
}

TABLE_SETS = ["sf0.001", "odd"]


@pytest.fixture(scope="module", params=TABLE_SETS)
def tables_dir(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no table set {request.param}")
    return path


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, tables_dir, name):
    job, query, ordered = CASES[name]
    df = job(spark, tables_dir)
    actual = [tuple(r) for r in df.collect()]
    columns, expected = duckdb_rows(tables_dir, query)
    assert df.columns == columns
    assert mismatches(actual, expected, ordered=ordered) == []

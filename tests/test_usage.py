"""Rentals and services of a small invented fleet, checked by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from fleetcost import jobs
from fleetcost.plans import usage
from tests.conftest import SERVICE_TYPES, calendar_rows, money, write_tables

CARS = [(1, "Fiat", "Panda", "Petrol", 2019), (2, "Fiat", "Panda", "Petrol", 2019), (3, None, "Astra", "Petrol", 2020)]
RENTALS = [
    (20220110, 1, 20220120), (20220110, 1, 20220120),  # delivered twice
    (20220115, 1, 20220118), (20220118, 1, 20220203),  # overlap it, into the next month
    (20220204, 1, 20220204),                           # one day
    (20220120, 2, 20220122), (20220301, 2, None), (20220305, 2, 20220304),  # never back; back before it began
    (20211220, 3, 20220102), (20220115, 99, 20220120),  # from before the calendar; a car that the fleet lacks
]
SERVICES = [(20220117, 1, 1, money(100)), (20220117, 1, 1, money(100)), (20220120, 1, 1, money(5)), (20220210, 2, 1, None), (20220120, 1, 2, money(-8))]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("usage"), dim_calendar=calendar_rows(dt.date(2022, 1, 1), dt.date(2022, 3, 31)),
                        dim_service_type=SERVICE_TYPES, dim_car=CARS, fact_service=SERVICES, fact_rental_period=RENTALS)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_spells_share_no_day(spark, tables):
    rentals = spark.read.parquet(f"{tables}/fact_rental_period.parquet").where("car_id < 3")
    assert rows(usage.rented_spells(rentals)) == [(1, 20220110, 20220203), (1, 20220204, 20220204), (2, 20220120, 20220122)]


def test_services_while_a_car_was_out(spark, tables):
    event = (20220117, 1, "Oil service", money(100), 2, 20220115)
    late = (20220120, 1, "Oil service", money(5), 1, 20220118)  # return day of one rental, within another
    assert rows(jobs.service_during_rental(spark, tables)) == [event, event, late]


def test_rented_days_count_once(spark, tables):
    got = {r[:2]: r[2:] for r in rows(jobs.fleet_utilisation(spark, tables))}
    assert got == {
        (1, 202201): (22, 22 / 31 * 100, 3, 2, money(205)), (1, 202202): (4, 4 / 28 * 100, 1, 1, None),
        (2, 202201): (3, 3 / 31 * 100, 1, 1, money(-8)), (3, 202201): (2, 2 / 31 * 100, 0, 0, money(0))}
    assert rows(jobs.cost_per_rental_day(spark, tables)) == [("Fiat", "Panda", 2022, 29, None, None), (None, "Astra", 2022, 2, money(0), 0.0)]


def test_most_cars_out_on_one_day(spark, tables):
    assert rows(jobs.peak_cars_out(spark, tables)) == [("Fiat", 202201, 2, 20220120, 2), ("Fiat", 202202, 1, 20220201, 1), (None, 202201, 1, 20220101, 1)]


def test_next_service_of_returned_cars(spark, tables):
    assert rows(jobs.next_service_after_rental(spark, tables)) == [
        (1, 20220110, 20220120, 20220120, 0, 1, money(5)), (1, 20220115, 20220118, 20220120, 2, 1, money(5)),
        (1, 20220118, 20220203, 20220210, 7, 1, None), (1, 20220204, 20220204, 20220210, 6, 1, None),
        (2, 20220120, 20220122, None, None, 0, None), (3, 20211220, 20220102, None, None, 0, None)]


def test_services_due(spark, tables):
    assert rows(jobs.service_due(spark, tables, day=20220205)) == [
        (1, 1, "Oil service", 20220120, 16, 15), (1, 2, "Tire change", None, None, 26),
        (2, 1, "Oil service", 20220120, 16, 2), (2, 2, "Tire change", None, None, 3),
        (3, 1, "Oil service", None, None, 2), (3, 2, "Tire change", None, None, 2)]

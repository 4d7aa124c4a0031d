"""Golden results of the report queries on the small invented fleet (see conftest)."""

from __future__ import annotations

import math

import pytest

from fleetcost import jobs


def rows(df):
    return [tuple(r) for r in df.collect()]


def approx(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_rows(actual, expected, ordered=False):
    actual = list(actual) if ordered else sorted(actual, key=repr)
    expected = list(expected) if ordered else sorted(expected, key=repr)
    assert len(actual) == len(expected), (actual, expected)
    for a, e in zip(actual, expected):
        assert len(a) == len(e) and all(approx(x, y) for x, y in zip(a, e)), (a, e)


def test_marts_row_counts(spark, fixture_dir):
    assert jobs.calendar_months(spark, fixture_dir).count() == 60
    assert jobs.service_events(spark, fixture_dir).count() == 14
    assert jobs.rental_income(spark, fixture_dir).count() == 5


def test_service_mart_cleaning(spark, fixture_dir):
    mart = jobs.service_events(spark, fixture_dir)
    assert {r.service_type_name for r in mart.collect()} == {"Oil service", "Tire change"}
    fuels = {r.car_id: r.fuel_type for r in mart.select("car_id", "fuel_type").distinct().collect()}
    assert fuels == {1: "Diesel", 2: "Petrol", 3: "Petrol", 4: "diesle", 5: "Diesel", 6: "Petrol", 7: "Petrol"}
    models = {r.car_id: (r.producer, r.model) for r in mart.select("car_id", "producer", "model").distinct().collect()}
    assert models[1] == ("AlfaRomeo", "Giulia") and models[3] == ("Fiat", "500X") == models[4]
    assert {r.month_name for r in mart.collect()} <= {"January", "March", "April", "May", "June"}


def test_cost_two_years_and_by_type(spark, fixture_dir):
    assert_rows(rows(jobs.cost_two_years(spark, fixture_dir)), [(2021, 2.5, 0.0), (2022, 3.8, 1.3 / 3.8 * 100)])
    expected = [("Oil service", 2021, 2.0, 0.0), ("Oil service", 2022, 2.5, 20.0),
                ("Tire change", 2021, 0.5, 0.0), ("Tire change", 2022, 1.2, 0.7 / 1.2 * 100)]
    assert_rows(rows(jobs.cost_two_years_by_type(spark, fixture_dir)), expected)


def test_cost_yoy_by_type_takes_change_over_all_history(spark, fixture_dir):
    got = {(r[0], r[1]): r[3] for r in rows(jobs.cost_yoy_by_type(spark, fixture_dir))}
    assert got[("Oil service", 2021)] == pytest.approx(50.0)
    assert got[("Tire change", 2021)] == pytest.approx(100.0)


def test_cost_headline_adds_rounded_subtotals(spark, fixture_dir):
    (row,) = rows(jobs.cost_headline(spark, fixture_dir))
    assert row[0] == 2.5 and row[1] == pytest.approx(3.7)
    assert row[2] == pytest.approx(1.2) and row[3] == 32.43


def test_cost_trend_skips_missing_years(spark, fixture_dir):
    expected = [(2018, 0.1, 0.0), (2020, 1.0, 90.0), (2021, 2.5, 60.0), (2022, 3.8, 1.3 / 3.8 * 100)]
    assert_rows(rows(jobs.cost_trend(spark, fixture_dir)), expected)
    by_type = rows(jobs.cost_trend_by_type(spark, fixture_dir))
    assert ("Tire change", 2020, 0.0, 0.0) in by_type and len(by_type) == 7


def test_income_and_cost_share(spark, fixture_dir):
    assert_rows(rows(jobs.income_by_year(spark, fixture_dir)), [(2020, 10.0), (2021, 20.0), (2022, 40.0), (2023, 7.0)])
    got = {r[0]: r for r in rows(jobs.cost_vs_income(spark, fixture_dir))}
    assert set(got) == {2018, 2020, 2021, 2022}
    assert got[2018][2] is None and got[2018][4] is None and got[2018][3] == 0.0
    assert_rows([got[2020], got[2021]], [(2020, 1.0, 10.0, 90.0, 10.0), (2021, 2.5, 20.0, 60.0, 12.5)])
    assert got[2022][4] == pytest.approx(9.5)


def test_cost_by_year_and_type_ranks_years(spark, fixture_dir):
    ranks = {r[0]: r[3] for r in rows(jobs.cost_by_year_and_type(spark, fixture_dir))}
    assert ranks == {2020: 1, 2021: 2, 2022: 3, 2018: 4}


def test_monthly_activity_fills_each_empty_month_once(spark, fixture_dir):
    by_type = rows(jobs.monthly_activity_by_type(spark, fixture_dir))
    assert len(by_type) == 26
    empty = [r for r in by_type if r[3] == 0]
    assert len(empty) == 19 and all(r[1] is None and r[2] is None and r[4] is None for r in empty)
    march = {r[1]: r[2:5] for r in by_type if r[0] == 202203}
    assert march == {"Oil service": (0.3, 1, 300.0), "Tire change": (0.7, 2, 350.0)}
    assert [r[0] for r in by_type] == sorted(r[0] for r in by_type)
    by_producer = {r[1]: r[2:5] for r in rows(jobs.monthly_activity_by_producer(spark, fixture_dir)) if r[0] == 202203}
    assert by_producer == {"AlfaRomeo": (0.4, 1, 400.0), "Fiat": (0.6, 2, 300.0)}


def test_cost_by_model_uses_rounded_medians(spark, fixture_dir):
    got = {r[1]: r[3:] for r in rows(jobs.cost_by_model(spark, fixture_dir))}
    assert_rows(list(got.items()), [
        ("Giulia", (1.5, 200.0, 1.9, 315.0)), ("Stelvio", (0.4, 430.0, 1.9, 315.0)),
        ("500X", (0.6, 302.0, 1.3, 501.0)), ("Panda", (0.7, 700.0, 1.3, 501.0)),
        ("Astra", (0.5, 250.0, 0.5, 250.0))])
    assert rows(jobs.producer_summary(spark, fixture_dir)) == [
        (2022, "Fiat", 1.3, 501.0), (2022, "AlfaRomeo", 1.9, 315.0), (2022, "Opel", 0.5, 250.0)]


def test_cost_by_fuel(spark, fixture_dir):
    got = {(r[0], r[1]): r[3:] for r in rows(jobs.cost_by_fuel(spark, fixture_dir))}
    assert len(got) == 6
    assert got[("Fiat", "Diesel")] == (0.7, 700.0, 1.3, 435.0)
    assert got[("Fiat", "Petrol")] == (0.3, 300.0, 1.3, 435.0)
    assert got[("Fiat", "diesle")] == (0.3, 305.0, 1.3, 435.0)


def test_cost_by_car_and_rankings(spark, fixture_dir):
    cars = rows(jobs.cost_by_car(spark, fixture_dir))
    assert len(cars) == 12
    car1 = [r for r in cars if r[3] == 1 and r[0] == 2022][0]
    assert car1[6] == pytest.approx(1540 / 3) and float(car1[7]) == 1540.0 and car1[8] == 3 and car1[9] == 4
    assert car1[10] == "AlfaRomeo Giulia"
    assert [r[3] for r in rows(jobs.top_cars(spark, fixture_dir))] == [1, 5, 2, 4, 3, 7]
    table = rows(jobs.car_cost_table(spark, fixture_dir))
    assert [r[3] for r in table][:5] == [1, 5, 2, 4, 3] and {r[3] for r in table[5:]} == {6, 7}


def test_car_history(spark, fixture_dir):
    history = rows(jobs.car_history(spark, fixture_dir, car_id=1))
    assert len(history) == 5 and sum(float(r[1]) for r in history) == 4540.0
    assert rows(jobs.car_history(spark, fixture_dir, car_id=12345)) == []

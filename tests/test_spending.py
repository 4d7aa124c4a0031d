"""Forecasts and cost summaries against plain calculations on the same rows."""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fleetcost import jobs
from fleetcost.plans import sketches, spending
from fleetcost.sources.tables import ParquetTables

SERVICE = "service_type_name string, calendar_year int, calendar_month int, service_cost decimal(18,2)"


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_forecast_beats_last_year(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    rows = jobs.service_cost_forecast(spark, folder).collect()
    cost = {(r[0], r[1]): float(r[2]) for r in jobs.service_events(spark, folder).groupBy("calendar_year_month", "service_type_name").agg(F.sum("service_cost")).collect()}
    assert len(rows) == 24 and all(r.forecast_cost >= 0 and math.isfinite(r.forecast_cost) for r in rows)
    assert all(float(r.actual_cost) == cost.get((r.calendar_year_month, r.service_type_name), 0) for r in rows)
    error = sum(abs(r.forecast_cost - float(r.actual_cost)) for r in rows)
    guess = sum(abs(cost.get((r.calendar_year_month - 100, r.service_type_name), 0) - float(r.actual_cost)) for r in rows)
    assert error <= 1.15 * guess


def test_forecast_learns_from_earlier_years_only(spark):
    history = [("Oil service", y, m, Decimal(100 * m)) for y in (2019, 2020, 2021) for m in range(1, 13)]
    history += [("Old type", 2015, 3, Decimal(5)), ("Refunds", 2021, 1, Decimal(-5)), ("Unknown", 2021, 1, None), ("Odd", 2021, 2, Decimal(0))]
    now = [("Oil service", 2022, 1, Decimal(9)), ("New type", 2022, 1, Decimal(9))]
    forecast = lambda rows: {(r.service_type_name, r.calendar_year_month): (r.forecast_cost, r.actual_cost) for r in
                             spending.service_cost_forecast(spark.createDataFrame(rows, SERVICE), 2022).collect()}
    without, with_ = forecast(history), forecast(history + now)
    assert {k: v[0] for k, v in without.items()} == {k: v[0] for k, v in with_.items()}
    assert {k[0] for k in with_} == {"Oil service", "Old type", "Refunds", "Odd"} and len(with_) == 48
    assert with_["Oil service", 202201] == (pytest.approx(100), Decimal(9)) and with_["Oil service", 202212][0] == pytest.approx(1200)


def test_unusual_costs_compare_exactly_and_skip_unknown_ones(spark):
    costs = ["1.00", "1.00", "10.00", "10.01", "50.02", "50.03", None]  # median 10.005, five times that 50.025
    rows = [(20220101 + i, 1, "Oil service", None, "M", c and Decimal(c)) for i, c in enumerate(costs)]
    df = spark.createDataFrame(rows * 2, "service_date_id int, car_id long, service_type_name string, producer string, model string, service_cost decimal(18,2)")
    found = spending.unusual_service_costs(df).collect()
    assert [(r.service_cost, r.typical_cost) for r in found] == [(Decimal("50.03"), 10.005)] * 2


def test_percentiles_of_any_period_are_within_one_percent(spark, data_root, tmp_path):
    folder, path = f"{data_root}/sf0.01", f"{tmp_path}/sketches"
    service = jobs.service_events(spark, folder).select("producer", "model", "calendar_year_month", "service_cost").cache()
    sketches.write_cost_sketches(service, path)
    costs = defaultdict(list)
    for r in service.collect():
        costs[r.producer, r.model].append((r.calendar_year_month, r.service_cost))
    for first, last in ((202101, 202212), (201903, 201903), (201601, 202212)):
        expected = {k: sorted(float(c) for m, c in v if first <= m <= last and c is not None) for k, v in costs.items() if any(first <= m <= last for m, _ in v)}
        rows = sketches.cost_percentiles(spark, path, first, last).collect()
        assert {(r.producer, r.model): r.costs for r in rows} == {k: len(v) for k, v in expected.items()}
        for r in rows:
            values, n = expected[r.producer, r.model], r.costs
            for name, p in sketches.PERCENTILES.items():
                if not n:
                    assert r[name] is None
                    continue
                places = [i for i, v in enumerate(values, 1) if v == r[name]]
                assert places and min(abs(i - math.ceil(n * p)) for i in places) <= 0.01 * n + 1
    # Late facts: one month is replaced, the others stay.
    sketches.write_cost_sketches(service.where("calendar_year_month = 202201").limit(0).unionByName(
        spark.createDataFrame([("P", "M", 202201, Decimal(7))], service.schema)), path)
    assert [tuple(r) for r in sketches.cost_percentiles(spark, path, 202201, 202201).collect()] == [("P", "M", 1, 7.0, 7.0, 7.0)]
    assert sketches.cost_percentiles(spark, path, 202101, 202112).count() > 1


def test_rollup_levels_add_up(spark, data_root):
    rows = jobs.cost_rollup(spark, f"{data_root}/odd").groupBy("level").agg(F.sum("service_cnt").alias("n"), F.sum("known_cost").alias("cost")).collect()
    assert {r.level for r in rows} == set(spending.LEVELS) and len({(r.n, r.cost) for r in rows}) == 1
    assert ParquetTables(spark, f"{data_root}/odd").read("fact_service").count() >= rows[0].n

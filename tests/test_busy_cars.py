"""A few pool cars carry a large share of all events: no step may hold or sort one car's events in one task."""

from __future__ import annotations

import pytest

from fleetcost import jobs
from fleetcost.operators import joins
from fleetcost.plans import marts, upserts
from fleetcost.schemas import FACT_SERVICE
from fleetcost.sources.tables import ParquetTables
from fleetcost.streaming import service_streams as streams
from fleetcost.streaming.keyed_table import latest_rows
from tests.frames import plan_text


@pytest.fixture
def large_fleet(spark, monkeypatch):
    """Plan as for a fleet that is too large to be sent to every task."""
    monkeypatch.setattr(joins, "BROADCAST_CARS", 0, raising=False)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("name", [
    "car_history",
    "service_events",
    "category_levels",
    "peak_cars_out",
    "cost_by_car_age",
    "cost_by_car",
    "car_lifetime_cost",
])
def test_events_are_not_sorted_by_car_to_meet_their_car(spark, data_root, large_fleet, name):
    plan = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"), "simple")
    assert "SortMergeJoin [car_id" not in plan


def test_stream_of_distinct_services_keeps_no_second_copy(spark, data_root, tmp_path):
    work = str(tmp_path / "work")
    table = jobs.service_once_stream(spark, f"{data_root}/sf0.001", work)
    assert table.count() == table.distinct().count() > 0
    assert not (tmp_path / "work" / "checkpoint" / "state").exists()



def test_arriving_events_are_not_sorted_by_car(spark, data_root, large_fleet):
    t = ParquetTables(spark, f"{data_root}/sf0.001")
    facts = streams.read_fact_stream(spark, f"{data_root}/sf0.001/fact_service.parque[t]", FACT_SERVICE)
    plan = plan_text(marts.service_events(facts, t.read("dim_calendar"), t.read("dim_service_type"), t.read("dim_car")), "simple")
    assert "ShuffledHashJoin [car_id" in plan and "SortMergeJoin [car_id" not in plan


def test_service_intervals_are_sorted_without_names(spark, data_root, large_fleet):
    plan = plan_text(jobs.time_to_next_service(spark, f"{data_root}/sf0.001"), "simple")
    distinct = [line for line in plan.splitlines() if "HashAggregate(keys=[car_id" in line and "service_date_id" in line]
    assert distinct and not any("producer" in line for line in distinct)


def test_margin_sorts_only_totals_by_car(spark, data_root, large_fleet):
    plan = plan_text(jobs.car_margin(spark, f"{data_root}/sf0.001"), "simple")
    assert plan.count("SortMergeJoin [car_id") == 1  # of cost and income per car and year


def test_rentals_and_services_are_dealt_out_by_car_once(spark, data_root, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_CARS", 0, raising=False)
    plan = plan_text(jobs.next_service_after_rental(spark, f"{data_root}/sf0.001"), "simple")
    assert plan.count("Exchange hashpartitioning(") == 4  # services, rentals, and the cars for each of them


def test_merged_batches_are_not_sorted_by_car(spark, data_root, large_fleet, monkeypatch):
    t = ParquetTables(spark, f"{data_root}/sf0.001")
    written = []
    monkeypatch.setattr(upserts, "write_key_snapshots", lambda rows, path, batch_id: written.append(rows))
    upserts.merge_car_costs(spark, t.read("fact_service"), t.read("dim_calendar"), t.read("dim_service_type"), t.read("dim_car"), "/nowhere/costs", 0)
    assert "SortMergeJoin [car_id" not in plan_text(written[0], "simple")


def test_margin_adds_up_events_unsorted(spark, data_root, large_fleet):
    plan = plan_text(jobs.car_margin(spark, f"{data_root}/sf0.001"), "simple")
    assert "SortAggregate" not in plan
    assert plan.count("REPARTITION_BY_NUM") == 2  # totals of costs and of incomes, in parts that stay small


def test_merged_batches_add_up_events_unsorted(spark, data_root, large_fleet, monkeypatch):
    t = ParquetTables(spark, f"{data_root}/sf0.001")
    written = []
    monkeypatch.setattr(upserts, "write_key_snapshots", lambda rows, path, batch_id: written.append(rows))
    upserts.merge_car_costs(spark, t.read("fact_service"), t.read("dim_calendar"), t.read("dim_service_type"), t.read("dim_car"), "/nowhere/costs", 0)
    assert "SortAggregate" not in plan_text(written[0], "simple")


def test_snapshots_are_dealt_out_before_they_are_sorted(spark):
    rows = spark.createDataFrame([(1, "old", 0), (1, "new", 1), (2, "only", 0)], "car_id long, model string, batch_id long")
    latest = latest_rows(rows, ["car_id"])
    plan = plan_text(latest, "simple")
    assert plan.count("Exchange") == plan.count("REPARTITION_BY_NUM") == 1
    assert sorted(map(tuple, latest.collect())) == [(1, "new"), (2, "only")]

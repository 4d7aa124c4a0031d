"""Jobs that write datasets: report publishing, the year-split mart, warehouse landing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetcost import jobs
from fleetcost.plans.publish import PUBLISHED_QUERIES, service_mart_by_year
from fleetcost.sources.tables import ParquetTables
from tests.frames import plan_text
from tests.conftest import FIXTURE_CARS, SERVICE_TYPES, calendar_rows, money, write_tables


def test_publish_report_writes_one_dataset_per_query_and_overwrites(spark, fixture_dir, tmp_path):
    out = str(tmp_path / "report")
    first = {r.dataset: r.row_count for r in jobs.publish_report(spark, fixture_dir, out).collect()}
    assert set(first) == set(PUBLISHED_QUERIES)
    for name, count in first.items():
        assert spark.read.parquet(f"{out}/{name}").count() == count
    assert first["cost_trend"] == 4 and first["car_cost_table"] == 7
    again = {r.dataset: r.row_count for r in jobs.publish_report(spark, fixture_dir, out).collect()}
    assert again == first
    assert spark.read.parquet(f"{out}/cost_trend").count() == 4


def test_service_mart_by_year_replaces_only_years_in_the_input(spark, fixture_dir, tmp_path):
    out = str(tmp_path / "mart")
    full = jobs.service_mart_by_year(spark, fixture_dir, out)
    assert full.count() == 14
    assert spark.read.parquet(out).where(F.col("calendar_year") == 2021).count() == 2
    only_2022 = write_tables(
        spark, tmp_path / "update",
        dim_calendar=calendar_rows(dt.date(2022, 1, 1), dt.date(2022, 12, 31)),
        dim_service_type=SERVICE_TYPES, dim_car=FIXTURE_CARS,
        fact_service=[(20220110, 1, 1, money(5))], fact_rental=[])
    after = service_mart_by_year(spark, ParquetTables(spark, only_2022), out)
    years = {r.calendar_year: r["count"] for r in after.groupBy("calendar_year").count().collect()}
    assert years == {2018: 1, 2020: 2, 2021: 2, 2022: 1}
    plan = plan_text(spark.read.parquet(out).where(F.col("calendar_year") == 2021))
    assert "PartitionFilters: [isnotnull(calendar_year" in plan


def test_warehouse_snapshot_copies_every_row_and_replaces(spark, data_root, tmp_path):
    tables_dir = f"{data_root}/sf0.001"
    out = str(tmp_path / "snapshot")
    report = {r.table_name: (r.row_count, r.column_count) for r in jobs.warehouse_snapshot(spark, tables_dir, out).collect()}
    for name, (rows, cols) in report.items():
        source = ParquetTables(spark, tables_dir).read(name)
        assert rows == source.count() and cols == len(source.columns)
        assert spark.read.parquet(f"{out}/{name}").exceptAll(source).count() == 0
    again = {r.table_name: r.row_count for r in jobs.warehouse_snapshot(spark, tables_dir, out).collect()}
    assert again == {k: v[0] for k, v in report.items()}
    assert spark.read.parquet(f"{out}/fact_service").count() == report["fact_service"][0]


def test_missing_declared_column_fails(spark, tmp_path):
    spark.createDataFrame([(1, "oil service")], "service_type_id int, name string").write.parquet(
        str(tmp_path / "dim_service_type.parquet"))
    with pytest.raises(ValueError, match="service_type_name"):
        ParquetTables(spark, str(tmp_path)).read("dim_service_type")


def test_quarantines_plus_accepted_rows_equal_the_facts(spark, data_root, tmp_path):
    tables_dir = f"{data_root}/odd"
    t = ParquetTables(spark, tables_dir)
    quarantined = jobs.service_quarantine(spark, tables_dir, str(tmp_path / "sq"))
    assert spark.read.parquet(str(tmp_path / "sq")).count() == quarantined.count()
    accepted = jobs.service_events(spark, tables_dir).count()
    assert quarantined.count() + accepted == t.read("fact_service").count()
    rentals = jobs.rental_quarantine(spark, tables_dir, str(tmp_path / "rq"))
    assert rentals.count() + jobs.rental_income(spark, tables_dir).count() == t.read("fact_rental").count()

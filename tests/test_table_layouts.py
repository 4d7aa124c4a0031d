"""Tables stored as folders of many files, tables that change, and datasets that are written again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetcost import jobs
from fleetcost.schemas import TABLES
from fleetcost.sources.tables import ParquetTables


@pytest.fixture(scope="module")
def many_files(spark, data_root, tmp_path_factory) -> str:
    """The smallest tables, each fact as a folder of five files."""
    out = str(tmp_path_factory.mktemp("many"))
    tables = ParquetTables(spark, f"{data_root}/sf0.001")
    for name in TABLES:
        tables.read(name).repartition(5 if name.startswith("fact") else 1).write.parquet(f"{out}/{name}.parquet")
    return out


def rows(df) -> list[str]:
    return sorted(map(repr, df.collect()))


@pytest.mark.parametrize("stream,batch", [("service_events_stream", "service_events"), ("yearly_cost_stream", "cost_trend"),
                                          ("rental_income_stream", "income_by_year")])
def test_streams_read_one_file_or_many(spark, data_root, many_files, stream, batch):
    expected = rows(getattr(jobs, batch)(spark, many_files))
    for folder in (f"{data_root}/sf0.001", many_files):
        columns = getattr(jobs, batch)(spark, folder).columns
        assert rows(getattr(jobs, stream)(spark, folder).select(*columns)) == expected


def test_a_stream_continues_where_it_stopped(spark, many_files, tmp_path):
    work, landing = str(tmp_path / "work"), str(tmp_path / "tables")
    tables = ParquetTables(spark, many_files)
    for name in TABLES:
        tables.read(name).write.parquet(f"{landing}/{name}.parquet")
    before = jobs.service_events_stream(spark, landing, work=work).count()
    assert jobs.service_events_stream(spark, landing, work=work).count() == before
    tables.read("fact_service").coalesce(1).write.mode("append").parquet(f"{landing}/fact_service.parquet")
    assert jobs.service_events_stream(spark, landing, work=work).count() == 2 * before


def test_a_column_that_goes_missing_is_noticed(spark, many_files, tmp_path):
    types = ParquetTables(spark, many_files).read("dim_service_type")
    types.write.parquet(f"{tmp_path}/dim_service_type.parquet")
    assert ParquetTables(spark, str(tmp_path)).read("dim_service_type").count() == 2
    types.drop("service_type_name").write.mode("overwrite").parquet(f"{tmp_path}/dim_service_type.parquet")
    with pytest.raises(ValueError, match="service_type_name"):
        ParquetTables(spark, str(tmp_path)).read("dim_service_type")


def test_years_can_be_any_iterable(spark, many_files):
    assert jobs.monthly_activity_by_type(spark, many_files, iter([2021, 2022])).count() >= 24


def test_publishing_again_replaces_split_datasets(spark, many_files, tmp_path):
    out, split = str(tmp_path / "report"), {"monthly_activity_by_type": "calendar_year_month"}
    jobs.publish_report(spark, many_files, out, years=[2020, 2021, 2022], partition_by=split)
    jobs.publish_report(spark, many_files, out, years=[2022], partition_by=split)
    expected = jobs.monthly_activity_by_type(spark, many_files, [2022])
    for name, query in {"monthly_activity_by_type": expected, "cost_by_model": jobs.cost_by_model(spark, many_files),
                        "cost_by_car": jobs.cost_by_car(spark, many_files), "cost_headline": jobs.cost_headline(spark, many_files)}.items():
        assert rows(spark.read.parquet(f"{out}/{name}").select(*query.columns)) == rows(query), name


def test_producers_are_published_apart(spark, many_files, tmp_path):
    counts = jobs.publish_by_producer(spark, many_files, str(tmp_path)).collect()
    query = jobs.cost_by_car(spark, many_files)
    written = spark.read.parquet(f"{tmp_path}/cost_by_car")
    assert rows(written.select(*query.columns)) == rows(query)
    assert {r["producer"]: r["row_count"] for r in counts if r["dataset"] == "cost_by_car"} == {
        r["producer"]: r["count"] for r in query.groupBy("producer").count().collect()}
    assert written.groupBy("producer_folder").agg(F.count_distinct("producer").alias("n")).where("n > 1").count() == 0


def test_producer_order(spark, many_files):
    got = sorted(jobs.order_producers_by_cost(spark, many_files).collect(), key=lambda r: r["position"])
    costs = {(r["producer"], r["service_cost_producer_k"]) for r in jobs.cost_by_model(spark, many_files).collect()}
    expected = sorted(costs, key=lambda c: (c[1] is None, c[1] or 0, c[0] is None, (c[0] or "").encode()))
    assert [(r["producer"], r["service_cost_producer_k"]) for r in got] == expected
    assert [r["position"] for r in got] == list(range(1, len(got) + 1))


def test_promised_orders_hold(spark, many_files):
    cost = [r["total_service_cost_car"] for r in jobs.car_cost_table(spark, many_files).collect()]
    known = [c for c in cost if c is not None]
    assert known == sorted(known, reverse=True) and cost[:len(known)] == known

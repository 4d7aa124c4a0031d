"""Small column helpers, and invariants that must hold on the real tables."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcost import jobs
from fleetcost.operators.aggregation import first_per_key, period_totals
from fleetcost.operators.cleaning import (cast_integers, fill_missing, map_columns, recode_column, relabel_columns,
                                          select_positions, strip_columns)
from fleetcost.operators.joins import align_measures, complete_periods, existence_join
from fleetcost.operators.ordering import order_by_frequency, order_by_measure
from fleetcost.operators.windows import partition_mean, partition_total
from fleetcost.sources.tables import ParquetTables
from tests.conftest import write_tables


def test_column_helpers(spark):
    df = spark.createDataFrame([(" a b ", "3.7", 1.0), ("x", "bad", None)], "s string, n string, d double")
    assert select_positions(df, 3, range(1, 2)).columns == ["d", "s", "n"]
    assert [r.s for r in strip_columns(df, ["s"]).collect()] == ["ab", "x"]
    assert [r.n for r in cast_integers(df, ["n"]).collect()] == [3, None]
    assert [r.s for r in recode_column(df, "s", {"x": "y"}).collect()] == [" a b ", "y"]
    assert [r.d for r in fill_missing(df, {"d": 0.0}).collect()] == [1.0, 0.0]
    assert relabel_columns(df, ["A", "B", "C"]).columns == ["A", "B", "C"]
    upper = map_columns(df, F.upper, of_type=T.StringType)
    assert [(r.s, r.n) for r in upper.collect()] == [(" A B ", "3.7"), ("X", "BAD")]


def test_first_per_key_and_period_totals(spark):
    df = spark.createDataFrame([("a", 2, 0.1), ("a", 1, 0.2), ("b", 5, None), ("b", 5, 0.3)], "k string, o int, v double")
    first = {r.k: r.o for r in first_per_key(df, ["k"], [F.col("o").asc(), F.col("v").asc_nulls_last()]).collect()}
    assert first == {"a": 1, "b": 5}
    (row,) = period_totals(df, "k", "v", {"a_total": "a", "b_total": "b", "c_total": "c"}).collect()
    assert (row.a_total, row.b_total, row.c_total) == (0.3, None, None)


def test_partition_windows_and_category_orders(spark):
    df = spark.createDataFrame([("p", "m1", 1.0), ("p", "m2", 3.0), ("q", "m3", 5.0), ("q", "m3", 5.0)],
                               "p string, m string, v double")
    got = {(r.m, r.t, r.a) for r in df.select("m", partition_total("v", ["p"]).alias("t"),
                                              partition_mean("v", ["p"]).alias("a")).collect()}
    assert got == {("m1", 4.0, 2.0), ("m2", 4.0, 2.0), ("m3", 10.0, 5.0)}
    by_mean = {r.m: r.position for r in order_by_measure(df, "m", "v").collect()}
    assert by_mean == {"m1": 1, "m2": 2, "m3": 3}
    by_rows = {r.m: r.position for r in order_by_frequency(df, "m").collect()}
    assert by_rows == {"m3": 1, "m1": 2, "m2": 3}


def test_join_helpers(spark):
    left = spark.createDataFrame([(1, 10.0), (None, 20.0), (3, 30.0)], "y int, a double")
    right = spark.createDataFrame([(1, 1.0), (None, 2.0)], "py int, b double")
    aligned = {(r.y, r.b) for r in align_measures(left, right, "y", "py").collect()}
    assert aligned == {(1, 1.0), (None, 2.0), (3, None)} and "py" not in align_measures(left, right, "y", "py").columns
    months = spark.createDataFrame([(m,) for m in (1, 2, 3)], "y int")
    completed = sorted((r.y, r.a) for r in complete_periods(left.where(F.col("y").isNotNull()), months, "y").collect())
    assert completed == [(1, 10.0), (2, None), (3, 30.0)]
    assert {r.y for r in existence_join(left, right, "y", "py").collect()} == {1}


def test_monthly_counts_add_up_to_the_mart(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    months = jobs.monthly_activity_by_type(spark, tables_dir).collect()
    mart = jobs.service_events(spark, tables_dir).where(F.col("calendar_year").isin(2021, 2022)).count()
    assert sum(r.service_cnt for r in months) == mart
    assert len({r.calendar_year_month for r in months}) == 24


def test_repartitioned_input_gives_the_same_results(spark, data_root, tmp_path):
    tables_dir = f"{data_root}/sf0.001"
    t = ParquetTables(spark, tables_dir)
    shuffled = {name: [tuple(r) for r in t.read(name).repartition(7, F.rand(seed=3)).collect()]
                for name in ["dim_calendar", "dim_service_type", "dim_car", "fact_service", "fact_rental"]}
    copy = write_tables(spark, tmp_path, **shuffled)
    for job in (jobs.cost_by_model, jobs.cost_vs_income, jobs.top_cars, jobs.category_levels, jobs.median_cost_by_type):
        a = [tuple(r) for r in job(spark, tables_dir).collect()]
        b = [tuple(r) for r in job(spark, copy).collect()]
        assert sorted(a, key=repr) == sorted(b, key=repr), job.__name__

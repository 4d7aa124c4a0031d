"""Table operators checked against brute-force Python on small inputs with odd rows."""

from __future__ import annotations

import statistics
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetcost.operators.aggregation import median_stats, value_bucket
from fleetcost.operators.categories import category_levels, encode_categories
from fleetcost.operators.ordering import positions, top_k_per_group
from fleetcost.operators.presentation import page_rows, search_rows, stack_offsets
from fleetcost.sources.tables import slice_predicates


def test_positions_number_rows_in_order_across_ranges(spark):
    df = spark.createDataFrame([(f"k{i % 37:03d}", i) for i in range(500)], "k string, i int")
    got = positions(df, [F.col("k").asc(), F.col("i").desc()], "pos", num_ranges=7).collect()
    expected = sorted([(f"k{i % 37:03d}", i) for i in range(500)], key=lambda r: (r[0], -r[1]))
    by_pos = sorted(got, key=lambda r: r.pos)
    assert [r.pos for r in by_pos] == list(range(1, 501))
    assert [(r.k, r.i) for r in by_pos] == expected


def test_top_k_per_group(spark):
    df = spark.createDataFrame([("a", 5), ("a", 9), ("a", 7), ("b", 1), (None, 3), (None, 4)], "g string, v int")
    got = sorted(top_k_per_group(df, ["g"], [F.col("v").desc()], 2, "rank").collect(), key=repr)
    assert {(r.g, r.v, r.rank) for r in got} == {("a", 9, 1), ("a", 7, 2), ("b", 1, 1), (None, 4, 1), (None, 3, 2)}


costs = st.one_of(st.none(), st.integers(min_value=-500, max_value=5000).map(lambda c: Decimal(c) / 4))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["a", "b", None]), costs), min_size=1, max_size=40))
def test_median_stats_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, c decimal(18,2)")
    got = {r.g: r for r in median_stats(df, ["g"], "c").collect()}
    groups = {}
    for g, c in rows:
        groups.setdefault(g, []).append(c)
    assert set(got) == set(groups)
    for g, values in groups.items():
        row = got[g]
        assert row.n_rows == len(values)
        if any(v is None for v in values):
            assert row.total is None and row.median is None
        else:
            assert row.total == sum(values)
            assert row.median == float(statistics.median(values))


def test_median_stats_splits_a_hot_group_over_buckets(spark):
    # One group holds most rows and distinct values; NULL keys form groups of their own.
    rows = [("hot", "x", Decimal(i % 701) / 4) for i in range(3000)]
    rows += [(None, "x", Decimal(7)), (None, "x", Decimal(3)), ("cold", None, Decimal(1)),
             ("cold", None, Decimal(2)), ("odd", "y", Decimal(5)), ("odd", "y", None)]
    df = spark.createDataFrame(rows, "g string, h string, c decimal(18,2)")
    hot = df.where(F.col("g") == "hot").select(value_bucket(F.col("c"), 4).alias("b"))
    assert hot.distinct().count() > 3
    got = {(r.g, r.h): r for r in median_stats(df, ["g", "h"], "c", per_e=4).collect()}
    groups = {}
    for g, h, c in rows:
        groups.setdefault((g, h), []).append(c)
    assert set(got) == set(groups)
    for key, values in groups.items():
        row = got[key]
        assert row.n_rows == len(values)
        if any(v is None for v in values):
            assert row.total is None and row.median is None
        else:
            assert row.total == sum(values)
            assert row.median == float(statistics.median(values))


def test_value_bucket_preserves_order(spark):
    values = [Decimal(x) / 100 for x in (-10**17 + 1, -123456, -101, -100, -99, -1, 0, 1, 99, 100, 101, 5000, 10**17 - 1)]
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "c decimal(18,2)")
    got = [r.b for r in df.select(value_bucket(F.col("c")).alias("b")).collect()]
    assert got[:-1] == sorted(got[:-1]) and got[-1] > max(got[:-1])


def test_stack_offsets_stacks_positive_and_negative_apart(spark):
    df = spark.createDataFrame([(1, "a", 1.5), (1, "b", -0.5), (1, "c", 2.0), (1, "d", None), (1, "e", 0.0),
                                (1, "f", -1.0), (2, "a", 0.7)], "x int, cat string, v double")
    got = {(r.x, r.cat): (r.lower, r.upper, r.label_y) for r in stack_offsets(df, "x", "cat", "v").collect()}
    # Descending order within x=1: f, e, d, c, b, a.
    assert got[(1, "f")] == (-1.0, 0.0, -0.5)
    assert got[(1, "e")] == (0.0, 0.0, 0.0)
    assert got[(1, "d")] == (None, None, None)
    assert got[(1, "c")] == (0.0, 2.0, 1.0)
    assert got[(1, "b")] == (-1.5, -1.0, -1.25)
    assert got[(1, "a")] == (2.0, 3.5, 2.75)
    assert got[(2, "a")] == (0.0, 0.7, 0.35)


def test_search_rows_needs_every_word_in_some_column(spark):
    df = spark.createDataFrame([("Fiat", "Panda", 2019, 513.3333), ("Opel", "Astra", 2020, 250.0),
                                ("Fiat", None, 2021, None)], "producer string, model string, y int, mean double")
    assert {r.model for r in search_rows(df, "fiat PANDA").collect()} == {"Panda"}
    assert {r.y for r in search_rows(df, "fiat").collect()} == {2019, 2021}
    assert {r.y for r in search_rows(df, "513.33").collect()} == {2019}
    assert {r.y for r in search_rows(df, "250.00 opel").collect()} == {2020}
    assert search_rows(df, "   ").count() == 3
    assert search_rows(df, "nothing").count() == 0


def test_page_rows(spark):
    df = spark.createDataFrame([(i, float(i % 4) if i != 5 else None) for i in range(1, 12)], "car_id int, v double")
    first = [r.car_id for r in page_rows(df, "v", True, 1, 4, ["car_id"]).collect()]
    assert first == [3, 7, 11, 2]
    last = [r.car_id for r in page_rows(df, "v", True, 3, 4, ["car_id"]).collect()]
    assert last == [4, 8, 5]
    assert page_rows(df, "v", True, 4, 4, ["car_id"]).count() == 0


def test_range_slices_cover_every_row_once_and_are_balanced(spark):
    values = [None, -5, 0, 99999999] + [20160000 + i // 10 for i in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "d int")
    slices = slice_predicates(df, "d", 5)
    hits = [df.where(F.expr(p)).count() for p in slices]
    assert sum(hits) == len(values) and max(hits) <= 2 * len(values) / 5
    assert slice_predicates(df.limit(0), "d", 4) == ["1 = 1"]


def test_category_levels_and_codes(spark):
    df = spark.createDataFrame([("b", "X"), ("a", None), ("B", "X"), ("b", "é"), (None, "Y")], "c1 string, c2 string")
    levels = {(r.column_name, r.level): r.level_no for r in category_levels(df, ["c1", "c2"]).collect()}
    assert levels == {("c1", "B"): 1, ("c1", "a"): 2, ("c1", "b"): 3, ("c2", "X"): 1, ("c2", "Y"): 2, ("c2", "é"): 3}
    coded = encode_categories(df, {"c1": "c1_code", "c2": "c2_code"}).collect()
    assert sorted((r.c1, r.c2, r.c1_code, r.c2_code) for r in coded if r.c1 == "b") == [("b", "X", 3, 1), ("b", "é", 3, 3)]
    assert [r.c1_code for r in coded if r.c1 is None] == [None]


def test_marts_equal_with_dimensions_joined_by_shuffle(spark, data_root):
    """Pool cars hold a large share of the facts; with broadcasts off they meet in shuffle joins."""
    from fleetcost import jobs

    shuffling = spark.newSession()
    shuffling.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for job in (jobs.service_events, jobs.rental_income, jobs.service_quarantine, jobs.star_schema_checks):
        rows = [sorted(map(repr, job(s, f"{data_root}/sf0.001").collect())) for s in (spark, shuffling)]
        assert rows[0] == rows[1], job.__name__

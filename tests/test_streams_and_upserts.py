"""Incremental jobs: streams stopped and restarted, upserts with replayed batches. Each must
end equal to the batch query over the same rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from fleetcost import jobs
from fleetcost.__main__ import main
from fleetcost.plans import upserts
from fleetcost.schemas import FACT_RENTAL, FACT_SERVICE
from fleetcost.sources.tables import ParquetTables
from fleetcost.streaming import service_streams as streams
from fleetcost.streaming.keyed_table import compact_snapshots


def _split_into_files(df, folder, parts, key_cols):
    """Write ``df`` as ``parts`` separate files (one per hash bucket) under ``folder``."""
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(parts))
    for b in range(parts):
        df.where(bucket == b).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{b}")
    return [f"{folder}/part{b}" for b in range(parts)]


def _land(spark, src_parts, landing, start, stop):
    """Copy part files ``start`` to ``stop - 1`` into the stream's landing folder, as newly
    arrived files (files already landed are never rewritten)."""
    for i in range(start, stop):
        spark.read.parquet(src_parts[i]).coalesce(1).write.parquet(f"{landing}/batch{i}")


def _multiset_equal(a, b):
    cols = a.columns
    return a.exceptAll(b.select(*cols)).count() == 0 and b.select(*cols).exceptAll(a).count() == 0


def _run(query):
    query.awaitTermination()


def test_streams_restart_without_loss_or_duplicates(spark, data_root, tmp_path):
    tables_dir = f"{data_root}/sf0.001"
    t = ParquetTables(spark, tables_dir)
    dims = (t.read("dim_calendar"), t.read("dim_service_type"), t.read("dim_car"))
    parts = _split_into_files(t.read("fact_service"), tmp_path / "parts", 3, FACT_SERVICE.fieldNames())
    landing = str(tmp_path / "landing")
    mart_out, mart_ck = str(tmp_path / "mart"), str(tmp_path / "mart_ck")
    year_out, year_ck = str(tmp_path / "yearly"), str(tmp_path / "yearly_ck")
    month_out, month_ck = str(tmp_path / "monthly"), str(tmp_path / "monthly_ck")

    def run_all():
        source = lambda: streams.read_fact_stream(spark, f"{landing}/*", FACT_SERVICE, max_files_per_trigger=1)
        _run(streams.service_events_stream(source(), *dims, mart_out, mart_ck))
        _run(streams.yearly_cost_stream(source(), *dims, year_out, year_ck))
        _run(streams.monthly_activity_stream(source(), *dims, month_out, month_ck))

    _land(spark, parts, landing, 0, 2)
    run_all()
    partial = streams.service_mart_table(spark, mart_out).count()
    # A restart with nothing new changes nothing; then the last file arrives.
    run_all()
    assert streams.service_mart_table(spark, mart_out).count() == partial
    _land(spark, parts, landing, 2, 3)
    run_all()

    assert _multiset_equal(streams.service_mart_table(spark, mart_out), jobs.service_events(spark, tables_dir))
    assert _multiset_equal(streams.yearly_cost_table(spark, year_out), jobs.cost_trend(spark, tables_dir))
    batch_monthly = (jobs.service_events(spark, tables_dir)
                     .groupBy("calendar_year_month", "service_type_name")
                     .agg(F.count(F.lit(1)).alias("service_cnt"),
                          F.when(F.count("service_cost") == F.count(F.lit(1)), F.sum("service_cost"))
                          .cast("decimal(28,2)").alias("total_cost")))
    assert _multiset_equal(streams.monthly_activity_table(spark, month_out), batch_monthly)


def test_facts_delivered_again_count_once_across_restarts(spark, data_root, tmp_path):
    tables_dir = f"{data_root}/odd"
    t = ParquetTables(spark, tables_dir)
    dims = (t.read("dim_calendar"), t.read("dim_service_type"), t.read("dim_car"))
    facts = t.read("fact_service")
    parts = [*_split_into_files(facts, tmp_path / "parts", 2, ["car_id"]), *_split_into_files(facts, tmp_path / "again", 1, ["car_id"])]
    landing, out, state = (str(tmp_path / name) for name in ("landing", "out", "state"))
    expected = facts.distinct()
    for i in range(3):  # the third file delivers the whole table again
        _land(spark, parts, landing, i, i + 1)
        _run(streams.service_once_stream(streams.read_fact_stream(spark, f"{landing}/*", FACT_SERVICE), *dims, out, state))
        table = streams.service_once_table(spark, out)
        assert table.count() == table.distinct().count()
    kept = expected.join(t.read("dim_car"), "car_id", "left_semi").join(t.read("dim_service_type"), "service_type_id", "left_semi")
    kept = kept.join(t.read("dim_calendar"), kept.service_date_id == F.col("date_id"), "left_semi").select(*FACT_SERVICE.fieldNames())
    assert _multiset_equal(table.select(*FACT_SERVICE.fieldNames()), kept)


def test_rental_stream_matches_income_by_year(spark, data_root, tmp_path):
    tables_dir = f"{data_root}/sf0.001"
    t = ParquetTables(spark, tables_dir)
    parts = _split_into_files(t.read("fact_rental"), tmp_path / "parts", 2, FACT_RENTAL.fieldNames())
    landing = str(tmp_path / "landing")
    for upto in (1, 2):
        _land(spark, parts, landing, upto - 1, upto)
        source = streams.read_fact_stream(spark, f"{landing}/*", FACT_RENTAL)
        _run(streams.rental_income_stream(source, t.read("dim_calendar"), t.read("dim_car"),
                                          str(tmp_path / "income"), str(tmp_path / "income_ck")))
    assert _multiset_equal(streams.rental_income_table(spark, str(tmp_path / "income")),
                           jobs.income_by_year(spark, tables_dir))



def test_stream_continues_into_a_compacted_table(spark, data_root, tmp_path):
    tables_dir = f"{data_root}/sf0.001"
    t = ParquetTables(spark, tables_dir)
    parts = _split_into_files(t.read("fact_rental"), tmp_path / "parts", 2, FACT_RENTAL.fieldNames())
    landing, checkpoint = str(tmp_path / "landing"), str(tmp_path / "income_ck")
    first, compacted = str(tmp_path / "income"), str(tmp_path / "income_compacted")

    def run(table):
        source = streams.read_fact_stream(spark, f"{landing}/*", FACT_RENTAL)
        _run(streams.rental_income_stream(source, t.read("dim_calendar"), t.read("dim_car"), table, checkpoint))

    _land(spark, parts, landing, 0, 1)
    run(first)
    assert compact_snapshots(spark, first, ["payment_year"], compacted) is not None
    # The same checkpoint now writes into the compacted folder; its batch ids are higher.
    _land(spark, parts, landing, 1, 2)
    run(compacted)
    assert _multiset_equal(streams.rental_income_table(spark, compacted), jobs.income_by_year(spark, tables_dir))

def test_car_cost_upsert_is_idempotent_and_order_free(spark, data_root, tmp_path):
    tables_dir = f"{data_root}/sf0.001"
    t = ParquetTables(spark, tables_dir)
    facts = t.read("fact_service")
    dims = (t.read("dim_calendar"), t.read("dim_service_type"), t.read("dim_car"))
    by_date = F.col("service_date_id")
    # Batches by date range, newest first, so later batches revise older years.
    batches = [facts.where(by_date >= 20200101), facts.where((by_date < 20200101) & (by_date >= 20180101)),
               facts.where(by_date < 20180101)]
    path = str(tmp_path / "car_costs")
    for i, batch in enumerate(batches):
        upserts.merge_car_costs(spark, batch, *dims, path, i)
    upserts.merge_car_costs(spark, batches[1], *dims, path, 1)
    upserts.merge_car_costs(spark, batches[2], *dims, path, 2)
    assert _multiset_equal(upserts.car_cost_table(spark, path), jobs.cost_by_car(spark, tables_dir))


def test_car_dimension_upsert_keeps_latest_record(spark, data_root, tmp_path):
    tables_dir = f"{data_root}/sf0.001"
    cars = ParquetTables(spark, tables_dir).read("dim_car")
    path = str(tmp_path / "cars")
    stale = cars.withColumn("production_year", F.lit(1900))
    upserts.merge_cars(stale, path, 0)
    upserts.merge_cars(cars.where(F.col("car_id") % 2 == 0), path, 1)
    upserts.merge_cars(cars.where(F.col("car_id") % 2 == 1), path, 2)
    upserts.merge_cars(cars.where(F.col("car_id") % 2 == 1), path, 2)
    assert _multiset_equal(upserts.car_table(spark, path), jobs.clean_car_dimension(spark, tables_dir))


def test_compacted_tables_keep_content_and_accept_later_batches(spark, data_root, tmp_path):
    tables_dir = f"{data_root}/sf0.001"
    t = ParquetTables(spark, tables_dir)
    facts = t.read("fact_service")
    dims = (t.read("dim_calendar"), t.read("dim_service_type"), t.read("dim_car"))
    by_date = F.col("service_date_id")
    batches = [facts.where(by_date < 20180101), facts.where((by_date >= 20180101) & (by_date < 20200101)),
               facts.where(by_date >= 20200101)]
    log, compacted = str(tmp_path / "log"), str(tmp_path / "compacted")
    assert upserts.compact_car_costs(spark, log, compacted) is None
    upserts.merge_car_costs(spark, batches[0], *dims, log, 0)
    upserts.merge_car_costs(spark, batches[1], *dims, log, 1)
    assert upserts.compact_car_costs(spark, log, compacted) == 1
    assert _multiset_equal(upserts.car_cost_table(spark, compacted), upserts.car_cost_table(spark, log))
    assert spark.read.parquet(compacted).select("batch_id").distinct().count() == 1
    # Replays of batches inside the compaction change nothing; a later batch is merged on top.
    upserts.merge_car_costs(spark, batches[1], *dims, compacted, 1)
    upserts.merge_car_costs(spark, batches[0], *dims, compacted, 0)
    upserts.merge_car_costs(spark, batches[2], *dims, compacted, 2)
    upserts.merge_car_costs(spark, batches[2], *dims, compacted, 2)
    assert _multiset_equal(upserts.car_cost_table(spark, compacted), jobs.cost_by_car(spark, tables_dir))
    # Compacting again, into the same folder, is a rerun and leaves the content unchanged.
    again = str(tmp_path / "again")
    assert upserts.compact_car_costs(spark, compacted, again) == 2
    assert upserts.compact_car_costs(spark, compacted, again) == 2
    assert _multiset_equal(upserts.car_cost_table(spark, again), jobs.cost_by_car(spark, tables_dir))


def test_compacted_car_table_skips_replayed_batches(spark, data_root, tmp_path):
    tables_dir = f"{data_root}/sf0.001"
    cars = ParquetTables(spark, tables_dir).read("dim_car")
    log, compacted = str(tmp_path / "log"), str(tmp_path / "compacted")
    even, odd = cars.where(F.col("car_id") % 2 == 0), cars.where(F.col("car_id") % 2 == 1)
    upserts.merge_cars(cars.withColumn("production_year", F.lit(1900)), log, 0)
    upserts.merge_cars(even, log, 1)
    assert upserts.compact_cars(spark, log, compacted) == 1
    # Rewriting batch 1 alone would drop the odd cars; as part of the base it is skipped.
    upserts.merge_cars(even, compacted, 1)
    upserts.merge_cars(odd, compacted, 2)
    assert _multiset_equal(upserts.car_table(spark, compacted), jobs.clean_car_dimension(spark, tables_dir))


def test_compact_command(spark, data_root, tmp_path, capsys):
    cars = ParquetTables(spark, f"{data_root}/sf0.001").read("dim_car")
    log, out = str(tmp_path / "log"), str(tmp_path / "out")
    main(["compact", "--table", log, "--keys", "car_id", "--out", out])
    assert "nothing to compact" in capsys.readouterr().out
    upserts.merge_cars(cars, log, 0)
    upserts.merge_cars(cars.where(F.col("car_id") % 3 == 0), log, 4)
    main(["compact", "--table", log, "--keys", "car_id", "--out", out])
    assert "through batch 4" in capsys.readouterr().out
    assert _multiset_equal(upserts.car_table(spark, out), upserts.car_table(spark, log))

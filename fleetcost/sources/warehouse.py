"""Landing the warehouse tables as Parquet: full snapshots and sliced fact extracts."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from fleetcost.schemas import TABLES
from fleetcost.sources.sinks import row_count, write_dataset

FACT_SLICE_COLUMNS = {"fact_service": "service_date_id", "fact_rental": "rental_date_id"}


def extract_service_facts(spark: SparkSession, tables, output_path: str, slices: int = 16) -> DataFrame:
    """Read ``fact_service`` in parallel slices of ``service_date_id`` and land it as a
    Parquet dataset, replacing earlier output; returns the landed table."""
    write_dataset(tables.read_sliced("fact_service", "service_date_id", slices), output_path)
    return spark.read.parquet(output_path)


def snapshot_tables(spark: SparkSession, tables, output_dir: str, fact_slices: int = 16) -> DataFrame:
    """Copy the five warehouse tables, with declared schemas, to ``output_dir/<table>``
    (replacing earlier copies) and report rows written and column count per table. Facts
    are read in parallel slices; a missing declared column fails the read."""
    out = output_dir.rstrip("/")

    def copy(name: str) -> tuple[str, int, int]:
        if name in FACT_SLICE_COLUMNS:
            df = tables.read_sliced(name, FACT_SLICE_COLUMNS[name], fact_slices)
        else:
            df = tables.read(name)
        write_dataset(df, f"{out}/{name}")
        return name, row_count(spark, f"{out}/{name}"), len(TABLES[name].fields)

    with ThreadPoolExecutor(max_workers=len(TABLES)) as pool:
        report = list(pool.map(copy, TABLES))
    schema = T.StructType([
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("column_count", T.IntegerType()),
    ])
    return spark.createDataFrame(report, schema)

"""Reading the warehouse tables with their declared schemas, from Parquet files or over JDBC.

Both sources return the same typed DataFrames, so every mart and report runs unchanged on
either. Reads are lazy: executors scan the data and no fact row reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetcost.schemas import READABLE_TABLES


def conform(df: DataFrame, schema: T.StructType, table: str) -> DataFrame:
    """Select the declared columns in declared order and types; fail if one is missing.

    Column names match case-insensitively (warehouses often store ``DATE_id``); types are
    cast, which is free when they already agree.
    """
    by_lower = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in by_lower]
    if missing:
        raise ValueError(f"table {table!r} lacks declared column(s) {missing}; found {df.columns}")
    return df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name) for f in schema.fields])


def balanced_cuts(counts: Mapping[int, int], slices: int) -> list[int]:
    """Where to cut a column so that no range has more than a ``slices``-th of all rows, unless a
    single value does. ``counts`` has the rows per value; there can be up to twice as many ranges.
    """
    share, held, cuts = sum(counts.values()) / max(1, slices), 0, []
    for value in sorted(counts):
        if held and held + counts[value] > share:
            cuts.append(value)
            held = 0
        held += counts[value]
    return cuts


def range_slices(column: str, cuts: Sequence[int]) -> list[str]:
    """SQL predicates that split ``column`` at ``cuts``; together they cover every row once,
    NULL (in the first slice) and values beyond all cuts included."""
    if not cuts:
        return ["1 = 1"]
    inner = [f"({column} >= {lo} AND {column} < {hi})" for lo, hi in zip(cuts, cuts[1:])]
    return [f"({column} < {cuts[0]} OR {column} IS NULL)", *inner, f"({column} >= {cuts[-1]})"]


class ParquetTables:
    """The five warehouse tables stored as Parquet datasets ``<base>/<table>.parquet``.

    Every read takes the schema from the files as they are then and fails if a declared column is missing.
    """

    def __init__(self, spark: SparkSession, base_dir: str, layout: str = "{name}.parquet"):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self.layout = layout

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{self.layout.format(name=name)}"

    def read(self, name: str) -> DataFrame:
        return conform(self.spark.read.parquet(self.path(name)), READABLE_TABLES[name], name)

    def read_sliced(self, name: str, column: str, slices: int) -> DataFrame:
        """One scan, dealt out by ranges of ``column``; rows of one date can share several slices."""
        df = self.read(name)
        return df.repartitionByRange(slices, F.col(column), F.xxhash64(*df.columns))


# What each table's extract selects, with the warehouse's own column spellings aliased to ours.
WAREHOUSE_QUERIES = {
    "dim_calendar": "SELECT DATE_id AS date_id, calendar_year, calendar_month, calendar_year_month, "
                    "MonthName AS month_name FROM dim_calendar",
    "dim_service_type": "SELECT service_type_id, service_type_name FROM dim_service_type",
    "dim_car": "SELECT car_id, producer, model, fuel_type, production_year FROM dim_car",
    "fact_service": "SELECT service_date_id, service_type_id, car_id, service_cost FROM fact_service",
    "fact_rental": "SELECT rental_DATE_id AS rental_date_id, car_id, rental_amount, payment_deadline "
                   "FROM fact_rental",
    "fact_rental_period": "SELECT rental_date_id, car_id, return_date_id FROM fact_rental_period",
}


class JdbcTables:
    """The five warehouse tables read over JDBC. Connection details are arguments only.

    ``read_sliced`` opens one connection per slice, so many executors read a large fact in parallel.
    """

    def __init__(self, spark: SparkSession, url: str, properties: Mapping[str, str],
                 queries: Mapping[str, str] | None = None, fetchsize: int = 10_000):
        self.spark = spark
        self.url = url
        self.properties = {"fetchsize": str(fetchsize), **dict(properties)}
        self.queries = {**WAREHOUSE_QUERIES, **dict(queries or {})}

    def _load(self, name: str, **options) -> DataFrame:
        table = f"({self.queries[name]}) src_{name}"
        return conform(self.spark.read.jdbc(self.url, table, properties=self.properties, **options), READABLE_TABLES[name], name)

    def read(self, name: str) -> DataFrame:
        return self._load(name)

    def read_sliced(self, name: str, column: str, slices: int) -> DataFrame:
        """The table in ranges of ``column`` (a date id) with about equally many rows each."""
        return self._load(name, predicates=slice_predicates(self.read(name), column, slices))


def slice_predicates(df: DataFrame, column: str, slices: int) -> list[str]:
    """Predicates for ``slices`` balanced ranges, from the number of rows per date id."""
    counts = df.where(F.col(column).isNotNull()).groupBy(column).count().collect()
    return range_slices(column, balanced_cuts({r[0]: r[1] for r in counts}, slices))


def read_tables(spark: SparkSession, tables_dir: str) -> ParquetTables:
    """Shorthand for the Parquet layout used by the report jobs."""
    return ParquetTables(spark, tables_dir)

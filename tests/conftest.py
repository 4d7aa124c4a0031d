"""Shared fixtures: one local Spark session, the test-data folder and small hand-made tables."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from fleetcost.schemas import READABLE_TABLES
from fleetcost.session import build_session

MONTH_NAMES = ["January", "February", "March", "April", "May", "June", "July", "August", "September",
               "October", "November", "December"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("fleetcost-tests", master="local[*]",
                            conf={"spark.sql.shuffle.partitions": "8"})
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (and possibly ``odd``)."""
    return os.environ["TEST_DATA_DIR"]


def calendar_rows(start: dt.date, end: dt.date) -> list[tuple]:
    """One row per day with the month name right-padded to 10 characters."""
    rows, day = [], start
    while day <= end:
        rows.append((day.year * 10000 + day.month * 100 + day.day, day.year, day.month,
                     day.year * 100 + day.month, MONTH_NAMES[day.month - 1].ljust(10)))
        day += dt.timedelta(days=1)
    return rows


def write_tables(spark, folder, **tables) -> str:
    """Write the given tables (lists of tuples in declared column order) as
    ``<folder>/<name>.parquet`` with their declared schemas; returns the folder."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, READABLE_TABLES[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet")
    return str(folder)


def money(x) -> Decimal | None:
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


# A small invented fleet: every value below is made up for the tests.
FIXTURE_CARS = [
    (1, "Alfa Romeo", "Giulia ", "diesle", 2018),
    (2, "Alfa Romeo", "Stelvio", "Petol", 2020),
    (3, "Fiat ", "500 X", "Petrol", 2019),
    (4, "Fiat", "500X", "diesle ", 2019),
    (5, "Fiat", "Panda", "Diesel", 2017),
    (6, "Opel", "Astra", "Petrol", 2021),
    (7, "Opel", "Astra", "Petrol", 2016),
]

FIXTURE_SERVICE = [
    (20180510, 1, 5, money(150)), (20200310, 1, 1, money(1000)), (20200410, 2, 3, money(40)),
    (20210115, 1, 1, money(2000)), (20210420, 2, 3, money(500)), (20220110, 1, 1, money(100)),
    (20220111, 1, 1, money(200)), (20220112, 1, 1, money(1240)), (20220305, 2, 2, money(430)),
    (20220306, 1, 3, money(300)), (20220307, 2, 4, money(305)), (20220601, 1, 5, money(700)),
    (20220602, 2, 6, money(250)), (20220603, 2, 7, money(250)), (20220604, 1, 99, money(999)),
    (20230101, 1, 1, money(999)),
]

FIXTURE_RENTAL = [
    (20171228, 1, money(9000), dt.date(2018, 1, 11)), (20200601, 1, money(10000), dt.date(2020, 6, 15)),
    (20210601, 2, money(20000), dt.date(2021, 6, 15)), (20211228, 3, money(5000), dt.date(2022, 1, 11)),
    (20220601, 4, money(35000), dt.date(2022, 6, 15)), (20221228, 5, money(7000), dt.date(2023, 1, 11)),
]

SERVICE_TYPES = [(1, "oil service"), (2, "tire change")]


@pytest.fixture(scope="session")
def fixture_dir(spark, tmp_path_factory) -> str:
    """The small fleet as Parquet tables, calendar 2018-2022."""
    return write_tables(
        spark, tmp_path_factory.mktemp("fleet"),
        dim_calendar=calendar_rows(dt.date(2018, 1, 1), dt.date(2022, 12, 31)),
        dim_service_type=SERVICE_TYPES,
        dim_car=FIXTURE_CARS,
        fact_service=FIXTURE_SERVICE,
        fact_rental=FIXTURE_RENTAL,
    )

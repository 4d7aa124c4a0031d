"""Golden rows for service seasonality and rental payment terms on small hand-made inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fleetcost.plans.activity import service_seasonality
from fleetcost.plans.receivables import PAYMENT_TERMS_COLUMNS, payment_terms

SERVICE_SCHEMA = "service_type_name string, calendar_month int, calendar_year int, service_cost decimal(18,2)"


def test_seasonality_counts_years_costs_and_shares(spark):
    rows = [
        ("Tire change", 3, 2021, Decimal("100.00")),
        ("Tire change", 3, 2021, Decimal("100.00")),   # a repeated event counts twice
        ("Tire change", 3, 2022, Decimal("250.00")),
        ("Tire change", 10, 2022, Decimal("50.00")),
        ("Oil service", 8, 2021, None),                # an unknown cost makes the month's cost unknown
        ("Oil service", 8, 2021, Decimal("70.00")),
        ("Oil service", 9, 2022, Decimal("0.00")),
    ]
    got = {(r.service_type_name, r.calendar_month): r
           for r in service_seasonality(spark.createDataFrame(rows, SERVICE_SCHEMA)).collect()}
    assert set(got) == {("Tire change", 3), ("Tire change", 10), ("Oil service", 8), ("Oil service", 9)}
    march = got[("Tire change", 3)]
    assert (march.years, march.services, march.service_cost_k) == (2, 3, 0.4)
    assert march.mean_services_per_year == 1.5
    assert march.share_of_type_pct == 75.0
    assert got[("Tire change", 10)].share_of_type_pct == 25.0
    august = got[("Oil service", 8)]
    assert (august.years, august.services, august.service_cost_k) == (1, 2, None)
    assert got[("Oil service", 9)].service_cost_k == 0.0


def test_payment_terms_flag_missing_and_negative_deadlines(spark):
    rows = [
        (20210110, dt.date(2021, 1, 24), Decimal("100.00")),
        (20210111, dt.date(2021, 1, 25), Decimal("50.50")),
        (20211228, dt.date(2022, 1, 11), None),             # due next year; amount unknown
        (20210301, None, Decimal("10.00")),                 # no deadline
        (20210301, dt.date(2021, 2, 27), Decimal("5.00")),  # deadline before the rental
        (20220105, dt.date(2022, 2, 4), Decimal("70.00")),
    ]
    df = spark.createDataFrame(rows, "rental_date_id int, payment_deadline date, rental_amount decimal(18,2)")
    result = payment_terms(df)
    assert result.columns == PAYMENT_TERMS_COLUMNS
    got = {(r.rental_year, r.term_days): r for r in result.collect()}
    assert set(got) == {(2021, 14), (2021, None), (2021, -2), (2022, 30)}
    fourteen = got[(2021, 14)]
    assert (fourteen.term_status, fourteen.rentals, fourteen.rental_amount) == ("ok", 3, None)
    assert fourteen.share_pct == 60.0
    assert (got[(2021, None)].term_status, got[(2021, None)].rental_amount) == ("missing", Decimal("10.00"))
    assert (got[(2021, -2)].term_status, got[(2021, -2)].share_pct) == ("negative", 20.0)
    assert (got[(2022, 30)].rentals, got[(2022, 30)].share_pct) == (1, 100.0)

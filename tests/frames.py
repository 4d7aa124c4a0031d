"""Comparing a Spark result with rows from a reference engine, as multisets or in order."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLE_NAMES = ["dim_calendar", "dim_service_type", "dim_car", "fact_service", "fact_rental", "fact_rental_period"]


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with the five tables registered as views; columns and rows."""
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", float(v), v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("n", v, None)
    if isinstance(v, bool) or v is None:
        return ("o", v)
    if isinstance(v, int):
        return ("n", float(v), v)
    if isinstance(v, (dt.date, dt.datetime)):
        return ("d", v.isoformat())
    return ("s", v)


def _sort_key(row):
    out = []
    for v in row:
        n = _norm(v)
        if n[0] == "o" and n[1] is None:
            out.append((0, 0.0, ""))
        elif n[0] == "nan":
            out.append((1, 0.0, ""))
        elif n[0] == "n":
            out.append((2, n[1], ""))
        else:
            out.append((3, 0.0, str(n[-1])))
    return out


def values_equal(a, b, rel: float = 1e-9, abs_tol: float = 1e-9) -> bool:
    na, nb = _norm(a), _norm(b)
    if na[0] == "n" and nb[0] == "n":
        x, y = na[1], nb[1]
        if math.isinf(x) or math.isinf(y):
            return x == y
        return math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol)
    return na[:2] == nb[:2] if na[0] != "nan" else nb[0] == "nan"


def mismatches(actual: list[tuple], expected: list[tuple], ordered: bool = False, limit: int = 5) -> list[str]:
    """Human-readable differences between two row lists (empty when they agree)."""
    if len(actual) != len(expected):
        return [f"row count {len(actual)} != {len(expected)}"]
    a = actual if ordered else sorted(actual, key=_sort_key)
    e = expected if ordered else sorted(expected, key=_sort_key)
    out = []
    for i, (ra, re_) in enumerate(zip(a, e)):
        if len(ra) != len(re_) or not all(values_equal(x, y) for x, y in zip(ra, re_)):
            out.append(f"row {i}: {ra} != {re_}")
            if len(out) >= limit:
                break
    return out


def plan_text(df, mode: str = "formatted") -> str:
    """The text ``df.explain(mode)`` prints."""
    import contextlib
    import io

    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()

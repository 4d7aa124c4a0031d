"""The approximate median must be a cost of its group whose rank is within the stated bound."""

from __future__ import annotations

import math

from fleetcost import jobs
from fleetcost.plans import reference_sql as sql
from tests.frames import duckdb_rows

RANKS_SQL = f"""WITH {sql.SERVICE_EVENTS_CTE}
SELECT producer, model, service_cost,
       count(*) OVER (PARTITION BY producer, model) AS n,
       count(*) FILTER (WHERE service_cost IS NULL) OVER (PARTITION BY producer, model) AS nulls,
       rank() OVER (PARTITION BY producer, model ORDER BY service_cost) AS first_rank,
       count(*) OVER (PARTITION BY producer, model, service_cost) AS copies
FROM service_events WHERE calendar_year = {sql.CUR}"""


def test_approx_median_rank_is_within_bound(spark, data_root):
    tables_dir = f"{data_root}/sf0.01"
    got = {(r.producer, r.model): r for r in jobs.approx_median_cost_by_model(spark, tables_dir).collect()}
    exact_k = {(r[0], r[1]): r[3] for r in (tuple(x) for x in jobs.cost_by_model(spark, tables_dir).collect())}
    _, rows = duckdb_rows(tables_dir, RANKS_SQL)
    groups = {}
    for producer, model, cost, n, nulls, first_rank, copies in rows:
        groups.setdefault((producer, model), []).append((cost, n, nulls, first_rank, copies))
    assert set(got) == set(groups)
    for key, members in groups.items():
        row = got[key]
        assert row.service_cost_model_k == exact_k[key]
        n, nulls = members[0][1], members[0][2]
        if nulls:
            assert row.approx_median_cost is None
            continue
        target = math.ceil(n / 2)
        spans = [(first, first + copies - 1) for cost, _, _, first, copies in members
                 if float(cost) == row.approx_median_cost]
        assert spans, f"{key}: {row.approx_median_cost} is not a cost of the group"
        lo, hi = spans[0]
        distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
        assert distance <= 0.01 * n + 1, (key, row.approx_median_cost, lo, hi, target)

"""Reference SQL for the report queries, written for DuckDB over the five warehouse tables
(registered as views under their own names).

Each constant states what one query returns, independently of the Spark plan that computes
it; the tests run both and compare. The SQL is plain and unoptimised on purpose: window
functions over raw rows, correlated filters and full sorts are fine for a check on small
tables. Shared pieces (the marts as CTEs, the R rounding rule, NULL-strict sums) are
fragments so that every constant spells them the same way.
"""

from __future__ import annotations

PREV, CUR = 2021, 2022
MONTH_YEARS = "(2021, 2022)"

_WS = r"'[ \t\n\x0B\f\r]+'"


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, {_WS}, '', 'g')"


def _round(x: str, digits: int) -> str:
    """R's rounding of a double column ``x``: nearer of floor/ceil at ``digits`` places,
    an exact tie to the even last digit; NULL, NaN and infinities unchanged."""
    p = f"{10 ** digits}.0"
    lo = f"(floor({x} * {p}) / {p})"
    hi = f"(ceil({x} * {p}) / {p})"
    return (f"(CASE WHEN {x} IS NULL OR isnan({x}) OR isinf({x}) THEN {x} "
            f"WHEN {x} - {lo} < {hi} - {x} THEN {lo} "
            f"WHEN {x} - {lo} > {hi} - {x} THEN {hi} "
            f"WHEN floor({x} * {p}) % 2 = 0 THEN {lo} ELSE {hi} END)")


def _strict_sum(col: str) -> str:
    return f"(CASE WHEN count({col}) = count(*) THEN sum({col}) END)"


def _thousands(col: str) -> str:
    return f"(CAST({_strict_sum(col)} AS DOUBLE) / 1000)"


def _fill0(x: str) -> str:
    return f"(CASE WHEN {x} IS NULL OR isnan({x}) THEN 0.0 ELSE {x} END)"


SERVICE_EVENTS_CTE = f"""
service_events AS (
  SELECT CASE t.service_type_name WHEN 'tire change' THEN 'Tire change'
                                  WHEN 'oil service' THEN 'Oil service'
                                  ELSE t.service_type_name END AS service_type_name,
         f.service_cost, f.car_id, cal.calendar_month, cal.calendar_year, cal.calendar_year_month,
         {_strip('cal.month_name')} AS month_name,
         {_strip("CASE c.fuel_type WHEN 'diesle' THEN 'Diesel' WHEN 'Petol' THEN 'Petrol' ELSE c.fuel_type END")}
           AS fuel_type,
         {_strip('c.producer')} AS producer,
         {_strip('c.model')} AS model,
         c.production_year
  FROM fact_service f
  JOIN dim_calendar cal ON f.service_date_id = cal.date_id
  JOIN dim_service_type t ON f.service_type_id = t.service_type_id
  JOIN dim_car c ON c.car_id = f.car_id
)"""

RENTAL_INCOME_CTE = f"""
rental_income AS (
  SELECT r.car_id, r.rental_amount, {_strip('c.producer')} AS producer, {_strip('c.model')} AS model, c.production_year,
         CAST(year(r.payment_deadline) AS INTEGER) AS payment_year,
         CAST(month(r.payment_deadline) AS INTEGER) AS payment_month,
         CAST(year(r.payment_deadline) * 100 + month(r.payment_deadline) AS INTEGER) AS payment_year_month
  FROM fact_rental r
  JOIN dim_car c ON c.car_id = r.car_id
  WHERE EXISTS (SELECT 1 FROM dim_calendar cal WHERE cal.date_id = r.rental_date_id)
)"""

CALENDAR_MONTHS_CTE = f"""
calendar_months AS (
  SELECT calendar_year, calendar_month, calendar_year_month, month_name, min(short_date) AS short_date
  FROM (SELECT calendar_year, calendar_month, calendar_year_month,
               {_strip('month_name')} AS month_name,
               {_strip("substr(month_name, 1, 3) || '''' || substr(CAST(calendar_year AS VARCHAR), 3, 2)")}
                 AS short_date
        FROM dim_calendar)
  GROUP BY calendar_year, calendar_month, calendar_year_month, month_name
)"""

CLEAN_CAR_CTE = f"""
clean_cars AS (
  SELECT car_id, {_strip('producer')} AS producer, {_strip('model')} AS model,
         {_strip("CASE fuel_type WHEN 'diesle' THEN 'Diesel' WHEN 'Petol' THEN 'Petrol' ELSE fuel_type END")}
           AS fuel_type,
         production_year
  FROM dim_car
)"""

CALENDAR_MONTHS_SQL = f"WITH {CALENDAR_MONTHS_CTE} SELECT * FROM calendar_months"
SERVICE_EVENTS_SQL = f"WITH {SERVICE_EVENTS_CTE} SELECT * FROM service_events"
RENTAL_INCOME_SQL = f"""WITH {RENTAL_INCOME_CTE}
SELECT rental_amount, producer, model, production_year, payment_year, payment_month, payment_year_month
FROM rental_income"""
CLEAN_CAR_DIMENSION_SQL = f"WITH {CLEAN_CAR_CTE} SELECT * FROM clean_cars"


def _trend(keys: list[str], before: str = "", after: str = "", base: str = "current",
           skip_nulls: bool = False) -> str:
    """Yearly cost per ``keys`` with the change against the preceding present year."""
    key_cols = "".join(f"{k}, " for k in keys)
    partition = f"PARTITION BY {', '.join(keys)} " if keys else ""
    total = ("(CAST(sum(service_cost) AS DOUBLE) / 1000)" if skip_nulls else _thousands("service_cost"))
    divisor = "service_cost_k" if base == "current" else "prev_k"
    return f"""WITH {SERVICE_EVENTS_CTE},
yearly AS (SELECT {key_cols}calendar_year, {total} AS x
           FROM service_events {('WHERE ' + before) if before else ''}
           GROUP BY {key_cols}calendar_year),
rounded AS (SELECT {key_cols}calendar_year, {_round('x', 1)} AS service_cost_k FROM yearly),
lagged AS (SELECT *, lag(service_cost_k) OVER ({partition}ORDER BY calendar_year) AS prev_k FROM rounded),
changed AS (SELECT *, (service_cost_k - prev_k) / {divisor} * 100 AS chg FROM lagged)
SELECT {key_cols}calendar_year, service_cost_k, {_fill0('chg')} AS yoy_change
FROM changed {('WHERE ' + after) if after else ''}"""


TWO_YEARS = f"calendar_year IN ({PREV}, {CUR})"
COST_TWO_YEARS_SQL = _trend([], before=TWO_YEARS)
COST_TWO_YEARS_BY_TYPE_SQL = _trend(["service_type_name"], before=TWO_YEARS)
COST_YOY_BY_TYPE_SQL = _trend(["service_type_name"], after=TWO_YEARS)
COST_TREND_SQL = _trend([])
COST_TREND_PREVIOUS_BASE_SQL = _trend([], base="previous")
COST_TREND_SKIP_NULLS_SQL = _trend([], skip_nulls=True)
COST_TREND_BY_TYPE_SQL = _trend(["service_type_name"])
COST_TREND_BY_PRODUCER_SQL = _trend(["producer"])
COST_TREND_BY_FUEL_SQL = _trend(["fuel_type"])


def _period_sum(year: int) -> str:
    in_year = f"calendar_year = {year}"
    return (f"(CASE WHEN count(CASE WHEN {in_year} THEN 1 END) > 0 "
            f"AND count(CASE WHEN {in_year} THEN 1 END) = count(CASE WHEN {in_year} THEN service_cost_k END) "
            f"THEN CAST(sum(CASE WHEN {in_year} THEN CAST(service_cost_k AS DECIMAL(28,1)) END) AS DOUBLE) END)")


COST_HEADLINE_SQL = f"""WITH per_type AS ({COST_YOY_BY_TYPE_SQL}),
totals AS (SELECT {_period_sum(PREV)} AS prev_cost_k, {_period_sum(CUR)} AS cur_cost_k FROM per_type),
changed AS (SELECT *, cur_cost_k - prev_cost_k AS change_k FROM totals),
pct AS (SELECT *, change_k / cur_cost_k * 100 AS p FROM changed)
SELECT prev_cost_k, cur_cost_k, change_k, {_round('p', 2)} AS change_pct FROM pct"""

INCOME_BY_YEAR_SQL = f"""WITH {RENTAL_INCOME_CTE}
SELECT payment_year, {_thousands('rental_amount')} AS income_k FROM rental_income GROUP BY payment_year"""

INCOME_BY_PRODUCER_SQL = f"""WITH {RENTAL_INCOME_CTE}
SELECT producer, payment_year, {_thousands('rental_amount')} AS income_k, count(*) AS rental_cnt
FROM rental_income GROUP BY producer, payment_year"""

COST_VS_INCOME_SQL = f"""WITH trend AS ({COST_TREND_SQL}), income AS ({INCOME_BY_YEAR_SQL})
SELECT t.calendar_year, t.service_cost_k, i.income_k, t.yoy_change,
       t.service_cost_k / i.income_k * 100 AS cost_of_rev
FROM trend t LEFT JOIN income i ON i.payment_year = t.calendar_year"""

COST_VS_INCOME_BY_PRODUCER_SQL = f"""WITH {SERVICE_EVENTS_CTE}, {RENTAL_INCOME_CTE},
cost AS (SELECT producer, calendar_year, {_thousands('service_cost')} AS x
         FROM service_events GROUP BY producer, calendar_year),
k AS (SELECT producer, calendar_year, {_round('x', 1)} AS service_cost_k FROM cost),
income AS (SELECT producer, payment_year, {_thousands('rental_amount')} AS income_k
           FROM rental_income GROUP BY producer, payment_year)
SELECT k.producer, k.calendar_year, k.service_cost_k, i.income_k, k.service_cost_k / i.income_k * 100 AS cost_of_rev
FROM k LEFT JOIN income i ON i.producer IS NOT DISTINCT FROM k.producer AND i.payment_year = k.calendar_year"""

COST_BY_YEAR_AND_TYPE_SQL = f"""WITH per_type AS ({COST_TREND_BY_TYPE_SQL}),
years AS (SELECT calendar_year, count(*) AS n FROM per_type GROUP BY calendar_year),
ranks AS (SELECT calendar_year, CAST(row_number() OVER (ORDER BY n DESC, calendar_year) AS INTEGER) AS year_rank
          FROM years)
SELECT p.calendar_year, p.service_type_name, p.service_cost_k, r.year_rank
FROM per_type p JOIN ranks r USING (calendar_year)"""

SERVICE_TYPE_SHARE_SQL = f"""WITH per_type AS ({COST_TREND_BY_TYPE_SQL}),
totals AS (SELECT *, CASE WHEN count(service_cost_k) OVER w = count(*) OVER w
                          THEN CAST(sum(CAST(service_cost_k AS DECIMAL(28,1))) OVER w AS DOUBLE) END AS year_k
           FROM per_type WINDOW w AS (PARTITION BY calendar_year))
SELECT calendar_year, service_type_name, service_cost_k, service_cost_k / year_k * 100 AS share_pct FROM totals"""

STACK_OFFSETS_SQL = f"""WITH per_type AS ({COST_TREND_BY_TYPE_SQL}),
before AS (
  SELECT calendar_year, service_type_name, service_cost_k, CAST(service_cost_k AS DECIMAL(28,1)) AS kd,
         coalesce(sum(CASE WHEN service_cost_k > 0 THEN CAST(service_cost_k AS DECIMAL(28,1)) END) OVER w, 0) AS pos,
         coalesce(sum(CASE WHEN service_cost_k < 0 THEN CAST(service_cost_k AS DECIMAL(28,1)) END) OVER w, 0) AS neg
  FROM per_type
  WINDOW w AS (PARTITION BY calendar_year ORDER BY service_type_name DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
bounds AS (
  SELECT calendar_year, service_type_name, service_cost_k,
         CAST(CASE WHEN kd IS NULL THEN NULL WHEN kd >= 0 THEN pos ELSE neg + kd END AS DOUBLE) AS lower,
         CAST(CASE WHEN kd IS NULL THEN NULL WHEN kd >= 0 THEN pos + kd ELSE neg END AS DOUBLE) AS upper
  FROM before)
SELECT *, lower + 0.5 * (upper - lower) AS label_y FROM bounds"""


def _monthly(category: str, with_average: bool = True) -> str:
    avg_select = f", {_round('y', 1)} AS avg_cost" if with_average else ""
    avg_out = ", b.avg_cost" if with_average else ""
    return f"""WITH {SERVICE_EVENTS_CTE}, {CALENDAR_MONTHS_CTE},
agg AS (SELECT calendar_year_month, {category}, {_thousands('service_cost')} AS x, count(*) AS service_cnt
        FROM service_events WHERE calendar_year IN {MONTH_YEARS} GROUP BY calendar_year_month, {category}),
k AS (SELECT calendar_year_month, {category}, {_round('x', 1)} AS service_cost_k, service_cnt FROM agg),
a AS (SELECT *, service_cost_k * 1000 / service_cnt AS y FROM k),
b AS (SELECT calendar_year_month, {category}, service_cost_k, service_cnt{avg_select} FROM a)
SELECT m.calendar_year_month, b.{category}, b.service_cost_k, coalesce(b.service_cnt, 0) AS service_cnt{avg_out},
       m.calendar_year, m.calendar_month, m.month_name, m.short_date
FROM b RIGHT JOIN (SELECT * FROM calendar_months WHERE calendar_year IN {MONTH_YEARS}) m
  ON b.calendar_year_month = m.calendar_year_month
ORDER BY m.calendar_year_month"""


MONTHLY_ACTIVITY_BY_TYPE_SQL = _monthly("service_type_name")
MONTHLY_ACTIVITY_BY_PRODUCER_SQL = _monthly("producer")
MONTHLY_ACTIVITY_BY_FUEL_SQL = _monthly("fuel_type")
MONTHLY_COUNT_BY_PRODUCER_SQL = _monthly("producer", with_average=False)

INCOME_BY_MONTH_SQL = f"""WITH {RENTAL_INCOME_CTE}, {CALENDAR_MONTHS_CTE},
agg AS (SELECT payment_year_month, {_thousands('rental_amount')} AS income_k, count(*) AS rental_cnt
        FROM rental_income GROUP BY payment_year_month)
SELECT m.calendar_year_month, a.income_k, coalesce(a.rental_cnt, 0) AS rental_cnt,
       m.calendar_year, m.calendar_month, m.short_date
FROM calendar_months m LEFT JOIN agg a ON a.payment_year_month = m.calendar_year_month
WHERE m.calendar_year IN {MONTH_YEARS}
ORDER BY m.calendar_year_month"""

MONTHLY_COST_VS_INCOME_SQL = f"""WITH {SERVICE_EVENTS_CTE}, {RENTAL_INCOME_CTE}, {CALENDAR_MONTHS_CTE},
cost AS (SELECT calendar_year_month, {_thousands('service_cost')} AS x FROM service_events GROUP BY calendar_year_month),
k AS (SELECT calendar_year_month, {_round('x', 1)} AS service_cost_k FROM cost),
income AS (SELECT payment_year_month, {_thousands('rental_amount')} AS income_k
           FROM rental_income GROUP BY payment_year_month)
SELECT m.calendar_year_month, k.service_cost_k, i.income_k, k.service_cost_k / i.income_k * 100 AS cost_of_rev
FROM calendar_months m
LEFT JOIN k ON k.calendar_year_month = m.calendar_year_month
LEFT JOIN income i ON i.payment_year_month = m.calendar_year_month
WHERE m.calendar_year IN {MONTH_YEARS}
ORDER BY m.calendar_year_month"""


def _median_stats(keys: str, where: str = "") -> str:
    """CTEs ``ranked`` and ``stats``: per group of ``keys`` the row count, the exact total
    in thousands (``x``) and the exact median (``med``), NULL-strict."""
    return f"""ranked AS (
  SELECT {keys}, service_cost,
         row_number() OVER (PARTITION BY {keys} ORDER BY service_cost) AS rn,
         count(*) OVER (PARTITION BY {keys}) AS n
  FROM service_events {('WHERE ' + where) if where else ''}),
stats AS (
  SELECT {keys}, count(*) AS n_rows, {_thousands('service_cost')} AS x,
         CASE WHEN count(service_cost) = count(*) THEN
           CAST(min(CASE WHEN rn = (n + 1) // 2 THEN service_cost END)
                + min(CASE WHEN rn = n // 2 + 1 THEN service_cost END) AS DOUBLE) / 2 END AS med
  FROM ranked GROUP BY {keys})"""


def _breakdown(child: str, center: str = "median") -> str:
    keys = f"producer, {child}, calendar_year"
    if center == "median":
        stats = _median_stats(keys, f"calendar_year = {CUR}")
        centre = "med"
    else:
        stats = f"""stats AS (
  SELECT {keys}, {_thousands('service_cost')} AS x,
         CAST({_strict_sum('service_cost')} AS DOUBLE) / count(*) AS mean_cost
  FROM service_events WHERE calendar_year = {CUR} GROUP BY {keys})"""
        centre = "mean_cost"
    return f"""WITH {SERVICE_EVENTS_CTE}, {stats},
r AS (SELECT {keys}, {_round('x', 1)} AS k, {_round(centre, 0)} AS c FROM stats),
p AS (SELECT *,
        CASE WHEN count(k) OVER w = count(*) OVER w
             THEN CAST(sum(CAST(k AS DECIMAL(28,1))) OVER w AS DOUBLE) END AS pk,
        CASE WHEN count(c) OVER w = count(*) OVER w THEN sum(c) OVER w / count(c) OVER w END AS pm
      FROM r WINDOW w AS (PARTITION BY producer, calendar_year))
SELECT producer, {child}, calendar_year, k AS service_cost_{child}_k, c AS mean_service_cost_{child},
       pk AS service_cost_producer_k, {_round('pm', 1)} AS mean_service_cost_producer
FROM p"""


COST_BY_MODEL_SQL = _breakdown("model")
COST_BY_MODEL_MEAN_SQL = _breakdown("model", center="mean")
COST_BY_FUEL_SQL = _breakdown("fuel_type")

PRODUCER_SUMMARY_SQL = f"""WITH models AS ({COST_BY_MODEL_SQL})
SELECT DISTINCT calendar_year, producer, service_cost_producer_k, mean_service_cost_producer FROM models
ORDER BY mean_service_cost_producer DESC NULLS LAST, producer NULLS LAST"""

ORDER_MODELS_BY_COST_SQL = f"""WITH models AS ({COST_BY_MODEL_SQL}),
means AS (SELECT model, avg(service_cost_producer_k) AS mean_cost_k FROM models GROUP BY model)
SELECT model, mean_cost_k,
       CAST(row_number() OVER (ORDER BY mean_cost_k NULLS LAST, model NULLS LAST) AS INTEGER) AS position
FROM means"""

PRODUCER_FUEL_SHARE_SQL = f"""WITH fuels AS ({COST_BY_FUEL_SQL})
SELECT producer, fuel_type, calendar_year, service_cost_fuel_type_k, service_cost_producer_k,
       service_cost_fuel_type_k / service_cost_producer_k * 100 AS share_pct
FROM fuels"""

MEDIAN_COST_BY_TYPE_SQL = f"""WITH {SERVICE_EVENTS_CTE}, {_median_stats('service_type_name, calendar_year')}
SELECT service_type_name, calendar_year, {_round('med', 0)} AS median_cost, n_rows AS service_cnt FROM stats"""

_CAR_KEYS = "calendar_year, production_year, fuel_type, car_id, producer, model"

CAR_COSTS_CTE = f"""
car_costs AS (
  SELECT {_CAR_KEYS}, CAST(total AS DOUBLE) / cnt AS mean_service_cost_car, total AS total_service_cost_car, cnt,
         CAST(calendar_year - production_year AS INTEGER) AS age,
         coalesce(producer, 'NA') || ' ' || coalesce(model, 'NA') AS producer_model
  FROM (SELECT {_CAR_KEYS}, CAST({_strict_sum('service_cost')} AS DECIMAL(28,2)) AS total, count(*) AS cnt
        FROM service_events GROUP BY {_CAR_KEYS})
)"""

COST_BY_CAR_SQL = f"""WITH {SERVICE_EVENTS_CTE}, {CAR_COSTS_CTE}
SELECT * FROM car_costs ORDER BY total_service_cost_car DESC NULLS LAST"""

TOP_CARS_SQL = f"""WITH {SERVICE_EVENTS_CTE}, {CAR_COSTS_CTE}
SELECT * FROM car_costs WHERE calendar_year = {CUR}
ORDER BY total_service_cost_car DESC NULLS LAST, calendar_year NULLS LAST, production_year NULLS LAST,
         fuel_type NULLS LAST, car_id NULLS LAST
LIMIT 6"""

_CAR_TABLE_COLUMNS = ("calendar_year, producer, model, car_id, production_year, fuel_type, cnt, "
                      "mean_service_cost_car, total_service_cost_car")

CAR_COST_TABLE_SQL = f"""WITH {SERVICE_EVENTS_CTE}, {CAR_COSTS_CTE}
SELECT {_CAR_TABLE_COLUMNS} FROM car_costs WHERE calendar_year = {CUR}
ORDER BY total_service_cost_car DESC NULLS LAST"""

PAGE_CAR_TABLE_SQL = f"""WITH {SERVICE_EVENTS_CTE}, {CAR_COSTS_CTE}
SELECT {_CAR_TABLE_COLUMNS} FROM car_costs WHERE calendar_year = {CUR}
ORDER BY total_service_cost_car DESC NULLS LAST, car_id
LIMIT 10 OFFSET 0"""

SEARCH_WORD = "diesel"
_SEARCH_TEXTS = [
    "CAST(calendar_year AS VARCHAR)", "producer", "model", "CAST(car_id AS VARCHAR)",
    "CAST(production_year AS VARCHAR)", "fuel_type", "CAST(cnt AS VARCHAR)",
    "printf('%.2f', round(mean_service_cost_car, 2))", "CAST(total_service_cost_car AS VARCHAR)",
]
SEARCH_CAR_TABLE_SQL = f"""WITH {SERVICE_EVENTS_CTE}, {CAR_COSTS_CTE}
SELECT {_CAR_TABLE_COLUMNS} FROM car_costs WHERE calendar_year = {CUR}
  AND ({' OR '.join(f"contains(lower(coalesce({t}, '')), '{SEARCH_WORD}')" for t in _SEARCH_TEXTS)})
ORDER BY total_service_cost_car DESC NULLS LAST"""

CAR_HISTORY_ID = 1000
CAR_HISTORY_SQL = f"WITH {SERVICE_EVENTS_CTE} SELECT * FROM service_events WHERE car_id = {CAR_HISTORY_ID}"

CAR_LIFETIME_COST_SQL = f"""WITH {SERVICE_EVENTS_CTE}
SELECT car_id, producer, model, CAST({_strict_sum('service_cost')} AS DECIMAL(28,2)) AS total_cost,
       count(*) AS events, min(calendar_year) AS first_year, max(calendar_year) AS last_year,
       CAST(count(DISTINCT calendar_year) AS INTEGER) AS years_serviced
FROM service_events GROUP BY car_id, producer, model"""

CARS_WITHOUT_SERVICE_SQL = f"""WITH {SERVICE_EVENTS_CTE}, {CLEAN_CAR_CTE}
SELECT * FROM clean_cars c
WHERE NOT EXISTS (SELECT 1 FROM service_events e WHERE e.car_id = c.car_id AND e.calendar_year = {CUR})"""

COST_BY_CAR_AGE_SQL = f"""WITH {SERVICE_EVENTS_CTE}, {CAR_COSTS_CTE}
SELECT calendar_year, age, count(*) AS cars, {_thousands('total_service_cost_car')} AS total_cost_k,
       CAST({_strict_sum('total_service_cost_car')} AS DOUBLE) / count(*) AS mean_cost_per_car
FROM car_costs GROUP BY calendar_year, age"""

TOP_CARS_BY_PRODUCER_SQL = f"""WITH {SERVICE_EVENTS_CTE}, {CAR_COSTS_CTE},
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY producer
                                ORDER BY total_service_cost_car DESC NULLS LAST, car_id) AS INTEGER) AS car_rank
           FROM car_costs WHERE calendar_year = {CUR})
SELECT producer, car_rank, car_id, model, fuel_type, production_year, cnt, total_service_cost_car,
       mean_service_cost_car
FROM ranked WHERE car_rank <= 3"""

_LEVEL_COLUMNS = ["service_type_name", "month_name", "fuel_type", "producer", "model"]
CATEGORY_LEVELS_SQL = f"""WITH {SERVICE_EVENTS_CTE},
long AS ({' UNION '.join(f"SELECT DISTINCT '{c}' AS column_name, {c} AS level FROM service_events WHERE {c} IS NOT NULL"
                         for c in _LEVEL_COLUMNS)})
SELECT column_name, level,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) AS INTEGER) AS level_no
FROM long"""

_CODES = {"service_type_name": "service_type_code", "fuel_type": "fuel_type_code",
          "producer": "producer_code", "model": "model_code"}
ENCODE_CATEGORIES_SQL = f"""WITH levels AS ({CATEGORY_LEVELS_SQL}), {SERVICE_EVENTS_CTE}
SELECT e.*, {', '.join(f'l_{c}.level_no AS {code}' for c, code in _CODES.items())}
FROM service_events e
{' '.join(f"LEFT JOIN levels l_{c} ON l_{c}.column_name = '{c}' AND l_{c}.level = e.{c}" for c in _CODES)}"""

DUPLICATE_SERVICE_ROWS_SQL = """
SELECT service_date_id, service_type_id, car_id, service_cost, count(*) AS copies
FROM fact_service GROUP BY service_date_id, service_type_id, car_id, service_cost HAVING count(*) > 1"""

_DATE_MISSING = "NOT EXISTS (SELECT 1 FROM dim_calendar c WHERE c.date_id = f.service_date_id)"
_TYPE_MISSING = "NOT EXISTS (SELECT 1 FROM dim_service_type t WHERE t.service_type_id = f.service_type_id)"
_CAR_MISSING = "NOT EXISTS (SELECT 1 FROM dim_car d WHERE d.car_id = f.car_id)"
_RENTAL_DATE_MISSING = "NOT EXISTS (SELECT 1 FROM dim_calendar c WHERE c.date_id = r.rental_date_id)"
_RENTAL_CAR_MISSING = "NOT EXISTS (SELECT 1 FROM dim_car d WHERE d.car_id = r.car_id)"

SERVICE_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT f.service_date_id, f.service_type_id, f.car_id, f.service_cost,
         CASE WHEN {_DATE_MISSING} THEN 'date' WHEN {_TYPE_MISSING} THEN 'type' WHEN {_CAR_MISSING} THEN 'car' END
           AS reason
  FROM fact_service f)
WHERE reason IS NOT NULL"""

RENTAL_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT r.rental_date_id, r.car_id, r.rental_amount, r.payment_deadline,
         CASE WHEN {_RENTAL_DATE_MISSING} THEN 'date' WHEN {_RENTAL_CAR_MISSING} THEN 'car' END AS reason
  FROM fact_rental r)
WHERE reason IS NOT NULL"""

STAR_SCHEMA_CHECKS_SQL = f"""
SELECT 'dim_car_duplicate_key' AS check_name,
       CAST(coalesce((SELECT sum(n) FROM (SELECT count(*) AS n FROM dim_car GROUP BY car_id HAVING count(*) > 1)), 0)
            AS BIGINT) AS violations
UNION ALL SELECT 'service_orphan_car', (SELECT count(*) FROM fact_service f WHERE {_CAR_MISSING})
UNION ALL SELECT 'service_orphan_type', (SELECT count(*) FROM fact_service f WHERE {_TYPE_MISSING})
UNION ALL SELECT 'service_orphan_date', (SELECT count(*) FROM fact_service f WHERE {_DATE_MISSING})
UNION ALL SELECT 'service_null_cost', (SELECT count(*) FROM fact_service WHERE service_cost IS NULL)
UNION ALL SELECT 'service_repeated_row',
       CAST(coalesce((SELECT sum(copies - 1) FROM ({DUPLICATE_SERVICE_ROWS_SQL})), 0) AS BIGINT)
UNION ALL SELECT 'rental_orphan',
       (SELECT count(*) FROM fact_rental r WHERE {_RENTAL_DATE_MISSING} OR {_RENTAL_CAR_MISSING})"""

MONTHLY_ACTIVITY_STATE_SQL = f"""WITH {SERVICE_EVENTS_CTE}
SELECT calendar_year_month, service_type_name, count(*) AS service_cnt,
       CAST({_strict_sum('service_cost')} AS DECIMAL(28,2)) AS total_cost
FROM service_events GROUP BY calendar_year_month, service_type_name"""

FACT_SERVICE_SQL = "SELECT * FROM fact_service"

SERVICE_INTERVAL_DAYS_SQL = f"""WITH
events AS (
  SELECT f.car_id, f.service_date_id,
         CASE t.service_type_name WHEN 'tire change' THEN 'Tire change'
                                  WHEN 'oil service' THEN 'Oil service'
                                  ELSE t.service_type_name END AS service_type_name
  FROM fact_service f
  JOIN dim_calendar cal ON f.service_date_id = cal.date_id
  JOIN dim_service_type t ON f.service_type_id = t.service_type_id
  JOIN dim_car c ON c.car_id = f.car_id),
days AS (SELECT car_id, service_type_name, service_date_id, count(*) AS events,
                CAST(strptime(CAST(service_date_id AS VARCHAR), '%Y%m%d') AS DATE) AS day
         FROM events GROUP BY car_id, service_type_name, service_date_id),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY car_id, service_type_name ORDER BY day) AS gap FROM days)
SELECT car_id, service_type_name, sum(events) AS services, count(*) AS service_days, min(day) AS first_service,
       max(day) AS last_service, avg(gap) AS mean_gap_days, min(gap) AS min_gap_days, max(gap) AS max_gap_days
FROM gaps GROUP BY car_id, service_type_name"""

CAR_MARGIN_SQL = f"""WITH {SERVICE_EVENTS_CTE}, {RENTAL_INCOME_CTE},
cost AS (SELECT car_id, calendar_year, any_value(producer) AS producer, any_value(model) AS model,
                CAST({_strict_sum('service_cost')} AS DECIMAL(28,2)) AS cost, count(*) AS services
         FROM service_events GROUP BY car_id, calendar_year),
income AS (SELECT car_id, payment_year AS calendar_year, any_value(producer) AS producer, any_value(model) AS model,
                  CAST({_strict_sum('rental_amount')} AS DECIMAL(28,2)) AS income, count(*) AS rentals
           FROM rental_income WHERE payment_year IS NOT NULL GROUP BY car_id, payment_year),
joined AS (
  SELECT coalesce(c.car_id, i.car_id) AS car_id, coalesce(c.calendar_year, i.calendar_year) AS calendar_year,
         coalesce(c.producer, i.producer) AS producer, coalesce(c.model, i.model) AS model,
         CASE WHEN c.services IS NULL THEN 0 ELSE c.cost END AS service_cost, coalesce(c.services, 0) AS services,
         CASE WHEN i.rentals IS NULL THEN 0 ELSE i.income END AS rental_income, coalesce(i.rentals, 0) AS rentals
  FROM cost c FULL JOIN income i ON c.car_id = i.car_id AND c.calendar_year = i.calendar_year)
SELECT *, CAST(rental_income - service_cost AS DECIMAL(28,2)) AS margin FROM joined"""

SERVICE_SEASONALITY_SQL = f"""WITH {SERVICE_EVENTS_CTE},
per_month AS (
  SELECT service_type_name, calendar_month, count(DISTINCT calendar_year) AS years, count(*) AS services,
         {_thousands('service_cost')} AS cost_k
  FROM service_events GROUP BY service_type_name, calendar_month)
SELECT service_type_name, calendar_month, years, services, {_round('cost_k', 1)} AS service_cost_k,
       CAST(services AS DOUBLE) / years AS mean_services_per_year,
       CAST(services AS DOUBLE) / sum(services) OVER (PARTITION BY service_type_name) * 100 AS share_of_type_pct
FROM per_month"""

PAYMENT_TERMS_SQL = f"""WITH
accepted AS (
  SELECT r.rental_date_id, r.payment_deadline, r.rental_amount
  FROM fact_rental r
  JOIN dim_car c ON c.car_id = r.car_id
  WHERE EXISTS (SELECT 1 FROM dim_calendar cal WHERE cal.date_id = r.rental_date_id)),
terms AS (
  SELECT CAST(year(strptime(CAST(rental_date_id AS VARCHAR), '%Y%m%d')) AS INTEGER) AS rental_year,
         CAST(payment_deadline - CAST(strptime(CAST(rental_date_id AS VARCHAR), '%Y%m%d') AS DATE) AS INTEGER)
           AS term_days,
         rental_amount
  FROM accepted),
grouped AS (
  SELECT rental_year, term_days, count(*) AS rentals,
         CAST({_strict_sum('rental_amount')} AS DECIMAL(28,2)) AS rental_amount
  FROM terms GROUP BY rental_year, term_days)
SELECT rental_year, term_days,
       CASE WHEN term_days IS NULL THEN 'missing' WHEN term_days < 0 THEN 'negative' ELSE 'ok' END AS term_status,
       rentals, rental_amount,
       CAST(rentals AS DOUBLE) / sum(rentals) OVER (PARTITION BY rental_year) * 100 AS share_pct
FROM grouped"""

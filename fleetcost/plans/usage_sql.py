"""Reference SQL (DuckDB) for the queries on car usage and spending: plain joins by day, without spells or sweeps."""

from __future__ import annotations

from fleetcost.plans.reference_sql import CLEAN_CAR_CTE, _strict_sum

DATED_EVENTS_CTE = f"""{CLEAN_CAR_CTE},
events AS (
  SELECT f.service_date_id, f.service_type_id, f.car_id, f.service_cost, cal.calendar_year, cal.calendar_year_month, c.producer, c.model,
         CASE t.service_type_name WHEN 'tire change' THEN 'Tire change' WHEN 'oil service' THEN 'Oil service'
                                  ELSE t.service_type_name END AS service_type_name
  FROM fact_service f JOIN dim_calendar cal ON f.service_date_id = cal.date_id
  JOIN dim_service_type t ON f.service_type_id = t.service_type_id JOIN clean_cars c ON c.car_id = f.car_id)"""

SERVICE_DURING_RENTAL_SQL = f"""WITH {DATED_EVENTS_CTE},
rentals AS (SELECT DISTINCT * FROM fact_rental_period),
days AS (SELECT DISTINCT car_id, service_date_id FROM events),
open_rentals AS (
  SELECT d.car_id, d.service_date_id, count(*) AS open_rentals, max(r.rental_date_id) AS last_rental_date_id
  FROM days d JOIN rentals r ON r.car_id = d.car_id AND r.rental_date_id < d.service_date_id AND d.service_date_id < r.return_date_id
  GROUP BY d.car_id, d.service_date_id)
SELECT service_date_id, car_id, service_type_name, service_cost, open_rentals, last_rental_date_id
FROM events JOIN open_rentals USING (car_id, service_date_id)"""

CAR_DAYS_CTE = """
car_days AS (
  SELECT DISTINCT r.car_id, cal.date_id, cal.calendar_year_month
  FROM (SELECT DISTINCT * FROM fact_rental_period) r
  JOIN dim_calendar cal ON cal.date_id BETWEEN r.rental_date_id AND r.return_date_id
  WHERE r.car_id IN (SELECT car_id FROM dim_car))"""

UTILISATION_CTE = f"""{DATED_EVENTS_CTE}, {CAR_DAYS_CTE},
rented AS (SELECT car_id, calendar_year_month, count(*) AS rented_days FROM car_days GROUP BY car_id, calendar_year_month),
serviced AS (SELECT car_id, calendar_year_month, count(*) AS service_cnt, count(DISTINCT service_date_id) AS service_days,
                    {_strict_sum('service_cost')} AS service_cost
             FROM events GROUP BY car_id, calendar_year_month),
month_days AS (SELECT calendar_year_month, calendar_year, count(*) AS n_days FROM dim_calendar GROUP BY calendar_year_month, calendar_year),
utilisation AS (
  SELECT car_id, calendar_year_month, coalesce(rented_days, 0) AS rented_days, coalesce(rented_days, 0) / n_days * 100 AS utilisation_pct,
         coalesce(service_cnt, 0) AS service_cnt, coalesce(service_days, 0) AS service_days,
         CAST(CASE WHEN service_cnt IS NULL THEN 0 ELSE service_cost END AS DECIMAL(28,2)) AS service_cost, calendar_year
  FROM rented FULL JOIN serviced USING (car_id, calendar_year_month) JOIN month_days USING (calendar_year_month))"""

FLEET_UTILISATION_SQL = f"WITH {UTILISATION_CTE} SELECT * EXCLUDE (calendar_year) FROM utilisation"

COST_PER_RENTAL_DAY_SQL = f"""WITH {UTILISATION_CTE},
total AS (
  SELECT producer, model, calendar_year, CAST(sum(rented_days) AS BIGINT) AS rented_days, CAST({_strict_sum('service_cost')} AS DECIMAL(28,2)) AS service_cost
  FROM utilisation JOIN clean_cars USING (car_id) GROUP BY producer, model, calendar_year)
SELECT *, CASE WHEN rented_days <> 0 THEN CAST(service_cost AS DOUBLE) / rented_days
               WHEN service_cost > 0 THEN CAST('Infinity' AS DOUBLE) WHEN service_cost < 0 THEN CAST('-Infinity' AS DOUBLE)
               WHEN service_cost = 0 THEN CAST('NaN' AS DOUBLE) END AS cost_per_day
FROM total"""

PEAK_CARS_OUT_SQL = f"""WITH {CLEAN_CAR_CTE}, {CAR_DAYS_CTE},
per_day AS (SELECT producer, calendar_year_month, date_id, count(*) AS cars FROM car_days JOIN clean_cars USING (car_id) GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY producer, calendar_year_month ORDER BY cars DESC, date_id) AS place FROM per_day),
used AS (SELECT producer, calendar_year_month, count(DISTINCT car_id) AS cars_used FROM car_days JOIN clean_cars USING (car_id) GROUP BY ALL)
SELECT r.producer, r.calendar_year_month, cars AS peak_cars, date_id AS peak_date_id, cars_used
FROM ranked r JOIN used u ON r.producer IS NOT DISTINCT FROM u.producer AND r.calendar_year_month = u.calendar_year_month WHERE place = 1"""

NEXT_SERVICE_AFTER_RENTAL_SQL = f"""WITH {DATED_EVENTS_CTE},
rentals AS (SELECT DISTINCT car_id, rental_date_id, return_date_id FROM fact_rental_period
            WHERE return_date_id >= rental_date_id AND return_date_id IN (SELECT date_id FROM dim_calendar) AND car_id IN (SELECT car_id FROM dim_car)),
days AS (SELECT car_id, service_date_id, count(*) AS n, {_strict_sum('service_cost')} AS cost FROM events GROUP BY car_id, service_date_id),
following AS (SELECT r.*, (SELECT min(d.service_date_id) FROM days d WHERE d.car_id = r.car_id AND d.service_date_id >= r.return_date_id) AS next_id FROM rentals r)
SELECT f.car_id, rental_date_id, return_date_id, next_id AS next_service_date_id,
       CAST(strptime(CAST(next_id AS VARCHAR), '%Y%m%d') AS DATE) - CAST(strptime(CAST(return_date_id AS VARCHAR), '%Y%m%d') AS DATE) AS days_between,
       coalesce(n, 0) AS service_cnt, CAST(cost AS DECIMAL(28,2)) AS service_cost
FROM following f LEFT JOIN days d ON d.car_id = f.car_id AND d.service_date_id = next_id"""

UNUSUAL_SERVICE_COSTS_SQL = f"""WITH {DATED_EVENTS_CTE},
typical AS (SELECT service_type_name, producer, model, median(CAST(service_cost AS DECIMAL(21,3))) AS typical_cost FROM events GROUP BY ALL)
SELECT e.service_date_id, e.car_id, e.service_type_name, e.producer, e.model, e.service_cost, CAST(typical_cost AS DOUBLE) AS typical_cost,
       e.service_cost / typical_cost AS times_typical
FROM events e JOIN typical t ON e.service_type_name IS NOT DISTINCT FROM t.service_type_name AND e.producer IS NOT DISTINCT FROM t.producer
                            AND e.model IS NOT DISTINCT FROM t.model
WHERE typical_cost > 0 AND e.service_cost > 5 * typical_cost"""


def _level(name: str, keys: list[str]) -> str:
    columns = ", ".join(c if c in keys else f"NULL AS {c}" for c in ("calendar_year", "producer", "model", "service_type_name"))
    return f"""SELECT '{name}' AS level, {columns}, count(*) AS service_cnt, count(DISTINCT car_id) AS cars,
  CAST({_strict_sum('service_cost')} AS DECIMAL(28,2)) AS total_cost, CAST(coalesce(sum(service_cost), 0) AS DECIMAL(28,2)) AS known_cost
FROM events {f"GROUP BY {', '.join(keys)}" if keys else "HAVING count(*) > 0"}"""


COST_ROLLUP_SQL = f"WITH {DATED_EVENTS_CTE} " + " UNION ALL ".join([
    _level("fleet", []), _level("year", ["calendar_year"]), _level("producer", ["calendar_year", "producer"]),
    _level("model", ["calendar_year", "producer", "model"]), _level("type", ["calendar_year", "producer", "model", "service_type_name"])])

TIME_TO_NEXT_SERVICE_SQL = f"""WITH {DATED_EVENTS_CTE},
days AS (SELECT DISTINCT car_id, service_type_name, producer, model, CAST(strptime(CAST(service_date_id AS VARCHAR), '%Y%m%d') AS DATE) AS day FROM events),
gaps AS (SELECT *, lead(day) OVER (PARTITION BY car_id, service_type_name ORDER BY day) AS next_day FROM days),
ended AS (SELECT CAST(strptime(CAST(max(date_id) AS VARCHAR), '%Y%m%d') AS DATE) AS last_day FROM dim_calendar),
waits AS (SELECT service_type_name, producer, model, next_day IS NOT NULL AS done, coalesce(next_day, last_day) - day AS t FROM gaps, ended),
steps AS (
  SELECT service_type_name, producer, model, t, count(*) FILTER (done) AS c,
         sum(count(*)) OVER (PARTITION BY service_type_name, producer, model ORDER BY t DESC) AS r
  FROM waits GROUP BY service_type_name, producer, model, t),
shares AS (SELECT *, product(1 - c / r) OVER (PARTITION BY service_type_name, producer, model ORDER BY t) AS s FROM steps),
counts AS (SELECT service_type_name, producer, model, count(*) FILTER (done) AS completed, count(*) FILTER (NOT done) AS still_open FROM waits GROUP BY ALL)
SELECT c.service_type_name, c.producer, c.model, completed, still_open, min(t) FILTER (s <= 0.5 + 1e-9) AS median_days,
       coalesce(min(s) FILTER (t <= 365), 1) AS waiting_after_year
FROM counts c JOIN shares s ON c.service_type_name = s.service_type_name AND c.producer IS NOT DISTINCT FROM s.producer AND c.model IS NOT DISTINCT FROM s.model
GROUP BY c.service_type_name, c.producer, c.model, completed, still_open"""

SERVICE_ONCE_SQL = f"""WITH {DATED_EVENTS_CTE}
SELECT DISTINCT service_date_id, service_type_id, car_id, service_cost, service_type_name, producer, model FROM events"""

COST_CHANGE_DRIVERS_SQL = f"""WITH {DATED_EVENTS_CTE},
prev AS (SELECT service_type_name, producer, model, count(*) AS n, {_strict_sum('service_cost')} AS cost FROM events WHERE calendar_year = 2021 GROUP BY ALL),
cur AS (SELECT service_type_name, producer, model, count(*) AS n, {_strict_sum('service_cost')} AS cost FROM events WHERE calendar_year = 2022 GROUP BY ALL),
both_years AS (
  SELECT coalesce(p.service_type_name, c.service_type_name) AS service_type_name, coalesce(p.producer, c.producer) AS producer, coalesce(p.model, c.model) AS model,
         coalesce(p.n, 0) AS prev_cnt, coalesce(c.n, 0) AS cur_cnt,
         CAST(CASE WHEN p.n IS NULL THEN 0 ELSE p.cost END AS DECIMAL(28,2)) AS prev_cost, CAST(CASE WHEN c.n IS NULL THEN 0 ELSE c.cost END AS DECIMAL(28,2)) AS cur_cost
  FROM prev p FULL JOIN cur c ON p.service_type_name IS NOT DISTINCT FROM c.service_type_name AND p.producer IS NOT DISTINCT FROM c.producer
                              AND p.model IS NOT DISTINCT FROM c.model)
SELECT *, CAST(CASE WHEN prev_cost IS NULL OR cur_cost IS NULL THEN NULL WHEN prev_cnt = 0 THEN cur_cost ELSE (cur_cnt - prev_cnt) * CAST(prev_cost AS DOUBLE) / prev_cnt END AS DOUBLE) AS volume_effect,
       CAST(CASE WHEN prev_cost IS NULL OR cur_cost IS NULL THEN NULL WHEN prev_cnt = 0 THEN 0 ELSE cur_cost - cur_cnt * CAST(prev_cost AS DOUBLE) / prev_cnt END AS DOUBLE) AS price_effect
FROM both_years"""

SERVICE_DUE_SQL = f"""WITH {DATED_EVENTS_CTE}, {CAR_DAYS_CTE},
last AS (SELECT car_id, service_type_id, max(service_date_id) AS last_id FROM events WHERE service_date_id <= 20221231 GROUP BY ALL),
state AS (
  SELECT c.car_id, t.service_type_id, CASE t.service_type_name WHEN 'tire change' THEN 'Tire change' WHEN 'oil service' THEN 'Oil service' ELSE t.service_type_name END AS service_type_name, last_id
  FROM dim_car c CROSS JOIN dim_service_type t LEFT JOIN last l ON l.car_id = c.car_id AND l.service_type_id = t.service_type_id)
SELECT s.car_id, service_type_id, service_type_name, last_id AS last_service_date_id,
       DATE '2022-12-31' - CAST(strptime(CAST(last_id AS VARCHAR), '%Y%m%d') AS DATE) AS days_since, count(d.date_id) AS rented_days_since
FROM state s LEFT JOIN car_days d ON d.car_id = s.car_id AND d.date_id > coalesce(last_id, 0) AND d.date_id <= 20221231
GROUP BY ALL"""

SUGGEST_RECODES_SQL = f"""WITH {CLEAN_CAR_CTE},
names AS (
  SELECT 'producer' AS column_name, producer AS value FROM clean_cars UNION ALL SELECT 'model', model FROM clean_cars
  UNION ALL SELECT 'fuel_type', fuel_type FROM clean_cars),
counted AS (SELECT column_name, value, count(*) AS cars, replace(lower(value), chr(160), '') AS plain FROM names WHERE value IS NOT NULL GROUP BY ALL),
pairs AS (
  SELECT a.column_name, a.value, a.cars, b.value AS suggestion, b.cars AS suggestion_cars, CAST(levenshtein(a.plain, b.plain) AS INT) AS edits
  FROM counted a JOIN counted b ON a.column_name = b.column_name AND a.cars < b.cars
  WHERE a.plain = b.plain OR (least(length(a.plain), length(b.plain)) >= 5 AND levenshtein(a.plain, b.plain) <= 2))
SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY column_name, value ORDER BY edits, suggestion_cars DESC, suggestion) = 1"""

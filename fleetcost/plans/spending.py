"""Service cost for controlling: outliers to check, totals at every level, and next year's budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.operators.aggregation import median_stats
from fleetcost.sources.sinks import staged

PEERS = ["service_type_name", "producer", "model"]
LEVELS = ["fleet", "year", "producer", "model", "type"]

# A forecast's seasonal shape: how much each of the last three years counts, the latest first.
YEAR_WEIGHTS = (3, 2, 1)
GROWTH_LIMIT = 1.25


def unusual_service_costs(service_with_dates: DataFrame, times: int = 5) -> DataFrame:
    """Service events that cost more than ``times`` the exact median of all events of the same service on the
    same model, with that median and the multiple. Unknown costs are skipped; where the median is not above 0,
    nothing is unusual. Repeated events stay repeated.

    The medians are written before they are joined back to the events: Spark then shuffles both sides for the
    join alone and can split the events of a model that a large part of the fleet belongs to.
    """
    known = service_with_dates.where("service_cost IS NOT NULL")
    typical = staged(median_stats(known, PEERS, "service_cost").where("median > 0").select(*(F.col(c).alias(f"_{c}") for c in PEERS), "median"), "typical-costs")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in PEERS]
    # A median of amounts in cents has at most three decimal places.
    dearer = F.col("service_cost") > F.lit(times) * F.col("median").cast("decimal(21,3)")
    return known.join(typical, [*same, dearer]).select(
        "service_date_id", "car_id", *PEERS, "service_cost", F.col("median").alias("typical_cost"),
        (F.col("service_cost").cast("double") / F.col("median")).alias("times_typical"))


def cost_rollup(service: DataFrame) -> DataFrame:
    """Events, distinct cars and exact cost of the whole fleet, each year, producer, model and service type.

    ``level`` names what a row sums up; it alone tells a subtotal from a missing name. ``total_cost`` is NULL if
    a cost in it is unknown, ``known_cost`` leaves those out. Events are summed per car first, so that only
    one row per car, year and service type is repeated for the levels.
    """
    keys = ["calendar_year", "producer", "model", "service_type_name"]
    per_car = service.groupBy(*keys, "car_id").agg(F.count(F.lit(1)).alias("n"), F.count("service_cost").alias("known"), F.sum("service_cost").alias("cost"))
    levels = per_car.rollup(*keys).agg(
        F.grouping_id().alias("id"), F.sum("n").alias("service_cnt"), F.count_distinct("car_id").alias("cars"),
        F.sum("known").alias("known"), F.coalesce(F.sum("cost"), F.lit(0)).cast("decimal(28,2)").alias("known_cost"))
    # The id has a bit for each column that is summed over: 15 for the fleet, 7, 3, 1, and 0 for a service type.
    level = F.element_at(F.array(*map(F.lit, LEVELS)), F.lit(5) - F.bit_count("id"))
    return levels.select(level.alias("level"), *keys, "service_cnt", "cars",
                         F.when(F.col("known") == F.col("service_cnt"), F.col("known_cost")).alias("total_cost"), "known_cost")


def cost_change_drivers(service: DataFrame, prev: int, cur: int) -> DataFrame:
    """Why each service cost more or less on a model in ``cur`` than in ``prev``.

    ``volume_effect`` is what more or fewer services would have cost at the old mean price, ``price_effect``
    the rest; together they are the whole change. Services new in ``cur`` count as volume. A year without
    events costs 0; an unknown cost makes its year's cost and both effects unknown.
    """
    def count(year: int) -> Column:
        return F.count(F.when(F.col("calendar_year") == year, True))

    def cost(year: int) -> Column:
        known = F.when(F.col("calendar_year") == year, F.col("service_cost"))
        return F.when(F.count(known) == count(year), F.coalesce(F.sum(known), F.lit(0))).cast("decimal(28,2)")

    sums = service.where(F.col("calendar_year").isin(prev, cur)).groupBy(*PEERS).agg(
        count(prev).alias("prev_cnt"), count(cur).alias("cur_cnt"), cost(prev).alias("prev_cost"), cost(cur).alias("cur_cost"))
    at_old_price = (F.col("cur_cnt") - F.col("prev_cnt")) * F.col("prev_cost").cast("double") / F.col("prev_cnt")
    volume = F.when(F.col("prev_cost").isNotNull() & F.col("cur_cost").isNotNull(),
                    F.when(F.col("prev_cnt") > 0, at_old_price).otherwise(F.col("cur_cost").cast("double")))
    return sums.withColumn("volume_effect", volume).withColumn(
        "price_effect", (F.col("cur_cost") - F.col("prev_cost")).cast("double") - F.col("volume_effect"))


def service_cost_forecast(service: DataFrame, year: int) -> DataFrame:
    """Expected cost of each month of ``year`` per service type, beside the actual one (0 without events).

    The last three years give the shape: each month's share of its year. The level is last year's total, grown
    by half of the last yearly growth (its square root, within limits). Only earlier years are learned from;
    unknown costs are skipped. A type last seen before those three years is expected to cost nothing.
    """
    known = service.where((F.col("calendar_year") <= year) & F.col("service_cost").isNotNull())
    ago = range(1, len(YEAR_WEIGHTS) + 1)
    of_year = lambda k: F.coalesce(F.sum(F.when(F.col("calendar_year") == year - k, F.col("service_cost"))), F.lit(0)).cast("decimal(28,2)")
    sums = known.groupBy("service_type_name", "calendar_month").agg(
        F.max(F.when(F.col("calendar_year") < year, True)).alias("learned"), *(of_year(k).alias(f"cost_{k}") for k in [0, *ago]))
    types = sums.where("learned").select("service_type_name").distinct()
    months = types.withColumn("calendar_month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    same = F.col("m.service_type_name").eqNullSafe(F.col("s.service_type_name")) & (F.col("m.calendar_month") == F.col("s.calendar_month"))
    cost = lambda k: F.coalesce(F.col(f"cost_{k}"), F.lit(0)).cast("decimal(28,2)")
    rows = months.alias("m").join(sums.alias("s"), same, "left").select("m.*", *(cost(k).alias(f"cost_{k}") for k in [0, *ago]))

    whole_year = Window.partitionBy("service_type_name")
    total = {k: F.sum(f"cost_{k}").over(whole_year).cast("double") for k in ago}
    weight: dict[int, Column] = {k: F.when(total[k] > 0, float(w)).otherwise(0.0) for k, w in zip(ago, YEAR_WEIGHTS)}
    share = sum((F.when(total[k] > 0, weight[k] * F.col(f"cost_{k}").cast("double") / total[k]).otherwise(0.0) for k in ago), F.lit(0.0))
    weights = sum(weight.values(), F.lit(0.0))
    growth = F.when((total[1] > 0) & (total[2] > 0), F.least(F.greatest(total[1] / total[2], F.lit(1 / GROWTH_LIMIT)), F.lit(GROWTH_LIMIT))).otherwise(1.0)
    forecast = F.when(weights > 0, F.greatest(total[1], F.lit(0.0)) * F.sqrt(growth) * share / weights).otherwise(0.0)
    return rows.select((F.lit(year * 100) + F.col("calendar_month")).alias("calendar_year_month"), "service_type_name",
                       forecast.alias("forecast_cost"), F.col("cost_0").alias("actual_cost"))

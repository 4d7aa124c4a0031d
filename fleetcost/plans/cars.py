"""Per-car cost tables and rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.functions.aggregates import strict_sum, thousands
from fleetcost.functions.text import paste
from fleetcost.operators.joins import attach_cars, deal_out
from fleetcost.operators.ordering import top_k, top_k_per_group
from fleetcost.operators.presentation import page_rows, search_rows
from fleetcost.plans.marts import clean_car_dimension

CAR_KEYS = ["calendar_year", "production_year", "fuel_type", "car_id", "producer", "model"]
CAR_COST_COLUMNS = CAR_KEYS + ["mean_service_cost_car", "total_service_cost_car", "cnt", "age", "producer_model"]
CAR_TABLE_COLUMNS = ["calendar_year", "producer", "model", "car_id", "production_year", "fuel_type", "cnt",
                     "mean_service_cost_car", "total_service_cost_car"]


def _costliest_first():
    return F.col("total_service_cost_car").desc_nulls_last()


def car_costs(service: DataFrame) -> DataFrame:
    """One row per car and year (unordered): exact total, unrounded mean and count of its
    service costs, its age and a ``producer model`` label (NULL printed as NA). Total and
    mean are NULL if any cost is NULL; repeated events count each time."""
    agg = service.groupBy(*CAR_KEYS).agg(
        strict_sum("service_cost").cast("decimal(28,2)").alias("total_service_cost_car"),
        F.count(F.lit(1)).alias("cnt"),
    )
    return agg.select(
        *CAR_KEYS,
        (F.col("total_service_cost_car").cast("double") / F.col("cnt")).alias("mean_service_cost_car"),
        "total_service_cost_car", "cnt",
        (F.col("calendar_year") - F.col("production_year")).cast("int").alias("age"),
        paste("producer", "model").alias("producer_model"),
    )


def cost_by_car(service: DataFrame) -> DataFrame:
    """``car_costs`` ordered costliest first (NULL totals last)."""
    return car_costs(service).orderBy(_costliest_first())


def top_cars(service: DataFrame, year: int, n: int = 6) -> DataFrame:
    """The ``n`` costliest cars of a year; ties by year, production year, fuel and car id
    (NULLs last). Planned as a per-task top-n merged once, never a full sort."""
    order = [_costliest_first()] + [F.col(c).asc_nulls_last() for c in
                                  ["calendar_year", "production_year", "fuel_type", "car_id"]]
    return top_k(car_costs(service.where(F.col("calendar_year") == F.lit(int(year)))), order, n)


def car_cost_table(service: DataFrame, year: int, ordered: bool = True) -> DataFrame:
    """Every car serviced in a year with count, mean and total cost, costliest first."""
    table = car_costs(service.where(F.col("calendar_year") == F.lit(int(year)))).select(*CAR_TABLE_COLUMNS)
    return table.orderBy(_costliest_first()) if ordered else table


def search_car_table(service: DataFrame, year: int, search: str) -> DataFrame:
    """Rows of the yearly car table in which every search word occurs (case-insensitively)
    in the displayed text of some column; order kept."""
    return search_rows(car_cost_table(service, year), search)


def page_car_table(service: DataFrame, year: int, sort_column: str = "total_service_cost_car",
                   descending: bool = True, page: int = 1, page_size: int = 10) -> DataFrame:
    """One page of the yearly car table sorted by a chosen column, ties by car id."""
    table = car_cost_table(service, year, ordered=False)
    return page_rows(table, sort_column, descending, page, page_size, tie_breakers=["car_id"])


def car_history(service: DataFrame, car_id: int) -> DataFrame:
    """All service events of one car; the filter reaches the fact scan."""
    return service.where(F.col("car_id") == F.lit(int(car_id)))


def car_lifetime_cost(service: DataFrame) -> DataFrame:
    """Per car over all years: exact total cost, event count, first and last year serviced
    and the number of distinct years."""
    return service.groupBy("car_id", "producer", "model").agg(
        strict_sum("service_cost").cast("decimal(28,2)").alias("total_cost"),
        F.count(F.lit(1)).alias("events"),
        F.min("calendar_year").alias("first_year"),
        F.max("calendar_year").alias("last_year"),
        F.countDistinct("calendar_year").cast("int").alias("years_serviced"),
    )


def cars_without_service(service: DataFrame, dim_car: DataFrame, year: int) -> DataFrame:
    """Cleaned cars of the fleet with no accepted service event in ``year``.

    The serviced cars are reduced to distinct ids first, so the anti join compares two
    car-sized tables instead of shuffling every event."""
    serviced = (service.where(F.col("calendar_year") == F.lit(int(year)))
                       .select("car_id").distinct())
    return clean_car_dimension(dim_car).join(serviced, "car_id", "left_anti")


def cost_by_car_age(service: DataFrame) -> DataFrame:
    """Per year and car age: cars serviced, their total cost in thousands and the mean cost
    per car (NULL age is a group; NULL totals make the figures NULL)."""
    cars = car_costs(service)
    return cars.groupBy("calendar_year", "age").agg(
        F.count(F.lit(1)).alias("cars"),
        thousands("total_service_cost_car").alias("total_cost_k"),
        (strict_sum("total_service_cost_car").cast("double") / F.count(F.lit(1))).alias("mean_cost_per_car"),
    )


def top_cars_by_producer(service: DataFrame, year: int, n: int = 3) -> DataFrame:
    """The ``n`` costliest cars of each producer in a year (ties by car id). Each task keeps
    at most ``n`` cars per producer before the shuffle."""
    cars = car_costs(service.where(F.col("calendar_year") == F.lit(int(year))))
    ranked = top_k_per_group(cars, ["producer"], [_costliest_first(), F.col("car_id").asc()], n, "car_rank")
    return ranked.select("producer", "car_rank", "car_id", "model", "fuel_type", "production_year", "cnt",
                         "total_service_cost_car", "mean_service_cost_car")



def service_interval_days(service_with_dates: DataFrame) -> DataFrame:
    """Per car and service type: events, distinct service days, first and last service day
    and the mean, shortest and longest gap in days between consecutive service days (NULL
    with a single day).

    Events are first reduced to one row per (car, type, day) with map-side combining, so the
    window that takes consecutive gaps holds at most one row per calendar day for a car,
    however many events a pool car has.
    """
    days = (service_with_dates
            .groupBy("car_id", "service_type_name", "service_date_id")
            .agg(F.count(F.lit(1)).alias("_events"))
            .withColumn("_day", F.to_date(F.col("service_date_id").cast("string"), "yyyyMMdd")))
    order = Window.partitionBy("car_id", "service_type_name").orderBy("_day")
    gaps = days.withColumn("_gap", F.datediff(F.col("_day"), F.lag("_day").over(order)))
    return gaps.groupBy("car_id", "service_type_name").agg(
        F.sum("_events").alias("services"),
        F.count(F.lit(1)).alias("service_days"),
        F.min("_day").alias("first_service"),
        F.max("_day").alias("last_service"),
        F.avg("_gap").alias("mean_gap_days"),
        F.min("_gap").alias("min_gap_days"),
        F.max("_gap").alias("max_gap_days"),
    )


def car_margin(service: DataFrame, income_with_cars: DataFrame) -> DataFrame:
    """Per car and year: exact service cost and event count, exact rental income (by payment
    year) and rental count, and the margin income - cost.

    A car-year with events but no rentals has income 0 and the reverse cost 0; an unknown
    cost or amount makes its figure and the margin NULL. Both facts are aggregated per car
    and year before the full outer join, so the join pairs car-sized tables. A car's names are
    grouped by, not picked from its events, because Spark sorts all events to pick a text.
    """
    cost = service.groupBy("car_id", "calendar_year", F.col("producer").alias("_s_producer"), F.col("model").alias("_s_model")).agg(
        strict_sum("service_cost").cast("decimal(28,2)").alias("_cost"),
        F.count(F.lit(1)).alias("services"),
    )
    income = (income_with_cars.where(F.col("payment_year").isNotNull())
              .groupBy("car_id", F.col("payment_year").alias("calendar_year"), F.col("producer").alias("_r_producer"), F.col("model").alias("_r_model")).agg(
                  strict_sum("rental_amount").cast("decimal(28,2)").alias("_income"),
                  F.count(F.lit(1)).alias("rentals"),
              ))
    keys = ["car_id", "calendar_year"]
    joined = deal_out(cost, *keys).join(deal_out(income, *keys), keys, "full")
    zero = F.lit(0).cast("decimal(28,2)")
    service_cost = F.when(F.col("services").isNull(), zero).otherwise(F.col("_cost"))
    rental_income = F.when(F.col("rentals").isNull(), zero).otherwise(F.col("_income"))
    return joined.select(
        "car_id", "calendar_year",
        F.coalesce("_s_producer", "_r_producer").alias("producer"),
        F.coalesce("_s_model", "_r_model").alias("model"),
        service_cost.alias("service_cost"),
        F.coalesce("services", F.lit(0).cast("long")).alias("services"),
        rental_income.alias("rental_income"),
        F.coalesce("rentals", F.lit(0).cast("long")).alias("rentals"),
        (rental_income - service_cost).cast("decimal(28,2)").alias("margin"),
    )


def time_to_next_service(service_with_dates: DataFrame, dim_calendar: DataFrame, dim_car: DataFrame) -> DataFrame:
    """How long cars of each model go between services of one type, from completed and still open intervals.

    Each day with a service starts an interval, which lasts until the car's next such day or stays open until
    the calendar ends. Leaving out open intervals would make waits look short, so the share still waiting
    after some days is a Kaplan-Meier estimate: at every length at which intervals were completed, the share
    completed of all that lasted so long. ``median_days`` is when half are over (NULL if never),
    ``waiting_after_year`` the share still waiting after 365 days.

    Intervals are counted per length first, so the windows run over at most one row per calendar day. The cars'
    names join only then, so the many days are compared and sorted without them.
    """
    day = lambda c: F.to_date(c.cast("string"), "yyyyMMdd")
    keys = ["service_type_name", "producer", "model"]
    last = dim_calendar.agg(F.max("date_id")).first()[0]
    order = Window.partitionBy("car_id", "service_type_name").orderBy("service_date_id")
    days = service_with_dates.select("car_id", "service_type_name", "service_date_id").distinct().withColumn("next", F.lead("service_date_id").over(order))
    length = F.datediff(day(F.coalesce("next", F.lit(last))), day(F.col("service_date_id")))
    names = clean_car_dimension(dim_car).select("car_id", "producer", "model").distinct()
    lengths = attach_cars(days, names).groupBy(*keys, length.alias("days")).agg(F.count("next").alias("completed"), F.count(F.lit(1)).alias("n"))
    as_long = F.sum("n").over(Window.partitionBy(*keys).orderBy(F.desc("days")))
    waiting = F.product("stay").over(Window.partitionBy(*keys).orderBy("days"))
    shares = lengths.withColumn("stay", 1 - F.col("completed") / as_long).withColumn("waiting", waiting)
    return shares.groupBy(*keys).agg(
        F.sum("completed").alias("completed"), (F.sum("n") - F.sum("completed")).alias("still_open"),
        F.min(F.when(F.col("waiting") <= 0.5 + 1e-9, F.col("days"))).alias("median_days"),
        F.coalesce(F.min(F.when(F.col("days") <= 365, F.col("waiting"))), F.lit(1.0)).alias("waiting_after_year"))

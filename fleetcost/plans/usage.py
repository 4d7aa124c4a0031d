"""How much the cars are out with customers, and how that relates to their servicing.

Date ids are ``yyyymmdd`` integers, so days compare as numbers. A car's rentals often overlap; they are
merged into spells that share no day before anything is counted. All windows run over at most one row
per car and day, or one for each different rental, since equal rows are grouped first: a pool car with a large share of
all rentals is no heavier than any other car that is out every day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.functions.aggregates import strict_sum
from fleetcost.functions.numeric import divide, percent_of
from fleetcost.functions.text import SERVICE_TYPE_RECODES, recode
from fleetcost.operators.joins import attach_cars, existence_join
from fleetcost.plans.marts import clean_car_dimension


def month_number(date_id: Column) -> Column:
    """Months since year 0 of a ``yyyymmdd`` id, so that consecutive months are consecutive numbers."""
    return F.floor(date_id / 10000).cast("int") * 12 + F.floor(date_id / 100).cast("int") % 100


def calendar_days(dim_calendar: DataFrame) -> DataFrame:
    """One row per month with its ``month`` number and the sorted ``days`` that the calendar has."""
    return dim_calendar.groupBy("calendar_year_month").agg(F.sort_array(F.collect_set("date_id")).alias("days")).withColumn(
        "month", month_number(F.col("calendar_year_month") * 100))


def by_month(periods: DataFrame, dim_calendar: DataFrame, first: str, last: str) -> DataFrame:
    """Repeat each period for every month it touches, as ``month``; months outside the calendar are left out."""
    low, high = dim_calendar.agg(month_number(F.min("date_id")), month_number(F.max("date_id"))).first()
    if low is None:
        low, high = 0, -1
    start, end = F.greatest(month_number(F.col(first)), F.lit(low)), F.least(month_number(F.col(last)), F.lit(high))
    return periods.where(start <= end).withColumn("month", F.explode(F.sequence(start, end)))


def rented_spells(rental_periods: DataFrame) -> DataFrame:
    """The days each car is out, as spells (``car_id``, ``first_day``, ``last_day``) that share no day.

    Pick-up and return days count. Rentals without a return, or returned before they began, cover no day.
    """
    longest = (rental_periods.where("return_date_id >= rental_date_id")
               .groupBy("car_id", F.col("rental_date_id").alias("first_day")).agg(F.max("return_date_id").alias("last_day")))
    # A spell starts after all earlier rentals are back, so what they reached is the end of the spell before.
    in_order = Window.partitionBy("car_id").orderBy("first_day")
    reached = F.max("last_day").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = (longest.withColumn("reached", reached).withColumn("latest", F.max("last_day").over(Window.partitionBy("car_id")))
              .where("reached IS NULL OR first_day > reached"))
    return starts.select("car_id", "first_day", F.coalesce(F.lead("reached").over(in_order), "latest").alias("last_day"))


def service_during_rental(service_with_dates: DataFrame, rental_periods: DataFrame, dim_calendar: DataFrame) -> DataFrame:
    """Service events dated while the car was out: after the pick-up day and before the return day.

    Identical rental rows are one rental. ``open_rentals`` counts those open on the day, and
    ``last_rental_date_id`` is the latest of their pick-up days; several of them never repeat an event.

    Rentals meet the service days of their car month by month, so a car's long history is split, and a
    rental meets at most the days of the months it touches.
    """
    days = service_with_dates.select("car_id", "service_date_id").distinct().withColumn("month", month_number(F.col("service_date_id")))
    rentals = by_month(rental_periods.where("return_date_id > rental_date_id").select("car_id", "rental_date_id", "return_date_id").distinct(),
                       dim_calendar, "rental_date_id", "return_date_id")
    open_ = (days.join(rentals, ["car_id", "month"]).where("rental_date_id < service_date_id AND service_date_id < return_date_id")
             .groupBy("car_id", "service_date_id").agg(F.count(F.lit(1)).alias("open_rentals"), F.max("rental_date_id").alias("last_rental_date_id")))
    return service_with_dates.join(open_, ["car_id", "service_date_id"]).select(
        "service_date_id", "car_id", "service_type_name", "service_cost", "open_rentals", "last_rental_date_id")


def _service_by_day(service_with_dates: DataFrame) -> DataFrame:
    """Per car and day: events, how many of them have a known cost, and the exact sum of these."""
    return service_with_dates.groupBy("car_id", "service_date_id", "calendar_year_month").agg(
        F.count(F.lit(1)).alias("n"), F.count("service_cost").alias("known"), F.sum("service_cost").alias("cost"))


def fleet_utilisation(service_with_dates: DataFrame, rental_periods: DataFrame, dim_calendar: DataFrame, dim_car: DataFrame) -> DataFrame:
    """Per car and month with a rented day or a service: distinct rented days, their share of the month's days
    in percent, and the service events, days with service and exact cost (NULL if any cost is unknown)."""
    months = calendar_days(dim_calendar)
    spells = by_month(rented_spells(existence_join(rental_periods, dim_car, "car_id", "car_id")), dim_calendar, "first_day", "last_day")
    covered = F.size(F.filter("days", lambda d: d.between(F.col("first_day"), F.col("last_day"))))
    rented = (spells.join(months, "month").groupBy("car_id", "calendar_year_month").agg(F.sum(covered).alias("rented_days"))
              .where("rented_days > 0"))
    service = _service_by_day(service_with_dates).groupBy("car_id", "calendar_year_month").agg(
        F.sum("n").alias("service_cnt"), F.count(F.lit(1)).alias("service_days"),
        F.when(F.sum("known") == F.sum("n"), F.sum("cost")).alias("service_cost"))
    n_days = months.select("calendar_year_month", F.size("days").alias("n_days"))
    both = rented.join(service, ["car_id", "calendar_year_month"], "full").join(n_days, "calendar_year_month")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long")
    return both.select(
        "car_id", "calendar_year_month", zero("rented_days").alias("rented_days"), percent_of(zero("rented_days"), F.col("n_days")).alias("utilisation_pct"),
        zero("service_cnt").alias("service_cnt"), zero("service_days").alias("service_days"),
        F.when(F.col("service_cnt").isNull(), F.lit(0)).otherwise(F.col("service_cost")).cast("decimal(28,2)").alias("service_cost"))


def cost_per_rental_day(utilisation: DataFrame, dim_calendar: DataFrame, dim_car: DataFrame) -> DataFrame:
    """Per producer, model and year: rented days of all cars, exact service cost and cost per rented day.

    ``utilisation`` comes from ``fleet_utilisation``. Cost without rented days gives an infinity, no cost NaN.
    """
    years = dim_calendar.select("calendar_year_month", "calendar_year").distinct()
    cars = clean_car_dimension(dim_car).select("car_id", "producer", "model")
    total = utilisation.join(years, "calendar_year_month").join(cars, "car_id").groupBy("producer", "model", "calendar_year").agg(
        F.sum("rented_days").alias("rented_days"), strict_sum("service_cost").cast("decimal(28,2)").alias("service_cost"))
    return total.withColumn("cost_per_day", divide("service_cost", "rented_days"))


def peak_cars_out(rental_periods: DataFrame, dim_calendar: DataFrame, dim_car: DataFrame) -> DataFrame:
    """Per producer and month: the most cars out on one day, the first such day, and the cars out on any day.

    A sweep over dates: a car adds one to its producer on the first day of a spell and takes it away after
    the last. Changes are summed per producer and date first, so the running total passes over at most one
    row per day, however many cars there are.
    """
    cars = clean_car_dimension(dim_car).select("car_id", "producer")
    spells = attach_cars(rented_spells(rental_periods), cars)
    changes = F.explode(F.array(F.struct(F.col("first_day").alias("day"), F.lit(1).alias("change")),
                                F.struct((F.col("last_day") + 1).alias("day"), F.lit(-1).alias("change"))))
    by_day = spells.select("producer", changes.alias("c")).groupBy("producer", "c.day").agg(F.sum("c.change").alias("change"))
    in_order = Window.partitionBy("producer").orderBy("day")
    levels = by_day.select("producer", F.sum("change").over(in_order).alias("cars"), F.col("day").alias("first_day"),
                           (F.lead("day").over(in_order) - 1).alias("last_day")).where("cars > 0")
    months = calendar_days(dim_calendar)
    first = lambda: F.get(F.filter("days", lambda d: d.between(F.col("first_day"), F.col("last_day"))), F.lit(0))
    peaks = (by_month(levels, dim_calendar, "first_day", "last_day").join(months, "month").withColumn("day", first()).where("day IS NOT NULL")
             .groupBy("producer", "calendar_year_month").agg(F.max(F.struct("cars", F.negate("day").alias("before"))).alias("peak")))
    used = (by_month(spells, dim_calendar, "first_day", "last_day").join(months, "month").where(first().isNotNull())
            .select("producer", "calendar_year_month", "car_id").distinct().groupBy("producer", "calendar_year_month").agg(F.count(F.lit(1)).alias("cars_used")))
    same = F.col("p.producer").eqNullSafe(F.col("u.producer")) & (F.col("p.calendar_year_month") == F.col("u.calendar_year_month"))
    return peaks.alias("p").join(used.alias("u"), same).select(
        "p.producer", "p.calendar_year_month", F.col("peak.cars").alias("peak_cars"), F.negate("peak.before").alias("peak_date_id"), "cars_used")


def next_service_after_rental(service_with_dates: DataFrame, rental_periods: DataFrame, dim_calendar: DataFrame, dim_car: DataFrame) -> DataFrame:
    """For each distinct rental that came back: the car's next day with service, from the return day on, with the
    days until then and that day's events and exact cost. A car never serviced again has 0 events, the rest NULL."""
    known = existence_join(rental_periods.where("return_date_id >= rental_date_id"), dim_calendar, "return_date_id", "date_id")
    # Rentals meet their car first: both tables are then dealt out by car once, and all further steps stay where they are.
    rentals = attach_cars(known, dim_car.select("car_id")).select("car_id", F.col("return_date_id").alias("day"), "rental_date_id").distinct()
    service = _service_by_day(service_with_dates).select("car_id", F.col("service_date_id").alias("day"), F.struct(
        F.col("service_date_id").alias("day"), "n", F.when(F.col("known") == F.col("n"), F.col("cost")).alias("cost")).alias("service"))
    # Backwards in time, so that the service met last is the next one; those of the return day come before the return.
    backwards = Window.partitionBy("car_id").orderBy(F.desc("day"), F.asc_nulls_last("service.day"))
    following = (service.unionByName(rentals, allowMissingColumns=True)
                 .withColumn("next", F.last("service", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, 0)))
                 .where("service IS NULL"))
    date = lambda c: F.to_date(F.col(c).cast("string"), "yyyyMMdd")
    return following.select(
        "car_id", "rental_date_id", F.col("day").alias("return_date_id"), F.col("next.day").alias("next_service_date_id"),
        F.datediff(date("next.day"), date("day")).alias("days_between"),
        F.coalesce("next.n", F.lit(0)).cast("long").alias("service_cnt"), F.col("next.cost").cast("decimal(28,2)").alias("service_cost"))


def service_due(service_with_types: DataFrame, rental_periods: DataFrame, dim_calendar: DataFrame, dim_car: DataFrame,
                dim_service_type: DataFrame, day: int) -> DataFrame:
    """Per car and service type: the last service up to ``day``, and the days and rented days since then.

    Cars never serviced have no last service, and all their rented days up to ``day`` count. Rented days are
    counted as in ``fleet_utilisation``; later services and rentals change nothing.
    """
    date = lambda c: F.to_date(c.cast("string"), "yyyyMMdd")
    types = dim_service_type.select("service_type_id", recode("service_type_name", SERVICE_TYPE_RECODES).alias("service_type_name"))
    last = (service_with_types.where(F.col("service_date_id") <= day).groupBy("car_id", "service_type_id")
            .agg(F.max("service_date_id").alias("last_service_date_id")))
    # Every car has a row for each of the few types: the result itself is this product.
    state = dim_car.select("car_id").crossJoin(types).join(last, ["car_id", "service_type_id"], "left")
    spells = by_month(rented_spells(rental_periods.where(F.col("rental_date_id") <= day)), dim_calendar, "first_day", "last_day")
    rented = spells.join(calendar_days(dim_calendar), "month").select(
        "car_id", F.filter("days", lambda d: d.between(F.col("first_day"), F.least("last_day", F.lit(day)))).alias("days"))
    since = F.size(F.filter("days", lambda d: d > F.coalesce("last_service_date_id", F.lit(0))))
    used = state.join(rented, "car_id").groupBy("car_id", "service_type_id").agg(F.sum(since).alias("rented_days_since"))
    return state.join(used, ["car_id", "service_type_id"], "left").select(
        "car_id", "service_type_id", "service_type_name", "last_service_date_id",
        F.datediff(date(F.lit(day)), date(F.col("last_service_date_id"))).alias("days_since"),
        F.coalesce("rented_days_since", F.lit(0)).cast("long").alias("rented_days_since"))

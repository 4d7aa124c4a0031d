"""Payment terms of rentals: how long customers are given to pay, and deadlines to review."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.functions.numeric import percent_of

PAYMENT_TERMS_COLUMNS = ["rental_year", "term_days", "term_status", "rentals", "rental_amount", "share_pct"]


def payment_terms(rentals: DataFrame) -> DataFrame:
    """Per year of the rental date and payment term in days (deadline minus rental date):
    rentals, their exact amount (NULL if any amount is NULL) and their share of the year's
    rentals in percent. ``term_status`` is ``missing`` for rentals without a deadline (term
    NULL), ``negative`` for deadlines before the rental date and ``ok`` otherwise.

    ``rentals`` holds ``rental_date_id``, ``payment_deadline`` and ``rental_amount`` of the
    rentals the income mart accepts. Terms take few values, so the grouping is combined
    map-side down to a handful of rows per year before the shuffle.
    """
    day = F.to_date(F.col("rental_date_id").cast("string"), "yyyyMMdd")
    term = F.datediff(F.col("payment_deadline"), day)
    terms = rentals.select(F.year(day).alias("rental_year"), term.alias("term_days"), "rental_amount")
    grouped = terms.groupBy("rental_year", "term_days").agg(
        F.count(F.lit(1)).alias("rentals"),
        F.when(F.count("rental_amount") == F.count(F.lit(1)), F.sum("rental_amount"))
         .cast("decimal(28,2)").alias("rental_amount"),
    )
    status = (F.when(F.col("term_days").isNull(), F.lit("missing"))
               .when(F.col("term_days") < 0, F.lit("negative"))
               .otherwise(F.lit("ok")))
    of_year = F.sum("rentals").over(Window.partitionBy("rental_year"))
    return grouped.select(
        "rental_year", "term_days", status.alias("term_status"), "rentals", "rental_amount",
        percent_of(F.col("rentals"), of_year).alias("share_pct"),
    )

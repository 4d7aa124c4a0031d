"""Input checks on the star schema: contract violations, quarantined facts, repeated rows.

Every check is a flag computed by left joins against the dimensions' key sets and summed in one aggregation, so each fact table is
scanned once per query. The contract checks flag distinct service rows weighted by their
copies, so the repeated-row count comes from the same scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SERVICE_COLUMNS = ["service_date_id", "service_type_id", "car_id", "service_cost"]
RENTAL_COLUMNS = ["rental_date_id", "car_id", "rental_amount", "payment_deadline"]


def _key_flags(dim: DataFrame, dim_key: str, fact_key: str, flag: str) -> DataFrame:
    """Distinct keys of a dimension renamed to the fact's key, with a TRUE flag column."""
    return dim.select(F.col(dim_key).alias(fact_key)).distinct().withColumn(flag, F.lit(True))


def flag_service_matches(fact_service: DataFrame, dim_calendar: DataFrame, dim_service_type: DataFrame,
                         dim_car: DataFrame) -> DataFrame:
    """Fact rows with ``_date_ok``, ``_type_ok`` and ``_car_ok`` (TRUE or NULL)."""
    return (fact_service
            .join(_key_flags(dim_calendar, "date_id", "service_date_id", "_date_ok"), "service_date_id", "left")
            .join(_key_flags(dim_service_type, "service_type_id", "service_type_id", "_type_ok"), "service_type_id", "left")
            .join(_key_flags(dim_car, "car_id", "car_id", "_car_ok"), "car_id", "left"))


def flag_rental_matches(fact_rental: DataFrame, dim_calendar: DataFrame, dim_car: DataFrame) -> DataFrame:
    """Fact rows with ``_date_ok`` and ``_car_ok`` (TRUE or NULL)."""
    return (fact_rental
            .join(_key_flags(dim_calendar, "date_id", "rental_date_id", "_date_ok"), "rental_date_id", "left")
            .join(_key_flags(dim_car, "car_id", "car_id", "_car_ok"), "car_id", "left"))


def service_quarantine(fact_service: DataFrame, dim_calendar: DataFrame, dim_service_type: DataFrame,
                       dim_car: DataFrame) -> DataFrame:
    """Every service fact the mart's joins drop, with the first failing reason: ``date``
    (not in the calendar), else ``type``, else ``car``. Repeats are kept."""
    flagged = flag_service_matches(fact_service.select(*SERVICE_COLUMNS), dim_calendar, dim_service_type, dim_car)
    reason = (F.when(F.col("_date_ok").isNull(), F.lit("date"))
               .when(F.col("_type_ok").isNull(), F.lit("type"))
               .when(F.col("_car_ok").isNull(), F.lit("car")))
    return flagged.select(*SERVICE_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def rental_quarantine(fact_rental: DataFrame, dim_calendar: DataFrame, dim_car: DataFrame) -> DataFrame:
    """Every rental the income mart drops, with the reason ``date``, else ``car``."""
    flagged = flag_rental_matches(fact_rental.select(*RENTAL_COLUMNS), dim_calendar, dim_car)
    reason = (F.when(F.col("_date_ok").isNull(), F.lit("date"))
               .when(F.col("_car_ok").isNull(), F.lit("car")))
    return flagged.select(*RENTAL_COLUMNS, reason.alias("reason")).where(F.col("reason").isNotNull())


def duplicate_service_rows(fact_service: DataFrame) -> DataFrame:
    """Distinct service rows delivered more than once (NULL cost matching NULL cost), with
    the number of copies. Grouping on all columns spreads a hot car over many reducers."""
    return (fact_service.groupBy(*SERVICE_COLUMNS)
                        .agg(F.count(F.lit(1)).alias("copies"))
                        .where(F.col("copies") > 1))


def _as_checks(row_df: DataFrame) -> DataFrame:
    """One-row frame of counts -> (check_name, violations) rows."""
    return row_df.unpivot([], row_df.columns, "check_name", "violations").select(
        "check_name", F.coalesce(F.col("violations").cast("long"), F.lit(0).cast("long")).alias("violations"))


def star_schema_checks(fact_service: DataFrame, fact_rental: DataFrame, dim_calendar: DataFrame,
                       dim_service_type: DataFrame, dim_car: DataFrame) -> DataFrame:
    """Count the violations of the star schema's input contract, one row per check, all
    seven always present (0 when clean). A row counts once per check it fails."""
    duplicate_keys = (dim_car.groupBy("car_id").agg(F.count(F.lit(1)).alias("_n"))
                             .where(F.col("_n") > 1)
                             .agg(F.sum("_n").alias("dim_car_duplicate_key")))
    # One scan of the service facts: rows are first counted per distinct row (map-side
    # combined), then the distinct rows are flagged and every check is a sum of copies.
    distinct_rows = fact_service.groupBy(*SERVICE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    flagged = flag_service_matches(distinct_rows, dim_calendar, dim_service_type, dim_car)
    copies_if = lambda cond: F.sum(F.when(cond, F.col("copies")).otherwise(0))
    service_checks = flagged.agg(
        copies_if(F.col("_car_ok").isNull()).alias("service_orphan_car"),
        copies_if(F.col("_type_ok").isNull()).alias("service_orphan_type"),
        copies_if(F.col("_date_ok").isNull()).alias("service_orphan_date"),
        copies_if(F.col("service_cost").isNull()).alias("service_null_cost"),
        F.sum(F.col("copies") - 1).alias("service_repeated_row"),
    )
    rentals = flag_rental_matches(fact_rental.select(*RENTAL_COLUMNS), dim_calendar, dim_car)
    rental_checks = rentals.agg(
        F.sum(F.when(F.col("_date_ok").isNull() | F.col("_car_ok").isNull(), 1).otherwise(0)).alias("rental_orphan"))
    return (_as_checks(duplicate_keys)
            .unionByName(_as_checks(service_checks))
            .unionByName(_as_checks(rental_checks)))

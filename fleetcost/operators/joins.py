"""Joins of facts to dimensions and of aggregates to each other.

``attach_cars`` is hinted, because a few pool cars carry a large share of all events, and so is the merge
of new car costs into earlier ones (see ``plans.upserts``). Elsewhere Spark broadcasts a side whose
measured size is below ``spark.sql.autoBroadcastJoinThreshold`` and joins larger ones by shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# A fleet of up to this many cars is sent to every task, which takes some ten megabytes there.
BROADCAST_CARS = 100_000


def attach_cars(rows: DataFrame, cars: DataFrame) -> DataFrame:
    """Inner-join rows to the columns of their car by ``car_id``.

    The cars are always the side held in memory: all of them if they are few, else a share in each task. The rows
    stream past them unsorted, so a car with a large share of all rows takes no more memory than any other.
    """
    few = cars.count() <= BROADCAST_CARS
    return rows.join(cars.hint("broadcast" if few else "shuffle_hash"), "car_id")


def deal_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Bring rows with equal keys together, in as many parts as the session's shuffles have.

    Spark merges small parts of other shuffles until a task has much to sort. These stay apart, so what a task
    sorts is a fixed share of the rows.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def existence_join(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Keep fact rows whose key occurs in the dimension; no dimension column is added."""
    return fact.join(dim.select(F.col(dim_key).alias(fact_key)), fact_key, "left_semi")


def align_measures(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left-join two aggregates on differently named keys (NULL matching NULL); the right
    key is dropped."""
    return left.join(right, left[left_key].eqNullSafe(right[right_key]), "left").drop(right[right_key])


def complete_periods(aggregate: DataFrame, periods: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Right-join an aggregate to a period table so every period appears; a period without
    data becomes one row whose aggregate columns are NULL."""
    return aggregate.join(periods, key, "right")

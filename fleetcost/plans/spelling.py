"""Names in the car dimension that look like misspellings of more common ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NAMES = ["producer", "model", "fuel_type"]
MOST_EDITS = 2
SHORTEST = 5  # shorter names are only alike if they differ in case or white space alone


def suggest_recodes(clean_cars: DataFrame) -> DataFrame:
    """Producer, model and fuel names that are like a more common name of the same column.

    Names are compared in lower case and without white space: equal ones are alike, and longer ones also
    with up to two characters inserted, deleted or replaced. The suggestion is the name with the fewest
    edits, then the most cars, then the first in byte order.

    Not all pairs are compared. Of three parts of a name, two edits leave one as it is, moved by two places
    at most; so only names that share such a part meet.
    """
    named = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in NAMES)))
    values = (clean_cars.select(named.alias("v")).select("v.*").where("value IS NOT NULL").groupBy("column_name", "value")
              .agg(F.count(F.lit(1)).alias("cars")).withColumn("plain", F.regexp_replace(F.lower("value"), r"\p{IsWhite_Space}", ""))
              .withColumn("n", F.length("plain")))
    part = "substr(plain, m * k div 3 + 1 + shift, m * (k + 1) div 3 - m * k div 3)"
    whole = values.withColumn("part", F.struct(F.col("n").alias("m"), F.lit(-1).alias("k"), F.col("plain").alias("text")))

    def parts(shifts: int) -> DataFrame:
        """Each name by its parts, as names up to ``shifts`` characters longer or shorter would be cut."""
        moved = F.sequence(F.lit(-shifts), F.lit(shifts))
        cut = (values.where(F.col("n") >= SHORTEST).withColumn("m", F.explode(F.transform(moved, lambda d: F.col("n") + d)))
               .withColumn("k", F.explode(F.array(*map(F.lit, range(3))))).withColumn("shift", F.explode(moved)))
        return whole.unionByName(cut.select(*values.columns, F.struct("m", "k", F.expr(part).alias("text")).alias("part")))

    pairs = parts(MOST_EDITS).alias("a").join(parts(0).alias("b"), ["column_name", "part"]).where("a.cars < b.cars")
    edits = F.levenshtein("a.plain", "b.plain")
    best = F.min(F.struct(edits.alias("edits"), F.negate("b.cars").alias("fewer"), F.col("b.value").alias("suggestion")))
    return (pairs.where(edits <= MOST_EDITS).groupBy("column_name", "a.value", "a.cars").agg(best.alias("best"))
            .select("column_name", "value", "cars", "best.suggestion", F.negate("best.fewer").alias("suggestion_cars"), "best.edits"))

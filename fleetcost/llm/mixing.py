"""Samples documents so that their tokens meet target shares of sources, languages and topics.

Tokens are counted per cell (source, language, topic). Iterative proportional fitting scales the
cells to the target share of each source, then of each language, then of each topic, and repeats
until all three hold. The fitted weight of a cell over its tokens is the probability with which
its documents are kept. No cell can give more than all its tokens: fitting moves what is missing
to other cells, and where that does not suffice the whole sample is made smaller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.sources.sinks import staged


MARGINS = ("source", "lang", "topic")
# A target share is the present share to this power, scaled to 1: below 1, rare values gain.
EXPONENTS = {"source": 0.7, "lang": 0.7, "topic": 0.9}
KEPT_SHARE = 0.7  # of all tokens, expected
MAX_ROUNDS, TOLERANCE = 30, 1e-3
# From this round on, each round that misses the targets lowers the kept share by this factor.
LOWERED_FROM, LOWERED_BY = 3, 0.98
# No value's share grows more than this, or a single rare one would make the whole sample tiny.
MAX_GAIN = 2.0

# Topic of a text by strings that mark it; the first match counts.
TOPIC_MARKS = {
    "legal": ["License", "license", "Copyright", "copyright", "Lizenz", "Licence", "Licencia"],
    "technical": ["http://", "https://", "password", "token", "api_key"],
    "tables": [" | "],
}


def topic_of(text: Column) -> Column:
    """The topic by TOPIC_MARKS, else "general"."""
    topic = F.lit("general")
    for name, marks in reversed(TOPIC_MARKS.items()):
        found = F.lit(False)
        for mark in marks:
            found = found | F.contains(text, F.lit(mark))
        topic = F.when(found, name).otherwise(topic)
    return topic


def target_shares(cells: DataFrame, margin: str, exponent: float) -> DataFrame:
    """Rows (margin, share): the present shares of tokens raised to ``exponent`` and scaled to 1.

    A share ends at MAX_GAIN times the present one; the others take up the rest in proportion.
    """
    totals = cells.groupBy(margin).agg(F.sum("tokens").alias("present"), F.pow(F.sum("tokens"), F.lit(exponent)).alias("share"))
    tokens, whole = totals.agg(F.sum("present"), F.sum("share")).first()
    most, scale = F.col("present") * F.lit(MAX_GAIN / (tokens or 1)), 1 / (whole or 1.0)
    while True:
        over = F.col("share") * F.lit(scale) > most
        held, free = totals.agg(F.sum(F.when(over, most)), F.sum(F.when(~over, F.col("share")))).first()
        if not held or (1 - held) / free <= scale * (1 + 1e-9):
            return totals.select(margin, F.least(F.col("share") * F.lit(scale), most).alias("share"))
        scale = (1 - held) / free


def fit_cells(cells: DataFrame, targets: dict[str, DataFrame], kept_share: float | None = None) -> DataFrame:
    """Add ``weight`` to the cells (margins and ``tokens``), so that weights add up to each target.

    ``targets`` has a table (value, share) for each margin; a value without a target gets nothing.
    With ``kept_share``, weights are fitted so that a sample of that share of all tokens, or of the
    nearest lower share that allows it, needs no more tokens of a cell than there are.
    """
    names = list(targets)
    for m, shares in targets.items():
        shares = shares.select(F.col(m).alias("_value"), F.col("share").alias(f"_{m}"))
        cells = cells.join(shares, F.col(m).eqNullSafe(F.col("_value")), "left").drop("_value")
    cells = cells.withColumn("weight", F.col("tokens").cast("double")).checkpoint()
    total = cells.agg(F.sum("tokens")).first()[0] or 1
    cells = cells.withColumn("weight", F.col("weight") / F.lit(float(total)))
    for number in range(MAX_ROUNDS):
        if kept_share:
            share = kept_share * LOWERED_BY ** max(0, number + 1 - LOWERED_FROM)
            cells = cells.withColumn("weight", F.least("weight", F.col("tokens") / F.lit(float(total * share))))
        off = F.lit(0.0)
        for m in names:
            present = F.sum("weight").over(Window.partitionBy(m))
            cells = (cells.withColumn("_factor", F.coalesce(F.col(f"_{m}") / F.nullif(present, F.lit(0.0)), F.lit(0.0)))
                     .withColumns({"weight": F.col("weight") * F.col("_factor"), f"_off_{m}": F.abs(F.col("_factor") - 1)}))
            off = F.greatest(off, F.when(F.col("weight") > 0, F.col(f"_off_{m}")).otherwise(0.0))
        cells = cells.checkpoint()
        if (cells.agg(F.max(off)).first()[0] or 0.0) < TOLERANCE:
            break
    return cells.select(*names, "tokens", "weight")


def sample_to_targets(docs: DataFrame, exponents: dict[str, float] | None = None, kept_share: float = KEPT_SHARE,
                      seed: int = 0) -> DataFrame:
    """The sampled documents with all their columns and ``topic``, ``tokens`` and ``probability``.

    ``tokens`` estimates a text's length as a quarter of its bytes, at least 1. Less than ``kept_share``
    of them is kept where the targets would need more of a cell than there is. The draw depends on ``seed`` and ``doc_id`` alone, so repeated ids
    fare alike. A null source, language or text is a value of its own; input columns that have
    the names of added ones are replaced.
    """
    exponents = exponents or EXPONENTS
    docs = docs.withColumns({
        "topic": topic_of(F.coalesce("text", F.lit(""))),
        "tokens": F.greatest(F.lit(1), F.coalesce(F.octet_length("text"), F.lit(0)) / 4).cast("long")})
    cells = staged(docs.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "mixing-cells")
    fitted = fit_cells(cells, {m: target_shares(cells, m, exponents[m]) for m in MARGINS}, kept_share)
    total, most = fitted.agg(F.sum("tokens"), F.min(F.col("tokens") / F.nullif("weight", F.lit(0.0)))).first()
    kept = min(kept_share * (total or 0), most or 0.0)
    chances = staged(fitted.select(*[F.col(m).alias(f"_{m}") for m in MARGINS], F.least(
        F.lit(1.0), F.col("weight") * F.lit(float(kept)) / F.col("tokens")).alias("_chance")), "mixing-chances")
    same = [F.col(m).eqNullSafe(F.col(f"_{m}")) for m in MARGINS]
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return (docs.join(chances, same[0] & same[1] & same[2]).withColumn("probability", F.col("_chance"))
            .where(draw < F.col("probability")).drop("_chance", *[f"_{m}" for m in MARGINS]))

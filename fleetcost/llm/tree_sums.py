"""Sums over all subtrees of a forest whose trees may be deep, wide or lopsided.

Walking a tree level by level takes as many rounds as it is deep. Tree contraction takes about the
logarithm of its size. It alternates two steps until nothing is left: *rake* removes all leaves and
adds them to their parents, *compress* takes every second node out of chains in which each node has a
single child. The sum of a node taken out is not known yet, as its chain goes on below it. In the end
such nodes are put back in reverse order: each has the sum of the node below it, and what it held itself.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _contract(nodes: DataFrame, values: list[str], bit: int) -> DataFrame:
    """One rake and one compress. Beside its own value ``v``, a node has ``v_above``: what was gathered
    by nodes taken out between it and its parent.

    ``state`` tells what became of each node: a ``leaf`` is finished, one ``out`` of its chain waits for
    the node below it, others are ``left``. The node below has the other's id in ``took_out``, and in
    ``v_more`` what the other's sum has beyond its own.
    """
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("id")).agg(
        F.count(F.lit(1)).alias("n_children"), F.max(F.struct("id", "depth")).alias("child"))
    nodes = nodes.join(children, "id", "left")
    raked = nodes.where("n_children IS NULL AND parent IS NOT NULL").groupBy(F.col("parent").alias("id")).agg(
        F.count(F.lit(1)).alias("n_raked"), *(F.sum(F.col(v) + F.col(f"{v}_above")).alias(f"{v}_raked") for v in values))
    odd = lambda depth: F.shiftright(depth, bit).bitwiseAND(F.lit(1)) == 1
    # Never a node together with its child, so that a chain loses every second one of its nodes at most.
    goes = F.expr("n_children = 1 AND n_raked IS NULL AND parent IS NOT NULL") & odd(F.col("depth")) & ~odd(F.col("child.depth"))
    nodes = (nodes.join(raked, "id", "left")
             .withColumns({v: F.col(v) + F.coalesce(f"{v}_raked", F.lit(0)) for v in values})
             .withColumn("state", F.when(F.col("n_children").isNull(), "leaf").when(goes, "out").otherwise("left")))
    out = nodes.where("state = 'out'").select(
        F.col("child.id").alias("id"), F.col("id").alias("took_out"), F.col("parent").alias("next_parent"),
        *(F.col(v).alias(f"{v}_out") for v in values), *(F.col(f"{v}_above").alias(f"{v}_out_above") for v in values))
    held = lambda c: F.coalesce(F.col(c), F.lit(0))
    more: dict[str, Column] = {v: F.col(f"{v}_above") + held(f"{v}_out") for v in values}
    return nodes.join(out, "id", "left").select(
        "id", F.coalesce("next_parent", "parent").alias("parent"), "depth", "state", "took_out", *values,
        *((more[v] + held(f"{v}_out_above")).alias(f"{v}_above") for v in values), *(more[v].alias(f"{v}_more") for v in values))


def subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Rows of ``id`` and, for each column of ``values``, its sum over the node and all nodes below it.

    ``nodes`` has ``id`` (unique and not null), ``parent`` (null for a root), ``depth`` (0 for a root, else
    one more than the parent's) and the values, whole numbers of which null counts as 0. A node whose parent
    is not in the table counts as a root. Other columns are ignored.
    """
    long = lambda c: F.coalesce(F.col(c).cast("long"), F.lit(0))
    left = nodes.select("id", "parent", "depth", *(long(v).alias(v) for v in values), *(F.lit(0).cast("long").alias(f"{v}_above") for v in values))
    bits = max(1, int(left.agg(F.max("depth")).first()[0] or 0).bit_length())
    rounds: list[tuple[DataFrame, int]] = []
    while True:
        rows = _contract(left, values, len(rounds) % bits).checkpoint()
        states = {r[0]: r[1] for r in rows.groupBy("state").count().collect()}
        rounds.append((rows, states.get("out", 0)))
        if not states.get("left"):
            break
        left = rows.where("state = 'left'").select("id", "parent", "depth", *values, *(f"{v}_above" for v in values))

    sums: list[DataFrame] = []
    for rows, n_out in reversed(rounds):
        if n_out:
            known = reduce(DataFrame.unionByName, sums)
            again = rows.where("took_out IS NOT NULL").select("id", "took_out", *(f"{v}_more" for v in values)).join(known, "id")
            sums.append(again.select(F.col("took_out").alias("id"), *((F.col(v) + F.col(f"{v}_more")).alias(v) for v in values)).checkpoint())
        sums.append(rows.where("state = 'leaf'").select("id", *values))
    return reduce(DataFrame.unionByName, sums)

"""The tree of shared conversation beginnings, and what is saved by storing each of them once.

Every distinct sequence of first turns is a node. Its key is a running combination of the hashes of
its turns and their places, so conversations of any length and number get their keys from one window,
and equal beginnings meet in one grouping. Figures of whole subtrees come from ``tree_sums``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.llm.tree_sums import subtree_sums
from fleetcost.sources.sinks import staged

IDS_TOGETHER = 1 << 16  # ids in a range of this size are written out together


def _paths(turns: DataFrame) -> DataFrame:
    """Every turn with the keys of the beginning it ends (``node``) and the one before it (``parent``)."""
    said = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    in_order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    by_depth = Window.partitionBy("conv_id").orderBy("depth")
    # Two hashes of 64 bits that start from different ends, so that texts equal in one differ in the other.
    hashed = said.withColumn("depth", F.row_number().over(in_order)).select(
        "conv_id", "depth", F.length("text").cast("long").alias("size"), F.xxhash64("depth", "role", "text").alias("x"), F.xxhash64("text", "role", "depth").alias("y"))
    return (hashed.withColumn("node", F.struct(F.bit_xor("x").over(by_depth).alias("x"), F.bit_xor("y").over(by_depth).alias("y")))
            .withColumns({"parent": F.lag("node").over(by_depth), "is_last": F.lead("depth").over(by_depth).isNull()}))


def _digests(ends: DataFrame) -> DataFrame:
    """Per ``node``, the SHA-256 of its ``conv_id`` values in ascending order, joined by commas.

    Such a checksum can't be put together from parts: the ids of a node pass through one task in order,
    as texts of a bounded number of ids, and only the state of the checksum is kept."""
    part = F.floor(F.col("conv_id") / IDS_TOGETHER)
    texts = ends.groupBy("node", part.alias("part")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for x, y, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (x, y) == node:
                    state.update(b",")
                else:
                    if node is not None:
                        done.append((*node, state.hexdigest()))
                    node, state = (x, y), hashlib.sha256()
                state.update(ids.encode())
            yield rows(done)
        if node is not None:
            yield rows([(*node, state.hexdigest())])

    def rows(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
        columns = list(zip(*done)) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string()))], names=["x", "y", "ends_sha256"])

    in_order = texts.repartition("node").sortWithinPartitions("node", "part").select("node.x", "node.y", "ids")
    return in_order.mapInArrow(run, "x long, y long, ends_sha256 string").select(F.struct("x", "y").alias("node"), "ends_sha256")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of conversations, from the one without turns (``depth`` 0) on.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations``, if given, lists further
    ids (``conv_id``) of conversations that may have no turns. Turns are ordered by ``turn``, null first,
    equal ones by role and text; repeated rows are turns of their own. A null role or text is an empty
    one, rows without a ``conv_id`` are left out, other columns ignored. No conversations: no rows.

    ``conv_id`` is the smallest id that begins so, ``parent_conv_id`` the parent's; ``n_convs`` counts the
    conversations, ``n_children`` the ways they go on, ``n_leaves`` the beginnings below that nobody goes on
    from (or the node itself). ``saved_tokens`` is the code points spared in the whole subtree when each
    node's last text is kept once. ``ends_sha256`` identifies the conversations that end here.
    """
    paths = staged(_paths(turns), "conversation-paths")
    root = F.struct(F.lit(0).cast("long").alias("x"), F.lit(0).cast("long").alias("y"))
    ids = paths.where("depth = 1").select("conv_id")
    silent = None
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("long")).where("conv_id IS NOT NULL").distinct().join(ids, "conv_id", "left_anti").checkpoint()
        ids = ids.unionByName(silent)
    top = ids.agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).where("n_convs > 0").select(
        root.alias("node"), F.lit(None).cast("struct<x:bigint,y:bigint>").alias("parent"), F.lit(0).alias("depth"), F.lit(0).cast("long").alias("size"), "conv_id", "n_convs")
    nodes = paths.groupBy("node").agg(F.min(F.coalesce("parent", root)).alias("parent"), F.min("depth").alias("depth"), F.min("size").alias("size"),
                                      F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs")).unionByName(top)
    nodes = staged(nodes, "conversation-nodes")

    children = nodes.where("depth > 0").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = staged(nodes.join(children, "node", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "conversation-tree")
    sums = subtree_sums(nodes.select(F.col("node").alias("id"), "parent", "depth", (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                                     ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens")), ["n_leaves", "saved_tokens"])
    ends = paths.where("is_last").select("node", "conv_id")
    if silent is not None:
        ends = ends.unionByName(silent.select(root.alias("node"), "conv_id"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(sums.withColumnRenamed("id", "node"), "node").join(_digests(ends), "node", "left").join(parents, "parent", "left")
            .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))

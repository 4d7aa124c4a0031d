"""Formats the branches of reply trees as chat transcripts.

Every message may have several replies. All paths from a root to a leaf are enumerated by
self-joins over ids: each join doubles the distance that a path reaches upwards, so a tree of depth
n takes about log2(n) of them. The branches of a tree are ranked by the mean score of their
messages, and each chosen one becomes a conversation. Texts join in only at the end.

In a transcript a turn reads ``<|start|>role<|text|>text<|end|>`` and a line feed. A backslash in a role or text
is doubled and ``<|`` becomes ``<\\|``, so no text can imitate a mark and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>\n"
LEARNED_ROLE = "assistant"  # whose texts a model is trained on


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def branches(messages: DataFrame) -> DataFrame:
    """Rows (tree, leaf, node, height): the messages on the path from each leaf up, the leaf at height 0.

    A message whose parent is null or missing is a root. Messages in a circle of parents have no leaf
    or no root, and their paths are left out.
    """
    nodes = messages.select("tree", "node", "parent").distinct().checkpoint()
    known = nodes.select("tree", F.col("node").alias("parent"))
    up = nodes.where("parent IS NOT NULL").join(known, ["tree", "parent"]).select("tree", "node", F.col("parent").alias("above")).checkpoint()
    leaves = nodes.join(up.select("tree", F.col("above").alias("node")).distinct(), ["tree", "node"], "left_anti")
    roots = nodes.join(up.select("tree", "node"), ["tree", "node"], "left_anti").select("tree", "node")
    paths = leaves.select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("height")).checkpoint()
    distance, total = 1, nodes.count()
    while distance < total and not up.isEmpty():
        higher = paths.join(up, ["tree", "node"]).select("tree", "leaf", F.col("above").alias("node"), F.col("height") + distance)
        paths = paths.union(higher).checkpoint()
        beyond = up.select("tree", F.col("node").alias("above"), F.col("above").alias("top"))
        up = up.join(beyond, ["tree", "above"]).select("tree", "node", F.col("top").alias("above")).checkpoint()
        distance *= 2
    return paths.join(paths.join(roots, ["tree", "node"], "left_semi").select("tree", "leaf"), ["tree", "leaf"], "left_semi")


def format_branches(messages: DataFrame, per_tree: int | None = None) -> DataFrame:
    """One transcript per chosen branch, the ``per_tree`` best of each tree (all if None).

    ``messages`` has tree, node (unique in its tree), parent, role, text and score. Returns tree,
    leaf, score, rank, n_turns, ``transcript`` and ``learned``: start (from 0) and length, in code
    points, of each text to learn from. Null roles and texts are empty, a null score counts as 0,
    messages without a tree or node are left out, ties in score go to the smaller leaf.
    """
    messages = messages.where("tree IS NOT NULL AND node IS NOT NULL").select(
        "tree", "node", "parent", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    paths = branches(messages)
    if per_tree is not None:
        scored = paths.join(messages.select("tree", "node", "score"), ["tree", "node"]).groupBy("tree", "leaf").agg(F.avg("score").alias("mean"))
        best = scored.withColumn("place", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("mean"), "leaf"))).where(F.col("place") <= per_tree)
        paths = paths.join(best.select("tree", "leaf"), ["tree", "leaf"], "left_semi")

    head, body = F.concat(F.lit(START), escape(F.col("role")), F.lit(TEXT)), escape(F.col("text"))
    turns = paths.join(messages, ["tree", "node"]).select(
        "tree", "leaf", "score", (-F.col("height")).alias("turn"), F.concat(head, body, F.lit(END)).alias("formatted"),
        F.length(head).alias("before"), F.when(F.col("role") == LEARNED_ROLE, F.length(body)).alias("size"))
    so_far = F.sum(F.length("formatted")).over(Window.partitionBy("tree", "leaf").orderBy("turn")) - F.length("formatted")
    parts = F.array_sort(F.collect_list(F.struct("turn", "formatted", "start", "size")))
    whole = (turns.withColumn("start", so_far + F.col("before")).groupBy("tree", "leaf")
             .agg(F.avg("score").alias("score"), F.count(F.lit(1)).alias("n_turns"), parts.alias("parts")))
    return whole.select(
        "tree", "leaf", "score", F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf")).alias("rank"), "n_turns",
        F.array_join("parts.formatted", "").alias("transcript"),
        F.transform(F.filter("parts", lambda p: p["size"].isNotNull()),
                    lambda p: F.struct(p["start"].alias("start"), p["size"].alias("length"))).alias("learned"))


def read_turns(transcript: Column) -> Column:
    """The turns of a transcript as an array of (role, text), unescaped."""
    def turn(t: Column) -> Column:
        parts = F.split(F.substr(t, F.lit(len(START) + 1)), r"<\|text\|>", 2)
        return F.struct(unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text"))

    turns = F.split(transcript, r"<\|end\|>\n")
    return F.transform(F.slice(turns, 1, F.size(turns) - 1), turn)


def learned_text(transcript: Column, learned: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(learned, lambda s: unescape(F.substr(transcript, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")

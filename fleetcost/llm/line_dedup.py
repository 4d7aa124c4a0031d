"""Deletes runs of lines that repeat earlier text of the corpus.

Every line that starts a stretch of at least ``GRAM_WORDS`` words gets a hash of that stretch. Of
all stretches starting within ``WINDOW_WORDS`` words of each other, only the one with the smallest
hash is kept as a fingerprint (winnowing), so copies of a text keep the same ones. A fingerprint
seen before marks a repetition; it is extended line by line in both directions, as far as any earlier
copy goes on alike, and the later copy is deleted. Runs shorter than ``GRAM_WORDS`` are never deleted, and runs of at least
``GRAM_WORDS + WINDOW_WORDS - 1`` words are always found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.llm.columns import WORD, let
from fleetcost.sources.sinks import staged

GRAM_WORDS = 40
WINDOW_WORDS = 11


def _lines(docs: DataFrame, gram_words: int, window_words: int) -> DataFrame:
    """All lines with words: ``doc`` (id and hash of the text), ``line`` from 0, its hash ``h``, the hash ``gram`` of
    the stretch it starts, which spans ``size`` lines, and whether that is a fingerprint (``chosen``)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = (docs.select(F.struct("doc_id", F.xxhash64(text).alias("text_hash")).alias("doc"), F.posexplode(F.split(text, "\n")).alias("line", "content"))
             .where(F.col("content").rlike(WORD))
             .select("doc", "line", F.xxhash64("content").alias("h"), F.regexp_count("content", F.lit(WORD)).cast("long").alias("n"))
             .repartition("doc").dropDuplicates(["doc", "line"]))

    document = Window.partitionBy("doc")
    by_word = document.orderBy("start")  # words before the line; no two lines share it
    stretch = by_word.rangeBetween(0, gram_words - 1)
    lines = (lines.withColumn("start", F.sum("n").over(document.orderBy("line")) - F.col("n"))
             .withColumns({"gram": F.xxhash64(F.collect_list("h").over(stretch)), "size": F.count("h").over(stretch).cast("int"), "total": F.sum("n").over(stretch)})
             .withColumn("candidate", F.when(F.col("total") >= gram_words, F.struct("gram", "line")))
             .withColumn("smallest", F.min("candidate").over(by_word.rangeBetween(0, window_words - 1))["line"])
             .withColumn("nearby", F.collect_set("smallest").over(by_word.rangeBetween(-(window_words - 1), 0))))
    chosen = F.col("candidate").isNotNull() & F.array_contains("nearby", F.col("line"))
    return lines.select("doc", "line", "h", "gram", "size", chosen.alias("chosen"))


def _with_neighbours(lines: DataFrame, hits: DataFrame, gram_words: int, window_words: int) -> DataFrame:
    """``hits`` with the lines before and after each stretch, the nearest first, and the number of its last line.

    ``open_before`` and ``open_after`` tell at which side no other repeated stretch goes on where a ``later`` one ends."""
    in_order = Window.partitionBy("doc").orderBy("line")
    content = F.struct("h", "line")
    end = F.col("at") + F.col("size")
    rows = (lines.select("doc", "line", "h", "size").join(hits.select("doc").distinct(), "doc", "left_semi").join(hits, ["doc", "line"], "left")
            .withColumn("at", F.row_number().over(in_order))
            .withColumns({"before": F.collect_list(content).over(in_order.rowsBetween(-window_words, -1)),
                          "from_here": F.collect_list(content).over(in_order.rowsBetween(0, gram_words + window_words)),
                          "last_end": F.last(F.when(F.col("later"), end), ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, -1)),
                          "next_at": F.min(F.when(F.col("later"), F.col("at"))).over(in_order.rowsBetween(1, gram_words))}))
    return rows.where("later IS NOT NULL").select(
        "gram", F.struct("doc", "line").alias("place"), "later", F.element_at(F.slice("from_here", 1, F.col("size")), -1)["line"].alias("last_line"),
        F.reverse("before").alias("before"), F.slice("from_here", F.col("size") + 1, F.lit(window_words)).alias("after"),
        (F.col("later") & (F.coalesce("last_end", F.lit(0)) < F.col("at"))).alias("open_before"),
        (F.col("later") & (F.coalesce("next_at", end + 1) > end)).alias("open_after"))


def _extended(hits: DataFrame, side: str) -> DataFrame:
    """How many lines further each open stretch repeats earlier text at one side: ``place`` and ``side``.

    Every beginning of the neighbouring lines is compared with those of all earlier copies at once, by its first
    place. So it doesn't matter which copy goes on longest, nor how many there are."""
    unfinished = hits.where(f"open_{side}").select("gram").distinct()
    hashes = F.col(f"{side}.h")
    keys = F.transform(F.sequence(F.lit(1), F.size(side)), lambda n: F.xxhash64("gram", F.slice(hashes, 1, n)))
    rows = (hits.where(F.size(side) > 0).join(unfinished, "gram", "left_semi")
            .select("place", f"open_{side}", F.posexplode(keys).alias("n", "key")))
    first = staged(rows.groupBy("key").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1"), "longer-runs")
    return rows.where(f"open_{side}").join(first, "key").where("first < place").groupBy("place").agg((F.max("n") + 1).alias(f"n_{side}"))


def repeated_spans(docs: DataFrame, gram_words: int = GRAM_WORDS, window_words: int = WINDOW_WORDS) -> DataFrame:
    """The repeated runs: ``doc_id``, ``text_hash`` and the numbers of the first and last line, from 0.

    "Earlier" is by ``doc_id`` (null first), then by line. Rows with the same id and text are one
    document here. Only stretches that occur twice get their neighbouring lines attached.
    """
    lines = staged(_lines(docs, gram_words, window_words), "text-lines")
    place = F.struct("doc", "line")
    prints = lines.where("chosen").select("gram", "doc", "line")
    # Written before it is joined: Spark can then split the copies of a very common passage.
    repeated = staged(prints.groupBy("gram").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1"), "repeated-stretches")
    hits = staged(prints.join(repeated, "gram").select("gram", "doc", "line", (place > F.col("first")).alias("later")), "stretch-places")
    hits = staged(_with_neighbours(lines, hits, gram_words, window_words), "stretch-neighbours")
    spans = hits.where("later").join(_extended(hits, "before"), "place", "left").join(_extended(hits, "after"), "place", "left")
    return spans.select(
        "place.doc.doc_id", "place.doc.text_hash",
        F.coalesce(F.get("before", F.col("n_before") - 1)["line"], F.col("place.line")).alias("from_line"),
        F.coalesce(F.get("after", F.col("n_after") - 1)["line"], F.col("last_line")).alias("to_line"))


def drop_repeated_lines(docs: DataFrame, gram_words: int = GRAM_WORDS, window_words: int = WINDOW_WORDS) -> DataFrame:
    """All documents with later copies of repeated runs deleted from ``text``.

    Adds ``n_lines_deleted``; other columns stay as they are. A null text stays null, a text that
    only repeats earlier ones becomes empty, and rows with equal id and text are treated alike.
    """
    spans = repeated_spans(docs, gram_words, window_words)
    deleted = spans.groupBy(F.col("doc_id").alias("_doc"), F.col("text_hash").alias("_hash")).agg(
        F.collect_set(F.struct("from_line", "to_line")).alias("_spans"))
    out = docs.drop("n_lines_deleted").join(
        deleted, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.xxhash64(F.coalesce("text", F.lit(""))) == F.col("_hash")), "left")
    gone = F.array_distinct(F.flatten(F.transform("_spans", lambda s: F.sequence(s["from_line"], s["to_line"]))))
    left = let(F.split("text", "\n"), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone), lambda i: F.get(lines, i)), "\n"))
    repeats = F.col("_spans").isNotNull()
    return out.withColumns({
        "text": F.when(repeats, left).otherwise(F.col("text")),
        "n_lines_deleted": F.when(repeats, F.size(gone)).otherwise(0).cast("long"),
    }).drop("_doc", "_hash", "_spans")

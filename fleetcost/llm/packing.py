"""Packs tokenized documents into as few fixed-length sequences as possible.

Packing repeats one step: sort documents and gaps by size, give every document the smallest gap
that holds it, let the rank among documents of equal length decide who gets a contested gap, and
shrink the gaps that were filled. Documents of equal length are interchangeable, and so are gaps
of equal size, so a sweep needs only their numbers: at most ``capacity`` of each, however large
the corpus. Spark counts the lengths, ranks the documents within each length and carries every
document to the place that its rank was given; only the count per length visits the driver.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from fleetcost.llm.tokens import END_ID, default_tokenizer, encode_documents
from fleetcost.sources.sinks import staged

CAPACITY = 2048
ROWS_AT_ONCE = 256
RANKED_TOGETHER = 200_000  # pieces of one length that a task sorts to rank them
PLACES_AT_ONCE = 4096

PIECE_SCHEMA = "doc_id long, piece int, start long, length long"


def _zipper() -> Callable[[np.ndarray], bytes]:
    """Compresses ids as they are, after a byte that tells how many bytes each takes."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return lambda ids: compress(bytes([ids.itemsize]) + ids.tobytes())


def _unzipped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the last column, lists of zipped ids, by all ids of a row as unsigned 32-bit integers."""
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for first in range(0, batch.num_rows, ROWS_AT_ONCE):
            *others, zipped = batch.slice(first, ROWS_AT_ONCE).columns
            rows = ([decompress(z) for z in row] for row in zipped.to_pylist())
            ids = [b"".join(np.frombuffer(r, f"<u{r[0]}", offset=1).astype("<u4").tobytes() for r in row) for row in rows]
            yield pa.RecordBatch.from_arrays([*others, pa.array(ids, pa.binary())], names=[*batch.schema.names[:-1], "ids"])


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, tokenizer: str | None = None,
                 end_id: int = END_ID, compress: bool = False) -> DataFrame:
    """Tokenize the whole ``text`` of each document, add ``end_id``, and cut what is longer than
    ``capacity`` into pieces of that length, of which the first may be shorter.

    ``ids`` holds a piece's token ids as unsigned 32-bit little-endian integers, ``start`` the ids
    of the document before the piece. With ``compress`` the ids are in ``zipped`` instead, a third of the
    size, for ``packed_sequences`` to unpack once the pieces have met in their sequences. A null text is an empty document: one piece with the end id.
    A null ``doc_id`` stays null; repeated rows are kept, other columns ignored.
    """
    path = tokenizer or default_tokenizer()
    name = "zipped" if compress else "ids"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored = _zipper() if compress else lambda ids: ids.astype("<u4").tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                keys, texts = (c.to_pylist() for c in batch.slice(first, ROWS_AT_ONCE).columns)
                rows = []
                for key, ids in zip(keys, encode_documents(texts, path, end_id)):
                    ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                    for piece, end in enumerate(ends):
                        start = max(0, end - capacity) if piece else 0
                        rows.append((key, piece, start, end - start, stored(ids[start:end])))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["doc_id", "piece", "start", "length", name])

    return docs.select(F.col("doc_id").cast("long"), F.col("text")).mapInArrow(cut, f"{PIECE_SCHEMA}, {name} binary")


def plan_sweeps(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` documents of each length, the longest first, into best-fitting gaps.

    Returns rows (length, first rank, number, first sequence, offset): the documents of that length
    with these ranks go, one each, to consecutive sequences at the same offset.
    """
    rows: list[tuple[int, int, int, int, int]] = []
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free tokens: (first sequence, number)
    sizes: list[int] = []  # those with gaps, ascending
    opened = 0

    def add(size: int, first: int, number: int) -> None:
        if size and not gaps[size]:
            insort(sizes, size)
        if size:
            gaps[size].append((first, number))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at == len(sizes):  # nothing holds them: open just enough sequences for all that are left
                number = -(-left // (capacity // length))
                add(capacity, opened, number)
                opened += number
                continue
            size = sizes[at]
            first, number = gaps[size].pop()
            taken = min(left, number)
            if taken < number:
                gaps[size].append((first + taken, number - taken))
            elif not gaps[size]:
                sizes.pop(at)
            rows.append((length, rank, taken, first, capacity - size))
            add(size - length, first, taken)
            rank, left = rank + taken, left - taken
    return rows


def pack(pieces: DataFrame, keys: list[str], length: str = "length", capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (long) to every piece; sequences are filled without gaps.

    ``keys`` name the columns that tell pieces apart; pieces equal in all of them are all placed. A piece whose
    length is null, below 1 or above ``capacity`` fits nowhere and gets nulls. The pieces are
    written to the session's checkpoint folder first, so that ranks hold when a task is repeated.
    """
    spark = pieces.sparkSession
    size = F.col(length).cast("long")
    pieces = pieces.drop("sequence_id", "offset")
    pieces = staged(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    counts = {r[0]: r[1] for r in pieces.where(size.between(1, capacity)).groupBy(size).count().collect()}
    groups = max(1, -(-max(counts.values(), default=0) // RANKED_TOGETHER))

    # Rank within a length: position in a hash group, after the groups before it. Only keys are sorted, not what the pieces hold.
    ranked = (pieces.select("_row", *keys, size.alias("_length"))
              .withColumn("_group", F.pmod(F.xxhash64(*keys), F.lit(groups)).cast("int"))
              .withColumn("_position", F.row_number().over(Window.partitionBy("_length", "_group").orderBy(*keys, "_row")) - 1))
    by_group = (pieces.groupBy(size.alias("_length"), F.pmod(F.xxhash64(*keys), F.lit(groups)).cast("int").alias("_group"))
                .agg(F.count(F.lit(1)).alias("_n")))
    before = by_group.select("_length", "_group", (F.sum("_n").over(
        Window.partitionBy("_length").orderBy("_group")) - F.col("_n")).alias("_before"))
    ranked = (ranked.join(before, ["_length", "_group"], "left")
              .withColumn("_rank", F.col("_before") + F.col("_position")).drop("_group", "_before", "_position"))

    plan = spark.createDataFrame(plan_sweeps(counts, capacity),
                                 "_length long, first_rank long, number long, first_sequence long, offset long")
    step = F.lit(PLACES_AT_ONCE)
    places = (plan.withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("number") - 1, step.cast("long"))))
              .withColumn("i", F.explode(F.sequence(F.col("from"), F.least(F.col("from") + step, F.col("number")) - 1)))
              .select("_length", (F.col("first_rank") + F.col("i")).alias("_rank"),
                      (F.col("first_sequence") + F.col("i")).alias("sequence_id"), "offset"))
    # Written first, so that Spark knows its size and need not shuffle the pieces to join a small one.
    placed = staged(ranked.join(places, ["_length", "_rank"]).select("_row", "sequence_id", "offset"), "piece-places")
    return pieces.join(placed, "_row", "left").drop("_row")


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The packed token ids: one row per sequence with ``ids`` (binary), the ``doc_ids`` in it, in order,
    and ``pieces``, which tells for each of them where it lies in the sequence and in its document."""
    places = ["offset", "doc_id", "piece", "start", "length"]
    stored = "zipped" if "zipped" in packed.columns else "ids"
    parts = F.array_sort(F.collect_list(F.struct(*places, stored)))
    joined = F.aggregate("parts", F.lit(b""), lambda all_, p: F.concat(all_, p["ids"])) if stored == "ids" else F.col("parts.zipped")
    sequences = (packed.where(F.col("sequence_id").isNotNull()).groupBy("sequence_id").agg(parts.alias("parts"))
                 .select("sequence_id", F.col("parts.doc_id").alias("doc_ids"),
                         F.transform("parts", lambda p: F.struct(*[p[c].alias(c) for c in places])).alias("pieces"), joined.alias(stored)))
    if stored == "ids":
        return sequences
    *others, _ = sequences.schema.fields
    return sequences.mapInArrow(_unzipped, StructType([*others, StructField("ids", BinaryType())]))

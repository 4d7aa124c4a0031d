"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers. Of every dimension, the index stores slices: bitmaps that tell
which rows have a certain bit set. A query's scores for thousands of rows at once are then sums of
slices, added like numbers on paper, with whole bitmaps in place of digits. The top rows are read off
the sum from its most significant slice downward: rows with the bit set beat all others that are
still open. What stays open at the end is tied at the boundary and is resolved by id.

The index is cut into blocks of rows, and queries into groups. Every group meets every block, each
pair keeps its ``k`` best rows, and the best of those are the result. No task holds more than one block.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_IN_BLOCK = 16_384
QUERIES_TOGETHER = 256
LARGEST = 1 << 31  # quantised components must be smaller

INDEX_SCHEMA = "size int, block int, ids array<long>, low array<long>, widths array<int>, slices binary"
FOUND_SCHEMA = "query_id long, vec_id long, score long"


def quantised(vectors: DataFrame, scale: int, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Rows of ``vec_id`` and ``vector``, the components as ``floor(scale * x)``.

    Rows without an id or a vector are left out, as are vectors with a component that is null, not
    finite, or beyond 32 bits once scaled. Of several rows with one id, the smallest vector counts.
    """
    scaled = F.transform(vector, lambda x: F.lit(float(scale)) * x.cast("double"))
    usable: Column = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    return (vectors.select(F.col(key).cast("long").alias("vec_id"), scaled.alias("vector")).where(F.col("vec_id").isNotNull() & usable)
            .groupBy("vec_id").agg(F.min(F.transform("vector", lambda x: F.floor(x).cast("long"))).alias("vector")))


def _matrix(column: pa.ChunkedArray, size: int) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), size)


def _slice_block(key: tuple, rows: pa.Table) -> pa.Table:
    size, block = (k.as_py() for k in key)
    rows = rows.sort_by("vec_id")
    values = _matrix(rows.column("vector"), size)
    low = values.min(axis=0)
    values = values - low
    widths = [int(v).bit_length() for v in values.max(axis=0)]
    bits = np.zeros((sum(widths), -(-len(values) // 64) * 64), bool)
    at = 0
    for dimension, width in enumerate(widths):
        for bit in range(width):
            bits[at, :len(values)] = values[:, dimension] >> bit & 1
            at += 1
    columns = [[size], [block], [rows.column("vec_id").to_pylist()], [low.tolist()], [widths], [np.packbits(bits, axis=1, bitorder="little").tobytes()]]
    types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=[c.split()[0] for c in INDEX_SCHEMA.split(", ")])


def bit_sliced_index(vectors: DataFrame) -> DataFrame:
    """The index of ``vectors`` (``vec_id``, ``vector``; see ``quantised``), a row for each block.

    Blocks hold about ``ROWS_IN_BLOCK`` vectors of the same length, dealt out by a hash of the id."""
    blocks = max(1, -(-vectors.count() // ROWS_IN_BLOCK))
    return (vectors.withColumns({"size": F.size("vector"), "block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")})
            .groupBy("size", "block").applyInArrow(_slice_block, INDEX_SCHEMA))


def add_slices(columns: dict[int, list[np.ndarray]]) -> list[np.ndarray]:
    """Add numbers that are given as slices: ``columns[w]`` has those that count 2**w, as rows of arrays.

    Three slices of a weight become one of it and one carry, until one is left."""
    total, weight = [], 0
    while columns:
        column = np.concatenate(columns.pop(weight, None) or [np.zeros((1, 1), np.uint64)])
        while (n := len(column)) > 1:
            third = n // 3 or 1
            a, b = column[:third], column[third:2 * third]
            carry, odd = a & b, a ^ b
            if n > 2:
                c = column[2 * third:3 * third]
                carry |= odd & c
                odd ^= c
            columns[weight + 1].append(carry)
            column = np.concatenate((odd, column[3 * third:])) if n > 3 * third else odd
        total.append(column[0])
        weight += 1
    return total


def _places(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def top_rows(total: list[np.ndarray], among: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` rows of ``among`` with the largest sums, of equal ones the first."""
    chosen, undecided = np.zeros_like(among), among
    for part in reversed(total):
        larger = undecided & part
        if int(np.bitwise_count(chosen | larger).sum()) <= k:
            chosen, undecided = chosen | larger, undecided & ~part
        else:
            undecided = larger
    best = _places(chosen)
    return np.concatenate((best, _places(undecided)[:k - len(best)]))


class _Block:
    """A block of the index, ready to be searched."""

    def __init__(self, row: dict):
        self.ids, self.low = np.array(row["ids"], np.int64), np.array(row["low"], np.int64)
        widths = np.array(row["widths"], np.int64)
        self.full = (1 << widths) - 1
        words = -(-len(self.ids) // 64)
        slices = np.frombuffer(row["slices"], np.uint64).reshape(-1, words)
        self.slices = np.concatenate((slices, ~slices))  # the second half counts down where the first counts up
        self.dimension = np.repeat(np.arange(len(widths)), widths)
        self.bit = np.arange(len(slices)) - np.repeat(np.cumsum(widths) - widths, widths)
        self.by_bit = [np.flatnonzero(self.bit == b) for b in range(int(widths.max(initial=0)))]
        inside = np.zeros(words * 64, bool)
        inside[:len(self.ids)] = True
        self.inside = np.packbits(inside, bitorder="little").view(np.uint64)

    def search(self, own: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best rows for one query, without the row that has its id."""
        size, down = np.abs(query), query < 0
        columns: dict[int, list[np.ndarray]] = defaultdict(list)
        for weight in range(int(size.max(initial=0)).bit_length()):
            wanted = (size >> weight & 1).astype(bool)
            for bit, slices in enumerate(self.by_bit):
                of = self.dimension[slices]
                if len(used := slices[wanted[of]]):
                    columns[weight + bit].append(self.slices[used + len(self.bit) * down[self.dimension[used]]])
        total = [np.broadcast_to(t, self.inside.shape) for t in add_slices(columns)]
        among = self.inside.copy()
        at = int(np.searchsorted(self.ids, own))
        if at < len(self.ids) and self.ids[at] == own:
            among[at // 64] &= ~(np.uint64(1) << np.uint64(at % 64))
        rows = top_rows(total, among, k)
        base = int((query * self.low).sum() - (size * self.full)[down].sum())
        scores = np.full(len(rows), base, np.int64)
        for weight, part in enumerate(total):
            scores += (part[rows // 64] >> (rows % 64).astype(np.uint64) & np.uint64(1)).astype(np.int64) << weight
        return self.ids[rows], scores


def top_k(index: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` indexed vectors with the largest inner product for each query (``vec_id``, ``vector``).

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller id. A query finds
    vectors of its own length, except the one with its own id; if there are fewer than ``k``, all of them.
    """
    blocks = index.agg(F.max("block")).first()[0]
    if blocks is None:
        blocks = 0
    groups = max(1, -(-queries.count() // QUERIES_TOGETHER))
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n)))

    def search(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        found: list[tuple] = [(np.empty(0, np.int64),) * 3]
        if rows.num_rows and wanted.num_rows:
            block = _Block(rows.to_pylist()[0])
            vectors = _matrix(wanted.column("vector"), len(block.low))
            for own, query in zip(wanted.column("vec_id").to_pylist(), vectors):
                ids, scores = block.search(own, query, k)
                found.append((np.full(len(ids), own, np.int64), ids, scores))
        return pa.table([np.concatenate(c) for c in zip(*found)], names=["query_id", "vec_id", "score"])

    stored = index.withColumn("together", numbers(groups - 1))
    asked = (queries.select("vec_id", "vector", F.size("vector").alias("q_size"), F.pmod(F.xxhash64("vec_id"), F.lit(groups)).cast("int").alias("q_together"))
             .withColumn("q_block", numbers(blocks)))
    found = (stored.groupBy("size", "block", "together").cogroup(asked.groupBy("q_size", "q_block", "q_together"))
             .applyInArrow(search, FOUND_SCHEMA))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

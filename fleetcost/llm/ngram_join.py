"""Groups documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

The join is exact. Shingles are put into one order for the whole corpus, rare ones first, and two
similar sets must share one of their first few (their prefix). Most documents have mostly shingles
of their own and drop out there. To keep the counting light, only the shingles with the smallest
hashes are counted at first. They fill the prefix of most documents with rare shingles. Where they
don't, as in documents made largely of boilerplate, all others are counted too: rare ones come
next, and what many documents share comes last. Any order gives the same pairs.

Texts with the same set are one node. A large group of near copies would share its prefixes in
all pairs, so each document is first compared with the head of its group alone; afterwards only
documents that are not yet linked to the same head are compared. A suffix filter spares most of
these comparisons: each set carries a small map of bits, and where two maps differ the sets do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetcost.llm.components import connected_components
from fleetcost.llm.shingles import shingle_sets
from fleetcost.sources.sinks import staged

SHINGLE_WORDS = 5
PERCENT = 80  # least similarity
COUNTED = 0.3  # share of the hashes that are counted for all documents
RARE = 20  # a shingle in more sets than this comes after all rarer ones
TEXT_AT_ONCE = 1 << 20  # characters hashed together
BITS = 512  # of the map that bounds how far two sets differ


def _groups_of(batch: pa.RecordBatch) -> Iterator[tuple[list, list]]:
    """Keys and texts of a batch, cut where the texts add up to TEXT_AT_ONCE."""
    keys, texts, size = [], [], 0
    for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        keys.append(key)
        texts.append(text)
        size += len(text or "")
        if size >= TEXT_AT_ONCE:
            yield keys, texts
            keys, texts, size = [], [], 0
    if keys:
        yield keys, texts


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0] + [len(a) for a in arrays], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays).view(np.int64) if offsets[-1] else pa.array([], pa.int64()))


def _parities(hashes: np.ndarray) -> np.ndarray:
    """A bit for each of BITS groups of hashes: whether the set has an odd number of them."""
    odd = np.bincount((hashes >> np.uint64(20)).astype(np.int64) % BITS, minlength=BITS) & 1
    return np.packbits(odd.astype(bool)).view(np.uint64)


def _signatures(docs: DataFrame) -> DataFrame:
    """Per document: the size of its set, a digest of the set, and the hashes that are counted for all."""
    limit = np.uint64(COUNTED * 2**64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, texts in _groups_of(batch):
                sets = shingle_sets(texts, SHINGLE_WORDS)
                counted = [int(np.searchsorted(s, limit)) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                     pa.array(counted, pa.int64()),
                     _lists([_parities(s) for s in sets]),
                     _lists([s[:c] for s, c in zip(sets, counted)])],
                    names=["doc_id", "n", "digest", "n_counted", "bits", "hashes"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n long, digest binary, n_counted long, bits array<long>, hashes array<long>")


def _texts(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Id and text of the documents whose id is in ``wanted``."""
    return docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(wanted, "id", "left_semi")


def _sets(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, texts in _groups_of(batch):
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), _lists(shingle_sets(texts, SHINGLE_WORDS))], names=["id", "hashes"])

    return docs.mapInArrow(run, "id long, hashes array<long>")


def _shared(sets: DataFrame, later: int) -> DataFrame:
    """Per id of ``sets`` (id, hashes): the shingles that another of these sets has too, as an array of
    (turn, df, h). Rare ones have the turn ``later``, the others come last."""
    rows = sets.select(F.explode("hashes").alias("h"), "id")
    # Written first, so that Spark can split the rows of a very common shingle when it joins them.
    counts = staged(rows.groupBy("h").agg(F.count(F.lit(1)).alias("df")).where("df > 1"), "shingle-counts")
    turn = F.when(F.col("df") <= RARE, later).otherwise(2)
    return rows.join(counts, "h").groupBy("id").agg(F.collect_list(F.struct(turn.alias("turn"), "df", "h")).alias("shared"))


def _prefixes(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows (h, id, n, bits, position): the shingles in each set's prefix that another set has as well."""
    none = F.array().cast("array<struct<turn:int,df:bigint,h:bigint>>")
    length = F.col("n") - F.ceil(F.col("n") * PERCENT / 100) + 1
    # Shingles of one set alone come first in their turn; they are counted, not listed.
    sets = staged(nodes.join(_shared(nodes, 0), "id", "left").withColumn("shared", F.coalesce("shared", none))
                  .select("id", "n", "n_counted", "bits", length.alias("length"), (F.col("n_counted") - F.size("shared")).alias("own"), "shared")
                  .where("own < length"), "shingles-shared")
    filled = F.col("own") + F.size(F.filter("shared", lambda s: s["turn"] == 0)) >= F.col("length")
    short = sets.where(~filled)
    limit = F.lit(int(COUNTED * 2**64))  # hashes are unsigned: from 2**63 on they are negative here
    others = staged(_sets(_texts(docs, short.select("id"))).select("id", F.filter("hashes", lambda h: (h < 0) | (h >= limit)).alias("hashes")), "shingles-uncounted")
    more = _shared(others, 1).withColumnRenamed("shared", "others")
    completed = (short.join(more, "id", "left").withColumn("others", F.coalesce("others", none))
                 .withColumn("own_others", F.col("n") - F.col("n_counted") - F.size("others"))
                 .withColumn("shared", F.concat("shared", "others")).drop("others"))
    ordered = (sets.where(filled).withColumn("own_others", F.lit(0).cast("long")).unionByName(completed)
               .select("id", "n", "bits", "length", "own", "own_others", F.posexplode(F.array_sort("shared")).alias("i", "s")))
    position = F.col("own") + F.col("i") + F.when(F.col("s.turn") > 0, F.col("own_others")).otherwise(0)
    return ordered.withColumn("position", position).where("position < length").select(F.col("s.h").alias("h"), "id", "n", "bits", "position")


def _may_be_similar(a: str, b: str) -> Column:
    """Length filter, positional filter (what follows the common shingle must suffice) and suffix
    filter (similar sets differ in few elements, and maps of bits never differ in more places)."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    rest = F.least(n - F.col(f"{a}.position"), m - F.col(f"{b}.position"))
    apart = sum((F.bit_count(F.get(f"{a}.bits", F.lit(i)).bitwiseXOR(F.get(f"{b}.bits", F.lit(i)))) for i in range(BITS // 64)), F.lit(0))
    return ((100 * F.least(n, m) >= PERCENT * F.greatest(n, m)) & ((100 + PERCENT) * rest >= PERCENT * (n + m))
            & ((100 + PERCENT) * apart <= (100 - PERCENT) * (n + m)))


def _verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) that are similar, each compared once over its whole sets."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    sets = staged(_sets(_texts(docs, wanted)), "shingle-sets")
    common = F.size(F.array_intersect("x.hashes", "y.hashes"))
    return (pairs.join(sets.alias("x"), F.col("a") == F.col("x.id")).join(sets.alias("y"), F.col("b") == F.col("y.id"))
            .where(100 * common >= PERCENT * (F.size("x.hashes") + F.size("y.hashes") - common)).select("a", "b"))


def similar_groups(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that a chain of
    similar documents reaches.

    A null, empty or blank text has no shingles and stays alone. Ids should be unique: rows that
    share an id share its links. Rows without an id are returned with a null component. Other columns are ignored.
    """
    signatures = staged(_signatures(docs), "shingle-signatures")
    with_id = signatures.where("doc_id IS NOT NULL AND n > 0")
    # Written first, so that Spark can split the rows of a text with very many copies when it joins them.
    copies = staged(with_id.groupBy("digest").agg(F.min("doc_id").alias("id")), "shingle-copies")
    nodes = with_id.withColumnRenamed("doc_id", "id").join(copies, ["digest", "id"], "left_semi").select("id", "n", "n_counted", "bits", "hashes")
    prefixes = staged(_prefixes(nodes, docs), "shingle-prefixes")

    # Each set against the head it shares most with.
    heads = prefixes.groupBy("h").agg(F.min(F.struct("id", "n", "bits", "position")).alias("head"))
    near = (prefixes.alias("p").join(heads.select("h", "head.*").alias("q"), "h").where("q.id < p.id").where(_may_be_similar("p", "q"))
            .groupBy(F.col("p.id").alias("b"), F.col("q.id").alias("a")).count()
            .groupBy("b").agg(F.max_by("a", F.struct("count", F.negate("a"))).alias("a")).select("a", "b"))
    near = near.checkpoint()
    first = _verified(near, docs).checkpoint()

    labelled = prefixes.join(first.select(F.col("b").alias("id"), F.col("a").alias("head")), "id", "left").withColumn("head", F.coalesce("head", "id"))
    rest = (labelled.alias("p").join(labelled.alias("q"), (F.col("p.h") == F.col("q.h")) & (F.col("p.id") < F.col("q.id"))
                                     & (F.col("p.head") != F.col("q.head")) & _may_be_similar("p", "q"))
            .select(F.col("p.id").alias("a"), F.col("q.id").alias("b")).distinct().join(near, ["a", "b"], "left_anti")).checkpoint()
    edges = first.unionByName(_verified(rest, docs))
    components = connected_components(edges)

    return (signatures.select("doc_id", "n", "digest").join(copies, "digest", "left").join(components.withColumnRenamed("node", "id"), "id", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("n") > 0, F.coalesce("component", "id")).otherwise(F.col("doc_id")).alias("component_id")))


def keep_one_of_each_group(docs: DataFrame) -> DataFrame:
    """The documents without those that a similar one with a smaller id stands for; all columns stay.

    Of several rows with one id, as in a table loaded twice, one stays. Rows without an id stand for no other
    document; of those with equal texts, one stays.
    """
    ids = similar_groups(docs).groupBy(F.col("doc_id").alias("_id")).agg(F.min("component_id").alias("_stays"), F.count(F.lit(1)).alias("_rows"))
    noted = ids.where("_stays <> _id OR _rows > 1")
    rows = docs.join(noted, F.col("doc_id").eqNullSafe(F.col("_id")), "left").where("_id IS NULL OR _stays = _id")
    # Only repeated ids need a look at their texts.
    text = F.xxhash64("text")
    same = Window.partitionBy("doc_id", F.when(F.col("doc_id").isNull(), text)).orderBy(text)
    repeated = rows.where("_rows > 1").withColumn("_place", F.row_number().over(same)).where("_place = 1")
    return rows.where("_rows IS NULL OR _rows = 1").select(*docs.columns).unionByName(repeated.select(*docs.columns))

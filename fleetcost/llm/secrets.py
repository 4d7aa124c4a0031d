"""Finds credentials in texts and tells live-looking ones from examples that everyone copies.

Certain patterns always count. Further candidates, which also match harmless text, count only if
their value looks random and belongs to somebody: the hashes of all candidates are aggregated over
the corpus by distinct repositories and owners, and a value that several owners hold in several
repositories is an example from documentation, not somebody's key. A document that others copied counts as one place, so a key
stays somebody's key however often its document is copied. Values leave the tasks as hashes only.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterator
from math import log2

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetcost.llm.components import connected_components
from fleetcost.llm.shingles import shingle_sets
from fleetcost.sources.sinks import staged

# kind: pattern, group that holds the value, its least length
CERTAIN = {
    "assign": (re.compile(r"""((?:(?ai:password|passwd|secret|token|api_?key)))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(r"[0-9a-f]{24,}"), 0, 24),
}
CANDIDATES = {
    "private": (re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[^-]|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]*PRIVATE KEY-----"), 0, 60),
    "login": (re.compile(r"://[^\s/:@]*:([^\s/@]{6,})@"), 1, 6),
    "bearer": (re.compile(r"\b[Bb]earer ([A-Za-z0-9+/_.=-]{16,})"), 1, 16),
    "random": (re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{24,}(?![A-Za-z0-9+/_-])"), 0, 24),
}
KINDS = [*CERTAIN, *CANDIDATES]
MIN_ENTROPY = 3.0  # bits per character of a value that looks random
MAX_OWNERS, MAX_REPOSITORIES = 1, 1  # beyond both, a value is an example
ROWS_AT_ONCE = 256

# Texts are copies if one of BANDS groups of least shingle hashes agrees: 99.9% of those with 80%
# of their shingles in common, 2% of those with 20%. Shorter texts may agree by chance.
SHINGLE_WORDS, LEAST_SHINGLES = 5, 16
BANDS, BAND_HASHES = 12, 4
_FACTORS = np.random.default_rng(1).integers(0, 2**63, BANDS * BAND_HASHES, np.uint64) * np.uint64(2) + np.uint64(1)

_SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.string()), ("random", pa.bool_())])
_SPAN_SQL = "array<struct<start: long, kind: int, end: long, value: string, random: boolean>>"


def _entropy(value: str) -> float:
    return -sum(n / len(value) * log2(n / len(value)) for n in Counter(value).values())


def find_spans(text: str) -> list[tuple[int, int, int, str, bool]]:
    """(start, kind, end, value's hash, looks random) of every match; code points, end exclusive."""
    spans = []
    for kind, (pattern, group, least) in enumerate([*CERTAIN.values(), *CANDIDATES.values()]):
        for m in pattern.finditer(text):
            value = m[group]
            if len(value) >= least:
                digest = hashlib.blake2b(value.encode("utf-8", "replace"), digest_size=16).hexdigest()
                spans.append((m.start(), kind, m.end(), digest, _entropy(value) >= MIN_ENTROPY))
    return sorted(spans)


def copy_bands(text: str) -> list[int]:
    """Hashes of which copies of a text, also slightly edited ones, share at least one; none for a short text."""
    shingles = shingle_sets([text], SHINGLE_WORDS)[0]
    if len(shingles) < LEAST_SHINGLES:
        return []
    least = np.array([(shingles * f).min() for f in _FACTORS]).reshape(BANDS, BAND_HASHES)
    return [int.from_bytes(hashlib.blake2b(bytes([i]) + band.tobytes(), digest_size=8).digest(), "big", signed=True)
            for i, band in enumerate(least)]


def _copy_groups(findings: DataFrame) -> DataFrame:
    """Rows (text_id, copy) for the texts that have edited copies; ``copy`` is the same for all of a group."""
    bands = findings.select("text_id", F.explode("bands").alias("band")).distinct()
    heads = bands.groupBy("band").agg(F.min("text_id").alias("head"), F.count(F.lit(1)).alias("n")).where("n > 1")
    edges = bands.join(heads, "band").select(F.col("text_id").alias("a"), F.col("head").alias("b"))
    return connected_components(edges).select(F.col("node").alias("text_id"), F.col("component").alias("copy"))


def value_owners(findings: DataFrame) -> DataFrame:
    """Per hashed value: in how many distinct repositories and of how many distinct owners it occurs.

    Copies of one document count once, for the one of their owners who has the value in most documents.
    """
    findings = findings.where(F.size("spans") > 0).withColumn("text_id", F.when(F.size("bands") > 0, F.xxhash64("bands")))
    holders = (findings.join(_copy_groups(findings), "text_id", "left").withColumn("copy", F.coalesce("copy", "text_id"))
               .select(F.explode("spans.value").alias("value"), "repository", "owner", "copy",
                       F.when(F.col("copy").isNull(), F.struct("repository", "owner")).alias("alone")).distinct())
    documents = (holders.select("value", "owner", "copy", "alone").distinct().groupBy(F.col("value").alias("_value"), F.col("owner").alias("_owner"))
                 .agg(F.count(F.lit(1)).alias("documents")))
    places = (holders.join(documents, (F.col("value") == F.col("_value")) & F.col("owner").eqNullSafe(F.col("_owner")))
              .groupBy("value", "copy", "alone").agg(F.max(F.struct("documents", "owner", "repository")).alias("place"))
              .select("value", "place.owner", "place.repository").distinct())
    return places.groupBy("value").agg(F.count_distinct(F.struct("owner")).alias("owners"), F.count_distinct(F.struct("repository")).alias("repositories"))


def find_secrets(docs: DataFrame, repository: Column, owner: Column, max_owners: int = MAX_OWNERS,
                 max_repositories: int = MAX_REPOSITORIES) -> DataFrame:
    """Per row of ``docs``: ``doc_id`` and ``spans``, an array in text order of start, kind (a position
    in KINDS), end, owners, repositories and ``live``: looks random and has few owners or few
    repositories (one that changes hands keeps its secrets). Copies of a document count as one place (see ``value_owners``).

    Spans of certain kinds are always there, others only if live. A null text has none; null ids,
    repositories and owners are values like others; repeated rows are each returned.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                texts = [t or "" for t in part.column(3).to_pylist()]
                spans = [[dict(zip(("start", "kind", "end", "value", "random"), s)) for s in find_spans(t)] for t in texts]
                bands = [copy_bands(t) if s else [] for t, s in zip(texts, spans)]
                rows = pa.array(range(row, row + part.num_rows), pa.int64())
                row += part.num_rows
                yield pa.RecordBatch.from_arrays([rows, *part.columns[:3], pa.array(spans, pa.list_(_SPAN)), pa.array(bands, pa.list_(pa.int64()))],
                                                 names=["row", "doc_id", "repository", "owner", "spans", "bands"])

    texts = docs.select(F.col("doc_id").cast("long"), repository.cast("string").alias("repository"), owner.cast("string").alias("owner"), "text")
    found = staged(texts.mapInArrow(scan, f"row long, doc_id long, repository string, owner string, spans {_SPAN_SQL}, bands array<long>"), "secret-spans")
    spans = found.select("row", F.explode("spans").alias("s")).select("row", "s.*").join(value_owners(found), "value")
    live = F.col("random") & ((F.col("owners") <= max_owners) | (F.col("repositories") <= max_repositories))
    judged = (spans.withColumn("live", live).where((F.col("kind") < len(CERTAIN)) | F.col("live")).groupBy("row")
              .agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end", "owners", "repositories", "live"))).alias("spans")))
    empty = F.array().cast("array<struct<start: long, kind: int, end: long, owners: long, repositories: long, live: boolean>>")
    return found.select("row", "doc_id").join(judged, "row", "left").select("doc_id", F.coalesce("spans", empty).alias("spans"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

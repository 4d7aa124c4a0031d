"""Similarity digests of texts, made of their least probable byte windows.

Every window of ``WINDOW`` bytes has an entropy; how often an entropy occurs in the corpus tells how
common windows like it are. Where a window is the rarest of its neighbourhood for long enough, it
is a feature. Features go into a chain of small Bloom filters, 160 to each, so that a digest grows
with its text. Two digests are alike to the degree that their filters share more bits than chance explains.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, DoubleType

WINDOW = 32  # bytes
NEIGHBOURS = 32  # windows among which a feature must be the rarest
LEAST_WINS = 8  # neighbourhoods that it must win
LEVELS = 1024  # of entropy
LOW_ENTROPY = 0.3  # of the highest; repetitive windows say little about a text
BITS, HASHES, PER_FILTER = 2048, 5, 160
BYTES_AT_ONCE = 1 << 19

_TOP = WINDOW * np.log2(WINDOW)
_COUNTS = np.arange(WINDOW + 1)
_TERMS = np.round(np.concatenate(([0], _COUNTS[1:] * np.log2(_COUNTS[1:]))) * 1024).astype(np.int64)
_GAIN = np.diff(_TERMS, prepend=0)  # what the c-th equal byte adds to the sum of c log c


def window_levels(b: np.ndarray) -> np.ndarray:
    """Entropy of each window of the bytes as a level from 0 to LEVELS - 1."""
    ahead = np.ones(len(b), np.uint8)  # equal bytes in the window that starts here
    behind = np.ones(len(b), np.uint8)  # and in the one that ends here
    for k in range(1, WINDOW):
        same = (b[:-k] == b[k:]).view(np.uint8)
        ahead[:-k] += same
        behind[k:] += same
    # Sliding by a byte takes the first byte's term away and adds the new byte's.
    entered = np.cumsum(_GAIN[behind])
    left = np.concatenate(([0], np.cumsum(_GAIN[ahead])))
    repeated = (entered[WINDOW - 1:] - left[:len(b) - WINDOW + 1]) / 1024
    return np.clip((1 - repeated / _TOP) * LEVELS, 0, LEVELS - 1).astype(np.int16)


def _batches(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes of several texts in a row, and where each begins and the last ends. Short texts are
    repeated up to the length of two windows, so that each has windows."""
    parts, size = [], 0
    for t in texts:
        data = (t or "").encode("utf-8", "replace")
        if data and len(data) < 2 * WINDOW:
            data = (data * (2 * WINDOW))[:max(2 * WINDOW, len(data))]
        parts.append(data)
        size += len(data)
        if size >= BYTES_AT_ONCE:
            yield np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0] + [len(p) for p in parts])
            parts, size = [], 0
    if parts:
        yield np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0] + [len(p) for p in parts])


def entropy_ranks(docs: DataFrame, text: str = "text") -> list[int]:
    """Rank each entropy level by how many windows of the corpus have it, rarest first.

    Levels that are too repetitive come last. The list has LEVELS numbers; digests can be compared
    only if made with the same list, so keep it with them.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(LEVELS, np.int64)
        for frame in frames:
            for b, _ in _batches(list(frame.iloc[:, 0])):
                if len(b) >= WINDOW:
                    total += np.bincount(window_levels(b), minlength=LEVELS)
        yield pd.DataFrame({"level": np.flatnonzero(total), "n": total[total > 0]})

    counts = docs.select(text).mapInPandas(count, "level long, n long").groupBy("level").agg(F.sum("n").alias("n")).collect()
    seen = {r["level"]: r["n"] for r in counts}
    order = sorted(range(LEVELS), key=lambda v: (v < LOW_ENTROPY * LEVELS, seen.get(v, 0), v))
    ranks = [0] * LEVELS
    for rank, level in enumerate(order):
        ranks[level] = rank
    return ranks


def digests(texts: list[str | None], ranks: np.ndarray) -> list[bytes]:
    """The chained Bloom filters of each text; an empty text has none."""
    out: list[bytes] = []
    for b, bounds in _batches(texts):
        if not len(b):
            out += [b""] * (len(bounds) - 1)
            continue
        rank = ranks[window_levels(b)].astype(np.int64)
        for first, last in zip(bounds[:-1], bounds[1:]):
            out.append(_digest(b[first:last], rank[first:max(first, last - WINDOW + 1)]) if last > first else b"")
    return out


def _digest(b: np.ndarray, rank: np.ndarray) -> bytes:
    best = (rank << 32) | np.arange(len(rank))  # of equal ranks the leftmost wins
    for step in (1, 2, 4, 8, 16):  # minimum over 32 neighbours; fewer at the end
        best[:-step] = np.minimum(best[:-step], best[step:]) if len(best) > step else best[:-step]
    winners = best & 0xFFFFFFFF
    changes = np.flatnonzero(np.diff(winners, prepend=-1))
    wins = np.diff(changes, append=len(winners))
    chosen = winners[changes[wins >= min(LEAST_WINS, wins.max())]]
    windows = np.lib.stride_tricks.sliding_window_view(b, WINDOW)[chosen].copy().view(np.uint64)
    h = np.zeros(len(windows), np.uint64)
    for column in windows.T:
        h = (h ^ column) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
    _, first = np.unique(h, return_index=True)
    h = h[np.sort(first)]
    filters = np.zeros((-(-len(h) // PER_FILTER), BITS), bool)
    at = np.arange(len(h)) // PER_FILTER
    for k in range(HASHES):
        filters[at, (h >> np.uint64(9 + 11 * k)) & np.uint64(BITS - 1)] = True
    return np.packbits(filters, axis=1).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """From 0 to 1: for each filter of the shorter digest the best match in the other, averaged.

    Equal digests have 1, also two empty ones; an empty and another one have 0.
    """
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    x, y = (np.unpackbits(np.frombuffer(d, np.uint8).reshape(-1, BITS // 8), axis=1).astype(np.float32) for d in sorted((a, b), key=len))
    common, n, m = x @ y.T, x.sum(1)[:, None], y.sum(1)[None, :]
    most = np.minimum(n, m)
    chance = n * m / BITS
    score = np.clip((common - chance) / np.maximum(most - chance, 1e-6), 0, 1)
    weight = x.sum(1)
    return float((score.max(1) * weight).sum() / weight.sum())


def fingerprint(text: Column, ranks: list[int]) -> Column:
    """The digest of a text as binary; equal texts have equal digests, a null text has an empty one."""
    table = np.array(ranks, np.int32)

    @pandas_udf(BinaryType())
    def run(texts: pd.Series) -> pd.Series:
        return pd.Series(digests(list(texts), table), dtype=object)

    return run(text)


@pandas_udf(DoubleType())
def fingerprint_likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([likeness(x or b"", y or b"") for x, y in zip(a, b)], dtype="float64")

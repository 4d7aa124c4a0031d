"""Sets of hashed word shingles, computed for many texts at a time."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# Odd 64-bit multipliers: one for the bytes of a word, one for the words of a shingle, two for mixing.
BYTE, WORD = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
MIX = (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53)


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of BYTE and of its inverse modulo 2**64."""
    out = []
    for base in (BYTE, pow(BYTE, -1, 1 << 64)):
        factors = np.full(n, base, np.uint64)
        factors[0] = 1
        out.append(np.cumprod(factors, dtype=np.uint64))
    return out[0], out[1]


def _mix(h: np.ndarray) -> np.ndarray:
    for m in MIX:
        h = (h ^ (h >> np.uint64(33))) * np.uint64(m)
    return h ^ (h >> np.uint64(33))


def shingle_sets(texts: list[str | None], size: int = 5) -> list[np.ndarray]:
    """The sorted distinct 64-bit hashes of each text's shingles of ``size`` consecutive words.

    Words are what stands between white space, with A-Z in lower case. A text of fewer words has
    one shingle, all its words; a text without words has none.
    """
    data = [(t or "").encode("utf-8", "replace") for t in texts]
    b = np.frombuffer(b" ".join([*data, b" "]), np.uint8)
    space = (b == 32) | ((b >= 9) & (b <= 13))
    lower = b + np.where((b >= 65) & (b <= 90), 32, 0).astype(np.uint8)
    edges = np.flatnonzero(np.diff(space, prepend=True))
    starts, ends = edges[::2], edges[1::2]
    up, down = _powers(1 << max(21, int(len(b)).bit_length()))
    sums = np.zeros(len(b) + 1, np.uint64)
    np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * up[:len(b)], out=sums[1:])
    words = _mix((sums[ends] - sums[starts]) * down[starts])

    rolled = words.copy()
    for k in range(1, size):
        rolled = rolled[:-1] * np.uint64(WORD) + words[k:] if len(rolled) else rolled
    rolled = _mix(rolled)
    bounds = np.searchsorted(starts, np.cumsum([0] + [len(d) + 1 for d in data]))
    out = []
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first >= size:
            out.append(np.unique(rolled[first:last - size + 1]))
        else:
            short = np.array([last - first], np.uint64)
            for w in words[first:last]:
                short = short * np.uint64(WORD) + w
            out.append(_mix(short)[:int(last > first)])
    return out

"""Search over bit slices against plain integer arithmetic."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np

from fleetcost.llm import top_k

SCHEMA = "vec_id long, embedding array<float>, vector string"


def plain_version(rows, k, scale=64):
    usable = {i: np.floor(scale * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows
              if i is not None and v is not None and None not in v and np.isfinite(np.array(v, float)).all()}
    out = []
    for q, v in usable.items():
        if q % 20 == 0:
            scores = sorted((-int(w @ v), i) for i, w in usable.items() if i != q and len(w) == len(v))[:k]
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    return sorted(out)


def search(spark, rows, k):
    vectors = top_k.quantised(spark.createDataFrame([(i, v, "clash") for i, v in rows], SCHEMA), 64)
    found = top_k.top_k(top_k.bit_sliced_index(vectors), vectors.where("vec_id % 20 = 0"), k)
    return sorted(tuple(r) for r in found.collect())


def test_results_equal_plain_arithmetic(spark, monkeypatch):
    rng = random.Random(6)
    vector = lambda n, size=1.0: [rng.uniform(-size, size) for _ in range(n)]
    common = vector(8)
    rows = [(i, common if i % 3 == 0 else vector(8, rng.choice([0.1, 1, 30]))) for i in range(400)]
    rows += [(1000 + i, vector(3)) for i in range(45)] + [(2000, []), (2001, []), (2020, [0.0] * 5), (-40, [0.0] * 8)]
    rows += [(3000, None), (3020, [None] * 8), (3040, [float("nan")] * 8), (3060, [float("inf")] * 8), (None, common)]
    expected = plain_version(rows, 20)
    assert search(spark, rows, 20) == expected
    monkeypatch.setattr(top_k, "ROWS_IN_BLOCK", 70)
    monkeypatch.setattr(top_k, "QUERIES_TOGETHER", 5)
    assert search(spark, rows + rows[:50], 20) == expected  # repeated rows change nothing
    assert search(spark, rows[:7], 20) == plain_version(rows[:7], 20)


def test_no_vectors(spark):
    assert search(spark, [], 3) == [] and search(spark, [(20, None)], 3) == []


def test_slices_add_up():
    rng = np.random.default_rng(1)
    numbers = rng.integers(0, 1000, (37, 128))
    columns = defaultdict(list)
    for n in numbers:
        for bit in range(10):
            columns[bit].append(np.packbits((n >> bit & 1).astype(bool), bitorder="little").view(np.uint64)[None])
    total = sum(np.unpackbits(t.view(np.uint8), bitorder="little").astype(int) << w for w, t in enumerate(top_k.add_slices(columns)))
    assert total.tolist() == numbers.sum(axis=0).tolist()

"""Suggested names against a comparison of all pairs."""

from __future__ import annotations

import random
from collections import Counter

from fleetcost.plans.spelling import suggest_recodes


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_suggestions_match_all_pairs(spark):
    # Made-up names: misspellings of a few words, some short, empty, padded or not ASCII.
    rng = random.Random(5)
    names = ["Škodovka", "Halden", "Petrol", "Diesel", "abc", "ABC", "abd", "", " ", "Hal den", "aaaaaaaa", "Łódźmobil"]
    for word in ["Škodovka", "Halden", "Petrol", "aaaaaaaa", "Łódźmobil"] * 8:
        letters = list(word)
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(letters))
            letters[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "ź", "el"])
        names.append("".join(letters))
    values = [n for n in names for _ in range(rng.randint(1, 4))]
    cars = spark.createDataFrame([(i, v, None, "Petrol") for i, v in enumerate(values)], "car_id int, producer string, model string, fuel_type string")

    count, plain = Counter(values), lambda v: "".join(v.lower().split())
    expected = []
    for v in count:
        alike = [(edits(plain(v), plain(o)), -count[o], o.encode()) for o in count if count[o] > count[v]
                 and edits(plain(v), plain(o)) <= (2 if min(len(plain(v)), len(plain(o))) >= 5 else 0)]
        if alike:
            e, n, o = min(alike)
            expected.append(("producer", v, count[v], o.decode(), -n, e))
    got = [tuple(r) for r in suggest_recodes(cars).collect()]
    assert len(expected) > 20 and {r[5] for r in expected} == {0, 1, 2} and sorted(got) == sorted(expected)

"""Near texts equal brute-force edit distance."""

from __future__ import annotations

import random

from nearscore.operators.near_text import near_texts


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_texts_equal_brute_force(spark):
    rng = random.Random(2)
    left = ["", "a", "ab", "é", "harbour town", "x" * 900, *("".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(60))]
    right = ["", "b", "harbor towm", "x" * 898, "x" * 897, *("".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(60))]
    found = near_texts(
        spark.createDataFrame([(t,) for t in [*left, None]], "a string"), spark.createDataFrame([(t,) for t in [*right, None]], "b string"), "a", "b"
    ).collect()
    assert len(found) == len({r[:2] for r in found})
    assert {tuple(r) for r in found} == {(a, b, edits(a, b)) for a in left for b in right if edits(a, b) <= 2}

"""Hard negatives against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from kestrel.llm import hard_negatives
from kestrel.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, row int"


def all_pairs(rows, anchors, positives=5, negatives=3):
    usable = {
        number: (label, [math.floor(256 * float(np.float32(x))) for x in vector])
        for number, vector, label in rows
        if number is not None and label is not None and vector and all(x is not None and math.isfinite(x) for x in vector)
    }
    out = []
    for anchor in filter(anchors, usable):
        label, own = usable[anchor]
        scored = sorted(
            (-sum(a * b for a, b in zip(own, vector)), number, other)
            for number, (other, vector) in usable.items()
            if number != anchor and len(vector) == len(own)
        )
        for positive, positive_id, _ in [x for x in scored if x[2] == label][:positives]:
            fits = [x for x in scored if x[2] != label and -50 * positive <= -100 * x[0] <= -95 * positive]
            for rank, (score, number, _) in enumerate(fits[:negatives], 1):
                out.append((anchor, positive_id, rank, number, -positive, -score))
    return sorted(out)


def mined(spark, rows, condition):
    table = spark.createDataFrame([(*row, "own", 1) for row in rows], SCHEMA)
    return sorted(map(tuple, mine_hard_negatives(table, condition).collect()))


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_VECTORS", 600)
    monkeypatch.setattr(hard_negatives, "LEAF", 8)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 6))
    vectors = centres[rng.integers(12, size=1100)] + rng.normal(size=(1100, 6)) * 0.15
    vectors[200:500] = vectors[200]  # many equal vectors
    vectors *= rng.uniform(0.5, 2, (1100, 1)).round(1)
    rows = [(n, vector.tolist(), int(rng.integers(4))) for n, vector in enumerate(vectors)]
    rows += [(2000, None, 1), (2010, [1.0] * 6, None), (2020, [float("nan")] * 6, 1), (2030, [None] * 6, 1), (None, [1.0] * 6, 1)]
    rows += [(2040, [], 1), (2050, [1.0, 2.0], 1), (2060, [1.0, 2.5], 1), (2070, [1.0, 1.0], 2), (2080, [0.0] * 6, 1)]
    got = mined(spark, rows, F.col("vec_id") % 10 == 0)
    assert got == all_pairs(rows, lambda n: n % 10 == 0)
    assert len(got) > 1000


def test_the_tree_passes_over_most_rows():
    rng = np.random.default_rng(1)
    rows = np.floor(np.repeat(rng.normal(size=(40, 8)) * 1000, 100, 0) + rng.normal(size=(4000, 8)) * 10)
    lifted, square = hard_negatives.lift(rows)
    order, tree = hard_negatives.build_tree(lifted, leaf=64)
    assert sorted(order) == list(range(4000))
    seen = []

    class Counted(np.ndarray):
        def __getitem__(self, part):
            seen.append(part.stop - part.start)
            return np.asarray(self)[part]

    index = tree | {"vectors": rows[order].view(Counted), "ids": order, "labels": np.zeros(4000, int), "square": square}
    asked = {"ids": np.array([0]), "labels": np.array([0]), "vectors": rows[:1]}
    scores = rows[1:] @ rows[0]
    best, ids = hard_negatives.search_tree(index, asked, np.full((1, 1), np.sort(scores)[-9]), np.full((1, 1), np.inf), True, 3)
    assert best[0, 0].tolist() == np.sort(scores)[::-1][:3].tolist()
    assert sum(seen) < 2000


def test_repeated_ids_and_empty_tables(spark):
    rows = [(50, [1.0], 1), (50, [1.0], 1), (50, [3.0], 2), (1, [2.0], 1), (1, [2.0], 1), (2, [1.5], 2), (2, [1.5], 2)]
    assert mined(spark, rows, F.col("vec_id") == 50) == [(50, 1, 1, 2, 131072, 98304)]
    assert mined(spark, [], F.col("vec_id") == 50) == []
    assert mined(spark, [(1, [2.0], 1)], F.col("vec_id") == 1) == []

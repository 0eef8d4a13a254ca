from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tidyfeed.llm import hard_negatives as miner
from tidyfeed.llm.hard_negatives import hard_negatives

VECTORS = "vec_id long, embedding array<float>, label int"


def by_all_pairs(rows, every, k=5):
    """What a search over all pairs gives."""
    whole = {
        i: ([math.floor(x * 256) for x in v], label)
        for i, v, label in rows
        if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)
    }
    result = set()
    for anchor in (i for i in whole if i % every == 0):
        vector, label = whole[anchor]
        scores = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for i, (v, other) in whole.items() if i != anchor)
        for positive, p, _ in [(-s, i, o) for s, i, o in scores if o == label][:k]:
            hard = [(-s, i) for s, i, o in scores if o != label and 80 * positive <= -100 * s <= 100 * positive]
            result |= {(anchor, p, rank, i, positive, s) for rank, (s, i) in enumerate(hard[:k], 1)}
    return result


@pytest.mark.parametrize("spread", [0.05, 2.0])
def test_equals_all_pairs(spark, monkeypatch, spread):
    """Close vectors are found through their coordinate ranges, scattered ones by whole buckets."""
    monkeypatch.setattr(miner, "ANCHORS_AT_ONCE", 40)
    draw = random.Random(7)
    centres = [[draw.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(1200):
        centre = draw.choice(centres)
        rows.append((i, [c * draw.choice([1, 1, 3]) + draw.gauss(0, spread) for c in centre], draw.randint(0, 3)))
    rows += [(2000 + i, centres[0], i % 3) for i in range(60)]  # ties
    found = hard_negatives(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 10 == 0)
    assert {tuple(r) for r in found.collect()} == by_all_pairs(rows, 10)


def test_odd_rows(spark):
    rows = [
        (0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [0.9, 0.0], 1), (2, [0.8, 0.0], 2), (2, [0.8, 0.0], 2),
        (3, None, 2), (4, [], 2), (5, [0.8, None], 2), (6, [float("nan"), 0.0], 2), (7, [float("inf"), 0.0], 2),
        (8, [0.85, 0.0], None), (None, [0.8, 0.0], 2), (9, [0.0, 0.0], 1), (11, [0.8], 3),
    ]
    vectors = spark.createDataFrame(rows, VECTORS).withColumn("search", F.lit("x")).withColumn("row", F.lit(1))
    found = hard_negatives(vectors, F.col("vec_id") == 0).collect()
    # Zero is a positive's score too, and only zero lies within 80 % of it.
    assert sorted(tuple(r) for r in found) == [(0, 1, 1, 2, 230 * 256, 204 * 256), (0, 1, 2, 11, 230 * 256, 204 * 256)]
    assert hard_negatives(vectors.limit(0), F.col("vec_id") == 0).count() == 0

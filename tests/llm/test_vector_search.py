from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from tidyfeed.llm import vector_search
from tidyfeed.llm.vector_search import top_k

VECTORS = "vec_id long, embedding array<float>"


def by_brute_force(rows, k):
    whole = {i: [math.floor(x * 256) for x in v] for i, v in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    best = set()
    for q in (i for i in whole if i % 5 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)
        best |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)}
    return best


def test_results_equal_all_pairs_over_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERIES_AT_ONCE", 15)
    monkeypatch.setattr(vector_search, "QUERY_TILE", 8)
    monkeypatch.setattr(vector_search, "CANDIDATE_TILE", 5)
    draw = random.Random(3)
    # Steps of 1/4 give many ties.
    rows = [(i, [draw.randint(-4, 4) / 4 for _ in range(3)]) for i in range(120)]
    rows += [(200, None), (205, []), (210, [None, 1.0, 1.0]), (215, [float("nan"), 0.0, 0.0]), (220, [float("inf"), 0.0, 0.0])]
    found = top_k(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 5 == 0, k=5)
    assert {tuple(r) for r in found.collect()} == by_brute_force(rows, 5)


def test_few_repeated_and_no_rows(spark):
    rows = [(0, [1.0]), (0, [1.0]), (1, [2.0]), (1, [2.0]), (None, [9.0])]
    vectors = spark.createDataFrame(rows, VECTORS).withColumns({"is_query": F.lit("mine"), "id": F.lit("mine"), "v": F.lit("mine")})
    assert [tuple(r) for r in top_k(vectors, F.col("vec_id") % 5 == 0).collect()] == [(0, 1, 1, 256 * 512)]
    assert top_k(vectors.limit(0), F.col("vec_id") % 5 == 0).count() == 0

"""Exact vector search against brute force."""

import math
import random

import pytest

from pressroom.llm import vector_topk


def brute_force(vectors, queries, k):
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for q in queries:
        if q in whole:
            scores = [(-sum(map(int.__mul__, whole[q], v)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q])]
            found |= {(q, rank, i, max(-(1 << 63), min((1 << 63) - 1, -s))) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return found


@pytest.mark.parametrize("scale", [1.0, 1e6])
def test_matches_brute_force_with_ties_and_odd_vectors(spark, monkeypatch, scale):
    monkeypatch.setattr(vector_topk, "VECTOR_BLOCK", 32)
    monkeypatch.setattr(vector_topk, "QUERY_BLOCK", 5)
    rng = random.Random(1)
    vectors = [(i, [rng.uniform(-scale, scale) for _ in range(6)]) for i in range(200)]
    vectors += [(i, vectors[0][1]) for i in range(200, 260)]
    vectors += [(300, None), (310, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (320, [math.nan] * 6), (330, [math.inf] * 6), (340, [1.0, 2.0]), (350, [3.0, -4.0])]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<double>").repartition(5)
    rows = vector_topk.top_k(frame, frame.where("vec_id % 10 = 0"), k=7).collect()
    assert {(r.query_id, r["rank"], r.vec_id, r.score) for r in rows} == brute_force(vectors, range(0, 400, 10), 7)


def test_empty_table(spark):
    frame = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert vector_topk.top_k(frame, frame).count() == 0


def test_query_blocks_are_not_broadcast(spark):
    frame = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(40)], "vec_id long, embedding array<double>")
    plan = vector_topk.top_k(frame, frame.where("vec_id % 10 = 0"), k=3)._jdf.queryExecution().executedPlan().toString()
    scored = [line for line in plan.splitlines() if "Join" in line and "salt" in line]
    assert scored and not any("Broadcast" in line for line in scored)

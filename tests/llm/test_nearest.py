"""Nearest neighbours by multi-index hashing, against a full comparison."""

from __future__ import annotations

import numpy as np

from tidemark.llm import nearest
from tidemark.llm.nearest import nearest_vectors

SCHEMA = "vec_id long, embedding array<float>"


def test_recall_against_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_NUMBERS", 16 * 200)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 40)
    draw = np.random.default_rng(4)
    vectors = np.vstack([draw.normal(size=(2500, 16)), draw.normal(size=(20, 16)).repeat(25, axis=0) + draw.normal(size=(500, 16)) * 0.1]).astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA)
    found = nearest_vectors(frame, frame.filter("vec_id % 25 = 0")).toPandas()
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    hits = 0
    for query, rows in found.groupby("query_id"):
        rows = rows.sort_values("rank")
        cosines = unit @ unit[query]
        assert np.allclose(rows["score"], cosines[rows["vec_id"]], atol=1e-12) and list(rows["rank"]) == [1, 2, 3, 4, 5]
        cosines[query] = -2
        hits += len(set(np.argsort(-cosines)[:5]) & set(rows["vec_id"]))
    assert len(found) == 120 * 5 and hits >= 0.95 * len(found)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [
        (1, [1.0, 0.0]), (2, [2.0, 0.0]), (3, [2.0, 0.0]), (3, [2.0, 0.0]), (4, [0.0, 1.0]), (5, [-1.0, 0.0]), (6, [0.0, 0.0]), (7, None), (8, [nan, 1.0]),
        (9, [inf, 1.0]), (10, [None, 1.0]), (11, []), (12, [1.0, 0.0, 0.0]), (None, [1.0, 0.0]),
    ]
    frame = spark.createDataFrame(rows, SCHEMA).selectExpr("*", "7 as score", "8 as width", "9 as id")
    found = nearest_vectors(frame, frame, k=3)
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in found.collect()} == {
        (1, 1): (2, 1.0), (1, 2): (3, 1.0), (1, 3): (4, 0.0), (2, 1): (1, 1.0), (2, 2): (3, 1.0), (2, 3): (4, 0.0),
        (3, 1): (1, 1.0), (3, 2): (2, 1.0), (3, 3): (4, 0.0), (4, 1): (1, 0.0), (4, 2): (2, 0.0), (4, 3): (3, 0.0),
        (5, 1): (4, 0.0), (5, 2): (1, -1.0), (5, 3): (2, -1.0),
    }
    assert nearest_vectors(frame.limit(0), frame).count() == nearest_vectors(frame, frame.limit(0)).count() == 0

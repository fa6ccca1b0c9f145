"""Nearest neighbours against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from pricewise.llm import neighbours
from pricewise.llm.neighbours import CentroidGraph, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>"


def plain(rows, k, every):
    usable = [(i, np.array(v, np.float32).astype(float)) for i, v in rows if i is not None and v and None not in v and np.isfinite(v).all() and any(v)]
    out = []
    for i, v in usable:
        if i % every == 0:
            near = sorted((-round(float(v @ w), 9), j) for j, w in usable if j != i)[:k]
            out += [(i, rank + 1, j) for rank, (_, j) in enumerate(near)]
    return sorted(out)


def test_odd_vectors_ties_and_copies(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-3, 4, 6).astype(float).tolist()) for i in range(300)]
    rows += [(1000 + i, [1.0, 2.0, 0.0, 0.0, 0.0, 1.0]) for i in range(300)]
    rows += [(2000, None), (2010, [0.0] * 6), (2020, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2030, [float("nan")] + [1.0] * 5), (None, [1.0] * 6), (2040, [float("inf")] * 6), (2050, [])]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0, k=20)
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found.collect()) == plain(rows, 20, 10)


def test_fewer_candidates_than_asked_and_no_rows(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 1.0]), (2, [-1.0, 0.0])]
    found = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 2.0), (0, 2, 2, -1.0)]
    assert nearest_neighbours(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0).collect() == []


def test_recall_holds_with_many_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_ROWS", 5)  # as many lists as a table of 240,000 vectors has
    vectors = np.random.default_rng(7).normal(size=(6000, 48))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    docs = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(docs, F.col("vec_id") % 40 == 0, k=20).collect()}
    scores = vectors[::40] @ vectors.T
    scores[np.arange(150), np.arange(0, 6000, 40)] = -1
    best = np.argsort(-scores, axis=1)[:, :20]
    assert np.mean([(40 * q, int(v)) in found for q, own in enumerate(best) for v in own]) > 0.9


def test_graph_finds_near_centroids():
    rng = np.random.default_rng(2)
    centroids, vectors = rng.normal(size=(2000, 16)), rng.normal(size=(200, 16))
    away = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    got = np.zeros_like(away, bool)
    for row, found in CentroidGraph(centroids).search(vectors, 10, 100.0):
        got[row, found] = True
    best = np.argsort(away, axis=1)[:, :10]
    assert np.take_along_axis(got, best, 1).mean() > 0.9

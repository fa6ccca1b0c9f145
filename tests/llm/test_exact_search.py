"""Exact search by inner product against products with every row."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewise.llm import exact_search, queries
from pricewise.llm.exact_search import exact_neighbours

SCHEMA = "vec_id bigint, vector array<bigint>"


def by_brute_force(rows, asks, k):
    """All answers from Python's whole numbers."""
    answers = []
    for query, own in {i: v for i, v in rows if asks(i)}.items():
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in rows if i != query)
        answers += [(query, rank + 1, i, -score) for rank, (score, i) in enumerate(scores[:k])]
    return sorted(answers)


def found(spark, rows, every, k):
    return sorted(tuple(r) for r in exact_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % every == 0, k).collect())


@pytest.mark.parametrize("largest", [100, 10_000, 3_000_000])
def test_answers_equal_brute_force(spark, monkeypatch, largest):
    monkeypatch.setattr(exact_search, "RING_ROWS", 16)
    monkeypatch.setattr(exact_search, "RINGS_AT_ONCE", 4)
    monkeypatch.setattr(exact_search, "QUERY_BYTES", 4_000)
    rng = np.random.default_rng(3)
    centres = rng.integers(-largest, largest, (9, 6))
    vectors = np.concatenate((centres[rng.integers(0, 9, 500)] + rng.integers(-9, 9, (500, 6)), np.repeat(centres[:1], 90, axis=0), np.zeros((9, 6), int)))
    rows = [(int(i) - 300, [int(x) for x in v]) for i, v in zip(rng.permutation(len(vectors)), vectors)]
    assert found(spark, rows, 7, 5) == by_brute_force(rows, lambda i: i % 7 == 0, 5)


def test_few_and_odd_rows(spark):
    rows = [(0, [1, 2]), (1, [3, 4]), (2, [3, 4])]
    odd = [(None, [9, 9]), (4, None), (5, [9, None]), (6, [9, 9, 9]), (8, [])]
    assert found(spark, rows + odd, 2, 5) == by_brute_force(rows, lambda i: i % 2 == 0, 5)
    assert found(spark, [(0, [1, 2])], 1, 5) == []
    assert found(spark, [], 1, 5) == []
    assert found(spark, [(1, [1, 2]), (3, [1, 2])], 2, 5) == []


def test_a_repeated_id_is_one_query_and_no_answer_to_itself(spark):
    assert found(spark, [(0, [5, 5]), (0, [5, 5]), (1, [1, 0]), (1, [1, 0])], 2, 5) == [(0, 1, 1, 5), (0, 2, 1, 5)]


def test_vectors_too_long_for_exact_products_are_refused(spark):
    with pytest.raises(ValueError):
        found(spark, [(0, [2**27]), (1, [1])], 2, 5)


def test_rings_that_cannot_hold_better_rows_are_not_read():
    rng = np.random.default_rng(1)
    centres = np.eye(8) * 100
    pivots = exact_search.Pivots(np.column_stack((centres, np.zeros(8))), 110.0**2)
    near = []
    for p in range(8):
        own = np.round(centres[p] + rng.normal(0, 2, (50, 8)))
        away = pivots.away(own)[:, p]
        near.append(exact_search.Ring(p, away.min(), away.max(), np.arange(50) + 50 * p, own))
    search = exact_search.Search(pivots, 5, np.array([-1]), centres[:1], np.array([-np.inf]), np.array([0]))
    read, search.read = [], lambda ring, queries, read_=search.read: (read.append(ring.pivot), read_(ring, queries))
    search.expand(near)
    assert read == [0]


def test_embeddings(spark, sf_dir):
    table = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding").toPandas()
    vectors = np.floor(256 * np.stack(table.embedding).astype(np.float64)).astype(np.int64)
    ids = table.vec_id.to_numpy()
    expected = []
    for at in np.flatnonzero(ids % 50 == 0):
        scores = vectors @ vectors[at]
        order = [x for x in np.lexsort((ids, -scores)) if x != at][:5]
        expected += [(int(ids[at]), rank + 1, int(ids[x]), int(scores[x])) for rank, x in enumerate(order)]
    assert sorted(tuple(r) for r in queries.nearest_vectors(spark, sf_dir).collect()) == sorted(expected)

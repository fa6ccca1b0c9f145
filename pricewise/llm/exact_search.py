"""Exact nearest rows by inner product, from an index of distances to pivots.

Every vector is keyed by its nearest pivot and its distance from it, and the index
is sorted by that key. Neighbouring rows form a ring around their pivot. By the
triangle inequality no row of a ring is nearer to a query than the difference
between the query's own distance from the pivot and the ring's, which bounds the
products there. A query takes the rings in the order of their bounds and stops at
the first one that cannot hold anything better than what it has found.

One part more gives all vectors the same length, so that the largest product is
the least distance. The vectors are whole numbers, so that products are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .neighbours import balanced_centroids
from .store import stored

RING_ROWS = 1_024
RINGS_AT_ONCE = 16
MOST_PIVOTS, SAMPLE_PER_PIVOT = 64, 64  # pivots are fitted on so many vectors each
QUERY_BYTES = 32 << 20  # of the queries that are sent to every task at once
CELLS = 1 << 20  # products held at once


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)


@dataclass
class Pivots:
    """``longest`` is the largest squared length of all vectors."""

    points: np.ndarray
    longest: float

    def away(self, vectors: np.ndarray) -> np.ndarray:
        """Distance of each vector, made as long as the longest one by a last part, from each pivot."""
        return self._distances(np.column_stack((vectors, np.sqrt(np.maximum(self.longest - (vectors**2).sum(axis=1), 0)))))

    def away_from_queries(self, queries: np.ndarray) -> np.ndarray:
        """The same for queries, stretched to that length instead, which keeps their order of products."""
        lengths = np.sqrt((queries**2).sum(axis=1, keepdims=True))
        stretched = queries * (np.sqrt(self.longest) / np.maximum(lengths, 1))
        return self._distances(np.column_stack((stretched, np.zeros(len(queries)))))

    def _distances(self, own: np.ndarray) -> np.ndarray:
        squares = (own**2).sum(axis=1, keepdims=True) + (self.points**2).sum(axis=1) - 2 * own @ self.points.T
        return np.sqrt(np.maximum(squares, 0))

    def most(self, lengths: np.ndarray, gap: np.ndarray) -> np.ndarray:
        """The largest product of queries of these lengths with vectors at least ``gap`` away, with room for rounding."""
        return (2 * self.longest - gap**2) * lengths / (2 * np.sqrt(self.longest)) + 1e-6 * self.longest


@dataclass
class Ring:
    pivot: int
    near: float
    far: float
    ids: np.ndarray
    vectors: np.ndarray


def rings(batches: Iterator[pa.RecordBatch], dimension: int) -> Iterator[Ring]:
    """Runs of sorted rows (``pivot``, ``distance``, ``id``, ``vector``) around one pivot."""
    for batch in batches:
        pivot, distance, ids = (batch.column(name).to_numpy() for name in ("pivot", "distance", "id"))
        vectors = _matrix(batch.column("vector"), dimension)
        edges = np.union1d(np.flatnonzero(np.diff(pivot)) + 1, np.arange(0, len(pivot) + RING_ROWS, RING_ROWS).clip(max=len(pivot)))
        for a, b in zip(edges[:-1], edges[1:]):
            yield Ring(int(pivot[a]), distance[a:b].min(), distance[a:b].max(), ids[a:b], vectors[a:b])


class Search:
    """The best ``k`` rows found so far for each of several queries.

    ``scores`` and ``ids`` start with the last of ``k`` rows known to exist, or -inf:
    only rows at least as good can be among the best.
    """

    def __init__(self, pivots: Pivots, k: int, own: np.ndarray, vectors: np.ndarray, score: np.ndarray, last: np.ndarray):
        self.pivots, self.k, self.own, self.vectors = pivots, k, own, vectors
        self.lengths, self.away = np.sqrt((vectors**2).sum(axis=1)), pivots.away_from_queries(vectors)
        self.score, self.last = score.copy(), last.copy()
        self.found = [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]

    def expand(self, near: list[Ring]) -> None:
        """Read ``near``, each query from the ring of its highest bound on, until none can hold better rows."""
        pivot = [ring.pivot for ring in near]
        gap = np.maximum(np.array([r.near for r in near]) - self.away[:, pivot], self.away[:, pivot] - np.array([r.far for r in near]))
        most = self.pivots.most(self.lengths[:, None], np.maximum(gap, 0))
        order = np.argsort(-most, axis=1)
        for step in range(len(near)):
            ring = order[:, step]
            left = np.flatnonzero(most[np.arange(len(ring)), ring] >= self.score)
            if not len(left):
                return
            for r in np.unique(ring[left]):
                self.read(near[r], left[ring[left] == r])

    def read(self, ring: Ring, queries: np.ndarray) -> None:
        """Offer all rows of a ring to some queries."""
        # Products and their partial sums are whole numbers up to ``longest``.
        exact = np.float32 if self.pivots.longest < 2**24 else np.float64
        rows, at_once = ring.vectors.astype(exact).T, max(1, CELLS // len(ring.ids))
        for a in range(0, len(queries), at_once):
            own = queries[a : a + at_once]
            scores = self.vectors[own].astype(exact) @ rows
            query, place = np.nonzero(scores >= self.score[own, None])
            score, query, ids = scores[query, place].astype(np.float64), own[query], ring.ids[place]
            fit = ((score > self.score[query]) | (ids <= self.last[query])) & (ids != self.own[query])
            if fit.any():
                self._keep(query[fit], ids[fit], score[fit], own)

    def _keep(self, query: np.ndarray, ids: np.ndarray, score: np.ndarray, touched: np.ndarray) -> None:
        held = np.isin(self.found[0], touched)
        query, ids, score = (np.concatenate((old[held], new)) for old, new in zip(self.found, (query, ids, score)))
        order = np.lexsort((ids, -score, query))
        query, ids, score = query[order], ids[order], score[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k - 1
        self.score[query[last]], self.last[query[last]] = score[last], ids[last]
        self.found = [np.concatenate((old[~held], new[rank < self.k])) for old, new in zip(self.found, (query, ids, score))]


def exact_neighbours(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows with the largest inner product with each query row, all rows compared or ruled out.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; rows for which
    ``is_query`` holds are the queries. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id``, ``score``; ties go to the smaller id. Rows without an id or vector,
    with null parts, or not of the commonest length take no part. Rows that repeat a
    query's id are not among its answers, and repeated queries are answered once.
    Squared lengths from 2**53 on raise an error, as products would not be exact.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("id"), F.col("vector").cast("array<bigint>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = rows.filter("id is not null and vector is not null").filter(F.forall("vector", F.isnotnull))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    sizes = rows.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("rows"), F.max(length).alias("longest"))
    common = sizes.orderBy(F.desc("rows"), "n").first()
    if common is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    if common.longest >= 2**53:
        raise ValueError("vectors are too long for exact products")
    dimension, longest = common.n, max(common.longest, 1.0)
    rows = rows.filter(F.size("vector") == dimension)

    n_pivots = max(1, min(MOST_PIVOTS, common.rows // (2 * RING_ROWS)))
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_PER_PIVOT * n_pivots).select("vector").toArrow().column(0).combine_chunks()
    own = _matrix(sample, dimension)
    own = np.column_stack((own, np.sqrt(np.maximum(longest - (own**2).sum(axis=1), 0))))
    pivots = Pivots(balanced_centroids(own, min(n_pivots, len(own))), longest)
    shared = spark.sparkContext.broadcast(pivots)

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            away = shared.value.away(_matrix(batch.column("vector"), dimension))
            nearest = away.argmin(axis=1)
            added = [pa.array(nearest.astype(np.int32)), pa.array(away[np.arange(len(away)), nearest])]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "pivot", "distance"])

    keyed = rows.mapInArrow(key, "id bigint, vector array<bigint>, asks boolean, pivot int, distance double")
    parts = -(-common.rows // (RING_ROWS * RINGS_AT_ONCE // 2))
    index = stored(keyed.repartitionByRange(parts, "pivot", "distance", "id").sortWithinPartitions("pivot", "distance", "id"))

    def begin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each query with the last of the best ``k`` rows of the ring that it lies in itself."""
        for batch in batches:
            asks = batch.column("asks").to_numpy(zero_copy_only=False)
            asking = set(batch.column("id").to_numpy()[asks].tolist())
            for ring in rings([batch], dimension):
                own = np.array([i for i, x in enumerate(ring.ids.tolist()) if x in asking], np.int64)
                if len(own):
                    search = Search(shared.value, k, ring.ids[own], ring.vectors[own], np.full(len(own), -np.inf), np.zeros(len(own), np.int64))
                    search.read(ring, np.arange(len(own)))
                    vectors = pa.ListArray.from_arrays(pa.array(np.arange(len(own) + 1) * dimension, pa.int32()), pa.array(ring.vectors[own].astype(np.int64).ravel()))
                    yield pa.RecordBatch.from_arrays([pa.array(ring.ids[own]), vectors, pa.array(search.score), pa.array(search.last)], ["id", "vector", "score", "last"])

    queries = stored(index.mapInArrow(begin, "id bigint, vector array<bigint>, score double, last bigint").dropDuplicates(["id"]))
    rounds = -(-queries.count() * 8 * (dimension + len(pivots.points) + 3) // QUERY_BYTES)
    found = []
    for number in range(rounds):
        asked = queries.filter(F.pmod(F.xxhash64("id"), F.lit(rounds)) == number).toArrow().combine_chunks()
        if not asked.num_rows:
            continue
        ids, score, last = (asked.column(name).to_numpy() for name in ("id", "score", "last"))
        sent = spark.sparkContext.broadcast((ids, _matrix(asked.column("vector").combine_chunks(), dimension), score, last))

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            search, near = Search(shared.value, k, *sent.value), []
            for ring in rings(batches, dimension):
                near.append(ring)
                if len(near) == RINGS_AT_ONCE:
                    search.expand(near)
                    near = []
            if near:
                search.expand(near)
            query, ids, score = search.found
            yield pa.RecordBatch.from_arrays([pa.array(search.own[query]), pa.array(ids), pa.array(score.astype(np.int64))], ["query_id", "vec_id", "score"])

        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = index.mapInArrow(run, "query_id bigint, vec_id bigint, score bigint").withColumn("rank", F.row_number().over(best))
        found.append(stored(ranked.filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")))
        sent.unpersist()
    answers = found[0] if found else spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    for more in found[1:]:
        answers = answers.unionByName(more)
    return answers

"""Approximate nearest neighbours by inner product, from balanced posting lists.

Vectors are dealt to the lists of their nearest centroids; one near a boundary goes
to several. A query reads the lists of all centroids up to a certain ratio of its
distance from the nearest one, and its exact products with their vectors decide.
Both find centroids through a graph that is searched in memory. The ratio depends on
the table: some queries are compared with all vectors, and it is the least one whose
lists hold ``RECALL`` of their neighbours.

Equal vectors are one node with its smallest ids, so copies cost nothing further.
A list too long for one task is searched in chunks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .components import join_spread
from .store import stored

LIST_ROWS = 200  # vectors for each centroid, before boundary copies
MOST_LISTS = 8_192
SAMPLE_PER_LIST = 8  # vectors that centroids are fitted on
COPIES, COPY_RATIO = 4, 1.15  # lists of one vector, and their distance against the nearest
LEAST_LISTS = 16  # that a query reads, however far they are
RECALL, RECALL_QUERIES = 0.97, 256
CHUNK = 4_096


class CentroidGraph:
    """Centroids, each linked to its ``degree`` nearest ones and to a few others, for best-first search."""

    def __init__(self, centroids: np.ndarray, degree: int = 24, beam: int = 96):
        self.centroids, self.norms = centroids, (centroids**2).sum(axis=1)
        n = len(centroids)
        self.beam = beam
        degree = min(degree, n)
        near = np.empty((n, degree), np.int64)
        for a in range(0, n, 1024):
            away = self.norms - 2 * centroids[a : a + 1024] @ centroids.T
            near[a : a + 1024] = np.argpartition(away, degree - 1, axis=1)[:, :degree]
        far = np.random.default_rng(5).integers(0, n, (n, 4))
        self.links = np.concatenate((near, far), axis=1)
        self.entries = np.linspace(0, n - 1, min(beam, n)).astype(np.int64)

    def search(self, vectors: np.ndarray, most: int, ratio: float, least: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (vector, centroid): the ``least`` nearest centroids, and up to ``most`` not over ``ratio`` times as far as the first."""
        width = min(max(self.beam, most), len(self.centroids))
        for a in range(0, len(vectors), 256):
            own = vectors[a : a + 256]
            rows = np.arange(len(own))[:, None]
            products = own @ self.centroids[self.entries].T
            beam = np.broadcast_to(self.entries, (len(own), len(self.entries)))
            away = self.norms[beam] - 2 * products
            opened = np.zeros((len(own), len(self.centroids)), bool)
            seen = opened.copy()
            seen[:, self.entries] = True
            while True:
                order = np.argsort(away, axis=1, kind="stable")[:, :width]
                beam, away = np.take_along_axis(beam, order, 1), np.take_along_axis(away, order, 1)
                closed = np.where(opened[rows, beam] | np.isinf(away), np.inf, away)
                best = np.argsort(closed, axis=1, kind="stable")[:, :8]
                if np.isinf(closed[rows, best]).all():
                    break
                chosen = beam[rows, best]
                opened[rows, chosen] = True
                fresh = np.sort(self.links[chosen].reshape(len(own), -1), axis=1)
                again = seen[rows, fresh]
                again[:, 1:] |= fresh[:, 1:] == fresh[:, :-1]
                seen[rows, fresh] = True
                distance = self.norms[fresh] - 2 * np.einsum("ij,ikj->ik", own, self.centroids[fresh])
                beam, away = np.concatenate((beam, fresh), axis=1), np.concatenate((away, np.where(again, np.inf, distance)), axis=1)
            away = np.maximum(away + (own**2).sum(axis=1, keepdims=True), 0)[:, :most]
            row, place = np.nonzero((away <= ratio**2 * away[:, :1] + 1e-9) | (np.arange(away.shape[1]) < least))
            yield row + a, beam[row, place]

    def ratios(self, vectors: np.ndarray) -> np.ndarray:
        """Distance of each vector from every centroid, against that from its nearest one."""
        squares = self.norms + (vectors**2).sum(axis=1, keepdims=True) - 2 * vectors @ self.centroids.T
        away = np.sqrt(np.maximum(squares, 0) + 1e-9)
        return away / away.min(axis=1, keepdims=True)


def balanced_centroids(sample: np.ndarray, n: int, rounds: int = 8) -> np.ndarray:
    """k-means whose larger clusters look farther away, so that clusters even out."""
    rng = np.random.default_rng(11)
    centroids = sample[rng.choice(len(sample), n, replace=False)].copy()
    sizes = np.ones(n)
    for _ in range(rounds):
        norms = (centroids**2).sum(axis=1)
        nearest, spread = np.empty(len(sample), np.int64), 0.0
        for a in range(0, len(sample), 1024):
            away = norms - 2 * sample[a : a + 1024] @ centroids.T
            spread = spread or float(np.std(away))
            nearest[a : a + 1024] = (away + 0.1 * spread * np.log(np.maximum(sizes, 1))).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=n)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, sample)
        filled = sizes > 0
        centroids[filled] = sums[filled] / sizes[filled, None]
        centroids[~filled] = sample[rng.choice(len(sample), (~filled).sum())]
    return centroids


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dimension)


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.filter("vec_id is not null and vector is not null").filter(finite & F.exists("vector", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` rows with the largest inner product with each query row, itself left out.

    ``vectors`` has ``vec_id`` and ``embedding``; rows for which ``is_query`` holds are
    the queries, all rows are candidates. Returns ``query_id``, ``rank`` (from 1),
    ``vec_id``, ``score``; ties go to the smaller id. Null and zero vectors, those
    with null or non-finite parts, and those not of the commonest length take no
    part. A repeated ``vec_id`` is one query for each of its vectors.
    """
    spark = vectors.sparkSession
    rows = _usable(vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")))
    common = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    if common is None:
        return empty
    dimension = common.n
    node = F.concat(F.hex(F.xxhash64("vector")), F.hex(F.xxhash64(F.lit(1), "vector")))
    rows = stored(rows.filter(F.size("vector") == dimension).distinct().withColumn("node", node))

    first = Window.partitionBy("node").orderBy("vec_id")
    ids = rows.withColumn("n", F.row_number().over(first)).filter(F.col("n") <= k + 1)
    nodes = stored(ids.groupBy("node").agg(F.first("vector").alias("vector"), F.sort_array(F.collect_list("vec_id")).alias("ids")))
    size = nodes.agg(F.count("*").alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)).alias("longest")).first()
    lists = min(MOST_LISTS, -(-size.n // LIST_ROWS))
    sample = nodes.select("vector", F.xxhash64("node").alias("h")).orderBy("h").limit(SAMPLE_PER_LIST * lists).select("vector").toArrow()

    def lengthened(own: np.ndarray) -> np.ndarray:
        """One more part gives all candidates one length, so that the largest product is the least distance."""
        return np.column_stack((own, np.sqrt(np.maximum(size.longest - (own**2).sum(axis=1), 0))))

    sample = _matrix(sample.column("vector").combine_chunks(), dimension)
    shared = spark.sparkContext.broadcast(CentroidGraph(balanced_centroids(lengthened(sample), min(lists, len(sample)))))

    def stretched(own: np.ndarray) -> np.ndarray:
        """Queries as long as the candidates; their own length doesn't change their order of candidates."""
        return np.column_stack((own * np.sqrt(size.longest / (own**2).sum(axis=1, keepdims=True)), np.zeros(len(own))))

    def reach(asking: DataFrame) -> tuple[int, float]:
        """The most lists of a query and the ratio that hold ``RECALL`` of the neighbours, from some queries' products with all vectors."""
        chosen = asking.select("node", "vector").orderBy("node").limit(RECALL_QUERIES).toArrow().combine_chunks()
        if not chosen.num_rows:
            return 0, 1.0
        names, asked = chosen.column("node").combine_chunks(), _matrix(chosen.column("vector").combine_chunks(), dimension)
        ratios = spark.sparkContext.broadcast(shared.value.ratios(stretched(asked)).astype(np.float32))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            scores, near = np.empty((len(asked), 0)), np.empty((len(asked), 0, dimension))
            for batch in batches:
                own = _matrix(batch.column("vector"), dimension)
                fresh = asked @ own.T
                itself = pc.index_in(names, value_set=batch.column("node")).to_numpy(zero_copy_only=False)
                found = np.flatnonzero(~np.isnan(itself.astype(float)))
                fresh[found, itself[found].astype(np.int64)] = -np.inf
                best = np.argsort(-fresh, axis=1)[:, :k]
                scores = np.concatenate((scores, np.take_along_axis(fresh, best, 1)), axis=1)
                near = np.concatenate((near, own[best]), axis=1)
                best = np.argsort(-scores, axis=1)[:, :k]
                scores, near = np.take_along_axis(scores, best, 1), np.take_along_axis(near, best[:, :, None], 1)
            query = np.repeat(np.arange(len(asked)), scores.shape[1])
            ratio = np.full(len(query), np.inf)
            for row, found in shared.value.search(lengthened(near.reshape(-1, dimension)), COPIES, COPY_RATIO):
                np.minimum.at(ratio, row, ratios.value[query[row], found])
            real = np.isfinite(scores.reshape(-1))
            yield pa.RecordBatch.from_arrays([pa.array(x[real]) for x in (query, scores.reshape(-1), ratio)], ["query", "score", "ratio"])

        nearest = Window.partitionBy("query").orderBy(F.desc("score"))
        found = nodes.select("node", "vector").mapInArrow(run, "query bigint, score double, ratio double").withColumn("n", F.row_number().over(nearest))
        needed = np.sort(found.filter(F.col("n") <= k).select("ratio").toArrow().column("ratio").to_numpy())
        if not len(needed):
            return 0, 1.0
        ratio = float(needed[int(np.ceil(RECALL * len(needed))) - 1])
        return int((ratios.value <= ratio).sum(axis=1).max()), ratio

    schema = "list bigint, node string, vector array<double>, near boolean"
    asking = nodes.join(rows.filter("asks").select("node").distinct(), "node", "left_semi")
    most_lists, ratio = reach(asking)

    def deal(asks: bool):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                own = _matrix(batch.column("vector"), dimension)
                read = shared.value.search(stretched(own), max(most_lists, LEAST_LISTS), ratio, LEAST_LISTS) if asks else shared.value.search(lengthened(own), COPIES, COPY_RATIO)
                for row, found in read:
                    taken = batch.take(pa.array(row))
                    near = np.arange(len(row)) - np.searchsorted(row, row) < LEAST_LISTS
                    yield pa.RecordBatch.from_arrays([pa.array(found), taken.column("node"), taken.column("vector"), pa.array(near)], ["list", "node", "vector", "near"])

        return run

    posted = stored(nodes.select("node", "vector").mapInArrow(deal(False), schema))
    asked = stored(asking.select("node", "vector").mapInArrow(deal(True), schema))
    def compare(table: pa.Table) -> pa.Table:
        floor = table.column("floor").to_numpy()
        asks = ~np.isnan(floor)  # candidates have none
        own = _matrix(table.column("vector").combine_chunks(), dimension)
        names = table.column("node").combine_chunks()
        questions, answers = np.flatnonzero(asks), np.flatnonzero(~asks)
        found = []
        for a in range(0, len(questions), 512):
            scores = own[questions[a : a + 512]] @ own[answers].T
            most = min(k + 1, len(answers))
            # All that tie with the last one go on; the smallest id is chosen later.
            least = np.partition(scores, len(answers) - most, axis=1)[:, len(answers) - most] if most else np.zeros(len(scores))
            row, place = np.nonzero(scores >= np.maximum(least, floor[questions[a : a + 512]])[:, None])
            found.append((questions[a + row], answers[place], scores[row, place]))
        q, c, s = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3
        return pa.table({"query": names.take(pa.array(q)), "node": names.take(pa.array(c)), "score": pa.array(s, pa.float64())})

    def compared(asked: DataFrame) -> DataFrame:
        """``query``, ``node``, ``score``: the best of every list for the queries that read it, down to their ``floor``."""
        chunks = F.broadcast(posted.groupBy("list").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("chunks")))
        parts = F.broadcast(asked.groupBy("list").agg(F.ceil(F.count("*") / CHUNK).cast("int").alias("parts")))

        def dealt(own: DataFrame, mine: str, theirs: str) -> DataFrame:
            """Each row in its own chunk, once for every chunk of the other side."""
            own = own.join(chunks, "list").join(parts, "list").withColumn(mine[:-1], F.pmod(F.xxhash64("node"), mine).cast("int"))
            own = own.withColumn(theirs[:-1], F.explode(F.sequence(F.lit(0), F.col(theirs) - 1)))
            return own.select("list", "chunk", "part", "node", "vector", "floor")

        both = dealt(posted.withColumn("floor", F.lit(None).cast("double")), "chunks", "parts").unionByName(dealt(asked, "parts", "chunks"))
        return both.groupBy("list", "chunk", "part").applyInArrow(compare, "query string, node string, score double")

    # The nearest lists tell how good a candidate from the others must be.
    first = stored(compared(asked.filter("near").withColumn("floor", F.lit(float("-inf")))))
    by_score = Window.partitionBy("query").orderBy(F.desc("score"))
    reached = first.groupBy("query", "node").agg(F.max("score").alias("score")).withColumn("n", F.row_number().over(by_score)).filter(F.col("n") == k + 1).select(F.col("query").alias("node"), F.col("score").alias("floor"))
    others = asked.filter("not near").join(reached, "node", "left").withColumn("floor", F.coalesce(F.col("floor") - 1e-9 * size.longest, F.lit(float("-inf"))))
    pairs = first.unionByName(compared(others))
    pairs = pairs.groupBy("query", "node").agg(F.max("score").alias("score"))
    # All that tie with the last one go on here too.
    pairs = pairs.withColumn("n", F.rank().over(by_score)).filter(F.col("n") <= k + 1)
    named = pairs.join(nodes.select("node", "ids"), "node").select("query", "score", F.explode("ids").alias("vec_id"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    best = named.withColumn("n", F.row_number().over(order)).filter(F.col("n") <= k + 1)
    answers = best.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("n", "vec_id", "score"))).alias("found"))

    queries = rows.filter("asks").select("vec_id", "node").withColumnsRenamed({"vec_id": "query_id", "node": "query"})
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    ranked = join_spread(queries, answers, "query", "query_id").select("query_id", F.posexplode(others).alias("rank", "other"))
    return ranked.select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), "other.vec_id", "other.score")

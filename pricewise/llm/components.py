"""Connected components of an edge table by alternating large-star and small-star steps.

Every step is a grouped minimum and a join over the edges, so no component is
ever gathered in one place. The number of steps grows with the logarithm of the
longest path, and each step starts from edges written to the checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import stored

SALTS = 8
FEW = 250_000


def join_spread(rows: DataFrame, lookup: DataFrame, key: str, by: str, how: str = "inner", salts: int = SALTS, size: int | None = None) -> DataFrame:
    """Join ``lookup``, with one row per ``key``, to ``rows``, whose rows of one key go to ``salts`` tasks by column ``by``.

    If ``lookup`` is known to have at most ``size`` rows and that is ``FEW`` or less, it is broadcast and ``rows`` stay where they are.
    """
    if size is not None and size <= FEW:
        return rows.join(F.broadcast(lookup), key, how)
    copies = lookup.withColumn("_salt", F.explode(F.array(*[F.lit(i) for i in range(salts)])))
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(by), F.lit(salts)).cast("int"))
    return salted.join(copies, [key, "_salt"], how).drop("_salt")


def _large_star(edges: DataFrame, size: int) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return join_spread(both.filter("b > a"), least, "a", "b", size=2 * size).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame, size: int) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = join_spread(edges, least, "a", "b", size=size).filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.select("a", F.col("least").alias("b"))).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has either one smaller neighbour or only larger ones, so that no step would change an edge."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up + down > 1 and up > 0").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``edges`` (``a``, ``b`` bigint): the smallest node reachable.

    Self-links, repeated and reversed links are allowed; null ends are ignored.
    The smallest node of each component is listed too. No links, no rows.
    """
    ordered = edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    current = stored(ordered)
    while not _are_stars(current):
        size = current.count()
        current = stored(_small_star(_large_star(current, size), size))
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(current.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())

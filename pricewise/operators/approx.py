"""Approximate and sampled reports for very large line volumes.

Distinct counts use HyperLogLog++ sketches and percentiles use Greenwald-Khanna
summaries, both merged map-side, so memory per group is fixed whatever the
volume; exact sums ride along in the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import BAND_EDGES, explode_claims, long_label, units_sum
from .common import share_within, with_band

# Relative standard deviation of the distinct-count sketches: 1% keeps the error
# within 5% in well over 95% of runs.
DISTINCT_RSD = 0.01
# Rank accuracy of the percentile summaries: rank error at most lines / 10,000.
PERCENTILE_ACCURACY = 10_000


def approx_persona_price_percentiles(master: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Median, 75th and 90th percentile prices per persona from one-pass summaries."""
    agg = master.groupBy("persona").agg(
        F.count("*").alias("lines"),
        F.percentile_approx("price", [0.5, 0.75, 0.9], accuracy).alias("_p"),
    )
    return agg.select(
        "persona",
        "lines",
        F.col("_p")[0].cast("decimal(10,2)").alias("p50"),
        F.col("_p")[1].cast("decimal(10,2)").alias("p75"),
        F.col("_p")[2].cast("decimal(10,2)").alias("p90"),
    )


def approx_order_counts_by_band(master: DataFrame, bands: Sequence = BAND_EDGES, rsd: float = DISTINCT_RSD) -> DataFrame:
    agg = with_band(master, bands).groupBy("band_id").agg(
        units_sum().alias("total_units"),
        F.sum("revenue").alias("total_revenue"),
        F.approx_count_distinct("order_id", rsd).alias("approx_order_count"),
    )
    return (
        agg.select("band_id", long_label().alias("price_band"), "total_units", "total_revenue", "approx_order_count")
        .orderBy("band_id")
        .drop("band_id")
    )


def approx_buyers_by_state(master: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    agg = master.where(F.col("state").isNotNull()).groupBy("state").agg(
        F.sum("revenue").alias("revenue"),
        F.approx_count_distinct("user_id", rsd).alias("approx_buyers"),
    )
    return agg.withColumn(
        "revenue_per_buyer", F.try_divide(F.col("revenue").cast("double"), F.col("approx_buyers").cast("double"))
    )


def approx_claim_order_counts(master: DataFrame, sep: str = ",", rsd: float = DISTINCT_RSD) -> DataFrame:
    return explode_claims(master, "claims", sep).groupBy("claim_tag").agg(
        units_sum().alias("total_units"),
        F.approx_count_distinct("order_id", rsd).alias("approx_order_count"),
    )


def approx_top_products(clean_tx: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` products with the most units.

    Units per product are summed with map-side partial aggregation (one
    running sum per product per task, spilling when needed), and the top-k is
    taken with a bounded per-task heap. The estimates are therefore exact,
    which satisfies any bound on over-estimation.
    """
    per_product = clean_tx.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        units_sum().alias("est_units")
    )
    return per_product.orderBy(F.col("est_units").desc(), "product_id").limit(k)


def order_in_sample(order_id, rate: float, seed: int):
    """Whether an order is in a reproducible Bernoulli sample of orders at ``rate``."""
    bucket = F.pmod(F.xxhash64(order_id, F.lit(seed)), F.lit(1_000_000_000))
    return order_id.isNotNull() & (bucket < F.lit(int(round(rate * 1_000_000_000))))


def sampled_persona_band_shares(
    master: DataFrame, rate: float = 0.01, seed: int = 42, bands: Sequence = BAND_EDGES
) -> DataFrame:
    """Persona band shares over a sample of whole orders, fixed by order id and seed.

    The sample condition depends on order_id alone, so Catalyst pushes it
    below the joins that build master and the scan reads only sampled lines'
    matches downstream.
    """
    sampled = with_band(master.where(order_in_sample(F.col("order_id"), rate, seed)), bands)
    agg = sampled.groupBy("persona", "band_id").agg(
        F.count("*").alias("sampled_lines"), units_sum().alias("_units")
    )
    return agg.select(
        "persona", "band_id", "sampled_lines", share_within("_units", ["persona"]).alias("est_share_pct")
    )


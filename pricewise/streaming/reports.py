"""Reports kept current while order lines (or competitor prices) stream in.

Each report is split into running totals that add up across micro-batches
(sums, counts, minima and maxima, kept by streaming aggregations) and a small
final step that turns the merged totals into the report's columns. Distinct
order counts stay exact across batches: a streaming deduplication keeps every
(group, order) pair seen so far in the state store and only first sightings
are counted. The lookups are read whole and joined to the stream as static
tables; late lines count like any other because no watermark drops them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import dec, long_label, ratio_pct, rounded, whole_rounded
from ..operators import staging
from ..operators.common import SPLIT_ROWS, dealt, dense_rank_desc, repeated, share_within, with_band
from ..operators.context import competitor_tier
from ..operators.temporal import day_of
from ..plans.tables import TableStore
from ..sources import read_one
from .sources import stream_input
from .state import RunningTotals, new_work_dir, run_available


LEAST_SHARE = 1000  # a key with more than one in so many lines is split
TRACKED_KEYS = 10 * LEAST_SHARE
SPREAD_BY = ["order_id", "user_id", "product_id", "timestamp", "price"]


@dataclass(frozen=True)
class Lookups:
    """The cleaned lookup tables a stream of lines is enriched with.

    Shoppers and geography hold the rows of ``large_users`` and ``large_orders`` once for each part of their lines.
    """

    shoppers: DataFrame
    geography: DataFrame
    products: DataFrame
    large_users: DataFrame
    large_orders: DataFrame


def large_keys(lines: DataFrame, keys: Sequence[str], split_rows: int = SPLIT_ROWS) -> list[DataFrame]:
    """For each of ``keys`` a table of its values with very many lines: the value and its number of ``_parts``.

    One pass with a sketch of bounded size finds every value with more than one in
    ``LEAST_SHARE`` lines, so each table has at most that many rows. A part has about
    that share of the lines, or ``split_rows`` if that is more.
    """
    top = [F.expr(f"approx_top_k({key}, {LEAST_SHARE}, {TRACKED_KEYS})").alias(key) for key in keys]
    found = lines.agg(F.count("*").alias("lines"), *top).first()
    size = max(split_rows, found["lines"] // LEAST_SHARE)
    spark = lines.sparkSession
    return [
        spark.createDataFrame(
            [(r["item"], -(-r["count"] // size)) for r in found[key] if r["item"] is not None and r["count"] > size],
            f"{key} bigint, _parts int",
        )
        for key in keys
    ]


@contextmanager
def static_lookups(spark: SparkSession, source_dir: str) -> Iterator[Lookups]:
    """Lookups read once for a streaming run, held hash-partitioned by their join keys.

    Every micro-batch joins against the same persisted partitions, so only
    the batch's lines are shuffled; without this each batch would re-read,
    re-clean and re-shuffle the shopper and geography tables. The catalogue
    is small and is broadcast by size. Partitions lost with an executor are
    recomputed from the source files.

    Spark does not split large partitions in queries that keep state, so buyers and
    orders with very many lines are found first and their lines dealt to several tasks.
    """
    large_users, large_orders = large_keys(read_one(spark, source_dir, "purchases"), ["user_id", "order_id"])
    shoppers = staging.usable_consumers(read_one(spark, source_dir, "consumer_insights")).where(F.col("user_id").isNotNull())
    geography = (
        staging.clean_geography(read_one(spark, source_dir, "geography_occasion"))
        .where(F.col("order_id").isNotNull())
        .select("order_id", *staging.GEOGRAPHY_COLUMNS)
    )
    products = (
        staging.clean_products(read_one(spark, source_dir, "product_metadata"))
        .where(F.col("product_id").isNotNull())
        .select("product_id", *staging.PRODUCT_COLUMNS)
    )
    shoppers = repeated(shoppers, large_users, "user_id").repartition("user_id", "_salt").persist(StorageLevel.MEMORY_AND_DISK)
    geography = repeated(geography, large_orders, "order_id").repartition("order_id", "_salt").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield Lookups(shoppers, geography, products, large_users, large_orders)
    finally:
        shoppers.unpersist()
        geography.unpersist()


def master_stream(
    spark: SparkSession, source_dir: str, max_files_per_trigger: int | None, lookups: Lookups
) -> DataFrame:
    """Master built from purchases read as a stream, joined to static lookups."""
    lines = staging.clean_transactions(stream_input(spark, source_dir, "purchases", max_files_per_trigger))
    lines = dealt(lines, lookups.large_users, "user_id", SPREAD_BY)
    lines = lines.join(lookups.shoppers, ["user_id", "_salt"]).drop("_salt")
    # Lines without an order match nothing, wherever they are, so they are dealt to all tasks.
    anywhere = F.when(F.col("order_id").isNull(), F.hash(*SPREAD_BY)).otherwise(F.col("_salt"))
    lines = dealt(lines, lookups.large_orders, "order_id", SPREAD_BY).withColumn("_salt", anywhere)
    lines = lines.join(lookups.geography, ["order_id", "_salt"], "left").drop("_salt")
    return lines.join(lookups.products, "product_id", "left").select(*staging.MASTER_COLUMNS)


def _sums(keys: Sequence[str], extra: Sequence = ()) -> Callable[[DataFrame], DataFrame]:
    def build(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(
            F.count("*").alias("lines"),
            F.sum("quantity").cast("bigint").alias("units"),
            F.sum("revenue").alias("revenue"),
            F.sum("price").alias("price_sum"),
            *extra,
        )

    return build


def _distinct_orders(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    def build(rows: DataFrame) -> DataFrame:
        return (
            rows.where(F.col("order_id").isNotNull())
            .select(*keys, "order_id")
            .dropDuplicates([*keys, "order_id"])
            .groupBy(*keys)
            .agg(F.count("*").alias("orders"))
        )

    return build


def _mean(total: str, count: str):
    return rounded(F.try_divide(F.col(total), F.col(count)), 2)


def run_incremental_report(
    spark: SparkSession,
    report: str,
    source: Callable[[Lookups | None], DataFrame],
    totals: Sequence[RunningTotals],
    finalize: Callable[[dict[str, DataFrame]], DataFrame],
    work_dir: str | None = None,
    source_dir: str | None = None,
) -> DataFrame:
    """Run every running-total query over all available input, then bring ``report`` up to date.

    ``work_dir`` holds the checkpoints and tables; pass the same folder again to resume
    after a stop. Each total is a query of its own, and lines may arrive while one runs. So
    the totals take turns until all others have found nothing new since the last lines
    were read. Only then is the report published, from totals of the same lines.
    """
    work_dir = work_dir or new_work_dir(spark, report)
    store = TableStore(spark, f"{work_dir}/tables")

    def read_available(lookups: Lookups | None) -> None:
        turn = unchanged = 0
        while turn < len(totals) or unchanged < len(totals) - 1:
            t, batches = totals[turn % len(totals)], []
            run_available(t.start(source(lookups), store, f"{work_dir}/checkpoints/{t.name}", lambda seen=batches: seen.append(t.name)))
            turn, unchanged = turn + 1, 0 if batches else unchanged + 1

    if source_dir is None:
        read_available(None)
    else:
        with static_lookups(spark, source_dir) as lookups:
            read_available(lookups)
    parts = {t.name: store.read_or_none(t.name) for t in totals}
    if all(p is not None for p in parts.values()):
        store.publish(report, finalize(parts))
    return store.read(report)


# Band demand.


def _finish_band_demand(parts: dict[str, DataFrame]) -> DataFrame:
    t = parts["band_totals"].join(parts["band_orders"], "band_id", "left")
    return (
        t.select(
            "band_id",
            long_label().alias("price_band"),
            F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("order_count"),
            F.col("units").alias("total_units"),
            F.col("revenue").cast("decimal(22,2)").alias("total_revenue"),
            rounded(F.try_divide(F.col("units").cast("decimal(20,0)"), F.col("lines")), 2).alias("avg_units_per_order"),
            share_within("units", []).alias("demand_share_pct"),
        )
        .orderBy("band_id")
        .drop("band_id")
    )


def streaming_demand_by_price_band(
    spark: SparkSession, source_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Price-band demand kept current over streamed lines; ends equal to the batch report."""
    return run_incremental_report(
        spark,
        "demand_by_price_band",
        lambda lk: with_band(master_stream(spark, source_dir, max_files_per_trigger, lk)),
        [
            RunningTotals("band_totals", ["band_id"], _sums(["band_id"])),
            RunningTotals("band_orders", ["band_id"], _distinct_orders(["band_id"])),
        ],
        _finish_band_demand,
        work_dir,
        source_dir,
    )


# State pricing power.


def _finish_state_power(parts: dict[str, DataFrame]) -> DataFrame:
    t = parts["state_totals"].join(parts["state_orders"], "state", "left")
    return t.select(
        "state",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        "units",
        whole_rounded("revenue").alias("total_revenue"),
        _mean("price_sum", "lines").alias("avg_price"),
        rounded(F.try_divide(F.col("units").cast("decimal(20,0)"), F.col("lines")), 2).alias("avg_qty_per_order"),
        dense_rank_desc("revenue").alias("revenue_rank"),
    ).orderBy(F.col("total_revenue").desc(), "state")


def streaming_state_pricing_power(
    spark: SparkSession, source_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """State revenue totals and ranks kept current over streamed lines."""
    return run_incremental_report(
        spark,
        "state_pricing_power",
        lambda lk: master_stream(spark, source_dir, max_files_per_trigger, lk).where(F.col("state").isNotNull()),
        [
            RunningTotals("state_totals", ["state"], _sums(["state"])),
            RunningTotals("state_orders", ["state"], _distinct_orders(["state"])),
        ],
        _finish_state_power,
        work_dir,
        source_dir,
    )


# Persona willingness to pay.


def _wtp_sums(cutoffs: Sequence) -> Callable[[DataFrame], DataFrame]:
    lo, hi = cutoffs
    price, qty = F.col("price"), F.col("quantity")
    return _sums(
        ["persona"],
        [
            F.sum(F.when(price >= dec(lo), qty).otherwise(F.lit(0))).cast("bigint").alias("units_lo"),
            F.sum(F.when(price >= dec(hi), qty).otherwise(F.lit(0))).cast("bigint").alias("units_hi"),
        ],
    )


def _finish_wtp(parts: dict[str, DataFrame], cutoffs: Sequence = (30, 50)) -> DataFrame:
    lo, hi = cutoffs
    t = parts["persona_totals"].withColumn("_mean", F.try_divide(F.col("price_sum"), F.col("lines")).cast("double"))
    index = F.lit(100.0) * F.col("_mean") / F.avg("_mean").over(Window.partitionBy())
    return t.select(
        "persona",
        F.col("units").alias("total_units"),
        F.col("units_lo").alias(f"units_above_{lo}"),
        F.col("units_hi").alias(f"units_above_{hi}"),
        ratio_pct("units_lo", "units").alias(f"pct_above_{lo}"),
        ratio_pct("units_hi", "units").alias(f"pct_above_{hi}"),
        _mean("price_sum", "lines").alias("avg_transaction_price"),
        rounded(index.cast("decimal(28,9)"), 1).alias("wtp_index"),
    ).orderBy(F.col("wtp_index").desc(), "persona")


def streaming_persona_wtp(
    spark: SparkSession, source_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Persona willingness-to-pay report kept current over streamed lines."""
    return run_incremental_report(
        spark,
        "willingness_to_pay",
        lambda lk: master_stream(spark, source_dir, max_files_per_trigger, lk),
        [RunningTotals("persona_totals", ["persona"], _wtp_sums((30, 50)))],
        _finish_wtp,
        work_dir,
        source_dir,
    )


# Occasion pricing.


def _finish_occasion(parts: dict[str, DataFrame], mid: float = 29, premium: float = 31) -> DataFrame:
    pairs = parts["occasion_persona_totals"]
    occ = pairs.groupBy("occasion").agg(
        F.sum("units").cast("bigint").alias("total_units"),
        F.sum("revenue").alias("revenue"),
        F.sum("price_sum").alias("price_sum"),
        F.sum("lines").alias("lines"),
        F.min_by(F.col("persona"), F.struct((-F.col("units")).alias("w"), F.col("persona").alias("v"))).alias(
            "dominant_persona"
        ),
    )
    t = occ.join(parts["occasion_orders"], "occasion", "left").withColumn(
        "_mean", F.try_divide(F.col("price_sum"), F.col("lines"))
    )
    signal = (
        F.when(F.col("_mean") >= dec(premium), F.lit("Premium-tolerant"))
        .when(F.col("_mean") >= dec(mid), F.lit("Mid-range"))
        .otherwise(F.lit("Price-sensitive"))
    )
    return t.select(
        "occasion",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        "total_units",
        rounded("_mean", 2).alias("avg_price"),
        whole_rounded("revenue").alias("total_revenue"),
        "dominant_persona",
        signal.alias("pricing_signal"),
    ).orderBy(F.col("avg_price").desc(), "occasion")


def streaming_occasion_pricing(
    spark: SparkSession, source_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Occasion pricing signals and dominant personas kept current over streamed lines."""
    return run_incremental_report(
        spark,
        "occasion_pricing",
        lambda lk: master_stream(spark, source_dir, max_files_per_trigger, lk).where(F.col("occasion").isNotNull()),
        [
            RunningTotals("occasion_persona_totals", ["occasion", "persona"], _sums(["occasion", "persona"])),
            RunningTotals("occasion_orders", ["occasion"], _distinct_orders(["occasion"])),
        ],
        _finish_occasion,
        work_dir,
        source_dir,
    )


# Competitor benchmark.


def _competitor_sums(rows: DataFrame) -> DataFrame:
    return rows.groupBy("competitor_product_id").agg(
        F.count("price").alias("observations"),
        F.sum("price").alias("price_sum"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
    )


def _finish_competitors(parts: dict[str, DataFrame], edges: Sequence = (20, 35)) -> DataFrame:
    t = parts["competitor_totals"].withColumn("_mean", F.try_divide(F.col("price_sum"), F.col("observations")))
    return t.select(
        "competitor_product_id",
        "observations",
        rounded("_mean", 2).alias("comp_avg_price"),
        rounded("min_price", 2).alias("comp_min_price"),
        rounded("max_price", 2).alias("comp_max_price"),
        competitor_tier(F.col("_mean"), edges).alias("competitor_tier"),
    ).orderBy("comp_avg_price", "competitor_product_id")


def streaming_competitor_benchmark(
    spark: SparkSession, source_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Competitor price statistics and tiers kept current as observations stream in."""
    return run_incremental_report(
        spark,
        "competitor_benchmark",
        lambda lk: staging.competitor_price_parse(
            stream_input(spark, source_dir, "competitor_pricing", max_files_per_trigger)
        ),
        [RunningTotals("competitor_totals", ["competitor_product_id"], _competitor_sums)],
        _finish_competitors,
        work_dir,
    )


# Daily band units.


def _finish_daily_bands(parts: dict[str, DataFrame]) -> DataFrame:
    return parts["day_band_totals"].select(
        "day", "band_id", "lines", "units", F.col("revenue").cast("decimal(22,2)").alias("revenue")
    )


def streaming_daily_band_units(
    spark: SparkSession, source_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Lines, units and revenue per event day and band; late lines update their own day."""
    return run_incremental_report(
        spark,
        "daily_band_units",
        lambda lk: with_band(master_stream(spark, source_dir, max_files_per_trigger, lk))
        .where(F.col("timestamp").isNotNull())
        .withColumn("day", day_of()),
        [RunningTotals("day_band_totals", ["day", "band_id"], _sums(["day", "band_id"]))],
        _finish_daily_bands,
        work_dir,
        source_dir,
    )


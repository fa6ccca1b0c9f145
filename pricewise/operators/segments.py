"""Segment reports: the pricing totals of the core reports cut by other dimensions.

All of them aggregate master by their keys first; shares, ranks and running
sums are windows over the aggregated rows, whose number is bounded by the
keys' cardinality (personas, states, tiers, bands, distinct cent prices).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import (
    BAND_EDGES,
    dec,
    explode_claims,
    long_label,
    mean_of,
    orders_count,
    pack_grams,
    ratio_pct,
    rounded,
    snap,
    units_sum,
)
from ..session import cut_lineage
from .common import claim_totals, dense_rank_desc, share_within, totals, with_band
from .context import competitor_stats
from .sensitivity import BANDED_CTE_SQL, LONG_LABEL_SQL, thresholds_within, wtp_by
from .staging import (
    CLEAN_PRODUCTS_SQL,
    CLEAN_TRANSACTIONS_SQL,
    COMPETITOR_PRICE_PARSE_SQL,
    MASTER_CTE_SQL,
    clean_products,
    competitor_price_parse,
)


def pricing_by(
    master: DataFrame,
    keys: Sequence[str],
    share_name: str | None = None,
    share_keys: Sequence[str] = (),
    where_not_null: Sequence[str] = (),
) -> DataFrame:
    """Orders, units, revenue (with cents) and mean price per group of ``keys``.

    With ``share_name``, adds 100 x units / the units of the row's group over
    ``share_keys``. Rows whose ``where_not_null`` columns are NULL are left out.
    """
    rows = master
    for c in where_not_null:
        rows = rows.where(F.col(c).isNotNull())
    agg = rows.groupBy(*keys).agg(*totals())
    if share_name:
        agg = agg.withColumn(share_name, share_within("units", list(share_keys)))
    return agg


def state_persona_pricing(master: DataFrame) -> DataFrame:
    return pricing_by(master, ["state", "persona"], "state_share_pct", ["state"], ["state"])


def persona_occasion_pricing(master: DataFrame) -> DataFrame:
    return pricing_by(master, ["persona", "occasion"], where_not_null=["occasion"])


def persona_income_age_pricing(master: DataFrame) -> DataFrame:
    return pricing_by(master, ["persona", "income_bracket", "age_group"])


def band_demand_by(master: DataFrame, key: str, share_name: str, bands: Sequence = BAND_EDGES) -> DataFrame:
    """Orders, units, revenue and mean price per (key, band) with the key's unit share."""
    agg = pricing_by(with_band(master, bands), [key, "band_id"], share_name, [key], [key])
    return agg.select(key, "band_id", "orders", "units", "revenue", "avg_price", share_name)


def state_price_band_demand(master: DataFrame) -> DataFrame:
    return band_demand_by(master, "state", "state_share_pct")


def city_tier_price_band_demand(master: DataFrame) -> DataFrame:
    return band_demand_by(master, "city_tier", "tier_share_pct")


def occasion_price_band_demand(master: DataFrame) -> DataFrame:
    return band_demand_by(master, "occasion", "occasion_share_pct")


def category_demand_by_price_band(master: DataFrame, bands: Sequence = BAND_EDGES) -> DataFrame:
    """Demand by long band label within each cleaned category (NULL its own group)."""
    agg = with_band(master, bands).groupBy("category", "band_id").agg(
        *totals("order_count", "total_units", "total_revenue", "avg_price")
    )
    return agg.select(
        "category",
        long_label().alias("price_band"),
        "order_count",
        "total_units",
        "total_revenue",
        "avg_price",
        share_within("total_units", ["category"]).alias("category_share_pct"),
    )


def category_demand_thresholds(master: DataFrame, drop: float = 0.30) -> DataFrame:
    """Threshold detection between bands within each cleaned category."""
    return thresholds_within(master, ["category"], drop)


def channel_demand_by_price_band(master: DataFrame, bands: Sequence = BAND_EDGES) -> DataFrame:
    """Units, revenue and band share of units within each raw channel value."""
    agg = with_band(master, bands).groupBy("channel", "band_id").agg(
        *totals("order_count", "total_units", "total_revenue", None)
    )
    return agg.withColumn("channel_share_pct", share_within("total_units", ["channel"]))


def claim_demand_by_price_band(master: DataFrame, bands: Sequence = BAND_EDGES, sep: str = ",") -> DataFrame:
    """Units and orders per claim tag in each band, with the tag's unit share."""
    agg = explode_claims(with_band(master, bands), "claims", sep).groupBy("claim_tag", "band_id").agg(
        orders_count().alias("order_count"), units_sum().alias("total_units")
    )
    return agg.withColumn("tag_share_pct", share_within("total_units", ["claim_tag"]))


def occasion_persona_units(master: DataFrame) -> DataFrame:
    """Each persona's units, orders, share and dense rank on each occasion."""
    agg = master.where(F.col("occasion").isNotNull()).groupBy("occasion", "persona").agg(
        units_sum().alias("units"), orders_count().alias("orders")
    )
    return agg.select(
        "occasion",
        "persona",
        "units",
        "orders",
        share_within("units", ["occasion"]).alias("occasion_share_pct"),
        dense_rank_desc("units", ["occasion"]).alias("persona_rank"),
    )


def state_wtp_index(master: DataFrame, cutoffs: Sequence = (30, 50)) -> DataFrame:
    """Willingness-to-pay shares and relative price index per state."""
    return wtp_by(master.where(F.col("state").isNotNull()), "state", cutoffs)


def state_tier_rollup(master: DataFrame) -> DataFrame:
    """Revenue and units per (state, tier), per state and in total, in one rollup.

    ``grouping_id`` tells subtotal rows from groups whose key value is NULL.
    """
    agg = master.rollup("state", "city_tier").agg(
        orders_count().alias("orders"),
        units_sum().alias("units"),
        F.sum("revenue").alias("revenue"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("state_tier")).when(F.col("_gid") == 1, F.lit("state")).otherwise(F.lit("total"))
    )
    return agg.select(level.alias("level"), "state", "city_tier", "orders", "units", "revenue")


def persona_claim_premium(master: DataFrame, min_orders: int = 20, sep: str = ",") -> DataFrame:
    """Claim price premium within each persona against that persona's own mean price."""
    per_persona = Window.partitionBy("persona")
    persona_mean = F.try_divide(F.sum("base_sum").over(per_persona), F.sum("base_lines").over(per_persona))
    return (
        claim_totals(master, ["persona"], sep)
        .select("*", persona_mean.alias("_persona_mean"))
        .where(F.col("claim_tag").isNotNull() & (F.col("order_count") >= min_orders))
        .select(
            "persona",
            "claim_tag",
            "order_count",
            "total_units",
            rounded("mean_price", 2).alias("avg_price"),
            rounded(F.col("mean_price") - F.col("_persona_mean"), 2).alias("premium_vs_persona_avg"),
        )
    )


def competitor_tier_position(master: DataFrame, competitors: DataFrame, edges: Sequence = (20, 35)) -> DataFrame:
    """Own units and revenue at the price levels spanned by each competitor tier.

    Master is first reduced to one row per distinct cent price, so the range
    match is between at most a few thousand price points and three tiers.
    """
    stats = competitor_stats(competitor_price_parse(competitors), edges)
    ranges = stats.groupBy("competitor_tier").agg(
        F.count("*").alias("competitor_products"),
        F.min("_mean").alias("_low"),
        F.max("_mean").alias("_high"),
    )
    by_price = master.groupBy("price").agg(units_sum().alias("_units"), F.sum("revenue").alias("_revenue"))
    matched = ranges.join(
        by_price, (by_price["price"] >= ranges["_low"]) & (by_price["price"] <= ranges["_high"]), "left"
    )
    return matched.groupBy("competitor_tier", "competitor_products", "_low", "_high").agg(
        F.coalesce(F.sum("_units"), F.lit(0)).cast("bigint").alias("own_units"),
        F.coalesce(F.sum("_revenue"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("own_revenue"),
    ).select(
        "competitor_tier",
        "competitor_products",
        rounded("_low", 2).alias("range_low"),
        rounded("_high", 2).alias("range_high"),
        "own_units",
        "own_revenue",
    )


def persona_price_percentiles(master: DataFrame) -> DataFrame:
    """Exact interpolated quartiles and the 90th percentile of row prices per persona."""
    agg = master.groupBy("persona").agg(
        F.count("*").alias("lines"),
        F.min("price").alias("min_price"),
        F.percentile(F.col("price"), [0.25, 0.5, 0.75, 0.9]).alias("_p"),
        F.max("price").alias("max_price"),
    )
    return agg.select(
        "persona",
        "lines",
        rounded("min_price", 2).alias("min_price"),
        snap(F.col("_p")[0]).alias("p25"),
        snap(F.col("_p")[1]).alias("p50"),
        snap(F.col("_p")[2]).alias("p75"),
        snap(F.col("_p")[3]).alias("p90"),
        rounded("max_price", 2).alias("max_price"),
    )


def persona_band_units_wide(master: DataFrame, bands: Sequence = BAND_EDGES) -> DataFrame:
    """One row per persona with its units in each band side by side and its top band."""
    n = len(bands) + 1
    banded = with_band(master, bands)
    sums = [
        F.sum(F.when(F.col("band_id") == i, F.col("quantity")).otherwise(F.lit(0))).cast("bigint").alias(f"band_{i}_units")
        for i in range(1, n + 1)
    ]
    agg = banded.groupBy("persona").agg(*sums)
    best = F.array_max(
        F.array(*[F.struct(F.col(f"band_{i}_units").alias("u"), F.lit(-i).alias("b")) for i in range(1, n + 1)])
    )
    total = sum((F.col(f"band_{i}_units") for i in range(2, n + 1)), F.col("band_1_units"))
    return agg.select(
        "persona",
        *[f"band_{i}_units" for i in range(1, n + 1)],
        total.cast("bigint").alias("total_units"),
        (-best["b"]).cast("int").alias("top_band"),
    )


def persona_demand_curve(master: DataFrame) -> DataFrame:
    """Units, share and revenue each persona buys at or above each of its prices."""
    per_price = master.groupBy("persona", "price").agg(
        units_sum().alias("_units"), F.sum("revenue").alias("_revenue")
    )
    at_or_above = (
        Window.partitionBy("persona").orderBy(F.col("price").desc()).rowsBetween(Window.unboundedPreceding, 0)
    )
    units = F.sum("_units").over(at_or_above)
    return per_price.select(
        "persona",
        "price",
        units.cast("bigint").alias("units_at_or_above"),
        ratio_pct(units, F.sum("_units").over(Window.partitionBy("persona"))).alias("share_at_or_above_pct"),
        F.sum("_revenue").over(at_or_above).cast("decimal(22,2)").alias("revenue_at_or_above"),
    )


def persona_tier_price_recommendation(
    master: DataFrame, floor_mult: float = 1.08, ceiling_mult: float = 0.95
) -> DataFrame:
    """Recommended floor and ceiling per observed (persona, city tier)."""
    agg = master.where(F.col("city_tier").isNotNull()).groupBy("persona", "city_tier").agg(
        F.count("*").alias("lines"),
        mean_of("price").alias("actual_avg_price"),
        F.percentile(F.col("price"), 0.75).alias("_p75"),
    )
    return agg.select(
        "persona",
        "city_tier",
        "lines",
        "actual_avg_price",
        snap("_p75").alias("p75_price"),
    ).select(
        "persona",
        "city_tier",
        "lines",
        "actual_avg_price",
        "p75_price",
        rounded(F.col("actual_avg_price") * dec(floor_mult), 2).alias("recommended_floor"),
        rounded(F.col("p75_price") * dec(ceiling_mult), 2).alias("recommended_ceiling"),
    )


def pack_size_unit_price(master: DataFrame) -> DataFrame:
    """Units, revenue and price per 100 grams for each category and pack weight.

    Lines are summed per distinct pack text before weights are read from the texts.
    Packs without a readable weight form a group of their own in each category.
    """
    per_text = master.groupBy("category", "pack_size").agg(
        F.count("*").alias("lines"), F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue")
    )
    weights = per_text.groupBy("category", pack_grams("pack_size").alias("pack_grams")).agg(
        F.sum("lines").alias("lines"), units_sum("units").alias("units"), F.sum("revenue").cast("decimal(22,2)").alias("revenue")
    )
    grams = F.col("units").cast("decimal(16,0)") * F.col("pack_grams").cast("decimal(19,3)")
    price = F.try_divide((F.lit(100) * F.col("revenue")).cast("decimal(25,2)"), grams)
    return weights.withColumn("price_per_100g", rounded(price, 2, 22))


def segment_price_confidence(master: DataFrame, dimensions: Sequence[str] = ("persona", "state", "city_tier", "occasion")) -> DataFrame:
    """Mean price of each segment with its 95% range, and whether the mean of all rows lies outside.

    Rows of one buyer aren't independent, so the error is that of the buyers' sums.
    Segments with a single buyer have no range.
    """
    none = F.lit(None).cast("string")
    # All rows together are one more group, without a dimension.
    cells = [F.struct(F.lit(name).alias("dimension"), F.col(name).alias("segment")) for name in dimensions] + [F.struct(none.alias("dimension"), none.alias("segment"))]
    buyers = cut_lineage(
        master.select("user_id", "price", F.explode(F.array(*cells)).alias("s"))
        .where("s.segment is not null or s.dimension is null")
        .groupBy("s.dimension", "s.segment", "user_id")
        .agg(F.count("*").alias("n"), F.sum("price").alias("price"))
    )
    mean = F.sum("price").cast("double") / F.sum("n")
    everything = buyers.where("dimension is null").select(mean).scalar()
    buyers = buyers.where("dimension is not null")
    segments = buyers.groupBy("dimension", "segment").agg(F.sum("n").alias("lines"), F.count("*").alias("buyers"), mean.alias("avg_price"))
    off = F.col("price").cast("double") - F.col("avg_price") * F.col("n")
    spread = buyers.join(segments, ["dimension", "segment"]).groupBy("dimension", "segment", "lines", "buyers", "avg_price").agg(F.sum(off * off).alias("d"))
    error = F.sqrt(F.try_divide(F.col("d") * F.col("buyers"), F.col("buyers") - 1)) / F.col("lines")
    ranged = spread.withColumn("std_error", error).withColumn("low", F.col("avg_price") - 1.96 * error).withColumn("high", F.col("avg_price") + 1.96 * error)
    differs = (everything < F.col("low")) | (everything > F.col("high"))
    return ranged.select("dimension", "segment", "lines", "buyers", "avg_price", "std_error", "low", "high", differs.alias("differs"))


def product_price_summary(clean_tx: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: lines, units, revenue, price spread, listings and its one category."""
    lines = clean_tx.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count("*").alias("lines"),
        units_sum().alias("units"),
        F.sum("revenue").alias("revenue"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        mean_of("price").alias("avg_price"),
    )
    listings = clean_products(products).where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count("*").alias("listings"),
        F.count_distinct("category").alias("_categories"),
        F.max("category").alias("_category"),
    )
    return lines.join(listings, "product_id", "left").select(
        "product_id",
        "lines",
        "units",
        "revenue",
        rounded("min_price", 2).alias("min_price"),
        rounded("max_price", 2).alias("max_price"),
        "avg_price",
        F.coalesce(F.col("listings"), F.lit(0)).cast("bigint").alias("listings"),
        F.when(F.col("_categories") == 1, F.col("_category")).alias("category"),
    )


# DuckDB SQL stating what each segment report returns, over the raw inputs registered as views.

_MEAN = "ROUND(CAST(AVG(price) AS DECIMAL(28,9)), 2)"


def _share(units: str, keys: str) -> str:
    over = f"PARTITION BY {keys}" if keys else ""
    return f"ROUND(CAST({units} * 100.0 / SUM({units}) OVER ({over}) AS DECIMAL(28,9)), 1)"


_TOTALS = f"COUNT(DISTINCT order_id) AS orders, SUM(quantity) AS units, SUM(revenue) AS revenue, {_MEAN} AS avg_price"

STATE_PERSONA_PRICING_SQL = MASTER_CTE_SQL + f"""
SELECT state, persona, orders, units, revenue, avg_price, {_share('units', 'state')} AS state_share_pct
FROM (SELECT state, persona, {_TOTALS} FROM master WHERE state IS NOT NULL GROUP BY state, persona)
"""

PERSONA_OCCASION_PRICING_SQL = MASTER_CTE_SQL + f"""
SELECT persona, occasion, {_TOTALS} FROM master WHERE occasion IS NOT NULL GROUP BY persona, occasion
"""

PERSONA_INCOME_AGE_PRICING_SQL = MASTER_CTE_SQL + f"""
SELECT persona, income_bracket, age_group, {_TOTALS} FROM master GROUP BY persona, income_bracket, age_group
"""


def _band_demand_sql(key: str, share: str) -> str:
    return BANDED_CTE_SQL + f"""
SELECT {key}, band_id, orders, units, revenue, avg_price, {_share('units', key)} AS {share}
FROM (SELECT {key}, band_id, {_TOTALS} FROM banded WHERE {key} IS NOT NULL GROUP BY {key}, band_id)
"""


STATE_PRICE_BAND_DEMAND_SQL = _band_demand_sql("state", "state_share_pct")
CITY_TIER_PRICE_BAND_DEMAND_SQL = _band_demand_sql("city_tier", "tier_share_pct")
OCCASION_PRICE_BAND_DEMAND_SQL = _band_demand_sql("occasion", "occasion_share_pct")

CATEGORY_DEMAND_BY_PRICE_BAND_SQL = BANDED_CTE_SQL + f"""
SELECT category, {LONG_LABEL_SQL} AS price_band, COUNT(DISTINCT order_id) AS order_count,
       SUM(quantity) AS total_units, SUM(revenue) AS total_revenue, {_MEAN} AS avg_price,
       {_share('SUM(quantity)', 'category')} AS category_share_pct
FROM banded GROUP BY category, band_id
"""

CATEGORY_DEMAND_THRESHOLDS_SQL = BANDED_CTE_SQL + """
, u AS (SELECT category, band_id, SUM(quantity) AS units FROM banded GROUP BY category, band_id)
, l AS (SELECT *, LAG(units) OVER (PARTITION BY category ORDER BY band_id) AS prev_units FROM u)
SELECT category, band_id, units, prev_units,
       ROUND(CAST((units - prev_units) * 100.0 / NULLIF(prev_units, 0) AS DECIMAL(28,9)), 1) AS demand_change_pct,
       CASE WHEN prev_units <> 0 AND (units - prev_units) < -0.30 * prev_units
            THEN 'THRESHOLD — SIGNIFICANT DROP' ELSE 'stable' END AS threshold_flag
FROM l
"""

CHANNEL_DEMAND_BY_PRICE_BAND_SQL = BANDED_CTE_SQL + f"""
SELECT channel, band_id, COUNT(DISTINCT order_id) AS order_count, SUM(quantity) AS total_units,
       SUM(revenue) AS total_revenue, {_share('SUM(quantity)', 'channel')} AS channel_share_pct
FROM banded GROUP BY channel, band_id
"""

_TAGGED_SQL = """
, tagged AS (
  SELECT b.*, trim(t.item, ' ') AS claim_tag
  FROM banded b, unnest(string_split(b.claims, ',')) AS t(item)
  WHERE trim(t.item, ' ') <> '')
"""

CLAIM_DEMAND_BY_PRICE_BAND_SQL = BANDED_CTE_SQL + _TAGGED_SQL + f"""
SELECT claim_tag, band_id, COUNT(DISTINCT order_id) AS order_count, SUM(quantity) AS total_units,
       {_share('SUM(quantity)', 'claim_tag')} AS tag_share_pct
FROM tagged GROUP BY claim_tag, band_id
"""

OCCASION_PERSONA_UNITS_SQL = MASTER_CTE_SQL + f"""
SELECT occasion, persona, SUM(quantity) AS units, COUNT(DISTINCT order_id) AS orders,
       {_share('SUM(quantity)', 'occasion')} AS occasion_share_pct,
       DENSE_RANK() OVER (PARTITION BY occasion ORDER BY SUM(quantity) DESC) AS persona_rank
FROM master WHERE occasion IS NOT NULL GROUP BY occasion, persona
"""

STATE_WTP_INDEX_SQL = MASTER_CTE_SQL + """
SELECT state,
       SUM(quantity) AS total_units,
       SUM(CASE WHEN price >= 30 THEN quantity ELSE 0 END) AS units_above_30,
       SUM(CASE WHEN price >= 50 THEN quantity ELSE 0 END) AS units_above_50,
       ROUND(CAST(SUM(CASE WHEN price >= 30 THEN quantity ELSE 0 END) * 100.0 / SUM(quantity) AS DECIMAL(28,9)), 1)
         AS pct_above_30,
       ROUND(CAST(SUM(CASE WHEN price >= 50 THEN quantity ELSE 0 END) * 100.0 / SUM(quantity) AS DECIMAL(28,9)), 1)
         AS pct_above_50,
       ROUND(CAST(AVG(price) AS DECIMAL(28,9)), 2) AS avg_transaction_price,
       ROUND(CAST(AVG(price) * 100.0 / AVG(AVG(price)) OVER () AS DECIMAL(28,9)), 1) AS wtp_index
FROM master WHERE state IS NOT NULL GROUP BY state
"""

STATE_TIER_ROLLUP_SQL = MASTER_CTE_SQL + """
SELECT CASE GROUPING(state, city_tier) WHEN 0 THEN 'state_tier' WHEN 1 THEN 'state' ELSE 'total' END AS level,
       state, city_tier, COUNT(DISTINCT order_id) AS orders, SUM(quantity) AS units, SUM(revenue) AS revenue
FROM master GROUP BY ROLLUP (state, city_tier)
"""

PERSONA_CLAIM_PREMIUM_SQL = BANDED_CTE_SQL + _TAGGED_SQL + """
, pm AS (SELECT persona, AVG(price) AS pmean FROM master GROUP BY persona)
SELECT t.persona, t.claim_tag, COUNT(DISTINCT t.order_id) AS order_count, SUM(t.quantity) AS total_units,
       ROUND(CAST(AVG(t.price) AS DECIMAL(28,9)), 2) AS avg_price,
       ROUND(CAST(AVG(t.price) - ANY_VALUE(pm.pmean) AS DECIMAL(28,9)), 2) AS premium_vs_persona_avg
FROM tagged t JOIN pm ON t.persona = pm.persona
GROUP BY t.persona, t.claim_tag HAVING COUNT(DISTINCT t.order_id) >= 20
"""

COMPETITOR_TIER_POSITION_SQL = MASTER_CTE_SQL + f"""
, parsed AS ({COMPETITOR_PRICE_PARSE_SQL})
, stats AS (
  SELECT competitor_product_id, SUM(price) / COUNT(price) AS m,
         CASE WHEN SUM(price) < 20 * COUNT(price) THEN 'Budget tier'
              WHEN SUM(price) < 35 * COUNT(price) THEN 'Mid tier' ELSE 'Premium tier' END AS tier
  FROM parsed GROUP BY competitor_product_id)
, ranges AS (SELECT tier, COUNT(*) AS n, MIN(m) AS lo, MAX(m) AS hi FROM stats GROUP BY tier)
SELECT r.tier AS competitor_tier, r.n AS competitor_products,
       ROUND(CAST(r.lo AS DECIMAL(28,9)), 2) AS range_low, ROUND(CAST(r.hi AS DECIMAL(28,9)), 2) AS range_high,
       COALESCE(SUM(m.quantity), 0) AS own_units, COALESCE(SUM(m.revenue), 0) AS own_revenue
FROM ranges r LEFT JOIN master m ON m.price >= r.lo AND m.price <= r.hi
GROUP BY r.tier, r.n, r.lo, r.hi
"""


def _pct_sql(f: float) -> str:
    return f"ROUND(CAST(quantile_cont(CAST(price AS DOUBLE), {f}) AS DECIMAL(18,4)), 2)"


PERSONA_PRICE_PERCENTILES_SQL = MASTER_CTE_SQL + f"""
SELECT persona, COUNT(*) AS lines, MIN(price) AS min_price, {_pct_sql(0.25)} AS p25, {_pct_sql(0.5)} AS p50,
       {_pct_sql(0.75)} AS p75, {_pct_sql(0.9)} AS p90, MAX(price) AS max_price
FROM master GROUP BY persona
"""

PERSONA_BAND_UNITS_WIDE_SQL = BANDED_CTE_SQL + """
, w AS (
  SELECT persona,
         SUM(CASE WHEN band_id = 1 THEN quantity ELSE 0 END) AS band_1_units,
         SUM(CASE WHEN band_id = 2 THEN quantity ELSE 0 END) AS band_2_units,
         SUM(CASE WHEN band_id = 3 THEN quantity ELSE 0 END) AS band_3_units,
         SUM(CASE WHEN band_id = 4 THEN quantity ELSE 0 END) AS band_4_units,
         SUM(CASE WHEN band_id = 5 THEN quantity ELSE 0 END) AS band_5_units,
         SUM(CASE WHEN band_id = 6 THEN quantity ELSE 0 END) AS band_6_units,
         SUM(quantity) AS total_units
  FROM banded GROUP BY persona)
, top AS (
  SELECT persona, band_id FROM (
    SELECT persona, band_id, ROW_NUMBER() OVER (PARTITION BY persona ORDER BY SUM(quantity) DESC, band_id) AS rn
    FROM banded GROUP BY persona, band_id) WHERE rn = 1)
SELECT w.*, top.band_id AS top_band FROM w JOIN top ON w.persona = top.persona
"""

PERSONA_DEMAND_CURVE_SQL = MASTER_CTE_SQL + """
, pp AS (SELECT persona, price, SUM(quantity) AS u, SUM(revenue) AS r FROM master GROUP BY persona, price)
SELECT persona, price,
       SUM(u) OVER (PARTITION BY persona ORDER BY price DESC) AS units_at_or_above,
       ROUND(CAST(SUM(u) OVER (PARTITION BY persona ORDER BY price DESC) * 100.0
                  / SUM(u) OVER (PARTITION BY persona) AS DECIMAL(28,9)), 1) AS share_at_or_above_pct,
       SUM(r) OVER (PARTITION BY persona ORDER BY price DESC) AS revenue_at_or_above
FROM pp
"""

PERSONA_TIER_PRICE_RECOMMENDATION_SQL = MASTER_CTE_SQL + f"""
, pm AS (
  SELECT persona, city_tier, COUNT(*) AS lines, {_MEAN} AS actual_avg_price, {_pct_sql(0.75)} AS p75_price
  FROM master WHERE city_tier IS NOT NULL GROUP BY persona, city_tier)
SELECT *, ROUND(actual_avg_price * 1.08, 2) AS recommended_floor, ROUND(p75_price * 0.95, 2) AS recommended_ceiling
FROM pm
"""

PRODUCT_PRICE_SUMMARY_SQL = f"""
WITH t AS ({CLEAN_TRANSACTIONS_SQL}),
p AS (SELECT product_id, COUNT(*) AS listings, COUNT(DISTINCT category) AS nc, MAX(category) AS cat
      FROM ({CLEAN_PRODUCTS_SQL}) WHERE product_id IS NOT NULL GROUP BY product_id),
l AS (SELECT product_id, COUNT(*) AS lines, SUM(quantity) AS units, SUM(revenue) AS revenue,
             MIN(price) AS min_price, MAX(price) AS max_price, {_MEAN} AS avg_price
      FROM t WHERE product_id IS NOT NULL GROUP BY product_id)
SELECT l.*, COALESCE(p.listings, 0) AS listings, CASE WHEN p.nc = 1 THEN p.cat END AS category
FROM l LEFT JOIN p ON l.product_id = p.product_id
"""

"""Reports over time: calendar buckets, daily prices, rolling shares and cohorts.

Times are line timestamps as stored, without zone. Per-entity sequences (a
product's days, a buyer's first purchase) are computed by aggregating first
and joining back, so a hot product or a bulk buyer never lands whole in one
window partition; windows only ever run over a bounded number of days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import BAND_EDGES, dec, mean_of, orders_count, per_unit, ratio_pct, rounded, snap, units_sum
from ..session import cut_lineage
from .common import dense_rank_desc, join_per_key, share_within, with_band
from .sensitivity import BANDED_CTE_SQL
from .staging import CLEAN_TRANSACTIONS_SQL, MASTER_CTE_SQL


def _dated(df: DataFrame) -> DataFrame:
    return df.where(F.col("timestamp").isNotNull())


def month_of(ts="timestamp"):
    return F.trunc(F.to_date(F.col(ts)), "month")


def day_of(ts="timestamp"):
    return F.to_date(F.col(ts))


def monthly_demand_by_price_band(master: DataFrame, bands: Sequence = BAND_EDGES) -> DataFrame:
    agg = with_band(_dated(master), bands).groupBy(month_of().alias("month"), "band_id").agg(
        orders_count().alias("order_count"),
        units_sum().alias("total_units"),
        F.sum("revenue").alias("total_revenue"),
    )
    return agg.withColumn("month_share_pct", share_within("total_units", ["month"]))


def weekly_persona_avg_price(master: DataFrame) -> DataFrame:
    """Mean price and units per persona per week starting on Monday."""
    week = F.to_date(F.date_trunc("week", F.col("timestamp")))
    agg = _dated(master).groupBy(week.alias("week_start"), "persona").agg(
        F.count("*").alias("lines"),
        units_sum().alias("units"),
        mean_of("price").alias("avg_price"),
        F.sum("revenue").alias("_revenue"),
    )
    return agg.select(
        "week_start", "persona", "lines", "units", "avg_price", per_unit("_revenue", "units").alias("revenue_per_unit")
    )


def daily_channel_revenue(clean_tx: DataFrame) -> DataFrame:
    return _dated(clean_tx).groupBy(day_of().alias("day"), "channel").agg(
        orders_count().alias("orders"),
        F.count("*").alias("lines"),
        units_sum().alias("units"),
        F.sum("revenue").alias("revenue"),
    )


def product_daily_prices(clean_tx: DataFrame) -> DataFrame:
    """Per product and day: lines, units and min, interpolated median and max price."""
    agg = (
        _dated(clean_tx)
        .where(F.col("product_id").isNotNull())
        .groupBy("product_id", day_of().alias("day"))
        .agg(
            F.count("*").alias("lines"),
            units_sum().alias("units"),
            F.min("price").alias("min_price"),
            F.percentile(F.col("price"), 0.5).alias("_median"),
            F.max("price").alias("max_price"),
        )
    )
    return agg.select(
        "product_id",
        "day",
        "lines",
        "units",
        rounded("min_price", 2).alias("min_price"),
        snap("_median").alias("median_price"),
        rounded("max_price", 2).alias("max_price"),
    )


def product_price_changes(daily_prices: DataFrame) -> DataFrame:
    """Days whose rounded median price differs from the product's previous selling day."""
    w = Window.partitionBy("product_id").orderBy("day")
    lagged = daily_prices.select(
        "product_id",
        "day",
        F.lag("day").over(w).alias("prev_day"),
        F.lag("median_price").over(w).alias("prev_median"),
        "median_price",
    )
    return lagged.where(F.col("prev_day").isNotNull() & (F.col("median_price") != F.col("prev_median"))).select(
        "product_id",
        "day",
        "prev_day",
        "prev_median",
        "median_price",
        ratio_pct(F.col("median_price") - F.col("prev_median"), F.col("prev_median"), 1, 10).alias("change_pct"),
    )


def promotion_uplift(clean_tx: DataFrame, min_discount: float = 0.1) -> DataFrame:
    """Per product, daily units and revenue on days of lowered price against its other selling days.

    A day's price is the median of its lines, the usual price the median of all days. A
    promotion day is cheaper than that by ``min_discount`` or more. Products without days of
    both kinds are left out. Medians of cent prices have four decimals at most.
    """
    days = _dated(clean_tx).where("product_id is not null").groupBy("product_id", day_of().alias("day")).agg(
        F.percentile(F.col("price"), 0.5).cast("decimal(12,4)").alias("price"), F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue")
    )
    usual = F.percentile(F.col("price"), 0.5).over(Window.partitionBy("product_id")).cast("decimal(12,4)")
    days = days.withColumn("usual_price", usual).withColumn("is_promo", F.col("price") <= F.col("usual_price") * (1 - dec(min_discount)))
    sides = {"promo": F.col("is_promo"), "regular": ~F.col("is_promo")}
    sums = days.groupBy("product_id", "usual_price").agg(
        *[F.count_if(side).alias(f"{name}_days") for name, side in sides.items()],
        *[F.sum(F.when(side, F.col(c))).cast("double").alias(f"{name}_{c}") for c in ("units", "revenue") for name, side in sides.items()],
    )
    daily = {f"{name}_daily_{c}": F.col(f"{name}_{c}") / F.col(f"{name}_days") for c in ("units", "revenue") for name in sides}
    both = sums.where("promo_days > 0 and regular_days > 0").withColumns(daily)
    change = [(100 * (F.try_divide(F.col(f"promo_daily_{c}"), F.col(f"regular_daily_{c}")) - 1)).alias(f"{c}_change_pct") for c in ("units", "revenue")]
    return both.select("product_id", "usual_price", "promo_days", "regular_days", *daily, *change)


def monthly_state_revenue_rank(master: DataFrame) -> DataFrame:
    agg = _dated(master).where(F.col("state").isNotNull()).groupBy(month_of().alias("month"), "state").agg(
        orders_count().alias("orders"), units_sum().alias("units"), F.sum("revenue").alias("revenue")
    )
    return agg.withColumn("revenue_rank", dense_rank_desc("revenue", ["month"]))


def price_volume_mix(master: DataFrame) -> DataFrame:
    """Each month's revenue change against the month before, split into its causes.

    For products sold in both months: what other prices brought, what the change in
    total units brought at the old prices and mix, and what the shift between products
    brought. Revenue of products that came or went is apart. The five parts add up to
    the change. Months without sales are skipped.
    """
    monthly = cut_lineage(
        _dated(master).groupBy(month_of().alias("month"), "product_id").agg(F.sum("quantity").alias("units"), F.sum("revenue").alias("revenue"))
    )
    months = monthly.groupBy("month").agg(F.sum("revenue").alias("revenue"))
    by_month = Window.orderBy("month")
    months = months.select(
        "*", F.lag("month").over(by_month).alias("prev_month"), F.lag("revenue").over(by_month).alias("prev_revenue"), F.lead("month").over(by_month).alias("next_month")
    )
    # Every product's month counts once as the present one and once as the next month's past.
    now = monthly.select("month", "product_id", F.col("units").alias("u1"), F.col("revenue").alias("r1"), F.lit(None).alias("u0"), F.lit(None).alias("r0"))
    before = monthly.join(months.where("next_month is not null").select("month", "next_month"), "month").select(
        F.col("next_month").alias("month"), "product_id", F.lit(None).alias("u1"), F.lit(None).alias("r1"), F.col("units").alias("u0"), F.col("revenue").alias("r0")
    )
    products = now.unionByName(before).groupBy("month", "product_id").agg(*[F.max(c).alias(c) for c in ("u1", "r1", "u0", "r0")])

    both = F.col("u1").isNotNull() & F.col("u0").isNotNull()

    def times_ratio(amount, units, past_units):
        """amount x units / past units, exact to 12 decimals."""
        return F.try_divide((amount.cast("decimal(22,2)") * units.cast("decimal(13,0)")).cast("decimal(28,2)"), past_units.cast("decimal(13,0)"))

    sums = products.groupBy("month").agg(
        *[F.sum(F.when(both, F.col(c))).alias(c) for c in ("u1", "r1", "u0", "r0")],
        F.sum(F.when(both, times_ratio(F.col("r0"), F.col("u1"), F.col("u0")))).alias("at_old_prices"),
        F.sum(F.when(F.col("u0").isNull(), F.col("r1"))).alias("new"),
        F.sum(F.when(F.col("u1").isNull(), F.col("r0"))).alias("dropped"),
    )
    grown = times_ratio(F.col("r0"), F.col("u1"), F.col("u0"))

    def cents(effect):
        # Quotients that add up to half a cent may miss it by their last decimals.
        return F.coalesce(F.round(F.round(effect, 8), 2).cast("double"), F.lit(0.0))

    return months.where("prev_month is not null").join(sums, "month").select(
        "month",
        "prev_month",
        F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        F.col("prev_revenue").cast("decimal(22,2)").alias("prev_revenue"),
        cents(F.col("r1") - F.col("at_old_prices")).alias("price_effect"),
        cents(grown - F.col("r0")).alias("volume_effect"),
        cents(F.col("at_old_prices") - grown).alias("mix_effect"),
        F.coalesce("new", F.lit(0)).cast("decimal(22,2)").alias("new_products"),
        (-F.coalesce("dropped", F.lit(0))).cast("decimal(22,2)").alias("dropped_products"),
    )


def hourly_persona_profile(master: DataFrame) -> DataFrame:
    agg = _dated(master).groupBy("persona", F.hour("timestamp").cast("int").alias("hour")).agg(
        orders_count().alias("orders"), units_sum().alias("units"), mean_of("price").alias("avg_price")
    )
    return agg.withColumn("persona_share_pct", share_within("units", ["persona"]))


def rolling_band_share(master: DataFrame, days: int = 28, bands: Sequence = BAND_EDGES) -> DataFrame:
    """Each band's share of units over the trailing ``days`` days, for every day with sales.

    Daily band totals are spread to the days whose window they fall in, then
    kept only for days that have sales; the result is bounded by the number
    of days times bands, whatever the line volume.
    """
    daily = cut_lineage(
        with_band(_dated(master), bands).groupBy(day_of().alias("_d"), "band_id").agg(F.sum("quantity").alias("_u"))
    )
    sale_days = daily.select(F.col("_d").alias("day")).distinct()
    spread = daily.select(
        F.explode(F.sequence(F.col("_d"), F.date_add(F.col("_d"), days - 1))).alias("day"), "band_id", "_u"
    )
    window_units = spread.join(sale_days, "day").groupBy("day", "band_id").agg(
        F.sum("_u").cast("bigint").alias("window_units")
    )
    return window_units.withColumn("window_share_pct", share_within("window_units", ["day"]))


def rolling_band_share_28d(master: DataFrame) -> DataFrame:
    return rolling_band_share(master, 28)


def buyer_cohort_prices(master: DataFrame) -> DataFrame:
    """Mean price by first-purchase month cohort and months since the first purchase."""
    months = _dated(master).groupBy("user_id", month_of().alias("_month")).agg(
        F.sum("quantity").alias("_units"), F.sum("price").alias("_price_sum"), F.count("*").alias("_lines")
    )
    # At most one row per buyer and month, so the window is small for any buyer.
    cohort = F.min("_month").over(Window.partitionBy("user_id"))
    rows = months.withColumn("cohort", cohort).withColumn(
        "months_since", F.months_between("_month", "cohort").cast("int")
    )
    return rows.groupBy("cohort", "months_since").agg(
        F.count("*").alias("buyers"),
        F.sum("_units").cast("bigint").alias("units"),
        rounded(F.try_divide(F.sum("_price_sum"), F.sum("_lines")), 2).alias("avg_price"),
    )


def repeat_buyer_rate(master: DataFrame) -> DataFrame:
    """Share of each persona's buyers with two or more orders, and both groups' mean prices."""
    buyers = master.groupBy("persona", "user_id").agg(
        F.count_distinct("order_id").alias("_orders"),
        F.sum("price").alias("_price_sum"),
        F.count("*").alias("_lines"),
    )
    repeat = F.col("_orders") >= 2
    agg = buyers.groupBy("persona").agg(
        F.count("*").alias("buyers"),
        F.count(F.when(repeat, 1)).alias("repeat_buyers"),
        F.sum(F.when(repeat, F.col("_price_sum"))).alias("_rp"),
        F.sum(F.when(repeat, F.col("_lines"))).alias("_rl"),
        F.sum(F.when(~repeat, F.col("_price_sum"))).alias("_op"),
        F.sum(F.when(~repeat, F.col("_lines"))).alias("_ol"),
    )
    return agg.select(
        "persona",
        "buyers",
        "repeat_buyers",
        ratio_pct("repeat_buyers", "buyers").alias("repeat_rate_pct"),
        rounded(F.try_divide(F.col("_rp"), F.col("_rl")), 2).alias("repeat_avg_price"),
        rounded(F.try_divide(F.col("_op"), F.col("_ol")), 2).alias("once_avg_price"),
    )


def price_sigma_outliers(purchases: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Raw lines priced more than ``sigmas`` population deviations from their product's mean.

    Per-product statistics are one aggregate row per product, joined back to
    the lines with each product's lines split over several tasks.
    """
    rows = purchases.where(
        F.col("product_id").isNotNull() & F.col("price").isNotNull() & (F.col("price") > F.lit(0))
    )
    stats = rows.groupBy("product_id").agg(
        F.avg("price").cast("double").alias("product_mean"),
        F.stddev_pop(F.col("price").cast("double")).alias("product_std"),
    )
    joined = join_per_key(rows.select("order_id", "product_id", "price"), stats, "product_id", ["order_id", "price"])
    dev = F.col("price").cast("double") - F.col("product_mean")
    return joined.where((F.col("product_std") > 0) & (F.abs(dev) > F.lit(sigmas) * F.col("product_std"))).select(
        "order_id", "product_id", "price", "product_mean", "product_std", (dev / F.col("product_std")).alias("z_score")
    )


# DuckDB SQL stating what each report over time returns, over the raw inputs registered as views.

_MEAN = "ROUND(CAST(AVG(price) AS DECIMAL(28,9)), 2)"


def _share(units: str, keys: str) -> str:
    return f"ROUND(CAST({units} * 100.0 / SUM({units}) OVER (PARTITION BY {keys}) AS DECIMAL(28,9)), 1)"


MONTHLY_DEMAND_BY_PRICE_BAND_SQL = BANDED_CTE_SQL + f"""
SELECT CAST(date_trunc('month', "timestamp") AS DATE) AS month, band_id,
       COUNT(DISTINCT order_id) AS order_count, SUM(quantity) AS total_units, SUM(revenue) AS total_revenue,
       {_share('SUM(quantity)', "CAST(date_trunc('month', \"timestamp\") AS DATE)")} AS month_share_pct
FROM banded WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

WEEKLY_PERSONA_AVG_PRICE_SQL = MASTER_CTE_SQL + f"""
SELECT CAST(date_trunc('week', "timestamp") AS DATE) AS week_start, persona, COUNT(*) AS lines,
       SUM(quantity) AS units, {_MEAN} AS avg_price,
       ROUND(CAST(SUM(revenue) / NULLIF(SUM(quantity), 0) AS DECIMAL(28,9)), 2) AS revenue_per_unit
FROM master WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

DAILY_CHANNEL_REVENUE_SQL = f"""
SELECT CAST("timestamp" AS DATE) AS day, channel, COUNT(DISTINCT order_id) AS orders, COUNT(*) AS lines,
       SUM(quantity) AS units, SUM(revenue) AS revenue
FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

PRODUCT_DAILY_PRICES_SQL = f"""
SELECT product_id, CAST("timestamp" AS DATE) AS day, COUNT(*) AS lines, SUM(quantity) AS units,
       MIN(price) AS min_price,
       ROUND(CAST(quantile_cont(CAST(price AS DOUBLE), 0.5) AS DECIMAL(18,4)), 2) AS median_price,
       MAX(price) AS max_price
FROM ({CLEAN_TRANSACTIONS_SQL}) WHERE "timestamp" IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2
"""

PRODUCT_PRICE_CHANGES_SQL = f"""
WITH d AS ({PRODUCT_DAILY_PRICES_SQL}),
l AS (SELECT product_id, day, LAG(day) OVER (PARTITION BY product_id ORDER BY day) AS prev_day,
             LAG(median_price) OVER (PARTITION BY product_id ORDER BY day) AS prev_median, median_price FROM d)
SELECT product_id, day, prev_day, prev_median, median_price,
       ROUND(CAST((median_price - prev_median) * 100.0 / NULLIF(prev_median, 0) AS DECIMAL(28,9)), 1) AS change_pct
FROM l WHERE prev_day IS NOT NULL AND median_price <> prev_median
"""

MONTHLY_STATE_REVENUE_RANK_SQL = MASTER_CTE_SQL + """
SELECT CAST(date_trunc('month', "timestamp") AS DATE) AS month, state, COUNT(DISTINCT order_id) AS orders,
       SUM(quantity) AS units, SUM(revenue) AS revenue,
       DENSE_RANK() OVER (PARTITION BY CAST(date_trunc('month', "timestamp") AS DATE) ORDER BY SUM(revenue) DESC)
         AS revenue_rank
FROM master WHERE "timestamp" IS NOT NULL AND state IS NOT NULL GROUP BY 1, 2
"""

HOURLY_PERSONA_PROFILE_SQL = MASTER_CTE_SQL + f"""
SELECT persona, CAST(hour("timestamp") AS INTEGER) AS hour, COUNT(DISTINCT order_id) AS orders,
       SUM(quantity) AS units, {_MEAN} AS avg_price, {_share('SUM(quantity)', 'persona')} AS persona_share_pct
FROM master WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
"""

ROLLING_BAND_SHARE_28D_SQL = BANDED_CTE_SQL + f"""
, daily AS (SELECT CAST("timestamp" AS DATE) AS d, band_id, SUM(quantity) AS u
            FROM banded WHERE "timestamp" IS NOT NULL GROUP BY 1, 2)
, days AS (SELECT DISTINCT d FROM daily)
, w AS (SELECT days.d AS day, daily.band_id, SUM(daily.u) AS window_units
        FROM days JOIN daily ON daily.d BETWEEN days.d - INTERVAL 27 DAY AND days.d GROUP BY 1, 2)
SELECT day, band_id, window_units, {_share('window_units', 'day')} AS window_share_pct FROM w
"""

BUYER_COHORT_PRICES_SQL = MASTER_CTE_SQL + f"""
, dated AS (SELECT * FROM master WHERE "timestamp" IS NOT NULL)
, first AS (SELECT user_id, CAST(date_trunc('month', MIN("timestamp")) AS DATE) AS cohort FROM dated GROUP BY user_id)
SELECT f.cohort, CAST(datediff('month', f.cohort, CAST(date_trunc('month', d."timestamp") AS DATE)) AS INTEGER)
         AS months_since,
       COUNT(DISTINCT d.user_id) AS buyers, SUM(d.quantity) AS units,
       ROUND(CAST(AVG(d.price) AS DECIMAL(28,9)), 2) AS avg_price
FROM dated d JOIN first f ON d.user_id = f.user_id GROUP BY 1, 2
"""

REPEAT_BUYER_RATE_SQL = MASTER_CTE_SQL + """
, b AS (SELECT persona, user_id, COUNT(DISTINCT order_id) >= 2 AS rep, SUM(price) AS ps, COUNT(*) AS n
        FROM master GROUP BY persona, user_id)
SELECT persona, COUNT(*) AS buyers, COUNT(*) FILTER (WHERE rep) AS repeat_buyers,
       ROUND(CAST(COUNT(*) FILTER (WHERE rep) * 100.0 / COUNT(*) AS DECIMAL(28,9)), 1) AS repeat_rate_pct,
       ROUND(CAST(SUM(ps) FILTER (WHERE rep) / SUM(n) FILTER (WHERE rep) AS DECIMAL(28,9)), 2) AS repeat_avg_price,
       ROUND(CAST(SUM(ps) FILTER (WHERE NOT rep) / SUM(n) FILTER (WHERE NOT rep) AS DECIMAL(28,9)), 2)
         AS once_avg_price
FROM b GROUP BY persona
"""

PRICE_SIGMA_OUTLIERS_SQL = """
WITH r AS (SELECT order_id, product_id, price FROM purchases
           WHERE product_id IS NOT NULL AND price IS NOT NULL AND price > 0),
s AS (SELECT product_id, AVG(CAST(price AS DOUBLE)) AS m, STDDEV_POP(CAST(price AS DOUBLE)) AS sd
      FROM r GROUP BY product_id)
SELECT r.order_id, r.product_id, r.price, s.m AS product_mean, s.sd AS product_std,
       (CAST(r.price AS DOUBLE) - s.m) / s.sd AS z_score
FROM r JOIN s ON r.product_id = s.product_id
WHERE s.sd > 0 AND abs(CAST(r.price AS DOUBLE) - s.m) > 3 * s.sd
"""

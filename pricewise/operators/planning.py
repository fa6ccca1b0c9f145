"""Launch price planning from the fitted demand curves and the recommended price ranges.

Each persona's demand is its log-log fit, units(p) = exp(a) x p^(-e). The
revenue index compares the predicted revenue at candidate prices with the
predicted revenue at today's mean price; the launch ladder picks one price
per competitor tier. Candidates are generated per fitted persona with
``sequence``/``explode`` (a fixed-size grid), so nothing is cross-joined and
the work after the fits is bounded by personas x candidates.

Ranges, gains and their test on later sales all start from units and revenue per
persona and cent price, so master is read once and the rest is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import BAND_EDGES, band_id, dec, ratio_pct, rounded, snap, units_sum
from ..session import cut_lineage
from .context import competitor_stats, competitor_tier, recommended_range
from .models import persona_price_elasticity
from .segments import persona_claim_premium
from .sensitivity import DROP_FLAG, demand_thresholds
from .staging import competitor_price_parse


def price_totals(master: DataFrame, *keys: str) -> DataFrame:
    """``lines``, ``quantity`` and ``revenue`` per persona, ``keys`` and price, computed once.

    Reports that only sum quantity or revenue by price read this table like master.
    """
    return cut_lineage(
        master.groupBy("persona", *keys, "price").agg(
            F.count("*").alias("lines"), F.sum("quantity").alias("quantity"), F.sum("revenue").alias("revenue")
        )
    )


def mean_price():
    """Exact mean price of the lines behind ``price_totals``, 2 decimals."""
    return rounded(F.try_divide(F.sum(F.col("price") * F.col("lines")).cast("decimal(20,2)"), F.sum("lines")), 2)


def _predicted_units(price):
    return F.exp(F.col("intercept")) * F.pow(price, -F.col("elasticity"))


def revenue_index_curve(master: DataFrame, low: float = 1.0, high: float = 200.0, step: float = 1.0) -> DataFrame:
    """Predicted units, revenue and revenue index (100 = today's mean price) per candidate price.

    ``lines_near`` is the number of lines sold within half a step of the price. Where it
    is small, the index rests on the shape of the fitted curves alone.
    """
    totals = price_totals(master)
    average = F.sum(F.col("price") * F.col("lines")).cast("double") / F.sum("lines")
    reference = totals.select(average).scalar()
    fits = persona_price_elasticity(totals).where("elasticity is not null")
    base = fits.select(F.sum(_predicted_units(reference) * reference)).scalar()
    candidate = F.explode(F.sequence(F.lit(0), F.lit(int(round((high - low) / step)))))
    grid = fits.select("intercept", "elasticity", candidate.alias("at"))
    price = F.round(F.lit(low) + F.col("at") * F.lit(step), 2)
    curve = grid.withColumn("candidate_price", price).withColumn("units", _predicted_units(F.col("candidate_price"))).groupBy("at", "candidate_price").agg(
        F.sum("units").alias("predicted_units"), F.sum(F.col("units") * F.col("candidate_price")).alias("predicted_revenue")
    )
    near = totals.groupBy(F.floor((F.col("price").cast("double") - low) / step + 0.5).cast("int").alias("at")).agg(F.sum("lines").alias("lines_near"))
    return curve.join(near, "at", "left").select(
        "candidate_price",
        "predicted_units",
        "predicted_revenue",
        (F.lit(100.0) * F.col("predicted_revenue") / base).alias("revenue_index"),
        F.round(reference, 2).alias("reference_price"),
        F.coalesce("lines_near", F.lit(0)).alias("lines_near"),
    )


def launch_price_ladder(
    master: DataFrame, competitors: DataFrame, steps: int = 400, edges: Sequence = (20, 35)
) -> DataFrame:
    """One launch price per competitor tier, chosen within the tier's range of mean prices.

    Candidates are the ends of the range and up to ``steps`` whole-cent prices
    between them. Prices in a band where demand drops sharply against the band
    below are chosen only if the range has no others; among the rest, the highest
    predicted revenue wins. Each rung reports the range, the price, its predicted
    units and revenue, its revenue index against today's mean price, and whether
    it lies in such a band.
    """
    totals = price_totals(master)
    reference = totals.agg(F.sum(F.col("price") * F.col("lines")).cast("double") / F.sum("lines")).first()[0]
    # One curve per persona and at most one tier per edge: both fit in a row.
    fitted = persona_price_elasticity(totals).where(F.col("elasticity").isNotNull())
    curves = [(r["intercept"], r["elasticity"]) for r in fitted.collect()]
    flagged = demand_thresholds(totals).where(F.col("threshold_flag") == F.lit(DROP_FLAG)).select("band_id").collect()
    cliff_bands = [r["band_id"] for r in flagged]

    def units_at(price):
        return sum((F.exp(F.lit(a)) * F.pow(price, F.lit(-e)) for a, e in curves), F.lit(0.0))

    tiers = competitor_stats(competitor_price_parse(competitors), edges).where("_mean > 0").groupBy("competitor_tier").agg(
        F.min("_mean").cast("double").alias("range_low"), F.max("_mean").cast("double").alias("range_high")
    )
    low, high = (F.greatest(F.lit(1), F.round(F.col(c) * 100)).cast("bigint") for c in ("range_low", "range_high"))
    step = F.greatest(F.lit(1), F.ceil((high - low) / steps)).cast("bigint")
    cents = F.explode(F.array_union(F.sequence(low, high, step), F.array(high)))
    priced = tiers.withColumn("_cents", cents).withColumn("candidate_price", F.col("_cents") / 100)
    units = units_at(F.col("candidate_price"))
    priced = priced.withColumn("_cliff", band_id(F.col("candidate_price").cast("decimal(10,2)")).isin(cliff_bands)).withColumns(
        {
            "predicted_units": units,
            "predicted_revenue": units * F.col("candidate_price"),
            "revenue_index": F.try_divide(F.lit(100.0) * units * F.col("candidate_price"), units_at(F.lit(reference)) * F.lit(reference)),
        }
    )
    best = priced.groupBy("competitor_tier", "range_low", "range_high").agg(
        F.max_by(
            F.struct("candidate_price", "predicted_units", "predicted_revenue", "revenue_index", "_cliff"),
            F.struct(~F.col("_cliff"), F.col("predicted_revenue"), -F.col("candidate_price")),
        ).alias("b")
    )
    return best.select(
        F.dense_rank().over(Window.orderBy("range_low")).alias("rung"),
        "competitor_tier",
        F.round("range_low", 2).alias("range_low"),
        F.round("range_high", 2).alias("range_high"),
        F.col("b.candidate_price").alias("launch_price"),
        F.col("b.predicted_units").alias("predicted_units"),
        F.col("b.predicted_revenue").alias("predicted_revenue"),
        F.col("b.revenue_index").alias("revenue_index"),
        F.col("b._cliff").alias("in_threshold_band"),
    )


def price_ranges(totals: DataFrame) -> DataFrame:
    """Per persona the mean price and the recommended range, over ``price_totals``."""
    stats = totals.groupBy("persona").agg(
        mean_price().alias("actual_avg_price"), snap(F.percentile(F.col("price"), 0.75, F.col("lines"))).alias("_p75")
    )
    return stats.select("persona", "actual_avg_price", *recommended_range(F.col("actual_avg_price"), F.col("_p75")))


def price_recommendation_backtest(master: DataFrame, cutoff: str = "2026-01-01 00:00:00") -> DataFrame:
    """How each persona's later units lie against the price range recommended from sales before ``cutoff``.

    Lines without a time are left out. A persona without later sales keeps its row.
    """
    is_later = F.col("timestamp") >= F.lit(cutoff).cast("timestamp_ntz")
    totals = price_totals(master.where("timestamp is not null").withColumn("is_later", is_later), "is_later")
    ranges = price_ranges(totals.where("not is_later"))
    low, high = (end("recommended_floor", "recommended_ceiling") for end in (F.least, F.greatest))
    place = F.when(F.col("price") < low, "below").when(F.col("price") > high, "above").otherwise("within")
    placed = ranges.join(totals.where("is_later"), "persona", "left").withColumn("_place", place)

    def units(where):
        return F.coalesce(units_sum(F.when(where, F.col("quantity"))), F.lit(0)).cast("bigint")

    return (
        placed.groupBy("persona", "recommended_floor", "recommended_ceiling")
        .agg(
            units(F.lit(True)).alias("later_units"),
            *[units(F.col("_place") == name).alias(f"units_{name}") for name in ("below", "within", "above")],
            mean_price().alias("later_avg_price"),
        )
        .select(
            "persona",
            "recommended_floor",
            "recommended_ceiling",
            "later_units",
            "units_below",
            "units_within",
            "units_above",
            ratio_pct("units_within", "later_units").alias("within_pct"),
            "later_avg_price",
        )
    )


TARGET_PERSONAS = ("budget", "fitness", "premium")


def price_ladder_gain(master: DataFrame, personas: Sequence[str] = TARGET_PERSONAS, bands: Sequence = BAND_EDGES) -> DataFrame:
    """Projected revenue if each of ``personas`` gets its recommended floor as launch price.

    If demand drops sharply in a band that starts between today's mean price and that
    floor, the launch price stays a cent below the band. Revenue follows the persona's
    own price elasticity; personas without a launch price or elasticity keep theirs.
    The row without a persona adds up all others.
    """
    totals = price_totals(master)
    flagged = demand_thresholds(totals, bands).where((F.col("threshold_flag") == DROP_FLAG) & (F.col("band_id") > 1))
    starts = F.element_at(F.array(*[dec(edge).cast("decimal(10,2)") for edge in bands]), F.col("band_id") - 1)
    cliffs = flagged.select(F.collect_list(starts)).scalar()
    mean, floor = F.col("actual_avg_price"), F.col("recommended_floor")
    below_cliff = F.array_min(F.filter("_cliffs", lambda start: (start > mean) & (start <= floor))) - dec("0.01")
    launch = F.when(F.col("persona").isin(list(personas)), F.coalesce(below_cliff, floor)).cast("decimal(10,2)")

    revenue = totals.groupBy("persona").agg(F.sum("revenue").cast("decimal(22,2)").alias("current_revenue"))
    planned = (
        price_ranges(totals)
        .withColumn("_cliffs", cliffs)
        .withColumn("launch_price", launch)
        .join(persona_price_elasticity(totals).select("persona", "elasticity"), "persona", "left")
        .join(revenue, "persona")
    )
    current = F.col("current_revenue").cast("double")
    change = F.pow(F.col("launch_price").cast("double") / F.nullif(mean.cast("double"), F.lit(0.0)), 1 - F.col("elasticity"))
    rows = planned.select(
        "persona", "actual_avg_price", "launch_price", "elasticity", "current_revenue", F.coalesce(current * change, current).alias("projected_revenue")
    )
    every = rows.agg(F.count("*").alias("_rows"), F.sum("current_revenue").cast("decimal(22,2)").alias("current_revenue"), F.sum("projected_revenue").alias("projected_revenue"))
    gain = F.try_divide(100 * (F.col("projected_revenue") - current), current)
    return rows.unionByName(every.where("_rows > 0").drop("_rows"), allowMissingColumns=True).withColumn("gain_pct", gain)


def best_values(master: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per persona, the value of each of ``columns`` with the largest revenue; ties go to the smaller text."""
    cells = F.array(*[F.struct(F.lit(name).alias("column"), F.col(name).alias("value")) for name in columns])
    values = master.select("persona", "revenue", F.explode(cells).alias("cell")).select("persona", "revenue", "cell.*")
    sums = values.where("value is not null").groupBy("persona", "column", "value").agg(F.sum("revenue").alias("revenue"))
    rank = F.struct(-F.col("revenue"), F.col("value"))
    return sums.groupBy("persona").agg(*[F.min_by("value", F.when(F.col("column") == name, rank)).alias(f"top_{name}") for name in columns])


def pricing_playbook(master: DataFrame, competitors: DataFrame) -> DataFrame:
    """For each persona with a launch price: the price, its gain, its competitors and where, when and with which claim to sell.

    Master is built once, with the few columns that the parts need.
    """
    columns = ["persona", "price", "quantity", "revenue", "state", "city_tier", "occasion", "claims", "product_id", "order_id"]
    master = cut_lineage(master.select(*columns))
    gains = price_ladder_gain(master).where("persona is not null and launch_price is not null")
    tiers = competitor_stats(competitor_price_parse(competitors)).groupBy("competitor_tier").agg(F.count("*").alias("tier_competitors"))
    best_claim = F.struct(-F.col("premium_vs_persona_avg"), F.col("claim_tag"))
    claims = persona_claim_premium(master).groupBy("persona").agg(F.min_by("claim_tag", best_claim).alias("top_claim"))
    return (
        gains.withColumn("competitor_tier", competitor_tier(F.col("launch_price")))
        .join(tiers, "competitor_tier", "left")
        .join(best_values(master, ["state", "city_tier", "occasion"]), "persona", "left")
        .join(claims, "persona", "left")
        .select(
            "persona",
            "launch_price",
            "gain_pct",
            "competitor_tier",
            F.coalesce("tier_competitors", F.lit(0)).alias("tier_competitors"),
            "top_state",
            "top_city_tier",
            "top_occasion",
            "top_claim",
        )
    )

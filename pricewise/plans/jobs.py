"""Batch jobs: each reads the raw inputs from a folder and returns one report.

Every job takes ``(spark, source_dir)``, where ``source_dir`` holds one
Parquet entry per input (``purchases.parquet`` and so on), and returns a lazy
DataFrame. Staging and quarantine jobs also publish their rows as a table
under the session's shared folder and return that table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import approx, audit, context, models, orders, planning, segments, sensitivity, similarity, staging, temporal
from ..sources import read_inputs, read_one
from ..streaming import lines, reports
from . import refresh
from .tables import TableStore


def _master(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.master_from_inputs(read_inputs(spark, source_dir))


def _orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Master for reports that count distinct orders."""
    return staging.master_from_inputs(read_inputs(spark, source_dir), count_orders=True)


def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.clean_transactions(read_one(spark, source_dir, "purchases"))


# Staging, each published as a table.


def clean_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    return TableStore(spark).publish("clean_transactions", _clean(spark, source_dir))


def clean_geography(spark: SparkSession, source_dir: str) -> DataFrame:
    geo = staging.clean_geography(read_one(spark, source_dir, "geography_occasion"))
    return TableStore(spark).publish("clean_geography", geo)


def clean_products(spark: SparkSession, source_dir: str) -> DataFrame:
    prod = staging.clean_products(read_one(spark, source_dir, "product_metadata"))
    return TableStore(spark).publish("clean_products", prod)


def build_master(spark: SparkSession, source_dir: str) -> DataFrame:
    return TableStore(spark).publish("build_master", _master(spark, source_dir))


def transaction_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    rejects = staging.transaction_rejects(read_one(spark, source_dir, "purchases"))
    return TableStore(spark).publish("transaction_rejects", rejects)


def master_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    rejects = staging.master_rejects(_clean(spark, source_dir), read_one(spark, source_dir, "consumer_insights"))
    return TableStore(spark).publish("master_rejects", rejects)


def register_staged_views(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.register_staged_views(read_inputs(spark, source_dir))


def competitor_price_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.competitor_price_parse(read_one(spark, source_dir, "competitor_pricing"))


# Price sensitivity.


def demand_by_price_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return sensitivity.demand_by_price_band(_orders(spark, source_dir))


def demand_thresholds(spark: SparkSession, source_dir: str) -> DataFrame:
    return sensitivity.demand_thresholds(_master(spark, source_dir))


def persona_price_sensitivity(spark: SparkSession, source_dir: str) -> DataFrame:
    return sensitivity.persona_price_sensitivity(_orders(spark, source_dir))


def willingness_to_pay(spark: SparkSession, source_dir: str) -> DataFrame:
    return sensitivity.willingness_to_pay(_master(spark, source_dir))


def quantity_elasticity_proxy(spark: SparkSession, source_dir: str) -> DataFrame:
    return sensitivity.quantity_elasticity_proxy(_orders(spark, source_dir))


# Context.


def claim_price_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    return context.claim_price_premium(_orders(spark, source_dir))


def state_pricing_power(spark: SparkSession, source_dir: str) -> DataFrame:
    return context.state_pricing_power(_orders(spark, source_dir))


def city_tier_tradeoff(spark: SparkSession, source_dir: str) -> DataFrame:
    return context.city_tier_tradeoff(_orders(spark, source_dir))


def occasion_pricing(spark: SparkSession, source_dir: str) -> DataFrame:
    return context.occasion_pricing(_orders(spark, source_dir))


def persona_city_tier_pricing(spark: SparkSession, source_dir: str) -> DataFrame:
    return context.persona_city_tier_pricing(_orders(spark, source_dir))


def revenue_volume_tradeoff(spark: SparkSession, source_dir: str) -> DataFrame:
    return context.revenue_volume_tradeoff(_master(spark, source_dir))


def competitor_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    return context.competitor_benchmark(read_one(spark, source_dir, "competitor_pricing"))


def persona_price_recommendation(spark: SparkSession, source_dir: str) -> DataFrame:
    return context.persona_price_recommendation(_master(spark, source_dir))


# Segments.


def _segment_job(operator, master=_master):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return operator(master(spark, source_dir))

    job.__name__ = operator.__name__
    job.__qualname__ = operator.__name__
    job.__doc__ = f"``{operator.__name__}`` over master built from the inputs in ``source_dir``."
    return job


state_persona_pricing = _segment_job(segments.state_persona_pricing, _orders)
persona_occasion_pricing = _segment_job(segments.persona_occasion_pricing, _orders)
persona_income_age_pricing = _segment_job(segments.persona_income_age_pricing, _orders)
state_price_band_demand = _segment_job(segments.state_price_band_demand, _orders)
city_tier_price_band_demand = _segment_job(segments.city_tier_price_band_demand, _orders)
occasion_price_band_demand = _segment_job(segments.occasion_price_band_demand, _orders)
category_demand_by_price_band = _segment_job(segments.category_demand_by_price_band, _orders)
category_demand_thresholds = _segment_job(segments.category_demand_thresholds)
channel_demand_by_price_band = _segment_job(segments.channel_demand_by_price_band, _orders)
claim_demand_by_price_band = _segment_job(segments.claim_demand_by_price_band, _orders)
occasion_persona_units = _segment_job(segments.occasion_persona_units, _orders)
state_wtp_index = _segment_job(segments.state_wtp_index)
state_tier_rollup = _segment_job(segments.state_tier_rollup)
persona_claim_premium = _segment_job(segments.persona_claim_premium, _orders)
persona_price_percentiles = _segment_job(segments.persona_price_percentiles)
persona_band_units_wide = _segment_job(segments.persona_band_units_wide)
persona_demand_curve = _segment_job(segments.persona_demand_curve)
persona_tier_price_recommendation = _segment_job(segments.persona_tier_price_recommendation)
pack_size_unit_price = _segment_job(segments.pack_size_unit_price)
segment_price_confidence = _segment_job(segments.segment_price_confidence)
price_band_switching = _segment_job(orders.price_band_switching)


def product_bundle_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    return orders.product_bundle_pairs(_clean(spark, source_dir))


def comparable_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return similarity.comparable_products(_clean(spark, source_dir), read_one(spark, source_dir, "product_metadata"))


def competitor_tier_position(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.competitor_tier_position(
        _master(spark, source_dir), read_one(spark, source_dir, "competitor_pricing")
    )


def product_price_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return segments.product_price_summary(_clean(spark, source_dir), read_one(spark, source_dir, "product_metadata"))


# Time.

monthly_demand_by_price_band = _segment_job(temporal.monthly_demand_by_price_band, _orders)
weekly_persona_avg_price = _segment_job(temporal.weekly_persona_avg_price)
monthly_state_revenue_rank = _segment_job(temporal.monthly_state_revenue_rank, _orders)
hourly_persona_profile = _segment_job(temporal.hourly_persona_profile, _orders)
rolling_band_share_28d = _segment_job(temporal.rolling_band_share_28d)
buyer_cohort_prices = _segment_job(temporal.buyer_cohort_prices)
repeat_buyer_rate = _segment_job(temporal.repeat_buyer_rate)
price_volume_mix = _segment_job(temporal.price_volume_mix)


def daily_channel_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return temporal.daily_channel_revenue(_clean(spark, source_dir))


def product_daily_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return temporal.product_daily_prices(_clean(spark, source_dir))


def product_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return temporal.product_price_changes(temporal.product_daily_prices(_clean(spark, source_dir)))


def promotion_uplift(spark: SparkSession, source_dir: str) -> DataFrame:
    return temporal.promotion_uplift(_clean(spark, source_dir))


def price_sigma_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return temporal.price_sigma_outliers(read_one(spark, source_dir, "purchases"))


# Audits.


def lookup_key_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    i = read_inputs(spark, source_dir)
    return audit.lookup_key_duplicates(i.purchases, i.consumer_insights, i.geography_occasion, i.product_metadata)


def master_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    i = read_inputs(spark, source_dir)
    return audit.master_reconciliation(i.purchases, i.consumer_insights, i.geography_occasion, i.product_metadata)


def persona_double_counting(spark: SparkSession, source_dir: str) -> DataFrame:
    i = read_inputs(spark, source_dir)
    return audit.persona_double_counting(i.purchases, i.consumer_insights, staging.master_from_inputs(i))


def label_alias_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    i = read_inputs(spark, source_dir)
    labels = similarity.label_counts(i.purchases, i.consumer_insights, i.geography_occasion, i.product_metadata)
    return similarity.label_alias_suggestions(labels)


def orphan_line_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    i = read_inputs(spark, source_dir)
    flagged = audit.master_with_match_flags(
        staging.clean_transactions(i.purchases),
        i.consumer_insights,
        staging.clean_geography(i.geography_occasion),
        staging.clean_products(i.product_metadata),
    )
    return audit.orphan_line_audit(flagged)


def raw_input_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.raw_input_profile(read_inputs(spark, source_dir).as_dict())


# The full refresh.


def pricing_refresh_run(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.pricing_refresh_run(spark, source_dir)


# Streams, each run over all available input.


def master_stream_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    return lines.master_stream_refresh(spark, source_dir)


def streaming_transaction_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    return lines.streaming_transaction_rejects(spark, source_dir)


def streaming_late_line_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return lines.streaming_late_line_audit(spark, source_dir)


def streaming_demand_by_price_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.streaming_demand_by_price_band(spark, source_dir)


def streaming_state_pricing_power(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.streaming_state_pricing_power(spark, source_dir)


def streaming_persona_wtp(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.streaming_persona_wtp(spark, source_dir)


def streaming_occasion_pricing(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.streaming_occasion_pricing(spark, source_dir)


def streaming_competitor_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.streaming_competitor_benchmark(spark, source_dir)


def streaming_daily_band_units(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.streaming_daily_band_units(spark, source_dir)


# Approximate and sampled reports.


def approx_persona_price_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_persona_price_percentiles(_master(spark, source_dir))


def approx_order_counts_by_band(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_order_counts_by_band(_master(spark, source_dir))


def approx_buyers_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_buyers_by_state(_master(spark, source_dir))


def approx_claim_order_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_claim_order_counts(_master(spark, source_dir))


def approx_top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_top_products(_clean(spark, source_dir))


def sampled_persona_band_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.sampled_persona_band_shares(_master(spark, source_dir))


# Demand models and launch planning.


def persona_price_elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.persona_price_elasticity(_master(spark, source_dir))


def category_price_elasticity(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.category_price_elasticity(_master(spark, source_dir))


def claim_hedonic_price_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.claim_hedonic_price_model(spark, _master(spark, source_dir))


def weekly_units_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.weekly_units_forecast(_master(spark, source_dir))


def user_price_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.user_price_segments(_clean(spark, source_dir))


def segment_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    segments = models.user_price_segments(_clean(spark, source_dir))
    return models.segment_profile(segments, read_one(spark, source_dir, "consumer_insights"))


def persona_classifier_accuracy(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.persona_classifier_accuracy(_clean(spark, source_dir), read_one(spark, source_dir, "consumer_insights"))


def persona_from_behaviour(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.persona_from_behaviour(_clean(spark, source_dir), read_one(spark, source_dir, "consumer_insights"))


def revenue_index_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.revenue_index_curve(_master(spark, source_dir))


def launch_price_ladder(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.launch_price_ladder(_master(spark, source_dir), read_one(spark, source_dir, "competitor_pricing"))


def price_recommendation_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.price_recommendation_backtest(_master(spark, source_dir))


def price_ladder_gain(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.price_ladder_gain(_master(spark, source_dir))


def pricing_playbook(spark: SparkSession, source_dir: str) -> DataFrame:
    return planning.pricing_playbook(_master(spark, source_dir), read_one(spark, source_dir, "competitor_pricing"))

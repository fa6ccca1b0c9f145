"""The full refresh, input readers and the shape of physical plans."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F
from pricewise.plans import jobs
from pricewise.plans.refresh import REPORTS, STAGED, run_refresh
from pricewise.plans.tables import RunStore
from pricewise.sources import MissingColumnsError, conform, read_inputs, read_one


def test_refresh_writes_every_output_and_rerun_replaces(spark, odd_dir):
    store = RunStore(spark, tempfile.mkdtemp(prefix="pricewise-refresh-"))
    first = {r["output"]: r["rows"] for r in run_refresh(spark, read_inputs(spark, odd_dir), store).collect()}
    assert set(first) == set(STAGED) | set(REPORTS)
    run1 = store.current_run()
    master = store.read("build_master")
    assert master.count() == first["build_master"]
    second = {r["output"]: r["rows"] for r in run_refresh(spark, read_inputs(spark, odd_dir), store).collect()}
    assert second == first
    assert store.current_run() != run1
    expected = jobs.demand_by_price_band(spark, odd_dir).collect()
    assert sorted(map(tuple, store.read("demand_by_price_band").collect())) == sorted(map(tuple, expected))


def test_failed_refresh_keeps_previous_outputs(spark, odd_dir):
    store = RunStore(spark, tempfile.mkdtemp(prefix="pricewise-refresh-"))
    run_refresh(spark, read_inputs(spark, odd_dir), store)
    good = store.current_run()
    inputs = read_inputs(spark, odd_dir)
    # A competitor price that cannot be parsed under a strict cast makes the last reports fail.
    broken = inputs.competitor_pricing.withColumn("price", F.expr("raise_error('broken input')"))
    from pricewise.sources import Inputs

    bad = Inputs(inputs.purchases, inputs.consumer_insights, inputs.geography_occasion, inputs.product_metadata, broken)
    with pytest.raises(Exception):
        run_refresh(spark, bad, store)
    assert store.current_run() == good
    assert store.read("competitor_benchmark").count() > 0


def test_missing_column_fails_before_any_write(spark, odd_dir):
    df = read_one(spark, odd_dir, "purchases").drop("quantity")
    with pytest.raises(MissingColumnsError, match="quantity"):
        conform(df, "purchases")


def test_csv_in_parquet_out_round_trip(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="pricewise-csv-")
    for name in ("purchases", "consumer_insights", "geography_occasion", "product_metadata", "competitor_pricing"):
        read_one(spark, odd_dir, name).write.option("header", "true").csv(f"{folder}/{name}.csv")
    from_csv = read_inputs(spark, folder, fmt="csv")
    from_parquet = read_inputs(spark, odd_dir)
    # CSV cannot tell '' from NULL, so compare the numeric input only.
    a = from_csv.purchases.select("order_id", "price", "quantity").collect()
    b = from_parquet.purchases.select("order_id", "price", "quantity").collect()
    assert sorted(map(str, a)) == sorted(map(str, b))
    assert from_csv.purchases.schema == from_parquet.purchases.schema


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    [
        "demand_by_price_band",
        "claim_price_premium",
        "occasion_pricing",
        "persona_price_recommendation",
        "competitor_tier_position",
        "rolling_band_share_28d",
        "buyer_cohort_prices",
        "price_sigma_outliers",
        "raw_input_profile",
    ],
)
def test_plans_stay_in_the_jvm_without_cartesian_products(spark, sf_dir, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_cleaning_filters_reach_the_parquet_scan(spark, sf_dir):
    df = jobs.demand_by_price_band(spark, sf_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(price), IsNotNull(quantity), IsNotNull(user_id)" in text
    assert "timestamp" not in text.split("purchases.parquet")[1].split("\n")[2]


def test_shuffle_joins_give_the_same_reports(spark, sf_dir):
    """With broadcasts off, as for lookups too large to broadcast, results do not change."""
    expected = {n: sorted(map(tuple, getattr(jobs, n)(spark, sf_dir).collect())) for n in ("demand_by_price_band", "occasion_pricing")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name, rows in expected.items():
            df = getattr(jobs, name)(spark, sf_dir)
            assert sorted(map(tuple, df.collect())) == rows
            plan = _plan(df)
            assert "SortMergeJoin" in plan, plan
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="module")
def small_source(spark):
    """Inputs made up for these tests: two orders of two lines each and a line without an order."""
    folder = tempfile.mkdtemp(prefix="pricewise-small-")
    tables = {
        "purchases": "(1, 1, 1, 5, 1), (1, 1, 2, 6, 2), (2, 1, 1, 7, 3), (2, 1, 2, 25, 4), (null, 1, 1, 8, 5) t(order_id, user_id, product_id, price, quantity)",
        "consumer_insights": "(1, 'casual', 'a', 'b', 'c', 'd') t(user_id, persona, trend_affinity, age_group, income_bracket, dietary_restriction)",
        "geography_occasion": "(1, 'Ohio', 'Tier 1', 'gym'), (2, 'Ohio', 'Tier 1', 'gym') t(order_id, state, city_tier, occasion)",
        "product_metadata": "(1, 'Bar', 'keto, vegan', 'oats', '60g'), (2, 'Bar', 'keto,keto', 'oats', '60g') t(product_id, category, claims, ingredient_tags, pack_size)",
        "competitor_pricing": "(1, '9.99') t(competitor_product_id, price)",
    }
    for name, rows in tables.items():
        more = ", timestamp_ntz'2025-01-01 10:00:00' as timestamp, 'web' as channel" if name == "purchases" else ""
        spark.sql(f"select *{more} from values {rows}").write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    "name, column, orders",
    [
        ("claim_demand_by_price_band", "order_count", [1, 2, 2]),
        ("category_demand_by_price_band", "order_count", [1, 2]),
        ("demand_by_price_band", "order_count", [1, 2]),
        ("persona_price_sensitivity", "orders", [1, 2]),
        ("quantity_elasticity_proxy", "order_count", [1, 2]),
    ],
)
def test_orders_are_counted_in_as_many_tasks_as_the_session_asks_for(spark, small_source, name, column, orders):
    df = getattr(jobs, name)(spark, small_source)
    assert sorted(r[column] for r in df.collect()) == orders
    dealt = [line for line in _plan(df).split("Initial Plan")[0].splitlines() if "Exchange hashpartitioning" in line and "order_id" in line]
    assert len(dealt) == 1 and "REPARTITION_BY_NUM" in dealt[0], dealt


def test_command_line_lists_every_job():
    from pricewise.__main__ import report_names

    names = report_names()
    assert "demand_by_price_band" in names and "pricing_refresh_run" in names
    assert len(names) == len(set(names))

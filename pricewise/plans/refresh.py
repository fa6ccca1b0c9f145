"""The full pricing refresh: stage the inputs, write master once, write every report.

All outputs of one run go into a folder of their own and become current
together when the run's pointer is moved, in one rename, after the last
write. A run that fails leaves the previous outputs current and removes the
folder it was writing. Inputs are read, and their declared columns checked,
before anything is written.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..operators import context, sensitivity, staging
from ..operators.common import by_order
from ..sources import Inputs, read_inputs
from .tables import RunStore, Fs, new_version

STAGED = ("clean_transactions", "clean_geography", "clean_products", "build_master")

# The reports of a refresh, in the order they are written, each from master or the raw inputs.
REPORTS: dict[str, Callable[[DataFrame, Inputs], DataFrame]] = {
    "demand_by_price_band": lambda m, i: sensitivity.demand_by_price_band(m),
    "demand_thresholds": lambda m, i: sensitivity.demand_thresholds(m),
    "persona_price_sensitivity": lambda m, i: sensitivity.persona_price_sensitivity(m),
    "willingness_to_pay": lambda m, i: sensitivity.willingness_to_pay(m),
    "quantity_elasticity_proxy": lambda m, i: sensitivity.quantity_elasticity_proxy(m),
    "claim_price_premium": lambda m, i: context.claim_price_premium(m),
    "state_pricing_power": lambda m, i: context.state_pricing_power(m),
    "city_tier_tradeoff": lambda m, i: context.city_tier_tradeoff(m),
    "occasion_pricing": lambda m, i: context.occasion_pricing(m),
    "persona_city_tier_pricing": lambda m, i: context.persona_city_tier_pricing(m),
    "revenue_volume_tradeoff": lambda m, i: context.revenue_volume_tradeoff(m),
    "competitor_benchmark": lambda m, i: context.competitor_benchmark(i.competitor_pricing),
    "persona_price_recommendation": lambda m, i: context.persona_price_recommendation(m),
}

# What the reports read of master.
REPORT_COLUMNS = ("order_id", "product_id", "price", "quantity", "revenue", "persona", "state", "city_tier", "occasion", "claims")

RESULT_SCHEMA = StructType([StructField("output", StringType()), StructField("rows", LongType())])


def run_refresh(
    spark: SparkSession, inputs: Inputs, store: RunStore | None = None, parallelism: int = 4
) -> DataFrame:
    """Write the staged tables, master and all reports of one refresh; return rows per output.

    Independent outputs (the three staged tables, then the reports over the
    written master) are submitted as concurrent Spark jobs, so the small
    final stages of one report overlap with the scans of the next. The reports
    share one shuffle of master by order, kept on disk until they are written.
    """
    store = store or RunStore(spark)
    run_id = new_version()
    try:
        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            staged = {
                "clean_transactions": staging.clean_transactions(inputs.purchases),
                "clean_geography": staging.clean_geography(inputs.geography_occasion),
                "clean_products": staging.clean_products(inputs.product_metadata),
            }
            futures = {name: pool.submit(store.write, run_id, name, df) for name, df in staged.items()}
            written = {name: f.result() for name, f in futures.items()}
            master = store.write(
                run_id,
                "build_master",
                staging.build_master(
                    written["clean_transactions"],
                    inputs.consumer_insights,
                    written["clean_geography"],
                    written["clean_products"],
                ),
            )
            written["build_master"] = master
            lines = by_order(master.select(*REPORT_COLUMNS)).persist(StorageLevel.DISK_ONLY)
            try:
                futures = {name: pool.submit(store.write, run_id, name, report(lines, inputs)) for name, report in REPORTS.items()}
                written.update({name: f.result() for name, f in futures.items()})
            finally:
                lines.unpersist()
            counted = {name: pool.submit(df.count) for name, df in written.items()}
            counts = [(name, counted[name].result()) for name in (*STAGED, *REPORTS)]
        store.commit(run_id)
    except BaseException:
        Fs(spark).delete_tree(store.run_location(run_id))
        raise
    return spark.createDataFrame(counts, RESULT_SCHEMA)


def pricing_refresh_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh every staged table and report from the five inputs in ``source_dir``."""
    return run_refresh(spark, read_inputs(spark, source_dir))

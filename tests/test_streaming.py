"""Streaming jobs: after a stop and a restart from the same checkpoint, the result
equals the batch report over all lines, with nothing lost or counted twice."""

from __future__ import annotations

import os
import shutil
import tempfile
from functools import partial

import pyarrow.parquet as pq
import pytest

from pricewise.plans import jobs
from pricewise.streaming import lines, reports

from .helpers import assert_same_rows, rows_of_spark

LOOKUPS = ("consumer_insights", "geography_occasion", "product_metadata")


def _write_part(table, folder: str, index: int) -> None:
    path = os.path.join(folder, f"part-{index:05d}.parquet")
    pq.write_table(table, path)
    stamp = 1_700_000_000 + index * 60
    os.utime(path, (stamp, stamp))


def stream_fixture(source: str, name: str, parts: int = 4):
    """A folder holding the lookups and ``name`` split into arrival-ordered files."""
    folder = tempfile.mkdtemp(prefix="pricewise-stream-")
    for lookup in LOOKUPS + ("purchases", "competitor_pricing"):
        if lookup != name:
            shutil.copy(f"{source}/{lookup}.parquet", f"{folder}/{lookup}.parquet")
    table = pq.read_table(f"{source}/{name}.parquet")
    step = -(-table.num_rows // parts)
    slices = [table.slice(i * step, step) for i in range(parts)]
    os.makedirs(f"{folder}/{name}.parquet")
    return folder, slices


STREAM_VS_BATCH = {
    "streaming_demand_by_price_band": (reports.streaming_demand_by_price_band, jobs.demand_by_price_band, "purchases"),
    "streaming_state_pricing_power": (reports.streaming_state_pricing_power, jobs.state_pricing_power, "purchases"),
    "streaming_persona_wtp": (reports.streaming_persona_wtp, jobs.willingness_to_pay, "purchases"),
    "streaming_occasion_pricing": (reports.streaming_occasion_pricing, jobs.occasion_pricing, "purchases"),
    "streaming_competitor_benchmark": (
        reports.streaming_competitor_benchmark,
        jobs.competitor_benchmark,
        "competitor_pricing",
    ),
    "master_stream_refresh": (lines.master_stream_refresh, jobs.build_master, "purchases"),
    "streaming_transaction_rejects": (lines.streaming_transaction_rejects, jobs.transaction_rejects, "purchases"),
}


@pytest.mark.parametrize("name", sorted(STREAM_VS_BATCH))
def test_restart_equals_batch(spark, odd_dir, name):
    stream_job, batch_job, streamed = STREAM_VS_BATCH[name]
    folder, slices = stream_fixture(odd_dir, streamed)
    work = tempfile.mkdtemp(prefix="pricewise-work-")
    target = f"{folder}/{streamed}.parquet"
    for i, part in enumerate(slices[:2]):
        _write_part(part, target, i)
    stream_job(spark, folder, work_dir=work, max_files_per_trigger=1)
    for i, part in enumerate(slices[2:], start=2):
        _write_part(part, target, i)
    final = stream_job(spark, folder, work_dir=work, max_files_per_trigger=1)
    expected = batch_job(spark, odd_dir)
    assert_same_rows(rows_of_spark(final), rows_of_spark(expected))


def test_lines_that_arrive_between_two_totals_are_in_both(spark, odd_dir, monkeypatch):
    folder, slices = stream_fixture(odd_dir, "purchases")
    _write_part(slices[0], f"{folder}/purchases.parquet", 0)
    late, wait = list(enumerate(slices))[1:], reports.run_available

    def wait_and_add_file(query):
        wait(query)
        if late:
            index, part = late.pop(0)
            _write_part(part, f"{folder}/purchases.parquet", index)

    monkeypatch.setattr(reports, "run_available", wait_and_add_file)
    found = reports.streaming_demand_by_price_band(spark, folder, tempfile.mkdtemp(prefix="pricewise-work-"))
    assert not late
    assert_same_rows(rows_of_spark(found), rows_of_spark(jobs.demand_by_price_band(spark, odd_dir)))


def test_lines_of_large_buyers_and_orders_are_dealt_to_several_tasks(spark, odd_dir, monkeypatch):
    split = partial(reports.large_keys, split_rows=2)
    monkeypatch.setattr(reports, "large_keys", split)
    found = lines.master_stream_refresh(spark, odd_dir)
    assert_same_rows(rows_of_spark(found), rows_of_spark(jobs.build_master(spark, odd_dir)))


def test_large_keys_have_a_part_for_each_so_many_lines(spark):
    rows = [(1, 5)] * 7 + [(2, None)] * 4 + [(None, 6)] * 9 + [(3, 5)] * 3
    users, orders = reports.large_keys(spark.createDataFrame(rows, "user_id bigint, order_id bigint"), ["user_id", "order_id"], 3)
    assert sorted(map(tuple, users.collect())) == [(1, 3), (2, 2)]
    assert sorted(map(tuple, orders.collect())) == [(5, 4), (6, 3)]


def test_no_lines_have_no_large_keys(spark):
    (large,) = reports.large_keys(spark.createDataFrame([], "user_id bigint"), ["user_id"])
    assert large.isEmpty()


@pytest.mark.parametrize("block_rows", [1 << 16, 7])
def test_late_line_audit_against_running_maximum(spark, odd_dir, block_rows):
    """Brute force: walk the lines in arrival order keeping the latest timestamp seen.

    Small blocks split every file into many, so the maximum carried across
    blocks of one file is checked as well as the one inside a block.
    """
    folder, slices = stream_fixture(odd_dir, "purchases", parts=3)
    for i, part in enumerate(slices):
        _write_part(part, f"{folder}/purchases.parquet", i)
    found = lines.streaming_late_line_audit(
        spark, folder, max_files_per_trigger=2, min_delay_hours=1.0, block_rows=block_rows
    )
    expected, frontier = [], None
    for part in slices:
        for row in part.select(["order_id", "timestamp"]).to_pylist():
            ts = row["timestamp"]
            if ts is not None and frontier is not None and (frontier - ts).total_seconds() > 3600:
                expected.append((row["order_id"], ts))
            if ts is not None and (frontier is None or ts > frontier):
                frontier = ts
    actual = [(r["order_id"], r["timestamp"]) for r in found.select("order_id", "timestamp").collect()]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert len(expected) > 0

"""Cases that totals over ordinary data don't show: odd price texts, rare claims, new personas, hot keys."""

from __future__ import annotations

import datetime
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F
from pricewise.operators import common, temporal
from pricewise.sources.readers import MissingColumnsError, read_input

PRICES = {
    "1.00499999999999": Decimal("1.00"), "1.005": Decimal("1.01"), "-1.005": Decimal("-1.01"), " 7 ": Decimal("7.00"),
    "3\n": None, "n/a": None, "": None, "1,000": None, ".5": None, "0": Decimal("0.00"), "99999999.99": Decimal("99999999.99"),
}


def _lines(spark, rows):
    schema = "persona string, user_id long, order_id long, product_id long, price decimal(10,2), quantity int, timestamp timestamp_ntz"
    return spark.createDataFrame(rows, schema).withColumn("revenue", F.col("price") * F.col("quantity"))


def test_csv_columns_are_matched_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text("price,competitor_product_id\n9.5,3\n,x\n")
    rows = read_input(spark, "competitor_pricing", str(tmp_path / "a.csv"), "csv").collect()
    assert [(r.competitor_product_id, r.price) for r in rows] == [(3, "9.5"), (None, None)]
    (tmp_path / "b.csv").write_text("price\n9.5\n")
    with pytest.raises(MissingColumnsError):
        read_input(spark, "competitor_pricing", str(tmp_path / "b.csv"), "csv")


def test_a_hot_product_is_split(spark, monkeypatch):
    monkeypatch.setattr(common, "SPLIT_ROWS", 500)
    lines = spark.range(4000).selectExpr("id AS order_id", "IF(id % 10 = 0, id, 1) AS product_id", "CAST(1 + id % 3 AS DECIMAL(18,6)) AS price")
    lines = lines.union(spark.sql("SELECT -1L, 1L, CAST(150 AS DECIMAL(18,6))"))
    kept = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        found = temporal.price_sigma_outliers(lines, sigmas=0.1).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)
    assert max(r["count"] for r in found) < 0.6 * sum(r["count"] for r in found)

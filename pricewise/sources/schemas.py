"""Declared schemas of the five raw inputs of a pricing refresh.

Every field is nullable: the inputs arrive as a source system exports them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PURCHASES = StructType(
    [
        StructField("order_id", LongType()),
        StructField("user_id", LongType()),
        StructField("product_id", LongType()),
        StructField("price", DecimalType(18, 6)),
        StructField("quantity", DecimalType(18, 6)),
        StructField("timestamp", TimestampNTZType()),
        StructField("channel", StringType()),
    ]
)

CONSUMER_INSIGHTS = StructType(
    [
        StructField("user_id", LongType()),
        StructField("persona", StringType()),
        StructField("trend_affinity", StringType()),
        StructField("age_group", StringType()),
        StructField("income_bracket", StringType()),
        StructField("dietary_restriction", StringType()),
    ]
)

GEOGRAPHY_OCCASION = StructType(
    [
        StructField("order_id", LongType()),
        StructField("state", StringType()),
        StructField("city_tier", StringType()),
        StructField("occasion", StringType()),
    ]
)

PRODUCT_METADATA = StructType(
    [
        StructField("product_id", LongType()),
        StructField("category", StringType()),
        StructField("claims", StringType()),
        StructField("ingredient_tags", StringType()),
        StructField("pack_size", StringType()),
    ]
)

COMPETITOR_PRICING = StructType(
    [
        StructField("competitor_product_id", LongType()),
        StructField("price", StringType()),
    ]
)

SCHEMAS: dict[str, StructType] = {
    "purchases": PURCHASES,
    "consumer_insights": CONSUMER_INSIGHTS,
    "geography_occasion": GEOGRAPHY_OCCASION,
    "product_metadata": PRODUCT_METADATA,
    "competitor_pricing": COMPETITOR_PRICING,
}

INPUT_NAMES: tuple[str, ...] = tuple(SCHEMAS)

"""Readers for the raw inputs, each checked against its declared schema.

A source may be a Parquet file or folder, a CSV file or folder, or a table in
the session catalog. Reading projects the declared columns and casts them to
the declared types, so operators always see one shape whatever the source.
A source missing a declared column fails before any work is planned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from .schemas import SCHEMAS


class MissingColumnsError(ValueError):
    """An input lacks columns that its declared schema requires."""


def conform(df: DataFrame, name: str, schema: StructType | None = None) -> DataFrame:
    """Project ``df`` onto the declared schema of input ``name``.

    Extra columns are dropped; declared columns are cast to their declared
    types. Raises :class:`MissingColumnsError` naming every absent column.
    """
    schema = schema or SCHEMAS[name]
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnsError(f"input {name!r} lacks required columns: {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        col = F.col(field.name)
        if df.schema[field.name].dataType != field.dataType:
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def read_input(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> DataFrame:
    """Read input ``name`` from ``location`` in format ``fmt``.

    ``fmt`` is ``parquet``, ``csv`` (with a header row) or ``table`` (a name in
    the session catalog). Parquet keeps the file's own schema so that column
    pruning and filter pushdown reach the scan; the result is conformed to the
    declared schema either way.
    """
    if fmt == "parquet":
        df = spark.read.parquet(location)
    elif fmt == "csv":
        text = spark.read.option("header", "true").csv(location)
        types = {f.name: f.dataType for f in SCHEMAS[name].fields if f.name in text.columns}
        df = text.withColumns({column: text[column].try_cast(kind) for column, kind in types.items()})
    elif fmt == "table":
        df = spark.table(location)
    else:
        raise ValueError(f"unknown source format {fmt!r}")
    return conform(df, name)


@dataclass(frozen=True)
class Inputs:
    """The five raw inputs of one refresh, as lazy DataFrames."""

    purchases: DataFrame
    consumer_insights: DataFrame
    geography_occasion: DataFrame
    product_metadata: DataFrame
    competitor_pricing: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "purchases": self.purchases,
            "consumer_insights": self.consumer_insights,
            "geography_occasion": self.geography_occasion,
            "product_metadata": self.product_metadata,
            "competitor_pricing": self.competitor_pricing,
        }

    def register_views(self) -> None:
        """Register each input as a temporary view under its own name, for SQL users."""
        for name, df in self.as_dict().items():
            df.createOrReplaceTempView(name)


def input_path(source_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of input ``name`` inside a folder holding one entry per input."""
    suffix = {"parquet": ".parquet", "csv": ".csv"}.get(fmt, "")
    return f"{source_dir.rstrip('/')}/{name}{suffix}"


def read_one(spark: SparkSession, source_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a single input from a folder laid out as ``<name>.parquet`` (or ``.csv``)."""
    location = name if fmt == "table" else input_path(source_dir, name, fmt)
    return read_input(spark, name, location, fmt)


def read_inputs(spark: SparkSession, source_dir: str, fmt: str = "parquet") -> Inputs:
    """Read all five inputs from one folder (or catalog database prefix for ``table``)."""
    return Inputs(**{name: read_one(spark, source_dir, name, fmt) for name in SCHEMAS})

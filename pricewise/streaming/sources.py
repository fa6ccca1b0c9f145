"""Inputs read as streams, with their declared schemas."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from ..plans.tables import Fs
from ..sources import SCHEMAS, conform


MAX_FILES_PER_TRIGGER = 200  # bounds a micro-batch when a backlog is read


def stream_input(
    spark: SparkSession,
    source_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream input ``name`` from ``source_dir`` in file arrival order.

    ``<name>.parquet`` may be a folder that receives new files (the usual
    case) or a single file, which is then picked out of its folder by name.
    """
    location = f"{source_dir.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger or MAX_FILES_PER_TRIGGER))
    if Fs(spark).is_dir(location):
        df = reader.parquet(location)
    else:
        df = reader.option("pathGlobFilter", posixpath.basename(location)).parquet(posixpath.dirname(location))
    return conform(df, name)

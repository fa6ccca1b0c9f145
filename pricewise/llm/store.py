"""Intermediate tables, written once to the cluster's shared folder and read back.

Reading back cuts the lineage: a lost executor is recovered from the written
files, and later plans see the true size of the table. The folders made by a
process are removed when it ends.
"""

from __future__ import annotations

import atexit
import contextlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import shared_dir

_made: list[str] = []


def _remove_made() -> None:
    spark = SparkSession.getActiveSession()
    if spark is None or spark.sparkContext._jsc is None:
        return
    with contextlib.suppress(Exception):
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for folder in _made:
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(conf).delete(path, True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and read back from the folder under ``spark.checkpoint.dir``."""
    spark = df.sparkSession
    if not _made:
        atexit.register(_remove_made)
    folder = f"{shared_dir(spark)}/tables/{uuid.uuid4().hex}"
    _made.append(folder)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)

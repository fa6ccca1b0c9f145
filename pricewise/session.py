"""Session settings and the shared folder that jobs write to.

Written tables, streaming checkpoints and lineage cuts go under the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting gets a fresh folder of its own, so a cluster job never falls back to a
machine-local path.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for tables and checkpoints, from ``spark.checkpoint.dir``.

    A local session without the setting gets a new temporary folder, which is
    then registered as its checkpoint folder; any other session must name one.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="pricewise-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir().rstrip("/")
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster before running pricing jobs")


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once into the shared checkpoint folder and read back from there.

    Used where a result is read several times (estimators make one pass per
    stage and per iteration): later passes start from the written rows, and a
    lost executor is recovered from storage instead of by recomputing the
    joins and aggregates behind them.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))
    return df.checkpoint(eager=True)

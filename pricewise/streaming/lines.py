"""Line-level streams: master kept current, quarantine of invalid lines, late-arrival audit.

Line-level outputs are appended by Spark's file sink, whose commit log makes
each micro-batch's files visible exactly once, so a restart from the
checkpoint neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from ..operators import staging
from .reports import master_stream, static_lookups
from .sources import stream_input
from .state import BatchOutputs, new_work_dir, run_available


def _append(df: DataFrame, path: str, checkpoint: str):
    return (
        df.writeStream.format("parquet")
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def master_stream_refresh(
    spark: SparkSession, source_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Append enriched lines to the master table as purchases stream in; return the table."""
    work_dir = work_dir or new_work_dir(spark, "master")
    with static_lookups(spark, source_dir) as lookups:
        enriched = master_stream(spark, source_dir, max_files_per_trigger, lookups)
        run_available(_append(enriched, f"{work_dir}/master", f"{work_dir}/checkpoints/master"))
    return spark.read.parquet(f"{work_dir}/master")


def streaming_transaction_rejects(
    spark: SparkSession, source_dir: str, work_dir: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Split streamed lines into a quarantine of rejects and the cleaned lines; return the quarantine.

    Two file-sink queries read the stream, one keeping the lines whose first
    broken rule is set and one cleaning the rest; the rule is deterministic,
    so each line lands in exactly one output, and each sink's commit log makes
    its appends exactly-once across restarts.
    """
    work_dir = work_dir or new_work_dir(spark, "rejects")
    quarantine, cleaned = f"{work_dir}/quarantine", f"{work_dir}/clean_transactions"

    def lines():
        return stream_input(spark, source_dir, "purchases", max_files_per_trigger).withColumn(
            "reason", staging.reject_reason()
        )

    rejects = lines().where(F.col("reason").isNotNull())
    valid = staging.clean_transactions(lines().where(F.col("reason").isNull()).drop("reason"))
    run_available(_append(rejects, quarantine, f"{work_dir}/checkpoints/quarantine"))
    run_available(_append(valid, cleaned, f"{work_dir}/checkpoints/clean_transactions"))
    return spark.read.parquet(quarantine)


LATE_SCHEMA = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("order_id", LongType()),
        StructField("user_id", LongType()),
        StructField("product_id", LongType()),
        StructField("timestamp", TimestampNTZType()),
        StructField("frontier", TimestampNTZType()),
        StructField("delay_seconds", LongType()),
    ]
)


def streaming_late_line_audit(
    spark: SparkSession,
    source_dir: str,
    work_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    min_delay_hours: float = 1.0,
    block_rows: int = 1 << 16,
) -> DataFrame:
    """Lines whose timestamp lags the stream's event-time frontier by more than ``min_delay_hours``.

    The frontier of a line is the latest timestamp among all lines that
    arrived before it: earlier micro-batches, earlier files of its batch and
    earlier rows of its file. Each file is cut into blocks of ``block_rows``
    consecutive rows. A window over each block's rows gives the running
    maximum inside the block, and a window over the per-block maxima (one
    row per block, in file and row order) gives the maximum of everything
    before the block, so no task holds more than one block of lines however
    large a file is. Each batch's findings and its closing frontier are
    written under the batch id, so a replayed batch rewrites the same rows.
    """
    work_dir = work_dir or new_work_dir(spark, "late_lines")
    lines = stream_input(spark, source_dir, "purchases", max_files_per_trigger).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_modification_time").alias("_mtime"),
        F.col("_metadata.row_index").alias("_row"),
    )
    outputs = BatchOutputs(spark, work_dir)
    limit = int(min_delay_hours * 3600)

    def audit(batch: DataFrame, batch_id: int) -> None:
        if outputs.is_committed(batch_id):
            return
        # Read three times below (in-block maxima, block maxima, closing frontier): scan the files once.
        batch = batch.select(
            "order_id", "user_id", "product_id", "timestamp", "_file", "_mtime", "_row"
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            prior = outputs.read("frontier", before=batch_id)
            carried = None if prior is None else prior.agg(F.max("frontier").alias("f")).first()["f"]
            blocked = batch.withColumn("_block", F.floor(F.col("_row") / F.lit(block_rows)))
            in_block = Window.partitionBy("_file", "_block").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
            rows = blocked.withColumn("_block_prior", F.max("timestamp").over(in_block))
            blocks = blocked.groupBy("_file", "_mtime", "_block").agg(F.max("timestamp").alias("_block_max"))
            earlier = Window.orderBy("_mtime", "_file", "_block").rowsBetween(Window.unboundedPreceding, -1)
            blocks = blocks.withColumn("_blocks_prior", F.max("_block_max").over(earlier))
            carried_col = F.lit(carried).cast("timestamp_ntz")
            frontier = F.greatest(F.col("_block_prior"), F.col("_blocks_prior"), carried_col)
            late = (
                rows.join(blocks.select("_file", "_block", "_blocks_prior"), ["_file", "_block"])
                .withColumn("frontier", frontier)
                .withColumn("delay_seconds", F.unix_timestamp(F.col("frontier")) - F.unix_timestamp(F.col("timestamp")))
                .where(
                    F.col("timestamp").isNotNull()
                    & (F.col("timestamp") < F.col("frontier") - F.make_dt_interval(secs=F.lit(limit)))
                )
            ).select(
                F.lit(batch_id).cast("bigint").alias("batch_id"),
                "order_id",
                "user_id",
                "product_id",
                "timestamp",
                "frontier",
                F.col("delay_seconds").cast("bigint").alias("delay_seconds"),
            )
            closing = batch.agg(F.max("timestamp").alias("m")).select(
                F.lit(batch_id).cast("bigint").alias("batch_id"), F.greatest(F.col("m"), carried_col).alias("frontier")
            )
            outputs.commit(batch_id, {"late_lines": late, "frontier": closing})
        finally:
            batch.unpersist()

    run_available(
        lines.writeStream.option("checkpointLocation", f"{work_dir}/checkpoints/audit")
        .foreachBatch(audit)
        .trigger(availableNow=True)
        .start()
    )
    found = outputs.read("late_lines")
    if found is None:
        return spark.createDataFrame([], LATE_SCHEMA)
    return found.select(*LATE_SCHEMA.fieldNames())

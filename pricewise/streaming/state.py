"""Running totals kept by streaming aggregations and merged into report tables.

Streaming aggregations keep their running totals in Spark's state store and
emit, in update mode, the current totals of the keys a micro-batch changed.
Merging those rows into a table by key is idempotent: replaying a batch after
a failure writes the same totals again, so a restart from the checkpoint
neither loses nor double-counts a line.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..plans.tables import COMMITS, Fs, TableStore
from ..session import shared_dir


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one streaming job's tables and checkpoints."""
    return f"{shared_dir(spark)}/pricewise/streams/{job}-{uuid.uuid4().hex[:12]}"


def merge_by_key(store: TableStore, name: str, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace the rows of ``name`` whose keys appear in ``updates``; keys match NULL-safely."""
    updates = updates.persist()  # read twice: for its keys and for its rows
    current = store.read_or_none(name)
    if current is None:
        merged = updates
    else:
        cond = None
        for k in keys:
            c = current[k].eqNullSafe(updates[k])
            cond = c if cond is None else cond & c
        kept = current.join(updates.select(*keys), cond, "left_anti")
        merged = kept.unionByName(updates)
    try:
        return store.publish(name, merged)
    finally:
        updates.unpersist()


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started with ``availableNow`` has processed all input."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


@dataclass
class RunningTotals:
    """One streaming aggregation whose emitted totals are merged into a table."""

    name: str
    keys: Sequence[str]
    build: Callable[[DataFrame], DataFrame]

    def start(
        self,
        source: DataFrame,
        store: TableStore,
        checkpoint: str,
        after_batch: Callable[[], None] | None = None,
    ) -> StreamingQuery:
        def merge(batch: DataFrame, batch_id: int) -> None:
            merge_by_key(store, self.name, batch, self.keys)
            if after_batch is not None:
                after_batch()

        return (
            self.build(source)
            .writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(merge)
            .trigger(availableNow=True)
            .start()
        )


class BatchOutputs:
    """Outputs written once per micro-batch, each attempt to a new folder, committed by marker.

    A batch replayed after a restart finds its marker and is skipped, so
    nothing is written twice and nothing already written is removed. Readers
    take only the attempts named by commit markers.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = Fs(spark)

    def _committed(self) -> dict[int, str]:
        folder = f"{self.root}/{COMMITS}"
        if not self._fs.is_dir(folder):
            return {}
        out = {}
        for name in self._fs.list_names(folder):
            batch, attempt = name.split("-", 1)
            out[int(batch)] = attempt
        return out

    def is_committed(self, batch_id: int) -> bool:
        return batch_id in self._committed()

    def commit(self, batch_id: int, frames: dict[str, DataFrame]) -> None:
        attempt = uuid.uuid4().hex
        for name, df in frames.items():
            df.write.mode("errorifexists").parquet(f"{self.root}/{name}/attempt={attempt}")
        self._fs.create_marker(f"{self.root}/{COMMITS}", f"{batch_id:020d}-{attempt}")

    def read(self, name: str, before: int | None = None) -> DataFrame | None:
        attempts = [a for b, a in sorted(self._committed().items()) if before is None or b < before]
        paths = [f"{self.root}/{name}/attempt={a}" for a in attempts]
        if not paths:
            return None
        return self.spark.read.option("basePath", f"{self.root}/{name}").parquet(*paths).drop("attempt")

"""Versioned output tables that are replaced whole.

Each publication writes a new version folder and then commits it by
renaming a marker file named after the version into the table's
``_commits`` folder. The rename targets a new name, so it is atomic on
HDFS, object-store committers and local disks alike, and readers take the
newest committed version: they see the old table or the new one, never a
half-written one. A group of tables (one refresh) is committed by one
marker for the whole group. Versions sort by creation time.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import shared_dir

COMMITS = "_commits"


def new_version() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class Fs:
    """Small wrapper over the Hadoop file system of a path."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p):
        return p.getFileSystem(self._conf)

    def create_marker(self, folder: str, name: str) -> None:
        """Create ``folder/name`` by renaming a finished temporary file onto the new name."""
        dst = self._path(f"{folder}/{name}")
        tmp = self._path(f"{folder}/.{name}.{uuid.uuid4().hex}.tmp")
        fs = self._fs(dst)
        fs.mkdirs(self._path(folder))
        fs.create(tmp, False).close()
        if not fs.rename(tmp, dst):
            raise OSError(f"could not commit {dst}")

    def list_names(self, folder: str) -> list[str]:
        """Names in a folder, leaving out hidden and temporary entries."""
        p = self._path(folder)
        fs = self._fs(p)
        if not fs.exists(p):
            return []
        names = [str(st.getPath().getName()) for st in fs.listStatus(p)]
        return [n for n in names if not n.startswith(".")]

    def newest_marker(self, folder: str) -> str | None:
        names = self.list_names(folder)
        return max(names) if names else None

    def is_dir(self, target: str) -> bool:
        p = self._path(target)
        fs = self._fs(p)
        return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())

    def delete_tree(self, target: str) -> None:
        """Remove a folder this process created; a missing folder is not an error."""
        p = self._path(target)
        fs = self._fs(p)
        if fs.exists(p):
            fs.delete(p, True)


class TableStore:
    """Named Parquet tables under one root folder, each replaced whole on publish."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{shared_dir(spark)}/pricewise/tables").rstrip("/")
        self._fs = Fs(spark)

    def location(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/v={version}"

    def write_version(self, name: str, df: DataFrame, version: str) -> str:
        path = self.location(name, version)
        df.write.mode("errorifexists").parquet(path)
        return path

    def commit(self, name: str, version: str) -> None:
        self._fs.create_marker(f"{self.root}/{name}/{COMMITS}", version)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the new whole content of table ``name`` and return it read back."""
        version = new_version()
        path = self.write_version(name, df, version)
        self.commit(name, version)
        return self.spark.read.parquet(path)

    def current_version(self, name: str) -> str | None:
        return self._fs.newest_marker(f"{self.root}/{name}/{COMMITS}")

    def read_or_none(self, name: str) -> DataFrame | None:
        version = self.current_version(name)
        return None if version is None else self.spark.read.parquet(self.location(name, version))

    def read(self, name: str) -> DataFrame:
        version = self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"table {name!r} has no published version under {self.root}")
        return self.spark.read.parquet(self.location(name, version))


class RunStore:
    """A group of tables written by one run and committed together."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or f"{shared_dir(spark)}/pricewise/refresh").rstrip("/")
        self._fs = Fs(spark)

    def run_location(self, run_id: str) -> str:
        return f"{self.root}/run={run_id}"

    def write(self, run_id: str, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.run_location(run_id)}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def commit(self, run_id: str) -> None:
        self._fs.create_marker(f"{self.root}/{COMMITS}", run_id)

    def current_run(self) -> str | None:
        return self._fs.newest_marker(f"{self.root}/{COMMITS}")

    def read(self, name: str, run_id: str | None = None) -> DataFrame:
        run_id = run_id or self.current_run()
        if run_id is None:
            raise FileNotFoundError(f"no committed refresh under {self.root}")
        return self.spark.read.parquet(f"{self.run_location(run_id)}/{name}")

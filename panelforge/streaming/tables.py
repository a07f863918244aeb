"""Restart-safe tables written from ``foreachBatch``.

Without a transactional table format, each micro-batch writes its output to a folder named after the
batch id. A replayed batch (after a stop or a lost executor) recomputes the same rows from the same
offsets and state, and overwrites the same folder, so nothing is lost or repeated.

* :class:`VersionedTable` keeps one complete copy of a small result per batch (``v=<id>``), such as running
  counts; readers take the newest committed version.
* :class:`BatchAppendTable` keeps one folder per batch (``batch=<id>``); readers take all of them. A keyed
  table is kept this way as well: each batch adds its own winners, readers merge them, and now and then
  the merged rows are written as a base that stands for all batches up to then.

Paths may be on any Hadoop file system; listing goes through the session's Hadoop configuration.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def _committed_ids(spark: SparkSession, path: str, prefix: str) -> list[int]:
    fs, root, jvm = _fs(spark, path)
    if not fs.exists(root):
        return []
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                ids.append(int(name[len(prefix):]))
    return sorted(ids)


class VersionedTable:
    """A small result rewritten as a new complete version by each micro-batch."""

    def __init__(self, spark: SparkSession, path: str, schema):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def _version_path(self, batch_id: int) -> str:
        return f"{self.path}/v={batch_id}"

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(self._version_path(batch_id))

    def read(self) -> DataFrame:
        ids = _committed_ids(self.spark, self.path, "v=")
        if not ids:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(self._version_path(ids[-1]))


class BatchAppendTable:
    """A table to which every micro-batch adds its rows, in a folder of its own."""

    def __init__(self, spark: SparkSession, path: str, schema):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def _parts(self) -> tuple[int, list[int]]:
        """The last batch that a base covers (-1: no base), and the batches after it."""
        base = max(_committed_ids(self.spark, self.path, "base="), default=-1)
        return base, [i for i in _committed_ids(self.spark, self.path, "batch=") if i > base]

    def read(self) -> DataFrame:
        base, batches = self._parts()
        paths = [f"{self.path}/base={base}"] * (base >= 0) + [f"{self.path}/batch={i}" for i in batches]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read_merged(self, merge: Callable[[DataFrame], DataFrame], compact_after: int = 32) -> DataFrame:
        """The merged rows of all batches. Call it between runs: after many batches it writes a new base."""
        _, batches = self._parts()
        if len(batches) >= compact_after:
            merge(self.read()).write.mode("overwrite").parquet(f"{self.path}/base={batches[-1]}")
        return merge(self.read())

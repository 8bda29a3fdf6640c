"""Mergeable per-batch state with periodic snapshots.

Each micro-batch writes its partial state to ``<root>/<name>/batch=<id>``
(overwriting only its own folder, so a replay rewrites the same content).
Every ``compact_every`` batches the merged state up to that batch is written
to ``<root>/<name>_snapshot/upto=<id>``. Reading the state as of batch ``b``
takes the latest snapshot at or before ``b`` plus the parts after it, so the
cost of a read does not grow with the age of the stream.
"""

from __future__ import annotations

import re
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_UPTO = re.compile(r"^upto=(\d+)$")


def _snapshots(spark: SparkSession, folder: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        m = _UPTO.match(status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


class BatchState:
    """Partial state per micro-batch, merged on read with a snapshot."""

    def __init__(self, root: str, name: str, merge: Callable[[DataFrame], DataFrame],
                 compact_every: int = 20):
        self.parts = f"{root}/{name}"
        self.snaps = f"{root}/{name}_snapshot"
        self.merge = merge
        self.compact_every = compact_every

    def write(self, partial: DataFrame, batch_id: int) -> None:
        partial.write.mode("overwrite").parquet(f"{self.parts}/batch={batch_id}")
        if (batch_id + 1) % self.compact_every == 0:
            merged = self.upto(partial.sparkSession, batch_id)
            merged.write.mode("overwrite").parquet(f"{self.snaps}/upto={batch_id}")

    def upto(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The merged state after ``batch_id``."""
        snaps = [s for s in _snapshots(spark, self.snaps) if s <= batch_id]
        parts = spark.read.parquet(self.parts).filter(F.col("batch") <= batch_id)
        if snaps:
            last = snaps[-1]
            parts = parts.filter(F.col("batch") > last)
            base = spark.read.parquet(f"{self.snaps}/upto={last}")
            return self.merge(base.unionByName(parts.drop("batch")))
        return self.merge(parts.drop("batch"))

"""Parquet tables that are replaced atomically and merged by key.

A merged table is a folder of numbered versions, ``v=1``, ``v=2``, ...; each
is written by one Spark job, whose committer writes ``_SUCCESS`` only when
every task has committed. Readers take the highest version with that marker,
so a failed or half-written run leaves the table as it was, and a rerun that
merges the same rows produces a version with the same content.
"""

from __future__ import annotations

import re
from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

_VERSION = re.compile(r"^v=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def _version_dirs(spark: SparkSession, root: str) -> list[tuple[int, bool]]:
    """(version, committed) for every version folder of the table."""
    fs, jpath, jvm = _fs(spark, root)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and status.isDirectory():
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            out.append((int(m.group(1)), bool(done)))
    return sorted(out)


def current_version(spark: SparkSession, root: str) -> int | None:
    committed = [v for v, done in _version_dirs(spark, root) if done]
    return committed[-1] if committed else None


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame | None:
    """The latest committed version of the table, or None when there is none."""
    v = current_version(spark, root)
    if v is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{root.rstrip('/')}/v={v}")


def is_committed(spark: SparkSession, root: str, version: int) -> bool:
    return any(v == version and done for v, done in _version_dirs(spark, root))


def commit(df: DataFrame, root: str, partition_by: list[str] | None = None,
           version: int | None = None) -> str:
    """Write ``df`` as a new version of the table and return its folder.

    Without ``version`` the next free number is used. With one (for example a
    micro-batch id plus one), a half-written folder of that number from a
    failed attempt is replaced.
    """
    spark = df.sparkSession
    versions = [v for v, _ in _version_dirs(spark, root)]
    nxt = version if version is not None else ((max(versions) + 1) if versions else 1)
    path = f"{root.rstrip('/')}/v={nxt}"
    writer = df.write.mode("overwrite" if version is not None else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace a table that is recomputed in full, and read it.

    The rows go to a new version, so results that still read an earlier one
    stay readable, and nothing of an earlier input is left in the table.
    """
    return df.sparkSession.read.schema(df.schema).parquet(commit(df, path, partition_by))


def read_parts(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """All committed folders of a table that only grows, each row with its folder's number as ``v``."""
    parts = [f"{root.rstrip('/')}/v={v}" for v, done in _version_dirs(spark, root) if done]
    numbered = StructType(schema.fields + [StructField("v", IntegerType())])
    return spark.read.schema(numbered).option("basePath", root).parquet(*parts)


def merge_rows(new: DataFrame, root: str) -> DataFrame:
    """Add rows to a table of distinct rows and read it; merging rows again changes nothing."""
    current = read_current(new.sparkSession, root, new.schema)
    return write_table((new if current is None else current.unionByName(new)).distinct(), root)


def upsert_latest(new: DataFrame, root: str, key: list[str],
                  rank: Callable[[str], "F.Column"], version: int | None = None) -> DataFrame:
    """Merge rows into a table keeping, per key, the row with the greatest rank.

    ``rank(prefix)`` builds the ordering struct from columns named with the
    given prefix. Picking the greatest is commutative and idempotent, so
    replaying a batch or rerunning over the same input changes nothing.
    """
    spark = new.sparkSession
    cols = new.columns
    current = read_current(spark, root, new.schema)
    union = new if current is None else current.select(cols).unionByName(new)
    payload = F.struct(*[F.col(c) for c in cols])
    picked = (union.groupBy(*key).agg(F.max_by(payload, F.struct(rank(""), payload)).alias("r"))
              .select([F.col("r." + c).alias(c) for c in cols]))
    path = commit(picked, root, version=version)
    return spark.read.schema(new.schema).parquet(path)


def append_new_keys(existing: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Existing rows unchanged plus the batch rows whose key is new."""
    fresh = batch.join(existing.select(key).distinct(), key, "left_anti")
    return existing.unionByName(fresh)

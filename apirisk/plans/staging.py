"""Writing intermediate tables to the shared work folder.

A staged table cuts lineage: later jobs read Parquet instead of re-running the
plan, and a lost executor costs a re-read rather than a recomputation. The
folders stay until :func:`cleanup_staged` is called, because the DataFrames a
job returns read from them lazily.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apirisk.session import fresh_work_path

_STAGED: list[str] = []


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under a new folder of the work area and read it back."""
    spark = df.sparkSession
    path = fresh_work_path(spark, "stage", name)
    _STAGED.append(path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def cleanup_staged(spark: SparkSession) -> int:
    """Delete the folders staged by this process; returns how many were removed.

    Call it once the results that read them are no longer needed.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _STAGED:
        path = jvm.org.apache.hadoop.fs.Path(_STAGED.pop())
        if path.getFileSystem(conf).delete(path, True):
            removed += 1
    return removed

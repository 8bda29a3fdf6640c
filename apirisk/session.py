"""Spark session helpers and the shared work folder.

Jobs that must cut lineage or persist intermediate tables write under the
folder the cluster names in ``spark.checkpoint.dir``. A local session without
that setting gets a fresh private folder, which is the only case where this
module picks a location itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Sessions merge before the shuffle, so a user with much of the traffic costs few rows.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "apirisk",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings every job relies on.

    The time zone is UTC because the log holds zone-less wall-clock times and
    some date functions go through zoned timestamps internally.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ship_library_code() -> None:
    """Send this library's functions to Python workers by value.

    Pandas UDFs defined here then run on executors where the package is not
    installed; NumPy and pandas are still imported there as usual.
    """
    import apirisk
    from pyspark import cloudpickle
    try:
        cloudpickle.register_pickle_by_value(apirisk)
    except ValueError:
        pass


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local session without either gets a new private folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="apirisk-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, for tables a job writes."""
    return "/".join([checkpoint_root(spark), "apirisk", *parts])


def table_location(spark: SparkSession, source: str, name: str) -> str:
    """Where a job keeps its output table for the inputs under ``source``.

    Tables are kept apart per input folder, so jobs over different inputs
    never merge into each other's tables.
    """
    import hashlib
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return work_path(spark, "tables", digest, name)


def fresh_work_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared folder (one per call)."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def local_fs_path(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)

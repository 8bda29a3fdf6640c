"""Micro-batch merges into keyed tables, safe to replay.

``foreachBatch`` hands each micro-batch with its id. A merge writes the table
version numbered after the batch, so a replayed batch (after a crash between
writing and checkpointing) finds its version committed and skips it, and a
half-written attempt is simply overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apirisk import schemas
from apirisk.operators.verdicts import latest_verdicts, verdict_rank
from apirisk.sources.tables_store import is_committed, read_current, upsert_latest
from apirisk.streaming.state import BatchState

VERDICT_COLUMNS = ["request_id", "model_version", "scored_at", "anomaly_score", "anomaly_label"]


def read_verdict_stream(spark: SparkSession, landing: str,
                        files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schemas.VERDICT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def verdict_merger(table: str):
    """A foreachBatch function that upserts the latest verdict per request."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        version = batch_id + 1
        if is_committed(spark, table, version):
            return
        latest = latest_verdicts(batch, with_count=False)
        upsert_latest(latest, table, ["request_id"], verdict_rank, version=version)
    return merge


def merge_verdict_stream(stream: DataFrame, table: str, checkpoint: str) -> None:
    q = (stream.writeStream.foreachBatch(verdict_merger(table))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def current_verdict_table(spark: SparkSession, table: str) -> DataFrame | None:
    cur = read_current(spark, table)
    return None if cur is None else cur.select(VERDICT_COLUMNS)


# ---- per-user behaviour profiles --------------------------------------------

def _profile_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("Username").agg(
        F.sum("requests").alias("requests"), F.sum("failures").alias("failures"),
        F.sum("latency_sum").alias("latency_sum"), F.max("last_seen").alias("last_seen"))


def profile_states(root: str, compact_every: int = 20) -> tuple[BatchState, BatchState]:
    """Per-user counts and distinct user-endpoint pairs, merged on read."""
    return (BatchState(root, "counts", _profile_counts, compact_every),
            BatchState(root, "pairs", lambda df: df.distinct(), compact_every))


def profile_part_writer(root: str, compact_every: int = 20):
    """A foreachBatch function that stores each batch's mergeable partial profile.

    Each batch overwrites only its own folders (counts and sums per user, and
    the distinct user-endpoint pairs), so a replay rewrites the same content.
    """
    counts, pairs = profile_states(root, compact_every)

    def write(batch: DataFrame, batch_id: int) -> None:
        counts.write(batch.groupBy("Username")
                     .agg(F.count(F.lit(1)).alias("requests"),
                          F.count_if(F.col("HTTP_Status") >= 400).alias("failures"),
                          F.sum("Response_Time_ms").alias("latency_sum"),
                          F.max("Timestamp").alias("last_seen")), batch_id)
        pairs.write(batch.select("Username", "Endpoint").distinct(), batch_id)
    return write


def read_profiles(spark: SparkSession, root: str, retention_days: int | None = None,
                  upto_batch: int | None = None) -> DataFrame:
    """The merged profile table: one row per user over the stored batches.

    With ``retention_days``, users not seen within that many days of the
    latest request are left out (stale profiles age away).
    """
    counts_state, pairs_state = profile_states(root)
    last = upto_batch if upto_batch is not None else 1 << 62
    merged = counts_state.upto(spark, last)
    endpoints = (pairs_state.upto(spark, last).groupBy("Username")
                 .agg(F.count("Endpoint").alias("unique_endpoints")))
    out = merged.join(endpoints, "Username", "left").select(
        "Username", "requests", "failures",
        F.coalesce("unique_endpoints", F.lit(0)).alias("unique_endpoints"),
        "latency_sum", "last_seen")
    if retention_days is not None:
        newest = merged.agg(F.max("last_seen").alias("_newest"))
        out = (out.crossJoin(newest)
               .filter(F.col("last_seen") >= F.col("_newest") - F.expr(
                   f"INTERVAL {int(retention_days)} DAYS"))
               .drop("_newest"))
    return out

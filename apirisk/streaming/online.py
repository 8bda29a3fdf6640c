"""Anomaly scores for live traffic, by a model that learns from every micro-batch.

The model is a table of how much of the recent traffic shows each trait of a
request: its page, outcome, latency and client agent, and the failures and the
number of accounts of its session within the micro-batch. A request is scored by the shares
of its traits in earlier batches. Then the batch is added and what the model knew
before loses some weight, so it follows traffic that changes for good. Traits are
few, whatever the traffic: open-ended texts are hashed into buckets.

Scores and models are tables with one folder per micro-batch, committed whole. A
replayed batch finds its folders and changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from apirisk import schemas
from apirisk.operators.temporal import is_failed_login
from apirisk.plans.staging import stage
from apirisk.sources.access_log import validate_access_log
from apirisk.sources.tables_store import commit, is_committed, read_parts

#: Weight that the traffic of earlier batches keeps with each new one.
KEPT = 0.7
#: Different values of a trait with open-ended texts.
BUCKETS = 4096
SCORE_SCHEMA = StructType([StructField("Seq", LongType()), StructField("Request_ID", StringType()),
                           StructField("anomaly_score", DoubleType())])
MODEL_SCHEMA = StructType([StructField("trait", StringType()), StructField("value", LongType()),
                           StructField("weight", DoubleType())])


def read_log_stream(spark: SparkSession, landing: str, files_per_batch: int = 1) -> DataFrame:
    """Lines of the text access log arriving as Parquet files, with a declared schema."""
    return (spark.readStream.schema(schemas.LOG_TEXT_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(landing))


def _bucket(*texts: Column | str) -> Column:
    return F.pmod(F.xxhash64(*texts), F.lit(BUCKETS))


def _doublings(number: Column) -> Column:
    return F.floor(F.log2(F.greatest(number, F.lit(0)) + 1))


def traits(log: DataFrame) -> tuple[DataFrame, list[str]]:
    """Seq, Request_ID and the traits of every row of a batch, and the traits' names.

    A missing value is a value of its own, -1.
    """
    failed = (F.col("HTTP_Status") >= 400) | is_failed_login()
    sessions = log.filter(F.col("Session_ID").isNotNull()).groupBy("Session_ID").agg(
        F.count(F.lit(1)).alias("_size"), F.count_if(failed).alias("_failures"),
        F.approx_count_distinct("Username").alias("_users"))
    found = {
        "page": _bucket(F.regexp_replace("Endpoint", "[0-9]+", "0"), "HTTP_Method"),
        "outcome": _bucket("HTTP_Method", "HTTP_Status", is_failed_login()),
        "latency": _doublings(F.col("Response_Time_ms")),
        "agent": _bucket("User_Agent"),
        "session_users": _doublings(F.col("_users")),
        "session_failures": F.floor(10 * F.col("_failures") / F.col("_size")),
    }
    rows = log.join(sessions.hint("merge"), "Session_ID", "left").select(
        "Seq", "Request_ID", *[F.coalesce(c.cast("long"), F.lit(-1)).alias(name) for name, c in found.items()])
    return rows, list(found)


def counted(rows: DataFrame, names: list[str]) -> DataFrame:
    """How many rows show each value of each trait."""
    pairs = F.array(*[F.struct(F.lit(n).alias("trait"), F.col(n).alias("value")) for n in names])
    return (rows.select(F.inline(pairs)).groupBy("trait", "value")
            .agg(F.count(F.lit(1)).cast("double").alias("weight")))


def scored(rows: DataFrame, names: list[str], model: DataFrame) -> DataFrame:
    """The rows with ``anomaly_score``: 1 minus the geometric mean of their traits' shares of the traffic.

    Null with an empty model. A value that was never seen counts as half a request.
    """
    total = model.filter(F.col("trait") == names[0]).agg(F.sum("weight").alias("_total"))
    rows, surprise = rows.crossJoin(F.broadcast(total)), F.lit(0.0)
    for name in names:  # at most BUCKETS + 1 values each
        known = model.filter(F.col("trait") == name).select(F.col("value").alias(name), F.col("weight").alias(f"_{name}"))
        rows = rows.join(F.broadcast(known), name, "left")
        surprise -= F.ln((F.coalesce(f"_{name}", F.lit(0.0)) + 0.5) / (F.col("_total") + 0.5))
    return rows.select("Seq", "Request_ID", (1 - F.exp(-surprise / len(names))).alias("anomaly_score"))


def online_scorer(scores: str, models: str):
    """A foreachBatch function that scores the batch's new requests and then learns from them."""

    def run(lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        if is_committed(spark, models, batch_id):
            return
        log = validate_access_log(lines)
        model = spark.createDataFrame([], MODEL_SCHEMA)
        if batch_id:
            seen = read_parts(spark, scores, SCORE_SCHEMA).filter(F.col("v") < batch_id).select("Request_ID")
            # Ids are as many as requests: merged in the tasks, they never gather in the driver for a broadcast.
            log = log.join(seen.hint("merge"), "Request_ID", "left_anti")
            model = read_parts(spark, models, MODEL_SCHEMA).filter(F.col("v") == batch_id - 1).drop("v")
        rows, names = traits(log)
        rows = stage(rows, "traits")
        if not is_committed(spark, scores, batch_id):
            commit(scored(rows, names, model), scores, version=batch_id)
        faded = model.withColumn("weight", F.col("weight") * KEPT)
        learned = faded.unionByName(counted(rows, names)).groupBy("trait", "value").agg(F.sum("weight").alias("weight"))
        commit(learned.coalesce(1), models, version=batch_id)
    return run


def score_online(lines: DataFrame, scores: str, models: str, checkpoint: str) -> DataFrame:
    """Score all available lines of a log stream: (Seq, batch, anomaly_score) of every request so far.

    Requests of the first batch have no score, as nothing was learned before.
    """
    (lines.writeStream.foreachBatch(online_scorer(scores, models)).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    found = read_parts(lines.sparkSession, scores, SCORE_SCHEMA)
    return found.select("Seq", F.col("v").cast("long").alias("batch"), "anomaly_score")

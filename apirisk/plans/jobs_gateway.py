"""Jobs that turn raw gateway records into the access log and merge it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apirisk import schemas
from apirisk.operators import normalize
from apirisk.plans import core
from apirisk.session import fresh_work_path, table_location
from apirisk.sources import tables
from apirisk.sources.tables_store import append_new_keys, commit, is_committed, read_parts, write_table


def normalized_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """The access log of the gateway records (no table is written)."""
    return normalize.normalize_gateway_requests(tables.read_gateway_requests(spark, base_dir))


def normalize_gateway_requests(spark: SparkSession, base_dir: str,
                               table: str | None = None) -> DataFrame:
    """Normalise the gateway records and write the access-log table by day.

    Each run commits a new version, partitioned by the request day, that holds
    the given records and nothing of earlier inputs. Rows are rebalanced by day
    before the write: adaptive execution splits a busy day over several tasks
    and merges quiet ones, so each task writes a few large day files instead of
    every task writing a small file for every day.
    """
    target = table or table_location(spark, base_dir, "access_log_by_day")
    log = normalized_log(spark, base_dir).withColumn(
        "day", F.coalesce(F.to_date("Timestamp").cast("string"), F.lit("unknown")))
    # With a declared schema the table also reads back when no day holds a row.
    return write_table(log.hint("rebalance", "day"), target, ["day"]).select(normalize.LOG_OUTPUT)


def gateway_path_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gateway records per skip reason, repeated request or kept, to check the path filter."""
    return normalize.path_filter_audit(tables.read_gateway_requests(spark, base_dir))


def late_arrival_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event hour: records, arrivals later than a minute and an hour, worst lag, out-of-order records."""
    return normalize.late_arrival_report(tables.read_gateway_requests(spark, base_dir))


def check_log_batch(batch: DataFrame) -> None:
    """The batch must hold the access-log columns with their declared types."""
    types = dict(batch.dtypes)
    for field in schemas.CLEAN_LOG_SCHEMA.fields:
        if field.name not in types:
            raise ValueError(f"log batch is missing the column {field.name}")
        if types[field.name] != field.dataType.simpleString():
            raise ValueError(f"log batch column {field.name} has type {types[field.name]}, "
                             f"expected {field.dataType.simpleString()}")


def upsert_access_log(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Merge newly normalised gateway requests into the access-log table.

    The result holds the whole clean log and the batch rows whose Request_ID it
    lacks. It is committed as a new version, so a failed run leaves the table as
    it was; merging the same batch again gives the same rows, and a log that has
    grown is taken over in full.
    """
    target = table or table_location(spark, base_dir, "access_log_merged")
    batch = normalized_log(spark, base_dir)
    check_log_batch(batch)
    cols = schemas.CLEAN_LOG_COLUMNS
    existing = core.staged_clean_log(spark, base_dir).select(*cols).withColumn("origin", F.lit("existing"))
    fresh = batch.select(*cols).withColumn("origin", F.lit("new"))
    return write_table(append_new_keys(existing, fresh, "Request_ID"), target)


def add_batch(records: DataFrame, log: str, number: int) -> None:
    """Append a batch of gateway records to the kept log; see :func:`add_batches`."""
    add_batches(records.withColumn("v", F.lit(number)), log, [number])


def add_batches(records: DataFrame, log: str, numbers: list[int]) -> None:
    """Append batches of gateway records to the kept log, leaving out requests that it already holds.

    ``v`` is the number of a record's batch. Each batch's rows are one folder of the
    table, committed in order of the numbers and whole or not at all; nothing else
    is written. A number that is already there changes nothing. The log and the
    records are compared once for all batches.
    """
    spark = records.sparkSession
    missing = [n for n in sorted(numbers) if not is_committed(spark, log, n)]
    if not missing:
        return
    kept = records.filter(normalize.loggable(F.col("path")) & F.col("v").isin(missing))
    rows = normalize.to_access_log(new_requests(kept, read_parts(spark, log, schemas.CLEAN_LOG_SCHEMA)), keep=["v"])
    prepared = fresh_work_path(spark, "stage", "new_log_rows")
    rows.hint("rebalance", "v").write.partitionBy("v").parquet(prepared)
    schema = T.StructType([*schemas.CLEAN_LOG_SCHEMA.fields, T.StructField("v", T.IntegerType())])
    for n in missing:
        commit(spark.read.schema(schema).parquet(prepared).filter(F.col("v") == n).drop("v"), log, version=n)


def new_requests(kept: DataFrame, logged: DataFrame) -> DataFrame:
    """The records of batches ``v`` that the log gains: the first of each request id that it lacks, and all without an id.

    The first is the one of the smallest seq in the earliest batch. Only ids are
    compared; whole records move once.
    """
    with_id, without = kept.filter(F.col("request_id").isNotNull()), kept.filter(F.col("request_id").isNull())
    firsts = (with_id.filter(F.col("seq").isNotNull()).groupBy("request_id")
              .agg(F.min(F.struct("v", "seq")).alias("first")))
    # Ids that the log derives for records without one count from the batch after theirs.
    known = logged.select(F.col("Request_ID").alias("_known"), F.lit(None).cast("int").alias("_since")).unionByName(
        normalize.to_access_log(without, keep=["v"]).select(F.col("Request_ID").alias("_known"), F.col("v").alias("_since")))
    fresh = firsts.join(known.hint("merge"), (F.col("request_id") == F.col("_known"))
                        & (F.col("_since").isNull() | (F.col("_since") < F.col("first.v"))), "left_anti")
    first = with_id.join(fresh.select("request_id", "first.v", "first.seq").hint("merge"), ["request_id", "v", "seq"], "left_semi")
    return first.select(kept.columns).unionByName(without)


def batch_number(day: date) -> int:
    return int(day.strftime("%Y%m%d"))


def ingest_daily_batches(spark: SparkSession, base_dir: str, log: str | None = None) -> DataFrame:
    """Append each day's received gateway records to the kept access log, and account for every record.

    ``log`` is the table to go on with; days that it holds are not added again. A
    new table starts with the clean log. Per day: records received, those of paths
    that are not logged, repeats of logged requests, rows added, and the log's rows
    after it. Records that lack their time of receipt belong to no day.
    """
    log = log or fresh_work_path(spark, "kept_access_log")
    records = tables.read_gateway_requests(spark, base_dir)
    if not is_committed(spark, log, 0):
        commit(core.clean_log(spark, base_dir).select(schemas.CLEAN_LOG_COLUMNS), log, version=0)
    received = (records.filter(F.col("received_at").isNotNull()).groupBy(F.to_date("received_at").alias("received_on"))
                .agg(F.count(F.lit(1)).alias("received"),
                     F.count_if(~normalize.loggable(F.col("path"))).alias("unlogged")))
    days = [batch_number(row.received_on) for row in received.select("received_on").collect()]
    number = F.date_format("received_on", "yyyyMMdd").cast("int")
    add_batches(records.withColumn("received_on", F.to_date("received_at")).withColumn("v", number), log, days)
    rows = read_parts(spark, log, schemas.CLEAN_LOG_SCHEMA).groupBy("v").agg(F.count(F.lit(1)).alias("added"))
    # One row per day from here on.
    sizes = rows.withColumn("log_rows", F.sum("added").over(Window.orderBy("v")))
    return (received.withColumn("v", number).join(sizes, "v", "left")
            .withColumn("added", F.coalesce("added", F.lit(0)))
            .select("received_on", "received", "unlogged",
                    (F.col("received") - F.col("unlogged") - F.col("added")).alias("repeated"), "added",
                    F.coalesce("log_rows", F.lit(0)).alias("log_rows")))

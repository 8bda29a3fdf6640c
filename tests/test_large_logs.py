"""Steps whose tasks and broadcasts must stay small however large the log is."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from apirisk.operators.attach import attach


def test_rows_of_a_frequent_key_are_dealt_over_tasks(spark):
    rows = spark.range(2000).select(F.col("id").alias("Seq"), F.when(F.col("id") % 10 == 0, F.lit(None)).when(
        F.col("id") % 10 < 8, "anonymous").otherwise(F.concat(F.lit("u"), F.col("id") % 50)).alias("Username"))
    figures = rows.filter("Username IS NOT NULL").groupBy("Username").agg(F.count("*").alias("n"))
    plain = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {option: spark.conf.get(option) for option in plain}
    try:
        for option, value in plain.items():
            spark.conf.set(option, value)
        joined = attach(rows, figures, "Username", "n", frequent=500)
        found = joined.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for option, value in before.items():
            spark.conf.set(option, value)
    expected = {r.Username: r.n for r in figures.collect()}
    assert sorted((r.Seq, r.n or 0) for r in found) == sorted((r.Seq, expected.get(r.Username, 0)) for r in rows.collect())
    assert max(Counter(r.task for r in found).values()) < 700  # of 1400 anonymous ones

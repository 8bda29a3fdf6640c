"""Profiling of the clean log: shape, preview, missing values, ranges,
frequencies and feature statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apirisk import schemas
from apirisk.operators.quantiles import exact_percentiles

VALUE_COUNT_COLUMNS = ["Hour", "DayOfWeek", "HTTP_Method_Encoded", "IsSuccess", "IsFailure",
                       "HTTP_Status"]
PREVIEW_COLUMNS = ["Seq", "Timestamp", "Username", "Client_IP", "Endpoint", "HTTP_Method",
                   "HTTP_Status", "Response_Time_ms"]


def table_shape(log: DataFrame) -> DataFrame:
    """One row per column: position, name, Spark SQL type name and the row count."""
    spark = log.sparkSession
    cols = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(log.schema.fields)]
    layout = spark.createDataFrame(cols, "position int, column_name string, data_type string")
    n = log.agg(F.count(F.lit(1)).alias("n_rows"))
    return layout.crossJoin(n).select("position", "column_name", "data_type", "n_rows")


def preview_rows(log: DataFrame, n: int = 5) -> DataFrame:
    return log.orderBy("Seq").limit(n).select(PREVIEW_COLUMNS)


def null_counts(log: DataFrame) -> DataFrame:
    """Missing values per column in one scan, one row per column."""
    names = log.columns
    counts = log.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(names)])
    pairs = ", ".join(f"'{c}', c{i}" for i, c in enumerate(names))
    return counts.selectExpr(f"stack({len(names)}, {pairs}) AS (column_name, null_count)")


def time_range(log: DataFrame) -> DataFrame:
    return log.agg(F.min("Timestamp").alias("first_request"),
                   F.max("Timestamp").alias("last_request"),
                   F.count_if(F.col("Timestamp").isNull()).alias("rows_without_time"))


def value_counts(with_features: DataFrame) -> DataFrame:
    """Frequencies of the categorical features in one scan and one shuffle."""
    as_text = with_features.select(
        [F.col(c).cast("string").alias(c) for c in VALUE_COUNT_COLUMNS])
    long = as_text.unpivot([], VALUE_COUNT_COLUMNS, "column_name", "value")
    return (long.filter(F.col("value").isNotNull()).groupBy("column_name", "value")
            .agg(F.count(F.lit(1)).alias("count")))


def describe_features(with_features: DataFrame) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of the six entity features.

    The quartiles are exact and linearly interpolated; the input should be a
    staged table because each feature's quartiles take a few small passes.
    """
    spark = with_features.sparkSession
    feats = schemas.ENTITY_FEATURES
    aggs = []
    for i, c in enumerate(feats):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"),
                 F.stddev_samp(x).alias(f"std{i}"), F.min(x).alias(f"min{i}"),
                 F.max(x).alias(f"max{i}")]
    basic = with_features.agg(*aggs).first()
    rows = []
    for i, c in enumerate(feats):
        q, n = exact_percentiles(with_features, c, [0.25, 0.5, 0.75], n=int(basic[f"n{i}"]))
        std = basic[f"std{i}"] if n >= 2 else None
        rows.append((c, int(basic[f"n{i}"]), basic[f"mean{i}"], std, basic[f"min{i}"],
                     q[0.25], q[0.5], q[0.75], basic[f"max{i}"]))
    return spark.createDataFrame(
        rows, "feature string, count bigint, mean double, std double, min double, "
              "p25 double, p50 double, p75 double, max double")

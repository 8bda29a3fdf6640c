"""Reading the input tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apirisk import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def require_columns(df: DataFrame, required: list[str], what: str) -> None:
    """Fail naming the first required column the input lacks."""
    present = set(df.columns)
    for name in required:
        if name not in present:
            raise ValueError(f"{what} is missing the column {name}")


def read_declared(spark: SparkSession, path: str, schema: T.StructType,
                  what: str | None = None) -> DataFrame:
    """Read Parquet with a declared schema.

    The file's own schema is checked first (a metadata read), so a missing
    column fails with its name instead of silently becoming null. Columns are
    then cast to the declared types by name; extra columns are not read.
    """
    found = spark.read.parquet(path)
    require_columns(found, [f.name for f in schema.fields], what or path)
    return found.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_gateway_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_declared(spark, table_path(base_dir, "gateway_requests"),
                         schemas.GATEWAY_SCHEMA, "gateway_requests")


def read_model_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_declared(spark, table_path(base_dir, "model_verdicts"),
                         schemas.VERDICT_SCHEMA, "model_verdicts")


def read_session_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_declared(spark, table_path(base_dir, "session_labels"),
                         schemas.SESSION_LABEL_SCHEMA, "session_labels")


def read_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_declared(spark, table_path(base_dir, "events"), schemas.EVENTS_SCHEMA, "events")


def read_access_log_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The text access log table (all columns as text, plus Seq)."""
    return read_declared(spark, table_path(base_dir, "access_log"),
                         schemas.LOG_TEXT_SCHEMA, "access_log")

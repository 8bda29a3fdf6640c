"""Jobs over the clean access log: validation, quarantine, profiling, features.

Each job takes a Spark session and the folder that holds the input tables and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apirisk.operators import entity
from apirisk.plans import core, profiling
from apirisk.plans.staging import stage
from apirisk.sources import tables
from apirisk.session import table_location
from apirisk.sources.access_log import quarantine_access_log as _quarantine
from apirisk.sources.tables_store import write_table


def validate_access_log(spark: SparkSession, base_dir: str,
                        quarantine_table: str | None = None) -> DataFrame:
    """The clean log L: typed columns, no header lines, first logging of each request.

    Rejected and unparsable lines are set aside in the quarantine table.
    """
    raw = tables.read_access_log_text(spark, base_dir)
    target = quarantine_table or table_location(spark, base_dir, "access_log_quarantine")
    write_table(_quarantine(raw), target)
    return core.clean_log(spark, base_dir)


def quarantine_access_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected or unparsable log lines, one row per line and issue."""
    return _quarantine(tables.read_access_log_text(spark, base_dir))


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row count and each column's position, name and Spark SQL type of the clean log."""
    return profiling.table_shape(core.clean_log(spark, base_dir))


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first five requests of the clean log in log order, with the columns checked first."""
    return profiling.preview_rows(core.clean_log(spark, base_dir), 5)


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per column of the clean log (empty text and unparsable values are missing)."""
    return profiling.null_counts(core.clean_log(spark, base_dir))


def time_range(spark: SparkSession, base_dir: str) -> DataFrame:
    """Earliest and latest request time of the clean log, and rows without a time."""
    return profiling.time_range(core.clean_log(spark, base_dir))


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency of every value of the categorical request features and the status code."""
    from apirisk.functions.features import with_request_features
    return profiling.value_counts(with_request_features(core.clean_log(spark, base_dir)))


def describe_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of the six behaviour features."""
    feats = stage(core.features(core.staged_clean_log(spark, base_dir)), "features")
    return profiling.describe_features(feats)


def request_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar, outcome and method features of every clean log row."""
    return core.request_features(core.clean_log(spark, base_dir))


def entity_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-log counts and rates per user, address and session, attached to every row."""
    return core.entity_features(core.staged_clean_log(spark, base_dir))


def feature_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twelve model inputs of every row as one array of doubles (nulls as 0)."""
    return core.feature_matrix(core.staged_clean_log(spark, base_dir))


def user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One behaviour profile per user: volume, endpoints, failures, latency, span, addresses, sessions."""
    return entity.user_profiles(core.clean_log(spark, base_dir))


def ip_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One profile per client address: volume, users, sessions, endpoints, failures and span."""
    return entity.ip_profiles(core.clean_log(spark, base_dir))

"""Risk scoring of labelled requests and the per-user summary.

Input rows carry the log, request and entity features and ``Anomaly_Label``.
The per-user context is an aggregate joined back, the latency thresholds are
two exact global percentiles, and the eight rules are one projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apirisk import schemas
from apirisk.functions import rules
from apirisk.operators.attach import attach
from apirisk.operators.quantiles import exact_percentiles

_ZERO_FILLED = {
    "HTTP_Status": "int", "Response_Time_ms": "double",
    "Requests_Per_User": "bigint", "Requests_Per_IP": "bigint", "Requests_Per_Session": "bigint",
    "Unique_Endpoints_Per_User": "bigint", "Failure_Rate_Per_User": "double",
    "Average_Response_Time_User": "double",
}


def require_label(df: DataFrame) -> None:
    if "Anomaly_Label" not in df.columns:
        raise ValueError("Input is missing the Anomaly_Label column")


def fill_identity_and_numbers(df: DataFrame) -> DataFrame:
    """Null user and address become 'unknown', a null endpoint ''; a missing or
    null status, latency or entity feature becomes 0. A null label is an error."""
    require_label(df)
    out = []
    for name in df.columns:
        c = F.col(name)
        if name in ("Username", "Client_IP"):
            out.append(F.coalesce(c, F.lit("unknown")).alias(name))
        elif name == "Endpoint":
            out.append(F.coalesce(c, F.lit("")).alias(name))
        elif name in _ZERO_FILLED:
            t = _ZERO_FILLED[name]
            num = c.cast("double")
            out.append(F.coalesce(F.nanvl(num, F.lit(0.0)), F.lit(0.0)).cast(t).alias(name))
        elif name == "Anomaly_Label":
            out.append(F.when(c.isNull(), F.raise_error(F.lit("Anomaly_Label is null")))
                       .otherwise(c.cast("int")).alias(name))
        else:
            out.append(c)
    for name, t in _ZERO_FILLED.items():
        if name not in df.columns:
            out.append(F.lit(0).cast(t).alias(name))
    return df.select(out)


def user_context(df: DataFrame) -> DataFrame:
    """Rows and -1 labels per (filled) user."""
    return (df.groupBy("Username")
            .agg(F.count(F.lit(1)).alias("user_requests"),
                 F.count_if(F.col("Anomaly_Label") == -1).alias("user_anomalies")))


def latency_thresholds(df: DataFrame) -> tuple[float, float, int]:
    """Exact interpolated p90 and p95 of the filled latency; 0.0 when empty."""
    values, n = exact_percentiles(df, "Response_Time_ms", [0.9, 0.95])
    if n == 0:
        return 0.0, 0.0, 0
    return values[0.9], values[0.95], n


def score_filled(filled: DataFrame, p90: float, p95: float, keep_tiers: bool = False) -> DataFrame:
    """Apply the rules to filled rows, given the latency thresholds.

    With ``keep_tiers`` the ids of the tiers that fired are kept as
    ``Rule_Tiers`` (an array in rule order) for rule tuning reports.
    """
    keep = filled.columns + (["Rule_Tiers"] if keep_tiers else [])
    withctx = (attach(filled, user_context(filled), "Username", "user_requests")
               .withColumn("p90", F.lit(p90).cast("double"))
               .withColumn("p95", F.lit(p95).cast("double")))
    if keep_tiers:
        withctx = withctx.withColumn("Rule_Tiers", rules.rule_tiers())
    return rules.apply_rules(withctx).select(keep + schemas.RISK_COLUMNS)


def scored_order(df: DataFrame) -> DataFrame:
    cols = [c for c in schemas.SCORED_COLUMNS if c in df.columns]
    extra = [c for c in df.columns if c not in cols]
    return df.select(cols + extra)


def user_risk_summary(scored: DataFrame) -> DataFrame:
    """Per user: rows, anomalies, highest score and that score's category."""
    return (scored.groupBy("Username")
            .agg(F.count(F.lit(1)).alias("Total_Requests"),
                 F.count_if(F.col("Anomaly_Label") == -1).alias("Anomalous_Requests"),
                 F.max("Risk_Score").alias("Highest_Risk_Score"))
            .withColumn("Risk_Category", rules.risk_category(F.col("Highest_Risk_Score"))))


def top_by(df: DataFrame, n: int, order: list, rank_name: str = "rank") -> DataFrame:
    """The first n rows in the given order with a 1-based rank column.

    Ranked by a global top-k (each task keeps its best n), so only n rows per
    task move; the rank is assigned on that bounded set.
    """
    from pyspark.sql import Window
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))

"""The text access log: typing, header and repeat removal, and quarantine.

The log is appended one line at a time by the web tier, so it carries repeated
header lines, requests logged twice and fields that do not parse. Every later
job reads the clean log ``L`` produced here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apirisk import schemas
from apirisk.sources.tables import require_columns

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
_TIMESTAMP_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_DIGITS = r"\A[0-9]+\z"
_PLAIN_DECIMAL = r"\A[0-9]+(\.[0-9]+)?\z"


def parse_log_timestamp(text: Column) -> Column:
    """Text in exactly ``yyyy-MM-dd HH:mm:ss`` with a real date, else null."""
    return F.when(text.rlike(_TIMESTAMP_SHAPE), text.try_cast("timestamp_ntz"))


def parse_status(text: Column) -> Column:
    """The integer when the text is digits only, else null."""
    return F.when(text.rlike(_DIGITS), text.try_cast("int"))


def parse_latency(text: Column) -> Column:
    """The number when the text is a plain decimal such as 45 or 1532.07, else null."""
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast("double"))


def is_header_line(df: DataFrame) -> Column:
    """True when every field equals its own column name (a repeated header)."""
    cond = F.lit(True)
    for name in schemas.LOG_COLUMNS:
        cond = cond & F.coalesce(F.col(name) == F.lit(name), F.lit(False))
    return cond


def first_loggings(body: DataFrame) -> DataFrame:
    """(Request_ID, Seq) of the first logging of every request id.

    Only these two columns are shuffled, after partial aggregation, so later
    filters and column pruning on the log still reach the scan.
    """
    return (body.filter(F.col("Request_ID").isNotNull()).groupBy("Request_ID")
            .agg(F.min("Seq").alias("Seq")))


def _split_repeats(body: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(kept, repeated): lines whose Request_ID appeared at a smaller Seq are repeats.

    Lines without an id are all kept and never enter the join, so they cannot
    pile up on one key.
    """
    firsts = first_loggings(body)
    with_id = body.filter(F.col("Request_ID").isNotNull())
    kept = with_id.join(firsts, ["Request_ID", "Seq"], "left_semi").unionByName(
        body.filter(F.col("Request_ID").isNull()))
    repeated = with_id.join(firsts, ["Request_ID", "Seq"], "left_anti")
    return kept, repeated


def _typed(df: DataFrame) -> DataFrame:
    out = []
    for field in schemas.CLEAN_LOG_SCHEMA.fields:
        name = field.name
        if name == "Seq":
            out.append(F.col("Seq"))
            continue
        text = F.nullif(F.col(name), F.lit(""))
        if name == "Timestamp":
            out.append(parse_log_timestamp(text).alias(name))
        elif name == "HTTP_Status":
            out.append(parse_status(text).alias(name))
        elif name == "Response_Time_ms":
            out.append(parse_latency(text).alias(name))
        else:
            out.append(text.alias(name))
    return df.select(out)


def validate_access_log(raw: DataFrame) -> DataFrame:
    """The clean log ``L``: typed, without header lines or repeated requests.

    Empty text becomes null; Timestamp, HTTP_Status and Response_Time_ms are
    parsed strictly and become null when they do not parse. The first logging
    of a request (smallest Seq) wins.
    """
    require_columns(raw, ["Seq"] + schemas.LOG_COLUMNS, "access log")
    body = raw.filter(~is_header_line(raw))
    kept, _ = _split_repeats(body)
    return _typed(kept)


def quarantine_access_log(raw: DataFrame) -> DataFrame:
    """One row per rejected or unparsable line and issue, with the raw text.

    Issues: header_line, repeated_request, bad_timestamp, bad_status and
    bad_latency. A header line reports only header_line.
    """
    require_columns(raw, ["Seq"] + schemas.LOG_COLUMNS, "access log")
    header = is_header_line(raw)
    headers = raw.filter(header).select(
        "Seq", "Request_ID", F.lit("header_line").alias("issue"),
        F.lit(None).cast("string").alias("raw_value"))
    kept, repeated = _split_repeats(raw.filter(~header))
    body = (kept.withColumn("_repeat", F.lit(False))
            .unionByName(repeated.withColumn("_repeat", F.lit(True))))
    ts, st, lat = F.col("Timestamp"), F.col("HTTP_Status"), F.col("Response_Time_ms")
    issues = F.array(
        F.when(F.col("_repeat"), F.struct(F.lit("repeated_request").alias("issue"),
                                          F.lit(None).cast("string").alias("raw_value"))),
        F.when(ts.isNull() | parse_log_timestamp(ts).isNull(),
               F.struct(F.lit("bad_timestamp").alias("issue"), ts.alias("raw_value"))),
        F.when(st.isNull() | ~st.rlike(_DIGITS),
               F.struct(F.lit("bad_status").alias("issue"), st.alias("raw_value"))),
        F.when(lat.isNull() | parse_latency(lat).isNull(),
               F.struct(F.lit("bad_latency").alias("issue"), lat.alias("raw_value"))),
    )
    found = (body.select("Seq", "Request_ID", F.explode(F.array_compact(issues)).alias("i"))
             .select("Seq", "Request_ID", "i.issue", "i.raw_value"))
    return found.unionByName(headers)


def read_access_log_csv(spark: SparkSession, path: str, with_seq: bool = False) -> DataFrame:
    """Read an access-log CSV file or folder with a header, all columns as text.

    Quotes inside quoted fields are doubled, as Python's csv module writes
    them, and fields may span lines. Columns are matched to the header by name.
    """
    fields = [f for f in schemas.LOG_TEXT_SCHEMA.fields if with_seq or f.name != "Seq"]
    from pyspark.sql import types as T
    return (spark.read.option("header", True).option("escape", '"').option("multiLine", True)
            .option("enforceSchema", False).schema(T.StructType(fields)).csv(path))

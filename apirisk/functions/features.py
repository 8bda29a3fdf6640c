"""Per-request features derived from one log row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hour_of(ts: Column) -> Column:
    """Hour of the day, 0-23; null time gives null."""
    return F.hour(ts)


# Day names in weekday order, Monday first.
DAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def day_name(ts: Column) -> Column:
    """Full English day name such as 'Monday'; null time gives null.

    Taken from the calendar date, so it does not depend on the session time zone.
    """
    names = F.array(*[F.lit(d) for d in DAY_NAMES])
    return F.when(ts.isNotNull(), F.element_at(names, F.weekday(ts) + 1))


def truncate_to_second(ts: Column) -> Column:
    """A zone-less timestamp cut to the whole second, without time-zone conversion."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.minute(ts), F.second(ts))


def truncate_to_hour(ts: Column) -> Column:
    """A zone-less timestamp cut to the hour, without time-zone conversion."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def format_seconds(ts: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text of a zone-less timestamp (null stays null)."""
    return F.substring(truncate_to_second(ts).cast("string"), 1, 19)


def is_weekend(ts: Column) -> Column:
    """1 on Saturday or Sunday, else 0 (null time gives 0)."""
    return F.when(F.weekday(ts) >= 5, 1).otherwise(0)


def is_success(status: Column) -> Column:
    """1 for 200-399 (redirects count as success), else 0."""
    return F.when(status.between(200, 399), 1).otherwise(0)


def is_failure(status: Column) -> Column:
    """1 for status 400 and above, else 0 (1xx and null are neither)."""
    return F.when(status >= 400, 1).otherwise(0)


def method_code(method: Column) -> Column:
    """GET 0, POST 1, anything else -1, compared case-sensitively."""
    return F.when(method == "GET", 0).when(method == "POST", 1).otherwise(-1)


def with_request_features(log: DataFrame) -> DataFrame:
    """Append Hour, DayOfWeek, IsWeekend, IsSuccess, IsFailure and HTTP_Method_Encoded."""
    ts, status = F.col("Timestamp"), F.col("HTTP_Status")
    return log.select(
        "*",
        hour_of(ts).alias("Hour"),
        day_name(ts).alias("DayOfWeek"),
        is_weekend(ts).alias("IsWeekend"),
        is_success(status).alias("IsSuccess"),
        is_failure(status).alias("IsFailure"),
        method_code(F.col("HTTP_Method")).alias("HTTP_Method_Encoded"),
    )


def feature_vector(columns: list[str]) -> Column:
    """The model inputs as one array of doubles, nulls as 0.0."""
    return F.array(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns])

"""Invented traffic that behaves like a reviewed log but holds none of its users or ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apirisk.functions.uuids import uuid5
from apirisk.operators.ordered import range_sliced, with_previous, with_running_sum
from apirisk.plans.staging import stage

#: Requests that stay together when sessions are crossed.
RUN = 4
ANONYMOUS, UNKNOWN = "anonymous", "unknown"


def session_runs(log: DataFrame, personas: DataFrame) -> DataFrame:
    """The requests of reviewed sessions with their place, their run and the seconds since the one before.

    Requests without a time come first in their session and take no time.
    """
    labels = personas.filter(F.col("persona").isNotNull()).select(F.col("session_id").alias("_sid"), "persona")
    rows = log.join(labels, F.col("Session_ID") == F.col("_sid")).drop("_sid")
    order = ["Timestamp", "Seq"]
    placed = with_running_sum(with_previous(range_sliced(rows, ["Session_ID"], order), ["Session_ID"], order, ["Timestamp"]),
                              ["Session_ID"], order, F.lit(1), "place")
    gap = F.coalesce(F.timestamp_diff("SECOND", "prev_Timestamp", "Timestamp"), F.lit(0))
    return placed.select(*log.columns, "persona", "place", F.floor((F.col("place") - 1) / RUN).alias("run"), gap.alias("gap"))


def crossed(runs: DataFrame) -> DataFrame:
    """Where each run of requests goes: the session that receives it (``taker``) and its new number there.

    Runs about as far into a session (1st, 2nd to 3rd, 4th to 7th, ...) of the same
    persona pass their contents on in a ring, in an order drawn by hashes. Every run is
    used once, which keeps the number of sessions and requests and the share of every
    endpoint and status, and none stays where it was unless it is alone.
    """
    keys, order = ["persona", "depth"], ["draw", "Session_ID", "run"]
    depth = F.floor(F.log2(F.col("run") + 1) + 1e-9)
    pieces = runs.groupBy("persona", "Session_ID", "run").agg(F.xxhash64("Session_ID", "run").alias("draw")).withColumn("depth", depth)
    ranked = stage(with_running_sum(range_sliced(pieces, keys, order), keys, order, F.lit(1), "rank"), "runs")
    sizes = ranked.groupBy(*keys).agg(F.max("rank").alias("pieces"))
    givers = ranked.join(sizes, keys).select(*keys, "Session_ID", "run", (F.col("rank") % F.col("pieces") + 1).alias("rank"))
    takers = ranked.select(*keys, "rank", F.col("Session_ID").alias("taker"), F.col("run").alias("new_run"))
    return givers.join(takers, [*keys, "rank"]).select("persona", "Session_ID", "run", "taker", "new_run")


def secret_name(*parts: Column | str) -> Column:
    """Random-looking hex digits, the same for the same parts."""
    return F.sha2(F.concat_ws(":", *parts), 256)


def invent(log: DataFrame, personas: DataFrame) -> DataFrame:
    """One invented request for each request of a reviewed session, with the session's persona.

    Sessions are put together from short runs of requests of different real ones
    (see :func:`crossed`; a persona's only session is merely reordered) and start within the hour in which a real one did. Users
    and addresses are new: a session's user names stay different from one another
    where they were, and as many users and addresses share the sessions as before.
    Addresses come from the IPv6 range kept for examples. ``anonymous``, ``unknown``
    and missing values stay. Without reviewed sessions the result is empty.
    """
    runs = stage(session_runs(log, personas), "session_runs")
    span = runs.agg(F.min("Timestamp").alias("first"), F.max("Timestamp").alias("last"), F.min("Session_ID").alias("secret"))
    sizes = runs.groupBy("persona").agg(F.approx_count_distinct("Username").alias("users"),
                                        F.approx_count_distinct("Client_IP").alias("clients"))
    taken = stage(runs.drop("User_Agent").join(crossed(runs), ["persona", "Session_ID", "run"])
                  .withColumn("place", F.col("new_run") * RUN + (F.col("place") - 1) % RUN), "crossed")
    length = taken.groupBy("taker").agg(F.sum("gap").alias("length"))
    begun = runs.groupBy("Session_ID").agg(F.min("Timestamp").alias("begin"), F.min_by("User_Agent", "place").alias("User_Agent"))
    within = F.timestamp_add("SECOND", F.pmod(F.xxhash64("taker"), F.lit(3600)), F.date_trunc("HOUR", "begin").cast("timestamp_ntz"))
    latest = F.timestamp_add("SECOND", -F.col("length"), F.col("last"))
    sessions = (length.join(begun.withColumnRenamed("Session_ID", "taker"), "taker").crossJoin(F.broadcast(span))
                .select("taker", "User_Agent", "first", "last", "secret",
                        F.greatest("first", F.least(within, latest)).alias("start")))
    timed = with_running_sum(range_sliced(taken, ["taker"], ["place"]), ["taker"], ["place"], F.col("gap"), "since")
    rows = timed.join(sessions, "taker").join(sizes, "persona")

    user = F.pmod(F.xxhash64("taker", F.xxhash64("secret", "Username")), F.col("users"))
    client = F.pmod(F.xxhash64("secret", "taker"), F.col("clients"))
    address = secret_name(F.lit("client"), "secret", "persona", client.cast("string"))
    groups = [F.substring(address, 1 + 4 * i, 4) for i in range(6)]
    invented = rows.select(
        F.least("last", F.timestamp_add("SECOND", F.col("since"), F.col("start"))).alias("Timestamp"),
        F.when(F.col("Username").isNull() | (F.col("Username") == ANONYMOUS), F.col("Username")).otherwise(F.concat(
            F.lit("user-"), F.substring(secret_name(F.lit("user"), "secret", "persona", user.cast("string")), 1, 12))).alias("Username"),
        F.when(F.col("Client_IP").isNull() | (F.col("Client_IP") == UNKNOWN), F.col("Client_IP")).otherwise(
            F.concat_ws(":", F.lit("2001"), F.lit("db8"), *groups)).alias("Client_IP"),
        "Endpoint", "HTTP_Method", "HTTP_Status",
        F.round(F.col("Response_Time_ms") * (F.lit(0.9) + F.pmod(F.xxhash64("Request_ID"), F.lit(200)) / 1000), 2).alias("Response_Time_ms"),
        "User_Agent", uuid5(F.concat_ws(":", F.lit("session"), "secret", "taker")).alias("Session_ID"),
        uuid5(F.concat_ws(":", F.lit("request"), "secret", "taker", F.col("place").cast("string"))).alias("Request_ID"), "persona")
    order = ["Timestamp", "Request_ID"]
    numbered = with_running_sum(range_sliced(invented, [], order), [], order, F.lit(1), "Seq")
    return numbered.select(F.col("Seq").cast("long").alias("Seq"), *[c for c in log.columns if c != "Seq"], "persona")

"""When a user's usual level of traffic changed for good."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apirisk.session import ship_library_code

#: The fewest days of a period, so that short bursts are no change of level.
LEAST_DAYS = 7
#: Splits whose costs differ by less than this share are equally good.
TIE = 1e-9
#: Users are split together as long as their cost tables have at most this many entries.
TABLE_ENTRIES = 2_000_000


def period_starts(counts: np.ndarray) -> list[list[int]]:
    """The first days of each user's periods, from a row of daily counts per user.

    A split costs the squared distances of the counts from their period's mean,
    plus the counts' variance times ln(days) for each period after the first. The
    cheapest one counts; of equally good ones that of the fewest periods, then of
    the earliest changes.
    """
    users, days = counts.shape
    # Whole numbers near zero keep the sums of squares exact.
    level = counts - np.round(counts.mean(axis=1, keepdims=True))
    sums, squares = (np.pad(np.cumsum(x, axis=1), ((0, 0), (1, 0))) for x in (level, level * level))
    start, end = np.ogrid[:days + 1, :days + 1]
    cost = (squares[:, None, :] - squares[:, :, None]
            - (sums[:, None, :] - sums[:, :, None]) ** 2 / np.maximum(end - start, 1))
    cost[:, ~((end - start >= LEAST_DAYS) | ((start == 0) & (end == days)))] = np.inf
    change = counts.var(axis=1, ddof=1) * np.log(days) if days > 1 else np.zeros(users)

    done = np.full((users, days + 1), np.inf)
    done[:, days] = 0
    best = done.copy()  # the least cost from a day on, with any number of periods
    for day in range(days - 1, -1, -1):
        best[:, day] = (cost[:, day] + best).min(axis=1) + change
    limit = (best[:, 0] - change) * (1 + TIE)

    found: list[list[int]] = [[] for _ in range(users)]
    rest, open_users = [done], np.arange(users)  # rest[n]: the least cost from a day on, with n periods
    while len(open_users):
        rest.append(np.full((users, days + 1), np.inf))
        rest[-1][open_users] = (cost[open_users] + rest[-2][open_users, None, :]).min(axis=2)
        changes = change * (len(rest) - 2)
        enough = rest[-1][open_users, 0] + changes[open_users] <= limit[open_users]
        for user in open_users[enough]:
            day, spent = 0, changes[user]
            found[user].append(0)
            for left in range(len(rest) - 2, 0, -1):
                after = int(np.argmax(spent + cost[user, day] + rest[left][user] <= limit[user]))
                spent += cost[user, day, after]
                found[user].append(after)
                day = after
        open_users = open_users[~enough]
    return found


def _split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if batch.empty:
            continue
        days = int(batch["days"].iloc[0])
        together = max(1, TABLE_ENTRIES // (days + 1) ** 2)
        for at in range(0, len(batch), together):
            part = batch.iloc[at:at + together]
            counts = np.zeros((len(part), days))
            for row, (when, requests) in enumerate(zip(part["active"], part["requests"])):
                counts[row, when] = requests
            rows = [(user, n + 1, first, last - 1, int(row[first:last].sum()))
                    for user, row, starts in zip(part["Username"], counts, period_starts(counts))
                    for n, (first, last) in enumerate(zip(starts, starts[1:] + [days]))]
            yield pd.DataFrame(rows, columns=["Username", "period", "first", "last", "requests"])


def steady_periods(log: DataFrame) -> DataFrame:
    """One row per user and period of steady daily volume.

    Requests are counted per user and day first, so a task holds one number per
    day for each of its users, however busy they are. Days without requests count
    as 0; all users share the days from the first to the last request of the log.
    """
    daily = (log.filter(F.col("Timestamp").isNotNull() & F.col("Username").isNotNull())
             .groupBy("Username", F.to_date("Timestamp").alias("day")).agg(F.count(F.lit(1)).alias("requests")))
    span = log.filter(F.col("Timestamp").isNotNull() & F.col("Username").isNotNull()).agg(
        F.to_date(F.min("Timestamp")).alias("start"), F.to_date(F.max("Timestamp")).alias("end"))
    users = (daily.crossJoin(F.broadcast(span)).groupBy("Username")
             .agg(F.collect_list(F.struct(F.date_diff("day", "start").alias("at"), "requests")).alias("active"),
                  F.first(F.date_diff("end", "start") + 1).alias("days"))
             .select("Username", "days", F.col("active.at").alias("active"), F.col("active.requests").alias("requests")))
    ship_library_code()
    periods = users.mapInPandas(_split, "Username string, period int, first int, last int, requests long")
    return periods.crossJoin(F.broadcast(span)).select(
        "Username", "period", F.date_add("start", F.col("first")).alias("first_day"),
        F.date_add("start", F.col("last")).alias("last_day"), "requests",
        (F.col("requests") / (F.col("last") - F.col("first") + 1)).alias("mean_per_day"))

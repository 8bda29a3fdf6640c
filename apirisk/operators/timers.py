"""Clients whose requests follow a timer, such as scripts and beacons."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apirisk.session import ship_library_code

SHORTEST, LONGEST = 60, 86_400
MOMENTS = 20
#: Fewest different seconds in which a timer of the fewest moments is kept.
KEPT = MOMENTS * 4 // 5
CELL = 10
MICROS = 1_000_000
FOUND = "Client_IP string, period long, first long, moments long, kept_moments long, on_time_requests long, requests long"


def shortest_period(seconds: np.ndarray, requests: np.ndarray) -> float:
    """A period below which no timer can be, by definition; infinite when there can be none.

    Two thirds of the requests take some time, and four fifths of the moments in that
    time are kept, each in a slot of its own. Visits with long breaks between them fill
    too few slots, so most clients need no search.
    """
    total = np.concatenate(([0], np.cumsum(requests)))
    end = np.searchsorted(total, total[:-1] + -(-2 * total[-1] // 3))
    full = end < len(total)
    window = (seconds[end[full] - 1] - seconds[full]).min()
    shortest = float(SHORTEST)
    while shortest <= LONGEST:
        slots = len(np.unique(seconds // (0.9 * shortest)))
        if slots < KEPT:
            break
        bound = window / (slots / 0.8 - 0.9)
        if bound <= shortest * 1.01:
            return shortest
        shortest = bound
    return np.inf


def likely_periods(seconds: np.ndarray, requests: np.ndarray) -> np.ndarray:
    """Periods in which the requests crowd into one part of the cycle, longest first.

    A strict timer is as strong at every fraction of its period, so the longest of
    the strong ones is the timer itself.
    """
    shortest = shortest_period(seconds, requests)
    longest = min(LONGEST, (seconds[-1] + 1) / (MOMENTS - 1.1))
    if shortest > longest:
        return np.zeros(0)
    cells = np.bincount(seconds // CELL, requests)
    size = 1 << (2 * len(cells) - 1).bit_length()
    strength = np.abs(np.fft.rfft(cells, size)) / requests.sum()
    at = np.arange(max(1, int(size * CELL / longest * 0.98)), min(len(strength) - 1, int(size * CELL / shortest * 1.02) + 2))
    if not len(at):
        return np.zeros(0)
    here = strength[at]
    peak = (here >= strength[at - 1]) & (here >= strength[at + 1]) & (here >= max(0.3, 0.7 * here.max()))
    return size * CELL / at[peak]


def fitted(seconds: np.ndarray, requests: np.ndarray, period: float) -> tuple[float, float]:
    """Period and first moment of the line through the requests that lie near a moment."""
    first = np.angle((requests * np.exp(2j * np.pi * seconds / period)).sum()) / (2 * np.pi) * period
    for width in (0.25, 0.12, 0.07, 0.06):
        moment = np.rint((seconds - first) / period)
        near = np.abs(seconds - first - moment * period) <= width * period
        x, y = moment[near], seconds[near]
        if not len(x) or x[0] == x[-1]:
            break
        period = min(max(((x - x.mean()) * (y - y.mean())).sum() / ((x - x.mean()) ** 2).sum(), SHORTEST), LONGEST)
        first = y.mean() - period * x.mean()
    return period, first


def longest_series(seconds: np.ndarray, requests: np.ndarray, period: int, first: int) -> tuple[int, ...] | None:
    """The part of a timer with the most requests on time that is a timer by definition, or None.

    It has at least 20 moments, the first, the last and four fifths of all kept, and
    two thirds of all requests on time. Times are whole microseconds, so nothing is
    rounded. Returns its first moment, moments, kept moments and requests on time.
    """
    since = seconds * MICROS - first + period // 2
    on_time = np.abs(since % period - period // 2) * 20 <= period
    if requests[on_time].sum() * 3 < requests.sum() * 2:
        return None
    kept, begins = np.unique((since // period)[on_time], return_index=True)
    total = np.concatenate(([0], np.cumsum(np.add.reduceat(requests[on_time], begins))))
    place = np.arange(len(kept))
    # Four fifths of the moments from i to j are kept if and only if ends[j] >= starts[i].
    starts, ends = 5 * place - 4 * kept, 5 * (place + 1) - 4 * (kept + 1)
    last = np.searchsorted(-np.maximum.accumulate(ends[::-1])[::-1], -starts, side="right") - 1
    moments, served = kept[last] - kept + 1, total[last + 1] - total[:-1]
    served[(moments < MOMENTS) | (served * 3 < requests.sum() * 2)] = 0
    best = int(served.argmax())
    if not served[best]:
        return None
    return first + int(kept[best]) * period, int(moments[best]), int(last[best] - best + 1), int(served[best])


def find_timer(seconds: np.ndarray, requests: np.ndarray) -> tuple[int, ...] | None:
    """Period and first moment in microseconds, moments, kept ones and requests on time of a client's timer.

    ``seconds`` are sorted and start at 0.
    """
    for likely in likely_periods(seconds, requests):
        exact, first = fitted(seconds, requests, likely)
        # Not a multiple of 20 microseconds: no request then lies just on the edge of being on time.
        period = min(max(int(exact * MICROS) // 20 * 20 + 10, SHORTEST * MICROS + 10), LONGEST * MICROS - 10)
        for shift in (0, -0.01, 0.01, -0.02, 0.02):
            series = longest_series(seconds, requests, period, int((first + shift * exact) * MICROS))
            if series:
                return period, *series
    return None


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in FOUND.split(", ")]
    for batch in batches:
        rows = []
        for client, active in zip(batch.column(0), batch.column(1)):
            seconds, requests = (active.values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            order = np.argsort(seconds)
            start, seconds, requests = int(seconds[order[0]]), seconds[order], requests[order]
            timer = find_timer(seconds - start, requests)
            if timer:
                period, first, *counts = timer
                rows.append((client.as_py(), period, start * MICROS + first, *counts, int(requests.sum())))
        columns = list(zip(*rows)) or [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                                         names=names)


def timer_driven_clients(log: DataFrame) -> DataFrame:
    """One row per client whose requests follow a timer, with that timer.

    Requests are counted per client and second first, so a task holds at most one
    number per second of the log for a client, however busy it is. The strongest
    frequencies of these counts give the periods to try; each is fitted and then
    held against the definition exactly. Requests without a time or an address are
    left out.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    counts = (log.filter(F.col("Timestamp").isNotNull() & F.col("Client_IP").isNotNull())
              .groupBy("Client_IP", F.timestamp_diff("SECOND", epoch, "Timestamp").alias("second"))
              .agg(F.count(F.lit(1)).alias("requests")))
    clients = (counts.groupBy("Client_IP").agg(F.collect_list(F.struct("second", "requests")).alias("active"),
                                               (F.max("second") - F.min("second")).alias("span"))
               .filter((F.size("active") >= KEPT) & (F.col("span") >= SHORTEST * (MOMENTS - 1.1)))
               .select("Client_IP", "active"))
    ship_library_code()
    return clients.mapInArrow(_search, FOUND).select(
        "Client_IP", (F.col("period") / MICROS).alias("period_seconds"),
        F.timestamp_add("MICROSECOND", F.col("first"), epoch).alias("first_moment"),
        "moments", "kept_moments", "on_time_requests", "requests")

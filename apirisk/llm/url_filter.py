"""URL filtering with rules and a sorted array of 64-bit digests.

A short list of rules decides first. What no rule fits is looked up in a block
list of any size. The list is dealt by digest into segments; each segment is a
sorted array of xxhash64 digests in a memory-mapped scratch file. The distinct
pages of a segment are found in it by vectorised binary search, and a hit
counts only if the full string stored with the digest is the same.
"""

from __future__ import annotations

import tempfile

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apirisk.llm.common import read_table, ready
from apirisk.plans.staging import stage

#: Host with its subdomains and start of the path, and what to do.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Words of abuse; a page that holds one is put on the block list.
ABUSE = ("worthless", "pathetic", "disgusting", "idiot", "stupid", "moron", "scum")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SEGMENT_ROWS = 500_000


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Lower-case host and the path of a URL; both empty without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    return F.translate(host, UPPER, LOWER), path


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, begins = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + begins)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def stored_in(digests: np.ndarray, strings: np.ndarray, probes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Which probes are in the list; ``digests`` is sorted and ``strings`` lie in its order.

    Strings with equal digests are all looked at.
    """
    found = np.zeros(len(probes), bool)
    at = np.searchsorted(digests, probes)
    going = np.flatnonzero(at < len(digests))
    while len(going):
        going = going[digests[at[going]] == probes[going]]
        found[going] = strings[at[going]] == texts[going]
        going = going[~found[going]]
        at[going] += 1
        going = going[at[going] < len(digests)]
    return found


def look_up(probe: pd.DataFrame, listed: pd.DataFrame) -> pd.DataFrame:
    """The rows of ``probe`` (segment, digest, entry) whose entry is in the segment's list."""
    if not len(listed) or not len(probe):
        return probe[["entry"]].iloc[:0]
    order = np.argsort(listed["digest"].to_numpy(), kind="stable")
    with tempfile.TemporaryFile() as file:  # the scratch file goes when it is closed
        digests = np.memmap(file, np.int64, "w+", shape=(len(listed),))
        digests[:] = listed["digest"].to_numpy()[order]
        found = stored_in(digests, listed["entry"].to_numpy()[order],
                          probe["digest"].to_numpy(), probe["entry"].to_numpy())
        del digests
    return probe.loc[found, ["entry"]]


def listed_entries(entries: DataFrame, blocked: DataFrame) -> DataFrame:
    """The distinct ``entry`` values of ``entries`` that ``blocked`` holds."""
    ready(entries.sparkSession)
    entries, blocked = (stage(x.select("entry").filter("entry is not null").distinct(), "url_entries")
                        for x in (entries, blocked))
    tasks = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    segments = max(4 * tasks, (entries.count() + blocked.count()) // SEGMENT_ROWS)
    dealt = lambda x: (x.withColumn("digest", F.xxhash64("entry"))
                       .withColumn("segment", F.pmod("digest", F.lit(segments))).groupBy("segment"))
    return dealt(entries).cogroup(dealt(blocked)).applyInPandas(look_up, "entry string")


def judge_urls(pages: DataFrame, blocked: DataFrame, rules: dict[str, str] | None = None,
               key: str = "page_id", url: str = "url") -> DataFrame:
    """(key, host, path, rule, verdict) of every row of ``pages``.

    The longest rule that fits decides; else the page is blocked if ``blocked``
    has its host and path as an ``entry``, and allowed if not. A null url has an
    empty host and path and is allowed. Repeated rows stay.
    """
    rules = RULES if rules is None else rules
    host, path = host_and_path(F.col(url))
    split = pages.select(F.col(key), host.alias("host"), path.alias("path"))
    split = split.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    split = stage(split.withColumn("entry", F.when(F.col("rule").isNull(), F.concat("host", "path"))), "urls")
    hits = stage(listed_entries(split, blocked).withColumn("hit", F.lit(True)), "blocked_urls")
    ruled = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        ruled = F.when(F.col("rule") == rule, F.lit(verdict)).otherwise(ruled)
    # Pages with a rule have no entry; apart from the join, they do not gather on its null key.
    looked_up = split.filter("entry is not null").join(hits, "entry", "left")
    return looked_up.unionByName(split.filter("entry is null"), allowMissingColumns=True).select(
        key, "host", "path", "rule",
        F.coalesce(ruled, F.when(F.col("hit"), F.lit("block")), F.lit("allow")).alias("verdict"))


def abusive_entries(pages: DataFrame) -> DataFrame:
    """Block-list entries: host and path of the pages that hold words of abuse."""
    host, path = host_and_path(F.col("url"))
    abusive = pages.filter(F.col("html").rlike(r"(?i)\b(?:" + "|".join(ABUSE) + r")\b"))
    return abusive.select(F.concat(host, path).alias("entry")).filter("entry != ''")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a crawl should allow or block each page's URL, and the rule that says so."""
    pages = read_table(spark, folder, "pages")
    return judge_urls(pages, abusive_entries(pages))

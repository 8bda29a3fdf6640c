"""Secrets in texts, judged by who else holds them.

Three patterns give the spans that are always reported: assignments to names
such as ``password``, cloud access keys and long hexadecimal strings. Other
long strings that mix digits with both cases are only candidates. Every
candidate's hash is counted over the whole corpus by distinct repositories and
owners. One that is spread widely is a copied example: over many repositories of
several owners, or over very many of a few. Any other looks live and is reported
as well, also when a second owner holds a copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apirisk.llm.common import read_table
from apirisk.plans.staging import stage

#: Kind of span and its pattern, in the order in which kinds are listed.
PATTERNS = {
    "assign": r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
    "opaque": r"[A-Za-z0-9_-]{20,}",
}
KINDS = list(PATTERNS)
SHORTEST_VALUE = 6
#: An example is held by more than ``FEW_OWNERS`` owners in more than ``FEW_REPOS``
#: repositories, or in more than ``MANY_REPOS`` whoever owns them.
FEW_OWNERS, FEW_REPOS, MANY_REPOS = 3, 10, 100
SPAN = "array<struct<start:long,kind:int,end:long,hash:long>>"


def _value(found: Column, kind: str) -> Column:
    return F.regexp_extract(found, PATTERNS[kind], 1) if kind == "assign" else found


def spans(text: Column, kind: str) -> Column:
    """Array of (start, kind, end, hash of the value) of a kind's matches in code points.

    The text between the matches and the matches themselves give the positions.
    """
    pattern = F.lit(PATTERNS[kind])
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    pieces = F.arrays_zip(F.split(text, PATTERNS[kind], -1).alias("gap"), found.alias("found"))
    empty = F.array().cast(SPAN)

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["found"]), F.lit(0))
        span = F.struct(start.cast("long").alias("start"), F.lit(KINDS.index(kind)).alias("kind"),
                        end.cast("long").alias("end"), F.xxhash64(_value(piece["found"], kind)).alias("hash"))
        kept = piece["found"].isNotNull()
        if kind == "assign":
            kept = kept & (F.length(_value(piece["found"], kind)) >= SHORTEST_VALUE)
        elif kind == "opaque":
            for part in ("[0-9]", "[a-z]", "[A-Z]"):
                kept = kept & piece["found"].rlike(part)
        return F.struct(end.cast("long").alias("at"),
                        F.when(kept, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), empty.alias("spans"))
    return F.when(F.size(found) > 0, F.aggregate(pieces, start, step, lambda s: s["spans"])).otherwise(empty)


def listed(spans_: Column) -> Column:
    """``kind:start:end`` of each span by start and then kind, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans_), lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")


def ownership(found: DataFrame) -> DataFrame:
    """(hash, n_owners, n_repos) of every candidate in ``found`` (hash, owner, repo)."""
    held = found.distinct().groupBy("hash", "owner").agg(F.count(F.lit(1)).alias("repos"))
    return held.groupBy("hash").agg(F.count(F.lit(1)).alias("n_owners"), F.sum("repos").alias("n_repos"))


def widely_copied(n_owners: Column, n_repos: Column) -> Column:
    """Whether a candidate held by so many owners and repositories is an example."""
    return n_repos > F.when(n_owners > FEW_OWNERS, FEW_REPOS).otherwise(MANY_REPOS)


def find_secrets(docs: DataFrame, key: str = "doc_id", owner: str = "source", repo: str = "doc_id") -> DataFrame:
    """(key, base, live, n_copied) of every row: its spans and what ownership says of them.

    ``base`` are the spans of the three fixed patterns. ``live`` are further
    candidates outside those that are not widely copied. ``n_copied`` counts the
    row's candidates, base ones included, that are. Null text has no span; repeated rows stay; a null owner is an
    owner of its own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key"),
                        F.col(owner).alias("owner"), F.col(repo).alias("repo"),
                        F.concat(*[spans(text, k) for k in KINDS[:3]]).alias("base"),
                        spans(text, KINDS[3]).alias("more"))
    apart = F.filter("more", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    found = stage(found.withColumn("more", apart), "secret_spans")
    each = found.select("row", "owner", "repo", F.explode(F.concat("base", "more")).alias("span"))
    freq = stage(ownership(each.select(F.col("span.hash").alias("hash"), "owner", "repo")), "secret_owners")
    copied = widely_copied(F.col("n_owners"), F.col("n_repos"))
    judged = (each.select("row", "span", F.col("span.hash").alias("hash")).join(freq, "hash").groupBy("row")
              .agg(F.collect_list(F.when(~copied & (F.col("span.kind") == 3), F.col("span"))).alias("live"),
                   F.count_if(copied).alias("n_copied")))
    return (found.join(stage(judged, "judged_secrets"), "row", "left")
            .select(F.col("key").alias(key), "base", F.coalesce("live", F.array().cast(SPAN)).alias("live"),
                    F.coalesce("n_copied", F.lit(0)).alias("n_copied")))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the fixed spans, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        listed(F.concat("base", "live")).alias("spans"), F.size("live").cast("long").alias("n_live"), "n_copied")

"""Groups of near-duplicate documents by BagMinHash.

A document is a multiset of five-word shingles. Every shingle starts one
Poisson process for each interval of its weight, (0, 1], (1, 2], (2, 4] and so
on; each point of a process has a time, a register and a position in the
interval, and counts if the position is below the weight. A register keeps its
earliest point. Two documents agree on a register with a probability equal to
their weighted Jaccard similarity. Documents that agree on all registers of a
band meet in a bucket. Pairs that met and whose sizes and registers allow
enough similarity are verified on the full multisets.

Most links come from comparing every member of a bucket with one leader, the
most widely colliding member. Buckets whose members are then still in several
groups are compared in blocks inside tasks, which return only the links that
join groups. No pair that could join two groups is left out, and the number of
rows stays in proportion to the members of the buckets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from apirisk.llm.common import read_table, ready, starts_of, text_slices, tidy, with_fields
from apirisk.llm.words import WordIds, mixed, shingles
from apirisk.operators.components import least_member
from apirisk.plans.staging import stage

BANDS, ROWS = 20, 5
SIMILAR = 0.8
BLOCK_ROWS = 512
REGISTER_BITS = 5
PART = np.uint64(0x9E3779B97F4A7C15)


def weighted(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles and how often each occurs."""
    return np.unique(hashes, return_counts=True)


def earliest_points(doc: np.ndarray, element: np.ndarray, weight: np.ndarray,
                    horizon: np.ndarray, registers: int) -> np.ndarray:
    """Earliest time in each register of each document, up to the document's horizon.

    ``doc``, ``element`` and ``weight`` describe one distinct shingle each. Times
    after the horizon are left out (infinity).
    """
    times = np.full(len(horizon) * registers, np.inf)
    low, width = np.zeros(len(doc), np.int64), np.ones(len(doc), np.int64)
    while len(doc):
        seed = mixed(element + PART * (low + 1).astype(np.uint64))
        owner, rate, floor, most = doc, width.astype(np.float64), low, weight
        now, turn = np.zeros(len(owner)), 0
        while len(owner):
            draw = mixed(seed + PART * np.array([2 * turn + 1], np.uint64))
            now = now - np.log(((draw >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53) / rate
            stay = now <= horizon[owner]
            owner, rate, floor, most, seed, now = (
                x[stay] for x in (owner, rate, floor, most, seed, now))
            place = mixed(seed + PART * np.array([2 * turn + 2], np.uint64))
            register = (place & np.uint64(0xFFFFFFFF)).astype(np.int64) % registers
            unit = floor + ((place >> np.uint64(32)).astype(np.float64) * 2.0**-32 * rate).astype(np.int64)
            counts = unit < most
            np.minimum.at(times, (owner * registers + register)[counts], now[counts])
            turn += 1
        low = np.where(low == 0, 1, low * 2)
        more = weight > low
        doc, element, weight, low = doc[more], element[more], weight[more], low[more]
        width = low
    return times.reshape(len(horizon), registers)


def signatures(bags: list[tuple[np.ndarray, np.ndarray]], registers: int) -> np.ndarray:
    """One row of registers for each non-empty bag of (shingles, counts)."""
    out = np.empty((len(bags), registers))
    left, reach = np.arange(len(bags)), np.log(registers) + 3.0
    totals = np.array([w.sum() for _, w in bags], np.float64)
    while len(left):
        parts = [bags[i] for i in left]
        doc = np.repeat(np.arange(len(parts)), [len(e) for e, _ in parts])
        found = earliest_points(doc, np.concatenate([e for e, _ in parts]),
                                np.concatenate([w for _, w in parts]),
                                reach * registers / totals[left], registers)
        full = np.isfinite(found).all(axis=1)
        out[left[full]] = found[full]
        left, reach = left[~full], reach * 2
    return out


def band_keys(signature: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A 64-bit key of each band of each row of registers."""
    bits = np.ascontiguousarray(signature).view(np.uint64).reshape(len(signature), bands, rows)
    key = np.tile(np.arange(1, bands + 1, dtype=np.uint64) * PART, (len(signature), 1))
    for r in range(rows):
        key = mixed(key ^ bits[:, :, r])
    return key


def register_marks(signature: np.ndarray) -> np.ndarray:
    """A few bits of every register, packed into 64-bit integers."""
    low = mixed(np.ascontiguousarray(signature).view(np.uint64)).astype(np.uint8)
    bits = np.unpackbits(low[:, :, None], axis=2)[:, :, :REGISTER_BITS].reshape(len(signature), -1)
    room = -bits.shape[1] % 64
    return np.packbits(np.pad(bits, ((0, 0), (0, room))), axis=1).view(np.int64)


def most_bits_apart(similar: float, registers: int) -> float:
    """In how many bits the marks of two documents of this similarity may differ.

    This is what to expect plus five standard deviations, so a similar pair is
    taken for a different one less than once in a million.
    """
    off, half = 1 - similar, REGISTER_BITS / 2
    return registers * off * half + 5 * (registers * (off * half / 2 + off * similar * half**2)) ** 0.5


def may_be_similar(a: Column, b: Column, similar: float, registers: int) -> Column:
    """Whether the sizes and marks of two documents, (total, bits), allow the similarity."""
    words = -(-registers * REGISTER_BITS // 64)
    differ = sum((F.bit_count(F.get(a["bits"], F.lit(i)).bitwiseXOR(F.get(b["bits"], F.lit(i))))
                  for i in range(words)), F.lit(0))
    sized = F.least(a["total"], b["total"]) >= F.greatest(a["total"], b["total"]) * (similar - 1e-9)
    return sized & (differ <= most_bits_apart(similar, registers))


def bag_similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two bags; 0 if one is empty."""
    (ea, wa), (eb, wb) = a, b
    if not len(ea) or not len(eb):
        return 0.0
    at = np.minimum(np.searchsorted(eb, ea), len(eb) - 1)
    shared = np.minimum(wa, wb[at])[eb[at] == ea].sum()
    return float(shared / (wa.sum() + wb.sum() - shared))


def sketch(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """(id, same, total, bits, bands) of every text that has words.

    ``same`` tells exact copies; ``total`` and ``bits`` are the multiset's size and
    register marks, ``bands`` its band keys.
    """

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds()
        for batch in batches:
            texts = batch.column(2).to_pylist()
            for part in text_slices(texts, 1_000_000):
                bags = [weighted(shingles(words.of(t))) for t in texts[part]]
                filled = [i for i, (e, _) in enumerate(bags) if len(e)]
                if not filled:
                    continue
                signed = signatures([bags[i] for i in filled], bands * rows)
                keys, marks = band_keys(signed, bands, rows), register_marks(signed)
                totals = pa.array([int(bags[i][1].sum()) for i in filled], pa.int64())
                rows_in = pa.array([part.start + i for i in filled])
                lists = [pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, x.shape[1]), pa.int32()),
                                                  pa.array(x.view(np.int64).ravel())) for x in (marks, keys)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows_in), batch.column(1).take(rows_in), totals, *lists],
                    names=["id", "same", "total", "bits", "bands"])

    schema = with_fields(docs.select("id", "same"), "total long, bits array<long>, bands array<long>")
    return docs.select("id", "same", "text").mapInArrow(run, schema)


def compare(pairs: DataFrame, texts: DataFrame, similar: float) -> DataFrame:
    """The (a, b) pairs whose texts are at least ``similar``."""
    # Written first, so that Spark knows its size and sends it to the texts while it is small.
    wanted = stage(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct(), "wanted")
    held = stage(texts.join(wanted, "id").select("id", "text"), "wanted_texts")
    both = (pairs.join(held.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(held.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b"))

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds()
        for batch in batches:
            known: dict = {}

            def bag(key, text):
                if key not in known:
                    if len(known) > 500:
                        known.clear()
                    known[key] = weighted(shingles(words.of(text)))
                return known[key]

            a, b, text_a, text_b = batch.columns
            linked = [bag_similarity(bag(x.as_py(), s.as_py()), bag(y.as_py(), t.as_py())) >= similar
                      for x, y, s, t in zip(a, b, text_a, text_b)]
            yield pa.RecordBatch.from_arrays([a, b], names=["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return both.mapInArrow(run, pairs.select("a", "b").schema)


def joining_links(rows: pd.DataFrame, similar: float, registers: int, words: WordIds) -> list[tuple]:
    """Links between the groups (grp) of one block pair's members, as few as join them.

    Pairs that also met in an earlier band are compared there. ``rows`` has the
    columns id, text, grp, part, band, total, bits and bands.
    """
    rows = rows.sort_values("id", ignore_index=True)
    total, part = rows["total"].to_numpy(), rows["part"].to_numpy()
    bits = np.stack(rows["bits"].to_numpy()).view(np.uint64)
    earlier = np.stack(rows["bands"].to_numpy())[:, :int(rows["band"].iloc[0])]
    group = np.unique(rows["grp"].to_numpy(), return_inverse=True)[1]
    apart, most = part.min() != part.max(), most_bits_apart(similar, registers)
    near, used = [], np.zeros(len(rows), bool)
    for x in range(len(rows) - 1):
        rest = slice(x + 1, None)
        able = (group[rest] != group[x]) & (np.minimum(total[rest], total[x]) >=
                                            np.maximum(total[rest], total[x]) * (similar - 1e-9))
        if apart:
            able &= part[rest] != part[x]
        other = np.flatnonzero(able) + x + 1
        other = other[(np.bitwise_count(bits[other] ^ bits[x]).sum(axis=1) <= most)
                      & ~(earlier[other] == earlier[x]).any(axis=1)]
        if len(other):
            near.append((x, other))
            used[x] = used[other] = True
    if not near:
        return []
    # Only the texts of pairs that may be similar are read.
    bags = [weighted(shingles(words.of(t))) for t in rows["text"][used]]
    place = np.cumsum(used) - 1
    sizes = np.array([len(e) for e, _ in bags])
    _, elements = np.unique(np.concatenate([e for e, _ in bags]), return_inverse=True)
    held = np.zeros(elements.max() + 1, np.int64)
    elements = np.split(elements, np.cumsum(sizes)[:-1])
    links = []
    for x, other in near:
        other = other[group[other] != group[x]]
        if not len(other):
            continue
        mine, theirs = place[x], place[other]
        held[elements[mine]] = bags[mine][1]
        counts = np.minimum(np.concatenate([bags[o][1] for o in theirs]),
                            held[np.concatenate([elements[o] for o in theirs])])
        shared = np.add.reduceat(counts, starts_of(sizes[theirs]))
        held[elements[mine]] = 0
        for o in other[shared / (total[x] + total[other] - shared) >= similar]:
            if group[o] != group[x]:
                links.append((rows["grp"][x], rows["grp"][o]))
                group[group == group[o]] = group[x]
    return links


def compare_blocks(members: DataFrame, texts: DataFrame, similar: float, registers: int) -> DataFrame:
    """(a, b) links between groups that met in the buckets of ``members``.

    A bucket is dealt into blocks; a task gets each pair of blocks, so a large
    bucket is spread over many tasks of bounded size.
    """
    blocks = stage(members.groupBy("bucket").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks")),
                   "blocks")
    wanted = stage(members.select("id").distinct(), "wanted")
    held = texts.join(wanted, "id").dropDuplicates(["id"]).select("id", "text")
    dealt = (members.join(blocks, "bucket").withColumn("part", F.pmod(F.xxhash64("id"), F.col("blocks")))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("x", F.least("part", "other")).withColumn("y", F.greatest("part", "other"))
             .join(held, "id")
             .select("bucket", "x", "y", "id", "text", "grp", "part", "band", "mark.total", "mark.bits", "bands"))

    words = WordIds()  # each task gets a copy, which it keeps for all its blocks

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(joining_links(rows, similar, registers, words), columns=["a", "b"])

    found = members.select(F.col("id").alias("a"), F.col("id").alias("b"))
    return dealt.groupBy("bucket", "x", "y").applyInPandas(run, found.schema)


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text",
                          similar: float = SIMILAR, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(key, group_id): each document's group of near copies, named by its least key.

    Documents of equal text, and those of at least ``similar`` weighted Jaccard
    similarity, share a group, also through others. Null texts and texts without
    words are groups of their own. Rows that repeat a key get the same group.
    """
    ready(docs.sparkSession)
    registers = bands * rows
    given = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).filter("id is not null")
    sketched = stage(sketch(given.withColumn("same", F.md5("text")), bands, rows), "sketches")
    copies = stage(sketched.groupBy("same").agg(F.min("id").alias("first")), "exact_copies")
    own = sketched.select("id", "same").join(copies, "same").select("id", "first")
    single = stage(sketched.join(copies.select(F.col("first").alias("id")), "id").dropDuplicates(["id"])
                   .select("id", F.struct("total", "bits").alias("mark"), "bands"), "single_copies")
    entries = single.select("id", F.posexplode("bands").alias("band", "bucket"))
    shared = stage(entries.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"), "buckets")
    met = stage(entries.join(shared, "bucket"), "collisions")
    reach = met.groupBy("id").agg(F.sum("n").alias("reach"))
    met = stage(met.drop("n").join(reach.join(single, "id"), "id"), "members")
    lead = stage(met.groupBy("bucket").agg(F.max(F.struct("reach", "id", "mark")).alias("lead")), "leaders")
    pairs = (met.join(lead, "bucket").filter(F.col("id") != F.col("lead.id"))
             .filter(may_be_similar(F.col("mark"), F.col("lead.mark"), similar, registers))
             .select(F.least("id", "lead.id").alias("a"), F.greatest("id", "lead.id").alias("b")).distinct())
    links = stage(compare(stage(pairs, "pairs"), given, similar), "near_links")
    groups = stage(least_member(links), "near_groups")
    grouped = groups.withColumnRenamed("component_id", "grp")
    named = met.select("bucket", "id").join(grouped, "id", "left").withColumn("grp", F.coalesce("grp", "id"))
    several = stage(named.groupBy("bucket").agg(F.min("grp").alias("x"), F.max("grp").alias("y"))
                    .filter("x != y").select("bucket"), "mixed_buckets")
    mixed_members = stage(met.join(several, "bucket").join(grouped, "id", "left")
                          .select("bucket", "band", "id", F.coalesce("grp", "id").alias("grp"), "mark", "bands"),
                          "mixed_members")
    joining = stage(compare_blocks(mixed_members, given, similar, registers), "joining_links")
    wider = least_member(joining).select(F.col("id").alias("grp"), F.col("component_id").alias("wider"))
    own = stage(own.join(grouped.withColumnRenamed("id", "first"), "first", "left")
                .withColumn("grp", F.coalesce("grp", "first")).join(wider, "grp", "left")
                .select("id", F.coalesce("wider", "grp").alias("first")).distinct(), "groups")
    return (docs.select(key).join(own.select(F.col("id").alias(key), "first"), key, "left")
            .select(key, F.coalesce("first", key).alias("group_id")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its near-duplicate group and whether it is the one to keep."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("group_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate group: that of the least ``doc_id``, nulls last.

    Rows are told apart by a number of their own, so ids may be null or repeated.
    """
    # Written, so that every pass over the rows sees the same numbers.
    rows = stage(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered_rows")
    members = stage(near_duplicate_groups(rows, "_row").join(rows.select("_row", "doc_id"), "_row"), "group_members")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).getField("_row")
    several = stage(members.groupBy("group_id").agg(first.alias("first"), F.count(F.lit(1)).alias("n"))
                    .filter("n > 1").select("group_id", "first"), "copied_groups")
    gone = stage(members.join(several, "group_id").filter("_row != first").select("_row"), "dropped_copies")
    return rows.join(gone, "_row", "left_anti").drop("_row")

"""Near-duplicate embeddings by layered proximity graphs, one per shard.

The vectors of a label are dealt into shards. Each shard gets a hierarchical
navigable small-world graph: every vector lies in the lowest layer, ever fewer
in the layers above, and in each layer it is linked to near vectors in
different directions. A search enters at the top and keeps a beam of the best
vectors found. Each graph is tried on slightly changed copies of its own vectors,
and its beams are widened until the copies lead back to their originals, so links
are found as well where they are rare. Every vector is then searched in every
shard of its label. A sample of searches is compared with brute force, and beams
are widened again if too little is found. Cosines are then computed in double
precision, and linked vectors are joined into components.

A beam of nothing but close vectors has met a dense group, such as the copies of
one picture. The links of such groups are counted by products of whole
blocks of vectors, without listing the pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apirisk.llm.common import read_table, ready
from apirisk.operators.components import least_member
from apirisk.plans.staging import stage

SIMILAR = 0.98
SHARD_ROWS = 20_000
LINKS = 12
BEAM = 32
RECALL = 0.99
BATCH = 256
SLACK = 1e-5  # beams work in single precision


def spread_links(vectors: np.ndarray, ids: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Choose up to ``most`` of each row's candidates, near ones in different directions first.

    ``ids`` (-1: none) and their cosines ``near`` are sorted by falling cosine. A
    candidate closer to a chosen one than to the row's vector waits for spare room.
    """
    rows, width = ids.shape
    them = vectors[ids]
    between = np.einsum("rad,rbd->rab", them, them)
    chosen = np.zeros((rows, width), bool)
    closest = np.full((rows, width), -np.inf)
    for c in range(width):
        take = (ids[:, c] >= 0) & (closest[:, c] < near[:, c]) & (chosen.sum(axis=1) < most)
        chosen[:, c] = take
        closest = np.where(take[:, None], np.maximum(closest, between[:, c]), closest)
    order = np.argsort(np.where(ids < 0, 2, np.where(chosen, 0, 1)), axis=1, kind="stable")[:, :most]
    return np.take_along_axis(ids, order, axis=1)


def beam_search(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, starts: np.ndarray,
                width: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids (-1: none) and cosines of the best ``width`` vectors found for each query.

    All queries advance together; each step opens the best unopened members of
    every beam and puts their neighbours to it. ``starts`` may repeat an id.
    """
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(vectors) + 1), bool)  # the last column stands for "none"
    starts = np.sort(starts, axis=1)
    starts[:, 1:][starts[:, 1:] == starts[:, :-1]] = -1
    seen[rows, starts] = True
    near = np.where(starts >= 0, np.einsum("qd,qsd->qs", queries, vectors[starts]), -np.inf)
    ids, opened, step = starts, starts < 0, max(2, width // 8)
    while True:
        order = np.argsort(-near, axis=1, kind="stable")[:, :width]
        ids, near, opened = (np.take_along_axis(x, order, axis=1) for x in (ids, near, opened))
        going = np.flatnonzero(~opened.all(axis=1))
        if not len(going):
            return ids, near
        best = np.argsort(opened[going], axis=1, kind="stable")[:, :step]
        nodes = np.where(np.take_along_axis(opened[going], best, axis=1), -1,
                         np.take_along_axis(ids[going], best, axis=1))
        opened[going[:, None], best] = True
        around = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(going), -1)
        around = np.sort(around, axis=1)
        around[:, 1:][around[:, 1:] == around[:, :-1]] = -1
        around[seen[going[:, None], around]] = -1
        seen[going[:, None], around] = True
        seen[:, -1] = False
        gained = np.full((len(queries), around.shape[1]), -np.inf, near.dtype)
        there = np.full((len(queries), around.shape[1]), -1, ids.dtype)
        row, column = np.nonzero(around >= 0)
        node = around[row, column]
        gained[going[row], column] = np.einsum("nd,nd->n", queries[going[row]], vectors[node])
        there[going[row], column] = node
        ids, near = np.concatenate((ids, there), axis=1), np.concatenate((near, gained), axis=1)
        opened = np.concatenate((opened, there < 0), axis=1)


@dataclass
class LayeredGraph:
    """Unit vectors, those of higher layers first, and the links of each layer (-1: none)."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    def enter(self, queries: np.ndarray, down_to: int) -> np.ndarray:
        """Start points for the layer ``down_to``: the best found in the layers above it."""
        top = len(self.layers[-1])
        starts = np.argsort(-(queries @ self.vectors[:top].T), axis=1)[:, :4]
        for links in self.layers[-2:down_to:-1]:
            starts = beam_search(self.vectors[:len(links)], links, queries, starts, 8)[0][:, :4]
        return starts

    def search(self, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        return beam_search(self.vectors, self.layers[0], queries, self.enter(queries, 0), width)


def layer_sizes(n: int, fan: int = LINKS) -> list[int]:
    """Vectors in each layer, the lowest first; the top one is small enough to look through."""
    sizes = [n]
    while sizes[-1] > 64:
        sizes.append(max(1, sizes[-1] // fan))
    return sizes


def build_graph(vectors: np.ndarray, links: int = LINKS, beam: int = BEAM) -> LayeredGraph:
    """Insert the vectors, in the given order, layer by layer from the top."""
    graph = LayeredGraph(vectors, [])
    sizes = layer_sizes(len(vectors))
    for level in range(len(sizes) - 1, -1, -1):
        n, most = sizes[level], links * (1 + (level == 0))
        table = np.full((n, most), -1, np.int32)
        layer = vectors[:n]
        done = 0
        while done < n:
            new = np.arange(done, min(n, done + max(64, min(BATCH, done))))
            batch = layer[new]
            inside = batch @ batch.T
            np.fill_diagonal(inside, -np.inf)
            mates = np.argsort(-inside, axis=1)[:, :min(beam, len(new) - 1)]
            ids, near = new[mates], np.take_along_axis(inside, mates, axis=1)
            if done:
                begin = (graph.enter(batch, -1) if graph.layers else
                         np.argsort(-(batch @ layer[:min(done, 64)].T), axis=1)[:, :4])
                old, close = beam_search(layer[:done], table[:done], batch, np.minimum(begin, done - 1), beam)
                ids, near = np.concatenate((ids, old), axis=1), np.concatenate((near, close), axis=1)
            order = np.argsort(-near, axis=1, kind="stable")[:, :beam]
            ids, near = np.take_along_axis(ids, order, axis=1), np.take_along_axis(near, order, axis=1)
            picked = spread_links(layer, ids, near, most)
            table[new, :picked.shape[1]] = picked
            link_back(layer, table, new, picked)
            done = int(new[-1]) + 1
        graph.layers.insert(0, table)
    return graph


def link_back(layer: np.ndarray, table: np.ndarray, new: np.ndarray, picked: np.ndarray) -> None:
    """Let the neighbours of new vectors link to them, keeping each one's best links."""
    most = table.shape[1]
    row, column = np.nonzero(picked >= 0)
    target, source = picked[row, column], new[row]
    order = np.lexsort((-np.einsum("nd,nd->n", layer[target], layer[source]), target))
    target, source = target[order], source[order]
    touched, first, counts = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, counts)
    close = place < most  # more would not fit
    offered = np.full((len(touched), most), -1, np.int64)
    offered[np.repeat(np.arange(len(touched)), counts)[close], place[close]] = source[close]
    for part in range(0, len(touched), BATCH):
        nodes = touched[part:part + BATCH]
        ids = np.sort(np.concatenate((table[nodes], offered[part:part + BATCH]), axis=1), axis=1)
        ids[:, 1:][ids[:, 1:] == ids[:, :-1]] = -1
        near = np.where(ids >= 0, np.einsum("nd,nkd->nk", layer[nodes], layer[ids]), -np.inf)
        order = np.argsort(-near, axis=1, kind="stable")
        table[nodes] = spread_links(layer, np.take_along_axis(ids, order, axis=1),
                                    np.take_along_axis(near, order, axis=1), most)


def twice_as_far(similar: float) -> float:
    """A little less than the cosine of twice the angle that has the cosine ``similar``."""
    return 2 * similar**2 - 1 - SLACK


def beam_pairs(graph: LayeredGraph, queries: np.ndarray, similar: float,
               width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector) index pairs of a cosine of about ``similar`` or more that beams of ``width`` find.

    A beam that lies wholly within twice the angle of ``similar`` has met a dense
    group, of which it may have seen only a part. Its query is returned apart, without
    pairs. So are all queries if a beam would take in the whole graph.
    """
    if width >= len(graph.vectors):
        none = np.zeros(0, np.int64)
        return none, none, np.arange(len(queries))
    a, b, dense, many = [], [], [], max(8, BATCH * BEAM // width)
    for first in range(0, len(queries), many):
        ids, near = graph.search(queries[first:first + many], width)
        linked = (near >= similar - SLACK) & (ids >= 0)
        full = ((near >= twice_as_far(similar)) & (ids >= 0)).all(axis=1)
        row, column = np.nonzero(linked & ~full[:, None])
        a.append(first + row)
        b.append(ids[row, column])
        dense.append(first + np.flatnonzero(full))
    return tuple(np.concatenate(x).astype(np.int64) for x in (a, b, dense))


def evenly_spaced(n: int) -> np.ndarray:
    return np.unique(np.linspace(0, n - 1, min(256, n)).astype(int))


def tried_beam(graph: LayeredGraph, similar: float, recall: float = RECALL) -> int:
    """Width from which beams lead slightly changed copies of the graph's vectors back to these.

    The cosines of the copies with their originals are spread between ``similar``
    and 1, so every copy has a link to find.
    """
    origin = evenly_spaced(len(graph.vectors))
    own = graph.vectors[origin].astype(np.float64)
    aside = np.random.default_rng(len(graph.vectors)).normal(size=own.shape)
    aside -= np.einsum("nd,nd->n", aside, own)[:, None] * own
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    near = (similar + (1 - similar) * (np.arange(len(origin)) + 0.5) / len(origin))[:, None]
    copies = (near * own + np.sqrt(1 - near**2) * aside).astype(np.float32)
    width = BEAM
    while width < len(graph.vectors):
        a, b, dense = beam_pairs(graph, copies, similar, width)
        if (b == origin[a]).sum() + len(dense) >= recall * len(origin):
            break
        width *= 2
    return width


def near_pairs(graph: LayeredGraph, queries: np.ndarray, similar: float, width: int = BEAM,
               recall: float = RECALL) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, vector) index pairs of a cosine of ``similar`` or more, and the queries in dense groups.

    ``width`` is the beam to start from, see :func:`tried_beam`. Up to 256 evenly
    spaced queries are also answered by brute force; below ``recall`` all but the
    dense groups are searched again with beams twice as wide.
    """
    sample = evenly_spaced(len(queries))
    truth = queries[sample] @ graph.vectors.T >= similar + SLACK
    left, dense = np.arange(len(queries)), np.zeros(0, np.int64)
    while True:
        a, b, more = beam_pairs(graph, queries[left], similar, width)
        a, dense = left[a], np.concatenate((dense, left[more]))
        left = np.delete(left, more)
        found = np.isin(sample, dense)[:, None] & truth
        at = np.minimum(np.searchsorted(sample, a), len(sample) - 1)
        hit = sample[at] == a
        found[at[hit], b[hit]] = True
        if (found & truth).sum() >= recall * truth.sum():
            return a, b, dense
        width *= 2


class Links:
    """Links among vectors, kept as a sum for each and as few pairs as hold the components together."""

    def __init__(self, weights: np.ndarray):
        self.weights, self.counts = weights.astype(np.float64), np.zeros(len(weights), np.int64)
        self.ends: list[tuple[np.ndarray, np.ndarray]] = []

    def add_pairs(self, a: np.ndarray, b: np.ndarray) -> None:
        for x, y in ((a, b), (b, a)):
            self.counts += np.bincount(x, self.weights[y], len(self.counts)).astype(np.int64)
        self.ends.append((a, b))

    def add_dense(self, vectors: np.ndarray, dense: np.ndarray, others: np.ndarray, listed: np.ndarray,
                  similar: float) -> None:
        """Count all links of the ``dense`` vectors to ``others``, and theirs back unless ``listed``.

        The first vector left leads those it links to. Whatever these link to lies
        within twice the angle of the leader, so products of blocks of such vectors
        find every link; the pairs are summed at once and never listed.
        """
        wide = twice_as_far(similar)
        while len(dense):
            lead = vectors[dense] @ vectors[dense[0]] >= similar
            lead[0] = True
            group, dense = dense[lead], dense[~lead]
            around = others[vectors[others] @ vectors[group[0]] >= wide]
            back = ~listed[around]
            for first in range(0, len(group) if len(around) else 0, BATCH):
                rows = group[first:first + BATCH]
                linked = (vectors[rows] @ vectors[around].T >= similar) & (rows[:, None] != around)
                table = linked.astype(np.float64)  # whole numbers stay exact, and products are fast
                self.counts[rows] += (table @ self.weights[around]).astype(np.int64)
                self.counts[around[back]] += (self.weights[rows] @ table[:, back]).astype(np.int64)
                some = linked.any(axis=0)
                self.ends.append((rows[linked[:, some].argmax(axis=0)], around[some]))
                one = linked.any(axis=1)
                self.ends.append((rows[one], around[linked[one].argmax(axis=1)]))


def joined(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Least node of each node's component."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], least)
        np.minimum.at(new, label[b], least)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def unit_rows(blob: bytes, dims: int) -> np.ndarray:
    """Stored single-precision vectors, scaled to length 1 in double precision."""
    vectors = np.frombuffer(blob, np.float32).reshape(-1, dims).astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def index_shard(rows: pd.DataFrame, similar: float) -> pd.DataFrame:
    """One row with a shard's ids, weights, vectors, graph and the beam that it needs."""
    rows = rows.sort_values("order")
    vectors = np.stack(rows["embedding"].to_numpy()).astype(np.float32).tobytes()
    first = rows.iloc[0]
    graph = build_graph(unit_rows(vectors, int(first["dims"])).astype(np.float32))
    return pd.DataFrame([{
        "label": first["label"], "dims": first["dims"], "shard": first["shard"],
        "ids": rows["id"].to_numpy(np.int64).tobytes(), "weights": rows["n"].to_numpy(np.int64).tobytes(),
        "vectors": vectors, "links": [x.tobytes() for x in graph.layers],
        "sizes": [len(x) for x in graph.layers], "beam": tried_beam(graph, similar)}])


INDEX = ("label int, dims int, shard int, ids binary, weights binary, vectors binary, "
         "links array<binary>, sizes array<int>, beam int")


def search_shard(shard: pd.Series, vectors: np.ndarray, queries: np.ndarray,
                 similar: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What :func:`near_pairs` finds in the graph of a shard with these unit vectors."""
    graph = LayeredGraph(vectors.astype(np.float32), [np.frombuffer(z, np.int32).reshape(n, -1)
                                                      for z, n in zip(shard["links"], shard["sizes"])])
    return near_pairs(graph, queries.astype(np.float32), similar, int(shard["beam"]))


def link_shards(pair: pd.DataFrame, similar: float) -> pd.DataFrame:
    """Search two shards' vectors in each other's graph, or one's in its own; see :func:`near_embeddings`.

    Returns for each linked vector how many vectors of the other shard it links
    to, copies counted, and an id that stands for its component among the found links.
    """
    pair = pair.sort_values("shard")
    x, y = pair.iloc[0], pair.iloc[-1]
    dims, own = int(x["dims"]), len(pair) == 1
    mine = unit_rows(x["vectors"], dims)
    theirs = mine if own else unit_rows(y["vectors"], dims)
    a, b, dense = search_shard(y, theirs, mine, similar)
    joint = lambda name: np.concatenate([np.frombuffer(s[name], np.int64) for s in ((x,) if own else (x, y))])
    ids, links, vectors = joint("ids"), Links(joint("weights")), mine
    listed = np.zeros(len(ids), bool)  # those in dense groups, whose links are all counted apart
    listed[dense] = True
    if not own:
        back, there, more = search_shard(x, mine, theirs, similar)
        # Either of two vectors may have found the other.
        a, b = np.concatenate((a, there)), np.concatenate((b, back)) + len(mine)
        listed[more + len(mine)] = True
        vectors = np.concatenate((mine, theirs))
    sparse = ~listed[a] & ~listed[b] & (a != b)
    a, b = np.minimum(a, b)[sparse], np.maximum(a, b)[sparse]
    pairs = np.unique(a * len(ids) + b)
    a, b = pairs // len(ids), pairs % len(ids)
    true = np.concatenate([np.einsum("nd,nd->n", vectors[a[i:i + 50_000]], vectors[b[i:i + 50_000]]) >= similar
                           for i in range(0, len(a), 50_000)] or [np.zeros(0, bool)])
    links.add_pairs(a[true], b[true])
    whole, half = np.arange(len(ids)), len(mine)
    for queries, others in ((whole, whole),) if own else ((whole[:half], whole[half:]), (whole[half:], whole[:half])):
        links.add_dense(vectors, queries[listed[queries]], others, listed, similar)
    some = np.flatnonzero(links.counts)
    root = joined(len(ids), *map(np.concatenate, zip(*links.ends)))
    return pd.DataFrame({"id": ids[some], "n": links.counts[some], "root": ids[root[some]]})


def near_embeddings(vectors: DataFrame, similar: float = SIMILAR, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id) of every row of ``vectors`` (vec_id, embedding, label).

    Vectors of one label link from a cosine of ``similar`` on. Equal vectors are
    searched once and counted as often as they occur. A null label, a null or
    empty vector, one of zeros, and one with a null or non-finite component link
    with nothing, as do vectors of different lengths.
    """
    ready(vectors.sparkSession)
    given = vectors.select("vec_id", "embedding", "label")
    sound = (F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
             & F.exists("embedding", lambda x: x != 0))
    plain = F.transform("embedding", lambda x: x.cast("float") + F.lit(0.0).cast("float"))
    usable = stage(given.filter(F.col("label").isNotNull() & sound).select(
        "vec_id", F.col("label").cast("int").alias("label"), F.size("embedding").alias("dims"),
        plain.alias("embedding"), F.md5(F.array_join(plain.cast("array<string>"), ",")).alias("same")), "vectors")
    copies = stage(usable.groupBy("label", "same").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("n")),
                   "equal_vectors")
    single = usable.join(copies.select("id", "n"), usable["vec_id"] == F.col("id")).dropDuplicates(["id"])
    sizes = single.groupBy("label", "dims").agg(F.ceil(F.count(F.lit(1)) / shard_rows).cast("int").alias("shards"))
    sizes = stage(sizes, "vector_shards")
    shard = F.pmod(F.xxhash64("id"), F.col("shards")).cast("int")
    index = stage(single.join(sizes, ["label", "dims"])
                  .select("label", "dims", shard.alias("shard"), "id", "n", "embedding",
                          F.xxhash64("id", F.lit(5)).alias("order"))
                  .groupBy("label", "dims", "shard").applyInPandas(lambda rows: index_shard(rows, similar), INDEX),
                  "vector_graphs")
    # Every shard meets each shard of its label once: the pair (x, y) is a group of one or two rows.
    other = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    met = (index.join(sizes, ["label", "dims"]).withColumn("other", other)
           .withColumn("x", F.least("shard", "other")).withColumn("y", F.greatest("shard", "other")))
    found = stage(met.drop("other", "shards").groupBy("label", "dims", "x", "y").applyInPandas(
        lambda pair: link_shards(pair.drop(columns=["x", "y"]), similar), "id long, n long, root long"), "vector_links")
    groups = stage(least_member(found, "id", "root"), "vector_groups")
    links = found.groupBy("id").agg(F.sum("n").alias("far"))
    known = stage(copies.join(links, "id", "left").join(groups, "id", "left").select(
        "label", "same", (F.col("n") - 1 + F.coalesce("far", F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id")), "known_vectors")
    member = usable.select("vec_id", "label", "same").join(known, ["label", "same"])
    return given.select("vec_id").join(stage(member.select("vec_id", "n_links", "component_id"), "vector_members"),
                                       "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and component of every embedding, and whether it is the one to keep."""
    return near_embeddings(read_table(spark, folder, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))

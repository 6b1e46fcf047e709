"""Near duplicates among embeddings, found by walking a graph of near vectors.

Equal vectors are joined first and one stands for all. The others are dealt to shards around
centres, each vector to its three nearest, so that shards overlap. In a shard every vector gets
edges to near ones and to some far ones. An edge is left out if another one leads closer to the same
place already. A vector's edges from both shards are united.

Each vector is looked for in the shard where it is at home, together with the close neighbours that
its members have elsewhere. The search starts at the middle of the shard and moves on to whatever is
nearer. From there, and from the vector's own place in the graph, it goes through all edges as long as
they stay within reach. What it finds is compared in full precision. A shard passes on only how
many neighbours each vector has and one link for each member of a connected group, never all pairs.

A bounded sample of vectors is then compared with all others. If the search missed too many of their
neighbours, it is repeated with other centres, and the links of all searches count.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.batches import bound_batches, stored
from feedlens.llm.components import components
from feedlens.llm.spans import spans
from feedlens.llm.vector_search import usable
from feedlens.sources.tables import read_table

SIMILARITY = 0.98
# Vectors for each centre, and the most that all centres may weigh; every task gets them.
SHARD_ROWS, CENTRE_BYTES = 2048, 1 << 26
# Shards that have a vector. Of 50 centres, one of the three nearest to a vector is the nearest to a
# near duplicate of it in 97 of 100 cases, and a second search finds most others.
OVERLAP = 3
# Candidates for a vector's edges, near ones and others, how many stay, and how much closer (squared)
# another neighbour must be to a candidate to stand for it.
NEAR, FAR, DEGREE, SLACK = 32, 16, 16, 1.2
# The search goes on from vectors this near. Those nearer than CLOSE are known beyond their shard.
REACH, CLOSE = 0.95, 0.92
SLICE = 256
# Vectors compared with all others, the share of their links that must be found, and searches at most.
AUDITED, RECALL, SEARCHES = 1000, 0.98, 5

NODES = "kind string, node long, copies long, vector binary"


def packed(rows: DataFrame) -> DataFrame:
    """(id, kind, vector, digest): vectors as bytes. Only those of one kind, with the same label and
    length, are compared."""
    def pack(batches):
        for batch in batches:
            data = [(np.asarray(v, np.float64) + 0.0).tobytes() for v in batch.vector]
            yield pd.DataFrame({"id": batch.id, "kind": [f"{len(v)}:{label}" for v, label in zip(batch.vector, batch.label)],
                                "vector": data, "digest": [hashlib.blake2b(v, digest_size=16).digest() for v in data]})

    return rows.mapInPandas(pack, "id long, kind string, vector binary, digest binary")


def unit_vectors(column: pd.Series) -> np.ndarray:
    wide = np.stack([np.frombuffer(v) for v in column])
    wide = wide / np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def centres(nodes: DataFrame, search: int) -> dict[str, np.ndarray]:
    """Some vectors of each kind that is too large for one shard, chosen by a hash of their number that
    differs between searches. Shards grow where all centres together would weigh too much."""
    weight = nodes.agg(F.sum(F.octet_length("vector"))).first()[0] or 0
    rows = max(SHARD_ROWS, weight // CENTRE_BYTES)
    large = nodes.groupBy("kind").count().where(F.col("count") > rows).select("kind")
    nodes = nodes.join(F.broadcast(large), "kind")  # fewer of them than centres
    chance = F.pmod(F.xxhash64("node", F.lit(search)), F.lit(1 << 30))
    some = nodes.where(chance < (1 << 30) // rows).select("kind", "vector")
    least = nodes.groupBy("kind").agg(F.min_by("vector", chance).alias("vector"))
    found = some.union(least).distinct().toPandas()
    return {kind: unit_vectors(own.sort_values("vector").vector).astype(np.float32) for kind, own in found.groupby("kind")}


def dealt(nodes: DataFrame, around: dict[str, np.ndarray]) -> DataFrame:
    """Every node in the shards of its nearest centres; the nearest is its home. A kind without
    centres is one shard."""
    shared = nodes.sparkSession.sparkContext.broadcast(around)

    def deal(batches):
        for batch in batches:
            for kind, own in batch.groupby("kind"):
                if kind not in shared.value:
                    yield own.assign(shard=0, home=True)
                    continue
                near = unit_vectors(own.vector).astype(np.float32) @ shared.value[kind].T
                order = np.argsort(-near, axis=1, kind="stable")[:, :OVERLAP]
                for place in range(order.shape[1]):
                    yield own.assign(shard=order[:, place], home=place == 0)

    return nodes.mapInPandas(deal, NODES + ", shard int, home boolean")


def pruned(vectors: np.ndarray, near: np.ndarray, similar: np.ndarray) -> np.ndarray:
    """Which candidates (``near``, the most similar first) become neighbours: one is left out if an
    earlier neighbour is closer to it than the vector itself, and so are all beyond ``DEGREE``."""
    between = np.einsum("bcd,bed->bce", vectors[near], vectors[near])
    open_, kept = similar > -1.5, np.zeros(near.shape, bool)
    for at in range(near.shape[1]):
        pick = open_[:, at] & (kept.sum(axis=1) < DEGREE)
        kept[:, at] = pick
        open_ &= ~(pick[:, None] & (SLACK * (1 - between[:, at]) <= 1 - similar))
    return kept


def shard_edges(rows: pd.DataFrame) -> pd.DataFrame:
    """(node, near, close) of one shard: the numbers of each node's neighbours, and of the close ones."""
    rows = rows.sort_values("node").reset_index(drop=True)
    nodes, vectors = rows.node.to_numpy(), unit_vectors(rows.vector).astype(np.float32)
    size, pick, edges = len(nodes), np.random.default_rng(len(rows)), []
    for start in range(0, size, SLICE):
        own = np.arange(start, min(start + SLICE, size))
        similar = vectors[own] @ vectors.T
        similar[np.arange(len(own)), own] = -2
        many = min(NEAR, size)
        near = np.concatenate([np.argpartition(-similar, many - 1, axis=1)[:, :many], pick.integers(0, size, (len(own), FAR))], axis=1)
        near.sort(axis=1)
        value = np.take_along_axis(similar, near, axis=1)
        value[:, 1:][near[:, 1:] == near[:, :-1]] = -2
        order = np.argsort(-value, axis=1, kind="stable")
        near, value = np.take_along_axis(near, order, axis=1), np.take_along_axis(value, order, axis=1)
        a, c = np.nonzero(pruned(vectors, near, value))
        edges.append(np.stack([own[a], near[a, c], value[a, c] >= CLOSE]))
    ends = np.concatenate(edges, axis=1).astype(np.int64)
    ends = np.unique(np.concatenate([ends, ends[[1, 0, 2]]], axis=1), axis=1)
    cuts = np.searchsorted(ends[0], np.arange(1, size))
    return pd.DataFrame({"node": nodes, "near": np.split(nodes[ends[1]], cuts),
                         "close": [nodes[own[1][own[2] == 1]] for own in np.split(ends, cuts, axis=1)]})


class Region:
    """The nodes of one shard, and those close to them, with their edges among each other."""

    def __init__(self, rows: pd.DataFrame):
        rows = rows.sort_values(["node", "home"], ascending=[True, False]).drop_duplicates("node")
        self.nodes, self.copies, self.home = rows.node.to_numpy(), rows.copies.to_numpy(), np.flatnonzero(rows.home)
        self.exact = unit_vectors(rows.vector)
        self.vectors = self.exact.astype(np.float32)
        counts = rows.near.map(len).to_numpy()
        ends = np.concatenate(rows.near.to_numpy()).astype(np.int64)
        at = np.minimum(np.searchsorted(self.nodes, ends), len(self.nodes) - 1)
        here = self.nodes[at] == ends
        self.ends = at[here]
        self.edges = np.concatenate([[0], np.cumsum(np.bincount(np.repeat(np.arange(len(rows)), counts)[here], minlength=len(rows)))])
        self.root = np.arange(len(rows))

    def around(self, asked: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(asked, neighbour) for every edge that leaves the places at which the searches are."""
        return np.repeat(asked, self.edges[at + 1] - self.edges[at]), self.ends[spans(self.edges[at], self.edges[at + 1])]

    def similar(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.einsum("ij,ij->i", self.vectors[a], self.vectors[b])

    def nearest(self, asked: np.ndarray) -> np.ndarray:
        """Where a search from the middle of the region ends that always moves to the nearest neighbour."""
        at = np.full(len(asked), int((self.vectors @ self.vectors.mean(axis=0)).argmax()))
        value, going = self.similar(asked, at), np.arange(len(asked))
        while len(going):
            who, other = self.around(going, at[going])
            found = self.similar(asked[who], other)
            order = np.lexsort((found, who))
            last = order[np.append(who[order][1:] != who[order][:-1], True)] if len(order) else order
            better = last[found[last] > value[who[last]]]
            going = who[better]
            at[going], value[going] = other[better], found[better]
        return at

    def found(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All (place among ``asked``, node) pairs that are near duplicates."""
        seen = np.zeros((len(asked), len(self.nodes)), bool)
        who, at, pairs = np.tile(np.arange(len(asked)), 2), np.concatenate([asked, self.nearest(asked)]), []
        while len(who):
            new = np.unique((who * len(self.nodes) + at)[~seen[who, at]])
            who, at = np.divmod(new, len(self.nodes))
            seen[who, at] = True
            value = self.similar(asked[who], at)
            maybe = np.flatnonzero((value >= SIMILARITY - 1e-4) & (asked[who] != at))
            for part in np.array_split(maybe, 1 + len(maybe) // 100_000):
                sure = part[np.einsum("ij,ij->i", self.exact[asked[who[part]]], self.exact[at[part]]) >= SIMILARITY]
                pairs.append((who[sure], at[sure]))
            who, at = self.around(who[value >= REACH], at[value >= REACH])
        return tuple(np.concatenate(x) for x in zip(*pairs))

    def connect(self, a: np.ndarray, b: np.ndarray) -> None:
        """Give connected nodes the same root, the smallest of them."""
        while len(a):
            low = np.minimum(self.root[a], self.root[b])
            np.minimum.at(self.root, self.root[a], low)
            np.minimum.at(self.root, self.root[b], low)
            while not np.array_equal(self.root, self.root[self.root]):
                self.root = self.root[self.root]
            apart = self.root[a] != self.root[b]
            a, b = a[apart], b[apart]


def region_links(rows: pd.DataFrame) -> pd.DataFrame:
    """(node, links, root): for nodes at home here the number of near duplicates, and for all that are
    linked to others the smallest one of their group."""
    if not rows.home.any():
        return pd.DataFrame({"node": [], "links": [], "root": []})
    region = Region(rows)
    links = np.full(len(region.nodes), -1)
    for asked in np.array_split(region.home, 1 + len(region.home) // SLICE):
        who, other = region.found(asked)
        links[asked] = np.bincount(who, region.copies[other], len(asked)) + region.copies[asked] - 1
        region.connect(asked[who], other)
    told = (links >= 0) | (region.root != np.arange(len(links)))
    return pd.DataFrame({"node": region.nodes, "links": links, "root": region.nodes[region.root]})[told]


def search_links(nodes: DataFrame, search: int) -> DataFrame:
    """(node, links, root) of one search with its own centres; a node may have several rows."""
    members = stored(dealt(nodes, centres(nodes, search)), "vector-shards")
    edges = (members.groupBy("kind", "shard").applyInPandas(shard_edges, "node long, near array<long>, close array<long>")
             .groupBy("node").agg(*[F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("near", "close")]))
    edges = stored(edges, "vector-edges")
    places = members.select("kind", "shard", "node", "home")
    beyond = (places.join(edges.where(F.size("close") > 0), "node")
              .select("kind", "shard", F.explode("close").alias("node"), F.lit(False).alias("home")).distinct())
    regions = places.union(beyond).join(nodes.select("node", "copies", "vector"), "node").join(edges.select("node", "near"), "node")
    return stored(regions.groupBy("kind", "shard").applyInPandas(region_links, "node long, links long, root long"), "vector-links")


def true_links(nodes: DataFrame, total: int) -> DataFrame:
    """(node, true): the number of near duplicates of a sample of vectors, each compared with all."""
    chance = F.pmod(F.xxhash64("node", F.lit(-1)), F.lit(1 << 30))
    some = nodes.where(chance < (1 << 30) * min(1.0, AUDITED / max(1, total))).toPandas()
    asked = {kind: (own.node.to_numpy(), own.copies.to_numpy(), unit_vectors(own.vector)) for kind, own in some.groupby("kind")}
    shared = nodes.sparkSession.sparkContext.broadcast(asked)

    def compare(batches):
        for batch in batches:
            for kind, own in batch.groupby("kind"):
                if kind in shared.value:
                    names, _, wanted = shared.value[kind]
                    near = wanted @ unit_vectors(own.vector).T >= SIMILARITY
                    near &= names[:, None] != own.node.to_numpy()
                    yield pd.DataFrame({"node": names, "true": near @ own.copies.to_numpy()})

    found = nodes.mapInPandas(compare, "node long, true long").groupBy("node").agg(F.sum("true").alias("true"))
    return found.join(nodes.select("node", "copies"), "node").select("node", (F.col("true") + F.col("copies") - 1).alias("true"))


def recall(links: DataFrame, truth: DataFrame) -> float:
    """The share of its links that was found for a vector of the sample, on average over those that
    have any; so those with few links count as much as large groups."""
    share = F.avg(F.least("links", "true") / F.col("true"))
    found = truth.where(F.col("true") > 0).join(links, "node").agg(share).first()[0]
    return 1.0 if found is None else found


def near_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(key, n_links, component_id, kept) of every vector; keys are integers.

    Vectors of the same label and length are linked when their cosine is 0.98 or more. ``n_links`` counts
    the others linked directly, ``component_id`` is the smallest key that links lead to, and the
    vector with that key is kept. Vectors without a label, and null or zero ones or those with null
    or non-finite components, are linked with nothing. Rows that share a key count as one, the
    first by its vector; rows without a key are left out, and other columns are ignored."""
    bound_batches(vectors.sparkSession)
    rows = (vectors.where(F.col(key).isNotNull())
            .select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), F.col(label).cast("string").alias("label")))
    ids = rows.select("id").distinct()
    valid = packed(rows.where(usable(F.col("vector")) & F.col("label").isNotNull()))
    valid = stored(valid.groupBy("id").agg(F.min(F.struct("vector", "kind", "digest")).alias("v")).select("id", "v.*"), "vectors")
    nodes = stored(valid.groupBy("kind", "digest").agg(F.min("id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
                   .select(*[c.split()[0] for c in NODES.split(", ")], "digest"), "different-vectors")
    copies = valid.select("id", "kind", "digest").join(nodes.select("kind", "digest", "node"), ["kind", "digest"]).select("id", "node")
    nodes = nodes.drop("digest")

    truth = stored(true_links(nodes, nodes.count()), "audited-vectors")
    found = None
    for search in range(SEARCHES):
        more = search_links(nodes, search)
        found = more if found is None else found.union(more)
        links = found.groupBy("node").agg(F.max("links").alias("links"))
        if recall(links, truth) >= RECALL:
            break
    grouped = components(found.where("root <> node").select(F.col("node").alias("a"), F.col("root").alias("b")))
    result = copies.join(links, "node").join(grouped, "node", "left").select("id", "links", F.coalesce("component", "node").alias("component"))
    component = F.coalesce("component", "id")
    return ids.join(result, "id", "left").select(
        F.col("id").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (component == F.col("id")).alias("kept"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings within each label."""
    return near_vectors(read_table(spark, tables_dir, "embeddings"))

"""Nearest neighbours of many vectors by inner product, as a join of matrix blocks.

Queries and candidates are packed into blocks. A pair of blocks is first multiplied as 8-bit
integers; the rounding of every vector bounds how far each product is from the true one. Only
pairs that may still be among the nearest are computed anew from the original vectors, and a
heap for each query keeps the best. So the result is exact.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.batches import bound_batches
from feedlens.sources.tables import read_table

QUERY_ROWS = 512
CANDIDATE_ROWS = 4096
# Blocks of candidates and of queries that one task compares.
LANE_BLOCKS, QUERY_BLOCKS = 16, 32
EXACT_ROWS = 1 << 15
PACKED = "part int, dims int, ids binary, vectors binary"


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components, one at least other than zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def packed(rows: DataFrame, kind: str, size: int, copies: int | None = None) -> DataFrame:
    """Blocks of at most ``size`` vectors of one length; with ``copies``, a block keeps only
    that many of the smallest ids of equal vectors."""
    def pack(batches):
        for batch in batches:
            for dims, same in batch.groupby(batch.vector.map(len)):
                ids, vectors = same.id.to_numpy("<i8"), np.stack(same.vector.to_numpy()).astype(kind)
                if copies:
                    order = np.argsort(ids, kind="stable")
                    seen = pd.Series([v.tobytes() for v in vectors[order]])
                    order = order[(seen.groupby(seen).cumcount() < copies).to_numpy()]
                    ids, vectors = ids[order], vectors[order]
                for at in range(0, len(ids), size):
                    yield pd.DataFrame({"part": [int(ids[at] % (1 << 30))], "dims": [dims],
                                        "ids": [ids[at:at + size].tobytes()],
                                        "vectors": [vectors[at:at + size].tobytes()]})

    return rows.mapInPandas(pack, PACKED)


class Rounded:
    """Vectors as 8-bit integers times a scale, with the length of what rounding took away."""

    def __init__(self, vectors: np.ndarray):
        wide = vectors.astype(np.float64)
        self.scale = np.abs(wide).max(axis=1) / 127
        self.whole = np.rint(wide / self.scale[:, None]).astype(np.int8)
        near = self.whole * self.scale[:, None]
        self.norm = np.sqrt((near * near).sum(axis=1))
        self.error = np.sqrt(((wide - near) ** 2).sum(axis=1))

    def products(self, other: Rounded) -> tuple[np.ndarray, np.ndarray]:
        """All inner products of the rounded vectors, and how far each may be from the true one.

        Sums of products of 8-bit integers stay exact as floats up to about a thousand
        components in single precision, and for any vector in double.
        """
        kind = np.float32 if self.whole.shape[1] <= 1000 else np.float64
        tile = self.whole.astype(kind) @ other.whole.astype(kind).T
        near = tile * self.scale[:, None] * other.scale  # in double precision, which large components need
        error = np.outer(self.error, other.norm + other.error) + np.outer(self.norm, other.error)
        return near, error * 1.001 + 1e-9 * np.outer(self.norm, other.norm)


def search_blocks(query_ids: np.ndarray, queries: np.ndarray, blocks, k: int) -> list[list[tuple[float, int]]]:
    """The ``k`` nearest (score, -id) of each query in blocks of (ids, vectors)."""
    heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    rounded = Rounded(queries)
    for ids, vectors in blocks:
        near, error = rounded.products(Rounded(vectors))
        own = ids == query_ids[:, None]
        low = near - error
        low[own] = -np.inf
        bar = np.partition(low, -k, axis=1)[:, -k] if len(ids) >= k else np.full(len(queries), -np.inf)
        bar = np.maximum(bar, [heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
        rows, columns = np.nonzero((near + error >= bar[:, None]) & ~own)
        for at in range(0, len(rows), EXACT_ROWS):
            r, c = rows[at:at + EXACT_ROWS], columns[at:at + EXACT_ROWS]
            scores = (queries[r].astype(np.float64) * vectors[c].astype(np.float64)).sum(axis=1)
            for row, score, other in zip(r.tolist(), scores.tolist(), (-ids[c]).tolist()):
                heap = heaps[row]
                if len(heap) < k:
                    heapq.heappush(heap, (score, other))
                elif (score, other) > heap[0]:
                    heapq.heapreplace(heap, (score, other))
    return heaps


def nearest(vectors: DataFrame, queries: Column, k: int, key: str = "vec_id",
            vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` rows nearest to every row that ``queries`` marks.

    Nearest first, ties by smaller id; a row is never its own neighbour. Rows with the same
    key count once. Rows with a null key or an unusable vector take no part; vectors are
    compared with those of the same length only.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    kind = "<f4" if vectors.schema[vector].dataType.elementType.simpleString() == "float" else "<f8"
    rows = (vectors.where(F.col(key).isNotNull() & usable(F.col(vector)))
            .select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), queries.alias("query"))
            .dropDuplicates(["id"]))
    count = rows.agg(F.count("*").alias("all"), F.count_if("query").alias("asked")).first()
    lanes = max(1, math.ceil(count["all"] / (CANDIDATE_ROWS * LANE_BLOCKS)))
    groups = max(1, math.ceil(count.asked / (QUERY_ROWS * QUERY_BLOCKS)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.hash("ids"), F.lit(n))
    candidates = (packed(rows.select("id", "vector"), kind, CANDIDATE_ROWS, k + 1)
                  .withColumn("lane", own(lanes)).withColumn("group", every(groups)))
    asked = (packed(rows.where("query").select("id", "vector"), kind, QUERY_ROWS)
             .withColumn("lane", every(lanes)).withColumn("group", own(groups)))

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        unpacked = lambda row: (np.frombuffer(row.ids, "<i8"), np.frombuffer(row.vectors, kind).reshape(-1, row.dims))
        found = []
        for ids, vectors in map(unpacked, queries.itertuples()):
            heaps = search_blocks(ids, vectors, map(unpacked, rows.itertuples()), k)
            found += [(query, -other, score) for query, heap in zip(ids.tolist(), heaps) for score, other in heap]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    keys = ["dims", "lane", "group"]
    found = (asked.groupBy(*keys).cogroup(candidates.groupBy(*keys))
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all others."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)

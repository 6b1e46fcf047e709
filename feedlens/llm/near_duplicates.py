"""Near duplicates: an exact join of texts on the Jaccard similarity of their word shingles.

Texts with equal sets are joined first and one stands for all. Every set is ordered alike, rare
shingles first, so the first shingle that two similar sets share lies in the starts (prefixes)
of both. It is indexed alone if it is rare. Of frequent shingles, those that many texts hold,
short texts index pairs instead: the first two that similar sets share lie in prefixes that are
one longer. In long texts such pairs would be too many, and single shingles are enough.

Each entry of the index tells how much of its set lies behind it. Two sets whose first common
shingle this is can share no more than the smaller remainder, which rules out most texts that
have but a passage in common.

The members of a key are first compared with one of them only. A frequent key is split into
groups for this, differently from key to key, so that a text meets several others and a large
group of copies joins up in a few comparisons for each. Those that are then still in different
components are compared with each other, so no link between components is lost.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.batches import bound_batches, gives_back_memory, read_documents, stored, text_or_empty
from feedlens.llm.components import components
from feedlens.llm.word_hashes import mixed, shingle_sets
from feedlens.operators.common import broadcast_if_small

SIMILARITY = 75  # per cent
# Shingles are counted in classes of about this many; the table of classes that every task
# gets has at most 2**MAX_CLASS_BITS bytes.
CLASS_SIZE = 32
MAX_CLASS_BITS = 22
COUNTS_PER_ROW = 1 << 14
# A class's level rises by two with each doubling above the average count. From FREQUENT on
# its shingles are indexed in pairs, and their keys are spread over SALTS groups in one of
# SPREADS ways.
FREQUENT = 8
SALTS = 64
SPREADS = 8
# So many earlier keys of a set are looked at to tell whether two sets have met before.
EARLIER_KEYS = 8
# Sets up to this size are short. Similar sets can lie on both sides of the limit, so those near
# it are indexed in both ways.
SHORT = 128
# A set's parities: for each of 512 groups of shingles, whether the set has an odd number of them.
PARITIES = [f"parities{n}" for n in range(8)]
# Ids of candidates are sent to the scan of the texts up to this number, else joined.
MAX_SENT_IDS = 1_000_000

U = np.uint64


def needed(size: int) -> int:
    """Shingles that a set of ``size`` shares with any similar set, at least."""
    return -(-size * SIMILARITY // 100)


def classes(shingles: np.ndarray, bits: int) -> np.ndarray:
    return (shingles >> U(64 - bits)).astype(np.int64)


def index_keys(shingles: np.ndarray, levels: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(keys, often, left) of one set: its index keys, whether a key is made of frequent shingles,
    and how many shingles the set can share with another if this is the first key of both."""
    size = len(shingles)
    prefix = size - needed(size) + 1
    level = levels[classes(shingles, bits)]
    order = np.argsort(level, kind="stable")[:prefix + 1]
    rare = min(prefix, int(np.searchsorted(level[order], FREQUENT)))
    alone = prefix if 100 * size > SIMILARITY * SHORT else rare
    places = np.arange(alone)
    keys, often, left = [shingles[order[:alone]]], [places >= rare], [size - places]
    if SIMILARITY * size <= 100 * SHORT:
        frequent = order[rare:]
        one, other = np.triu_indices(len(frequent), 1)
        keys.append(mixed(shingles[frequent[one]] * U(0x9E3779B97F4A7C15) + shingles[frequent[other]]))
        often.append(np.ones(len(one), bool))
        left.append(size - rare - other + 1)
    return np.concatenate(keys), np.concatenate(often), np.concatenate(left)


def similar(one: np.ndarray, other: np.ndarray) -> bool:
    shared = len(np.intersect1d(one, other, assume_unique=True))
    return 100 * shared >= SIMILARITY * (len(one) + len(other) - shared)


def sketch(shingles: np.ndarray) -> bytes:
    """A bitmap of a set with two to four bits for each shingle."""
    bits = np.zeros(1 << max(6, (2 * len(shingles)).bit_length()), bool)
    bits[(shingles & U(len(bits) - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def may_be_similar(one: bytes, other: bytes, size_one: int, size_other: int) -> bool:
    """False only if the bitmaps prove that too few shingles are shared: a bit that one set
    alone has stands for at least one shingle that the other lacks."""
    x, y = np.frombuffer(one, np.uint8), np.frombuffer(other, np.uint8)
    while len(x) > len(y):
        x = x[:len(x) // 2] | x[len(x) // 2:]
    while len(y) > len(x):
        y = y[:len(y) // 2] | y[len(y) // 2:]
    shared = min(size_one - int(np.bitwise_count(x & ~y).sum()), size_other - int(np.bitwise_count(y & ~x).sum()))
    return 100 * shared >= SIMILARITY * (size_one + size_other - shared)


def mark(shingles: np.ndarray) -> int:
    """Tells apart the sets of texts that have the same id."""
    return int(shingles.sum().astype(np.uint32).view(np.int32))


def parities(shingles: np.ndarray) -> np.ndarray:
    odd = np.bincount((shingles & U(64 * len(PARITIES) - 1)).astype(np.int64), minlength=64 * len(PARITIES)) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def measured_sets(texts: DataFrame) -> DataFrame:
    """(id, size, digest, sketch, mark) and the parities of each text's set."""
    @gives_back_memory
    def measure(batches):
        for batch in batches:
            sets = shingle_sets(batch.text.tolist())
            yield pd.DataFrame({"id": batch.id, "size": [len(x) for x in sets],
                                "digest": [hashlib.blake2b(x.tobytes(), digest_size=16).digest() for x in sets],
                               "sketch": [sketch(x) for x in sets], "mark": [mark(x) for x in sets],
                               **dict(zip(PARITIES, np.array([parities(x) for x in sets]).reshape(-1, len(PARITIES)).T))})

    return texts.mapInPandas(measure, "id long, size long, digest binary, sketch binary, mark int, "
                             + ", ".join(f"{name} long" for name in PARITIES))


def set_sizes(measured: DataFrame) -> DataFrame:
    """(id, size, copy_of): the size of each text's set, and the smallest id with an equal set."""
    first = measured.groupBy("digest").agg(F.min("id").alias("copy_of"))
    return measured.join(first, "digest").select(
        "id", "size", F.when(F.col("size") > 0, F.col("copy_of")).otherwise(F.col("id")).alias("copy_of"))


def class_levels(texts: DataFrame, bits: int, average: float) -> np.ndarray:
    """How frequent the shingles of each class are among all texts, as small numbers.

    A task reports 255 for larger counts of its own, which leaves such a class frequent.
    """
    @gives_back_memory
    def count(batches):
        counts = np.zeros(1 << bits, np.uint32)
        for batch in batches:
            for own in shingle_sets(batch.text.tolist()):
                np.add.at(counts, classes(own, bits), 1)
        for at in range(0, len(counts), COUNTS_PER_ROW):
            part = np.minimum(counts[at:at + COUNTS_PER_ROW], 255).astype(np.uint8)
            yield pd.DataFrame({"at": [at], "counts": [part.tobytes()]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, np.uint8).astype(np.int64) for x in rows.counts)
        level = np.floor(2 * np.log2(np.maximum(total / average, 1)))
        return pd.DataFrame({"at": [rows["at"][0]], "levels": [level.astype(np.uint8).tobytes()]})

    rows = (texts.mapInPandas(count, "at long, counts binary").groupBy("at")
            .applyInPandas(add, "at long, levels binary").collect())
    found = b"".join(row.levels for row in sorted(rows, key=lambda row: row["at"]))
    return np.frombuffer(found, np.uint8) if found else np.zeros(1 << bits, np.uint8)


def index(texts: DataFrame, levels: np.ndarray, bits: int) -> DataFrame:
    """(key, often, id, size, left, mark): the index entries of every text, see :func:`index_keys`."""
    shared = texts.sparkSession.sparkContext.broadcast(levels)

    @gives_back_memory
    def entries(batches):
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.iloc[at:at + 100]
                found = [(name, len(own), mark(own), *index_keys(own, shared.value, bits))
                         for name, own in zip(part.id, shingle_sets(part.text.tolist())) if len(own)]
                if found:
                    ids, sizes, marks, keys, often, left = zip(*found)
                    counts = [len(x) for x in keys]
                    yield pd.DataFrame({"key": np.concatenate(keys).view(np.int64), "often": np.concatenate(often),
                                        "id": np.repeat(ids, counts), "size": np.repeat(sizes, counts),
                                        "left": np.concatenate(left),
                                        "mark": np.repeat(marks, counts)})

    return texts.mapInPandas(entries, "key long, often boolean, id long, size int, left int, mark int")


def verified(texts: DataFrame, pairs: DataFrame, measured: DataFrame) -> DataFrame:
    """Those of the (a, b) pairs whose sets are similar.

    Bitmaps, a twentieth of the sets in size, settle most pairs. The sets of the others are
    made again from their texts.
    """
    @gives_back_memory
    def screen(batches):
        for batch in batches:
            yield batch.loc[list(map(may_be_similar, batch.one, batch.other, batch.size_a, batch.size_b)), ["a", "b"]]

    def of_pairs(rows: DataFrame, pairs: DataFrame) -> DataFrame:
        ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        return rows.join(broadcast_if_small(ids, MAX_SENT_IDS), "id")

    bitmaps = of_pairs(measured, pairs).select("id", "size", "sketch")
    pairs = stored(pairs.join(bitmaps.toDF("a", "size_a", "one"), "a").join(bitmaps.toDF("b", "size_b", "other"), "b")
                   .mapInPandas(screen, "a long, b long").distinct(), "similar-pairs")

    @gives_back_memory
    def to_sets(batches):
        for batch in batches:
            yield pd.DataFrame({"id": batch.id, "shingles": [x.tobytes() for x in shingle_sets(batch.text.tolist())]})

    sets = of_pairs(texts, pairs).select("id", "text").mapInPandas(to_sets, "id long, shingles binary")

    @gives_back_memory
    def compare(batches):
        for batch in batches:
            yield batch.loc[[similar(np.frombuffer(x, U), np.frombuffer(y, U))
                             for x, y in zip(batch.one, batch.other)], ["a", "b"]]

    both = (pairs.join(sets.withColumnsRenamed({"id": "a", "shingles": "one"}), "a")
            .join(sets.withColumnsRenamed({"id": "b", "shingles": "other"}), "b"))
    return stored(both.select("a", "b", "one", "other").mapInPandas(compare, "a long, b long"), "similar-texts")


def shareable(size_a: Column, left_a: Column, size_b: Column, left_b: Column) -> Column:
    """Whether two sets can be similar if the key of these entries is the first that they share."""
    shared = F.least(left_a, left_b)
    return 100 * shared >= SIMILARITY * (size_a + size_b - shared)


def close(one: str, other: str) -> Column:
    """Whether two sets can be similar by their parities: where these differ, one of the sets has
    a shingle that the other lacks."""
    apart = sum((F.bit_count(F.col(f"{one}.{name}").bitwiseXOR(F.col(f"{other}.{name}"))) for name in PARITIES), F.lit(0))
    sizes = F.col(f"{one}.size") + F.col(f"{other}.size")
    return (100 + SIMILARITY) * (sizes - apart) >= 2 * SIMILARITY * sizes


def first_pairs(members: DataFrame) -> DataFrame:
    """(a, b) pairs of each member of a key with the member that leads its part of the key, and
    of these leaders with the first of them."""
    leaders = members.where("often").select("key", "head").distinct()
    tops = leaders.groupBy("key").agg(F.min("head").alias("top"))
    return (members.select("head", F.struct("id", "size", "left").alias("other"))
            .union(leaders.join(tops, "key").select("top", "head")).where("head.id <> other.id")
            .where(shareable(F.col("head.size"), F.col("head.left"), F.col("other.size"), F.col("other.left")))
            .select(F.least("head.id", "other.id").alias("a"), F.greatest("head.id", "other.id").alias("b")).distinct())


def cross_pairs(members: DataFrame, grouped: DataFrame, compared: DataFrame, measured: DataFrame) -> DataFrame:
    """The new (a, b) pairs of members of the same key that lie in different components.

    One of the two is always outside the component that most members of the key belong to, and
    the smaller set has enough of its shingles left to be similar to one of its own size. Copies
    share many keys. A pair counts at the first of them alone, where the bounds hold: it is left
    out where both sets have a common key among those just before.
    """
    placed = (members.join(grouped.withColumnRenamed("node", "id"), "id", "left")
              .select("key", "id", "mark", "size", "left", F.coalesce("component", "id").alias("component"),
                      ((100 + SIMILARITY) * F.col("left") >= 2 * SIMILARITY * F.col("size")).alias("starts")))
    parts = placed.groupBy("key", "component").agg(F.count("*").alias("count"), F.max("starts").alias("starts"))
    keys = parts.groupBy("key").agg(F.max_by("component", "count").alias("main"), F.count("*").alias("parts"),
                                    F.max("starts").alias("used")).where("parts > 1 and used")
    placed = stored(placed.join(keys.select("key", "main"), "key")
                    .withColumn("outside", F.col("component") != F.col("main")).drop("main"), "open-keys")
    before = Window.partitionBy("id", "mark").orderBy(F.desc("left"), "key").rowsBetween(-EARLIER_KEYS, -1)
    told = measured.select("id", "mark", *PARITIES).dropDuplicates(["id", "mark"])
    placed = stored(placed.join(told, ["id", "mark"]).withColumn("earlier", F.collect_list("key").over(before)), "ordered-keys")
    smaller = placed.where("starts")
    pairs = [one.alias("x").join(other.alias("y"), "key")
             .where("x.size <= y.size and x.component <> y.component")
             .where(shareable(F.col("x.size"), F.col("x.left"), F.col("y.size"), F.col("y.left")))
             .where(close("x", "y") & ~F.arrays_overlap("x.earlier", "y.earlier"))
             .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b"))
             for one, other in [(smaller.where("outside"), placed), (smaller.where("not outside"), placed.where("outside"))]]
    return pairs[0].union(pairs[1]).distinct().join(compared, ["a", "b"], "left_anti")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_shingles, component_id) of every row of ``docs``; keys are integers.

    Two texts are linked when their sets of five-word shingles have a Jaccard similarity of
    0.75 or more; a component is named by its smallest key. A text with fewer words has one
    shingle. Texts that are null or have no words are linked with nothing. Rows that share a
    key are taken as one document; each keeps its own row. A null key gives a null component.
    Other columns are ignored.
    """
    bound_batches(docs.sparkSession)
    texts = docs.select(F.col(key).cast("long").alias("id"), text_or_empty(text).alias("text"))
    measured = stored(measured_sets(texts), "shingle-sets")
    sizes = stored(set_sizes(measured), "set-sizes")
    copies = sizes.groupBy("id").agg(F.max("copy_of").alias("copy_of")).where("copy_of < id").select("id")
    originals = texts.where("id is not null").join(broadcast_if_small(copies, MAX_SENT_IDS), "id", "left_anti")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    bits = min(MAX_CLASS_BITS, max(10, math.ceil(math.log2(max(1, total / CLASS_SIZE)))))

    entries = index(originals, class_levels(originals, bits, max(1, total / (1 << bits))), bits)
    salt = F.when(F.col("often"), F.pmod(F.hash("id", F.pmod("key", F.lit(SPREADS))), F.lit(SALTS))).otherwise(-1)
    group = Window.partitionBy("key", "salt")
    members = stored(entries.withColumn("salt", salt)
                     .withColumns({"head": F.min(F.struct("id", "size", "left")).over(group), "most": F.max("id").over(group)})
                     .where("often or head.id < most").drop("salt", "most"), "shared-shingles")

    first = stored(first_pairs(members), "first-pairs")
    links = verified(texts, first, measured)
    grouped = components(links)

    rest = stored(cross_pairs(members, grouped, first, measured), "cross-pairs")
    more = verified(texts, rest, measured)
    if not more.isEmpty():
        grouped = components(links.union(more))
    return (sizes.join(grouped.withColumnRenamed("node", "copy_of"), "copy_of", "left")
            .select(F.col("id").alias(key), F.col("size").alias("n_shingles"),
                    F.coalesce("component", "copy_of").alias("component_id")))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents."""
    return near_duplicates(read_documents(spark, tables_dir))

"""Log-probabilities of texts under a hierarchical Pitman-Yor model of word pairs.

Each word is drawn in the restaurant of the word before it; the first word of a text and its end
share a restaurant of their own. The parent of all these restaurants holds words without context,
and its own parent is uniform over the vocabulary. A table of a context is a customer of the parent.

Counts of pairs are dealt into parts, packed as arrays. The pairs of a context lie close together,
but a frequent context is spread over several parts. Seating is sampled by Gibbs sweeps: a part
seats the customers of its pairs, sends the tables of each word to the word's own place, as context
and as customers of the parent, and gets back the totals, with which it goes on. The parts are stored
in buckets, so a sweep moves totals between machines, but no pairs. Random numbers depend on the words
and the sweep alone, so a task that runs again seats alike. Restaurants are averaged over the last sweeps.

The probability of a pair that training did not have is a product of a number of the context and
one of the word. So a text's score is a sum over its words, and over its known pairs of what they
add. The most frequent words and pairs are sent to every task, up to ``SENT_WORDS`` and
``SENT_PAIRS``; all others of the texts are looked up where the model has them.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.batches import bound_batches, in_part, read_documents, stored, stored_at, text_or_empty
from feedlens.llm.word_hashes import hash_words, in_groups, mixed
from feedlens.session import new_work_dir

SENT_WORDS, SENT_PAIRS = 1 << 17, 1 << 19
SWEEPS, AVERAGED = 4, 2
LAST = range(SWEEPS + 1 - AVERAGED, SWEEPS + 1)
STRENGTH = 1.0
HELD_COUNTS = 1 << 20
# Bytes of text whose pairs make up one part, and the parts for which a context has one.
PART_BYTES, SPREAD = 1 << 23, 64

# Shuffle files of a finished write go at once; every sweep would leave some otherwise.
CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

U = np.uint64
END = np.int64(0)  # the hash of the token that ends every text, and stands before its first word


class Scratch:
    """Tables in a new folder of their own, which can go before the scores are read."""

    def __init__(self, spark: SparkSession):
        self.spark, self.folder = spark, new_work_dir(spark, "word-model")

    def stored(self, df: DataFrame, name: str, parts: int = 0) -> DataFrame:
        return stored_at(df, f"{self.folder}/{name}", parts)

    def remove(self, name: str = "") -> None:
        """Delete one of the tables, or all."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}".rstrip("/"))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, word, word before) of every token; the last of each text is ``END``."""
    hashes, counts = hash_words(texts)
    words = np.insert(hashes.view(np.int64), np.cumsum(counts), END)
    return np.repeat(np.arange(len(texts)), counts + 1), words, np.concatenate([[END], words[:-1]])


def place(words: np.ndarray, parts: int) -> np.ndarray:
    """The part of each word; larger hashes have later parts."""
    return ((words.view(U) >> U(32)) * U(parts) >> U(32)).astype(np.int64)


def pair_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mixed(contexts.view(U) * U(0x9E3779B97F4A7C15) + words.view(U))


def pair_place(contexts: np.ndarray, words: np.ndarray, parts: int) -> np.ndarray:
    """The part of each pair: near that of its context, as far off as the word says."""
    spread = U(1 + parts // SPREAD)
    return (place(contexts, parts) + (words.view(U) % spread).astype(np.int64)) % parts


def summed(keys: np.ndarray, contexts: np.ndarray, words: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
    """Counts of equal pairs added up, by key."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], contexts[order[first]], words[order[first]], np.add.reduceat(times[order], first)


def dealt(parts: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """(part, packed columns) for each part that occurs."""
    order = np.argsort(parts.astype(np.uint16) if parts.max(initial=0) < 1 << 16 else parts, kind="stable")
    at = parts[order]
    starts = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]])) if len(at) else []
    columns = [c[order] for c in columns]
    for start, end in zip(starts, [*starts[1:], len(at)]):
        yield int(at[start]), *[pack(c[start:end]) for c in columns]


def pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes. Most counts are small and most words follow each other in order, so
    they shrink well before they are stored or sent."""
    return zstandard.compress(values.tobytes(), 1)


def unpack(data: bytes, kind: str = "<f8") -> np.ndarray:
    return np.frombuffer(zstandard.decompress(data), kind)


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as their distances, first bytes first, which leaves out what neighbours share."""
    return pack(np.diff(keys.view(U), prepend=U(0)).view(np.uint8).reshape(-1, 8).T)


def unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(unpack(data, np.uint8).reshape(8, -1).T).view("<u8").ravel(), dtype=U)


def unpacked(column: Iterable[bytes], kind: str) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(unpack(data, kind) for data in column)])


def pair_counts(texts: DataFrame, parts: int) -> DataFrame:
    """One row for each part of the pairs: its words by hash, and for each pair the numbers of the
    context and the word among them and how often it occurs."""
    def count(batches):
        held, size = [], 0

        def rows():
            _, contexts, words, times = summed(*map(np.concatenate, zip(*held)))
            order = np.argsort(contexts, kind="stable")
            contexts, words, times = contexts[order], words[order], times[order].astype("<i4")
            return pd.DataFrame(dealt(pair_place(contexts, words, parts), contexts, words, times),
                                columns=["part", "contexts", "words", "times"])

        for batch in batches:
            column = batch.text.tolist()
            for part in in_groups(column):
                _, words, contexts = tokens(column[part])
                held.append(summed(pair_keys(contexts, words), contexts, words, np.ones(len(words), np.int64)))
                size += len(words)
                if size > HELD_COUNTS:
                    yield rows()
                    held, size = [], 0
        if held:
            yield rows()

    def join(key, rows):
        contexts, words = unpacked(rows.contexts, "<i8"), unpacked(rows.words, "<i8")
        _, contexts, words, times = summed(pair_keys(contexts, words), contexts, words, unpacked(rows.times, "<i4").astype(np.int64))
        order = np.argsort(contexts.view(U), kind="stable")
        nodes, at = np.unique(np.concatenate([contexts[order], words[order]]).view(U), return_inverse=True)
        at = at.astype("<i4")
        return pd.DataFrame([[key[0], pack(nodes), pack(at[:len(order)]), pack(at[len(order):]),
                              pack(times[order].astype("<i4")), int((times == 1).sum()), int((times == 2).sum())]],
                            columns=["part", "nodes", "contexts", "words", "times", "once", "twice"])

    packed = texts.mapInPandas(count, "part int, contexts binary, words binary, times binary")
    return packed.repartition(parts, "part").groupBy("part").applyInPandas(
        join, "part int, nodes binary, contexts binary, words binary, times binary, once long, twice long")


def seat(words: np.ndarray, customers: np.ndarray, opening: np.ndarray, discount: float, step: int) -> np.ndarray:
    """Tables after all customers of each word took a seat, one after another.

    ``opening`` is the weight of a new table. How many customers sit down at tables that are there
    before the next one opens a table follows a beta-geometric distribution. It is drawn at once, so the
    work grows with the tables, not with the customers. Equal arguments give equal tables.
    """
    pick = np.random.default_rng([step, len(words), *(int(x) for x in words.view(U)[:1])])
    tables = (customers > 0).astype(np.float64)
    seated, open_ = tables.copy(), np.flatnonzero(customers > 1)
    while len(open_):
        chance = pick.beta(opening[open_], seated[open_] - discount * tables[open_])
        seated[open_] += pick.geometric(np.maximum(chance, 1e-15))
        open_ = open_[seated[open_] <= customers[open_]]
        tables[open_] += 1
        open_ = open_[seated[open_] < customers[open_]]
    return tables


def discount_of(once: int, twice: int) -> float:
    return min(0.95, max(0.1, once / max(1, once + 2 * twice)))


class Totals:
    """What all words share after one sweep: customers and tables of the parent."""

    def __init__(self, customers: float, tables: float):
        self.customers, self.tables = customers, tables


class Model:
    """Sizes and discounts; ``sweeps`` has the totals of the first seating and of each sweep."""

    def __init__(self, parts: int, discount: float):
        self.parts, self.discount = parts, discount
        self.vocabulary, self.customers, self.parent_discount = 0, 0, 0.0
        self.sweeps: list[Totals] = []

    def new_word(self, totals: Totals) -> float:
        """The weight of a new table of the parent, for each word."""
        return (STRENGTH + self.parent_discount * totals.tables) / (self.vocabulary + 1)

    def around(self, customers: np.ndarray, tables: np.ndarray, sweep: int) -> np.ndarray:
        """The probability of words without context."""
        totals = self.sweeps[sweep]
        return (customers - self.parent_discount * tables + self.new_word(totals)) / (STRENGTH + totals.customers)

    def opening(self, tables: np.ndarray) -> np.ndarray:
        """The weight of a new table in contexts with these tables."""
        return STRENGTH + self.discount * tables

    def seated(self, part: pd.Series, totals: dict[int, np.ndarray], sweep: int) -> np.ndarray:
        """The tables of each pair of a part in a sweep, from the totals of the sweep before."""
        nodes, contexts, words, times = pairs_of(part)
        tables = np.ones(len(times))
        if sweep:
            as_context, customers, parents = totals[sweep - 1]
            more = np.flatnonzero(times > 1)
            c, w = contexts[more], words[more]
            weight = self.opening(as_context)[c] * self.around(customers, parents, sweep - 1)[w]
            tables[more] = seat(pair_keys(nodes[c], nodes[w]).view(np.int64), times[more], weight, self.discount, sweep)
        return tables


def pairs_of(part: pd.Series) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    return (unpack(part.nodes, "<u8"), unpack(part.contexts, "<i4"), unpack(part.words, "<i4"),
            unpack(part.times, "<i4"))


def totals_of(rows: pd.DataFrame) -> dict[int, np.ndarray]:
    """For each sweep, three totals of the words of a part, in their order: tables as context,
    customers of the parent and tables there."""
    return {sweep: np.concatenate([unpack(x, "<f4").reshape(3, -1) for x in own.sort_values("place").totals], axis=1).astype(float)
            for sweep, own in rows.groupby("sweep")}


TOTALS = ("part int, place int, sweep int, nodes binary, times binary, totals binary, words long, occurrences long, "
          "customers double, tables double, once long, twice long")


def sweep_once(pairs: DataFrame, before: DataFrame | None, model: Model, sweep: int, scratch: Scratch) -> DataFrame:
    """Seat all customers once. Each part gets the totals of its words, and a row without a part
    holds those of all words of a place."""
    def send(part, totals):
        nodes, contexts, words, times = pairs_of(part)
        tables = model.seated(part, totals, sweep)
        sums = [np.bincount(at, of, len(nodes)).astype("<i8") for at, of in ((contexts, tables), (words, tables), (words, times))]
        return pd.DataFrame([(part.part, *x) for x in dealt(place(nodes, model.parts), nodes, *sums)],
                            columns=["part", "place", "nodes", "as_context", "as_word", "times"])

    def first(batches):
        for batch in batches:
            for _, part in batch.iterrows():
                yield send(part, {})

    def add(key, rows):
        rows = rows.reset_index(drop=True)
        sent = [unpack(x, "<u8") for x in rows.nodes]
        nodes, at = np.unique(np.concatenate(sent), return_inverse=True)
        as_context, customers, times = (np.bincount(at, unpacked(rows[c], "<i8"), len(nodes)) for c in ("as_context", "as_word", "times"))
        tables = np.minimum(customers, 1.0)
        if sweep:
            tables = seat(nodes.view(np.int64), customers, np.full(len(nodes), model.new_word(model.sweeps[-1])),
                          model.parent_discount, sweep + 512)
        totals = np.stack([as_context, customers, tables]).astype("<f4")
        ends = np.cumsum([len(x) for x in sent])[:-1]
        out = [(part, key[0], sweep, None, None, pack(totals[:, own]), 0, 0, 0.0, 0.0, 0, 0)
               for part, own in zip(rows.part, np.split(at, ends))]
        whole = (pack(nodes), pack(times.astype("<i8")), pack(totals)) if sweep in LAST else (None,) * 3
        out.append((None, key[0], sweep, *whole, int((times > 0).sum()),
                    int(times.sum()), customers.sum(), tables.sum(), int((customers == 1).sum()), int((customers == 2).sum())))
        return pd.DataFrame(out, columns=[x.split()[0] for x in TOTALS.split(", ")]).astype({"part": "Int32"})

    kind = "part int, place int, nodes binary, as_context binary, as_word binary, times binary"
    if before is None:
        sent = pairs.mapInPandas(first, kind)
    else:
        sent = pairs.groupBy("part").cogroup(before.where("part is not null").groupBy("part")).applyInPandas(
            lambda part, rows: send(part.iloc[0], totals_of(rows)), kind)
    return scratch.stored(sent.groupBy("place").applyInPandas(add, TOTALS), f"totals-{sweep}")


def fit(pairs: DataFrame, parts: int, scratch: Scratch) -> tuple[Model, list[DataFrame]]:
    """Sample the seating of all pairs; the totals of each sweep. Discounts follow from how many
    pairs, and customers of the parent, occur once and twice."""
    row = pairs.agg(F.sum("once").alias("once"), F.sum("twice").alias("twice")).first()
    model, sweeps = Model(parts, discount_of(row.once or 0, row.twice or 0)), []
    for sweep in range(SWEEPS + 1):
        sweeps.append(sweep_once(pairs, sweeps[-1] if sweeps else None, model, sweep, scratch))
        names = ("words", "occurrences", "customers", "tables", "once", "twice")
        found = sweeps[-1].agg(*[F.sum(c).alias(c) for c in names]).first()
        if not sweep:
            model.vocabulary, model.customers = found.words or 0, found.occurrences or 0
            model.parent_discount = discount_of(found.once or 0, found.twice or 0)
        model.sweeps.append(Totals(found.customers or 0.0, found.tables or 0.0))
        if 0 < sweep < LAST[0]:
            scratch.remove(f"totals-{sweep - 1}")  # later sweeps and the scores need none so early
    return model, sweeps


LOOKUP = "part int, keys binary, times binary, logs binary"


def averages(model: Model, totals: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Weights of new tables in contexts, and probabilities without context, over the last sweeps."""
    return (np.mean([model.opening(totals[s][0]) for s in LAST], axis=0),
            np.mean([model.around(*totals[s][1:], s) for s in LAST], axis=0))


def word_scores(model: Model, sweeps: list[DataFrame]) -> DataFrame:
    """What each word adds to a text: as a word without context, and as context of a new pair."""
    def score(key, rows):
        opening, around = averages(model, totals_of(rows))
        times = unpack(rows.times.iloc[0], "<i8")
        logs = np.log10(around) + np.log10(opening / (STRENGTH + times))
        return pd.DataFrame([[model.parts + key[0], pack_keys(unpack(rows.nodes.iloc[0], "<u8")), rows.times.iloc[0], pack(logs.astype("<f4"))]],
                            columns=["part", "keys", "times", "logs"])

    rows = sweeps[LAST[0]]
    for sweep in LAST[1:]:
        rows = rows.union(sweeps[sweep])
    return rows.where("part is null").groupBy("place").applyInPandas(score, LOOKUP)


def pair_scores(model: Model, pairs: DataFrame, sweeps: list[DataFrame]) -> DataFrame:
    """What each pair adds to the scores of its two words."""
    def score(part, rows):
        part, totals = part.iloc[0], totals_of(rows)
        nodes, contexts, words, times = pairs_of(part)
        opening, around = averages(model, totals)
        new = opening[contexts] * around[words]
        seen = np.mean([times - model.discount * model.seated(part, totals, s)
                        + model.opening(totals[s][0])[contexts] * model.around(*totals[s][1:], s)[words] for s in LAST], axis=0)
        keys = pair_keys(nodes[contexts], nodes[words])
        order = np.argsort(keys)
        return pd.DataFrame([[part.part, pack_keys(keys[order]), pack(times[order].astype("<i8")), pack(np.log10(seen / new)[order].astype("<f4"))]],
                            columns=["part", "keys", "times", "logs"])

    rows = sweeps[LAST[0] - 1]
    for sweep in LAST:
        rows = rows.union(sweeps[sweep])
    return pairs.groupBy("part").cogroup(rows.where("part is not null").groupBy("part")).applyInPandas(score, LOOKUP)


def most_frequent(scores: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, counts and scores of the most frequent words or pairs, by hash; ``most`` at most."""
    def steps(times: bytes) -> np.ndarray:
        return np.floor(8 * np.log2(np.maximum(unpack(times, "<i8"), 1))).astype(int)

    def count(batches):
        for batch in batches:
            for times in batch.times:
                yield pd.DataFrame(dict(zip(("step", "size"), np.unique(steps(times), return_counts=True))))

    sizes = sorted(scores.select("times").mapInPandas(count, "step long, size long").groupBy("step").agg(F.sum("size")).collect(),
                   reverse=True)
    fitting = [row[0] for row, total in zip(sizes, np.cumsum([row[1] for row in sizes])) if total <= most]

    def pick(batches):
        for batch in batches:
            for row in batch.itertuples():
                kept = steps(row.times) >= min(fitting)
                yield pd.DataFrame([[pack_keys(unpack_keys(row.keys)[kept]), pack(unpack(row.times, "<i8")[kept]),
                                     pack(unpack(row.logs, "<f4")[kept])]], columns=["keys", "times", "logs"])

    rows = scores.select("keys", "times", "logs").mapInPandas(pick, "keys binary, times binary, logs binary").collect() if fitting else []
    keys = np.concatenate([np.zeros(0, U), *(unpack_keys(row["keys"]) for row in rows)])
    times, logs = (unpacked((row[c] for row in rows), kind) for c, kind in (("times", "<i8"), ("logs", "<f4")))
    order = np.argsort(keys)
    return keys[order], times[order], logs[order]


def found_in(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where ``wanted`` stand in the sorted ``keys``, and which of them do."""
    at = np.minimum(np.searchsorted(keys, wanted), max(0, len(keys) - 1))
    return at, keys[at] == wanted if len(keys) else np.zeros(len(wanted), bool)


def score_texts(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score) of every row of ``docs``.

    The model learns from the rows for which ``training`` is true. Scores are log10
    probabilities of the whole text and its end: ``score`` under the model, ``base_score`` under
    word frequencies with one added to each. Tokens are words between white space with A-Z in
    lower case. A null text counts as empty, and repeated rows keep a row each. For perplexity,
    take ten to the power of ``-score / n_tokens``.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(key).cast("string").alias("key"),
                        text_or_empty(text).alias("text"), training.alias("training"))
    parts = 1 + (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    scratch, kept = Scratch(spark), spark.conf.get(CLEANUP)
    spark.conf.set(CLEANUP, "true")
    try:
        pairs = scratch.stored(pair_counts(texts.where("training").select("text"), parts), "pairs", parts)
        model, sweeps = fit(pairs, parts, scratch)
        lookup = stored(word_scores(model, sweeps).union(pair_scores(model, pairs, sweeps)), "word-scores", parts)
    finally:
        spark.conf.set(CLEANUP, kept)
        scratch.remove()
    of_words = F.col("part") >= parts
    shared = spark.sparkContext.broadcast((most_frequent(lookup.where(of_words), SENT_WORDS),
                                           most_frequent(lookup.where(~of_words), SENT_PAIRS)))
    smooth = float(np.log10(model.customers + model.vocabulary + 1))
    unseen = float(np.log10(np.mean([model.around(np.zeros(1), np.zeros(1), s) for s in LAST])))

    def send(batches):
        """Sums over the words at hand of a block of texts, and what is to be looked up elsewhere."""
        (frequent, times, logs), (frequent_pairs, _, more) = shared.value
        base = np.log10(times + 1.0) - smooth
        block, names, sums, asked, size = None, [], [], [], 0

        def rows():
            own = int(mixed(np.array([block], U))[0] >> U(44))
            out = [(-1 - own, block, None, None, pack(np.concatenate(sums, axis=1)), names)]
            out += [(part, block, keys, at, None, None) for part, keys, at in dealt(*map(np.concatenate, zip(*asked)))]
            return pd.DataFrame(out, columns=["part", "block", "keys", "at", "sums", "names"])

        for batch in batches:
            column = batch.text.tolist()
            for part in in_groups(column):
                block = int(batch.row.iloc[part.start]) if block is None else block
                owner, found, contexts = tokens(column[part])
                at, known = found_in(frequent, found.view(U))
                o, at, many = owner[known], at[known], part.stop - part.start
                sums.append(np.stack([np.bincount(owner, minlength=many), np.bincount(o, minlength=many),
                                      np.bincount(o, base[at], many), np.bincount(o, logs[at].astype(float), many)]))
                keys = pair_keys(contexts, found)
                at, sent = found_in(frequent_pairs, keys)
                sums[-1][3] += np.bincount(owner[sent], more[at[sent]], many)
                owner = (owner + len(names)).astype("<i4")
                rare = found[~known]
                asked.append((pair_place(contexts[~sent], found[~sent], parts), keys[~sent], owner[~sent]))
                asked.append((parts + place(rare, parts), rare.view(U), owner[~known]))
                names += batch.key.iloc[part].tolist()
                size += len(found)
                if size > HELD_COUNTS:
                    yield rows()
                    block, names, sums, asked, size = None, [], [], [], 0
        if names:
            yield rows()

    def look_up(key, model_rows, sent):
        if not len(sent) or key[0] < 0:
            return sent[["block", "at", "sums", "names"]]
        keys, logs = np.concatenate([np.zeros(0, U), *map(unpack_keys, model_rows["keys"])]), unpacked(model_rows.logs, "<f4")
        out = []
        for row in sent.itertuples():
            at, known = found_in(keys, unpack(row.keys, "<u8"))
            texts, owner = np.unique(unpack(row.at, "<i4"), return_inverse=True)
            o, at, sums = owner[known], at[known], np.zeros((4, len(texts)))
            sums[3] = np.bincount(o, logs[at], len(texts))
            if key[0] >= parts:
                missing = np.bincount(owner[~known], minlength=len(texts))
                times = unpacked(model_rows.times, "<i8")
                sums[1] = np.bincount(o, minlength=len(texts))
                sums[2] = np.bincount(o, np.log10(times[at] + 1.0), len(texts)) - smooth * (sums[1] + missing)
                sums[3] += unseen * missing
            out.append((row.block, pack(texts), pack(sums), None))
        return pd.DataFrame(out, columns=["block", "at", "sums", "names"])

    def total(rows):
        whole = rows["names"].notna()
        own = rows[whole].iloc[0]
        sums = unpack(own.sums).reshape(4, -1).copy()
        for row in rows[~whole].itertuples():
            sums[:, unpack(row.at, "<i4")] += unpack(row.sums).reshape(4, -1)
        return pd.DataFrame({"key": list(own["names"]), "n_tokens": sums[0].astype(np.int64), "n_known": sums[1].astype(np.int64),
                             "base_score": sums[2], "score": sums[3]})

    sent = texts.select("row", "key", "text").mapInPandas(
        send, "part int, block long, keys binary, at binary, sums binary, names array<string>")
    lookup = lookup.withColumn("times", F.when(of_words, F.col("times")))
    scores = (lookup.groupBy("part").cogroup(sent.groupBy("part"))
              .applyInPandas(look_up, "block long, at binary, sums binary, names array<string>")
              .groupBy("block").applyInPandas(total, "key string, n_tokens long, n_known long, base_score double, score double"))
    return scores.select(F.col("key").cast(docs.schema[key].dataType).alias(key), "n_tokens", "n_known", "base_score", "score",
                         F.lit(model.customers).cast("long").alias("train_tokens"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a seventh of them is kept out of the model's training."""
    held_out = in_part("doc_id", 7, 2)
    scores = score_texts(read_documents(spark, tables_dir), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")

"""How far the sources of each language differ in the words they use.

Every source of a language gives each word of the language a share, smoothed so that none is
zero. Two sources are as far apart as their shares differ in sum. The words lie in an index by
word, with the sources that have it. A source goes through its own words in this index and adds
up, in one row with a place for each other source, how these sources' shares differ from its own.
No pair of entries ever leaves a task. Words that a source lacks are not visited: they all
have the same share, so they count in one go, and words that both sources have are put right.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.llm.batches import read_documents, stored
from feedlens.llm.spans import spans
from feedlens.operators.common import broadcast_if_small
from feedlens.operators.ranking import top_k_per_group

# A word counts in a language that has it in so many documents.
LEAST_DOCUMENTS = 30
# Added to every count, and the whole that shares are parts of.
ADDED, WHOLE = 5, 1_000_000_000
LISTED_TERMS = 50
# Words that a task counts before it passes them on, entries of the index in one block, and
# sources whose rows one task makes from a block.
HELD_TERMS, BLOCK_ENTRIES, ROW_SOURCES = 400_000, 1_000_000, 1_000

# Letters A-Z become small, bytes of other scripts stay, and all others end a word.
LETTERS = bytes(b | 32 if chr(b).isalpha() and b < 128 else b if b > 127 else 32 for b in range(256))


def term_counts(texts: DataFrame) -> DataFrame:
    """(lang, source, term, count, docs): occurrences of each word and documents that have it. A
    word may have several rows, since tasks pass on what they hold from time to time."""
    def count(batches):
        held: dict = defaultdict(lambda: (Counter(), Counter()))

        def rows():
            for (lang, source), (times, docs) in held.items():
                if not times:
                    continue
                yield pd.DataFrame({"lang": lang, "source": source, "term": [t.decode() for t in times],
                                    "count": list(times.values()), "docs": [docs[t] for t in times]})
            held.clear()

        for batch in batches:
            for key, own in batch.groupby(["lang", "source"]):
                times, docs = held[key]
                for text in own.text:
                    found = text.encode().translate(LETTERS).split()
                    times.update(found)
                    docs.update(set(found))
            if sum(len(times) for times, _ in held.values()) > HELD_TERMS:
                yield from rows()
        yield from rows()

    return texts.mapInPandas(count, "lang string, source string, term string, count long, docs long")


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a count, in parts of ``WHOLE``, rounded down, and 1."""
    wide = lambda x: x.cast("decimal(19,0)")
    parts = F.call_function("div", WHOLE * wide(count + ADDED), F.nullif(wide(total + ADDED * terms), F.lit(0)))
    return 1 + F.coalesce(parts, F.lit(0))


def distances(values: np.ndarray, points: np.ndarray) -> np.ndarray:
    """The sum of the distances of all values from each point."""
    values = np.sort(values)
    sums = np.concatenate([[0], np.cumsum(values)])
    below = np.searchsorted(values, points)
    return points * (2 * below - len(values)) + sums[-1] - 2 * sums[below]


def peer_rows(key: tuple, entries: pd.DataFrame, groups: pd.DataFrame) -> pd.DataFrame:
    """For the sources of one part, what a block of words adds to the difference from each source.

    The row of one source and that of the other, added up and halved, are the difference. So
    words that one source alone has count twice in its own row, and the others once in both."""
    groups = groups.sort_values("at")
    none, parts, size = groups.none.to_numpy(), groups.parts.iloc[0], len(groups)
    entries = entries.assign(term=pd.factorize(entries.term)[0]).sort_values(["term", "at"])
    at, shares, terms = (entries[c].to_numpy(np.int64) for c in ("at", "share", "term"))
    starts = np.searchsorted(terms, np.arange(terms.max(initial=-1) + 2))
    order = np.argsort(at, kind="stable")
    edges = np.searchsorted(at[order], np.arange(size + 1))
    out = []
    for one in range(key[2], size, parts):
        own = order[edges[one]:edges[one + 1]]
        apart = np.abs(none[one] - none)
        row = 2 * (distances(shares[own], none) - len(own) * apart)
        if key[1] == 0:
            row += groups.terms.iloc[0] * apart
        found = spans(starts[terms[own]], starts[terms[own] + 1])
        mine, peers, theirs = np.repeat(shares[own], starts[terms[own] + 1] - starts[terms[own]]), at[found], shares[found]
        both = np.abs(mine - theirs) - np.abs(mine - none[peers]) - np.abs(none[one] - theirs) + apart[peers]
        row += np.rint(np.bincount(peers, both, size)).astype(np.int64)  # sums of whole numbers far below 2**53
        out.append((key[0], one, row))
    return pd.DataFrame(out, columns=["lang", "one", "row"])


def source_divergence(docs: DataFrame) -> DataFrame:
    """(lang, source, part, item, value, rank): part ``pair`` has all other sources of the language,
    the most different first, and part ``term`` the up to 50 words that a source has more of than
    its language, by how much.

    Null texts, languages and sources count as empty text. Words are runs of letters A-Z, in either
    case, and of characters beyond ASCII. A source without words takes part like any other; in a
    language without words all differences are 0. Repeated rows count each, other columns do not
    matter, and an empty table gives no rows. The pairs of a language grow with the square of its
    sources, as the result does."""
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    word = Window.partitionBy("lang", "term")
    used = stored(
        term_counts(texts).repartition("lang", "term").groupBy("lang", "term", "source")
        .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
        .withColumns({"in_docs": F.sum("docs").over(word), "in_lang": F.sum("count").over(word)})
        .where(F.col("in_docs") >= LEAST_DOCUMENTS).select("lang", "source", "term", "count", "in_lang"), "source-terms")

    langs = used.select("lang", "term", "in_lang").distinct().groupBy("lang").agg(
        F.count("*").alias("terms"), F.sum("in_lang").alias("in_lang"))
    sizes = used.groupBy("lang", "source").agg(F.sum("count").alias("total"), F.count("*").alias("entries"))
    groups = (texts.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
              .na.fill(0, ["total", "entries", "terms", "in_lang"]))
    lang = Window.partitionBy("lang")
    groups = stored(groups.withColumns({
        "at": F.row_number().over(lang.orderBy("source")) - 1, "none": share(F.lit(0), F.col("total"), F.col("terms")),
        "blocks": F.ceil(F.sum("entries").over(lang) / BLOCK_ENTRIES), "parts": F.ceil(F.count("*").over(lang) / ROW_SOURCES)}), "sources")

    known = broadcast_if_small(groups.toDF(*groups.columns).drop("in_lang", "entries", "none"))
    entries = used.join(known, ["lang", "source"]).withColumn("share", share(F.col("count"), F.col("total"), F.col("terms")))

    wholes = langs.select("lang", F.col("in_lang").alias("whole"))
    over = entries.join(broadcast_if_small(wholes), "lang").withColumn(
        "value", F.col("share") - share(F.col("in_lang"), F.col("whole"), F.col("terms")))
    top = top_k_per_group(over.where("value > 0").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"),
                          ["lang", "source"], [("value", "desc"), ("item", "asc")], LISTED_TERMS)

    each = lambda n: F.explode(F.sequence(F.lit(0), F.greatest(F.col(n), F.lit(1)).cast("int") - 1))
    blocks = entries.select("lang", F.pmod(F.hash("term"), F.greatest("blocks", F.lit(1))).cast("int").alias("block"),
                            each("parts").alias("part"), "at", "term", "share")
    peers = groups.withColumn("block", each("blocks")).withColumn("part", each("parts"))
    keys = ["lang", "block", "part"]
    rows = (blocks.groupBy(*keys).cogroup(peers.select(*keys, "at", "none", "terms", "parts").groupBy(*keys))
            .applyInPandas(peer_rows, "lang string, one int, row array<long>"))
    rows = rows.select("lang", "one", F.posexplode("row").alias("other", "value")).where("one <> other")
    names = groups.select("lang", "at", "source")
    pairs = (rows.union(rows.select("lang", "other", "one", "value")).groupBy("lang", "one", "other")
             .agg(F.call_function("div", F.sum("value"), F.lit(2)).alias("value"))
             .join(broadcast_if_small(names.toDF("lang", "one", "source")), ["lang", "one"])
             .join(broadcast_if_small(names.toDF("lang", "other", "item")), ["lang", "other"]))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
    return pairs.union(top.select(pairs.columns))


def document_source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of the documents differ, and in which words."""
    return source_divergence(read_documents(spark, tables_dir))

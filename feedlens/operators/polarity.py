"""Sentiment from a word list in which words also change the words after them.

Each scored word counts as strongly as the words before it say: "really good" is more than
"good", "never good" is its opposite. A text's polarity is the mean over its scored words.
"""

from __future__ import annotations

import json
import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import pre_stop_word_clean
from feedlens.operators.cleaning import MAX_INLINE_WORDS, label_of

# Factors in hundredths of everyday words that a list may lack; its own entries come first.
DEFAULT_INTENSITY = {"no": -50, "not": -50, "very": 130}
# A factor reaches over this many words that are not scored, as in "not a good idea".
REACH = 2

_ENTRY = "struct<p: bigint, i: bigint>"


def _rows(word_list: DataFrame) -> DataFrame:
    """(word, p, i) of the list and of the default words that it lacks."""
    spark = word_list.sparkSession
    own = word_list.where("word is not null").select(
        "word", F.coalesce("polarity", F.lit(0)).cast("bigint").alias("p"),
        F.coalesce("intensity", F.lit(100)).cast("bigint").alias("i"))
    more = spark.createDataFrame([(w, 0, i) for w, i in DEFAULT_INTENSITY.items()], "word string, p bigint, i bigint")
    return own.union(more.join(own, "word", "left_anti"))


def _looked_up(words: Column, rows: list) -> Column:
    """The entry of every word, null for others. The list becomes a constant of the plan: small
    maps, chosen by a word's checksum, so that a look-up reads a few entries only."""
    parts: list[dict] = [{} for _ in range(max(1, len(rows) // 4))]
    for word, p, i in rows:
        parts[zlib.crc32(word.encode()) % len(parts)][word] = {"p": p, "i": i}
    table = F.from_json(F.lit(json.dumps(parts)), f"array<map<string, {_ENTRY}>>")
    return F.transform(words, lambda w: F.try_element_at(F.get(table, (F.crc32(w) % len(parts)).cast("int")), w))


def _joined(df: DataFrame, rows: DataFrame, words: Column) -> DataFrame:
    """``df`` with the entries of its words, by a join with a list of any size."""
    df = df.withColumn("_row", F.monotonically_increasing_id())
    each = df.select("_row", F.posexplode(words).alias("at", "word")).join(rows, "word", "left")
    entries = each.groupBy("_row").agg(F.array_sort(F.collect_list(F.struct(
        "at", F.when(F.col("p").isNotNull(), F.struct("p", "i")).alias("entry")))).alias("_entries"))
    return (df.join(entries, "_row", "left")
            .withColumn("_entries", F.transform("_entries", lambda x: x["entry"])).drop("_row"))


def _mean_polarity(entries: Column) -> Column:
    """Go through the words with the factor that is pending and for how many words it still holds."""
    state = lambda factor, left, total, scored: F.struct(
        factor.cast("double").alias("factor"), left.cast("int").alias("left"),
        total.cast("double").alias("total"), scored.cast("int").alias("scored"))

    def step(now: Column, entry: Column) -> Column:
        p, i = F.coalesce(entry["p"], F.lit(0)), F.coalesce(entry["i"], F.lit(100))
        worth = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), p / 100 * now["factor"]))
        ends = (p != 0) | (now["left"] <= 0)
        factor = F.when(ends, F.lit(1.0)).otherwise(now["factor"])
        return state(F.when(i != 100, F.when(p != 0, F.lit(1.0)).otherwise(now["factor"]) * i / 100).otherwise(factor),
                     F.when(i != 100, F.lit(REACH)).when(ends, F.lit(0)).otherwise(now["left"] - 1),
                     now["total"] + worth, now["scored"] + (p != 0).cast("int"))

    start = state(F.lit(1.0), F.lit(0), F.lit(0.0), F.lit(0))
    return F.aggregate(entries, start, step,
                       lambda end: F.when(end["scored"] > 0, end["total"] / end["scored"]).otherwise(F.lit(0.0)))


def label_polarity(df: DataFrame, word_list: DataFrame, text: str = "text") -> DataFrame:
    """Add ``polarity``, from -1 to 1, and ``label``: positive above zero, negative below, else neutral.

    ``word_list`` has ``word``, ``polarity`` and ``intensity`` in hundredths. Stop words stay in
    the text, since "not" and "very" are among them. A null text and one without scored words are
    neutral."""
    words = F.split(pre_stop_word_clean(F.coalesce(F.col(text), F.lit(""))), " ", -1)
    rows = _rows(word_list)
    small = rows.limit(MAX_INLINE_WORDS + 1).collect()
    if len(small) <= MAX_INLINE_WORDS:
        scored = df.withColumn("_entries", _looked_up(words, small))
    else:
        scored = _joined(df, rows, words)
    return scored.withColumn("polarity", _mean_polarity(F.col("_entries"))).drop("_entries") \
        .withColumn("label", label_of(F.col("polarity")))

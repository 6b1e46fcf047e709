"""Words of received text lines: splitting, filtering, counting and windows.

Everything here is stateless or a single aggregate, so the same function serves a
batch of lines and a line stream (where the aggregate becomes checkpointed state)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import split_words, trend_tokens
from feedlens.operators.ranking import top_k_per_group


def line_words(lines: DataFrame, text: str = "value", *keep: str) -> DataFrame:
    """One row per word (split on single spaces, empties kept) with its position."""
    return lines.select(*keep, F.posexplode(split_words(F.col(text))).alias("pos", "word")) \
        .withColumn("pos", F.col("pos").cast("int"))


def filter_words(words: DataFrame, prefix: str | None = None, min_length: int = 3,
                 column: str = "word") -> DataFrame:
    """Keep words with the case-sensitive ``prefix`` and at least ``min_length`` code points."""
    cond = F.char_length(F.col(column)) >= F.lit(min_length)
    if prefix:
        cond = cond & F.col(column).startswith(prefix)
    return words.where(cond)


def word_counts(words: DataFrame, column: str = "word") -> DataFrame:
    """Occurrences per exact word (unordered); partial aggregation before the shuffle."""
    return words.groupBy(column).agg(F.count(F.lit(1)).alias("count"))


def timestamped_words(lines: DataFrame, min_length: int = 3, ts: str = "arrived_at") -> DataFrame:
    """Words of at least ``min_length`` code points with the line id, position and time."""
    words = line_words(lines, "value", "line_id", F.col(ts).alias("ts"))
    return filter_words(words, None, min_length).select("line_id", "pos", "word", "ts")


def windowed_counts(rows: DataFrame, ts: str, key: str, size: str, slide: str,
                    count_name: str = "count") -> DataFrame:
    """Rows per (sliding window, key). Windows are [start, start + size) with starts
    on multiples of ``slide`` since the epoch."""
    out = rows.groupBy(F.window(F.col(ts), size, slide).alias("w"), F.col(key)) \
        .agg(F.count(F.lit(1)).alias(count_name))
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      key, count_name)


def window_members(rows: DataFrame, ts: str, key: str, size: str = "10 seconds",
                   slide: str = "5 seconds") -> DataFrame:
    """Distinct (window, key) pairs, the count dropped."""
    return windowed_counts(rows, ts, key, size, slide).select("window_start", "window_end", key)


def top_words_per_window(counts: DataFrame, k: int = 3) -> DataFrame:
    """The k most frequent words of each window, ties by word, ranked from 1."""
    ranked = top_k_per_group(counts, ["window_start"], [("count", "desc"), ("word", "asc")], k)
    return ranked.select("window_start", "window_end", F.col("rank").cast("int"), "word", "count")


def token_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    """Trend-token occurrences (unordered)."""
    tokens = texts.select(F.explode(trend_tokens(F.col(text))).alias("token"))
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("count"))


def trend_token_rows(df: DataFrame, key: str = "_id", text: str = "text") -> DataFrame:
    """One row per trend token of each text, with its position among kept tokens."""
    return df.select(key, F.posexplode(trend_tokens(F.col(text))).alias("pos", "token")) \
        .withColumn("pos", F.col("pos").cast("int"))

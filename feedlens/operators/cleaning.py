"""Text cleaning and sentiment labelling of post texts.

Stop words and the lexicon are bounded lookup tables. When they fit (checked), they
travel inside the plan as an IN-set and a map literal, so each post is cleaned and
scored within its own task without any shuffle. Larger tables take the join path:
words are exploded with their position, joined by shuffle, and regrouped per post.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import pre_stop_word_clean, remove_stop_words
from feedlens.operators.common import bounded_pairs, bounded_values

POSITIVE, NEGATIVE, NEUTRAL = "positive", "negative", "neutral"

# Largest lookup that is inlined into the plan as a literal.
MAX_INLINE_WORDS = 20_000


def _drop_stop_words_by_join(df: DataFrame, text: str, stop_words: DataFrame, out: str) -> DataFrame:
    words = df.select("*", F.posexplode(F.split(F.col(text), " ", -1)).alias("_pos", "_w"))
    words = words.where(F.col("_w") != "")
    stops = stop_words.select(F.col("word").alias("_w")).distinct()
    kept = words.join(stops, "_w", "left_anti")
    regrouped = kept.groupBy("_key").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_pos", "_w"))),
                                 lambda s: s["_w"]), " ").alias(out))
    base = df.drop(out) if out in df.columns else df
    return (base.join(regrouped, "_key", "left")
            .withColumn(out, F.coalesce(F.col(out), F.lit(""))))


def drop_stop_words(df: DataFrame, text: str, stop_words: DataFrame, out: str,
                    key: str = "_id") -> DataFrame:
    """Add column ``out``: ``text`` without empty words and stop words, repeats kept."""
    words = bounded_values(stop_words, "word", MAX_INLINE_WORDS)
    if words is not None:
        return df.withColumn(out, remove_stop_words(F.col(text), words))
    keyed = df.withColumn("_key", F.col(key))
    return _drop_stop_words_by_join(keyed, text, stop_words, out).drop("_key")


def clean_texts(df: DataFrame, stop_words: DataFrame, text: str = "text",
                out: str = "clean_text", key: str = "_id") -> DataFrame:
    """Add ``out``: the fully cleaned text (emoji, links, mentions, punctuation,
    spacing and case, then stop words)."""
    staged = df.withColumn("_pre", pre_stop_word_clean(F.col(text)))
    return drop_stop_words(staged, "_pre", stop_words, out, key).drop("_pre")


def label_of(polarity: Column) -> Column:
    """'positive' above zero, 'negative' below, 'neutral' at exactly zero."""
    return (F.when(polarity > 0, F.lit(POSITIVE)).when(polarity < 0, F.lit(NEGATIVE))
            .otherwise(F.lit(NEUTRAL)))


def _polarity_from_map(clean: Column, pairs) -> Column:
    lookup = F.create_map(*[x for k, v in pairs for x in (F.lit(k), F.lit(int(v)))])
    scores = F.filter(F.transform(F.split(clean, " ", -1), lambda w: F.try_element_at(lookup, w)),
                      lambda s: s.isNotNull())
    total = F.aggregate(scores, F.lit(0).cast("bigint"), lambda acc, s: acc + s)
    return F.when(F.size(scores) > 0, total.cast("double") / F.size(scores)).otherwise(F.lit(0.0))


def score_texts(df: DataFrame, lexicon: DataFrame, clean: str = "clean_text",
                key: str = "_id") -> DataFrame:
    """Add ``polarity`` (mean lexicon score, in hundredths, of the matching words; 0
    without a match) and ``label``. Every occurrence of a word counts."""
    pairs = bounded_pairs(lexicon, "word", "score", MAX_INLINE_WORDS)
    if pairs:
        scored = df.withColumn("polarity", _polarity_from_map(F.col(clean), pairs))
    elif pairs is not None:
        scored = df.withColumn("polarity", F.lit(0.0))
    else:
        words = df.select(F.col(key).alias("_key"), F.explode(F.split(F.col(clean), " ", -1)).alias("word"))
        matched = words.join(lexicon.select("word", "score"), "word", "inner")
        means = matched.groupBy("_key").agg(F.avg("score").alias("_mean"))
        scored = (df.join(means, df[key] == means["_key"], "left")
                  .withColumn("polarity", F.coalesce(F.col("_mean"), F.lit(0.0)))
                  .drop("_key", "_mean"))
    return scored.withColumn("label", label_of(F.col("polarity")))


def label_sentiment(df: DataFrame, lexicon: DataFrame, stop_words: DataFrame,
                    text: str = "text", key: str = "_id", scorer=None) -> DataFrame:
    """Clean, score and label each row. ``scorer`` may be a caller's pandas UDF of the
    cleaned text returning a polarity; it replaces the lexicon mean."""
    cleaned = clean_texts(df, stop_words, text, "clean_text", key)
    if scorer is not None:
        scored = cleaned.withColumn("polarity", scorer(F.col("clean_text")).cast("double"))
        return scored.withColumn("label", label_of(F.col("polarity")))
    return score_texts(cleaned, lexicon, "clean_text", key)


def label_shares(labelled: DataFrame, group: list[str]) -> DataFrame:
    """Rows and share of each label within each group (three labels at most per group)."""
    from pyspark.sql import Window
    counts = labelled.groupBy(*group, "label").agg(F.count(F.lit(1)).alias("posts"))
    total = F.sum("posts").over(Window.partitionBy(*group))
    return counts.withColumn("share", F.col("posts").cast("double") / total)

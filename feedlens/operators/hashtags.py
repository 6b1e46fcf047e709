"""Hashtag occurrences, counts and leaders per place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.text import extract_hashtags
from feedlens.functions.timeparts import hour_start, utc_date
from feedlens.operators.posts import distinct_posts, drop_missing, unique_fields
from feedlens.operators.ranking import top_k_per_group

# Groups into which the uses of one tag are dealt before they are counted.
SPREAD_SALTS = 16


def tag_rows(df: DataFrame, *keep: str, text: str = "text") -> DataFrame:
    """One row per hashtag occurrence, with ``pos`` and the ``keep`` columns."""
    return df.select(*keep, F.posexplode(extract_hashtags(F.col(text))).alias("pos", "hashtag"))


def post_hashtags(posts: DataFrame) -> DataFrame:
    """Every hashtag occurrence of every distinct post, in text order."""
    return tag_rows(distinct_posts(posts, "text"), "_id").select(
        "_id", F.col("pos").cast("int").alias("pos"), "hashtag")


def tag_tallies(tagged_posts: DataFrame) -> DataFrame:
    """Unordered occurrences per tag. Partial aggregation before the shuffle keeps a
    very frequent tag from landing whole on one task."""
    tags = tagged_posts.select(F.explode(extract_hashtags(F.col("text"))).alias("hashtag"))
    return tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("num"))


def hashtag_counts(posts: DataFrame, originals_only: bool = True) -> DataFrame:
    """Occurrences of each hashtag, most used first."""
    p = unique_fields(posts, text="text", original=F.col("retweeted_status").isNull())
    if originals_only:
        p = p.where(F.col("original"))
    return tag_tallies(p).orderBy(F.col("num").desc(), F.col("hashtag").asc())


def hashtag_hourly_counts(posts: DataFrame) -> DataFrame:
    """Occurrences per (UTC clock hour, hashtag) over all distinct posts."""
    p = distinct_posts(posts, "created_at", "text").where(F.col("created_at").isNotNull())
    tags = p.select(hour_start("created_at").alias("hour_start"),
                    F.explode(extract_hashtags(F.col("text"))).alias("hashtag"))
    out = tags.groupBy("hour_start", "hashtag").agg(F.count(F.lit(1)).alias("num"))
    return out.orderBy(F.col("hour_start").asc(), F.col("num").desc(), F.col("hashtag").asc())


def place_hashtag_leaders(posts: DataFrame) -> DataFrame:
    """For every place, its most used tag (ties to the smallest tag) and that tag's
    share of the place's tag occurrences.

    Two aggregates: (place, tag) counts with map-side combine, then one row per place
    chosen with ``min_by`` over (-num, tag); no window sort of a hot place is needed."""
    geo = drop_missing(unique_fields(posts, place_name="place.name", text="text"), "place_name")
    tags = geo.select("place_name", F.explode(extract_hashtags(F.col("text"))).alias("hashtag"))
    per_tag = tags.groupBy("place_name", "hashtag").agg(F.count(F.lit(1)).alias("num"))
    best = per_tag.groupBy("place_name").agg(
        F.min_by(F.struct("hashtag", "num"), F.struct(-F.col("num"), F.col("hashtag"))).alias("b"),
        F.sum("num").alias("total"))
    out = best.select("place_name", F.col("b.hashtag").alias("hashtag"),
                      F.col("b.num").alias("num"),
                      (F.col("b.num").cast("double") / F.col("total").cast("double")).alias("share"))
    return out.orderBy(F.col("num").desc(), F.col("place_name").asc())


def compare_hashtags(flagged: DataFrame) -> DataFrame:
    """Tag counts of all geolocated posts beside those of a sample of them.

    ``flagged`` has ``text`` and a boolean ``sampled``. Both counts come from one
    explode and one aggregate, so the sample is never joined back to the texts."""
    tags = flagged.select(F.col("sampled"), F.explode(extract_hashtags(F.col("text"))).alias("hashtag"))
    out = tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("num"),
                                      F.count_if(F.col("sampled")).alias("sample_num"))
    return out.orderBy(F.col("num").desc(), F.col("hashtag").asc())


def geolocated_texts(posts: DataFrame) -> DataFrame:
    """Distinct geolocated posts reduced to ``_id``, place name and text."""
    return drop_missing(unique_fields(posts, place_name="place.name", text="text"), "place_name")


def hashtag_first_seen(posts: DataFrame, spread: str = "1 hour") -> DataFrame:
    """For every hashtag: the first post using it (earliest creation time, ties by
    ``_id``), its author and time, and how many occurrences fall within ``spread``
    of that first use, counting the first.

    The first use is one row per tag from a ``min_by`` aggregate (combined on each
    task). The spread count joins every occurrence to its tag's first-use row. Tags are
    salted for that: occurrences meet a copy of the row in one of ``SPREAD_SALTS`` groups
    and are counted there, so a tag with a large share of them is no single task's work."""
    p = unique_fields(posts, created_at="created_at", text="text", screen_name="user.screen_name")
    tags = p.where(F.col("created_at").isNotNull()).select(
        "_id", "created_at", "screen_name", F.explode(extract_hashtags(F.col("text"))).alias("hashtag"))
    first = tags.groupBy("hashtag").agg(
        F.min_by(F.struct("created_at", "_id", "screen_name"),
                 F.struct("created_at", "_id")).alias("f"))
    first = first.select("hashtag", F.col("f.created_at").alias("first_at"),
                         F.col("f._id").alias("first_id"), F.col("f.screen_name").alias("first_author"))
    window_end = F.col("first_at") + F.expr(f"INTERVAL {spread}")
    salts = F.explode(F.sequence(F.lit(0), F.lit(SPREAD_SALTS - 1)))
    salted = tags.select("hashtag", "created_at", F.pmod(F.hash("_id"), F.lit(SPREAD_SALTS)).alias("salt"))
    joined = salted.join(first.select("hashtag", "first_at", salts.alias("salt")), ["hashtag", "salt"])
    parts = joined.groupBy("hashtag", "salt").agg(
        F.count_if(F.col("created_at") < window_end).alias("first_hour_uses"),
        F.count(F.lit(1)).alias("uses"))
    counts = parts.groupBy("hashtag").agg(
        F.sum("first_hour_uses").alias("first_hour_uses"), F.sum("uses").alias("uses"))
    out = first.join(counts, "hashtag", "inner")
    return out.select("hashtag", "first_at", "first_id", "first_author", "first_hour_uses", "uses") \
        .orderBy(F.col("first_at"), F.col("hashtag"))


def windowed_tag_counts(posts: DataFrame, size: str = "10 minutes", slide: str = "5 minutes") -> DataFrame:
    """Hashtag occurrences per sliding window of creation time over a post stream (or
    table). Repeated posts are dropped first; on a stream that is keyed state on
    ``_id`` kept across micro-batches and restarts."""
    if posts.isStreaming:
        unique = posts.dropDuplicates(["_id"])
    else:
        unique = distinct_posts(posts, "created_at", "text")
    tags = unique.where(F.col("created_at").isNotNull()).select(
        F.window("created_at", size, slide).alias("w"),
        F.explode(extract_hashtags(F.col("text"))).alias("hashtag"))
    counts = tags.groupBy("w", "hashtag").agg(F.count(F.lit(1)).alias("num"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "hashtag", "num")


def hashtag_pairs(posts: DataFrame) -> DataFrame:
    """How many original posts hold both of two different hashtags, most first.

    The pairs are made inside each post, whose tags are few, and are summed on each task before
    the shuffle; posts are never joined to each other."""
    originals = unique_fields(posts, text="text", original=F.col("retweeted_status").isNull()).where("original")
    tags = originals.select(F.array_distinct(extract_hashtags(F.col("text"))).alias("tags")).where(F.size("tags") > 1)
    firsts = tags.select("tags", F.explode("tags").alias("hashtag_a"))
    pairs = firsts.select("hashtag_a", F.explode("tags").alias("hashtag_b")).where("hashtag_a < hashtag_b")
    out = pairs.groupBy("hashtag_a", "hashtag_b").agg(F.count(F.lit(1)).alias("posts"))
    return out.orderBy(F.col("posts").desc(), "hashtag_a", "hashtag_b")


def daily_rising_hashtags(posts: DataFrame, k: int = 10) -> DataFrame:
    """Per UTC day the ``k`` hashtags whose uses grew most over the calendar day before.

    A day's count of a tag is added to that day and, as the count before, to the next one, so
    one sum compares both and a day without the tag counts as zero. The first day of all posts
    has nothing before it and gives no rows."""
    p = unique_fields(posts, day=utc_date("created_at"), text="text").where(F.col("day").isNotNull())
    uses = p.select("day", F.explode(extract_hashtags(F.col("text"))).alias("hashtag")) \
        .groupBy("day", "hashtag").agg(F.count(F.lit(1)).alias("uses"))
    none = F.lit(0).cast("long")
    same_day = uses.select("day", "hashtag", F.col("uses").alias("num"), none.alias("num_before"))
    next_day = uses.select(F.date_add("day", 1), "hashtag", none, "uses")
    days = same_day.union(next_day).groupBy("day", "hashtag").agg(
        F.sum("num").alias("num"), F.sum("num_before").alias("num_before"))
    first = posts.select(F.min(utc_date("created_at"))).scalar()
    rises = days.withColumn("rise", F.col("num") - F.col("num_before")).where((F.col("rise") > 0) & (F.col("day") > first))
    top = top_k_per_group(rises, ["day"], [("rise", "desc"), ("hashtag", "asc")], k)
    return top.select("day", F.col("rank").cast("int"), "hashtag", "num", "num_before", "rise").orderBy("day", "rank")

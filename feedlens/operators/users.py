"""Author rankings: activity, retweets received, reach and retweet ratio.

Every count is over distinct posts. Aggregates run before the join, so the join
sees one row per author on each side and hot authors cannot skew it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.numeric import ratio
from feedlens.operators.posts import unique_fields
from feedlens.operators.ranking import top_k


def activity(posts: DataFrame, lang: str = "es") -> DataFrame:
    """Unordered user activity: authors with that account language, post count and the
    largest friend and follower counts seen."""
    kept = unique_fields(posts, lang="user.lang", screen_name="user.screen_name",
                         friends_count="user.friends_count", followers_count="user.followers_count")
    kept = kept.where((F.col("lang") == F.lit(lang)) & F.col("screen_name").isNotNull())
    return kept.groupBy("screen_name").agg(
        F.max("friends_count").alias("friends_count"),
        F.count(F.lit(1)).alias("tweets"),
        F.max("followers_count").alias("followers_count"))


def user_activity(posts: DataFrame, lang: str = "es") -> DataFrame:
    """Authors of one account language, most active first."""
    return activity(posts, lang).orderBy(F.col("tweets").desc(), F.col("screen_name").asc())


def retweets_received(posts: DataFrame) -> DataFrame:
    """Unordered retweet counts per original author, retweeters of any language."""
    kept = unique_fields(posts, screen_name="retweeted_status.user.screen_name")
    kept = kept.where(F.col("screen_name").isNotNull())
    return kept.groupBy("screen_name").agg(F.count(F.lit(1)).alias("retweeted"))


def retweet_counts(posts: DataFrame) -> DataFrame:
    """Retweets each original author received, most retweeted first."""
    return retweets_received(posts).orderBy(F.col("retweeted").desc(), F.col("screen_name").asc())


def reach(posts: DataFrame, lang: str = "es") -> DataFrame:
    """Unordered join of activity and retweets received on the exact screen name.
    Each side reads and de-duplicates only its own narrow columns, filtered at the
    scan, and meets the other as one row per author."""
    act = activity(posts, lang)
    rts = retweets_received(posts)
    return act.join(rts, "screen_name", "inner").select(
        "screen_name", "friends_count", "followers_count", "tweets", "retweeted")


def user_reach(posts: DataFrame, lang: str = "es") -> DataFrame:
    """Authors of one account language beside retweets received, most retweeted first."""
    return reach(posts, lang).orderBy(F.col("retweeted").desc(), F.col("screen_name").asc())


def retweet_ratio(posts: DataFrame, lang: str = "es") -> DataFrame:
    """Retweets received per post written, highest first."""
    out = reach(posts, lang).withColumn("ratio_tweet_retweeted", ratio("retweeted", "tweets"))
    return out.orderBy(F.col("ratio_tweet_retweeted").desc(), F.col("screen_name").asc())


def top_active_authors(posts: DataFrame, lang: str = "es", k: int = 10) -> DataFrame:
    """The k most active authors of one account language, ranked from 1."""
    return top_k(activity(posts, lang), [("tweets", "desc"), ("screen_name", "asc")], k)


def profile_summary(profiles: DataFrame) -> DataFrame:
    """Per exact profile id: number of rows, largest followers and total tweets."""
    return profiles.groupBy("id").agg(
        F.count(F.lit(1)).alias("profile_rows"),
        F.max("followers").alias("profile_followers"),
        F.max("total_tweets").alias("profile_total_tweets"))


def author_profile_activity(posts: DataFrame, profiles: DataFrame,
                            lang: str = "es") -> DataFrame:
    """Capture activity of each author beside the totals their profile reports."""
    act = activity(posts, lang).select("screen_name", "tweets", "followers_count")
    prof = profile_summary(profiles)
    joined = act.join(prof, act.screen_name == prof.id, "left")
    return joined.select(
        "screen_name", "tweets", "followers_count",
        F.coalesce(F.col("profile_rows"), F.lit(0)).cast("bigint").alias("profile_rows"),
        "profile_followers", "profile_total_tweets",
    ).orderBy(F.col("tweets").desc(), F.col("screen_name").asc())


def most_retweeted_posts(posts: DataFrame, k: int = 20) -> DataFrame:
    """The k original posts retweeted most often in the capture, with their author.

    Retweets are counted per embedded original id after removing repeated capture
    rows; a very popular original is combined on each task before the shuffle."""
    rts = unique_fields(posts, original_id="retweeted_status._id",
                        name="retweeted_status.user.screen_name")
    # Count per (original, author name) first, a hash aggregate over all retweets;
    # only those few rows per original then pick the name.
    per_name = rts.where(F.col("original_id").isNotNull()).groupBy("original_id", "name") \
        .agg(F.count(F.lit(1)).alias("n"))
    per_original = per_name.groupBy("original_id").agg(
        F.sum("n").alias("retweets"), F.max("name").alias("original_screen_name"))
    return top_k(per_original.where(F.col("original_id").isNotNull()),
                 [("retweets", "desc"), ("original_id", "asc")], k) \
        .select(F.col("rank").cast("int"), "original_id", "original_screen_name", "retweets")


def follower_growth(posts: DataFrame) -> DataFrame:
    """Followers each author gained or lost between their first and last post, biggest gain first.

    Posts of the same time are told apart by id, as text: the smallest counts as the first and the
    largest as the last. Both ends are aggregates, so an author with very many posts is combined on
    every task before the shuffle."""
    snaps = unique_fields(posts, at="created_at", screen_name="user.screen_name", followers="user.followers_count")
    snaps = snaps.where(F.col("at").isNotNull() & F.col("screen_name").isNotNull() & F.col("followers").isNotNull())
    snap = F.struct("at", "_id", "followers")
    ends = snaps.groupBy("screen_name").agg(F.count(F.lit(1)).alias("snapshots"), F.min(snap).alias("first"), F.max(snap).alias("last"))
    return ends.select(
        "screen_name", "snapshots", F.col("first.at").alias("first_at"), F.col("last.at").alias("last_at"),
        F.col("first.followers").alias("first_followers"), F.col("last.followers").alias("last_followers"),
        (F.col("last.followers") - F.col("first.followers")).alias("growth"),
    ).orderBy(F.col("growth").desc(), F.col("screen_name").asc())

"""Who retweets whom and when: how fast originals spread, whose audiences overlap and
how support moves between leading accounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.posts import unique_fields
from feedlens.operators.users import retweets_received
from feedlens.session import cut_lineage, new_work_dir

# Widths in microseconds of the time buckets in which a median is narrowed down: an hour,
# a second, and the exact time.
NARROWING = (3_600_000_000, 1_000_000, 1)

# Accounts of an original and time that one task pairs with as many others; a larger crowd is split.
CROWD = 250


def nth_times(times: DataFrame, places: DataFrame, key: str) -> DataFrame:
    """(key, at): of each key's times, that with the given ``place`` in order, from 1.

    ``times`` has the key and ``at`` in microseconds, ``places`` the key and its place. The
    times are counted per hour to find the hour that holds the place, then per second of
    that hour alone, then exactly. So no task sorts the times of a key that has very many:
    a step orders hours, at most 3,600 seconds, or the different times of one second."""
    found = places
    rows = times.select(key, "at")
    for width in NARROWING:
        bucket = F.floor(F.col("at") / width)
        counts = rows.groupBy(key, bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("count"))
        upto = F.sum("count").over(Window.partitionBy(key).orderBy("bucket"))
        counts = counts.withColumn("before", upto - F.col("count"))
        found = (counts.join(found.select(key, "place"), key)
                 .where((F.col("before") < F.col("place")) & (F.col("place") <= F.col("before") + F.col("count")))
                 .select(key, (F.col("place") - F.col("before")).alias("place"), "bucket"))
        if width > 1:
            rows = times.select(key, "at", bucket.alias("bucket")).join(found.select(key, "bucket"), [key, "bucket"])
    return found.select(key, F.col("bucket").alias("at"))


def cascade_timing(posts: DataFrame) -> DataFrame:
    """Per retweeted original: its author, retweets, the first and the median one (of an even
    number the earlier of the two in the middle) and the seconds between, most retweeted first."""
    rts = unique_fields(posts, original_id="retweeted_status._id", at=F.unix_micros("created_at"),
                        author="retweeted_status.user.screen_name")
    rts = cut_lineage(rts.where(F.col("original_id").isNotNull() & F.col("at").isNotNull()).drop("_id"))
    totals = rts.groupBy("original_id").agg(
        F.min("author").alias("author"), F.count(F.lit(1)).alias("retweets"), F.min("at").alias("first"))
    middle = totals.select("original_id", F.ceil(F.col("retweets") / 2).alias("place"))
    out = totals.join(nth_times(rts, middle, "original_id"), "original_id")
    return out.select(
        "original_id", "author", "retweets", F.timestamp_micros("first").alias("first_retweet_at"),
        F.timestamp_micros("at").alias("median_retweet_at"),
        ((F.col("at") - F.col("first")) / 1e6).alias("median_delay_s"),
    ).orderBy(F.col("retweets").desc(), F.col("original_id").asc())


def leading_accounts(posts: DataFrame, k: int) -> DataFrame:
    """The ``k`` most retweeted accounts, as ``leader``; few enough to be sent to every task."""
    top = retweets_received(posts).orderBy(F.col("retweeted").desc(), F.col("screen_name").asc()).limit(k)
    return F.broadcast(top.select(F.col("screen_name").alias("leader")))


def audience_overlap(posts: DataFrame, k: int = 40) -> DataFrame:
    """How many accounts retweet both of two leading accounts, for every pair that shares one.

    Every account brings the short list of leaders it retweets, and each pair in the list
    counts it once. So all overlaps come from one pass, and no audience is joined to
    another. A leader paired with itself counts its whole audience."""
    pairs = posts.select(F.col("user.screen_name").alias("account"),
                         F.col("retweeted_status.user.screen_name").alias("leader")).distinct()
    pairs = pairs.where(F.col("account").isNotNull()).join(leading_accounts(posts, k), "leader")
    lists = pairs.groupBy("account").agg(F.collect_set("leader").alias("leaders"))
    firsts = lists.select("leaders", F.explode("leaders").alias("author_a"))
    both = firsts.select("author_a", F.explode("leaders").alias("author_b")).where("author_a <= author_b")
    counts = cut_lineage(both.groupBy("author_a", "author_b").agg(F.count(F.lit(1)).alias("shared")))
    sizes = F.broadcast(counts.where("author_a = author_b").select(F.col("author_a").alias("author"), "shared"))
    out = (counts.where("author_a < author_b")
           .join(sizes.toDF("author_a", "audience_a"), "author_a")
           .join(sizes.toDF("author_b", "audience_b"), "author_b"))
    either = F.col("audience_a") + F.col("audience_b") - F.col("shared")
    return out.select("author_a", "author_b", "audience_a", "audience_b", "shared",
                      (F.col("shared") / either).alias("overlap")) \
        .orderBy(F.col("overlap").desc(), "author_a", "author_b")


def support_shifts(posts: DataFrame, split: dt.datetime, k: int = 40) -> DataFrame:
    """How many accounts went from one favourite leader before ``split`` to another after it.

    An account's favourite is the leader it retweeted most, ties to the smaller name, and null
    if it retweeted none then. Accounts are first counted per leader and half, so one that
    retweets without end is a few rows by then."""
    rts = unique_fields(posts, account="user.screen_name", leader="retweeted_status.user.screen_name",
                        late=F.col("created_at") >= F.lit(split))
    rts = rts.where(F.col("account").isNotNull() & F.col("late").isNotNull()).join(leading_accounts(posts, k), "leader")
    counts = rts.groupBy("account", "leader").agg(F.count_if(~F.col("late")).alias("before"), F.count_if("late").alias("after"))

    def favourite(half: str):
        order = F.when(F.col(half) > 0, F.struct(-F.col(half), F.col("leader")))
        return F.min_by("leader", order)

    favourites = counts.groupBy("account").agg(favourite("before").alias("from_leader"), favourite("after").alias("to_leader"))
    out = favourites.groupBy("from_leader", "to_leader").agg(F.count(F.lit(1)).alias("accounts"))
    return out.orderBy(F.col("accounts").desc(), F.col("from_leader").asc_nulls_last(), F.col("to_leader").asc_nulls_last())


def meetings(slots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The accounts of each slot of an original, and those of the same and the next slot that they meet.

    They meet where original, slot, row and column are equal. A crowd is dealt into rows, and those it
    meets into columns, with a copy for each column or row, so that tasks share the work. Most slots
    have one row and one column, so their accounts are not copied."""
    near = slots.select("original", "account", "first", "last", F.col("slot").alias("own"),
                        F.explode(F.array(F.col("slot"), F.col("slot") - 1)).alias("slot"))
    here = F.col("own") == F.col("slot")
    crowds = near.groupBy("original", "slot").agg(F.ceil(F.count_if(here) / CROWD).cast("int").alias("rows"),
                                                  F.ceil(F.count(F.lit(1)) / CROWD).cast("int").alias("columns"))
    # Stored, so that Spark knows how few they are before it plans the join.
    spark, path = slots.sparkSession, new_work_dir(slots.sparkSession, "crowds")
    crowds.where("rows > 0 and columns > 1").write.parquet(path)
    near = near.join(spark.read.schema(crowds.schema).parquet(path), ["original", "slot"], "left").fillna(1, ["rows", "columns"])

    def dealt(rows: DataFrame, by: str, copied: str) -> DataFrame:
        return (rows.withColumn(by, F.pmod(F.hash("account"), F.col(f"{by}s")))
                .withColumn(copied, F.explode(F.sequence(F.lit(0), F.col(f"{copied}s") - 1))).drop("rows", "columns"))

    return dealt(near.where(here), "row", "column"), dealt(near, "column", "row")


def coordinated_retweeters(posts: DataFrame, within: int = 600) -> DataFrame:
    """Pairs of accounts that retweet the same originals at most ``within`` seconds apart.

    Time is cut into slots of that length. Two accounts in the same slot of an original are
    close enough; of two neighbouring slots, the last retweet in the one and the first in the
    other decide. So an account counts once in a slot, however often it retweets, and only
    accounts of the same or neighbouring slots meet. ``share`` is the part of its originals on
    which the account with fewer of them coincides with the other."""
    micros = within * 1_000_000
    rts = unique_fields(posts, original="retweeted_status._id", account="user.screen_name", at=F.unix_micros("created_at"))
    rts = rts.where(F.col("original").isNotNull() & F.col("account").isNotNull() & F.col("at").isNotNull())
    slots = cut_lineage(rts.groupBy("original", "account", F.floor(F.col("at") / micros).alias("slot"))
                        .agg(F.min("at").alias("first"), F.max("at").alias("last")))
    one, other = meetings(slots)
    same = (F.col("y.own") == F.col("x.slot")) & (F.col("x.account") < F.col("y.account"))
    following = ((F.col("y.own") > F.col("x.slot")) & (F.col("x.account") != F.col("y.account"))
                 & (F.col("y.first") - F.col("x.last") <= micros))
    met = (one.alias("x").join(other.alias("y"), ["original", "slot", "row", "column"]).where(same | following)
           .select("original", F.least("x.account", "y.account").alias("account_a"),
                   F.greatest("x.account", "y.account").alias("account_b")).distinct())
    pairs = met.groupBy("account_a", "account_b").agg(F.count(F.lit(1)).alias("originals"))
    totals = slots.select("account", "original").distinct().groupBy("account").agg(F.count(F.lit(1)).alias("total"))
    out = pairs.join(totals.toDF("account_a", "total_a"), "account_a").join(totals.toDF("account_b", "total_b"), "account_b")
    return out.select("account_a", "account_b", "originals",
                      (F.col("originals") / F.least("total_a", "total_b")).alias("share")) \
        .orderBy(F.col("originals").desc(), "account_a", "account_b")

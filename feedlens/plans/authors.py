"""Jobs over authors: activity, retweets received, reach, ratio and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import users
from feedlens.operators.graph import in_degree_tallies, influencer_report as _influencers, retweet_edges
from feedlens.plans.output import persist
from feedlens.sources.tables import read_posts, read_table, table_path

# Distinct posts: repeated capture rows are whole copies of one post.
UNIQUE_POSTS_SQL = "SELECT * FROM posts QUALIFY row_number() OVER (PARTITION BY _id) = 1"


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_posts(spark, table_path(tables_dir, "posts"))


def user_activity(spark: SparkSession, tables_dir: str, lang: str = "es") -> DataFrame:
    """Authors writing with account language ``lang``, most active first."""
    return users.user_activity(_posts(spark, tables_dir), lang)


USER_ACTIVITY_SQL = f"""
WITH p AS ({UNIQUE_POSTS_SQL})
SELECT p."user".screen_name AS screen_name, max(p."user".friends_count) AS friends_count,
       count(*) AS tweets, max(p."user".followers_count) AS followers_count
FROM p WHERE p."user".lang = 'es' AND p."user".screen_name IS NOT NULL
GROUP BY 1 ORDER BY tweets DESC, screen_name
"""


def retweet_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retweets each original author received, most retweeted first."""
    return users.retweet_counts(_posts(spark, tables_dir))


RETWEET_COUNTS_SQL = f"""
WITH p AS ({UNIQUE_POSTS_SQL})
SELECT retweeted_status."user".screen_name AS screen_name, count(*) AS retweeted
FROM p WHERE retweeted_status IS NOT NULL AND retweeted_status."user".screen_name IS NOT NULL
GROUP BY 1 ORDER BY retweeted DESC, screen_name
"""


def user_reach(spark: SparkSession, tables_dir: str, lang: str = "es") -> DataFrame:
    """Activity joined to retweets received, most retweeted first."""
    return users.user_reach(_posts(spark, tables_dir), lang)


USER_REACH_SQL = f"""
WITH a AS ({USER_ACTIVITY_SQL}), r AS ({RETWEET_COUNTS_SQL})
SELECT a.screen_name, a.friends_count, a.followers_count, a.tweets, r.retweeted
FROM a JOIN r ON a.screen_name = r.screen_name
ORDER BY r.retweeted DESC, a.screen_name
"""


def retweet_ratio(spark: SparkSession, tables_dir: str, lang: str = "es") -> DataFrame:
    """Flagship job: retweets received per post written, highest first. The ranked
    table is written to the shared working folder and returned from there."""
    ranked = users.retweet_ratio(_posts(spark, tables_dir), lang)
    return persist(spark, ranked, "retweet_ratio",
                   order=[F.col("ratio_tweet_retweeted").desc(), F.col("screen_name").asc()])


RETWEET_RATIO_SQL = f"""
WITH u AS ({USER_REACH_SQL})
SELECT *, retweeted::DOUBLE / tweets AS ratio_tweet_retweeted FROM u
ORDER BY ratio_tweet_retweeted DESC, screen_name
"""


def top_active_authors(spark: SparkSession, tables_dir: str, lang: str = "es",
                       k: int = 10) -> DataFrame:
    """The ``k`` most active authors of account language ``lang``."""
    return users.top_active_authors(_posts(spark, tables_dir), lang, k)


TOP_ACTIVE_AUTHORS_SQL = f"""
WITH a AS ({USER_ACTIVITY_SQL})
SELECT (row_number() OVER (ORDER BY tweets DESC, screen_name))::INTEGER AS rank,
       screen_name, friends_count, tweets, followers_count
FROM a ORDER BY tweets DESC, screen_name LIMIT 10
"""


def author_profile_activity(spark: SparkSession, tables_dir: str, lang: str = "es") -> DataFrame:
    """Capture activity beside reported profile totals."""
    return users.author_profile_activity(_posts(spark, tables_dir),
                                         read_table(spark, tables_dir, "user_profiles"), lang)


AUTHOR_PROFILE_ACTIVITY_SQL = f"""
WITH a AS ({USER_ACTIVITY_SQL}),
pr AS (SELECT id, count(*) AS n, max(followers) AS f, max(total_tweets) AS t
       FROM user_profiles GROUP BY id)
SELECT a.screen_name, a.tweets, a.followers_count, coalesce(pr.n, 0)::BIGINT AS profile_rows,
       pr.f AS profile_followers, pr.t AS profile_total_tweets
FROM a LEFT JOIN pr ON pr.id = a.screen_name
ORDER BY a.tweets DESC, a.screen_name
"""


def influencer_report(spark: SparkSession, tables_dir: str, min_weight: int = 2) -> DataFrame:
    """Most retweeted accounts with in-degree and reported followers."""
    posts = _posts(spark, tables_dir)
    return _influencers(users.retweets_received(posts),
                        in_degree_tallies(retweet_edges(posts, min_weight)),
                        read_table(spark, tables_dir, "user_profiles"))


INFLUENCER_REPORT_SQL = f"""
WITH r AS ({RETWEET_COUNTS_SQL}),
p AS ({UNIQUE_POSTS_SQL}),
e AS (SELECT p."user".screen_name AS src, retweeted_status."user".screen_name AS dst, count(*) AS w
      FROM p WHERE retweeted_status IS NOT NULL AND p."user".screen_name IS NOT NULL
        AND retweeted_status."user".screen_name IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2),
d AS (SELECT dst, count(*) AS in_degree FROM e GROUP BY dst),
f AS (SELECT id, max(followers) AS followers FROM user_profiles GROUP BY id)
SELECT r.screen_name, r.retweeted, coalesce(d.in_degree, 0)::BIGINT AS in_degree, f.followers
FROM r LEFT JOIN d ON d.dst = r.screen_name LEFT JOIN f ON f.id = r.screen_name
ORDER BY r.retweeted DESC, r.screen_name
"""


def most_retweeted_posts(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    """The most retweeted original posts of the capture."""
    return users.most_retweeted_posts(_posts(spark, tables_dir), k)


MOST_RETWEETED_POSTS_SQL = f"""
WITH p AS ({UNIQUE_POSTS_SQL}),
c AS (SELECT retweeted_status._id AS original_id, count(*) AS retweets,
             max(retweeted_status."user".screen_name) AS original_screen_name
      FROM p WHERE retweeted_status IS NOT NULL AND retweeted_status._id IS NOT NULL GROUP BY 1)
SELECT (row_number() OVER (ORDER BY retweets DESC, original_id))::INTEGER AS rank,
       original_id, original_screen_name, retweets
FROM c ORDER BY retweets DESC, original_id LIMIT 20
"""


def follower_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Followers each author gained or lost during the capture, biggest gain first."""
    return users.follower_growth(_posts(spark, tables_dir))


FOLLOWER_GROWTH_SQL = f"""
WITH s AS (SELECT p."user".screen_name AS screen_name, created_at, _id, p."user".followers_count AS followers
           FROM ({UNIQUE_POSTS_SQL}) p
           WHERE created_at IS NOT NULL AND p."user".screen_name IS NOT NULL AND p."user".followers_count IS NOT NULL)
SELECT screen_name, count(*) AS snapshots, min(created_at) AS first_at, max(created_at) AS last_at,
       arg_min(followers, (created_at, _id)) AS first_followers, arg_max(followers, (created_at, _id)) AS last_followers,
       arg_max(followers, (created_at, _id)) - arg_min(followers, (created_at, _id)) AS growth
FROM s GROUP BY screen_name ORDER BY growth DESC, screen_name
"""

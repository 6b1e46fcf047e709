"""Jobs over retweets in time: how originals spread, and whose audiences they reach."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import retweets
from feedlens.plans.authors import RETWEET_COUNTS_SQL, UNIQUE_POSTS_SQL, _posts

# Start of the campaign's second week.
SECOND_WEEK = dt.datetime(2026, 4, 17, tzinfo=dt.timezone.utc)


def retweet_cascade_timing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each original took from its first to its median retweet."""
    return retweets.cascade_timing(_posts(spark, tables_dir))


RETWEET_CASCADE_TIMING_SQL = f"""
WITH r AS (SELECT p.retweeted_status._id AS original_id, p.retweeted_status."user".screen_name AS author, created_at
           FROM ({UNIQUE_POSTS_SQL}) p WHERE p.retweeted_status._id IS NOT NULL AND created_at IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY original_id ORDER BY created_at) AS i,
             count(*) OVER (PARTITION BY original_id) AS retweets FROM r)
SELECT original_id, min(author) AS author, any_value(retweets) AS retweets, min(created_at) AS first_retweet_at,
       min(created_at) FILTER (WHERE i = (retweets + 1) // 2) AS median_retweet_at,
       (epoch_us(min(created_at) FILTER (WHERE i = (retweets + 1) // 2)) - epoch_us(min(created_at))) / 1e6 AS median_delay_s
FROM n GROUP BY original_id ORDER BY retweets DESC, original_id
"""


def audience_overlap(spark: SparkSession, tables_dir: str, k: int = 40) -> DataFrame:
    """How far the audiences of the leading accounts overlap, pair by pair."""
    return retweets.audience_overlap(_posts(spark, tables_dir), k)


_LEADERS_SQL = f"SELECT screen_name AS leader FROM ({RETWEET_COUNTS_SQL}) c LIMIT 40"

AUDIENCE_OVERLAP_SQL = f"""
WITH a AS (SELECT DISTINCT p."user".screen_name AS account, l.leader
           FROM posts p JOIN ({_LEADERS_SQL}) l ON p.retweeted_status."user".screen_name = l.leader
           WHERE p."user".screen_name IS NOT NULL),
s AS (SELECT leader, count(*) AS size FROM a GROUP BY leader),
b AS (SELECT x.leader AS author_a, y.leader AS author_b, count(*) AS shared
      FROM a x JOIN a y ON x.account = y.account AND x.leader < y.leader GROUP BY 1, 2)
SELECT author_a, author_b, sa.size AS audience_a, sb.size AS audience_b, shared,
       shared::DOUBLE / (sa.size + sb.size - shared) AS overlap
FROM b JOIN s sa ON sa.leader = author_a JOIN s sb ON sb.leader = author_b ORDER BY overlap DESC, author_a, author_b
"""


def support_shifts(spark: SparkSession, tables_dir: str, split: dt.datetime = SECOND_WEEK, k: int = 40) -> DataFrame:
    """How many accounts moved from one favourite leading account to another after ``split``."""
    return retweets.support_shifts(_posts(spark, tables_dir), split, k)


SUPPORT_SHIFTS_SQL = f"""
WITH c AS (SELECT p."user".screen_name AS account, l.leader, created_at >= TIMESTAMPTZ '2026-04-17 00:00:00+00' AS late,
                  count(*) AS n
           FROM ({UNIQUE_POSTS_SQL}) p JOIN ({_LEADERS_SQL}) l ON p.retweeted_status."user".screen_name = l.leader
           WHERE p."user".screen_name IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2, 3),
f AS (SELECT * FROM c QUALIFY row_number() OVER (PARTITION BY account, late ORDER BY n DESC, leader) = 1),
a AS (SELECT account, min(leader) FILTER (WHERE NOT late) AS from_leader, min(leader) FILTER (WHERE late) AS to_leader
      FROM f GROUP BY account)
SELECT from_leader, to_leader, count(*) AS accounts FROM a GROUP BY 1, 2
ORDER BY accounts DESC, from_leader NULLS LAST, to_leader NULLS LAST
"""


def coordinated_retweeters(spark: SparkSession, tables_dir: str, within: int = 600) -> DataFrame:
    """Pairs of accounts that keep retweeting the same originals within minutes of each other."""
    return retweets.coordinated_retweeters(_posts(spark, tables_dir), within)


COORDINATED_RETWEETERS_SQL = f"""
WITH r AS (SELECT DISTINCT p.retweeted_status._id AS original, p."user".screen_name AS account, created_at AS at
           FROM ({UNIQUE_POSTS_SQL}) p
           WHERE p.retweeted_status._id IS NOT NULL AND p."user".screen_name IS NOT NULL AND created_at IS NOT NULL),
t AS (SELECT account, count(DISTINCT original) AS total FROM r GROUP BY account),
m AS (SELECT x.account AS account_a, y.account AS account_b, count(DISTINCT x.original) AS originals
      FROM r x JOIN r y ON x.original = y.original AND x.account < y.account
       AND abs(epoch_us(x.at) - epoch_us(y.at)) <= 600000000 GROUP BY 1, 2)
SELECT account_a, account_b, originals, originals / least(a.total, b.total)::DOUBLE AS share
FROM m JOIN t a ON a.account = account_a JOIN t b ON b.account = account_b
ORDER BY originals DESC, account_a, account_b
"""

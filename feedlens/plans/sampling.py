"""Jobs for keyed uniform and stratified samples and their balance checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import hashtags, places, sampling
from feedlens.plans.authors import UNIQUE_POSTS_SQL, _posts
from feedlens.plans.corpus import GEO_SQL, POSTS_PER_SEAT_SQL, POST_HASHTAGS_SQL, keyed_sample_sql
from feedlens.session import cut_lineage
from feedlens.sources.tables import read_table


def uniform_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                   seed: int = 42) -> DataFrame:
    """Keyed Bernoulli sample of distinct posts."""
    s = sampling.sample_posts(_posts(spark, tables_dir), fraction, seed, "created_at", "user")
    return s.select("_id", "created_at", F.col("user.screen_name").alias("screen_name"))


UNIFORM_SAMPLE_SQL = f"""
SELECT _id, created_at, s."user".screen_name AS screen_name FROM ({keyed_sample_sql(0.01, 42)}) s
"""


def _fractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    per_seat_rows = places.per_seat(places.place_tallies(_posts(spark, tables_dir)),
                                    read_table(spark, tables_dir, "provinces"))
    return sampling.stratum_fractions(cut_lineage(per_seat_rows))


def stratum_fractions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per capital, the fraction equalizing posts per seat."""
    return _fractions(spark, tables_dir)


STRATUM_FRACTIONS_SQL = f"""
WITH s AS ({POSTS_PER_SEAT_SQL.replace('ORDER BY tweets_per_seat ASC NULLS LAST, capital', '')}),
v AS (SELECT * FROM s WHERE tweets_per_seat IS NOT NULL),
t AS (SELECT floor(min(tweets_per_seat) * 100) / 100 AS target FROM v)
SELECT capital, least(1.0, target * seats / tweets)::DOUBLE AS fraction FROM v, t
"""


def stratified_sample(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Geolocated posts sampled at their capital's own fraction."""
    return sampling.stratified_geolocated_sample(
        _posts(spark, tables_dir), read_table(spark, tables_dir, "provinces"), seed)


STRATIFIED_SAMPLE_SQL = f"""
WITH f AS ({STRATUM_FRACTIONS_SQL}), p AS ({UNIQUE_POSTS_SQL})
SELECT p._id, p.place.name AS place_name, f.fraction
FROM p JOIN f ON p.place.name = f.capital
WHERE p.{GEO_SQL} AND ('0x' || substr(md5('42:' || p._id), 1, 8))::BIGINT / 4294967296.0 < f.fraction
"""


def sample_balance(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Posts per seat recomputed on the stratified sample."""
    provinces = read_table(spark, tables_dir, "provinces")
    sample = sampling.stratified_geolocated_sample(_posts(spark, tables_dir), provinces, seed)
    return sampling.sample_balance(sample, provinces)


SAMPLE_BALANCE_SQL = f"""
WITH x AS ({STRATIFIED_SAMPLE_SQL}),
c AS (SELECT place_name AS name, count(*) AS tweets FROM x GROUP BY 1),
s AS (SELECT capital, max(seats) AS seats FROM provinces GROUP BY capital)
SELECT s.capital, c.tweets, s.seats, c.tweets::DOUBLE / nullif(s.seats, 0) AS tweets_per_seat
FROM c JOIN s ON c.name = s.capital ORDER BY tweets_per_seat ASC NULLS LAST, capital
"""


def compare_hashtags(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Tag counts of all geolocated posts beside those of the stratified sample."""
    flagged = sampling.stratified_flags(_posts(spark, tables_dir),
                                        read_table(spark, tables_dir, "provinces"), seed)
    return hashtags.compare_hashtags(flagged)


COMPARE_HASHTAGS_SQL = f"""
WITH t AS ({POST_HASHTAGS_SQL}), p AS ({UNIQUE_POSTS_SQL}), x AS ({STRATIFIED_SAMPLE_SQL}),
g AS (SELECT t._id, t.hashtag FROM t JOIN p USING (_id) WHERE p.{GEO_SQL})
SELECT hashtag, count(*) AS num, count(*) FILTER (WHERE _id IN (SELECT _id FROM x)) AS sample_num
FROM g GROUP BY hashtag ORDER BY num DESC, hashtag
"""

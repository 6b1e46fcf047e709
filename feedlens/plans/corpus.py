"""Jobs over the captured corpus: counts, splits, languages, places, hashtags, time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.jsonio import decode_json, encode_json
from feedlens.operators import hashtags, places, posts as post_ops, temporal
from feedlens.operators.sampling import sample_posts
from feedlens.plans.authors import UNIQUE_POSTS_SQL, _posts
from feedlens.plans.output import persist
from feedlens.schemas import POST
from feedlens.sources.catalog import describe_tables
from feedlens.sources.tables import read_table, register_tables

# A place name is usable unless null or the literal 'null'.
GEO_SQL = "place.name IS NOT NULL AND place.name <> 'null'"


def post_corpus_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts read with the declared nested schema (absent fields null), registered as
    the SQL view ``posts``, and their global counts computed in SQL over that view. The
    views and their columns are listed in the view ``registered_columns``."""
    register_tables(spark, tables_dir, ["posts"])
    describe_tables(spark, ["posts"]).createOrReplaceTempView("registered_columns")
    return spark.sql("""
        WITH p AS (SELECT DISTINCT _id, retweeted_status IS NULL AS original,
                          place.name AS place_name
                   FROM posts)
        SELECT count(*) AS posts,
               count_if(original) AS originals,
               count_if(place_name <> 'null') AS geolocated,
               count(DISTINCT CASE WHEN place_name <> 'null' THEN place_name END) AS places
        FROM p""")


POST_CORPUS_OVERVIEW_SQL = f"""
WITH p AS ({UNIQUE_POSTS_SQL})
SELECT count(*) AS posts, count(*) FILTER (WHERE retweeted_status IS NULL) AS originals,
       count(*) FILTER (WHERE {GEO_SQL}) AS geolocated,
       count(DISTINCT CASE WHEN {GEO_SQL} THEN place.name END) AS places
FROM p
"""


def original_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct original posts (null retweet struct) with their author."""
    return post_ops.original_post_rows(_posts(spark, tables_dir))


ORIGINAL_POSTS_SQL = f"""
WITH p AS ({UNIQUE_POSTS_SQL})
SELECT _id, created_at, lang, text, p."user".screen_name AS screen_name
FROM p WHERE retweeted_status IS NULL
"""


def retweet_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct retweets with the retweeter and the original's id and author."""
    return post_ops.retweet_post_rows(_posts(spark, tables_dir))


RETWEET_POSTS_SQL = f"""
WITH p AS ({UNIQUE_POSTS_SQL})
SELECT _id, created_at, p."user".screen_name AS screen_name, retweeted_status._id AS original_id,
       retweeted_status."user".screen_name AS original_screen_name
FROM p WHERE retweeted_status IS NOT NULL
"""


def posts_in_language(spark: SparkSession, tables_dir: str, lang: str = "en") -> DataFrame:
    """Distinct posts written in one detected language."""
    return post_ops.posts_in_language(_posts(spark, tables_dir), lang)


POSTS_IN_LANGUAGE_SQL = f"""
WITH p AS ({UNIQUE_POSTS_SQL})
SELECT _id, created_at, lang, text, p."user".screen_name AS screen_name FROM p WHERE lang = 'en'
"""


def flatten_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat rows, written as a Parquet table and returned from it."""
    return persist(spark, post_ops.flatten_posts(_posts(spark, tables_dir)), "flat_posts")


FLATTEN_POSTS_SQL = f"""
WITH p AS ({UNIQUE_POSTS_SQL})
SELECT _id, created_at, lang, text, place.name AS place_name, retweeted_status._id AS original_id,
       retweeted_status."user".screen_name AS original_screen_name,
       p."user".screen_name AS screen_name, p."user".id_str AS user_id, p."user".lang AS user_lang,
       p."user".followers_count AS followers_count, p."user".friends_count AS friends_count,
       p."user".statuses_count AS statuses_count
FROM p
"""


def post_language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts, originals and distinct authors per post language."""
    return post_ops.language_mix(_posts(spark, tables_dir))


POST_LANGUAGE_MIX_SQL = f"""
WITH p AS ({UNIQUE_POSTS_SQL})
SELECT lang, count(*) AS posts, count(*) FILTER (WHERE retweeted_status IS NULL) AS originals,
       count(DISTINCT p."user".screen_name) AS authors
FROM p GROUP BY lang ORDER BY posts DESC, lang NULLS LAST
"""


def geolocated_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts with a usable place name."""
    return post_ops.geolocated_post_rows(_posts(spark, tables_dir))


GEOLOCATED_POSTS_SQL = f"""
WITH p AS ({UNIQUE_POSTS_SQL})
SELECT _id, created_at, place.name AS place_name, p."user".screen_name AS screen_name, text,
       retweeted_status IS NOT NULL AS is_retweet
FROM p WHERE {GEO_SQL}
"""


def place_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per exact place name, busiest first."""
    return places.place_counts(_posts(spark, tables_dir))


PLACE_COUNTS_SQL = f"""
WITH p AS ({UNIQUE_POSTS_SQL})
SELECT place.name AS name, count(*) AS tweets FROM p WHERE {GEO_SQL}
GROUP BY 1 ORDER BY tweets DESC, name
"""


def posts_per_seat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posts per parliamentary seat for each capital named by posts, least represented first."""
    return places.posts_per_seat(places.place_tallies(_posts(spark, tables_dir)),
                                 read_table(spark, tables_dir, "provinces"))


POSTS_PER_SEAT_SQL = f"""
WITH c AS ({PLACE_COUNTS_SQL.replace('ORDER BY tweets DESC, name', '')}),
s AS (SELECT capital, max(seats) AS seats FROM provinces GROUP BY capital)
SELECT s.capital, c.tweets, s.seats, c.tweets::DOUBLE / nullif(s.seats, 0) AS tweets_per_seat
FROM c JOIN s ON c.name = s.capital
ORDER BY tweets_per_seat ASC NULLS LAST, capital
"""


def post_hashtags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every hashtag occurrence of every distinct post, with its position."""
    return hashtags.post_hashtags(_posts(spark, tables_dir))


# Tags by the token rule: split on space, newline, comma and period; split pieces
# holding '#' on every '#'; each non-empty piece s is '#' || upper(s). 'ß' is
# mapped to 'ss' first because engines differ on its upper case.
POST_HASHTAGS_SQL = f"""
WITH p AS ({UNIQUE_POSTS_SQL}),
pieces AS (SELECT _id, unnest(regexp_split_to_array(text, '[ \\n,.]')) AS piece,
                  generate_subscripts(regexp_split_to_array(text, '[ \\n,.]'), 1) AS i FROM p),
subs AS (SELECT _id, i, unnest(string_split(piece, '#')) AS s,
                generate_subscripts(string_split(piece, '#'), 1) AS j
         FROM pieces WHERE contains(piece, '#'))
SELECT _id, (row_number() OVER (PARTITION BY _id ORDER BY i, j) - 1)::INTEGER AS pos,
       '#' || upper(replace(s, 'ß', 'ss')) AS hashtag
FROM subs WHERE s <> ''
"""


def hashtag_counts(spark: SparkSession, tables_dir: str, originals_only: bool = True) -> DataFrame:
    """Hashtag occurrences in original posts (or all posts), most used first."""
    return hashtags.hashtag_counts(_posts(spark, tables_dir), originals_only)


HASHTAG_COUNTS_SQL = f"""
WITH t AS ({POST_HASHTAGS_SQL}), p AS ({UNIQUE_POSTS_SQL})
SELECT hashtag, count(*) AS num FROM t JOIN p USING (_id) WHERE p.retweeted_status IS NULL
GROUP BY hashtag ORDER BY num DESC, hashtag
"""


def hashtag_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtag occurrences per UTC clock hour."""
    return hashtags.hashtag_hourly_counts(_posts(spark, tables_dir))


HASHTAG_HOURLY_COUNTS_SQL = f"""
WITH t AS ({POST_HASHTAGS_SQL}), p AS ({UNIQUE_POSTS_SQL})
SELECT date_trunc('hour', p.created_at) AS hour_start, hashtag, count(*) AS num
FROM t JOIN p USING (_id) WHERE p.created_at IS NOT NULL
GROUP BY 1, 2 ORDER BY hour_start, num DESC, hashtag
"""


def place_hashtag_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Most used hashtag of every place and its share of the place's tags."""
    return hashtags.place_hashtag_leaders(_posts(spark, tables_dir))


PLACE_HASHTAG_LEADERS_SQL = f"""
WITH t AS ({POST_HASHTAGS_SQL}), p AS ({UNIQUE_POSTS_SQL}),
c AS (SELECT p.place.name AS place_name, hashtag, count(*) AS num
      FROM t JOIN p USING (_id) WHERE p.{GEO_SQL} GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY place_name ORDER BY num DESC, hashtag) AS rk,
             sum(num) OVER (PARTITION BY place_name) AS total FROM c)
SELECT place_name, hashtag, num, num::DOUBLE / total AS share FROM r WHERE rk = 1
ORDER BY num DESC, place_name
"""


def post_time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC hour of day and MM-dd-yy day label of every post."""
    return temporal.post_time_parts(_posts(spark, tables_dir))


POST_TIME_PARTS_SQL = f"""
WITH p AS ({UNIQUE_POSTS_SQL})
SELECT _id, created_at, hour(created_at AT TIME ZONE 'UTC')::INTEGER AS hour,
       strftime(created_at AT TIME ZONE 'UTC', '%m-%d-%y') AS day
FROM p WHERE created_at IS NOT NULL
"""


def day_hour_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct posts per day and hour of creation, busiest first."""
    return temporal.day_hour_counts(_posts(spark, tables_dir))


DAY_HOUR_COUNTS_SQL = f"""
WITH t AS ({POST_TIME_PARTS_SQL})
SELECT hour, day, count(*) AS count FROM t GROUP BY hour, day ORDER BY count DESC, day, hour
"""


def hourly_profile(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                   seed: int = 42) -> DataFrame:
    """Mean posts per hour of day from a keyed sample, scaled to the whole corpus."""
    return temporal.hourly_profile(sample_posts(_posts(spark, tables_dir), fraction, seed, "created_at"),
                                   fraction)


# The keyed sample: first 8 hex digits of md5(seed || ':' || _id) over 2^32.
def keyed_sample_sql(fraction: float = 0.01, seed: int = 42, source: str = "posts") -> str:
    """Reference SQL for the keyed sample of distinct posts."""
    return (f"SELECT * FROM ({UNIQUE_POSTS_SQL.replace('FROM posts', 'FROM ' + source)}) s "
            f"WHERE ('0x' || substr(md5('{seed}:' || _id), 1, 8))::BIGINT / 4294967296.0 < {fraction}")


HOURLY_PROFILE_SQL = f"""
WITH s AS ({keyed_sample_sql(0.01, 42)}),
c AS (SELECT hour(created_at AT TIME ZONE 'UTC')::INTEGER AS hour,
             strftime(created_at AT TIME ZONE 'UTC', '%m-%d-%y') AS day, count(*) AS n
      FROM s WHERE created_at IS NOT NULL GROUP BY 1, 2)
SELECT hour, avg(n) / 0.01 AS tweets FROM c GROUP BY hour ORDER BY hour
"""


def approx_daily_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct authors per UTC day."""
    return temporal.approx_daily_authors(_posts(spark, tables_dir))


def posts_json_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode each post as JSON, decode it with the declared schema, and compare."""
    p = post_ops.distinct_posts(_posts(spark, tables_dir))
    original = F.struct(*[F.col(f.name) for f in POST.fields])
    encoded = p.select("_id", original.alias("original"), encode_json(original).alias("payload"))
    decoded = encoded.withColumn("decoded", decode_json(F.col("payload"), POST))
    return decoded.select("_id", "payload",
                          F.coalesce(F.col("decoded").eqNullSafe(F.col("original")), F.lit(False))
                          .alias("same"))


CATALOG_TABLES = ["posts", "user_profiles", "provinces", "lexicon", "stop_words",
                  "feed_envelopes", "flight_records", "text_lines", "rate_rows"]


def catalog_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Register the nine tables as temporary views and list their columns."""
    register_tables(spark, tables_dir, CATALOG_TABLES)
    return describe_tables(spark, CATALOG_TABLES)


def sql_view_query(spark: SparkSession, tables_dir: str,
                   sql: str | None = None) -> DataFrame:
    """Register the posts as a view (replacing an older one) and run a caller's SQL
    over it; the default statement counts distinct posts and authors per language."""
    from feedlens.sources.catalog import query_views
    statement = sql or """
        SELECT lang, count(DISTINCT _id) AS posts, count(DISTINCT user.screen_name) AS authors
        FROM posts GROUP BY lang ORDER BY posts DESC, lang NULLS LAST"""
    return query_views(spark, statement, posts=_posts(spark, tables_dir))


def windowed_hashtag_counts(spark: SparkSession, tables_dir: str, size: str = "10 minutes",
                            slide: str = "5 minutes") -> DataFrame:
    """Hashtag occurrences per sliding event-time window over the post stream.

    Repeated posts are dropped inside the stream (keyed state on ``_id``; use the
    RocksDB state store for long runs); no late post is dropped, so windows stay in
    state, and each batch stores the counts that it changed."""
    from feedlens.sources.streams import table_stream
    from feedlens.streaming.results import run_upsert
    rows = hashtags.windowed_tag_counts(table_stream(spark, tables_dir, "posts"), size, slide)
    stored = run_upsert(spark, rows, "windowed_hashtag_counts", ["window_start", "window_end", "hashtag"])
    return stored.orderBy(F.col("window_start"), F.col("num").desc(), F.col("hashtag"))


WINDOWED_HASHTAG_COUNTS_SQL = f"""
WITH t AS ({POST_HASHTAGS_SQL}), p AS ({UNIQUE_POSTS_SQL}),
x AS (SELECT hashtag, time_bucket(INTERVAL 5 MINUTE, p.created_at) - INTERVAL 5 MINUTE * k AS window_start
      FROM t JOIN p USING (_id), (VALUES (0), (1)) AS o(k) WHERE p.created_at IS NOT NULL)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, hashtag, count(*) AS num
FROM x GROUP BY 1, 2, 3 ORDER BY window_start, num DESC, hashtag
"""


def author_hourly_rhythm(spark: SparkSession, tables_dir: str, min_posts: int = 50) -> DataFrame:
    """Posts per hour of day of every prolific author, with each hour's share."""
    return temporal.author_hourly_rhythm(_posts(spark, tables_dir), min_posts)


AUTHOR_HOURLY_RHYTHM_SQL = f"""
WITH p AS ({UNIQUE_POSTS_SQL}),
h AS (SELECT p."user".screen_name AS screen_name, hour(created_at AT TIME ZONE 'UTC')::INTEGER AS hour,
             count(*) AS posts
      FROM p WHERE created_at IS NOT NULL AND p."user".screen_name IS NOT NULL GROUP BY 1, 2),
t AS (SELECT screen_name, sum(posts) AS total FROM h GROUP BY 1 HAVING sum(posts) >= 50)
SELECT h.screen_name, h.hour, h.posts, h.posts::DOUBLE / t.total AS share
FROM h JOIN t USING (screen_name) ORDER BY screen_name, hour
"""


def hashtag_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First use of every hashtag and how far it spread within its first hour."""
    return hashtags.hashtag_first_seen(_posts(spark, tables_dir))


HASHTAG_FIRST_SEEN_SQL = f"""
WITH t AS ({POST_HASHTAGS_SQL}), p AS ({UNIQUE_POSTS_SQL}),
o AS (SELECT t.hashtag, p._id, p.created_at, p."user".screen_name AS screen_name
      FROM t JOIN p USING (_id) WHERE p.created_at IS NOT NULL),
f AS (SELECT hashtag, arg_min(created_at, (created_at, _id)) AS first_at,
             arg_min(_id, (created_at, _id)) AS first_id,
             arg_min(screen_name, (created_at, _id)) AS first_author FROM o GROUP BY hashtag)
SELECT f.hashtag, f.first_at, f.first_id, f.first_author,
       count(*) FILTER (WHERE o.created_at < f.first_at + INTERVAL 1 HOUR) AS first_hour_uses,
       count(*) AS uses
FROM f JOIN o USING (hashtag) GROUP BY ALL ORDER BY first_at, hashtag
"""


def place_language_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each post language at every tagged place."""
    return places.place_language_mix(_posts(spark, tables_dir))


PLACE_LANGUAGE_MIX_SQL = f"""
WITH p AS ({UNIQUE_POSTS_SQL}),
c AS (SELECT place.name AS place_name, lang, count(*) AS posts FROM p WHERE {GEO_SQL} GROUP BY 1, 2)
SELECT place_name, lang, posts, posts::DOUBLE / sum(posts) OVER (PARTITION BY place_name) AS share
FROM c
"""


def hashtag_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashtags that original posts use together, and how many do."""
    return hashtags.hashtag_pairs(_posts(spark, tables_dir))


HASHTAG_PAIRS_SQL = f"""
WITH t AS (SELECT DISTINCT _id, hashtag FROM ({POST_HASHTAGS_SQL}) h JOIN ({UNIQUE_POSTS_SQL}) p USING (_id)
           WHERE p.retweeted_status IS NULL)
SELECT a.hashtag AS hashtag_a, b.hashtag AS hashtag_b, count(*) AS posts
FROM t a JOIN t b ON a._id = b._id AND a.hashtag < b.hashtag GROUP BY 1, 2 ORDER BY posts DESC, hashtag_a, hashtag_b
"""


def daily_rising_hashtags(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each day the hashtags whose use grew most over the day before."""
    return hashtags.daily_rising_hashtags(_posts(spark, tables_dir), k)


DAILY_RISING_HASHTAGS_SQL = f"""
WITH p AS (SELECT _id, (created_at AT TIME ZONE 'UTC')::DATE AS day FROM ({UNIQUE_POSTS_SQL}) u WHERE created_at IS NOT NULL),
c AS (SELECT day, hashtag, count(*) AS num FROM ({POST_HASHTAGS_SQL}) h JOIN p USING (_id) GROUP BY 1, 2),
r AS (SELECT c.day, c.hashtag, c.num, coalesce(b.num, 0) AS num_before, c.num - coalesce(b.num, 0) AS rise
      FROM c LEFT JOIN c b ON b.hashtag = c.hashtag AND b.day = c.day - 1
      WHERE c.day > (SELECT min(day) FROM p) AND c.num > coalesce(b.num, 0)),
n AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY rise DESC, hashtag) AS rank FROM r)
SELECT day, rank::INTEGER AS rank, hashtag, num, num_before, rise FROM n WHERE rank <= 10 ORDER BY day, rank
"""

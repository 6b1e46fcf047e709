"""Post-level projections and filters: splits on the retweet marker, languages,
missing values, geolocation and flattening."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The literal string the capture writes for a missing value.
NULL_TEXT = "null"


def distinct_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """One row per ``_id``, keeping ``_id`` and the named top-level columns (all when
    none are named).

    Repeated capture rows are whole copies of one post, so removing equal rows over
    the kept columns leaves one row per ``_id``. That is a hash aggregate with
    map-side combine, and projecting first keeps column pruning down to the scan;
    ``dropDuplicates(['_id'])`` would instead keep every other column through
    ``first()`` buffers, which forces a sort-based aggregate."""
    keep = ["_id", *[c for c in columns if c != "_id"]] if columns else posts.columns
    return posts.select(*keep).distinct()


def unique_fields(posts: DataFrame, **fields) -> DataFrame:
    """One row per ``_id`` with only the named fields (name=column path or Column):
    the narrowest de-duplication, so the shuffle carries just what a job reads.
    Filters on these fields are pushed below the de-duplication by the optimizer."""
    cols = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in fields.items()]
    return posts.select("_id", *cols).distinct()


def original_posts(posts: DataFrame) -> DataFrame:
    """Posts that are not retweets (null retweet struct), whatever the text says."""
    return posts.where(F.col("retweeted_status").isNull())


def retweet_posts(posts: DataFrame) -> DataFrame:
    """Posts whose retweet struct is set."""
    return posts.where(F.col("retweeted_status").isNotNull())


def filter_language(df: DataFrame, lang: str, column: str = "lang") -> DataFrame:
    """Keep rows whose language column equals ``lang`` exactly; null never matches."""
    return df.where(F.col(column) == F.lit(lang))


def drop_missing(df: DataFrame, column: str) -> DataFrame:
    """Drop nulls and the literal 'null' (other spellings such as 'Null' stay)."""
    return df.where(F.col(column) != F.lit(NULL_TEXT))


def geolocated_posts(posts: DataFrame) -> DataFrame:
    """Whole posts that carry a usable place name."""
    return drop_missing(posts, "place.name")


def project_fields(df: DataFrame, **paths: str) -> DataFrame:
    """Select nested fields under new names: project_fields(df, name='user.screen_name')."""
    return df.select(*[F.col(path).alias(name) for name, path in paths.items()])


FLAT_POST_FIELDS = {
    "_id": "_id", "created_at": "created_at", "lang": "lang", "text": "text",
    "place_name": "place.name", "original_id": "retweeted_status._id",
    "original_screen_name": "retweeted_status.user.screen_name",
    "screen_name": "user.screen_name", "user_id": "user.id_str", "user_lang": "user.lang",
    "followers_count": "user.followers_count", "friends_count": "user.friends_count",
    "statuses_count": "user.statuses_count",
}


def flatten_posts(posts: DataFrame) -> DataFrame:
    """One flat row per distinct post, nested fields renamed, values unchanged."""
    return project_fields(distinct_posts(posts), **FLAT_POST_FIELDS)


def posts_in_language(posts: DataFrame, lang: str = "en") -> DataFrame:
    """Distinct posts written in one detected language."""
    kept = filter_language(distinct_posts(posts, "created_at", "lang", "text", "user"), lang)
    return project_fields(kept, _id="_id", created_at="created_at", lang="lang", text="text",
                          screen_name="user.screen_name")


def original_post_rows(posts: DataFrame) -> DataFrame:
    """Distinct original posts with their author."""
    unique = distinct_posts(posts, "created_at", "lang", "text", "user", "retweeted_status")
    return project_fields(original_posts(unique), _id="_id",
                          created_at="created_at", lang="lang", text="text",
                          screen_name="user.screen_name")


def retweet_post_rows(posts: DataFrame) -> DataFrame:
    """Distinct retweets with the retweeter and the original's id and author."""
    unique = distinct_posts(posts, "created_at", "user", "retweeted_status")
    return project_fields(retweet_posts(unique), _id="_id",
                          created_at="created_at", screen_name="user.screen_name",
                          original_id="retweeted_status._id",
                          original_screen_name="retweeted_status.user.screen_name")


def geolocated_post_rows(posts: DataFrame) -> DataFrame:
    """Distinct geolocated posts with place, author, text and the retweet flag."""
    kept = geolocated_posts(
        distinct_posts(posts, "created_at", "place", "user", "text", "retweeted_status"))
    return kept.select("_id", "created_at", F.col("place.name").alias("place_name"),
                       F.col("user.screen_name").alias("screen_name"), "text",
                       F.col("retweeted_status").isNotNull().alias("is_retweet"))


def corpus_counts(posts: DataFrame) -> DataFrame:
    """Global counts: posts, originals, geolocated posts and distinct place names.

    Duplicates are removed by one hash aggregate over three narrow columns; the
    counts are then a single partial-and-final aggregate."""
    p = posts.select("_id", F.col("retweeted_status").isNull().alias("original"),
                     F.col("place.name").alias("place_name")).distinct()
    geo = F.col("place_name") != F.lit(NULL_TEXT)
    return p.agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("original")).alias("originals"),
        F.count_if(geo).alias("geolocated"),
        F.count_distinct(F.when(geo, F.col("place_name"))).alias("places"),
    )


def language_mix(posts: DataFrame) -> DataFrame:
    """Per post language: distinct posts, originals and distinct authors."""
    p = posts.select("_id", "lang", F.col("retweeted_status").isNull().alias("original"),
                     F.col("user.screen_name").alias("screen_name")).distinct()
    out = p.groupBy("lang").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("original")).alias("originals"),
        F.count_distinct(F.col("screen_name")).alias("authors"))
    return out.orderBy(F.col("posts").desc(), F.col("lang").asc_nulls_last())

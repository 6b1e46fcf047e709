"""Place rankings and the posts-per-seat balance of district capitals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.numeric import ratio
from feedlens.operators.common import MAX_BROADCAST_ROWS, fits
from feedlens.operators.posts import drop_missing, unique_fields


def place_tallies(posts: DataFrame) -> DataFrame:
    """Unordered count of distinct geolocated posts per exact place name."""
    geo = drop_missing(unique_fields(posts, name="place.name"), "name")
    return geo.groupBy("name").agg(F.count(F.lit(1)).alias("tweets"))


def place_counts(posts: DataFrame) -> DataFrame:
    """Posts per place, busiest first."""
    return place_tallies(posts).orderBy(F.col("tweets").desc(), F.col("name").asc())


def seats_per_capital(provinces: DataFrame) -> DataFrame:
    """One row per capital with its largest non-null seat count (null if none)."""
    return provinces.groupBy("capital").agg(F.max("seats").alias("seats"))


def per_seat(place_tally: DataFrame, provinces: DataFrame,
             provinces_bounded: bool | None = None) -> DataFrame:
    """Unordered posts per seat for every capital that names a place with posts.

    The capitals table is bounded by the number of districts; it is broadcast after
    a size check (or the caller's ``provinces_bounded`` proof), so the place counts
    are never shuffled for this join."""
    seats = seats_per_capital(provinces)
    if provinces_bounded is None:
        provinces_bounded = fits(provinces, MAX_BROADCAST_ROWS)
    if provinces_bounded:
        seats = F.broadcast(seats)
    joined = place_tally.join(seats, place_tally.name == seats.capital, "inner")
    return joined.select("capital", "tweets", "seats",
                         ratio("tweets", "seats").alias("tweets_per_seat"))


def order_per_seat(df: DataFrame) -> DataFrame:
    """Least represented capital first; capitals without a ratio last."""
    return df.orderBy(F.col("tweets_per_seat").asc_nulls_last(), F.col("capital").asc())


def posts_per_seat(place_tally: DataFrame, provinces: DataFrame) -> DataFrame:
    """Posts per parliamentary seat for each capital, least represented first."""
    return order_per_seat(per_seat(place_tally, provinces))


def place_language_mix(posts: DataFrame) -> DataFrame:
    """Per tagged place and post language (null language kept as its own row): distinct
    posts and their share of the place's posts, largest places first."""
    from pyspark.sql import Window
    geo = drop_missing(unique_fields(posts, place_name="place.name", lang="lang"), "place_name")
    counts = geo.groupBy("place_name", "lang").agg(
        F.count(F.lit(1)).alias("posts"))
    # At most one row per language within a place, so this window is small per place.
    total = F.sum("posts").over(Window.partitionBy("place_name"))
    out = counts.select("place_name", "lang", "posts", total.alias("place_posts"))
    return out.select("place_name", "lang", "posts",
                      (F.col("posts") / F.col("place_posts")).alias("share"), "place_posts") \
        .orderBy(F.col("place_posts").desc(), F.col("place_name"), F.col("posts").desc(),
                 F.col("lang").asc_nulls_last()).drop("place_posts")

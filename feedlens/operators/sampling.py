"""Keyed (partition-independent) uniform and stratified sampling of posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.hashing import keyed_keep
from feedlens.functions.numeric import floor_to
from feedlens.operators.common import MAX_BROADCAST_ROWS, broadcast_if_small, fits
from feedlens.operators.places import order_per_seat, per_seat
from feedlens.operators.posts import distinct_posts, drop_missing, unique_fields
from feedlens.session import cut_lineage


def uniform_sample(df: DataFrame, fraction: float = 0.01, seed: int = 42,
                   key: str | None = "_id") -> DataFrame:
    """Bernoulli sample without replacement. With ``key`` the decision is a hash of
    (seed, key), so it does not change with partitioning and a smaller fraction gives
    a subset of a larger one. ``key=None`` uses Spark's own ``sample``."""
    if key is None:
        return df.sample(withReplacement=False, fraction=fraction, seed=seed)
    return df.where(keyed_keep(F.col(key), seed, fraction))


def sample_posts(posts: DataFrame, fraction: float = 0.01, seed: int = 42,
                 *columns: str) -> DataFrame:
    """Keyed sample of distinct posts with the named columns (all when none). The
    sample is decided per ``_id`` before duplicates are removed, so only the sampled
    rows reach the shuffle."""
    return distinct_posts(uniform_sample(posts, fraction, seed), *columns)


def stratum_fractions(per_seat_rows: DataFrame) -> DataFrame:
    """Per capital, the fraction that brings it to the posts per seat of the least
    represented capital, rounded down to hundredths; clamped to 1.

    The minimum is a scalar subquery evaluated once, not a join."""
    valid = per_seat_rows.where(F.col("tweets_per_seat").isNotNull())
    target = floor_to(valid.select(F.min("tweets_per_seat")).scalar(), 2)
    fraction = F.least(F.lit(1.0), F.try_divide(target * F.col("seats").cast("double"),
                                                F.col("tweets").cast("double")))
    return valid.select("capital", fraction.alias("fraction"))


def mark_stratified(geolocated: DataFrame, fractions: DataFrame, seed: int = 42,
                    stratum: str = "place_name", fractions_bounded: bool = False) -> DataFrame:
    """Add ``fraction`` (null for strata without one) and ``sampled``: whether the
    row's keyed hash falls below its stratum's fraction. ``fractions`` has
    (capital, fraction), one row per stratum; it is broadcast when the caller has
    proved it small (``fractions_bounded``), else after a row-count check."""
    fr = F.broadcast(fractions) if fractions_bounded else broadcast_if_small(fractions)
    joined = geolocated.join(fr, geolocated[stratum] == fr.capital, "left").drop("capital")
    keep = F.coalesce(keyed_keep(F.col("_id"), seed, F.col("fraction")), F.lit(False))
    return joined.withColumn("sampled", keep)


def stratified_sample(geolocated: DataFrame, fractions: DataFrame, seed: int = 42,
                      stratum: str = "place_name", fractions_bounded: bool = False) -> DataFrame:
    """Keep a row when its stratum has a fraction and its keyed hash falls below it;
    rows of unlisted strata are dropped."""
    marked = mark_stratified(geolocated, fractions, seed, stratum, fractions_bounded)
    return marked.where(F.col("sampled")).select(
        "_id", F.col(stratum).alias("place_name"), "fraction")


def _bounded_fractions(posts: DataFrame, provinces: DataFrame):
    from feedlens.operators.places import place_tallies
    # Fractions have at most one row per province row, so the provinces check bounds them.
    bounded = fits(provinces, MAX_BROADCAST_ROWS)
    # The per-seat table is small; storing it once lets the minimum and the fractions
    # read it rather than scanning and tallying the posts twice.
    per_seat_rows = cut_lineage(per_seat(place_tallies(posts), provinces, bounded))
    return stratum_fractions(per_seat_rows), bounded


def stratified_geolocated_sample(posts: DataFrame, provinces: DataFrame,
                                 seed: int = 42) -> DataFrame:
    """Fractions from posts per seat, then the keyed stratified sample."""
    fractions, bounded = _bounded_fractions(posts, provinces)
    geo = drop_missing(unique_fields(posts, place_name="place.name"), "place_name")
    return stratified_sample(geo, fractions, seed, fractions_bounded=bounded)


def stratified_flags(posts: DataFrame, provinces: DataFrame, seed: int = 42) -> DataFrame:
    """Distinct geolocated posts (``_id``, ``place_name``, ``text``) flagged with
    whether the stratified sample keeps them."""
    fractions, bounded = _bounded_fractions(posts, provinces)
    geo = drop_missing(unique_fields(posts, place_name="place.name", text="text"), "place_name")
    return mark_stratified(geo, fractions, seed, fractions_bounded=bounded)


def sample_balance(sample: DataFrame, provinces: DataFrame) -> DataFrame:
    """Posts per seat recomputed on a stratified sample (``_id``, ``place_name``)."""
    tally = sample.groupBy(F.col("place_name").alias("name")).agg(
        F.count(F.lit(1)).alias("tweets"))
    return order_per_seat(per_seat(tally, provinces))

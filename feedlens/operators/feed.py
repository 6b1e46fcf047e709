"""The live feed: envelope decoding, quarantine, acceptance and reshaping.

A body is bad when it does not decode to an object whose ``data`` holds a non-null
``id`` and a ``created_at`` of the exact ISO form with milliseconds and ``Z``. Good
bodies are accepted when ``data.lang`` equals the wanted language and ``data`` has no
``referenced_tweets`` key at all (any value, even an empty list, rejects)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.jsonio import is_complete_json
from feedlens.functions.timeparts import epoch_millis, parse_created_at
from feedlens.schemas import ENVELOPE_BODY

LIVE_POST_COLUMNS = ["id", "seq", "created_at", "created_ms", "text", "lang", "user_id",
                     "screen_name", "followers_count", "following_count"]


def decode_envelopes(envelopes: DataFrame) -> DataFrame:
    """Decode each body once. Adds ``id``, ``raw_created_at``, ``created_at``, ``text``,
    ``lang``, ``referenced`` (key present), the first included user and ``bad``."""
    env = F.when(is_complete_json(F.col("body")),
                 F.from_json(F.col("body"), ENVELOPE_BODY, {"mode": "PERMISSIVE"}))
    decoded = envelopes.withColumn("_env", env)
    data = F.col("_env.data")
    user = F.get(F.col("_env.includes.users"), 0)
    out = decoded.select(
        "*",
        data.isNotNull().alias("has_data"),
        F.try_element_at(data, F.lit("id")).alias("id"),
        F.try_element_at(data, F.lit("created_at")).alias("raw_created_at"),
        F.try_element_at(data, F.lit("text")).alias("text"),
        F.try_element_at(data, F.lit("lang")).alias("lang"),
        F.coalesce(F.map_contains_key(data, F.lit("referenced_tweets")), F.lit(False)).alias("referenced"),
        user["id"].alias("user_id"), user["username"].alias("screen_name"),
        user["public_metrics"]["followers_count"].alias("followers_count"),
        user["public_metrics"]["following_count"].alias("following_count"),
    ).drop("_env")
    out = out.withColumn("created_at", parse_created_at(F.col("raw_created_at")))
    out = out.withColumn("created_ms", epoch_millis(F.col("created_at")))
    return out.withColumn("bad", F.col("id").isNull() | F.col("created_at").isNull())


def quarantined(decoded: DataFrame) -> DataFrame:
    """Bad bodies with their sequence number, for a quarantine table."""
    return decoded.where(F.col("bad")).select("seq", "arrived_at", "body")


def accept_envelopes(decoded: DataFrame, lang: str = "en") -> DataFrame:
    """Good records in one language that refer to no other post."""
    return decoded.where(~F.col("bad") & (F.col("lang") == F.lit(lang)) & ~F.col("referenced"))


def normalize_envelopes(accepted: DataFrame) -> DataFrame:
    """The flat live-post columns."""
    return accepted.select(*LIVE_POST_COLUMNS)


def first_delivery(live_posts: DataFrame) -> DataFrame:
    """One row per id, the copy with the smallest ``seq`` (redeliveries dropped)."""
    best = live_posts.groupBy("id").agg(
        F.min_by(F.struct(*[c for c in LIVE_POST_COLUMNS if c != "id"]), F.col("seq")).alias("r"))
    return best.select("id", *[F.col(f"r.{c}").alias(c) for c in LIVE_POST_COLUMNS if c != "id"])


def ingest_batch(envelopes: DataFrame, lang: str = "en") -> DataFrame:
    """Batch form of the ingest: accepted, reshaped, first deliveries only."""
    return first_delivery(normalize_envelopes(accept_envelopes(decode_envelopes(envelopes), lang)))


def created_at_parse(envelopes: DataFrame) -> DataFrame:
    """Per record: the raw creation time text and its parsed UTC timestamp and millis."""
    data = F.when(is_complete_json(F.col("body")),
                  F.from_json(F.col("body"), ENVELOPE_BODY, {"mode": "PERMISSIVE"}))["data"]
    parsed = envelopes.select("seq", F.try_element_at(data, F.lit("created_at")).alias("raw"))
    ts = parse_created_at(F.col("raw"))
    return parsed.select("seq", "raw", ts.alias("created_at"), epoch_millis(ts).alias("created_ms"))


def quarantine_reasons(decoded: DataFrame) -> DataFrame:
    """Why bodies were quarantined: records per reason and the first ``seq`` of each,
    most common first. Reasons: 'not_json', 'not_object', 'no_data', 'no_id',
    'bad_created_at'."""
    parsed = F.try_parse_json(F.col("body"))
    reason = (F.when(~is_complete_json("body"), F.lit("not_json"))
              .when(~F.schema_of_variant(parsed).startswith("OBJECT"), F.lit("not_object"))
              .when(~F.col("has_data"), F.lit("no_data"))
              .when(F.col("id").isNull(), F.lit("no_id"))
              .otherwise(F.lit("bad_created_at")))
    bad = decoded.where(F.col("bad")).withColumn("reason", reason)
    out = bad.groupBy("reason").agg(F.count(F.lit(1)).alias("records"),
                                    F.min("seq").alias("first_seq"))
    return out.orderBy(F.col("records").desc(), F.col("reason").asc())

"""Declared schemas of the inputs. Every field is nullable; absent fields read as null."""

from pyspark.sql.types import (ArrayType, BinaryType, DoubleType, IntegerType, LongType,
                               MapType, StringType, StructField, StructType, TimestampType)


def _struct(*fields) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


USER = _struct(("followers_count", LongType()), ("friends_count", LongType()),
               ("id_str", StringType()), ("lang", StringType()),
               ("screen_name", StringType()), ("statuses_count", LongType()))

PLACE = _struct(("name", StringType()), ("country_code", StringType()),
                ("place_type", StringType()))

RETWEETED = _struct(("_id", StringType()), ("user", USER))

# A captured post, nested as the capture stores it.
POST = _struct(("_id", StringType()), ("created_at", TimestampType()), ("lang", StringType()),
               ("place", PLACE), ("retweeted_status", RETWEETED), ("text", StringType()),
               ("user", USER))

USER_PROFILE = _struct(("id", StringType()), ("lang", StringType()), ("tweets", LongType()),
                       ("total_tweets", LongType()), ("following", LongType()),
                       ("followers", LongType()))

PROVINCE = _struct(("capital", StringType()), ("seats", LongType()))

LEXICON = _struct(("word", StringType()), ("score", LongType()))

STOP_WORDS = _struct(("word", StringType()))

# Values in hundredths; ``intensity`` is how strongly a word changes the word after it.
POLARITY_LEXICON = _struct(("word", StringType()), ("polarity", LongType()),
                           ("subjectivity", LongType()), ("intensity", LongType()))

FEED_ENVELOPE_RECORD = _struct(("seq", LongType()), ("arrived_at", TimestampType()),
                               ("body", StringType()))

# The JSON body of a live-feed record. ``data`` is decoded as a map so that the mere
# presence of a key (``referenced_tweets`` with any value) can be tested.
_METRICS = _struct(("followers_count", LongType()), ("following_count", LongType()),
                   ("tweet_count", LongType()), ("listed_count", LongType()))
_FEED_USER = _struct(("id", StringType()), ("name", StringType()), ("username", StringType()),
                     ("public_metrics", _METRICS))
ENVELOPE_BODY = StructType([
    StructField("data", MapType(StringType(), StringType(), True), True),
    StructField("includes", _struct(("users", ArrayType(_FEED_USER, True))), True),
])

# An accepted, reshaped live post.
LIVE_POST = _struct(("id", StringType()), ("seq", LongType()), ("created_at", TimestampType()),
                    ("created_ms", LongType()), ("text", StringType()), ("lang", StringType()),
                    ("user_id", StringType()), ("screen_name", StringType()),
                    ("followers_count", LongType()), ("following_count", LongType()))

# Live posts as stored in a landing folder of JSON lines.
LIVE_POST_JSON = _struct(("id", StringType()), ("created_at", TimestampType()),
                         ("text", StringType()), ("lang", StringType()),
                         ("screen_name", StringType()), ("followers_count", LongType()),
                         ("following_count", LongType()))

# Broker records, as a topic subscription returns them.
TOPIC_RECORD = _struct(("offset", LongType()), ("partition", IntegerType()),
                       ("published_at", TimestampType()), ("key", BinaryType()),
                       ("value", BinaryType()))

# The JSON payload of a flight position report.
FLIGHT = _struct(("longitude", DoubleType()), ("vertical_rate", StringType()),
                 ("country", StringType()), ("callsign", StringType()),
                 ("velocity", DoubleType()), ("latitude", DoubleType()))

TEXT_LINE = _struct(("line_id", LongType()), ("arrived_at", TimestampType()),
                    ("value", StringType()))

RATE_ROW = _struct(("value", LongType()), ("emitted_at", TimestampType()))

TABLE_SCHEMAS = {
    "posts": POST,
    "user_profiles": USER_PROFILE,
    "provinces": PROVINCE,
    "lexicon": LEXICON,
    "stop_words": STOP_WORDS,
    "polarity_lexicon": POLARITY_LEXICON,
    "feed_envelopes": FEED_ENVELOPE_RECORD,
    "flight_records": TOPIC_RECORD,
    "text_lines": TEXT_LINE,
    "rate_rows": RATE_ROW,
}

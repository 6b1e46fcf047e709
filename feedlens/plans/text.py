"""Jobs over post and line texts: tokens, cleaning steps, sentiment labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import text as T
from feedlens.operators import cleaning, polarity
from feedlens.operators.posts import distinct_posts, filter_language, geolocated_posts, original_posts
from feedlens.operators.ranking import top_k
from feedlens.operators.words import line_words, token_counts, trend_token_rows
from feedlens.plans.authors import UNIQUE_POSTS_SQL, _posts
from feedlens.plans.corpus import GEO_SQL
from feedlens.sources.tables import read_table


def _texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_posts(_posts(spark, tables_dir), "text")


def split_line_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every received line, split on single spaces."""
    lines = read_table(spark, tables_dir, "text_lines")
    return line_words(lines, "value", "line_id").select("line_id", "pos", "word")


def post_trend_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend tokens of every distinct post, with positions."""
    return trend_token_rows(_texts(spark, tables_dir))


def post_trending_words(spark: SparkSession, tables_dir: str, lang: str = "en",
                        k: int = 10) -> DataFrame:
    """Top trend tokens of original posts in one language."""
    p = original_posts(filter_language(
        distinct_posts(_posts(spark, tables_dir), "lang", "text", "retweeted_status"), lang))
    return top_k(token_counts(p), [("count", "desc"), ("token", "asc")], k) \
        .select(F.col("rank").cast("int"), "token", "count")


def strip_emoji_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post texts without emoji and code points from U+24C2 up."""
    return _texts(spark, tables_dir).select("_id", T.strip_emoji("text").alias("text_out"))


def strip_urls_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post texts without links."""
    return _texts(spark, tables_dir).select("_id", T.strip_urls("text").alias("text_out"))


def strip_mentions_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post texts without mentions."""
    return _texts(spark, tables_dir).select("_id", T.strip_mentions("text").alias("text_out"))


def strip_punctuation_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post texts with newlines and the eighteen marks turned into spaces."""
    return _texts(spark, tables_dir).select("_id", T.strip_punctuation("text").alias("text_out"))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post texts with collapsed spaces, lower case and trimmed ends."""
    return _texts(spark, tables_dir).select("_id", T.normalize_text("text").alias("text_out"))


def remove_stop_words_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Post texts without stop words, other words and repeats kept."""
    stops = read_table(spark, tables_dir, "stop_words")
    return cleaning.drop_stop_words(_texts(spark, tables_dir), "text", stops, "text_out") \
        .select("_id", "text_out")


def clean_post_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fully cleaned post texts, ready for scoring."""
    stops = read_table(spark, tables_dir, "stop_words")
    return cleaning.clean_texts(_texts(spark, tables_dir), stops).select("_id", "clean_text")


def label_sentiment(spark: SparkSession, tables_dir: str, lang: str = "en") -> DataFrame:
    """Clean, score against the lexicon and label posts of one language."""
    p = filter_language(distinct_posts(_posts(spark, tables_dir), "lang", "text"), lang).select("_id", "text")
    labelled = cleaning.label_sentiment(p, read_table(spark, tables_dir, "lexicon"),
                                        read_table(spark, tables_dir, "stop_words"))
    return labelled.select("_id", "clean_text", "polarity", "label")


def sentiment_by_place(spark: SparkSession, tables_dir: str, lang: str = "en") -> DataFrame:
    """Share of each label among the posts of one language at each place."""
    p = filter_language(geolocated_posts(
        distinct_posts(_posts(spark, tables_dir), "lang", "place", "text")), lang)
    p = p.select("_id", F.col("place.name").alias("place_name"), "text")
    labelled = cleaning.label_sentiment(p, read_table(spark, tables_dir, "lexicon"),
                                        read_table(spark, tables_dir, "stop_words"))
    shares = cleaning.label_shares(labelled, ["place_name"])
    return shares.select("place_name", "label", "posts", "share").orderBy("place_name", "label")


def library_polarity_labels(spark: SparkSession, tables_dir: str, lang: str = "en") -> DataFrame:
    """Posts of one language labelled by the general-purpose word list, in which words such as
    "never" or "really" change the words after them."""
    posts = filter_language(distinct_posts(_posts(spark, tables_dir), "lang", "text"), lang)
    labelled = polarity.label_polarity(posts, read_table(spark, tables_dir, "polarity_lexicon"))
    return labelled.select("_id", "polarity", "label")


# Each cleaning step as SQL over the placeholder {x}, in the order they apply.
_WS = T.WHITE_SPACE
_STRIP_SQL = {
    "emoji": f"regexp_replace({{x}}, '{T.EMOJI_PATTERN}', '', 'g')",
    "urls": f"regexp_replace({{x}}, 'http[^{_WS}]*', '', 'g')",
    "mentions": f"regexp_replace({{x}}, '@[^{_WS}]*', '', 'g')",
    "punctuation": "translate({x}, ',.¿?¡!:;^()…#*_&%$' || chr(10), '                   ')",
    "normalize": (f"regexp_replace(lower(regexp_replace({{x}}, ' {{2,}}', ' ', 'g')), "
                  f"'^[{_WS}]+|[{_WS}]+$', '', 'g')"),
}


def _step(name: str, inner: str) -> str:
    return _STRIP_SQL[name].replace("{x}", inner)


def _text_sql(expr: str) -> str:
    return f"WITH p AS ({UNIQUE_POSTS_SQL}) SELECT _id, {expr} AS text_out FROM p"


STRIP_EMOJI_TEXT_SQL = _text_sql(_step("emoji", "text"))
STRIP_URLS_TEXT_SQL = _text_sql(_step("urls", "text"))
STRIP_MENTIONS_TEXT_SQL = _text_sql(_step("mentions", "text"))
STRIP_PUNCTUATION_TEXT_SQL = _text_sql(_step("punctuation", "text"))
NORMALIZE_TEXT_SQL = _text_sql(_step("normalize", "text"))

_PRE_CLEAN_SQL = _step("normalize", _step("punctuation", _step("mentions", _step("urls", _step("emoji", "text")))))


def _stop_words_sql(expr: str, out: str, where: str = "", source: str = UNIQUE_POSTS_SQL,
                    key: str = "_id") -> str:
    """Split ``expr`` on single spaces and drop empty and stop words, keeping order."""
    return f"""
WITH p AS ({source}),
x AS (SELECT {key}, {expr} AS t FROM p {where}),
w AS (SELECT {key}, unnest(string_split(t, ' ')) AS word, generate_subscripts(string_split(t, ' '), 1) AS i FROM x)
SELECT {key}, coalesce(string_agg(word, ' ' ORDER BY i)
                     FILTER (WHERE word <> '' AND word NOT IN (SELECT word FROM stop_words)), '') AS {out}
FROM w GROUP BY {key}
"""


def labels_sql(source: str = UNIQUE_POSTS_SQL, key: str = "_id", where: str = "") -> str:
    """Cleaned texts scored by the mean lexicon score of matching words, labelled."""
    return f"""
WITH c AS ({_stop_words_sql(_PRE_CLEAN_SQL, "clean_text", where, source, key)}),
w AS (SELECT {key}, unnest(string_split(clean_text, ' ')) AS word FROM c),
m AS (SELECT {key}, avg(score)::DOUBLE AS polarity FROM w JOIN lexicon USING (word) GROUP BY {key}),
s AS (SELECT c.{key}, c.clean_text, coalesce(m.polarity, 0.0)::DOUBLE AS polarity FROM c LEFT JOIN m USING ({key}))
SELECT {key}, clean_text, polarity,
       CASE WHEN polarity > 0 THEN 'positive' WHEN polarity < 0 THEN 'negative' ELSE 'neutral' END AS label
FROM s
"""


REMOVE_STOP_WORDS_TEXT_SQL = _stop_words_sql("text", "text_out")

CLEAN_POST_TEXT_SQL = _stop_words_sql(_PRE_CLEAN_SQL, "clean_text")

LABEL_SENTIMENT_SQL = labels_sql(where="WHERE lang = 'en'")


SENTIMENT_BY_PLACE_SQL = f"""
WITH l AS ({LABEL_SENTIMENT_SQL}), p AS ({UNIQUE_POSTS_SQL}),
g AS (SELECT p.place.name AS place_name, l.label FROM l JOIN p USING (_id) WHERE p.{GEO_SQL}),
c AS (SELECT place_name, label, count(*) AS posts FROM g GROUP BY 1, 2)
SELECT place_name, label, posts, posts::DOUBLE / sum(posts) OVER (PARTITION BY place_name) AS share
FROM c ORDER BY place_name, label
"""

SPLIT_LINE_WORDS_SQL = """
SELECT line_id, (generate_subscripts(string_split(value, ' '), 1) - 1)::INTEGER AS pos,
       unnest(string_split(value, ' ')) AS word
FROM text_lines
"""

POST_TREND_TOKENS_SQL = f"""
WITH p AS ({UNIQUE_POSTS_SQL}),
t AS (SELECT _id, unnest(regexp_split_to_array(text, '[ \\n,.]')) AS piece,
             generate_subscripts(regexp_split_to_array(text, '[ \\n,.]'), 1) AS i FROM p)
SELECT _id, (row_number() OVER (PARTITION BY _id ORDER BY i) - 1)::INTEGER AS pos,
       upper(replace(piece, 'ß', 'ss')) AS token
FROM t WHERE piece <> '' AND piece <> 'https://t'
"""

POST_TRENDING_WORDS_SQL = f"""
WITH t AS ({POST_TREND_TOKENS_SQL}), p AS ({UNIQUE_POSTS_SQL}),
c AS (SELECT token, count(*) AS count FROM t JOIN p USING (_id)
      WHERE p.lang = 'en' AND p.retweeted_status IS NULL GROUP BY token)
SELECT (row_number() OVER (ORDER BY count DESC, token))::INTEGER AS rank, token, count
FROM c ORDER BY count DESC, token LIMIT 10
"""

from pyspark.sql import functions as F

from feedlens.functions import text as T


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "t string").select(expr(F.col("t")).alias("o")).first().o


def test_split_words_keeps_empty_words(spark):
    assert one(spark, T.split_words, "a  b ") == ["a", "", "b", ""]
    assert one(spark, T.split_words, "") == [""]
    assert one(spark, T.split_words, "x\ty z") == ["x\ty z"]


def test_trend_tokens(spark):
    assert one(spark, T.trend_tokens, "Hi, see https://t.co/x1") == ["HI", "SEE", "CO/X1"]
    assert one(spark, T.trend_tokens, "straße.\nok") == ["STRASSE", "OK"]


def test_extract_hashtags(spark):
    assert one(spark, T.extract_hashtags, "#a#b foo#bar # #a!") == ["#A", "#B", "#FOO", "#BAR", "#A!"]
    assert one(spark, T.extract_hashtags, "##26A x,#Vota#Hoy.") == ["#26A", "#VOTA", "#HOY"]
    assert one(spark, T.extract_hashtags, "#Straße\tx") == ["#STRASSE\tX"]
    assert one(spark, T.extract_hashtags, "no tags") == []


def test_strip_emoji(spark):
    assert one(spark, T.strip_emoji, "é😐长€") == "é€"
    assert one(spark, T.strip_emoji, "a‍b⌚c") == "abc"
    assert one(spark, T.strip_emoji, "plain - text") == "plain - text"


def test_strip_urls_and_mentions(spark):
    assert one(spark, T.strip_urls, "xhttpy z") == "x z"
    assert one(spark, T.strip_urls, "see http://a.b next HTTP://c") == "see  next HTTP://c"
    assert one(spark, T.strip_mentions, "a@b.c d") == "a d"
    assert one(spark, T.strip_mentions, "@x\tok") == "\tok"


def test_strip_punctuation(spark):
    assert one(spark, T.strip_punctuation, "&amp;") == " amp "
    value = "¿Qué?\n¡Sí! (a-b) 50% $5…#_*^:;'\"x"
    marks = ",.¿?¡!:;^()…#*_&%$\n"
    expected = value.translate({ord(m): " " for m in marks})
    out = one(spark, T.strip_punctuation, value)
    assert out == expected and len(out) == len(value)
    assert "-" in out and "'" in out


def test_normalize_text_is_idempotent(spark):
    for value in ["  Hola   MUNDO  ", "\t a     b  ", "x", "", "  "]:
        once = one(spark, T.normalize_text, value)
        assert one(spark, T.normalize_text, once) == once
    assert one(spark, T.normalize_text, "  Hola   MUNDO  ") == "hola mundo"
    assert one(spark, T.normalize_text, "a \tb") == "a \tb"


def test_remove_stop_words_drops_every_repeat(spark):
    expr = lambda c: T.remove_stop_words(c, ["the", "not", "no"])
    assert one(spark, expr, "the the vote vote") == "vote vote"
    assert one(spark, expr, "the not") == ""
    assert one(spark, expr, "The  vote ") == "The vote"


def test_clean_text_example(spark):
    expr = lambda c: T.clean_text(c, ["the", "not", "no", "a"])
    assert one(spark, expr, "@x The well-known plan, not bad! http://a.b") == "well-known plan bad"

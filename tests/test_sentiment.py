from feedlens.operators.cleaning import label_sentiment


def test_labels_by_sign_of_mean_score(spark):
    lexicon = spark.createDataFrame([("good", 70), ("bad", -70), ("great", 80), ("okay", 0)],
                                    "word string, score bigint")
    stops = spark.createDataFrame([("the",), ("not",)], "word string")
    # Made-up post texts for the test.
    texts = spark.createDataFrame(
        [("1", "good bad"), ("2", "vote"), ("3", ""), ("4", "The GREAT, great day!"),
         ("5", "not good... bad bad"), ("6", "okay")], "_id string, text string")
    out = {r._id: (r.polarity, r.label) for r in label_sentiment(texts, lexicon, stops).collect()}
    assert out["1"] == (0.0, "neutral") and out["2"] == (0.0, "neutral") and out["3"] == (0.0, "neutral")
    assert out["4"] == (80.0, "positive")
    assert out["5"] == (-70 / 3, "negative")
    assert out["6"] == (0.0, "neutral")


def test_join_path_matches_inline_path(spark, monkeypatch):
    import feedlens.operators.cleaning as C
    lexicon = spark.createDataFrame([("good", 70), ("bad", -70), ("fine", 42)], "word string, score bigint")
    stops = spark.createDataFrame([("the",), ("a",)], "word string")
    texts = spark.createDataFrame([("1", "The good, the bad"), ("2", "a fine fine day"), ("3", "the")],
                                  "_id string, text string")
    inline = sorted(tuple(r) for r in label_sentiment(texts, lexicon, stops).collect())
    monkeypatch.setattr(C, "MAX_INLINE_WORDS", 1)
    joined = sorted(tuple(r) for r in label_sentiment(texts, lexicon, stops).collect())
    assert inline == joined


def test_caller_scorer_replaces_lexicon_mean(spark):
    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("double")
    def exclaim_score(texts: pd.Series) -> pd.Series:
        # A made-up scorer for the test: +1 per 'good', -1 per 'bad'.
        return texts.str.count("good").astype(float) - texts.str.count("bad").astype(float)

    lexicon = spark.createDataFrame([("good", 70)], "word string, score bigint")
    stops = spark.createDataFrame([("the",)], "word string")
    texts = spark.createDataFrame([("1", "good good bad"), ("2", "bad"), ("3", "the")], "_id string, text string")
    out = {r._id: (r.polarity, r.label)
           for r in label_sentiment(texts, lexicon, stops, scorer=exclaim_score).collect()}
    assert out == {"1": (1.0, "positive"), "2": (-1.0, "negative"), "3": (0.0, "neutral")}

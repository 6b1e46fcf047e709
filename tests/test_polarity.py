from feedlens.operators import polarity

WORDS = [("good", 70, 60, 100), ("bad", -70, 60, 100), ("great", 80, 60, 120), ("really", 0, 30, 130), ("never", 0, 0, -50), ("odd", 0, 0, 100)]


def scores(spark, texts, words=WORDS):
    rows = spark.createDataFrame([(n, t) for n, t in enumerate(texts)], "_id long, text string")
    table = spark.createDataFrame(words, "word string, polarity long, subjectivity long, intensity long")
    return [(round(r.polarity, 4), r.label) for r in polarity.label_polarity(rows, table).orderBy("_id").collect()]


# Made-up short texts; None and texts without a scored word are neutral.
TEXTS = ["good", "very good", "not good", "Really GOOD!", "not really good", "never a good day", "never in my life a good day",
         "good bad", "great good", "not bad, good", "odd", "", None, "really", "@good http://good really great @x"]


def test_words_change_the_words_after_them(spark):
    assert scores(spark, TEXTS) == [
        (0.7, "positive"), (0.91, "positive"), (-0.35, "negative"), (0.91, "positive"), (-0.455, "negative"),
        (-0.35, "negative"), (0.7, "positive"), (0.0, "neutral"), (0.82, "positive"), (0.525, "positive"),
        (0.0, "neutral"), (0.0, "neutral"), (0.0, "neutral"), (0.0, "neutral"), (1.0, "positive")]


def test_a_long_word_list_gives_the_same_scores(spark, monkeypatch):
    inline = scores(spark, TEXTS)
    monkeypatch.setattr(polarity, "MAX_INLINE_WORDS", 3)
    assert scores(spark, TEXTS) == inline

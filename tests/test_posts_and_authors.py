from pyspark.sql import functions as F

from feedlens.operators import graph, places, posts as P, sampling, users
from feedlens.functions.hashing import keyed_hash
from tests.builders import posts_df, post


def test_drop_missing_keeps_other_spellings(spark):
    df = spark.createDataFrame([(None,), ("null",), ("Null",), ("",)], "name string")
    assert sorted(r.name for r in P.drop_missing(df, "name").collect()) == ["", "Null"]


def test_retweet_ratio_drops_unmatched_authors(spark):
    # Made-up accounts: 'a' writes and is retweeted; 'b' writes but is never retweeted;
    # 'c' is retweeted but never writes; the repeated row counts once.
    rows = [post(1, "a"), post(1, "a"), post(2, "a"), post(3, "b", rt_of="a"),
            post(4, "b", rt_of="c"), post(5, "x", user_lang="en", rt_of="a"),
            post(6, "y", rt_of=False)]
    out = users.retweet_ratio(posts_df(spark, rows), "es").collect()
    assert [(r.screen_name, r.tweets, r.retweeted, r.ratio_tweet_retweeted) for r in out] == [("a", 2, 2, 1.0)]
    counts = {r.screen_name: r.retweeted for r in users.retweet_counts(posts_df(spark, rows)).collect()}
    assert counts == {"a": 2, "c": 1}


def test_user_activity_ties_by_name(spark):
    rows = [post(1, "b"), post(2, "a"), post(3, "c", user_lang="ES"), post(4, "d", user_lang=None)]
    out = users.user_activity(posts_df(spark, rows), "es").collect()
    assert [r.screen_name for r in out] == ["a", "b"]


def test_keyed_hash_matches_portable_definition(spark):
    row = spark.createDataFrame([("7",)], "k string").select(keyed_hash("k", 42).alias("h")).first()
    assert row.h == 1409445407


def test_keyed_sample_ignores_partitioning_and_nests(spark):
    df = spark.range(5000).select(F.col("id").cast("string").alias("_id"))
    a = {r._id for r in sampling.uniform_sample(df.repartition(7), 0.1).collect()}
    b = {r._id for r in sampling.uniform_sample(df.coalesce(1), 0.1).collect()}
    small = {r._id for r in sampling.uniform_sample(df, 0.05).collect()}
    assert a == b and small <= a and 350 < len(a) < 650


def test_stratum_fractions_example(spark):
    per_seat = spark.createDataFrame(
        [("A", 8, 3, 8 / 3), ("B", 83, 4, 83 / 4), ("Z", 5, 0, None)],
        "capital string, tweets bigint, seats bigint, tweets_per_seat double")
    out = {r.capital: r.fraction for r in sampling.stratum_fractions(per_seat).collect()}
    assert out == {"A": 0.9975, "B": 0.12819277108433735}


def test_posts_per_seat_takes_largest_seats_and_guards_zero(spark):
    tally = spark.createDataFrame([("A", 10), ("B", 4), ("C", 3)], "name string, tweets bigint")
    provinces = spark.createDataFrame([("A", 2), ("A", 5), ("B", 0), ("C", None), ("D", 1)],
                                      "capital string, seats bigint")
    out = [(r.capital, r.seats, r.tweets_per_seat) for r in places.posts_per_seat(tally, provinces).collect()]
    assert out == [("A", 5, 2.0), ("B", 0, None), ("C", None, None)]


def test_graph_edges_and_degrees(spark):
    rows = [post(i, "a", rt_of="b") for i in range(3)] + [post(10, "a", rt_of="c")] + \
           [post(20 + i, "d", rt_of="d") for i in range(2)]
    edges = graph.retweet_edges(posts_df(spark, rows))
    assert sorted(tuple(r) for r in edges.collect()) == [("a", "b", 3), ("d", "d", 2)]
    outs = sorted(tuple(r) for r in graph.out_degrees(edges).collect())
    ins = sorted(tuple(r) for r in graph.in_degrees(edges).collect())
    assert outs == [("a", 1), ("d", 1)] and ins == [("b", 1), ("d", 1)]
    assert sorted(r.id for r in graph.graph_vertices(edges).collect()) == ["a", "b", "d"]
    summary = graph.graph_summary(graph.graph_vertices(edges), edges).first()
    assert tuple(summary) == (3, 2, 1, 5)


def test_corpus_counts_empty_input(spark):
    empty = posts_df(spark, [])
    assert tuple(P.corpus_counts(empty).first()) == (0, 0, 0, 0)

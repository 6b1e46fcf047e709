"""Laws that hold on the real tables whatever their content."""

from pyspark.sql import functions as F

from feedlens.operators import graph
from feedlens.operators.words import line_words, windowed_counts
from feedlens.plans import corpus, feed, sampling
from feedlens.sources.tables import read_posts, read_table
from tests.conftest import data_dir


def test_degrees_sum_to_edge_count(spark):
    posts = read_posts(spark, f"{data_dir('sf0.01')}/posts.parquet")
    edges = graph.retweet_edges(posts)
    n = edges.count()
    assert graph.in_degrees(edges).agg(F.sum("in_degree")).first()[0] == n
    assert graph.out_degrees(edges).agg(F.sum("out_degree")).first()[0] == n


def test_sliding_window_counts_sum_to_rows_times_overlap(spark):
    rows = read_table(spark, data_dir("sf0.01"), "text_lines").select("arrived_at", F.lit(1).alias("k"))
    counts = windowed_counts(rows, "arrived_at", "k", "10 minutes", "5 minutes")
    assert counts.agg(F.sum("count")).first()[0] == 2 * rows.count()
    sentiment = feed.sentiment_windows(spark, data_dir("sf0.001"))
    accepted = feed.feed_ingest(spark, data_dir("sf0.001")).count()
    assert sentiment.agg(F.sum("count")).first()[0] == 18 * accepted


def test_words_rebuild_each_line(spark):
    text = read_table(spark, data_dir("sf0.01"), "text_lines")
    words = line_words(text, "value", "line_id")
    rebuilt = words.groupBy("line_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "word"))),
                                 lambda s: s["word"]), " ").alias("value"))
    assert rebuilt.join(text.select("line_id", "value"), ["line_id", "value"], "left_anti").count() == 0
    assert rebuilt.count() == text.count()


def test_partitions_of_the_corpus(spark):
    folder = data_dir("sf0.01")
    overview = corpus.post_corpus_overview(spark, folder).first()
    originals = corpus.original_posts(spark, folder).count()
    retweets = corpus.retweet_posts(spark, folder).count()
    assert originals + retweets == overview.posts and originals == overview.originals
    assert corpus.place_counts(spark, folder).agg(F.sum("tweets")).first()[0] == overview.geolocated


def test_smaller_sample_is_a_subset(spark):
    folder = data_dir("sf0.01")
    small = {r._id for r in sampling.uniform_sample(spark, folder, 0.01).collect()}
    large = {r._id for r in sampling.uniform_sample(spark, folder, 0.1).collect()}
    assert small <= large and len(large) > len(small)


def test_stratified_fractions_equalize_posts_per_seat(spark):
    folder = data_dir("sf0.01")
    per_seat = {r.capital: r for r in corpus.posts_per_seat(spark, folder).collect()}
    fractions = sampling.stratum_fractions(spark, folder).collect()
    targets = {round(r.fraction * per_seat[r.capital].tweets / per_seat[r.capital].seats, 9)
               for r in fractions if r.fraction < 1}
    assert len(targets) <= 1

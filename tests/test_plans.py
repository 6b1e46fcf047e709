"""Physical plans: filters reach the Parquet scan, only needed columns are read, and
bounded lookups are broadcast rather than shuffled."""

from feedlens.operators import places, users
from feedlens.operators.words import top_words_per_window
from feedlens.plans import sampling as sampling_jobs, text as text_jobs
from feedlens.sources.tables import read_posts, read_table
from tests.conftest import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_language_filter_and_pruning_reach_the_scan(spark):
    posts = read_posts(spark, f"{data_dir('sf0.001')}/posts.parquet")
    plan = plan_of(users.user_activity(posts, "es"))
    assert "EqualTo(user.lang,es)" in plan
    assert "text" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert "SortAggregate" not in plan


def test_provinces_are_broadcast(spark):
    posts = read_posts(spark, f"{data_dir('sf0.001')}/posts.parquet")
    provinces = read_table(spark, data_dir("sf0.001"), "provinces")
    plan = plan_of(places.posts_per_seat(places.place_tallies(posts), provinces))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_lexicon_scoring_needs_no_join(spark):
    plan = plan_of(text_jobs.label_sentiment(spark, data_dir("sf0.001")))
    assert "Join" not in plan
    assert "EqualTo(lang,en)" in plan


def test_hashtag_comparison_scans_texts_once(spark):
    plan = plan_of(sampling_jobs.compare_hashtags(spark, data_dir("sf0.001")))
    schemas = [line.split("ReadSchema: ")[1] for line in plan.split("\n") if "ReadSchema: " in line]
    assert sum("text:string" in schema for schema in schemas) == 1
    assert all("country_code" not in schema for schema in schemas)


def test_top_words_per_window_limits_groups_before_the_shuffle(spark):
    counts = spark.createDataFrame(
        [(1, 2, "a", 3), (1, 2, "b", 5), (1, 2, "c", 1), (2, 3, "a", 1)],
        "window_start long, window_end long, word string, count long")
    ranked = top_words_per_window(counts, 2)
    assert "WindowGroupLimit" in ranked._jdf.queryExecution().optimizedPlan().toString() \
        or "WindowGroupLimit" in plan_of(ranked)
    assert sorted((r.window_start, r.rank, r.word) for r in ranked.collect()) == \
        [(1, 1, "b"), (1, 2, "a"), (2, 1, "a")]

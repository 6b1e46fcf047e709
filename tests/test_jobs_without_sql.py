"""Jobs whose result is not fixed exactly: checked against brute-force forms, laws and
round trips."""

import os

from pyspark.sql import functions as F

from feedlens.plans import corpus, feed
from tests.conftest import data_dir, duck


def test_approx_daily_authors_within_error(spark):
    got = {r.day: r.authors for r in corpus.approx_daily_authors(spark, data_dir("sf0.01")).collect()}
    exact = duck("sf0.01").sql("""
        SELECT (created_at AT TIME ZONE 'UTC')::DATE AS day, count(DISTINCT "user".screen_name) AS n
        FROM posts WHERE created_at IS NOT NULL AND "user".screen_name IS NOT NULL GROUP BY 1""").fetchall()
    assert set(got) == {d for d, _ in exact}
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n


def test_json_round_trip_loses_nothing(spark):
    out = corpus.posts_json_round_trip(spark, data_dir("sf0.01"))
    assert out.where(~F.col("same")).count() == 0
    assert out.count() == out.select("_id").distinct().count()
    assert out.where(F.col("payload").contains(":null")).count() > 0


def test_catalog_lists_every_column(spark):
    out = corpus.catalog_description(spark, data_dir("sf0.001")).collect()
    rows = {(r.table_name, r.column_name): r for r in out}
    assert rows[("posts", "place")].data_type == "struct<name:string,country_code:string,place_type:string>"
    assert rows[("flight_records", "key")].data_type == "binary"
    assert rows[("rate_rows", "emitted_at")].position == 1
    assert all(r.is_temporary for r in out) and len(out) == 31


def test_watermarked_windows_within_bounds(spark):
    d = data_dir("sf0.01")
    full = {(r.window_start, r.label): r["count"] for r in feed.sentiment_windows(spark, d).collect()}
    bounded = {(r.window_start, r.label): r["count"]
               for r in feed.watermarked_sentiment_windows(spark, d).collect()}
    assert set(bounded) <= set(full)
    assert all(0 < n <= full[k] for k, n in bounded.items())


def test_sql_view_query_replaces_views(spark):
    first = corpus.sql_view_query(spark, data_dir("sf0.001"), "SELECT count(*) AS n FROM posts").first().n
    again = corpus.sql_view_query(spark, data_dir("sf0.01"), "SELECT count(*) AS n FROM posts").first().n
    assert again > first > 0

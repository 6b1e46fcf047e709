import datetime as dt

from pyspark.sql import functions as F

from feedlens.operators import words as W
from feedlens.schemas import TEXT_LINE
from feedlens.sources.streams import file_stream
from feedlens.streaming.runner import run_to_completion
from feedlens.streaming.sinks import complete_table_sink, file_sink, read_complete, text_sink
from feedlens.streaming.store import KeyedTable

T0 = dt.datetime(2026, 4, 10, 0, 0, tzinfo=dt.timezone.utc)


def write_lines(spark, folder, name, lines, first_id=0, seconds=None):
    rows = [(first_id + i, T0 + dt.timedelta(seconds=(seconds[i] if seconds else first_id + i)), v)
            for i, v in enumerate(lines)]
    spark.createDataFrame(rows, TEXT_LINE).coalesce(1).write.parquet(f"{folder}/{name}")


def line_stream(spark, folder, per_trigger=1):
    return file_stream(spark, folder, TEXT_LINE, "parquet", per_trigger, recursiveFileLookup="true")


def test_running_counts_ignore_batch_boundaries_and_resume(spark, scratch):
    landing, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    write_lines(spark, landing, "a", ["a  b ", "Apple apple", ""])
    write_lines(spark, landing, "b", ["a b", "apple"], 10)

    def run():
        counts = W.word_counts(W.line_words(line_stream(spark, landing), "value"))
        return run_to_completion(complete_table_sink(counts, out, ck))

    query = run()
    assert len(query.recentProgress) >= 2
    write_lines(spark, landing, "c", ["b b"], 20)
    run()
    got = {r.word: r["count"] for r in read_complete(spark, out).collect()}
    assert got == {"a": 2, "b": 4, "": 3, "Apple": 1, "apple": 2}


def test_keyed_table_is_idempotent_and_current(spark, scratch):
    landing, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    write_lines(spark, landing, "a", ["x y", "y"])
    write_lines(spark, landing, "b", ["y z"], 10)
    counts = W.word_counts(W.line_words(line_stream(spark, landing), "value"))
    table = KeyedTable(spark, out, counts.schema, "word")
    run_to_completion(table.sink(counts, ck))
    run_to_completion(table.sink(counts, ck))
    got = {r.word: r["count"] for r in table.read().collect()}
    assert got == {"x": 1, "y": 3, "z": 1}


def test_text_sink_restart_writes_nothing_twice(spark, scratch):
    landing, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    write_lines(spark, landing, "a", ["alpha be gamma", "delta"])
    for _ in range(2):
        words = W.timestamped_words(line_stream(spark, landing), 3)
        run_to_completion(text_sink(words, "word", out, ck))
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["alpha", "delta", "gamma"]


def test_sliding_windows_hold_each_row_twice(spark):
    rows = spark.createDataFrame([(T0 + dt.timedelta(seconds=7), 1)], "ts timestamp, value bigint")
    out = W.window_members(rows, "ts", "value").collect()
    starts = sorted((r.window_start.replace(tzinfo=None), r.window_end.replace(tzinfo=None)) for r in out)
    base = T0.replace(tzinfo=None)
    assert starts == [(base, base + dt.timedelta(seconds=10)),
                      (base + dt.timedelta(seconds=5), base + dt.timedelta(seconds=15))]


def test_ninety_second_windows_hold_a_post_eighteen_times(spark):
    rows = spark.createDataFrame([(T0 + dt.timedelta(seconds=3), "positive")], "ts timestamp, label string")
    out = W.windowed_counts(rows, "ts", "label", "90 seconds", "5 seconds")
    assert out.count() == 18 and out.agg(F.sum("count")).first()[0] == 18


def test_watermark_releases_closed_windows(spark, scratch):
    landing, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    write_lines(spark, landing, "a", ["a"], 0, seconds=[1000])
    write_lines(spark, landing, "b", ["late"], 1, seconds=[10])
    write_lines(spark, landing, "c", ["b"], 2, seconds=[1001])
    stream = line_stream(spark, landing).withWatermark("arrived_at", "60 seconds")
    counts = W.windowed_counts(stream.select("arrived_at", F.lit("x").alias("k")),
                               "arrived_at", "k", "10 seconds", "5 seconds")
    table = KeyedTable(spark, out, counts.schema, ["window_start", "window_end", "k"])
    query = run_to_completion(table.sink(counts, ck))
    got = {r.window_start.replace(tzinfo=None): r["count"]
           for r in table.read().collect()}
    base = T0.replace(tzinfo=None)
    # On-time rows are never dropped; the late row may or may not be counted.
    assert got[base + dt.timedelta(seconds=995)] == 2 and got[base + dt.timedelta(seconds=1000)] == 2
    assert sum(got.values()) in (4, 6)
    # Only the two open windows remain in state once the watermark has passed the rest.
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 2


def test_append_sink_twice_on_one_checkpoint(spark, scratch):
    landing, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    write_lines(spark, landing, "a", ["x", "y"])
    for _ in range(2):
        run_to_completion(file_sink(line_stream(spark, landing), out, ck))
    assert spark.read.parquet(out).count() == 2


def test_counter_source_micro_batches(spark, scratch):
    from feedlens.sources.streams import rate_stream
    from feedlens.streaming.runner import run_stream
    query = run_stream(file_sink(rate_stream(spark, micro_batch=True, rows_per_batch=5),
                                 f"{scratch}/out", f"{scratch}/ck"))
    try:
        while len(query.recentProgress) < 3:
            query.awaitTermination(0.5)
    finally:
        query.stop()
    values = sorted(r.value for r in spark.read.parquet(f"{scratch}/out").collect())
    assert values == list(range(len(values))) and len(values) >= 10


def test_stream_top_k_and_limit(spark, scratch):
    from feedlens.operators.ranking import limit_stream, stream_top_k
    landing = f"{scratch}/in"
    write_lines(spark, landing, "a", ["b a b c", "c b"])
    counts = W.word_counts(W.line_words(line_stream(spark, landing), "value"))
    top = stream_top_k(counts, "count", "word", 2)
    run_to_completion(complete_table_sink(top, f"{scratch}/top", f"{scratch}/ck1"))
    assert sorted(tuple(r) for r in read_complete(spark, f"{scratch}/top").collect()) == [("b", 3), ("c", 2)]
    limited = limit_stream(W.line_words(line_stream(spark, landing), "value"), 3)
    run_to_completion(file_sink(limited, f"{scratch}/lim", f"{scratch}/ck2"))
    assert spark.read.parquet(f"{scratch}/lim").count() == 3


def test_windowed_tags_drop_copies_across_batches_and_restarts(spark, scratch):
    from feedlens.operators.hashtags import windowed_tag_counts
    from feedlens.schemas import POST
    from tests.builders import post, posts_df
    t1 = T0 + dt.timedelta(minutes=7)
    # Made-up posts for the test; post 1 is captured again in a later file.
    first = [post(1, "a", text="#Vota #vota", created=t1), post(2, "b", text="x#Hoy", created=t1)]
    later = [post(1, "a", text="#Vota #vota", created=t1), post(3, "c", text="#hoy.", created=t1 + dt.timedelta(minutes=5))]
    landing, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    posts_df(spark, first).coalesce(1).write.parquet(f"{landing}/a")

    def run():
        stream = file_stream(spark, landing, POST, "parquet", 1, recursiveFileLookup="true")
        run_to_completion(complete_table_sink(windowed_tag_counts(stream), out, ck))

    run()
    posts_df(spark, later).coalesce(1).write.parquet(f"{landing}/b")
    run()
    streamed = sorted((r.window_start.replace(tzinfo=None), r.hashtag, r.num)
                      for r in read_complete(spark, out).collect())
    batch = sorted((r.window_start.replace(tzinfo=None), r.hashtag, r.num)
                   for r in windowed_tag_counts(posts_df(spark, first + later)).collect())
    assert streamed == batch
    base = T0.replace(tzinfo=None)
    assert (base + dt.timedelta(minutes=5), "#VOTA", 2) in streamed
    assert (base + dt.timedelta(minutes=5), "#HOY", 2) in streamed
    assert (base + dt.timedelta(minutes=10), "#HOY", 1) in streamed


def test_state_has_as_many_partitions_as_the_session_sets(spark, scratch):
    landing = f"{scratch}/in"
    write_lines(spark, landing, "a", ["x y", "y"])
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        counts = W.word_counts(W.line_words(line_stream(spark, landing), "value"))
        query = run_to_completion(complete_table_sink(counts, f"{scratch}/out", f"{scratch}/ck"))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert query.lastProgress["stateOperators"][0]["numShufflePartitions"] == 40

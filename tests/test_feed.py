from pyspark.sql import functions as F
import datetime as dt
import json

from feedlens.operators import feed
from feedlens.schemas import FEED_ENVELOPE_RECORD
from feedlens.streaming.feed import FeedIngest, read_accepted
from feedlens.sources.streams import file_stream

T0 = dt.datetime(2026, 4, 12, 18, 0, tzinfo=dt.timezone.utc)


def body(pid, lang="en", refs=None, users=True, created="2026-04-12T18:03:07.123Z", text="hi there"):
    # Made-up feed records for the test; no real account is involved.
    data = {"id": pid, "author_id": "9", "text": text, "lang": lang}
    if created is not None:
        data["created_at"] = created
    if refs is not None:
        data["referenced_tweets"] = refs
    env = {"data": data}
    if users is True:
        env["includes"] = {"users": [{"id": "9", "name": "N", "username": "nine",
                                      "public_metrics": {"followers_count": 3, "following_count": 4}}]}
    elif users == "empty":
        env["includes"] = {"users": []}
    return json.dumps(env)


def records(spark, bodies, first_seq=0):
    rows = [(first_seq + i, T0, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, FEED_ENVELOPE_RECORD)


def test_acceptance_rules(spark):
    bodies = [body("1", refs=[{"type": "replied_to", "id": "0"}]), body("2", lang="es"),
              '{"data": {"id": "3", "lang": "en"', body("4", users="empty"), body("5", refs=[]),
              body("6", created="Sun Apr 12 18:03:07 +0000 2026"), "", '{"errors": [1]}',
              body("7", users=False), body("8")]
    out = {r.id: r for r in feed.ingest_batch(records(spark, bodies)).collect()}
    assert sorted(out) == ["4", "7", "8"]
    assert out["4"].screen_name is None and out["7"].user_id is None
    assert out["8"].screen_name == "nine" and out["8"].followers_count == 3
    bad = feed.quarantined(feed.decode_envelopes(records(spark, bodies))).collect()
    assert sorted(r.seq for r in bad) == [2, 5, 6, 7]


def test_body_cut_off_after_its_data_is_bad(spark):
    whole = body("5")
    cut = whole[:whole.index('"includes"') + len('"includes":{"users":')]
    out = feed.ingest_batch(records(spark, [cut, whole.replace('"5"', '"6"', 1)])).collect()
    assert [r.id for r in out] == ["6"]
    parsed = feed.created_at_parse(records(spark, [cut])).first()
    assert parsed.raw is None and parsed.created_at is None


def test_redelivery_keeps_smallest_seq(spark):
    out = feed.ingest_batch(records(spark, [body("8"), body("9"), body("8")], first_seq=10)).collect()
    assert sorted((r.id, r.seq) for r in out) == [("8", 10), ("9", 11)]


def _write_batch(spark, folder, name, bodies, first_seq):
    records(spark, bodies, first_seq).coalesce(1).write.parquet(f"{folder}/{name}")


def test_stream_ingest_restarts_without_duplicates(spark, scratch):
    landing = f"{scratch}/landing"
    _write_batch(spark, landing, "a", [body("1"), body("2"), "junk"], 0)
    acc, quar, ck = f"{scratch}/acc", f"{scratch}/quar", f"{scratch}/ck"

    def run():
        stream = file_stream(spark, landing, FEED_ENVELOPE_RECORD, "parquet", recursiveFileLookup="true")
        FeedIngest(spark, acc, quar).run(stream, ck)

    run()
    _write_batch(spark, landing, "b", [body("2"), body("3")], 3)
    run()
    run()
    got = sorted((r.id, r.seq) for r in read_accepted(spark, acc).collect())
    assert got == [("1", 0), ("2", 1), ("3", 4)]
    assert [r.seq for r in spark.read.parquet(quar).collect()] == [2]


def test_limit_counts_accepted_only(spark, scratch):
    landing = f"{scratch}/landing"
    _write_batch(spark, landing, "a", [body("1", lang="es"), body("2"), body("2"), "junk",
                                       body("3"), body("4")], 0)
    stream = file_stream(spark, landing, FEED_ENVELOPE_RECORD, "parquet", recursiveFileLookup="true")
    intake = FeedIngest(spark, f"{scratch}/acc", f"{scratch}/quar", limit=2)
    intake.run(stream, f"{scratch}/ck")
    assert sorted(r.id for r in read_accepted(spark, f"{scratch}/acc").collect()) == ["2", "3"]
    assert intake.limit_reached.is_set()


def test_hourly_archive_layout_and_restart(spark, scratch):
    from feedlens.plans.feed import archive_posts, read_archive
    landing = f"{scratch}/landing"
    late = body("9", created="2026-04-09T07:59:59.999Z")
    _write_batch(spark, landing, "a", [body("1"), body("2", created="2026-04-12T19:00:00.000Z", users=False),
                                       late], 0)
    stream = file_stream(spark, landing, FEED_ENVELOPE_RECORD, "parquet", recursiveFileLookup="true")
    FeedIngest(spark, f"{scratch}/acc", f"{scratch}/quar").run(stream, f"{scratch}/ck")
    for _ in range(2):
        archive_posts(spark, f"{scratch}/acc", f"{scratch}/arch", f"{scratch}/arch_ck", records_per_file=1)
    rows = {r.id: (r.year, r.month, r.day, r.hour) for r in read_archive(spark, f"{scratch}/arch").collect()}
    assert rows == {"1": ("26", "04", "12", "18"), "2": ("26", "04", "12", "19"), "9": ("26", "04", "09", "07")}
    import glob
    assert glob.glob(f"{scratch}/arch/year=26/month=04/day=09/hour=07/*.json")
    text = open(glob.glob(f"{scratch}/arch/year=26/month=04/day=12/hour=18/*.json")[0]).read()
    assert '"followers_count":3' in text and '"lang":"en"' in text
    nulls = open(glob.glob(f"{scratch}/arch/year=26/month=04/day=12/hour=19/*.json")[0]).read()
    assert '"screen_name":null' in nulls


def test_empty_feed_gives_empty_tables(spark, scratch):
    from feedlens.streaming.feed import accepted_stream
    from feedlens.streaming.results import run_append
    landing = f"{scratch}/landing"
    records(spark, []).write.parquet(f"{landing}/a")
    stream = file_stream(spark, landing, FEED_ENVELOPE_RECORD, "parquet", recursiveFileLookup="true")
    FeedIngest(spark, f"{scratch}/acc", f"{scratch}/quar").run(stream, f"{scratch}/ck")
    assert read_accepted(spark, f"{scratch}/acc").count() == 0
    assert run_append(spark, accepted_stream(spark, f"{scratch}/acc"), "empty").count() == 0


def test_feed_in_many_files_out_of_order_gives_the_same_rows(spark, scratch):
    from feedlens.plans import feed
    from tests.conftest import data_dir, normalized
    whole = data_dir("sf0.001")
    for name in ("lexicon", "stop_words"):
        spark.read.parquet(f"{whole}/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    envelopes = spark.read.parquet(f"{whole}/feed_envelopes.parquet").withColumn("part", F.col("seq") % 12)
    for part in (7, 2, 11, 0, 5, 9, 1, 10, 3, 8, 6, 4):
        rows = envelopes.where(F.col("part") == part).drop("part").coalesce(1)
        rows.write.mode("append").parquet(f"{scratch}/feed_envelopes.parquet")
    one_by_one = feed.run_ingest(spark, scratch, max_files_per_trigger=1)
    accepted = normalized(read_accepted(spark, f"{one_by_one.folder}/accepted").collect())
    assert accepted == normalized(feed.feed_ingest(spark, whole).collect())
    limited = feed.run_ingest(spark, scratch, limit=7, max_files_per_trigger=1)
    assert (normalized(read_accepted(spark, f"{limited.folder}/accepted", 7).collect())
            == normalized(read_accepted(spark, f"{one_by_one.folder}/accepted", 7).collect()))
    for job in (feed.feed_ingest, feed.limit_accepted_feed, feed.watermarked_sentiment_windows):
        expected = job(spark, whole).collect()
        assert expected and normalized(job(spark, scratch).collect()) == normalized(expected)


def test_a_later_batch_brings_the_first_copy(spark, scratch):
    from feedlens.streaming.feed import accepted_stream
    from feedlens.streaming.results import run_append
    acc, landing = f"{scratch}/acc", f"{scratch}/landing"
    for n, (bodies, seq) in enumerate([([body("1"), body("2")], 10), ([body("2"), body("3")], 0), ([body("2")], 5), ([body("1")], 20)]):
        _write_batch(spark, landing, str(n), bodies, seq)
        stream = file_stream(spark, landing, FEED_ENVELOPE_RECORD, "parquet", recursiveFileLookup="true")
        FeedIngest(spark, acc, f"{scratch}/quar").run(stream, f"{scratch}/ck")
    assert sorted((r.id, r.seq) for r in read_accepted(spark, acc).collect()) == [("1", 10), ("2", 0), ("3", 1)]
    assert sorted(r.id for r in run_append(spark, accepted_stream(spark, acc), "again").collect()) == ["1", "2", "3"]


def test_archive_folders_are_in_utc_in_any_session(spark, scratch):
    from feedlens.streaming.runner import run_to_completion
    from feedlens.streaming.sinks import archive_by_hour
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 UTC on a day when New York has no such hour.
        rows = spark.range(1).select("id", F.timestamp_micros(F.lit(1772937000000000)).alias("created_at"))
        rows.write.parquet(f"{scratch}/in")
        posts = spark.readStream.schema(rows.schema).parquet(f"{scratch}/in")
        run_to_completion(archive_by_hour(posts, f"{scratch}/out", f"{scratch}/ck"))
        path = spark.read.json(f"{scratch}/out").select(F.input_file_name()).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert "/year=26/month=03/day=08/hour=02/" in path


def test_body_that_repeats_a_key_is_accepted(spark):
    # A made-up record; JSON allows an object to repeat a key.
    repeated = body("1").replace('"lang": "en"', '"lang": "en", "lang": "en"')
    assert [r.id for r in feed.ingest_batch(records(spark, [repeated])).collect()] == ["1"]
    assert feed.quarantine_reasons(feed.decode_envelopes(records(spark, [repeated, '{"a": 1} x', '{"a": 1, "a"']))
                                   ).first().records == 2


def test_each_sink_goes_on_where_it_stopped_and_ranks_all_posts(spark, scratch):
    from feedlens.plans.feed import analysed_trends, deliver_posts
    from feedlens.streaming.results import StreamRun
    run = StreamRun(spark, "fan-out", f"{scratch}/run")
    landing = f"{scratch}/landing"
    batches = [[body("1", text="red blue"), body("2", text="red")], [body("3", text="blue blue"), body("4", text="green")]]
    for n, bodies in enumerate(batches):
        _write_batch(spark, landing, str(n), bodies, 2 * n)
        stream = file_stream(spark, landing, FEED_ENVELOPE_RECORD, "parquet", recursiveFileLookup="true")
        FeedIngest(spark, f"{run.folder}/accepted", f"{run.folder}/quarantine").run(stream, run.checkpoint)
        for _ in range(2):
            report = {tuple(r) for r in deliver_posts(spark, run).collect()}
            assert report == {("archive", 2 * n + 2, 0), ("analysis", 2 * n + 2, 0)}
    assert [tuple(r) for r in analysed_trends(spark, run).orderBy("rank").collect()] == [
        (1, "BLUE", 3), (2, "RED", 2), (3, "GREEN", 1)]


def test_windows_are_stored_once_and_only_when_closed(spark, scratch):
    from feedlens.streaming.results import StreamRun, run_closed_windows
    run = StreamRun(spark, "windows", f"{scratch}/run")
    seen = []
    for n, seconds in enumerate([[0, 5, 30], [100, 101], [1000]]):
        rows = spark.createDataFrame([(x,) for x in seconds], "s long")
        rows.select(F.timestamp_seconds("s").alias("t")).coalesce(1).write.parquet(f"{scratch}/in/{n}")
        posts = spark.readStream.schema("t timestamp").option("recursiveFileLookup", "true").parquet(f"{scratch}/in")
        counts = posts.withWatermark("t", "10 seconds").groupBy(F.window("t", "20 seconds").alias("w")).count()
        every = run_closed_windows(spark, counts, "windows", run)
        seen.append((sorted(r[0] for r in every.select(F.unix_seconds("w.start")).collect()),
                     sorted(r[0] for r in spark.read.parquet(run.out).select(F.unix_seconds("w.start")).collect())))
    assert seen == [([0, 20], [0]), ([0, 20, 100], [0, 20]), ([0, 20, 100, 1000 // 20 * 20], [0, 20, 100])]


def test_sentiment_windows_take_word_lists_of_any_size(spark, monkeypatch):
    from feedlens.operators import cleaning
    from feedlens.plans.feed import sentiment_windows
    from tests.conftest import data_dir
    inline = sentiment_windows(spark, data_dir("sf0.001")).collect()
    monkeypatch.setattr(cleaning, "MAX_INLINE_WORDS", 1)
    assert inline and sentiment_windows(spark, data_dir("sf0.001")).collect() == inline

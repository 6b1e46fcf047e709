"""Stored tables that streams and imports keep current: any order, restarts and replays give
the same rows. All records are made up for the tests."""

import datetime as dt
import glob
import json
import os
import shutil

import pytest
from pyspark.sql.types import LongType, StringType, StructField, StructType

from feedlens.plans.flights import update_positions
from feedlens.schemas import TOPIC_RECORD
from feedlens.sources.streams import file_stream
from feedlens.streaming import store
from feedlens.streaming.capture import CaptureImport, decode_posts
from feedlens.streaming.results import StreamRun
from feedlens.streaming.store import KeyedTable

T0 = dt.datetime(2026, 4, 12, tzinfo=dt.timezone.utc)
COUNTS = StructType([StructField("word", StringType()), StructField("count", LongType())])


def write_batches(spark, table, batches, first=0):
    for n, rows in enumerate(batches, first):
        table.write(spark.createDataFrame(rows, COUNTS), n)
    return {r.word: r["count"] for r in table.read().collect()}


def test_a_batch_writes_its_own_rows_and_folding_keeps_the_table(spark, scratch):
    table = KeyedTable(spark, f"{scratch}/t", COUNTS, "word")
    whole = [(f"w{n}", n) for n in range(5_000)]
    expected = dict(whole)
    assert write_batches(spark, table, [whole]) == expected
    size = lambda n: sum(os.path.getsize(f) for f in glob.glob(f"{scratch}/t/batches/{n}/*.parquet"))
    for n in range(1, 7):
        expected |= {f"w{n}": -n, f"new{n}": n}
        assert write_batches(spark, table, [[(f"w{n}", -n), (f"new{n}", n)]], n) == expected
        assert size(n) < size(0) / 10
    assert len(glob.glob(f"{scratch}/t/snapshots/*")) == 1  # made once the batches weighed enough, not each time
    # A snapshot whose write was cut off does not count, and a replayed batch changes nothing.
    shutil.copytree(glob.glob(f"{scratch}/t/snapshots/*")[0], f"{scratch}/t/snapshots/6", ignore=shutil.ignore_patterns("_SUCCESS"))
    assert write_batches(spark, table, [[("w6", -6), ("new6", 6)]], 6) == expected


@pytest.mark.parametrize("most", [2, 64])
def test_added_counts_do_not_depend_on_folding(spark, scratch, monkeypatch, most):
    monkeypatch.setattr(store, "MOST_BATCHES", most)
    table = KeyedTable(spark, f"{scratch}/t", COUNTS, "word", added=True)
    assert write_batches(spark, table, [[("a", 1), ("a", 2)], [("b", 5)], [("a", 4), (None, 1)], []]) == {"a": 7, "b": 5, None: 1}
    assert write_batches(spark, table, [[("b", 5)]], 1)["b"] == 5


def report(offset, callsign, minute, longitude, **fields):
    value = {"longitude": longitude, "latitude": 1.0, "callsign": callsign, "country": None, "velocity": 2.0, "vertical_rate": "0"} | fields
    return offset, 0, T0 + dt.timedelta(minutes=minute), None, bytearray(json.dumps(value).encode())


def test_latest_positions_do_not_depend_on_order_or_restarts(spark, scratch):
    rows = [report(1, "AB1  ", 5, 10.0), report(2, "AB1", 9, 11.0, velocity=None), report(3, "AB1", 9, 12.0, country="X"),
            report(4, "AB1", 7, 13.0), report(5, "AB1", 99, None), report(6, "   ", 9, 1.0), report(7, "ab1", 1, 14.0), report(8, "CD2", 2, 15.0),
            report(9, "CD2", 1, 16.0), (10, 0, T0, None, bytearray(b'{"longitude": 1'))]
    found = []
    for name, order in (("one", [range(10)]), ("many", [[n] for n in (2, 8, 0, 4, 9, 6, 1, 3, 5, 7)])):
        run = StreamRun(spark, name, f"{scratch}/{name}")
        for n, part in enumerate(order):
            spark.createDataFrame([rows[i] for i in part], TOPIC_RECORD).coalesce(1).write.parquet(f"{scratch}/in-{name}/{n}")
            if n % 4 == 0 or n == len(order) - 1:  # the stream stops and starts again
                stream = lambda: file_stream(spark, f"{scratch}/in-{name}", TOPIC_RECORD, "parquet", 1, recursiveFileLookup="true")
                table = update_positions(spark, stream(), run)
        last = max(int(os.path.basename(x)) for x in glob.glob(f"{run.checkpoint}/commits/[0-9]*"))
        for commit in (f"{last}", f".{last}.crc"):
            os.remove(f"{run.checkpoint}/commits/{commit}")
        assert sorted(table.collect()) == sorted(update_positions(spark, stream(), run).collect())  # the last batch again
        found.append(sorted((r.callsign, r.offset, r.longitude, r.velocity, r.country) for r in table.collect()))
    assert found[0] == found[1] == [("AB1", 3, 12.0, 2.0, "X"), ("CD2", 8, 15.0, 2.0, None), ("ab1", 7, 14.0, 2.0, None)]


def line(pid, created="2026-04-12T10:00:00.000001Z", **fields):
    return json.dumps({"_id": pid, "created_at": created, "text": "hi", "user": {"screen_name": "a", "followers_count": 3}} | fields)


def test_only_lines_that_are_no_post_are_kept_as_text(spark):
    # Made-up lines; the second is cut off on purpose.
    lines = spark.createDataFrame([(line("1"),), (line("2")[:-5],), (line(None),), (None,)], "value string")
    found = [(r.value, r.post and r.post._id, r.reason) for r in decode_posts(lines).collect()]
    assert found == [(None, "1", None), (line("2")[:-5], None, "not_json"), (line(None), None, "no_id"), (None, None, "not_json")]


def test_deliveries_in_any_order_and_twice_give_one_table(spark, scratch):
    null_day = json.dumps({"_id": "4", "text": "null", "place": {"name": "null"}})
    deliveries = [[line("1"), line("2", "2026-04-13T00:00:00.000000Z"), line("1")],
                  ["", "junk", line("3")[:-5], line("3") + " x", '["a"]', line(None), line("5", created="yesterday"), line("6", user=[1])],
                  [line("3"), null_day, line("2", "2026-04-13T00:00:00.000000Z")]]
    tables = []
    for name, order in (("a", [0, 1, 2]), ("b", [2, 0, 1, 2, 0])):
        capture = CaptureImport(spark, f"{scratch}/{name}")
        for n, part in enumerate(order):
            os.makedirs(f"{scratch}/in-{name}/{n}")
            with open(f"{scratch}/in-{name}/{n}/posts.json", "w") as out:
                out.write("\n".join(deliveries[part]) + "\n")
            capture.run(f"{scratch}/in-{name}")
        tables.append(sorted(capture.read().collect(), key=lambda r: r._id))
    assert tables[0] == tables[1] and [r._id for r in tables[0]] == ["1", "2", "3", "4"]
    first, fourth = tables[0][0], tables[0][3]
    assert (first.created_at.microsecond, first.day, first.user.followers_count) == (1, dt.date(2026, 4, 12), 3)
    assert (fourth.day, fourth.place.name, fourth.user) == (None, "null", None)
    assert glob.glob(f"{scratch}/a/posts/day=2026-04-13/*/*.parquet")
    reasons = [r.reason for r in CaptureImport(spark, f"{scratch}/a").read_quarantine().collect()]
    assert sorted(reasons) == ["bad_field"] * 2 + ["no_id"] + ["not_json"] * 5

import datetime as dt

from pyspark.sql import functions as F

from feedlens.functions.flights import vertical_rate, vertical_state
from feedlens.functions.timeparts import day_label, hour_start, parse_created_at, utc_hour


def test_time_parts(spark):
    ts = dt.datetime(2026, 4, 5, 3, 0, tzinfo=dt.timezone.utc)
    row = spark.createDataFrame([(ts,)], "ts timestamp").select(
        utc_hour("ts").alias("h"), day_label("ts").alias("d"), hour_start("ts").alias("s")).first()
    assert (row.h, row.d) == (3, "04-05-26")
    ts2 = dt.datetime(2019, 10, 5, 3, 42, 7, tzinfo=dt.timezone.utc)
    row = spark.createDataFrame([(ts2,)], "ts timestamp").select(
        utc_hour("ts").alias("h"), day_label("ts").alias("d"), hour_start("ts").alias("s")).first()
    assert (row.h, row.d) == (3, "10-05-19")
    assert row.s.replace(tzinfo=None) == dt.datetime(2019, 10, 5, 3, 0)


def test_time_parts_ignore_session_zone(spark):
    ts = dt.datetime(2026, 4, 5, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "ts timestamp")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = df.select(utc_hour("ts").alias("h"), day_label("ts").alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.h, row.d) == (23, "04-05-26")


def test_parse_created_at(spark):
    values = ["2026-04-12T18:03:07.123Z", "Sun Apr 12 18:03:07 +0000 2026", "2026-04-12T18:03:07Z",
              "2026-13-12T18:03:07.123Z", None, "2026-04-12T18:03:07.123Zx"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    out = [r.p for r in df.select(parse_created_at("t").alias("p")).collect()]
    assert out[0].replace(tzinfo=None) == dt.datetime(2026, 4, 12, 18, 3, 7, 123000)
    assert out[1:] == [None] * 5
    ms = df.select(F.unix_millis(parse_created_at("t")).alias("m")).first().m
    assert ms == int(dt.datetime(2026, 4, 12, 18, 3, 7, 123000, tzinfo=dt.timezone.utc).timestamp() * 1000)


def test_vertical_state(spark):
    values = ["-0.33", "0", "2.5", "x", "NaN", "", None, "0.0", "-3.25"]
    df = spark.createDataFrame([(v,) for v in values], "v string").withColumn("r", vertical_rate("v"))
    states = [r.s for r in df.select(vertical_state("r").alias("s")).collect()]
    assert states == ["-1", "0", "1", None, None, None, None, "0", "-1"]
    banded = [r.s for r in df.select(vertical_state("r", 1.0).alias("s")).collect()]
    assert banded[0] == "0" and banded[2] == "1" and banded[8] == "-1"


def test_topic_records_encode_and_decode(spark):
    from feedlens.operators.flights import counts_as_records, decode_topic_records
    counts = spark.createDataFrame([("Mata", 12), ("", 3)], "country string, count bigint")
    records = counts_as_records(counts)
    assert dict((bytes(r.key), bytes(r.value)) for r in records.collect()) == {b"Mata": b"12", b"": b"3"}
    shaped = records.selectExpr("0 AS partition", "1L AS offset", "current_timestamp() AS published_at",
                                "key", "value")
    decoded = {r.key: r.value for r in decode_topic_records(shaped).collect()}
    assert decoded == {"Mata": "12", "": "3"}


def test_flight_payloads_decode_or_null(spark):
    from feedlens.operators.flights import parse_flights
    values = [b'{"longitude": 1.5, "vertical_rate": "-3.25", "country": "null", "callsign": "AB1     ",'
              b' "velocity": null, "latitude": 2.0, "on_ground": true}', b"123", b'{"longitude": 1.5, "cou',
              b'{"longitude": 1.5, "vertical_rate": "0", "country": "Mata", "callsign": "A']
    rows = spark.createDataFrame([(i, bytearray(v)) for i, v in enumerate(values)], "offset bigint, value binary")
    out = {r.offset: r for r in parse_flights(rows).collect()}
    assert out[0].callsign == "AB1     " and out[0].country == "null" and out[0].velocity is None
    assert all(out[i][f] is None for i in (1, 2, 3) for f in ("longitude", "country", "callsign"))

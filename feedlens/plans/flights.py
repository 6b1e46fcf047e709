"""Jobs over flight telemetry records (topic records of position reports)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.operators import flights
from feedlens.session import new_work_dir
from feedlens.sources.streams import table_stream
from feedlens.sources.tables import read_table
from feedlens.streaming.results import StreamRun, run_append, run_complete
from feedlens.streaming.runner import run_to_completion
from feedlens.streaming.store import KeyedTable


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flight_records")


def _record_stream(spark: SparkSession, tables_dir: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    return table_stream(spark, tables_dir, "flight_records", max_files_per_trigger=max_files_per_trigger)


def parse_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads decoded against the declared schema; undecodable ones give nulls."""
    return flights.parse_flights(_records(spark, tables_dir))


# Decoding with the declared six-field schema, as reference SQL.
_DECODED_SQL = """
SELECT "offset",
       CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
FROM flight_records
"""

PARSE_FLIGHTS_SQL = f"""
WITH d AS ({_DECODED_SQL})
SELECT "offset", TRY_CAST(json_extract(j, '$.longitude') AS DOUBLE) AS longitude,
       json_extract_string(j, '$.vertical_rate') AS vertical_rate,
       json_extract_string(j, '$.country') AS country,
       json_extract_string(j, '$.callsign') AS callsign,
       TRY_CAST(json_extract(j, '$.velocity') AS DOUBLE) AS velocity,
       TRY_CAST(json_extract(j, '$.latitude') AS DOUBLE) AS latitude
FROM d
"""


def flight_vertical_states(spark: SparkSession, tables_dir: str, level_band: float = 0.0) -> DataFrame:
    """Vertical rate and state of every report."""
    return flights.flight_vertical_states(flights.parse_flights(_records(spark, tables_dir)), level_band)


_STATES_SQL = f"""
WITH f AS ({PARSE_FLIGHTS_SQL}),
r AS (SELECT *, CASE WHEN isnan(TRY_CAST(vertical_rate AS DOUBLE)) THEN NULL
                     ELSE TRY_CAST(vertical_rate AS DOUBLE) END AS rate FROM f)
SELECT *, CASE WHEN rate IS NULL THEN NULL WHEN rate = 0 THEN '0' WHEN rate < 0 THEN '-1' ELSE '1' END AS state
FROM r
"""

FLIGHT_VERTICAL_STATES_SQL = f"""
SELECT "offset", vertical_rate, rate, state FROM ({_STATES_SQL}) s
"""


def flights_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running report count per country over the record stream (complete mode)."""
    counts = flights.country_counts(flights.parse_flights(_record_stream(spark, tables_dir)))
    return run_complete(spark, counts, "flights_by_country").orderBy("country")


FLIGHTS_BY_COUNTRY_SQL = f"""
SELECT country, count(*) AS count FROM ({PARSE_FLIGHTS_SQL}) f
WHERE country IS NOT NULL AND country <> 'null' GROUP BY country ORDER BY country
"""


def flights_by_vertical_state(spark: SparkSession, tables_dir: str, level_band: float = 0.0) -> DataFrame:
    """Running report count per vertical state over the record stream (complete mode)."""
    counts = flights.state_counts(flights.parse_flights(_record_stream(spark, tables_dir)), level_band)
    return run_complete(spark, counts, "flights_by_vertical_state").orderBy("state")


FLIGHTS_BY_VERTICAL_STATE_SQL = f"""
SELECT state, count(*) AS count FROM ({_STATES_SQL}) s WHERE state IS NOT NULL
GROUP BY state ORDER BY state
"""


def flight_country_states(spark: SparkSession, tables_dir: str, level_band: float = 0.0) -> DataFrame:
    """Reports per (country, vertical state)."""
    counts = flights.country_state_counts(flights.parse_flights(_records(spark, tables_dir)), level_band)
    return counts.orderBy("country", "state")


FLIGHT_COUNTRY_STATES_SQL = f"""
SELECT country, state, count(*) AS count FROM ({_STATES_SQL}) s
WHERE country IS NOT NULL AND country <> 'null' AND state IS NOT NULL
GROUP BY 1, 2 ORDER BY country, state
"""


def flight_country_velocity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running mean speed per country over the record stream."""
    stats = flights.country_velocity(flights.parse_flights(_record_stream(spark, tables_dir)))
    return run_complete(spark, stats, "flight_country_velocity").orderBy("country")


FLIGHT_COUNTRY_VELOCITY_SQL = f"""
SELECT country, count(*) AS reports, avg(velocity) AS mean_velocity FROM ({PARSE_FLIGHTS_SQL}) f
WHERE country IS NOT NULL AND country <> 'null' GROUP BY country ORDER BY country
"""


def topic_decode_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The record stream with key and value decoded to text."""
    return run_append(spark, flights.decode_topic_records(_record_stream(spark, tables_dir)),
                      "topic_decode_stream")


TOPIC_DECODE_STREAM_SQL = """
SELECT "partition", "offset", published_at, decode(key) AS key, decode(value) AS value FROM flight_records
"""


def topic_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-partition summary of the whole topic read once as a batch."""
    return flights.topic_partition_summary(_records(spark, tables_dir))


TOPIC_REPLAY_SQL = """
SELECT "partition", count(*) AS records, min("offset") AS first_offset, max("offset") AS last_offset,
       count(key) AS keyed, count(DISTINCT value) AS distinct_values
FROM flight_records GROUP BY 1 ORDER BY 1
"""


def publish_country_counts(spark: SparkSession, tables_dir: str,
                           servers: str | None = None, topic: str = "flight_country_counts") -> DataFrame:
    """Publish per-country counts as keyed records and read the topic back.

    With ``servers`` the records go to that broker topic. Without one they are
    appended, in the topic-record shape, to a topic folder under the shared working
    folder, and read back from it."""
    counts = flights.country_counts(flights.parse_flights(_records(spark, tables_dir)))
    records = flights.counts_as_records(counts)
    if servers:
        from feedlens.sources.streams import kafka_publish, kafka_replay
        kafka_publish(records, servers, topic)
        stored = kafka_replay(spark, servers, topic)
    else:
        folder = new_work_dir(spark, f"topic-{topic}")
        records.write.parquet(folder)
        stored = spark.read.parquet(folder)
    return stored.select(F.col("key").cast("string").alias("key"),
                         F.col("value").cast("string").alias("value"))


PUBLISH_COUNTRY_COUNTS_SQL = f"""
SELECT country AS key, CAST(count AS VARCHAR) AS value FROM ({FLIGHTS_BY_COUNTRY_SQL}) c
"""


def callsign_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports, first and last sighting and countries per aircraft, busiest first."""
    return flights.callsign_activity(_records(spark, tables_dir))


CALLSIGN_ACTIVITY_SQL = f"""
WITH d AS (SELECT decode(key) AS callsign, published_at,
                  CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
                       THEN json_extract_string(decode(value), '$.country') END AS country
           FROM flight_records WHERE key IS NOT NULL)
SELECT callsign, count(*) AS reports, min(published_at) AS first_seen, max(published_at) AS last_seen,
       count(DISTINCT CASE WHEN country <> 'null' THEN country END) AS countries
FROM d GROUP BY callsign ORDER BY reports DESC, callsign
"""


LATEST_POSITION = "callsign string, published_at timestamp, offset bigint, longitude double, latitude double, " \
                  "velocity double, vertical_rate string, country string"


def latest_positions_table(spark: SparkSession, folder: str) -> KeyedTable:
    """The stored table of latest positions: a report counts by when it was published, so an older
    one that arrives late replaces nothing."""
    return KeyedTable(spark, folder, StructType.fromDDL(LATEST_POSITION), "callsign", newest_by=["published_at", "offset"])


def update_positions(spark: SparkSession, records: DataFrame, run: StreamRun) -> DataFrame:
    """Bring the stored positions of a run up to date with the records that its stream has not
    taken in yet, and return the table."""
    table = latest_positions_table(spark, run.out)
    reports = flights.position_reports(records)
    run_to_completion(table.sink(reports.select(*table.schema.names), run.checkpoint, mode="append"))
    return table.read()


def aircraft_latest_positions(spark: SparkSession, tables_dir: str,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Where every aircraft was last reported, kept current over the record stream."""
    records = _record_stream(spark, tables_dir, max_files_per_trigger)
    return update_positions(spark, records, StreamRun(spark, "aircraft_latest_positions"))


_REPORTS_SQL = f"""
SELECT rtrim(f.callsign, ' ') AS callsign, r.published_at, r."offset", f.longitude, f.latitude, f.velocity,
       f.vertical_rate, f.country, r.value
FROM ({PARSE_FLIGHTS_SQL}) f JOIN flight_records r USING ("offset")
WHERE rtrim(f.callsign, ' ') <> '' AND f.longitude IS NOT NULL AND f.latitude IS NOT NULL
"""

AIRCRAFT_LATEST_POSITIONS_SQL = f"""
SELECT * EXCLUDE (value) FROM ({_REPORTS_SQL}) r
QUALIFY row_number() OVER (PARTITION BY callsign ORDER BY published_at DESC, "offset" DESC) = 1
"""


def flight_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where and when the flights of every aircraft began and ended, and how far they went."""
    return flights.flight_legs(_records(spark, tables_dir))


FLIGHT_LEGS_SQL = f"""
WITH r AS (SELECT * FROM ({_REPORTS_SQL}) x WHERE abs(longitude) <= 180 AND abs(latitude) <= 90),
s AS (SELECT *, coalesce(published_at - lag(published_at) OVER w > INTERVAL 1 HOUR, true)::INTEGER AS starts
      FROM r WINDOW w AS (PARTITION BY callsign ORDER BY published_at, "offset")),
f AS (SELECT *, sum(starts) OVER (PARTITION BY callsign ORDER BY published_at, "offset") AS flight FROM s),
t AS (SELECT callsign, flight, min(published_at) AS started_at, max(published_at) AS ended_at, count(*) AS reports
      FROM f GROUP BY 1, 2),
p AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY callsign, flight, value ORDER BY published_at, "offset") = 1),
d AS (SELECT *, radians(latitude) AS b, radians(lag(latitude) OVER w) AS a,
             radians(longitude - lag(longitude) OVER w) AS turn
      FROM p WINDOW w AS (PARTITION BY callsign, flight ORDER BY published_at, "offset")),
k AS (SELECT callsign, flight, coalesce(sum(2 * 6371 * asin(sqrt(
               sin((b - a) / 2) ** 2 + cos(a) * cos(b) * sin(turn / 2) ** 2))), 0) AS distance_km,
             arg_min(longitude, (published_at, "offset")) AS start_longitude, arg_min(latitude, (published_at, "offset")) AS start_latitude,
             arg_max(longitude, (published_at, "offset")) AS end_longitude, arg_max(latitude, (published_at, "offset")) AS end_latitude
      FROM d GROUP BY 1, 2)
SELECT callsign, started_at, ended_at, reports, start_longitude, start_latitude, end_longitude, end_latitude, distance_km
FROM t JOIN k USING (callsign, flight) ORDER BY callsign, started_at
"""

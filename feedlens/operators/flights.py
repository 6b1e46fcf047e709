"""Flight telemetry: payload decoding, vertical states and per-country tallies.

All of these are plain projections and aggregates, so they run unchanged on a
batch of topic records or on a topic stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.flights import decode_flight, vertical_rate, vertical_state
from feedlens.operators.posts import drop_missing

FLIGHT_FIELDS = ["longitude", "vertical_rate", "country", "callsign", "velocity", "latitude"]


def parse_flights(records: DataFrame) -> DataFrame:
    """Offset plus the six decoded fields; undecodable payloads give null fields."""
    return records.select("offset", decode_flight(F.col("value")).alias("f")) \
        .select("offset", *[F.col(f"f.{name}").alias(name) for name in FLIGHT_FIELDS])


def with_vertical_state(flights: DataFrame, level_band: float = 0.0) -> DataFrame:
    """Add ``rate`` (numeric, NaN and non-numbers null) and ``state``."""
    rated = flights.withColumn("rate", vertical_rate(F.col("vertical_rate")))
    return rated.withColumn("state", vertical_state(F.col("rate"), level_band))


def flight_vertical_states(flights: DataFrame, level_band: float = 0.0) -> DataFrame:
    """Per report: offset, the raw vertical rate, its numeric value and its state."""
    return with_vertical_state(flights, level_band).select("offset", "vertical_rate", "rate", "state")


def country_counts(flights: DataFrame) -> DataFrame:
    """Reports per exact country string, missing countries dropped (unordered)."""
    return drop_missing(flights, "country").groupBy("country").agg(F.count(F.lit(1)).alias("count"))


def flights_by_country(flights: DataFrame) -> DataFrame:
    """Reports per country, sorted by country."""
    return country_counts(flights).orderBy("country")


def state_counts(flights: DataFrame, level_band: float = 0.0) -> DataFrame:
    """Reports per vertical state, null states dropped (unordered)."""
    states = with_vertical_state(flights, level_band).where(F.col("state").isNotNull())
    return states.groupBy("state").agg(F.count(F.lit(1)).alias("count"))


def country_state_counts(flights: DataFrame, level_band: float = 0.0) -> DataFrame:
    """Reports per (country, state), missing countries and null states dropped."""
    states = with_vertical_state(drop_missing(flights, "country"), level_band)
    states = states.where(F.col("state").isNotNull())
    return states.groupBy("country", "state").agg(F.count(F.lit(1)).alias("count"))


def country_velocity(flights: DataFrame) -> DataFrame:
    """Reports and mean non-null velocity per country (unordered)."""
    return drop_missing(flights, "country").groupBy("country").agg(
        F.count(F.lit(1)).alias("reports"), F.avg("velocity").alias("mean_velocity"))


def decode_topic_records(records: DataFrame) -> DataFrame:
    """Topic records with key and value decoded from UTF-8 bytes to strings."""
    return records.select("partition", "offset", "published_at",
                          F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"))


def topic_partition_summary(records: DataFrame) -> DataFrame:
    """Per partition: records, first and last offset, keyed records, distinct values."""
    out = records.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"), F.count("key").alias("keyed"),
        F.count_distinct("value").alias("distinct_values"))
    return out.orderBy("partition")


def counts_as_records(counts: DataFrame, key: str = "country", value: str = "count") -> DataFrame:
    """Keyed topic records: key and value as UTF-8 bytes of the text forms."""
    return counts.select(F.col(key).cast("string").cast("binary").alias("key"),
                         F.col(value).cast("string").cast("binary").alias("value"))


def callsign_activity(records: DataFrame) -> DataFrame:
    """Per aircraft (record key, the unpadded callsign): reports, first and last
    publish time, and distinct reported countries. Records without a key are skipped."""
    keyed = records.where(F.col("key").isNotNull()).select(
        F.col("key").cast("string").alias("callsign"), "published_at",
        decode_flight(F.col("value"))["country"].alias("country"))
    out = keyed.groupBy("callsign").agg(
        F.count(F.lit(1)).alias("reports"), F.min("published_at").alias("first_seen"),
        F.max("published_at").alias("last_seen"),
        F.count_distinct(F.when(F.col("country") != "null", F.col("country"))).alias("countries"))
    return out.orderBy(F.col("reports").desc(), F.col("callsign").asc())


def position_reports(records: DataFrame) -> DataFrame:
    """Reports that say where an aircraft is, with the time and offset of their record. The
    callsign loses its padding; reports without one or without a full position are left out."""
    reports = records.select("published_at", "offset", "value", decode_flight(F.col("value")).alias("f"))
    reports = reports.select(F.rtrim("f.callsign").alias("callsign"), "published_at", "offset", "f.longitude", "f.latitude",
                             "f.velocity", "f.vertical_rate", "f.country", "value")
    return reports.where((F.col("callsign") != "") & F.col("longitude").isNotNull() & F.col("latitude").isNotNull())


def great_circle_km(lon_a: Column, lat_a: Column, lon_b: Column, lat_b: Column, radius: float = 6371.0) -> Column:
    """Distance between two positions in degrees on a sphere."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), 2)
    chord = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * radius * F.asin(F.sqrt(F.when(chord > 1, 1.0).otherwise(chord)))


def flight_legs(records: DataFrame, gap_s: int = 3600) -> DataFrame:
    """The flights of every aircraft: a new one begins after more than ``gap_s`` without a report.

    Reports are summed up per aircraft and slot of ``gap_s``. No slot can hold such a pause, so
    flights follow from the slots alone. A path is measured within each slot and then from
    slot to slot, so no task orders all reports of a busy aircraft. A report whose payload
    repeats an earlier one of the flight is a redelivery: it counts, but adds nothing to the path."""
    reports = position_reports(records).where("abs(longitude) <= 180 and abs(latitude) <= 90")
    reports = reports.select("callsign", F.unix_micros("published_at").alias("at"), "offset", "longitude", "latitude", "value")
    slot = F.floor(F.col("at") / (gap_s * 1_000_000))
    slots = reports.groupBy("callsign", slot.alias("slot")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("reports"))
    in_order = Window.partitionBy("callsign").orderBy("slot")
    pause = F.col("first") - F.lag("last").over(in_order)
    slots = slots.withColumn("starts", F.when(pause.isNull() | (pause > gap_s * 1_000_000), F.col("first")))
    slots = slots.withColumn("flight", F.last("starts", ignorenulls=True).over(in_order))

    placed = reports.withColumn("slot", slot).join(slots.select("callsign", "slot", "flight"), ["callsign", "slot"])
    spot = F.struct("at", "offset", "longitude", "latitude")
    path = placed.groupBy("callsign", "flight", "value").agg(F.min(spot).alias("spot"))
    path = path.withColumn("slot", F.floor(F.col("spot.at") / (gap_s * 1_000_000)))

    def leg(a: Column, b: Column) -> Column:
        return F.coalesce(great_circle_km(a["longitude"], a["latitude"], b["longitude"], b["latitude"]), F.lit(0.0))

    before = F.lag("spot").over(Window.partitionBy("callsign", "flight", "slot").orderBy("spot.at", "spot.offset"))
    parts = path.withColumn("km", leg(before, F.col("spot"))).groupBy("callsign", "flight", "slot").agg(
        F.min("spot").alias("start"), F.max("spot").alias("end"), F.sum("km").alias("km"))
    previous = F.lag("end").over(Window.partitionBy("callsign", "flight").orderBy("slot"))
    paths = parts.withColumn("km", F.col("km") + leg(previous, F.col("start"))).groupBy("callsign", "flight").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.sum("km").alias("distance_km"))
    times = slots.groupBy("callsign", "flight").agg(F.max("last").alias("last"), F.sum("reports").alias("reports"))
    return times.join(paths, ["callsign", "flight"]).select(
        "callsign", F.timestamp_micros("flight").alias("started_at"), F.timestamp_micros("last").alias("ended_at"), "reports",
        F.col("start.longitude").alias("start_longitude"), F.col("start.latitude").alias("start_latitude"),
        F.col("end.longitude").alias("end_longitude"), F.col("end.latitude").alias("end_latitude"), "distance_km",
    ).orderBy("callsign", "started_at")

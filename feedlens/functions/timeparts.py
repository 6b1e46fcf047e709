"""Time-of-day parts computed from the epoch, so results do not depend on the
session time zone: hours and days are UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_US = 3_600_000_000
_DAY_US = 86_400_000_000

# Creation times of the live feed look like 2026-04-12T18:03:07.123Z.
ISO_MILLIS_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"
ISO_MILLIS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSX"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_hour(ts) -> Column:
    """Hour of day, 0 to 23, in UTC."""
    return F.pmod(F.floor(F.unix_micros(_col(ts)) / _HOUR_US), 24).cast("int")


def utc_date(ts) -> Column:
    """Calendar date in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / _DAY_US).cast("int"))


def day_label(ts) -> Column:
    """The UTC date written MM-dd-yy."""
    return F.date_format(utc_date(ts), "MM-dd-yy")


def hour_start(ts) -> Column:
    """The instant truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_HOUR_US)))


def time_parts(ts) -> tuple[Column, Column]:
    """(hour, day) of a timestamp: hour of day and the MM-dd-yy day label."""
    return utc_hour(ts).alias("hour"), day_label(ts).alias("day")


def parse_created_at(text) -> Column:
    """ISO-8601 text with milliseconds and a trailing Z, as a UTC timestamp; null for
    any other layout or an impossible date. Never raises."""
    text = _col(text)
    return F.when(text.rlike(ISO_MILLIS_PATTERN),
                  F.try_to_timestamp(text, F.lit(ISO_MILLIS_FORMAT)))


def epoch_millis(ts) -> Column:
    """Milliseconds since the epoch of a timestamp."""
    return F.unix_millis(_col(ts))

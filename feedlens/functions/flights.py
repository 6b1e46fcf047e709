"""Flight-report columns: payload decoding and vertical state."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlens.functions.jsonio import is_complete_json
from feedlens.schemas import FLIGHT


def decode_flight(value) -> Column:
    """Decode a UTF-8 JSON payload against the declared six-field schema. Anything
    that is not a complete JSON object yields null fields; extra fields are ignored."""
    value = F.col(value) if isinstance(value, str) else value
    text = value.cast("string")
    return F.when(is_complete_json(text), F.from_json(text, FLIGHT, {"mode": "PERMISSIVE"}))


def vertical_rate(text) -> Column:
    """The rate as a double; null for null, empty, non-numeric text or NaN."""
    text = F.col(text) if isinstance(text, str) else text
    rate = text.try_cast("double")
    return F.when(~F.isnan(rate), rate)


def vertical_state(rate, level_band: float = 0.0) -> Column:
    """'0' when level (rate 0 or |rate| < level_band), '-1' descending, '1' climbing,
    null for a null rate. ``rate`` is a numeric column."""
    rate = F.col(rate) if isinstance(rate, str) else rate
    return (F.when(rate.isNull(), F.lit(None).cast("string"))
            .when((rate == 0) | (F.abs(rate) < F.lit(float(level_band))), F.lit("0"))
            .when(rate < 0, F.lit("-1"))
            .otherwise(F.lit("1")))

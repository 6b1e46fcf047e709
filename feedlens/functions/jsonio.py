"""Conversion between structs and JSON payloads without losing nulls or precision."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Microsecond timestamps, so a round trip keeps every digit.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_OPTIONS = {"timestampFormat": TIMESTAMP_FORMAT, "ignoreNullFields": "false"}


def encode_json(record) -> Column:
    """One JSON object per struct, null fields written as JSON null."""
    record = F.col(record) if isinstance(record, str) else record
    return F.to_json(record, _OPTIONS)


def is_complete_json(text) -> Column:
    """True when the whole text is one valid JSON value. The JSON decoder alone keeps
    fields it read before a cut-off (partial results), so decoders check this first. An
    object may repeat a key, which this session's JSON values must then allow too. Text
    after the value is found by making it the first of an array's two items."""
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    text = F.col(text) if isinstance(text, str) else text
    pair = F.concat(F.lit("["), text, F.lit(",0]"))
    return F.try_parse_json(text).isNotNull() & F.coalesce(F.json_array_length(pair) == 2, F.lit(False))


def decode_json(payload, schema: StructType) -> Column:
    """Decode with a declared schema; malformed or cut-off text gives null, never an
    error."""
    payload = F.col(payload) if isinstance(payload, str) else payload
    text = payload.cast("string")
    return F.when(is_complete_json(text),
                  F.from_json(text, schema, {"timestampFormat": TIMESTAMP_FORMAT, "mode": "PERMISSIVE"}))

"""Portable keyed hash for sampling that does not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def keyed_hash(key, seed) -> Column:
    """First 8 hex digits of md5(seed || ':' || key), as an unsigned 32-bit number."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(str(seed)), F.lit(":"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def keyed_keep(key, seed, fraction) -> Column:
    """True when the key's hash falls below ``fraction`` of the hash range."""
    frac = fraction if isinstance(fraction, Column) else F.lit(float(fraction))
    return (keyed_hash(key, seed) / F.lit(TWO_POW_32)) < frac

"""Running statistics of sensor-style readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def running_mean(readings: DataFrame, key: str, value: str) -> DataFrame:
    """Mean of ``value`` (as a double) and the number of readings per ``key``; over a
    stream this is a running aggregate kept in checkpointed state."""
    return readings.groupBy(key).agg(F.avg(F.col(value).cast("double")).alias(f"mean_{value}"),
                                     F.count(F.lit(1)).alias("readings"))

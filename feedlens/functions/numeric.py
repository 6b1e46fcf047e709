"""Null-safe arithmetic helpers that never raise under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(a, b) -> Column:
    """True division as a double; null when the divisor is null or zero."""
    a = F.col(a) if isinstance(a, str) else a
    b = F.col(b) if isinstance(b, str) else b
    return F.try_divide(a.cast("double"), F.when(b != 0, b.cast("double")))


def floor_to(x, digits: int = 2) -> Column:
    """Round down to ``digits`` decimals, as a double."""
    x = F.col(x) if isinstance(x, str) else x
    scale = float(10 ** digits)
    return F.floor(x * F.lit(scale)).cast("double") / F.lit(scale)

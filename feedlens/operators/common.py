"""Small shared helpers: size-checked broadcasts and bounded lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table that is shipped to every task instead of joined by shuffle.
MAX_BROADCAST_ROWS = 100_000


def fits(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after checking the row count; otherwise leave the join
    to the planner (sort-merge, or AQE's own runtime choice)."""
    return F.broadcast(df) if fits(df, max_rows) else df


def bounded_values(df: DataFrame, column: str, max_rows: int = MAX_BROADCAST_ROWS):
    """Distinct non-null values of a lookup column, or None when there are more than
    ``max_rows`` of them (the caller then joins instead)."""
    values = df.select(column).where(F.col(column).isNotNull()).distinct()
    rows = values.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return None
    return [r[0] for r in rows]


def bounded_pairs(df: DataFrame, key: str, value: str, max_rows: int = MAX_BROADCAST_ROWS):
    """(key, value) pairs of a lookup table keyed by ``key``, or None when too large."""
    rows = (df.select(key, value).where(F.col(key).isNotNull())
            .limit(max_rows + 1).collect())
    if len(rows) > max_rows:
        return None
    return [(r[0], r[1]) for r in rows]

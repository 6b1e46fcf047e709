"""Global sorts and top-k cuts with explicit tie-breaking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def order_cols(spec) -> list[Column]:
    """Turn [('tweets', 'desc'), ('screen_name', 'asc'), ...] into sort columns.
    Directions: 'asc', 'desc', 'asc_nulls_last', 'desc_nulls_last'."""
    out = []
    for name, direction in spec:
        c = F.col(name) if isinstance(name, str) else name
        out.append({"asc": c.asc(), "desc": c.desc(), "asc_nulls_last": c.asc_nulls_last(),
                    "desc_nulls_last": c.desc_nulls_last(),
                    "asc_nulls_first": c.asc_nulls_first()}[direction])
    return out


def sort_by(df: DataFrame, metric: str, keys, descending: bool = True) -> DataFrame:
    """Sort by ``metric`` in either direction, ties broken by ``keys`` ascending."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    first = F.col(metric).desc() if descending else F.col(metric).asc()
    return df.orderBy(first, *[F.col(k).asc() for k in keys])


def top_k(df: DataFrame, spec, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``spec`` order, numbered from 1. Spark plans the limit
    as a per-partition top-k followed by a merge of k rows per partition."""
    cols = order_cols(spec)
    head = df.orderBy(*cols).limit(k)
    ranked = head.withColumn(rank_col, F.row_number().over(Window.orderBy(*cols)))
    return ranked.select(rank_col, *[c for c in df.columns])


def top_k_per_group(df: DataFrame, group: list[str], spec, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Top ``k`` rows of every group. The rank filter lets Spark cut each group to k
    rows before the shuffle (window group limit), so a hot group is not moved whole."""
    w = Window.partitionBy(*group).orderBy(*order_cols(spec))
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def stream_top_k(counts: DataFrame, metric: str, keys, k: int) -> DataFrame:
    """Top ``k`` rows of a running aggregate, re-ranked on every micro-batch. On a
    stream this needs complete output mode, so the aggregate state is never evicted;
    for large key sets prefer a windowed aggregate with a watermark."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return counts.orderBy(F.col(metric).desc(), *[F.col(c).asc() for c in keys]).limit(k)


def limit_stream(stream: DataFrame, n: int) -> DataFrame:
    """At most ``n`` rows of an append-mode stream; -1 means no limit."""
    return stream if n < 0 else stream.limit(n)

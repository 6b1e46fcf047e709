"""Influence of accounts in the retweet graph.

An account passes on a fixed part of its influence to those it retweets, shared out by how
often it does. Accounts that retweet nobody pass theirs on to all alike. But for one common
factor, which follows at the end, an account's influence is 1 and what arrives from others.

Most accounts are never retweeted, or never retweet, and need no iteration. Only those that do
both, the core, depend on each other. Their values are found step by step. After every few
steps the mix of these steps that comes closest to the solution is the next start, which takes
far fewer steps than to go on from the last one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.session import cut_lineage, new_work_dir

# Steps that are mixed for the next start.
CYCLE = 4


def _shares(edges: DataFrame, damping: float) -> DataFrame:
    """(src, dst, share, reached, passes): the part of a source's influence that an edge passes on,
    whether anybody retweets the source, and whether the target retweets anybody."""
    totals = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    reached = edges.select(F.col("dst").alias("src"), F.lit(True).alias("reached")).distinct()
    passes = totals.select(F.col("src").alias("dst"), F.lit(True).alias("passes"))
    none = F.lit(False)
    return (edges.join(totals, "src").join(reached, "src", "left").join(passes, "dst", "left")
            .select("src", "dst", (damping * F.col("weight") / F.col("total")).alias("share"),
                    F.coalesce("reached", none).alias("reached"), F.coalesce("passes", none).alias("passes")))


def _mix(steps: DataFrame) -> tuple[float, list[float]]:
    """How far the last step moved in all, and the weights of the steps whose mix moves least."""
    value = lambda n: F.max(F.when(F.col("step") == n, F.col("value"))).alias(f"x{n}")
    rows = steps.groupBy("id").agg(*[value(n) for n in range(CYCLE + 2)])
    moves = [F.col(f"x{n + 1}") - F.col(f"x{n}") for n in range(CYCLE + 1)]
    row = rows.agg(F.sum(F.abs(moves[-1])), *[F.sum(a * b) for a in moves for b in moves]).first()
    if not row[0]:
        return 0.0, []
    products = np.array(row[1:]).reshape(CYCLE + 1, CYCLE + 1)
    even = 1e-14 * np.trace(products) * np.eye(CYCLE + 1)
    weights = np.linalg.lstsq(products + even, np.ones(CYCLE + 1), rcond=None)[0]
    return row[0], (weights / weights.sum()).tolist()


def _core_values(shares: DataFrame, damping: float, tolerance: float) -> DataFrame:
    """(id, value) of the accounts that retweet and are retweeted.

    No value can be further off than ``damping / (1 - damping)`` times all that the last step
    moved, so the search ends when that is small enough."""
    spark = shares.sparkSession
    outside = F.when(F.col("reached"), 0.0).otherwise(F.col("share"))
    fixed = cut_lineage(shares.where("passes").groupBy(F.col("dst").alias("id")).agg((1 + F.sum(outside)).alias("value")))
    width = int(spark.conf.get("spark.sql.shuffle.partitions"))
    inner = shares.where("reached and passes").select("src", "dst", "share").repartition(width, "src").persist()
    start = fixed
    try:
        while True:
            folder = new_work_dir(spark, "influence")
            for step in range(CYCLE + 2):
                start.write.parquet(f"{folder}/step={step}")
                last = spark.read.schema("id string, value double").parquet(f"{folder}/step={step}")
                passed = inner.join(last, inner.src == last.id).select(F.col("dst").alias("id"), F.col("share") * F.col("value"))
                start = fixed.union(passed).groupBy("id").agg(F.sum("value").alias("value"))
            steps = spark.read.schema("id string, value double, step int").parquet(folder)
            moved, weights = _mix(steps)
            if moved * damping / (1 - damping) <= tolerance:
                return last
            weight = F.get(F.array(*map(F.lit, weights)), F.col("step") - 1)
            start = steps.where("step > 0").groupBy("id").agg(F.sum(weight * F.col("value")).alias("value"))
    finally:
        inner.unpersist()


def influence(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-3) -> DataFrame:
    """(id, influence) of every account in ``edges`` (src, dst, weight), greatest first.

    Values sum to the number of accounts and are right to ``tolerance`` of each. An edge from an
    account to itself counts like any other. Without edges there are no rows."""
    shares = cut_lineage(_shares(edges, damping))
    core = _core_values(shares, damping, tolerance / 4)
    gains = shares.join(core.withColumnRenamed("id", "src"), "src", "left").select(
        F.col("dst").alias("id"), (F.col("share") * F.coalesce("value", F.lit(1.0))).alias("gain"), F.col("passes"))
    senders = shares.select("src", F.lit(0.0), F.lit(True))
    worth = cut_lineage(gains.union(senders).groupBy("id").agg((1 + F.sum("gain")).alias("worth"), F.max("passes").alias("passes")))
    kept = worth.agg(F.sum(F.when(~F.col("passes"), F.col("worth"))) / F.count(F.lit(1))).first()[0] or 0.0
    return worth.select("id", (F.col("worth") * ((1 - damping) / (1 - damping * kept))).alias("influence")) \
        .orderBy(F.col("influence").desc(), F.col("id").asc())

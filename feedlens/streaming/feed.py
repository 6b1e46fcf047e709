"""The live-feed intake as a checkpointed stream.

Each micro-batch of envelope records is decoded once (the batch is cached for its two
writes): bad bodies go to a quarantine table, accepted posts to the accepted table, each
into a ``batch_id=`` folder that a replayed batch overwrites. Of several copies of a post the
one with the smallest ``seq`` counts. Within a batch it is chosen at once. A copy of a post
from an earlier batch is left out, unless its ``seq`` is smaller: it is then stored as a
correction, which readers of the table put in the place of the first one. So the table is the
same however the feed is cut into batches, while a stream of it has each post once.

The accepted table is partitioned by creation date, so finding earlier copies reads only the
dates present in the batch, not the whole history."""

from __future__ import annotations

import threading
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.timeparts import utc_date
from feedlens.operators.feed import (LIVE_POST_COLUMNS, accept_envelopes, decode_envelopes,
                                     first_delivery, normalize_envelopes, quarantined)
from feedlens.streaming.runner import run_stream


def _stored_schema():
    """The accepted table as stored: live-post columns plus its folder columns."""
    from pyspark.sql.types import BooleanType, DateType, LongType, StructField, StructType
    from feedlens.schemas import LIVE_POST
    return StructType(list(LIVE_POST.fields) + [StructField("batch_id", LongType()), StructField("correction", BooleanType()),
                                                StructField("created_date", DateType())])


def _has_batches(spark: SparkSession, path: str, part: str = "") -> bool:
    """Whether any batch has been stored in ``path``, or any with the folder ``part``."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/batch_id=*{part}")
    return bool(pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern))


class FeedIngest:
    """Ingest an envelope stream into ``accepted`` and ``quarantine`` tables.

    ``limit`` caps the accepted posts, counting accepted records only. A feed that arrives in
    ``seq`` order stops once the limit is reached. Otherwise a later batch may hold earlier posts,
    so each stores those that may still count, and :func:`read_accepted` cuts the table."""

    def __init__(self, spark: SparkSession, accepted: str, quarantine: str, lang: str = "en",
                 limit: int = -1, in_order: bool = True):
        self.spark = spark
        self.accepted = accepted
        self.quarantine = quarantine
        self.lang = lang
        self.limit = limit
        self.in_order = in_order
        self.limit_reached = threading.Event()

    def _earlier(self, batch_id: int) -> DataFrame | None:
        if not _has_batches(self.spark, self.accepted):
            return None
        stored = self.spark.read.schema(_stored_schema()).parquet(self.accepted)
        return stored.where(F.col("batch_id") < F.lit(batch_id))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        decoded = decode_envelopes(batch).persist()
        fresh = None
        try:
            (quarantined(decoded).write.mode("overwrite")
             .parquet(f"{self.quarantine}/batch_id={batch_id}"))
            fresh = first_delivery(normalize_envelopes(accept_envelopes(decoded, self.lang)))
            fresh = fresh.withColumn("created_date", utc_date("created_at")).persist()
            live = fresh.withColumn("correction", F.lit(False))
            earlier = self._earlier(batch_id)
            if earlier is not None:
                # A redelivered body has the same creation date, so only those date folders of the
                # history are read.
                dates = [r[0] for r in fresh.select("created_date").distinct().collect()]
                seen = (earlier.where(F.col("created_date").isin(dates)).groupBy("id", "created_date")
                        .agg(F.min("seq").alias("seen")))
                live = (fresh.join(seen, ["id", "created_date"], "left")
                        .where(F.col("seen").isNull() | (F.col("seq") < F.col("seen")))
                        .withColumn("correction", F.col("seen").isNotNull()))
            if self.limit >= 0:
                live = self._within_limit(live, earlier)
            (live.select(*LIVE_POST_COLUMNS, "correction", "created_date").write.mode("overwrite")
             .partitionBy("correction", "created_date").parquet(f"{self.accepted}/batch_id={batch_id}"))
            if self.limit >= 0 and self.in_order and self._earlier(batch_id + 1).count() >= self.limit:
                self.limit_reached.set()
        finally:
            decoded.unpersist()
            if fresh is not None:
                fresh.unpersist()

    def _within_limit(self, live: DataFrame, earlier: DataFrame | None) -> DataFrame:
        """The posts of a batch that may be among the first ``limit`` of the feed, and corrections."""
        room = self.limit
        if self.in_order and earlier is not None:
            room = max(self.limit - earlier.where("not correction").count(), 0)
        new = live.where("not correction").orderBy("seq").limit(room)
        return new.union(live.where("correction"))

    def prepare(self) -> None:
        """Create the accepted and quarantine folders, so readers of an intake that
        has not accepted anything yet see empty tables rather than missing paths."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for folder in (self.accepted, self.quarantine):
            path = jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(conf).mkdirs(path)

    def writer(self, envelopes: DataFrame, checkpoint: str):
        return (envelopes.writeStream.option("checkpointLocation", checkpoint)
                .foreachBatch(self.process))

    def _stop_at_limit(self, query) -> None:
        """Stop a long-running intake once its limit is reached."""
        while query.isActive and not self.limit_reached.wait(0.5):
            pass
        query.stop()

    def run(self, envelopes: DataFrame, checkpoint: str, available_now: bool = True,
            trigger: str | None = None):
        """Start the intake; with ``available_now`` wait until the input is consumed or
        the limit is reached, then stop."""
        self.prepare()
        query = run_stream(self.writer(envelopes, checkpoint), trigger=trigger,
                           available_now=available_now)
        if not available_now:
            if self.limit >= 0:
                threading.Thread(target=self._stop_at_limit, args=(query,), daemon=True).start()
            return query
        while query.isActive:
            if self.limit_reached.is_set():
                query.stop()
                break
            time.sleep(0.1)
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"feed intake failed: {query.exception()}")
        return query


def read_accepted(spark: SparkSession, accepted: str, limit: int = -1) -> DataFrame:
    """The accepted live posts, one row per id, without the storage columns: all, or the first
    ``limit`` in ``seq`` order."""
    from feedlens.schemas import LIVE_POST
    if not _has_batches(spark, accepted):
        return spark.createDataFrame([], LIVE_POST)
    stored = spark.read.schema(_stored_schema()).parquet(accepted)
    posts = stored.where("not correction").select(*LIVE_POST_COLUMNS)
    if _has_batches(spark, accepted, "/correction=true"):
        corrected = first_delivery(stored.where("correction").select(*LIVE_POST_COLUMNS))
        posts = posts.join(corrected.select("id"), "id", "left_anti").select(*LIVE_POST_COLUMNS).union(corrected)
    return posts if limit < 0 else posts.orderBy("seq").limit(limit)


def accepted_stream(spark: SparkSession, accepted: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay the accepted table as a stream, for downstream sinks; each post comes once."""
    reader = spark.readStream.schema(_stored_schema())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(accepted).where("not correction").select(*LIVE_POST_COLUMNS)

"""Start, finish and inspect streaming queries."""

from __future__ import annotations

import json
import threading
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener


def run_stream(writer: DataStreamWriter, trigger: str | None = None,
               available_now: bool = False, name: str | None = None,
               shuffle_partitions: int | None = None) -> StreamingQuery:
    """Start a configured writer: ``trigger`` is a processing-time interval such as
    '5 seconds'; ``available_now`` processes what is there in bounded micro-batches
    and stops. A query takes its shuffle (and state) width from the session when it
    first starts and keeps it in its checkpoint; ``shuffle_partitions``
    sets it for this start only."""
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    spark = SparkSession.getActiveSession()
    if spark is None or not shuffle_partitions:
        return writer.start()
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def run_to_completion(writer: DataStreamWriter, name: str | None = None,
                      shuffle_partitions: int | None = None) -> StreamingQuery:
    """Process all input available now, wait for the query to stop, and raise if it
    failed."""
    query = run_stream(writer, available_now=True, name=name, shuffle_partitions=shuffle_partitions)
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


_PROGRESS = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("timestamp", T.StringType()),
    T.StructField("num_input_rows", T.LongType()),
    T.StructField("input_rows_per_second", T.DoubleType()),
    T.StructField("processed_rows_per_second", T.DoubleType()),
    T.StructField("trigger_ms", T.LongType()), T.StructField("add_batch_ms", T.LongType()),
    T.StructField("state_rows", T.LongType()), T.StructField("sink", T.StringType()),
    T.StructField("is_active", T.BooleanType()), T.StructField("status", T.StringType()),
])


_STORED_PROGRESS = T.StructType(_PROGRESS.fields[:-2])


class ProgressLog(StreamingQueryListener):
    """Stores the progress of every batch below ``folder``, a file for each, as a query itself
    remembers only its latest batches. Use it as a context around the start of queries."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.ended: dict[str, threading.Event] = defaultdict(threading.Event)
        self.error: Exception | None = None

    def __enter__(self) -> ProgressLog:
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *_) -> None:
        self.spark.streams.removeListener(self)

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        try:
            self._store(json.loads(event.progress.json))
        except Exception as error:
            self.error = error

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended[str(event.runId)].set()

    def _store(self, p: dict) -> None:
        durations = p.get("durationMs") or {}
        row = (p["batchId"], p["timestamp"], p.get("numInputRows") or 0, p.get("inputRowsPerSecond") or 0.0,
               p.get("processedRowsPerSecond") or 0.0, durations.get("triggerExecution") or 0,
               durations.get("addBatch") or 0, sum(s.get("numRowsTotal") or 0 for s in p.get("stateOperators") or []),
               (p.get("sink") or {}).get("description"))
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
            f"{self.folder}/{p['runId']}/{p['timestamp'].replace(':', '-')}-{p['batchId']}.json")
        out = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(path)
        try:
            out.write(json.dumps(dict(zip(_STORED_PROGRESS.names, row))).encode())
        finally:
            out.close()

    def table(self, query: StreamingQuery, timeout: float = 60.0) -> DataFrame:
        """All stored batches of a query; of one that has stopped, its last batch is awaited."""
        run = str(query.runId)
        if not query.isActive and not self.ended[run].wait(timeout):
            raise RuntimeError("the end of the streaming query was not reported")
        if self.error is not None:
            raise RuntimeError("progress of a streaming query was not stored") from self.error
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{run}")
        if not path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
            return self.spark.createDataFrame([], _STORED_PROGRESS)
        return self.spark.read.schema(_STORED_PROGRESS).json(f"{self.folder}/{run}")


def progress_table(query: StreamingQuery, log: ProgressLog) -> DataFrame:
    """Status and progress metrics of a query, one row for each batch since it started."""
    status = query.status.get("message", "") if query.status else ""
    return log.table(query).select("*", F.lit(bool(query.isActive)).alias("is_active"), F.lit(status).alias("status"))


def fan_out(source, sinks: dict, checkpoint_root: str, available_now: bool = False,
            trigger: str | None = None) -> dict[str, StreamingQuery]:
    """Deliver one replayable source to several sinks, one query and one checkpoint
    per sink, so each sink can stop and restart on its own without loss or repeats.

    ``source`` is a function returning a fresh streaming DataFrame (each query needs
    its own); ``sinks`` maps a sink name to a function (stream, checkpoint) ->
    DataStreamWriter."""
    queries = {}
    for name, make_writer in sinks.items():
        writer = make_writer(source(), f"{checkpoint_root.rstrip('/')}/{name}")
        queries[name] = run_stream(writer, trigger=trigger, available_now=available_now, name=None)
    return queries

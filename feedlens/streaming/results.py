"""Run a finite stream (a replay of stored input) to completion into a fresh folder
under the shared working folder, and return what the sink stored.

These are the batch-shaped faces of streaming jobs: the same query, started with
an ``availableNow`` trigger, processes every file present in bounded micro-batches,
commits each one to its checkpoint, and stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.session import new_work_dir
from feedlens.streaming.runner import run_to_completion
from feedlens.streaming.sinks import complete_table_sink, file_sink, read_complete
from feedlens.streaming.store import KeyedTable


class StreamRun:
    """Folders of one run: ``out`` for the sink and ``checkpoint`` for its state."""

    def __init__(self, spark: SparkSession, purpose: str, folder: str | None = None):
        self.folder = folder or new_work_dir(spark, purpose)
        self.out = f"{self.folder}/out"
        self.checkpoint = f"{self.folder}/checkpoint"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def _empty(spark: SparkSession, schema) -> DataFrame:
    return spark.createDataFrame([], schema)


def run_append(spark: SparkSession, stream: DataFrame, purpose: str,
               run: StreamRun | None = None, **sink_options) -> DataFrame:
    """Append every row of the stream to Parquet files and return them."""
    run = run or StreamRun(spark, purpose)
    run_to_completion(file_sink(stream, run.out, run.checkpoint, **sink_options))
    if not _exists(spark, run.out):
        return _empty(spark, stream.schema)
    return spark.read.schema(stream.schema).parquet(run.out)


def run_closed_windows(spark: SparkSession, counts: DataFrame, purpose: str,
                       run: StreamRun | None = None) -> DataFrame:
    """Run a watermarked aggregate that stores each window once it has closed, and return these
    and the windows still open at the end of input, which are read from the query's state. A
    later run of the same query goes on with the open ones."""
    run = run or StreamRun(spark, purpose)
    closed = run_append(spark, counts, purpose, run)
    if not has_state(spark, run.checkpoint):
        return closed
    state = spark.read.format("statestore").load(run.checkpoint).select("key.*", "value.*")
    return closed.union(state.toDF(*counts.columns))


def has_state(spark: SparkSession, checkpoint: str) -> bool:
    """Whether a stateful query with this checkpoint has finished a batch."""
    jvm = spark.sparkContext._jvm
    commits = jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits/0")
    return commits.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(commits)


def run_complete(spark: SparkSession, stream: DataFrame, purpose: str, transform=None,
                 run: StreamRun | None = None, schema=None) -> DataFrame:
    """Run an aggregate in complete mode and return the final result table."""
    run = run or StreamRun(spark, purpose)
    run_to_completion(complete_table_sink(stream, run.out, run.checkpoint, transform=transform))
    stored = read_complete(spark, run.out)
    if stored is None:
        if schema is None:
            schema = (transform(_empty(spark, stream.schema)) if transform else stream).schema
        return _empty(spark, schema)
    return stored


def run_upsert(spark: SparkSession, stream: DataFrame, purpose: str, key,
               run: StreamRun | None = None) -> DataFrame:
    """Run an aggregate in update mode into a stored table by ``key``, where each batch writes
    only the rows that it changed; return the current table."""
    run = run or StreamRun(spark, purpose)
    table = KeyedTable(spark, run.out, stream.schema, key)
    run_to_completion(table.sink(stream, run.checkpoint))
    return table.read()

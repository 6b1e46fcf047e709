"""Streaming sinks. Each is restartable from its checkpoint without loss or repeats:
file sinks commit through their own metadata log, and ``foreachBatch`` sinks write
one folder per batch id, so a replayed batch rewrites only its own output and no
sink ever removes data it did not write."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from feedlens.functions.jsonio import TIMESTAMP_FORMAT
from feedlens.functions.timeparts import utc_date, utc_hour


def file_sink(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
              partition_by=None, max_records_per_file: int | None = None,
              **options) -> DataStreamWriter:
    """Append rows to files in ``path``; exactly once across restarts."""
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    for key, value in options.items():
        writer = writer.option(key, value)
    return writer


def text_sink(stream: DataFrame, column: str, path: str, checkpoint: str) -> DataStreamWriter:
    """Append one string column to plain text files, one value per line."""
    return file_sink(stream.select(F.col(column).cast("string").alias("value")), path,
                     checkpoint, fmt="text")


def archive_by_hour(posts: DataFrame, path: str, checkpoint: str,
                    records_per_file: int | None = None, ts: str = "created_at") -> DataStreamWriter:
    """JSON lines under year=/month=/day=/hour= folders of the UTC creation time
    (two-digit, zero-padded), so readers can prune by hour. Late posts go to their
    creation hour; null fields are written as JSON null."""
    day = utc_date(ts)
    two_digits = lambda number: F.lpad((number % 100).cast("string"), 2, "0")
    parts = posts.withColumns({
        "year": two_digits(F.year(day)), "month": two_digits(F.month(day)),
        "day": two_digits(F.dayofmonth(day)), "hour": two_digits(utc_hour(ts))})
    return file_sink(parts, path, checkpoint, fmt="json",
                     partition_by=["year", "month", "day", "hour"],
                     max_records_per_file=records_per_file,
                     ignoreNullFields="false", timestampFormat=TIMESTAMP_FORMAT)


def complete_table_sink(stream: DataFrame, path: str, checkpoint: str,
                        mode: str = "complete", transform=None) -> DataStreamWriter:
    """Store the whole result table after every micro-batch (complete mode),
    optionally passed through ``transform`` (a batch DataFrame function, for example
    a ranking). Each batch goes to its own ``batch_id=`` folder, which only a replay
    of that same batch rewrites; :func:`read_complete` returns the latest one."""
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return (stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
            .foreachBatch(write))


def latest_batch_folder(spark: SparkSession, path: str) -> str | None:
    """The ``batch_id=`` folder of ``path`` with the highest id whose write completed."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    best = None
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS"))
            batch = int(name.split("=", 1)[1])
            if done and (best is None or batch > best):
                best = batch
    return None if best is None else f"{path}/batch_id={best}"


def read_complete(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The latest complete result stored by :func:`complete_table_sink`, or None."""
    folder = latest_batch_folder(spark, path)
    if folder is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(folder)


def console_sink(stream: DataFrame, mode: str = "append", rows: int = 20, truncate: bool = True,
                 checkpoint: str | None = None, keep: str | None = None) -> DataStreamWriter:
    """Print the first ``rows`` rows of each micro-batch's result. With ``keep``, what was shown is
    also stored there: the batch and each row as text, cut like on the console."""
    def show(batch: DataFrame, batch_id: int) -> None:
        head = batch.limit(rows)
        head.show(rows, truncate)
        if keep is None:
            return
        rendered = F.concat_ws(" | ", *[F.col(c).cast("string") for c in batch.columns])
        if truncate:
            rendered = F.when(F.char_length(rendered) > 20,
                              F.concat(F.substring(rendered, 1, 17), F.lit("..."))).otherwise(rendered)
        (head.select(F.lit(batch_id).cast("long").alias("batch_id"), rendered.alias("row"))
         .write.mode("overwrite").parquet(f"{keep}/batch_id={batch_id}"))

    writer = stream.writeStream.outputMode(mode).foreachBatch(show)
    return writer.option("checkpointLocation", checkpoint) if checkpoint else writer

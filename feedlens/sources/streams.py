"""Streaming sources: replayable file streams of tables, landing folders of JSON
posts, sockets, the counter source and broker topics.

File streams are the replayable choice: the source logs which files each
micro-batch took, so a restarted query resumes without loss or repeats, and
``max_files_per_trigger`` bounds the input of each micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.schemas import LIVE_POST_JSON, TABLE_SCHEMAS
from feedlens.sources.tables import table_path


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a single file (not a folder), on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath) and fs.getFileStatus(jpath).isFile()


def file_stream(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """Stream the files of ``path``. A single file is streamed through its folder with
    a name filter, since a file stream needs a folder."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    for key, value in options.items():
        reader = reader.option(key, value)
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).load(folder or "/")
    return reader.load(path)


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay a stored table as a stream, in one micro-batch unless ``max_files_per_trigger``
    says otherwise. Files come in the order in which they were written, so a job that needs
    the rows in another order, or a watermark over them, must see the table in one batch."""
    schema = schema or TABLE_SCHEMAS.get(name) or spark.read.parquet(table_path(tables_dir, name)).schema
    return file_stream(spark, table_path(tables_dir, name), schema, "parquet", max_files_per_trigger)


def post_stream(spark: SparkSession, landing: str, schema: StructType = LIVE_POST_JSON,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Live posts stored as JSON lines in a landing folder, decoded with the declared
    schema; a line that does not decode becomes a row of nulls (fields the decoder
    read before a cut-off are not kept)."""
    from pyspark.sql.types import StringType, StructField
    with_corrupt = StructType(list(schema.fields) + [StructField("_corrupt_record", StringType())])
    lines = file_stream(spark, landing, with_corrupt, "json", max_files_per_trigger,
                        mode="PERMISSIVE", columnNameOfCorruptRecord="_corrupt_record",
                        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    clean = F.col("_corrupt_record").isNull()
    return lines.select(*[F.when(clean, F.col(f.name)).alias(f.name) for f in schema.fields])


def socket_lines(spark: SparkSession, host: str, port: int, timestamp: bool = False) -> DataFrame:
    """Text lines from a socket (for demos: the socket source is not replayable).
    With ``timestamp`` each line carries its arrival time as ``timestamp``."""
    reader = spark.readStream.format("socket").option("host", host).option("port", int(port))
    if timestamp:
        reader = reader.option("includeTimestamp", True)
    return reader.load()


def rate_stream(spark: SparkSession, rows_per_second: int = 1,
                micro_batch: bool = False, rows_per_batch: int = 10) -> DataFrame:
    """(timestamp, value) counter rows. ``micro_batch`` selects the repeatable
    ``rate-micro-batch`` source, whose rows per batch and times are fixed."""
    if micro_batch:
        return (spark.readStream.format("rate-micro-batch")
                .option("rowsPerBatch", int(rows_per_batch)).load())
    return spark.readStream.format("rate").option("rowsPerSecond", int(rows_per_second)).load()


def rate_rows_stream(spark: SparkSession, tables_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stored counter rows replayed in the counter source's own shape."""
    rows = table_stream(spark, tables_dir, "rate_rows", max_files_per_trigger=max_files_per_trigger)
    return rows.select(F.col("emitted_at").alias("timestamp"), "value")


def _kafka(reader, servers: str, topic: str):
    return (reader.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic))


def kafka_stream(spark: SparkSession, servers: str, topic: str,
                 starting_offsets: str = "latest",
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic; records come in the standard topic-record shape
    (partition, offset, published_at, key, value) so the flight operators apply.
    Needs the spark-sql-kafka package on the classpath."""
    reader = _kafka(spark.readStream, servers, topic).option("startingOffsets", starting_offsets)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return _topic_shape(reader.load())


def kafka_replay(spark: SparkSession, servers: str, topic: str) -> DataFrame:
    """Read a whole topic once, earliest to latest offset, as a bounded batch."""
    reader = (_kafka(spark.read, servers, topic).option("startingOffsets", "earliest")
              .option("endingOffsets", "latest"))
    return _topic_shape(reader.load())


def kafka_publish(records: DataFrame, servers: str, topic: str) -> None:
    """Publish (key, value) records to a topic as a batch write."""
    (records.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def _topic_shape(df: DataFrame) -> DataFrame:
    return df.select("offset", F.col("partition").cast("int").alias("partition"),
                     F.col("timestamp").alias("published_at"), "key", "value")

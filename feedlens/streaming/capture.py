"""Import deliveries of captured posts into one table divided by day.

A delivery is a file or folder of JSON lines, one post a line, put anywhere below a landing
folder. An import takes in the files that it has not seen. Posts that the table has already
are left out, so a delivery that comes twice, or in another order, changes nothing. Lines
that are no complete post go to a quarantine table and never stop an import.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from feedlens.functions.jsonio import TIMESTAMP_FORMAT, is_complete_json
from feedlens.functions.timeparts import utc_date
from feedlens.schemas import POST
from feedlens.sources.streams import file_stream
from feedlens.streaming.runner import run_to_completion

STORED_POST = StructType([*POST.fields, StructField("day", DateType()), StructField("batch_id", LongType())])
_LINE = StructType([StructField("value", StringType())])
_WITH_REST = StructType([*POST.fields, StructField("_unread", StringType())])


def decode_posts(lines: DataFrame) -> DataFrame:
    """(value, post, reason) of JSON lines: the post, or the line and why it is none: 'not_json' for text
    that is not one whole object, 'bad_field' when a field has another type than a post's, a time
    in another layout included, and 'no_id'."""
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_unread", "timestampFormat": TIMESTAMP_FORMAT}
    whole = is_complete_json("value") & F.ltrim("value").startswith("{")
    decoded = lines.select("value", F.when(whole, F.from_json("value", _WITH_REST, options)).alias("post"))
    reason = (F.when(F.col("post").isNull(), "not_json").when(F.col("post._unread").isNotNull(), "bad_field")
              .when(F.col("post._id").isNull(), "no_id"))
    return decoded.select(F.when(reason.isNotNull(), F.col("value")).alias("value"),
                          F.col("post").dropFields("_unread").alias("post"), reason.alias("reason"))


class CaptureImport:
    """The table of captured posts below ``folder``, with its quarantine and the record of what
    has been imported."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.posts, self.quarantine, self.checkpoint = (f"{folder}/{name}" for name in ("posts", "quarantine", "checkpoint"))

    def _exists(self) -> bool:
        root = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.posts)
        return root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(root)

    def _stored(self) -> DataFrame:
        if not self._exists():
            return self.spark.createDataFrame([], STORED_POST)
        return self.spark.read.schema(STORED_POST).parquet(self.posts)

    def _import(self, lines: DataFrame, batch_id: int) -> None:
        """Store what is new in one batch of lines. A batch that runs again after a stop compares
        itself with earlier batches only and replaces what it had written."""
        # One column for each field, so that finding the days does not read whole posts.
        decoded = decode_posts(lines).select("value", "reason", "post.*").withColumn("day", utc_date("created_at")).persist()
        try:
            (decoded.where("reason is not null").select("value", "reason").write.mode("overwrite")
             .parquet(f"{self.quarantine}/batch_id={batch_id}"))
            posts = decoded.where("reason is null").drop("value", "reason")
            new = posts.dropDuplicates(["_id"]).withColumn("batch_id", F.lit(batch_id))
            if self._exists():
                # Copies of a post have its day, so only the stored days of this batch are read.
                days = [row.day for row in posts.select("day").distinct().collect()]
                same_day = F.col("day").isin([day for day in days if day]) | (F.col("day").isNull() if None in days else F.lit(False))
                known = self._stored().where((F.col("batch_id") < batch_id) & same_day).select("_id")
                new = new.join(known, "_id", "left_anti")
            # Tasks gather whole days, and a large day is split, so files have a fair size.
            (new.select(*STORED_POST.names).hint("rebalance", "day").write.partitionBy("day", "batch_id")
             .option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(self.posts))
        finally:
            decoded.unpersist()

    def run(self, landing: str, max_files_per_trigger: int = 1000) -> None:
        """Import all files below ``landing`` that have not been imported."""
        lines = file_stream(self.spark, landing, _LINE, "text", max_files_per_trigger, recursiveFileLookup="true")
        run_to_completion(lines.writeStream.option("checkpointLocation", self.checkpoint).foreachBatch(self._import))

    def read(self) -> DataFrame:
        """The stored posts, one row each, with all nested fields and their UTC ``day``."""
        return self._stored().drop("batch_id")

    def read_quarantine(self) -> DataFrame:
        """The lines that were no post, and why."""
        return self.spark.read.schema("value string, reason string").parquet(self.quarantine)

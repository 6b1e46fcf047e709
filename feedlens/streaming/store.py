"""A stored table with one row per key that a stream keeps current.

A batch writes no more than its own rows, into a folder of its own. Readers take the latest snapshot and the batches after it. Once these
batches weigh as much as the snapshot, or there are many, they are folded into the next one.
A snapshot counts when its write has completed, and the batches in it stay, so a stop midway
loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructField, StructType

# Batches are folded from so many on if they weigh enough, and at the latest at so many.
LEAST_BATCHES, MOST_BATCHES = 4, 64


class KeyedTable:
    """The table in folder ``path``, with a row for each ``key`` (one column or several).

    Of several rows for a key, that of the latest batch counts, or with ``newest_by`` the one whose
    values in these columns are greatest, whatever the order in which rows arrive. With ``added``,
    the other columns are numbers to be added up."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key, newest_by=None, added: bool = False):
        self.spark, self.path, self.schema, self.added = spark, path, schema, added
        self.key = [key] if isinstance(key, str) else list(key)
        self.newest_by = list(newest_by) if newest_by else None

    def _written(self, kind: str) -> dict[int, object]:
        """The completely written folders of a kind, by batch."""
        jvm = self.spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(f"{self.path}/{kind}")
        fs = root.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return {}
        folders = [status.getPath() for status in fs.listStatus(root)]
        return {int(p.getName()): p for p in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))}

    def _bytes(self, folder) -> int:
        return folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()

    def _merged(self, rows: DataFrame) -> DataFrame:
        """One row per key, with the batch that it is from."""
        values = [name for name in self.schema.names if name not in self.key]
        if self.added:
            sums = [F.sum(c).cast(self.schema[c].dataType).alias(c) for c in values]
            return rows.groupBy(*self.key).agg(*sums, F.max("batch").alias("batch"))
        order = F.struct(*self.newest_by) if self.newest_by else F.col("batch")
        newest = rows.groupBy(*self.key).agg(F.max_by(F.struct(*values, "batch"), order).alias("row"))
        return newest.select(*self.key, "row.*")

    def _rows(self, last: int | None = None) -> tuple[DataFrame | None, dict[int, object], object]:
        """The merged rows up to a batch, the batches since the latest snapshot, and that snapshot."""
        snapshots = {n: p for n, p in self._written("snapshots").items() if last is None or n <= last}
        base = max(snapshots, default=-1)
        later = {n: p for n, p in self._written("batches").items() if n > base and (last is None or n <= last)}
        folders = [p.toString() for p in [*([snapshots[base]] if snapshots else []), *later.values()]]
        if not folders:
            return None, later, None
        rows = self.spark.read.schema(StructType([*self.schema.fields, StructField("batch", LongType())])).parquet(*folders)
        return self._merged(rows) if len(folders) > 1 else rows, later, snapshots.get(base)

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """Store the rows of a batch, and fold the batches so far if that is due. A batch that runs
        again after it was stored has the same rows, so they are left as they are."""
        if batch_id in self._written("batches"):
            return
        rows = batch.select(*self.schema.names, F.lit(batch_id).cast("long").alias("batch"))
        if self.newest_by or self.added:
            rows = self._merged(rows)
        rows.select(*self.schema.names, "batch").write.mode("overwrite").parquet(f"{self.path}/batches/{batch_id}")
        merged, later, snapshot = self._rows(batch_id)
        heavy = len(later) >= LEAST_BATCHES and sum(map(self._bytes, later.values())) >= (self._bytes(snapshot) if snapshot else 0)
        if heavy or len(later) >= MOST_BATCHES:
            merged.select(*self.schema.names, "batch").write.mode("overwrite").parquet(f"{self.path}/snapshots/{batch_id}")

    def sink(self, stream: DataFrame, checkpoint: str, mode: str = "update") -> DataStreamWriter:
        """A writer that stores each batch of ``stream``; of an aggregate, the rows that changed."""
        return stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(self.write)

    def read(self) -> DataFrame:
        """The current table; empty if nothing has been stored."""
        rows = self._rows()[0]
        return self.spark.createDataFrame([], self.schema) if rows is None else rows.select(*self.schema.names)

"""Reading tables, and Arrow batches that stay small whatever the length of a text."""

from __future__ import annotations

import ctypes
import functools
from collections.abc import Callable, Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.session import new_work_dir
from feedlens.sources.tables import read_table

# Python workers hold one batch at a time; whichever limit is met first closes it.
BATCH_ROWS = "500"
BATCH_BYTES = "8m"

MOST_BUCKETS = 1 << 16  # Spark refuses tables of more than 100,000


def bound_batches(spark: SparkSession) -> None:
    """Limit the rows and bytes that one Arrow batch of this session may hold."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    bound_batches(spark)
    return read_table(spark, tables_dir, "documents")


def gives_back_memory(work: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Let a worker function over batches return the memory it freed to the system at its end.

    Python workers live on between tasks. What the C library and Arrow keep for later use
    would add up with the memory of the executor and of the other workers.
    """
    @functools.wraps(work)
    def run(batches):
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only the GNU library has it
        if trim:
            trim(0)

    return run


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def in_part(column: str, parts: int, part: int) -> Column:
    """True for rows whose key falls in one of ``parts`` repeatable parts of the table."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts == part


def stored_at(df: DataFrame, path: str, parts: int = 0) -> DataFrame:
    """``df`` written as a table below ``path`` and read back. With ``parts``, as many buckets hold its
    rows by the column ``part``; grouping them with other rows by part then shuffles those rows alone."""
    spark = df.sparkSession
    if not parts:
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)
    name = f"parts_{uuid4().hex}"
    df.write.format("parquet").bucketBy(min(parts, MOST_BUCKETS), "part").option("path", path).saveAsTable(name)
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only its name: the files have a path of their own, so they stay
    return table


def stored(df: DataFrame, purpose: str, parts: int = 0) -> DataFrame:
    """:func:`stored_at` a new path in the shared work folder."""
    return stored_at(df, new_work_dir(df.sparkSession, purpose), parts)

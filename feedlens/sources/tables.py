"""Batch readers for the standard tables and for post files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feedlens.schemas import POST, TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` (a Parquet file or folder) inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Scan one Parquet table. A declared schema (the default for known tables) keeps
    the plan free of inference and reads fields missing from the files as null."""
    schema = schema or TABLE_SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_posts(spark: SparkSession, path: str, schema: StructType | None = POST,
               fmt: str = "parquet") -> DataFrame:
    """Scan captured posts stored as Parquet or as JSON lines.

    With ``schema=None`` the JSON reader infers one (an extra pass over the data);
    the declared nested schema is the default and the faster choice.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    if fmt == "json":
        return reader.option("mode", "PERMISSIVE").json(path)
    return reader.format(fmt).load(path)


def read_catalog_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a table registered in the session catalog (metastore table or view)."""
    return spark.table(name)


def register_tables(spark: SparkSession, tables_dir: str, names) -> dict[str, DataFrame]:
    """Register each named table as a temporary view of its own name."""
    frames = {}
    for name in names:
        frame = read_table(spark, tables_dir, name)
        frame.createOrReplaceTempView(name)
        frames[name] = frame
    return frames

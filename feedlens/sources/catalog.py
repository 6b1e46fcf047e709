"""Named views over tables and streams, SQL over them, and catalog listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def query_views(spark: SparkSession, sql: str, **frames: DataFrame) -> DataFrame:
    """Register each frame (batch or streaming) as a temporary view of its keyword
    name, replacing an older view of that name, then run ``sql`` over them."""
    for name, frame in frames.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)


def drop_views(spark: SparkSession, *names: str) -> None:
    """Drop the named temporary views."""
    for name in names:
        spark.catalog.dropTempView(name)


_DESCRIPTION = T.StructType([
    T.StructField("table_name", T.StringType(), False),
    T.StructField("column_name", T.StringType(), False),
    T.StructField("position", T.IntegerType(), False),
    T.StructField("data_type", T.StringType(), False),
    T.StructField("is_temporary", T.BooleanType(), False),
])


def describe_tables(spark: SparkSession, names=None) -> DataFrame:
    """One row per (table, top-level column): position, SQL type and whether the
    table is temporary. Reads catalog metadata only, never table data."""
    tables = {t.name: t for t in spark.catalog.listTables()}
    wanted = list(names) if names is not None else sorted(tables)
    rows = []
    for name in wanted:
        info = tables.get(name)
        temporary = bool(info.isTemporary) if info is not None else False
        schema = spark.table(name).schema
        for position, field in enumerate(schema.fields):
            rows.append((name, field.name, position, field.dataType.simpleString(), temporary))
    return spark.createDataFrame(rows, _DESCRIPTION)

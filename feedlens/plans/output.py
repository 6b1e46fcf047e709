"""Writing a job's result to the shared working folder and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.session import new_work_dir


def persist(spark: SparkSession, df: DataFrame, purpose: str, order=None) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the shared working folder and
    return the stored table (re-sorted by ``order`` when given). Reading the stored
    copy cuts the lineage, so a lost executor costs a re-read, not a re-run."""
    path = new_work_dir(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    return stored.orderBy(*order) if order else stored

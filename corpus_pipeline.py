"""Prepare a corpus of documents for training a language model.

Toxic documents, near copies and documents with benchmark items leave the corpus; personal
data in the others is masked, and their texts are encoded. Every stage is written as a table
in the shared work folder, so a lost executor costs no earlier stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.batches import bound_batches, in_part, read_documents
from feedlens.llm.benchmark_leaks import mark_leaks
from feedlens.llm.byte_pairs import encode_documents, rank_file
from feedlens.llm.near_duplicates import MAX_SENT_IDS, near_duplicates
from feedlens.llm.personal_data import find_personal_data, redacted
from feedlens.llm.toxicity import REJECT_SCORE, toxicity, train
from feedlens.operators.common import broadcast_if_small
from feedlens.session import new_work_dir
from feedlens.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier does not reject. It learns from the stored labels, but for
    a third of them, on which it can be judged."""
    labels = read_table(spark, tables_dir, "labels").where(~in_part("doc_id", 3, 1))
    model = train(read_documents(spark, tables_dir), labels)
    return docs.where(toxicity(F.col("text"), model) < REJECT_SCORE)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest id, and all others.

    Of rows with the same id and text one is kept; a row with a null id always stays.
    """
    groups = near_duplicates(docs)
    copies = groups.where("component_id < doc_id").select("doc_id").distinct()
    kept = docs.join(broadcast_if_small(copies, MAX_SENT_IDS), "doc_id", "left_anti").select(docs.columns)
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return once.union(kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"]))


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    marked = mark_leaks(docs, read_table(spark, tables_dir, "benchmark"), into="_leaks")
    return marked.where(F.size("_leaks") == 0).select(docs.columns)


def with_masked_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with each piece of personal data replaced by its kind in brackets."""
    found = find_personal_data(docs, into="_spans").withColumn("text", redacted(F.col("text"), F.col("_spans")))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        found = found.withColumn("n_chars", F.when(F.size("_spans") > 0, F.char_length("text").cast(kind))
                                 .otherwise(F.col("n_chars")))
    return found.select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents with their token ids and number of tokens."""
    return encode_documents(docs, rank_file(os.environ["TOKENIZER_DIR"]))


STAGES = [
    ("toxicity", without_toxic),
    ("near_copies", without_near_copies),
    ("benchmark_items", without_benchmark_items),
    ("personal_data", with_masked_personal_data),
    ("byte_pairs", encoded),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents and return what the last one wrote."""
    bound_batches(spark)
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        path = new_work_dir(spark, f"corpus-{name}")
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

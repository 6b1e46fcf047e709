"""Toxicity of texts: a logistic regression over hashed word n-grams and skip-grams.

The features of a text are its distinct words, pairs of neighbours and pairs with one or two
words between them, hashed into a fixed number of weights. FTRL-proximal learns them one
text at a time, with a rate of its own for each weight; its L1 term leaves all but the
telling features at zero, so the model is a short list that is sent to every task.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.batches import bound_batches, gives_back_memory, in_part, read_documents, text_or_empty
from feedlens.llm.word_hashes import LETTERS, hash_words, in_groups
from feedlens.sources.tables import read_table

# The classifier is fitted on this many labelled texts at most, chosen by a hash of their key.
TRAINING_TEXTS = 16_000
REJECT_SCORE = 0.7

HASH_BITS = 22
# Distance of the second word in a pair, and a multiplier that keeps distances apart.
PAIRS = ((1, 0x9E3779B1), (2, 0x85EBCA77), (3, 0xC2B2AE3D))
SPREAD = np.uint64(0x9E3779B97F4A7C15)


def features(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, feature index) of every feature of whole texts, with repeats."""
    words, counts = hash_words([t.lower() for t in texts], LETTERS)
    owner, shift = np.repeat(np.arange(len(counts)), counts), np.uint64(64 - HASH_BITS)
    owners, found = [owner], [words * SPREAD >> shift]
    for gap, mix in PAIRS:
        same = owner[gap:] == owner[:-gap]
        owners.append(owner[gap:][same])
        found.append((words[:-gap][same] * np.uint64(mix) + words[gap:][same]) * SPREAD >> shift)
    return np.concatenate(owners), np.concatenate(found).astype(np.int64)


def distinct(owners: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both = np.sort(owners << HASH_BITS | found)
    both = both[np.diff(both, prepend=-1) > 0]
    return both >> HASH_BITS, both & ((1 << HASH_BITS) - 1)


@dataclass(frozen=True)
class Model:
    """The non-zero weights by feature index, and the weight that every text has."""

    indices: np.ndarray
    weights: np.ndarray
    bias: float

    def dense(self) -> np.ndarray:
        out = np.zeros(1 << HASH_BITS, np.float32)
        out[self.indices] = self.weights
        return out


def probability(total: float) -> float:
    return 1 / (1 + math.exp(-max(-35.0, min(35.0, total))))


def fit(examples: Iterable[tuple[np.ndarray, int]], passes: int = 4, alpha: float = 2.0, beta: float = 1.0,
        l1: float = 6.0, l2: float = 0.0) -> Model:
    """FTRL-proximal over examples of (distinct feature indices, label)."""
    examples = list(examples)
    z, n = np.zeros(1 << HASH_BITS), np.zeros(1 << HASH_BITS)
    bias_z = bias_n = bias = 0.0
    order = np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(examples)):
            found, label = examples[i]
            zs, ns = z[found], n[found]
            rate = (beta + np.sqrt(ns)) / alpha
            weights = np.where(np.abs(zs) > l1, (np.sign(zs) * l1 - zs) / (rate + l2), 0.0)
            bias = -bias_z * alpha / (beta + math.sqrt(bias_n))
            slope = probability(weights.sum() + bias) - label
            z[found] = zs + slope - (np.sqrt(ns + slope * slope) - np.sqrt(ns)) / alpha * weights
            n[found] = ns + slope * slope
            bias_z += slope - (math.sqrt(bias_n + slope * slope) - math.sqrt(bias_n)) / alpha * bias
            bias_n += slope * slope
    kept = np.flatnonzero(np.abs(z) > l1)
    weights = (np.sign(z[kept]) * l1 - z[kept]) / ((beta + np.sqrt(n[kept])) / alpha + l2)
    return Model(kept, weights.astype(np.float32), bias)


def score_texts(texts: Sequence[str], weights: np.ndarray, bias: float) -> list[float]:
    owners, found = features(texts)
    telling = weights[found] != 0
    owners, found = distinct(owners[telling], found[telling])
    totals = np.bincount(owners, weights[found].astype(np.float64), len(texts))
    return [probability(total + bias) for total in totals]


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "toxic", max_texts: int = TRAINING_TEXTS) -> Model:
    """Fit the classifier on labelled texts, ``max_texts`` of them at most.

    Rows with a null key, text or label are left out. Without any examples the model scores
    every text 0.5.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    marks = (labels.where(F.col(key).isNotNull() & F.col(label).isNotNull())
             .groupBy(F.col(key).alias("key")).agg(F.max(F.col(label).cast("int")).alias("label")))
    chosen = marks.orderBy(F.xxhash64("key"), "key").limit(max_texts)
    texts = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))

    @gives_back_memory
    def extract(batches):
        for batch in batches:
            texts = batch.text.tolist()
            for part in in_groups(texts):
                owners, found = distinct(*features(texts[part]))
                ends = np.searchsorted(owners, np.arange(1, part.stop - part.start))
                yield pd.DataFrame({"label": batch.label[part], "found": [
                    x.astype("<i4").tobytes() for x in np.split(found, ends)]})

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["found", "label"])
        model = fit((np.frombuffer(f, "<i4"), y) for f, y in zip(rows.found, rows.label))
        return pd.DataFrame({"indices": [model.indices.astype("<i8").tobytes()],
                             "weights": [model.weights.astype("<f4").tobytes()], "bias": [model.bias]})

    fitted = (texts.join(F.broadcast(chosen), "key").select("text", "label").mapInPandas(extract, "label int, found binary")
              .groupBy().applyInPandas(learn, "indices binary, weights binary, bias double").collect())
    if not fitted:
        return Model(np.zeros(0, np.int64), np.zeros(0, np.float32), 0.0)
    return Model(np.frombuffer(fitted[0].indices, "<i8"), np.frombuffer(fitted[0].weights, "<f4"), fitted[0].bias)


def toxicity(text: Column, model: Model) -> Column:
    """The score of each whole text, from 0 to 1; a null or empty text has the bias alone."""
    @gives_back_memory
    def score(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = model.dense()
        for column in columns:
            texts, scores = column.tolist(), []
            for part in in_groups(texts):
                scores += score_texts(texts[part], weights, model.bias)
            yield pd.Series(scores, dtype="float64")

    score = F.pandas_udf(score, "double")
    return score(F.coalesce(text.cast("string"), F.lit("")))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; a third of the labelled ones is kept out of the training."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    held_out = in_part("doc_id", 3, 1)
    model = train(docs, read_table(spark, tables_dir, "labels").where(~held_out), max_texts=TRAINING_TEXTS)
    return (docs.select("doc_id", held_out.alias("held_out"), toxicity(text_or_empty(), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= REJECT_SCORE).cast("int")))

"""Whitening of embeddings: their leading components, each scaled to variance one.

Vectors are taken as whole numbers, so repeated ones are told apart exactly, and each different
vector counts once. Their covariance is summed up row by row over all tasks. Its leading
eigenvalues are then found by slicing the spectrum. How many eigenvalues lie above a value shows in
the signs of an LDLᵀ factorisation of the shifted covariance. Halving an interval until these counts
leave one eigenvalue in it gives a start for Rayleigh quotient iteration, and the counts on both
sides of the result prove its number.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.llm.batches import bound_batches, stored
from feedlens.sources.tables import read_table

SCALE = 256
COMPONENTS = 4
# Relative accuracy of eigenvalues, and the share of all variance below which a component is noise.
CLOSE, NOISE = 1e-12, 1e-13
# Whole numbers of 64 bits hold results up to here.
LARGEST = 2 ** 63 - 1


def all_finite(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def summed_products(rows: DataFrame, make: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """The sum over all vectors of ``make(vectors)`` times itself transposed, ``size`` by ``size``.

    Each task adds up its own vectors and sends the rows of its matrix to different places, so the
    total is added up in as many tasks as it has rows."""
    def own(batches):
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                part = make(np.stack(batch.x.to_numpy()))
                total += part.T @ part
        yield pd.DataFrame({"at": np.arange(size), "row": list(total)})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"at": rows["at"][:1], "row": [np.sum(np.stack(rows.row.to_numpy()), axis=0)]})

    kind = "at int, row array<double>"
    total = np.zeros((size, size))
    found = rows.select("x").mapInPandas(own, kind).groupBy("at").applyInPandas(add, kind).collect() if size else []
    for row in found:
        total[row["at"]] = row.row
    return total


def count_above(matrix: np.ndarray, value: float) -> int:
    """How many eigenvalues of a symmetric matrix lie above a value: the positive parts of D in an
    LDLᵀ factorisation of the shifted matrix. Where no diagonal entry is large enough to divide by,
    two rows are taken at once, which stand for one eigenvalue on each side."""
    rest, above = matrix - value * np.eye(len(matrix)), 0
    while len(rest):
        diagonal = np.abs(np.diag(rest))
        beside = np.abs(rest - np.diag(np.diag(rest)))
        one, pair = int(diagonal.argmax()), np.unravel_index(beside.argmax(), rest.shape)
        if not diagonal[one] and not beside[pair]:
            break
        single = diagonal[one] >= 0.64 * beside[pair]
        pivot = [one] if single else list(pair)
        above += int(rest[one, one] > 0) if single else 1
        others = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(pivot, others)]
        rest = rest[np.ix_(others, others)] - side.T @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side)
    return above


def rayleigh(matrix: np.ndarray, value: float, found: list[np.ndarray], seed: int) -> tuple[float, np.ndarray]:
    """The eigenvalue and unit eigenvector that iteration from ``value`` leads to, at right angles to
    those found before."""
    scale, eye = np.abs(matrix).max(), np.eye(len(matrix))
    vector = np.random.default_rng(seed).normal(size=len(matrix))
    for step in range(50):
        for other in found:
            vector = vector - (other @ vector) * other
        vector /= np.linalg.norm(vector)
        if step > 2:
            value = float(vector @ matrix @ vector)
            if np.linalg.norm(matrix @ vector - value * vector) <= 1e-14 * scale * len(matrix):
                break
        try:
            vector = np.linalg.solve(matrix - value * eye, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (value + 1e-15 * scale) * eye, vector)
    return float(vector @ matrix @ vector), vector


def leading(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a covariance, falling, with unit eigenvectors as columns. Those that
    are zero but for rounding are left out."""
    top = float(np.abs(matrix).sum(axis=1).max(initial=0)) * (1 + 1e-9)
    values: list[float] = []
    vectors: list[np.ndarray] = []
    floor = NOISE * np.trace(matrix) * max(1, len(matrix))
    while len(values) < most and top > 0 and count_above(matrix, floor) > len(values):
        number, low, high = len(values) + 1, floor, top
        alone = False
        while True:
            if alone or high - low <= CLOSE * top:
                value, vector = rayleigh(matrix, (low + high) / 2, vectors, number)
                near = CLOSE * top
                if (low - near <= value <= high + near and count_above(matrix, value - near) >= number
                        and count_above(matrix, value + near) < number) or high - low <= CLOSE * top / 4:
                    break
            middle = (low + high) / 2
            low, high = (middle, high) if count_above(matrix, middle) >= number else (low, middle)
            alone = count_above(matrix, low) == number and count_above(matrix, high) == number - 1
        values.append(value)
        vectors.append(vector * np.sign(vector[np.abs(vector).argmax()]))
    return np.array(values), np.array(vectors).reshape(len(values), len(matrix)).T


def whitened(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", most: int = COMPONENTS) -> DataFrame:
    """(key, component, n, deviation, whitened, explained, identity_error) of each vector and component.

    ``deviation`` is the squared distance from the mean of the ``n`` different vectors, times n², as
    an exact whole number, and null where 64 bits cannot hold it. ``explained`` is the component's
    share of all variance, and ``identity_error`` how far the covariance of the result is from what
    it should be.

    Rows without a vector, or with null or non-finite entries, are left out, and so are vectors of
    another length than most have (of several, the longest). Repeated rows and null keys keep their
    rows. There are fewer components where the vectors vary in fewer directions, so a single vector
    gives no rows, like an empty table."""
    spark = vectors.sparkSession
    bound_batches(spark)
    whole = F.transform(F.col(vector), lambda c: F.floor(SCALE * c.cast("double")))
    rows = vectors.where(all_finite(F.col(vector))).select(F.col(key).alias("key"), whole.alias("x"))
    length = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = length["size"] if length else 0
    rows = rows.where(F.size("x") == size)
    fit = stored(rows.select("x").distinct(), "different-vectors")
    n = fit.count()
    sums = [int(row[0]) for row in fit.select(F.posexplode("x").alias("at", "c")).groupBy("at")
            .agg(F.sum(F.col("c").cast("decimal(38,0)")).alias("sum")).orderBy("at").select("sum").collect()]
    mean = np.array([s / n for s in sums])
    covariance = summed_products(fit, lambda x: x - mean, size) / max(1, n)
    values, components = leading((covariance + covariance.T) / 2, most)
    scaled = components / np.sqrt(values)

    # With a one beside each vector, the same sums hold the means.
    found = summed_products(fit, lambda x: np.column_stack([(x - mean) @ scaled, np.ones(len(x))]), len(values) + 1) / max(1, n)
    means = found[:-1, -1]
    error = float(np.abs(found[:-1, :-1] - np.outer(means, means) - np.eye(len(values))).max(initial=0))
    shares = values / np.trace(covariance) if len(values) else values

    def project(batches):
        for batch in batches:
            if not len(batch) or not len(values):
                continue
            x = np.stack(batch.x.to_numpy())
            # Beyond 64 bits, numpy counts with Python's own whole numbers.
            bound = n * int(np.abs(x.astype(float)).max()) + max(map(abs, sums))
            kind = np.int64 if size * bound * bound < LARGEST else object
            exact = n * x.astype(kind) - np.array(sums, kind)
            away = pd.array([d if d <= LARGEST else None for d in (exact * exact).sum(axis=1).tolist()], "Int64")
            white, parts = (x - mean) @ scaled, len(values)
            yield pd.DataFrame({"key": batch.key.repeat(parts).to_numpy(), "component": np.tile(np.arange(1, parts + 1), len(x)),
                                "deviation": away.repeat(parts), "whitened": white.ravel(), "explained": np.tile(shares, len(x))})

    found_rows = rows.withColumn("key", F.col("key").cast("string")).mapInPandas(
        project, "key string, component int, deviation long, whitened double, explained double")
    return found_rows.select(F.col("key").cast(vectors.schema[key].dataType).alias(key), "component", F.lit(n).cast("long").alias("n"),
                             "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four leading whitened components of all embeddings."""
    return whitened(read_table(spark, tables_dir, "embeddings"))

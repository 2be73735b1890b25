"""Whitening of embeddings by spectral divide and conquer.

The covariance is a sum over all vectors, so Spark builds it; it is as small as a vector is
short, so its components are found in one place. The polar factor of the covariance, shifted
by its mean eigenvalue, is its sign: +1 on the components above the shift and -1 on those
below. That gives a projector on either side, whose two smaller problems are split in turn
until each holds one component. The components then go to all tasks, which whiten the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizspark.llm.common import stored
from bizspark.sources.tables import read_table

COMPONENTS = 16
# Vectors are fitted on a grid of 1/64, shifted to positive numbers.
GRID, SHIFT = 64, 1_000_000
# A component with less than this share of all variance is rounding error.
LEAST_SHARE = 1e-12
# Grid values beyond this magnitude are set to it, so that sums of millions of them fit 64 bits.
LARGEST = float(2 ** 40)
# Squared distances from here on are too large for 64 bits.
MOST_DEVIATION = 9.2e18


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by the QR-based dynamically weighted Halley iteration.

    ``low`` is a lower bound of the smallest singular value, which sets the weights. From 1e-16
    it reaches 1 in six steps.
    """
    x, eye = a / (np.linalg.norm(a) or 1.0), np.eye(len(a))
    low = 1e-16
    for _ in range(12):
        square = low * low
        d = np.cbrt(4 * (1 - square) / square ** 2)
        u = np.sqrt(1 + d) + 0.5 * np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d)))
        v = (u - 1) ** 2 / 4
        w = u + v - 1
        q = np.linalg.qr(np.vstack([np.sqrt(w) * x, eye]))[0]
        last, x = x, (v / w) * x + (u - v / w) / np.sqrt(w) * q[:len(a)] @ q[len(a):].T
        low = min(1.0, low * (u + v * square) / (1 + w * square))
        if np.linalg.norm(x - last) < 1e-15 * len(a) and low > 0.5:
            break
    return (x + x.T) / 2


def _range(projector: np.ndarray, rank: int) -> np.ndarray:
    """An orthonormal basis of what a projector keeps."""
    basis = np.random.default_rng(rank).normal(size=(len(projector), rank))
    for _ in range(3):
        basis = np.linalg.qr(projector @ basis)[0]
    return basis


def _split(a: np.ndarray, noise: float) -> tuple[np.ndarray, np.ndarray] | None:
    """Bases of the invariant subspaces above and below a shift, or None if all eigenvalues are equal but for ``noise``."""
    size, mean = len(a), np.trace(a) / len(a)
    spread = np.linalg.norm(a - mean * np.eye(size)) / np.sqrt(size)
    if spread <= noise:
        return None
    # A shift on an eigenvalue gives no sign for it, so the best of several is taken.
    best = None
    for move in (0.0, 0.11, -0.13, 0.29, -0.31):
        sign = polar_factor(a - (mean + move * spread) * np.eye(size))
        above = (np.eye(size) + sign) / 2
        rank, fault = round(np.trace(above)), np.linalg.norm(above @ above - above)
        if 0 < rank < size and (best is None or fault < best[0]):
            best = fault, above, rank
            if fault < 1e-13 * size:
                break
    if best is None:
        return None
    _, above, rank = best
    return _range(above, rank), _range(np.eye(size) - above, size - rank)


def eigenpairs(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    values, vectors, left, noise = [], [], [(a, np.eye(len(a)))], 1e-15 * np.linalg.norm(a)
    while left and len(values) < count:
        part, basis = left.pop()
        pair = _split(part, noise) if len(part) > 1 else None
        if pair is None:
            values += np.diag(part).tolist()
            vectors += basis.T.tolist()
        else:
            left += [(side.T @ part @ side, basis @ side) for side in reversed(pair)]
    order = np.argsort(-np.array(values), kind="stable")[:count]
    columns = np.array(vectors).reshape(-1, len(a))[order]
    return np.array(values)[order], (columns / np.linalg.norm(columns, axis=1, keepdims=True)).T


def covariance(points: DataFrame, centre: np.ndarray, count: int, axes: np.ndarray | None = None) -> np.ndarray:
    """Covariance of the ``x`` of ``count`` points around ``centre``, divisor ``count``; of their values on ``axes`` if given.

    Every task adds up its own points, so a shuffle carries one small matrix per task, row by row.
    """
    shared = points.sparkSession.sparkContext.broadcast((centre, axes))

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        centre, axes = shared.value
        total = 0.0
        for batch in batches:
            if len(batch):
                y = np.stack(batch["x"].to_numpy()) - centre
                y = y if axes is None else y @ axes
                total = total + y.T @ y
        if np.ndim(total) and len(total):
            yield pd.DataFrame({"row": range(len(total)), "sums": list(total)})

    size = len(centre) if axes is None else axes.shape[1]
    rows = (points.select("x").mapInPandas(products, "row int, sums array<double>")
            .groupBy("row").agg(F.array(*(F.sum(F.col("sums")[k]) for k in range(size))).alias("sums")).collect())
    total = np.zeros((size, size))
    for row in rows:
        total[row["row"]] = row["sums"]
    return total / count


def grid_values(vector: Column) -> Column:
    """A vector on the grid, as long integers."""
    return F.transform(vector, lambda c: F.floor(F.greatest(F.lit(-LARGEST), F.least(F.lit(LARGEST), c.cast("double") * GRID)))
                       .cast("long") + SHIFT)


def whitened(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Every vector on the strongest components of all vectors, scaled to variance 1 and uncorrelated.

    Returns one row per vector and component: ``key, component, n, deviation, whitened,
    explained, identity_error``. Components are fitted on the distinct vectors of the grid, ``n``
    of them, so copies don't weigh more; ``deviation`` is the exact squared distance from
    their centre, times ``n`` squared (null beyond 64 bits). ``identity_error`` is measured:
    how far the whitened vectors' covariance is from the identity at most.

    Left out are vectors that are null or empty, or hold null or non-finite entries, and
    vectors of another length than most (of equally many, the longest). Repeated rows and null
    keys get rows of their own, other columns aren't read. Components without variance are left
    out, so equal vectors, or none, give no rows. A vector's length squared must fit one task.
    """
    usable = F.forall(F.col(vector), lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = stored(vectors.where(usable & (F.size(vector) > 0)).select(F.col(key).alias("key"), grid_values(F.col(vector)).alias("x")))
    lengths = rows.groupBy(F.size("x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    size = lengths["length"] if lengths else 1
    rows = rows.where(F.size("x") == size)
    points = stored(rows.select("x").distinct())
    count, *sums = points.agg(F.count("*"), *(F.coalesce(F.sum(F.col("x")[k]), F.lit(0)) for k in range(size))).first()
    sums, n = np.array(sums, dtype=np.int64), max(count, 1)
    spread = covariance(points, sums / n, n)
    values, axes = eigenpairs(spread, min(components, size))
    real = values > LEAST_SHARE * np.trace(spread)
    values, axes = values[real], axes[:, real] / np.sqrt(values[real])
    fault = np.abs(covariance(points, sums / n, n, axes) - np.eye(len(values))).max(initial=0.0)
    shared = vectors.sparkSession.sparkContext.broadcast((n, sums, axes))

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        n, sums, axes = shared.value
        for batch in batches:
            x = np.stack(batch.to_numpy()) if len(batch) else np.zeros((0, len(sums)), dtype=np.int64)
            exact, rough = ((n * x - sums) ** 2).sum(axis=1), ((n * x.astype(float) - sums) ** 2).sum(axis=1)
            yield pd.DataFrame({"deviation": pd.Series(exact, dtype="Int64").where(rough < MOST_DEVIATION),
                                "whitened": pd.Series(list((x - sums / n) @ axes), dtype=object)})

    shares = F.lit((values / (np.trace(spread) or 1.0)).tolist()).cast("array<double>")
    return (rows.select("key", project("x").alias("own")).select("key", "own.deviation", F.posexplode("own.whitened").alias("place", "whitened"))
            .select(F.col("key").alias(key), (F.col("place") + 1).alias("component"), F.lit(count).cast("long").alias("n"), "deviation",
                    "whitened", shares[F.col("place")].alias("explained"), F.lit(float(fault)).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings of a folder on their sixteen strongest components, whitened."""
    return whitened(read_table(spark, folder, "embeddings"))

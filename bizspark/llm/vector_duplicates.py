"""Near-duplicate embeddings by Euclidean p-stable hashing.

Unit vectors of a high cosine lie close together. A hash is a random projection, cut into
steps; close vectors mostly fall into the same step. Several of them name a bucket, and
several tables of buckets find nearly all close pairs. Within a bucket the exact cosine
decides, so no pair below the threshold is ever linked.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizspark.functions.joins import bounded_broadcast
from bizspark.llm.common import connected_components, saved, stored
from bizspark.sources.tables import read_table

LEAST_COSINE = 0.93
# Share of the pairs exactly at the threshold that the tables find; closer pairs are found more surely.
RECALL = 0.99
# Width of a step, and the unrelated vectors that a bucket may hold on average.
STEP = 1.5
STRANGERS = 512
# Larger buckets are compared in pieces of about this many vectors.
PIECE = 8192
# Rows of a piece compared at once.
STRIPE = 256


def same_step(cosine: float, step: float = STEP) -> float:
    """How likely one hash is equal for two unit vectors of this cosine."""
    ratio = step / math.sqrt(2 - 2 * cosine)
    return math.erf(ratio / math.sqrt(2)) - math.sqrt(2 / math.pi) / ratio * (1 - math.exp(-ratio * ratio / 2))


def table_sizes(vectors: int, least: float = LEAST_COSINE, recall: float = RECALL) -> tuple[int, int]:
    """Hashes per table, and tables, for a group of ``vectors``.

    More hashes keep buckets small as the group grows; more tables keep the recall.
    """
    hashes = max(1, math.ceil(math.log(max(vectors / STRANGERS, 1)) / -math.log(same_step(0.0))))
    return hashes, math.ceil(math.log(1 - recall) / math.log(1 - same_step(least) ** hashes))


def unit(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    x = np.stack(vectors.to_numpy()).astype(float)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def buckets(vector: Column, group: Column, hashes: int, tables: int, seed: int = 0) -> Column:
    """The bucket of a vector in each table, as one 64-bit number that depends on its group."""
    @F.pandas_udf("array<bigint>")
    def of(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for vectors, groups in batches:
            out = pd.Series([None] * len(vectors), dtype=object)
            for size, part in vectors.groupby(vectors.map(len)):
                rng = np.random.default_rng([seed, size])
                directions, shifts = rng.normal(size=(size, tables * hashes)), rng.uniform(0, STEP, tables * hashes)
                mixers = rng.integers(-2 ** 63, 2 ** 63, (tables, hashes), dtype=np.int64)
                steps = np.floor((unit(part) @ directions + shifts) / STEP).astype(np.int64)
                named = (steps.reshape(len(part), tables, hashes) * mixers).sum(axis=2)
                out[part.index] = list(named + groups[part.index].to_numpy()[:, None])
            yield out
    return of(vector, group)


def _links(least: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Compares the vectors of one bucket, or those of two of its pieces with each other.

    A pair counts only in the first table that has it in one bucket. Returns one row per linked
    vector: how many vectors it links with here, and one name for all that links connect here.
    """
    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        x, names, copies = unit(rows["vector"]), np.stack(rows["buckets"].to_numpy()), rows["copies"].to_numpy()
        table, piece = int(rows["table"].iloc[0]), rows["piece"].to_numpy()
        links, joined = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
        for start in range(0, len(rows), STRIPE):
            near = x[start:start + STRIPE] @ x.T >= least
            own = np.arange(start, start + len(near))
            near[np.arange(len(near)), own] = False
            if rows["left"].iloc[0] != rows["right"].iloc[0]:
                near &= piece[own, None] != piece
            for earlier in range(table if near.any() else 0):
                near &= names[own, earlier, None] != names[:, earlier]
            links[own] = (near * copies).sum(axis=1)
            for k in np.flatnonzero(near.any(axis=1)).tolist():
                met = np.append(joined[near[k]], joined[start + k])
                if met.min() < met.max():
                    joined[np.isin(joined, met)] = met.min()
        found, ids = links > 0, rows["id"].to_numpy()
        return pd.DataFrame({"id": ids[found], "links": links[found], "joined": ids[joined[found]]})

    return compare


def close_vectors(classes: DataFrame, hashes: int, tables: int, least: float) -> DataFrame:
    """``id, links, joined`` for the linked ones of distinct vectors, several rows each.

    ``classes`` has ``id, group, vector, copies``. A bucket of any size is spread: its vectors
    fall into pieces, and each pair of pieces is a task of its own.
    """
    named = stored(classes.withColumn("buckets", buckets(F.col("vector"), F.col("group"), hashes, tables)))
    placed = named.select("*", F.posexplode("buckets").alias("table", "bucket"))
    large = saved(placed.groupBy("table", "bucket").count().where(F.col("count") > PIECE))
    pieces = F.coalesce(F.ceil(F.col("count") / PIECE), F.lit(1))
    return (placed.join(bounded_broadcast(large), ["table", "bucket"], "left")
            .withColumn("piece", F.pmod(F.xxhash64("id"), pieces))
            .withColumn("other", F.explode(F.sequence(F.lit(0), pieces - 1)))
            .select("table", "bucket", F.least("piece", "other").alias("left"), F.greatest("piece", "other").alias("right"),
                    "piece", "id", "vector", "copies", "buckets")
            .groupBy("table", "bucket", "left", "right").applyInPandas(_links(least), "id long, links long, joined long"))


def near_duplicate_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", group: str = "label",
                           least: float = LEAST_COSINE, recall: float = RECALL) -> DataFrame:
    """Links between vectors of the same group whose cosine is at least ``least``.

    Returns one row per row of ``vectors``: ``key, n_links, component_id, kept``. ``n_links``
    counts the rows linked directly, exact copies included; ``component_id`` is the smallest
    key reachable by links, the row's own included, and ``kept`` marks the row with that key.
    Of all pairs right at the threshold, ``recall`` is found on average, and more of closer ones.

    Null, empty and zero vectors, those with null or non-finite entries, and those without a
    group link with nothing; nor do vectors of different lengths. Repeated keys keep a row each;
    a null key gets the smallest key of its component, or null where none has one. Other columns aren't
    read; no vectors give no rows. Exact copies are compared once, however many there are.
    """
    sound = F.col("group").isNotNull() & F.exists("vector", lambda c: c != 0) & F.forall(
        "vector", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    # Two 64-bit hashes stand for a group and vector wherever the vector itself isn't needed.
    content = [F.xxhash64("group", "vector").alias("a"), F.xxhash64(F.lit(1), "vector", "group").alias("b")]
    rows = vectors.select(F.col(key).alias("key"), F.col(group).alias("group"), F.col(vector).alias("vector"))
    classes = stored(rows.where(sound).groupBy("group", "vector").agg(F.min("key").alias("first"), F.count("*").alias("copies"))
                     .select(F.monotonically_increasing_id().alias("id"), F.xxhash64("group", F.size("vector")).alias("group"),
                             "vector", "first", "copies", *content))
    largest = classes.groupBy("group").count().agg(F.max("count")).first()[0] or 0
    found = saved(close_vectors(classes.select("id", "group", "vector", "copies"), *table_sizes(largest, least, recall), least))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    members = saved(connected_components(found.select("id", "joined")).withColumnRenamed("vertex", "id")
                    .join(classes.select("id", "first"), "id"))
    least_keys = saved(members.groupBy("component").agg(F.min("first").alias("component_id")))
    judged = saved(
        classes.select("id", "a", "b", "first", "copies").join(links, "id", "left")
        .join(members.join(least_keys, "component").select("id", "component_id", F.lit(True).alias("linked")), "id", "left")
        .select("a", "b", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("first")).alias("component_id"),
                F.lit(True).alias("sound")))
    component = F.when(F.col("sound"), F.col("component_id")).otherwise(F.col("key"))
    return (rows.select("key", F.when(sound, content[0]).alias("a"), F.when(sound, content[1]).alias("b"))
            .join(judged, ["a", "b"], "left")
            .select(F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    F.col("key").eqNullSafe(component).alias("kept")))


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links of all embeddings of a folder."""
    return near_duplicate_vectors(read_table(spark, folder, "embeddings"))

"""Mixing sources to target weights by pivotal dependent rounding.

Every document of a source should be taken the same fractional number of times. Whole
copies are certain; for the fraction, two documents at a time exchange words at random
until one of them is settled at all or nothing and the other carries on. An exchange
keeps both the expectation of each document and the words of the pair, so a source ends
within one document of its target. Buckets of bounded size are settled in parallel, each
leaves one open document, and those meet again in the next level of a reduction tree.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizspark.functions.joins import bounded_broadcast
from bizspark.llm.common import NOT_SPACE, numbered, saved
from bizspark.sources.tables import read_table

BUCKET_ROWS = 4096


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``sources`` (``source, source_size, rows``) with ``rank`` and ``target``, the words to take from each.

    Sources in code point order, null last, get ``weights`` in turn. ``share`` times all words are
    dealt out by weight. A source gives at most ``most`` times its own words; what it can't give
    goes to the others by weight. Only sums reach the driver, so there may be any number of sources.
    """
    if share > most:
        raise ValueError("the sources can't give that many words")
    spark, schema = sources.sparkSession, "source string, source_size long, rows long, rank long"
    ordered = sources.select("source", "source_size", "rows").orderBy(F.col("source").asc_nulls_last())
    ranked = saved(spark.createDataFrame(ordered.rdd.zipWithIndex().map(lambda r: (*r[0], r[1])), schema).withColumn(
        "weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), F.col("rank") % len(weights))))
    limit, full, rate, stopped = most * F.col("source_size"), F.lit(False), 0.0, -1
    while True:
        words, given, left, count = ranked.agg(
            F.sum("source_size"), F.sum(F.when(full, limit).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight"))),
            F.count_if(full)).first()
        if count == stopped or not left:
            return ranked.withColumn("target", F.when(full, limit).otherwise(F.col("weight") * rate)).drop("weight")
        stopped, rate = count, (share * words - given) / left
        full = F.col("weight") * rate > limit


def settle(sizes: np.ndarray, parts: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, int]:
    """Rounds ``parts`` (0 to 1) to 0 or 1 for all documents but one, whose place is returned.

    The sum of ``sizes * parts`` and the expectation of every part stay as they are.
    """
    size, part = sizes.astype(float).tolist(), parts.astype(float).tolist()
    draws, held = rng.random(len(size)).tolist(), 0
    for k in range(1, len(size)):
        s, t, p, q = size[held], size[k], part[held], part[k]
        gain, loss = min(s * (1 - p), t * q), min(s * p, t * (1 - q))
        if draws[k] * (gain + loss) < loss:
            if s * (1 - p) <= t * q:
                part[held], part[k], held = 1.0, q - gain / t, k
            else:
                part[held], part[k] = p + gain / s, 0.0
        elif s * p <= t * (1 - q):
            part[held], part[k], held = 0.0, q + loss / t, k
        else:
            part[held], part[k] = p - loss / s, 1.0
    return np.clip(part, 0, 1), held


def _bucket(seed: int, level: int, last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Settles one bucket; on the last level its open document as well, by a draw."""
    def settled(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["place", "size"], kind="stable", ignore_index=True)
        rng = np.random.default_rng([seed, level, int(group["rank"][0]), int(group["bucket"][0])])
        part, held = settle(group["size"].to_numpy(), group["part"].to_numpy(), rng)
        if last:
            part[held] = float(rng.random() < part[held])
        group["part"] = part
        group["open"] = (np.arange(len(group)) == held) & (not last)
        return group
    return settled


def _placed(rows: DataFrame) -> DataFrame:
    """``rows`` with ``place``, a hash that differs between rows even where ``same`` doesn't.

    Rows of one ``same`` are numbered within each partition, after those of the partitions
    before it. So no task gets them all, and the hashes don't depend on the partitions.
    """
    before = Window.partitionBy("same").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    earlier = rows.groupBy("same", "split").agg(F.count("*").alias("n")).select(
        "same", "split", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    own = F.row_number().over(Window.partitionBy("same", "split").orderBy("id"))
    return rows.withColumn("own", own).join(earlier, ["same", "split"]).select(
        "id", "source", "size", F.xxhash64("same", F.col("own") + F.col("earlier")).alias("place"))


def mix(docs: DataFrame, sizes: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` with ``copies``, the number of times to take each row.

    ``docs`` has ``id``, ``source``, ``size`` and ``place``, a hash of its own; ``sizes`` has one row per source with
    ``source``, ``rank`` (a number of its own), ``rows``, ``source_size`` and ``target``.
    """
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rows = (docs.join(bounded_broadcast(sizes), docs.source.eqNullSafe(sizes.source)).drop(sizes.source)
            .withColumn("whole", F.floor(rate).cast("int")).withColumn("part", rate - F.floor(rate)))
    keep = ["id", "source", "size", "source_size", "target"]
    certain = (F.col("part") == 0) | (F.col("size") == 0)
    done = [rows.where(certain).select(*keep, F.col("whole").alias("copies"))]
    buckets = F.ceil(F.col("rows") / BUCKET_ROWS)
    left = rows.where(~certain).select(
        *keep, "rank", "whole", "part", "place",
        F.pmod(F.xxhash64("place", F.lit(seed)), buckets).cast("long").alias("bucket"))
    count = max(1, -(-(sizes.agg(F.max("rows")).first()[0] or 0) // BUCKET_ROWS))
    level = 0
    while True:
        last = count == 1
        schema = left.select("*", F.lit(True).alias("open")).schema
        out = left.groupBy("rank", "bucket").applyInPandas(_bucket(seed, level, last), schema)
        out = out if last else saved(out)
        done.append(out.where("not open").select(*keep, (F.col("whole") + F.round("part").cast("int")).alias("copies")))
        if last:
            break
        left = out.where("open").withColumn("bucket", F.floor(F.col("bucket") / BUCKET_ROWS)).drop("open")
        count, level = -(-count // BUCKET_ROWS), level + 1
    mixed = done[0]
    for more in done[1:]:
        mixed = mixed.union(more)
    return mixed


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                key: str = "doc_id", source: str = "source", text: str = "text", seed: int = 0,
                row: str | None = None) -> DataFrame:
    """How often to take each document so that sources reach their shares of the mix.

    Sources in code point order, null last, get ``weights`` in turn. The mix has ``share``
    times the words of all documents, and no document is taken more than ``most`` times,
    rounded up. Returns ``key, size, source_size, target, copies, taken`` with one row per
    row of ``docs``; sizes and ``taken`` are in words. Null and empty texts have size 0 and
    take nothing; repeated rows count each; other columns aren't read; no documents give no
    rows. The same documents give the same mix, however they are partitioned. With ``row``, that column is returned in
    place of ``key``.
    """
    sized = saved(docs.select(
        F.col(row or key).alias("id"), F.col(source).cast("string").alias("source"),
        F.xxhash64(key, F.xxhash64(source), text).alias("same"), F.spark_partition_id().alias("split"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(f"{NOT_SPACE}++")), F.lit(0)).cast("long").alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    table = saved(source_targets(sources, weights, share, most))
    return mix(_placed(sized), table, seed).select(
        F.col("id").alias(row or key), "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"))


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The mix itself: each taken document as many times as it is taken, numbered by ``copy_number``.

    Each row is taken as often as the mix asks for, also where keys repeat or are missing. A column of ``docs`` named ``copy_number`` is replaced.
    """
    rows, doc = numbered(docs), F.col("doc")
    taken = mix_sources(rows.select("row", doc[key].alias("key"), doc["source"].alias("source"), doc[text].alias("text")),
                        key="key", row="row").where("size > 0 AND copies > 0").select("row", "copies")
    return rows.join(taken, "row").select(
        *(doc[c].alias(c) for c in docs.columns if c.lower() != "copy_number"),
        F.explode(F.sequence(F.lit(1), "copies")).alias("copy_number"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words the training mix takes from every document of a folder."""
    return mix_sources(read_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")

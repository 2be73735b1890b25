"""Helpers shared by the training-data operators."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bizspark.session import output_root

# The white space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    Later steps read the stored rows, so losing an executor costs a reread and
    never the work before it. Spark removes the files when ``df`` is no longer used.
    """
    output_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet in a new folder under ``spark.checkpoint.dir``, and read from there.

    Unlike ``saved``, later steps read only the columns they need, and the rows are compressed.
    """
    spark = df.sparkSession
    path = os.path.join(output_root(spark), "stored", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.parquet(path)


def numbered(docs: DataFrame) -> DataFrame:
    """``row, doc``: every row of ``docs`` as a struct, with a number of its own.

    The rows are stored, so their numbers stay the same however often they are read.
    """
    return stored(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))


def connected_components(edges: DataFrame) -> DataFrame:
    """The connected component of every vertex of an undirected graph.

    ``edges`` has two columns of vertices (64-bit integers); rows with a null end are
    ignored and a self-loop adds its vertex. Returns ``vertex, component``, where the
    component is named by its smallest vertex. An empty graph gives no rows.

    Each round every vertex moves to the neighbour (or itself) with the smallest random
    priority, edges are rewritten to the new ends and repeated ones dropped. That removes
    a constant share of the vertices, whatever the shape of the graph, so long chains
    need logarithmically many rounds. A vertex with very many edges is reduced by partial
    aggregation before the shuffle, and nothing but a row count reaches the driver.
    """
    a, b = edges.columns
    ends = edges.select(F.col(a).cast("long").alias("a"), F.col(b).cast("long").alias("b")).dropna()
    every = ends.select(F.col("a").alias("vertex")).union(ends.select("b")).distinct()
    left = saved(_ordered(ends))
    moves: list[DataFrame] = []
    while left.take(1):
        salt = F.lit(len(moves))
        both = left.union(left.select("b", "a"))
        order = F.xxhash64("b", salt)
        move = saved(
            both.groupBy("a").agg(F.min(order).alias("h"), F.min_by("b", order).alias("b"))
            .select("a", F.when(F.xxhash64("a", salt) <= F.col("h"), F.col("a")).otherwise(F.col("b")).alias("to")))
        moves.append(move)
        left = saved(_ordered(
            left.join(move.select("a", F.col("to").alias("x")), "a")
            .join(move.select(F.col("a").alias("b"), F.col("to").alias("y")), "b")
            .select(F.col("x").alias("a"), F.col("y").alias("b"))))
    if not moves:
        return every.select("vertex", F.col("vertex").alias("component"))
    root = moves[-1]
    for move in reversed(moves[:-1]):
        root = move.join(root.select(F.col("a").alias("to"), F.col("to").alias("end")), "to", "left").select(
            "a", F.coalesce("end", "to").alias("to"))
    root = saved(root)
    # Stored before the join, so that Spark can split a component that holds very many vertices.
    least = saved(root.groupBy("to").agg(F.min("a").alias("component")))
    named = root.join(least, "to").select(F.col("a").alias("vertex"), "component")
    return every.join(named, "vertex", "left").select("vertex", F.coalesce("component", "vertex").alias("component"))


def _ordered(edges: DataFrame) -> DataFrame:
    """Each undirected edge once, smaller end first, without self-loops."""
    return edges.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def span_list(spans: Column) -> Column:
    """An array of (kind, start, end) as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

"""Ranked lexical search of documents by range maxima over posting lists.

Each task holds a block of documents as posting lists of impacts, with a sparse table of range
maxima over each list. The best score in any interval of documents is at most the sum of its
terms' maxima. So the most promising intervals are opened first: the document with the largest
impact in one is scored and splits it in two. An interval whose bound can't reach the best
documents found so far is never looked into.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bizspark.llm.common import stored
from bizspark.sources.tables import read_table

RESULTS = 20
# Query text answered in one pass over the postings; more queries take further passes.
PASS_BYTES = 16 << 20
# Postings of the blocks that a task searches one after another.
BLOCK_POSTINGS = 1 << 19
# Intervals opened together: enough to fill numpy's loops, too few to open many in vain.
OPENED = 32
# Documents without a key are ranked behind all others of their score.
NO_KEY = 2 ** 63 - 1

_PLACE_BITS = 20
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are lower-cased."""
    return (text or "").encode("utf-8", "replace").translate(_TERM_BYTES).split()


def term_weight(documents: int, holding: int) -> int:
    """How much a term says, by the number of documents that hold it."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(weights: np.ndarray, counts: np.ndarray, lengths: np.ndarray, documents: int, words: int) -> np.ndarray:
    """What one query term adds to a document's score, in integers."""
    norm = 75 + (25 * lengths * documents) // max(words, 1)
    return weights * ((1_000_000_000 * counts) // (1000 * counts + 12 * norm))


class Block:
    """Posting lists of some documents, with the maximum of every range of each list.

    ``docs`` are ascending document ids. ``places`` (into ``docs``), ``terms`` and ``impacts``
    describe the postings.
    """

    def __init__(self, docs: np.ndarray, places: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        where = (terms.astype(np.int64) << _PLACE_BITS) | places
        order = np.argsort(where, kind="stable")
        self.docs, self.where = docs, where[order]
        # The place lies in the low bits, so a maximum also tells which document has it.
        level = (impacts[order] << _PLACE_BITS) | places[order]
        longest = int(np.unique(terms, return_counts=True)[1].max(initial=1))
        self.maxima = np.zeros((longest.bit_length(), len(level)), dtype=np.int64)
        self.maxima[0] = level
        for k in range(1, len(self.maxima)):
            half = 1 << (k - 1)
            self.maxima[k, :-half] = np.maximum(self.maxima[k - 1, :-half], self.maxima[k - 1, half:])

    def bounds(self, terms: np.ndarray, repeats: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per interval of places: the sum of the terms' maxima, and the place of the largest.

        For a single document the sum is its score.
        """
        lists = terms[:, None] << _PLACE_BITS
        low, high = np.searchsorted(self.where, lists | starts), np.searchsorted(self.where, lists + ends)
        level = np.frexp(np.maximum(high - low, 1))[1] - 1
        most = np.maximum(self.maxima[level, np.minimum(low, len(self.where) - 1)], self.maxima[level, high - (1 << level)])
        most = np.where(high > low, most, 0)
        added = (most >> _PLACE_BITS) * repeats[:, None]
        largest = added.argmax(axis=0)
        return added.sum(axis=0), most[largest, np.arange(len(starts))] & ((1 << _PLACE_BITS) - 1)

    def search(self, terms: np.ndarray, repeats: np.ndarray, best: list[tuple[int, int]], count: int) -> list[tuple[int, int]]:
        """``best``, up to ``count`` pairs of (-score, document), with this block's documents merged in."""
        starts, ends = np.zeros(1, dtype=np.int64), np.full(1, len(self.docs))
        bound, split = self.bounds(terms, repeats, starts, ends)
        while True:
            # Of an interval that can only equal the last result, its first document must come before that one.
            score, doc = best[-1] if len(best) == count else (0, -1)
            hopeful = (bound > -score) | ((bound == -score) & (self.docs[starts] < doc) & (bound > 0))
            starts, ends, bound, split = starts[hopeful], ends[hopeful], bound[hopeful], split[hopeful]
            if not len(bound):
                return best
            first = np.argpartition(-bound, OPENED)[:OPENED] if len(bound) > OPENED else np.arange(len(bound))
            rest = np.ones(len(bound), dtype=bool)
            rest[first] = False
            at = split[first]
            a, b = np.concatenate((at, starts[first], at + 1)), np.concatenate((at + 1, at, ends[first]))
            sums, places = self.bounds(terms, repeats, a, b)
            found = zip((-sums[:len(at)]).tolist(), self.docs[at].tolist())
            best = sorted([*best, *(x for x in found if x[0])])[:count]
            full = np.flatnonzero(b[len(at):] > a[len(at):]) + len(at)
            starts, ends = np.concatenate((starts[rest], a[full])), np.concatenate((ends[rest], b[full]))
            bound, split = np.concatenate((bound[rest], sums[full])), np.concatenate((split[rest], places[full]))


def postings(docs: DataFrame, key: str, text: str, numbers: Broadcast) -> DataFrame:
    """``doc, length, terms, counts``: the numbered terms of every document and all its terms' number."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, body in zip(batch["doc"], batch["text"]):
                words = terms_of(body)
                known = Counter(map(numbers.value.get, words))
                known.pop(None, None)
                rows.append((doc, len(words), list(known), list(known.values())))
            yield pd.DataFrame(rows, columns=["doc", "length", "terms", "counts"])

    return docs.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("doc"), F.col(text).alias("text")).mapInPandas(
        count, "doc long, length long, terms array<int>, counts array<long>")


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of all batches in frames of at least ``BLOCK_POSTINGS`` postings, but for the last."""
    held, size = [], 0
    for batch in batches:
        ends = batch["terms"].map(len).cumsum().to_numpy()
        start = 0
        while start < len(batch):
            done = ends[start - 1] if start else 0
            stop = min(len(batch), 1 + int(np.searchsorted(ends, done + BLOCK_POSTINGS - size)))
            held.append(batch.iloc[start:stop])
            size += int(ends[stop - 1] - done)
            if size >= BLOCK_POSTINGS:
                yield pd.concat(held)
                held, size = [], 0
            start = stop
    if held:
        yield pd.concat(held)


def _answers(queries: list[Counter], numbers: dict[bytes, int], found: DataFrame, count: int) -> DataFrame:
    """``query, doc, score``: each task's best documents for every query."""
    spark = found.sparkSession
    documents, words = found.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    weights = np.zeros(len(numbers), dtype=np.int64)
    for term, holding in found.select(F.explode("terms")).groupBy("col").count().toLocalIterator():
        weights[term] = term_weight(documents, holding)
    asked = []
    for k, query in enumerate(queries):
        terms = np.array(sorted(t for t in map(numbers.get, query) if weights[t]), dtype=np.int64)
        names = {numbers[w]: n for w, n in query.items()}
        asked.append((k, terms, np.array([names[t] for t in terms.tolist()], dtype=np.int64)))
    shared = spark.sparkContext.broadcast((weights, [x for x in asked if len(x[1])]))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, asked = shared.value
        best = {k: [] for k, _, _ in asked}
        for rows in _blocks(batches):
            rows = rows.sort_values("doc", ignore_index=True)
            sizes = rows["terms"].map(len).to_numpy()
            terms, counts = np.concatenate(rows["terms"].to_numpy()), np.concatenate(rows["counts"].to_numpy())
            block = Block(rows["doc"].to_numpy(), np.repeat(np.arange(len(rows)), sizes), terms,
                          impacts(weights[terms], counts, np.repeat(rows["length"].to_numpy(), sizes), documents, words))
            for k, own, repeats in asked:
                best[k] = block.search(own, repeats, best[k], count)
        yield pd.DataFrame([(k, doc, -score) for k, found in best.items() for score, doc in found],
                           columns=["query", "doc", "score"]).astype("int64")

    return found.where(F.size("terms") > 0).mapInPandas(search, "query long, doc long, score long")


def ranked_search(docs: DataFrame, queries: DataFrame, key: str = "doc_id", text: str = "text",
                  count: int = RESULTS) -> DataFrame:
    """The ``count`` documents that match each query best.

    ``queries`` has ``item_id, text``. Returns ``item_id, rank, key, score``: scores are
    integers above 0, so a result never depends on the order of a sum; equal ones rank by
    ascending key, null keys last. Term statistics cover all documents; only terms of the
    queries are kept as postings. A null or empty text or query matches nothing, repeated
    documents are results each, equal rows of ``queries`` are answered once, and other columns
    aren't read. Without documents or queries there are no rows.

    Keys are 64-bit integers. A query set of any size is answered in passes of bounded size.
    """
    spark = docs.sparkSession
    queries = queries.select("item_id", "text").distinct()
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes, results = 1 + size // PASS_BYTES, None
    for part in range(passes):
        rows = queries.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).collect()
        asked = [Counter(terms_of(r["text"])) for r in rows]
        numbers = {w: k for k, w in enumerate(sorted(set().union(*asked)))}
        found = stored(postings(docs, key, text, spark.sparkContext.broadcast(numbers)))
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
        names = spark.createDataFrame([(k, r["item_id"]) for k, r in enumerate(rows)],
                                      f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}")
        best = (_answers(asked, numbers, found, count).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
                .join(F.broadcast(names), "query")
                .select("item_id", "rank", F.nullif("doc", F.lit(NO_KEY)).alias(key), "score"))
        results = best if results is None else results.union(best)
    return results


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder that match each benchmark item best."""
    return ranked_search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

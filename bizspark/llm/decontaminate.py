"""Benchmark items that occur in training documents.

The items, not the documents, are indexed: a BM25 inverted index whose posting lists are
cut into blocks that know their largest score. Every passage of every document is a query
against it. Block-max WAND skips items that can't reach the threshold, and what it
retrieves must share its question's word shingles and its answer's words.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizspark.sources.tables import read_table

SHINGLE_WORDS = 5
# What a passage must share with an item: of its BM25 score, its question's shingles, its answer's words.
LEAST, OVERLAP, ANSWER_OVERLAP = 0.7, 0.8, 0.5
# Items in a block, and the most blocks of an index; beyond that, blocks grow.
BLOCK_ITEMS = 8
MOST_BLOCKS = 256
# Largest scores that an index keeps, one per word and block; with more words, blocks grow.
MOST_TOPS = 32 << 20
# Item text indexed at a time; more items take further passes over the documents.
PASS_BYTES = 32 << 20

_PLAIN = bytes(32 if c < 128 and not chr(c).isalnum() else c for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words, with ASCII punctuation as white space."""
    return (text or "").lower().encode("utf-8", "replace").translate(_PLAIN).split()


def shingles(words: list[bytes], size: int = SHINGLE_WORDS) -> set[bytes]:
    return {b" ".join(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()


class ItemIndex:
    """BM25 index of ``(id, question, answer)`` items, in blocks of similar length.

    Scores are shares: an item that lies wholly in a passage scores 1, so one threshold
    serves items of any length and rarity. Items of fewer words than a shingle are left out.
    """

    def __init__(self, items: list[tuple], k1: float = 1.2, b: float = 0.75):
        texts = [words_of(question) + words_of(answer) for _, question, answer in items]
        order = sorted((k for k, words in enumerate(texts) if len(words) >= SHINGLE_WORDS), key=lambda k: len(texts[k]))
        self.items, texts = [items[k] for k in order], [texts[k] for k in order]
        mean = sum(map(len, texts)) / max(1, len(texts))
        seen = Counter(w for words in texts for w in set(words))
        self.size = max(BLOCK_ITEMS, -(-len(texts) // max(1, min(MOST_BLOCKS, MOST_TOPS // (len(seen) + 1)))))
        idf = {w: math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) for w, n in seen.items()}
        self.terms = {w: t for t, w in enumerate(seen, 1)}
        self.places: list[list[int]] = [[] for _ in range(len(seen) + 1)]
        self.scores: list[list[float]] = [[] for _ in range(len(seen) + 1)]
        self.tops = np.zeros((len(seen) + 1, -(-len(texts) // self.size)), dtype=np.float32)
        for k, words in enumerate(texts):
            scores = {w: idf[w] * n * (k1 + 1) / (n + k1 * (1 - b + b * len(words) / mean)) for w, n in Counter(words).items()}
            whole = sum(scores.values())
            for w, score in scores.items():
                t = self.terms[w]
                self.places[t].append(k)
                self.scores[t].append(score / whole)
                self.tops[t, k // self.size] = max(self.tops[t, k // self.size], score / whole)
        self.bounds = self.tops.max(axis=1, initial=0.0).tolist()
        longest = [len(texts[min(len(texts), k + self.size) - 1]) for k in range(0, len(texts), self.size)]
        self.spans: list[tuple[int, int, int]] = []  # (first block, end, words of the longest item)
        for k, n in enumerate(longest):
            if self.spans and n <= 1.5 * longest[self.spans[-1][0]]:
                self.spans[-1] = (self.spans[-1][0], k + 1, n)
            else:
                self.spans.append((k, k + 1, n))

    def search(self, terms: list[int], least: float) -> list[tuple[int, float]]:
        """All items scoring ``least`` or more for the distinct ``terms``, by block-max WAND."""
        found, end = [], len(self.items)
        at = [[self.places[t][0], t, 0] for t in terms]

        def skip(cursors: list[list[int]], to: int) -> None:
            for c in cursors:
                places = self.places[c[1]]
                c[2] = bisect_left(places, to, c[2])
                c[0] = places[c[2]] if c[2] < len(places) else end

        while True:
            at = sorted(c for c in at if c[0] < end)
            total, pivot = 0.0, -1
            for k, c in enumerate(at):
                total += self.bounds[c[1]]
                if total >= least:
                    pivot = k
                    break
            if pivot < 0:
                return found
            item = at[pivot][0]
            while pivot + 1 < len(at) and at[pivot + 1][0] == item:
                pivot += 1
            near, block = at[:pivot + 1], item // self.size
            if self.tops[[c[1] for c in near], block].sum() < least:
                later = at[pivot + 1][0] if pivot + 1 < len(at) else end
                skip(near, min(later, (block + 1) * self.size))
            elif near[0][0] < item:
                skip(near, item)
            else:
                score = sum(self.scores[t][p] for _, t, p in near)
                if score >= least:
                    found.append((item, score))
                skip(near, item + 1)

    def passages(self, ids: np.ndarray, least: float) -> Iterator[tuple[int, int]]:
        """(start, end) of the passages in which some block of items can reach ``least``.

        A passage is two neighbouring stretches, each as long as the longest item of a span of
        blocks, so every occurrence of an item lies wholly in one.
        """
        for first, end, length in self.spans:
            tops, step = self.tops[:, first:end], length * (1 + 4096 // length)
            sums = np.concatenate([
                np.add.reduceat(tops[ids[k:k + step]], np.arange(0, min(step, len(ids) - k), length))
                for k in range(0, len(ids), step)])
            both = sums[:-1] + sums[1:] if len(sums) > 1 else sums
            for k in np.flatnonzero((both >= least).any(axis=1)).tolist():
                yield k * length, (k + 2) * length

    def matches(self, text: str | None, least: float, overlap: float, answer_overlap: float) -> dict:
        """``{item id: (score, question overlap, answer overlap)}`` over all passages of a text."""
        words, best = words_of(text), {}
        ids = np.fromiter(map(self.terms.get, words, repeat(0)), dtype=np.int64, count=len(words))
        for start, end in self.passages(ids, least - 1e-3) if words and self.items else ():
            terms = np.unique(ids[start:end])
            terms = terms[terms > 0]
            if self.tops[terms].sum(axis=0).max() < least - 1e-3:
                continue
            for item, score in self.search(terms.tolist(), least - 1e-6):
                key, question, answer = self.items[item]
                asked, said = words_of(question), set(words_of(answer))
                size = min(SHINGLE_WORDS, len(asked))
                asked = shingles(asked, size)
                q = len(asked & shingles(words[start:end], size)) / len(asked) if asked else 1.0
                a = len(said.intersection(words[start:end])) / len(said) if said else 1.0
                if q >= overlap and a >= answer_overlap:
                    best[key] = max(best.get(key, (0.0,)), (score, q, a))
        return best


def _shared_indexes(items: DataFrame) -> Iterator[Broadcast]:
    """Indexes that together hold all items, each of bounded size and sent to the executors."""
    items = items.select(F.col("item_id").cast("long"), "question", "answer")
    size = items.agg(F.sum(F.coalesce(F.octet_length("question"), F.lit(0))
                           + F.coalesce(F.octet_length("answer"), F.lit(0)))).first()[0] or 0
    passes = 1 + size // PASS_BYTES
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == k).collect()
        yield items.sparkSession.sparkContext.broadcast(ItemIndex([tuple(r) for r in part]))


def contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", least: float = LEAST,
                 overlap: float = OVERLAP, answer_overlap: float = ANSWER_OVERLAP) -> DataFrame:
    """Documents that contain benchmark items.

    ``items`` has ``item_id, question, answer``. Returns ``key, item_id, score,
    question_overlap, answer_overlap`` for each document and item where some passage reaches
    the BM25 share ``least``, holds ``overlap`` of the question's five-word shingles and
    ``answer_overlap`` of the answer's words. A question of fewer than five words is one shingle.
    A null or empty question or answer has nothing to share and passes its check. An item of fewer than five words is too common to prove a leak
    and matches nothing. Null and empty texts match nothing; equal item ids count as one;
    repeated documents get a row each; without items or documents there are no rows.
    """
    schema = f"{key} {docs.schema[key].dataType.simpleString()}, item_id long, score double, " \
             "question_overlap double, answer_overlap double"
    found = None
    for shared in _shared_indexes(items):
        def scan(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            for batch in batches:
                rows = []
                for doc, body in zip(batch.iloc[:, 0], batch.iloc[:, 1]):
                    rows += [(doc, item, *m) for item, m in shared.value.matches(body, least, overlap, answer_overlap).items()]
                yield pd.DataFrame(rows, columns=[key, "item_id", "score", "question_overlap", "answer_overlap"])

        hits = docs.select(key, text).mapInPandas(scan, schema)
        found = hits if found is None else found.union(hits)
    return found


def question_and_answer(benchmark: DataFrame) -> DataFrame:
    """Items of one ``text`` as a question and, after its last sentence end, an answer."""
    cut = r"(?s)^(.*[.?!])\s+(\S.*)$"
    whole = ~F.coalesce(F.col("text").rlike(cut), F.lit(False))
    return benchmark.select(
        "item_id", F.when(whole, F.col("text")).otherwise(F.regexp_extract("text", cut, 1)).alias("question"),
        F.when(~whole, F.regexp_extract("text", cut, 2)).alias("answer"))


def _is_free(text: Column, shared: Broadcast, least: float, overlap: float, answer_overlap: float) -> Column:
    @F.pandas_udf("boolean")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([not shared.value.matches(t, least, overlap, answer_overlap) for t in texts], dtype=bool)
    return of(text)


def without_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", least: float = LEAST,
                         overlap: float = OVERLAP, answer_overlap: float = ANSWER_OVERLAP) -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark item, as ``contaminated`` finds them.

    Each row is judged by its own text, so documents need no key and aren't shuffled.
    """
    for shared in _shared_indexes(items):
        docs = docs.where(_is_free(F.col(text), shared, least, overlap, answer_overlap))
    return docs


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents of a folder, one row per document and item."""
    return contaminated(read_table(spark, folder, "documents"), question_and_answer(read_table(spark, folder, "benchmark")))

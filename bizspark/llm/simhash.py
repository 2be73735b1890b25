"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint is 64 bits: each bit is the majority of that bit over the hashes of the
document's word shingles. Two documents are linked when their fingerprints differ in at
most a few bits. Instead of comparing all pairs, the fingerprint is cut into segments;
if two fingerprints are close, at least one segment is closer still, so it is enough to
enumerate a small Hamming ball within each segment, look its values up among the stored
segments, and verify the distance of the whole fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizspark.llm.common import connected_components, numbered, saved
from bizspark.sources.tables import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def text_fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit integer.

    A-Z are lower-cased and words split at ASCII white space. Repeated shingles count each
    time; a text of fewer words than a shingle is one shingle; no words give zero.
    """
    parts = (text or b"").translate(_LOWER).split()
    if not parts:
        return 0
    joined = memoryview(b" ".join(parts))
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    last = ends[words - 1:] if len(parts) >= words else ends[-1:]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[s:e], HASH_SEED) for s, e in zip(starts.tolist(), last.tolist())], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for k in range(0, len(hashes), 1 << 16):
        block = hashes[k:k + (1 << 16)]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Column of ``text_fingerprint``, computed on Arrow batches."""
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([text_fingerprint(t, words) for t in texts], dtype="int64")
    return of(text.cast("binary"))


def _segments(count: int, max_bits: int) -> list[tuple[int, int, int]]:
    """(shift, width, radius) per segment.

    The radii plus one add up to more than ``max_bits``, so fingerprints that differ by
    no more than that are within the radius in at least one segment.
    """
    radius, more = divmod(max_bits + 1 - count, count) if max_bits >= count else (-1, max_bits + 1)
    out, shift = [], 0
    for k in range(count):
        width = 64 // count + (k >= count - 64 % count)
        out.append((shift, width, radius + (k < more)))
        shift += width
    return [x for x in out if x[2] >= 0]


def _near_values(segment: int, value: Column, flips: list[int]) -> Column:
    """The values of a segment's Hamming ball, as an array of (k, v)."""
    return F.transform(F.lit(flips).cast("array<bigint>"),
                       lambda flip: F.struct(F.lit(segment).alias("k"), value.bitwiseXOR(flip).alias("v")))


def fewest_rows(fingerprints: int, max_bits: int = MAX_BITS) -> int:
    """The number of segments, three or two, that costs fewer lookups and chance matches.

    Three short segments need few lookups each, but a lookup meets more strangers the more
    fingerprints are stored. From some tens of millions on, two long ones are cheaper.
    """
    def rows(count: int) -> float:
        return sum(comb(width, r) * (1 + fingerprints / 2 ** width)
                   for _, width, radius in _segments(count, max_bits) for r in range(radius + 1))
    return min((3, 2), key=rows)


def close_pairs(prints: DataFrame, max_bits: int = MAX_BITS, segments: int | None = None) -> DataFrame:
    """All pairs ``a < b`` of distinct fingerprints that differ in 1 to ``max_bits`` bits.

    ``prints`` has one column of distinct 64-bit fingerprints. Any number of segments finds
    every pair; unless given, the number with the least work is taken.
    """
    name = prints.columns[0]
    segments = segments or fewest_rows(prints.count(), max_bits)
    stored, asked = [], []
    for k, (shift, width, radius) in enumerate(_segments(segments, max_bits)):
        value = F.shiftrightunsigned(F.col(name), shift).bitwiseAND(F.lit((1 << width) - 1))
        balls = [sum(1 << i for i in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
        stored.append(F.struct(F.lit(k).alias("k"), value.alias("v")))
        asked.append(_near_values(k, value, balls))
    table = prints.select(F.col(name).alias("b"), F.inline(F.array(*stored)))
    lookups = prints.select(F.col(name).alias("a"), F.inline(F.concat(*asked)))
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return lookups.join(table, ["k", "v"]).where((F.col("a") < F.col("b")) & (differing <= max_bits)).select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS, segments: int | None = None) -> DataFrame:
    """One row per document: ``key, fingerprint, component_id``.

    ``component_id`` is the smallest key reachable over links of at most ``max_bits``
    differing bits, the document itself included. Null and empty texts have fingerprint
    zero and link like any other. Documents with equal fingerprints are one vertex of the
    graph, so a group of copies costs one row however large it is. Other columns of
    ``docs`` are not read; repeated keys keep a row each; no documents give no rows.
    """
    prints = saved(docs.select(F.col(key).alias("id"), fingerprint(F.col(text), words).alias("f")))
    classes = saved(prints.groupBy("f").agg(F.min("id").alias("first")))
    linked = connected_components(saved(close_pairs(classes.select("f"), max_bits, segments)))
    merged = saved(classes.join(linked, classes.f == linked.vertex, "left")
                   .select("f", "first", F.coalesce("component", "f").alias("c")))
    # Stored before the join, so that Spark can split a component that holds very many fingerprints.
    least = saved(merged.groupBy("c").agg(F.min("first").alias("component_id")))
    named = saved(merged.join(least, "c").select("f", "component_id"))
    return prints.join(named, "f").select(
        F.col("id").alias(key), F.lower(F.lpad(F.hex("f"), 16, "0")).alias("fingerprint"), "component_id")


def without_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest key.

    Each row is judged by itself, so keys may repeat or be missing. A row without a key stays
    only if no row of its group has one; among equal keys a hash of the text decides.
    """
    rows = numbered(docs)
    name, body = F.col("doc")[key], F.col("doc")[text]
    order = F.struct(name.isNull().alias("unnamed"), name.alias("name"), F.xxhash64(body).alias("hash"), "row")
    groups = near_duplicates(rows.select(order.alias("id"), body.alias("text")), "id", "text")
    later = groups.where("id.row != component_id.row").select("id.row")
    return rows.join(later, "row", "left_anti").select("doc.*")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document of a folder."""
    return near_duplicates(read_table(spark, folder, "documents"))

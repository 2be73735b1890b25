"""Document quality by attention-based multiple-instance learning.

Only whole documents are labelled, but junk often fills part of one. So a document is a
bag of passages: every passage is encoded, a gated attention network learns from the
document labels which passages matter, and the weighted passage representation is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bizspark.sources.tables import read_table

PASSAGE_WORDS = 64
# Most labelled documents that the model is fitted on; they are picked by a hash of their id.
TRAINING_DOCUMENTS = 4000
KEEP_FROM = 0.3

_KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:?'\"()-", "!", "#$%&*+<=>@[\\]^_`{|}~/"]
_KIND = np.full(256, len(_KINDS) + 1, dtype=np.uint8)
for _k, _chars in enumerate(_KINDS):
    _KIND[list(_chars.encode())] = _k
_KIND[32] = len(_KINDS)
_KIND_TABLE = _KIND.tobytes()
FEATURES = len(_KINDS) + 2 + 5


def passage_features(text: bytes | None) -> np.ndarray:
    """One row of surface features per passage of a UTF-8 text; one row of zeros without words.

    Shares of kinds of characters, the share of words that repeat inside the passage, the
    share that the commonest word has, word length, words that end in a symbol, and length.
    """
    words = (text or b"").split()
    out = np.zeros((max(1, -(-len(words) // PASSAGE_WORDS)), FEATURES), dtype=np.float32)
    for k in range(0, len(words), PASSAGE_WORDS):
        part = words[k:k + PASSAGE_WORDS]
        chars = b" ".join(part)
        kinds = np.bincount(np.frombuffer(chars.translate(_KIND_TABLE), dtype=np.uint8), minlength=len(_KINDS) + 2)
        counts: dict[bytes, int] = {}
        for w in part:
            counts[w] = counts.get(w, 0) + 1
        n, row = len(part), out[k // PASSAGE_WORDS]
        row[:len(_KINDS) + 2] = kinds / len(chars)
        row[len(_KINDS) + 2:] = (1 - len(counts) / n, max(counts.values()) / n if n > 8 else 0.0,
                                 min(2.0, len(chars) / n / 10), np.log1p(len(words)) / 10, n / PASSAGE_WORDS)
    return out


@dataclass
class AttentionModel:
    """Weights of encoder, gated attention and scorer, with the scaling of the features."""
    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def scores(self, rows: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Score from 0 to 1 of each bag; bag k holds the rows from ``starts[k]`` to the next start."""
        return _forward(self.weights, (rows - self.mean) / self.scale, starts)["p"]


def _forward(w: dict[str, np.ndarray], x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    sizes = np.diff(np.append(starts, len(x)))
    h = np.tanh(x @ w["encode"] + w["encode0"])
    t, g = np.tanh(h @ w["look"]), 1 / (1 + np.exp(-h @ w["gate"]))
    e = (t * g) @ w["attend"]
    e = np.exp(e - np.repeat(np.maximum.reduceat(e, starts), sizes))
    a = e / np.repeat(np.add.reduceat(e, starts), sizes)
    z = np.add.reduceat(a[:, None] * h, starts)
    p = 1 / (1 + np.exp(-np.clip(z @ w["score"] + w["score0"], -30, 30)))
    return {"h": h, "t": t, "g": g, "a": a, "z": z, "p": p, "sizes": sizes}


def fit(bags: list[np.ndarray], labels: np.ndarray, hidden: int = 16, steps: int = 400, seed: int = 0) -> AttentionModel:
    """Fits the model to bags of passages and their 0/1 labels by gradient descent (Adam)."""
    x, y = np.concatenate(bags).astype(np.float64), labels.astype(np.float64)
    starts = np.concatenate(([0], np.cumsum([len(b) for b in bags])[:-1]))
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    x, rng = (x - mean) / scale, np.random.default_rng(seed)
    draw = lambda *shape: rng.normal(0, shape[0] ** -0.5, shape)
    w = {"encode": draw(x.shape[1], hidden), "encode0": np.zeros(hidden), "look": draw(hidden, hidden),
         "gate": draw(hidden, hidden), "attend": draw(hidden), "score": draw(hidden), "score0": np.zeros(1)}
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        f = _forward(w, x, starts)
        d = (f["p"] - y) / len(y)
        h, t, g, a = f["h"], f["t"], f["g"], f["a"]
        dz = np.repeat(d[:, None] * w["score"], f["sizes"], axis=0)
        da = (dz * h).sum(axis=1)
        de = a * (da - np.repeat(np.add.reduceat(a * da, starts), f["sizes"]))
        dt, dg = de[:, None] * w["attend"] * g * (1 - t * t), de[:, None] * w["attend"] * t * g * (1 - g)
        dh = (a[:, None] * dz + dt @ w["look"].T + dg @ w["gate"].T) * (1 - h * h)
        slopes = {"encode": x.T @ dh, "encode0": dh.sum(axis=0), "look": h.T @ dt, "gate": h.T @ dg,
                  "attend": (t * g).T @ de, "score": f["z"].T @ d, "score0": d.sum(keepdims=True)}
        for k, slope in slopes.items():
            slope = slope + 1e-4 * w[k]
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope * slope
            w[k] = w[k] - 0.02 * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)
    return AttentionModel(mean, scale, w)


def _features_column(text: Column) -> Column:
    @F.pandas_udf("binary")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([passage_features(t).tobytes() for t in texts], dtype=object)
    return of(text.cast("binary"))


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
          most: int = TRAINING_DOCUMENTS) -> AttentionModel | None:
    """A model fitted to at most ``most`` labelled documents, or None unless both labels occur.

    Null labels are ignored; of rows that repeat a key, one counts. The features of the picked
    documents are collected, not their texts.
    """
    picked = (labels.select(key, label).dropna().dropDuplicates([key])
              .orderBy(F.xxhash64(key), key).limit(most))
    rows = (docs.select(key, text).join(F.broadcast(picked), key)
            .select(key, label, _features_column(F.col(text)).alias("f"))
            .groupBy(key, label).agg(F.min("f").alias("f")).collect())
    rows.sort(key=lambda r: r[key])
    if len({r[label] for r in rows}) < 2:
        return None
    bags = [np.frombuffer(r["f"], dtype=np.float32).reshape(-1, FEATURES) for r in rows]
    return fit(bags, np.array([r[label] for r in rows]))


def score(text: Column, model: AttentionModel | None) -> Column:
    """Quality from 0 to 1 of each text; null and empty texts are scored too, and 1.0 without a model."""
    @F.pandas_udf("double")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            scores = []
            for k in range(0, len(texts), 256):
                bags = [passage_features(t) for t in texts.iloc[k:k + 256]]
                starts = np.concatenate(([0], np.cumsum([len(b) for b in bags])[:-1])).astype(np.int64)
                scores.append(model.scores(np.concatenate(bags), starts))
            yield pd.Series(np.concatenate(scores) if scores else [], dtype="float64")
    return F.lit(1.0) if model is None else of(text.cast("binary"))


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def score_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key, held_out, score, predicted`` for every row of ``docs``.

    Learns from the labels outside the held-out fifth. ``predicted`` is 1 from a score of 0.3:
    losing a good document costs more than keeping a poor one. Other columns aren't read;
    without usable labels every score is 1.0.
    """
    model = train(docs, labels.where(~held_out(key)), key, text)
    return (docs.select(key, held_out(key).alias("held_out"), score(F.col(text), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= KEEP_FROM).cast("int")))


def good_documents(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those scored as poor; all stay if there are no usable labels."""
    model = train(docs, labels.where(~held_out(key)), key, text)
    return docs.where(score(F.col(text), model) >= KEEP_FROM)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document of a folder, learnt from its table of labels."""
    return score_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))

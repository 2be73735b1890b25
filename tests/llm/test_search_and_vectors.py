"""Ranked search, whitening and near-duplicate vectors against plain restatements on small made-up rows."""

import math
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from bizspark.llm import lexical_search, vector_duplicates, whitening

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return TERM.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))


def plain_ranking(docs, text, count):
    """Every document scored in full, the best first; a missing key comes last."""
    held = [(key, Counter(words(body))) for key, body in docs]
    documents, total = sum(bool(c) for _, c in held), sum(sum(c.values()) for _, c in held)
    scores = []
    for key, own in held:
        length, score = sum(own.values()), 0
        for w, repeats in Counter(words(text)).items():
            if w in own:
                holding = sum(w in c for _, c in held)
                weight = math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))
                norm = 75 + 25 * length * documents // total
                score += repeats * weight * (10 ** 9 * own[w] // (1000 * own[w] + 12 * norm))
        if score:
            scores.append((-score, key is None, key))
    return [(k, key, -score) for k, (score, _, key) in enumerate(sorted(scores)[:count], 1)]


def some_docs():
    rng = random.Random(1)
    texts = [" ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randrange(1, 60))) for _ in range(300)]
    texts += [texts[5]] * 40 + [texts[7].upper(), None, "", " -- ", "É-é w1_w2 日本", "w3 " * 5000]
    return [(k * 7 % 1009, t) for k, t in enumerate(texts)] + [(None, texts[5]), (4, texts[5])]


def test_ranked_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_POSTINGS", 500)
    docs = some_docs()
    queries = [(1, docs[5][1]), (2, "w1 w1 w2 w900"), (3, "É 日本"), (4, "nowhere"), (5, None), (6, ""), (1, docs[5][1]), (None, "w4 w5 w6")]
    got = lexical_search.ranked_search(
        spark.createDataFrame(docs, "doc_id long, text string").withColumn("rank", F.lit("clash")).repartition(3),
        spark.createDataFrame(queries, "item_id long, text string"), count=25).collect()
    want = [(item, *row) for item, text in dict(queries).items() for row in plain_ranking(docs, text, 25)]
    assert len(want) > 60 and sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_more_queries_take_more_passes(spark, monkeypatch):
    docs, queries = some_docs()[:80], [(k, f"w{k} w{k + 1} w1") for k in range(1, 12)]
    monkeypatch.setattr(lexical_search, "PASS_BYTES", 30)
    got = lexical_search.ranked_search(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(queries, "item_id long, text string"), count=3).collect()
    assert sorted(map(tuple, got)) == sorted((k, *row) for k, text in queries for row in plain_ranking(docs, text, 3))


def test_search_without_documents_or_queries(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.ranked_search(docs.limit(0), queries).count() == 0
    assert lexical_search.ranked_search(docs, queries.limit(0)).count() == 0


@pytest.mark.parametrize("eigenvalues", [
    [5.0, 3.0, 1.0, 0.5], [1, 2, 3], [1, 1, 5, 5, 5], [2.0] * 6, [0, 0, 0, 7], [1e-9, 1, 1 + 1e-6, 1e6], [4.0], list(range(60))])
def test_eigenpairs_by_spectral_division(eigenvalues):
    rng = np.random.default_rng(len(eigenvalues))
    q = np.linalg.qr(rng.normal(size=(len(eigenvalues),) * 2))[0]
    a = q @ np.diag(np.array(eigenvalues, dtype=float)) @ q.T
    values, vectors = whitening.eigenpairs((a + a.T) / 2, len(a))
    size = max(eigenvalues)
    assert np.allclose(values, sorted(eigenvalues, reverse=True), atol=1e-13 * size, rtol=0)
    assert np.allclose(vectors.T @ vectors, np.eye(len(a)), atol=1e-12)
    assert np.allclose(a @ vectors, vectors * values, atol=1e-12 * size, rtol=0)


def test_whitening_of_vectors_with_odd_rows(spark):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))
    rows = [(k, [float(v) for v in p]) for k, p in enumerate(points)] + [(900, [float(v) for v in points[0]]), (None, [0.5] * 6)]
    odd = [(901, None), (902, []), (903, [1.0] * 5), (904, [1.0] * 5 + [None]), (905, [1.0] * 5 + [math.nan]), (906, [1.0] * 5 + [math.inf])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("n", F.lit("clash"))
    got = whitening.whitened(df, components=4).collect()
    x = np.floor(64 * np.array([v for _, v in rows])).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - sums / n) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    found = {(r.vec_id, r.component): r for r in got}
    assert len(got) == 4 * len(rows) == len(found) and got[0].n == n < len(rows)
    for c in range(4):
        own = np.array([found[key, c + 1].whitened for key, _ in rows])
        assert np.allclose(own * np.sign(own @ want[:, c]), want[:, c], atol=1e-9)
        assert found[0, c + 1].explained == pytest.approx(values[::-1][c] / values.sum())
    assert [found[key, 1].deviation for key, _ in rows] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert max(r.identity_error for r in got) < 1e-9


def test_whitening_of_equal_huge_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whitened(df).count() == 0 and whitening.whitened(df.limit(0)).count() == 0
    huge = spark.createDataFrame([(1, [1e30, 0.0]), (2, [-1e30, 0.0])], "vec_id long, embedding array<float>")
    assert [(r.component, r.deviation, abs(r.whitened)) for r in whitening.whitened(huge).collect()] == [(1, None, pytest.approx(1.0))] * 2


def cosine(a, b):
    return float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b))


def plain_links(rows):
    """Links of every pair, by the definition."""
    parent, links = {k: k for k, _, _ in rows}, Counter()

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    fit = [r for r in rows if r[1] is not None and r[2] and None not in r[2] and np.isfinite(r[2]).all() and any(r[2])]
    for (a, g, x), (b, h, y) in combinations(fit, 2):
        if g == h and len(x) == len(y) and cosine(x, y) >= 0.93:
            links.update((a, b))
            low, high = sorted((find(a), find(b)))
            parent[high] = low
    return {(k, links[k], find(k), k == find(k)) for k, _, _ in rows}


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(8)
    rows = []
    for _ in range(40):
        centre, label = rng.normal(size=24), int(rng.integers(3))
        rows += [(label, centre + rng.normal(size=24) * rng.choice([0.0, 0.1, 0.25])) for _ in range(rng.integers(1, 12))]
    rows = [(k * 13 % 2003, label, [float(v) for v in x]) for k, (label, x) in enumerate(rows)]
    some = rows[0][2]
    rows += [(3000 + k, *r) for k, r in enumerate([
        (0, None), (0, []), (0, [0.0] * 24), (0, [0.0] * 24), (0, [None] + some[1:]), (0, [math.nan] + some[1:]), (None, some),
        (None, some), (0, some[:12]), (0, some[:12]), (1, [5 * v for v in some]), (1, [1e-30 * v for v in some]), (0, [math.inf] * 24)])]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>").withColumn("group", F.lit("clash"))
    want = plain_links(rows)
    assert sum(n for _, n, _, _ in want) > 200
    assert set(map(tuple, vector_duplicates.near_duplicate_vectors(df, recall=0.99999).collect())) == want
    monkeypatch.setattr(vector_duplicates, "PIECE", 7)
    monkeypatch.setattr(vector_duplicates, "STRIPE", 3)
    assert set(map(tuple, vector_duplicates.near_duplicate_vectors(df, recall=0.99999).collect())) == want
    assert vector_duplicates.near_duplicate_vectors(df.limit(0)).count() == 0


def test_vectors_without_a_key_join_their_component(spark):
    rows = [(None, 1, [1.0, 0.0]), (7, 1, [1.0, 0.01]), (7, 1, [0.0, 1.0]), (None, 2, [1.0, 0.0])]
    got = vector_duplicates.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(None, 1, 7, False), (7, 1, 7, True), (7, 0, 7, True), (None, 0, None, True)], key=str)


def test_tables_keep_their_recall_as_groups_grow():
    rng = np.random.default_rng(2)
    for size in (100, 10 ** 5, 10 ** 9):
        hashes, tables = vector_duplicates.table_sizes(size)
        assert 1 - (1 - vector_duplicates.same_step(0.93) ** hashes) ** tables >= 0.99
        assert size * vector_duplicates.same_step(0.0) ** hashes <= vector_duplicates.STRANGERS
    a = rng.normal(size=(20000, 30))
    shifts = rng.uniform(0, 1.5, 20000)
    x, y = np.eye(30)[0], 0.93 * np.eye(30)[0] + math.sqrt(1 - 0.93 ** 2) * np.eye(30)[1]
    hits = np.mean(np.floor((a @ x + shifts) / 1.5) == np.floor((a @ y + shifts) / 1.5))
    assert hits == pytest.approx(vector_duplicates.same_step(0.93), abs=0.02)

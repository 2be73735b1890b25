"""Near-duplicates, decontamination, quality model and source mix on small made-up texts."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from bizspark.llm import decontaminate, mixing, quality_model, simhash
from bizspark.llm.common import connected_components


def sentence(n, seed, words=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def least_reachable(vertices, edges):
    parent = {v: v for v in vertices}

    def find(v):
        while parent[v] != v:
            v = parent[v]
        return v

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return {v: find(v) for v in vertices}


def test_components_of_chains_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(200, 240)] + [(5, 5), (9, 8), (8, 9), (None, 3), (-4, 9)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    whole = [e for e in edges if None not in e]
    assert {r.vertex: r.component for r in got} == least_reachable({v for e in whole for v in e}, whole)
    assert len(got) == len({r.vertex for r in got})
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)}).encode().split()
    parts = [b" ".join(words[k:k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def test_near_duplicates_match_all_pairs(spark):
    texts = []
    for k in range(60):
        base = sentence(120, k).split()
        texts.append(" ".join(base))
        for _ in range(k % 4):
            base[random.Random(k).randrange(120)] = "Other"
            texts.append(" ".join(base))
    texts += [None, "", " \n", "one", "ONE", "É é", "a b c d", "a b c d"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("f", F.lit(1))
    prints = {k: plain_fingerprint(t) for k, t in enumerate(texts)}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 4]
    assert len(links) > 20
    want = {(k, f"{prints[k]:016x}", c) for k, c in least_reachable(prints, links).items()}
    for segments in (None, 2, 3, 4):
        assert set(map(tuple, simhash.near_duplicates(docs, segments=segments).collect())) == want
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {c for _, _, c in want}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_segments_find_every_close_pair():
    rng = random.Random(3)
    for count in (1, 2, 3, 4, 5, 7):
        segments = simhash._segments(count, 4)
        for _ in range(500):
            flips = rng.sample(range(64), 4)
            assert any(sum(s <= b < s + w for b in flips) <= r for s, w, r in segments)


def test_more_fingerprints_take_longer_segments():
    assert [simhash.fewest_rows(n) for n in (0, 10**6, 10**7, 10**8, 10**10)] == [3, 3, 3, 2, 2]


def test_benchmark_items_are_found_in_long_texts_only_where_they_are(spark):
    items = [(k, sentence(20 + 3 * k, 1000 + k), sentence(4, 2000 + k)) for k in range(30)] + [(90, "", None), (91, "too short", None)]
    join = lambda k: f"{items[k][1]} {items[k][2]}"
    docs = [(k, f"{sentence(137 * k % 900, k)} {join(k).upper() if k % 2 else join(k)}. {sentence(50, k + 500)}") for k in range(30)]
    docs += [(100 + k, sentence(600, 3000 + k)) for k in range(30)]
    docs += [(200, None), (201, ""), (202, items[5][1]), (203, " ".join(join(6).split()[:12]))]
    got = decontaminate.contaminated(spark.createDataFrame(docs, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, question string, answer string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(k, k) for k in range(30)}


def test_wand_finds_all_items_over_the_threshold():
    rng = random.Random(5)
    items = [(k, sentence(rng.randrange(5, 60), k, words=80), None) for k in range(150)]
    index = decontaminate.ItemIndex(items)
    for seed in range(60):
        terms = sorted({index.terms[w] for w in decontaminate.words_of(sentence(60, 900 + seed, words=80)) if w in index.terms})
        scores = {}
        for t in terms:
            for place, score in zip(index.places[t], index.scores[t]):
                scores[place] = scores.get(place, 0.0) + score
        for least in (0.4, 0.6, 0.8):
            assert {i for i, _ in index.search(terms, least)} == {i for i, s in scores.items() if s >= least}


def test_index_of_many_words_keeps_its_size_and_finds_the_same(monkeypatch):
    items = [(k, sentence(30, k, words=500), None) for k in range(60)]
    texts = [f"{sentence(80, 70 + k)} {items[k][1]} {sentence(40, 200 + k)}" for k in range(20)]
    wide = decontaminate.ItemIndex(items)
    monkeypatch.setattr(decontaminate, "MOST_TOPS", 1200)
    narrow = decontaminate.ItemIndex(items)
    assert narrow.tops.size <= 1200 < wide.tops.size
    for k, text in enumerate(texts):
        assert set(narrow.matches(text, 0.7, 0.8, 0.5)) == set(wide.matches(text, 0.7, 0.8, 0.5)) == {k}


def test_short_question_with_a_long_answer_is_found():
    answer = sentence(20, 7)
    index = decontaminate.ItemIndex([(1, "Who was Brindle?", answer), (2, "Why?", sentence(20, 8)), (3, sentence(20, 9), None)])
    found = lambda text: set(index.matches(f"{sentence(70, 10)} {text} {sentence(70, 11)}", 0.7, 0.8, 0.5))
    assert found(f"Who was Brindle? {answer}") == {1} and found(f"Why? {sentence(20, 8)}") == {2}
    assert found(f"Brindle was who? {answer}") == set()


def test_benchmark_of_no_items_finds_nothing(spark):
    docs = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.without_contaminated(docs, decontaminate.question_and_answer(none)).count() == 1


def test_quality_model_learns_from_document_labels(spark):
    def text(k):
        good = sentence(200, k).replace("w", "ab")
        return good if k % 3 else good[:500] + " BUY!! NOW!! " * 60
    rows = [(k, text(k)) for k in range(400)] + [(1000, None), (1001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(400)] + [(1000, None)], "doc_id long, quality int")
    out = quality_model.score_documents(docs, labels).collect()
    tested = [r for r in out if r.held_out and r.doc_id < 1000]
    assert len(out) == 402 and len(tested) > 40 and all(0 <= r.score <= 1 for r in out)
    assert np.mean([r.predicted == int(r.doc_id % 3 > 0) for r in tested]) > 0.95
    assert {r.score for r in quality_model.score_documents(docs, labels.limit(0)).collect()} == {1.0}


def test_slopes_of_the_attention_model():
    """The fitted weights lower the loss on a task where one passage decides."""
    rng = np.random.default_rng(0)
    bags = [rng.normal(size=(n, 3)) for n in rng.integers(1, 6, 300)]
    labels = np.array([int((b[:, 0] > 1).any()) for b in bags])
    model = quality_model.fit(bags, labels)
    starts = np.concatenate(([0], np.cumsum([len(b) for b in bags])[:-1]))
    assert np.mean((model.scores(np.concatenate(bags), starts) > 0.5) == labels) > 0.9


def plain_targets(sizes, weights, share, most):
    """Deals the words out again and again until no source is above its limit."""
    left, targets, words = set(range(len(sizes))), [0.0] * len(sizes), share * sum(sizes)
    while left:
        rate = words / sum(weights[k % len(weights)] for k in left)
        full = {k for k in left if weights[k % len(weights)] * rate > most * sizes[k]}
        for k in full or left:
            targets[k] = most * sizes[k] if full else weights[k % len(weights)] * rate
        words -= sum(targets[k] for k in full)
        left = left - full if full else set()
    return targets


@pytest.mark.parametrize("sizes", [[100, 100, 100], [], [0, 10], [0], [5, 900, 40, 3, 3, 70, 1000, 2], list(range(300))])
def test_targets_stop_at_the_cap_and_share_the_rest(spark, sizes):
    names = [f"s{k:03d}" for k in range(len(sizes))]
    rows = [(None if n == names[-1] else n, size, 1) for n, size in zip(names, sizes)]
    random.Random(1).shuffle(rows)
    got = mixing.source_targets(spark.createDataFrame(rows, "source string, source_size long, rows long").repartition(3), [3, 1, 2], 1.5, 2.0).collect()
    got = sorted(got, key=lambda r: r.rank)
    assert [r.source for r in got] == [None if n == names[-1] else n for n in names]
    assert [r.target for r in got] == pytest.approx(plain_targets(sizes, [3, 1, 2], 1.5, 2.0))


def test_rounding_keeps_words_and_expectation():
    sizes, parts = np.array([5, 80, 20, 7, 50, 31]), np.full(6, 0.3)
    runs = []
    for seed in range(4000):
        part, held = mixing.settle(sizes, parts, np.random.default_rng(seed))
        assert np.isclose((sizes * part).sum(), (sizes * parts).sum())
        assert set(np.delete(part, held).tolist()) <= {0.0, 1.0}
        runs.append(part)
    assert np.allclose(np.mean(runs, axis=0), 0.3, atol=0.03)


def test_mix_comes_near_targets_and_repeats(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 16)
    rng = random.Random(4)
    rows = [(k, rng.choice(["a", "b", "b", "b", None]), "w " * rng.randrange(0, 40)) for k in range(1500)] + [(9999, "a", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("rank", F.lit("clash"))
    out = mixing.mix_sources(docs).collect()
    assert len(out) == len(rows) and max(r.copies for r in out) <= 2
    source = {k: s for k, s, _ in rows}
    for name in ("a", "b", None):
        own = [r for r in out if source[r.doc_id] == name]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 40
    assert sorted(map(tuple, out)) == sorted(map(tuple, mixing.mix_sources(docs.repartition(7)).collect()))
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in out if r.size)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_rows_without_a_key_are_mixed_one_by_one(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 16)
    rows = [(None if k % 3 else k % 30, "ab"[k % 2], "w " * (5 + k % 7)) for k in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    out = mixing.mix_sources(docs).collect()
    mixed = mixing.mixed_documents(docs).collect()
    for name in "ab":
        target = next(r.target for r in out if r.source_size == sum(len(t) // 2 for _, s, t in rows if s == name))
        assert abs(sum(len(r.text) // 2 for r in mixed if r.source == name) - target) <= 11
    assert sorted(map(str, out)) == sorted(map(str, mixing.mix_sources(docs.repartition(7)).collect()))


def test_equal_rows_get_places_of_their_own(spark):
    rows = spark.range(0, 1000, 1, 5).select(
        F.lit(None).cast("long").alias("id"), F.lit("a").alias("source"), F.lit(3).alias("size"), F.lit(7).alias("same"),
        F.spark_partition_id().alias("split"))
    assert mixing._placed(rows).select("place").distinct().count() == 1000


def test_copies_without_a_key_go(spark):
    rows = [(None, sentence(50, 1)), (None, sentence(50, 1)), (4, sentence(50, 2)), (None, sentence(50, 2)),
            (5, sentence(50, 3)), (5, sentence(50, 3)), (5, sentence(50, 4)), (3, sentence(50, 4))]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted({rows[k] for k in (0, 2, 4, 7)}, key=str)

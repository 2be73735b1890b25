"""The corpus pipeline and each of its stages on small made-up documents, odd rows included."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"
QUESTION = "Which lantern did the old harbour keeper of Brindle light before the winter storms came?"
ANSWER = "He lit the green copper lantern."


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghiklmnoprstu", k=rng.randrange(3, 9))) for _ in range(n)) + "."


def row(key, text, lang="en", source="web"):
    return key, text, lang, source, None if text is None else len(text)


def write(spark, folder, documents, labels, items):
    for name, rows, schema in (("documents", documents, DOCUMENTS), ("labels", labels, "doc_id long, quality int, toxic int"),
                               ("benchmark", items, "item_id long, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    good = [row(k, prose(120, k), source=("web", "books", None)[k % 3]) for k in range(300)]
    junk = [row(1000 + k, "BUY!! NOW!! $$$ " * 40) for k in range(100)]
    planted = [
        row(2000, good[7][1]), row(2001, good[7][1] + " indeed"),
        row(2002, f"{prose(80, 9001)} {QUESTION} {ANSWER} {prose(80, 9002)}"),
        row(2003, f"{prose(80, 9003)} password = hunter2hunter2 {prose(80, 9004)}"),
        row(2004, prose(60_000, 9005), source="books"), good[11], row(None, prose(100, 9006)), row(None, prose(100, 9007)),
        row(2005, None, None, None), row(2006, ""), row(2007, prose(90, 9008), None, None)]
    labels = [(k, 1, 0) for k in range(300)] + [(1000 + k, 0, 0) for k in range(100)] + [(2007, None, None), (None, 1, 0)]
    write(spark, folder, good + junk + planted, labels, [(1, f"{QUESTION} {ANSWER}"), (2, ""), (3, None)])
    return folder


def test_pipeline_keeps_clean_documents_and_nothing_else(spark, corpus):
    out = corpus_pipeline.run(spark, corpus)
    assert out.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy_number"]
    rows = out.collect()
    keys = {r.doc_id for r in rows}
    assert not keys & ({2000, 2001, 2002, 2005, 2006} | set(range(1000, 1100)))
    assert all("hunter2hunter2" not in r.text and r.n_chars == len(r.text) for r in rows)
    assert len({(r.doc_id, r.text, r.copy_number) for r in rows}) == len(rows)


def test_each_stage_keeps_clean_rows_and_columns_of_any_name(spark, corpus):
    """Columns named like those that the operators work with pass through unchanged."""
    extra = ["copies", "score", "component_id", "first", "n", "f", "size", "times", "id", "item_id"]
    docs = spark.read.parquet(f"{corpus}/documents.parquet").select("*", *(F.lit(c).alias(c) for c in extra))
    clean = set(range(300)) | {None, 2003, 2004, 2007}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, corpus)
        assert out.columns == docs.columns, name
        kept = out.collect()
        assert clean <= {r.doc_id for r in kept}, name
        assert all(r[c] == c for r in kept for c in extra), name
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, corpus)
    assert mixed.columns == [*docs.columns, "copy_number"] and mixed.count() > 300


def test_repeated_rows_stay_once_and_rows_without_a_key_stay(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    kept = [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, corpus).collect()]
    assert docs.where("doc_id = 11").count() == 2 and kept.count(11) == 1
    assert kept.count(None) == 2 and 7 in kept and not {2000, 2001} & set(kept)


def test_pipeline_without_documents_labels_or_items(spark, tmp_path):
    write(spark, f"{tmp_path}/none", [], [], [])
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
    write(spark, f"{tmp_path}/some", [row(1, prose(50, 1)), row(2, prose(50, 2))], [], [])
    assert {r.doc_id for r in corpus_pipeline.run(spark, f"{tmp_path}/some").collect()} <= {1, 2}

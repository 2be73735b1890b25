"""Chat, SQL-log and KPI-history jobs against SQL statements and plain-Python versions."""

import math
import os
import random
import re

import pandas as pd
from pyspark.sql import functions as F
import pytest

from bizspark.functions import patterns
from bizspark.operators import conversation


def _chat(data_dir):
    return pd.read_parquet(os.path.join(data_dir, "chat_history.parquet"))


CLAIM = re.compile(r"(?<![^\W_])(?<!_)(?:[0-9]{1,3}(?:,[0-9]{3})+|[0-9]+)(?:\.[0-9]+)?(?![^\W_])(?!_)")


# Made-up messages of one session each, in order, with the labels a reader would give them.
LABELLED = [
    [("Why did revenue drop in March?", "root_cause", "root_cause_analysis")],
    [("Show top 5 products by revenue", "top_n", "summarize")],
    [("Which store has the highest profit margin?", "top_n", "summarize"), ("and online?", "top_n", "summarize")],
    [("What if we raise prices by 10%?", "scenario", "what_if_simulation")],
    [("forecast revenue for the next 30 days", "forecast", "predict"), ("why?", "root_cause", "root_cause_analysis")],
    [("Compare store performance this month vs last month", "comparison", "compare")],
    [("Any anomalies in daily orders?", "anomaly", "diagnose")],
    [("How many repeat customers do we have?", "count", "summarize")],
    [("What is the total revenue by region?", "breakdown", "summarize")],
    [("show me the trend", "trend", "summarize")],
    [("hello", "summary", "summarize"), ("", "summary", "summarize")],
]


def test_messages_get_the_labels_a_reader_gives_them(spark):
    import datetime as dt
    rows, want = [], {}
    for s, turns in enumerate(LABELLED):
        for k, (text, intent, mode) in enumerate(turns):
            number = 100 * s + 2 * k
            want[number] = (intent, mode)
            at = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=k)
            rows += [(number, str(s), "user", text, at), (number + 1, str(s), "assistant", "Why compare the top forecast?", at)]
    turns = spark.createDataFrame(rows, "message_id long, session_id string, role string, content string, sent_at timestamp_ntz")
    intents = {r.message_id: r for r in conversation.intent_labels(turns).collect()}
    modes = {r.message_id: r for r in conversation.decision_modes(turns).collect()}
    assert {k: (intents[k].intent, modes[k].mode) for k in intents} == want
    assert all(0 <= r.confidence <= 1 for r in [*intents.values(), *modes.values()])
    assert len(patterns.INTENTS) == 21 and len(patterns.DECISION_MODES) == 11


def test_claims_are_whole_numbers_only(spark):
    texts = {"up $1.5M": [], "12.5px wide": [], "1,234.50 and v2": [1234.5], "7, 8.": [7.0, 8.0], "12,345,678": [12345678.0],
             "a_9 9_": [], "2022,2023,2024": [2022.0, 2023.0, 2024.0],
             "1,2,3": [1.0, 2.0, 3.0], "1,234,5678": [1234.0, 5678.0], "x1,234.5 3.5M": [], "55%": [55.0], "-3.25": [3.25], "": []}
    rows = spark.createDataFrame(list(enumerate(texts)), "message_id long, content string").withColumn(
        "evidence", F.array(F.lit(1234.5)))
    got = {}
    for r in conversation.claims(rows).orderBy("message_id", "position").collect():
        got.setdefault(r.message_id, []).append(r.value)
        assert r.supported == (r.value == 1234.5)
    assert [got.get(k, []) for k in range(len(texts))] == list(texts.values())


def test_retrieval_is_exact_and_leaves_common_words_out(spark):
    """Made-up questions with a few very common words and many rare ones."""
    rng = random.Random(6)
    text = lambda: " ".join({f"w{int(rng.paretovariate(0.6)) % 3000}" for _ in range(14)})
    docs, questions = {k: text() for k in range(1500)}, {k: text() for k in range(60)} | {90: "", 91: "w1", 92: "unheard"}
    frame = lambda rows: spark.createDataFrame(list(rows.items()), "k long, text string")
    got = conversation.retrieve(frame(questions).withColumnRenamed("k", "q"), frame(docs), query_key="q", query_text="text",
                                doc_key="k", doc_text="text").collect()
    want = set()
    for q, words in questions.items():
        scores = sorted((-len(set(words.split()) & set(d.split())), k) for k, d in docs.items())
        want |= {(q, rank, k, -s) for rank, (s, k) in enumerate(scores[:10], 1) if s < 0}
    assert {tuple(r) for r in got} == want

    sets = lambda rows, name: frame(rows).select("k", F.array_sort(conversation.tokens(F.col("text"))).alias(name))
    members = sets(docs, "dc").select("dc", F.col("k").alias("d"))
    postings = members.select("dc").distinct().select("dc", F.explode("dc").alias("t"))
    words = conversation.rarest_first(sets(questions, "qc").select("qc").distinct(), postings)
    needed = conversation.needed_words(words, postings, members, 10)
    looked_up = lambda some: some.select(F.explode("words").alias("t")).join(postings, "t").count()
    assert looked_up(needed) < looked_up(words) / 2

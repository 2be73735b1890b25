"""Chat-history analytics: context windows, claims, flags, labels and retrieval.

Messages are processed as rows: regular expressions run JVM-side
(``regexp_count``, ``regexp_extract_all``, ``rlike``) and per-session context
(previous turns, last user question) comes from windows partitioned by
session, whose size is one conversation. Retrieval is an inverted-index join
on distinct tokens.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bizspark.functions import patterns
from bizspark.functions.vocab import RISK_WORDS

# Plain digits or digit groups with thousands commas, and optional decimals.
NUMBER_PATTERN = r"(?>(?:[0-9]{1,3}(?:,[0-9]{3})+(?![0-9])|[0-9]+)(?:\.[0-9]+)?)"
# Group 1 is a stated number: one that touches no letter, digit or underscore. Others match whole
# without the group, so that no piece of them counts.
CLAIM_PATTERN = rf"(?<![\p{{L}}\p{{N}}_])({NUMBER_PATTERN})(?![\p{{L}}\p{{N}}_])|{NUMBER_PATTERN}"
TOKEN_PATTERN = r"[a-z0-9_]+"


def turn_order(session: str = "session_id") -> Window:
    """Turn order within a session: sent_at, then message_id."""
    return Window.partitionBy(session).orderBy("sent_at", "message_id")


def recent_turns(chat: DataFrame, n: int = 6, cap: int = 20) -> DataFrame:
    """The last ``min(n, cap)`` turns of every session, numbered oldest first."""
    n = min(n, cap)
    newest_first = Window.partitionBy("session_id").orderBy(F.col("sent_at").desc(),
                                                             F.col("message_id").desc())
    kept = chat.withColumn("rn", F.row_number().over(newest_first)).where(F.col("rn") <= n)
    k = F.count(F.lit(1)).over(Window.partitionBy("session_id"))
    return kept.select("session_id", (k - F.col("rn") + 1).cast("int").alias("position"),
                       "message_id", "role", "content")


def last_user_question(chat: DataFrame) -> DataFrame:
    """Latest user message per session, picked by max over (sent_at, message_id)."""
    last = (chat.where(F.col("role") == "user").groupBy("session_id")
            .agg(F.max(F.struct("sent_at", "message_id", "content")).alias("m")))
    return last.select("session_id", F.col("m.message_id").alias("message_id"),
                       F.col("m.content").alias("content"), F.col("m.sent_at").alias("sent_at"))


def claims(answers: DataFrame) -> DataFrame:
    """Numbers stated in each answer and whether an evidence value backs them."""
    found = answers.select("message_id", "evidence", F.posexplode(F.filter(
        F.regexp_extract_all(F.col("content"), F.lit(CLAIM_PATTERN), 1), lambda c: c != "")).alias("pos", "claim_text"))
    value = F.regexp_replace("claim_text", ",", "").cast("double")
    supported = F.coalesce(F.exists("evidence", lambda e: F.abs(e - value) <= 1e-6), F.lit(False))
    return found.select("message_id", (F.col("pos") + 1).cast("int").alias("position"),
                        "claim_text", value.alias("value"), supported.alias("supported"))


def risk_words(answers: DataFrame, words: list[str] = RISK_WORDS) -> DataFrame:
    """Risk words (in list order) contained in each lower-cased answer, and their number."""
    text = F.lower(F.col("content"))
    found = F.filter(F.array(*[F.lit(w) for w in words]), lambda w: F.instr(text, w) > 0)
    return answers.select("message_id", found.alias("words_found"),
                          F.size(found).cast("int").alias("n_found"))


def column_mentions(questions: DataFrame, columns: list[str]) -> DataFrame:
    """Column names (or their spaced form) contained in each lower-cased message."""
    text = F.lower(F.col("content"))
    names = F.array(*[F.lit(c) for c in columns])
    hit = F.filter(names, lambda c: (F.instr(text, c) > 0)
                   | (F.instr(text, F.regexp_replace(c, "_", " ")) > 0))
    out = questions.select("message_id", F.array_sort(F.array_distinct(hit)).alias("columns"))
    return out.where(F.size("columns") > 0)


def injection_flags(questions: DataFrame) -> DataFrame:
    """SQL-injection and prompt-injection flags of each message."""
    text = F.col("content")
    sql = text.rlike(patterns.SQL_KEYWORD_PATTERN) | text.rlike(patterns.SQL_TAUTOLOGY_PATTERN)
    for tok in patterns.SQL_TOKENS:
        sql = sql | (F.instr(text, tok) > 0)
    prompt = F.lit(False)
    for p in patterns.PROMPT_INJECTION_PATTERNS:
        prompt = prompt | text.rlike(p)
    return questions.select("message_id", "session_id", F.coalesce(sql, F.lit(False)).alias("sql_flag"),
                            F.coalesce(prompt, F.lit(False)).alias("prompt_flag"))


def pattern_labels(chat: DataFrame, rules: dict[str, str], *, default: str, label_name: str,
                   carried: float = 0.5) -> DataFrame:
    """The label of each user message whose pattern matches it most often.

    A label that the session's previous user message matched gets ``carried`` on top, so a
    follow-up without words of its own ("and for stores?") keeps the subject. Equal scores
    go to the label listed first; without any match the label is ``default``. Confidence is
    the label's part of all scores, with half a match of doubt.
    """
    text = F.lower("content")
    users = chat.where(F.col("role") == "user").select(
        "message_id", "session_id", "sent_at",
        F.array(*[F.regexp_count(text, F.lit(p)).cast("double") for p in rules.values()]).alias("own"))
    users = users.withColumn("before", F.lag("own").over(turn_order()))
    carry = F.coalesce(F.transform("before", lambda n: F.when(n > 0, carried).otherwise(0.0)),
                       F.array_repeat(F.lit(0.0), len(rules)))
    scored = users.select("message_id", "session_id", F.zip_with("own", carry, lambda a, b: a + b).alias("scores"))
    names = F.array(*map(F.lit, rules))
    best = F.array_max(F.transform("scores", lambda s, k: F.struct(
        s.alias("score"), (-k).alias("order"), F.get(names, k).alias("label"))))
    total = F.aggregate("scores", F.lit(0.0), lambda a, s: a + s)
    return scored.select("message_id", "session_id", best.alias("b"), total.alias("total")).select(
        "message_id", "session_id",
        F.when(F.col("b.score") > 0, F.col("b.label")).otherwise(default).alias(label_name),
        F.col("b.score").alias("score"), F.round(F.col("b.score") / (F.col("total") + 0.5), 2).alias("confidence"))


def intent_labels(chat: DataFrame) -> DataFrame:
    """Intent of each user message: one of 21, 'summary' by default."""
    return pattern_labels(chat, patterns.INTENTS, default="summary", label_name="intent")


def decision_modes(chat: DataFrame) -> DataFrame:
    """Decision mode of each user message: one of 11, 'summarize' by default."""
    return pattern_labels(chat, patterns.DECISION_MODES, default="summarize", label_name="mode")


# Words of a question whose matches set the score that others must reach.
RARE_WORDS = 3


def tokens(text: Column) -> Column:
    """Distinct runs of [a-z0-9_] in the lower-cased text."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0))


def rarest_first(queries: DataFrame, postings: DataFrame) -> DataFrame:
    """``qc, words``: the words of each token set that some document has, rarest first."""
    counts = postings.groupBy("t").agg(F.count(F.lit(1)).alias("n"))
    return (queries.select("qc", F.explode("qc").alias("t")).join(counts, "t").groupBy("qc")
            .agg(F.array_sort(F.collect_list(F.struct("n", "t")))["t"].alias("words")))


def shared_words(words: DataFrame, postings: DataFrame) -> DataFrame:
    """``qc, dc, score`` for every document class that has one of a query's ``words``; all shared words score."""
    return (words.select("qc", F.explode("words").alias("t")).join(postings, "t").select("qc", "dc").distinct()
            .withColumn("score", F.size(F.array_intersect("qc", "dc"))))


def ranked(words: DataFrame, postings: DataFrame, members: DataFrame) -> DataFrame:
    """The documents that have one of a query's ``words``, ranked by shared words, then key."""
    best = Window.partitionBy("qc").orderBy(F.col("score").desc(), F.col("d").asc())
    return shared_words(words, postings).join(members, "dc").withColumn("rank", F.row_number().over(best))


def needed_words(words: DataFrame, postings: DataFrame, members: DataFrame, top_k: int) -> DataFrame:
    """``words`` without the commonest ones that can't bring a document into the top k by themselves."""
    least = (ranked(words.withColumn("words", F.slice("words", 1, RARE_WORDS)), postings, members)
             .where(F.col("rank") == top_k).select("qc", F.col("score").alias("least")))
    spare = F.coalesce("least", F.lit(1)) - 1
    return words.join(least, "qc", "left").select("qc", F.slice("words", F.lit(1), F.size("words") - spare).alias("words"))


def retrieve(queries: DataFrame, docs: DataFrame, *, query_key: str, query_text: str,
             doc_key: str, doc_text: str, top_k: int = 10) -> DataFrame:
    """Top-k documents per query by the number of distinct shared tokens, ties by document key.

    Texts with the same token set score the same against everything, so both
    sides are first reduced to token-set classes: a document class keeps only
    its ``top_k`` smallest keys (no other member can ever be ranked), and a
    query class is scored once for all its queries.

    Common words would pair nearly everything with everything. So the rarest words of a
    query come first: what they find gives a score that the last of the top k has at
    least. A document that shares only fewer words than that can't be ranked, so the
    query's commonest words, one fewer than that score, need no lookup. The result is exact.
    """
    qt = queries.select(F.col(query_key).alias("q"), F.array_sort(tokens(F.col(query_text))).alias("qc"))
    dt = docs.select(F.col(doc_key).alias("d"), F.array_sort(tokens(F.col(doc_text))).alias("dc"))
    first_k = Window.partitionBy("dc").orderBy("d")
    members = dt.withColumn("m", F.row_number().over(first_k)).where(F.col("m") <= top_k).select("dc", "d")
    postings = dt.select("dc").distinct().select("dc", F.explode("dc").alias("t"))
    words = rarest_first(qt.select("qc").distinct(), postings)
    needed = needed_words(words, postings, members, top_k)
    top = ranked(needed, postings, members).where(F.col("rank") <= top_k)
    return (qt.join(top, "qc")
            .select(F.col("q").alias(query_key), F.col("rank").cast("int"), F.col("d").alias(doc_key), "score"))
